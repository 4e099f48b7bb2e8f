"""Score toxicity by Aho-Corasick matching of a weighted lexicon on normalised text, and train lexicons from labels."""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.arrays import combine_chunks
from tripmart.llm.documents import (
    select_id_and_text,
    sample_labelled_documents,
    restore_columns,
    alias_extra_columns,
)
from tripmart.llm.folding import fold
from tripmart.llm.tasks import map_texts, with_text_columns
from tripmart.scratch import temporary_folder, write_and_reread

# Benign phrases containing a word that is an insult in other contexts.
ALLOWLISTED_PHRASES = (
    "circus clown",
    "clown fish",
    "dumb waiter",
    "garbage collection",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "trash bag",
    "trash can",
)

_STEM_WILDCARD = "*"
_STEM_LENGTHS = range(4, 9)
_REFERENCE_WORD_COUNT = 100

# Minimum count and share of toxic examples, among those containing a term, for it to become a candidate.
_MIN_TOXIC_EXAMPLES = 2
_MIN_TOXIC_SHARE = 0.6

_L1_PENALTY = 0.01
_L2_PENALTY = 0.003
_FIT_ITERATIONS = 2000

_SCORES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "score": pa.float64(),
        "terms": pa.map_(pa.string(), pa.int64()),
    }
)
_TERM_COUNTS_SCHEMA = pa.schema(
    {"term": pa.string(), "toxic": pa.int64(), "examples": pa.int64()}
)
_FEATURES_SCHEMA = pa.schema(
    {
        "label": pa.float64(),
        "terms": pa.list_(pa.int32()),
        "values": pa.list_(pa.float64()),
    }
)


@dataclass(frozen=True)
class Lexicon:
    """Term weights, the log-odds ``bias`` of a text with no matches, and phrases inside which matches are ignored.

    A term is a whole word or phrase. A term ending in ``*`` is a stem, and matches any word with that prefix.
    """

    weights: Mapping[str, float]
    bias: float = -4.0
    exceptions: Sequence[str] = ALLOWLISTED_PHRASES

    def match(self, text: str | None) -> tuple[Counter, float]:
        """Return a text's matched term counts and its length normalisation factor."""
        normalised_text, matches = fold(text or ""), []
        for end, (length, terms) in (
            self._automaton.iter(normalised_text) if self.weights else ()
        ):
            matches.append((end - length, end, terms))
        counts, allowlisted_end = Counter(), -1
        for _, end, terms in sorted(
            matches, key=lambda match: (match[0], match[2] is not None)
        ):
            if terms is None:
                allowlisted_end = max(allowlisted_end, end)
            elif end > allowlisted_end:
                counts.update(terms)
        return counts, 1 / math.sqrt(
            1 + (normalised_text.count(" ") - 1) / _REFERENCE_WORD_COUNT
        )

    def score(self, counts: Mapping[str, int], length_norm: float) -> float:
        """Convert the result of ``match`` to a probability."""
        log_odds = self.bias + length_norm * sum(
            self.weights[term] * count for term, count in counts.items()
        )
        return (1 + math.tanh(log_odds / 2)) / 2

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        """Maps each normalised pattern to its length and its terms, which are None for an allowlisted phrase."""
        patterns: dict[str, list[str] | None] = {}
        for term in self.weights:
            patterns.setdefault(
                fold(term)[: -1 if term.endswith(_STEM_WILDCARD) else None], []
            ).append(term)
        automaton = ahocorasick.Automaton()
        for pattern, terms in (
            patterns | dict.fromkeys(map(fold, self.exceptions))
        ).items():
            if not pattern.strip():
                raise ValueError("every term and exception needs a letter or digit")
            automaton.add_word(pattern, (len(pattern), terms))
        automaton.make_automaton()
        return automaton


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1, and the counts of the matched ``terms`` for each row.

    Match weights are summed over the whole text and normalised by the square root of its length, so a single insult
    flags a short text but not a long one. Null or empty text scores the same as text with no matches. Rows are scored
    independently, so null ids, ties and duplicate rows pass through. Empty input returns no rows.
    """

    def score_chunk(table: pa.Table) -> dict:
        matches = [lexicon.match(text) for text in table["text"].to_pylist()]
        terms = [sorted(counts.items()) for counts, _ in matches]
        return {
            "doc_id": table["doc_id"],
            "score": [lexicon.score(*match) for match in matches],
            "terms": terms,
        }

    return map_texts(select_id_and_text(docs), score_chunk, _SCORES_SCHEMA)


def drop_toxic(docs: DataFrame, lexicon: Lexicon, threshold: float = 0.5) -> DataFrame:
    """Keep rows whose ``score_toxicity`` score is below ``threshold``, preserving all columns."""

    def flag_clean_rows(table: pa.Table) -> dict:
        return {
            "is_clean": [
                lexicon.score(*lexicon.match(text)) < threshold
                for text in table["text"].to_pylist()
            ]
        }

    flagged_df = with_text_columns(
        alias_extra_columns(docs, "text"),
        flag_clean_rows,
        pa.schema({"is_clean": pa.bool_()}),
    )
    return restore_columns(flagged_df.filter("is_clean"), docs)


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_terms: int = 5_000,
    exceptions: Sequence[str] = ALLOWLISTED_PHRASES,
) -> Lexicon:
    """Learn terms and weights from at most ``max_examples`` documents whose ``label`` in ``labels`` is 1 or 0.

    Fits a logistic regression on the ``max_terms`` words and stems most associated with toxic examples. Weights are
    sparse and non-negative, so a word that merely co-occurs with insults gets little weight. Without toxic examples,
    the lexicon is empty and flags nothing.
    """
    with temporary_folder(docs.sparkSession, "toxicity-examples") as temp_dir:
        sample_df = sample_labelled_documents(docs, labels, max_examples).selectExpr(
            "text", "double(int(label) = 1) AS label"
        )
        examples_df = write_and_reread(sample_df, f"{temp_dir}/examples")
        terms = _select_candidate_terms(examples_df, max_terms)
        features = _extract_features(
            examples_df, Lexicon(dict.fromkeys(terms, 0.0), exceptions=exceptions)
        )
    weights, bias = _fit_logistic_regression(features, len(terms))
    return Lexicon(
        {term: weight for term, weight in zip(terms, weights.tolist()) if weight > 0},
        bias,
        exceptions,
    )


def _extract_words_and_stems(text: str) -> set[str]:
    words = set(fold(text).split())
    return words | {
        word[:length] + _STEM_WILDCARD
        for length in _STEM_LENGTHS
        for word in words
        if len(word) >= length
    }


def _select_candidate_terms(examples_df: DataFrame, max_terms: int) -> list[str]:
    def count_terms(table: pa.Table) -> dict:
        doc_freq, toxic_doc_freq = Counter(), Counter()
        for text, label in zip(table["text"].to_pylist(), table["label"].to_pylist()):
            doc_freq.update(terms := _extract_words_and_stems(text))
            toxic_doc_freq.update(terms if label else ())
        toxic_column = [toxic_doc_freq.get(term, 0) for term in doc_freq]
        return {
            "term": list(doc_freq),
            "toxic": toxic_column,
            "examples": list(doc_freq.values()),
        }

    counts = map_texts(examples_df, count_terms, _TERM_COUNTS_SCHEMA).groupBy("term")
    counts = counts.agg(
        F.sum("toxic").alias("toxic"), F.sum("examples").alias("examples")
    )
    candidates_df = counts.filter(
        f"toxic >= {_MIN_TOXIC_EXAMPLES} AND toxic >= {_MIN_TOXIC_SHARE} * examples"
    )
    toxic_counts = dict(
        candidates_df.orderBy(F.expr("toxic * toxic / examples").desc(), "term")
        .drop("examples")
        .take(max_terms)
    )
    return _drop_redundant_stems(toxic_counts)


def _drop_redundant_stems(toxic_counts: Mapping[str, int]) -> list[str]:
    """Drop stems with no more toxic examples than a longer term, e.g. ``worth*`` if only seen in ``worthless``."""
    term_stem_pairs = (
        (term, term[:length] + _STEM_WILDCARD)
        for term in toxic_counts
        for length in _STEM_LENGTHS
    )
    redundant_stems = {
        stem
        for term, stem in term_stem_pairs
        if stem != term and toxic_counts.get(stem) == toxic_counts[term]
    }
    return [term for term in toxic_counts if term not in redundant_stems]


def _extract_features(examples_df: DataFrame, lexicon: Lexicon) -> pa.Table:
    """Return each example's label, the indices of its matched terms, and their length-normalised counts."""
    term_to_index = {term: index for index, term in enumerate(lexicon.weights)}

    def build_features(table: pa.Table) -> dict:
        matches = [lexicon.match(text) for text in table["text"].to_pylist()]
        return {
            "label": table["label"],
            "terms": [
                [term_to_index[term] for term in counts] for counts, _ in matches
            ],
            "values": [
                [count * length_norm for count in counts.values()]
                for counts, length_norm in matches
            ],
        }

    return map_texts(examples_df, build_features, _FEATURES_SCHEMA).toArrow()


def _fit_logistic_regression(
    features: pa.Table, term_count: int
) -> tuple[np.ndarray, float]:
    """Minimise log loss plus an elastic-net penalty over non-negative weights, by accelerated projected gradient.

    A synthetic clean example with no terms keeps the bias finite and negative when there are no other examples.
    """
    matched_terms = combine_chunks(features["terms"])
    row_indices = np.repeat(
        np.arange(len(matched_terms)), matched_terms.value_lengths()
    )
    term_indices = matched_terms.flatten().to_numpy()
    values = combine_chunks(features["values"]).flatten().to_numpy()
    labels = np.append(features["label"].to_numpy(), 0.0)
    row_sums = 1 + np.bincount(row_indices, values, len(labels))
    curvature = (
        np.append(
            np.bincount(term_indices, values * row_sums[row_indices], term_count),
            row_sums.sum(),
        )
        / 4
        + _L2_PENALTY
    )
    lower_bounds = np.append(np.zeros(term_count), -np.inf)
    params = lookahead = np.zeros(term_count + 1)
    for step in range(_FIT_ITERATIONS):
        errors = (
            1
            + np.tanh(
                (
                    lookahead[-1]
                    + np.bincount(
                        row_indices, values * lookahead[term_indices], len(labels)
                    )
                )
                / 2
            )
        ) / 2 - labels
        weight_gradient = (
            np.bincount(term_indices, values * errors[row_indices], term_count)
            + _L1_PENALTY
            + _L2_PENALTY * lookahead[:-1]
        )
        previous_params = params
        params = np.maximum(
            lookahead - np.append(weight_gradient, errors.sum()) / curvature,
            lower_bounds,
        )
        lookahead = params + step / (step + 3) * (params - previous_params)
    return params[:-1], float(params[-1])
