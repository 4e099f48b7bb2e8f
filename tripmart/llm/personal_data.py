"""Remove personal data, and the terms that would give it away (C-sanitisation; Sánchez and Batet, 2016).

Masking an address is of little use if a rare surname beside it stays. How much a term tells about a protected entity is
their pointwise mutual information, estimated from how often they occur together in the corpus. Divided by the entity's
own information content, that is the term's disclosure: 1 if it always points to the entity, 0 if it tells nothing.
A term above the threshold is replaced by its most specific generalisation that is below it, or else removed.
"""

import re
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.arrays import to_list_array, sizes_to_offsets, run_starts
from tripmart.llm.documents import select_id_and_text
from tripmart.llm.identifiers import KINDS, Mention, find_identifiers
from tripmart.llm.tasks import (
    map_arrow_partitions,
    map_texts,
    rechunk_batches,
    to_spark_schema,
)
from tripmart.operators.bloom import BLOOM_BIT_SHIFTS, BLOOM_WORDS, build_bloom_words
from tripmart.scratch import materialize, temporary_folder, write_and_reread

SPAN_KINDS = (*KINDS, "protected", "generalised", "removed")

_TERM = re.compile(r"\w+")

_SPARK_HASH_SEED = 42

# Per-task limits: bytes of text per vocabulary batch, and term counts buffered before a flush.
_VOCABULARY_BYTES = 6 << 20
_MAX_BUFFERED_TERMS = 1_000_000

_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_SANITISED_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "spans": _SPANS_TYPE}
)
_SCREENED_SCHEMA = _SANITISED_SCHEMA.append(pa.field("suspects", pa.list_(pa.string())))
_CONTEXTS_SCHEMA = pa.schema(
    {
        "entities": pa.list_(pa.binary()),
        "wording": pa.binary(),
        "terms": pa.list_(pa.string()),
    }
)
_TERM_COUNTS_SCHEMA = pa.schema({"term": pa.string(), "documents": pa.int64()})


@dataclass(frozen=True)
class PrivacyPolicy:
    """The entities to protect and the maximum allowed disclosure score.

    Direct identifiers and the lower-case words in ``protected_terms`` are always protected. A term co-occurs with an
    entity if both appear in the same text. Its generalisations are its ancestors in ``broader_terms``, a small
    lower-case taxonomy. Any other term longer than ``stem_letters`` is truncated to that length, as in ``902*``.

    ``smoothing`` discounts pairs seen in only one distinct set of terms. Counts can't distinguish a rare name from any
    other word unique to an entity's only text, so by default both are redacted in corpora of more than about 100 rows.
    """

    max_disclosure: float = 0.98
    protected_terms: frozenset[str] = frozenset()
    broader_terms: Mapping[str, str] = field(default_factory=dict)
    stem_letters: int = 3
    smoothing: float = 0.1

    def generalisations(self, term: str) -> list[str]:
        """Return the candidate replacements for a term, most specific first."""
        if term not in self.broader_terms:
            return (
                [f"{term[: self.stem_letters]}*"]
                if len(term) > self.stem_letters
                else []
            )
        chain = [term]
        while (
            chain[-1] in self.broader_terms
            and self.broader_terms[chain[-1]] not in chain
        ):
            chain.append(self.broader_terms[chain[-1]])
        return chain[1:]


class _ParsedText:
    """A text with its protected entity ``mentions``. ``rest`` is the text with those mentions blanked out."""

    def __init__(self, text: str, policy: PrivacyPolicy):
        self.text, self._policy = text, policy
        self.mentions = find_identifiers(text)
        self.rest = _replace_spans(
            text, [(m.start, m.end, None) for m in self.mentions]
        )
        if policy.protected_terms:
            protected_mentions = [
                Mention("protected", *term)
                for term in self._terms()
                if term[2] in policy.protected_terms
            ]
            self.mentions += protected_mentions
            self.rest = _replace_spans(
                self.rest, [(m.start, m.end, None) for m in protected_mentions]
            )

    def vocabulary(self) -> list[str]:
        """Return the sorted, distinct terms outside the mentions, including their generalisations."""
        terms = set(map(str.lower, _TERM.findall(self.rest)))
        return sorted(terms.union(*map(self._policy.generalisations, terms)))

    def sanitised(
        self, risky_terms: Collection[str]
    ) -> tuple[str, list[tuple[str, int, int]]]:
        """Redact mentions and ``risky_terms``, and return the resulting text and the changed spans."""
        edits = [(m.kind, m.start, m.end, f"[{m.kind.upper()}]") for m in self.mentions]
        for start, end, term in self._terms() if risky_terms else ():
            if term in risky_terms:
                safe_term = next(
                    (
                        candidate
                        for candidate in self._policy.generalisations(term)
                        if candidate not in risky_terms
                    ),
                    None,
                )
                edits.append(
                    (
                        "generalised" if safe_term else "removed",
                        start,
                        end,
                        safe_term or "[REMOVED]",
                    )
                )
        edits.sort(key=lambda edit: SPAN_KINDS.index(edit[0]))
        return _replace_spans(self.text, [edit[1:] for edit in edits]), [
            edit[:3] for edit in edits
        ]

    def _terms(self) -> list[tuple[int, int, str]]:
        return [
            (*match.span(), match[0].lower()) for match in _TERM.finditer(self.rest)
        ]


def _replace_spans(text: str, edits: list[tuple[int, int, str | None]]) -> str:
    """Replace spans, which may overlap. A replacement of None fills the span with spaces, preserving its length."""
    parts, position = [], 0
    for start, end, replacement in sorted(edits, key=lambda edit: (edit[0], -edit[1])):
        if end > position:
            parts += [
                text[position:start],
                (
                    " " * (end - max(start, position))
                    if replacement is None
                    else replacement
                ),
            ]
            position = end
    return "".join([*parts, text[position:]])


def compute_term_disclosures(
    docs: DataFrame, policy: PrivacyPolicy = PrivacyPolicy(), above: float = -np.inf
) -> DataFrame:
    """Return each ``term`` that co-occurs with a protected entity, with its maximum ``disclosure`` across entities.

    Probabilities are fractions of all rows. A pair seen in only one ``wording`` (distinct set of terms) may be a
    coincidence, so its estimate is smoothed by adding ``policy.smoothing`` pseudo-rows that contain the term and
    mention the entity at the corpus-wide rate. An entity that appears in every row has no information to disclose.

    Only scores greater than ``above`` are returned. Pairs whose term is too frequent to exceed that threshold even at
    maximum overlap are pruned before aggregation, which does not affect the result.
    """
    texts = select_id_and_text(docs).select("text")

    def extract_contexts(table: pa.Table) -> dict:
        texts_with_mentions = [
            text
            for text in (
                _ParsedText(text, policy) for text in table["text"].to_pylist()
            )
            if text.mentions
        ]
        vocabularies = [text.vocabulary() for text in texts_with_mentions]
        return {
            "entities": [
                sorted(
                    {xxhash.xxh3_128_digest(m.entity.encode()) for m in text.mentions}
                )
                for text in texts_with_mentions
            ],
            "wording": [
                xxhash.xxh3_128_digest("\n".join(terms).encode())
                for terms in vocabularies
            ],
            "terms": vocabularies,
        }

    entity_prob = F.col("with_entity") / texts.count()

    def disclosure_score(conditional_prob: Column) -> Column:
        return 1 + F.try_divide(F.log(conditional_prob), -F.log(entity_prob))

    with temporary_folder(docs.sparkSession, "contexts") as temp_dir:
        contexts = write_and_reread(
            map_texts(texts, extract_contexts, _CONTEXTS_SCHEMA), f"{temp_dir}/contexts"
        )
        terms = contexts.dropDuplicates(["wording"]).selectExpr(
            "wording", "explode(terms) AS term"
        )
        # Materialize the join inputs so that Spark can split partitions skewed by a frequent entity or term.
        terms = write_and_reread(terms, f"{temp_dir}/terms")
        frequencies = write_and_reread(
            _document_frequencies(texts, _TermBloomFilter(terms), policy),
            f"{temp_dir}/frequencies",
        )
        pairs = terms.join(frequencies, "term").join(
            _aggregate_mentions(contexts, temp_dir), "wording"
        )
        pairs = pairs.filter(
            disclosure_score(F.least("with_entity", "with_term") / F.col("with_term"))
            > above
        )
        pairs = pairs.groupBy("entity", "term", "with_entity", "with_term")
        pairs = pairs.agg(
            F.sum("copies").alias("together"), F.count("*").alias("wordings")
        )
        pseudocount = F.when(F.col("wordings") == 1, policy.smoothing).otherwise(0.0)
        smoothed_prob = (F.col("together") + pseudocount * entity_prob) / (
            F.col("with_term") + pseudocount
        )
        max_disclosures = pairs.groupBy("term").agg(
            F.max(disclosure_score(smoothed_prob)).alias("disclosure")
        )
        return materialize(
            max_disclosures.filter(F.col("disclosure") > above), "disclosures"
        )


def _aggregate_mentions(contexts: DataFrame, temp_dir: str) -> DataFrame:
    """Count rows per ``entity`` and ``wording`` as ``copies``, and per ``entity`` as ``with_entity``.

    Entities with identical counts per wording have identical disclosure scores, so only one representative is kept.
    This avoids a cross product of addresses and terms when a document contains a long address list.
    """
    mentions = contexts.selectExpr("explode(entities) AS entity", "wording").groupBy(
        "entity", "wording"
    )
    mentions = write_and_reread(
        mentions.agg(F.count("*").alias("copies")), f"{temp_dir}/mentions"
    )
    signature = F.expr(
        "struct(bit_xor(xxhash64(0, wording, copies)), bit_xor(xxhash64(1, wording, copies))) AS places"
    )
    entities = mentions.groupBy("entity").agg(
        F.sum("copies").alias("with_entity"), signature
    )
    entities = (
        entities.groupBy("with_entity", "places")
        .agg(F.min("entity").alias("entity"))
        .drop("places")
    )
    return mentions.join(write_and_reread(entities, f"{temp_dir}/entities"), "entity")


def sanitise(docs: DataFrame, policy: PrivacyPolicy = PrivacyPolicy()) -> DataFrame:
    """Return ``doc_id``, the sanitised ``text`` and the changed ``spans`` for each row.

    Identifiers are replaced by a placeholder such as ``[EMAIL]``. Terms above the policy's disclosure threshold are
    generalised or removed in every document, even those that don't mention the entity. Each span has a ``kind``, and
    ``start`` and ``end`` code point offsets into the original text. Spans are sorted by ``SPAN_KINDS`` and then start,
    and identifiers of different kinds may overlap.

    Texts are processed in full, and null text is treated as empty. Null ids and duplicate rows are preserved, and
    identical texts produce identical results. Empty input returns no rows.
    """
    risky_terms = compute_term_disclosures(
        docs, policy, above=policy.max_disclosure
    ).select("term")
    bloom_filter = _TermBloomFilter(risky_terms)

    def prefilter_batch(table: pa.Table) -> dict:
        """Sanitise the texts with no Bloom filter matches, and list the candidate terms for the others."""
        texts = [_ParsedText(text, policy) for text in table["text"].to_pylist()]
        row_indices, terms = bloom_filter.find(texts, policy)
        candidates = to_list_array(
            terms, np.searchsorted(row_indices, np.arange(len(texts) + 1))
        ).to_pylist()
        results = [
            (text.text, None) if matches else text.sanitised(())
            for text, matches in zip(texts, candidates)
        ]
        return dict(
            zip(("text", "spans"), map(list, zip(*results))),
            doc_id=table["doc_id"],
            suspects=candidates,
        )

    def sanitise_batch(table: pa.Table) -> dict:
        rows = zip(table["text"].to_pylist(), table["terms"].to_pylist())
        results = [
            _ParsedText(text, policy).sanitised(set(terms or ()))
            for text, terms in rows
        ]
        return dict(
            zip(("text", "spans"), map(list, zip(*results))), doc_id=table["doc_id"]
        )

    screened = map_texts(
        select_id_and_text(docs), prefilter_batch, _SCREENED_SCHEMA, _VOCABULARY_BYTES
    )
    screened = materialize(
        screened.withColumn("row_id", F.monotonically_increasing_id()),
        "screened-texts",
        "zstd",
    )
    pending = screened.filter("size(suspects) > 0")
    confirmed_terms = pending.selectExpr("row_id", "explode(suspects) AS term").join(
        risky_terms, "term"
    )
    confirmed_terms = confirmed_terms.groupBy("row_id").agg(
        F.collect_list("term").alias("terms")
    )
    pending_with_terms = pending.join(confirmed_terms, "row_id", "left").select(
        "doc_id", "text", "terms"
    )
    return (
        screened.filter("size(suspects) = 0")
        .select(*_SANITISED_SCHEMA.names)
        .union(map_texts(pending_with_terms, sanitise_batch, _SANITISED_SCHEMA))
    )


class _TermBloomFilter:
    """An 8 MB broadcast Bloom filter on a ``term`` column. False positives only add work to the exact join."""

    def __init__(self, terms: DataFrame):
        nonzero_words = build_bloom_words(terms.select(F.xxhash64("term"))).toArrow()
        bitset = np.zeros(BLOOM_WORDS, np.int64)
        bitset[nonzero_words.column(0).to_numpy()] = nonzero_words.column(1).to_numpy()
        self._words: Broadcast = terms.sparkSession.sparkContext.broadcast(bitset)

    def find(
        self, texts: Sequence[_ParsedText], policy: PrivacyPolicy
    ) -> tuple[np.ndarray, pa.Array]:
        """Return the distinct (text index, term or generalisation) pairs that match the filter, sorted by text index.

        Words are dictionary-encoded so that each distinct word in the batch is tokenized only once.
        """
        words = pc.ascii_split_whitespace(
            pa.array([text.rest for text in texts], pa.string())
        )
        encoded_words = words.flatten().dictionary_encode()
        terms = []
        offsets = [0]
        for word in encoded_words.dictionary.to_numpy(zero_copy_only=False):
            for term in map(str.lower, _TERM.findall(word)):
                terms += (term, *policy.generalisations(term))
            offsets.append(len(terms))
        encoded_terms = pa.array(terms, pa.string()).dictionary_encode()
        term_ids = encoded_terms.indices.to_numpy()
        match_mask = self._passes(
            encoded_terms.dictionary.to_numpy(zero_copy_only=False)
        )[term_ids]
        matches_by_word = to_list_array(
            term_ids[match_mask], sizes_to_offsets(match_mask)[offsets]
        ).take(encoded_words.indices)
        row_indices = pc.list_parent_indices(words).to_numpy()[
            pc.list_parent_indices(matches_by_word).to_numpy()
        ]
        pairs = np.sort(row_indices << 32 | matches_by_word.flatten().to_numpy())
        pairs = pairs[run_starts(pairs)]
        return pairs >> 32, encoded_terms.dictionary.take(pairs.astype(np.int32))

    def _passes(self, terms: Iterable[str]) -> np.ndarray:
        hashes = np.array(
            [xxhash.xxh64_intdigest(term.encode(), _SPARK_HASH_SEED) for term in terms],
            np.uint64,
        )
        bloom_words = self._words.value.view(np.uint64)[hashes % BLOOM_WORDS]
        return np.all(
            [bloom_words >> (hashes >> shift & 63) & 1 for shift in BLOOM_BIT_SHIFTS],
            axis=0,
        )


def _document_frequencies(
    texts: DataFrame, bloom_filter: _TermBloomFilter, policy: PrivacyPolicy
) -> DataFrame:
    """Return the corpus-wide document frequency (``with_term``) of each ``term`` that matches ``bloom_filter``."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        counts = _TERM_COUNTS_SCHEMA.empty_table()
        for table in rechunk_batches(batches, _VOCABULARY_BYTES):
            _, terms = bloom_filter.find(
                [_ParsedText(text, policy) for text in table["text"].to_pylist()],
                policy,
            )
            combined = pa.concat_tables(
                [
                    counts,
                    pa.table(
                        [terms, np.ones(len(terms), np.int64)],
                        schema=_TERM_COUNTS_SCHEMA,
                    ),
                ]
            )
            counts = combined.group_by("term", use_threads=False).aggregate(
                [("documents", "sum")]
            )
            counts = counts.rename_columns(_TERM_COUNTS_SCHEMA.names)
            if len(counts) > _MAX_BUFFERED_TERMS:
                yield counts
                counts = _TERM_COUNTS_SCHEMA.empty_table()
        yield counts

    partial_counts = map_arrow_partitions(
        texts, count_terms, to_spark_schema(_TERM_COUNTS_SCHEMA)
    )
    return partial_counts.groupBy("term").agg(F.sum("documents").alias("with_term"))
