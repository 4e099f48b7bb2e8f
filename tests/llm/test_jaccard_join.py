"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_matches_sql
from tests.llm.corpora import (
    CLASHING_NAMES,
    as_multiset,
    replace_random_words,
    make_df,
    edge_case_documents,
    random_text,
    with_clashing_columns,
)
from tripmart.llm.divide_skip import InvertedIndex
from tripmart.llm.jaccard_join import JaccardJoin
from tripmart.llm.queries import SIMILAR_DOCUMENTS_SQL, similar_documents


def shingles(text, length):
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    return frozenset(
        tuple(words[i : i + length])
        for i in range(max(len(words) - length, 0) + 1)
        if words
    )


def brute_force(rows, length, threshold):
    """Return the expected groups and pairs."""
    shingle_sets, components, edges = (
        [shingles(text, length) for _, text in rows],
        list(range(len(rows))),
        [],
    )
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if (
            overlap
            and (
                similarity := Fraction(
                    overlap, len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
                )
            )
            >= threshold
        ):
            edges.append((i, j, float(similarity)))
            components = [
                components[i] if label == components[j] else label
                for label in components
            ]

    def get_min_doc_id(row_index, labels):
        member_ids = [
            rows[j][0] for j in range(len(rows)) if labels[j] == labels[row_index]
        ]
        return (
            min((doc_id for doc_id in member_ids if doc_id is not None), default=None)
            if shingle_sets[row_index]
            else rows[row_index][0]
        )

    set_ids = [get_min_doc_id(i, shingle_sets) for i in range(len(rows))]
    groups = [
        (rows[i][0], len(shingle_sets[i]), get_min_doc_id(i, components), set_ids[i])
        for i in range(len(rows))
    ]
    return groups, {
        (*sorted((set_ids[a], set_ids[b])), similarity)
        for a, b, similarity in edges
        if shingle_sets[a] != shingle_sets[b]
    }


def brute_force_link_counts(rows, length, threshold):
    shingle_sets = [shingles(text, length) for _, text in rows]
    return [
        (
            doc_id,
            (
                sum(
                    len(left & right) >= threshold * len(left | right)
                    for right in shingle_sets
                )
                - 1
                if left
                else 0
            ),
        )
        for (doc_id, _), left in zip(rows, shingle_sets)
    ]


def make_near_duplicate_corpus():
    """Build a corpus of variants near the threshold, a long transitive chain, excerpts, and small-vocabulary texts."""
    article = random_text(1, 150)
    chain_words = random_text(2, 260).split()
    texts = [replace_random_words(article, n, n % 6) for n in range(60)] + [
        article.title().replace("É", "é")
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 160, 5)]
    texts += [" ".join(article.split()[:num_words]) for num_words in range(100, 150, 4)]
    texts += [random_text(n, 40, vocabulary=2) for n in range(25)] + [
        "a b",
        "A\nB",
        "a b c",
        "É",
        "é",
    ]
    return (
        list(zip(random.Random(0).sample(range(1000), len(texts)), texts))
        + edge_case_documents()
    )


@pytest.mark.parametrize(
    ("length", "threshold", "block_sets"),
    [(4, "0.85", 5), (5, "0.8", 128), (1, "0.5", 16)],
)
def test_matches_brute_force(spark, many_tasks, length, threshold, block_sets):
    rows = make_near_duplicate_corpus()
    expected_groups, expected_pairs = brute_force(rows, length, Fraction(threshold))
    docs = with_clashing_columns(make_df(spark, rows))
    join = JaccardJoin(docs, length, float(threshold), block_sets, shard_bytes=9000)
    assert as_multiset(join.groups()) == as_multiset(expected_groups)
    assert as_multiset(join.pairs()) == as_multiset(expected_pairs)
    assert as_multiset(join.link_counts()) == as_multiset(
        brute_force_link_counts(rows, length, Fraction(threshold))
    )


def test_groups_near_duplicates_with_insertions_and_deletions(spark):
    rng, rows = random.Random(4), []
    for doc_id in range(500):
        words = random_text(6, 80).split()
        for _ in range(rng.randint(1, 5)):
            position = rng.randrange(len(words))
            words[position : position + rng.randint(0, 2)] = rng.choices(
                ["a", "b"], k=rng.randint(0, 2)
            )
        rows.append((doc_id, " ".join(words)))
    expected_groups, _ = brute_force(rows, 4, Fraction("0.85"))
    assert as_multiset(
        JaccardJoin(make_df(spark, rows), 4, 0.85, block_sets=16).groups()
    ) == as_multiset(expected_groups)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    words = random_text(5, 104).split()
    at_threshold = " ".join(words[:84])
    below_threshold = " ".join(words[21:])
    rows = [
        (7, " ".join(words)),
        (3, at_threshold),
        (3, at_threshold),
        (None, at_threshold),
    ]
    rows += [(9, below_threshold), (1, None), (2, "")]
    docs = with_clashing_columns(make_df(spark, rows))
    deduped_df = JaccardJoin(docs).kept_documents()
    assert deduped_df.dtypes == docs.dtypes
    assert as_multiset(deduped_df) == as_multiset(
        (*row, *CLASHING_NAMES)
        for row in [(3, at_threshold), (9, below_threshold), (1, None), (2, "")]
    )


def test_handles_empty_input(spark):
    join = JaccardJoin(make_df(spark, []))
    assert (
        join.groups().count()
        == join.kept_documents().count()
        == join.pairs().count()
        == 0
    )
    assert join.link_counts().isEmpty()


@given(
    st.lists(st.frozensets(st.integers(0, 14), min_size=1), min_size=1, max_size=25),
    st.integers(1, 8),
)
@settings(deadline=None)
def test_divide_skip_finds_all_sets_meeting_min_overlap(token_sets, min_overlap):
    offsets = np.cumsum([0, *map(len, token_sets)])
    index = InvertedIndex(
        np.array([token for tokens in token_sets for token in tokens]),
        offsets,
        np.ones(len(token_sets), bool),
    )
    overlaps = [(i, len(token_sets[0] & tokens)) for i, tokens in enumerate(token_sets)]
    assert list(index.search(0, range(len(token_sets)), min_overlap, int)) == [
        hit for hit in overlaps if hit[1] >= min_overlap
    ]


def test_report_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        similar_documents(spark, data_dir), SIMILAR_DOCUMENTS_SQL, data_dir
    )
