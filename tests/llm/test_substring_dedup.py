"""Tests for substring deduplication against a brute-force reference that enumerates every window."""

import math
import re
from collections import Counter

import pytest

from tests.comparison import assert_matches_sql
from tests.llm.corpora import (
    as_multiset,
    replace_random_words,
    make_df,
    edge_case_documents,
    random_text,
    with_clashing_columns,
)
from tripmart.llm.queries import REPEATED_PASSAGES_SQL, repeated_passages
from tripmart.llm.substring_dedup import remove_repeated_passages


def split(text):
    return tuple(re.findall(r"[^ \t-\r]+", text or ""))


def windows(words, length):
    return [words[start : start + length] for start in range(len(words) - length + 1)]


def brute_force(rows, length):
    docs = [
        (math.inf if doc_id is None else doc_id, split(text)) for doc_id, text in rows
    ]
    first_seen = {}
    for rank, words in docs:
        for start, window in enumerate(windows(words, length)):
            first_seen[window] = min(
                first_seen.get(window, (rank, start)), (rank, start)
            )
    longest_repeats, window_size, candidates = [0] * len(docs), length, range(len(docs))
    while candidates:
        counts = Counter(
            window for i in candidates for window in windows(docs[i][1], window_size)
        )
        candidates = [
            i
            for i in candidates
            if any(counts[window] > 1 for window in windows(docs[i][1], window_size))
        ]
        for i in candidates:
            longest_repeats[i] = window_size
        window_size *= 2
    for (doc_id, _), (rank, words), longest_repeat in zip(rows, docs, longest_repeats):
        repeat_starts = [
            start
            for start, window in enumerate(windows(words, length))
            if first_seen[window] < (rank, start)
        ]
        removed = {
            start + offset for start in repeat_starts for offset in range(length)
        }
        yield doc_id, len(words), len(removed), longest_repeat, tuple(
            w for pos, w in enumerate(words) if pos not in removed
        )


@pytest.mark.parametrize(
    ("length", "seed", "shard_bytes"), [(20, 10, 1500), (7, 2, 1 << 20), (3, 10, 4000)]
)
def test_matches_brute_force(spark, many_tasks, length, seed, shard_bytes):
    article = random_text(1, 90)
    notice = random_text(2, length)
    rows = [(50 - n, replace_random_words(article, n, n % 4)) for n in range(10)]
    rows += [
        (100 + n, f"{random_text(n + 10, n * 3)}\n{notice}\t{random_text(n + 30, 9)}")
        for n in range(8)
    ]
    rows += [
        (200, "over " * 70),
        (201, f"{random_text(3, 31)} " * 3),
        (202, notice.upper()),
        (203, notice.partition(" ")[2]),
    ]
    rows += [
        (300 + n, random_text(n + 50, 60, vocabulary=2)) for n in range(8)
    ] + edge_case_documents()
    deduped = remove_repeated_passages(
        with_clashing_columns(make_df(spark, rows)), length, seed, shard_bytes
    ).collect()
    actual = [
        (r.doc_id, r.n_words, r.n_removed, r.longest_repeat, split(r.text))
        for r in deduped
    ]
    assert as_multiset(actual) == as_multiset(brute_force(rows, length))


def test_preserves_whitespace_outside_removed_spans(spark):
    docs = make_df(spark, [(2, "Été:\n\ta b  c\nend."), (1, "a b c")])
    deduped_row = (
        remove_repeated_passages(docs, window_words=3).filter("doc_id = 2").first()
    )
    assert deduped_row.text == "Été:\n\t\nend."
    assert [tuple(span) for span in deduped_row.removed] == [(1, 3, 8, 14)]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_input_and_null_text(spark, rows):
    deduped_df = remove_repeated_passages(make_df(spark, rows)).select(
        "doc_id", "text", "n_words", "n_removed"
    )
    assert as_multiset(deduped_df) == as_multiset(
        (doc_id, "", 0, 0) for doc_id, _ in rows
    )


def test_report_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        repeated_passages(spark, data_dir).drop("longest_repeat"),
        REPEATED_PASSAGES_SQL,
        data_dir,
    )
