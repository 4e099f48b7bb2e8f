"""Tests for word tokenization, n-gram fingerprints and Arrow batch rechunking."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tripmart.llm.tasks import rechunk_batches
from tripmart.llm.words import TokenizedTexts

PARTS = st.sampled_from(
    ["a", "b", "\x00", "é", " ", " ", "\t", "\r\n", "longer_than_eight", "w" * 40]
)
TEXTS = st.lists(st.none() | st.lists(PARTS, max_size=20).map("".join), max_size=6)


@given(TEXTS, st.integers(1, 3))
@settings(deadline=None)
def test_fingerprints_are_equal_iff_ngrams_are_equal(texts, length):
    word_lists = [re.findall(r"[^ \t-\r]+", text or "") for text in texts]
    ngrams = [
        tuple(words[start : start + length])
        for words in word_lists
        for start in range(len(words) - length + 1)
    ]
    tokenized = TokenizedTexts(pa.array(["skipped", *texts], pa.string())[1:])
    fingerprints = tokenized.fingerprints(
        tokenized.window_starts(length), length
    ).tolist()
    assert tokenized.counts.tolist() == [len(words) for words in word_lists]
    assert (
        len(set(zip(ngrams, fingerprints, strict=True)))
        == len(set(ngrams))
        == len(set(fingerprints))
    )


def test_rechunking_is_independent_of_input_batch_size():
    table = pa.table(
        {"text": [None, "", *("x" * size for size in (10, 900, 5, 5, 300, 40, 40, 40))]}
    )
    chunk_sizes = [
        [len(chunk) for chunk in rechunk_batches(table.to_batches(batch_size), 250)]
        for batch_size in (1, 3, 100)
    ]
    assert (
        chunk_sizes[0] == chunk_sizes[1] == chunk_sizes[2]
        and sum(chunk_sizes[0]) == len(table)
        and len(chunk_sizes[0]) > 2
    )
