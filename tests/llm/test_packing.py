"""Tests for sequence packing: lossless token ID round trips and optimal cut points."""

import os
import zlib
from collections import defaultdict
from itertools import accumulate, groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    as_multiset,
    make_df,
    edge_case_documents,
    random_text,
    with_clashing_columns,
)
from tripmart.llm.packing import (
    PackingRules,
    assemble_sequences,
    find_optimal_cuts,
    pack_documents,
)
from tripmart.llm.queries import packed_pieces
from tripmart.llm.token_ids import Encoder

WORDS, BYTES = (
    os.path.join(os.environ["TOKENIZER_DIR"], name)
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json")
)


def get_token_ids(piece):
    return np.frombuffer(piece.ids, "<u4").tolist()


def random_sentences(seed, count):
    return " ".join(f"{random_text(seed * 100 + n, 1 + n % 4)}." for n in range(count))


@pytest.mark.parametrize("path", [WORDS, BYTES])
def test_packed_sequences_round_trip_all_documents_in_order(spark, path):
    rows = [
        (n, random_sentences(n, n % 30)) for n in range(60, 0, -1)
    ] + edge_case_documents()
    rows += [(70, "It's <|endoftext|>ΟΔΟΣ ́é 'll 1.5\x1c\x85\n\n")]
    rules = PackingRules(sequence_tokens=256)
    tokenizer = Tokenizer.from_file(path)
    packed_df = pack_documents(
        with_clashing_columns(make_df(spark, rows)), path, rules, stretch_bytes=5000
    )
    pieces = sorted(
        packed_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )

    documents = []
    for piece in pieces:
        if piece.start == 0:
            documents.append((piece.doc_id, piece.doc_tokens, []))
        doc_id, _, ids = documents[-1]
        assert (piece.doc_id, piece.start, piece.length) == (
            doc_id,
            len(ids),
            len(get_token_ids(piece)),
        )
        ids.extend(get_token_ids(piece))
    expected = [
        (doc_id, (*tokenizer.encode(text or "", add_special_tokens=False).ids, 1))
        for doc_id, text in rows
    ]
    assert as_multiset(
        (doc_id, tuple(ids)) for doc_id, _, ids in documents
    ) == as_multiset(expected)
    assert all(count == len(ids) for _, count, ids in documents)
    assert [doc[0] for doc in documents] == sorted(
        (row[0] for row in rows), key=lambda i: (i is None, i or 0)
    )

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for sequence_id, parts in groupby(pieces, lambda piece: piece.sequence_id):
        parts = list(parts)
        *offsets, size = accumulate((part.length for part in parts), initial=0)
        assert (
            offsets == [part.offset for part in parts]
            and parts[0].sequence_tokens == size <= 256
        )
        assert sequences[sequence_id].ids == b"".join(part.ids for part in parts)


def test_prose_is_cut_at_sentence_boundaries_regardless_of_partitioning(spark):
    rows = [(n, random_sentences(n, 90)) for n in range(30)]
    rules = PackingRules(sequence_tokens=256)
    baseline, repartitioned = (
        pack_documents(
            make_df(spark, rows, n), WORDS, rules, stretch_bytes=9000
        ).collect()
        for n in (1, 5)
    )
    assert as_multiset(baseline) == as_multiset(repartitioned)
    assert {get_token_ids(piece)[-1] for piece in baseline} == {
        Tokenizer.from_file(WORDS).token_to_id(".</w>"),
        rules.end_id,
    }


@pytest.mark.parametrize(("path", "ends"), [(WORDS, [3, 8]), (BYTES, [3, 9])])
def test_sentences_end_at_punctuation_and_line_breaks(path, ends):
    stream = Encoder(Path(path).read_text()).encode(
        pa.array(["One two. It costs 1.5\nDone.", ""]), end_id=1
    )
    assert stream.sentence_ends.tolist() == ends


@given(
    st.lists(st.tuples(st.integers(1, 12), st.integers(0, 15)), min_size=1, max_size=40)
)
@settings(deadline=None)
def test_find_optimal_cuts_minimises_cost(steps):
    positions = list(accumulate((gap for gap, _ in steps), initial=0))
    penalties = [0, *(penalty for _, penalty in steps)]

    def segment_cost(start, end):
        return (
            12 - (end - start) + penalties[positions.index(end)]
            if end - start <= 12
            else float("inf")
        )

    min_costs = {0: 0}
    for position in positions[1:]:
        min_costs[position] = min(
            cost + segment_cost(start, position) for start, cost in min_costs.items()
        )
    cuts = find_optimal_cuts(positions, penalties, 12)
    assert (
        cuts[0],
        cuts[-1],
        sum(segment_cost(*bounds) for bounds in pairwise(cuts)),
    ) == (0, positions[-1], min_costs[positions[-1]])


def test_empty_input(spark):
    assert pack_documents(make_df(spark, []), WORDS).count() == 0


def test_report_covers_all_tokens_with_low_padding(spark, data_dir):
    tokenizer = Tokenizer.from_file(WORDS)
    pieces = packed_pieces(spark, data_dir).collect()
    pieces_by_doc = defaultdict(list)
    for piece in sorted(pieces):
        pieces_by_doc[piece.doc_id].append(piece)
    for doc in pq.read_table(f"{data_dir}/documents.parquet").to_pylist():
        ids = np.array(
            [*tokenizer.encode(doc["text"], add_special_tokens=False).ids, 1], "<u4"
        )
        doc_pieces = pieces_by_doc[doc["doc_id"]]
        assert list(accumulate((piece.length for piece in doc_pieces), initial=0)) == [
            *(p.start for p in doc_pieces),
            len(ids),
        ]
        assert all(
            piece.ids_crc32 == zlib.crc32(ids[piece.start :][: piece.length])
            for piece in doc_pieces
        )
    assert sum(piece.length for piece in pieces) > 0.98 * 2048 * len(
        {piece.sequence_id for piece in pieces}
    )
