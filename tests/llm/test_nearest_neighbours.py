"""Test vector search against a brute-force inner product search."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import as_multiset, make_df, with_clashing_columns
from tripmart.llm.hnsw import Graph
from tripmart.llm.nearest_neighbours import VectorIndex
from tripmart.llm.queries import nearest_vectors


def make_embeddings_df(spark, rows):
    return make_df(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float64()))


def brute_force(rows, query_ids, k):
    ids = np.array([vec_id for vec_id, _ in rows])
    vectors = np.array([vector for _, vector in rows])
    for query_id in query_ids:
        scores = np.cumsum(vectors * vectors[ids == query_id], axis=1)[:, -1]
        ranked_indices = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id]
        yield from (
            (query_id, rank, ids[i], scores[i])
            for rank, i in enumerate(ranked_indices[:k], 1)
        )


def recall(actual, expected):
    return (as_multiset(actual) & as_multiset(expected)).total() / len(expected)


@pytest.mark.parametrize(
    "shape", ["sphere", "uneven lengths", "dense cluster", "copies"]
)
def test_recall_across_multiple_shards_and_blocks(spark, tmp_path, shape):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 32))
    if shape in ("dense cluster", "copies"):
        vectors[::3] = vectors[0] + (shape == "dense cluster") * 0.02 * vectors[::3]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    if shape == "uneven lengths":
        vectors *= rng.lognormal(size=(3000, 1))
    rows = list(enumerate(vectors.tolist()))
    embeddings_df = make_embeddings_df(spark, rows)
    expected = list(brute_force(rows, range(0, 3000, 20), 20))
    VectorIndex.build(embeddings_df, str(tmp_path / "index"), shard_rows=1500)
    index = VectorIndex.open(spark, str(tmp_path / "index"))
    queries_df = embeddings_df.filter("vec_id % 20 = 0")
    assert recall(index.search(queries_df, 20, block_queries=100), expected) >= 0.95
    assert as_multiset(index.exact_search(queries_df, 20)) == as_multiset(expected)


def test_handles_edge_case_rows_ties_and_fewer_than_k_candidates(spark, tmp_path):
    valid_rows = [(0, [1.0, 0.0]), (7, [0.5, 1.0]), (3, [0.5, -1.0]), (-5, [0.5, 1.0])]
    valid_rows += [(9, [-1e60, 0.0]), (4, [1e-60, 0.0])]
    invalid_rows = [
        (20, None),
        (21, []),
        (22, [0.0, -0.0]),
        (23, [1.0, None]),
        (24, [math.nan, 1.0]),
    ]
    invalid_rows += [(25, [-math.inf, 1.0]), (None, [1.0, 1.0]), (30, [1.0, 2.0, 3.0])]
    embeddings_df = with_clashing_columns(
        make_embeddings_df(spark, valid_rows * 2 + invalid_rows)
    )
    index = VectorIndex.build(embeddings_df, str(tmp_path / "index"), shard_rows=5)
    assert as_multiset(index.search(embeddings_df, 20)) == as_multiset(
        brute_force(valid_rows, [row[0] for row in valid_rows], 20)
    )
    assert index.recall(embeddings_df, 3) == 1


def test_handles_empty_input(spark, tmp_path):
    empty_df = make_embeddings_df(spark, [])
    assert (
        VectorIndex.build(empty_df, str(tmp_path / "index")).search(empty_df, 5).count()
        == 0
    )


def test_graph_flat_serialization_round_trip():
    vectors = np.random.default_rng(2).normal(size=(300, 8))
    graph = Graph.build(vectors, degree=4, beam=16)
    restored = Graph.from_flat(vectors, *graph.flat(), degree=4)
    assert [len(layer) for layer in graph.layers] == [300, 75, 18, 4, 1]
    assert all(
        np.array_equal(*layer_pair)
        for layer_pair in zip(graph.layers, restored.layers, strict=True)
    )


def test_report_meets_recall_threshold(spark, data_dir):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in pq.read_table(f"{data_dir}/embeddings.parquet").to_pylist()
    ]
    expected = list(
        brute_force(rows, [vec_id for vec_id, _ in rows if vec_id % 20 == 0], 20)
    )
    report = nearest_vectors(spark, data_dir)
    assert report.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert recall(report, expected) >= 0.95
