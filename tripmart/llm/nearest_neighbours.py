"""Approximate maximum inner product search, using one HNSW graph per shard of vectors.

Vectors are hash-partitioned into shards, so dense clusters and heavily duplicated vectors are spread across all shards.
Each query block searches every shard, and the per-shard top-k results are merged.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.llm.arrays import (
    to_list_array,
    to_matrix,
    sizes_to_offsets,
    combine_chunks,
    matrix_to_list_array,
    concat_ranges,
    run_starts,
)
from tripmart.llm.documents import alias_extra_columns
from tripmart.llm.hnsw import EMPTY_SLOT, Graph
from tripmart.llm.tasks import ship_library, to_spark_schema
from tripmart.operators.skew import lookup_join
from tripmart.scratch import materialize, write_and_reread

SHARD_ROWS = 16_384
BLOCK_QUERIES = 32_768

_QUERY_BATCH_SIZE = 256

_NODES_SCHEMA = pa.schema(
    {
        "dimensions": pa.int32(),
        "shard": pa.int32(),
        "node": pa.int32(),
        "vec_ids": pa.list_(pa.int64()),
        "vector": pa.list_(pa.float64()),
        "degree": pa.int32(),
        "neighbours": pa.list_(pa.int32()),
    }
)
_RESULTS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id``, ``vector`` and ``dimensions`` for rows with an id and a finite, non-zero ``embedding``."""
    df = alias_extra_columns(embeddings, "vec_id", "embedding")
    df = df.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS vector"
    )
    is_finite = "forall(vector, x -> coalesce(abs(x) < double('inf'), false))"
    valid_df = df.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    )
    return valid_df.withColumn("dimensions", F.size("vector"))


@dataclass(frozen=True)
class VectorIndex:
    """Persisted HNSW graphs, with one row per node: its vector, the ids sharing that vector, and a flat neighbour list.

    Vectors are filtered by ``select_valid_vectors``, and a query is only compared with vectors of the same dimension.
    Rows are deduplicated. Rows with the same id but different vectors are separate candidates; when used as queries,
    their results are merged. An empty index or query set produces no rows.
    """

    nodes: DataFrame

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        path: str,
        shard_rows: int = SHARD_ROWS,
        degree: int = 16,
        beam: int = 64,
    ) -> "VectorIndex":
        """Index all rows in shards of up to roughly ``shard_rows`` rows, and write the index to a new folder."""
        ship_library(embeddings.sparkSession)
        vectors, shard_counts = _assign_hash_partitions(
            select_valid_vectors(embeddings), "shard", shard_rows
        )
        shards = vectors.repartitionById(
            shard_counts.agg(F.max("count")).first()[0] or 1, F.col("shard")
        )
        build = partial(_build_shard, degree, beam)
        nodes = shards.groupBy("dimensions", "shard").applyInArrow(
            lambda rows: build(rows), to_spark_schema(_NODES_SCHEMA)
        )
        return cls(write_and_reread(nodes, path))

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "VectorIndex":
        """Load a persisted index."""
        return cls(spark.read.schema(to_spark_schema(_NODES_SCHEMA)).parquet(path))

    def search(
        self,
        queries: DataFrame,
        k: int,
        beam: int = 128,
        block_queries: int = BLOCK_QUERIES,
    ) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's approximate top ``k`` neighbours.

        A query's own id is excluded. Scores are double-precision inner products of the original vectors, and ties are
        broken by ascending id. A wider ``beam`` improves recall.
        """
        return self._nearest(
            queries, k, block_queries, partial(_graph_search, max(beam, k + 1))
        )

    def exact_search(
        self, queries: DataFrame, k: int, block_queries: int = BLOCK_QUERIES
    ) -> DataFrame:
        """Run a brute-force version of ``search`` that compares each query with every vector."""
        return self._nearest(queries, k, block_queries, partial(_full_scan, k + 1))

    def recall(self, queries: DataFrame, k: int, beam: int = 128) -> float:
        """Compute recall@k: the fraction of the true ``k`` nearest neighbours that ``search`` returns."""
        retrieved = (
            self.search(queries, k, beam)
            .selectExpr("query_id", "vec_id", "1 AS found")
            .distinct()
        )
        joined = self.exact_search(queries, k).join(
            retrieved, ["query_id", "vec_id"], "left"
        )
        return joined.selectExpr("coalesce(avg(coalesce(found, 0)), 1D)").first()[0]

    def _nearest(
        self, queries: DataFrame, k: int, block_queries: int, propose: Callable
    ) -> DataFrame:
        ship_library(queries.sparkSession)
        query_vectors, block_counts = _assign_hash_partitions(
            select_valid_vectors(queries), "block", block_queries
        )
        shard_counts = materialize(
            self.nodes.groupBy("dimensions").agg((F.max("shard") + 1).alias("count")),
            "shard-counts",
        )
        keys = ("dimensions", "shard", "block")
        grouped = _replicate_to_partitions(self.nodes, block_counts, "block").groupBy(
            *keys
        )
        grouped = grouped.cogroup(
            _replicate_to_partitions(query_vectors, shard_counts, "shard").groupBy(
                *keys
            )
        )
        search = partial(_search_shard, propose, k)
        candidates = grouped.applyInArrow(
            lambda nodes, block: search(nodes, block), to_spark_schema(_RESULTS_SCHEMA)
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(F.col("rank") <= k)


def _assign_hash_partitions(
    vectors: DataFrame, partition_col: str, partition_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate rows and assign ``partition_col`` by hash. Also return the partition ``count`` per ``dimensions``."""
    counts = vectors.groupBy("dimensions").agg(
        F.ceil(F.count("*") / partition_rows).cast("int").alias("count")
    )
    counts = materialize(counts, "part-counts")
    deduped = lookup_join(vectors, counts, ["dimensions"]).distinct()
    return (
        deduped.withColumn(
            partition_col, F.pmod(F.xxhash64("vec_id", "vector"), "count").cast("int")
        ).drop("count"),
        counts,
    )


def _replicate_to_partitions(
    rows: DataFrame, counts: DataFrame, partition_col: str
) -> DataFrame:
    replicated = lookup_join(rows, counts, ["dimensions"]).selectExpr(
        "*", f"explode(sequence(0, count - 1)) AS {partition_col}"
    )
    return replicated.drop("count")


def _extract_vectors(rows: pa.Table) -> np.ndarray:
    return to_matrix(rows["vector"], rows["dimensions"][0].as_py())


def _build_shard(degree: int, beam: int, rows: pa.Table) -> pa.Table:
    """Build one shard's graph. Duplicate vectors share a node so they don't fill each other's neighbour slots."""
    vectors, row_to_vector = np.unique(
        _extract_vectors(rows), axis=0, return_inverse=True
    )
    vector_to_node = np.random.default_rng(len(vectors)).permutation(len(vectors))
    vectors = vectors[np.argsort(vector_to_node)]
    nodes, ids = np.unique(
        np.vstack((vector_to_node[row_to_vector], rows["vec_id"].to_numpy())), axis=1
    )
    neighbours, slot_counts = Graph.build(vectors, degree, beam).flat()
    columns = {
        name: pa.repeat(rows[name][0], len(vectors)) for name in ("dimensions", "shard")
    } | {
        "node": np.arange(len(vectors)),
        "vec_ids": to_list_array(ids, sizes_to_offsets(np.bincount(nodes))),
        "vector": matrix_to_list_array(vectors),
        "degree": np.full(len(vectors), degree),
        "neighbours": to_list_array(neighbours, sizes_to_offsets(slot_counts)),
    }
    return pa.table(columns, _NODES_SCHEMA)


def _split_into_batches(rows: np.ndarray) -> list[np.ndarray]:
    return np.array_split(rows, math.ceil(len(rows) / _QUERY_BATCH_SIZE))


def _graph_search(
    beam: int, nodes: pa.Table, queries: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    neighbours = combine_chunks(nodes["neighbours"])
    flat_neighbours = neighbours.flatten().to_numpy()
    slot_counts = neighbours.value_lengths().to_numpy()
    graph = Graph.from_flat(
        _extract_vectors(nodes),
        flat_neighbours,
        slot_counts,
        nodes["degree"][0].as_py(),
    )
    for batch in _split_into_batches(np.arange(len(queries))):
        node_idx = graph.search(queries[batch], beam)
        yield batch[np.nonzero(node_idx != EMPTY_SLOT)[0]], node_idx[
            node_idx != EMPTY_SLOT
        ]


def _full_scan(
    best: int, nodes: pa.Table, queries: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    vectors = _extract_vectors(nodes)
    for batch in _split_into_batches(np.arange(len(queries))):
        scores = queries[batch] @ vectors.T
        cutoff_idx = max(len(vectors) - best, 0)
        query_idx, node_idx = np.nonzero(
            scores >= np.partition(scores, cutoff_idx, axis=1)[:, cutoff_idx, None]
        )
        yield batch[query_idx], node_idx


def _search_shard(
    propose: Callable, k: int, nodes: pa.Table, block: pa.Table
) -> pa.Table:
    """Compute exact scores for the (query, node) candidates from ``propose``, and keep the top ``k`` ids per query."""
    if not len(nodes) or not len(block):
        return _RESULTS_SCHEMA.empty_table()
    nodes = nodes.sort_by("node")
    vectors = _extract_vectors(nodes)
    queries = _extract_vectors(block)
    query_ids = block["vec_id"].to_numpy()
    id_lists = combine_chunks(nodes["vec_ids"])
    ids = id_lists.flatten().to_numpy()
    id_counts = id_lists.value_lengths().to_numpy()
    id_offsets = sizes_to_offsets(id_counts)
    results = []
    for query_idx, node_idx in propose(nodes, queries):
        # Sum in a fixed order so that identical vectors get identical scores across machines and shards.
        scores = sum(
            queries[query_idx, dim] * vectors[node_idx, dim]
            for dim in range(vectors.shape[1])
        )
        # A node's ids are ascending, so only the first k can win a tie. Take one extra to allow for a self-match.
        candidate_counts = np.minimum(id_counts[node_idx], k + 1)
        candidate_ids = ids[concat_ranges(id_offsets[node_idx], candidate_counts)]
        query_idx, scores = np.repeat(query_idx, candidate_counts), np.repeat(
            scores, candidate_counts
        )
        order = np.lexsort((candidate_ids, -scores, query_idx))
        order = order[candidate_ids[order] != query_ids[query_idx[order]]]
        query_starts = run_starts(query_idx[order])
        top_k = order[
            concat_ranges(
                query_starts, np.minimum(np.diff(query_starts, append=len(order)), k)
            )
        ]
        results.append(
            pa.table(
                [query_ids[query_idx[top_k]], candidate_ids[top_k], scores[top_k]],
                schema=_RESULTS_SCHEMA,
            )
        )
    return pa.concat_tables(results)
