"""Pack documents, in order, into training sequences that end at document or sentence boundaries.

Documents are range-partitioned into similarly sized partitions, one per task, and each task processes its partition in
chunks that fit in memory. Within a chunk, dynamic programming finds the cuts that minimize padding plus penalties. A
chunk holds over a thousand sequences, so padding its last sequence adds less than 0.1% overhead.
"""

import math
from bisect import bisect_right
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.arrays import to_binary_array, concat_ranges
from tripmart.llm.documents import select_id_and_text, deterministic_rand
from tripmart.llm.tasks import (
    ROW_BYTES,
    map_arrow_partitions,
    rechunk_batches,
    ship_library,
    to_spark_schema,
)
from tripmart.llm.token_ids import TokenStream, encoder_for
from tripmart.operators.ordering import with_position
from tripmart.scratch import materialize
from tripmart.sources.filesystem import Location

CHUNK_BYTES = 8 << 20

# Caps the size of the broadcast list of range boundaries. Larger corpora get larger ranges instead.
MAX_RANGES = 200_000

_CHUNKS_PER_RANGE = 2
_SAMPLES_PER_RANGE = 64

# Sentences longer than 1/8 of the sequence length may be split, at intervals of 1/256 of the sequence length.
_RUN_ON_SHARE = 8
_FORCED_CUTS_PER_SEQUENCE = 256

_PIECES_SCHEMA = pa.schema(
    dict.fromkeys(
        (
            "doc_id",
            "start",
            "length",
            "doc_tokens",
            "sequence_id",
            "offset",
            "sequence_tokens",
        ),
        pa.int64(),
    )
    | {"ids": pa.binary()}
)


@dataclass(frozen=True)
class PackingRules:
    """Sequence length, end-of-document token id, and cut penalties measured in padding tokens.

    A cut at a document boundary has no penalty. A cut at a sentence boundary costs ``sentence_penalty``. A cut inside a
    long sentence, which might not fit in a sequence otherwise, costs ``forced_penalty``.
    """

    sequence_tokens: int = 2048
    end_id: int = 1
    sentence_penalty: int = 16
    forced_penalty: int = 64


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    rules: PackingRules = PackingRules(),
    stretch_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Tokenize documents with a ``tokenizers`` JSON file, pack them, and return one row per piece of a sequence.

    Each piece has a ``doc_id``, a ``start`` and ``length`` within that document's ``doc_tokens``, a ``sequence_id``, an
    ``offset`` within that sequence's ``sequence_tokens``, and token ``ids`` encoded as little-endian uint32. Sequence
    ids increase in document order but are not consecutive. The result is independent of input partitioning.

    Documents are sorted by ``doc_id``, nulls last, with ties broken by a hash of the text. Rows are not deduplicated. A
    null or empty text produces only the end-of-document token, and a long text spans as many sequences as needed. Empty
    input produces no rows.
    """
    if rules.sequence_tokens < 1:
        raise ValueError("a sequence needs at least one token")
    spark = docs.sparkSession
    tokenizer_json = spark.sparkContext.broadcast(
        Location(spark, tokenizer_path).require().read_text()
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        next_sequence_id = TaskContext.get().partitionId() << 32
        for chunk in rechunk_batches(batches, stretch_bytes):
            stream = encoder_for(tokenizer_json.value).encode(
                chunk["text"], rules.end_id
            )
            cuts = np.array(
                find_optimal_cuts(
                    *_find_candidate_cuts(stream, rules), rules.sequence_tokens
                )
            )
            yield _build_pieces(chunk["doc_id"], stream, cuts, next_sequence_id)
            next_sequence_id += len(cuts) - 1

    sorted_docs = _range_partition_by_bytes(
        select_id_and_text(docs), stretch_bytes * _CHUNKS_PER_RANGE
    )
    return map_arrow_partitions(
        sorted_docs, pack_partition, to_spark_schema(_PIECES_SCHEMA)
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Merge pieces into one row per sequence: ``sequence_id``, unpadded ``ids``, and ``piece_lengths`` for masking."""
    sorted_parts = F.expr(
        "sort_array(collect_list(struct(offset, length, ids))) AS parts"
    )
    grouped = pieces.groupBy("sequence_id").agg(sorted_parts)
    concat_ids = "aggregate(parts.ids, X'', (ids, more) -> concat(ids, more)) AS ids"
    return grouped.selectExpr(
        "sequence_id", concat_ids, "parts.length AS piece_lengths"
    )


def find_optimal_cuts(
    positions: Sequence[int], penalties: Sequence[int], sequence_tokens: int
) -> list[int]:
    """Select cuts from ascending ``positions``, including both endpoints, to minimize padding plus penalties.

    Ending a sequence at j after a cut at i costs ``best[i] + sequence_tokens - (positions[j] - positions[i]) +
    penalties[j]``. Only ``best[i] + positions[i]`` depends on i, so the optimal i is a sliding window minimum, which a
    monotonic queue finds in amortized constant time. Adjacent positions must be at most ``sequence_tokens`` apart.
    """
    predecessors = [0] * len(positions)
    queue = deque([(0, positions[0], 0)])
    for cut in range(1, len(positions)):
        position = positions[cut]
        while position - queue[0][1] > sequence_tokens:
            queue.popleft()
        cost, _, predecessors[cut] = queue[0]
        cost += sequence_tokens + penalties[cut]
        while queue and queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position, cut))
    selected = [len(positions) - 1]
    while selected[-1]:
        selected.append(predecessors[selected[-1]])
    return [positions[cut] for cut in reversed(selected)]


def _range_partition_by_bytes(docs: DataFrame, partition_bytes: int) -> DataFrame:
    """Range-partition and sort documents into partitions of roughly ``partition_bytes``.

    Spark's built-in range partitioning balances row counts and resamples on every run. Here, documents are sampled by
    content hash with probability proportional to their size, so the same corpus always produces the same boundaries.
    """
    unsigned_id = "coalesce(doc_id ^ shiftleft(1L, 63), -1L)"
    tiebreaker = "xxhash64(text)"
    keyed_docs = docs.selectExpr(
        "*",
        f"lpad(hex({unsigned_id}), 16, '0') || lpad(hex({tiebreaker}), 16, '0') AS place",
    )
    is_sampled = deterministic_rand("place") < (F.octet_length("text") + ROW_BYTES) / (
        partition_bytes / _SAMPLES_PER_RANGE
    )
    sampled_keys = materialize(
        keyed_docs.filter(is_sampled).select("place").distinct(), "range-markers"
    )
    stride = max(_SAMPLES_PER_RANGE, math.ceil(sampled_keys.count() / MAX_RANGES))
    boundary_keys = with_position(sampled_keys, ["place"]).filter(
        F.col("position") % stride == 0
    )
    boundaries = docs.sparkSession.sparkContext.broadcast(
        sorted(row.place for row in boundary_keys.collect())
    )

    @F.arrow_udf("int")
    def get_partition_id(sort_keys: pa.Array) -> pa.Array:
        return pa.array(
            [bisect_right(boundaries.value, key) for key in sort_keys.to_pylist()],
            pa.int32(),
        )

    ship_library(docs.sparkSession)
    partitioned = keyed_docs.withColumn(
        "range", get_partition_id("place")
    ).repartitionById(len(boundaries.value) + 1, F.col("range"))
    return partitioned.sortWithinPartitions(F.asc_nulls_last("doc_id"), "place").select(
        "doc_id", "text"
    )


def _find_candidate_cuts(
    stream: TokenStream, rules: PackingRules
) -> tuple[list[int], list[int]]:
    """Return the sorted token positions where a sequence may end, and the penalty for each."""
    boundaries = np.sort(np.concatenate((stream.bounds, stream.sentence_ends)))
    lengths = np.diff(boundaries)
    step = max(rules.sequence_tokens // _FORCED_CUTS_PER_SEQUENCE, 1)
    counts = np.where(
        lengths > rules.sequence_tokens // _RUN_ON_SHARE, (lengths - 1) // step, 0
    )
    forced_cuts = np.repeat(boundaries[:-1], counts) + step * concat_ranges(
        np.ones_like(counts), counts
    )
    cuts_by_type = (stream.bounds, stream.sentence_ends, forced_cuts)
    positions = np.concatenate(cuts_by_type)
    penalties = np.repeat(
        (0, rules.sentence_penalty, rules.forced_penalty),
        [len(cuts) for cuts in cuts_by_type],
    )
    order = np.argsort(positions)
    return positions[order].tolist(), penalties[order].tolist()


def _build_pieces(
    doc_ids: pa.ChunkedArray,
    stream: TokenStream,
    cuts: np.ndarray,
    first_sequence_id: int,
) -> pa.Table:
    bounds = np.union1d(stream.bounds, cuts)
    starts = bounds[:-1]
    doc_idx, sequence_idx = (
        np.searchsorted(offsets, starts, "right") - 1
        for offsets in (stream.bounds, cuts)
    )
    columns = {
        "doc_id": doc_ids.take(doc_idx),
        "start": starts - stream.bounds[doc_idx],
        "length": np.diff(bounds),
        "doc_tokens": np.diff(stream.bounds)[doc_idx],
        "sequence_id": first_sequence_id + sequence_idx,
        "offset": starts - cuts[sequence_idx],
        "sequence_tokens": np.diff(cuts)[sequence_idx],
        "ids": to_binary_array(stream.ids, bounds),
    }
    return pa.table(columns, _PIECES_SCHEMA)
