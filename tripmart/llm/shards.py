"""Materialize a corpus once as small shards, and run corpus-wide fingerprint lookups for each shard.

Corpus-wide lookups on word windows have about one key per word, so one Spark row per key would be several times larger
than the text. Instead, each shard batches its distinct fingerprints into one request row per owner (the task
responsible for a hash range) and receives one byte per fingerprint. This also limits skew: even a very frequent
fingerprint is sent to its owner only once per shard. The shards are a bucketed table, so the responses are shuffled to
the texts and the texts are never shuffled.

At very high shard counts, each (shard, owner) row would hold very few fingerprints. Requests are then routed through
relays, which limits the rows written per task to the square root of the number of shards.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmart.llm.arrays import to_binary_array, get_bytes_and_offsets, run_starts
from tripmart.llm.tasks import map_arrow_partitions, rechunk_batches, to_spark_schema
from tripmart.scratch import (
    materialize,
    temporary_folder,
    new_scratch_path,
    write_and_reread,
)
from tripmart.session import temporary_setting

SHARD_BYTES = 8 << 20

# At this many owners, a typical shard sends only two or three fingerprints per owner, and relaying breaks even.
MAX_DIRECT_OWNERS = 500_000

_MAX_BUCKETS = 100_000
_ROW_BITS_PER_TASK = 36
_EXACT_COUNT_LIMIT = 128
_STEPS_PER_DOUBLING = 4

_ROW_LOCATION_SCHEMA = pa.schema({"shard": pa.int64(), "row_id": pa.int64()})
_RESPONSE_SCHEMA = pa.schema(
    {"shard": pa.int64(), "owner": pa.int32(), "answers": pa.binary()}
)

LookupRequest = tuple[np.ndarray, Mapping[str, np.ndarray]]


@dataclass(frozen=True)
class LookupSpec:
    """A lookup's request ``fields``, and the ``answer`` function that owners use to compute one byte per fingerprint."""

    fields: Mapping[str, type]
    answer: Callable[..., np.ndarray]


def _compute_frequency_buckets(key: np.ndarray, count: np.ndarray) -> np.ndarray:
    _, group_ids = np.unique(key, return_inverse=True)
    totals = np.bincount(group_ids, count)
    log_buckets = _EXACT_COUNT_LIMIT + _STEPS_PER_DOUBLING * np.log2(
        np.maximum(totals / _EXACT_COUNT_LIMIT, 1)
    )
    return np.minimum(totals, log_buckets).clip(max=255).astype(np.uint8)[group_ids]


# The response is 1 only for a fingerprint that occurs once, and increases with its count. Owners compare only 32 bits,
# so collisions may overcount a rare fingerprint but never undercount it. Every shard gets the same response for it.
FREQUENCY_LOOKUP = LookupSpec(
    {"key": np.uint32, "count": np.uint8}, _compute_frequency_buckets
)


def build_frequency_request(
    fingerprints: np.ndarray, counts: np.ndarray
) -> LookupRequest:
    """Build a ``FREQUENCY_LOOKUP`` request from a shard's sorted, distinct fingerprints and their counts."""
    return fingerprints, {"key": fingerprints, "count": np.minimum(counts, 255)}


def unpack_responses(responses: pa.Table) -> np.ndarray:
    """Return one shard's response bytes in the order of its requested fingerprints."""
    return get_bytes_and_offsets(responses.sort_by("owner")["answers"])[0]


@dataclass(frozen=True)
class Shards:
    """Materialized ``rows`` with a ``shard`` and a unique ``row_id``. ``owners`` is the number of fingerprint ranges."""

    rows: DataFrame
    owners: int

    @classmethod
    def of_documents(cls, docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> "Shards":
        """Split each partition of ``docs`` into shards of about ``shard_bytes`` of text, without a shuffle."""

        def assign_row_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
            shard_id = TaskContext.get().partitionId() << _ROW_BITS_PER_TASK
            for table in rechunk_batches(batches, shard_bytes):
                row_ids = np.arange(shard_id, shard_id + len(table))
                yield table.append_column(
                    "shard", [np.full(len(table), shard_id)]
                ).append_column("row_id", [row_ids])
                shard_id += len(table)

        rows = materialize_bucketed(
            map_arrow_partitions(
                docs,
                assign_row_ids,
                StructType(
                    docs.schema.fields + to_spark_schema(_ROW_LOCATION_SCHEMA).fields
                ),
            )
        )
        return cls(rows, owners=max(rows.filter("row_id = shard").count(), 1))

    def select(self, *columns: str) -> "Shards":
        """Prune columns so that ``visit`` reads only ``shard``, ``row_id`` and ``columns``."""
        return Shards(self.rows.select("shard", "row_id", *columns), self.owners)

    def visit(
        self,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: StructType,
        side_input: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``func`` to each shard's rows, sorted by ``row_id``, and the ``side_input`` rows for that ``shard``."""
        shards = self.rows.groupBy("shard")
        if side_input is None:
            return shards.applyInArrow(
                lambda rows: func(rows.sort_by("row_id"), pa.table({})), schema
            )
        cogrouped = shards.cogroup(
            side_input.toDF(*side_input.columns).groupBy("shard")
        )
        return cogrouped.applyInArrow(
            lambda rows, side_rows: func(rows.sort_by("row_id"), side_rows), schema
        )

    def inquire(
        self,
        spec: LookupSpec,
        build_request: Callable[[pa.Table, pa.Table], LookupRequest],
        side_input: DataFrame | None = None,
    ) -> DataFrame:
        """Run a lookup for each shard and return the materialized responses.

        ``build_request`` returns a shard's sorted, distinct 64-bit fingerprints and the ``spec`` fields for each. Pass
        the responses to ``visit`` as its side input and decode them with ``unpack_responses``.
        """
        spark = self.rows.sparkSession
        num_owners = self.owners
        group_size = 1 if num_owners <= MAX_DIRECT_OWNERS else math.isqrt(num_owners)
        dtypes = spec.fields if group_size == 1 else {**spec.fields, "seat": np.uint16}

        def build_messages(rows: pa.Table, side_rows: pa.Table) -> pa.Table:
            fingerprints, fields = build_request(rows, side_rows)
            owner_group, owner_slot = np.divmod(
                (fingerprints >> 32) * num_owners >> 32, group_size
            )
            fields = {**fields, "seat": owner_slot}
            return _pack_messages(
                rows["shard"][0],
                owner_group,
                {name: fields[name].astype(dtypes[name]) for name in dtypes},
            )

        requests = self.visit(
            build_messages, to_spark_schema(_message_schema(dtypes)), side_input
        )
        # Clean up the request shuffle files: they dominate executor disk usage and are not read again.
        with temporary_setting(
            spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
        ):
            if group_size == 1:
                return materialize(
                    _compute_responses(spec, requests), "replies", "zstd"
                )
            with temporary_folder(spark, "letters") as temp_dir:
                stored_requests = write_and_reread(requests, f"{temp_dir}/rows")
                return materialize(
                    _compute_relayed_responses(spec, stored_requests, group_size),
                    "replies",
                    "zstd",
                )


def _message_schema(fields: Iterable[str]) -> pa.Schema:
    return pa.schema(
        {"shard": pa.int64(), "owner": pa.int32()} | dict.fromkeys(fields, pa.binary())
    )


def _pack_messages(
    sender: pa.Scalar, owner: np.ndarray, fields: Mapping[str, np.ndarray]
) -> pa.Table:
    """Pack fields into one row per owner. The input must be sorted by ``owner``."""
    starts = run_starts(owner)
    packed = {
        name: to_binary_array(values, np.append(starts, len(owner)))
        for name, values in fields.items()
    }
    return pa.table(
        {"shard": pa.repeat(sender, len(starts)), "owner": owner[starts]} | packed,
        _message_schema(fields),
    )


def _unpack_field(
    requests: pa.Table, field: str, kind: type
) -> tuple[np.ndarray, np.ndarray]:
    """Return one field's concatenated values across all requests, and each request's offset into them."""
    buffer, byte_offsets = get_bytes_and_offsets(requests[field])
    return buffer.view(kind), byte_offsets // np.dtype(kind).itemsize


def _pack_responses(
    requests: pa.Table, answers: np.ndarray, bounds: np.ndarray
) -> pa.Table:
    return pa.table(
        [
            requests["shard"],
            requests["owner"],
            to_binary_array(answers.astype(np.uint8), bounds),
        ],
        schema=_RESPONSE_SCHEMA,
    )


def _compute_responses(spec: LookupSpec, requests: DataFrame) -> DataFrame:
    def handle_requests(batch: pa.Table) -> pa.Table:
        fields = {}
        for name, dtype in spec.fields.items():
            fields[name], offsets = _unpack_field(batch, name, dtype)
        return _pack_responses(batch, spec.answer(**fields), offsets)

    return requests.groupBy("owner").applyInArrow(
        handle_requests, to_spark_schema(_RESPONSE_SCHEMA)
    )


def _compute_relayed_responses(
    spec: LookupSpec, requests: DataFrame, group_size: int
) -> DataFrame:
    """Compute responses for requests addressed to groups of ``group_size`` owners.

    Each fingerprint's ``seat`` is its owner's slot within the group. A group has ``group_size`` relays, so each relay
    receives about as much data as one shard sends. A relay repacks its requests by slot and forwards them to the owners
    as a shard would, then restores the responses to the original request order.
    """

    def forward_requests(batch: pa.Table) -> pa.Table:
        batch = batch.sort_by("shard")
        slots, _ = _unpack_field(batch, "seat", np.uint16)
        order = np.argsort(slots, kind="stable")
        fields = {
            name: _unpack_field(batch, name, dtype)[0][order]
            for name, dtype in spec.fields.items()
        }
        first_owner = batch["owner"][0].as_py() * group_size
        return _pack_messages(
            batch["relay"][0], first_owner + slots[order].astype(np.int32), fields
        )

    def scatter_responses(batch: pa.Table, responses: pa.Table) -> pa.Table:
        batch = batch.sort_by("shard")
        slots, offsets = _unpack_field(batch, "seat", np.uint16)
        response_bytes = np.empty(len(slots), np.uint8)
        response_bytes[np.argsort(slots, kind="stable")] = unpack_responses(responses)
        return _pack_responses(batch, response_bytes, offsets)

    routed = requests.withColumn(
        "relay",
        F.col("owner") * group_size + F.pmod(F.xxhash64("shard"), F.lit(group_size)),
    )
    forwarded = routed.groupBy("relay").applyInArrow(
        forward_requests, to_spark_schema(_message_schema(spec.fields))
    )
    requests_by_relay = routed.drop(*spec.fields).groupBy("relay")
    return requests_by_relay.cogroup(
        _compute_responses(spec, forwarded).groupBy("shard")
    ).applyInArrow(scatter_responses, to_spark_schema(_RESPONSE_SCHEMA))


def materialize_bucketed(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch space as a table bucketed by ``shard``, and read it back.

    Spark stores bucketing metadata only in its catalog. The catalog entry is dropped immediately, which leaves the
    files and the returned scan intact.
    """
    spark = df.sparkSession
    table_name = f"tripmart_shards_{uuid4().hex}"
    num_buckets = min(int(spark.conf.get("spark.sql.shuffle.partitions")), _MAX_BUCKETS)
    writer = df.write.bucketBy(num_buckets, "shard")
    writer.saveAsTable(
        table_name,
        "parquet",
        path=new_scratch_path(spark, "shards"),
        compression="zstd",
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")
