"""Streaming jobs for raw trips: update Silver and Gold, and monitor validation rejects."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.functions.labels import first_failed_rule
from tripmart.operators.cleaning import (
    FEED_ORDER,
    clean_trips,
    cast_required_columns,
    build_validity_rules,
)
from tripmart.plans.trip_store import TripStore
from tripmart.session import temporary_setting
from tripmart.sources.tables import UnpartitionedTable
from tripmart.streaming.running import process_available_batches, start_available_now

_OUTCOME_COUNTS_SCHEMA = {
    "batch_no": "bigint",
    "outcome": "string",
    "row_count": "bigint",
}

# Every state partition is checkpointed in every micro-batch, and the monitor's state is only seven counters per batch.
_MONITOR_STATE_PARTITIONS = 2


def upsert_micro_batch(
    store: TripStore, raw_df: DataFrame, version_columns: Sequence[str] = FEED_ORDER
) -> None:
    """Clean and upsert trips, keeping the latest by ``version_columns``, which must be among the store's typed extras.

    Conflicts are resolved by version, not arrival, so micro-batches may arrive in any order and replays are idempotent.
    """
    store.apply(clean_trips(raw_df, version_columns), version_columns)


def ingest_stream(
    store: TripStore, stream_df: DataFrame, version_columns: Sequence[str] = FEED_ORDER
) -> None:
    """Upsert a stream of raw trips into ``store``. Silver itself is the state; Spark checkpoints only offsets."""
    process_available_batches(
        stream_df,
        lambda batch_df, _: upsert_micro_batch(store, batch_df, version_columns),
        f"{store.root}/stream_progress",
    )


class RejectMonitor:
    """Maintains running counts of validation outcomes per batch under ``root``, using a stateful aggregation."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        self.counts = UnpartitionedTable(
            spark, f"{root}/counts", _OUTCOME_COUNTS_SCHEMA
        )

    def catch_up(self, stream_df: DataFrame) -> None:
        """Update the counts with the raw rows that have arrived since the last checkpoint."""
        outcome = first_failed_rule(build_validity_rules(), otherwise="valid").alias(
            "outcome"
        )
        counts_df = (
            cast_required_columns(stream_df)
            .groupBy("batch_no", outcome)
            .agg(F.count("*").alias("row_count"))
        )
        writer = counts_df.writeStream.outputMode("complete").foreachBatch(
            lambda df, _: self.counts.replace(df)
        )
        with temporary_setting(
            stream_df.sparkSession,
            "spark.sql.shuffle.partitions",
            _MONITOR_STATE_PARTITIONS,
        ):
            query = start_available_now(writer, f"{self.root}/stream_progress")
        query.awaitTermination()

    def outcome_shares(self) -> DataFrame:
        """Return the current counts with each outcome's share of its batch total."""
        batch_total = F.sum("row_count").over(Window.partitionBy("batch_no"))
        return self.counts.read().withColumn(
            "batch_share", F.col("row_count") / batch_total
        )
