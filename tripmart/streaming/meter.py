"""Streaming jobs for meter rows, where duplicate records or trips may arrive arbitrarily late.

Streaming deduplication without a watermark would keep every key in the state store indefinitely, and would send all
duplicates of a hot key to one task. Instead, these jobs deduplicate each micro-batch and then look up its keys in a
stored table, filtered to the micro-batch's pickup dates.
"""

from collections.abc import Collection
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.clock import utc_literal, utc_now
from tripmart.functions.features import time_features
from tripmart.operators import meter
from tripmart.operators.demand import LOCATION, compute_hourly_totals
from tripmart.operators.merges import split_by_dates
from tripmart.operators.skew import null_safe_join
from tripmart.plans.meter_intake import Load
from tripmart.plans.meter_load import MeterWarehouse
from tripmart.sources.tables import UnpartitionedTable
from tripmart.streaming.running import process_available_batches

_TRIP_KEY_SCHEMA = {
    "vendorid": "bigint",
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "pickup_location_id": "bigint",
    "dropoff_location_id": "bigint",
}
_COUNTED_TRIPS_SCHEMA = _TRIP_KEY_SCHEMA | {
    "micro_batch": "bigint",
    "pickup_month": "date",
}
_HOURLY_TOTALS_SCHEMA = {
    LOCATION: "bigint",
    "window_start": "timestamp_ntz",
    "trips": "bigint",
    "total_minutes": "double",
}


def append_stream_to_bronze(warehouse: MeterWarehouse, stream_df: DataFrame) -> None:
    """Append new records from a stream of meter rows to Bronze. The rows must include ``source_file``.

    Only exact duplicates are dropped: rows that differ below the hash's millisecond precision are still distinct.
    A record's ``load_no`` is the ID of the micro-batch that first ingested it. Replaying a micro-batch appends nothing.
    """
    run_id = str(uuid4())

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        lineage = {
            "load_no": F.lit(batch_id).cast("bigint"),
            "run_id": F.lit(run_id),
            "ingested_at_utc": utc_literal(utc_now()),
        }
        warehouse.merge_bronze(
            Load.of(meter.to_records(batch_df.withColumns(lineage))),
            meter.EXACT_RECORD_KEY,
        )

    process_available_batches(
        meter.conform_schema(stream_df),
        append_batch,
        f"{warehouse.root}/stream_progress",
    )


class HourlyDemand:
    """Maintains trip counts per pickup location and hour under ``root``.

    Each micro-batch writes its new trips and their hourly totals to its own partition directories. Replays are
    idempotent, because they overwrite those directories with the same rows.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        self.counted_trips = UnpartitionedTable(
            spark, f"{root}/counted_trips", _COUNTED_TRIPS_SCHEMA
        )
        self.totals = UnpartitionedTable(
            spark, f"{root}/hourly_totals", _HOURLY_TOTALS_SCHEMA
        )

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process the meter rows that have arrived since the last checkpoint, skipping trips already counted."""
        process_available_batches(
            meter.conform_schema(stream_df),
            self.count_piece,
            f"{self.root}/stream_progress",
        )

    def count_piece(self, batch_df: DataFrame, batch_id: int) -> None:
        """Deduplicate a micro-batch against the counted trips, then write its new trips and their hourly totals."""
        existing_df = self._counted_on(Load.of(batch_df).trip_dates).filter(
            F.col("micro_batch") != batch_id
        )
        new_trips_df = null_safe_join(
            meter.get_distinct_trips(batch_df),
            existing_df.select(*_TRIP_KEY_SCHEMA),
            list(_TRIP_KEY_SCHEMA),
            "anti",
        )
        keys_df = new_trips_df.select(
            *_TRIP_KEY_SCHEMA, F.trunc("pickup_date", "month").alias("pickup_month")
        )
        keys_df.write.partitionBy("pickup_month").parquet(
            f"{self.counted_trips.path}/micro_batch={batch_id}", "overwrite"
        )
        batch_trips_df = (
            self.counted_trips.read()
            .filter(F.col("micro_batch") == batch_id)
            .withColumns(time_features())
        )
        compute_hourly_totals(batch_trips_df).write.parquet(
            f"{self.totals.path}/micro_batch={batch_id}", "overwrite"
        )

    def read(self) -> DataFrame:
        """Return the current trip count and average duration in minutes per pickup location and hour."""
        return (
            self.totals.read()
            .groupBy(LOCATION, "window_start")
            .agg(
                F.sum("trips").alias("trips"),
                F.expr("sum(total_minutes) / sum(trips) AS avg_trip_minutes"),
            )
        )

    def _counted_on(self, dates: Collection[date]) -> DataFrame:
        pruned_df = self.counted_trips.read().filter(
            F.col("pickup_month").isin({day.replace(day=1) for day in dates})
        )
        matching_df, _ = split_by_dates(pruned_df.withColumns(time_features()), dates)
        return matching_df
