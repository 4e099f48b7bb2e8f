"""Queries that replay an input table as a stream, stopping the job midway and resuming it from its checkpoint."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators.meter import is_valid, pickup_date
from tripmart.plans.meter_load import MeterWarehouse
from tripmart.plans.trip_store import TripStore
from tripmart.scratch import temporary_folder, new_scratch_path
from tripmart.sources.dataset import read_table
from tripmart.streaming.attempts import AttemptTracker
from tripmart.streaming.feed import RejectMonitor, ingest_stream
from tripmart.streaming.inbox import InboxValidationLog
from tripmart.streaming.meter import HourlyDemand, append_stream_to_bronze
from tripmart.streaming.running import replay_in_micro_batches


def _replay_table(
    spark: SparkSession, data_dir: str, table: str
) -> Iterator[DataFrame]:
    """Replay the table as four micro-batches. The job stops after each one."""
    with temporary_folder(spark, "replay") as replay_dir:
        yield from replay_in_micro_batches(
            read_table(spark, data_dir, table), replay_dir, pieces=4
        )


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Gold table, updated incrementally from a stream of raw trips that may arrive out of order."""
    store = TripStore(spark, new_scratch_path(spark, "trip-store"))
    for stream in _replay_table(spark, data_dir, "trip_feed"):
        ingest_stream(store, stream)
    return store.gold.read()


def stream_reject_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running counts of validation outcomes per batch, for early detection of broken exports."""
    monitor = RejectMonitor(spark, new_scratch_path(spark, "reject-monitor"))
    for stream in _replay_table(spark, data_dir, "trip_feed"):
        monitor.catch_up(stream)
    return monitor.outcome_shares()


def stream_bronze_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream each record into Bronze exactly once, and return record counts per pickup date and vendor."""
    warehouse = MeterWarehouse(spark, new_scratch_path(spark, "meter-warehouse"))
    for stream in _replay_table(spark, data_dir, "meter_trips"):
        append_stream_to_bronze(warehouse, stream)
    by_date_and_vendor = warehouse.bronze.read().groupBy(pickup_date(), "vendorid")
    return by_date_and_vendor.agg(
        F.count("*").alias("records"), F.count_if(is_valid()).alias("valid_records")
    )


def stream_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per pickup location and hour in the meter stream, deduplicating resent and repriced trips."""
    demand = HourlyDemand(spark, new_scratch_path(spark, "hourly-demand"))
    for stream in _replay_table(spark, data_dir, "meter_trips"):
        demand.catch_up(stream)
    return demand.read()


def stream_inbox_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each inbox file once on arrival, and return daily counts of validation results."""
    validation_log = InboxValidationLog(spark, new_scratch_path(spark, "inbox-ledger"))
    for stream in _replay_table(spark, data_dir, "inbox_files"):
        validation_log.catch_up(stream)
    return validation_log.daily_tally()


def stream_latest_attempt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's latest attempt and last success, from attempt records that arrive out of order."""
    tracker = AttemptTracker(spark, new_scratch_path(spark, "attempt-tracker"))
    for stream in _replay_table(spark, data_dir, "run_attempts"):
        tracker.catch_up(stream)
    return tracker.standing()
