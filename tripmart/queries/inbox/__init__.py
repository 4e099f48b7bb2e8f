"""Queries on the inbox of small CSV files from depots."""

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators import inbox
from tripmart.plans.inbox_ingest import InboxArchive, ingest_inbox
from tripmart.plans.trip_store import TripStore
from tripmart.scratch import new_scratch_path
from tripmart.session import ensure_parallelism
from tripmart.sources.dataset import read_table


def _read_inbox_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "inbox_files")


def inbox_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's validation result, with the reason if it is rejected."""
    validated = inbox.validate_files(
        ensure_parallelism(_read_inbox_files(spark, data_dir))
    )
    return validated.select(
        "file_id", "verdict", "missing", "record_count", "valid_trips"
    )


def inbox_union_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the records of all accepted files by column name into one raw table."""
    records = inbox.extract_admitted_records(
        inbox.validate_files(ensure_parallelism(_read_inbox_files(spark, data_dir)))
    )
    return records.select("file_id", "record_no", *inbox.TEXT_COLUMNS)


def inbox_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's name, digest and size, and the first file with the same content."""
    return inbox.build_manifest(_read_inbox_files(spark, data_dir))


def inbox_archive_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the inbox twice to show idempotency, and return the accepted files, deduplicated by content."""
    archive = InboxArchive(spark, new_scratch_path(spark, "inbox-archive"))
    files = _read_inbox_files(spark, data_dir)
    archive.add(files)
    archive.add(files)
    return archive.contents()


def inbox_ingest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the inbox and return the Silver table, with each trip's latest source file."""
    store = TripStore(spark, new_scratch_path(spark, "trip-store"))
    ingest_inbox(store, _read_inbox_files(spark, data_dir))
    return store.silver.read().select(
        "trip_id",
        "file_id",
        "pickup_datetime",
        "dropoff_datetime",
        "pickup_zone",
        "dropoff_zone",
        "payment_type",
        "trip_distance",
        "trip_minutes",
        "revenue",
    )
