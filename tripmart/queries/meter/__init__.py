"""Queries that load and profile the monthly meter files."""

from collections.abc import Iterator
from datetime import UTC
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators import meter_profiles
from tripmart.operators.meter import (
    SILVER_TO_SOURCE_COLUMNS,
    TRIP_KEY,
    get_distinct_trips,
)
from tripmart.operators.near_duplicates import near_duplicate_groups
from tripmart.plans.meter_intake import LoadRequest, prepare_load
from tripmart.plans.meter_load import MeterWarehouse, skip_if_refused
from tripmart.scratch import new_scratch_path
from tripmart.sources.dataset import read_table, read_tables
from tripmart.sources.landing import landed_files
from tripmart.sources.tables import UnpartitionedTable

_CHECK_TOTALS = ("quality_checks_passed", "quality_checks_total")
_SUMMARY_COLUMNS = ("load_no", *_CHECK_TOTALS)
_COUNT_COLUMNS = (
    "bronze_rows",
    "silver_rows",
    "gold_rows",
    "check_rows",
    "log_rows",
    "loaded_trips",
    "gold_dates",
)
_LOAD_METRICS_SCHEMA = {
    **dict.fromkeys(("load_no", *_COUNT_COLUMNS), "bigint"),
    "gold_revenue": "double",
    **dict.fromkeys(_CHECK_TOTALS, "bigint"),
}

_READ_BY_NAME_SQL = """
SELECT (SELECT count(*) FROM {namespace}.bronze_taxi_trips) AS bronze_rows,
    (SELECT count(*) FROM {namespace}.silver_taxi_trips) AS silver_rows,
    (SELECT count(*) FROM {namespace}.gold_daily_zone_metrics) AS gold_rows,
    (SELECT count(*) FROM {namespace}.data_quality_results) AS check_rows,
    (SELECT count(*) FROM {namespace}.pipeline_run_log) AS log_rows,
    (SELECT count_if(ingested_at_utc = to_timestamp_ntz(:started_at))
        FROM {namespace}.silver_taxi_trips) AS loaded_trips,
    (SELECT count(DISTINCT pickup_date) FROM {namespace}.gold_daily_zone_metrics) AS gold_dates,
    (SELECT sum(total_revenue) FROM {namespace}.gold_daily_zone_metrics) AS gold_revenue
"""


def _create_warehouse(spark: SparkSession) -> MeterWarehouse:
    return MeterWarehouse(spark, new_scratch_path(spark, "meter-warehouse"))


def _generate_load_requests(
    spark: SparkSession, data_dir: str
) -> Iterator[LoadRequest]:
    """Recreate the source files from the meter rows, and yield their load requests in load order."""
    meter_rows, loads = read_tables(spark, data_dir, "meter_trips", "meter_loads")
    sorted_loads = sorted(
        loads.select("load_no", "source_file", "started_at_utc").collect()
    )
    with landed_files(meter_rows, [load.source_file for load in sorted_loads]) as paths:
        for load_no, source_file, started_at_utc in sorted_loads:
            yield LoadRequest(
                paths[source_file],
                source_file,
                load_no,
                started_at_utc.replace(tzinfo=UTC),
            )


def _run_loads(spark: SparkSession, data_dir: str) -> MeterWarehouse:
    warehouse = _create_warehouse(spark)
    warehouse.load_backlog(_generate_load_requests(spark, data_dir))
    return warehouse


def meter_ingest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Gold table after all requested loads: rounded metrics per day and pickup location."""
    return _run_loads(spark, data_dir).gold.read()


def meter_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run log, which records layer row counts after each successful load."""
    return _run_loads(spark, data_dir).run_log.read().drop("run_id", "duration_seconds")


def meter_check_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored results of the eight table checks after each load."""
    return _run_loads(spark, data_dir).check_history.read().drop("run_id")


def meter_bronze_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated Bronze records, each with the lineage of the load that first ingested it."""
    warehouse = _create_warehouse(spark)
    for request in _generate_load_requests(spark, data_dir):
        with skip_if_refused(request):
            warehouse.merge_bronze(prepare_load(spark, request))
    lineage_columns = (
        "source_record_id",
        "load_no",
        "source_file",
        "source_month",
        "ingested_at_utc",
    )
    return warehouse.bronze.read().select(*lineage_columns, *TRIP_KEY, "total_amount")


def meter_silver_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Silver table: one row per trip, from the latest load with a valid record for that trip."""
    return _run_loads(spark, data_dir).silver.read().drop("vendorid")


def meter_named_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics queried from the five catalog tables after each successful load, with its check totals."""
    namespace = f"meter_{uuid4().hex}"
    warehouse = MeterWarehouse(
        spark, new_scratch_path(spark, "meter-warehouse"), namespace=namespace
    )
    snapshots = UnpartitionedTable(
        spark, new_scratch_path(spark, "table-readings"), _LOAD_METRICS_SCHEMA
    )
    for request in _generate_load_requests(spark, data_dir):
        if summary := warehouse.serve(request):
            sql_params = {"started_at": summary["run_utc"].isoformat()}
            metrics = spark.sql(
                _READ_BY_NAME_SQL.format(namespace=namespace), sql_params
            )
            snapshots.append(
                metrics.withColumns(
                    {
                        name: F.lit(summary[name]).cast("bigint")
                        for name in _SUMMARY_COLUMNS
                    }
                )
            )
    return snapshots.read()


def meter_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all loads in one pass, and summarize Bronze, Silver and Gold by pickup month."""
    warehouse = _create_warehouse(spark)
    warehouse.backfill(*read_tables(spark, data_dir, "meter_trips", "meter_loads"))
    return meter_profiles.summarize_layers_by_month(
        warehouse.bronze.read(), warehouse.silver.read(), warehouse.gold.read()
    )


def meter_trips_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Silver trips per source month, and how many were picked up outside that month."""
    return meter_profiles.count_trips_by_source_month(
        *read_tables(spark, data_dir, "meter_trips", "meter_loads")
    )


def meter_refreshed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Gold dates refreshed by each load, with their arrival lag and new trip count."""
    return meter_profiles.summarize_refreshed_dates(
        *read_tables(spark, data_dir, "meter_trips", "meter_loads")
    )


def meter_file_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's row count funnel from source to Silver."""
    return meter_profiles.compute_file_funnel(
        read_table(spark, data_dir, "meter_trips")
    )


def meter_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip keys with conflicting records, which deduplication would hide."""
    return meter_profiles.find_key_conflicts(read_table(spark, data_dir, "meter_trips"))


def meter_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, non-finite and distinct values per file and column."""
    return meter_profiles.profile_columns(read_table(spark, data_dir, "meter_trips"))


def near_duplicate_trip_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of trips whose timestamps differ by a few seconds, which exact-key deduplication misses."""
    groups = near_duplicate_groups(
        get_distinct_trips(read_table(spark, data_dir, "meter_trips"))
    )
    return groups.withColumnsRenamed(SILVER_TO_SOURCE_COLUMNS)
