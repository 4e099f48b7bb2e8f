"""Queries on site health and run records."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tripmart.functions.labels import join_labels
from tripmart.operators import health, run_records, run_trends
from tripmart.plans.health_check import write_health_reports
from tripmart.scratch import new_scratch_path
from tripmart.sources.dataset import read_table, read_tables

# Default as-of time for these queries.
REPORT_TIME = datetime(2024, 4, 2, 12, tzinfo=UTC)


def _stringify_arrays(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: join_labels(name)
            for name, dtype in df.dtypes
            if dtype == "array<string>"
        }
    )


def health_report(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Write the JSON health reports for all sites and read back one status row per site."""
    table_names = (
        "sites",
        "stored_trips",
        "stored_metrics",
        "run_history",
        "run_attempts",
        "check_results",
    )
    tables = health.SiteTables(*read_tables(spark, data_dir, *table_names))
    reports = write_health_reports(
        tables, now, new_scratch_path(spark, "health")
    ).reports
    return _stringify_arrays(reports).select(
        "site_id",
        "status",
        "errors",
        "warnings",
        "batch.run_age_hours",
        "snapshot.silver_rows",
        "snapshot.gold_rows",
        "freshness.newest_pickup_date",
        "checks.checks_total",
        "checks.checks_passed",
    )


def latest_run_state(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Return the age of each site's latest successful run, and whether its batch row counts reconcile."""
    state = health.get_latest_run_state(
        *read_tables(spark, data_dir, "sites", "run_history"), now
    )
    return _stringify_arrays(state).select(
        "site_id", "run_id", "run_age_hours", "duration_seconds", "errors", "warnings"
    )


def snapshot_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each site's stored layers for nulls, duplicates and unreconciled totals."""
    tables = read_tables(
        spark, data_dir, "sites", "stored_trips", "stored_metrics", "run_history"
    )
    return _stringify_arrays(health.audit_snapshots(*tables).drop("warnings"))


def data_freshness(
    spark: SparkSession, data_dir: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Return the age in calendar days of each site's latest trip, checked against its optional freshness threshold."""
    freshness = health.compute_data_freshness(
        *read_tables(spark, data_dir, "sites", "stored_trips"), now
    )
    return _stringify_arrays(freshness.drop("max_data_age_days"))


def check_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each site's latest check results and reconcile the totals with its run summary."""
    rollup = health.roll_up_checks(
        *read_tables(spark, data_dir, "sites", "check_results", "run_history")
    )
    return _stringify_arrays(rollup.drop("warnings"))


def attempt_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each site's latest attempt as fresh, stale, failed, invalid or not recorded."""
    tables = read_tables(spark, data_dir, "sites", "run_attempts", "run_history")
    return _stringify_arrays(health.classify_latest_attempts(*tables))


def run_summaries_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid JSON run summaries into a typed table."""
    return run_records.get_valid_summaries(
        read_table(spark, data_dir, "run_history")
    ).select(
        "run_id",
        "site_id",
        "run_utc",
        "source_sha256",
        "bronze_batch_rows",
        "silver_rows",
        "gold_rows",
        "valid_trips",
        "filtered_rows",
        "duration_seconds",
        "reconciles",
    )


def audit_record_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every malformed field in the run records and site thresholds."""
    tables = read_tables(
        spark, data_dir, "run_history", "run_attempts", "check_results", "sites"
    )
    return run_records.find_violations(*tables)


def run_throughput_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily volume, rejection rate, reruns and throughput across all sites."""
    return run_trends.compute_daily_throughput(
        read_table(spark, data_dir, "run_history")
    )


def date_refresh_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs that refreshed each Gold date partition, and how long it kept receiving updates."""
    return run_trends.compute_date_lineage(read_table(spark, data_dir, "run_history"))


def failure_recovery_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each site's spells of failed attempts, and how long it took to recover."""
    return run_trends.find_failure_streaks(read_table(spark, data_dir, "run_attempts"))
