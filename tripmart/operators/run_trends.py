"""Run history trends: daily throughput, per-date refresh lineage and failure streaks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.cells import parse_date
from tripmart.functions.features import elapsed_seconds
from tripmart.operators.ordering import SORT_PARTITION, sort_into_range_partitions
from tripmart.operators.run_records import get_valid_attempts, get_valid_summaries
from tripmart.operators.skew import salted_join
from tripmart.scratch import truncate_lineage


def compute_daily_throughput(history: DataFrame) -> DataFrame:
    """Aggregate run metrics per UTC day. A rerun processes a file that the same site already processed, on any day.

    Reruns are computed as the day's runs with a source digest minus its first runs, to avoid collecting runs per file.
    """
    runs = truncate_lineage(
        get_valid_summaries(history).selectExpr(
            "date(run_utc) AS run_date",
            *(
                "run_id",
                "site_id",
                "source_sha256",
                "bronze_batch_rows",
                "filtered_rows",
                "duration_seconds",
            ),
        )
    )
    first_runs = (
        runs.filter("source_sha256 IS NOT NULL")
        .groupBy("site_id", "source_sha256")
        .agg(F.min_by("run_date", "run_id").alias("run_date"))
        .groupBy("run_date")
        .agg(F.count("*").alias("first_runs"))
    )
    daily_totals = runs.groupBy("run_date").agg(
        F.count("*").alias("runs"),
        F.count_distinct("site_id").alias("active_sites"),
        F.count("source_sha256").alias("identified_runs"),
        F.sum("bronze_batch_rows").alias("input_rows"),
        F.sum("filtered_rows").alias("filtered_rows"),
        F.expr(
            "sum(if(duration_seconds IS NOT NULL, bronze_batch_rows, NULL)) AS timed_rows"
        ),
        F.sum("duration_seconds").alias("seconds"),
    )
    return daily_totals.join(first_runs, "run_date", "left").selectExpr(
        "run_date",
        "runs",
        "active_sites",
        "identified_runs - zeroifnull(first_runs) AS reruns",
        "input_rows",
        "try_divide(filtered_rows, input_rows) AS filtered_share",
        "try_divide(timed_rows, seconds) AS rows_per_second",
    )


def compute_date_lineage(history: DataFrame) -> DataFrame:
    """Summarize the runs that refreshed each site's Gold dates, with the lag in days to the last refresh."""
    affected_dates = F.array_compact(
        F.array_distinct(F.transform("affected_dates", parse_date))
    )
    refreshes = get_valid_summaries(history).withColumn(
        "pickup_date", F.explode(affected_dates)
    )
    return refreshes.groupBy("site_id", "pickup_date").agg(
        F.count("*").alias("refresh_count"),
        F.min("run_id").alias("first_run_id"),
        F.max("run_id").alias("last_run_id"),
        F.max_by("source_file_name", "run_id").alias("last_source_file"),
        F.datediff(F.max_by("run_utc", "run_id").cast("date"), "pickup_date").alias(
            "days_to_settle"
        ),
    )


def find_failure_streaks(attempts: DataFrame) -> DataFrame:
    """Find each site's unbroken sequences of failed attempts, and the success that ended each.

    Failures that are followed by the same success form one spell. That success is looked for within a sorted slice
    of the attempts, and otherwise taken from the site's later slices, so a busy site is shared among many tasks.
    """
    valid_attempts = get_valid_attempts(attempts).select(
        "site_id", "attempt_id", "attempt_utc", "status", "error_type"
    )
    partitioned = truncate_lineage(
        sort_into_range_partitions(valid_attempts, ["site_id", "attempt_id"])
    ).withColumn(
        "success",
        F.when(F.col("status") == "success", F.struct("attempt_id", "attempt_utc")),
    )
    later_partitions = (
        Window.partitionBy("site_id")
        .orderBy(F.desc(SORT_PARTITION))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    later_successes = (
        partitioned.groupBy("site_id", SORT_PARTITION)
        .agg(F.min("success").alias("success"))
        .select(
            "site_id",
            SORT_PARTITION,
            F.min("success").over(later_partitions).alias("success_after_slice"),
        )
    )
    rest_of_partition = Window.partitionBy("site_id", SORT_PARTITION).orderBy(
        F.desc("attempt_id")
    )
    failures = (
        partitioned.withColumn(
            "success_in_slice", F.min("success").over(rest_of_partition)
        )
        .filter("status = 'failed'")
        .join(later_successes, ["site_id", SORT_PARTITION])
    )
    streaks = failures.groupBy(
        "site_id",
        F.coalesce("success_in_slice", "success_after_slice").alias("recovery"),
    ).agg(
        F.count("*").alias("failures"),
        F.min(F.struct("attempt_id", "attempt_utc", "error_type")).alias("start"),
    )
    started_at = F.col("start.attempt_utc")
    recovered_at = F.col("recovery.attempt_utc")
    return streaks.select(
        F.col("start.attempt_id").alias("first_attempt_id"),
        "site_id",
        "failures",
        F.col("start.error_type").alias("first_error_type"),
        started_at.alias("started_utc"),
        recovered_at.alias("recovered_utc"),
        elapsed_seconds(started_at, recovered_at)
        .cast("double")
        .alias("recovery_seconds"),
    )


def get_attempts_since_last_success(attempts: DataFrame) -> DataFrame:
    """Keep each site's last success and later attempts. Late-arriving attempts can't make dropped ones relevant."""
    last_successes = (
        attempts.filter("status = 'success'")
        .groupBy("site_id")
        .agg(F.max("attempt_id").alias("_last_success"))
    )
    joined = salted_join(attempts, last_successes, ["site_id"], "left")
    return joined.filter("_last_success IS NULL OR attempt_id >= _last_success").drop(
        "_last_success"
    )


def summarize_recent_attempts(recent_attempts: DataFrame) -> DataFrame:
    """Summarize the output of ``get_attempts_since_last_success`` per site."""
    return recent_attempts.groupBy("site_id").agg(
        F.max("attempt_id").alias("latest_attempt_id"),
        F.max_by("status", "attempt_id").alias("latest_status"),
        F.max_by("attempt_utc", "attempt_id").alias("latest_utc"),
        F.expr("max(if(status = 'success', attempt_id, NULL)) AS last_success_id"),
        F.expr("count_if(status = 'failed') AS failures_since_success"),
    )
