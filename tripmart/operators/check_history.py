"""Query check results saved by past runs. Their ``passed`` column is a string and not always a valid boolean."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.cells import parse_flag
from tripmart.functions.measures import check_measures
from tripmart.operators.rows import get_latest_per_key
from tripmart.operators.skew import salted_join

_RUN_KEY = ("site_id", "run_id")


def with_parsed_flags(results: DataFrame) -> DataFrame:
    """Parse ``passed`` as a boolean. Unparseable values become null."""
    return results.withColumn("passed", parse_flag(F.col("passed").cast("string")))


def get_latest_results(results: DataFrame) -> DataFrame:
    """Return the results of each site's latest run."""
    return salted_join(
        results,
        results.groupBy("site_id").agg(F.max("run_id").alias("run_id")),
        _RUN_KEY,
        "semi",
    )


def build_scorecard(results: DataFrame) -> DataFrame:
    """Return each site's latest results, with the run's check count, pass count and pass rate on every row."""
    parsed_df = with_parsed_flags(results)
    latest_totals = get_latest_per_key(
        parsed_df.groupBy(*_RUN_KEY).agg(*check_measures()), ["site_id"], ["run_id"]
    )
    return salted_join(parsed_df, latest_totals, _RUN_KEY)


def summarize_latest_runs(results: DataFrame) -> DataFrame:
    """Sum up each site's latest run: its count, passes, unreadable flags and, in order, the names that failed."""
    parsed_df = with_parsed_flags(results)
    run_totals = parsed_df.groupBy(*_RUN_KEY).agg(
        *check_measures(), F.expr("count_if(passed IS NULL) AS unreadable_flags")
    )
    latest_totals = get_latest_per_key(run_totals, ["site_id"], ["run_id"])
    # Collect names only for the latest run's failures, since those are all the report lists.
    failed_checks = (
        parsed_df.filter("NOT passed")
        .join(
            results.groupBy("site_id").agg(F.max("run_id").alias("run_id")),
            list(_RUN_KEY),
            "semi",
        )
        .groupBy("site_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("result_id", "check_name")))[
                "check_name"
            ].alias("failed_names")
        )
    )
    return latest_totals.join(failed_checks, "site_id", "left").selectExpr(
        "site_id",
        "checks_total",
        "checks_passed",
        "unreadable_flags",
        "ifnull(failed_names, array()) AS failed_names",
    )


def count_weekly_failures(results: DataFrame) -> DataFrame:
    """Count outcomes and distinct failing sites per check and week. Weeks start on Monday."""
    day = F.col("checked_at_utc").cast("date")
    by_week = with_parsed_flags(results).groupBy(
        "check_name", F.date_sub(day, F.weekday(day)).alias("week_start")
    )
    return by_week.agg(
        F.expr("count(*) AS results"),
        F.expr("count_if(passed) AS passes"),
        F.expr("count_if(NOT passed) AS failures"),
        F.expr("count_if(passed IS NULL) AS unreadable"),
        F.expr("count(DISTINCT if(NOT passed, site_id, NULL)) AS failing_sites"),
        F.expr("count_if(passed) / count(*) AS pass_rate"),
    )
