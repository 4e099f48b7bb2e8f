"""Queries that serve the report's pages and extracts from Gold."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators import reports
from tripmart.operators.demand import LOCATION, count_daily_trips
from tripmart.operators.meter import (
    get_distinct_trips,
    silver_rows,
    replay_silver_loads,
)
from tripmart.operators.metrics import METER_GOLD_KEY, compute_rounded_daily_metrics
from tripmart.operators.ordering import with_rank
from tripmart.operators.skew import salted_join
from tripmart.plans.report_extracts import ReportExtracts
from tripmart.schemas import GOLD_SCHEMA
from tripmart.scratch import materialize, new_scratch_path
from tripmart.session import ensure_parallelism
from tripmart.sources.dataset import read_table, read_tables


def _read_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_metrics")


def operations_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each site's overview KPIs: the five measures and the date range they cover."""
    return reports.compute_overview(_read_gold(spark, data_dir), by=["site_id"])


def daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily trip counts per site for the overview page's line chart."""
    return reports.compute_daily_volume(_read_gold(spark, data_dir), by=["site_id"])


def zone_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip, revenue and distance metrics per pickup zone, ranked by descending trip count."""
    zone_metrics = reports.compute_zone_performance(_read_gold(spark, data_dir))
    return zone_metrics.select(
        "pickup_zone",
        "position",
        "trips",
        "revenue",
        "revenue_per_trip",
        "avg_distance",
    )


def time_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count and peak share per day, with totals."""
    return reports.compute_time_patterns(_read_gold(spark, data_dir))


def measure_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five measures for every combination of month, weekday and zone."""
    return reports.build_measure_cube(_read_gold(spark, data_dir))


def meter_report_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly and overall report KPIs, computed from the rounded Gold metrics after all meter loads."""
    meter_rows, loads = read_tables(spark, data_dir, "meter_trips", "meter_loads")
    silver = silver_rows(replay_silver_loads(ensure_parallelism(meter_rows), loads))
    return reports.compute_monthly_totals(
        compute_rounded_daily_metrics(silver, METER_GOLD_KEY)
    )


def top_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten pickup locations in the meter files by trip count."""
    return reports.top_zones(
        count_daily_trips(
            get_distinct_trips(read_table(spark, data_dir, "meter_trips"))
        ),
        LOCATION,
    )


def report_extract_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the Gold extract through CSV, adding each row's rank in its site and the site's exported check count."""
    extracts = ReportExtracts(spark, new_scratch_path(spark, "extracts"))
    extracts.export(*read_tables(spark, data_dir, "stored_metrics", "check_results"))
    check_counts = (
        extracts.read_checks().groupBy("site_id").agg(F.count("*").alias("site_checks"))
    )
    imported = salted_join(
        extracts.read_gold(), check_counts, ["site_id"], "left"
    ).fillna({"site_checks": 0})
    ranked = with_rank(
        materialize(imported, "imported"),
        ["site_id"],
        slice_by="pickup_date",
        order=["pickup_zone"],
    )
    return ranked.select("site_id", "position", *GOLD_SCHEMA, "site_checks")
