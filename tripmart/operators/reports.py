"""Build the tables for the report pages. All of them read from Gold, never from trip-level data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions import measures
from tripmart.functions.features import iso_weekday, month_label
from tripmart.operators.merges import union_batches
from tripmart.operators.ordering import get_top_rows, with_position

_MEANS = ("avg_distance", "peak_trip_share")

# Maps each cube dimension to its label in the ``grain`` column.
_CUBE_DIMENSIONS = {
    "pickup_month": "month",
    "weekday": "weekday",
    "pickup_zone": "zone",
}


def _compute_subtotals(gold: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate Gold into additive subtotals that ``_measures_from_subtotals`` can roll up to any coarser grain."""
    return gold.groupBy(*keys).agg(
        *measures.reporting_period(),
        F.count("*").alias("gold_rows"),
        measures.total_trips().alias("trip_count"),
        measures.total_revenue().alias("total_revenue"),
        *(
            measures.trip_weighted_sum(mean).alias(f"weighted_{mean}")
            for mean in _MEANS
        ),
    )


def _measures_from_subtotals() -> list[Column]:
    total_trips = measures.total_trips()
    return [
        total_trips.alias("trips"),
        measures.total_revenue().alias("revenue"),
        measures.revenue_per_trip().alias("revenue_per_trip"),
        *(
            F.try_divide(F.sum(f"weighted_{mean}"), total_trips).alias(mean)
            for mean in _MEANS
        ),
    ]


def _aggregate_with_grand_total(
    subtotals: DataFrame, key: str, *aggregates: Column
) -> DataFrame:
    """Aggregate by ``key`` and add a grand total row flagged by ``is_total``, even when the input is empty."""
    placeholder_total = subtotals.sparkSession.range(1, numPartitions=1).select(
        F.lit(True).alias("is_total")
    )
    expanded = union_batches(
        subtotals.withColumn("is_total", F.explode(F.lit([False, True]))),
        placeholder_total,
    )
    return expanded.groupBy(
        "is_total", F.when(~F.col("is_total"), F.col(key)).alias(key)
    ).agg(*aggregates)


def compute_overview(gold: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the five measures and their reporting period, overall or grouped by the ``by`` columns."""
    return gold.groupBy(*by).agg(
        *measures.reporting_period(), *measures.report_measures()
    )


def compute_daily_volume(gold: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the trip count per day."""
    return gold.groupBy(*by, "pickup_date").agg(measures.total_trips().alias("trips"))


def compute_zone_performance(
    gold: DataFrame, zone_col: str = "pickup_zone"
) -> DataFrame:
    """Return the five measures per zone, numbered in ``position`` by descending trip count."""
    zone_measures = gold.groupBy(zone_col).agg(*measures.report_measures())
    return with_position(zone_measures, [F.desc("trips"), F.asc_nulls_last(zone_col)])


def top_zones(
    gold: DataFrame, zone_col: str = "pickup_zone", limit: int = 10
) -> DataFrame:
    """Return the top ``limit`` zones by trip count, with each zone's share of all trips."""
    zone_totals = gold.groupBy(zone_col).agg(measures.total_trips().alias("trips"))
    share = F.try_divide("trips", zone_totals.agg(F.sum("trips")).scalar())
    return get_top_rows(zone_totals, [F.desc("trips"), F.asc(zone_col)], limit).select(
        zone_col, "position", "trips", share.alias("trip_share")
    )


def compute_time_patterns(gold: DataFrame) -> DataFrame:
    """Return the trip count and peak share per day, plus a grand total row."""
    daily_measures = _aggregate_with_grand_total(
        _compute_subtotals(gold, "pickup_date"),
        "pickup_date",
        *_measures_from_subtotals(),
    )
    return daily_measures.selectExpr(
        "if(is_total, 'total', 'day') AS grain",
        "pickup_date",
        "trips",
        "peak_trip_share",
    )


def compute_monthly_totals(gold: DataFrame) -> DataFrame:
    """Return the summary measures per pickup month, plus a grand total row with period ``total``."""
    periods = _aggregate_with_grand_total(
        _compute_subtotals(gold, month_label("pickup_date").alias("period")),
        "period",
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.zeroifnull(F.sum("gold_rows")).alias("gold_rows"),
        *_measures_from_subtotals(),
    )
    return periods.withColumn("period", F.expr("if(is_total, 'total', period)")).drop(
        "is_total"
    )


def build_measure_cube(gold: DataFrame) -> DataFrame:
    """Precompute the five measures for every grouping set of month, weekday and zone, identified by ``grain``.

    Gold is pre-aggregated to the finest grain, so the cube's eightfold expansion applies only to those subtotals.
    """
    month = F.trunc("pickup_date", "month").alias("month")
    subtotals = _compute_subtotals(
        gold, month, iso_weekday("pickup_date").alias("weekday"), "pickup_zone"
    )
    dimension_labels = (
        F.when(F.grouping(column) == 0, label)
        for column, label in _CUBE_DIMENSIONS.items()
    )
    grain = F.ifnull(
        F.nullif(F.concat_ws(",", *dimension_labels), F.lit("")), F.lit("total")
    )
    cube = (
        subtotals.withColumn("pickup_month", month_label("month"))
        .cube(*_CUBE_DIMENSIONS)
        .agg(grain.alias("grain"), *_measures_from_subtotals())
    )
    return cube.select("grain", *(name for name in cube.columns if name != "grain"))
