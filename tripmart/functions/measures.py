"""Report measures: aggregates over Gold or check results that remain correct under any filter and grouping.

Gold stores means, so they are weighted by trip count when re-aggregated. Null and non-finite values count as 0, and
ratios are null when there are no trips.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmart.functions.cells import finite_or_null


def total_trips() -> Column:
    """Return the total trip count."""
    return F.zeroifnull(F.sum("trip_count"))


def total_revenue() -> Column:
    """Return the total revenue."""
    return F.zeroifnull(F.sum(finite_or_null("total_revenue")))


def trip_weighted_sum(mean_column: str) -> Column:
    """Sum a Gold mean column weighted by trip count, recovering the underlying total."""
    return F.zeroifnull(F.sum(finite_or_null(mean_column) * F.col("trip_count")))


def revenue_per_trip() -> Column:
    """Return total revenue divided by total trips."""
    return F.try_divide(total_revenue(), total_trips())


def trip_weighted_mean(mean_column: str) -> Column:
    """Average a Gold mean column, weighted by trip count."""
    return F.try_divide(trip_weighted_sum(mean_column), total_trips())


def report_measures() -> list[Column]:
    """Return the report's five measures under their published names."""
    return [
        total_trips().alias("trips"),
        total_revenue().alias("revenue"),
        revenue_per_trip().alias("revenue_per_trip"),
        trip_weighted_mean("avg_distance").alias("avg_distance"),
        trip_weighted_mean("peak_trip_share").alias("peak_trip_share"),
    ]


def reporting_period() -> list[Column]:
    """Return the first and last pickup date covered."""
    return [
        F.min("pickup_date").alias("first_date"),
        F.max("pickup_date").alias("last_date"),
    ]


def check_measures() -> list[Column]:
    """Return the total number of checks, the number where ``passed`` is true, and the pass rate."""
    total, passed = F.count("*"), F.count_if("passed")
    return [
        total.alias("checks_total"),
        passed.alias("checks_passed"),
        F.try_divide(passed, total).alias("pass_rate"),
    ]
