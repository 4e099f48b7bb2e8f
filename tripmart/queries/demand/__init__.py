"""Queries on trip demand by location and time, and on trip durations."""

from pyspark.sql import DataFrame, SparkSession

from tripmart.operators import demand, routes
from tripmart.operators.cleaning import clean_trips
from tripmart.operators.meter import get_distinct_trips
from tripmart.sources.dataset import read_table


def _read_meter_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_distinct_trips(read_table(spark, data_dir, "meter_trips"))


def hourly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip counts and durations by pickup location, weekday and hour."""
    return demand.compute_weekly_profile(_read_meter_trips(spark, data_dir))


def zone_demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily trip counts per pickup location, with a rolling week-over-week comparison."""
    return demand.compute_weekly_trend(_read_meter_trips(spark, data_dir))


def approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and tail percentiles of trip duration per pickup location."""
    return demand.estimate_duration_percentiles(_read_meter_trips(spark, data_dir))


def route_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's origin-destination table, with median duration and reverse flow."""
    return routes.compute_route_flows(
        clean_trips(read_table(spark, data_dir, "trip_feed"))
    )


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent routes (heavy hitters) in the raw meter files."""
    return routes.find_frequent_routes(read_table(spark, data_dir, "meter_trips"))


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank locations by a PageRank-style random walk over the observed trips."""
    return routes.flow_rank(_read_meter_trips(spark, data_dir))


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all-pairs shortest travel times between locations, using only routes with enough observations."""
    return routes.travel_times(_read_meter_trips(spark, data_dir))
