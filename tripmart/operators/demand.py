"""Demand and trip durations per pickup location. Trips are pre-aggregated, so windows run over hours or days."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.features import truncate_to_hour, iso_weekday

LOCATION = "pickup_location_id"
PERCENTILES = {"p50_minutes": 0.5, "p90_minutes": 0.9, "p99_minutes": 0.99}


def count_daily_trips(trips: DataFrame) -> DataFrame:
    """Count each location's trips per day, as ``trip_count``."""
    return trips.groupBy(LOCATION, "pickup_date").agg(F.count("*").alias("trip_count"))


def compute_hourly_totals(trips: DataFrame) -> DataFrame:
    """Total the trips and minutes per location and wall-clock hour. Totals are additive across disjoint trip sets."""
    return trips.groupBy(
        LOCATION, truncate_to_hour(F.col("pickup_datetime")).alias("window_start")
    ).agg(F.count("*").alias("trips"), F.sum("trip_minutes").alias("total_minutes"))


def compute_weekly_profile(trips: DataFrame) -> DataFrame:
    """Compute trip count, mean duration and share of the location's trips for each location, weekday and hour."""
    hourly_df = trips.groupBy(
        LOCATION, iso_weekday("pickup_date").alias("weekday"), "pickup_hour", "is_peak"
    ).agg(F.count("*").alias("trips"), F.avg("trip_minutes").alias("avg_trip_minutes"))
    return hourly_df.withColumn(
        "location_share",
        F.col("trips") / F.sum("trips").over(Window.partitionBy(LOCATION)),
    )


def compute_weekly_trend(trips: DataFrame) -> DataFrame:
    """Compare trips in the trailing seven calendar days with the previous seven, for each location and day."""
    window = Window.partitionBy(LOCATION).orderBy("day_no")
    rolling_df = (
        count_daily_trips(trips)
        .withColumn("day_no", F.unix_date("pickup_date"))
        .select(
            LOCATION,
            "pickup_date",
            F.col("trip_count").alias("trips"),
            F.sum("trip_count").over(window.rangeBetween(-6, 0)).alias("week_trips"),
            F.zeroifnull(F.sum("trip_count").over(window.rangeBetween(-13, -7))).alias(
                "previous_week_trips"
            ),
        )
    )
    return rolling_df.withColumn(
        "week_ratio", F.try_divide("week_trips", "previous_week_trips")
    )


def estimate_duration_percentiles(
    trips: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate duration percentiles per location from mergeable sketches, within a relative ``rank_error``."""
    estimates = F.percentile_approx(
        "trip_minutes", list(PERCENTILES.values()), round(1 / rank_error)
    )
    return trips.groupBy(LOCATION).agg(
        F.count("*").alias("trips"),
        *(estimates[index].alias(name) for index, name in enumerate(PERCENTILES))
    )
