"""Gold layer: daily metrics per pickup zone, aggregated from Silver."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.features import elapsed_seconds
from tripmart.functions.rounding import rounded_mean, rounded_quotient, rounded_sum
from tripmart.operators.ordering import get_top_rows, with_position

GOLD_KEY = ("pickup_date", "pickup_zone")
METER_GOLD_KEY = ("pickup_date", "pickup_location_id")


def compute_daily_metrics(
    silver: DataFrame, keys: Sequence[str] = GOLD_KEY
) -> DataFrame:
    """Aggregate trips into the five Gold metrics, unrounded so that Gold reconciles with Silver to within a cent."""
    return silver.groupBy(*keys).agg(
        F.count("*").alias("trip_count"),
        F.sum("revenue").alias("total_revenue"),
        F.avg("trip_distance").alias("avg_distance"),
        F.avg("trip_minutes").alias("avg_trip_minutes"),
        F.avg("is_peak").alias("peak_trip_share"),
    )


def compute_rounded_daily_metrics(
    silver: DataFrame, keys: Sequence[str] = GOLD_KEY
) -> DataFrame:
    """Compute the five published Gold metrics with exact rounding: 4 decimals for peak share and 2 for the rest."""
    trip_count = F.count("*")
    total_seconds = F.sum(
        elapsed_seconds(F.col("pickup_datetime"), F.col("dropoff_datetime"))
    )
    return silver.groupBy(*keys).agg(
        trip_count.alias("trip_count"),
        rounded_sum("fare_amount", "tip_amount", places=2).alias("total_revenue"),
        rounded_mean("trip_distance", places=2).alias("avg_distance"),
        rounded_quotient(total_seconds, trip_count * 60, places=2).alias(
            "avg_trip_minutes"
        ),
        rounded_quotient(F.sum("is_peak"), trip_count, places=4).alias(
            "peak_trip_share"
        ),
    )


def rank_by_date_and_volume(gold: DataFrame) -> DataFrame:
    """Number Gold rows by date, then by descending trip count."""
    return with_position(
        gold, [F.asc("pickup_date"), F.desc("trip_count"), F.asc("pickup_zone")]
    )


def preview_latest_gold(gold: DataFrame, limit: int = 20) -> DataFrame:
    """Return the top ``limit`` Gold rows, ordered by latest date and then by highest trip count."""
    return get_top_rows(
        gold, [F.desc("pickup_date"), F.desc("trip_count"), F.asc("pickup_zone")], limit
    )
