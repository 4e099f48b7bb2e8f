"""The serving mart: a staging view with a fixed schema, and rounded daily facts refreshed within a lookback window."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.labels import first_matching_label
from tripmart.operators.metrics import GOLD_KEY, compute_rounded_daily_metrics
from tripmart.schemas import GOLD_METRICS_SCHEMA

# Two 31-day months, so a monthly batch that arrives after the next one is still loaded. An empty mart gets a full load.
LOOKBACK_DAYS = 62
EMPTY_MART_CUTOFF = date(1900, 1, 1)

STAGING_SCHEMA = {
    "trip_id": "string",
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "pickup_zone": "string",
    "dropoff_zone": "string",
    "passenger_count": "int",
    "trip_distance": "double",
    "fare_amount": "double",
    "tip_amount": "double",
    "revenue": "double",
    "trip_minutes": "double",
    "pickup_date": "date",
    "is_peak": "int",
}

_STALENESS_CONDITIONS = {
    "missing": "served IS NULL",
    "orphaned": "actual IS NULL",
    "outdated": "served != actual",
}


def build_staging_trips(silver: DataFrame) -> DataFrame:
    """Cast Silver to a stable schema for SQL users. ``passenger_count`` is rounded half to even, null on overflow."""
    rounded = silver.withColumn("passenger_count", F.rint("passenger_count"))
    return rounded.selectExpr(
        *(
            f"try_cast({name} AS {dtype}) AS {name}"
            for name, dtype in STAGING_SCHEMA.items()
        )
    )


def get_lookback_cutoff(mart: DataFrame, lookback_days: int = LOOKBACK_DAYS) -> date:
    """Return the first date that the next build refreshes: ``lookback_days`` before the mart's latest date."""
    (max_date,) = mart.agg(F.max("pickup_date")).first()
    return (
        date.fromordinal(max(1, max_date.toordinal() - lookback_days))
        if max_date
        else EMPTY_MART_CUTOFF
    )


def find_stale_rows(mart: DataFrame, staging: DataFrame) -> DataFrame:
    """Compare the mart with a full rebuild and return its missing, orphaned and outdated keys."""
    metrics = F.struct(*GOLD_METRICS_SCHEMA)
    mart_metrics = mart.select(*GOLD_KEY, metrics.alias("served"))
    expected_metrics = compute_rounded_daily_metrics(staging).select(
        *GOLD_KEY, metrics.alias("actual")
    )
    compared = mart_metrics.join(expected_metrics, list(GOLD_KEY), "full").withColumn(
        "finding", first_matching_label(_STALENESS_CONDITIONS)
    )
    return compared.filter("finding IS NOT NULL").selectExpr(
        *GOLD_KEY,
        "finding",
        "served.trip_count AS mart_trips",
        "actual.trip_count AS true_trips",
        "served.total_revenue AS mart_revenue",
        "actual.total_revenue AS true_revenue",
    )
