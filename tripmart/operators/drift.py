"""Detect drift between each site's persisted Gold and Silver layers, and rebuild only the affected dates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.cells import finite_or_null
from tripmart.functions.labels import first_matching_label
from tripmart.operators.checks import revenues_match_sql
from tripmart.operators.merges import union_batches
from tripmart.operators.metrics import GOLD_KEY, compute_daily_metrics
from tripmart.operators.skew import salted_join

SITE_GOLD_KEY = ("site_id", *GOLD_KEY)
_SITE_DATE = ("site_id", "pickup_date")

_DRIFT_CONDITIONS = {
    "missing_in_gold": "gold_rows = 0",
    "missing_in_silver": "silver_trips = 0",
    "duplicated": "gold_rows > 1",
    "count_differs": "gold_trips != silver_trips",
    "revenue_differs": f"NOT {revenues_match_sql('gold_revenue', 'silver_revenue')}",
}


def detect_drift(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Reconcile the layers per site, date and zone, and label each mismatched key with its first drift condition.

    The layers are unioned into a single aggregation, so null keys match and no join is needed.
    """
    combined_df = union_batches(
        silver.select(*SITE_GOLD_KEY, "revenue", F.lit(True).alias("in_silver")),
        gold.select(
            *SITE_GOLD_KEY, "trip_count", "total_revenue", F.lit(True).alias("in_gold")
        ),
    )
    totals_df = combined_df.groupBy(*SITE_GOLD_KEY).agg(
        F.count("in_silver").alias("silver_trips"),
        F.count("in_gold").alias("gold_rows"),
        F.zeroifnull(F.sum("trip_count")).alias("gold_trips"),
        F.zeroifnull(F.sum(finite_or_null("revenue"))).alias("silver_revenue"),
        F.zeroifnull(F.sum(finite_or_null("total_revenue"))).alias("gold_revenue"),
    )
    metrics = [name for name in totals_df.columns if name not in SITE_GOLD_KEY]
    labeled_df = totals_df.select(
        *SITE_GOLD_KEY,
        first_matching_label(_DRIFT_CONDITIONS).alias("finding"),
        *metrics,
    )
    return labeled_df.filter("finding IS NOT NULL")


def rebuild_drifted_dates(
    silver: DataFrame, gold: DataFrame, findings: DataFrame
) -> DataFrame:
    """Recompute Gold from Silver for each site and date in ``findings``, keeping all other Gold rows unchanged."""
    drifted_dates = findings.select(*_SITE_DATE).distinct()
    measures = [
        finite_or_null(name).alias(name)
        for name in ("revenue", "trip_distance", "trip_minutes")
    ]
    trips = salted_join(
        silver.select(*SITE_GOLD_KEY, "is_peak", *measures),
        drifted_dates,
        _SITE_DATE,
        "semi",
    )
    rebuilt_df = compute_daily_metrics(trips.fillna({"revenue": 0.0}), SITE_GOLD_KEY)
    return salted_join(gold, drifted_dates, _SITE_DATE, "anti").unionByName(rebuilt_df)
