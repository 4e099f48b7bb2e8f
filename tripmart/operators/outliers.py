"""Detect outliers among valid trips, since validation has no upper bounds and extreme values distort Gold averages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.ordering import compute_median_bounds
from tripmart.operators.skew import salted_join
from tripmart.scratch import materialize

OUTLIER_MEASURES = ("trip_distance", "fare_amount", "trip_minutes")


def find_outlier_trips(trips: DataFrame, factor: float = 16) -> DataFrame:
    """Return each trip and measure above ``factor`` times its pickup zone's exact lower median, if that is positive."""
    trip_measures = materialize(
        trips.select("trip_id", "pickup_zone", *OUTLIER_MEASURES), "screened-trips"
    )
    unpivoted = trip_measures.unpivot(
        ["pickup_zone"], list(OUTLIER_MEASURES), "measure", "observed"
    )
    pivot_exprs = (
        f"max(if(measure = '{name}', lower_middle, NULL)) AS median_{name}"
        for name in OUTLIER_MEASURES
    )
    median_bounds = compute_median_bounds(
        unpivoted, ["pickup_zone", "measure"], "observed"
    )
    medians = median_bounds.groupBy("pickup_zone").agg(*map(F.expr, pivot_exprs))
    stack_args = ", ".join(
        f"'{name}', {name}, median_{name}" for name in OUTLIER_MEASURES
    )
    with_medians = salted_join(trip_measures, medians, ["pickup_zone"]).selectExpr(
        "trip_id",
        "pickup_zone",
        f"stack({len(OUTLIER_MEASURES)}, {stack_args}) AS (measure, observed, zone_median)",
    )
    median = F.col("zone_median")
    outliers = with_medians.filter((median > 0) & (F.col("observed") > median * factor))
    return outliers.select(
        "trip_id", "measure", "pickup_zone", "observed", "zone_median"
    )
