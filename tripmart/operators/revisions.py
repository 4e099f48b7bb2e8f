"""Derive the changes made by each batch of a feed from the trip version history, without replaying the batches."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from tripmart.functions.labels import (
    all_matching_labels,
    join_labels,
    first_matching_label,
)
from tripmart.operators.cleaning import clean_trips
from tripmart.schemas import TRIP_INPUT_SCHEMA
from tripmart.scratch import truncate_lineage

# Maps each lateness band to its exclusive lower bound in days, in descending order.
LATENESS_BANDS = {"over_62": 62, "days_32_62": 31, "days_8_31": 7, "days_1_7": 0}

# Published revenue counts as restated when it changes by more than this amount.
REVENUE_RESTATEMENT_THRESHOLD = 0.0001

# Silver columns required by ``find_reverted_trips``.
REPLAY_COMPARISON_COLUMNS = (
    "trip_id",
    "batch_no",
    "pickup_date",
    "pickup_zone",
    "revenue",
)

_RUNNING_TOTAL_TYPE = "decimal(28,12)"


def clean_trips_per_batch(feed: DataFrame) -> DataFrame:
    """Clean and deduplicate each batch independently, leaving at most one version per trip id and batch."""
    return clean_trips(feed, ["row_no"], within=["batch_no"])


def _trip_version_window() -> WindowSpec:
    return Window.partitionBy("trip_id").orderBy("batch_no")


def _with_previous_version(feed: DataFrame, *columns: str) -> DataFrame:
    """Add a ``previous`` struct holding ``columns`` from the trip's prior version; null for a new trip."""
    return clean_trips_per_batch(feed).withColumn(
        "previous", F.lag(F.struct(*columns)).over(_trip_version_window())
    )


def _cumulative_batch_window(*keys: str) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy("batch_no")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def build_trip_version_history(feed: DataFrame) -> DataFrame:
    """Return every version of every trip, with the batch that replaced it in ``replaced_in_batch``."""
    return clean_trips_per_batch(feed).withColumn(
        "replaced_in_batch", F.lead("batch_no").over(_trip_version_window())
    )


def silver_as_of(versions: DataFrame, batch_no: int) -> DataFrame:
    """Reconstruct the Silver snapshot after a batch from the output of ``build_trip_version_history``."""
    is_current = F.col("replaced_in_batch").isNull() | (
        F.col("replaced_in_batch") > batch_no
    )
    return versions.filter((F.col("batch_no") <= batch_no) & is_current)


def affected_dates(feed: DataFrame) -> DataFrame:
    """Count incoming trips, replaced trips and the resulting total per batch and pickup date."""
    deltas = _with_previous_version(feed, "pickup_date").selectExpr(
        "batch_no",
        "stack(2, pickup_date, 1, previous.pickup_date, -1) AS (pickup_date, change)",
    )
    per_date = (
        deltas.filter("pickup_date IS NOT NULL")
        .groupBy("batch_no", "pickup_date")
        .agg(
            F.expr("count_if(change > 0) AS incoming_trips"),
            F.expr("count_if(change < 0) AS replaced_trips"),
        )
    )
    trips_after = F.expr("sum(incoming_trips - replaced_trips)").over(
        _cumulative_batch_window("pickup_date")
    )
    return per_date.withColumn("trips_after", trips_after)


def find_corrections(feed: DataFrame) -> DataFrame:
    """Return a change log of the trip versions whose typed values differ from the previous version."""
    compared_cols = [name for name in TRIP_INPUT_SCHEMA if name != "trip_id"]
    changed_cols = all_matching_labels(
        {name: f"{name} IS DISTINCT FROM previous.{name}" for name in compared_cols}
    )
    updates = _with_previous_version(
        feed, "batch_no", "pickup_date", "revenue", *compared_cols
    ).filter("previous IS NOT NULL")
    return updates.select(
        "trip_id",
        "batch_no",
        F.col("previous.batch_no").alias("previous_batch_no"),
        join_labels(changed_cols).alias("changed_columns"),
        F.col("previous.pickup_date").alias("old_pickup_date"),
        F.col("pickup_date").alias("new_pickup_date"),
        F.col("previous.revenue").alias("old_revenue"),
        F.col("revenue").alias("new_revenue"),
    ).filter("changed_columns != ''")


def find_restatements(feed: DataFrame) -> DataFrame:
    """Find the daily zone metrics that a batch changed after they were published.

    Each version emits a positive delta for its own date and zone and a negative delta for the previous version's.
    Running revenue is a decimal, so retracting a trip leaves no floating-point error; only amounts that overflow the
    decimal type remain doubles.
    """
    keys = ("pickup_date", "pickup_zone")
    deltas = _with_previous_version(feed, *keys, "revenue").selectExpr(
        "batch_no",
        """stack(2, pickup_date, pickup_zone, 1, revenue, previous.pickup_date, previous.pickup_zone, -1,
                 -previous.revenue) AS (pickup_date, pickup_zone, trips, amount)""",
    )
    decimal_amount = F.col("amount").try_cast(_RUNNING_TOTAL_TYPE)
    batch_deltas = (
        deltas.filter("pickup_date IS NOT NULL")
        .groupBy("batch_no", *keys)
        .agg(
            F.sum("trips").alias("trips"),
            F.sum(F.zeroifnull(decimal_amount)).alias("exact"),
            F.sum(
                F.when(decimal_amount.isNull(), F.col("amount")).otherwise(0.0)
            ).alias("beyond"),
        )
    )

    def total_after(name: str) -> Column:
        return F.sum(name).over(_cumulative_batch_window(*keys))

    def total_before(name: str) -> Column:
        return F.sum(name).over(
            _cumulative_batch_window(*keys).rowsBetween(Window.unboundedPreceding, -1)
        )

    running_totals = batch_deltas.select(
        "batch_no",
        *keys,
        total_before("trips").alias("trips_before"),
        total_after("trips").alias("trips_after"),
        (total_before("exact") + total_before("beyond")).alias("revenue_before"),
        F.when(total_after("trips") > 0, total_after("exact") + total_after("beyond"))
        .otherwise(0.0)
        .alias("revenue_after"),
        (F.col("exact") + F.col("beyond")).alias("moved"),
    )
    is_restated = (F.col("trips_after") != F.col("trips_before")) | (
        F.abs("moved") > REVENUE_RESTATEMENT_THRESHOLD
    )
    return running_totals.filter((F.col("trips_before") > 0) & is_restated).drop(
        "moved"
    )


def compute_lateness_profile(feed: DataFrame) -> DataFrame:
    """Group each batch's trips into lateness bands by days behind the latest pickup date of all earlier batches."""
    per_date = truncate_lineage(
        _with_previous_version(feed, "batch_no")
        .groupBy("batch_no", "pickup_date")
        .agg(
            F.count("*").alias("trips"),
            F.count("previous").alias("matched"),
            F.sum("revenue").alias("revenue"),
        )
    )
    prior_batches_window = Window.orderBy("batch_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    batch_max_dates = per_date.groupBy("batch_no").agg(
        F.max("pickup_date").alias("newest")
    )
    high_watermarks = batch_max_dates.select(
        "batch_no", F.max("newest").over(prior_batches_window).alias("newest")
    )
    band_conditions = {
        name: f"datediff(newest, pickup_date) > {days}"
        for name, days in LATENESS_BANDS.items()
    }
    return (
        per_date.join(high_watermarks, "batch_no")
        .groupBy(
            "batch_no",
            first_matching_label(band_conditions, otherwise="on_time").alias("band"),
        )
        .agg(
            F.expr("sum(trips - matched) AS new_trips"),
            F.sum("matched").alias("matched_trips"),
            F.sum("revenue").alias("revenue"),
        )
    )


def find_reverted_trips(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two Silver snapshots and return the trips that reverted to a version from an earlier batch."""
    detail_cols = ("pickup_date", "pickup_zone", "revenue")
    reverted = (
        before.alias("before")
        .join(after.alias("after"), "trip_id")
        .filter("before.batch_no > after.batch_no")
    )
    return reverted.selectExpr(
        "trip_id",
        "before.batch_no AS undone_batch_no",
        *(
            f"{snapshot}.{name} AS {name}_{snapshot}"
            for name in detail_cols
            for snapshot in ("before", "after")
        ),
    )
