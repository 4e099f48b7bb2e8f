"""Queries that clean the raw trip feed and track the changes made by each batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.operators import checks, cleaning, id_sketches, merges, metrics, revisions
from tripmart.operators.facts import compute_layer_facts
from tripmart.plans.ordered_silver import write_in_pickup_order
from tripmart.schemas import SILVER_SCHEMA, TRIP_INPUT_SCHEMA
from tripmart.scratch import materialize, new_scratch_path, write_and_reread
from tripmart.sources.dataset import read_table


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trip_feed")


def feed_typed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw row with timestamps and numbers parsed. Unparseable values become null."""
    return cleaning.cast_required_columns(_read_feed(spark, data_dir)).select(
        "row_no", "batch_no", *TRIP_INPUT_SCHEMA
    )


def feed_clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver: the latest valid row for each trip, with its extra columns and derived features."""
    return cleaning.clean_trips(_read_feed(spark, data_dir)).selectExpr(
        "trip_id", "* EXCEPT (trip_id)"
    )


def feed_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the batch quality gate's ten checks on the raw feed and the Silver and Gold derived from it."""
    silver = materialize(
        feed_clean_trips(spark, data_dir).select(*SILVER_SCHEMA), "silver"
    )
    facts = compute_layer_facts(
        silver,
        metrics.compute_daily_metrics(silver),
        bronze=_read_feed(spark, data_dir),
    )
    return checks.run_checks(facts, checks.BATCH_GATE_CHECKS)


def last_batch_trip_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip IDs behind the last batch's upsert counts, flagged as new or matching an existing trip."""
    feed = _read_feed(spark, data_dir)
    ids = materialize(
        cleaning.filter_valid_rows(feed).select("trip_id", "batch_no").distinct(),
        "trip-ids",
    )
    is_last_batch = F.col("batch_no") == feed.agg(F.max("batch_no")).scalar()
    incoming = ids.filter(is_last_batch)
    existing = ids.filter(~is_last_batch)
    new_ids = merges.find_new_keys(incoming, existing, ["trip_id"]).withColumn(
        "is_new", F.lit(True)
    )
    return new_ids.union(
        merges.find_matched_keys(incoming, existing, ["trip_id"]).withColumn(
            "is_new", F.lit(False)
        )
    )


def feed_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantine table: each raw row excluded from Silver, with its rejection reason."""
    quarantine = write_and_reread(
        cleaning.find_rejected_rows(_read_feed(spark, data_dir)),
        new_scratch_path(spark, "quarantine"),
    )
    return quarantine.select("row_no", "batch_no", "trip_id", "reason", "kept_row_no")


def feed_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate trip IDs in the raw feed, with their batch and distinct version counts."""
    return cleaning.summarize_duplicate_ids(_read_feed(spark, data_dir))


def daily_zone_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Gold from the raw feed: trip count, revenue and averages per day and pickup zone, busiest zones first."""
    return metrics.rank_by_date_and_volume(
        metrics.compute_daily_metrics(feed_clean_trips(spark, data_dir))
    )


def latest_busiest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the top 20 Gold rows by most recent date and trip count."""
    preview = metrics.preview_latest_gold(
        metrics.compute_daily_metrics(feed_clean_trips(spark, data_dir))
    )
    return preview.selectExpr("position", "* EXCEPT (position)")


def trips_in_pickup_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Silver in pickup order and return each trip's global and per-day row number."""
    ordered = write_in_pickup_order(
        feed_clean_trips(spark, data_dir), new_scratch_path(spark, "ordered-silver")
    )
    return ordered.select(
        "trip_id", "pickup_datetime", "pickup_date", "position", "day_position"
    )


def affected_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates to recompute for each batch, including the previous dates of trips whose date changed."""
    return revisions.affected_dates(_read_feed(spark, data_dir))


def trip_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a change log of the trips whose values were changed by a later batch."""
    return revisions.find_corrections(_read_feed(spark, data_dir))


def gold_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published daily zone metrics restated by each batch of late-arriving or corrected data."""
    return revisions.find_restatements(_read_feed(spark, data_dir))


def feed_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile late-arriving data per batch, to show whether the mart's lookback window is long enough."""
    return revisions.compute_lateness_profile(_read_feed(spark, data_dir))


def approx_distinct_trip_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-batch and cumulative distinct trip ID counts from a stored sketch of each batch."""
    sketches = write_and_reread(
        id_sketches.build_batch_sketches(_read_feed(spark, data_dir)),
        new_scratch_path(spark, "id-sketches"),
    )
    return id_sketches.estimate_distinct_ids(sketches)
