"""Queries that ingest the trip feed into Silver and Gold and return the resulting tables and audit records."""

from collections.abc import Iterator
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.clock import utc_now
from tripmart.errors import EmptyBatchError, NoValidTripsError, QualityGateError
from tripmart.functions.labels import join_labels
from tripmart.operators.cleaning import FEED_ORDER, clean_trips
from tripmart.operators.facts import compute_layer_totals
from tripmart.operators.health import build_health_reports
from tripmart.operators.merges import (
    prior_versions,
    split_by_dates,
    classify_upsert_actions,
)
from tripmart.operators.revisions import REPLAY_COMPARISON_COLUMNS, find_reverted_trips
from tripmart.operators.skew import lookup_join
from tripmart.plans.batch_ingest import ingest_batch
from tripmart.plans.batch_withdrawal import (
    WITHDRAWAL_ACTIONS_SCHEMA,
    withdraw_batch,
    get_withdrawn_trips_table,
)
from tripmart.plans.health_check import read_site_tables
from tripmart.plans.journal import LATEST_CHECKS_SCHEMA
from tripmart.plans.recovery_drill import simulate_outage
from tripmart.plans.trip_store import TripStore
from tripmart.scratch import materialize, new_scratch_path
from tripmart.sources.dataset import read_table, get_table_path
from tripmart.sources.filesystem import Location
from tripmart.sources.landing import parse_landed_batch_no, landed_batches
from tripmart.sources.literals import create_empty_df
from tripmart.sources.tables import UnpartitionedTable


def _create_store(spark: SparkSession) -> TripStore:
    return TripStore(spark, new_scratch_path(spark, "trip-store"))


def _ingest_sequentially(store: TripStore, data_dir: str) -> Iterator[str]:
    """Ingest the feed batch by batch, yielding each batch name after its run. Continue past rejected batches."""
    with landed_batches(read_table(store.spark, data_dir, "trip_feed")) as paths:
        for path in paths:
            with suppress(NoValidTripsError, QualityGateError):
                ingest_batch(store, path, FEED_ORDER)
            yield Location(store.spark, path).name


def _ingest_all_batches(spark: SparkSession, data_dir: str) -> TripStore:
    store = _create_store(spark)
    for _ in _ingest_sequentially(store, data_dir):
        pass
    return store


def _build_store_before_last_batch(
    spark: SparkSession, data_dir: str
) -> tuple[TripStore, DataFrame]:
    """Backfill all batches except the last, and return the store and the last batch's raw rows."""
    feed = read_table(spark, data_dir, "trip_feed")
    store = _create_store(spark)
    (last_batch_no,) = feed.agg(F.max("batch_no")).first()
    store.backfill(clean_trips(feed.filter(F.col("batch_no") < last_batch_no)))
    return store, feed.filter(F.col("batch_no") == last_batch_no)


def feed_ingest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Gold table after ingesting every batch through the quality gate."""
    return _ingest_all_batches(spark, data_dir).gold.read()


def feed_run_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's run summary: status, upsert counts, layer row counts and refreshed dates."""
    outcomes = _ingest_all_batches(spark, data_dir).journal.outcomes()
    return outcomes.select(
        parse_landed_batch_no("source_file_name").alias("batch_no"),
        "status",
        "bronze_batch_rows",
        F.col("incoming_valid_unique_trips").alias("valid_unique_trips"),
        F.col("incoming_filtered_or_duplicate_rows").alias(
            "filtered_or_duplicate_rows"
        ),
        "new_trip_ids",
        "existing_trip_ids_matched",
        "silver_rows",
        "gold_rows",
        "date_partitions_refreshed",
        join_labels("affected_dates").alias("affected_dates"),
    )


def feed_latest_checks_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the latest-checks CSV after each batch: the ten quality gate results of the last successful run."""
    store = _create_store(spark)
    schema = {"batch_no": "bigint", "position": "int"} | LATEST_CHECKS_SCHEMA
    snapshots = UnpartitionedTable(
        spark, new_scratch_path(spark, "check-readings"), schema
    )
    for name in _ingest_sequentially(store, data_dir):
        snapshots.append(
            store.journal.read_latest_checks().withColumn(
                "batch_no", parse_landed_batch_no(F.lit(name))
            )
        )
    is_within_tolerance = "check_name = 'gold_revenue_reconciled' AND passed"
    return snapshots.read().withColumn(
        "observed", F.expr(f"if({is_within_tolerance}, 0D, observed)")
    )


def feed_batch_withdrawal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Withdraw the second accepted batch, and return each trip's action and resulting Silver and Gold state."""
    store = _ingest_all_batches(spark, data_dir)
    actions = create_empty_df(spark, WITHDRAWAL_ACTIONS_SCHEMA)
    if second_run := store.journal.history.read().orderBy("run_id").offset(1).first():
        actions = get_withdrawn_trips_table(
            store, withdraw_batch(store, second_run.source_sha256)["run_id"]
        ).read()
    join_keys = ["withdrawn_date", "withdrawn_zone"]
    gold = (
        store.gold.read()
        .select("pickup_date", "pickup_zone", "trip_count")
        .toDF(*join_keys, "gold_trips_left")
    )
    silver = store.silver.read().select(
        "trip_id", "pickup_datetime", "pickup_zone", "revenue"
    )
    return (
        lookup_join(actions, gold, join_keys, "left")
        .fillna({"gold_trips_left": 0})
        .join(silver, "trip_id", "left")
    )


def feed_restart_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily layer totals after the last batch is interrupted between the Silver and Gold writes and rerun."""
    store, last_batch = _build_store_before_last_batch(spark, data_dir)
    with landed_batches(last_batch) as paths, suppress(
        NoValidTripsError, QualityGateError
    ):
        for path in paths:
            simulate_outage(store, path, FEED_ORDER)
            ingest_batch(TripStore(spark, store.root), path, FEED_ORDER)
    totals = compute_layer_totals(
        store.silver.read(), store.gold.read(), by=["pickup_date"]
    )
    return totals.select(
        "pickup_date",
        "silver_rows",
        "silver_revenue",
        "gold_rows",
        "gold_trips",
        "gold_revenue",
    )


def ingested_site_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the whole feed as one batch and return the health report for the resulting store."""
    store = _create_store(spark)
    with suppress(EmptyBatchError, NoValidTripsError, QualityGateError):
        ingest_batch(store, get_table_path(data_dir, "trip_feed"), FEED_ORDER)
    return build_health_reports(read_site_tables(store), utc_now()).select(
        "status",
        join_labels("errors").alias("errors"),
        "batch.bronze_batch_rows",
        "snapshot.silver_rows",
        "snapshot.gold_rows",
        "freshness.newest_pickup_date",
        "checks.checks_total",
        "checks.checks_passed",
    )


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Silver table after upserting the last batch, with each trip labeled inserted, matched or kept."""
    store, last_batch = _build_store_before_last_batch(spark, data_dir)
    incoming = clean_trips(last_batch)
    actions = materialize(
        classify_upsert_actions(store.silver.read(), incoming), "upsert-actions"
    )
    store.apply(incoming)
    silver_with_actions = (
        store.silver.read().join(actions, "trip_id", "left").fillna({"action": "kept"})
    )
    return silver_with_actions.select(
        "trip_id",
        "action",
        "row_no",
        "pickup_datetime",
        "pickup_date",
        "previous_pickup_date",
        "pickup_zone",
        "fare_amount",
        "tip_amount",
        "revenue",
    )


def gold_date_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Gold table after the last batch, flagging rows whose date was recomputed."""
    store, last_batch = _build_store_before_last_batch(spark, data_dir)
    affected_dates = store.apply(clean_trips(last_batch))
    refreshed, unchanged = split_by_dates(store.gold.read(), affected_dates)
    return refreshed.withColumn("refreshed", F.lit(True)).union(
        unchanged.withColumn("refreshed", F.lit(False))
    )


def replay_old_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the later trip versions reverted by replaying the first batch, since upserts are last-write-wins."""
    feed = read_table(spark, data_dir, "trip_feed")
    store = _create_store(spark)
    store.backfill(clean_trips(feed))
    (first_batch_no,) = feed.agg(F.min("batch_no")).first()
    replayed = feed.filter(F.col("batch_no") == first_batch_no)
    later_versions = (
        store.silver.read()
        .filter(F.col("batch_no") > first_batch_no)
        .select(*REPLAY_COMPARISON_COLUMNS)
    )
    pre_replay = materialize(
        prior_versions(
            later_versions, replayed.select("trip_id").distinct(), ["trip_id"]
        ),
        "at-risk",
    )
    store.apply(clean_trips(replayed))
    return find_reverted_trips(pre_replay, store.silver.read())
