"""Tests for streaming jobs with out-of-order, duplicate and retried micro-batches."""

import re
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from tests.builders import (
    METER_ROWS_SCHEMA,
    list_data_files,
    make_feed_df,
    make_df,
    meter_row,
    raw_trip,
    values,
)
from tripmart.plans.meter_load import MeterWarehouse
from tripmart.plans.trip_store import TripStore
from tripmart.schemas import RUN_ATTEMPTS_SCHEMA
from tripmart.sources.tables import PartitionedTable
from tripmart.streaming.attempts import AttemptTracker
from tripmart.streaming.feed import upsert_micro_batch, ingest_stream
from tripmart.streaming.meter import HourlyDemand, append_stream_to_bronze
from tripmart.streaming.running import (
    process_available_batches,
    replay_in_micro_batches,
)


def test_replay_delivers_each_row_exactly_once_across_restarts(spark, tmp_path):
    batches = []
    for stream in replay_in_micro_batches(spark.range(100), str(tmp_path / "replay")):
        process_available_batches(
            stream,
            lambda df, _: batches.append(values(df, "id")),
            str(tmp_path / "progress"),
        )
    assert len(batches) == 3 and sorted(
        row_id for batch in batches for row_id in batch
    ) == list(range(100))


def test_upsert_ignores_stale_and_duplicate_micro_batches(spark, tmp_path):
    store = TripStore(spark, str(tmp_path))
    feed_df = make_feed_df(spark, [raw_trip("A")], [raw_trip("A", "2024-01-07")])
    upsert_micro_batch(store, feed_df.filter("batch_no = 2"))
    files_before = list_data_files(tmp_path)
    for batch_no in (1, 2):
        upsert_micro_batch(store, feed_df.filter(f"batch_no = {batch_no}"))
    assert list_data_files(tmp_path) == files_before
    assert values(store.gold.read(), "pickup_date") == [date(2024, 1, 7)]


def test_stream_recovers_from_failure_between_silver_and_gold_writes(
    spark, tmp_path, monkeypatch
):
    store = TripStore(spark, str(tmp_path / "site"))
    feed_df = make_feed_df(spark, [raw_trip("A")], [raw_trip("A", "2024-01-07")])
    upsert_micro_batch(store, feed_df.filter("batch_no = 1"))
    (stream,) = replay_in_micro_batches(
        feed_df.filter("batch_no = 2"), str(tmp_path / "replay")
    )
    original_replace_partitions = PartitionedTable.replace_partitions

    def fail_on_gold(table, *args, **kwargs):
        if table.path == store.gold.path:
            raise OSError("made up for the test")
        original_replace_partitions(table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(PartitionedTable, "replace_partitions", fail_on_gold)
        ingest_stream(store, stream)
    ingest_stream(store, stream)
    assert values(store.gold.read(), "pickup_date", "trip_count") == [
        (date(2024, 1, 7), 1)
    ]


def test_hourly_demand_deduplicates_trips_across_batches_and_retries(spark, tmp_path):
    demand = HourlyDemand(spark, str(tmp_path))
    demand.count_piece(
        make_df(
            spark,
            [meter_row("2031-01-01 00:00"), meter_row(vendorid=None)],
            METER_ROWS_SCHEMA,
        ),
        0,
    )
    late_df = make_df(
        spark,
        [meter_row(vendorid=None, fare_amount=99.0), meter_row(seconds=1200)],
        METER_ROWS_SCHEMA,
    )
    for _ in range(2):
        demand.count_piece(late_df, 1)
    hourly_rows = values(
        demand.read(), "year(window_start)", "trips", "avg_trip_minutes"
    )
    assert hourly_rows == [(2024, 2, 15.0), (2031, 1, 10.0)]


def test_late_arriving_success_recomputes_failures_since_success(spark, tmp_path):
    tracker = AttemptTracker(spark, str(tmp_path))

    def ingest_and_get_status(*attempts: tuple[int, str]) -> list[tuple]:
        records = [
            (attempt_id, 1, "2024-01-01T00:00Z", status)
            for attempt_id, status in attempts
        ]
        tracker.take_in(make_df(spark, records, RUN_ATTEMPTS_SCHEMA))
        return values(
            tracker.standing(),
            "latest_attempt_id",
            "last_success_id",
            "failures_since_success",
        )

    assert ingest_and_get_status(
        (2, "failed"), (4, "failed"), (5, "failed"), (6, "running")
    ) == [(5, None, 3)]
    assert ingest_and_get_status((3, "success"), (4, "failed")) == [(5, 3, 2)]
    assert ingest_and_get_status((1, "success"), (2, "failed")) == [(5, 3, 2)]


def test_stream_deduplication_distinguishes_sub_millisecond_timestamps(spark, tmp_path):
    rows = [
        meter_row(seconds=600 + step * 0.0001, source_file=name)
        for step in range(5)
        for name in "abc"
    ]
    warehouse = MeterWarehouse(spark, str(tmp_path / "warehouse"))
    for stream in replay_in_micro_batches(
        make_df(spark, rows, METER_ROWS_SCHEMA), str(tmp_path / "replay")
    ):
        append_stream_to_bronze(warehouse, stream)
    assert warehouse.bronze.read().count() == 5


def test_attempt_tracker_rewrites_only_affected_shards_and_persists_shard_count(
    spark, tmp_path
):
    def make_failed_attempts(attempt_id: int, sites: range):
        return make_df(
            spark,
            [(attempt_id, site, "2024-01-01T00:00Z", "failed") for site in sites],
            RUN_ATTEMPTS_SCHEMA,
        )

    AttemptTracker(spark, str(tmp_path), shards=5).take_in(
        make_failed_attempts(1, range(40))
    )
    tracker = AttemptTracker(spark, str(tmp_path), shards=3)
    files_before = list_data_files(tmp_path)
    tracker.take_in(make_failed_attempts(2, range(1)))
    assert len(files_before) == 5 and len(files_before - list_data_files(tmp_path)) == 1
    assert values(tracker.standing(), "failures_since_success") == [1] * 39 + [2]


def test_upsert_broadcasts_one_filter_and_not_micro_batch_ids(
    spark, tmp_path, monkeypatch, settings
):
    settings(
        {
            "spark.sql.maxMetadataStringLength": "2000",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    store = TripStore(spark, str(tmp_path))
    feed_df = make_feed_df(
        spark,
        [raw_trip("A"), raw_trip("B")],
        [raw_trip("A", "2024-01-07"), raw_trip("C")],
    )
    upsert_micro_batch(store, feed_df.filter("batch_no = 1"))
    plans = []
    original_write = DataFrameWriter.parquet
    original_collect = type(feed_df).collect

    def capture_plan(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return df

    def capture_plan_and_write(writer, *args, **kwargs):
        capture_plan(writer._df)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    monkeypatch.setattr(
        type(feed_df), "collect", lambda df: original_collect(capture_plan(df))
    )
    upsert_micro_batch(store, feed_df.filter("batch_no = 2"))
    broadcasts = re.findall(
        r"BroadcastExchange.*?(?:(bit_or)|FileScan[^\n]*?/(\w+)\])",
        "".join(plans),
        re.DOTALL,
    )
    assert ["".join(source) for source in broadcasts] == ["bit_or", "known", "leaving"]
    assert values(store.silver.read(), "trip_id", "batch_no") == [
        ("A", 2),
        ("B", 1),
        ("C", 2),
    ]
