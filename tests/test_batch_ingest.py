"""Tests for batch ingestion from real files: reruns, corrections, rejected batches, the quality gate and recovery."""

import json
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.builders import (
    RAW_SCHEMA,
    make_arrow_table,
    list_data_files,
    make_feed_df,
    raw_trip,
    values,
    write_csv,
)
from tests.comparison import assert_same_rows
from tripmart.errors import (
    EmptyBatchError,
    MissingColumnsError,
    NoValidTripsError,
    QualityGateError,
)
from tripmart.operators.checks import BATCH_GATE_CHECKS, CheckScope
from tripmart.operators.cleaning import clean_trips
from tripmart.operators.metrics import compute_daily_metrics
from tripmart.plans.batch_ingest import ingest_batch
from tripmart.plans.recovery_drill import simulate_outage
from tripmart.plans.trip_store import TripStore
from tripmart.queries.ingest import feed_run_summaries
from tripmart.sources.batches import SOURCE_ORDER, read_batch

# Trip A has a mistyped tip that is corrected within the same batch. A later batch moves its date two weeks earlier.
INITIAL_BATCH = [
    raw_trip("A", tip_amount="350"),
    raw_trip("B", "2024-05-21"),
    raw_trip("A"),
]
DATE_CHANGE_BATCH = [
    raw_trip("C", "2024-06-08", fare_amount="36.5"),
    raw_trip("A", "2024-04-29", tip_amount=None, cab_class="van"),
]
GOLD_AFTER_DATE_CHANGE = [
    (date(2024, 4, 29), 21.5),
    (date(2024, 5, 21), 25.0),
    (date(2024, 6, 8), 40.0),
]


@pytest.fixture
def store(spark, tmp_path):
    return TripStore(spark, str(tmp_path / "site"))


@pytest.fixture
def filled_store(spark, store):
    store.apply(clean_trips(make_feed_df(spark, INITIAL_BATCH)))
    return store


@pytest.fixture
def journal(store):
    return store.journal


def _revenue_by_date(store: TripStore) -> list[tuple]:
    return values(store.gold.read(), "pickup_date", "total_revenue")


def test_initial_load_rerun_and_correction(store, journal, tmp_path):
    initial_path = write_csv(tmp_path / "first.csv", INITIAL_BATCH)
    assert list(ingest_batch(store, initial_path)["upsert"].values()) == [3, 2, 1, 2, 0]
    bronze_files = list_data_files(f"{store.root}/bronze")
    assert list(ingest_batch(store, initial_path)["upsert"].values()) == [3, 2, 1, 0, 2]
    assert bronze_files and list_data_files(f"{store.root}/bronze") == bronze_files
    assert _revenue_by_date(store) == [
        (date(2024, 5, 14), 25.0),
        (date(2024, 5, 21), 25.0),
    ]

    unaffected_files = {
        file for file in list_data_files(store.root) if "2024-05-21" in str(file)
    }
    summary = ingest_batch(store, write_csv(tmp_path / "move.csv", DATE_CHANGE_BATCH))
    assert summary["affected_dates"] == ["2024-04-29", "2024-05-14", "2024-06-08"]
    assert _revenue_by_date(store) == GOLD_AFTER_DATE_CHANGE
    assert values(store.silver.read_with_extras(), "trip_id", "cab_class") == [
        ("A", "van"),
        ("B", None),
        ("C", None),
    ]
    assert len(unaffected_files) == 2 and unaffected_files <= list_data_files(
        store.root
    )

    assert values(journal.history.read(), "source_file_name") == [
        "first.csv",
        "first.csv",
        "move.csv",
    ]
    assert json.loads(Path(journal.latest_summary.path).read_text()) == summary
    assert values(journal.check_results.read(), "passed") == [True] * 30
    assert values(journal.attempts.read(), "status") == ["success"] * 3
    assert not list(Path(store.root, "staging").iterdir())


def test_custom_format_timestamps_are_parsed_as_wall_clock_and_archived_raw(
    spark, store, tmp_path
):
    dst_gap_trip = raw_trip(
        "A",
        pickup_datetime="03/10/2024 02:30 AM",
        dropoff_datetime=" 03/10/2024 01:00 PM",
    )
    invalid_date_trip = dst_gap_trip | {
        "trip_id": "B",
        "pickup_datetime": "02/30/2024 02:30 AM",
    }
    ingest_batch(
        store,
        write_csv(tmp_path / "rides.csv", [dst_gap_trip, invalid_date_trip]),
        time_format="MM/dd/yyyy hh:mm a",
    )
    assert values(store.silver.read(), "trip_id", "pickup_hour", "trip_minutes") == [
        ("A", 2, 630.0)
    ]
    (archive,) = Path(store.root, "bronze").iterdir()
    assert values(spark.read.parquet(str(archive)), "pickup_datetime") == [
        "02/30/2024 02:30 AM",
        "03/10/2024 02:30 AM",
    ]


@pytest.mark.parametrize(
    "kind", [pa.timestamp("ns"), pa.timestamp("ms"), pa.timestamp("us", "UTC")], ids=str
)
def test_parquet_timestamps_preserve_wall_clock_time_for_any_unit(
    spark, tmp_path, kind
):
    timestamps = {
        "pickup_datetime": datetime(2024, 3, 10, 2, 30),
        "dropoff_datetime": datetime(2024, 3, 10, 3, 0, 0, 1000),
    }
    batch = pa.table(
        {
            name: [value]
            for name, value in raw_trip("A").items()
            if name not in timestamps
        }
    )
    for name, timestamp in timestamps.items():
        batch = batch.append_column(name, pa.array([timestamp], kind))
    pq.write_table(batch, tmp_path / "rides.parquet")
    trips = clean_trips(
        read_batch(spark, str(tmp_path / "rides.parquet")), [SOURCE_ORDER]
    )
    assert values(trips, *timestamps) == [tuple(timestamps.values())]


def test_rejected_batches_only_log_a_failed_attempt(store, journal, tmp_path):
    (tmp_path / "empty.csv").write_text(",".join(RAW_SCHEMA))
    paths_by_error = {
        EmptyBatchError: str(tmp_path / "empty.csv"),
        FileNotFoundError: str(tmp_path / "absent.csv"),
        MissingColumnsError: write_csv(tmp_path / "narrow.csv", [{"trip_id": "A"}]),
        NoValidTripsError: write_csv(
            tmp_path / "invalid.csv", [raw_trip("A", trip_distance="-1")]
        ),
    }
    for error, path in paths_by_error.items():
        with pytest.raises(error):
            ingest_batch(store, path)
    assert list_data_files(store.root) == list_data_files(journal.attempts.path)
    assert values(journal.attempts.read(), "status", "error_type") == [
        ("failed", error.__name__) for error in paths_by_error
    ]


def test_failed_check_is_recorded_and_blocks_publishing(
    filled_store, journal, tmp_path
):
    gold = filled_store.gold
    gold.replace_partitions(
        gold.read([date(2024, 5, 21)]).withColumn("trip_count", F.col("trip_count") + 3)
    )
    files_before = list_data_files(filled_store.root)
    with pytest.raises(QualityGateError) as exc_info:
        ingest_batch(filled_store, write_csv(tmp_path / "move.csv", DATE_CHANGE_BATCH))
    assert exc_info.value.failures == {"gold_trip_counts_reconciled": 3}
    journal_files = list_data_files(journal.attempts.path) | list_data_files(
        journal.check_results.path
    )
    assert list_data_files(filled_store.root) == files_before | journal_files
    assert values(journal.check_results.read().filter("NOT passed"), "observed") == [3]
    assert not journal.latest_checks.exists() and journal.read_latest_checks().isEmpty()


def test_latest_checks_reflect_last_published_run(store, journal, tmp_path):
    initial_path = write_csv(tmp_path / "first.csv", INITIAL_BATCH)
    checks_path = Path(journal.latest_checks.path)
    ingest_batch(store, initial_path)
    initial_checks = checks_path.read_text()
    zero_violation_lines = [f"{check.name},true,0.0" for check in BATCH_GATE_CHECKS[2:]]
    row_count_lines = ["bronze_nonempty,true,3.0", "silver_nonempty,true,2.0"]
    assert initial_checks.splitlines() == [
        "check_name,passed,observed",
        *row_count_lines,
        *zero_violation_lines,
    ]

    simulate_outage(store, write_csv(tmp_path / "move.csv", DATE_CHANGE_BATCH))
    assert checks_path.read_text() == initial_checks
    store.finish_stopped_run()
    recovered_checks = checks_path.read_text()
    assert values(
        journal.read_latest_checks().filter("observed > 0"), "position", "observed"
    ) == [(1, 2), (2, 3)]

    store.gold.replace_partitions(
        store.gold.read([date(2024, 6, 8)]).withColumn(
            "trip_count", F.col("trip_count") + 3
        )
    )
    with pytest.raises(QualityGateError):
        ingest_batch(store, initial_path)
    assert checks_path.read_text() == recovered_checks


def test_changed_dates_scope_still_reports_full_table_row_counts(
    filled_store, tmp_path
):
    gold = filled_store.gold
    gold.replace_partitions(
        gold.read([date(2024, 5, 21)]).withColumn("trip_count", F.col("trip_count") + 3)
    )
    summary = ingest_batch(
        filled_store,
        write_csv(tmp_path / "move.csv", DATE_CHANGE_BATCH),
        scope=CheckScope.CHANGED_DATES,
    )
    assert (
        summary["silver_rows"],
        summary["gold_rows"],
        summary["quality_checks_passed"],
    ) == (3, 3, 10)
    assert _revenue_by_date(filled_store) == GOLD_AFTER_DATE_CHANGE


def test_interrupted_run_is_recovered_and_logged_once(filled_store, journal, tmp_path):
    path = write_csv(tmp_path / "move.csv", DATE_CHANGE_BATCH)
    simulate_outage(filled_store, path)
    assert values(filled_store.silver.read(), "pickup_date") == [
        day for day, _ in GOLD_AFTER_DATE_CHANGE
    ]
    assert values(filled_store.gold.read(), "pickup_date") == [
        date(2024, 5, 14),
        date(2024, 5, 21),
    ]
    ingest_batch(filled_store, path)
    assert _revenue_by_date(filled_store) == GOLD_AFTER_DATE_CHANGE
    assert values(
        journal.history.read(), "upsert.new_trip_ids", "date_partitions_refreshed"
    ) == [(1, 3)]
    assert [
        status for _, status in values(journal.attempts.read(), "attempt_id", "status")
    ] == ["failed", "success"]
    assert filled_store.finish_stopped_run() is None


def test_new_batch_recovers_interrupted_run_first(filled_store, journal, tmp_path):
    simulate_outage(filled_store, write_csv(tmp_path / "move.csv", DATE_CHANGE_BATCH))
    ingest_batch(
        filled_store, write_csv(tmp_path / "next.csv", [raw_trip("D", "2024-07-01")])
    )
    assert _revenue_by_date(filled_store) == [
        *GOLD_AFTER_DATE_CHANGE,
        (date(2024, 7, 1), 25.0),
    ]
    assert values(journal.history.read(), "source_file_name") == [
        "move.csv",
        "next.csv",
    ]


def test_recovery_restores_partition_lost_during_publish(filled_store, tmp_path):
    path = write_csv(tmp_path / "more.csv", [raw_trip("C", cab_class="van")])
    simulate_outage(filled_store, path)
    filled_store.silver.replace_partitions(
        filled_store.silver.read([]), emptied=[date(2024, 5, 14)]
    )
    ingest_batch(filled_store, path)
    silver_df = filled_store.silver.read_with_extras()
    assert values(silver_df, "trip_id", "row_no", "cab_class") == [
        ("A", 3, None),
        ("B", 2, None),
        ("C", None, "van"),
    ]


def test_task_retries_do_not_drop_or_duplicate_rows(spark, filled_store):
    @F.udf("string")
    def fail_on_first_attempt(trip_id):
        if trip_id == "C" and TaskContext.get().attemptNumber() == 0:
            raise OSError("made up for the test")
        return trip_id

    filled_store.apply(
        clean_trips(make_feed_df(spark, DATE_CHANGE_BATCH)).withColumn(
            "trip_id", fail_on_first_attempt("trip_id")
        )
    )
    assert values(filled_store.silver.read(), "trip_id") == ["A", "B", "C"]
    assert _revenue_by_date(filled_store) == GOLD_AFTER_DATE_CHANGE


def test_backfill_populates_empty_store_and_rejects_nonempty_store(spark, store):
    trips = clean_trips(make_feed_df(spark, INITIAL_BATCH, DATE_CHANGE_BATCH))
    store.backfill(trips)
    assert _revenue_by_date(store) == GOLD_AFTER_DATE_CHANGE
    with pytest.raises(FileExistsError):
        store.backfill(trips)


def test_backfill_rejects_store_with_interrupted_first_run(
    spark, store, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(TripStore, "_publish_silver", lambda *_: None)
        simulate_outage(store, write_csv(tmp_path / "first.csv", INITIAL_BATCH))
    with pytest.raises(FileExistsError):
        store.backfill(clean_trips(make_feed_df(spark, DATE_CHANGE_BATCH)))
    assert values(store.silver.read(), "trip_id") == ["A", "B"]


def test_missing_gold_table_is_fully_rebuilt(spark, store):
    store.silver.replace_partitions(clean_trips(make_feed_df(spark, INITIAL_BATCH)))
    store.apply(clean_trips(make_feed_df(spark, DATE_CHANGE_BATCH)))
    assert _revenue_by_date(store) == GOLD_AFTER_DATE_CHANGE


def test_extra_column_can_change_type_and_case_between_batches(store, tmp_path):
    typed_table = make_arrow_table(
        [raw_trip("A", Payment_Type=1)], RAW_SCHEMA | {"Payment_Type": "int"}
    )
    pq.write_table(typed_table, tmp_path / "typed.parquet")
    ingest_batch(store, str(tmp_path / "typed.parquet"))
    ingest_batch(
        store,
        write_csv(
            tmp_path / "text.csv", [raw_trip("B", "2024-05-21", payment_type="cash")]
        ),
    )
    assert values(store.silver.read_with_extras(), "payment_type") == ["1", "cash"]


_TRIPS = st.builds(
    raw_trip,
    st.sampled_from(["A", "B", "C", None]),
    st.sampled_from(["2024-01-01", "2024-01-02", "2023-06-01"]),
    pickup_zone=st.sampled_from(["Harbour", "harbour"]),
    fare_amount=st.sampled_from(["5", "7.125", "-1"]),
)


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(st.lists(st.lists(_TRIPS, min_size=1, max_size=4), min_size=3, max_size=3))
def test_incremental_loads_match_full_rebuild(spark, tmp_path_factory, batches):
    store = TripStore(spark, str(tmp_path_factory.mktemp("site")))
    for batch in batches:
        store.apply(clean_trips(make_feed_df(spark, batch)))
    assert_same_rows(
        store.gold.read().collect(),
        compute_daily_metrics(clean_trips(make_feed_df(spark, *batches))).collect(),
    )


def test_reordered_records_are_treated_as_a_new_batch(store, tmp_path):
    low_fare = raw_trip("A", fare_amount="10")
    high_fare = raw_trip("A", fare_amount="99")
    for name, records in {
        "one.csv": [low_fare, high_fare],
        "other.csv": [high_fare, low_fare],
        "resent.csv": [high_fare, low_fare],
    }.items():
        (tmp_path / name).mkdir()
        write_csv(tmp_path / name / "part.csv", records)
    simulate_outage(store, str(tmp_path / "one.csv"))
    for name in ("other.csv", "resent.csv"):
        ingest_batch(store, str(tmp_path / name))
        assert values(store.silver.read(), "fare_amount") == [10]
        assert len(list(Path(store.root, "bronze").iterdir())) == 2


def test_quality_gate_failure_does_not_block_later_batches(spark, tmp_path):
    overflow_trips = [raw_trip(trip_id, fare_amount="1.7e308") for trip_id in "AB"]
    make_feed_df(spark, overflow_trips, [raw_trip("C")]).write.parquet(
        str(tmp_path / "trip_feed.parquet")
    )
    assert values(feed_run_summaries(spark, str(tmp_path)), "batch_no", "status") == [
        (1, "failed"),
        (2, "success"),
    ]
