"""Tests for batch withdrawal: version restores, later corrections, rejected withdrawals and failure recovery."""

import json
from datetime import date

import pytest

from tests.builders import list_data_files, make_feed_df, raw_trip, values, write_csv
from tests.comparison import assert_same_rows
from tripmart.cli import main
from tripmart.errors import QualityGateError, UnarchivedTripsError, UnknownBatchError
from tripmart.operators.cleaning import clean_trips
from tripmart.operators.metrics import compute_daily_metrics
from tripmart.plans.batch_ingest import ingest_batch
from tripmart.plans.batch_withdrawal import withdraw_batch, get_withdrawn_trips_table
from tripmart.plans.trip_store import TripStore

BAD_BATCH = [raw_trip(trip_id, "2024-08-09", fare_amount="900") for trip_id in "ABC"]


@pytest.fixture
def store(spark, tmp_path):
    return TripStore(spark, str(tmp_path / "site"))


@pytest.fixture
def ingest(store, tmp_path):
    def ingest_and_get_hash(name: str, records: list[dict], **options) -> str:
        return ingest_batch(
            store, write_csv(tmp_path / f"{name}.csv", records), **options
        )["source_sha256"]

    return ingest_and_get_hash


def _fares_by_trip(store: TripStore) -> dict[str, float]:
    assert_same_rows(
        store.gold.read().collect(),
        compute_daily_metrics(store.silver.read()).collect(),
    )
    return dict(values(store.silver.read(), "trip_id", "fare_amount"))


def _layer_files(store: TripStore) -> set:
    return list_data_files(store.silver.path) | list_data_files(store.gold.path)


def test_withdrawal_restores_deletes_or_keeps_trips_and_skips_withdrawn_versions(
    spark, store, ingest, capsys
):
    overrides = {
        "pickup_datetime": "14.05.2024 17:42",
        "dropoff_datetime": "14.05.2024 18:06",
        "cab_class": "van",
    }
    ingest(
        "first",
        [raw_trip("A", fare_amount="1", **overrides), raw_trip("A", **overrides)],
        time_format="dd.MM.yyyy HH:mm",
    )
    bad_hash = ingest("wrong", BAD_BATCH)
    later_hash = ingest(
        "later",
        [
            raw_trip("C", "2024-05-20", fare_amount="30"),
            raw_trip("B", trip_distance="0"),
        ],
    )
    bronze_files = list_data_files(f"{store.root}/bronze")

    summary = withdraw_batch(store, bad_hash)
    assert (summary["withdrawal"], summary["quality_checks_total"]) == (
        {"kept": 1, "restored": 1, "deleted": 1},
        9,
    )
    assert summary["affected_dates"] == ["2024-05-14", "2024-08-09"]
    actions = values(
        get_withdrawn_trips_table(store, summary["run_id"]).read(), "trip_id", "action"
    )
    assert actions == [("A", "restored"), ("B", "deleted"), ("C", "kept")]
    assert _fares_by_trip(store) == {"A": 21.5, "C": 30}
    assert values(store.silver.read_with_extras([date(2024, 5, 14)]), "cab_class") == [
        "van"
    ]

    files_before = _layer_files(store)
    assert main(["withdraw-batch", bad_hash, "--root", store.root], spark) == 0
    assert (
        json.loads(capsys.readouterr().out) == summary
        and _layer_files(store) == files_before
    )
    withdraw_batch(store, later_hash)
    assert (
        _fares_by_trip(store) == {"A": 21.5}
        and list_data_files(f"{store.root}/bronze") == bronze_files
    )
    assert main(["health", "--root", store.root], spark) == 0


def test_rejected_withdrawal_leaves_layers_unchanged(spark, store, ingest):
    batch_hash = ingest("only", [raw_trip("Z")])
    files_before = _layer_files(store)
    with pytest.raises(UnknownBatchError):
        withdraw_batch(store, "0" * 64)
    with pytest.raises(QualityGateError, match="silver_nonempty"):
        withdraw_batch(store, batch_hash)
    assert _layer_files(store) == files_before

    store.apply(
        clean_trips(
            make_feed_df(spark, [raw_trip("A"), raw_trip("Z", fare_amount="8")])
        )
    )
    with pytest.raises(UnarchivedTripsError):
        withdraw_batch(store, ingest("wrong", BAD_BATCH))
    assert withdraw_batch(store, batch_hash)["withdrawal"] == {
        "kept": 1,
        "restored": 0,
        "deleted": 0,
    }


def test_interrupted_withdrawal_is_recovered_and_batch_can_be_reingested(
    store, ingest, monkeypatch
):
    def raise_connection_error(change):
        raise ConnectionError

    ingest("first", [raw_trip("Z")])
    bad_hash = ingest("wrong", BAD_BATCH)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(store, "_publish_gold", raise_connection_error)
        withdraw_batch(store, bad_hash)
    ingest("wrong", BAD_BATCH)
    history = values(store.journal.history.read(), "run_id", "mode", "silver_rows")
    assert [run[1:] for run in history] == [
        ("batch", 1),
        ("batch", 4),
        ("withdrawal", 1),
        ("batch", 4),
    ]
    assert _fares_by_trip(store) == {"A": 900, "B": 900, "C": 900, "Z": 21.5}
