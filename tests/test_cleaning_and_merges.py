"""Tests for the cleaning and merge transformations that build Silver and Gold from raw rows."""

import math
from datetime import date, datetime

import pytest

from tests.builders import make_feed_df, make_df, raw_trip, values
from tests.comparison import assert_same_rows
from tripmart.errors import MissingColumnsError
from tripmart.operators import merges
from tripmart.operators.cleaning import clean_trips, find_rejected_rows
from tripmart.operators.metrics import compute_daily_metrics
from tripmart.schemas import TRIP_INPUT_SCHEMA

KEY_COLUMNS = ["trip_id"]


def test_deduplication_keeps_last_valid_row_regardless_of_timestamps(spark):
    rows = [
        raw_trip("A", "2024-05-30"),
        raw_trip("A", fare_amount="11"),
        raw_trip("A", trip_distance="-5"),
    ]
    trips = clean_trips(make_feed_df(spark, rows))
    features = ("pickup_date", "revenue", "trip_minutes", "pickup_hour", "is_peak")
    assert values(trips, *features) == [(date(2024, 5, 14), 14.5, 24.0, 17, 1)]


def test_missing_columns_are_sorted_and_case_sensitive(spark):
    raw_df = (
        make_feed_df(spark, [raw_trip("A")])
        .drop("trip_id")
        .withColumnRenamed("fare_amount", "Fare_Amount")
    )
    with pytest.raises(MissingColumnsError, match="fare_amount, trip_id"):
        clean_trips(raw_df)


def test_typed_input_is_cleaned_like_strings_and_keeps_extra_columns(spark):
    timestamps = (datetime(2024, 1, 2, 9), datetime(2024, 1, 2, 10))
    amounts = [
        (2.0, 10.0, math.inf),
        (math.inf, 10.0, 0.0),
        (2.0, math.nan, 0.0),
        (math.nan, 1.0, 0.0),
    ]
    schema = TRIP_INPUT_SCHEMA | {
        "trip_id": "int",
        "passenger_count": "int",
        "cab.class": "string",
    }
    raw_df = make_df(
        spark,
        [
            (trip_id, *timestamps, "X", "Y", 1, *fields, "van")
            for trip_id, fields in enumerate(amounts)
        ],
        schema,
    )
    assert values(
        clean_trips(raw_df, KEY_COLUMNS),
        "trip_id",
        "tip_amount",
        "revenue",
        "`cab.class`",
    ) == [("0", None, 10.0, "van")]


def test_quarantine_preserves_raw_values(spark):
    rejected = find_rejected_rows(
        make_feed_df(
            spark, [raw_trip("A"), raw_trip("A", fare_amount="$9"), raw_trip("A")]
        )
    )
    actual = values(rejected, "fare_amount", "reason", "kept_row_no")
    assert actual == [("$9", "bad_fare", 3), ("21.5", "superseded", 3)]


@pytest.fixture
def stored(spark):
    return clean_trips(
        make_feed_df(spark, [raw_trip("A"), raw_trip("B", "2024-05-21")])
    )


@pytest.fixture
def incoming(spark):
    return clean_trips(
        make_feed_df(
            spark,
            [raw_trip("C", "2024-06-08"), raw_trip("A", "2024-04-29", tip_amount=None)],
        )
    )


def test_merge_replaces_entire_rows(stored, incoming):
    merged = merges.delete_and_insert(stored.drop("note"), incoming, KEY_COLUMNS)
    assert values(merged, "trip_id", "tip_amount", "note") == [
        ("A", None, None),
        ("B", 3.5, None),
        ("C", 3.5, None),
    ]


def test_merge_helpers_select_rows_by_key(stored, incoming):
    assert values(
        merges.find_new_keys(incoming, stored, KEY_COLUMNS), *KEY_COLUMNS
    ) == ["C"]
    assert values(
        merges.find_matched_keys(incoming, stored, KEY_COLUMNS), *KEY_COLUMNS
    ) == ["A"]
    assert values(
        merges.filter_new_rows(incoming, stored, KEY_COLUMNS), *KEY_COLUMNS
    ) == ["C"]
    assert values(
        merges.prior_versions(stored, incoming, KEY_COLUMNS), "pickup_date"
    ) == [date(2024, 5, 14)]
    assert values(
        merges.filter_newer_rows(stored, incoming, KEY_COLUMNS, ["row_no"]),
        *KEY_COLUMNS
    ) == ["B"]


def test_date_change_affects_both_dates_and_incremental_refresh_matches_full_rebuild(
    stored, incoming
):
    replaced = merges.prior_versions(stored, incoming, KEY_COLUMNS)
    changes = values(
        merges.summarize_date_changes(stored, replaced, incoming),
        "pickup_date",
        "replaced_trips",
        "trips_after",
    )
    assert changes == [
        (date(2024, 4, 29), 0, 1),
        (date(2024, 5, 14), 1, 0),
        (date(2024, 6, 8), 0, 1),
    ]
    gold = compute_daily_metrics(stored)
    silver = merges.delete_and_insert(stored, incoming, KEY_COLUMNS)
    for dates, expected in (
        ([change[0] for change in changes], compute_daily_metrics(silver)),
        ([], gold),
    ):
        refreshed = merges.replace_dates(
            gold, compute_daily_metrics(merges.split_by_dates(silver, dates)[0]), dates
        )
        assert_same_rows(refreshed.collect(), expected.collect())
