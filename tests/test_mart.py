"""Tests for the mart's lookback window and data quality checks."""

from datetime import date, timedelta

import pytest

from tests.builders import make_feed_df, raw_trip, values
from tripmart.errors import QualityGateError
from tripmart.operators.checks import CheckScope
from tripmart.operators.cleaning import clean_trips
from tripmart.operators.mart import STAGING_SCHEMA, find_stale_rows
from tripmart.plans.mart_build import Mart, create_staging_view

LATEST_DATE = date(2024, 4, 2)


def _trip(days_back: int, **overrides) -> dict:
    return raw_trip(
        f"T{days_back}", str(LATEST_DATE - timedelta(days_back)), **overrides
    )


def test_lookback_refreshes_day_62_but_not_day_63(spark, tmp_path):
    initial = [_trip(days_back) for days_back in (0, 62, 63, 200)]
    updates = [
        _trip(0, pickup_zone="Airport"),
        _trip(62, fare_amount="20"),
        _trip(63, fare_amount="20"),
        _trip(64),
    ]
    mart = Mart(spark, str(tmp_path / "mart"))
    silver_df = clean_trips(make_feed_df(spark, initial, updates))
    mart.build(clean_trips(make_feed_df(spark, initial)))
    mart.build(silver_df)
    days_back = f"datediff(DATE '{LATEST_DATE}', pickup_date)"
    assert values(mart.read(), days_back, "total_revenue") == [
        (0, 25),
        (0, 25),
        (62, 23.5),
        (63, 25),
        (200, 25),
    ]
    findings = values(find_stale_rows(mart.read(), silver_df), days_back, "finding")
    assert findings == [(0, "orphaned"), (63, "outdated"), (64, "missing")]


def test_failed_quality_check_fails_build(spark, tmp_path):
    silver_df = clean_trips(make_feed_df(spark, [_trip(0)]))
    with pytest.raises(QualityGateError, match="staging_trip_id_unique"):
        Mart(spark, str(tmp_path / "mart")).build(silver_df.union(silver_df))


def test_changed_dates_scope_skips_trips_before_lookback(spark, tmp_path):
    silver_df = clean_trips(make_feed_df(spark, [_trip(0), _trip(63)]))
    path = str(tmp_path / "mart")
    Mart(spark, path).build(silver_df)
    with_duplicate_df = silver_df.union(silver_df.filter("trip_id = 'T63'"))
    Mart(spark, path, CheckScope.CHANGED_DATES).build(with_duplicate_df)
    with pytest.raises(QualityGateError, match="staging_trip_id_unique"):
        Mart(spark, path).build(with_duplicate_df)


def test_staging_view_is_queryable_with_sql(spark):
    passenger_counts = ["0.5", "1.5", "2.5", "-2.6", "3e9", None]
    trips = [
        _trip(days_back, passenger_count=count)
        for days_back, count in enumerate(passenger_counts)
    ]
    create_staging_view(clean_trips(make_feed_df(spark, trips)))
    staging_df = spark.sql("SELECT * FROM staging_trips ORDER BY trip_id")
    assert staging_df.dtypes == list(STAGING_SCHEMA.items())
    assert [row.passenger_count for row in staging_df.collect()] == [
        0,
        2,
        2,
        -3,
        None,
        None,
    ]
