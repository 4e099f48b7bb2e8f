"""Tests for sketch error bounds and model accuracy on held-out trips."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    METER_ROWS_SCHEMA,
    make_feed_df,
    make_df,
    meter_row,
    raw_trip,
    values,
)
from tests.comparison import assert_same_rows, connect
from tripmart.models.demand import cluster_locations, forecast_demand
from tripmart.models.tariff import Tariff, fit_tariff
from tripmart.models.trips import predict_durations, predict_tipping
from tripmart.operators.cleaning import clean_trips
from tripmart.operators.id_sketches import build_batch_sketches, estimate_distinct_ids
from tripmart.operators.meter import get_distinct_trips
from tripmart.queries import predictions
from tripmart.queries.demand import approx_duration_percentiles
from tripmart.queries.expected_sql import load_expected_sql
from tripmart.queries.feed import approx_distinct_trip_ids
from tripmart.queries.predictions import TRAIN_START_DATE, TEST_START_DATE


def _fetch(data_dir: str, sql: str) -> list[dict]:
    with connect(data_dir) as connection:
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


@pytest.fixture(scope="module")
def meter_trips(data_dir):
    return _fetch(data_dir, load_expected_sql("distinct_meter_trips"))


@pytest.fixture(scope="module")
def feed_trips(data_dir):
    return _fetch(data_dir, load_expected_sql("feed_clean_trips"))


def test_distinct_id_estimates(spark, data_dir):
    batches = defaultdict(list)
    for row in _fetch(data_dir, "FROM trip_feed"):
        batches[row["batch_no"]].append(row["trip_id"] or "")
    estimates = sorted(approx_distinct_trip_ids(spark, data_dir).collect())
    seen_ids = set()
    assert [row.batch_no for row in estimates] == sorted(batches)
    for row in estimates:
        ids = {trip_id for trip_id in batches[row.batch_no] if trip_id.strip()}
        seen_ids |= ids
        assert row.raw_rows == len(batches[row.batch_no])
        assert (row.batch_ids, row.cumulative_ids) == pytest.approx(
            (len(ids), len(seen_ids)), rel=0.05, abs=2
        )


def test_blank_ids_are_not_counted(spark):
    batches = [
        map(raw_trip, ids)
        for ids in ([None, "\u00a0"], ["A", "a", "A ", "A"], ["A", "B"])
    ]
    estimates = estimate_distinct_ids(
        build_batch_sketches(make_feed_df(spark, *batches))
    )
    assert_same_rows(estimates.collect(), [(1, 2, 0, 0), (2, 4, 3, 3), (3, 2, 2, 4)])


def test_duration_percentiles(spark, data_dir, meter_trips):
    durations = defaultdict(list)
    for trip in meter_trips:
        durations[trip["pickup_location_id"]].append(trip["trip_minutes"])
    result = approx_duration_percentiles(spark, data_dir).collect()
    assert {row[0]: row.trips for row in result} == {
        location: len(times) for location, times in durations.items()
    }
    for location, count, *estimates in result:
        sorted_durations = sorted(durations[location])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count), count)
            assert (
                sorted_durations[min_rank - 1]
                <= estimate
                <= sorted_durations[max_rank - 1]
            )


def test_tariff_matches_least_squares_fit(spark, data_dir):
    sql = f"""
        SELECT 1, trip_distance, epoch(tpep_dropoff_datetime - tpep_pickup_datetime) / 60 AS minutes, fare_amount,
            tpep_pickup_datetime < DATE '{TEST_START_DATE}'
        FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM meter_trips)
        WHERE trip_distance > 0 AND trip_distance <= 100 AND minutes > 0 AND minutes <= 180
            AND fare_amount > 0 AND fare_amount <= 500"""
    rows = np.array([list(row.values()) for row in _fetch(data_dir, sql)])
    train = rows[rows[:, 4] == 1]
    test = rows[rows[:, 4] == 0]
    coefficients = np.linalg.lstsq(train[:, :3], train[:, 3])[0]
    rmse = np.sqrt(np.mean((test[:, :3] @ coefficients - test[:, 3]) ** 2))
    (actual,) = predictions.fare_model(spark, data_dir).collect()
    assert tuple(actual) == pytest.approx(
        (len(train), len(test), *coefficients, rmse), rel=1e-9
    )


def test_exact_tariff_is_recovered_despite_duplicate_and_invalid_rows(spark):
    rides = [(1.0, 5), (2.0, 30), (8.0, 12), (3.0, 9)]
    rows = [
        meter_row(
            seconds=60 * minutes,
            trip_distance=miles,
            fare_amount=3 + 2 * miles + minutes / 2,
        )
        for miles, minutes in rides
    ]
    bad_rows = [
        rows[0] | {"source_file": "copy"},
        meter_row(fare_amount=math.nan),
        meter_row(trip_distance=None),
    ]
    meter_df = make_df(spark, rows + bad_rows, METER_ROWS_SCHEMA)
    tariff = fit_tariff(meter_df, TEST_START_DATE)
    assert (tariff.train_rows, tariff.test_rows, tariff.test_rmse) == (4, 0, None)
    assert spark.range(1).select(tariff.expected_fare(F.lit(10), F.lit(20))).first()[
        0
    ] == pytest.approx(33)
    assert fit_tariff(meter_df, date(2000, 1, 1)) == Tariff(train_rows=0, test_rows=4)


def test_duration_model_beats_median_baseline(spark, data_dir, feed_trips):
    inliers = [
        trip
        for trip in feed_trips
        if trip["trip_distance"] <= 100 and trip["trip_minutes"] <= 180
    ]
    median = np.median(
        [
            trip["trip_minutes"]
            for trip in inliers
            if trip["pickup_date"] < TEST_START_DATE
        ]
    )
    result = predictions.trip_duration_model(spark, data_dir).collect()
    held_out = [
        (trip["trip_id"], trip["trip_minutes"])
        for trip in inliers
        if trip["pickup_date"] >= TEST_START_DATE
    ]
    assert_same_rows([row[:2] for row in result], held_out)
    actual, predicted = np.array([row[1:] for row in result]).T
    assert (predicted > 0).all() and np.abs(actual - predicted).mean() <= 0.5 * np.abs(
        actual - median
    ).mean()


def test_tip_model_beats_base_rate_baseline(spark, data_dir, feed_trips):
    labels = {
        trip["trip_id"]: None if trip["tip_amount"] is None else trip["tip_amount"] > 0
        for trip in feed_trips
    }
    train_ids = [
        trip["trip_id"] for trip in feed_trips if trip["pickup_date"] < TEST_START_DATE
    ]
    base_rate = np.mean(
        [labels.pop(trip_id) for trip_id in train_ids if labels[trip_id] is not None]
    )
    result = predictions.tip_likelihood_model(spark, data_dir).collect()
    assert_same_rows([row[:2] for row in result], list(labels.items()))
    assert all(0 <= row.tip_probability <= 1 for row in result)
    actual, predicted = np.array(
        [row[1:] for row in result if row.tipped is not None]
    ).T
    assert np.mean((actual - predicted) ** 2) <= 0.6 * np.mean(
        (actual - base_rate) ** 2
    )


def test_unseen_categories_fall_back_to_training_mean(spark):
    unseen_categories = {"pickup_zone": "Nowhere", "payment_type": "gold"}
    overrides = unseen_categories | {
        "dropoff_datetime": "2024-03-20 19:42",
        "tip_amount": "0",
    }
    trips = clean_trips(
        make_feed_df(
            spark,
            [raw_trip("A", "2024-02-06"), raw_trip("B", "2024-03-20", **overrides)],
        )
    )
    assert_same_rows(
        predict_durations(trips, TEST_START_DATE).collect(), [("B", 120.0, 24.0)]
    )
    assert_same_rows(
        predict_tipping(trips, TEST_START_DATE).collect(), [("B", False, 1.0)]
    )


def test_forecast_beats_seasonal_naive_baseline(spark, data_dir, meter_trips):
    daily_counts = Counter(
        (trip["pickup_location_id"], trip["pickup_date"]) for trip in meter_trips
    )
    locations = {
        location
        for location, day in daily_counts
        if TRAIN_START_DATE <= day < TEST_START_DATE
    }
    days = [TEST_START_DATE + timedelta(offset) for offset in range(14)]
    result = predictions.zone_demand_forecast(spark, data_dir).collect()
    expected = [
        (location, day, daily_counts[location, day])
        for location in locations
        for day in days
    ]
    assert_same_rows([row[:3] for row in result], expected)
    baseline = [
        daily_counts[
            location, TEST_START_DATE - timedelta(7 - (day - TEST_START_DATE).days % 7)
        ]
        for location, day, *_ in result
    ]
    actual, forecast = np.array([row[2:] for row in result]).T
    assert (forecast >= 0).all() and np.sum((actual - forecast) ** 2) <= 0.8 * np.sum(
        (actual - baseline) ** 2
    )


def test_forecast_ignores_trips_outside_training_window(spark):
    train_rows = [
        meter_row(datetime(2024, 1, 1, 9) + timedelta(day)) for day in range(77)
    ]
    excluded_rows = [
        meter_row(f"{day} 09:0{minute}")
        for day in ("2009-01-05", TEST_START_DATE)
        for minute in range(9)
    ]
    trips = get_distinct_trips(
        make_df(
            spark,
            [
                *train_rows,
                *excluded_rows,
                meter_row("2024-03-19 09:00", pulocationid=8),
            ],
            METER_ROWS_SCHEMA,
        )
    )
    forecast = forecast_demand(trips, TRAIN_START_DATE, TEST_START_DATE, days=2)
    assert_same_rows(
        forecast.collect(),
        [(7, TEST_START_DATE, 9, 1.0), (7, TEST_START_DATE + timedelta(1), 0, 1.0)],
    )


def test_clusters_converge_and_explain_profile_variance(spark, data_dir, meter_trips):
    hourly_counts = defaultdict(lambda: np.zeros(24))
    for trip in meter_trips:
        hourly_counts[trip["pickup_location_id"]][trip["pickup"].hour] += 1
    result = sorted(predictions.zone_demand_clusters(spark, data_dir).collect())
    assert [row[:2] for row in result] == sorted(
        (location, counts.sum())
        for location, counts in hourly_counts.items()
        if counts.sum() >= 20
    )
    profiles = np.array([hourly_counts[row[0]] / row.trips for row in result])
    labels = np.array([row.cluster_no - 1 for row in result])
    assert list(dict.fromkeys(labels)) == [0, 1, 2, 3]
    centroids = np.array([profiles[labels == label].mean(axis=0) for label in range(4)])
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(result)), labels]
    assert [row.centre_distance for row in result] == pytest.approx(assigned_distances)
    assert (assigned_distances <= distances.min(axis=1) + 1e-9).all()
    assert np.sum(assigned_distances**2) <= 0.75 * np.sum(
        (profiles - profiles.mean(axis=0)) ** 2
    )


@pytest.mark.parametrize(
    ("hours", "expected"), [([], []), ([8, 8], [1, 1]), ([22, 8, 22, 13], [1, 2, 1, 3])]
)
def test_cluster_count_is_capped_by_distinct_profiles(spark, hours, expected):
    rows = [
        meter_row(datetime(2024, 1, 1, hour), pulocationid=location)
        for location, hour in enumerate(hours)
    ]
    clusters = cluster_locations(
        get_distinct_trips(make_df(spark, rows, METER_ROWS_SCHEMA)), min_trips=1
    )
    assert values(clusters, "pickup_location_id", "cluster_no") == list(
        enumerate(expected)
    )
