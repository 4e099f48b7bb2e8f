"""Tests for the values each data quality suite reports when a defect is injected into valid layers."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.builders import make_feed_df, raw_trip
from tripmart.operators.checks import (
    CROSS_LAYER_CHECKS,
    MART_TESTS,
    TABLE_CHECKS,
    collect_checks,
    run_checks,
)
from tripmart.operators.cleaning import clean_trips
from tripmart.operators.facts import compute_layer_facts
from tripmart.operators.metrics import compute_daily_metrics
from tripmart.scratch import truncate_lineage


@pytest.fixture(scope="module")
def silver(spark):
    return truncate_lineage(
        clean_trips(
            make_feed_df(spark, [raw_trip("A"), raw_trip("B", fare_amount="1.5")])
        )
    )


@pytest.fixture(scope="module")
def gold(silver):
    return truncate_lineage(compute_daily_metrics(silver))


def _get_failed_checks(suite, silver: DataFrame, gold: DataFrame) -> dict[str, float]:
    results = run_checks(compute_layer_facts(silver, gold), suite).collect()
    return {
        result.check_name: result.observed for result in results if not result.passed
    }


def _override_columns(df: DataFrame, **exprs: str) -> DataFrame:
    return df.withColumns({name: F.expr(expr) for name, expr in exprs.items()})


def test_valid_layers_pass_all_checks(silver, gold):
    assert tuple(gold.select("trip_count", "total_revenue").first()) == (2, 30)
    assert (
        _get_failed_checks(
            (*CROSS_LAYER_CHECKS, *TABLE_CHECKS, *MART_TESTS), silver, gold
        )
        == {}
    )


def test_reconciliation_reports_signed_differences_beyond_tolerance(silver, gold):
    drifted_gold = _override_columns(
        gold, trip_count="trip_count - 1", total_revenue="total_revenue + 0.00001"
    )
    expected = {"gold_trip_counts_reconciled": -1, "gold_revenue_reconciled": 0.00001}
    assert _get_failed_checks(CROSS_LAYER_CHECKS, silver, drifted_gold) == expected
    assert (
        _get_failed_checks(
            CROSS_LAYER_CHECKS,
            silver,
            _override_columns(gold, total_revenue="total_revenue + 2e-7"),
        )
        == {}
    )


def test_uniqueness_checks_count_extra_rows_or_duplicate_keys_by_suite(silver, gold):
    tripled_layers = silver.union(silver).union(silver), gold.union(gold).union(gold)
    assert _get_failed_checks(CROSS_LAYER_CHECKS, *tripled_layers) == {
        "trip_id_unique": 4,
        "gold_grain_unique": 2,
    }
    assert _get_failed_checks(TABLE_CHECKS, *tripled_layers) == {
        "trip_id_unique": 2,
        "gold_grain_unique": 1,
    }
    assert _get_failed_checks(MART_TESTS, *tripled_layers) == {
        "staging_trip_id_unique": 2,
        "mart_grain_unique": 1,
    }


def test_suites_count_nulls_differently(silver, gold):
    null_overrides = dict.fromkeys(
        ("trip_id", "pickup_zone", "dropoff_zone"), "string(NULL)"
    )
    invalid_layers = _override_columns(
        silver, **null_overrides, trip_distance="double(NULL)"
    ), _override_columns(gold, avg_distance="double('NaN')")
    assert _get_failed_checks(CROSS_LAYER_CHECKS, *invalid_layers) == {
        "trip_id_unique": 1,
        "positive_distance": 0,
        "zones_complete": 4,
        "gold_metrics_finite": 1,
    }
    assert _get_failed_checks(TABLE_CHECKS, *invalid_layers) == {
        "trip_id_complete": 2,
        "trip_id_unique": 1,
        "locations_complete": 2,
    }
    assert _get_failed_checks(MART_TESTS, *invalid_layers) == {
        "staging_trip_id_not_null": 2,
        "staging_pickup_zone_not_null": 2,
    }


def test_hash_collisions_are_not_counted_as_duplicates(silver, gold, monkeypatch):
    def count_duplicate_rows(trips: DataFrame) -> float:
        results = collect_checks(
            trips,
            lambda ids: compute_layer_facts(trips, gold, trip_ids=ids),
            CROSS_LAYER_CHECKS,
        )
        return next(
            result.observed
            for result in results
            if result.check_name == "trip_id_unique"
        )

    monkeypatch.setattr(F, "xxhash64", lambda name: F.length(name).cast("long"))
    assert (
        count_duplicate_rows(silver),
        count_duplicate_rows(silver.union(silver.filter("trip_id = 'A'"))),
    ) == (0, 1)
