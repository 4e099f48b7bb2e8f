"""Tests for the multi-site quality check, repair, publish and health report jobs."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.awkward_tables import write_edge_case_tables
from tests.builders import list_data_files, values
from tests.comparison import assert_same_rows
from tripmart.operators import checks
from tripmart.operators.drift import detect_drift
from tripmart.operators.facts import compute_layer_facts
from tripmart.operators.health import SiteTables, build_health_reports
from tripmart.plans.health_check import write_health_reports
from tripmart.plans.site_quality import PublishedLayers, check_sites, repair_gold
from tripmart.queries.health import REPORT_TIME
from tripmart.sources.dataset import read_tables

ERROR_CODES = """
    attempt_failed no_summary accounting_mismatch missing_layer bad_gold_counts gold_total_mismatch key_nulls
    duplicate_keys snapshot_drift bad_pickup_time no_checks failed_checks check_totals_mismatch
"""
WARNING_CODES = (
    "no_attempt stale_attempt no_duration run_too_old data_in_future data_too_old"
)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    sites_dir = tmp_path_factory.mktemp("sites")
    write_edge_case_tables(sites_dir)
    table_names = (
        "sites",
        "stored_trips",
        "stored_metrics",
        "run_history",
        "run_attempts",
        "check_results",
    )
    return SiteTables(*read_tables(spark, str(sites_dir), *table_names))


@pytest.mark.parametrize(
    "suite", [checks.CROSS_LAYER_CHECKS, checks.TABLE_CHECKS, checks.MART_TESTS]
)
def test_every_check_has_passing_and_failing_sites(tables, suite, tmp_path):
    results_df = check_sites(
        tables.sites, tables.silver, tables.gold, suite, str(tmp_path / "history")
    )
    outcomes = values(results_df, "check_name", "passed")
    assert len(outcomes) == len(suite) * tables.sites.count()
    assert set(outcomes) == {
        (check.name, passed) for check in suite for passed in (True, False)
    }


def test_cleaning_checks_run_without_gold_and_fail_on_empty_input(tables):
    empty_df = tables.silver.filter("false")
    results_df = checks.run_checks(
        compute_layer_facts(empty_df, bronze=empty_df), checks.CLEANING_CHECKS
    )
    assert results_df.count() == 6
    assert values(results_df.filter("NOT passed"), "check_name") == [
        "bronze_nonempty",
        "silver_nonempty",
    ]


def test_repair_removes_all_drift_and_preserves_unaffected_dates(
    spark, tables, tmp_path
):
    marked_gold_df = tables.gold.withColumn("avg_trip_minutes", F.lit(-1.0))
    drift_df = repair_gold(tables.silver, marked_gold_df, str(tmp_path))
    repaired_df = spark.read.parquet(str(tmp_path / "gold"))
    assert detect_drift(tables.silver, repaired_df).isEmpty()
    drifted_keys = set(values(drift_df, "site_id", "pickup_date"))
    unaffected_rows = [
        row
        for row in marked_gold_df.collect()
        if (row.site_id, row.pickup_date) not in drifted_keys
    ]
    assert drifted_keys and unaffected_rows
    assert_same_rows(
        repaired_df.filter("avg_trip_minutes = -1").collect(), unaffected_rows
    )


def test_republish_is_idempotent_and_preserves_layers_of_blocked_site(
    spark, tables, tmp_path
):
    published = PublishedLayers(spark, str(tmp_path))
    published.gate_and_publish(tables.sites, tables.silver, tables.gold)
    rows_before = [
        layer.read().collect() for layer in (published.silver, published.gold)
    ]
    gate_results_df = published.gate_and_publish(
        tables.sites, tables.silver, tables.gold.filter("site_id != 1")
    )
    assert values(gate_results_df.filter("site_id = 1"), "published") == [False]
    assert sum(row.site_id == 1 for row in rows_before[1]) == 7
    for layer, expected_rows in zip((published.silver, published.gold), rows_before):
        assert_same_rows(layer.read().collect(), expected_rows)


def test_health_reports_include_failing_sites_and_cover_all_codes(tables, tmp_path):
    outcome = write_health_reports(tables, REPORT_TIME, str(tmp_path / "health"))
    reports = [
        json.loads(line)
        for part in list_data_files(tmp_path)
        for line in part.read_text().splitlines()
    ]
    statuses = [report["status"] for report in reports]
    assert set(statuses) == {
        "passed",
        "failed_validation",
        "snapshot_passed_latest_attempt_unknown",
        "refused",
    }
    assert not outcome.is_healthy
    assert outcome.failed_sites == statuses.count("failed_validation")
    assert outcome.refused_sites == statuses.count("refused")
    assert {code for report in reports for code in report["errors"] or []} == set(
        ERROR_CODES.split()
    )
    assert {code for report in reports for code in report["warnings"] or []} == set(
        WARNING_CODES.split()
    )
    (healthy_report,) = (report for report in reports if report["site_id"] == 1)
    assert (healthy_report["status"], healthy_report["warnings"]) == (
        "passed",
        ["data_too_old"],
    )
    assert (
        healthy_report["batch"]["duration_seconds"],
        healthy_report["attempt"]["state"],
    ) == (48.064, "fresh")
    assert (
        healthy_report["snapshot"]["silver_rows"],
        healthy_report["checks"]["checks_total"],
    ) == (7, 3)
    assert healthy_report["freshness"]["newest_pickup_date"] == "2024-04-01"


def test_health_reports_reject_naive_datetime(tables):
    with pytest.raises(ValueError, match="no time zone"):
        build_health_reports(tables, datetime(2024, 4, 2))
