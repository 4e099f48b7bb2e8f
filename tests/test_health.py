"""Tests for health report statuses, using one site per failure mode. All records are synthetic."""

from datetime import date, datetime

import pytest

from tests.builders import make_df, make_summary_json
from tripmart import schemas
from tripmart.operators.health import FAILED, REFUSED, SiteTables, build_health_reports
from tripmart.queries.health import REPORT_TIME

PASSED = "passed"
UNKNOWN = "snapshot_passed_latest_attempt_unknown"

SCHEMAS = {
    "sites": schemas.SITE_LIMITS_SCHEMA,
    "silver": {"site_id": "bigint"} | schemas.SILVER_SCHEMA,
    "gold": {"site_id": "bigint"} | schemas.GOLD_SCHEMA,
    "history": schemas.RUN_HISTORY_SCHEMA,
    "attempts": schemas.RUN_ATTEMPTS_SCHEMA,
    "check_results": schemas.CHECK_RESULTS_SCHEMA,
}


def _silver_rows(**second_row_overrides) -> list[dict]:
    base_row = {
        "trip_id": "A",
        "pickup_datetime": datetime(2024, 3, 30, 23, 59),
        "pickup_zone": "X",
        "dropoff_zone": "Y",
    }
    return [
        base_row,
        base_row | {"trip_id": "B"} | second_row_overrides,
        *(base_row | {"trip_id": trip_id} for trip_id in "CDEFG"),
    ]


def _gold_rows(**second_row_overrides) -> list[dict]:
    base_row = {"pickup_date": date(2024, 3, 30), "pickup_zone": "X", "trip_count": 1}
    return [
        base_row,
        base_row | {"pickup_zone": "Y"} | second_row_overrides,
        *(base_row | {"pickup_zone": zone} for zone in "PQRST"),
    ]


def _history_rows(*omitted_fields: str, **overrides) -> list[dict]:
    truncated_row = {"run_id": 1, "summary": make_summary_json()[:40]}
    return [
        truncated_row,
        {"run_id": 2, "summary": make_summary_json(*omitted_fields, **overrides)},
    ]


def _attempt_rows(**latest_overrides) -> list[dict]:
    previous_attempt = {
        "attempt_id": 1,
        "run_utc": "2024-04-02T05:30:00+02:00",
        "status": "failed",
    }
    return [
        previous_attempt,
        previous_attempt | {"attempt_id": 2, "status": "success"} | latest_overrides,
    ]


def _check_result_rows(*flags: str) -> list[dict]:
    return [
        {"result_id": i, "run_id": 2, "check_name": "any", "passed": flag}
        for i, flag in enumerate(flags)
    ]


HEALTHY_TABLES = {
    "sites": [{}],
    "silver": _silver_rows(),
    "gold": _gold_rows(),
    "history": _history_rows(),
    "attempts": _attempt_rows(),
    "check_results": _check_result_rows("true", "TRUE", "True"),
}

# Each case is (overrides to HEALTHY_TABLES, expected status, expected error and warning codes).
CASES = {
    "healthy": ({}, PASSED, ""),
    "just within its limits": (
        {"sites": [{"max_data_age_days": 3, "max_run_age_hours": 8.5}]},
        PASSED,
        "",
    ),
    "old data": ({"sites": [{"max_data_age_days": 2}]}, PASSED, "data_too_old"),
    "old run": ({"sites": [{"max_run_age_hours": 8.499}]}, PASSED, "run_too_old"),
    "trip of tomorrow": (
        {"silver": _silver_rows(pickup_datetime=datetime(2024, 4, 3))},
        PASSED,
        "data_in_future",
    ),
    "untimed run": (
        {"history": _history_rows("processing_duration_seconds")},
        PASSED,
        "no_duration",
    ),
    "no attempt": ({"attempts": []}, UNKNOWN, "no_attempt"),
    "attempt before the summary": (
        {"attempts": _attempt_rows(run_utc="2024-04-02T03:29:59Z")},
        UNKNOWN,
        "stale_attempt",
    ),
    "failed attempt": (
        {"attempts": _attempt_rows(status="failed")},
        FAILED,
        "attempt_failed",
    ),
    "no Silver": ({"silver": []}, FAILED, "missing_layer"),
    "no Gold": (
        {"gold": [], "sites": [{"max_data_age_days": 0}]},
        FAILED,
        "missing_layer",
    ),
    "null zone": ({"silver": _silver_rows(pickup_zone=None)}, FAILED, "key_nulls"),
    "null time": (
        {"silver": _silver_rows(pickup_datetime=None)},
        FAILED,
        "bad_pickup_time key_nulls",
    ),
    "repeated trip": ({"silver": _silver_rows(trip_id="A")}, FAILED, "duplicate_keys"),
    "repeated Gold key": (
        {"gold": _gold_rows(pickup_zone="X")},
        FAILED,
        "duplicate_keys",
    ),
    "too many trips in Gold": (
        {"gold": _gold_rows(trip_count=4)},
        FAILED,
        "gold_total_mismatch",
    ),
    "negative count in Gold": (
        {"gold": _gold_rows(trip_count=-1)},
        FAILED,
        "bad_gold_counts",
    ),
    "rows lost since the run": (
        {"history": _history_rows(silver_rows=3)},
        FAILED,
        "snapshot_drift",
    ),
    "rows lost in the run": (
        {"history": _history_rows(bronze_batch_rows=9)},
        FAILED,
        "accounting_mismatch",
    ),
    "no summary": ({"history": []}, FAILED, "no_summary"),
    "no checks": ({"check_results": []}, FAILED, "no_checks"),
    "checks cut short": (
        {"check_results": _check_result_rows("true")},
        FAILED,
        "check_totals_mismatch",
    ),
    "failed check": (
        {"check_results": _check_result_rows("true", "False", "true")},
        FAILED,
        "check_totals_mismatch failed_checks",
    ),
    "unreadable flag": (
        {"check_results": _check_result_rows("true", "yes")},
        REFUSED,
        "",
    ),
    "negative count in the summary": (
        {"history": _history_rows(gold_rows=-1)},
        REFUSED,
        "",
    ),
    "attempt without an offset": (
        {"attempts": _attempt_rows(run_utc="2024-04-02T11:50:00")},
        REFUSED,
        "",
    ),
    "negative limit": ({"sites": [{"max_run_age_hours": -1}]}, REFUSED, ""),
}


@pytest.fixture(scope="module")
def reports(spark) -> dict:
    """Build all site reports in one job, so each case also verifies isolation between sites."""
    sites = list(
        enumerate(HEALTHY_TABLES | overrides for overrides, _, _ in CASES.values())
    )
    tables = {
        name: make_df(
            spark,
            [
                row | {"site_id": site_id}
                for site_id, site in sites
                for row in site[name]
            ],
            schema,
        )
        for name, schema in SCHEMAS.items()
    }
    return dict(
        zip(
            CASES,
            build_health_reports(SiteTables(**tables), REPORT_TIME)
            .orderBy("site_id")
            .collect(),
            strict=True,
        )
    )


@pytest.mark.parametrize("case", CASES)
def test_report_has_expected_status_and_codes(reports, case):
    _, status, codes = CASES[case]
    report = reports[case]
    assert (report.status, (report.errors or []) + (report.warnings or [])) == (
        status,
        codes.split(),
    )


def test_refused_site_has_null_metrics(reports):
    report = reports["negative limit"].asDict()
    assert {name for name, value in report.items() if value is not None} == {
        "site_id",
        "generated_utc",
        "status",
    }
