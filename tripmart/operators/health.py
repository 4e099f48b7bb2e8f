"""Evaluate the health of every site from its stored layers and run records.

Each input is first aggregated to one row per site. Each report section is a struct over that row, with its own
``errors`` and ``warnings``, so it can be computed on its own or as part of the full report.
"""

from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.clock import utc_literal
from tripmart.functions.features import elapsed_seconds
from tripmart.functions.labels import (
    Conditions,
    all_matching_labels,
    first_matching_label,
)
from tripmart.operators.check_history import summarize_latest_runs
from tripmart.operators.facts import compute_site_facts
from tripmart.operators.run_records import (
    HAS_INVALID_LIMIT,
    IS_INVALID_ATTEMPT,
    parse_attempts,
    parse_summaries,
)

FAILED = "failed_validation"
REFUSED = "refused"

_HAS_LAYERS = "(silver_rows > 0 AND gold_rows > 0)"


@dataclass(frozen=True)
class SiteTables:
    """Input tables for the health report; every table has a ``site_id`` column."""

    sites: DataFrame
    silver: DataFrame
    gold: DataFrame
    history: DataFrame
    attempts: DataFrame
    check_results: DataFrame


def _join_on_site(sites: DataFrame, *facts: DataFrame) -> DataFrame:
    return reduce(lambda joined, df: joined.join(df, "site_id", "left"), facts, sites)


def _get_latest_per_site(records: DataFrame, id_column: str) -> DataFrame:
    latest = F.max_by(F.struct(*records.drop("site_id").columns), id_column)
    return (
        records.groupBy("site_id")
        .agg(latest.alias("latest"))
        .select("site_id", "latest.*")
    )


def _get_latest_summaries(history: DataFrame) -> DataFrame:
    """Parse each site's latest summary. ``summary`` is null if it is invalid, with no fallback to an older one."""
    parsed = parse_summaries(_get_latest_per_site(history, "run_id"))
    return parsed.selectExpr(
        "site_id", "run_id", "if(size(broken_fields) = 0, struct(*), NULL) AS summary"
    )


def _get_latest_attempts(attempts: DataFrame) -> DataFrame:
    return parse_attempts(_get_latest_per_site(attempts, "attempt_id"))


def _build_section(
    *figures: str, errors: Conditions, warnings: Conditions | None = None
) -> Column:
    """Build a section struct from SQL metric expressions and the conditions for its error and warning codes."""
    codes = all_matching_labels(errors).alias("errors"), all_matching_labels(
        warnings or {}
    ).alias("warnings")
    return F.struct(*map(F.expr, figures), *codes)


def _null_unless(condition: str, **figures: str) -> list[str]:
    return [
        f"if({condition}, {value}, NULL) AS {name}" for name, value in figures.items()
    ]


def _run_age_hours(now: datetime) -> Column:
    return F.bround(
        elapsed_seconds(F.col("summary.run_utc"), utc_literal(now)) / 3600, 3
    ).cast("double")


def _batch_section() -> Column:
    count_columns = (
        "bronze_batch_rows",
        "valid_trips",
        "filtered_rows",
        "silver_rows",
        "gold_rows",
    )
    return _build_section(
        "run_id",
        "run_age_hours",
        "bround(summary.duration_seconds, 3) AS duration_seconds",
        *(f"summary.{name}" for name in count_columns),
        errors={
            "no_summary": "run_id IS NULL",
            "invalid_summary": "run_id IS NOT NULL AND summary IS NULL",
            "accounting_mismatch": "NOT summary.reconciles",
        },
        warnings={
            "no_duration": "summary IS NOT NULL AND summary.duration_seconds IS NULL",
            "run_too_old": "run_age_hours > max_run_age_hours",
        },
    )


def _snapshot_section() -> Column:
    null_count_columns = (
        "null_trip_ids",
        "null_pickup_times",
        "null_pickup_zones",
        "null_dropoff_zones",
    )
    error_conditions = {
        "bad_gold_counts": "null_trip_counts + negative_trip_counts > 0",
        "gold_total_mismatch": "null_trip_counts + negative_trip_counts = 0 AND gold_trips != silver_rows",
        "key_nulls": " + ".join(null_count_columns) + " > 0",
        "duplicate_keys": "surplus_trip_rows + surplus_gold_rows > 0",
        "snapshot_drift": "summary.silver_rows != silver_rows OR summary.gold_rows != gold_rows",
    }
    return _build_section(
        *_null_unless(
            _HAS_LAYERS,
            **{
                name: name for name in ("silver_rows", "gold_rows", *null_count_columns)
            },
            duplicate_trip_ids="surplus_trip_rows",
            duplicate_gold_keys="surplus_gold_rows",
            gold_trip_count_sum="if(null_trip_counts = 0, gold_trips, NULL)",
        ),
        errors={
            "missing_layer": f"NOT {_HAS_LAYERS}",
            **{
                code: f"{_HAS_LAYERS} AND ({condition})"
                for code, condition in error_conditions.items()
            },
        },
    )


def _data_age_days(now: datetime) -> Column:
    """Return the data age in calendar days, since pickup times have no time zone. Null if any pickup time is null."""
    age_days = F.datediff(utc_literal(now).cast("date"), F.expr("date(newest_pickup)"))
    return F.when(F.expr("null_pickup_times = 0"), age_days)


def _freshness_section() -> Column:
    return _build_section(
        *_null_unless(
            "null_pickup_times = 0", newest_pickup_date="date(newest_pickup)"
        ),
        "age_days",
        "max_data_age_days",
        errors={"bad_pickup_time": "null_pickup_times > 0"},
        warnings={
            "data_in_future": "age_days < 0",
            "data_too_old": "age_days > max_data_age_days",
        },
    )


def _checks_section() -> Column:
    totals_match = "summary.quality_checks_total <=> checks_total AND summary.quality_checks_passed <=> checks_passed"
    return _build_section(
        *_null_unless(
            "unreadable_flags = 0",
            **{
                name: name for name in ("checks_total", "checks_passed", "failed_names")
            },
        ),
        errors={
            "no_checks": "checks_total IS NULL",
            "invalid_checks": "unreadable_flags > 0",
            "failed_checks": "unreadable_flags = 0 AND checks_passed < checks_total",
            "check_totals_mismatch": f"unreadable_flags = 0 AND summary IS NOT NULL AND NOT ({totals_match})",
        },
    )


def _attempt_state() -> Column:
    state_conditions = {
        "not_recorded": "attempt_id IS NULL",
        "invalid": IS_INVALID_ATTEMPT,
        "failed": "status = 'failed'",
        "stale": "attempt_utc < summary.run_utc",
    }
    return first_matching_label(state_conditions, otherwise="fresh")


def _attempt_section() -> Column:
    return _build_section(
        "attempt_id",
        "state",
        *_null_unless("state != 'invalid'", attempt_utc="attempt_utc"),
        *_null_unless("state = 'failed'", error_type="error_type"),
        errors={
            "invalid_attempt": "state = 'invalid'",
            "attempt_failed": "state = 'failed'",
        },
        warnings={
            "no_attempt": "state = 'not_recorded'",
            "stale_attempt": "state = 'stale'",
        },
    )


def _select_section(per_site: DataFrame, section: Column) -> DataFrame:
    return per_site.select("site_id", section.alias("section")).select(
        "site_id", "section.*"
    )


def get_latest_run_state(
    sites: DataFrame, history: DataFrame, now: datetime
) -> DataFrame:
    """Compute the age of each site's latest successful run and reconcile its batch row counts."""
    per_site = _join_on_site(sites, _get_latest_summaries(history))
    return _select_section(
        per_site.withColumn("run_age_hours", _run_age_hours(now)), _batch_section()
    )


def audit_snapshots(
    sites: DataFrame, silver: DataFrame, gold: DataFrame, history: DataFrame
) -> DataFrame:
    """Audit each site's layers for nulls, duplicates, unreconciled totals and drift from its latest summary."""
    return _select_section(
        _join_on_site(
            compute_site_facts(sites, silver, gold), _get_latest_summaries(history)
        ),
        _snapshot_section(),
    )


def compute_data_freshness(
    sites: DataFrame, silver: DataFrame, now: datetime
) -> DataFrame:
    """Check the age of each site's latest trip against its optional threshold. Sites without trips are omitted."""
    pickup_stats = silver.groupBy("site_id").agg(
        F.max("pickup_datetime").alias("newest_pickup"),
        F.expr("count_if(pickup_datetime IS NULL) AS null_pickup_times"),
    )
    return _select_section(
        sites.join(pickup_stats, "site_id").withColumn("age_days", _data_age_days(now)),
        _freshness_section(),
    )


def roll_up_checks(
    sites: DataFrame, check_results: DataFrame, history: DataFrame
) -> DataFrame:
    """Aggregate each site's latest check results and compare the totals with its latest summary."""
    return _select_section(
        _join_on_site(
            sites, summarize_latest_runs(check_results), _get_latest_summaries(history)
        ),
        _checks_section(),
    )


def classify_latest_attempts(
    sites: DataFrame, attempts: DataFrame, history: DataFrame
) -> DataFrame:
    """Classify each site's latest attempt. A successful attempt that predates the latest summary is stale."""
    per_site = _join_on_site(
        sites, _get_latest_attempts(attempts), _get_latest_summaries(history)
    )
    return _select_section(
        per_site.withColumn("state", _attempt_state()), _attempt_section()
    )


def build_health_reports(tables: SiteTables, now: datetime) -> DataFrame:
    """Build one report per site, with its status, error and warning codes, and five detail sections.

    Any error gives ``failed_validation``; warnings never do. Without errors the status is ``passed`` if the latest
    attempt is a fresh success, else ``snapshot_passed_latest_attempt_unknown``. A site with a negative threshold or a
    malformed latest record is ``refused``, and its codes and sections are null. ``now`` must be timezone-aware.
    """
    per_site = _join_on_site(
        compute_site_facts(tables.sites, tables.silver, tables.gold),
        _get_latest_summaries(tables.history),
        summarize_latest_runs(tables.check_results),
        _get_latest_attempts(tables.attempts),
    ).withColumns(
        {
            "run_age_hours": _run_age_hours(now),
            "age_days": _data_age_days(now),
            "state": _attempt_state(),
        }
    )
    sections = {
        "attempt": _attempt_section(),
        "batch": _batch_section(),
        "snapshot": _snapshot_section(),
        "freshness": F.when(F.expr(_HAS_LAYERS), _freshness_section()),
        "checks": _checks_section(),
    }

    def combine_codes(field: str) -> Column:
        return F.sort_array(
            F.flatten(
                F.array_compact(F.array(*(f"{name}.{field}" for name in sections)))
            )
        )

    status_conditions = {
        REFUSED: f"{HAS_INVALID_LIMIT} OR exists(errors, code -> startswith(code, 'invalid_'))",
        FAILED: "size(errors) > 0",
        "passed": "attempt.state = 'fresh'",
    }
    status = first_matching_label(
        status_conditions, otherwise="snapshot_passed_latest_attempt_unknown"
    )
    reports = (
        per_site.withColumns(sections)
        .withColumns(
            {"errors": combine_codes("errors"), "warnings": combine_codes("warnings")}
        )
        .withColumns({"status": status, "generated_utc": utc_literal(now)})
    )
    details = _null_unless(
        f"status != '{REFUSED}'",
        **{name: name for name in ("errors", "warnings", *sections)},
    )
    return reports.selectExpr("site_id", "generated_utc", "status", *details)
