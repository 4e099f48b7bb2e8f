"""Data quality checks, defined over the facts that ``compute_layer_facts`` returns overall or per site."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tripmart.errors import QualityGateError
from tripmart.operators.bloom import apply_bloom_filter
from tripmart.operators.facts import duplicate_keys

# Tolerance for comparing two revenue totals, relative to the larger magnitude, or absolute if both are below 1.
REVENUE_TOLERANCE = 1e-8


def revenues_match_sql(left: str, right: str) -> str:
    """Return a SQL predicate that tests whether two revenue totals are equal within tolerance."""
    return f"abs({left} - {right}) <= {REVENUE_TOLERANCE} * greatest(1, abs({left}), abs({right}))"


class CheckScope(StrEnum):
    """Which dates of the persisted layers a load validates.

    Checking all dates also detects corruption since the last load, but the cost grows with the full history.
    Checking only the changed dates scales with the size of the load, and leaves the rest to the health report.
    """

    ALL_DATES = "all-dates"
    CHANGED_DATES = "changed-dates"


@dataclass(frozen=True)
class Check:
    """A named SQL expression over the facts. It passes when ``observed`` is 0, unless ``passes`` overrides that."""

    name: str
    observed: str
    passes: str | None = None

    def result(self, observed_type: str) -> str:
        """Return the SQL expression for this check's result struct."""
        passed_sql = self.passes or f"{self.observed} = 0"
        observed_sql = f"CAST({self.observed} AS {observed_type})"
        return f"named_struct('check_name', '{self.name}', 'passed', {passed_sql}, 'observed', {observed_sql})"


BRONZE_NONEMPTY = Check("bronze_nonempty", "bronze_rows", "bronze_rows > 0")
SILVER_NONEMPTY = Check("silver_nonempty", "silver_rows", "silver_rows > 0")

SILVER_CHECKS = (
    SILVER_NONEMPTY,
    Check("trip_id_unique", "surplus_trip_rows"),
    Check(
        "positive_distance",
        "nonpositive_distances",
        "nonpositive_distances + unknown_distances = 0",
    ),
    Check(
        "positive_duration",
        "nonpositive_durations",
        "nonpositive_durations + unknown_durations = 0",
    ),
    Check("zones_complete", "null_pickup_zones + null_dropoff_zones"),
)

CROSS_LAYER_CHECKS = (
    *SILVER_CHECKS,
    Check("gold_grain_unique", "surplus_gold_rows"),
    Check("gold_trip_counts_reconciled", "gold_trips - silver_rows"),
    Check(
        "gold_revenue_reconciled",
        "bround(gold_revenue - silver_revenue, 6)",
        revenues_match_sql("gold_revenue", "silver_revenue"),
    ),
    Check("gold_metrics_finite", "nonfinite_metrics"),
)

CLEANING_CHECKS = (BRONZE_NONEMPTY, *SILVER_CHECKS)
BATCH_GATE_CHECKS = (BRONZE_NONEMPTY, *CROSS_LAYER_CHECKS)

TABLE_CHECKS = (
    SILVER_NONEMPTY,
    Check("trip_id_complete", "null_trip_ids"),
    Check("trip_id_unique", "repeated_trip_ids"),
    Check("positive_distance", "nonpositive_distances"),
    Check("positive_duration", "nonpositive_durations"),
    Check("locations_complete", "rows_lacking_a_zone"),
    Check("gold_grain_unique", "repeated_gold_keys"),
)

METER_LOAD_CHECKS = (BRONZE_NONEMPTY, *TABLE_CHECKS)

MART_TESTS = (
    Check("staging_trip_id_not_null", "null_trip_ids"),
    Check("staging_pickup_datetime_not_null", "null_pickup_times"),
    Check("staging_pickup_zone_not_null", "null_pickup_zones"),
    Check("staging_trip_id_unique", "repeated_non_null_trip_ids"),
    Check("mart_pickup_date_not_null", "null_gold_dates"),
    Check("mart_pickup_zone_not_null", "null_gold_zones"),
    Check("mart_trip_count_not_null", "null_trip_counts"),
    Check("mart_grain_unique", "repeated_gold_keys"),
)


def run_checks(
    facts: DataFrame,
    checks: Iterable[Check],
    keep: Sequence[str] = (),
    observed_type: str = "double",
) -> DataFrame:
    """Evaluate ``checks`` per row of ``facts``, returning ``keep``, ``check_name``, ``passed`` and ``observed``."""
    return facts.selectExpr(
        *keep,
        f"inline(array({', '.join(check.result(observed_type) for check in checks)}))",
    )


def collect_checks(
    silver: DataFrame,
    compute_facts: Callable[[DataFrame], DataFrame],
    checks: Sequence[Check],
    keep: Sequence[str] = (),
    observed_type: str = "double",
) -> list[Row]:
    """Run ``checks`` on one site's layers and collect the results. ``compute_facts`` takes a proxy for Silver's ids.

    Only an 8-byte hash of each id is shuffled. Duplicate hashes are rechecked by actual id to rule out collisions.
    """

    def collect_results(trip_ids: DataFrame) -> list[Row]:
        return run_checks(
            compute_facts(trip_ids), checks, [*keep, "repeated_trip_ids"], observed_type
        ).collect()

    id_hash = F.xxhash64("trip_id")
    hashes = silver.select(id_hash.alias("trip_id"))
    hash_results = collect_results(hashes)
    if not hash_results[0].repeated_trip_ids:
        return hash_results
    return collect_results(
        apply_bloom_filter(
            silver, id_hash, duplicate_keys(hashes, ["trip_id"]).select("trip_id")
        )
    )


def enforce_quality_gate(results: Iterable[Row]) -> None:
    """Raise ``QualityGateError`` if any check in a run's results failed."""
    failures = {
        result.check_name: result.observed for result in results if not result.passed
    }
    if failures:
        raise QualityGateError(failures)
