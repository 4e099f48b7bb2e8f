"""Shared steps of every quality-gated ingest: validate, summarize, publish and log a staged change."""

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.clock import timestamp_id, utc_now
from tripmart.operators.checks import (
    BATCH_GATE_CHECKS,
    Check,
    CheckScope,
    collect_checks,
    enforce_quality_gate,
)
from tripmart.operators.facts import compute_layer_facts, compute_layer_totals
from tripmart.plans.trip_store import StagedChange, TripStore
from tripmart.sources.batches import Fingerprint


class IngestRun:
    """One run against ``store``, timed from its creation. ``mode`` is the input type recorded in the run summary."""

    def __init__(
        self, store: TripStore, mode: str, scope: CheckScope = CheckScope.ALL_DATES
    ):
        self.store = store
        self.mode = mode
        self.scope = scope
        self.run_id = timestamp_id(utc_now())
        self._started = time.monotonic()

    def gate(
        self,
        fingerprint: Fingerprint,
        change: StagedChange,
        checks: Sequence[Check] = BATCH_GATE_CHECKS,
    ) -> dict:
        """Run quality checks on the layers as they would be after ``change``, save the results and return the summary.

        Raises ``QualityGateError`` if a check fails.
        """
        full_layers = self.store.layers_after(change)
        checks_all_dates = self.scope is CheckScope.ALL_DATES
        silver, gold = full_layers if checks_all_dates else (change.silver, change.gold)

        def compute_metrics(trip_ids: DataFrame) -> DataFrame:
            return compute_layer_facts(silver, gold, trip_ids=trip_ids).withColumn(
                "bronze_rows", F.lit(fingerprint.row_count)
            )

        results = collect_checks(
            silver, compute_metrics, checks, keep=["silver_rows", "gold_rows"]
        )
        self.store.journal.save_checks(self.run_id, results)
        enforce_quality_gate(results)

        totals = (
            results[0]
            if checks_all_dates
            else compute_layer_totals(*full_layers)["silver_rows", "gold_rows"].first()
        )
        return {
            "run_id": self.run_id,
            "mode": self.mode,
            **self._timing(),
            **_build_lineage(fingerprint, change),
            "silver_rows": totals.silver_rows,
            "gold_rows": totals.gold_rows,
            "quality_checks_passed": sum(result.passed for result in results),
            "quality_checks_total": len(results),
        }

    def publish(self, change: StagedChange, summary: dict) -> dict:
        """Publish a change that passed the quality gate, then log and return its summary with the final duration."""
        self.store.publish(change, summary)
        summary = summary | self._timing()
        self.store.journal.log_success(summary)
        return summary

    def _timing(self) -> dict:
        seconds = time.monotonic() - self._started
        return {
            "run_utc": utc_now().isoformat(),
            "processing_duration_seconds": round(seconds, 4),
        }


def _build_lineage(fingerprint: Fingerprint, change: StagedChange) -> dict:
    """Build a run's lineage and upsert counts. An existing trip id counts as matched even if the trip is unchanged."""
    return {
        "source_file_name": fingerprint.name,
        "source_sha256": fingerprint.sha256,
        "source_digest_of": fingerprint.digest_of,
        "source_byte_count": fingerprint.byte_count,
        "bronze_batch_rows": fingerprint.row_count,
        "date_partitions_refreshed": len(change.dates),
        "affected_dates": [day.isoformat() for day in change.dates],
        "upsert": {
            "incoming_bronze_rows": fingerprint.row_count,
            "incoming_valid_unique_trips": change.incoming_trips,
            "incoming_filtered_or_duplicate_rows": fingerprint.row_count
            - change.incoming_trips,
            "new_trip_ids": change.incoming_trips - change.matched_trips,
            "existing_trip_ids_matched": change.matched_trips,
        },
    }
