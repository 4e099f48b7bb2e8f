"""Ingest one trip batch end to end: validate, clean, stage, run quality checks, archive, publish and log."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from tripmart.errors import EmptyBatchError, NoValidTripsError
from tripmart.functions.identity import ARCHIVE_DIGITS, ARCHIVE_PREFIX
from tripmart.operators.checks import CheckScope
from tripmart.operators.cleaning import clean_trips, parse_timestamps
from tripmart.operators.columns import require_columns
from tripmart.plans.ingest_run import IngestRun
from tripmart.plans.trip_store import StagedChange, TripStore
from tripmart.schemas import TRIP_INPUT_SCHEMA
from tripmart.scratch import temporary_folder
from tripmart.session import run_in_parallel
from tripmart.sources.batches import (
    SOURCE_ORDER,
    Fingerprint,
    fingerprint_batch,
    read_batch,
)
from tripmart.sources.filesystem import Location

BATCH_MODE = "batch"


def ingest_batch(
    store: TripStore,
    path: str,
    order: Sequence[str] = (SOURCE_ORDER,),
    scope: CheckScope = CheckScope.ALL_DATES,
    time_format: str | None = None,
) -> dict:
    """Ingest the CSV or Parquet batch at ``path`` and return the run summary.

    Valid rows are deduplicated by trip id and upserted, keeping the last row by ``order`` (source order by default).
    String timestamps are parsed as ISO format, unless ``time_format`` gives a Spark datetime pattern.

    No layer changes if the batch is missing, lacks columns or has no valid trip, or if a check within ``scope`` fails.
    An interrupted publish is completed first; if it was for this same batch, that run's summary is returned.
    """
    spark = store.spark
    run = IngestRun(store, BATCH_MODE, scope)
    with store.journal.attempt(Location(spark, path).name), temporary_folder(
        spark, "batch"
    ) as temp_dir:
        raw = require_columns(
            read_batch(spark, path, f"{temp_dir}/parsed"), TRIP_INPUT_SCHEMA
        )
        recovered = store.finish_stopped_run()
        if (
            recovered
            and recovered["mode"] == BATCH_MODE
            and recovered["source_sha256"] == fingerprint_batch(raw, path).sha256
        ):
            return recovered

        with store.staging.new_folder() as staging_dir:
            raw_copy = staging_dir / "bronze"
            trips = parse_timestamps(raw, time_format) if time_format else raw
            fingerprint, change = run_in_parallel(
                spark,
                partial(_stage_raw_copy, store, raw, path, raw_copy),
                lambda: store.stage(
                    clean_trips(trips, order).drop(SOURCE_ORDER), staging_dir
                ),
            )
            _require_valid_trips(fingerprint, change)
            summary = run.gate(fingerprint, change) | {
                "row_order": list(order),
                "time_format": time_format,
            }
            if raw_copy.exists():
                raw_copy.move_to(get_archive_location(store, fingerprint.sha256))
            return run.publish(change, summary)


def get_archive_location(store: TripStore, sha256: str) -> Location:
    """Return a raw batch's Bronze archive location. It is content-addressed, so a resent batch reuses it."""
    return Location(
        store.spark, f"{store.root}/bronze/{ARCHIVE_PREFIX}{sha256[:ARCHIVE_DIGITS]}"
    )


def _stage_raw_copy(
    store: TripStore, raw: DataFrame, path: str, raw_copy: Location
) -> Fingerprint:
    """Fingerprint the batch, and write it to ``raw_copy`` unless it is already archived."""
    fingerprint = fingerprint_batch(raw, path)
    if not get_archive_location(store, fingerprint.sha256).exists():
        raw.write.parquet(raw_copy.path)
    return fingerprint


def _require_valid_trips(fingerprint: Fingerprint, change: StagedChange) -> None:
    if fingerprint.row_count == 0:
        raise EmptyBatchError(f"{fingerprint.name} has no rows")
    if change.incoming_trips == 0:
        raise NoValidTripsError(fingerprint.row_count)
