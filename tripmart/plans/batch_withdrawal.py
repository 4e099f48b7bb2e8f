"""Roll back a wrongly accepted batch from Silver and Gold, as if it had never been ingested.

The run history gives the active batches and their order, and the raw archive holds their versions of each trip. The
archive is Bloom-filtered on the batch's trip ids before any shuffle. Only the batch's own Silver date partitions are
compared, since a trip stored under another date must have been corrected later.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tripmart.errors import UnarchivedTripsError, UnknownBatchError
from tripmart.operators.bloom import apply_bloom_filter
from tripmart.operators.checks import CROSS_LAYER_CHECKS, CheckScope
from tripmart.operators.cleaning import clean_trips, parse_timestamps
from tripmart.operators.columns import conform_extra_columns
from tripmart.operators.merges import union_batches
from tripmart.operators.rows import get_latest_per_key
from tripmart.operators.skew import null_safe_join, lookup_join
from tripmart.plans.batch_ingest import BATCH_MODE, get_archive_location
from tripmart.plans.ingest_run import IngestRun
from tripmart.plans.trip_store import TripStore
from tripmart.schemas import SILVER_SCHEMA, TRIP_INPUT_SCHEMA
from tripmart.scratch import write_and_reread
from tripmart.sources.batches import SOURCE_ORDER, Fingerprint
from tripmart.sources.literals import create_literal_df, create_empty_df
from tripmart.sources.tables import UnpartitionedTable

WITHDRAWAL_MODE = "withdrawal"
WITHDRAWAL_ACTIONS_SCHEMA = {
    "trip_id": "string",
    "action": "string",
    "withdrawn_date": "date",
    "withdrawn_zone": "string",
}

_RUN_ID_SCHEMA = {"_run_id": "bigint"}


def withdraw_batch(
    store: TripStore, sha256: str, scope: CheckScope = CheckScope.ALL_DATES
) -> dict:
    """Withdraw the batch with the given ``source_sha256`` and return the withdrawal summary.

    Each of its trips is ``kept`` if it was resent or corrected later, else ``restored`` to its latest version in an
    earlier batch, else ``deleted``. Previously withdrawn batches are ignored. The change is quality-checked and
    published like an ingest, so a store's only batch can't be withdrawn. The archive is unchanged, and re-ingesting
    the batch reapplies it. Withdrawal is idempotent: repeating it returns the first summary.

    Raises ``UnarchivedTripsError`` if the batch may have overwritten trips from an inbox, a stream or a backfill.
    """
    run = IngestRun(store, WITHDRAWAL_MODE, scope)
    with store.journal.attempt(get_archive_location(store, sha256).name):
        store.finish_stopped_run()
        history = sorted(
            store.journal.history.read().collect(), key=lambda entry: entry.run_id
        )
        latest_runs = {
            entry.source_sha256: entry
            for entry in history
            if entry.mode in (BATCH_MODE, WITHDRAWAL_MODE)
        }
        if (target_run := latest_runs.pop(sha256, None)) is None:
            raise UnknownBatchError(f"no accepted batch has the digest {sha256}")
        if target_run.mode == WITHDRAWAL_MODE:
            return {
                name: value
                for name, value in target_run.asDict(recursive=True).items()
                if value is not None
            }
        _require_archived_predecessors(history, target_run)
        other_runs = [
            entry for entry in latest_runs.values() if entry.mode == BATCH_MODE
        ]

        with store.staging.new_folder() as staging_dir:
            withdrawn = write_and_reread(
                _read_archived_trips(store, [target_run]),
                f"{staging_dir.path}/withdrawn",
            )
            versions = write_and_reread(
                _read_archived_trips(store, other_runs, withdrawn),
                f"{staging_dir.path}/versions",
            )
            actions = write_and_reread(
                _plan_withdrawal_actions(store, withdrawn, versions),
                f"{staging_dir.path}/actions",
            )
            keys_to_remove = actions.filter("action != 'kept'").selectExpr(
                "trip_id", "withdrawn_date AS pickup_date"
            )
            restored = versions.join(
                actions.filter("action = 'restored'"), "trip_id", "semi"
            ).drop(*_RUN_ID_SCHEMA)
            change = store.stage_exchange(keys_to_remove, restored, staging_dir)

            fingerprint = Fingerprint(
                target_run.source_file_name,
                sha256,
                target_run.source_digest_of,
                byte_count=0,
                row_count=0,
            )
            summary = run.gate(fingerprint, change, CROSS_LAYER_CHECKS)
            summary["upsert"] = dict.fromkeys(summary["upsert"], 0)
            summary["withdrawal"] = {
                "kept": target_run.upsert.incoming_valid_unique_trips
                - change.matched_trips,
                "restored": change.incoming_trips,
                "deleted": change.matched_trips - change.incoming_trips,
            }
            get_withdrawn_trips_table(store, run.run_id).append(actions)
            return run.publish(change, summary)


def get_withdrawn_trips_table(store: TripStore, run_id: int) -> UnpartitionedTable:
    """Return a withdrawal's audit table: the action taken on each trip, and the trip's date and zone in the batch."""
    return UnpartitionedTable(
        store.spark, f"{store.root}/withdrawals/{run_id}", WITHDRAWAL_ACTIONS_SCHEMA
    )


def _require_archived_predecessors(history: Sequence[Row], target_run: Row) -> None:
    """Raise if the batch may have overwritten unarchived trips.

    These are detected from a run of another mode, or from Silver rows that no run accounts for.
    """
    has_unarchived_trips, silver_rows = False, 0
    for run in history:
        row_delta = (
            -run.withdrawal.deleted
            if run.mode == WITHDRAWAL_MODE
            else run.upsert.new_trip_ids
        )
        has_unarchived_trips |= (
            run.mode not in (BATCH_MODE, WITHDRAWAL_MODE)
            or run.silver_rows != silver_rows + row_delta
        )
        if (
            has_unarchived_trips
            and run.source_sha256 == target_run.source_sha256
            and run.upsert.existing_trip_ids_matched
        ):
            raise UnarchivedTripsError(
                f"{run.source_file_name} may have replaced trips that no archived batch holds"
            )
        silver_rows = run.silver_rows


def _read_archived_trips(
    store: TripStore, runs: Iterable[Row], target_trips: DataFrame | None = None
) -> DataFrame:
    """Clean archived batches with their original settings, and return each trip's latest version and ``_run_id``.

    Batches with the same schema, row order and time format are read in one scan. If ``target_trips`` is given, a
    Bloom filter restricts the result to those trips, with a few false positives.
    """
    spark = store.spark
    archive_groups = defaultdict(list)
    for run in runs:
        archive = get_archive_location(store, run.source_sha256).require()
        order = tuple(run.row_order or [SOURCE_ORDER])
        archive_groups[
            spark.read.parquet(archive.path).schema.toDDL(), order, run.time_format
        ].append((archive, run.run_id))

    id_hash = F.xxhash64(F.col("trip_id").cast("string"))
    batches = [create_empty_df(spark, SILVER_SCHEMA | _RUN_ID_SCHEMA)]
    for (schema, order, time_format), archives in archive_groups.items():
        raw = spark.read.schema(schema).parquet(
            *(archive.path for archive, _ in archives)
        )
        raw = raw.withColumn(
            "_archive", F.element_at(F.split("_metadata.file_path", "/"), -2)
        )
        raw = (
            raw
            if target_trips is None
            else apply_bloom_filter(raw, id_hash, target_trips.select(id_hash))
        )
        run_ids = (
            {"_archive": archive.name, "_run_id": run_id}
            for archive, run_id in archives
        )
        raw = lookup_join(
            raw,
            create_literal_df(spark, run_ids, {"_archive": "string"} | _RUN_ID_SCHEMA),
            ["_archive"],
        )
        trips = clean_trips(
            parse_timestamps(raw, time_format) if time_format else raw,
            [*_RUN_ID_SCHEMA, *order],
        )
        batches.append(
            conform_extra_columns(
                trips.drop("_archive", SOURCE_ORDER),
                store.silver.schema | _RUN_ID_SCHEMA,
            )
        )
    return (
        batches[-1]
        if len(archive_groups) <= 1
        else get_latest_per_key(
            union_batches(*batches), ["trip_id"], list(_RUN_ID_SCHEMA)
        )
    )


def _plan_withdrawal_actions(
    store: TripStore, withdrawn: DataFrame, versions: DataFrame
) -> DataFrame:
    """Classify each ``withdrawn`` trip as kept, restored or deleted, given the latest ``versions`` in other batches."""
    dates = [day for (day,) in withdrawn.select("pickup_date").distinct().collect()]
    stored = store.silver.read(dates).selectExpr(
        *TRIP_INPUT_SCHEMA, "true AS is_stored"
    )
    joined = null_safe_join(
        withdrawn.select(*SILVER_SCHEMA, *_RUN_ID_SCHEMA),
        stored,
        list(TRIP_INPUT_SCHEMA),
        "left",
    )
    return joined.join(
        versions.selectExpr("trip_id", "_run_id AS other_run_id"), "trip_id", "left"
    ).selectExpr(
        "trip_id",
        """CASE WHEN other_run_id > _run_id OR is_stored IS NULL THEN 'kept'
            WHEN other_run_id < _run_id THEN 'restored' ELSE 'deleted' END AS action""",
        "pickup_date AS withdrawn_date",
        "pickup_zone AS withdrawn_zone",
    )
