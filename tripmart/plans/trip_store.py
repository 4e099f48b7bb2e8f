"""Update the Silver and Gold tables together: stage the affected date partitions, validate them, then publish."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tripmart.clock import utc_now
from tripmart.operators.columns import conform_extra_columns
from tripmart.operators.merges import (
    summarize_date_changes,
    matching_rows,
    filter_newer_rows,
    prior_versions,
    union_batches,
    filter_new_rows,
    replace_dates,
)
from tripmart.operators.metrics import compute_daily_metrics
from tripmart.plans.journal import RunJournal
from tripmart.schemas import GOLD_SCHEMA, SILVER_SCHEMA, SILVER_EXTRAS_SCHEMA, Schema
from tripmart.scratch import write_and_reread
from tripmart.session import run_in_parallel
from tripmart.sources.filesystem import Location
from tripmart.sources.literals import create_empty_df
from tripmart.sources.staging import StagingArea, mark_ready
from tripmart.sources.tables import UnpartitionedTable, PartitionedTable, StoredTable

_TRIP_ID = ["trip_id"]
_SMALL_PARTITION_TRIPS = 100_000


@dataclass(frozen=True)
class StagedChange:
    """A change written to staging. ``silver`` and ``gold`` fully replace the date partitions they contain."""

    folder: Location
    silver: DataFrame
    gold: DataFrame
    dates: Sequence[date] = ()
    emptied_dates: Sequence[date] = ()
    incoming_trips: int = 0
    matched_trips: int = 0
    dates_are_small: bool = False


def get_ingested_files_table(spark: SparkSession, folder: str) -> UnpartitionedTable:
    """Return the table of ingested inbox files under ``folder``, which is a store root or a staging folder."""
    return UnpartitionedTable(spark, f"{folder}/ingested_files", {"file_id": "bigint"})


class TripStore:
    """One site's Silver and Gold tables under ``root``, both partitioned by pickup date, and its run journal.

    Silver preserves extra input columns: those in ``typed_extras`` with their declared type, and others as strings.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        typed_extras: Schema = SILVER_EXTRAS_SCHEMA,
    ):
        self.spark = spark
        self.root = root
        self.silver = PartitionedTable(
            spark, f"{root}/silver", {**SILVER_SCHEMA, **typed_extras}
        )
        self.gold = PartitionedTable(spark, f"{root}/gold", GOLD_SCHEMA)
        self.journal = RunJournal(spark, root)
        self.staging = StagingArea(spark, f"{root}/staging")

    def tables(self) -> dict[str, StoredTable]:
        """Return both layers and the journal's logs, keyed by folder name."""
        tables = (
            self.silver,
            self.gold,
            self.journal.history,
            self.journal.attempts,
            self.journal.check_results,
        )
        return {table.location.name: table for table in tables}

    def backfill(self, trips: DataFrame) -> None:
        """Backfill an empty store with clean ``trips``. Staging is skipped, as there is no existing data to protect."""
        self.finish_stopped_run()
        if self.silver.exists():
            raise FileExistsError(f"{self.silver.path} already holds trips")
        self.silver.replace_partitions(conform_extra_columns(trips, self.silver.schema))
        self.gold.replace_partitions(
            compute_daily_metrics(self.silver.read()), each_is_small=True
        )

    def apply(
        self, trips: DataFrame, version_columns: Sequence[str] = ()
    ) -> Sequence[date]:
        """Upsert clean ``trips`` as in ``stage`` and refresh Gold, with no quality gate. Returns the affected dates."""
        self.finish_stopped_run()
        with self.staging.new_folder() as folder:
            change = self.stage(trips, folder, version_columns)
            self.publish(change)
        return change.dates

    def stage(
        self, trips: DataFrame, folder: Location, version_columns: Sequence[str] = ()
    ) -> StagedChange:
        """Stage in ``folder`` the Silver and Gold partitions affected by upserting clean ``trips``.

        An incoming trip replaces the entire existing row, nulls included. If ``version_columns`` is set, it does so
        only when it is newer by those columns. Prior versions are found in one scan of a few columns; only affected
        partitions are read in full. If Gold is missing, it is staged for every date.
        """
        existing = self.silver.read()
        trips = conform_extra_columns(trips, self.silver.schema)
        find_superseded = partial(prior_versions, existing)
        if version_columns and self.silver.exists():
            candidates = write_and_reread(trips, f"{folder.path}/offered")
            existing_versions = prior_versions(existing, candidates, _TRIP_ID).select(
                *_TRIP_ID, "pickup_date", *version_columns
            )
            version_lookup = write_and_reread(existing_versions, f"{folder.path}/known")
            trips = filter_newer_rows(
                candidates, version_lookup, _TRIP_ID, version_columns
            )
            find_superseded = partial(matching_rows, version_lookup)
        incoming = write_and_reread(trips, f"{folder.path}/silver/incoming")
        to_delete = find_superseded(incoming, _TRIP_ID).select(*_TRIP_ID, "pickup_date")
        if self.silver.exists():
            to_delete = write_and_reread(to_delete, f"{folder.path}/leaving")
        return self._stage_dates(existing, to_delete, incoming, folder)

    def stage_exchange(
        self, to_delete: DataFrame, trips: DataFrame, folder: Location
    ) -> StagedChange:
        """Stage the deletion of existing trips, given by ID and date. ``trips`` holds replacements for some of them."""
        incoming = write_and_reread(
            conform_extra_columns(trips, self.silver.schema),
            f"{folder.path}/silver/incoming",
        )
        return self._stage_dates(self.silver.read(), to_delete, incoming, folder)

    def _stage_dates(
        self,
        existing: DataFrame,
        to_delete: DataFrame,
        incoming: DataFrame,
        folder: Location,
    ) -> StagedChange:
        """Stage the date partitions affected by ``to_delete`` or ``incoming``, retaining all other existing trips."""
        changes = summarize_date_changes(existing, to_delete, incoming).collect()
        if not changes:
            return StagedChange(
                folder, incoming, create_empty_df(self.spark, GOLD_SCHEMA)
            )

        dates = sorted(change.pickup_date for change in changes)
        silver = incoming
        if dates_to_merge := [
            change.pickup_date
            for change in changes
            if change.trips_after > change.incoming_trips
        ]:
            unchanged = filter_new_rows(
                self.silver.read_with_extras(dates_to_merge), to_delete, _TRIP_ID
            )
            silver = union_batches(
                incoming, write_and_reread(unchanged, f"{folder.path}/silver/kept")
            )
        gold = compute_daily_metrics(
            silver if self.gold.exists() else replace_dates(existing, silver, dates)
        )
        return StagedChange(
            folder,
            silver,
            write_and_reread(gold, f"{folder.path}/gold"),
            dates,
            emptied_dates=[
                change.pickup_date for change in changes if change.trips_after == 0
            ],
            incoming_trips=sum(change.incoming_trips for change in changes),
            matched_trips=sum(change.replaced_trips for change in changes),
            dates_are_small=max(change.trips_after for change in changes)
            <= _SMALL_PARTITION_TRIPS,
        )

    def layers_after(self, change: StagedChange) -> tuple[DataFrame, DataFrame]:
        """Return all of Silver and Gold as they will be once ``change`` is published."""
        return (
            replace_dates(self.silver.read(), change.silver, change.dates),
            replace_dates(self.gold.read(), change.gold, change.dates),
        )

    def publish(self, change: StagedChange, summary: dict | None = None) -> None:
        """Overwrite the affected partitions of both layers. ``summary`` is saved in case this run needs recovery."""
        if change.dates:
            mark_ready(
                change.folder,
                {"emptied_dates": change.emptied_dates, "summary": summary},
            )
            self._publish_layers(change)

    def finish_stopped_run(self) -> dict | None:
        """Publish and log the staged change of an interrupted run, if there is one, and return that run's summary."""
        return self.staging.finish_stopped_run(self._publish_again)

    def _publish_again(self, folder: Location, metadata: dict) -> dict | None:
        reader = self.spark.read.options(recursiveFileLookup=True, mergeSchema=True)
        silver, gold = (
            reader.parquet(f"{folder.path}/{layer}") for layer in ("silver", "gold")
        )
        emptied_dates = [date.fromisoformat(day) for day in metadata["emptied_dates"]]
        self._publish_layers(
            StagedChange(folder, silver, gold, emptied_dates=emptied_dates)
        )
        if summary := metadata["summary"]:
            summary["run_utc"] = utc_now().isoformat()
            self.journal.log_success(summary)
        return summary

    def _publish_layers(self, change: StagedChange) -> None:
        run_in_parallel(
            self.spark,
            partial(self._publish_silver, change),
            partial(self._publish_gold, change),
        )
        if (
            staged_files := get_ingested_files_table(self.spark, change.folder.path)
        ).location.exists():
            get_ingested_files_table(self.spark, self.root).append(staged_files.read())

    def _publish_silver(self, change: StagedChange) -> None:
        self.silver.replace_partitions(
            change.silver, change.emptied_dates, each_is_small=change.dates_are_small
        )

    def _publish_gold(self, change: StagedChange) -> None:
        self.gold.replace_partitions(
            change.gold, change.emptied_dates, each_is_small=True
        )
