"""Load monthly meter files through Bronze, Silver and Gold, with a check history, a run log and extracts.

Record hashes and trip keys both include the pickup time. A file can therefore only match existing rows with the same
pickup dates, trips never move between dates, and a load merges only those partitions. Each load is staged before any
layer is written, so an interrupted load has either changed nothing or is completed by the next load of any file.
"""

import logging
import time
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, replace
from datetime import date, datetime
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tripmart.clock import to_naive_utc
from tripmart.errors import QualityGateError, InvalidInputError
from tripmart.operators import meter
from tripmart.operators.checks import (
    METER_LOAD_CHECKS,
    CheckScope,
    collect_checks,
    enforce_quality_gate,
)
from tripmart.operators.date_cells import DateBuckets
from tripmart.operators.facts import compute_layer_totals, compute_table_facts
from tripmart.operators.metrics import METER_GOLD_KEY, compute_rounded_daily_metrics
from tripmart.plans.meter_intake import Load, LoadRequest, prepare_load
from tripmart.schemas import (
    LOCATION_COLUMNS,
    METER_BRONZE_SCHEMA,
    METER_GOLD_SCHEMA,
    METER_SILVER_SCHEMA,
)
from tripmart.scratch import write_and_reread, write_partitioned_and_reread
from tripmart.session import run_in_parallel
from tripmart.sources.catalog import register_tables
from tripmart.sources.extracts import export_csv
from tripmart.sources.filesystem import Location
from tripmart.sources.staging import StagingArea, mark_ready
from tripmart.sources.tables import (
    PartitionedTable,
    PartitionValues,
    RecordLog,
    StoredTable,
    counts_from_footers,
)

_log = logging.getLogger(__name__)

CHECK_HISTORY_SCHEMA = {
    "run_id": "string",
    "load_no": "bigint",
    "check_name": "string",
    "passed": "boolean",
    "observed": "bigint",
    "checked_at_utc": "timestamp_ntz",
}

RUN_LOG_SCHEMA = {
    "run_id": "string",
    "load_no": "bigint",
    "run_utc": "timestamp_ntz",
    "source_file": "string",
    "bronze_rows": "bigint",
    "silver_rows": "bigint",
    "gold_rows": "bigint",
    "date_partitions_refreshed": "bigint",
    "duration_seconds": "double",
    "status": "string",
}

_LAYER_COUNTS = ("bronze_rows", "silver_rows", "gold_rows")

# Hex digests dominate row size. Snappy can't compress them; Zstandard halves them and does best at its fastest level.
_CODEC = "zstd"
_DIGEST_WRITE_OPTIONS = {
    "compression": _CODEC,
    "parquet.compression.codec.zstd.level": "1",
}

# Parquet v2 delta encodings shrink IDs and timestamps further. Not used for Bronze, whose extra columns can be any type.
_SILVER_WRITE_OPTIONS = _DIGEST_WRITE_OPTIONS | {"parquet.writer.version": "v2"}

# Lower bound on the size of a stored row, since its hash can't be compressed any further.
_MIN_STORED_ROW_BYTES = 32


@contextmanager
def skip_if_refused(request: LoadRequest) -> Iterator[None]:
    """Log a warning and skip a missing or invalid file. Nothing was written for it, so other loads can continue."""
    try:
        yield
    except (FileNotFoundError, InvalidInputError) as error:
        _log.warning(
            "load %s of %s was refused: %s", request.load_no, request.source_file, error
        )


class MeterWarehouse:
    """Tables for the monthly meter files, stored under ``root`` and created by the first load.

    ``scope`` selects the dates covered by the quality checks after each load. If ``namespace`` is set, each load also
    registers or updates the tables in the Spark catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        scope: CheckScope = CheckScope.ALL_DATES,
        namespace: str | None = None,
    ):
        self.spark = spark
        self.root = root
        self.scope = scope
        self.namespace = namespace
        self.bronze = PartitionedTable(
            spark,
            f"{root}/bronze",
            METER_BRONZE_SCHEMA,
            write_options=_DIGEST_WRITE_OPTIONS,
        )
        self.silver = PartitionedTable(
            spark,
            f"{root}/silver",
            METER_SILVER_SCHEMA,
            write_options=_SILVER_WRITE_OPTIONS,
        )
        self.gold = PartitionedTable(spark, f"{root}/gold", METER_GOLD_SCHEMA)
        self.check_history = RecordLog(
            spark, f"{root}/check_history", CHECK_HISTORY_SCHEMA
        )
        self.run_log = RecordLog(spark, f"{root}/run_log", RUN_LOG_SCHEMA)
        self._staging = StagingArea(spark, f"{root}/staging")

    def tables(self) -> dict[str, StoredTable]:
        """Return the three layers and the two logs, keyed by SQL table name."""
        return {
            "bronze_taxi_trips": self.bronze,
            "silver_taxi_trips": self.silver,
            "gold_daily_zone_metrics": self.gold,
            "data_quality_results": self.check_history,
            "pipeline_run_log": self.run_log,
        }

    def load_file(self, path: str) -> dict:
        """Load the Parquet file at ``path``, refresh the extracts and return the load's summary."""
        summary = self.load(LoadRequest.for_path(path))
        self.export_extracts(summary["run_id"])
        return summary

    def load_backlog(self, requests: Iterable[LoadRequest]) -> None:
        """Process ``requests`` in order, continuing past rejected files and failed checks."""
        for request in requests:
            self.serve(request)

    def serve(self, request: LoadRequest) -> dict | None:
        """Load a file, refresh the extracts and return the summary.

        Logs a warning and returns None if the file is rejected or a quality check fails.
        """
        try:
            with skip_if_refused(request):
                summary = self.load(request)
                self.export_extracts(summary["run_id"])
                return summary
        except QualityGateError as error:
            _log.warning(
                "load %s of %s failed: %s", request.load_no, request.source_file, error
            )
        return None

    def load(self, request: LoadRequest) -> dict:
        """Load one file into all three layers and validate them. Returns the run log entry, with check totals.

        A file that is missing, empty or lacks required columns raises before any write. Failed checks raise
        ``QualityGateError`` after their results are saved, and the load is not added to the run log.
        """
        start_time = time.monotonic()
        load = prepare_load(self.spark, request)
        self.finish_stopped_run()
        with self._staging.new_folder() as folder:
            load = replace(load, records=self._stage_records(load, folder))
            upserted = self._upserted_trip_records(load, f"{folder.path}/trip_keys")
            trip_records = write_and_reread(
                upserted, f"{folder.path}/trip_records", _CODEC
            )
            is_gold_missing = self.silver.exists() and not self.gold.exists()
            mark_ready(
                folder, {"request": asdict(request), "lacks_gold": is_gold_missing}
            )
            self._publish(load, trip_records, is_gold_missing)
            summary, results = self._check_and_log(request, load, start_time)
        enforce_quality_gate(results)
        return summary

    def finish_stopped_run(self) -> None:
        """Publish, validate and log the interrupted load, if there is one."""

        def resume_load(folder: Location, metadata: dict) -> None:
            start_time = time.monotonic()
            started_at = datetime.fromisoformat(metadata["request"]["started_at"])
            load = Load.of(
                meter.restore_staged_records(
                    self.spark.read.parquet(f"{folder.path}/records")
                )
            )
            self._publish(
                load,
                self.spark.read.parquet(f"{folder.path}/trip_records"),
                metadata["lacks_gold"],
            )
            self._check_and_log(
                LoadRequest(**metadata["request"] | {"started_at": started_at}),
                load,
                start_time,
            )

        self._staging.finish_stopped_run(resume_load)

    def backfill(self, meter_rows: DataFrame, loads: DataFrame) -> None:
        """Backfill empty layers with the result of replaying ``loads`` in order over the rows of all files.

        The history is deduplicated and written once, regardless of the number of loads. Nothing is logged.
        """
        self.finish_stopped_run()
        if self.bronze.exists() or self.silver.exists():
            raise FileExistsError(f"{self.root} already holds records")
        records = meter.replay_bronze_loads(meter_rows, loads).withColumn(
            "run_id", F.lit(str(uuid4()))
        )

        def rebalance_by_date(df: DataFrame) -> DataFrame:
            return self.silver.rebalanced(df.select("*", meter.pickup_date()))

        def backfill_silver_and_gold() -> None:
            trip_records = meter.replay_silver_loads(meter_rows, loads)
            self.silver.overwrite_partitions(
                meter.silver_rows(rebalance_by_date(trip_records))
            )
            self.rebuild_gold()

        run_in_parallel(
            self.spark,
            backfill_silver_and_gold,
            partial(self.bronze.append, meter.bronze_rows(rebalance_by_date(records))),
        )
        self._update_catalog()

    def merge_bronze(
        self,
        load: Load,
        key: Sequence[str] = meter.RECORD_KEY,
        filter_path: str | None = None,
    ) -> None:
        """Append records whose ``key`` is not yet in Bronze. Existing records keep the lineage of their first load.

        If ``filter_path`` is set to a new path, keys are prefiltered before the shuffle. This is worthwhile when the
        load's hashes are already staged.
        """
        if load.record_dates:
            existing = meter.layer_to_records(self.bronze.read(load.record_dates))
            partition_bytes = self.bronze.partition_bytes(load.record_dates)
            dates = partition_bytes.keys()
            may_be_new = F.lit(True)
            if dates and filter_path:
                may_be_new = meter.build_new_record_filter(
                    existing, dates, load.records, key, load.row_count, filter_path
                )
            new_records = meter.find_new_records(
                existing,
                dates,
                load.records,
                self._cells(load, partition_bytes),
                key,
                may_be_new,
            )
            self.bronze.append(
                meter.bronze_rows(
                    meter.sort_partitions_by_date(new_records).withColumns(
                        dict(load.lineage)
                    )
                )
            )

    def rebuild_gold(self) -> None:
        """Recompute every Gold partition from the Silver table."""
        self._replace_gold_dates(self.silver.read())

    def export_extracts(self, run_id: str) -> None:
        """Overwrite the two sorted CSV extracts: all of Gold, and the check results for ``run_id``."""
        results = self.check_history.read_entry(run_id)
        run_in_parallel(
            self.spark,
            partial(
                export_csv,
                self.gold.read(),
                METER_GOLD_KEY,
                f"{self.root}/extracts/daily_location_metrics",
            ),
            partial(
                export_csv,
                results,
                ["check_name"],
                f"{self.root}/extracts/latest_checks",
            ),
        )

    def _stage_records(self, load: Load, folder: Location) -> DataFrame:
        """Stage the records in ``folder``, partitioned by whether they may have duplicates in the file or a layer."""
        existing_dates = {
            *self.bronze.partition_bytes(load.record_dates),
            *self.silver.partition_bytes(load.trip_dates),
        }
        records = meter.flag_unique_rows(
            load.records, load.row_count, f"{folder.path}/repeated_keys"
        )
        flagged = meter.flag_stored_dates(records, existing_dates)
        return write_partitioned_and_reread(
            flagged, meter.FLAG_COLUMNS, f"{folder.path}/records", _CODEC
        )

    def _cells(
        self, load: Load, partition_bytes: Mapping[date | None, int]
    ) -> DateBuckets:
        """Size the date buckets for a merge from the incoming row counts and the existing partition sizes."""
        estimated_rows = {
            day: count + partition_bytes.get(day, 0) // _MIN_STORED_ROW_BYTES
            for day, count in load.record_dates.items()
        }
        return DateBuckets(estimated_rows, self.spark.sparkContext.defaultParallelism)

    def _upserted_trip_records(self, load: Load, filter_path: str) -> DataFrame:
        """Return the upserted Silver records for the load's dates, excluding unique trips that bypass the merge."""
        existing = meter.layer_to_records(self.silver.read(load.trip_dates))
        partition_bytes = self.silver.partition_bytes(load.trip_dates)
        buckets = self._cells(load, partition_bytes)
        return meter.upsert_trip_records(
            existing,
            partition_bytes.keys(),
            load.records,
            buckets,
            load.row_count,
            filter_path,
        )

    def _publish(
        self, load: Load, trip_records: DataFrame, is_gold_missing: bool
    ) -> None:
        """Write all three layers from the staged rows, then fully rebuild Gold if it was missing."""
        trips = meter.append_unique_trips(trip_records, load.records)
        with self._staging.new_folder() as folder:
            run_in_parallel(
                self.spark,
                partial(
                    self.merge_bronze, load, filter_path=f"{folder.path}/record_keys"
                ),
                partial(
                    self.silver.overwrite_partitions,
                    meter.silver_rows(meter.sort_partitions_by_date(trips)),
                ),
                partial(self._replace_gold_dates, meter.silver_rows(trips)),
            )
        if is_gold_missing:
            self.rebuild_gold()

    def _replace_gold_dates(self, trips: DataFrame) -> None:
        self.gold.replace_partitions(
            compute_rounded_daily_metrics(trips, METER_GOLD_KEY), each_is_small=True
        )

    def _check_and_log(
        self, request: LoadRequest, load: Load, start_time: float
    ) -> tuple[dict, list[Row]]:
        """Run the checks, save their results and log the load if all pass. Returns the summary and the results."""
        with counts_from_footers(self.spark):
            results, totals = self._check_tables(load)
        run_metadata = {"run_id": request.run_id, "load_no": request.load_no}
        run_utc = to_naive_utc(request.started_at)
        check_records = (
            run_metadata | result.asDict() | {"checked_at_utc": run_utc}
            for result in results
        )
        self.check_history.append(request.run_id, check_records)
        summary = run_metadata | {
            "run_utc": run_utc,
            "source_file": request.source_file,
            **{name: totals[name] for name in _LAYER_COUNTS},
            "date_partitions_refreshed": len(load.trip_dates),
            "quality_checks_passed": sum(result.passed for result in results),
            "quality_checks_total": len(results),
            "duration_seconds": round(time.monotonic() - start_time, 2),
            "status": "SUCCEEDED",
        }
        if all(result.passed for result in results):
            self.run_log.append(request.run_id, [summary])
        self._update_catalog(load.record_dates)
        return summary, results

    def _check_tables(self, load: Load) -> tuple[list[Row], Row]:
        """Return the check results for the stored tables and the total row count of each layer."""
        scoped_layers = full_layers = (
            self.silver.read(),
            self.gold.read(),
            self.bronze.read(),
        )
        if self.scope is CheckScope.CHANGED_DATES:
            dates = load.trip_dates
            scoped_layers = (
                self.silver.read(dates),
                self.gold.read(dates),
                self.bronze.read(load.record_dates),
            )

        def compute_facts(trip_ids: DataFrame) -> DataFrame:
            return compute_table_facts(
                *scoped_layers, zones=LOCATION_COLUMNS, trip_ids=trip_ids
            )

        results = collect_checks(
            scoped_layers[0],
            compute_facts,
            METER_LOAD_CHECKS,
            keep=_LAYER_COUNTS,
            observed_type="bigint",
        )
        return results, (
            results[0]
            if scoped_layers is full_layers
            else compute_layer_totals(*full_layers, zones=LOCATION_COLUMNS)[
                _LAYER_COUNTS
            ].first()
        )

    def _update_catalog(
        self, changed_partitions: PartitionValues | None = None
    ) -> None:
        if self.namespace:
            register_tables(
                self.spark, self.namespace, self.tables(), changed_partitions
            )
