"""Audit logs for ingest runs: check results, summaries of successful runs, and all attempts."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tripmart.clock import timestamp_id, utc_now, to_naive_utc
from tripmart.errors import NoValidTripsError
from tripmart.sources.extracts import read_csv_extract
from tripmart.sources.filesystem import Location
from tripmart.sources.literals import to_json_line, create_empty_df
from tripmart.sources.tables import RecordLog

GATE_RESULTS_SCHEMA = {
    "result_id": "bigint",
    "run_id": "bigint",
    "check_name": "string",
    "passed": "boolean",
    "observed": "double",
    "checked_at_utc": "timestamp_ntz",
}

LATEST_CHECKS_SCHEMA = {
    "check_name": "string",
    "passed": "boolean",
    "observed": "double",
}

RUN_SUMMARY_SCHEMA = {
    "run_id": "bigint",
    "run_utc": "string",
    "mode": "string",
    "source_file_name": "string",
    "source_sha256": "string",
    "source_digest_of": "string",
    "source_byte_count": "bigint",
    "processing_duration_seconds": "double",
    "bronze_batch_rows": "bigint",
    "silver_rows": "bigint",
    "gold_rows": "bigint",
    "quality_checks_passed": "bigint",
    "quality_checks_total": "bigint",
    "date_partitions_refreshed": "bigint",
    "affected_dates": "array<string>",
    "upsert": """struct<incoming_bronze_rows bigint, incoming_valid_unique_trips bigint,
        incoming_filtered_or_duplicate_rows bigint, new_trip_ids bigint, existing_trip_ids_matched bigint>""",
    "row_order": "array<string>",
    "time_format": "string",
    "withdrawal": "struct<kept bigint, restored bigint, deleted bigint>",
}

ATTEMPTS_SCHEMA = {
    "attempt_id": "bigint",
    "run_utc": "string",
    "source_file_name": "string",
    "status": "string",
    "error_type": "string",
    "refused_rows": "bigint",
}


class RunJournal:
    """The audit records of one site under ``root``. Only the latest summary and checks are ever overwritten."""

    def __init__(self, spark: SparkSession, root: str):
        self.check_results = RecordLog(
            spark, f"{root}/check_results", GATE_RESULTS_SCHEMA
        )
        self.history = RecordLog(spark, f"{root}/run_history", RUN_SUMMARY_SCHEMA)
        self.attempts = RecordLog(spark, f"{root}/run_attempts", ATTEMPTS_SCHEMA)
        self.latest_summary = Location(spark, f"{root}/latest_summary.json")
        self.latest_checks = Location(spark, f"{root}/latest_checks.csv")

    @contextmanager
    def attempt(self, source_file_name: str) -> Iterator[None]:
        """Record the outcome of the enclosed run, so that an older success can't mask a newer failure."""
        try:
            yield
        except Exception as error:
            rejected_rows = (
                error.raw_rows if isinstance(error, NoValidTripsError) else None
            )
            self._record_attempt(
                source_file_name,
                "failed",
                error_type=type(error).__name__,
                refused_rows=rejected_rows,
            )
            raise
        self._record_attempt(source_file_name, "success")

    def save_checks(self, run_id: int, results: Sequence[Row]) -> None:
        """Append one run's check results, including failures."""
        metadata = {"run_id": run_id, "checked_at_utc": to_naive_utc(utc_now())}
        records = (
            {"result_id": run_id + index, **metadata, **result.asDict()}
            for index, result in enumerate(results)
        )
        self.check_results.append(run_id, records)

    def log_success(self, summary: dict) -> None:
        """Idempotently append a published run to the history, and overwrite the latest summary and checks."""
        self.history.append(summary["run_id"], [summary])
        self.latest_summary.write_text(to_json_line(summary))
        results = self.check_results.entry(summary["run_id"])
        records = [
            (
                row["check_name"],
                to_json_line(row["passed"]),
                to_json_line(row["observed"]),
            )
            for row in results
        ]
        self.latest_checks.write_text(
            "".join(
                ",".join(fields) + "\n" for fields in (LATEST_CHECKS_SCHEMA, *records)
            )
        )

    def read_latest_checks(self) -> DataFrame:
        """Read the latest successful run's checks CSV, with a 1-based ``position``. Empty if no run has succeeded."""
        spark = self.latest_checks.spark
        path = self.latest_checks.path
        if not self.latest_checks.exists():
            return create_empty_df(spark, {"position": "int"} | LATEST_CHECKS_SCHEMA)
        # An extract file is never split, so a single task numbers its records in order.
        position_expr = "int(monotonically_increasing_id() + 1) AS position"
        return read_csv_extract(spark, path, LATEST_CHECKS_SCHEMA).selectExpr(
            position_expr, "*"
        )

    def outcomes(self) -> DataFrame:
        """List successful runs with their accounting, and failed attempts with what is known of them."""
        successes = (
            self.history.read()
            .select("*", "upsert.*", F.lit("success").alias("status"))
            .drop("upsert")
        )
        failures = self.attempts.read().filter("status = 'failed'").drop("attempt_id")
        return successes.unionByName(
            failures.withColumnRenamed("refused_rows", "bronze_batch_rows"),
            allowMissingColumns=True,
        )

    def _record_attempt(
        self, source_file_name: str, status: str, **details: object
    ) -> None:
        now = utc_now()
        record = {
            "attempt_id": timestamp_id(now),
            "run_utc": now.isoformat(),
            "source_file_name": source_file_name,
        }
        self.attempts.append(
            record["attempt_id"], [{**record, "status": status, **details}]
        )
