"""Ingest and archive an inbox of many small CSV files in a single job."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.identity import lossless_record_hash
from tripmart.operators import inbox
from tripmart.operators.checks import CheckScope
from tripmart.operators.cleaning import clean_trips
from tripmart.operators.digests import compute_tree_digest
from tripmart.operators.merges import filter_new_rows
from tripmart.plans.ingest_run import IngestRun
from tripmart.plans.trip_store import TripStore, get_ingested_files_table
from tripmart.scratch import materialize, write_and_reread
from tripmart.session import run_in_parallel, ensure_parallelism
from tripmart.sources.batches import Fingerprint
from tripmart.sources.tables import UnpartitionedTable

ARCHIVE_SCHEMA = {
    "archive_name": "string",
    "file_id": "bigint",
    "file_name": "string",
    "arrived_at_utc": "timestamp_ntz",
    "record_no": "bigint",
    **dict.fromkeys(inbox.TEXT_COLUMNS, "string"),
    "other_cells": "map<string,string>",
}

_INBOX_MODE = "inbox"


def get_rejected_files_table(store: TripStore) -> UnpartitionedTable:
    """Return the table of rejected files and their rejection reasons."""
    return UnpartitionedTable(
        store.spark, f"{store.root}/refused_files", inbox.VERDICT_SCHEMA
    )


def ingest_inbox(
    store: TripStore, files: DataFrame, scope: CheckScope = CheckScope.ALL_DATES
) -> dict | None:
    """Ingest all new, valid files in one quality-gated run, equivalent to ingesting them one by one in arrival order.

    A ``file_id`` is applied only once, so files may stay in the inbox without undoing later corrections. Returns the
    run summary, or ``None`` if there was nothing to apply. Rejected files are logged and don't block the others.
    """
    spark = store.spark
    run = IngestRun(store, _INBOX_MODE, scope)
    with store.journal.attempt(_INBOX_MODE):
        store.finish_stopped_run()
        new_files = filter_new_rows(
            ensure_parallelism(files),
            get_ingested_files_table(spark, store.root).read(),
            ["file_id"],
        )
        with store.staging.new_folder() as staging_dir:
            validated = write_and_reread(
                inbox.validate_files(new_files), f"{staging_dir.path}/judged"
            )
            accepted = validated.filter(inbox.IS_ADMITTED)
            fingerprint, change, *_ = run_in_parallel(
                spark,
                partial(_fingerprint_files, accepted),
                lambda: store.stage(
                    clean_trips(
                        inbox.extract_admitted_records(validated), inbox.RECORD_ORDER
                    ),
                    staging_dir,
                ),
                partial(
                    get_ingested_files_table(spark, staging_dir.path).append, accepted
                ),
                partial(
                    _log_rejected_files, get_rejected_files_table(store), validated
                ),
            )
            return (
                run.publish(change, run.gate(fingerprint, change))
                if change.dates
                else None
            )


def _fingerprint_files(judged: DataFrame) -> Fingerprint:
    """Compute a combined fingerprint from the files' contents and arrival order."""
    leaf_hash = lossless_record_hash(["arrived_at_utc", "file_id", "source_sha256"])
    sizes = {name: F.col(name) for name in ("byte_count", "record_count")}
    digest, byte_count, row_count = compute_tree_digest(
        judged, leaf_hash, (F.left(leaf_hash, F.lit(4)), leaf_hash), **sizes
    ).first()
    return Fingerprint(_INBOX_MODE, digest, "files", byte_count, row_count)


def _log_rejected_files(log: UnpartitionedTable, judged: DataFrame) -> None:
    """Log each rejected file once, even if it stays in the inbox across runs."""
    log.append(
        filter_new_rows(
            judged.filter(f"NOT {inbox.IS_ADMITTED}"), log.read(), ["file_id"]
        )
    )


class InboxArchive:
    """The raw records of every accepted file, deduplicated by file content.

    A directory per batch would create millions of small files. Records are instead sorted by ``archive_name`` within
    large files, whose column statistics let a lookup skip most of the data.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.records = UnpartitionedTable(spark, path, ARCHIVE_SCHEMA)

    def add(self, files: DataFrame) -> None:
        """Archive the accepted files whose content isn't stored yet. Known content is hashed, but not parsed."""
        archived_files = self.records.read().filter("record_no = 1")
        new_files = filter_new_rows(
            inbox.deduplicate_files(files), archived_files, ["archive_name"]
        )
        file_ids = materialize(new_files.select("file_id"), "unseen-files")
        if not file_ids.isEmpty():
            validated = inbox.validate_files(
                ensure_parallelism(files).join(file_ids, "file_id", "semi")
            )
            self.records.append(
                inbox.extract_admitted_records(validated).sortWithinPartitions(
                    "archive_name", "record_no"
                )
            )

    def find(self, archive_name: str) -> DataFrame:
        """Return the records of one archived batch."""
        return self.records.read().filter(F.col("archive_name") == archive_name)

    def contents(self) -> DataFrame:
        """List the archived batches, each with its source file and record count."""
        batches = self.records.read().groupBy("archive_name", "file_id", "file_name")
        return batches.agg(F.count("*").alias("record_count"))
