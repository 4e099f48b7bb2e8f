"""Read an input batch (a single file or a directory of part files), preserving source row order."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.errors import UnsupportedFormatError
from tripmart.functions.cells import to_utc_ntz
from tripmart.functions.identity import lossless_record_hash
from tripmart.operators.digests import compute_tree_digest
from tripmart.scratch import new_scratch_path
from tripmart.sources.csv_files import read_csv_files
from tripmart.sources.filesystem import Location
from tripmart.sources.literals import create_literal_df

SOURCE_ORDER = "_source_order"

# Changing this value invalidates stored digests.
_ROWS_PER_DIGEST_BLOCK = 4096


@dataclass(frozen=True)
class Fingerprint:
    """Content hash and metadata of a batch. ``digest_of`` names the hash input: batch ``records`` or inbox ``files``."""

    name: str
    sha256: str
    digest_of: str
    byte_count: int
    row_count: int


def read_batch(
    spark: SparkSession, path: str, scratch_dir: str | None = None
) -> DataFrame:
    """Read a ``.csv`` or ``.parquet`` batch, inferring the format from its case-insensitive extension.

    The added ``SOURCE_ORDER`` column is a sort key for source order: file path, then row position in the file. CSV is
    parsed once and materialized in the new directory ``scratch_dir``, or in shared scratch space by default.
    """
    name = Location(spark, path).require().name.lower()
    if name.endswith(".csv"):
        return read_csv_files(
            spark,
            path,
            SOURCE_ORDER,
            scratch_dir or new_scratch_path(spark, "parsed-csv"),
        )
    if name.endswith(".parquet"):
        position = F.expr(
            "struct(_metadata.file_path AS file, _metadata.row_index AS row)"
        )
        return spark.read.parquet(path).withColumn(SOURCE_ORDER, position)
    raise UnsupportedFormatError(f"{path} is neither .csv nor .parquet")


def fingerprint_batch(raw_df: DataFrame, path: str) -> Fingerprint:
    """Fingerprint the batch in ``raw_df`` with a SHA-256 hash tree over its records in source order.

    The hash is order-sensitive because deduplication keeps the last version of a trip. The batch name is not hashed.
    """
    location = Location(raw_df.sparkSession, path)
    position = F.col(SOURCE_ORDER)
    tree_keys = (
        position["file"],
        F.floor(position["row"] / _ROWS_PER_DIGEST_BLOCK),
        position["row"],
    )
    leaf_hash = lossless_record_hash(raw_df.drop(SOURCE_ORDER).columns)
    digest, row_count = compute_tree_digest(
        raw_df, leaf_hash, tree_keys, row_count=F.lit(1)
    ).first()
    return Fingerprint(
        location.name, digest, "records", location.byte_count(), row_count
    )


def build_file_manifest(spark: SparkSession, path: str) -> DataFrame:
    """List the name, SHA-256 and size of every file under a path or glob, hashing the files in parallel."""
    return _read_whole_files(spark, path).selectExpr(
        "file_name",
        "sha2(content, 256) AS source_sha256",
        "bigint(length(content)) AS source_byte_count",
    )


def read_inbox(spark: SparkSession, inbox_dir: str) -> DataFrame:
    """Read a directory of small files as inbox rows. Arrival time is the file's mtime; rewritten files get a new ID."""
    return _read_whole_files(spark, Location(spark, inbox_dir).require().path).select(
        F.xxhash64("path", "modificationTime").alias("file_id"),
        "file_name",
        to_utc_ntz(F.col("modificationTime")).alias("arrived_at_utc"),
        F.make_valid_utf8(F.col("content").cast("string")).alias("content"),
    )


def _read_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per file. Spark's scan skips zero-byte files, so they are added from the directory listing."""
    files = (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", "modificationTime", "content")
    )
    empty_file_rows = (
        {"path": name, "written": mtime}
        for name, mtime in Location(spark, path).empty_files().items()
    )
    empty_files = create_literal_df(
        spark, empty_file_rows, {"path": "string", "written": "bigint"}
    )
    files = files.union(
        empty_files.selectExpr("path", "timestamp_millis(written)", "X''")
    )
    return files.withColumn("file_name", F.substring_index("path", "/", -1))
