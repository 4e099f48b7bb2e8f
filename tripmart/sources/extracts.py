"""Extracts for tools outside Spark. Each is a directory of part files that preserve row order when sorted by name.

A new extract overwrites the previous one. A directory that contains unrelated files is never overwritten.
"""

import re
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.schemas import Schema, to_ddl
from tripmart.sources.filesystem import Location

_MICROSECOND_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Standard CSV. By default Spark escapes quotes with a backslash and trims whitespace on write.
_LOSSLESS_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": _MICROSECOND_TIMESTAMP_FORMAT,
}


def _overwrite_extract(
    rows: DataFrame, path: str, file_format: str, **options: str
) -> None:
    """Write ``rows`` to ``path``, or raise ``FileExistsError`` if it holds anything but an extract in that format."""
    allowed_pattern = re.compile(rf"_SUCCESS|_temporary|part-\d+-.*\.{file_format}")
    unexpected_files = [
        name
        for name in Location(rows.sparkSession, path).child_names()
        if not allowed_pattern.fullmatch(name)
    ]
    if unexpected_files:
        raise FileExistsError(
            f"{path} is not an extract: it holds {unexpected_files[0]}"
        )
    rows.write.save(path, file_format, "overwrite", **options)


def export_csv(rows: DataFrame, order: Sequence[str], path: str) -> None:
    """Overwrite the extract at ``path`` with ``rows`` sorted ascending, nulls first, with a header in every part file.

    Ties are broken by input partition ID, so a skewed key can span several part files.
    """
    sorted_df = (
        rows.withColumn("_read_by", F.spark_partition_id())
        .orderBy(*order, "_read_by")
        .drop("_read_by")
    )
    _overwrite_extract(sorted_df, path, "csv", **_LOSSLESS_CSV_OPTIONS)


def read_csv_extract(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read a CSV extract with the given schema, failing on any value that doesn't match its type."""
    # Spark reads a quoted empty string as null unless nullValue is overridden. An unquoted empty field stays null.
    options = {
        **_LOSSLESS_CSV_OPTIONS,
        "nullValue": uuid4().hex,
        "multiLine": "true",
        "mode": "FAILFAST",
    }
    return spark.read.schema(to_ddl(schema)).options(**options).csv(path)


def export_json(rows: DataFrame, path: str) -> None:
    """Overwrite the extract at ``path`` with one JSON object per row, including null fields."""
    _overwrite_extract(
        rows,
        path,
        "json",
        ignoreNullFields="false",
        timestampNTZFormat=_MICROSECOND_TIMESTAMP_FORMAT,
    )
