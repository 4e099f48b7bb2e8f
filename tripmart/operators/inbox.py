"""Parse and validate an inbox of small CSV files, one file per row, each with its own header.

Parsing and validation are row-level operations, so neither needs a shuffle and both work on streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions import csv_text
from tripmart.functions.identity import archive_name
from tripmart.functions.labels import join_labels, first_matching_label
from tripmart.operators.cleaning import cast_cell, build_validity_rules
from tripmart.operators.rows import first_per_key
from tripmart.operators.skew import salted_join
from tripmart.schemas import TRIP_INPUT_SCHEMA
from tripmart.scratch import truncate_lineage

# CSV columns extracted as top-level columns. Values of any other column are kept in the ``other_cells`` map.
TEXT_COLUMNS = (*TRIP_INPUT_SCHEMA, "payment_type", "note", "cab_class")

FILE_COLUMNS = ("file_id", "file_name", "arrived_at_utc")
RECORD_ORDER = ("arrived_at_utc", "file_id", "record_no")

VERDICT_SCHEMA = {
    "file_id": "bigint",
    "file_name": "string",
    "arrived_at_utc": "timestamp_ntz",
    "byte_count": "bigint",
    "verdict": "string",
    "missing": "string",
    "record_count": "bigint",
    "valid_trips": "bigint",
}

IS_ADMITTED = "verdict = 'admitted'"

_IS_CSV = "endswith(lower(file_name), '.csv')"

# Rejection rules for a parsed file, in priority order. The first match becomes its verdict.
_REJECTION_RULES = {
    "not_found": "content IS NULL",
    "unsupported_type": f"NOT {_IS_CSV}",
    "malformed": "NOT quotes_closed OR exists(records, fields -> size(fields) > size(header))",
    "empty": "record_count = 0",
    "missing_columns": "missing != ''",
    "no_valid_trips": "valid_trips = 0",
}

_UNVALIDATED_COLUMNS = ("passenger_count", "tip_amount")


def _cell(fields: Column, name: str) -> Column:
    return csv_text.get_field_at(fields, F.col(f"slots.{name}"))


def _parse_files(files: DataFrame) -> DataFrame:
    """Parse each file into ``header``, ``slots`` (indices of the known columns) and ``records`` (arrays of fields)."""
    lines = F.col("lines")
    indices_sql = ", ".join(
        f"int(array_position(header, '{name}')) - 1 AS {name}" for name in TEXT_COLUMNS
    )
    return (
        files.withColumn(
            "text",
            F.when(F.expr(_IS_CSV), csv_text.strip_byte_order_mark(F.col("content"))),
        )
        .withColumn("lines", csv_text.split_records(F.col("text")))
        .withColumns(
            {
                "header": csv_text.split_fields(F.get(lines, 0)),
                "records": F.transform(
                    F.slice(lines, 2, F.array_size(lines)), csv_text.split_fields
                ),
                "quotes_closed": csv_text.closes_every_quote(
                    F.try_element_at(lines, F.lit(-1))
                ),
            }
        )
        # Use explode to compute the indices once per file; a plain column would be re-evaluated for every record.
        .withColumn("slots", F.expr(f"explode(array(struct({indices_sql})))"))
    )


def _with_valid_trip_count(parsed: DataFrame) -> DataFrame:
    def parse_trip(fields: Column) -> Column:
        validated_columns = (
            name for name in TRIP_INPUT_SCHEMA if name not in _UNVALIDATED_COLUMNS
        )
        return F.struct(
            *(
                cast_cell(name, _cell(fields, name)).alias(name)
                for name in validated_columns
            )
        )

    is_valid = " AND ".join(build_validity_rules("trip.").values())
    valid_count = F.expr(
        f"bigint(array_size(array_distinct(filter(trips, trip -> {is_valid}).trip_id)))"
    )
    return parsed.withColumn("trips", F.transform("records", parse_trip)).withColumn(
        "valid_trips", valid_count
    )


def validate_files(files: DataFrame) -> DataFrame:
    """Set each file's ``verdict`` to ``admitted`` or its first rejection reason. Bad content never raises an error.

    Returns the columns of ``VERDICT_SCHEMA``, plus the parsed content used by ``extract_admitted_records``.
    """
    parsed = _with_valid_trip_count(_parse_files(files)).withColumns(
        {
            "record_count": F.expr("bigint(array_size(records))"),
            "missing": join_labels(
                F.array_except(F.lit(sorted(TRIP_INPUT_SCHEMA)), "header")
            ),
        }
    )
    return parsed.withColumn(
        "verdict", first_matching_label(_REJECTION_RULES, otherwise="admitted")
    ).selectExpr(
        *FILE_COLUMNS,
        "bigint(octet_length(content)) AS byte_count",
        "sha2(content, 256) AS source_sha256",
        "verdict",
        "if(verdict = 'missing_columns', missing, NULL) AS missing",
        "if(verdict IN ('no_valid_trips', 'admitted'), record_count, NULL) AS record_count",
        "if(verdict IN ('no_valid_trips', 'admitted'), valid_trips, NULL) AS valid_trips",
        "header",
        "slots",
        "records",
    )


def extract_admitted_records(validated_files: DataFrame) -> DataFrame:
    """Explode the files admitted by ``validate_files`` into raw records, aligned by column name, with ``record_no``."""
    other_headers = F.array_except("header", F.lit(list(TEXT_COLUMNS)))
    records = validated_files.withColumn("other_headers", other_headers).select(
        *FILE_COLUMNS,
        "source_sha256",
        "slots",
        "other_headers",
        F.expr(
            "transform(other_headers, name -> int(array_position(header, name)) - 1) AS other_slots"
        ),
        "verdict",
        "records",
    )
    exploded = records.select(
        "*", F.expr(f"posexplode(if({IS_ADMITTED}, records, NULL)) AS (place, fields)")
    )
    fields = F.col("fields")
    other_cells = F.transform(
        "other_slots", lambda index: csv_text.get_field_at(fields, index)
    )
    return exploded.select(
        *FILE_COLUMNS,
        archive_name(F.col("source_sha256")).alias("archive_name"),
        F.expr("bigint(place) + 1 AS record_no"),
        *(_cell(fields, name).alias(name) for name in TEXT_COLUMNS),
        F.map_from_arrays("other_headers", other_cells).alias("other_cells"),
    )


def deduplicate_files(files: DataFrame) -> DataFrame:
    """Keep the earliest CSV file per content hash, with its ``archive_name``. Duplicates would get the same verdict."""
    csv_files = files.filter(f"{_IS_CSV} AND content IS NOT NULL")
    hashed_files = csv_files.select(
        *FILE_COLUMNS, archive_name(F.sha2("content", 256)).alias("archive_name")
    )
    return first_per_key(hashed_files, ["archive_name"], ["arrived_at_utc", "file_id"])


def build_manifest(files: DataFrame) -> DataFrame:
    """List each file's name, SHA-256 and size, along with the id of the earliest file with the same content."""
    file_metadata = truncate_lineage(
        files.selectExpr(
            *FILE_COLUMNS,
            "sha2(content, 256) AS source_sha256",
            "bigint(octet_length(content)) AS source_byte_count",
        )
    )
    earliest_files = (
        file_metadata.filter("source_sha256 IS NOT NULL")
        .groupBy("source_sha256")
        .agg(
            F.min(F.struct("arrived_at_utc", "file_id"))["file_id"].alias(
                "first_file_id"
            )
        )
    )
    return salted_join(
        file_metadata.drop("arrived_at_utc"), earliest_files, ["source_sha256"], "left"
    )


def daily_tally(verdicts: DataFrame) -> DataFrame:
    """Count files, bytes, records and valid trips per arrival date and verdict."""
    return verdicts.groupBy(
        F.col("arrived_at_utc").cast("date").alias("arrival_date"), "verdict"
    ).agg(
        F.count("*").alias("files"),
        F.zeroifnull(F.sum("byte_count")).alias("total_bytes"),
        F.zeroifnull(F.sum("record_count")).alias("records"),
        F.zeroifnull(F.sum("valid_trips")).alias("valid_trips"),
    )
