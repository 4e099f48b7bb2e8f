"""Builders for small test inputs. All trips, files and records are synthetic."""

import csv
import json
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tripmart.schemas import (
    METER_EXTRAS_SCHEMA,
    METER_INPUT_SCHEMA,
    TRIP_INPUT_SCHEMA,
    Schema,
    to_ddl,
)

RAW_SCHEMA = dict.fromkeys(TRIP_INPUT_SCHEMA, "string")
FEED_SCHEMA = {
    "row_no": "bigint",
    "batch_no": "bigint",
    **RAW_SCHEMA,
    "payment_type": "string",
    "note": "string",
}
METER_FILE_SCHEMA = METER_INPUT_SCHEMA | METER_EXTRAS_SCHEMA
METER_ROWS_SCHEMA = {"source_file": "string"} | METER_FILE_SCHEMA

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_arrow_table(records: Iterable[Mapping | tuple], schema: Schema) -> pa.Table:
    """Build an Arrow table from dicts or tuples. Missing columns are null."""
    rows = [
        record if isinstance(record, Mapping) else dict(zip(schema, record))
        for record in records
    ]
    return pa.Table.from_pylist(
        rows, pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in schema.items()])
    )


def make_df(
    spark: SparkSession, records: Iterable[Mapping | tuple], schema: Schema
) -> DataFrame:
    """Build a DataFrame from dicts or tuples. See ``make_arrow_table``."""
    return spark.createDataFrame(make_arrow_table(records, schema), to_ddl(schema))


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as a sorted list of tuples, or of scalars for a single column."""
    sorted_rows = sorted(
        (tuple(row) for row in df.selectExpr(*columns).collect()), key=_nulls_first_key
    )
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows


def _nulls_first_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]


def raw_trip(trip_id: str | None, day: str = "2024-05-14", **cells) -> dict:
    """Return the raw string fields of a valid 24-minute evening trip with a revenue of 25."""
    return {
        "trip_id": trip_id,
        "pickup_datetime": f"{day} 17:42:00",
        "dropoff_datetime": f"{day} 18:06:00",
        "pickup_zone": "Harbour",
        "dropoff_zone": "Old Town",
        "passenger_count": "3",
        "trip_distance": "5.5",
        "fare_amount": "21.5",
        "tip_amount": "3.5",
    } | cells


def make_feed_records(*batches: Iterable[dict]) -> list[dict]:
    """Flatten consecutive batches, assigning 1-based ``batch_no`` and ``row_no`` values."""
    rows = [
        row | {"batch_no": batch_no}
        for batch_no, batch in enumerate(batches, start=1)
        for row in batch
    ]
    return [row | {"row_no": row_no} for row_no, row in enumerate(rows, start=1)]


def make_feed_df(spark: SparkSession, *batches: Iterable[dict]) -> DataFrame:
    """Build a raw feed DataFrame from consecutive batches."""
    return make_df(spark, make_feed_records(*batches), FEED_SCHEMA)


def meter_row(
    pickup: str | datetime = "2024-01-31 08:05:00", seconds: float = 600, **cells
) -> dict:
    """Return a valid meter row."""
    start = datetime.fromisoformat(pickup) if isinstance(pickup, str) else pickup
    return {
        "source_file": "/in/cabs_2024-01.parquet",
        "vendorid": 1,
        "tpep_pickup_datetime": start,
        "tpep_dropoff_datetime": start + timedelta(seconds=seconds),
        "pulocationid": 7,
        "dolocationid": 9,
        "passenger_count": 4,
        "trip_distance": 3.25,
        "fare_amount": 16.5,
        "tip_amount": 1.5,
    } | cells


def make_summary_json(*omitted_fields: str, **overrides) -> str:
    """Return the JSON summary of a depot's nightly run on a batch of mostly redelivered rows.

    By default the batch has 38 rows and 6 distinct trips, and the run ends with 7 Silver rows, 7 Gold rows and
    3 passed quality checks.
    """
    summary = {
        "run_utc": "2024-04-02T03:30:00+00:00",
        "source_file_name": "night_shift.csv",
        "source_sha256": "5e1f",
        "processing_duration_seconds": 48.0638,
        "bronze_batch_rows": 38,
        "silver_rows": 7,
        "gold_rows": 7,
        "quality_checks_passed": 3,
        "quality_checks_total": 3,
        "affected_dates": ["2024-03-31"],
        "upsert": {
            "incoming_valid_unique_trips": 6,
            "incoming_filtered_or_duplicate_rows": 32,
        },
    } | overrides
    return json.dumps(
        {name: value for name, value in summary.items() if name not in omitted_fields}
    )


def write_csv(path: Path, records: list[dict]) -> str:
    """Write records as one CSV file with a header."""
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(
            file, list({name: None for record in records for name in record})
        )
        writer.writeheader()
        writer.writerows(records)
    return str(path)


def list_data_files(table_dir: str | Path) -> set[Path]:
    """List a table's data files. Spark generates unique file names, so a rewrite changes the result."""
    return set(Path(table_dir).rglob("part-*"))
