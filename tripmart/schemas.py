"""Schemas of the inputs and stored layers, each a mapping from column name to Spark SQL type."""

from collections.abc import Mapping

Schema = Mapping[str, str]

# Required columns of a trip batch, with the types their values are parsed into.
TRIP_INPUT_SCHEMA = {
    "trip_id": "string",
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "pickup_zone": "string",
    "dropoff_zone": "string",
    "passenger_count": "double",
    "trip_distance": "double",
    "fare_amount": "double",
    "tip_amount": "double",
}

# Required columns of a monthly meter file. Names are matched case-insensitively.
METER_INPUT_SCHEMA = {
    "vendorid": "bigint",
    "tpep_pickup_datetime": "timestamp_ntz",
    "tpep_dropoff_datetime": "timestamp_ntz",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "passenger_count": "int",
    "trip_distance": "double",
    "fare_amount": "double",
    "tip_amount": "double",
}

# Optional meter columns whose types are enforced when present.
METER_EXTRAS_SCHEMA = {
    "store_and_fwd_flag": "string",
    "payment_type": "int",
    "tolls_amount": "double",
    "total_amount": "double",
}

TRIP_FEATURES_SCHEMA = {
    "trip_minutes": "double",
    "revenue": "double",
    "pickup_date": "date",
    "pickup_hour": "int",
    "is_peak": "int",
}

GOLD_METRICS_SCHEMA = {
    "trip_count": "bigint",
    "total_revenue": "double",
    "avg_distance": "double",
    "avg_trip_minutes": "double",
    "peak_trip_share": "double",
}

# Pickup and dropoff columns: zone names in trip batches, location IDs in meter files.
ZONE_COLUMNS = ("pickup_zone", "dropoff_zone")
LOCATION_COLUMNS = ("pickup_location_id", "dropoff_location_id")

SILVER_SCHEMA = TRIP_INPUT_SCHEMA | TRIP_FEATURES_SCHEMA
GOLD_SCHEMA = {"pickup_date": "date", "pickup_zone": "string"} | GOLD_METRICS_SCHEMA

# Optional Silver columns whose types are enforced: a trip's position in the feed or inbox, and common extras.
SILVER_EXTRAS_SCHEMA = {
    "batch_no": "bigint",
    "row_no": "bigint",
    "file_id": "bigint",
    "record_no": "bigint",
    "arrived_at_utc": "timestamp_ntz",
    "payment_type": "string",
    "other_cells": "map<string,string>",
}

METER_LINEAGE_SCHEMA = {
    "source_record_id": "string",
    "source_file": "string",
    "source_month": "string",
    "ingested_at_utc": "timestamp_ntz",
}

METER_BRONZE_SCHEMA = {
    **METER_LINEAGE_SCHEMA,
    "load_no": "bigint",
    "run_id": "string",
    **METER_INPUT_SCHEMA,
    **METER_EXTRAS_SCHEMA,
    "delivered_cells": "string",
    "pickup_date": "date",
}

METER_SILVER_SCHEMA = {
    "trip_id": "string",
    **METER_LINEAGE_SCHEMA,
    "vendorid": "bigint",
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "pickup_location_id": "bigint",
    "dropoff_location_id": "bigint",
    "passenger_count": "int",
    "trip_distance": "double",
    "fare_amount": "double",
    "tip_amount": "double",
    **TRIP_FEATURES_SCHEMA,
}

METER_GOLD_SCHEMA = {
    "pickup_date": "date",
    "pickup_location_id": "bigint",
} | GOLD_METRICS_SCHEMA

METER_LOADS_SCHEMA = {
    "load_no": "bigint",
    "source_file": "string",
    "started_at_utc": "timestamp_ntz",
}

INBOX_FILES_SCHEMA = {
    "file_id": "bigint",
    "file_name": "string",
    "arrived_at_utc": "timestamp_ntz",
    "content": "string",
}

# Per-site freshness warning thresholds; null means no threshold.
SITE_LIMITS_SCHEMA = {
    "site_id": "bigint",
    "max_data_age_days": "double",
    "max_run_age_hours": "double",
}

# Raw run records from the sites: a JSON summary of each successful run, and the outcome of each attempt.
RUN_HISTORY_SCHEMA = {"run_id": "bigint", "site_id": "bigint", "summary": "string"}
RUN_ATTEMPTS_SCHEMA = {
    "attempt_id": "bigint",
    "site_id": "bigint",
    "run_utc": "string",
    "status": "string",
    "error_type": "string",
}

# Raw check results from the sites. ``passed`` is a string and may hold values other than true or false.
CHECK_RESULTS_SCHEMA = {
    "result_id": "bigint",
    "site_id": "bigint",
    "run_id": "bigint",
    "check_name": "string",
    "passed": "string",
    "observed": "double",
    "checked_at_utc": "timestamp_ntz",
}


def quoted(name: str) -> str:
    """Quote a column name so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in schema.items()
    )
