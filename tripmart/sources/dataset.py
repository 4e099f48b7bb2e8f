"""Input tables for the named queries, stored in a directory with one ``NAME.parquet`` per table."""

from pyspark.sql import DataFrame, SparkSession

from tripmart import schemas

_SITE_ID_SCHEMA = {"site_id": "bigint"}

# Only ``trip_feed`` has no declared schema. It holds a trip batch's columns as strings, plus ``batch_no``, ``row_no``
# and any extra columns, so its schema is inferred from the files.
_TABLE_SCHEMAS = {
    "meter_trips": {"source_file": "string"}
    | schemas.METER_INPUT_SCHEMA
    | schemas.METER_EXTRAS_SCHEMA,
    "meter_loads": schemas.METER_LOADS_SCHEMA,
    "inbox_files": schemas.INBOX_FILES_SCHEMA,
    "sites": schemas.SITE_LIMITS_SCHEMA,
    "stored_trips": _SITE_ID_SCHEMA | schemas.SILVER_SCHEMA,
    "stored_metrics": _SITE_ID_SCHEMA | schemas.GOLD_SCHEMA,
    "run_history": schemas.RUN_HISTORY_SCHEMA,
    "run_attempts": schemas.RUN_ATTEMPTS_SCHEMA,
    "check_results": schemas.CHECK_RESULTS_SCHEMA,
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, using its declared schema if it has one."""
    reader = (
        spark.read.schema(schemas.to_ddl(_TABLE_SCHEMAS[name]))
        if name in _TABLE_SCHEMAS
        else spark.read
    )
    return reader.parquet(get_table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple input tables in the given order."""
    return [read_table(spark, data_dir, name) for name in names]
