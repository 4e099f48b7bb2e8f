"""Register stored tables in the Spark catalog so they can be queried by name in SQL."""

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import SparkSession

from tripmart.schemas import to_ddl, quoted
from tripmart.sources.filesystem import Location
from tripmart.sources.tables import (
    NULL_PARTITION,
    PartitionedTable,
    PartitionValues,
    StoredTable,
)


def _to_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_tables(
    spark: SparkSession,
    namespace: str,
    tables: Mapping[str, StoredTable],
    changed: PartitionValues | None = None,
) -> None:
    """Register each table under its name in ``namespace``. A table that hasn't been written yet reads as empty.

    The tables are external, so dropping one does not delete its files. Calling this again syncs the catalog: new
    partitions and extra columns are added, and empty partitions are dropped. If ``changed`` lists the modified
    partitions, the files of all other registered partitions are skipped.
    """
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {quoted(namespace)}")
    for table_name, table in tables.items():
        full_name = f"{quoted(namespace)}.{quoted(table_name)}"
        partition_clause = (
            f"PARTITIONED BY ({table.partition_column})"
            if isinstance(table, PartitionedTable)
            else ""
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {full_name} ({to_ddl(table.schema)}) USING {table.file_format} {partition_clause} "
            f"LOCATION {_to_sql_literal(table.location.absolute_path())}"
        )
        _require_matching_external_table(full_name, table)
        if partition_clause:
            _sync_partitions(full_name, table, changed)
        spark.catalog.refreshTable(full_name)


def _require_matching_external_table(full_name: str, table: StoredTable) -> None:
    """Raise if the catalog table has another location or is managed, where dropping a partition deletes its files."""
    details = {
        row.col_name: row.data_type
        for row in table.spark.sql(f"DESCRIBE EXTENDED {full_name}").collect()
    }
    table_path = table.location.absolute_path()
    if (
        details.get("Type") != "EXTERNAL"
        or Location(table.spark, details["Location"]).absolute_path() != table_path
    ):
        raise FileExistsError(
            f"{full_name} already names a table other than {table_path}"
        )


def _sync_partitions(
    full_name: str, table: PartitionedTable, changed: PartitionValues | None
) -> None:
    spark = table.spark
    partition_column = table.partition_column
    registered = _parse_partition_values(
        partition_column,
        (spec for (spec,) in spark.sql(f"SHOW PARTITIONS {full_name}").collect()),
    )
    unchanged = (
        set()
        if changed is None
        else registered - set(map(_format_partition_value, changed))
    )
    stored_df = table.read_with_extras(
        _parse_partition_values(partition_column, table.location.child_names())
        - unchanged
    )
    catalog_columns = set(spark.table(full_name).columns)
    if extra_columns := {
        column: dtype
        for column, dtype in stored_df.dtypes
        if column not in catalog_columns
    }:
        spark.sql(f"ALTER TABLE {full_name} ADD COLUMNS ({to_ddl(extra_columns)})")
    non_empty = unchanged | {
        _format_partition_value(value)
        for (value,) in stored_df.select(partition_column).distinct().collect()
    }
    if to_add := non_empty - registered:
        spark.sql(
            f"ALTER TABLE {full_name} ADD IF NOT EXISTS {' '.join(_build_partition_specs(partition_column, to_add))}"
        )
    if to_drop := registered - non_empty:
        spark.sql(
            f"ALTER TABLE {full_name} DROP IF EXISTS {', '.join(_build_partition_specs(partition_column, to_drop))}"
        )


def _format_partition_value(value: date | int | None) -> str:
    return NULL_PARTITION if value is None else str(value)


def _parse_partition_values(column: str, folder_names: Iterable[str]) -> set[str]:
    return {
        name.partition("=")[2] for name in folder_names if name.startswith(f"{column}=")
    }


def _build_partition_specs(column: str, values: Iterable[str]) -> list[str]:
    literals = (
        "null" if value == NULL_PARTITION else _to_sql_literal(value)
        for value in sorted(values)
    )
    return [f"PARTITION ({column} = {literal})" for literal in literals]
