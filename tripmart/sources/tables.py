"""Tables stored as plain directories. No catalog or table format is needed, and a missing table reads as empty."""

import json
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tripmart.schemas import Schema, to_ddl
from tripmart.session import run_in_parallel, runs_on_one_machine, temporary_setting
from tripmart.sources.filesystem import Location
from tripmart.sources.literals import Record, to_json_line, create_empty_df

PartitionValues = Collection[date | int | str | None]

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PARTITION_DISCOVERY_CONF_PREFIX = "spark.sql.sources.parallelPartitionDiscovery"
_PARALLEL_LISTING_THRESHOLD = 10_000


@contextmanager
def counts_from_footers(spark: SparkSession) -> Iterator[None]:
    """Enable aggregate pushdown, so Parquet tables both read and counted in the block use their footer row counts.

    Only DataSource V2 supports this. The default V1 source passes an empty row through the plan for every stored row.
    """
    with (
        temporary_setting(spark, "spark.sql.sources.useV1SourceList", ""),
        temporary_setting(spark, "spark.sql.parquet.aggregatePushdown", "true"),
    ):
        yield


@dataclass(frozen=True)
class StoredTable:
    """A directory of files with a declared schema. Columns missing from a file are read as null."""

    spark: SparkSession
    path: str
    schema: Schema

    file_format: ClassVar[str] = "parquet"

    @property
    def location(self) -> Location:
        """The table's root directory."""
        return Location(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read the table with its declared schema."""
        if not self.location.exists():
            return create_empty_df(self.spark, self.schema)
        return (
            self.spark.read.schema(to_ddl(self.schema))
            .format(self.file_format)
            .load(self.path)
        )


class UnpartitionedTable(StoredTable):
    """An unpartitioned Parquet table."""

    def append(self, df: DataFrame) -> None:
        """Append rows without modifying existing files."""
        df.selectExpr(*self.schema).write.mode("append").parquet(self.path)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the entire table."""
        df.selectExpr(*self.schema).write.mode("overwrite").parquet(self.path)


class RecordLog(StoredTable):
    """An append-only JSON Lines audit log. Entries are small, so they are written directly, without a Spark job."""

    file_format = "json"

    def append(self, entry_id: int | str, records: Iterable[Record]) -> None:
        """Atomically append the declared fields of ``records``. This is a no-op if ``entry_id`` is already logged."""
        file = self._file_of(entry_id)
        if not file.exists():
            projected_records = (
                {name: record.get(name) for name in self.schema} for record in records
            )
            file.create_text(
                "".join(to_json_line(record) + "\n" for record in projected_records)
            )

    def entry(self, entry_id: int | str) -> list[dict]:
        """Return the records of one entry in insertion order."""
        return [
            json.loads(line)
            for line in self._file_of(entry_id).read_text().splitlines()
        ]

    def read_entry(self, entry_id: int | str) -> DataFrame:
        """Read only this entry's file, if it exists, as one partition so its few records sort without a shuffle."""
        return (
            RecordLog(self.spark, self._file_of(entry_id).path, self.schema)
            .read()
            .coalesce(1)
        )

    def _file_of(self, entry_id: int | str) -> Location:
        return self.location / f"part-{entry_id}.json"


@dataclass(frozen=True)
class PartitionedTable(StoredTable):
    """A Parquet table partitioned by a date or integer column. Concurrent writers are not supported."""

    partition_column: str = "pickup_date"
    write_options: Mapping[str, str] = field(default_factory=dict)

    def exists(self) -> bool:
        """Return whether any partition has been written."""
        return self.location.has_child(f"{self.partition_column}=*")

    def read(self, partitions: PartitionValues | None = None) -> DataFrame:
        """Read the table with its declared schema. If ``partitions`` is given, only their files are listed."""
        return self._scan(
            self.spark.read.schema(to_ddl(self.schema)), partitions
        ).selectExpr(*self.schema)

    def read_with_extras(self, partitions: PartitionValues | None = None) -> DataFrame:
        """Read with schema merging to include columns found in only some files. This reads every file's footer."""
        df = self._scan(self.spark.read.option("mergeSchema", True), partitions)
        partition_column = self.partition_column
        return df.withColumn(
            partition_column,
            F.col(partition_column).cast(self.schema[partition_column]),
        )

    def fixed_shard_count(self, get_initial_count: Callable[[], int]) -> int:
        """Return the table's hash shard count. It is persisted by the first writer and never changes."""
        count_file = self.location / "_shard_count"
        if not count_file.exists():
            count_file.create_text(str(get_initial_count()))
        return int(count_file.read_text())

    def partition_bytes(
        self, partitions: PartitionValues
    ) -> dict[date | int | None, int]:
        """Return the size in bytes of each of the given partitions that exists."""
        location = self.location
        existing_names = set(self.location.child_names())
        dir_names = {value: self._folder_name(value) for value in partitions}
        return {
            value: (location / name).byte_count()
            for value, name in dir_names.items()
            if name in existing_names
        }

    def append(self, df: DataFrame) -> None:
        """Append rows without modifying existing files."""
        self._writer(df).mode("append").parquet(self.path)

    def rebalanced(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition column to avoid small files. A partition too large for one task is split."""
        return df.hint("rebalance", F.col(self.partition_column))

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, without repartitioning it.

        Spark swaps the directories only after every task has succeeded, so ``df`` may be derived from this table.
        """
        self._writer(df).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(self.path)

    def replace_partitions(
        self, df: DataFrame, emptied: PartitionValues = (), each_is_small: bool = False
    ) -> None:
        """Repartition ``df``, overwrite only the partitions present in it, and truncate those in ``emptied``.

        Set ``each_is_small`` when the overhead of opening files dominates the write. The partitions are then
        distributed across all cores instead of being rebalanced into a few tasks.
        """
        parallelism = self.spark.sparkContext.defaultParallelism
        repartitioned_df = (
            df.repartition(parallelism, self.partition_column)
            if each_is_small
            else self.rebalanced(df)
        )
        self.overwrite_partitions(repartitioned_df)
        if emptied:
            run_in_parallel(
                self.spark,
                *(partial(self._empty, path) for path in self._folders_of(emptied)),
            )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.options(**self.write_options).partitionBy(self.partition_column)

    def _empty(self, path: str) -> None:
        """Truncate one partition. Dynamic partition overwrite skips partitions that have no incoming rows."""
        create_empty_df(self.spark, self.schema).drop(self.partition_column).write.mode(
            "overwrite"
        ).parquet(path)

    def _scan(
        self, reader: DataFrameReader, partitions: PartitionValues | None
    ) -> DataFrame:
        """Read partitions. Listing runs on the driver on one machine, else as one task per core, not per directory."""
        paths = self._folders_of(partitions)
        if not paths:
            return create_empty_df(self.spark, self.schema)
        if runs_on_one_machine(self.spark):
            listing_conf = (
                f"{_PARTITION_DISCOVERY_CONF_PREFIX}.threshold",
                _PARALLEL_LISTING_THRESHOLD,
            )
        else:
            listing_conf = (
                f"{_PARTITION_DISCOVERY_CONF_PREFIX}.parallelism",
                self.spark.sparkContext.defaultParallelism,
            )
        with temporary_setting(self.spark, *listing_conf):
            return reader.option("basePath", self.path).parquet(*paths)

    def _folders_of(self, partitions: PartitionValues | None) -> list[str]:
        if partitions is None:
            return [self.path] if self.exists() else []
        requested_names = set(map(self._folder_name, partitions))
        return [
            f"{self.path}/{name}"
            for name in self.location.child_names()
            if name in requested_names
        ]

    def _folder_name(self, value: date | int | None) -> str:
        return f"{self.partition_column}={NULL_PARTITION if value is None else value}"
