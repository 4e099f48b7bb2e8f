"""Read meter files, which may differ in column case, order, types and extra columns. No tables are written."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace
from datetime import date, datetime
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.clock import timestamp_id, utc_literal, utc_now
from tripmart.errors import EmptyBatchError, MissingColumnsError
from tripmart.operators import meter
from tripmart.operators.merges import union_batches
from tripmart.schemas import METER_INPUT_SCHEMA
from tripmart.sources.filesystem import Location
from tripmart.sources.literals import create_literal_df, create_empty_df

_FILE_VALIDATION_SCHEMA = {
    "source_file": "string",
    "accepted": "boolean",
    "missing_columns": "string",
}


@dataclass(frozen=True)
class LoadRequest:
    """A request to load the Parquet file at ``path``, with the lineage metadata to add to its records."""

    path: str
    source_file: str
    load_no: int
    started_at: datetime
    run_id: str = field(default_factory=lambda: str(uuid4()))

    @classmethod
    def for_path(cls, path: str, started_at: datetime | None = None) -> "LoadRequest":
        """Create a request with ``path`` as its source file and a load number from ``started_at`` (default: now)."""
        started_at = started_at or utc_now()
        return cls(path, path, timestamp_id(started_at), started_at)


@dataclass(frozen=True)
class Load:
    """A file ready to load: its ``records`` with lineage, row counts per pickup date, and the dates with valid rows.

    ``lineage`` holds columns that are constant across all records, so they don't need to be shuffled or sorted.
    """

    records: DataFrame
    record_dates: Mapping[date | None, int]
    trip_dates: Collection[date]
    lineage: Mapping[str, Column] = field(default_factory=dict)

    @classmethod
    def of(cls, records: DataFrame) -> "Load":
        """Create a load from ``records``, collecting the dates that determine which partitions it reads and writes."""
        date_counts = (
            records.groupBy(meter.pickup_date())
            .agg(F.count("*"), F.count_if(meter.is_valid()))
            .collect()
        )
        return cls(
            records,
            {day: rows for day, rows, _ in date_counts},
            [day for day, _, valid_rows in date_counts if valid_rows],
        )

    @property
    def row_count(self) -> int:
        """The total number of records across all dates."""
        return sum(self.record_dates.values())


def read_meter_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file with its own schema and conform it. Raises if it is missing or lacks required columns."""
    return meter.conform_schema(
        spark.read.parquet(Location(spark, path).require().path)
    )


def prepare_load(spark: SparkSession, request: LoadRequest) -> Load:
    """Read the requested file and add lineage columns. Raises if it is missing, lacks required columns or is empty."""
    lineage = {
        "source_file": F.lit(request.source_file),
        "load_no": F.lit(request.load_no).cast("bigint"),
        "run_id": F.lit(request.run_id),
        "ingested_at_utc": utc_literal(request.started_at),
    }
    load = Load.of(
        meter.to_records(read_meter_file(spark, request.path).withColumns(lineage))
    )
    if not load.record_dates:
        raise EmptyBatchError(f"{request.path} has no rows")
    return replace(load, lineage=lineage)


def inspect_meter_files(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Validate the schema of each file in a name-to-path mapping, and count rows and passengers in accepted files."""
    results = []
    accepted = [create_empty_df(spark, METER_INPUT_SCHEMA | {"source_file": "string"})]
    for name, path in paths.items():
        missing = []
        try:
            accepted.append(
                read_meter_file(spark, path).select(
                    *METER_INPUT_SCHEMA, F.lit(name).alias("source_file")
                )
            )
        except MissingColumnsError as error:
            missing = error.missing
        results.append(
            {
                "source_file": name,
                "accepted": not missing,
                "missing_columns": ",".join(missing),
            }
        )
    metrics = {
        "raw_rows": F.count("*"),
        "valid_rows": F.count_if(meter.is_valid()),
        "passengers": F.sum(F.when(meter.is_valid(), F.col("passenger_count"))),
    }
    per_file = union_batches(*accepted).groupBy("source_file")
    counts = per_file.agg(*(metric.alias(name) for name, metric in metrics.items()))
    report = create_literal_df(spark, results, _FILE_VALIDATION_SCHEMA).join(
        counts, "source_file", "left"
    )
    return report.withColumns(
        {name: F.when(F.col("accepted"), F.zeroifnull(name)) for name in metrics}
    )
