"""Run Python functions on the executors over size-bounded Arrow tables."""

import io
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import pairwise
from pathlib import Path
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

import tripmart
from tripmart.scratch import new_scratch_path
from tripmart.sources.filesystem import Location

CHUNK_BYTES = 2 << 20

# Per-row overhead added to the text size, so that chunks of empty texts are also bounded.
ROW_BYTES = 64


@cache
def ship_library(spark: SparkSession) -> None:
    """Make this library importable in the session's Python tasks, whether or not the executors have it installed."""
    package_dir = Path(tripmart.__file__).parent
    archive = io.BytesIO()
    if not package_dir.is_dir():
        return  # Imported from an archive, which spark-submit has already distributed.
    with ZipFile(archive, "w") as zip_file:
        for module in package_dir.rglob("*.py"):
            zip_file.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    archive_location = Location(spark, f"{new_scratch_path(spark, 'code')}.zip")
    archive_location.write_bytes(archive.getvalue())
    spark.sparkContext.addPyFile(archive_location.absolute_path())


def to_spark_schema(schema: pa.Schema) -> StructType:
    """Convert a task's Arrow output schema to a Spark schema."""
    return from_arrow_schema(schema)


def rechunk_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Table]:
    """Regroup rows into tables of about ``chunk_bytes`` of ``text``. A single text is never split.

    Chunk boundaries depend only on the rows and their order, not on how Spark batched them.
    """
    buffered_batches = []
    current_chunk_id = 0
    bytes_seen = 0
    for batch in filter(len, batches):
        row_sizes = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
            + ROW_BYTES
        )
        chunk_ids = (bytes_seen + np.cumsum(row_sizes) - row_sizes) // chunk_bytes
        bytes_seen += int(row_sizes.sum())
        for start, end in pairwise(
            [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(batch)]
        ):
            if chunk_ids[start] != current_chunk_id:
                yield pa.Table.from_batches(buffered_batches)
                buffered_batches = []
                current_chunk_id = chunk_ids[start]
            buffered_batches.append(batch.slice(start, end - start))
    if buffered_batches:
        yield pa.Table.from_batches(buffered_batches)


def map_arrow_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.Table]],
    schema: StructType,
) -> DataFrame:
    """Apply ``func`` to each partition's record batches. It must produce tables that match ``schema``."""
    ship_library(df.sparkSession)
    return df.mapInArrow(
        lambda batches: (
            batch for table in func(batches) for batch in table.to_batches()
        ),
        schema,
    )


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.Table], dict],
    schema: pa.Schema,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to chunks of documents. It must return the columns of ``schema``, keyed by name."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        return (
            pa.table(func(table), schema)
            for table in rechunk_batches(batches, chunk_bytes)
        )

    return map_arrow_partitions(docs, map_partition, to_spark_schema(schema))


def with_text_columns(
    docs: DataFrame, func: Callable[[pa.Table], dict], added_schema: pa.Schema
) -> DataFrame:
    """Like ``map_texts``, but append the columns returned by ``func`` to the input rows."""

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for table in rechunk_batches(batches):
            columns = table.columns + pa.table(func(table), added_schema).columns
            yield pa.Table.from_arrays(columns, table.column_names + added_schema.names)

    return map_arrow_partitions(
        docs,
        append_columns,
        StructType(docs.schema.fields + to_spark_schema(added_schema).fields),
    )
