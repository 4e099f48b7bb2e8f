"""Split a table containing multiple deliveries (batches or source files) into one Parquet input per delivery.

The inputs are written to shared scratch space and exist only for the duration of the ``with`` block.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.scratch import temporary_folder
from tripmart.sources.filesystem import Location

_PREFIX, _SUFFIX = "delivery=", ".parquet"

# One task reads a whole row group. Matching Spark's minimum split size lets all cores read even a modest delivery.
_ROW_GROUP_BYTES = 4 * 1024 * 1024


def _write_landing_files(df: DataFrame, landing_dir: str) -> None:
    """Write all deliveries in one pass, without a shuffle."""
    df.write.option("parquet.block.size", _ROW_GROUP_BYTES).partitionBy(
        "delivery"
    ).parquet(landing_dir, mode="append")


def _build_delivery_name(delivery_no: Column) -> Column:
    return F.concat(delivery_no.cast("string"), F.lit(_SUFFIX))


def _get_delivery_path(landing_dir: str, delivery_no: int) -> str:
    return f"{landing_dir}/{_PREFIX}{delivery_no}{_SUFFIX}"


@contextmanager
def landed_batches(feed: DataFrame) -> Iterator[list[str]]:
    """Write each ``batch_no`` of a feed as a separate input, and yield the paths in arrival order."""
    with temporary_folder(feed.sparkSession, "landing") as landing_dir:
        _write_landing_files(
            feed.withColumn("delivery", _build_delivery_name(F.col("batch_no"))),
            landing_dir,
        )
        dir_names = (
            name
            for name in Location(feed.sparkSession, landing_dir).child_names()
            if name.startswith(_PREFIX)
        )
        batch_numbers = sorted(
            int(name.removeprefix(_PREFIX).removesuffix(_SUFFIX)) for name in dir_names
        )
        yield [_get_delivery_path(landing_dir, batch_no) for batch_no in batch_numbers]


def parse_landed_batch_no(file_name: Column | str) -> Column:
    """Extract the batch number from a file name generated by ``landed_batches``."""
    return F.regexp_extract(file_name, r"-?\d+", 0).cast("bigint")


@contextmanager
def landed_files(
    meter_rows: DataFrame, source_files: Sequence[str]
) -> Iterator[dict[str, str]]:
    """Write each of ``source_files`` as a separate input, and yield the paths. Files with no rows are not created."""
    file_names = list(dict.fromkeys(source_files))
    file_no = F.array_position(
        F.lit(file_names).cast("array<string>"), F.col("source_file")
    )
    with temporary_folder(meter_rows.sparkSession, "landing") as landing_dir:
        _write_landing_files(
            meter_rows.filter(file_no > 0)
            .withColumn("delivery", _build_delivery_name(file_no))
            .drop("source_file"),
            landing_dir,
        )
        yield {
            name: _get_delivery_path(landing_dir, file_no)
            for file_no, name in enumerate(file_names, start=1)
        }
