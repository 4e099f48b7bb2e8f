"""Distributed row numbers, ranks and medians that never move a whole table or group into a single task.

Each partitions the data by sort range, counts the rows per partition, and adds the partition offset to local positions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.operators.skew import null_safe_join, salted_join
from tripmart.scratch import truncate_lineage, materialize

SORT_PARTITION = "sort_slice"
SORT_ID = "sort_id"

# The median search uses log-scale buckets; a bucket's width is about 0.1% of the magnitude of its values.
_BANDS_PER_LOG_UNIT = 1024


def sort_into_range_partitions(
    df: DataFrame, order: Sequence[Column | str]
) -> DataFrame:
    """Sort into range partitions of similar size, adding the partition id and a row id consecutive within each.

    Partition boundaries are non-deterministic, so materialize the result before reading it more than once.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return sorted_df.withColumns(
        {
            SORT_PARTITION: F.spark_partition_id(),
            SORT_ID: F.monotonically_increasing_id(),
        }
    )


def assign_global_positions(materialized_df: DataFrame) -> DataFrame:
    """Replace the two ``sort_into_range_partitions`` columns with a consecutive, 1-based ``position``.

    The input must be materialized. One row per partition is collected to the driver to compute the id offsets.
    """
    partition_stats = sorted(
        materialized_df.groupBy(SORT_PARTITION)
        .agg(F.min(SORT_ID), F.count("*"))
        .collect()
    )
    offsets, next_position = {}, 1
    for partition_id, first_id, row_count in partition_stats:
        offsets[partition_id] = next_position - first_id
        next_position += row_count
    offsets_sql = ", ".join(
        f"{offsets.get(partition_id, 0)}L"
        for partition_id in range(max(offsets, default=0) + 1)
    )
    position = F.expr(f"{SORT_ID} + array({offsets_sql})[{SORT_PARTITION}]")
    return materialized_df.withColumn("position", position).drop(
        SORT_PARTITION, SORT_ID
    )


def with_position(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add ``position``, a global 1-based row number by ``order``."""
    return assign_global_positions(
        truncate_lineage(sort_into_range_partitions(df, order))
    )


def get_top_rows(df: DataFrame, order: Sequence[Column | str], limit: int) -> DataFrame:
    """Return the top ``limit`` rows by ``order``, numbered in ``position``. Each task emits only its local top rows."""
    return (
        df.orderBy(*order)
        .limit(limit)
        .withColumn("position", F.row_number().over(Window.orderBy(*order)))
    )


def _compute_partition_offsets(
    counts: DataFrame, keys: Sequence[str], slice_by: str
) -> DataFrame:
    """Sum ``_rows`` for each ``slice_by`` partition of a group, for the preceding partitions and for the whole group."""
    partition_counts = counts.groupBy(*keys, slice_by).agg(
        F.sum("_rows").alias("_in_slice")
    )
    window = Window.partitionBy(*keys).orderBy(slice_by)
    row_count = F.sum("_in_slice")
    return partition_counts.withColumns(
        {
            "_before_slice": row_count.over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            )
            - F.col("_in_slice"),
            "_in_group": row_count.over(
                window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
            ),
        }
    )


def _count_preceding_rows(
    keys: Sequence[str], slice_by: str, order: Sequence[str]
) -> Column:
    window = (
        Window.partitionBy(*keys, slice_by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.col("_before_slice") + F.sum("_rows").over(window) - F.col("_rows")


def with_rank(
    df: DataFrame, keys: Sequence[str], slice_by: str, order: Sequence[str]
) -> DataFrame:
    """Add ``position``, each row's 1-based rank within its group by ``slice_by``, then ``order``.

    The sort is ascending with nulls first. Ties share a rank and leave gaps, as in SQL ``RANK``.
    """
    sort_key = [*keys, slice_by, *order]
    counts = df.groupBy(*sort_key).agg(F.count("*").alias("_rows"))
    with_offsets = null_safe_join(
        counts, _compute_partition_offsets(counts, keys, slice_by), [*keys, slice_by]
    )
    ranks = with_offsets.select(
        *sort_key, (_count_preceding_rows(keys, slice_by, order) + 1).alias("position")
    )
    return salted_join(df, ranks, sort_key)


def compute_median_bounds(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the exact lower and upper median of each group of finite, non-null values.

    Returns ``keys``, ``value_count``, ``lower_middle`` and ``upper_middle``; the two are equal for an odd count.
    Equal values are pre-aggregated before any shuffle. Bucket counts then locate the median, and only the buckets
    containing it are sorted.
    """
    value = F.col(value_col)
    bucket = F.floor(F.signum(value) * F.log1p(F.abs(value)) * _BANDS_PER_LOG_UNIT)
    value_counts = df.groupBy(*keys, value_col).agg(F.count("*").alias("_rows"))
    bucketed_counts = materialize(value_counts, "value-counts").withColumn(
        "_band", bucket
    )
    median_buckets = (
        _compute_partition_offsets(bucketed_counts, keys, "_band")
        .withColumns(
            {
                "_lower": F.expr("(_in_group + 1) div 2"),
                "_upper": F.expr("_in_group div 2 + 1"),
            }
        )
        .filter("_before_slice < _upper AND _before_slice + _in_slice >= _lower")
    )
    cumulative_counts = null_safe_join(
        bucketed_counts, median_buckets, [*keys, "_band"]
    ).withColumn(
        "_last_place",
        _count_preceding_rows(keys, "_band", [value_col]) + F.col("_rows"),
    )
    return cumulative_counts.groupBy(*keys).agg(
        F.max("_in_group").alias("value_count"),
        F.min(F.when(F.expr("_last_place >= _lower"), value)).alias("lower_middle"),
        F.min(F.when(F.expr("_last_place >= _upper"), value)).alias("upper_middle"),
    )
