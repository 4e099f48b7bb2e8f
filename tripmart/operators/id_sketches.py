"""Estimate distinct trip ids from one small sketch per batch, so that running totals never rescan history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.cells import has_text

# 2 ** 14 registers: 16 KB per sketch, with a standard error of about 0.8 percent.
_HLL_LG_CONFIG_K = 14


def build_batch_sketches(feed: DataFrame) -> DataFrame:
    """Compute each batch's row count and a HyperLogLog sketch of its non-blank trip ids."""
    trip_id = F.when(has_text(F.col("trip_id")), F.col("trip_id"))
    return feed.groupBy("batch_no").agg(
        F.count("*").alias("raw_rows"),
        F.hll_sketch_agg(trip_id, _HLL_LG_CONFIG_K).alias("id_sketch"),
    )


def estimate_distinct_ids(sketches: DataFrame) -> DataFrame:
    """Estimate per-batch and cumulative distinct id counts. The unpartitioned window holds only one row per batch."""
    cumulative_window = Window.orderBy("batch_no").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return sketches.select(
        "batch_no",
        "raw_rows",
        F.hll_sketch_estimate("id_sketch").alias("batch_ids"),
        F.hll_sketch_estimate(
            F.hll_union_agg("id_sketch").over(cumulative_window)
        ).alias("cumulative_ids"),
    )
