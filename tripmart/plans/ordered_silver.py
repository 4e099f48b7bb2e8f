"""Write Silver sorted by pickup time, for time-based scans."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators.ordering import (
    sort_into_range_partitions,
    assign_global_positions,
)
from tripmart.operators.skew import lookup_join
from tripmart.scratch import truncate_lineage, write_and_reread

PICKUP_ORDER = ("pickup_datetime", "trip_id")


def write_in_pickup_order(silver: DataFrame, path: str) -> DataFrame:
    """Write the trips as part files whose names sort in pickup order, and return them with row numbers.

    ``position`` is the global row number and ``day_position`` is the row number within the pickup date. Both reuse
    the sort already required for the write.
    """
    numbered = assign_global_positions(
        write_and_reread(sort_into_range_partitions(silver, PICKUP_ORDER), path)
    )
    day_starts = truncate_lineage(
        numbered.groupBy("pickup_date").agg(F.min("position").alias("day_start"))
    )
    with_day_start = lookup_join(numbered, day_starts, ["pickup_date"])
    return with_day_start.withColumn(
        "day_position", F.expr("position - day_start + 1")
    ).drop("day_start")
