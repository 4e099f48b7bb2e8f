"""Co-locate equal keys and distribute rows for a date-partitioned write in a single shuffle."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.operators.rows import first_per_key

MAX_BUCKET_ROWS = 2_000_000

# Opening a file for a date partition costs about as much as writing this many rows.
_ROWS_PER_FILE_OPENED = 10_000


class DateBuckets:
    """Buckets of similar size, one per task. Small dates share a bucket, and large dates are split by key hash."""

    def __init__(
        self,
        row_counts: Mapping[date | None, int],
        cores: int,
        max_cell_rows: int = MAX_BUCKET_ROWS,
    ):
        costs = {
            day or date.min: row_count + _ROWS_PER_FILE_OPENED
            for day, row_count in row_counts.items()
        }
        bucket_size = min(
            max(sum(costs.values()) / cores, 2 * _ROWS_PER_FILE_OPENED), max_cell_rows
        )
        self._first_cells = {}
        self._cell_counts = {}
        offset = 0.0
        for day, cost in sorted(costs.items()):
            self._first_cells[day], self._cell_counts[day] = int(offset), max(
                round(cost / bucket_size), 1
            )
            offset += cost / bucket_size
        self._count = int(offset) + 1
        self._max_cell_rows = max_cell_rows
        self._has_large_dates = max(row_counts.values(), default=0) > max_cell_rows

    def first_per_key(
        self, df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
    ) -> DataFrame:
        """Return each key's first row by ``order_by``, partitioned by bucket. A key must have one ``pickup_date``.

        Rows are deduplicated up front, at the cost of an extra shuffle, only if a hot key would overload its bucket.
        """
        bucket = F.expr(
            f"{_date_lookup_sql(self._first_cells)} + pmod(hash({', '.join(keys)}), {_date_lookup_sql(self._cell_counts)})"
        )
        skewed_buckets = (
            df.groupBy(bucket).count().filter(F.col("count") > 3 * self._max_cell_rows)
        )
        if self._has_large_dates and not skewed_buckets.isEmpty():
            df = first_per_key(df, keys, order_by)
        bucketed_df = df.withColumn("_cell", bucket).repartitionById(
            self._count, F.col("_cell")
        )
        return first_per_key(bucketed_df, [*keys, "_cell"], order_by).drop("_cell")


def _date_lookup_sql(values_by_date: Mapping[date, int]) -> str:
    entries = ", ".join(
        f"DATE '{day.isoformat()}', {value}" for day, value in values_by_date.items()
    )
    return f"map({entries})[coalesce(pickup_date, DATE '{date.min.isoformat()}')]"
