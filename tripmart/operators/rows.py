"""Row selection helpers: filter on computed columns, deduplicate by key and prefilter duplicate keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.operators.skew import salted_join
from tripmart.scratch import materialize


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter without predicate pushdown, so that expensive columns are evaluated only once.

    Catalyst pushes a regular filter below the projection it references, which re-parses a value for every reference
    to it. A generator that yields zero or one row is not pushed down.
    """
    return df.withColumn(
        "_kept", F.explode(F.when(condition, F.array(F.lit(True))))
    ).drop("_kept")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order``. Null keys are treated as equal.

    Spark plans this as a window group limit before the shuffle: each task emits at most one row per key, so a skewed
    key costs no more than any other.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, sorting by the ``order`` columns descending."""
    return first_per_key(df, keys, [F.desc(name) for name in order])


def prefilter_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows whose key is known to be unique, ahead of expensive processing of duplicate keys.

    Only key hashes are shuffled to find the duplicates, so a unique key is retained if its hash collides with another.
    """
    hashed = df.withColumn("_key_hash", F.xxhash64(*keys))
    duplicate_hashes = materialize(
        hashed.groupBy("_key_hash").count().filter("count > 1").drop("count"),
        "repeated-keys",
    )
    return salted_join(hashed, duplicate_hashes, ["_key_hash"], "semi").drop(
        "_key_hash"
    )
