"""Joins for skewed data, where a single join key may account for a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_KEY_SHARE = 0.02
MAX_BROADCAST_ROWS = 100_000

_SALTS_PER_CORE = 4


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``keys``, treating null keys as equal. The result keeps the key columns of ``left``."""
    aliases = {key: f"_other_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def _build_hot_key_predicate(df: DataFrame, keys: Sequence[str]) -> str:
    """Return a SQL predicate matching every key above ``HOT_KEY_SHARE`` of ``df``, with few false positives.

    Hot keys are found in one pass over the key columns. Each task keeps only 1 / ``HOT_KEY_SHARE`` counters, which
    also bounds the list returned to the driver.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    (hot_hashes,) = (
        df.selectExpr(f"{key_hash} AS key_hash")
        .freqItems(["key_hash"], HOT_KEY_SHARE)
        .first()
    )
    hash_literals = ", ".join(f"{hot_hash}L" for hot_hash in hot_hashes or ())
    return f"{key_hash} IN ({hash_literals})" if hash_literals else "false"


def salted_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``lookup``, which has few rows per key, salting hot keys to spread them across tasks.

    A hot key's rows are salted by partition id, which is stable across retries, and its lookup rows are replicated
    for every salt. Other keys are neither salted nor replicated. ``how`` is ``inner``, ``left``, ``semi`` or ``anti``.
    """
    num_salts = df.sparkSession.sparkContext.defaultParallelism * _SALTS_PER_CORE
    salt_count_expr = f"if({_build_hot_key_predicate(df, keys)}, {num_salts}, 1)"
    salted_df = df.selectExpr("*", f"spark_partition_id() % {salt_count_expr} AS _salt")
    salted_lookup = lookup.selectExpr(
        "*", f"explode(sequence(0, {salt_count_expr} - 1)) AS _salt"
    )
    return null_safe_join(salted_df, salted_lookup, [*keys, "_salt"], how).drop("_salt")


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    max_broadcast: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join ``df`` to a narrow, low-cardinality lookup table, such as the loaded files, where every key is hot.

    The table is counted first. It is broadcast if it has at most ``max_broadcast`` rows, and salted otherwise.
    """
    if lookup.count() <= max_broadcast:
        return null_safe_join(df, F.broadcast(lookup), keys, how)
    return salted_join(df, lookup, keys, how)
