"""Merge and set operations for keyed tables. Spark chooses most join strategies from runtime statistics."""

from collections.abc import Collection, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.operators.bloom import apply_bloom_filter, build_persisted_bloom_filter


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union batches by column name, filling missing columns with nulls."""
    return reduce(
        lambda acc, batch: acc.unionByName(batch, allowMissingColumns=True), batches
    )


def filter_new_rows(
    incoming: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the incoming rows whose key is not in ``stored``. Appending them is an insert-only merge."""
    return incoming.join(stored.select(*keys), list(keys), "anti")


def matching_rows(
    candidates: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi-join a few ``candidates`` to ``incoming``. Sort-merge avoids broadcasting all keys through the driver."""
    return candidates.join(incoming.select(*keys).hint("merge"), list(keys), "semi")


def prior_versions(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the stored rows that upserting ``incoming`` would replace. A Bloom filter avoids shuffling most others."""
    key_hash = F.xxhash64(
        *(F.col(key).cast(stored.schema[key].dataType) for key in keys)
    )
    return matching_rows(
        apply_bloom_filter(stored, key_hash, incoming.select(key_hash)), incoming, keys
    )


def delete_and_insert(
    stored: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Delete the stored rows whose key is in ``incoming``, then insert ``incoming``, which is evaluated only once."""
    combined = union_batches(
        stored.selectExpr("*", "false AS _fresh"),
        incoming.selectExpr("*", "true AS _fresh"),
    )
    source_rank = F.rank().over(Window.partitionBy(*keys).orderBy(F.desc("_fresh")))
    return (
        combined.withColumn("_side", source_rank)
        .filter("_side = 1")
        .drop("_fresh", "_side")
    )


def filter_newer_rows(
    incoming: DataFrame,
    stored: DataFrame,
    keys: Sequence[str],
    version_columns: Sequence[str],
) -> DataFrame:
    """Return the incoming rows whose key is new, or is stored with a lower version according to ``version_columns``."""
    stored_versions = stored.select(*keys, F.struct(*version_columns).alias("_stored"))
    is_newer = F.col("_stored").isNull() | (
        F.struct(*version_columns) > F.col("_stored")
    )
    return (
        incoming.join(stored_versions, list(keys), "left")
        .filter(is_newer)
        .drop("_stored")
    )


def find_new_keys(
    incoming: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct keys that are in ``incoming`` but not in ``stored``."""
    return incoming.select(*keys).distinct().subtract(stored.select(*keys))


def find_matched_keys(
    incoming: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct keys that are in both ``incoming`` and ``stored``. Matched rows may be unchanged."""
    return incoming.select(*keys).distinct().intersect(stored.select(*keys))


def has_high_key_overlap(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> bool:
    """Estimate whether over half of all distinct keys are on both sides. Approximate, so use only to choose a plan."""
    key_hashes = _union_tagged_keys(left, right, keys).select(
        "_other", F.xxhash64(*keys).alias("_hash")
    )
    hash_exprs = ("_hash", "if(_other, NULL, _hash)", "if(_other, _hash, NULL)")
    union_count, left_count, right_count = key_hashes.selectExpr(
        *(f"approx_count_distinct({expr})" for expr in hash_exprs)
    ).first()
    return left_count + right_count - union_count > union_count / 2


def find_unmatched_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct keys in ``left`` but not in ``right``, using one shuffle. Key comparison is null-safe."""
    match_flags = (
        _union_tagged_keys(left, right, keys)
        .groupBy(*keys)
        .agg(F.max("_other").alias("_matched"))
    )
    return match_flags.filter("NOT _matched").select(*keys)


def _union_tagged_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return left.selectExpr(*keys, "false AS _other").union(
        right.selectExpr(*keys, "true AS _other")
    )


def build_key_bloom_filter(
    df: DataFrame, keys: Sequence[str], expected_key_count: int, path: str
) -> Column:
    """Persist a Bloom filter of the keys at ``path``. The predicate works on any table but allows false positives."""
    key_hash = F.xxhash64(*(F.col(key).cast(df.schema[key].dataType) for key in keys))
    return build_persisted_bloom_filter(
        key_hash, df.select(key_hash), expected_key_count, path
    )


def is_on_dates(dates: Collection[date | None]) -> Column:
    """Return a predicate for whether ``pickup_date`` is in ``dates``. It never evaluates to null."""
    date_literals = ", ".join(
        ["NULL", *(f"DATE '{day.isoformat()}'" for day in sorted(filter(None, dates)))]
    )
    return F.expr(
        f"if(pickup_date IS NULL, {None in dates}, (pickup_date IN ({date_literals})) IS TRUE)"
    )


def split_by_dates(
    df: DataFrame, dates: Collection[date | None]
) -> tuple[DataFrame, DataFrame]:
    """Split into rows with a ``pickup_date`` in ``dates`` and all other rows. Both filters prune date partitions."""
    in_dates = is_on_dates(dates)
    return df.filter(in_dates), df.filter(~in_dates)


def replace_dates(
    stored: DataFrame, incoming: DataFrame, dates: Collection[date]
) -> DataFrame:
    """Replace the stored rows on ``dates`` with ``incoming``. A listed date with no incoming rows is dropped."""
    _, unchanged = split_by_dates(stored, dates)
    return union_batches(unchanged, incoming)


def summarize_date_changes(
    stored: DataFrame, replaced: DataFrame, incoming: DataFrame
) -> DataFrame:
    """Summarize the trip counts of each date affected by upserting ``incoming`` over the ``replaced`` trips.

    A date is affected if it has an incoming or a replaced trip. Returns ``pickup_date``, ``incoming_trips``,
    ``replaced_trips`` and ``trips_after``, which is 0 for a date with no remaining trips.
    """
    trips_by_flag = {"_stored": stored, "_replaced": replaced, "_incoming": incoming}
    changes = union_batches(
        *(
            trips.selectExpr("pickup_date", f"true AS {flag}")
            for flag, trips in trips_by_flag.items()
        )
    )
    daily_counts = changes.groupBy("pickup_date").agg(
        F.count("_incoming").alias("incoming_trips"),
        F.count("_replaced").alias("replaced_trips"),
        F.expr("count(_stored) - count(_replaced) + count(_incoming) AS trips_after"),
    )
    return daily_counts.filter("incoming_trips + replaced_trips > 0")


def classify_upsert_actions(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Classify each incoming trip as ``inserted`` or ``matched``, with the stored pickup date for matched trips."""
    stored_trips = stored.selectExpr(
        "trip_id", "pickup_date AS previous_pickup_date", "'matched' AS action"
    )
    return (
        incoming.select("trip_id")
        .join(stored_trips, "trip_id", "left")
        .fillna({"action": "inserted"})
    )
