"""Deduplicate and merge monthly meter files. Rows have no id or order, so hashes identify records and trips.

In hex, the two hashes are larger than the row itself. The record hash is therefore shuffled as binary, and
``silver_rows`` adds the trip id and features afterwards. Records with no possible duplicate skip the shuffle.
"""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.cells import (
    convert_type,
    is_lossless_conversion,
    finite_or_null,
)
from tripmart.functions.features import time_features, trip_features
from tripmart.functions.identity import (
    to_lossless_json,
    key_hash,
    digest_to_bytes,
    record_hash,
    source_month,
    digest_to_hex,
)
from tripmart.operators.bloom import build_persisted_bloom_filter
from tripmart.operators.columns import resolve_columns
from tripmart.operators.date_cells import DateBuckets
from tripmart.operators.merges import (
    is_on_dates,
    build_key_bloom_filter,
    has_high_key_overlap,
    split_by_dates,
    union_batches,
    find_unmatched_keys,
)
from tripmart.operators.rows import first_per_key, get_latest_per_key
from tripmart.operators.skew import lookup_join
from tripmart.schemas import (
    METER_EXTRAS_SCHEMA,
    METER_INPUT_SCHEMA,
    METER_LINEAGE_SCHEMA,
    METER_SILVER_SCHEMA,
)

# The natural key of a trip. Amounts are excluded, so a repriced trip replaces its previous version.
TRIP_KEY = (
    "vendorid",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "pulocationid",
    "dolocationid",
)

# The same key reordered for sorting, which is fastest in Spark when the first column has high cardinality.
TRIP_KEY_BY_TIME = (*TRIP_KEY[1:], TRIP_KEY[0])

SOURCE_TO_SILVER_COLUMNS = {
    "tpep_pickup_datetime": "pickup_datetime",
    "tpep_dropoff_datetime": "dropoff_datetime",
    "pulocationid": "pickup_location_id",
    "dolocationid": "dropoff_location_id",
}
SILVER_TO_SOURCE_COLUMNS = {
    silver_name: source_name
    for source_name, silver_name in SOURCE_TO_SILVER_COLUMNS.items()
}

# Conditions that a valid row must satisfy, keyed by violation name. Spark sorts NaN above infinity.
VALIDITY_RULES = {
    "bad_times": "tpep_dropoff_datetime > tpep_pickup_datetime",
    "missing_locations": "pulocationid IS NOT NULL AND dolocationid IS NOT NULL",
    "bad_distance": "trip_distance > 0 AND trip_distance < double('Infinity')",
    "bad_fare": "fare_amount >= 0 AND fare_amount < double('Infinity')",
}

# Record deduplication keys. The hash has millisecond precision; the exact key adds the full-precision timestamps.
RECORD_KEY = ("source_record_id",)
EXACT_RECORD_KEY = (*RECORD_KEY, "tpep_pickup_datetime", "tpep_dropoff_datetime")

# Flags for where a record may have a duplicate. Staged records are partitioned by them, so each step prunes its scan.
_UNIQUE_FLAG = "_lone_in_its_file"
_STORED_DATE_FLAG = "_on_a_stored_date"
FLAG_COLUMNS = (_UNIQUE_FLAG, _STORED_DATE_FLAG)

_METADATA_COLUMNS = {*METER_LINEAGE_SCHEMA, "load_no", "run_id", _UNIQUE_FLAG}
_TRIP_RECORD_COLUMNS = (*METER_INPUT_SCHEMA, *METER_LINEAGE_SCHEMA)


def conform_schema(raw_df: DataFrame) -> DataFrame:
    """Lower-case column names and cast to the declared types, so that casing and source types never change a hash.

    Values that can't be cast losslessly are also preserved as JSON in ``delivered_cells``, so they are still stored
    and hashed. Raises ``MissingColumnsError`` if a required column is missing. Unknown columns pass through.
    """
    df = resolve_columns(raw_df, METER_INPUT_SCHEMA)
    declared_types = METER_INPUT_SCHEMA | METER_EXTRAS_SCHEMA
    mismatched_types = {
        name: dtype
        for name, dtype in df.dtypes
        if declared_types.get(name, dtype) != dtype
    }
    casts = {
        name: (F.col(name), dtype, declared_types[name])
        for name, dtype in sorted(mismatched_types.items())
    }
    if not casts:
        return df
    lossy_values = F.struct(
        *(
            F.when(~is_lossless_conversion(*cast), F.col(name)).alias(name)
            for name, cast in casts.items()
        )
    )
    converted = {name: convert_type(*cast) for name, cast in casts.items()}
    return df.withColumns(
        converted
        | {"delivered_cells": F.nullif(to_lossless_json(lossy_values), F.lit("{}"))}
    )


def get_source_columns(df: DataFrame) -> list[str]:
    """Return the names of the columns from the source file, excluding lineage and other metadata."""
    return [name for name in df.columns if name not in _METADATA_COLUMNS]


def is_valid() -> Column:
    """Combine all validity rules into one predicate, using plain comparisons that allow Parquet pushdown."""
    return F.expr(" AND ".join(VALIDITY_RULES.values()))


def pickup_date() -> Column:
    """Return the pickup date of a source row."""
    return F.expr("date(tpep_pickup_datetime) AS pickup_date")


def to_records(df: DataFrame) -> DataFrame:
    """Add ``source_record_id``, the binary hash of all source columns, and the month parsed from ``source_file``."""
    record_id = digest_to_bytes(record_hash(get_source_columns(df)))
    return df.withColumns(
        {
            "source_record_id": record_id,
            "source_month": source_month(F.col("source_file")),
        }
    )


def flag_unique_rows(df: DataFrame, row_count: int, filter_path: str) -> DataFrame:
    """Flag the rows whose record key and trip key are both guaranteed to be unique within ``df``.

    Duplicates on either key share a trip key truncated to the second. Only an 8-byte hash of that key is shuffled.
    """
    time_columns = ("tpep_pickup_datetime", "tpep_dropoff_datetime")
    time_parts = (
        extract(name)
        for name in time_columns
        for extract in (F.to_date, F.hour, F.minute, F.second)
    )
    key_hash = F.xxhash64(
        *(name for name in TRIP_KEY if name not in time_columns), *time_parts
    )
    duplicate_hashes = (
        df.groupBy(key_hash.alias("key_hash"))
        .count()
        .filter("count > 1")
        .select("key_hash")
    )
    return df.withColumn(
        _UNIQUE_FLAG,
        ~build_persisted_bloom_filter(
            key_hash, duplicate_hashes, row_count, filter_path
        ),
    )


def flag_stored_dates(
    records: DataFrame, stored_dates: Collection[date | None]
) -> DataFrame:
    """Flag the records on ``stored_dates``, which must include every date they share with any target layer."""
    return (
        records.select("*", pickup_date())
        .withColumn(_STORED_DATE_FLAG, is_on_dates(stored_dates))
        .drop("pickup_date")
    )


def restore_staged_records(staged: DataFrame) -> DataFrame:
    """Keep the unique flag but drop the stored-date flag, since an interrupted load may have written more dates.

    When read without a schema, the flags are strings taken from the partition directory names.
    """
    return staged.withColumn(
        _UNIQUE_FLAG, _is_flagged_unique(staged).cast("boolean")
    ).drop(_STORED_DATE_FLAG)


def _is_flagged_unique(records: DataFrame) -> Column:
    return F.col(_UNIQUE_FLAG) if _UNIQUE_FLAG in records.columns else F.lit(False)


def _may_match_stored(
    records: DataFrame, stored_dates: Collection[date | None]
) -> Column:
    return (
        F.col(_STORED_DATE_FLAG)
        if _STORED_DATE_FLAG in records.columns
        else is_on_dates(stored_dates)
    )


def _split_unique_records(
    records: DataFrame, unless: Column | bool = False
) -> tuple[DataFrame, DataFrame]:
    """Add ``pickup_date`` and split into unique records and possible duplicates (unflagged or matching ``unless``)."""
    is_unique = _is_flagged_unique(records) & ~F.lit(unless)
    with_date = records.select("*", pickup_date())
    return with_date.filter(is_unique), with_date.filter(~is_unique)


def _select_keys_on_dates(
    records: DataFrame, keys: Sequence[str], stored_dates: Collection[date | None]
) -> DataFrame:
    """Select ``keys`` from the records on ``stored_dates``, pruning partitions by the stored-date flag if present."""
    candidates = records.withColumn("pickup_date", pickup_date()).filter(
        _may_match_stored(records, stored_dates)
    )
    on_dates, _ = split_by_dates(candidates, stored_dates)
    return on_dates.select(*keys)


def layer_to_records(layer: DataFrame) -> DataFrame:
    """Convert stored Bronze or Silver rows back into records that can be compared with incoming ones."""
    return layer.withColumnsRenamed(SILVER_TO_SOURCE_COLUMNS).withColumn(
        "source_record_id", digest_to_bytes("source_record_id")
    )


def _record_order() -> list[Column]:
    """Order duplicates by earliest load, then by latest timestamps for rows that differ only below a millisecond."""
    return [
        F.asc("load_no"),
        F.desc("tpep_pickup_datetime"),
        F.desc("tpep_dropoff_datetime"),
    ]


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Keep one record per record hash, regardless of validity."""
    return first_per_key(records, RECORD_KEY, _record_order())


def build_new_record_filter(
    stored: DataFrame,
    stored_dates: Collection[date | None],
    incoming: DataFrame,
    keys: Sequence[str],
    row_count: int,
    filter_path: str,
) -> Column:
    """Return a Bloom filter predicate on ``keys`` that matches every new incoming record on ``stored_dates``.

    A few false positives are possible. If most of the ``row_count`` incoming records are already stored, their keys
    are excluded before the filter is built, so it also rejects almost all stored records.
    """
    candidate_keys = _select_keys_on_dates(incoming, keys, stored_dates)
    if has_high_key_overlap(candidate_keys, stored, keys):
        candidate_keys = find_unmatched_keys(candidate_keys, stored, keys)
    return build_key_bloom_filter(candidate_keys, keys, row_count, filter_path)


def find_new_records(
    stored: DataFrame,
    stored_dates: Collection[date | None],
    incoming: DataFrame,
    buckets: DateBuckets,
    keys: Sequence[str],
    may_be_new: Column,
) -> DataFrame:
    """Return one incoming record per key not in ``stored``. A single shuffle both deduplicates and compares.

    Unique records outside ``stored_dates`` cannot have a duplicate, so they skip the shuffle. On ``stored_dates``,
    only the records matching ``may_be_new`` are shuffled.
    """
    unique_on_new_dates, possible_duplicates = _split_unique_records(
        incoming, unless=_may_match_stored(incoming, stored_dates)
    )
    candidates = union_batches(
        possible_duplicates.drop(*FLAG_COLUMNS).withColumn("_incoming", F.lit(True)),
        stored.selectExpr(*keys, "pickup_date", "false AS _incoming"),
    ).filter(may_be_new | ~is_on_dates(stored_dates))
    new_records = (
        buckets.first_per_key(candidates, keys, ["_incoming", *_record_order()])
        .filter("_incoming")
        .drop("_incoming")
    )
    return union_batches(new_records, unique_on_new_dates.drop(*FLAG_COLUMNS))


def sort_partitions_by_date(records: DataFrame) -> DataFrame:
    """Pre-sort each partition by date; otherwise the layer's writer would sort full-size rows and could spill.

    Within a date, records are sorted by pickup time because ordered timestamps compress better.
    """
    pickup_time = F.col("tpep_pickup_datetime")
    return records.sortWithinPartitions(pickup_time.cast("date"), pickup_time)


def bronze_rows(records: DataFrame) -> DataFrame:
    """Convert records to Bronze rows by hex-encoding the record id and adding ``pickup_date``."""
    return records.withColumns(
        {
            "source_record_id": digest_to_hex("source_record_id"),
            "pickup_date": pickup_date(),
        }
    )


def silver_rows(records: DataFrame) -> DataFrame:
    """Convert valid records, one per trip, to the Silver schema, adding ``trip_id`` and the trip features."""
    id_columns = {
        "trip_id": key_hash(TRIP_KEY),
        "source_record_id": digest_to_hex("source_record_id"),
    }
    with_ids = records.withColumns(
        {**id_columns, "tip_amount": finite_or_null("tip_amount")}
    )
    return (
        with_ids.withColumnsRenamed(SOURCE_TO_SILVER_COLUMNS)
        .withColumns(trip_features())
        .selectExpr(*METER_SILVER_SCHEMA)
    )


def upsert_trip_records(
    stored: DataFrame,
    stored_dates: Collection[date | None],
    incoming: DataFrame,
    buckets: DateBuckets,
    row_count: int,
    filter_path: str,
) -> DataFrame:
    """Upsert valid incoming records, keeping one record per trip. A single shuffle both deduplicates and replaces.

    Among incoming records of the same trip, the one with the greatest hash is kept: arbitrary but deterministic.
    A unique record is always kept, so only its key is shuffled, to remove the stored version of the trip.
    ``append_unique_trips`` adds its full row.

    If the ``row_count`` incoming records mostly replace stored trips, a key-only comparison runs first to keep the
    replaced trips out of the shuffle. Otherwise, stored trips that cannot match an incoming one bypass the shuffle.
    """
    valid_records = incoming.filter(is_valid())
    unique_records, possible_duplicates = _split_unique_records(valid_records)
    unique_keys = _select_keys_on_dates(unique_records, TRIP_KEY, stored_dates)
    unchanged = stored.limit(0)
    if stored_dates:
        incoming_keys = _select_keys_on_dates(valid_records, TRIP_KEY, stored_dates)
        if has_high_key_overlap(stored, incoming_keys, TRIP_KEY):
            may_be_retained = build_key_bloom_filter(
                find_unmatched_keys(stored, incoming_keys, TRIP_KEY),
                TRIP_KEY,
                row_count,
                filter_path,
            )
            stored = stored.filter(may_be_retained)
            unique_keys = unique_keys.filter(may_be_retained)
        else:
            may_be_replaced = build_key_bloom_filter(
                incoming_keys, TRIP_KEY, row_count, filter_path
            )
            stored, unchanged = stored.filter(may_be_replaced), stored.filter(
                ~may_be_replaced
            )
    candidates = union_batches(
        stored.selectExpr(
            *_TRIP_RECORD_COLUMNS, "false AS _incoming", "true AS _whole"
        ),
        possible_duplicates.selectExpr(
            *_TRIP_RECORD_COLUMNS, "true AS _incoming", "true AS _whole"
        ),
        unique_keys.selectExpr(*TRIP_KEY, "true AS _incoming", "false AS _whole"),
    )
    order = [F.desc("_incoming"), F.desc("source_record_id")]
    deduplicated = buckets.first_per_key(
        candidates.select("*", pickup_date()), TRIP_KEY_BY_TIME, order
    )
    return (
        deduplicated.filter("_whole")
        .select(*_TRIP_RECORD_COLUMNS)
        .union(unchanged.select(*_TRIP_RECORD_COLUMNS))
    )


def append_unique_trips(upserted: DataFrame, incoming: DataFrame) -> DataFrame:
    """Append the valid ``incoming`` records flagged as unique to the result of ``upsert_trip_records``."""
    unique_records, _ = _split_unique_records(incoming.filter(is_valid()))
    return upserted.unionByName(unique_records.select(*_TRIP_RECORD_COLUMNS))


def _select_one_load_per_file(loads: DataFrame, order: Column) -> DataFrame:
    selected_loads = first_per_key(loads, ["source_file"], [order])
    return selected_loads.selectExpr(
        "source_file", "load_no", "started_at_utc AS ingested_at_utc"
    )


def get_latest_loads(loads: DataFrame) -> DataFrame:
    """Return the latest load of each file, which supersedes that file's earlier loads in Silver."""
    return _select_one_load_per_file(loads, F.desc("load_no"))


def join_valid_rows_to_loads(meter_rows: DataFrame, loads: DataFrame) -> DataFrame:
    """Join the valid rows to ``loads`` on ``source_file``, returning each row once per matching load."""
    return lookup_join(meter_rows.filter(is_valid()), loads, ["source_file"])


def replay_bronze_loads(meter_rows: DataFrame, loads: DataFrame) -> DataFrame:
    """Compute in one pass the Bronze records that result from running ``loads`` in order over the rows of all files."""
    first_loads = _select_one_load_per_file(loads, F.asc("load_no"))
    return deduplicate_records(
        to_records(lookup_join(meter_rows, first_loads, ["source_file"]))
    )


def replay_silver_loads(meter_rows: DataFrame, loads: DataFrame) -> DataFrame:
    """Compute in one pass the Silver records, one per trip, that result from running ``loads`` in order."""
    records = to_records(join_valid_rows_to_loads(meter_rows, get_latest_loads(loads)))
    return get_latest_per_key(
        records, TRIP_KEY_BY_TIME, ["load_no", "source_record_id"]
    )


def get_distinct_trips(meter_rows: DataFrame) -> DataFrame:
    """Return the distinct valid trips with their time features. Only the key is shuffled, and no ids are computed."""
    trips = meter_rows.filter(is_valid()).select(*TRIP_KEY).distinct()
    return trips.withColumnsRenamed(SOURCE_TO_SILVER_COLUMNS).withColumns(
        time_features()
    )
