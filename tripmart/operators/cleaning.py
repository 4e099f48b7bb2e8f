"""Clean raw trip batches into Silver: cast columns, reject invalid rows and keep the latest version of each trip."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.cells import (
    NOT_WHITE_SPACE,
    convert_type,
    finite_or_null,
    parse_formatted_time,
)
from tripmart.functions.features import trip_features
from tripmart.functions.labels import first_failed_rule
from tripmart.operators.columns import require_columns
from tripmart.operators.rows import (
    filter_without_pushdown,
    get_latest_per_key,
    prefilter_duplicate_keys,
)
from tripmart.operators.skew import salted_join
from tripmart.schemas import TRIP_INPUT_SCHEMA, quoted

FEED_ORDER = ("batch_no", "row_no")


def cast_cell(name: str, column: Column, source_type: str = "string") -> Column:
    """Cast the required column ``name``. Malformed and non-finite values become null; string columns are unchanged."""
    target_type = TRIP_INPUT_SCHEMA[name]
    if target_type == "string":
        return column if source_type == target_type else column.cast(target_type)
    value = convert_type(column, source_type, target_type)
    return (
        finite_or_null(value)
        if target_type == "double" and source_type != "string"
        else value
    )


def cast_required_columns(raw_df: DataFrame) -> DataFrame:
    """Cast the nine required columns from string or typed input. All rows and extra columns are preserved."""
    source_types = dict(require_columns(raw_df, TRIP_INPUT_SCHEMA).dtypes)
    return raw_df.withColumns(
        {
            name: cast_cell(name, F.col(name), source_types[name])
            for name in TRIP_INPUT_SCHEMA
        }
    )


def parse_timestamps(raw_df: DataFrame, time_format: str) -> DataFrame:
    """Type the text times of a batch that spells them by ``time_format``, such as ``MM/dd/yyyy hh:mm a``."""
    columns = (
        name
        for name, dtype in raw_df.dtypes
        if dtype == "string" and TRIP_INPUT_SCHEMA.get(name) == "timestamp_ntz"
    )
    return raw_df.withColumns(
        {name: parse_formatted_time(F.col(name), time_format) for name in columns}
    )


def build_validity_rules(prefix: str = "") -> dict[str, str]:
    """Return the SQL predicates that a valid typed row must satisfy, keyed by rejection reason.

    There are no upper limits, and passenger count and tip are not validated. ``prefix`` is prepended to every column
    name, so that the rules can also be applied to the fields of a struct.
    """
    return {
        "missing_id": f"{prefix}trip_id RLIKE r'{NOT_WHITE_SPACE}'",
        "bad_time": f"{prefix}pickup_datetime IS NOT NULL AND {prefix}dropoff_datetime IS NOT NULL",
        "missing_zone": f"{prefix}pickup_zone IS NOT NULL AND {prefix}dropoff_zone IS NOT NULL",
        "bad_duration": f"{prefix}dropoff_datetime > {prefix}pickup_datetime",
        "bad_distance": f"{prefix}trip_distance > 0",
        "bad_fare": f"{prefix}fare_amount >= 0",
    }


def rejection_reason() -> Column:
    """Return the name of the first rule that a typed row fails, or null for a valid row."""
    return first_failed_rule(build_validity_rules())


def filter_valid_rows(raw_df: DataFrame) -> DataFrame:
    """Cast the required columns and keep the valid rows."""
    return filter_without_pushdown(
        cast_required_columns(raw_df), rejection_reason().isNull()
    )


def clean_trips(
    raw_df: DataFrame, order_by: Sequence[str] = FEED_ORDER, within: Sequence[str] = ()
) -> DataFrame:
    """Keep the latest valid row by ``order_by`` for each trip and ``within`` group, and derive its features.

    Validation runs before deduplication, so an invalid correction never replaces a valid trip.
    """
    # Ids tend to share a long prefix, which makes them slow to sort. Their hash resolves nearly every comparison.
    valid_df = filter_valid_rows(raw_df).withColumn("_id_hash", F.xxhash64("trip_id"))
    return (
        get_latest_per_key(valid_df, ["_id_hash", "trip_id", *within], order_by)
        .drop("_id_hash")
        .withColumns(trip_features())
    )


def find_rejected_rows(feed: DataFrame) -> DataFrame:
    """Return the raw rows that ``clean_trips`` drops, with a ``reason`` and their id's ``kept_row_no``, if any."""
    raw_row = F.struct(*map(quoted, feed.columns))
    labeled_df = cast_required_columns(feed.withColumn("_raw", raw_row)).select(
        "_raw.*", rejection_reason().alias("reason")
    )
    last_valid = F.max(F.when(F.col("reason").isNull(), F.struct(*FEED_ORDER)))
    # An id with a single row cannot be superseded, so only duplicate ids need to be looked up.
    retained_df = (
        labeled_df.groupBy("trip_id")
        .agg(last_valid["row_no"].alias("kept_row_no"), F.count("*").alias("_rows"))
        .filter("_rows > 1 AND kept_row_no IS NOT NULL")
        .drop("_rows")
    )
    joined_df = salted_join(labeled_df, retained_df, ["trip_id"], "left")
    return joined_df.filter("reason IS NOT NULL OR row_no != kept_row_no").fillna(
        {"reason": "superseded"}
    )


def summarize_duplicate_ids(feed: DataFrame) -> DataFrame:
    """Summarize each duplicate id in the raw feed. A ``version_count`` of 1 means exact duplicates, more a conflict."""
    value_columns = [
        quoted(name) for name in feed.columns if name not in ("trip_id", *FEED_ORDER)
    ]
    row_count = F.count("*")
    summary_df = (
        prefilter_duplicate_keys(feed, ["trip_id"])
        .groupBy("trip_id")
        .agg(
            row_count.alias("row_count"),
            (row_count - 1).alias("surplus_rows"),
            F.count_distinct("batch_no").alias("batch_count"),
            F.min("batch_no").alias("first_batch_no"),
            F.max("batch_no").alias("last_batch_no"),
            F.count_distinct(F.struct(*value_columns)).alias("version_count"),
        )
    )
    return summary_df.filter("row_count > 1")
