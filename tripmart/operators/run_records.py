"""Parse and validate pipeline run metadata: JSON summaries, attempts, check results and site limits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.cells import parse_instant
from tripmart.functions.json_fields import (
    is_missing_or_null,
    parse_json_number,
    parse_json_object,
    parse_count,
)
from tripmart.functions.labels import all_matching_labels
from tripmart.operators.check_history import with_parsed_flags
from tripmart.operators.merges import union_batches
from tripmart.operators.rows import filter_without_pushdown
from tripmart.session import ensure_parallelism

_LAYER_COUNTS = ("bronze_batch_rows", "silver_rows", "gold_rows")
_CHECK_TOTALS = ("quality_checks_total", "quality_checks_passed")

# Schema of the fields read from a summary. Counts are read as strings so that their format can be validated.
_SUMMARY_FIELDS = {
    "run_utc": "string",
    "source_sha256": "string",
    "source_file_name": "string",
    **dict.fromkeys((*_LAYER_COUNTS, *_CHECK_TOTALS), "string"),
    "upsert": "struct<incoming_valid_unique_trips string, incoming_filtered_or_duplicate_rows string>",
    "processing_duration_seconds": "variant",
    "affected_dates": "array<string>",
}

# Maps each validated field of a parsed record to the SQL predicate that marks it as malformed.
_INVALID_SUMMARY_CONDITIONS = {
    **{name: f"{name} IS NULL" for name in ("run_utc", *_LAYER_COUNTS)},
    "upsert": "valid_trips IS NULL OR filtered_rows IS NULL",
    "processing_duration_seconds": "NOT _no_duration AND (duration_seconds >= 0) IS NOT TRUE",
}
_INVALID_ATTEMPT_CONDITIONS = {
    "status": "(status IN ('success', 'failed')) IS NOT TRUE",
    "run_utc": "attempt_utc IS NULL",
}
_INVALID_RESULT_CONDITIONS = {"passed": "passed IS NULL"}
_INVALID_SITE_CONDITIONS = {
    name: f"{name} < 0" for name in ("max_data_age_days", "max_run_age_hours")
}

IS_INVALID_ATTEMPT = " OR ".join(_INVALID_ATTEMPT_CONDITIONS.values())
HAS_INVALID_LIMIT = " OR ".join(_INVALID_SITE_CONDITIONS.values())


def parse_summaries(history: DataFrame) -> DataFrame:
    """Parse each run's JSON ``summary`` into typed columns. ``broken_fields`` lists malformed fields; empty if valid."""
    parsed = history.select(
        "run_id",
        "site_id",
        parse_json_object(F.col("summary"), _SUMMARY_FIELDS).alias("json"),
    )
    duration = F.col("json.processing_duration_seconds")
    typed = parsed.select(
        "run_id",
        "site_id",
        parse_instant(F.col("json.run_utc")).alias("run_utc"),
        "json.source_sha256",
        "json.source_file_name",
        *(parse_count(F.col(f"json.{name}")).alias(name) for name in _LAYER_COUNTS),
        parse_count(F.col("json.upsert.incoming_valid_unique_trips")).alias(
            "valid_trips"
        ),
        parse_count(F.col("json.upsert.incoming_filtered_or_duplicate_rows")).alias(
            "filtered_rows"
        ),
        parse_json_number(duration).alias("duration_seconds"),
        *(
            F.expr(f"try_cast(json.{name} AS double) AS {name}")
            for name in _CHECK_TOTALS
        ),
        "json.affected_dates",
        F.expr("json IS NOT NULL AS _is_object"),
        is_missing_or_null(duration).alias("_no_duration"),
    )
    invalid_fields = all_matching_labels(_INVALID_SUMMARY_CONDITIONS)
    return typed.withColumns(
        {
            "reconciles": F.expr("valid_trips = bronze_batch_rows - filtered_rows"),
            "broken_fields": F.when(F.col("_is_object"), invalid_fields).otherwise(
                F.array(F.lit("summary"))
            ),
        }
    ).drop("_is_object", "_no_duration")


def get_valid_summaries(history: DataFrame) -> DataFrame:
    """Parse the summaries and return the valid ones, regardless of their ``reconciles`` flag."""
    parsed = parse_summaries(ensure_parallelism(history))
    return filter_without_pushdown(parsed, F.array_size("broken_fields") == 0).drop(
        "broken_fields"
    )


def parse_attempts(attempts: DataFrame) -> DataFrame:
    """Add each attempt's UTC timestamp as ``attempt_utc``; null if ``run_utc`` has no UTC offset."""
    return attempts.withColumn("attempt_utc", parse_instant(F.col("run_utc")))


def get_valid_attempts(attempts: DataFrame) -> DataFrame:
    """Parse the attempts and return those with a known status and a valid timestamp."""
    return filter_without_pushdown(
        parse_attempts(attempts), F.expr(f"NOT ({IS_INVALID_ATTEMPT})")
    )


def _find_table_violations(
    records: DataFrame, table_name: str, id_col: str, invalid_fields: Column
) -> DataFrame:
    exploded = records.select(
        F.lit(table_name).alias("source_table"),
        F.col(id_col).alias("record_id"),
        # An inner explode would let Catalyst infer a filter that parses every record a second time.
        F.explode_outer(invalid_fields).alias("field_name"),
        "site_id",
    )
    return exploded.filter("field_name IS NOT NULL")


def find_violations(
    history: DataFrame, attempts: DataFrame, results: DataFrame, sites: DataFrame
) -> DataFrame:
    """List every malformed field, in current and historical records, that would block a health report."""
    return union_batches(
        _find_table_violations(
            parse_summaries(ensure_parallelism(history)),
            "run_history",
            "run_id",
            F.col("broken_fields"),
        ),
        _find_table_violations(
            parse_attempts(attempts),
            "run_attempts",
            "attempt_id",
            all_matching_labels(_INVALID_ATTEMPT_CONDITIONS),
        ),
        _find_table_violations(
            with_parsed_flags(results),
            "check_results",
            "result_id",
            all_matching_labels(_INVALID_RESULT_CONDITIONS),
        ),
        _find_table_violations(
            sites, "sites", "site_id", all_matching_labels(_INVALID_SITE_CONDITIONS)
        ),
    )
