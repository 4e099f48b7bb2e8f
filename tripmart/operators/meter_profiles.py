"""Profile meter files and their loads: column statistics, rows dropped before Silver and affected dates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.cells import finite_or_null
from tripmart.functions.features import month_label
from tripmart.functions.identity import source_month
from tripmart.functions.labels import first_failed_rule
from tripmart.operators.facts import compute_layer_totals
from tripmart.operators.meter import (
    TRIP_KEY,
    TRIP_KEY_BY_TIME,
    VALIDITY_RULES,
    is_valid,
    get_latest_loads,
    pickup_date,
    get_source_columns,
    join_valid_rows_to_loads,
)
from tripmart.operators.rows import prefilter_duplicate_keys
from tripmart.schemas import LOCATION_COLUMNS, quoted


def profile_columns(meter_rows: DataFrame) -> DataFrame:
    """Compute exact null, non-finite and distinct counts per file and column in a single scan.

    Values are unpivoted into one column per data type, so they can be compared without casting to string.
    """
    column_types = {
        name: dtype
        for name, dtype in meter_rows.dtypes
        if name in get_source_columns(meter_rows)
    }
    value_cols = {
        dtype: f"slot_{index}"
        for index, dtype in enumerate(dict.fromkeys(column_types.values()))
    }

    def build_stack_row(index: int, name: str) -> str:
        values = (
            quoted(name) if dtype == column_types[name] else f"CAST(NULL AS {dtype})"
            for dtype in value_cols
        )
        return ", ".join([str(index), *values])

    stack_args = ", ".join(
        build_stack_row(index, name) for index, name in enumerate(column_types)
    )
    value_counts = (
        meter_rows.selectExpr(
            "source_file",
            f"stack({len(column_types)}, {stack_args}) AS (number, {', '.join(value_cols.values())})",
        )
        .groupBy("source_file", "number", *value_cols.values())
        .agg(F.count("*").alias("cells"))
    )
    is_null = " AND ".join(f"{column} IS NULL" for column in value_cols.values())
    float_cols = [
        value_cols[dtype] for dtype in ("float", "double") if dtype in value_cols
    ]
    is_nonfinite = " OR ".join(
        [
            "false",
            *(
                f"(abs({column}) >= double('Infinity')) IS TRUE"
                for column in float_cols
            ),
        ]
    )
    profile = value_counts.groupBy(
        "source_file", F.lit(list(column_types))[F.col("number")].alias("column_name")
    ).agg(
        F.sum("cells").alias("row_count"),
        F.expr(f"sum(if({is_null}, cells, 0)) AS null_count"),
        F.expr(f"sum(if({is_nonfinite}, cells, 0)) AS nonfinite_count"),
        F.expr(f"count_if(NOT ({is_null}) AND NOT ({is_nonfinite})) AS distinct_count"),
    )
    return profile.withColumn("null_share", F.col("null_count") / F.col("row_count"))


def compute_file_funnel(meter_rows: DataFrame) -> DataFrame:
    """Count each file's rows by outcome: exact duplicate, rejected (by first failed rule), superseded or valid trip."""
    records = meter_rows.groupBy(*map(quoted, meter_rows.columns)).agg(
        F.count("*").alias("copies")
    )
    per_trip = records.groupBy(
        "source_file", *TRIP_KEY, first_failed_rule(VALIDITY_RULES).alias("breach")
    ).agg(F.sum("copies").alias("copies"), F.count("*").alias("records"))
    return per_trip.groupBy("source_file").agg(
        F.expr("sum(copies) AS raw_rows"),
        F.expr("sum(copies - records) AS repeated_rows"),
        *(
            F.expr(f"sum(if(breach = '{name}', records, 0)) AS {name}")
            for name in VALIDITY_RULES
        ),
        F.expr("sum(if(breach IS NULL, records - 1, 0)) AS superseded"),
        F.expr("count_if(breach IS NULL) AS trips"),
    )


def find_key_conflicts(meter_rows: DataFrame) -> DataFrame:
    """Find trip keys with multiple distinct records, valid or not, such as repricings and refunds.

    Two grouping sets produce each key's distinct records and distinct files in one shuffle.
    """
    non_key_cols = [
        quoted(name) for name in get_source_columns(meter_rows) if name not in TRIP_KEY
    ]
    records_and_files = (
        prefilter_duplicate_keys(meter_rows, TRIP_KEY)
        .groupingSets(
            [[*TRIP_KEY, *non_key_cols], [*TRIP_KEY, "source_file"]],
            *TRIP_KEY,
            *non_key_cols,
            "source_file",
        )
        .agg((F.grouping("source_file") == 1).alias("is_record"))
    )
    per_key = records_and_files.groupBy(*TRIP_KEY).agg(
        F.count_if("is_record").alias("record_count"),
        F.count_if(is_valid()).alias("valid_records"),
        F.count_if(~F.col("is_record")).alias("file_count"),
        F.min(finite_or_null("fare_amount")).alias("min_fare"),
        F.max(finite_or_null("fare_amount")).alias("max_fare"),
    )
    return per_key.filter("record_count > 1")


def summarize_refreshed_dates(meter_rows: DataFrame, loads: DataFrame) -> DataFrame:
    """Count total and new trips per load and pickup date, flagging dates that were already published."""
    # collect_set is bounded by the number of loads, regardless of how many duplicates a trip has.
    loads_per_trip = (
        join_valid_rows_to_loads(meter_rows, loads)
        .groupBy(*TRIP_KEY_BY_TIME)
        .agg(F.collect_set("load_no").alias("loads"))
    )
    per_date = (
        loads_per_trip.withColumn("first_load", F.array_min("loads"))
        .select(pickup_date(), "first_load", F.explode("loads").alias("load_no"))
        .groupBy("load_no", "pickup_date")
        .agg(
            F.count("*").alias("batch_trips"),
            F.expr("count_if(load_no = first_load) AS new_trips"),
        )
    )
    is_restated = F.col("load_no") > F.min("load_no").over(
        Window.partitionBy("pickup_date")
    )
    return (
        per_date.withColumn("restated", is_restated)
        .join(loads.select("load_no", "started_at_utc"), "load_no")
        .withColumn(
            "days_late", F.datediff(F.col("started_at_utc").cast("date"), "pickup_date")
        )
        .drop("started_at_utc")
    )


def count_trips_by_source_month(meter_rows: DataFrame, loads: DataFrame) -> DataFrame:
    """Count Silver trips by the month of their latest source file, and how many were picked up outside that month."""
    latest_loads = get_latest_loads(loads).select("source_file", "load_no")
    per_date = (
        join_valid_rows_to_loads(meter_rows, latest_loads)
        .groupBy(*TRIP_KEY)
        .agg(F.max("load_no").alias("load_no"))
        .groupBy("load_no", pickup_date())
        .agg(F.count("*").alias("trips"))
    )
    with_source_month = per_date.join(latest_loads, "load_no").withColumn(
        "source_month", source_month(F.col("source_file"))
    )
    is_other_month = month_label("pickup_date") != F.col("source_month")
    return with_source_month.groupBy("source_month").agg(
        F.sum("trips").alias("silver_rows"),
        F.sum(F.when(is_other_month, F.col("trips")).otherwise(0)).alias(
            "other_month_trips"
        ),
        F.min("pickup_date").alias("first_pickup_date"),
        F.max("pickup_date").alias("last_pickup_date"),
    )


def summarize_layers_by_month(
    bronze: DataFrame, silver: DataFrame, gold: DataFrame
) -> DataFrame:
    """Return each stored layer's row count per pickup month, with trip and revenue totals for reconciliation."""
    layers = (
        layer.withColumn("pickup_month", F.trunc("pickup_date", "month"))
        for layer in (silver, gold, bronze)
    )
    return compute_layer_totals(
        *layers, by=["pickup_month"], zones=LOCATION_COLUMNS
    ).select(
        "pickup_month",
        "bronze_rows",
        "silver_rows",
        "silver_revenue",
        "gold_rows",
        "gold_trips",
        "gold_revenue",
    )
