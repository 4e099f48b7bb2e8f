"""Compute facts about the persisted layers: the counts and sums used by quality checks and health reports.

A fact is an expression summed over rows or over duplicate keys. The values from all layers are unioned and summed in
a single aggregation, so no layer is joined to another. Catalyst prunes unused facts, along with the columns they
would read.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.operators.merges import union_batches
from tripmart.schemas import GOLD_METRICS_SCHEMA, ZONE_COLUMNS

FactExprs = Mapping[str, str]

_DUPLICATE_TRIP_EXPRS = {
    "repeated_trip_ids": "1",
    "repeated_non_null_trip_ids": "int(trip_id IS NOT NULL)",
    "surplus_trip_rows": "surplus_rows",
}
_DUPLICATE_GOLD_EXPRS = {"repeated_gold_keys": "1", "surplus_gold_rows": "surplus_rows"}

_TABLE_FACTS = (
    "bronze_rows",
    "silver_rows",
    "gold_rows",
    "null_trip_ids",
    "rows_lacking_a_zone",
    "nonpositive_distances",
    "nonpositive_durations",
    "repeated_trip_ids",
    "repeated_gold_keys",
)


def _is_finite(column: str) -> str:
    return f"abs(double({column})) < double('Infinity')"


def _silver_fact_exprs(pickup_zone: str, dropoff_zone: str) -> FactExprs:
    return {
        "silver_rows": "1",
        "silver_revenue": f"if({_is_finite('revenue')}, revenue, 0)",
        "null_trip_ids": "int(trip_id IS NULL)",
        "null_pickup_times": "int(pickup_datetime IS NULL)",
        "null_pickup_zones": f"int({pickup_zone} IS NULL)",
        "null_dropoff_zones": f"int({dropoff_zone} IS NULL)",
        "rows_lacking_a_zone": f"int({pickup_zone} IS NULL OR {dropoff_zone} IS NULL)",
        "nonpositive_distances": "int(trip_distance <= 0)",
        "unknown_distances": "int(trip_distance IS NULL OR isnan(trip_distance))",
        "nonpositive_durations": "int(trip_minutes <= 0)",
        "unknown_durations": "int(trip_minutes IS NULL OR isnan(trip_minutes))",
        "newest_pickup": "pickup_datetime",
    }


def _gold_fact_exprs(zone: str) -> FactExprs:
    return {
        "gold_rows": "1",
        "gold_trips": "trip_count",
        "gold_revenue": f"if({_is_finite('total_revenue')}, total_revenue, 0)",
        "null_gold_dates": "int(pickup_date IS NULL)",
        "null_gold_zones": f"int({zone} IS NULL)",
        "null_trip_counts": "int(trip_count IS NULL)",
        "negative_trip_counts": "int(trip_count < 0)",
        "nonfinite_metrics": " + ".join(
            f"if({_is_finite(name)}, 0, 1)" for name in GOLD_METRICS_SCHEMA
        ),
    }


def _select_facts(df: DataFrame, by: Sequence[str], exprs: FactExprs) -> DataFrame:
    return df.selectExpr(*by, *(f"{expr} AS {fact}" for fact, expr in exprs.items()))


def _aggregate_facts(fact_dfs: Sequence[DataFrame], by: Sequence[str]) -> DataFrame:
    """Sum each fact, defaulting to 0 when there are no rows. Only ``newest_pickup`` uses the maximum instead."""
    combined_df = union_batches(*fact_dfs)
    agg_exprs = {
        fact: f"coalesce(sum({fact}), 0)"
        for fact in combined_df.columns
        if fact not in by
    }
    agg_exprs["newest_pickup"] = "max(newest_pickup)"
    return combined_df.groupBy(*by).agg(
        *(F.expr(f"{expr} AS {fact}") for fact, expr in agg_exprs.items())
    )


def _build_row_level_facts(
    silver: DataFrame,
    gold: DataFrame | None,
    bronze: DataFrame | None,
    by: Sequence[str],
    zones: Sequence[str],
) -> list[DataFrame]:
    layers = [
        (silver, _silver_fact_exprs(*zones)),
        (gold, _gold_fact_exprs(zones[0])),
        (bronze, {"bronze_rows": "1"}),
    ]
    return [_select_facts(df, by, exprs) for df, exprs in layers if df is not None]


def duplicate_keys(
    df: DataFrame, keys: Sequence[str], *extra_aggregates: Column
) -> DataFrame:
    """Return the duplicate keys, with ``row_count`` and ``surplus_rows``. Null keys are treated as equal."""
    counts = F.expr("count(*) AS row_count"), F.expr("count(*) - 1 AS surplus_rows")
    return df.groupBy(*keys).agg(*counts, *extra_aggregates).filter("row_count > 1")


def compute_layer_totals(
    silver: DataFrame,
    gold: DataFrame | None = None,
    bronze: DataFrame | None = None,
    by: Sequence[str] = (),
    zones: Sequence[str] = ZONE_COLUMNS,
) -> DataFrame:
    """Compute the facts that need only a scan: one row overall, or one per ``by`` group present in any layer."""
    return _aggregate_facts(_build_row_level_facts(silver, gold, bronze, by, zones), by)


def compute_layer_facts(
    silver: DataFrame,
    gold: DataFrame | None = None,
    bronze: DataFrame | None = None,
    by: Sequence[str] = (),
    zones: Sequence[str] = ZONE_COLUMNS,
    trip_ids: DataFrame | None = None,
) -> DataFrame:
    """Return the ``compute_layer_totals`` facts plus duplicate key counts, which shuffle each layer's key columns.

    If given, ``trip_ids`` is used as a cheaper proxy for Silver's ids when counting duplicate trips.
    """
    fact_dfs = _build_row_level_facts(silver, gold, bronze, by, zones)
    duplicate_trips = duplicate_keys(
        silver if trip_ids is None else trip_ids, [*by, "trip_id"]
    )
    fact_dfs.append(_select_facts(duplicate_trips, by, _DUPLICATE_TRIP_EXPRS))
    if gold is not None:
        fact_dfs.append(
            _select_facts(
                duplicate_keys(gold, [*by, "pickup_date", zones[0]]),
                by,
                _DUPLICATE_GOLD_EXPRS,
            )
        )
    return _aggregate_facts(fact_dfs, by)


def compute_table_facts(
    silver: DataFrame,
    gold: DataFrame,
    bronze: DataFrame,
    zones: Sequence[str],
    trip_ids: DataFrame,
) -> DataFrame:
    """Compute only the row counts and violation counts of ``compute_layer_facts``, for one site.

    Parquet metadata covers most of this: statistics let the scan skip row groups with no invalid trips, and plain
    counts can come from the footers. Valid trips are then read only for ``trip_ids``.
    """
    violations = [
        *(f"{name} IS NULL" for name in ("trip_id", *zones)),
        "trip_distance <= 0",
        "trip_minutes <= 0",
    ]
    violation_facts = compute_layer_facts(
        silver.filter(" OR ".join(violations)), gold, zones=zones, trip_ids=trip_ids
    )
    row_counts = silver.selectExpr("count(*) AS silver_rows"), bronze.selectExpr(
        "count(*) AS bronze_rows"
    )
    return _aggregate_facts(
        [violation_facts.drop("silver_rows"), *row_counts], by=()
    ).select(*_TABLE_FACTS)


def join_facts_to_sites(sites: DataFrame, facts: DataFrame) -> DataFrame:
    """Left join ``facts`` to ``sites``. Sites without facts get zeros, as their layers are empty."""
    return sites.join(facts, "site_id", "left").fillna(0, facts.columns)


def compute_site_facts(
    sites: DataFrame, silver: DataFrame, gold: DataFrame
) -> DataFrame:
    """Compute the layer facts per site and join them to ``sites``."""
    return join_facts_to_sites(sites, compute_layer_facts(silver, gold, by=["site_id"]))
