"""Route analysis: origin-destination flows, frequent routes, PageRank and shortest travel times."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.features import elapsed_seconds
from tripmart.operators.graphs import shortest_paths, compute_pagerank
from tripmart.operators.meter import SOURCE_TO_SILVER_COLUMNS, is_valid
from tripmart.operators.ordering import compute_median_bounds
from tripmart.schemas import LOCATION_COLUMNS, ZONE_COLUMNS
from tripmart.scratch import materialize

_EDGE_COLUMN_RENAMES = {"pickup_location_id": "source", "dropoff_location_id": "target"}


def compute_route_flows(trips: DataFrame) -> DataFrame:
    """Compute each route's trip count, revenue, exact median duration, return trip count and rank within its origin."""
    route_trips = materialize(
        trips.select(*ZONE_COLUMNS, "revenue", "trip_minutes"), "route-trips"
    )
    totals = route_trips.groupBy(*ZONE_COLUMNS).agg(
        F.count("*").alias("trips"), F.sum("revenue").alias("revenue")
    )
    medians = compute_median_bounds(
        route_trips, ZONE_COLUMNS, "trip_minutes"
    ).selectExpr(*ZONE_COLUMNS, "(lower_middle + upper_middle) / 2 AS median_minutes")
    return_counts = totals.selectExpr(
        "dropoff_zone AS pickup_zone",
        "pickup_zone AS dropoff_zone",
        "trips AS return_trips",
    )
    routes = (
        totals.join(medians, list(ZONE_COLUMNS))
        .join(return_counts, list(ZONE_COLUMNS), "left")
        .fillna({"return_trips": 0})
    )
    return routes.withColumn(
        "origin_rank",
        F.rank().over(Window.partitionBy("pickup_zone").orderBy(F.desc("trips"))),
    )


def find_frequent_routes(meter_rows: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find the routes with more than ``min_share`` of all valid raw rows, including duplicates.

    Rows are pre-aggregated per route before the shuffle. That costs no more than a frequency sketch would, so
    ``estimated_rows`` is an exact count.
    """
    valid_rows = meter_rows.filter(is_valid()).withColumnsRenamed(
        SOURCE_TO_SILVER_COLUMNS
    )
    route_counts = valid_rows.groupBy(*LOCATION_COLUMNS).agg(
        F.count("*").alias("estimated_rows")
    )
    with_total = route_counts.withColumn(
        "total_rows", route_counts.agg(F.sum("estimated_rows")).scalar()
    )
    return with_total.filter(F.col("estimated_rows") > F.col("total_rows") * min_share)


def flow_rank(trips: DataFrame, follow_chance: float = 0.85) -> DataFrame:
    """Score each location with PageRank weighted by trip count, using ``follow_chance`` as the damping factor."""
    routes = trips.withColumnsRenamed(_EDGE_COLUMN_RENAMES).groupBy("source", "target")
    edges = materialize(routes.agg(F.count("*").alias("weight")), "flows")
    weighted_degrees = (
        edges.selectExpr(
            "stack(2, source, weight, 0L, target, 0L, weight) AS (node, departures, arrivals)"
        )
        .groupBy("node")
        .agg(
            F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals")
        )
    )
    scored = weighted_degrees.join(compute_pagerank(edges, follow_chance), "node")
    return scored.selectExpr(
        "node AS location_id", "departures", "arrivals", "share AS score"
    )


def travel_times(trips: DataFrame, min_trips: int = 3) -> DataFrame:
    """Compute all-pairs shortest travel times between locations.

    Each edge (leg) is a route between different locations with at least ``min_trips`` trips, weighted by their lower
    median duration.
    """
    seconds = F.floor(
        elapsed_seconds(F.col("pickup_datetime"), F.col("dropoff_datetime"))
    ).cast("bigint")
    durations = trips.withColumnsRenamed(_EDGE_COLUMN_RENAMES).select(
        "source", "target", seconds.alias("time")
    )
    medians = compute_median_bounds(
        durations.filter("source != target"), ["source", "target"], "time"
    )
    edges = materialize(
        medians.filter(F.col("value_count") >= min_trips).selectExpr(
            "source", "target", "lower_middle AS cost"
        ),
        "legs",
    )
    direct_times = edges.withColumnRenamed("cost", "direct_seconds")
    return (
        shortest_paths(edges)
        .join(direct_times, ["source", "target"], "left")
        .selectExpr(
            "source AS from_location_id",
            "target AS to_location_id",
            "cost AS travel_seconds",
            "edges AS legs",
            "direct_seconds",
        )
    )
