"""Cluster near-duplicate trips, resent with slightly different timestamps, without a pairwise self-join.

Two trips with the same vendor and route are linked if both their pickup and dropoff times are within a tolerance.
Trips are bucketed as (pickup, dropoff) points on a grid whose cell width equals the tolerance. All trips in a cell are
linked, and any other link must be to one of its eight neighbours, so the clusters are the connected components of the
linked cells.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions.features import elapsed_seconds
from tripmart.operators.graphs import connected_components
from tripmart.scratch import materialize

_ROUTE_KEY = ("vendorid", "pickup_location_id", "dropoff_location_id")
_MICROS_PER_SECOND = 1_000_000
_CELLS_PER_BLOCK = 256

# (pickup, dropoff) offsets to four of a cell's neighbours. The other four are covered by symmetry.
_NEIGHBOUR_OFFSETS = ((1, 0), (0, 1), (1, 1), (1, -1))


def _to_microseconds(timestamp_col: str) -> Column:
    """Convert a timestamp to microseconds since 0001-01-01, so that grid coordinates are never negative."""
    return (
        elapsed_seconds(
            F.expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'"), F.col(timestamp_col)
        )
        * _MICROS_PER_SECOND
    ).cast("bigint")


def _drop_isolated_points(points: DataFrame, cell_width: int) -> DataFrame:
    """Filter out trips that cannot have a near-duplicate, which removes most of the input.

    The grid is partitioned into square blocks. A trip is dropped if it is more than one cell width from both its
    block's boundaries and the adjacent trips in pickup order.
    """
    block_width = cell_width * _CELLS_PER_BLOCK
    pickup_window = Window.partitionBy(
        *_ROUTE_KEY, F.expr(f"x div {block_width}"), F.expr(f"y div {block_width}")
    ).orderBy("x")
    with_neighbours = points.withColumns(
        {
            "x_before": F.lag("x").over(pickup_window),
            "x_after": F.lead("x").over(pickup_window),
        }
    )
    is_near_boundary = " OR ".join(
        f"pmod({axis} + {cell_width}, {block_width}) <= {2 * cell_width}"
        for axis in "xy"
    )
    return with_neighbours.filter(
        f"least(x - x_before, x_after - x) <= {cell_width} OR {is_near_boundary}"
    ).select(*points.columns)


def _grid_cell_sql(cell_width: int, offset_x: str = "0", offset_y: str = "0") -> str:
    return f"struct({', '.join(_ROUTE_KEY)}, x div {cell_width} + {offset_x} AS cell_x, y div {cell_width} + {offset_y} AS cell_y)"


def _find_linked_cells(points: DataFrame, cell_width: int) -> DataFrame:
    """Return an edge for each pair of neighbouring cells that contain linked trips.

    Each trip's coordinates within its cell are multiplied by the offset from the source cell to the target cell. The
    cells are linked if a source trip is greater than or equal to a target trip on both axes, which is checked with a
    running minimum.
    """
    stack_args = ", ".join(
        f"{x}, {y}, {in_target}" for x, y in _NEIGHBOUR_OFFSETS for in_target in (0, 1)
    )
    projected_points = points.selectExpr(
        "*",
        f"stack({2 * len(_NEIGHBOUR_OFFSETS)}, {stack_args}) AS (step_x, step_y, in_target)",
    ).selectExpr(
        f"{_grid_cell_sql(cell_width, '-in_target * step_x', '-in_target * step_y')} AS source",
        f"{_grid_cell_sql(cell_width, '(1 - in_target) * step_x', '(1 - in_target) * step_y')} AS target",
        "in_target",
        f"step_x * pmod(x, {cell_width}) AS along_x",
        f"step_y * pmod(y, {cell_width}) AS along_y",
    )
    y_bounds = projected_points.groupBy("source", "target", "along_x").agg(
        F.expr("max(if(in_target = 0, along_y, NULL)) AS source_y"),
        F.expr("min(if(in_target = 1, along_y, NULL)) AS target_y"),
    )
    min_target_y = F.min("target_y").over(
        Window.partitionBy("source", "target").orderBy("along_x")
    )
    edges = y_bounds.withColumn("linked", min_target_y <= F.col("source_y")).filter(
        "linked"
    )
    return edges.select("source", "target").distinct()


def near_duplicate_groups(trips: DataFrame, tolerance_seconds: int = 5) -> DataFrame:
    """Summarize each cluster of two or more distinct trips that are linked directly or transitively."""
    cell_width = tolerance_seconds * _MICROS_PER_SECOND
    timestamp_cols = ("pickup_datetime", "dropoff_datetime")
    points = trips.select(
        *_ROUTE_KEY,
        *timestamp_cols,
        *(
            _to_microseconds(name).alias(axis)
            for name, axis in zip(timestamp_cols, "xy")
        ),
    )
    candidates = materialize(_drop_isolated_points(points, cell_width), "close-trips")
    components = connected_components(
        materialize(_find_linked_cells(candidates, cell_width), "linked-cells")
    )
    cells = candidates.groupBy(F.expr(f"{_grid_cell_sql(cell_width)} AS node")).agg(
        F.min(F.struct(*timestamp_cols)).alias("first"),
        F.max("pickup_datetime").alias("last"),
        F.count("*").alias("trips"),
    )
    clusters = (
        cells.join(components, "node", "left")
        .groupBy(F.coalesce("component", "node").alias("component"))
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last_pickup"),
            F.sum("trips").alias("trips"),
        )
    )
    return clusters.filter("trips > 1").selectExpr(
        *(f"component.{name}" for name in _ROUTE_KEY),
        "first.pickup_datetime AS first_pickup",
        "first.dropoff_datetime AS first_dropoff",
        "last_pickup",
        "trips",
    )
