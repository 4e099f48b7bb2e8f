"""Compare near-duplicate groups, flow ranks and travel times against brute-force reference implementations."""

import random
import statistics
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from tests.builders import METER_ROWS_SCHEMA, make_df, meter_row, values
from tests.comparison import assert_same_rows, connect
from tripmart.operators.graphs import connected_components
from tripmart.operators.meter import get_distinct_trips
from tripmart.operators.near_duplicates import near_duplicate_groups
from tripmart.operators.routes import flow_rank, travel_times
from tripmart.queries.demand import zone_flow_rank, zone_travel_times
from tripmart.queries.expected_sql import load_expected_sql

Ride = tuple[int, int, float]


def _make_trips_df(spark, rides: list[Ride]):
    rows = [
        meter_row(
            datetime(2024, 1, 1) + timedelta(minutes=i),
            seconds,
            pulocationid=src,
            dolocationid=dst,
        )
        for i, (src, dst, seconds) in enumerate(rides)
    ]
    return get_distinct_trips(
        make_df(
            spark, [*rows, *rows[:2], meter_row(pulocationid=None)], METER_ROWS_SCHEMA
        )
    )


@pytest.fixture(scope="module")
def sample_rides(data_dir) -> list[Ride]:
    with connect(data_dir) as connection:
        trips = connection.sql(load_expected_sql("distinct_meter_trips"))
        return trips.select(
            "pickup_location_id, dropoff_location_id, epoch(dropoff - pickup)"
        ).fetchall()


def test_each_long_chain_is_one_connected_component(spark):
    edges = (
        spark.range(200)
        .filter("id != 150")
        .selectExpr("id AS source", "id + 1 AS target")
    )
    sizes = connected_components(edges).groupBy("component").count()
    assert values(sizes, "count") == [50, 151]


def _are_linked(trip: tuple, other: tuple) -> bool:
    """Return whether two (pickup, dropoff, vendor) trips on the same route are near-duplicates."""
    return trip[2] == other[2] and all(
        abs(trip[i] - other[i]).total_seconds() <= 5 for i in (0, 1)
    )


def test_near_duplicate_groups_match_pairwise_comparison(spark):
    rng = random.Random(6)
    midnight = datetime(2024, 2, 1)
    intervals = {
        (rng.randint(-160, 160) / 2, rng.randint(1000, 1240) / 2) for _ in range(500)
    }
    intervals |= {(2000 + step * 5.0, 9000 - step * 5.0) for step in range(300)} | {
        (3500.000001, 7500.0)
    }
    rows = [
        meter_row(midnight + timedelta(seconds=start), end - start)
        | {"vendorid": None if start > 999 else rng.choice([1, None])}
        for start, end in sorted(intervals)
    ]
    groups = []
    for trip in (
        (row["tpep_pickup_datetime"], row["tpep_dropoff_datetime"], row["vendorid"])
        for row in rows
    ):
        linked = [
            group
            for group in groups
            if any(_are_linked(trip, other) for other in group)
        ]
        groups = [group for group in groups if group not in linked] + [
            {trip}.union(*linked)
        ]
    expected = [
        (min(group)[2], 7, 9, *min(group)[:2], max(group)[0], len(group))
        for group in groups
        if len(group) > 1
    ]
    assert_same_rows(
        near_duplicate_groups(
            get_distinct_trips(make_df(spark, rows * 2, METER_ROWS_SCHEMA))
        ).collect(),
        expected,
    )


def _assert_flow_rank(result, rides: list[Ride]) -> None:
    nodes = sorted({node for ride in rides for node in ride[:2]})
    flows = np.zeros((len(nodes), len(nodes)))
    for src, dst, _ in rides:
        flows[nodes.index(src), nodes.index(dst)] += 1
    out_degree = flows.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_degree > 0, flows / np.maximum(out_degree, 1), 1 / len(nodes)
    )
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix.T,
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    actual = sorted(result.collect())
    assert [row[:3] for row in actual] == list(
        zip(nodes, flows.sum(axis=1), flows.sum(axis=0))
    )
    assert [row.score for row in actual] == pytest.approx(scores, rel=1e-4)
    assert sum(row.score for row in actual) == pytest.approx(1, abs=1e-9)


def test_flow_rank_on_sample_data(spark, data_dir, sample_rides):
    _assert_flow_rank(zone_flow_rank(spark, data_dir), sample_rides)


def test_flow_rank_with_cycle_self_loop_and_dangling_node(spark):
    rides = [
        (src, dst, 60) for src, dst in [(1, 2), (2, 1), (3, 1), (3, 1), (3, 3), (3, -4)]
    ]
    _assert_flow_rank(flow_rank(_make_trips_df(spark, rides)), rides)


def _floyd_warshall(rides: list[Ride]) -> list[tuple]:
    durations = defaultdict(list)
    for src, dst, seconds in rides:
        durations[src, dst].append(int(seconds))
    edges = {
        route: statistics.median_low(times)
        for route, times in durations.items()
        if len(times) >= 3
    }
    nodes = sorted({node for route in edges for node in route})
    costs = np.full((len(nodes), len(nodes)), np.inf)
    for (src, dst), seconds in edges.items():
        costs[nodes.index(src), nodes.index(dst)] = seconds * 1000 + 1
    for via in range(len(nodes)):
        costs = np.minimum(costs, costs[:, [via]] + costs[[via], :])
    return [
        (
            nodes[row],
            nodes[column],
            *divmod(int(costs[row, column]), 1000),
            edges.get((nodes[row], nodes[column])),
        )
        for row, column in np.argwhere(np.isfinite(costs))
        if row != column
    ]


def test_travel_times_on_sample_data(spark, data_dir, sample_rides):
    assert_same_rows(
        zone_travel_times(spark, data_dir).collect(), _floyd_warshall(sample_rides)
    )


def test_travel_times_with_long_chain_ties_and_zero_weight_edges(spark):
    chain = [(node, node + 1, 10.9) for node in range(11)]
    rides = [
        *chain,
        (0, 2, 20),
        (2, 9, 500),
        (11, 10, 0.5),
        (10, 9, 0.5),
        (4, 4, 1),
    ] * 3
    rides += [(0, 11, 1)] * 2 + [(0, 1, 99)]
    assert_same_rows(
        travel_times(_make_trips_df(spark, rides)).collect(), _floyd_warshall(rides)
    )


@pytest.mark.parametrize("analysis", [flow_rank, travel_times, near_duplicate_groups])
def test_empty_input_returns_no_rows(spark, analysis):
    assert analysis(_make_trips_df(spark, [])).collect() == []
