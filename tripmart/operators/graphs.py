"""Graph algorithms implemented as iterative joins. Edges have a ``source`` and a ``target``.

Every loop runs to convergence and checkpoints its state to shared scratch space, so losing an executor costs at most
one iteration.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.scratch import IterationState, materialize
from tripmart.session import ensure_parallelism

_STEPS_PER_CHECKPOINT = 6
_STEPS_BY_ID = 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` of an undirected graph with its ``component``, identified by a representative node.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020). Each node merges into the node with the lowest hash
    among itself and its neighbours, which shrinks even a long chain by a constant factor per iteration. The first
    iterations compare node ids instead of hashes, which contracts star graphs immediately.
    """
    mappings, edge_state = [], IterationState("edges")
    for step in count():
        neighbours = edges.selectExpr(
            "stack(2, source, target, target, source) AS (node, neighbour)"
        )
        neighbour, node = (
            f"struct(xxhash64({step}, {name}) AS draw, {name} AS id)"
            for name in ("neighbour", "node")
        )
        representative = (
            "least(min(neighbour), node)"
            if step < _STEPS_BY_ID
            else f"least(min({neighbour}), {node}).id"
        )
        mapping = materialize(
            neighbours.groupBy("node").agg(F.expr(representative).alias("component")),
            "merges",
        )
        mappings.append(mapping)
        for endpoint in ("source", "target"):
            edges = (
                edges.join(mapping.toDF(endpoint, "merged"), endpoint)
                .drop(endpoint)
                .withColumnRenamed("merged", endpoint)
            )
        undirected_edges = edges.selectExpr(
            "least(source, target) AS source", "greatest(source, target) AS target"
        )
        edges = edge_state.replace(
            undirected_edges.filter("source != target").distinct()
        )
        if edges.isEmpty():
            break
    edge_state.free()
    components = mappings.pop()
    for mapping in reversed(mappings):
        joined_df = mapping.join(
            components.toDF("component", "merged"), "component", "left"
        )
        components = joined_df.selectExpr(
            "node", "coalesce(merged, component) AS component"
        )
    return components


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Find the minimum total ``cost`` for each connected pair of distinct nodes, and the fewest ``edges`` at that cost.

    Costs must be non-negative. A shortest path of k + 1 edges starts with a shortest path of exactly k, so each
    iteration extends only the paths found or improved by the previous one, and only by a single edge.
    """
    paths = edges.selectExpr("source", "target", "cost", "1 AS edges")
    path_state = IterationState("paths")
    for length in count(1):
        frontier = paths.filter(F.col("edges") == length)
        if frontier.isEmpty():
            return paths
        extended_paths = (
            ensure_parallelism(frontier, "source")
            .selectExpr("source", "target AS via", "cost AS cost_so_far")
            .join(edges.selectExpr("source AS via", "target", "cost"), "via")
            .filter("source != target")
            .selectExpr(
                "source",
                "target",
                "cost_so_far + cost AS cost",
                f"{length + 1} AS edges",
            )
        )
        # A single numeric key orders by cost and then by edge count, which keeps the aggregation hash-based.
        aggregates = (
            F.min("cost").alias("cost"),
            F.expr(f"min_by(edges, cost * {length + 2} + edges) AS edges"),
        )
        paths = path_state.replace(
            paths.union(extended_paths).groupBy("source", "target").agg(*aggregates)
        )


def _build_transitions(edges: DataFrame, damping_factor: float) -> DataFrame:
    """Return transition probabilities as ``chance``. Teleports go via a null hub node: 2n rows instead of n * n."""
    by_node = edges.selectExpr(
        "stack(2, source, weight, target, 0L) AS (source, weight)"
    ).groupBy("source")
    out_weights = by_node.agg(F.sum("weight").alias("leaving"))
    node_count = out_weights.agg(F.count("*")).scalar()
    hub = F.lit(None).cast(edges.schema["source"].dataType)
    teleport_probability = 1 - damping_factor
    return (
        edges.join(out_weights, "source")
        .select(
            "source",
            "target",
            (F.col("weight") / F.col("leaving") * damping_factor).alias("chance"),
        )
        .union(
            out_weights.select(
                "source",
                hub,
                F.when(F.col("leaving") > 0, teleport_probability).otherwise(1.0),
            )
        )
        .union(out_weights.select(hub, "source", damping_factor / node_count))
        .union(
            edges.sparkSession.range(1, numPartitions=1).select(
                hub, hub, F.lit(teleport_probability)
            )
        )
    )


def compute_pagerank(
    edges: DataFrame, damping_factor: float = 0.85, relative_error: float = 5e-5
) -> DataFrame:
    """Compute the PageRank ``share`` of every ``node`` in a graph whose edges have a positive integer ``weight``.

    The random walk follows an edge with probability ``damping_factor``, in proportion to its weight. Otherwise, or at
    a dangling node, it teleports to any node. Iteration stops once no rank changes by more than half of
    ``relative_error`` times the teleport mass that a node receives, which bounds the relative error of every rank.
    """
    transitions = materialize(_build_transitions(edges, damping_factor), "moves")
    ranks = transitions.filter("source IS NULL").selectExpr(
        "target AS node", "chance AS share"
    )

    def propagate_ranks(current_ranks: DataFrame) -> DataFrame:
        contributions = current_ranks.join(transitions, F.expr("node <=> source"))
        return contributions.groupBy(F.col("target").alias("node")).agg(
            F.expr("sum(share * chance) AS share")
        )

    rank_state = IterationState("shares")
    while True:
        for _ in range(_STEPS_PER_CHECKPOINT):
            ranks = propagate_ranks(ranks)
        ranks = rank_state.replace(ranks)
        deltas = (
            ranks.selectExpr("node", "share", "-share AS change")
            .union(propagate_ranks(ranks).selectExpr("node", "0D", "share"))
            .groupBy("node")
            .agg(F.sum("share").alias("share"), F.abs(F.sum("change")).alias("change"))
        )
        max_delta, hub_rank, node_count = deltas.selectExpr(
            "max(change)", "max(if(node IS NULL, share, NULL))", "count(node)"
        ).first()
        if max_delta * node_count <= relative_error / 2 * damping_factor * hub_rank:
            return ranks.filter("node IS NOT NULL").withColumn(
                "share", F.col("share") / (1 - hub_rank)
            )
