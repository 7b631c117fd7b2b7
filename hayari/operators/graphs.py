"""Graph algorithms as iterative joins. Each materializes periodically to truncate the lineage."""

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    expr,
    lit,
    struct,
    xxhash64,
)

from hayari.session import get_partition_count
from hayari.workspace import materialize, materialize_with_metrics

# PageRank broadcasts its scores, four numbers per node, up to this many nodes.
MAX_BROADCAST_NODES = 2_000_000
STEPS_PER_TABLE = 3


def follow_links(links: DataFrame) -> DataFrame:
    """Resolve each `source`, which must have exactly one `target`, to its terminal node.

    Returns `source`, `end` and `hops`. A path that enters a cycle ends at the cycle's smallest
    name, with null hops. Pointer doubling resolves long chains in few iterations.
    """
    paths = links.selectExpr(
        "source", "target as at", "1L as hops", "source as least_name"
    )
    distance, prev_open = 1, None
    while True:
        paths, metrics = materialize_with_metrics(
            _double_pointers(_double_pointers(paths)), open=count_if(~col("ended"))
        )
        distance *= 4
        # Once an iteration resolves no path, all open paths lead to cycles. When each half of a
        # path has as many hops as there are open paths, the second half covers exactly its cycle.
        if metrics["open"] == 0 or (
            metrics["open"] == prev_open and distance >= 2 * prev_open
        ):
            return paths.selectExpr(
                "source",
                "if(ended, at, least_ahead) as end",
                "if(ended, hops, null) as hops",
            )
        prev_open = metrics["open"]


def _double_pointers(paths: DataFrame) -> DataFrame:
    """Extend each path with the path that starts at its current endpoint."""
    joined = paths.alias("own").join(
        paths.alias("next"), expr("own.at = next.source"), "left"
    )
    return joined.selectExpr(
        "own.source",
        "coalesce(next.at, own.at) as at",
        "own.hops + coalesce(next.hops, 0) as hops",
        "least(own.least_name, next.least_name) as least_name",
        "next.least_name as least_ahead",
        "coalesce(next.hops, 0) < own.hops as ended",
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every `node` of the undirected edges `(a, b)` with a representative of its `component`.

    Each iteration contracts every node into its first neighbour in a new pseudo-random order, which
    shrinks any graph by a constant factor (Bögeholz, Brand and Todor, "In-database connected
    component analysis", 2020). The first iteration uses the natural node order, which immediately
    resolves every star centred on its smallest node.
    """
    labels = None
    edges = materialize(edges.select("a", "b"))
    for seed in itertools.count():
        neighbours = edges.selectExpr(
            "stack(4, a, b, b, a, a, a, b, b) as (node, neighbour)"
        )
        order = struct(
            xxhash64(lit(seed), "neighbour") if seed else lit(0), "neighbour"
        )
        parents = materialize(
            neighbours.groupBy("node").agg(F.min(order).neighbour.alias("into"))
        )
        if labels is None:
            labels = parents.toDF("node", "component")
        else:
            labels = labels.join(parents.toDF("component", "into"), "component", "left")
            labels = labels.selectExpr("node", "coalesce(into, component) as component")
        contracted = (
            edges.join(parents.toDF("a", "new_a"), "a")
            .join(parents.toDF("b", "new_b"), "b")
            .selectExpr("least(new_a, new_b) as a", "greatest(new_a, new_b) as b")
        )
        remaining = contracted.filter("a != b").distinct()
        edges, metrics = materialize_with_metrics(remaining, edges=count("*"))
        if not metrics["edges"]:
            return labels


def page_rank(
    members: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the PageRank `score` of each `node`, treating every set as a weighted clique.

    `members` has `set_id`, `size` (at least 2), `weight` and a numeric `node`. Scores propagate
    from nodes to their sets and back, so the edges are never enumerated. Chebyshev acceleration
    (Golub and Varga, 1961) needs under a third of the iterations of the power method.
    """
    spark = members.sparkSession
    strengths, metrics = materialize_with_metrics(
        members.groupBy("node").agg(expr("sum(weight * (size - 1)) as strength")),
        nodes=count("*"),
    )
    num_nodes = max(metrics["nodes"], 1)
    scores = strengths.withColumns(
        {"score": lit(1 / num_nodes), "previous": lit(1 / num_nodes)}
    )
    members_by_set = (
        members.select("set_id", "weight", "node")
        .repartition(get_partition_count(spark), "set_id")
        .sortWithinPartitions("set_id")
        .persist()
    )
    try:
        for step in itertools.count(1):
            if step <= 2:
                relaxation = 1 if step == 1 else 2 / (2 - damping**2)
            else:
                relaxation = 1 / (1 - damping**2 * relaxation / 4)
            score_lookup = (
                broadcast(scores)
                if num_nodes <= MAX_BROADCAST_NODES
                else materialize(scores)
            )
            update_expr = f"{(1 - damping) / num_nodes:.17e} + {damping:.17e} * inflow"
            scores = _add_inflow(members_by_set, score_lookup).selectExpr(
                "node",
                "strength",
                f"previous + {relaxation:.17e} * ({update_expr} - previous) as score",
                "score as previous",
            )
            if step % STEPS_PER_TABLE == 0:
                max_change = expr("max(abs(try_divide(score - previous, score)))")
                scores, metrics = materialize_with_metrics(scores, change=max_change)
                if (metrics["change"] or 0) <= tolerance:
                    return scores.select("node", "score")
    finally:
        members_by_set.unpersist()


def _add_inflow(members_by_set: DataFrame, scores: DataFrame) -> DataFrame:
    """Add `inflow`: the weighted sum of contributions from the other nodes in each node's sets."""
    contribution = expr("score / strength")
    neighbour_sum = (
        F.sum(contribution).over(Window.partitionBy("set_id")) - contribution
    )
    return (
        members_by_set.join(scores, "node")
        .withColumn("from_others", neighbour_sum)
        .groupBy(*scores.columns)
        .agg(expr("sum(weight * from_others) as inflow"))
    )
