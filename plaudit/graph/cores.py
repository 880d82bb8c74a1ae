"""K-core decomposition: compute each user's core number in the friendship graph.

Trees and chains attached to the graph are pruned first, whole chains at a time. In the remaining
graph, each estimate starts at the node's degree and is lowered to the h-index of its neighbours'
estimates until convergence, at which point it is exact (Montresor, De Pellegrini and Miorandi,
"Distributed k-Core Decomposition", 2013). A decrease can only affect estimates between its old and
new values, so all others are final, and their edges are dropped as the sweeps proceed.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plaudit.graph.chains import follow_chains
from plaudit.graph.friends import symmetrize_pairs, friend_pairs
from plaudit.graph.numbering import index_users
from plaudit.plans.skew import SaltedSide, skew_join
from plaudit.plans.workspace import (
    drop_materialized,
    leaves_one_table,
    materialize,
    materialize_with_count,
    materialize_measured,
    union_materialized,
)

_SWEEPS_PER_CHECKPOINT = 4


@leaves_one_table
def core_numbers(edges: DataFrame) -> DataFrame:
    """Return each user's core number: the largest k for which they belong to the k-core."""
    graph = index_users(symmetrize_pairs(friend_pairs(edges)).toDF("src", "dst"))
    cores = _converge_core_estimates(
        _prune_trees(materialize(graph.edges.select("src", "dst")))
    )
    return graph.users.join(cores, "node", "left").selectExpr(
        "user_id", "degree AS n_friends", "int(coalesce(estimate, 1)) AS core_number"
    )


def _prune_trees(edges: DataFrame) -> DataFrame:
    """Remove leaves and the chains leading to them. Each pass at least halves the leaf count."""
    while True:
        leaves, n_leaves = materialize_with_count(
            edges.groupBy("dst").count().where("count = 1")
        )
        if not n_leaves:
            return edges
        chain_ends = follow_chains(edges)
        pruned_nodes = materialize(
            skew_join(chain_ends, leaves, "dst", "left")
            .groupBy("src")
            .agg(F.expr("count(*) = 1 OR count(*) = 2 AND count(count) > 0 AS falls"))
            .where("falls")
            .select("src")
        )
        remaining = skew_join(edges, pruned_nodes, "src", "left_anti")
        remaining = materialize(
            skew_join(remaining, pruned_nodes.toDF("dst"), "dst", "left_anti")
        )
        drop_materialized(edges, leaves, chain_ends, pruned_nodes)
        edges = remaining


def _converge_core_estimates(friendships: DataFrame) -> DataFrame:
    """Return the converged ``estimate`` of each ``node`` in a graph without leaves."""
    estimates = friendships.groupBy(F.col("dst").alias("node")).agg(
        F.count("*").alias("estimate")
    )
    # Add a zero-weight self-loop so that each node also receives its own estimate.
    edges = materialize(
        friendships.selectExpr("src", "dst", "1L AS n_friends").union(
            estimates.selectExpr("node", "node", "0L")
        )
    )
    change_bounds = {
        "floor": F.expr("coalesce(min(estimate) FILTER (WHERE estimate < before), 0)"),
        "ceiling": F.expr("coalesce(max(before) FILTER (WHERE estimate < before), 0)"),
    }
    converged, floor = [], 2
    while floor:
        updated, metrics = materialize_measured(
            _run_sweeps(edges, estimates, floor), **change_bounds
        )
        floor = metrics["floor"]
        ceiling = metrics["ceiling"]
        is_active = F.col("estimate").between(floor + 1, ceiling)
        converged.append(
            materialize(updated.where(~is_active).select("node", "estimate"))
        )
        if floor:
            previous_edges = edges
            estimates = updated.where(is_active)
            edges = materialize(
                _filter_active_links(previous_edges, updated, floor, ceiling)
            )
            drop_materialized(previous_edges)
    return union_materialized(converged)


def _filter_active_links(
    edges: DataFrame, estimates: DataFrame, floor: int, ceiling: int
) -> DataFrame:
    """Keep the edges into nodes whose estimate can still change.

    Neighbours that converged above ``ceiling`` are counted in the weight of the node's self-loop.
    """
    above_floor = estimates.where(F.col("estimate") > floor)
    active_nodes = above_floor.where(F.col("estimate") <= ceiling).selectExpr(
        "node AS dst"
    )
    incoming_edges = skew_join(edges, active_nodes, "dst", "left_semi")
    return (
        skew_join(
            incoming_edges, above_floor.selectExpr("node AS src", "estimate"), "src"
        )
        .groupBy(F.expr(f"if(estimate > {ceiling}, dst, src) AS src"), "dst")
        .agg(F.sum("n_friends").alias("n_friends"))
    )


def _run_sweeps(edges: DataFrame, estimates: DataFrame, floor: int) -> DataFrame:
    salted_edges = SaltedSide(edges, "src")
    for _ in range(_SWEEPS_PER_CHECKPOINT):
        estimates = _compute_h_index(
            salted_edges.join(estimates.selectExpr("node AS src", "estimate")), floor
        )
    return estimates


def _compute_h_index(messages: DataFrame, floor: int) -> DataFrame:
    """Return each ``dst`` node's new ``estimate``, with its previous one as ``before``.

    ``messages`` holds edges with the ``estimate`` of their ``src``. Equal estimates are aggregated
    first, so the window partition stays small even for a hub.
    """
    descending_window = Window.partitionBy("dst").orderBy(F.desc("estimate"))
    return (
        messages.groupBy("dst", "estimate")
        .agg(
            F.sum("n_friends").alias("n_friends"),
            F.expr("bool_or(src = dst) AS is_own"),
        )
        .withColumn("n_at_least", F.sum("n_friends").over(descending_window))
        .groupBy(F.expr("dst AS node"))
        .agg(
            F.expr(f"greatest({floor}, max(least(estimate, n_at_least))) AS estimate"),
            F.expr("max(if(is_own, estimate, 0)) AS before"),
        )
    )
