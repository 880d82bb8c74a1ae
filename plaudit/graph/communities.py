"""Louvain community detection (Blondel et al., "Fast unfolding of communities", 2008).

Each node moves to the neighbouring community with the highest modularity gain. When modularity
stops improving, each community is collapsed into one node of a coarser graph and the process
repeats. Nodes move synchronously and hashes decide which may move, so the result is deterministic.
"""

import itertools
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.graph.friends import symmetrize_pairs, friend_pairs
from plaudit.graph.numbering import index_users
from plaudit.plans.skew import SaltedSide, pinned, skew_join
from plaudit.plans.workspace import (
    drop_materialized,
    leaves_one_table,
    materialize,
    materialize_measured,
)


@leaves_one_table
def communities(edges: DataFrame, min_gain: float = 0.04) -> DataFrame:
    """Return each user's community id (its smallest member id) and community size.

    A level ends when a sweep's relative modularity gain is at most ``min_gain``. The algorithm
    stops when a whole level fails to exceed the same threshold.
    """
    graph = index_users(symmetrize_pairs(friend_pairs(edges)).toDF("src", "dst"))
    # Every node has a self-loop that holds the weight of its internal edges.
    weighted_edges, metrics = materialize_measured(
        graph.edges.selectExpr("dst", "src", "degree", "1L")
        .union(graph.users.selectExpr("node", "node", "degree", "0L"))
        .toDF("src", "dst", "dst_degree", "weight"),
        total_weight=F.sum("weight"),
    )
    nodes = graph.users.select("node", "degree")
    members = graph.users.select("user_id", "node")
    while metrics["total_weight"]:
        assignments, has_improved = _move_nodes(
            nodes, weighted_edges, metrics["total_weight"], min_gain
        )
        members = _map_to_communities(members, "node", assignments)
        if not has_improved:
            break
        nodes = assignments.groupBy(F.expr("community AS node")).agg(
            F.sum("degree").alias("degree")
        )
        coarse_edges = materialize(_coarsen_graph(weighted_edges, assignments, nodes))
        drop_materialized(weighted_edges)
        weighted_edges = coarse_edges

    members = materialize(members)
    community_stats = members.groupBy("node").agg(
        F.min("user_id").alias("community_id"), F.count("*").alias("community_size")
    )
    return skew_join(members, community_stats, "node").drop("node")


def _map_to_communities(
    df: DataFrame, column: str, assignments: DataFrame
) -> DataFrame:
    """Replace the node ids in ``column`` with their community ids."""
    joined_df = skew_join(
        df, assignments.selectExpr(f"node AS {column}", "community"), column
    )
    return joined_df.drop(column).withColumnRenamed("community", column)


def _coarsen_graph(
    edges: DataFrame, assignments: DataFrame, coarse_nodes: DataFrame
) -> DataFrame:
    """Aggregate edges between nodes into weighted edges between their communities."""
    for endpoint in ("src", "dst"):
        edges = _map_to_communities(edges, endpoint, assignments)
    coarse_edges = edges.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
    return skew_join(coarse_edges, coarse_nodes.toDF("dst", "dst_degree"), "dst")


def _move_nodes(
    nodes: DataFrame, edges: DataFrame, total_weight: int, min_gain: float
) -> tuple[DataFrame, bool]:
    """Run the local moving phase for one level.

    Return the best community assignments found and whether their relative modularity gain over
    singleton communities exceeds ``min_gain``. Each sweep computes the modularity of the current
    assignments while proposing the next ones.
    """
    metric_exprs = {
        "inside": F.sum("inside"),
        "expected": F.expr(
            "sum(CAST(degree AS decimal(18)) * CAST(volume AS decimal(18)))"
        ),
    }
    proposal = nodes.selectExpr("node", "degree", "node AS community")
    modularities: list[Fraction] = []
    best_assignments = proposal
    with pinned(edges, "src") as edges_by_src:
        for sweep in itertools.count():
            assignments, metrics = materialize_measured(
                _propose_moves(edges_by_src, proposal, total_weight, sweep),
                **metric_exprs,
            )
            numerator = metrics["inside"] * total_weight - int(metrics["expected"])
            modularities.append(Fraction(numerator, total_weight**2))
            if modularities[-1] == max(modularities):
                drop_materialized(best_assignments)
                best_assignments = assignments
            gain_threshold = min_gain * abs(max(modularities))
            if sweep and modularities[-1] - modularities[-2] <= gain_threshold:
                return (
                    best_assignments,
                    max(modularities) - modularities[0] > gain_threshold,
                )
            proposal = assignments.selectExpr("node", "degree", "proposed AS community")


def _propose_moves(
    edges_by_src: SaltedSide, assignments: DataFrame, total_weight: int, sweep: int
) -> DataFrame:
    """Compute the ``proposed`` community for each node.

    Also return the ``volume`` (total degree) of the node's current community and, as ``inside``,
    the node's edge weight within that community.
    """
    volumes = assignments.groupBy("community").agg(F.sum("degree").alias("volume"))
    nodes_with_volume = skew_join(assignments, volumes, "community").withColumnRenamed(
        "node", "src"
    )
    candidates = (
        edges_by_src.join(nodes_with_volume)
        .groupBy("dst", "community", "volume")
        .agg(
            F.sum("weight").alias("inside"),
            F.expr("sum(if(src = dst, 0, weight)) AS pull"),
            F.expr("bool_or(src = dst) AS is_own"),
            F.max("dst_degree").alias("degree"),
        )
    )
    gain = f"pull - degree * double(volume - if(is_own, degree, 0)) / {total_weight}"
    # Two nodes moving simultaneously could just swap communities. Moves to a larger community are
    # always allowed; after the first sweep, so is a hash-selected half of the other moves.
    can_move = (
        f"best.size > own.size OR {sweep} > 0 AND xxhash64('sweep {sweep}', dst) > 0"
    )
    return (
        candidates.withColumn(
            "size", F.expr("struct(volume, xxhash64(community) AS tie_break)")
        )
        .groupBy("dst", "degree")
        .agg(
            F.expr(f"max(struct({gain}, is_own, size, community)) AS best"),
            F.expr("max(if(is_own, struct(community, size, inside), NULL)) AS own"),
        )
        .selectExpr(
            "dst AS node",
            "degree",
            "own.community",
            "own.size.volume",
            "own.inside",
            f"if({can_move}, best.community, own.community) AS proposed",
        )
    )
