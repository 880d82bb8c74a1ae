"""Connected components and shortest paths. Both run to convergence, with no iteration limit."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.graph.chains import follow_chains
from plaudit.graph.friends import symmetrize_pairs, friend_pairs
from plaudit.plans.skew import SaltedSide, pinned, skew_join
from plaudit.plans.workspace import (
    drop_materialized,
    leaves_one_table,
    materialize,
    materialize_with_count,
    materialize_measured,
    union_materialized,
)

_STEPS_PER_CHECKPOINT = 3


def label_connected_components(edges: DataFrame) -> DataFrame:
    """Assign each non-null ``node`` a ``label`` that identifies its connected component.

    The graph is contracted until no edges remain: nodes merge if they have the same minimum hash
    within two hops. Even a chain shrinks by a constant factor in each pass, so the number of passes
    is logarithmic (Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local
    Contractions", 2018).
    """
    label_mappings = []
    remaining_edges = edges.select("src", "dst")
    for seed in itertools.count():
        label_mappings.append(materialize(_propagate_min_label(remaining_edges, seed)))
        contracted_edges, n_edges = materialize_with_count(
            _contract_edges(remaining_edges, label_mappings[-1])
        )
        drop_materialized(remaining_edges)
        remaining_edges = contracted_edges
        if not n_edges:
            break

    labels = label_mappings.pop()
    for mapping in reversed(label_mappings):
        labels = skew_join(
            mapping, labels.toDF("label", "merged"), "label", "left"
        ).selectExpr("node", "coalesce(merged, label) AS label")
    return labels


def _propagate_min_label(edges: DataFrame, seed: int) -> DataFrame:
    min_hash_label = F.expr(f"min_by(label, xxhash64('pass {seed}', label)) AS label")
    neighbours = edges.selectExpr("stack(2, src, dst, dst, src) AS (node, seen)")
    one_hop_labels = materialize(
        neighbours.selectExpr("node", "explode(array(node, seen)) AS label")
        .where("node IS NOT NULL AND label IS NOT NULL")
        .groupBy("node")
        .agg(min_hash_label)
    )
    neighbour_labels = skew_join(
        neighbours.where("node != seen"), one_hop_labels.toDF("seen", "label"), "seen"
    )
    return (
        one_hop_labels.unionByName(neighbour_labels.drop("seen"))
        .groupBy("node")
        .agg(min_hash_label)
    )


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    labelled_edges = edges
    for endpoint in ("src", "dst"):
        labelled_edges = skew_join(
            labelled_edges, labels.toDF(endpoint, f"{endpoint}_label"), endpoint
        )
    contracted_edges = labelled_edges.selectExpr("src_label AS src", "dst_label AS dst")
    return friend_pairs(contracted_edges).toDF("src", "dst")


@leaves_one_table
def components(edges: DataFrame) -> DataFrame:
    """Return each user's component id (its smallest member id) and component size."""
    labels = materialize(label_connected_components(edges))
    component_stats = labels.groupBy("label").agg(
        F.min("node").alias("component_id"), F.count("*").alias("component_size")
    )
    return skew_join(labels, component_stats, "label").selectExpr(
        "node AS user_id", "component_id", "component_size"
    )


@leaves_one_table
def hops_from(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Find each user's nearest ``user_id`` in ``sources`` and the shortest-path distance in hops.

    Ties are broken by the smallest source id. Every source and every user with a friend gets a row,
    with nulls if unreachable. Each chain is contracted to one edge weighted by its length, so the
    search only steps between junction nodes. Each job runs several relaxation steps, and only users
    whose route just improved propagate it.

    Each job shuffles only the users near the frontier. A user whose friends are all behind the
    frontier (the shortest newly improved route) cannot receive another candidate route, and stays
    in the checkpoint it was last written to (Korf et al., "Frontier Search", 2005).
    """
    routes = materialize(
        sources.selectExpr(
            "user_id AS node",
            "struct(0L AS hops, user_id AS source) AS route",
            "true AS is_new",
            "0L AS reach",
        )
    )
    contracted_edges = follow_chains(
        materialize(symmetrize_pairs(friend_pairs(edges)).toDF("src", "dst")), routes
    )
    frontier_hops = F.expr("min(route.hops) FILTER (WHERE is_new)")
    checkpoints = []
    with pinned(contracted_edges.where("dst IS NOT NULL"), "dst") as edges_by_dst:
        while True:
            for _ in range(_STEPS_PER_CHECKPOINT):
                routes = _extend_routes(routes, edges_by_dst)
            checkpoint, metrics = materialize_measured(routes, frontier=frontier_hops)
            checkpoints.append(checkpoint)
            if metrics["frontier"] is None:
                break
            routes = checkpoint.where(
                F.col("is_new") | (F.col("reach") >= metrics["frontier"])
            )
    return (
        union_materialized(checkpoints)
        .unionByName(
            contracted_edges.selectExpr("src AS node"), allowMissingColumns=True
        )
        .groupBy("node")
        .agg(F.min("route").alias("route"))
        .selectExpr(
            "node AS user_id",
            "int(route.hops) AS hops",
            "route.source AS nearest_source",
        )
    )


def _extend_routes(routes: DataFrame, edges_by_dst: SaltedSide) -> DataFrame:
    """Run one edge relaxation step and return each node's best ``route``.

    ``reach`` is the largest hop count that the node has propagated to a neighbour.
    """
    frontier_edges = edges_by_dst.join(
        routes.where("is_new").selectExpr("node AS dst", "route")
    )
    candidate_routes = frontier_edges.selectExpr(
        """stack(2, src, struct(route.hops + length AS hops, route.source), true, 0L,
                    dst, route, false, route.hops + length)"""
    )
    # The next step's join would add this null filter to only one branch of the plan. Applying it
    # here lets both branches reuse the same shuffle.
    return (
        routes.withColumn("is_new", F.lit(False))
        .union(candidate_routes)
        .where("node IS NOT NULL")
        .groupBy("node")
        .agg(
            F.min(F.struct("route", "is_new")).alias("best"),
            F.max("reach").alias("reach"),
        )
        .select("node", "best.*", "reach")
    )
