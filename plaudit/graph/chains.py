"""Contraction of degree-2 chains, so that searches and cascades need not traverse each node."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.plans.skew import skew_join
from plaudit.plans.workspace import (
    drop_materialized,
    leaves_one_table,
    materialize,
    materialize_measured,
)


@leaves_one_table
def follow_chains(links: DataFrame, stops: DataFrame | None = None) -> DataFrame:
    """Extend each edge (``src``, ``dst``) to the first node that is not interior to a chain.

    A node is interior if it has degree 2 and is not listed in the ``node`` column of ``stops``.
    ``links`` must contain both directions of each edge. The result has ``src``, the node reached as
    ``dst``, and the path ``length``. On a cycle of only interior nodes, ``dst`` is null.

    Uses pointer jumping: each iteration doubles the length of the unfinished walks, so the number
    of iterations is logarithmic.
    """
    interior_nodes = (
        links.groupBy(F.col("src").alias("node")).count().where("count = 2")
    )
    if stops is not None:
        interior_nodes = interior_nodes.join(stops, "node", "left_anti")
    interior_nodes = materialize(
        interior_nodes.selectExpr("node AS dst", "true AS is_open")
    )
    n_open = F.count_if("is_open")
    initial_walks, metrics = materialize_measured(
        skew_join(links, interior_nodes, "dst", "left").selectExpr(
            "src",
            "dst AS second",
            "src AS last_but_one",
            "dst",
            "1L AS length",
            "is_open <=> true AS is_open",
        ),
        n_open=n_open,
    )
    if not metrics["n_open"]:
        return initial_walks.select("src", "dst", "length")

    interior_sources = interior_nodes.selectExpr("dst AS src", "true AS is_inner")
    flagged_walks = skew_join(initial_walks, interior_sources, "src", "left")
    in_chain = F.expr("is_open OR is_inner <=> true")
    walks = materialize(flagged_walks.where(in_chain).select(*initial_walks.columns))
    previous_n_open = None
    # Each iteration completes a walk in every chain that has an endpoint, so an unchanged count
    # means that only cycles remain.
    while metrics["n_open"] not in (0, previous_n_open):
        previous_walks = walks
        previous_n_open = metrics["n_open"]
        walks, metrics = materialize_measured(
            _double_walks(previous_walks), n_open=n_open
        )
        drop_materialized(previous_walks)
    direct_edges = flagged_walks.where(~in_chain).select("src", "dst", "length")
    return direct_edges.union(
        walks.selectExpr("src", "if(is_open, NULL, dst)", "length")
    )


def _double_walks(walks: DataFrame) -> DataFrame:
    """Extend each open walk with the walk that starts at its last node and does not backtrack."""
    join_condition = F.expr(
        "onward.src = walk.dst AND onward.second != walk.last_but_one"
    )
    extended_walks = (
        walks.where("is_open")
        .alias("walk")
        .join(walks.alias("onward"), join_condition)
        .selectExpr(
            "walk.src",
            "walk.second",
            "onward.last_but_one",
            "onward.dst",
            "walk.length + onward.length",
            "onward.is_open",
        )
    )
    return walks.where("NOT is_open").union(extended_walks)
