"""Degree statistics.

Duplicate edges are counted, a self-loop adds to both in-degree and out-degree, and null is treated
as a node.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.plans.histogram import median, value_at_position, with_running_counts
from plaudit.plans.ranking import top_k


def edge_endpoints(edges: DataFrame) -> DataFrame:
    """Return two rows per edge, one per endpoint ``node``, flagged ``is_out`` or ``is_in``."""
    return edges.selectExpr("stack(2, src, 1, 0, dst, 0, 1) AS (node, is_out, is_in)")


def node_degrees(edges: DataFrame) -> DataFrame:
    """Return ``out_degree`` and ``in_degree`` per ``node``, including zeros. Supports streaming."""
    return (
        edge_endpoints(edges)
        .groupBy("node")
        .agg(F.sum("is_out").alias("out_degree"), F.sum("is_in").alias("in_degree"))
    )


def top_degree(degrees: DataFrame, direction: str, k: int = 10) -> DataFrame:
    """Return the ``k`` nodes with the highest degree in ``direction`` (``in`` or ``out``)."""
    nodes = degrees.select("node", "in_degree", "out_degree")
    return top_k(nodes, k, [F.desc(f"{direction}_degree"), "node"])


def top_degree_nodes(degrees: DataFrame, k: int = 10) -> DataFrame:
    """Return ``top_degree`` for both directions. Both rankings reuse one shuffle of the edges."""
    incoming, outgoing = (
        top_degree(degrees, direction, k).select(
            F.lit(direction).alias("direction"), "*"
        )
        for direction in ("in", "out")
    )
    return incoming.unionByName(outgoing)


def mean_degree(degrees: DataFrame) -> DataFrame:
    """Return one row with the node count and the mean degree in each direction."""
    return degrees.selectExpr(
        "count(*) AS n_nodes",
        "avg(out_degree) AS mean_out",
        "avg(in_degree) AS mean_in",
    )


def _cumulative_degree_histogram(degrees: DataFrame) -> DataFrame:
    histogram = (
        degrees.selectExpr(
            "stack(2, 'in', in_degree, 'out', out_degree) AS (direction, degree)"
        )
        .groupBy("direction", "degree")
        .agg(F.count("*").alias("n_nodes"))
    )
    return with_running_counts(histogram, ["direction"], "degree", "n_nodes")


def degree_histogram(degrees: DataFrame) -> DataFrame:
    """Return the node count and cumulative node count for each direction and degree."""
    return _cumulative_degree_histogram(degrees).selectExpr(
        "direction", "degree", "n_nodes", "n_up_to AS n_nodes_up_to"
    )


def degree_mean_median(degrees: DataFrame) -> DataFrame:
    """Return the mean and exact median degree per direction, or nulls for a graph without edges.

    ``report_median`` follows the statistics report's definition. With sorted degrees d[1..n] and
    m = n div 2, it is the mean of d[m] and d[m+1] if the number of *edges* is even, otherwise d[m].
    """
    statistics = (
        _cumulative_degree_histogram(degrees)
        .groupBy("direction")
        .agg(
            F.sum("n_nodes").alias("n_nodes"),
            F.expr("sum(degree * n_nodes) AS n_edges"),
            median("degree").alias("median_degree"),
            value_at_position("degree", "n_total div 2").alias("lower"),
            value_at_position("degree", "n_total div 2 + 1").alias("upper"),
        )
    )
    directions = degrees.sparkSession.sql(
        "SELECT explode(array('in', 'out')) AS direction"
    )
    return directions.join(statistics, "direction", "left").selectExpr(
        "direction",
        "coalesce(n_nodes, 0) AS n_nodes",
        "n_edges / n_nodes AS mean_degree",
        "median_degree",
        "if(n_edges % 2 = 0, (lower + upper) / 2, lower) AS report_median",
    )
