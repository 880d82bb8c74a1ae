"""Map user ids to integer node ids before a computation that shuffles them repeatedly."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from plaudit.graph.degrees import node_degrees
from plaudit.plans.ranking import rank_all
from plaudit.plans.skew import skew_join
from plaudit.plans.workspace import materialize


class IndexedGraph(NamedTuple):
    """A graph with integer node ids.

    ``users`` has the columns ``node``, ``user_id`` and ``degree`` (the out-degree).
    ``edges`` has the node ids ``src`` and ``dst``, and the ``degree`` of ``src``.
    """

    users: DataFrame
    edges: DataFrame


def index_users(edges: DataFrame) -> IndexedGraph:
    """Assign deterministic node ids, in user id order, to distinct (``src``, ``dst``) edges."""
    edges = materialize(edges)
    degrees = node_degrees(edges).selectExpr("node AS user_id", "out_degree AS degree")
    users = rank_all(degrees, ["user_id"]).withColumnRenamed("rank", "node")
    indexed = skew_join(edges, users.toDF("src_node", "src", "degree"), "src")
    indexed = skew_join(
        indexed, users.selectExpr("node AS dst_node", "user_id AS dst"), "dst"
    )
    return IndexedGraph(
        users, indexed.selectExpr("src_node AS src", "dst_node AS dst", "degree")
    )
