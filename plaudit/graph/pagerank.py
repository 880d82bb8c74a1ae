"""PageRank on the directed friendship graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.graph.numbering import index_users
from plaudit.plans import fixed_point


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute each user's PageRank ``score`` over distinct edges, within a relative ``tolerance``.

    Dangling nodes distribute their score uniformly, as random jumps do, so they only affect the
    scale. It is therefore enough to solve ``x = 1 + damping * inflow`` and normalise. A residual
    below ``e`` bounds every relative error by ``e`` before normalisation and by twice that after.
    """
    graph = index_users(edges.where("src != dst").select("src", "dst").distinct())
    nodes = graph.users.selectExpr(
        "node",
        "1D AS constant",
        f"{0.49 * tolerance}D AS tolerance",
        "1D AS importance",
    )
    terms = graph.edges.selectExpr(
        "dst AS node", "src AS source", f"{damping}D / degree AS weight"
    )
    raw_scores = fixed_point.solve_fixed_point(nodes, terms)
    score = F.col("value") / raw_scores.agg(F.sum("value")).scalar()
    return graph.users.join(raw_scores, "node").select("user_id", score.alias("score"))
