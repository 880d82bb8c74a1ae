"""Business sentiment adjusted for per-user bias."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.plans import fixed_point
from plaudit.plans.skew import skew_join
from plaudit.plans.workspace import (
    leaves_one_table,
    materialize,
    materialize_with_count,
    materialize_measured,
)

# A user and a business are tightly coupled if their shared reviews exceed this fraction of each
# one's ``mass`` (review count plus penalty).
_TIGHT_COUPLING_THRESHOLD = 0.8


@leaves_one_table
def adjusted_sentiment(
    scored: DataFrame, penalty: float = 5, tolerance: float = 0.01
) -> DataFrame:
    """Return the raw and bias-adjusted mean sentiment of each business.

    A review is modelled as the global mean plus a user bias and a business bias, fitted by least
    squares with an L2 ``penalty`` on the biases. At the optimum each bias is the regularized mean
    of its reviews' residuals, which gives a linear system.
    ``adjusted_sentiment`` is within ``tolerance`` of the global mean plus the exact business bias.
    """
    pair_totals, metrics = materialize_measured(
        scored.where("user_id IS NOT NULL AND business_id IS NOT NULL")
        .groupBy("user_id", "business_id")
        .agg(F.count("*").alias("n"), F.sum("sentiment").alias("total")),
        mean=F.expr("coalesce(sum(total) / sum(n), 0D)"),
    )
    global_mean = f"{metrics['mean']!r}D"
    unpivot_expr = "stack(2, true, user_id, false, business_id) AS (is_user, id)"
    entities = materialize(
        pair_totals.selectExpr(unpivot_expr, "n", "total")
        .groupBy("is_user", "id")
        .agg(F.sum("n").alias("n_reviews"), F.sum("total").alias("total"))
        .selectExpr(
            "*",
            f"n_reviews + {penalty}D AS mass",
            "monotonically_increasing_id() AS node",
        )
    )
    nodes = entities.selectExpr(
        "node",
        f"(total - n_reviews * {global_mean}) / mass AS constant",
        "mass AS importance",
    )
    nodes, terms = _decouple_tight_pairs(
        nodes, materialize(_compute_coupling_terms(pair_totals, entities))
    )
    biases = fixed_point.solve_fixed_point(
        _with_tolerances(nodes, terms, tolerance), terms
    )
    return (
        entities.where("NOT is_user")
        .join(biases, "node")
        .selectExpr(
            "id AS business_id",
            "n_reviews",
            "total / n_reviews AS avg_sentiment",
            f"{global_mean} + value AS adjusted_sentiment",
        )
    )


def _compute_coupling_terms(pair_totals: DataFrame, entities: DataFrame) -> DataFrame:
    """Compute the coefficients linking the biases of each user-business pair in both directions."""
    for role, role_filter in (("user", "is_user"), ("business", "NOT is_user")):
        role_nodes = entities.where(role_filter).selectExpr(
            f"id AS {role}_id", f"struct(node, mass) AS {role}_party"
        )
        pair_totals = skew_join(pair_totals, role_nodes, f"{role}_id")
    return pair_totals.selectExpr(
        "n",
        "stack(2, user_party, business_party, business_party, user_party) AS (own, other)",
    ).selectExpr("own.node", "other.node AS source", "-n / own.mass AS weight")


def _decouple_tight_pairs(
    nodes: DataFrame, terms: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return an equivalent system with each tightly coupled pair decoupled by substitution.

    With many duplicate reviews, one user and one business can account for nearly all of each
    other's reviews. Without decoupling, the solver would need about as many iterations as there are
    duplicates to attribute the sentiment between the two.
    """
    strong_edges = terms.where(f"weight < -{_TIGHT_COUPLING_THRESHOLD}").toDF(
        "node", "partner", "pull"
    )
    tight_pairs, n_tight_pairs = materialize_with_count(
        strong_edges.join(
            strong_edges.toDF("partner", "node", "pull_back"), ["node", "partner"]
        )
        .join(
            nodes.selectExpr("node AS partner", "constant AS partner_constant"),
            "partner",
        )
        .withColumn("gain", F.expr("1 / (1 - pull * pull_back)"))
    )
    if not n_tight_pairs:
        return nodes, terms
    decoupled_nodes = nodes.join(tight_pairs, "node", "left").selectExpr(
        "node",
        "coalesce((constant + pull * partner_constant) * gain, constant) AS constant",
        "importance / coalesce(gain, 1) AS importance",
    )
    direct_terms = (
        skew_join(terms, tight_pairs, "node", "left")
        .where("NOT source <=> partner")
        .selectExpr("node", "source", "weight * coalesce(gain, 1) AS weight")
    )
    substituted_terms = (
        skew_join(terms.withColumnRenamed("node", "partner"), tight_pairs, "partner")
        .where("source != node")
        .selectExpr("node", "source", "weight * pull * gain AS weight")
    )
    return decoupled_nodes, materialize(direct_terms.union(substituted_terms))


def _with_tolerances(nodes: DataFrame, terms: DataFrame, tolerance: float) -> DataFrame:
    """Add a per-node residual tolerance that bounds the error of every bias by ``tolerance``.

    The ``kept`` column is the contraction factor: over two iterations, an error shrinks to at most
    that fraction of its size. A residual of ``tolerance * (1 - kept) / 2`` is therefore safe.
    """
    abs_weight_sums = (
        terms.groupBy("node")
        .agg(F.expr("sum(abs(weight))"))
        .toDF("source", "passed_on")
    )
    contraction_factors = (
        skew_join(terms, abs_weight_sums, "source")
        .groupBy("node")
        .agg(F.expr("sum(abs(weight) * passed_on) AS kept"))
    )
    tolerance_expr = f"{tolerance}D * (1 - coalesce(kept, 0)) / 2 AS tolerance"
    return nodes.join(contraction_factors, "node", "left").selectExpr(
        *nodes.columns, tolerance_expr
    )
