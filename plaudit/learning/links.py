"""Link prediction on the friendship graph.

Users belong to *groups*: one per friend, one per reviewed business, and a global group of all
users. A logistic regression scores a pair of users from their shared group counts and friend
counts. The score is non-decreasing in the shared counts, so each user's top candidates can be
found exactly without enumerating all pairs in any group.
"""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plaudit.graph.friends import symmetrize_pairs, friend_counts, friend_pairs
from plaudit.graph.social import find_shared_items
from plaudit.learning.evaluation import EvaluationResult, leaves_only_its_rows
from plaudit.plans.overlap import find_overlap_candidates
from plaudit.plans.ranking import rank_all, top_k_per_group
from plaudit.plans.skew import skew_join
from plaudit.plans.workspace import (
    leaves_one_table,
    materialize,
    materialize_with_count,
    materialize_measured,
    short_lived_tables,
)

_PAIR_KEY = ["user_a", "user_b"]
_RAW_FEATURE_COLUMNS = ("n_mutual", "n_shared_businesses", "n_friends_a", "n_friends_b")
_FEATURE_EXPRS = (
    "log1p(n_mutual)",
    "log1p(n_shared_businesses)",
    "ln(n_friends_a) + ln(n_friends_b)",
)
_WEIGHT_LOWER_BOUNDS = (0.0, 0.0, -math.inf)
_LONGEST_LINE_IN_A_TASK = 10_000


@leaves_only_its_rows
def predict_friendships(
    edges: DataFrame,
    delivered_edges: DataFrame,
    reviews: DataFrame,
    k: int = 5,
    max_examples: int = 1_000_000,
    hub_size: int | None = None,
) -> EvaluationResult:
    """Predict the top ``k`` new friends of every user with a friend, flagging ``became_friends``.

    The model is trained on which pairs absent from ``edges`` were linked in the first half of the
    time range of ``delivered_edges``, using at most about ``max_examples`` pairs per class. It then
    predicts from all friendships up to that point. The second half is held out for evaluation:
    ``recall`` is the fraction of its new friendships that were predicted. ``hub_size`` only affects
    the query plan, not the result.
    """
    base_pairs = materialize(friend_pairs(edges))
    new_pairs = materialize(
        _split_pairs_by_time(delivered_edges).join(base_pairs, _PAIR_KEY, "left_anti")
    )
    train_pairs, test_pairs = (
        new_pairs.where(f"is_early = {flag}").select(*_PAIR_KEY)
        for flag in (True, False)
    )
    visits = materialize(reviews.select("user_id", "business_id").dropna().distinct())

    with short_lived_tables():
        intercept, weights = _fit_link_model(
            _build_training_examples(base_pairs, train_pairs, visits, max_examples)
        )
    predictions = _predict_top_links(
        base_pairs.union(train_pairs), visits, intercept, weights, k, hub_size
    )

    ground_truth = symmetrize_pairs(test_pairs).selectExpr(
        "user_id", "friend_id AS candidate_id", "true AS hit"
    )
    evaluated = predictions.join(
        ground_truth, ["user_id", "candidate_id"], "left"
    ).selectExpr(*predictions.columns, "hit IS NOT NULL AS became_friends")
    n_test = test_pairs.count()
    hits = evaluated.where("became_friends").selectExpr(
        "user_id AS src", "candidate_id AS dst"
    )
    n_found = friend_pairs(hits).count()
    recall = n_found / n_test if n_test else None
    return EvaluationResult(
        evaluated, {"n_later_links": n_test, "n_found": n_found, "recall": recall}
    )


def _split_pairs_by_time(delivered_edges: DataFrame) -> DataFrame:
    """Return distinct pairs, flagged ``is_early`` if first seen by the time range's midpoint."""
    midpoint_expr = "min(delivered_at) + (max(delivered_at) - min(delivered_at)) / 2"
    return (
        delivered_edges.where("src != dst")
        .groupBy(
            F.least("src", "dst").alias("user_a"),
            F.greatest("src", "dst").alias("user_b"),
        )
        .agg(F.min("delivered_at").alias("added_at"))
        .withColumn(
            "is_early",
            F.col("added_at") <= delivered_edges.selectExpr(midpoint_expr).scalar(),
        )
    )


def _build_sampling_groups(
    pairs: DataFrame, users: DataFrame, visits: DataFrame
) -> DataFrame:
    """Return each user's groups as ``via``, prefixed f (friend), b (business) or w (global)."""
    friend_groups = symmetrize_pairs(pairs).selectExpr(
        "user_id", "concat('f', friend_id) AS via"
    )
    business_groups = skew_join(visits, users, "user_id", "left_semi")
    return friend_groups.union(
        business_groups.selectExpr("user_id", "concat('b', business_id)")
    ).union(users.selectExpr("user_id", "'w'"))


def _build_training_examples(
    pairs: DataFrame, new_pairs: DataFrame, visits: DataFrame, max_examples: int
) -> DataFrame:
    """Aggregate unlinked pairs by features and ``label``; ``weight`` estimates the pair count.

    Negatives are sampled by ordering each group randomly and pairing adjacent users. Inverse
    probability weighting makes the sample represent all pairs, including those that share only a
    hub.
    """
    users = materialize(friend_counts(pairs))
    memberships = materialize(_build_sampling_groups(pairs, users, visits))
    sampled_pairs = (
        _pair_random_neighbours(memberships)
        .withColumn("user_a", F.least("user_id", "next_id"))
        .withColumn("user_b", F.greatest("user_id", "next_id"))
        .groupBy(*_PAIR_KEY)
        .agg((F.sum("count") / 2).alias("weight"))
        .join(pairs.union(new_pairs), _PAIR_KEY, "left_anti")
    )
    negatives = _downsample_pairs(
        sampled_pairs.selectExpr("*", "0D AS label"), max_examples
    )
    positives = _downsample_pairs(
        new_pairs.selectExpr("*", "1D AS weight", "1D AS label"), max_examples
    )
    examples = negatives.union(positives)
    for side in "ab":
        examples = skew_join(
            examples, users.toDF(f"user_{side}", f"n_friends_{side}"), f"user_{side}"
        )
    examples = materialize(examples)

    # A negative pair can be sampled from every group it shares, so average its weight over them.
    weight_expr = (
        "sum(weight / if(label = 0, n_mutual + n_shared_businesses + 1, 1)) AS weight"
    )
    return (
        find_shared_items(
            examples, memberships.selectExpr("user_id", "via AS item", "true AS value")
        )
        .groupBy(*examples.columns)
        .agg(
            F.count_if(F.col("item").startswith("f")).alias("n_mutual"),
            F.count_if(F.col("item").startswith("b")).alias("n_shared_businesses"),
        )
        .groupBy(*_RAW_FEATURE_COLUMNS, "label")
        .agg(F.expr(weight_expr))
    )


def _pair_random_neighbours(memberships: DataFrame) -> DataFrame:
    """Pair each user with the ``next_id`` in a group's random order; ``count`` is the group size.

    Most groups fit in one window partition. Oversized ones are ranked by range and self-joined.
    """
    random_order = [F.xxhash64("via", "user_id"), "user_id"]
    large_groups, n_large_groups = materialize_with_count(
        memberships.groupBy("via").count().where(f"count > {_LONGEST_LINE_IN_A_TASK}")
    )
    group_window = Window.partitionBy("via")
    neighbours = (
        skew_join(memberships, large_groups, "via", "left_anti")
        .select(
            "user_id",
            F.lead("user_id")
            .over(group_window.orderBy(*random_order))
            .alias("next_id"),
            F.count("*").over(group_window).alias("count"),
        )
        .where("next_id IS NOT NULL")
    )
    if not n_large_groups:
        return neighbours
    ranked = materialize(
        rank_all(
            skew_join(memberships, large_groups, "via"), random_order, group=["via"]
        )
    )
    successors = ranked.selectExpr("via", "rank - 1 AS rank", "user_id AS next_id")
    return neighbours.union(
        ranked.join(successors, ["via", "rank"]).select(*neighbours.columns)
    )


def _downsample_pairs(pairs: DataFrame, max_examples: int) -> DataFrame:
    """Hash-sample at most about ``max_examples`` pairs, scaling up ``weight`` to compensate."""
    pairs, n_pairs = materialize_with_count(pairs)
    n_buckets = max(1, math.ceil(n_pairs / max_examples))
    sample = pairs.where(F.pmod(F.xxhash64(*_PAIR_KEY), F.lit(n_buckets)) == 0)
    return sample.withColumn("weight", F.col("weight") * n_buckets)


def _fit_link_model(examples: DataFrame) -> tuple[float, list[float]]:
    """Fit the logistic regression and return its intercept and weights.

    If either class is missing, fall back to equal weights for mutual friends and shared businesses.
    """
    examples, class_totals = materialize_measured(
        examples,
        yes=F.expr("sum(weight * label)"),
        no=F.expr("sum(weight * (1 - label))"),
    )
    if not (class_totals["yes"] and class_totals["no"]):
        return -math.log1p(class_totals["no"] or 0), [1.0, 1.0, 0.0]
    # Positives are very rare, so fit on balanced classes and add the prior log-odds afterwards.
    balanced = examples.select(
        "label",
        F.expr(
            f"weight / if(label = 1, {class_totals['yes']!r}D, {class_totals['no']!r}D) AS weight"
        ),
        array_to_vector(F.array(*map(F.expr, _FEATURE_EXPRS))).alias("features"),
    )
    lower_bounds = Matrices.dense(1, len(_FEATURE_EXPRS), _WEIGHT_LOWER_BOUNDS)
    model = LogisticRegression(
        weightCol="weight",
        regParam=1e-3,
        maxIter=40,
        lowerBoundsOnCoefficients=lower_bounds,
    ).fit(balanced)
    intercept = model.intercept + math.log(class_totals["yes"] / class_totals["no"])
    # Round for reproducibility: the trailing digits depend on the summation order.
    return round(intercept, 2), [
        round(float(weight), 2) for weight in model.coefficients
    ]


@leaves_one_table
def _predict_top_links(
    pairs: DataFrame,
    visits: DataFrame,
    intercept: float,
    weights: list[float],
    k: int,
    hub_size: int | None,
) -> DataFrame:
    # Assign user indices in descending order of model score, all other features being equal.
    tiebreak_order = [F.col("n_friends") * -weights[-1], "user_id"]
    users = rank_all(friend_counts(pairs), tiebreak_order).withColumnRenamed(
        "rank", "item"
    )
    memberships = _build_sampling_groups(pairs, users, visits).where("via != 'w'")
    links = materialize(
        skew_join(memberships, users, "user_id").selectExpr(
            "item", "via", "startswith(via, 'f') AS is_marked"
        )
    )
    friend_lookup = users.selectExpr("concat('f', user_id) AS via", "item AS other")
    existing_pairs = materialize(
        skew_join(links.where("is_marked"), friend_lookup, "via").drop("via")
    )
    # All users share the global group, so candidates need no other group in common.
    candidates = materialize(
        find_overlap_candidates(
            links, 0, ["item"], k, hub_size, existing_pairs
        ).selectExpr(
            "item",
            "other",
            "n_marked AS n_mutual",
            "n_shared - n_marked AS n_shared_businesses",
        )
    )
    candidates = skew_join(
        candidates, users.toDF("other", "friend_id", "n_friends_b"), "other"
    )
    candidates = candidates.join(users.toDF("item", "user_id", "n_friends_a"), "item")

    terms = (
        weight * F.expr(feature)
        for weight, feature in zip(weights, _FEATURE_EXPRS, strict=True)
    )
    scored = candidates.withColumn(
        "p_friends", 1 / (1 + F.exp(-sum(terms, F.lit(intercept))))
    )
    score_columns = ("p_friends", "n_mutual", "n_shared_businesses")
    top_candidates = top_k_per_group(
        scored, ["item"], k, [*map(F.desc, score_columns), "other"]
    )
    return top_candidates.selectExpr(
        "user_id", "rank", "friend_id AS candidate_id", *score_columns
    )
