"""Business recommendations from review history.

Users who visit the same businesses are clustered, using every visit. A user's score for a business
is its share of their cluster's visits, smoothed towards its share of all visits. Every business
therefore has a score, and the recommendations are the exact top k, computed without building the
user-by-business matrix or the pairs within a user's history.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.learning.evaluation import EvaluationResult, leaves_only_its_rows
from plaudit.plans.ranking import join_top_ranked, rank_all, top_k_per_group
from plaudit.plans.skew import SaltedSide, skew_join
from plaudit.plans.workspace import (
    drop_materialized,
    leaves_one_table,
    materialize,
    materialize_measured,
)

_PAIR_KEY = ["user_id", "business_id"]

_LABEL_PROPAGATION_ITERATIONS = 4

# Modularity resolution: only visits above this multiple of the count expected from a cluster's
# size count in its favour.
_RESOLUTION = 3

# Pseudo-count for smoothing each cluster towards the global visit distribution.
_PRIOR_VISITS = 50


@leaves_only_its_rows
def recommend_businesses(
    reviews: DataFrame, cutoff_year: int = 2023, k: int = 10
) -> EvaluationResult:
    """Recommend ``k`` unvisited businesses to each user with a review before ``cutoff_year``.

    Only reviews before the cutoff are used for training. The metrics count how many visits from the
    cutoff onwards appear in the recommendations, and how many appear in a popularity baseline.
    """
    is_past = (F.year(F.min("review_ts")) < cutoff_year).alias("is_past")
    visits, stats = materialize_measured(
        reviews.select(*_PAIR_KEY, "review_ts")
        .dropna()
        .groupBy(*_PAIR_KEY)
        .agg(is_past),
        n_past=F.count_if("is_past"),
    )
    history = visits.where("is_past").select(*_PAIR_KEY)
    n_visits = max(stats["n_past"], 1)
    visit_shares = history.groupBy("business_id").agg(
        (F.count("*") / n_visits).alias("share")
    )
    popularity = rank_all(visit_shares, [F.desc("share"), "business_id"])
    users = _cluster_users(history, n_visits)

    # Fetch n_visits + k candidates, since all of a user's visited businesses may rank at the top.
    users_with_depth = users.withColumn("depth", F.col("n_visits") + k)
    popular_candidates = join_top_ranked(users_with_depth, popularity, []).selectExpr(
        *_PAIR_KEY, "group_visits", "share AS score"
    )
    baseline = materialize(_top_k_unvisited(popular_candidates, history, k))

    # Of the businesses that the cluster has not visited, only the most popular can reach the top k.
    prior_candidates = baseline.selectExpr(
        *_PAIR_KEY, "group_visits", f"{_PRIOR_VISITS} * score AS weight"
    )
    cluster_candidates = join_top_ranked(
        users_with_depth,
        _rank_businesses_by_group(history, users, popularity),
        ["label"],
    )
    scores = (
        cluster_candidates.select(*prior_candidates.columns)
        .union(prior_candidates)
        .groupBy(*_PAIR_KEY)
        .agg(F.expr(f"max(weight / (group_visits + {_PRIOR_VISITS})) AS score"))
    )
    recommendations = materialize(
        _top_k_unvisited(scores, history, k).select(
            "user_id", "rank", "business_id", "score"
        )
    )

    targets = skew_join(visits.where("NOT is_past"), users, "user_id", "left_semi")
    targets = skew_join(targets, popularity, "business_id", "left_semi")
    return EvaluationResult(
        recommendations,
        _count_hits(targets, model_hits=recommendations, most_reviewed_hits=baseline),
    )


@leaves_one_table
def _cluster_users(history: DataFrame, n_visits: int) -> DataFrame:
    """Return each user's ``n_visits``, cluster ``label`` and the cluster's ``group_visits``.

    Uses label propagation: users and businesses alternately adopt the label that is most
    over-represented among their visits (Barber and Clark, "Detecting Network Communities by
    Propagating Labels under Constraints", 2009). This keeps a universally visited business from
    merging all clusters. Stops early when the users' votes are unchanged between iterations, since
    no label can change after that.
    """
    salted_edges = {}
    for src_key, dst_key in (_PAIR_KEY, _PAIR_KEY[::-1]):
        degrees = history.groupBy(dst_key).agg(F.count("*").alias("n_visits"))
        salted_edges[dst_key] = SaltedSide(
            materialize(skew_join(history, degrees, dst_key)), src_key
        )

    labels = (
        history.select("business_id")
        .distinct()
        .withColumn("label", F.xxhash64("business_id"))
    )
    votes, digests = labels, {}
    for dst_key in (_PAIR_KEY * _LABEL_PROPAGATION_ITERATIONS)[:-1]:
        previous_votes = votes
        votes, stats = materialize_measured(
            salted_edges[dst_key]
            .join(labels)
            .groupBy(dst_key, "n_visits", "label")
            .count(),
            digest=F.bit_xor(F.xxhash64(dst_key, "label", "count")),
        )
        drop_materialized(previous_votes)
        label_sizes = votes.groupBy("label").agg(F.sum("count").alias("group_visits"))
        # Round so that near ties go to the larger cluster, which makes clusters grow faster.
        excess = F.expr(
            f"rint(count - {_RESOLUTION} * n_visits * (group_visits / {n_visits}))"
        )
        order = [excess.desc(), F.desc("group_visits"), "label"]
        best_labels = top_k_per_group(
            skew_join(votes, label_sizes, "label"), [dst_key], 1, order
        )
        if dst_key == "user_id" and stats == digests.get(dst_key):
            break
        labels, digests[dst_key] = best_labels.select(dst_key, "label"), stats

    users = materialize(best_labels.select("user_id", "n_visits", "label"))
    cluster_sizes = users.groupBy("label").agg(F.sum("n_visits").alias("group_visits"))
    return skew_join(users, cluster_sizes, "label")


def _rank_businesses_by_group(
    history: DataFrame, users: DataFrame, popularity: DataFrame
) -> DataFrame:
    """Rank each cluster's visited businesses by ``weight``, their smoothed visit count."""
    visits = skew_join(history, users, "user_id")
    counts = materialize(visits.groupBy("label", "business_id").count())
    weights = skew_join(counts, popularity, "business_id").selectExpr(
        "label", "business_id", f"count + {_PRIOR_VISITS} * share AS weight"
    )
    return materialize(
        rank_all(weights, [F.desc("weight"), "business_id"], group=["label"])
    )


def _top_k_unvisited(scores: DataFrame, history: DataFrame, k: int) -> DataFrame:
    unvisited = scores.join(history, _PAIR_KEY, "left_anti")
    return top_k_per_group(unvisited, ["user_id"], k, [F.desc("score"), "business_id"])


def _count_hits(targets: DataFrame, **recommendation_sets: DataFrame) -> dict[str, int]:
    """Count the targets, and how many of them appear in each named set of recommendations."""
    for name, recommendations in recommendation_sets.items():
        targets = targets.join(
            recommendations.selectExpr(*_PAIR_KEY, f"rank AS {name}"), _PAIR_KEY, "left"
        )
    hit_counts = (F.count(name).alias(name) for name in recommendation_sets)
    return targets.agg(F.count("*").alias("n_targets"), *hit_counts).first().asDict()
