"""Analyses that join friendships to reviews: activity, word of mouth, agreement, recommendations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.functions.time import to_epoch_seconds
from plaudit.graph.friends import (
    symmetrize_pairs,
    friend_counts,
    friend_pairs,
    orient_by_weight,
)
from plaudit.plans.ranking import join_top_ranked, rank_all, top_k_per_group
from plaudit.plans.skew import fan_out_join, skew_join
from plaudit.plans.workspace import leaves_one_table, materialize

_THIRTY_DAYS_SECONDS = 30 * 24 * 60 * 60

# A user is a hub if both their friend count and their like count exceed this threshold.
LIKES_HUB_SIZE = 32


def activity_by_friend_count(reviews: DataFrame, edges: DataFrame) -> DataFrame:
    """Aggregate users and their reviews by ``friend_band``.

    The band is the friend count rounded down to a power of two, or 0 for users without friends.
    """
    degrees = (
        edges.selectExpr("stack(2, src, dst, dst, src) AS (user_id, other)")
        .groupBy("user_id")
        .agg(F.expr("count(DISTINCT nullif(other, user_id)) AS n_friends"))
    )
    review_stats = reviews.groupBy("user_id").agg(
        F.count("*").alias("n_reviews"), F.expr("coalesce(sum(n_chars), 0) AS n_chars")
    )
    band_expr = "if(n_friends > 0, shiftleft(1L, length(bin(n_friends)) - 1), 0L) AS friend_band"
    return (
        degrees.join(review_stats, "user_id", "full")
        .where("user_id IS NOT NULL")
        .groupBy(F.expr(band_expr))
        .agg(
            F.count("*").alias("n_users"),
            F.count("n_reviews").alias("n_reviewers"),
            F.expr("coalesce(sum(n_reviews), 0) AS n_reviews"),
            F.expr("sum(n_chars) / sum(n_reviews) AS avg_chars"),
        )
    )


def find_shared_items(pairs: DataFrame, user_items: DataFrame) -> DataFrame:
    """Return one row per user pair and shared ``item``, with each user's ``value``.

    ``user_items`` has one row per ``user_id`` and ``item``. The values of the ``light`` and
    ``heavy`` users are returned as ``light_value`` and ``heavy_value``. Each pair is expanded only
    by the items of the user with fewer pairs and items, then joined to the other user's items.
    Both inputs are read twice.
    """
    occurrences = (
        symmetrize_pairs(pairs)
        .select("user_id")
        .unionByName(user_items.select("user_id"))
    )
    weights = materialize(
        occurrences.groupBy("user_id").agg(F.count("*").alias("weight"))
    )
    oriented_pairs = materialize(orient_by_weight(pairs, weights))

    def alias_items(side: str) -> DataFrame:
        return user_items.selectExpr(
            f"user_id AS {side}", "item", f"value AS {side}_value"
        )

    light_items = fan_out_join(alias_items("light"), oriented_pairs, "light")
    return skew_join(light_items, alias_items("heavy"), ["heavy", "item"])


@leaves_one_table
def word_of_mouth(reviews: DataFrame, edges: DataFrame) -> DataFrame:
    """Count each business's users who visited after a friend, overall and within 30 days.

    A visit is a user's earliest dated review of the business. Equal timestamps do not count.
    """
    visits = materialize(
        reviews.select(
            "user_id", "business_id", to_epoch_seconds(F.col("review_ts")).alias("time")
        )
        .dropna()
        .groupBy("user_id", F.col("business_id").alias("item"))
        .agg(F.min("time").alias("value"))
    )
    follower_counts = (
        find_shared_items(materialize(friend_pairs(edges)), visits)
        .where("light_value != heavy_value")
        .groupBy(
            "item", F.expr("if(light_value > heavy_value, light, heavy) AS follower")
        )
        .agg(F.expr("min(abs(light_value - heavy_value)) AS delay"))
        .groupBy("item")
        .agg(
            F.count("*").alias("n_after_friend"),
            F.expr(f"count_if(delay <= {_THIRTY_DAYS_SECONDS}) AS n_within_30_days"),
        )
    )
    reviewer_counts = visits.groupBy("item").agg(F.count("*").alias("n_reviewers"))
    counts = reviewer_counts.join(follower_counts, "item", "left").fillna(0)
    return counts.withColumnRenamed("item", "business_id")


def _drop_null_ids(scored: DataFrame) -> DataFrame:
    return scored.where("user_id IS NOT NULL AND business_id IS NOT NULL")


@leaves_one_table
def sentiment_agreement(scored: DataFrame, edges: DataFrame) -> DataFrame:
    """Compare the mean sentiments of each friend pair on the businesses both have reviewed."""
    user_sentiments = materialize(
        _drop_null_ids(scored)
        .groupBy("user_id", F.col("business_id").alias("item"))
        .agg(F.avg("sentiment").alias("value"))
    )
    return (
        find_shared_items(materialize(friend_pairs(edges)), user_sentiments)
        .groupBy("user_a", "user_b")
        .agg(
            F.count("*").alias("n_shared"),
            F.expr("count_if(sign(light_value) = sign(heavy_value)) AS n_agreeing"),
            F.expr("avg(abs(light_value - heavy_value)) AS avg_gap"),
        )
    )


@leaves_one_table
def liked_by_friends(
    scored: DataFrame, edges: DataFrame, k: int = 5, hub_size: int = LIKES_HUB_SIZE
) -> DataFrame:
    """Recommend to each user up to ``k`` businesses they have not reviewed that two or more friends like.

    A user likes a business if the total sentiment of their reviews of it is above 0. A hub's likes
    are never fanned out to all of the hub's friends:

    * Since two likes are required, the friend with the most likes (``prolific``) generates no
      candidates. Their likes are only looked up for the candidates from other friends.
    * Users with the same ``prolific`` friend and other hub friends form a ``circle``. Its hubs'
      likes are aggregated and ranked once, and each user is joined to only the top ``k`` plus the
      number of businesses they have reviewed.
    * All likes of the remaining friends become candidates, and the hub totals are joined to them.
    """
    user_sentiments = materialize(
        _drop_null_ids(scored)
        .groupBy("user_id", "business_id")
        .agg(F.sum("sentiment").alias("sentiment"))
    )
    likes = user_sentiments.where("sentiment > 0").withColumnRenamed(
        "user_id", "friend_id"
    )
    users, other_friends = _build_friend_circles(
        materialize(friend_pairs(edges)), likes, hub_size
    )
    like_aggs = F.count("sentiment").alias("n_friends"), F.sum("sentiment").alias(
        "sentiment"
    )
    prolific_likes = likes.withColumnRenamed("friend_id", "prolific").withColumn(
        "n_friends", F.lit(1)
    )
    rank_order = [F.desc("n_friends"), F.desc("sentiment"), "business_id"]

    hubs = (
        other_friends.where("is_hub")
        .select("circle", "prolific", "friend_id")
        .distinct()
    )
    circle_totals = materialize(
        fan_out_join(materialize(hubs), likes, "friend_id")
        .groupBy("circle", "prolific", "business_id")
        .agg(*like_aggs)
    )
    eligible = _add_tallies(circle_totals, prolific_likes, "prolific").where(
        "n_friends >= 2"
    )
    ranked = materialize(
        rank_all(eligible, rank_order, group=["circle"]).select(
            "circle", "rank", "business_id"
        )
    )
    circle_members = (
        users.where("circle IS NOT NULL")
        .join(user_sentiments.groupBy("user_id").count(), "user_id", "left")
        .withColumn("depth", F.coalesce("count", F.lit(0)) + k)
    )
    hub_candidates = join_top_ranked(circle_members, ranked, ["circle"])

    candidate_keys = ["user_id", "circle", "prolific", "business_id"]
    partial_totals = materialize(
        fan_out_join(other_friends.where("NOT is_hub"), likes, "friend_id")
        .select(*candidate_keys, "sentiment")
        .unionByName(hub_candidates.select(*candidate_keys), allowMissingColumns=True)
        .groupBy(*candidate_keys)
        .agg(*like_aggs)
    )
    candidates = (
        _add_tallies(
            _add_tallies(partial_totals, circle_totals, "circle"),
            prolific_likes,
            "prolific",
        )
        .where("n_friends >= 2")
        .join(user_sentiments, ["user_id", "business_id"], "left_anti")
    )
    return top_k_per_group(candidates, ["user_id"], k, rank_order).select(
        "user_id", "rank", "business_id", "n_friends", "sentiment"
    )


def _build_friend_circles(
    pairs: DataFrame, likes: DataFrame, hub_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return each user's ``prolific`` friend and ``circle``, and their other friends with likes.

    ``prolific`` is the friend with the most likes. ``circle`` is a 128-bit hash of that friend and
    the user's hub friends, or null if no other friend is a hub.
    """
    friend_stats = materialize(
        likes.groupBy("friend_id")
        .agg(F.count("*").alias("n_likes"))
        .join(
            friend_counts(pairs).withColumnRenamed("user_id", "friend_id"), "friend_id"
        )
        .selectExpr(
            "friend_id",
            "n_likes",
            f"least(n_likes, n_friends) > {hub_size:d} AS is_hub",
        )
    )
    links = materialize(skew_join(symmetrize_pairs(pairs), friend_stats, "friend_id"))
    hash_exprs = (
        f"bit_xor(xxhash64({seed}, friend_id)) FILTER (WHERE is_hub)" for seed in (1, 2)
    )
    users = materialize(
        links.groupBy("user_id")
        .agg(
            F.max(F.struct("n_likes", "friend_id", "is_hub")).alias("top"),
            F.count_if("is_hub").alias("n_hubs"),
            F.array(*map(F.expr, hash_exprs)).alias("hub_set"),
        )
        .selectExpr(
            "user_id",
            "top.friend_id AS prolific",
            """CASE WHEN n_hubs > int(top.is_hub)
                    THEN unhex(md5(concat(string(hub_set), top.friend_id))) END AS circle""",
        )
    )
    return users, materialize(
        skew_join(links, users, "user_id").where("friend_id != prolific")
    )


def _add_tallies(totals: DataFrame, increments: DataFrame, key: str) -> DataFrame:
    """Add ``n_friends`` and ``sentiment`` from ``increments``, joined on ``key`` and business."""
    metrics = ("n_friends", "sentiment")
    renamed = increments.selectExpr(
        key, "business_id", *(f"{name} AS more_{name}" for name in metrics)
    )
    sums = {
        name: F.expr(f"coalesce({name}, 0) + coalesce(more_{name}, 0)")
        for name in metrics
    }
    joined = skew_join(totals, renamed, [key, "business_id"], "left")
    return joined.withColumns(sums).select(*totals.columns)
