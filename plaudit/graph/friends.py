"""Friend pairs, per-user neighbourhood metrics and friend suggestions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.functions.sketches import estimate_distinct_count
from plaudit.plans.overlap import find_overlap_candidates
from plaudit.plans.ranking import top_k_per_group
from plaudit.plans.skew import skew_join
from plaudit.plans.workspace import leaves_one_table, materialize


def friend_pairs(edges: DataFrame) -> DataFrame:
    """Return deduplicated, undirected friend pairs with ``user_a`` < ``user_b``."""
    ordered_ids = ("least(src, dst) AS user_a", "greatest(src, dst) AS user_b")
    return edges.where("src != dst").selectExpr(*ordered_ids).distinct()


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Expand each pair into two (``user_id``, ``friend_id``) rows, one per direction."""
    return pairs.selectExpr(
        "stack(2, user_a, user_b, user_b, user_a) AS (user_id, friend_id)"
    )


def friend_counts(pairs: DataFrame) -> DataFrame:
    """Return ``n_friends`` for each ``user_id`` with at least one friend."""
    return (
        symmetrize_pairs(pairs).groupBy("user_id").agg(F.count("*").alias("n_friends"))
    )


def orient_by_weight(pairs: DataFrame, weights: DataFrame) -> DataFrame:
    """Add each pair's lower-``weight`` user as ``light`` and the other user as ``heavy``.

    Ties are broken by id. Traversing from the ``light`` endpoint avoids scanning a hub's
    neighbourhood. Pairs with a user missing from ``weights`` are dropped.
    """
    weighted_pairs = pairs
    for suffix in ("a", "b"):
        user_weights = weights.selectExpr(
            f"user_id AS user_{suffix}", f"weight AS weight_{suffix}"
        )
        weighted_pairs = skew_join(weighted_pairs, user_weights, f"user_{suffix}")
    return weighted_pairs.selectExpr(
        *pairs.columns,
        "if(weight_a <= weight_b, user_a, user_b) AS light",
        "if(weight_a <= weight_b, user_b, user_a) AS heavy",
    )


def reciprocity(edges: DataFrame) -> DataFrame:
    """Count each user's mutual, outgoing-only and incoming-only friendships."""
    pair_directions = (
        edges.where("src != dst")
        .groupBy(
            F.least("src", "dst").alias("user_a"),
            F.greatest("src", "dst").alias("user_b"),
        )
        .agg(F.expr("bool_or(src < dst) AS by_a"), F.expr("bool_or(src > dst) AS by_b"))
    )
    stack_expr = (
        "stack(2, user_a, by_a, by_b, user_b, by_b, by_a) AS (user_id, names, is_named)"
    )
    return (
        pair_directions.selectExpr(stack_expr)
        .groupBy("user_id")
        .agg(
            F.expr("count_if(names AND is_named) AS n_mutual"),
            F.expr("count_if(NOT is_named) AS n_out_only"),
            F.expr("count_if(NOT names) AS n_in_only"),
            F.expr("count_if(names AND is_named) / count(*) AS reciprocity"),
        )
    )


@leaves_one_table
def triangles(edges: DataFrame) -> DataFrame:
    """Return each user's triangle count and local clustering coefficient (``clustering``).

    Each edge is oriented towards its higher-degree endpoint. This bounds every out-degree by the
    square root of twice the edge count, and each triangle is found once, by intersecting the
    adjacency lists of its two lower-degree vertices.
    """
    pairs = materialize(friend_pairs(edges))
    degrees = materialize(friend_counts(pairs))
    adjacency = materialize(
        orient_by_weight(pairs, degrees.withColumnRenamed("n_friends", "weight"))
        .groupBy("light")
        .agg(F.collect_list("heavy").alias("above"))
    )
    candidate_edges = adjacency.where("size(above) > 1").selectExpr(
        "*", "explode(above) AS middle"
    )
    triangle_counts = (
        skew_join(candidate_edges, adjacency.toDF("middle", "above_middle"), "middle")
        .selectExpr(
            "light", "middle", "explode(array_intersect(above, above_middle)) AS top"
        )
        .selectExpr("explode(array(light, middle, top)) AS user_id")
        .groupBy("user_id")
        .agg(F.count("*").alias("n_triangles"))
    )
    clustering_expr = "try_divide(2 * n_triangles, double(n_friends) * (n_friends - 1))"
    return (
        degrees.join(triangle_counts, "user_id", "left")
        .fillna({"n_triangles": 0})
        .withColumn("clustering", F.expr(clustering_expr))
    )


def find_friend_candidates(
    edges: DataFrame, k: int, min_mutual: int = 2, hub_size: int | None = None
) -> DataFrame:
    """Return non-friend pairs with at least ``min_mutual`` mutual friends, and both friend counts.

    The result includes every pair that can rank in a user's top ``k`` by mutual friends and id.
    """
    links = materialize(symmetrize_pairs(friend_pairs(edges)).toDF("item", "via"))
    return find_overlap_candidates(
        links, min_mutual, ["item"], k, hub_size, links.toDF("item", "other")
    ).selectExpr(
        "item AS user_id",
        "other AS candidate_id",
        "n_shared AS n_mutual",
        "item_size AS n_friends",
        "other_size AS candidate_friends",
    )


@leaves_one_table
def suggestions(
    edges: DataFrame, k: int = 5, min_mutual: int = 2, hub_size: int | None = None
) -> DataFrame:
    """Return each user's top ``k`` non-friends by mutual friend count (at least ``min_mutual``)."""
    candidates = find_friend_candidates(edges, k, min_mutual, hub_size)
    ranked = top_k_per_group(
        candidates, ["user_id"], k, [F.desc("n_mutual"), "candidate_id"]
    )
    return ranked.select("user_id", "rank", "candidate_id", "n_mutual")


@leaves_one_table
def two_step_reach(edges: DataFrame, precision: int = 12) -> DataFrame:
    """Estimate each user's number of distinct friends and friends of friends.

    Neighbourhoods are joined as HyperLogLog sketches, so a hub costs a few kilobytes per friend
    instead of its full adjacency list. The default ``precision`` has an error of about 1.6%.
    """
    links = materialize(symmetrize_pairs(friend_pairs(edges)))
    sketches = materialize(
        links.selectExpr("friend_id", "explode(array(user_id, friend_id)) AS member")
        .groupBy("friend_id")
        .agg(F.hll_sketch_agg("member", precision).alias("circle"))
    )
    # Subtract the user, who appears in every friend's sketch.
    reach = estimate_distinct_count(F.hll_union_agg("circle")) - 1
    return (
        skew_join(links, sketches, "friend_id")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_friends"),
            F.greatest(reach, F.count("*")).alias("approx_reach"),
        )
    )
