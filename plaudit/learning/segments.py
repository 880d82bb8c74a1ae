"""User segmentation by review count, review length, sentiment and friend count."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.graph.friends import friend_counts, friend_pairs
from plaudit.plans.workspace import materialize_measured

# Counts and lengths are heavy-tailed, so log-transform them before clustering.
_FEATURE_EXPRS = (
    "log1p(n_reviews)",
    "log1p(avg_chars)",
    "avg_sentiment",
    "log1p(n_friends)",
)


def segment_reviewers(
    scored_reviews: DataFrame, edges: DataFrame, k: int = 5, seed: int = 1
) -> DataFrame:
    """Return each user's four features and ``segment``, from k-means on standardized features."""
    users, stats = materialize_measured(
        scored_reviews.where("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_reviews"),
            F.expr("avg(coalesce(n_chars, 0)) AS avg_chars"),
            F.avg("sentiment").alias("avg_sentiment"),
        )
        .join(friend_counts(friend_pairs(edges)), "user_id", "left")
        .fillna({"n_friends": 0}),
        means=F.array(*(F.expr(f"avg({feature})") for feature in _FEATURE_EXPRS)),
        spreads=F.array(
            *(F.expr(f"stddev_pop({feature})") for feature in _FEATURE_EXPRS)
        ),
    )
    feature_stats = zip(_FEATURE_EXPRS, stats["means"], stats["spreads"], strict=True)
    standardized = [
        (F.expr(feature) - mean) / stddev
        for feature, mean, stddev in feature_stats
        if stddev
    ]
    if not standardized:
        return users.withColumn("segment", F.lit(0))
    user_features = users.withColumn(
        "features", array_to_vector(F.array(*standardized))
    )
    model = KMeans(k=k, seed=seed, maxIter=50, tol=0.01, predictionCol="segment").fit(
        user_features
    )
    return model.transform(user_features).drop("features")
