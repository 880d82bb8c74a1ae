"""Topic modelling of reviews with latent Dirichlet allocation.

Individual reviews are too short to show word co-occurrence, so each business's reviews are pooled
into one document. The vocabulary is not truncated: tokens are hashed into a fixed number of
buckets, which bounds the size of both the model and the largest document.
"""

import numpy as np
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.learning.lda import fit_topics, infer_topic_distributions
from plaudit.operators.tokens import token_counts
from plaudit.plans.ranking import top_k_per_group
from plaudit.plans.reporting import create_literal_df
from plaudit.plans.sizing import repartition_small_scan
from plaudit.plans.skew import skew_join
from plaudit.plans.workspace import leaves_one_table, materialize, materialize_measured

_OUTPUT_SCHEMA = (
    "business_id string, topic int, share double, topic_words array<string>"
)
_N_HASH_BUCKETS = 1 << 18

# Each online LDA pass uses a corpus-sized sample, and the learning rate starts high.
_TRAINING_PARAMS = {"n_passes": 15, "offset": 0.1, "decay": 0.51}


@leaves_one_table
def business_topics(
    reviews: DataFrame,
    stopwords: DataFrame,
    n_topics: int = 12,
    n_words: int = 10,
    seed: int = 1,
) -> DataFrame:
    """Return one row per business and ``topic``, with the topic's ``share`` and top words.

    Every business with at least one non-stopword token is included, and its shares sum to 1.
    """
    counts, stats = materialize_measured(
        token_counts(
            reviews.where("business_id IS NOT NULL"), stopwords, ["business_id"]
        ),
        n_businesses=F.count_distinct("business_id"),
    )
    if not stats["n_businesses"]:
        return create_literal_df(reviews.sparkSession, [], _OUTPUT_SCHEMA)

    documents = repartition_small_scan(
        _build_document_features(counts, stats["n_businesses"])
    )
    model = fit_topics(documents, n_topics, seed, **_TRAINING_PARAMS)
    distributions = materialize(
        infer_topic_distributions(documents, "business_id", model)
    )
    return (
        distributions.selectExpr("business_id", "posexplode(shares) AS (topic, share)")
        .join(
            F.broadcast(_top_topic_words(counts, distributions, n_topics, n_words)),
            "topic",
        )
        .select("business_id", "topic", "share", "topic_words")
    )


def _build_document_features(counts: DataFrame, n_businesses: int) -> DataFrame:
    """Build each business's ``features`` from log2-scaled term frequencies per hash bucket.

    Buckets with a very high or very low document frequency say little about topics, so they are
    down-weighted.
    """
    bucket = (
        F.pmod(F.xxhash64("token"), F.lit(_N_HASH_BUCKETS)).cast("string").alias("slot")
    )
    bucket_counts = materialize(
        counts.groupBy("business_id", bucket).agg(F.sum("n_occurrences").alias("n"))
    )
    vocabulary = bucket_counts.groupBy("slot").count().toArrow().sort_by("slot")
    doc_freq = vocabulary["count"].to_numpy()
    idf = np.log1p(n_businesses / doc_freq) * (1 - doc_freq / (n_businesses + 1)) ** 2
    weights = idf * doc_freq / (doc_freq + 10)

    repeated_buckets = F.expr(
        "flatten(collect_list(array_repeat(slot, int(log2(n)) + 1))) AS slots"
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary["slot"].to_pylist(), "slots", "counts"
    )
    scaler = ElementwiseProduct(
        scalingVec=weights, inputCol="counts", outputCol="features"
    )
    documents = scaler.transform(
        vectorizer.transform(bucket_counts.groupBy("business_id").agg(repeated_buckets))
    )
    return materialize(documents.select("business_id", "features"))


def _top_topic_words(
    counts: DataFrame, distributions: DataFrame, n_topics: int, n_words: int
) -> DataFrame:
    """Return ``topic_words`` per topic: the tokens whose businesses most over-represent it."""
    topics = range(n_topics)
    mean_shares = distributions.agg(
        *(F.avg(F.col("shares")[topic]) for topic in topics)
    ).first()
    affinities = (
        F.sum(F.col("shares")[topic] - mean_shares[topic]) / F.sqrt(F.count("*"))
        for topic in topics
    )
    token_affinities = (
        skew_join(counts, distributions, "business_id")
        .groupBy("token")
        .agg(F.array(*affinities).alias("leanings"))
        .selectExpr("token", "posexplode(leanings) AS (topic, leaning)")
    )
    return (
        top_k_per_group(
            token_affinities, ["topic"], n_words, [F.desc("leaning"), "token"]
        )
        .groupBy("topic")
        .agg(
            F.expr("sort_array(collect_list(struct(rank, token))).token AS topic_words")
        )
    )
