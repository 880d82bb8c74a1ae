"""Word frequencies, keywords and lexicon term contributions to sentiment scores."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.functions.text import is_valid_token
from plaudit.operators import tokens
from plaudit.plans.ranking import top_k_per_group
from plaudit.plans.skew import skew_join
from plaudit.plans.workspace import leaves_one_table, materialize

_SKETCH_MERGE_GROUPS = 256


def term_usage(
    reviews: DataFrame, lexicon: DataFrame, stopwords: DataFrame
) -> DataFrame:
    """Report each lexicon term's hit count, ``contribution`` and whether it ``can_match``."""
    usage = (
        tokens.term_counts(reviews, lexicon, stopwords, ["business_id"])
        .groupBy(F.col("token").alias("term"))
        .agg(
            F.sum("n_occurrences").alias("n_hits"),
            F.count("business_id").alias("n_businesses"),
        )
    )
    return (
        lexicon.join(
            stopwords.selectExpr("word AS term", "true AS is_stopword"), "term", "left"
        )
        .join(usage, "term", "left")
        .fillna({"n_hits": 0, "n_businesses": 0, "is_stopword": False})
        .select(
            "term",
            "score",
            (is_valid_token(F.col("term")) & ~F.col("is_stopword")).alias("can_match"),
            "n_hits",
            "n_businesses",
            F.expr("n_hits * score AS contribution"),
        )
    )


def top_contributing_terms(
    reviews: DataFrame, lexicon: DataFrame, stopwords: DataFrame, k: int = 3
) -> DataFrame:
    """Return each business's top ``k`` positive and top ``k`` negative terms by contribution."""
    valid_reviews = reviews.where("business_id IS NOT NULL")
    hits = tokens.term_counts(
        valid_reviews, lexicon.where("score != 0"), stopwords, ["business_id"]
    )
    contributions = hits.selectExpr(
        "business_id",
        "if(score > 0, 'positive', 'negative') AS side",
        "token AS term",
        "n_occurrences AS n_hits",
        "n_occurrences * score AS contribution",
    )
    sort_order = [F.abs("contribution").desc(), "term"]
    return top_k_per_group(
        contributions, ["business_id", "side"], k, sort_order
    ).select("business_id", "side", "rank", "term", "n_hits", "contribution")


@leaves_one_table
def business_keywords(
    reviews: DataFrame, stopwords: DataFrame, k: int = 5
) -> DataFrame:
    """Return each business's top ``k`` words by TF-IDF ``weight`` (one document per business)."""
    valid_reviews = reviews.where("business_id IS NOT NULL")
    counts = materialize(tokens.token_counts(valid_reviews, stopwords, ["business_id"]))
    n_businesses = counts.agg(F.count_distinct("business_id")).scalar()
    idf = materialize(
        counts.groupBy("token")
        .count()
        .select("token", F.ln(n_businesses / F.col("count")).alias("rarity"))
    )
    tf_idf = skew_join(counts, idf, "token").withColumn(
        "weight", F.expr("n_occurrences * rarity")
    )
    # Round to nine decimals so that weights differing only by floating-point error tie.
    sort_order = [F.expr("rint(weight * 1e9)").desc(), "token"]
    return top_k_per_group(tf_idf, ["business_id"], k, sort_order).select(
        "business_id", "rank", "token", "n_occurrences", "weight"
    )


def frequent_words(
    reviews: DataFrame,
    lexicon: DataFrame,
    stopwords: DataFrame,
    min_share: float = 0.001,
) -> DataFrame:
    """Find words that make up at least ``min_share`` of all tokens, in one pass and bounded memory.

    Each task builds a frequent-items sketch, and the sketches are merged in two stages. Counts are
    never underestimated, and are overestimated by less than ``min_share / 10`` of all tokens.
    """
    n_tracked = math.ceil(32 / min_share)
    n_reported = math.ceil(1.25 / min_share)
    merged_sketch = (
        tokens.anti_join_stopwords(tokens.tokenize_and_explode(reviews, []), stopwords)
        .withColumn("merge_group", F.spark_partition_id() % _SKETCH_MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(token, {n_tracked}) AS sketch"),
            F.count("*").alias("n_tokens"),
        )
        # Group by a constant so empty input yields no rows; a global aggregate would fail on it.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {n_tracked}) AS sketch"),
            F.sum("n_tokens").alias("n_tokens"),
        )
    )
    frequent = (
        merged_sketch.selectExpr(
            "n_tokens", f"inline(approx_top_k_estimate(sketch, {n_reported}))"
        )
        .where(F.col("count") / F.col("n_tokens") >= min_share)
        .selectExpr("item AS token", "count AS approx_count")
    )
    return frequent.join(
        lexicon.withColumnRenamed("term", "token"), "token", "left"
    ).selectExpr("token", "approx_count", "score IS NOT NULL AS in_lexicon")
