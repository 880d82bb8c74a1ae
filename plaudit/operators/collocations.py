"""Collocation extraction: find high-lift bigrams in reviews as candidate lexicon terms."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.operators.tokens import tokenize
from plaudit.plans.skew import skew_join
from plaudit.plans.workspace import leaves_one_table, materialize, materialize_measured

_BIGRAM_COLUMNS = ("first", "second")


@leaves_one_table
def frequent_phrases(
    reviews: DataFrame,
    ratings: DataFrame,
    lexicon: DataFrame,
    stopwords: DataFrame,
    min_reviews: int = 5,
    min_lift: int = 3,
) -> DataFrame:
    """Return each frequent bigram ``phrase`` with counts, ``lift``, mean rating and lexicon score.

    Lift is the observed frequency divided by the frequency expected if the first and second words
    were independent. Each review id counts once in ``n_reviews`` and ``avg_rating``. Stop words are
    included in the counts, but bigrams of two stop words are excluded from the result.
    """
    bigrams, metrics = materialize_measured(
        _count_bigrams(reviews, ratings),
        total=F.expr("coalesce(sum(n_occurrences), 0)"),
    )
    frequent = bigrams.where(f"n_reviews >= {min_reviews:d}")
    for name in _BIGRAM_COLUMNS:
        word_counts = (
            bigrams.groupBy(name)
            .agg(F.sum("n_occurrences").cast("decimal(16)").alias(f"n_{name}"))
            .join(
                stopwords.selectExpr(f"word AS {name}", f"true AS {name}_stops"),
                name,
                "left",
            )
        )
        frequent = skew_join(frequent, materialize(word_counts), name)

    # Decimal products are exact, so rounding cannot drop a bigram right at the lift threshold.
    lift_numerator = f"cast(n_occurrences AS decimal(16)) * {metrics['total']}"
    collocations = (
        frequent.where("first_stops IS NULL OR second_stops IS NULL")
        .where(f"{lift_numerator} >= {min_lift:d} * n_first * n_second")
        .withColumn("phrase", F.concat_ws(" ", *_BIGRAM_COLUMNS))
    )
    scores = lexicon.selectExpr("term AS phrase", "score AS lexicon_score")
    return collocations.join(scores, "phrase", "left").selectExpr(
        "phrase",
        "n_occurrences",
        "n_reviews",
        f"double({lift_numerator}) / double(n_first * n_second) AS lift",
        "avg_rating",
        "lexicon_score",
    )


def _count_bigrams(reviews: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute the occurrence count, review count and mean rating per bigram.

    Most review ids are unique, so their bigrams can be deduplicated within the row. Only bigrams
    from duplicate or null ids need the review id in the shuffle key.
    """
    ratings = ratings.select("review_id", "rating")
    duplicate_ids = materialize(
        reviews.groupBy("review_id")
        .agg(F.count("*").alias("n_rows"))
        .where("n_rows > 1")
    )
    texts = materialize(
        skew_join(
            reviews.select("review_id", "text"), duplicate_ids, "review_id", "left"
        )
    )
    has_unique_id = F.expr("n_rows IS NULL AND review_id IS NOT NULL")

    # Sort the bigrams and flag only the last of each run of duplicates, to count the review once.
    unique_id_bigrams = (
        _with_bigrams(
            texts.where(has_unique_id).join(ratings, "review_id", "left"), "rating"
        )
        .selectExpr("rating", "explode(array(sort_array(phrases))) AS phrases")
        .selectExpr(
            "rating", f"inline_outer({_zip_with_next('phrases')}) AS (phrase, next)"
        )
        .selectExpr(
            "phrase", "1L AS count", "rating", "NOT phrase <=> next AS counts_review"
        )
    )
    per_review = materialize(
        _with_bigrams(texts.where(~has_unique_id), "review_id")
        .selectExpr("review_id", "explode_outer(phrases) AS phrase")
        .groupBy("review_id", "phrase")
        .count()
    )
    grouped_bigrams = skew_join(per_review, ratings, "review_id", "left")
    return (
        unique_id_bigrams.union(
            grouped_bigrams.selectExpr("phrase", "count", "rating", "true")
        )
        .select("phrase.*", "count", "rating", "counts_review")
        .where("second IS NOT NULL")
        .groupBy(*_BIGRAM_COLUMNS)
        .agg(
            F.sum("count").alias("n_occurrences"),
            F.count_if("counts_review").alias("n_reviews"),
            F.expr("avg(if(counts_review, rating, NULL)) AS avg_rating"),
        )
    )


def _with_bigrams(texts: DataFrame, keep: str) -> DataFrame:
    """Select ``keep`` and the bigrams of ``text`` as ``phrases``. The last has null ``second``."""
    bigrams = f"cast({_zip_with_next('tokens')} AS array<struct<first: string, second: string>>)"
    return tokenize(texts, [keep]).selectExpr(keep, f"{bigrams} AS phrases")


def _zip_with_next(array: str) -> str:
    return f"arrays_zip({array}, slice({array}, 2, size({array})))"
