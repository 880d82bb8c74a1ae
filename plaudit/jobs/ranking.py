"""Rank every reviewed business by the sentiment of its reviews."""

from pyspark.sql import DataFrame, SparkSession

from plaudit.filesystem import require_paths_absent
from plaudit.operators import sentiment
from plaudit.operators.reviews import decode_reviews
from plaudit.plans.sizing import repartition_small_scan
from plaudit.sources import exports, word_lists
from plaudit.sources.sinks import write_ranking


def _read_reviews(spark: SparkSession, path: str) -> DataFrame:
    raw = exports.read_export(spark, path, exports.REVIEWS, quoted=False)
    return decode_reviews(repartition_small_scan(raw))


def run_ranking_job(
    spark: SparkSession,
    reviews_path: str,
    lexicon_path: str,
    stopwords_path: str,
    output: str,
    k: int = 10,
    single_file: bool = True,
) -> DataFrame:
    """Write all reviewed businesses to ``output``, most positive first, and print the top ``k``.

    Duplicate lexicon terms use the last score listed. Returns the full ranking.
    """
    require_paths_absent(spark, output)
    scorer = sentiment.SentimentScorer(
        word_lists.read_lexicon(spark, lexicon_path, repeated="last"),
        word_lists.read_stopwords(spark, stopwords_path),
    )
    totals = sentiment.business_sentiment(_read_reviews(spark, reviews_path), scorer)
    ranking = sentiment.rank_by_sentiment(totals)
    write_ranking(ranking, output, single_file)
    for row in ranking.orderBy("rank").take(k):
        print(f"{row.rank:>4}  {row.business_id or '':<24} {row.sentiment:>+12d}")
    return ranking


def run_matched_ranking_job(
    spark: SparkSession,
    reviews_path: str,
    lexicon_path: str,
    stopwords_path: str,
    output: str,
    single_file: bool = True,
) -> DataFrame:
    """Write the ranking of businesses with a lexicon match. Supports word lists of any size.

    The scores of duplicate lexicon terms are summed. Returns the full ranking.
    """
    require_paths_absent(spark, output)
    totals = sentiment.matched_business_sentiment(
        _read_reviews(spark, reviews_path),
        word_lists.read_lexicon(spark, lexicon_path, repeated="sum"),
        word_lists.read_stopwords(spark, stopwords_path),
    )
    ranking = sentiment.rank_by_sentiment(totals)
    write_ranking(ranking, output, single_file)
    return ranking


def compare_duplicate_term_rules(
    spark: SparkSession, reviews_path: str, terms_path: str, stopwords_path: str
) -> DataFrame:
    """Compare scores under both jobs' duplicate-term rules, using hand-maintained word lists."""
    return sentiment.sentiment_by_duplicate_policy(
        _read_reviews(spark, reviews_path),
        word_lists.aggregate_term_lines(word_lists.read_term_lines(spark, terms_path)),
        word_lists.read_stopwords(spark, stopwords_path),
    )
