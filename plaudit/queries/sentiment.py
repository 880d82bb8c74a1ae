"""Sentiment queries for reviews and businesses."""

from pyspark.sql import DataFrame, SparkSession

from plaudit.dataset import Dataset
from plaudit.operators import phrases, sentiment, sentiment_reports
from plaudit.plans.workspace import scratch_folder
from plaudit.sources.sinks import write_table


def review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tokens, lexicon matches and sentiment score of each review."""
    dataset = Dataset(spark, data_dir)
    return dataset.scorer.score_in_detail(
        dataset.decoded_reviews, ["review_id", "business_id"]
    )


def business_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review count and total sentiment of each reviewed business."""
    return Dataset(spark, data_dir).sentiment_totals


def business_sentiment_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total sentiment of each business whose reviews contain a lexicon term."""
    dataset = Dataset(spark, data_dir)
    return sentiment.matched_business_sentiment(
        dataset.decoded_reviews, dataset.lexicon, dataset.stopwords
    )


def sentiment_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all reviewed businesses by sentiment, from 0, without writing a single-file output."""
    return sentiment.rank_by_sentiment(Dataset(spark, data_dir).sentiment_totals)


def top_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten businesses with the highest total sentiment, ranked from 0."""
    return sentiment.top_sentiment(Dataset(spark, data_dir).sentiment_totals)


def top_sentiment_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten and bottom ten businesses by sentiment, with their names."""
    dataset = Dataset(spark, data_dir)
    return sentiment_reports.top_and_bottom_businesses(
        dataset.sentiment_totals, dataset.businesses
    )


def business_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a table of volume, reach, recency and sentiment for every business."""
    dataset = Dataset(spark, data_dir)
    scored_df = dataset.scored_reviews("business_id", "user_id", "review_ts")
    scorecard_df = sentiment_reports.scorecard(scored_df, dataset.businesses)
    return write_table(scorecard_df, scratch_folder(spark, "scorecard"))


def city_sentiment_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three businesses by sentiment in each city."""
    dataset = Dataset(spark, data_dir)
    return sentiment_reports.top_businesses_by_city(
        dataset.sentiment_totals, dataset.businesses
    )


def category_sentiment_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review volume and mean sentiment by category and year."""
    dataset = Dataset(spark, data_dir)
    scored_df = dataset.scored_reviews("business_id", "year")
    return sentiment_reports.category_sentiment_by_year(scored_df, dataset.businesses)


def sentiment_by_star_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize review sentiment by business star rating."""
    dataset = Dataset(spark, data_dir)
    return sentiment_reports.sentiment_by_stars(
        dataset.scored_reviews("business_id"), dataset.businesses
    )


def business_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sentiment per business, with a running total and a 12-month rolling mean."""
    scored_df = Dataset(spark, data_dir).scored_reviews("business_id", "review_ts")
    return sentiment_reports.monthly_trend(scored_df)


def sentiment_ranking_by_year_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten businesses as of each year end, with their previous ranks."""
    scored_df = Dataset(spark, data_dir).scored_reviews("business_id", "year")
    return sentiment_reports.ranking_by_year_end(scored_df)


def phrase_aware_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute business sentiment, also matching phrases and hyphenated or accented terms."""
    dataset = Dataset(spark, data_dir)
    return phrases.phrase_aware_sentiment(
        dataset.decoded_reviews, dataset.lexicon, dataset.stopwords
    )


def lexicon_rating_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between lexicon-based sentiment and reviewers' ratings."""
    dataset = Dataset(spark, data_dir)
    ratings_df = dataset.table("review_ratings")
    return sentiment_reports.rating_agreement(
        dataset.scored_reviews("review_id"), ratings_df
    )
