"""Queries that run the batch jobs and exports on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from plaudit.dataset import Dataset
from plaudit.jobs import exports, ranking
from plaudit.jobs.cleaning import run_cleaning_job
from plaudit.jobs.history import run_history_job
from plaudit.jobs.join import run_join_job
from plaudit.jobs.statistics import run_local_statistics_job, run_statistics_job
from plaudit.plans.workspace import scratch_folder


def statistics_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report on reviews, businesses and friendships, and return its summary metrics."""
    paths = map(Dataset(spark, data_dir).path, ("reviews", "businesses", "friendships"))
    return run_statistics_job(spark, *paths, scratch_folder(spark, "statistics"))


def local_time_statistics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report and the yearly export in Auckland time, and return the counts from both."""
    paths = map(Dataset(spark, data_dir).path, ("reviews", "businesses", "friendships"))
    output_dir = scratch_folder(spark, "statistics")
    return run_local_statistics_job(spark, *paths, output_dir, "Pacific/Auckland")


def business_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each business's version history and count the reviews per version."""
    table_names = ("businesses", "business_lines", "reviews", "review_lines")
    input_dfs = map(Dataset(spark, data_dir).table, table_names)
    return run_history_job(*input_dfs, scratch_folder(spark, "history"))


def business_catalog_cleaning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalog with cleaned cities and coordinates, along with a log of the changes."""
    businesses_df = Dataset(spark, data_dir).table("businesses")
    return run_cleaning_job(businesses_df, scratch_folder(spark, "cleaning"))


def review_business_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join reviews to businesses and return the result through a temporary view."""
    paths = map(Dataset(spark, data_dir).path, ("reviews", "businesses"))
    return run_join_job(spark, *paths, scratch_folder(spark, "join"))


def sentiment_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return all reviewed businesses, ranked by descending sentiment."""
    paths = map(Dataset(spark, data_dir).path, ("reviews", "lexicon", "stopwords"))
    return ranking.run_ranking_job(spark, *paths, scratch_folder(spark, "ranking"))


def matched_sentiment_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the ranking of businesses with a lexicon match, using only joins."""
    paths = map(Dataset(spark, data_dir).path, ("reviews", "lexicon", "stopwords"))
    return ranking.run_matched_ranking_job(
        spark, *paths, scratch_folder(spark, "ranking")
    )


def custom_wordlist_sentiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score businesses with the custom word lists, under both rules for duplicate terms."""
    dataset = Dataset(spark, data_dir)
    return ranking.compare_duplicate_term_rules(
        spark, dataset.path("reviews"), *dataset.word_list_files()
    )


def statistics_tsv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export yearly counts, city ratings and postal centroids, then read the files back."""
    dataset = Dataset(spark, data_dir)
    output_dir = scratch_folder(spark, "export")
    return exports.export_statistics(
        dataset.dated_reviews, dataset.businesses, output_dir
    )


def top_reviewers_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the top 20 users by review count, then read the file back."""
    reviews_df = Dataset(spark, data_dir).dated_reviews
    return exports.export_top_reviewers(reviews_df, scratch_folder(spark, "export"))
