"""Streaming jobs, backfilled from a dataset's tables. Each returns its final output table."""

from pyspark.sql import DataFrame, SparkSession

from plaudit.dataset import TABLES, Dataset
from plaudit.plans.workspace import scratch_folder
from plaudit.streaming import alerts, enrichment, lateness, sessions, totals
from plaudit.streaming.runner import replay


def _replay_table(dataset: Dataset, table_name: str) -> DataFrame:
    return replay(dataset.spark, dataset.path(table_name), TABLES[table_name])


def _create_output_dir(spark: SparkSession) -> str:
    return scratch_folder(spark, "stream")


def stream_business_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each business's total sentiment as reviews arrive."""
    dataset = Dataset(spark, data_dir)
    return totals.keep_business_sentiment(
        _replay_table(dataset, "reviews"), dataset.scorer, _create_output_dir(spark)
    )


def stream_monthly_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update monthly review counts and lengths, including late-arriving reviews."""
    reviews_df = _replay_table(Dataset(spark, data_dir), "reviews")
    return totals.keep_monthly_counts(reviews_df, _create_output_dir(spark))


def stream_node_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each user's node degrees as friendship edges arrive."""
    edges_df = _replay_table(Dataset(spark, data_dir), "friendships")
    return totals.keep_node_degrees(edges_df, _create_output_dir(spark))


def stream_review_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each incoming review exactly once, enriched with its score and business details."""
    dataset = Dataset(spark, data_dir)
    reviews_df = _replay_table(dataset, "reviews")
    return enrichment.append_enriched_reviews(
        reviews_df, dataset.businesses, dataset.scorer, _create_output_dir(spark)
    )


def stream_reviewer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize incoming reviews by user."""
    return sessions.keep_sessions(
        _replay_table(Dataset(spark, data_dir), "reviews"), _create_output_dir(spark)
    )


def stream_negative_review_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain alerts for the weeks in which most of a business's reviews are negative."""
    dataset = Dataset(spark, data_dir)
    return alerts.keep_negative_alerts(
        _replay_table(dataset, "reviews"), dataset.scorer, _create_output_dir(spark)
    )


def stream_late_review_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each incoming delivery into on-time, late and undated reviews, and count them."""
    return lateness.route_archive(
        Dataset(spark, data_dir).table("review_lines"), _create_output_dir(spark)
    )
