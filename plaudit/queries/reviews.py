"""Queries on review counts, lengths and timestamps."""

from pyspark.sql import DataFrame, SparkSession

from plaudit.dataset import Dataset
from plaudit.operators import reviews


def decode_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review with its decoded text, lengths and timestamp."""
    return Dataset(spark, data_dir).decoded_reviews


def preview_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic preview of the first 20 raw reviews, ordered by ID."""
    raw_df = Dataset(spark, data_dir).table("reviews")
    return raw_df.orderBy(*raw_df.columns).limit(20)


def review_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's length in code points, UTF-16 code units and bytes."""
    return decode_reviews(spark, data_dir).select(
        "review_id", "n_chars", "n_utf16", "n_bytes"
    )


def review_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's timestamp and year in UTC, without reading the text column."""
    return Dataset(spark, data_dir).dated_reviews


def reviews_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's review count and first and last review times, ordered by year."""
    return reviews.reviews_per_year(Dataset(spark, data_dir).dated_reviews).orderBy(
        "year"
    )


def review_time_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the formatted timestamps of the earliest and latest reviews."""
    return reviews.review_time_range(Dataset(spark, data_dir).dated_reviews)


def top_reviewed_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten businesses by number of review rows."""
    return reviews.top_k_by_review_count(
        Dataset(spark, data_dir).dated_reviews, "business_id", 10
    )


def top_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 users by number of review rows."""
    return reviews.top_k_by_review_count(
        Dataset(spark, data_dir).dated_reviews, "user_id", 20
    )


def reviewer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's review count and mean review length."""
    return reviews.reviewer_profiles(Dataset(spark, data_dir).decoded_reviews)


def distinct_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact number of distinct reviewers."""
    return reviews.reviews_per_user(Dataset(spark, data_dir).dated_reviews).select(
        "n_users"
    )


def avg_reviews_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean reviews per user, both exact and as the statistics report's integer value."""
    return reviews.reviews_per_user(Dataset(spark, data_dir).dated_reviews)


def avg_review_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean review length, exact in code points and as the report's integer UTF-16 length."""
    return reviews.mean_review_length(Dataset(spark, data_dir).decoded_reviews)


def activity_length_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between users' review counts and review lengths."""
    summary_df = reviews.review_summary(Dataset(spark, data_dir).decoded_reviews)
    return summary_df.select("n_users", "avg_reviews", "report_pcc", "pearson")


def approx_review_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of review length per year."""
    return reviews.length_quantiles(Dataset(spark, data_dir).decoded_reviews)


def reviewer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly reviewer retention, with cohorts defined by year of first review."""
    return reviews.cohort_retention(Dataset(spark, data_dir).dated_reviews)


def review_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days on which a business's review count spiked above its baseline."""
    return reviews.detect_review_bursts(Dataset(spark, data_dir).dated_reviews)
