"""Queries on the business catalog, business locations and reviewers."""

from pyspark.sql import DataFrame, SparkSession

from plaudit.dataset import Dataset
from plaudit.operators import (
    businesses,
    competitors,
    coverage,
    districts,
    postal_codes,
    similarity,
)
from plaudit.plans.workspace import scratch_folder
from plaudit.sources.sinks import write_table


def typed_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the catalog's coordinates, ratings and counts to numeric types, keeping every row."""
    return Dataset(spark, data_dir).businesses


def avg_rating_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean business rating per city."""
    return businesses.avg_rating_by_city(Dataset(spark, data_dir).businesses)


def postal_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the centroid of the businesses in each postal code."""
    return businesses.postal_centroids(Dataset(spark, data_dir).businesses)


def top_category_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent category strings, without splitting them into categories."""
    return businesses.top_categories(Dataset(spark, data_dir).businesses)


def category_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the business count and mean rating for each individual category."""
    return businesses.category_ratings(Dataset(spark, data_dir).businesses)


def category_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find co-occurring category pairs and compute their lift."""
    return businesses.category_pairs(Dataset(spark, data_dir).businesses)


def nearby_competitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate counts and ratings of same-category businesses within 500 m of each business."""
    return competitors.nearby_competitors(Dataset(spark, data_dir).businesses)


def nearest_postal_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing postal codes from the nearest centroid within 25 km."""
    return postal_codes.suggest_postal_codes(Dataset(spark, data_dir).businesses)


def business_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster businesses within 200 m of each other into districts."""
    return districts.business_districts(Dataset(spark, data_dir).businesses)


def reviews_with_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join reviews to the business catalog, leaving all columns unparsed."""
    dataset = Dataset(spark, data_dir)
    return coverage.join_reviews_to_businesses(
        dataset.table("reviews"), dataset.table("businesses")
    )


def region_review_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up review, user and business counts by state, city and year."""
    dataset = Dataset(spark, data_dir)
    return coverage.region_rollup(dataset.dated_reviews, dataset.businesses)


def review_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each business's declared review count with the exported reviews."""
    dataset = Dataset(spark, data_dir)
    return coverage.reconcile_review_counts(dataset.dated_reviews, dataset.businesses)


def reviewer_home_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each user's home city from the locations of the businesses they review."""
    dataset = Dataset(spark, data_dir)
    return coverage.infer_home_cities(dataset.dated_reviews, dataset.businesses)


def approx_distinct_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write reviewer sketches per city and year, then estimate distinct counts at every level."""
    dataset = Dataset(spark, data_dir)
    sketches_df = coverage.build_reviewer_sketches(
        dataset.dated_reviews, dataset.businesses
    )
    return coverage.estimate_distinct_reviewers(
        write_table(sketches_df, scratch_folder(spark, "sketches"))
    )


def co_reviewed_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each business, return the five most similar businesses by reviewer overlap."""
    return similarity.co_reviewed_businesses(Dataset(spark, data_dir).dated_reviews)
