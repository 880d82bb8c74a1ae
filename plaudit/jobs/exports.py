"""Export statistics as headerless delimited files for spreadsheets and plotting tools."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.filesystem import require_paths_absent
from plaudit.operators.businesses import avg_rating_by_city, postal_centroids
from plaudit.operators.reviews import top_k_by_review_count, reviews_per_year
from plaudit.plans.concurrency import run_concurrently
from plaudit.sources.sinks import read_delimited, write_delimited


def export_top_reviewers(reviews: DataFrame, output: str, k: int = 20) -> DataFrame:
    """Write the ``k`` most active users to a single CSV file and return its contents."""
    spark = reviews.sparkSession
    require_paths_absent(spark, output)
    top_reviewers = top_k_by_review_count(reviews, "user_id", k).drop("rank")
    write_delimited(top_reviewers, output, ",", order=[F.desc("n_reviews"), "user_id"])
    return read_delimited(spark, output, ",", "user_id string, n_reviews bigint")


def export_statistics(
    reviews: DataFrame, businesses: DataFrame, output: str, single_file: bool = True
) -> DataFrame:
    """Write tab-separated ``years``, ``cities`` and ``centroids`` directories, each sorted by key.

    They contain reviews per year, the mean rating per city and the centroid of each postal code.
    The format cannot distinguish an empty key from null, so both are grouped together. Returns the
    rows read back from the files as ``export``, ``group_key``, ``value_1`` and ``value_2``.
    """
    spark = reviews.sparkSession
    normalized = businesses.replace("", None, ["city", "postal_code"])
    tables = {
        "years": reviews_per_year(reviews)
        .where("year IS NOT NULL")
        .select("year", "n_reviews"),
        "cities": avg_rating_by_city(normalized).select("city", "avg_stars"),
        "centroids": postal_centroids(normalized).select(
            "postal_code", "latitude", "longitude"
        ),
    }
    require_paths_absent(spark, *(f"{output}/{name}" for name in tables))
    write_tasks = [
        partial(
            write_delimited, df, f"{output}/{name}", "\t", df.columns[:1], single_file
        )
        for name, df in tables.items()
    ]
    run_concurrently(spark, write_tasks)

    schema = "group_key string, value_1 double, value_2 double"
    exported_dfs = (
        read_delimited(spark, f"{output}/{name}", "\t", schema).selectExpr(
            f"'{name}' AS export", "*"
        )
        for name in tables
    )
    return reduce(DataFrame.unionByName, exported_dfs)
