"""Join reviews to their businesses and expose the result as a SQL view."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.filesystem import require_paths_absent
from plaudit.jobs.exports import export_top_reviewers
from plaudit.operators.coverage import join_reviews_to_businesses
from plaudit.plans.concurrency import run_concurrently
from plaudit.plans.sizing import can_broadcast
from plaudit.plans.workspace import materialize_with_count
from plaudit.sources import exports
from plaudit.sources.sinks import write_delimited

SAMPLE_ROWS = 100


def register_temp_view(df: DataFrame, view_name: str) -> DataFrame:
    """Register ``df`` as a temporary view and return a DataFrame that reads from the view."""
    df.createOrReplaceTempView(view_name)
    return df.sparkSession.table(view_name)


def run_join_job(
    spark: SparkSession,
    reviews_path: str,
    businesses_path: str,
    output: str,
    view_name: str = "business_reviews",
) -> DataFrame:
    """Register the join result as ``view_name`` and return it in full, with all values unparsed.

    Writes 100 joined rows to ``output/sample`` for inspection. The 20 most active users are
    printed and written to ``output/top_reviewers``.
    """
    require_paths_absent(spark, output)
    reviews = exports.read_export(spark, reviews_path, exports.REVIEWS)
    businesses = exports.read_export(spark, businesses_path, exports.BUSINESSES)
    joined = register_temp_view(
        join_reviews_to_businesses(reviews, businesses), view_name
    )
    write_tasks = [
        partial(
            write_delimited,
            _sample_joined_rows(reviews, businesses),
            f"{output}/sample",
            ",",
        ),
        partial(export_top_reviewers, reviews, f"{output}/top_reviewers"),
    ]
    _, top_reviewers = run_concurrently(spark, write_tasks)
    top_reviewers.show(truncate=False)
    return joined


def _sample_joined_rows(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Sample joined rows without shuffling review text, as a limit on the full join would.

    If the catalog is too large to broadcast, it is filtered to the join keys of the first reviews,
    which is nearly always enough. The keys of all reviews are scanned only if too few rows match.
    """
    if can_broadcast(businesses):
        return reviews.join(F.broadcast(businesses), "business_id").limit(SAMPLE_ROWS)

    def sample_for_keys(join_keys: DataFrame) -> DataFrame:
        # Each reviewed business yields at least one row, so SAMPLE_ROWS businesses are enough.
        matched = businesses.join(join_keys, "business_id", "left_semi").limit(
            SAMPLE_ROWS
        )
        return reviews.join(F.broadcast(matched), "business_id").limit(SAMPLE_ROWS)

    join_keys = reviews.select("business_id")
    sample, n_rows = materialize_with_count(
        sample_for_keys(F.broadcast(join_keys.limit(10 * SAMPLE_ROWS)))
    )
    return sample if n_rows == SAMPLE_ROWS else sample_for_keys(join_keys.distinct())
