"""Build the SCD Type 2 history of businesses and match each review to its effective version."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plaudit import schemas
from plaudit.filesystem import require_paths_absent
from plaudit.jobs.merges import last_business_records
from plaudit.operators.reviews import parse_review_dates
from plaudit.plans.skew import skew_join
from plaudit.sources import exports
from plaudit.sources.lines import filter_data_lines, parse_records
from plaudit.sources.sinks import write_table


def build_business_history(businesses: DataFrame, archive: DataFrame) -> DataFrame:
    """Return the raw catalog and its updates with ``version``, ``valid_from`` and ``valid_to``.

    Only the last record per business in each delivery is kept, and only if it differs from the
    previous version. Each window partition therefore has at most one row per delivery. A null
    bound means the interval is open-ended.
    """
    updates = last_business_records(filter_data_lines(archive)).selectExpr(
        *schemas.BUSINESS_COLUMNS, "delivered_at AS valid_from"
    )
    version_window = Window.partitionBy("business_id").orderBy("valid_from")
    attributes = F.struct(*schemas.BUSINESS_COLUMNS)
    return (
        businesses.unionByName(updates, allowMissingColumns=True)
        .withColumn(
            "is_repeat", attributes.eqNullSafe(F.lag(attributes).over(version_window))
        )
        .where("NOT is_repeat")
        .select(
            *schemas.BUSINESS_COLUMNS,
            F.row_number().over(version_window).alias("version"),
            "valid_from",
            F.lead("valid_from").over(version_window).alias("valid_to"),
        )
    )


def with_effective_version(reviews: DataFrame, versions: DataFrame) -> DataFrame:
    """Add the business ``version`` in effect at each ``review_ts``, or null if there was none.

    Versions are contiguous, so the effective version equals the number of versions started by that
    time. Each review therefore joins to a single row holding its business's version start times.
    """
    version_starts = versions.groupBy("business_id").agg(
        F.count_if(F.isnull("valid_from")).alias("n_undated"),
        F.collect_list("valid_from").alias("beginnings"),
    )
    n_started_expr = "n_undated + size(filter(beginnings, time -> time <= review_ts))"
    return skew_join(reviews, version_starts, "business_id", "left").selectExpr(
        *reviews.columns, f"int(nullif({n_started_expr}, 0)) AS version"
    )


def run_history_job(
    businesses: DataFrame,
    business_archive: DataFrame,
    reviews: DataFrame,
    review_archive: DataFrame,
    output: str,
) -> DataFrame:
    """Write ``history.parquet`` and ``reviews.parquet`` in ``output``, and summarise the versions.

    The second table has the ids, time and business version of every dated review, exported or
    delivered. The summary gives each version's main values and its distinct reviews.
    """
    require_paths_absent(businesses.sparkSession, output)
    versions = build_business_history(businesses, business_archive)
    history = write_table(versions, f"{output}/history.parquet")

    archived_reviews = parse_records(
        filter_data_lines(review_archive), exports.REVIEWS
    ).where("review_id IS NOT NULL")
    all_reviews = parse_review_dates(
        reviews.unionByName(archived_reviews.select(*schemas.REVIEW_COLUMNS))
    )
    versioned_reviews = with_effective_version(
        all_reviews.drop("year").where("review_ts IS NOT NULL"), history
    )
    review_counts = (
        write_table(versioned_reviews, f"{output}/reviews.parquet")
        .groupBy("business_id", "version")
        .agg(F.count_distinct("review_id").alias("n_reviews"))
    )
    summary_columns = ("valid_from", "valid_to", "name", "city", "stars", "categories")
    return history.join(review_counts, ["business_id", "version"], "left").selectExpr(
        "business_id",
        "version",
        *summary_columns,
        "coalesce(n_reviews, 0) AS n_reviews",
    )
