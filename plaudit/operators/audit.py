"""Row counts and data quality checks that find defects in the raw exports affecting analytics."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.functions.text import decode_base64
from plaudit.functions.time import parse_review_time
from plaudit.functions.values import is_malformed, row_digest
from plaudit.operators.businesses import HAS_VALID_COORDINATES, cast_business_columns


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count (``n_rows``) of each table, keyed by ``table_name``."""
    counts = (
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("n_rows"))
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, counts)


def quality_audit(
    reviews: DataFrame, businesses: DataFrame, friendships: DataFrame
) -> DataFrame:
    """Return the affected ``n_rows`` per ``table_name`` and ``check_name``, including zeros."""
    checks = (
        _review_checks(reviews),
        _business_checks(businesses),
        _catalog_coverage_checks(reviews, businesses),
        _friendship_checks(friendships),
    )
    return reduce(DataFrame.unionByName, checks)


def _evaluate_checks(df: DataFrame, checks: Mapping[tuple[str, str], str]) -> DataFrame:
    """Evaluate SQL aggregates keyed by (table, check) in one pass and return one row per check."""

    def build_result(table: str, check: str, agg_expr: str) -> Column:
        return F.expr(
            f"struct('{table}' AS table_name, '{check}' AS check_name,"
            f" coalesce({agg_expr}, 0L) AS n_rows)"
        )

    results = F.array(
        *(build_result(*key, agg_expr) for key, agg_expr in checks.items())
    )
    return df.agg(results.alias("findings")).select(F.inline("findings"))


def _review_checks(reviews: DataFrame) -> DataFrame:
    # Group by a row digest to detect duplicates without shuffling the review text.
    distinct_rows = reviews.groupBy(
        "review_id",
        row_digest(reviews.columns).alias("digest"),
        F.isnull("user_id").alias("null_user"),
        F.isnull("business_id").alias("null_business"),
        F.isnull("review_text").alias("null_text"),
        is_malformed(F.col("review_text"), decode_base64("review_text")).alias(
            "undecodable_text"
        ),
        parse_review_time(F.col("review_date")).isNull().alias("undated"),
    ).agg(F.count("*").alias("n_copies"))
    flags = ("null_user", "null_business", "null_text", "undecodable_text", "undated")
    return _evaluate_checks(
        distinct_rows,
        {
            ("reviews", "total"): "sum(n_copies)",
            **{("reviews", flag): f"sum(if({flag}, n_copies, 0))" for flag in flags},
            ("reviews", "repeated_row"): "sum(n_copies - 1)",
            ("reviews", "repeated_id"): "sum(n_copies) - count(DISTINCT review_id)",
        },
    )


def _business_checks(businesses: DataFrame) -> DataFrame:
    return _evaluate_checks(
        cast_business_columns(businesses),
        {
            ("businesses", "total"): "count(*)",
            (
                "businesses",
                "bad_stars",
            ): "count(*) - count_if(stars >= 1 AND stars <= 5)",
            (
                "businesses",
                "bad_location",
            ): f"count(*) - count_if({HAS_VALID_COORDINATES})",
            ("businesses", "null_categories"): "count_if(categories IS NULL)",
        },
    )


def _catalog_coverage_checks(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    review_counts = (
        reviews.where("business_id IS NOT NULL").groupBy("business_id").count()
    )
    catalog_ids = businesses.selectExpr("business_id", "true AS listed")
    return _evaluate_checks(
        review_counts.join(catalog_ids, "business_id", "full"),
        {
            ("reviews", "unknown_business"): "sum(if(listed, 0, count))",
            ("businesses", "unreviewed"): "count_if(count IS NULL)",
        },
    )


def _friendship_checks(friendships: DataFrame) -> DataFrame:
    return _evaluate_checks(
        friendships.groupBy("src", "dst").agg(F.count("*").alias("n_copies")),
        {
            ("friendships", "total"): "sum(n_copies)",
            (
                "friendships",
                "null_end",
            ): "sum(if(src IS NULL OR dst IS NULL, n_copies, 0))",
            ("friendships", "self_loop"): "sum(if(src = dst, n_copies, 0))",
            ("friendships", "repeated_row"): "sum(n_copies - 1)",
        },
    )
