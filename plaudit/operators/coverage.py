"""Review and reviewer coverage metrics, computed by joining reviews to the business catalog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.functions.sketches import estimate_distinct_count
from plaudit.plans.skew import skew_join


def join_reviews_to_businesses(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Inner join reviews to businesses. Column order is the join key, review, then business."""
    return skew_join(reviews, businesses, "business_id")


def reconcile_review_counts(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Compare each business's ``declared`` review count to its ``observed`` distinct review ids."""
    observed = (
        reviews.where("business_id IS NOT NULL")
        .groupBy("business_id")
        .agg(F.count_distinct("review_id").alias("observed"))
    )
    declared = businesses.selectExpr(
        "business_id", "review_count AS declared", "true AS listed"
    )
    status = """CASE WHEN listed IS NULL THEN 'not_in_catalog'
                     WHEN declared IS NULL THEN 'no_declared_count'
                     WHEN observed = declared THEN 'equal'
                     WHEN observed < declared THEN 'fewer'
                     ELSE 'more' END AS status"""
    return (
        declared.join(observed, "business_id", "full")
        .fillna({"observed": 0})
        .selectExpr("business_id", "declared", "observed", status)
    )


def region_rollup(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Roll up review counts and exact distinct user and business counts by state, city and year.

    ``level`` is ``year``, ``city``, ``state`` or ``all``, and distinguishes subtotals from groups
    with a null key. Users and businesses are deduplicated with their ids in the shuffle key, so
    even the grand total is distributed across all tasks.
    """
    regions = businesses.select("business_id", "state", "city")
    entity_counts = (
        skew_join(
            reviews.select("business_id", "user_id", "year"), regions, "business_id"
        )
        .selectExpr(
            "state",
            "city",
            "year",
            "stack(2, true, user_id, false, business_id) AS (is_user, id)",
        )
        .groupBy("state", "city", "year", "is_user", "id")
        .agg(F.count("*").alias("n_reviews"))
    )
    rollup_keys = ["state", "city", "year"]
    grouping_sets = [
        ["is_user", "id", *rollup_keys[:depth]] for depth in range(len(rollup_keys) + 1)
    ]
    level = "element_at(array('year', 'city', 'state', 'all'), bit_count(grouping_id()) + 1)"
    return (
        entity_counts.groupingSets(grouping_sets, "is_user", "id", *rollup_keys)
        .agg(F.expr(f"{level} AS level"), F.sum("n_reviews").alias("n_reviews"))
        .groupBy("level", *rollup_keys)
        .agg(
            F.expr("sum(if(is_user, 0, n_reviews)) AS n_reviews"),
            F.expr("count_if(is_user AND id IS NOT NULL) AS n_reviewers"),
            F.expr("count_if(NOT is_user) AS n_businesses"),
        )
    )


def infer_home_cities(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Infer each user's home city as the one where they reviewed the most distinct businesses."""
    user_reviews = reviews.where("user_id IS NOT NULL").select("business_id", "user_id")
    cities = businesses.where("city IS NOT NULL").select("business_id", "state", "city")
    return (
        skew_join(user_reviews, cities, "business_id")
        .groupBy("user_id", "state", "city")
        .agg(F.count_distinct("business_id").alias("n_here"))
        .groupBy("user_id")
        .agg(
            F.expr("min(struct(-n_here, state, city)) AS home"),
            F.max("n_here").alias("n_home"),
            F.sum("n_here").alias("n_businesses"),
            F.count("*").alias("n_cities"),
        )
        .select(
            "user_id", "home.state", "home.city", "n_home", "n_businesses", "n_cities"
        )
    )


def build_reviewer_sketches(
    reviews: DataFrame, businesses: DataFrame, precision: int = 13
) -> DataFrame:
    """Compute ``n_reviews`` and a HyperLogLog ``sketch`` of user ids per city and year.

    A sketch has at most ``2 ** precision`` registers; the default has about 1.2% relative error.
    """
    dated = reviews.where("user_id IS NOT NULL AND year IS NOT NULL")
    cities = businesses.where("city IS NOT NULL").select("business_id", "city")
    return (
        skew_join(dated.select("business_id", "user_id", "year"), cities, "business_id")
        .groupBy("city", "year")
        .agg(
            F.count("*").alias("n_reviews"),
            F.hll_sketch_agg("user_id", precision).alias("sketch"),
        )
    )


def estimate_distinct_reviewers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per city and year, per city and overall.

    Requires only the output of ``build_reviewer_sketches``.
    """
    return sketches.rollup("city", "year").agg(
        F.sum("n_reviews").alias("n_reviews"),
        estimate_distinct_count(F.hll_union_agg("sketch")).alias("approx_reviewers"),
    )
