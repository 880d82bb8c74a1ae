"""Business catalog parsing and aggregations by city, postal code and category."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.functions.values import (
    parse_categories,
    is_malformed,
    assert_valid_row,
    plain_decimal,
    whole_count,
)
from plaudit.plans.ranking import rank_all, top_k
from plaudit.plans.skew import skew_join
from plaudit.plans.workspace import materialize_measured

HAS_VALID_COORDINATES = "abs(latitude) <= 90 AND abs(longitude) <= 180"

_NUMERIC_PARSERS = {
    "latitude": plain_decimal,
    "longitude": plain_decimal,
    "stars": plain_decimal,
    "review_count": whole_count,
}


def cast_business_columns(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Cast coordinates, ratings and review counts to numeric types, without validating ranges.

    Malformed numbers become null and are counted in ``n_bad_values``, or fail the job if ``strict``
    is set. Postal codes remain strings to preserve leading zeros.
    """
    parsed = {name: parse(F.col(name)) for name, parse in _NUMERIC_PARSERS.items()}
    n_bad = sum(
        is_malformed(F.col(name), value).cast("int") for name, value in parsed.items()
    )
    typed = raw.withColumns({**parsed, "n_bad_values": n_bad})
    if not strict:
        return typed
    is_invalid = F.col("n_bad_values") > 0
    return typed.where(
        assert_valid_row(is_invalid, "malformed number in business", "business_id")
    )


def avg_rating_by_city(businesses: DataFrame) -> DataFrame:
    """Compute the unweighted mean rating per exact city string, ignoring state."""
    return businesses.groupBy("city").agg(
        F.count("*").alias("n_businesses"),
        F.count("stars").alias("n_rated"),
        F.avg("stars").alias("avg_stars"),
    )


def postal_centroids(businesses: DataFrame) -> DataFrame:
    """Compute the mean coordinates per postal code, using businesses that have both coordinates."""
    return businesses.groupBy("postal_code").agg(
        F.expr("count_if(latitude IS NOT NULL AND longitude IS NOT NULL) AS n_points"),
        F.expr("avg(latitude) FILTER (WHERE longitude IS NOT NULL) AS latitude"),
        F.expr("avg(longitude) FILTER (WHERE latitude IS NOT NULL) AS longitude"),
    )


def _explode_categories(businesses: DataFrame, *columns: str) -> DataFrame:
    return businesses.select(
        F.explode(parse_categories("categories")).alias("category"), *columns
    )


def top_categories(
    businesses: DataFrame, k: int = 10, split: bool = False
) -> DataFrame:
    """Return the ``k`` most frequent category lists, or individual categories if ``split``."""
    values = _explode_categories(businesses).toDF("categories") if split else businesses
    counts = values.groupBy("categories").agg(F.count("*").alias("n_businesses"))
    return top_k(counts, k, [F.desc("n_businesses"), "categories"])


def category_ratings(businesses: DataFrame) -> DataFrame:
    """Rank individual categories by business count and compute the mean rating of each."""
    categories = (
        _explode_categories(businesses, "stars")
        .groupBy("category")
        .agg(F.count("*").alias("n_businesses"), F.avg("stars").alias("avg_stars"))
    )
    ranked = rank_all(categories, [F.desc("n_businesses"), "category"])
    return ranked.select("category", "rank", "n_businesses", "avg_stars")


def category_pairs(businesses: DataFrame) -> DataFrame:
    """Count co-occurring category pairs and compute their ``lift`` (observed / expected frequency).

    Identical category lists are pre-aggregated. Pairs are generated only within each business's
    list, so every generated pair appears in the result.
    """
    category_lists, metrics = materialize_measured(
        businesses.groupBy(F.sort_array(parse_categories("categories")).alias("items"))
        .count()
        .where("size(items) > 0"),
        n_listed=F.sum("count"),
    )
    items = category_lists.select(
        "*", F.posexplode("items").alias("position", "category_a")
    )
    totals = items.groupBy("category_a").agg(F.sum("count").alias("n_a"))
    later_items = F.expr(
        "explode(slice(items, position + 2, size(items))) AS category_b"
    )
    pairs = (
        items.select("category_a", later_items, "count")
        .groupBy("category_a", "category_b")
        .agg(F.sum("count").alias("n_businesses"))
    )
    pairs = skew_join(pairs, totals, "category_a")
    pairs = skew_join(pairs, totals.toDF("category_b", "n_b"), "category_b")
    lift = (
        F.col("n_businesses")
        * float(metrics["n_listed"] or 0)
        / F.expr("double(n_a) * n_b")
    )
    return pairs.select("category_a", "category_b", "n_businesses", lift.alias("lift"))
