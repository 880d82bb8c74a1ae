"""Repair the city spellings and coordinates that distort city ratings and postal centroids.

Businesses are grouped by ``town``: their state and their trimmed, lowercased city. Each group's
most frequent spelling and median coordinates serve as its reference values.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit import schemas
from plaudit.filesystem import require_paths_absent
from plaudit.functions.geo import haversine_metres
from plaudit.functions.values import plain_decimal
from plaudit.plans.ranking import rank_all, top_k_per_group
from plaudit.plans.skew import skew_join
from plaudit.plans.workspace import leaves_one_table, materialize
from plaudit.sources.sinks import write_table

REPAIRED_COLUMNS = ("city", "latitude", "longitude")


@leaves_one_table
def clean_catalog(
    businesses: DataFrame, radius_km: float = 100, min_points: int = 5
) -> DataFrame:
    """Repair the raw catalog, adding a ``location`` status and the original values as ``given``.

    Each city is replaced by its town's most frequent trimmed spelling (the smallest on a tie), and
    a blank city becomes null. A point is valid if its coordinates are in range and are not the
    placeholder (0, 0). A valid point is accepted if it is within ``radius_km`` of the lower medians
    of its town's valid points, or if the town has fewer than ``min_points`` valid points.

    ``location`` is ``ok`` if the point is accepted, ``swapped`` if it is accepted with latitude and
    longitude swapped (the swap is applied), ``far`` if it is valid but not accepted, and otherwise
    ``missing``, with the coordinates set to null.
    """
    spelling = F.nullif(F.trim("city"), F.lit(""))
    town_key = F.when(
        spelling.isNotNull(), F.struct("state", F.lower(spelling).alias("name"))
    )
    parsed = businesses.select(
        *schemas.BUSINESS_COLUMNS,
        town_key.alias("town"),
        plain_decimal(F.col("latitude")).alias("north"),
        plain_decimal(F.col("longitude")).alias("east"),
    )
    with_town = parsed.where("town IS NOT NULL")
    spelling_counts = with_town.groupBy("town", spelling.alias("spelling")).count()
    canonical = top_k_per_group(
        spelling_counts, ["town"], 1, [F.desc("count"), "spelling"]
    )
    towns = canonical.select("town", "spelling").join(
        _compute_city_centres(with_town, min_points), "town", "left"
    )

    location_status = (
        F.when(_is_within_radius("north", "east", radius_km), "ok")
        .when(_is_within_radius("east", "north", radius_km), "swapped")
        .when(_is_valid_coordinate("north", "east"), "far")
        .otherwise("missing")
    )

    def repair_coordinate(column: str, other: str) -> Column:
        return F.expr(
            f"if(location = 'missing', NULL, if(location = 'swapped', {other}, {column}))"
        )

    return (
        skew_join(parsed, materialize(towns), "town", "left")
        .withColumns(
            {"location": location_status, "given": F.struct(*REPAIRED_COLUMNS)}
        )
        .withColumns(
            {
                "city": F.col("spelling"),
                "latitude": repair_coordinate("latitude", "longitude"),
                "longitude": repair_coordinate("longitude", "latitude"),
            }
        )
        .select(*schemas.BUSINESS_COLUMNS, "location", "given")
    )


def build_repair_log(cleaned: DataFrame) -> DataFrame:
    """Return ``business_id``, ``column``, ``old_value`` and ``new_value`` per changed value."""
    stack_args = ", ".join(
        f"'{name}', given.{name}, {name}" for name in REPAIRED_COLUMNS
    )
    stack_expr = f"stack({len(REPAIRED_COLUMNS)}, {stack_args}) AS (`column`, old_value, new_value)"
    return cleaned.selectExpr("business_id", stack_expr).where(
        "old_value IS DISTINCT FROM new_value"
    )


def run_cleaning_job(businesses: DataFrame, output: str) -> DataFrame:
    """Write ``businesses.parquet`` and ``repairs.parquet`` in ``output``.

    The first can take the place of the export in any other job. Returns each business's city,
    numeric coordinates and ``location``.
    """
    require_paths_absent(businesses.sparkSession, output)
    cleaned = clean_catalog(businesses)
    write_table(
        cleaned.select(*schemas.BUSINESS_COLUMNS), f"{output}/businesses.parquet"
    )
    write_table(build_repair_log(cleaned), f"{output}/repairs.parquet")
    coordinates = (F.col(name).cast("double") for name in ("latitude", "longitude"))
    return cleaned.select("business_id", "city", *coordinates, "location")


def _is_valid_coordinate(lat: str, lon: str) -> Column:
    return F.expr(
        f"abs({lat}) <= 90 AND abs({lon}) <= 180 AND ({lat} != 0 OR {lon} != 0)"
    )


def _is_within_radius(lat: str, lon: str, radius_km: float) -> Column:
    distance_m = haversine_metres(
        f"{lat} - centre_north", f"{lon} - centre_east", lat, "centre_north"
    )
    return _is_valid_coordinate(lat, lon) & (
        F.isnull("centre_north") | (distance_m <= 1000 * radius_km)
    )


def _compute_city_centres(businesses: DataFrame, min_points: int) -> DataFrame:
    """Compute the exact lower median of each town's latitudes and longitudes.

    Ranking is range-partitioned, so it scales to towns of any size.
    """
    points = businesses.where(_is_valid_coordinate("north", "east"))
    coordinates = points.unpivot(
        ["town", "business_id"], ["north", "east"], "axis", "degrees"
    )
    median_ranks = (
        points.groupBy("town")
        .count()
        .where(F.col("count") >= min_points)
        .selectExpr("town", "(count + 1) div 2 AS rank")
    )
    medians = (
        F.max(F.when(F.col("axis") == axis, F.col("degrees"))).alias(f"centre_{axis}")
        for axis in ("north", "east")
    )
    ranked = rank_all(coordinates, ["degrees", "business_id"], group=["town", "axis"])
    return ranked.join(median_ranks, ["town", "rank"]).groupBy("town").agg(*medians)
