"""Exact counts of nearby businesses that share a category, scalable to dense areas.

To avoid double counting, two businesses match only on their most frequent shared category. Within
a category, matching therefore depends only on a business's coordinates and its more frequent
categories (``commoner``). Businesses with the same values are pre-aggregated into one *site*, which
reduces an address with many businesses to a few sites per category.

If a grid cell still holds a *dense group* of sites with the same category keys, they are aggregated
into nested subcells instead of being compared pairwise. A subcell entirely within the radius
contributes its totals directly, and only subcells that cross the boundary are expanded.
"""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plaudit.functions.geo import (
    haversine_metres,
    distance_to_other_metres,
    round_metres,
)
from plaudit.functions.values import parse_categories
from plaudit.operators.businesses import HAS_VALID_COORDINATES
from plaudit.plans.grid import COORDINATE_COLUMNS, SpatialGrid, with_other_prefix
from plaudit.plans.nearest import find_nearest_within
from plaudit.plans.skew import fan_out_join, skew_join
from plaudit.plans.workspace import (
    leaves_one_table,
    materialize,
    materialize_with_count,
)

DENSE_CELL_THRESHOLD = 200

_SITE_KEYS = [*COORDINATE_COLUMNS, "category", "commoner"]
_DENSE_GROUP_KEYS = ["cell", "category", "other_commoner"]
_SUM_COLUMNS = ("n", "n_rated", "total_stars")

# Size ratio between successive subcell levels, and between nearest-neighbour search radii.
_SUBDIVISION_FACTOR = 6
_SUBDIVISION_LEVELS = 3

# Any two points in a cell of this size are less than half a metre apart, which rounds to 0.
_SAME_LOCATION_TOLERANCE_M = 0.35

_IS_SELF_MATCH = """n = 1 AND latitude = other_latitude AND longitude = other_longitude
                AND commoner = other_commoner"""


@leaves_one_table
def nearby_competitors(
    businesses: DataFrame, radius_m: int = 500, crowd_size: int = DENSE_CELL_THRESHOLD
) -> DataFrame:
    """Summarize the competitors within ``radius_m`` of each business with valid coordinates.

    A competitor is another business that shares a category. Returns the competitor count, the
    distance to the nearest in whole metres and their mean rating. ``crowd_size`` is the dense group
    threshold and affects only performance.
    """
    located = businesses.where(HAS_VALID_COORDINATES)
    listings = materialize(_explode_category_listings(located))
    sites = listings.groupBy(*_SITE_KEYS).agg(
        F.count("*").alias("n"),
        F.count("stars").alias("n_rated"),
        F.sum("stars").alias("total_stars"),
    )
    partial_results = _findings(sites, radius_m, crowd_size)
    combined = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), partial_results
    )
    site_stats = materialize(
        combined.groupBy(*_SITE_KEYS).agg(
            *_sum_aggregates(), F.min("metres").alias("metres")
        )
    )

    # Subtract the self-match: each business matches itself once, on its most frequent category.
    competitor_stars_sum = "sum(total_stars) - coalesce(stars, 0)"
    n_rated_competitors = "sum(n_rated) - int(stars IS NOT NULL)"
    totals = (
        skew_join(listings, site_stats, _SITE_KEYS)
        .groupBy("business_id", "stars")
        .agg(
            F.expr("sum(n) - 1 AS n_competitors"),
            F.min("metres").alias("nearest_m"),
            F.expr(
                f"try_divide({competitor_stars_sum}, {n_rated_competitors}) AS competitor_stars"
            ),
        )
        .drop("stars")
    )
    result = located.select("business_id").join(totals, "business_id", "left")
    return result.fillna({"n_competitors": 0})


def _sum_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in _SUM_COLUMNS]


def _explode_category_listings(located: DataFrame) -> DataFrame:
    """Return one row per business and category, with more frequent categories in ``commoner``."""
    category = F.explode(parse_categories("categories")).alias("category")
    exploded = located.select("business_id", *COORDINATE_COLUMNS, "stars", category)
    frequencies = materialize(exploded.groupBy("category").count())
    preceding_window = (
        Window.partitionBy("business_id")
        .orderBy(F.desc("count"), "category")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    more_frequent = F.collect_list("category").over(preceding_window).alias("commoner")
    return skew_join(exploded, frequencies, "category").select(
        *exploded.columns, more_frequent
    )


def _findings(sites: DataFrame, radius_m: int, crowd_size: int) -> Iterator[DataFrame]:
    """Yield partial results per site: sums over nearby sites, distances in ``metres``, or both."""
    grid = SpatialGrid(radius_m)
    sites = materialize(grid.place(sites))
    queries = grid.around(sites.select(*_SITE_KEYS), radius_m)
    candidates = sites.withColumnRenamed("commoner", "other_commoner")
    dense_groups, n_dense_groups = materialize_with_count(
        candidates.groupBy(*_DENSE_GROUP_KEYS).count().where(f"count > {crowd_size:d}")
    )
    if n_dense_groups:
        dense_sites = materialize(
            skew_join(candidates, dense_groups, _DENSE_GROUP_KEYS, "left_semi")
        )
        dense_queries = materialize(
            skew_join(queries, dense_groups, ["cell", "category"], "left_semi")
        )
        yield from _aggregate_dense_cells(dense_queries, dense_sites, radius_m)
        yield from _nearest_in_dense_cells(
            dense_queries.select(*_SITE_KEYS).distinct(), dense_sites, radius_m
        )
        candidates = skew_join(candidates, dense_groups, _DENSE_GROUP_KEYS, "left_anti")
    yield (
        _join_on_cell_and_category(queries, candidates)
        .withColumn("metres", round_metres(distance_to_other_metres()))
        .where(f"metres <= {radius_m:d}")
        .selectExpr(
            *_SITE_KEYS, *_SUM_COLUMNS, f"if({_IS_SELF_MATCH}, NULL, metres) AS metres"
        )
    )


def _join_on_cell_and_category(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Join on cell and category, keeping each pair only for its most frequent shared category."""
    pairs = fan_out_join(queries, with_other_prefix(candidates), ["cell", "category"])
    return pairs.where("NOT arrays_overlap(commoner, other_commoner)")


def _aggregate_dense_cells(
    queries: DataFrame, dense_sites: DataFrame, radius_m: int
) -> Iterator[DataFrame]:
    """Yield sums for subcells fully within each site's radius, from dense groups down to sites."""
    intersects = (
        round_metres(distance_to_other_metres() - F.col("extent_m")) <= radius_m
    )
    is_inside = round_metres(distance_to_other_metres() + F.col("extent_m")) <= radius_m

    def expand_boundary_cells(
        pairs: DataFrame, children: DataFrame, keys: list[str]
    ) -> DataFrame:
        boundary = pairs.where(intersects & ~is_inside).select(
            *COORDINATE_COLUMNS, "commoner", *keys
        )
        return fan_out_join(materialize(boundary), with_other_prefix(children), keys)

    keys = _DENSE_GROUP_KEYS
    levels = [
        _join_on_cell_and_category(queries, _summarize_subcells(dense_sites, keys))
    ]
    for level in range(1, _SUBDIVISION_LEVELS + 1):
        child_keys = [*keys, f"patch_{level}"]
        dense_sites = SpatialGrid(radius_m / _SUBDIVISION_FACTOR**level).place(
            dense_sites, child_keys[-1]
        )
        levels.append(
            expand_boundary_cells(
                levels[-1], _summarize_subcells(dense_sites, child_keys), keys
            )
        )
        keys = child_keys
    levels.append(
        expand_boundary_cells(
            levels[-1], dense_sites.selectExpr("*", "0D AS extent_m"), keys
        )
    )
    return (
        pairs.where(is_inside).select(*_SITE_KEYS, *_SUM_COLUMNS) for pairs in levels
    )


def _summarize_subcells(dense_sites: DataFrame, keys: list[str]) -> DataFrame:
    """Compute the sums, centre and bounding radius ``extent_m`` of each subcell."""
    min_abs_lat = "greatest(min(latitude), -max(latitude), 0D)"
    half_height, half_width = (
        f"(max({name}) - min({name})) / 2" for name in COORDINATE_COLUMNS
    )
    extent_m = haversine_metres(half_height, half_width, min_abs_lat, min_abs_lat) * (
        1 + 1e-6
    )
    centre = (
        F.expr(f"(min({name}) + max({name})) / 2 AS {name}")
        for name in COORDINATE_COLUMNS
    )
    return dense_sites.groupBy(*keys).agg(
        *_sum_aggregates(), extent_m.alias("extent_m"), *centre
    )


def _nearest_in_dense_cells(
    query_sites: DataFrame, dense_sites: DataFrame, radius_m: int
) -> Iterator[DataFrame]:
    """Yield each site's distance in ``metres`` to its nearest competitor in a dense group."""
    fine_grid = SpatialGrid(_SAME_LOCATION_TOLERANCE_M)
    join_keys = ["spot", "category"]
    colocated = (
        fine_grid.place(dense_sites, "spot")
        .groupBy(*join_keys)
        .agg(*_sum_aggregates())
        .where("n > 1")
    )
    joined = materialize(
        skew_join(fine_grid.place(query_sites, "spot"), colocated, join_keys, "left")
    )
    yield joined.where("n IS NOT NULL").selectExpr(*_SITE_KEYS, "0L AS metres")
    yield find_nearest_within(
        joined.where("n IS NULL").select(*_SITE_KEYS),
        dense_sites.drop("cell"),
        [
            max(1, radius_m // _SUBDIVISION_FACTOR**level)
            for level in range(_SUBDIVISION_LEVELS, -1, -1)
        ],
        on=["category"],
        where=f"NOT ({_IS_SELF_MATCH})",
    )
