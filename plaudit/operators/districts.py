"""Cluster businesses into districts using exact grid-based DBSCAN.

Cells are small enough that all businesses in a cell are neighbours (Gan and Tao, "DBSCAN
Revisited", 2015). Every point in a cell with enough businesses is therefore a core point, with no
distance computation, and districts are connected components of a graph of cells rather than of
businesses. Businesses with identical coordinates are pre-aggregated into one site.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.functions.geo import (
    haversine_metres,
    distance_to_other_metres,
    round_metres,
)
from plaudit.graph.connectivity import label_connected_components
from plaudit.operators.businesses import HAS_VALID_COORDINATES
from plaudit.plans.grid import COORDINATE_COLUMNS, SpatialGrid, with_other_prefix
from plaudit.plans.ranking import top_k_per_group
from plaudit.plans.skew import fan_out_join, skew_join
from plaudit.plans.workspace import (
    leaves_one_table,
    materialize,
    materialize_with_count,
)

PROBES_PER_CELL = 12


@leaves_one_table
def business_districts(
    businesses: DataFrame,
    radius_m: int = 200,
    min_neighbours: int = 4,
    scouts_per_cell: int = PROBES_PER_CELL,
) -> DataFrame:
    """Assign ``is_core`` and ``district_id`` to each business with valid coordinates.

    A core business has at least ``min_neighbours`` others within ``radius_m``. Connected cores form
    a district, identified by its smallest core business id. Any other business gets the smallest
    district id among its core neighbours, or null if it has none. ``scouts_per_cell`` is the number
    of probe sites sampled per cell and affects only performance.
    """
    grid = SpatialGrid(radius_m / math.sqrt(2))
    located = businesses.where(HAS_VALID_COORDINATES).selectExpr(
        "business_id", "latitude", "if(longitude = 180, -180D, longitude) AS longitude"
    )
    points = located.groupBy(*COORDINATE_COLUMNS).agg(
        F.min("business_id").alias("site"), F.count("*").alias("n")
    )
    sites = materialize(grid.place(points))

    core_cells = (
        sites.groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .where(f"n > {min_neighbours:d}")
    )
    sparse_sites = skew_join(sites, core_cells, "cell", "left_anti")
    neighbours = materialize(_join_within_radius(sites, sparse_sites, grid, radius_m))
    non_core_sites = (
        neighbours.groupBy(F.col("other_site").alias("site"))
        .agg(F.sum("n").alias("n_around"))
        .where(f"n_around <= {min_neighbours:d}")
    )
    cores = materialize(sites.join(non_core_sites, "site", "left_anti"))

    cell_edges = _find_linked_cells(cores, grid, radius_m, scouts_per_cell)
    core_districts = materialize(_assign_district_ids(cores, cell_edges))
    border_candidates = neighbours.join(core_districts, "site").selectExpr(
        "other_latitude AS latitude", "other_longitude AS longitude", "district_id"
    )
    memberships = (
        cores.join(core_districts, "site")
        .selectExpr(*COORDINATE_COLUMNS, "district_id", "true AS is_core")
        .unionByName(border_candidates, allowMissingColumns=True)
        .groupBy(*COORDINATE_COLUMNS)
        .agg(
            F.bool_or("is_core").alias("is_core"),
            F.min("district_id").alias("district_id"),
        )
    )
    return (
        skew_join(located, memberships, COORDINATE_COLUMNS, "left")
        .drop(*COORDINATE_COLUMNS)
        .fillna({"is_core": False})
    )


def _explode_search_cells(
    sites: DataFrame, grid: SpatialGrid, radius_m: int
) -> DataFrame:
    """Return one row per site and ``cell`` to search, with the site's own cell as ``home``."""
    return grid.around(
        sites.selectExpr("site", *COORDINATE_COLUMNS, "cell AS home"), radius_m
    )


def _join_within_radius(
    sites: DataFrame, query_sites: DataFrame, grid: SpatialGrid, radius_m: int
) -> DataFrame:
    """Join ``sites`` to ``query_sites`` within ``radius_m``. Expects few query sites per cell."""
    queries = materialize(
        with_other_prefix(_explode_search_cells(query_sites, grid, radius_m), "site")
    )
    return fan_out_join(sites, queries, "cell").where(
        round_metres(distance_to_other_metres()) <= radius_m
    )


def _find_linked_cells(
    cores: DataFrame, grid: SpatialGrid, radius_m: int, scouts_per_cell: int
) -> DataFrame:
    """Return the edges between cells that contain neighbouring cores, including self-loops.

    A few probe sites sampled from each cell are checked first, which resolves every pair unless
    both cells are dense. Unresolved pairs are then checked exhaustively.
    """
    probes = top_k_per_group(
        cores, ["cell"], scouts_per_cell, [F.xxhash64("site"), "site"]
    )
    probe_matches = _join_within_radius(cores, probes, grid, radius_m)
    edges = materialize(probe_matches.select("home", "cell").distinct())
    dense_cells, n_dense_cells = materialize_with_count(
        _bounding_boxes(cores).where(f"n_sites > {scouts_per_cell:d}")
    )
    if n_dense_cells:
        queries = _explode_search_cells(
            skew_join(cores, dense_cells, "cell", "left_semi"), grid, radius_m
        )
        unresolved = skew_join(queries, edges, ["home", "cell"], "left_anti")
        edges = materialize(
            edges.unionByName(_compare_dense_cells(unresolved, dense_cells, radius_m))
        )
    return edges.toDF("src", "dst")


def _bounding_boxes(cores: DataFrame) -> DataFrame:
    return cores.groupBy("cell").agg(
        F.count("*").alias("n_sites"),
        F.min("latitude").alias("south"),
        F.max("latitude").alias("north"),
        F.expr("(min(longitude) + max(longitude)) / 2 AS meridian"),
        F.expr("(max(longitude) - min(longitude)) / 2 AS half_width"),
    )


def _compare_dense_cells(
    queries: DataFrame, boxes: DataFrame, radius_m: int
) -> DataFrame:
    """Find edges between dense cells, pruning sites too far from the other cell's bounding box."""
    metres_to_box = haversine_metres(
        "greatest(south - latitude, latitude - north, 0D)",
        "greatest(abs(pmod(longitude - meridian + 180, 360) - 180) - half_width, 0D)",
        "latitude",
        "greatest(abs(south), abs(north))",
    )
    candidates = materialize(
        skew_join(queries, boxes, "cell")
        .where(round_metres(metres_to_box) <= radius_m)
        .select("home", "cell", *COORDINATE_COLUMNS)
    )
    reversed_candidates = with_other_prefix(
        candidates.toDF("cell", "home", *COORDINATE_COLUMNS)
    )
    pairs = fan_out_join(
        candidates.where("home < cell"), reversed_candidates, ["home", "cell"]
    )
    matches = pairs.where(round_metres(distance_to_other_metres()) <= radius_m)
    return matches.select("home", "cell").distinct()


def _assign_district_ids(cores: DataFrame, cell_edges: DataFrame) -> DataFrame:
    """Return the ``district_id`` of each core ``site``."""
    labels = label_connected_components(cell_edges).toDF("cell", "label")
    labelled = materialize(skew_join(cores.select("site", "cell"), labels, "cell"))
    district_ids = labelled.groupBy("label").agg(F.min("site").alias("district_id"))
    return skew_join(labelled, district_ids, "label").select("site", "district_id")
