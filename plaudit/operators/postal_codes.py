"""Suggest postal codes for businesses that are missing one."""

from pyspark.sql import DataFrame

from plaudit.operators.businesses import HAS_VALID_COORDINATES, postal_centroids
from plaudit.plans.grid import COORDINATE_COLUMNS
from plaudit.plans.nearest import find_nearest_within
from plaudit.plans.skew import skew_join
from plaudit.plans.workspace import leaves_one_table, materialize


@leaves_one_table
def suggest_postal_codes(businesses: DataFrame, radius_m: int = 25_000) -> DataFrame:
    """Suggest the nearest centroid's code for businesses with valid coordinates but no postal code.

    Distances are compared in whole metres, with ties broken by the smallest code. The suggestion is
    null if no centroid is within ``radius_m``.
    """
    located = businesses.where(HAS_VALID_COORDINATES)
    missing_code = located.where("postal_code IS NULL").select(
        "business_id", *COORDINATE_COLUMNS
    )
    centroids = materialize(postal_centroids(located.where("postal_code IS NOT NULL")))
    radii_m = [max(1, radius_m // 16), radius_m]
    points = missing_code.select(*COORDINATE_COLUMNS).distinct()
    nearest = find_nearest_within(points, centroids, radii_m, keep=["postal_code"])
    return skew_join(missing_code, nearest, COORDINATE_COLUMNS, "left").selectExpr(
        "business_id", "postal_code AS suggested_code", "metres AS distance_m"
    )
