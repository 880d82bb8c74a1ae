"""Great-circle distances on a spherical Earth."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000


def haversine_metres(
    latitude_delta: str, longitude_delta: str, latitude_a: str, latitude_b: str
) -> Column:
    """Compute the haversine distance in metres. Arguments are SQL expressions in degrees."""
    haversine = f"""pow(sin(radians({latitude_delta}) / 2), 2)
        + cos(radians({latitude_a})) * cos(radians({latitude_b}))
          * pow(sin(radians({longitude_delta}) / 2), 2)"""
    return F.expr(f"{2 * EARTH_RADIUS_M} * asin(sqrt(least({haversine}, 1D)))")


def round_metres(metres: Column) -> Column:
    """Round to the nearest metre, the precision at which distances are compared."""
    return F.floor(metres + 0.5)


def distance_to_other_metres() -> Column:
    """Compute metres from ``latitude``/``longitude`` to ``other_latitude``/``other_longitude``."""
    return haversine_metres(
        "other_latitude - latitude",
        "other_longitude - longitude",
        "latitude",
        "other_latitude",
    )
