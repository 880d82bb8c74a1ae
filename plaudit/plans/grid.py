"""A global spatial grid that turns radius searches into equi-joins on a ``cell`` ID."""

import math

from pyspark.sql import DataFrame

from plaudit.functions.geo import EARTH_RADIUS_M

COORDINATE_COLUMNS = ("latitude", "longitude")

_CELL_ID_SQL = "shiftleft(_band, 32) + pmod(_column, _width)"


def with_other_prefix(points: DataFrame, *extra_cols: str) -> DataFrame:
    """Prefix the coordinate columns and ``extra_cols`` with ``other_`` to disambiguate a join."""
    return points.withColumnsRenamed(
        {name: f"other_{name}" for name in (*COORDINATE_COLUMNS, *extra_cols)}
    )


def _column_index_sql(longitude: str) -> str:
    return f"floor(({longitude} + 180) / 360 * _width)"


def _metres_to_degrees(metres: float) -> float:
    return math.degrees(metres / EARTH_RADIUS_M)


class SpatialGrid:
    """A grid of latitude bands, each divided into cells at most ``cell_size_m`` wide.

    Bands have fewer cells towards the poles and wrap at the antimeridian, so a search covers only
    a few cells at any location. Points must have ``latitude`` and ``longitude`` columns.
    """

    def __init__(self, cell_size_m: float):
        self._side = f"{_metres_to_degrees(cell_size_m)!r}D"

    def place(self, points: DataFrame, output_col: str = "cell") -> DataFrame:
        """Add the ID of the cell containing each point as ``output_col``."""
        banded = points.selectExpr("*", f"{self._band('latitude')} AS _band")
        indexed = self._with_width(banded).selectExpr(
            "*", f"{_column_index_sql('longitude')} AS _column"
        )
        return indexed.selectExpr(*points.columns, f"{_CELL_ID_SQL} AS {output_col}")

    def around(self, points: DataFrame, radius_m: int) -> DataFrame:
        """Explode each point into one row per ``cell`` that may hold a point within ``radius_m``.

        The radius is padded by one metre because distances are rounded to whole metres.
        """
        radius = f"{_metres_to_degrees(radius_m + 1)!r}D"
        south = self._band(f"greatest(latitude - {radius}, -90D)")
        north = self._band(f"least(latitude + {radius}, 90D)")
        sine = f"least(sin(radians({radius})) / cos(radians(latitude)), 1D)"
        half_span = f"if(abs(latitude) + {radius} >= 90, 180D, degrees(asin({sine})))"
        banded = points.selectExpr(
            "*",
            f"{half_span} AS _half_span",
            f"explode(sequence({south}, {north})) AS _band",
        )
        west = _column_index_sql("longitude - _half_span")
        east = _column_index_sql("longitude + _half_span")
        indexed = self._with_width(banded).selectExpr(
            "*",
            f"explode(sequence({west}, least({east}, {west} + _width - 1))) AS _column",
        )
        return indexed.selectExpr(*points.columns, f"{_CELL_ID_SQL} AS cell")

    def _band(self, latitude: str) -> str:
        return f"floor({latitude} / {self._side})"

    def _with_width(self, banded: DataFrame) -> DataFrame:
        widest_latitude = f"if(_band < 0, _band + 1, _band) * {self._side}"
        n_cells = (
            f"greatest(ceil(360 * cos(radians({widest_latitude})) / {self._side}), 1)"
        )
        return banded.selectExpr("*", f"{n_cells} AS _width")
