"""Nearest-neighbour search that avoids all-pairs comparisons in dense areas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.functions.geo import distance_to_other_metres, round_metres
from plaudit.plans.grid import SpatialGrid, with_other_prefix
from plaudit.plans.skew import fan_out_join
from plaudit.plans.workspace import materialize, union_materialized


def find_nearest_within(
    queries: DataFrame,
    targets: DataFrame,
    radii_m: Sequence[int],
    on: Sequence[str] = (),
    where: str = "true",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the distinct ``queries`` with a target in range, and whole ``metres`` to the nearest.

    The search expands through ``radii_m``, retrying only unmatched query points, so large radii
    are used only where targets are sparse. A target must match on the join keys ``on`` and satisfy
    the SQL predicate ``where``. The target's ``keep`` columns break ties and are added to the result.
    """
    query_cols = queries.columns
    results = []
    for radius_m in radii_m:
        grid = SpatialGrid(radius_m)
        pairs = fan_out_join(
            grid.around(queries, radius_m),
            with_other_prefix(grid.place(targets)),
            ["cell", *on],
        )
        matches = (
            pairs.withColumn("metres", round_metres(distance_to_other_metres()))
            .where(f"metres <= {radius_m:d} AND ({where})")
            .groupBy(*query_cols)
            .agg(F.min(F.struct("metres", *keep)).alias("nearest"))
        )
        results.append(materialize(matches.select(*query_cols, "nearest.*")))
        queries = queries.join(results[-1], query_cols, "left_anti")
    return union_materialized(results)
