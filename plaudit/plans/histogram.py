"""Exact order statistics of integer values, computed from a histogram.

Degrees, lengths and scores have low cardinality regardless of row count, so aggregating to counts
per value first keeps the window small at any scale.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_running_counts(
    histogram: DataFrame, group_cols: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Add each group's inclusive cumulative count ``n_up_to`` and total count ``n_total``."""
    group_window = Window.partitionBy(*group_cols)
    return histogram.withColumns(
        {
            "n_up_to": F.sum(count_col).over(group_window.orderBy(value_col)),
            "n_total": F.sum(count_col).over(group_window),
        }
    )


def value_at_position(value_col: str, position_sql: str) -> Column:
    """Return an aggregate for the value at the 1-based position given by ``position_sql``."""
    return F.expr(f"min(CASE WHEN n_up_to >= {position_sql} THEN {value_col} END)")


def median(value_col: str) -> Column:
    """Return an aggregate for the median, averaging the two middle values if the count is even."""
    return (
        value_at_position(value_col, "(n_total + 1) div 2")
        + value_at_position(value_col, "n_total div 2 + 1")
    ) / 2
