"""Per-group running totals that handle skewed groups too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plaudit.plans.workspace import materialize


def with_exclusive_running_sum(
    df: DataFrame,
    group_col: str,
    order: Sequence[Column | str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the sum of ``value_col`` over the preceding rows of each row's group.

    ``group_col`` must be non-null and ``order`` must be a total order within each group. Rows are
    range-partitioned and summed within each partition, so the group-wide window only processes one
    subtotal per partition.
    """
    partitioned = materialize(
        df.repartitionByRange(group_col, *order).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    cumulative_total = F.sum("_total").over(
        Window.partitionBy(group_col).orderBy("_range")
    )
    offsets = (
        partitioned.groupBy(group_col, "_range")
        .agg(F.sum(value_col).alias("_total"))
        .select(
            group_col, "_range", (cumulative_total - F.col("_total")).alias("_offset")
        )
        .where("_offset != 0")
    )
    local_window = Window.partitionBy(group_col, "_range").orderBy(*order)
    local_sum = F.sum(value_col).over(
        local_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    exclusive_sum = F.coalesce("_offset", F.lit(0)) + local_sum - F.col(value_col)
    return partitioned.join(offsets, [group_col, "_range"], "left").select(
        *df.columns, exclusive_sum.alias(output_col)
    )
