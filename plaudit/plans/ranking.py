"""Ranking helpers that avoid shuffling a whole table or a large group into a single partition.

Every ``order`` must be total (end in a unique key), so that results do not depend on partitioning.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plaudit.plans.joins import null_safe_join
from plaudit.plans.sizing import coalesce_if_small
from plaudit.plans.skew import fan_out_join
from plaudit.plans.workspace import materialize

SortOrder = Sequence[Column | str]

_MAX_TIER_WIDTH = 4096


def top_k(rows: DataFrame, k: int, order: SortOrder, first_rank: int = 1) -> DataFrame:
    """Return the top ``k`` rows with ``rank`` prepended. Each task emits only its local top ``k``."""
    rank = F.row_number().over(Window.orderBy(*order)) + (first_rank - 1)
    return rows.orderBy(*order).limit(k).select(rank.alias("rank"), "*")


def top_k_per_group(
    rows: DataFrame, group: Sequence[str], k: int, order: SortOrder, first_rank: int = 1
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their ``rank``.

    Spark applies a limit on ``row_number`` both before and after the shuffle, so each task
    shuffles at most ``k`` rows even for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    top_rows = rows.withColumn("rank", row_number).where(f"rank <= {k:d}")
    return (
        top_rows
        if first_rank == 1
        else top_rows.withColumn("rank", F.col("rank") + (first_rank - 1))
    )


def rank_all(
    rows: DataFrame, order: SortOrder, first_rank: int = 1, group: Sequence[str] = ()
) -> DataFrame:
    """Prepend a ``rank`` column to all rows, ranking globally or within each ``group``.

    Rows are range-partitioned, sorted and numbered within each partition. Only the per-partition
    row counts go through a window, which converts them to offsets.
    """
    sorted_rows = materialize(
        rows.orderBy(*group, *order).selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _slot",
        )
    )
    running_count = F.sum("_size").over(Window.partitionBy(*group).orderBy("_range"))
    offsets = (
        coalesce_if_small(sorted_rows)
        .groupBy(*group, "_range")
        .agg(F.count("*").alias("_size"), F.max("_slot").alias("_last_slot"))
        .select(
            *group, "_range", (running_count - F.col("_last_slot")).alias("_offset")
        )
    )
    if group:
        with_offsets = null_safe_join(sorted_rows, offsets, [*group, "_range"])
    else:
        # Inline one offset per shuffle partition, so the result is a plain scan with no join.
        offset_map = dict(offsets.collect())
        offsets_sql = ", ".join(
            f"{offset_map.get(i, 0)}L" for i in range(max(offset_map, default=0) + 1)
        )
        with_offsets = sorted_rows.selectExpr(
            "*", f"array({offsets_sql})[_range] AS _offset"
        )
    return with_offsets.select(
        F.expr(f"_slot + _offset + {first_rank - 1:d} AS rank"), *rows.columns
    )


def join_top_ranked(
    queries: DataFrame, ranked: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Join each query row to the matching rows whose 1-based ``rank`` is at most its ``depth``.

    Joining on the key alone would compare every query row with the whole ranking. Instead, ranks
    are bucketed into tiers of doubling width, and a row joins only the tiers up to its ``depth``.
    """
    tiers = F.explode(F.sequence(F.lit(1), _tier("depth")))
    pairs = fan_out_join(
        queries.withColumn("_tier", tiers),
        ranked.withColumn("_tier", _tier("rank")),
        [*on, "_tier"],
    )
    return pairs.where("rank <= depth").drop("_tier")


def _tier(rank: str) -> Column:
    """Map ranks 1-8 to tier 1, 9-16 to 2, 17-32 to 3 and so on, up to the maximum tier width."""
    log_tier = f"length(bin((least({rank}, {_MAX_TIER_WIDTH}) - 1) div 4))"
    return F.expr(f"{log_tier} + ({rank} - 1) div {_MAX_TIER_WIDTH}")
