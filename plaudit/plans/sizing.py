"""Size checks for choosing a query plan. They use planner statistics and trigger no Spark job."""

import math
import re

from pyspark.sql import DataFrame, SparkSession

_MIN_BYTES_PER_TASK = 256 * 1024
_SATURATION_BYTES_PER_CORE = 64 * 1024 * 1024
_BYTES_TO_EXPLODE_IN_A_TASK = 8 * 1024 * 1024

_GENERATE_NODE_PATTERN = re.compile(r"^[ :+-]*Generate ", re.MULTILINE)


def estimated_bytes(df: DataFrame) -> int:
    """Return the planner's size estimate. For a file scan, this is the total file size."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def source_bytes(df: DataFrame) -> int:
    """Return the total size of the sources of ``df``, excluding those of unknown size."""
    default_size = (
        df.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))
    return sum(size for size in sizes if size < default_size)


def is_within_broadcast_threshold(df: DataFrame) -> bool:
    """Whether ``rows`` is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimated_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def can_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is within the broadcast threshold and its plan has no explode.

    The planner's size estimate does not account for exploded rows.
    """
    plan = df._jdf.queryExecution().optimizedPlan()
    return is_within_broadcast_threshold(df) and not _GENERATE_NODE_PATTERN.search(
        plan.toString()
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return spark._jsparkSession.sessionState().conf().numShufflePartitions()


def saturates_cluster(df: DataFrame) -> bool:
    """Return whether ``df`` is large enough to use every core without repartitioning."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return estimated_bytes(df) >= n_cores * _SATURATION_BYTES_PER_CORE


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan of a few small files before expensive per-row work.

    A Parquet row group or a gzip file is read by one task, which would leave the other cores idle.
    Large scans and plain text files already split well and are returned without a shuffle.
    """
    if saturates_cluster(df):
        return df
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(n_cores, math.ceil(estimated_bytes(df) / _MIN_BYTES_PER_TASK))
    unsplittable_files = [
        file for file in df.inputFiles() if file.endswith((".parquet", ".gz"))
    ]
    return df.repartition(n_tasks) if 0 < len(unsplittable_files) < n_tasks else df


def partitions_for_explode(df: DataFrame) -> int:
    """Return a partition count for data that grows to many times its size when exploded."""
    n_bytes = source_bytes(df)
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_usable_cores = min(n_cores, math.ceil(n_bytes / _MIN_BYTES_PER_TASK))
    return max(1, n_usable_cores, math.ceil(n_bytes / _BYTES_TO_EXPLODE_IN_A_TASK))


def coalesce_if_small(df: DataFrame) -> DataFrame:
    """Coalesce a small table to one partition so it can be aggregated without a shuffle."""
    return df.coalesce(1) if is_within_broadcast_threshold(df) else df
