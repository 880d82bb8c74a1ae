"""Salted equi-joins for a left side with skewed join keys.

Adaptive query execution splits a skewed partition only in some plan shapes, and never based on
join output size. These joins count the left rows per key, distribute each hot key's rows across
several salts and replicate the matching right rows once per salt. Salting does not drop rows or
duplicate matches.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.plans.sizing import (
    can_broadcast,
    saturates_cluster,
    is_within_broadcast_threshold,
    shuffle_partitions,
)
from plaudit.plans.workspace import materialize_with_count

ROWS_PER_SALT_SETTING = "spark.plaudit.rowsPerSalt"
_DEFAULT_ROWS_PER_SALT = 200_000

# Divide the rows per salt by this factor when each left row matches many right rows.
_FAN_OUT = 200

# More salts than this would replicate the right rows without reducing skew any further.
_MAX_SALTS_PER_PARTITION = 8

# Caps the size of the broadcast hot key table. Any key left out has under 0.001% of the rows.
_MAX_HOT_KEYS = 100_000


def _key_list(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


class SaltedSide:
    """The salted left side of one or more joins, with hot keys detected once and reused.

    Detection scans the join keys of ``rows``, so materialize the input if even those are expensive
    to compute. Salts are derived from row values, which must be deterministic across task retries.
    """

    def __init__(self, rows: DataFrame, on: str | Sequence[str], fan_out: int = 1):
        self.rows = rows
        self._keys = self.join_columns = _key_list(on)
        skip_salting = fan_out == 1 and is_within_broadcast_threshold(rows)
        self._hot_keys = None if skip_salting else self._find_hot_keys(fan_out)
        if self._hot_keys is not None:
            # Include the partition ID so that duplicate rows can get different salts.
            row_hash = F.xxhash64(F.spark_partition_id(), *rows.columns)
            salt = F.pmod(row_hash, F.col("_n_salts")).alias("_salt")
            self.rows = self._with_salt_count(rows).select(*rows.columns, salt)
            self.join_columns = [*self._keys, "_salt"]

    def join(self, right: DataFrame, how: str = "inner") -> DataFrame:
        """Join on the keys. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``."""
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"a {how} join would return the repeated right rows")
        if self._hot_keys is not None:
            exploded_salts = F.expr("explode(sequence(0L, _n_salts - 1)) AS _salt")
            right = self._with_salt_count(right).select(*right.columns, exploded_salts)
        return self.rows.join(right, self.join_columns, how).drop("_salt")

    def _key_hash(self) -> Column:
        # Equal values of different types hash differently, so cast to the left side's key types.
        left_dtypes = dict(self.rows.dtypes)
        return F.xxhash64(*(F.col(key).cast(left_dtypes[key]) for key in self._keys))

    def _find_hot_keys(self, fan_out: int) -> DataFrame | None:
        spark = self.rows.sparkSession
        base_rows_per_salt = int(
            spark.conf.get(ROWS_PER_SALT_SETTING, None) or _DEFAULT_ROWS_PER_SALT
        )
        rows_per_salt = max(1, base_rows_per_salt // fan_out)
        max_salts = _MAX_SALTS_PER_PARTITION * shuffle_partitions(spark)
        n_salts_expr = f"least(ceil(count / {rows_per_salt}), {max_salts}) AS _n_salts"
        hot_keys_df, n_hot_keys = materialize_with_count(
            self.rows.groupBy(self._key_hash().alias("_key_hash"))
            .count()
            .where(f"count > {rows_per_salt}")
            .orderBy(F.desc("count"))
            .limit(_MAX_HOT_KEYS)
            .selectExpr("_key_hash", n_salts_expr)
        )
        return hot_keys_df if n_hot_keys else None

    def _with_salt_count(self, rows: DataFrame) -> DataFrame:
        return (
            rows.withColumn("_key_hash", self._key_hash())
            .join(F.broadcast(self._hot_keys), "_key_hash", "left")
            .fillna({"_n_salts": 1})
        )


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a table with few rows per key, broadcasting it if small and salting otherwise."""
    if can_broadcast(right):
        return left.join(F.broadcast(right), _key_list(on), how)
    return SaltedSide(left, on).join(right, how)


def fan_out_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Inner join two tables, partitioning for an output that is far larger than the inputs."""
    if can_broadcast(right):
        return _ensure_parallelism(left).join(F.broadcast(right), _key_list(on))
    if can_broadcast(left):
        return F.broadcast(left).join(_ensure_parallelism(right), _key_list(on))
    # Force a sort-merge join so the planner does not broadcast a side whose size it underestimates.
    return SaltedSide(left, on, _FAN_OUT).join(right.hint("merge"))


def _ensure_parallelism(rows: DataFrame) -> DataFrame:
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows if saturates_cluster(rows) else rows.repartition(n_cores)


@contextmanager
def pinned(rows: DataFrame, on: str | Sequence[str]) -> Iterator[SaltedSide]:
    """Yield a ``SaltedSide`` for iterative joins, shuffled, sorted and cached once unless small.

    Caching preserves lineage, so partitions lost with an executor are recomputed from ``rows``.
    """
    salted_side = SaltedSide(rows, on)
    if is_within_broadcast_threshold(rows):
        yield salted_side
        return
    join_keys = salted_side.join_columns
    salted_side.rows = (
        salted_side.rows.repartition(*join_keys)
        .sortWithinPartitions(*join_keys)
        .persist()
    )
    try:
        # Populate the cache eagerly, since the planner only knows its partitioning afterwards.
        salted_side.rows.count()
        yield salted_side
    finally:
        salted_side.rows.unpersist()
