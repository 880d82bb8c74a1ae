"""Cardinality estimation from HyperLogLog sketches."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def estimate_distinct_count(sketch: Column) -> Column:
    """Estimate the number of distinct values in a sketch, independent of insertion order.

    An incrementally built sketch reports a running estimate that depends on insertion order. A
    union with itself adds no values but forces the estimate to be computed from the registers.
    """
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))
