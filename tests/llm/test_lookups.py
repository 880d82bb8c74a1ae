"""Tests for Bloom filters and sharded hash arrays, checked against exact lookups."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from plaudit.llm import bloom
from plaudit.llm.shards import MemoryMappedShards, write_shards
from tests.llm.samples import get_physical_plan, count_python_workers_per_task
from tests.support import frame

ENTRIES_SCHEMA = "key long, column int, value double"


def test_bloom_filter_matches_in_spark_and_numpy_with_no_false_negatives(spark):
    members_df = spark.range(1_000).select(F.xxhash64("id"))
    hashes_df = spark.range(20_000).select(F.xxhash64("id").alias("hash"))
    probed_df = hashes_df.withColumn(
        "passes", bloom.might_contain(F.col("hash"), members_df)
    )
    assert count_python_workers_per_task(get_physical_plan(probed_df)) == 0

    hashes, passed = (column.to_numpy() for column in probed_df.toArrow())
    assert passed[:1_000].all() and passed[1_000:].mean() < 0.01
    assert (passed == bloom.passes(bloom.build_filter(members_df), hashes)).all()


def test_chained_python_workers_are_counted_up_to_an_exchange(spark):
    def add_python_step(df):
        return df.mapInArrow(lambda batches: batches, "id long")

    mapped_df = add_python_step(spark.range(9))
    assert (
        count_python_workers_per_task(
            get_physical_plan(add_python_step(mapped_df).union(mapped_df))
        )
        == 2
    )
    assert (
        count_python_workers_per_task(
            get_physical_plan(add_python_step(mapped_df.repartition(3)))
        )
        == 1
    )


@pytest.mark.parametrize("n_entries", [0, 1, 500])
def test_shard_lookup_matches_dict_lookup(spark, n_entries):
    rng = random.Random(1)
    keys = [0, -1, 2**63 - 1, -(2**63), *(rng.getrandbits(62) for _ in range(200))]
    table = {
        (rng.choice(keys), rng.randrange(9)): rng.random() for _ in range(n_entries)
    }
    entries_df = frame(
        spark, [(*cell, value) for cell, value in table.items()], ENTRIES_SCHEMA
    )
    shards = MemoryMappedShards(write_shards(entries_df, entries_per_shard=60))

    lookup_keys = [*keys, *keys[:5], 7]
    columns = [5, 0, 3]
    actual = shards.look_up(np.array(lookup_keys), columns, absent=-1.0)
    assert actual.tolist() == [
        [table.get((key, column), -1.0) for key in lookup_keys] for column in columns
    ]
