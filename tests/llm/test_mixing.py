"""Tests for source mixing, checked against hand-computed targets and Pareto sampling guarantees."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from plaudit.llm import mixing
from tests.llm.samples import documents, get_physical_plan
from tests.support import assert_rows_equal, frame

WEIGHTS_SCHEMA = "source string, weight double"


def make_sized_documents(spark, rows):
    return documents(
        spark, [(doc_id, "w " * size, None, source) for doc_id, size, source in rows]
    )


def test_excess_is_redistributed_until_no_target_exceeds_its_cap(either_spark):
    rows = [(i, 1 + i % 19, "B") for i in range(95)]
    rows += [(100 + i, 10, "a") for i in range(10)]
    rows += [(200, 10, "é"), (201, 0, "😀"), *((300 + i, 20, None) for i in range(20))]
    docs = make_sized_documents(either_spark, rows)
    weights_df = mixing.assign_cyclic_weights(docs, [1, 2, 3])
    assert_rows_equal(
        weights_df, [("B", 1.0), ("a", 2.0), ("é", 3.0), ("😀", 1.0), (None, 2.0)]
    )

    rows_by_source = defaultdict(list)
    for row in mixing.allocate_copies(docs, weights_df).collect():
        rows_by_source[row.source].append(row)
    # The three small sources are capped at a combined 330 words of the 1,460-word budget.
    targets = {"é": 30, "😀": 0, "a": 300, "B": 1130 / 3, None: 2260 / 3}
    for source, target in targets.items():
        source_rows = rows_by_source[source]
        source_size = sum(row.size for row in source_rows)
        assert all(
            (row.source_size, row.target) == (source_size, pytest.approx(target))
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert all(
            abs(row.copies - target / max(source_size, 1)) < 1 for row in source_rows
        )


def test_sampling_follows_preference_and_is_independent_of_partitioning(spark):
    docs = make_sized_documents(
        spark, [(i, (1, 3)[i % 2], "s") for i in range(6000)] + [(-1, 50, "s")]
    )
    weights_df = frame(spark, [("s", 1.0)], WEIGHTS_SCHEMA)
    config = mixing.MixConfig(budget=0.5, preference=lambda size: size)
    allocations = mixing.allocate_copies(docs, weights_df, config).collect()
    scale = (6025 - 50) / (3000 * 1 + 3000 * 9)
    for size, probability in {1: scale, 3: 3 * scale, 50: 1}.items():
        inclusion_rate = np.mean(
            [row.copies for row in allocations if row.size == size]
        )
        assert inclusion_rate == pytest.approx(probability, abs=0.025)
    assert_rows_equal(
        mixing.allocate_copies(docs.repartition(5), weights_df, config), allocations
    )


def reference_pareto_copies(
    rows: list[tuple[int, int, float]], target: float
) -> dict[int, int]:
    full_copies, remainder = divmod(target, sum(size for _, size, _ in rows))
    scale = remainder / sum(size * math.log1p(size) for _, size, _ in rows)

    def pareto_rank(size: int, draw: float) -> float:
        inclusion_prob = min(scale * math.log1p(size), 1)
        return draw / (1 - draw) * (1 - inclusion_prob) / inclusion_prob

    copies, cumulative_size = {}, 0
    for doc_id, size, _ in sorted(rows, key=lambda row: pareto_rank(*row[1:])):
        copies[doc_id] = int(full_copies) + (cumulative_size + size / 2 <= remainder)
        cumulative_size += size
    return copies


def test_allocation_matches_reference_pareto_sample(either_spark):
    rng = random.Random(1)
    weights = {"a": 1.0, "b": 2.0, "c": 4.0}
    rows = [(i, rng.randint(1, 200), rng.choice("aabbc")) for i in range(600)]
    docs = make_sized_documents(either_spark, rows)
    hashes = dict(
        docs.select("doc_id", F.xxhash64(F.lit(0), "doc_id", "text")).collect()
    )
    draws = {
        doc_id: (value % 2**64 // 2**12 + 0.5) / 2**52
        for doc_id, value in hashes.items()
    }

    expected = {}
    n_words = sum(size for _, size, _ in rows)
    for source, weight in weights.items():
        source_rows = [
            (doc_id, size, draws[doc_id])
            for doc_id, size, doc_source in rows
            if doc_source == source
        ]
        expected |= reference_pareto_copies(
            source_rows, n_words * weight / sum(weights.values())
        )
    allocated_df = mixing.allocate_copies(
        docs, frame(either_spark, weights.items(), WEIGHTS_SCHEMA)
    )
    assert set(expected.values()) == {0, 1, 2, 3}
    assert_rows_equal(allocated_df.select("doc_id", "copies"), expected.items())


def test_mix_replicates_rows_as_allocated_and_handles_edge_cases(spark):
    rows = [
        (1, None, None, "a"),
        (2, " \t", None, "a"),
        (None, "x\xa0y\x0bz", None, "a"),
    ]
    rows += [(3, "twice", None, "a")] * 2 + [(4, "w " * 300_000, None, "unweighted")]
    docs = documents(spark, rows)
    weights_df = frame(spark, [("a", 1.0), ("absent", 9.0)], WEIGHTS_SCHEMA)
    allocated_df = mixing.allocate_copies(docs, weights_df).select(
        "doc_id", "size", "taken"
    )
    expected = [
        (1, 0, 0),
        (2, 0, 0),
        (None, 2, 6),
        (3, 1, 3),
        (3, 1, 3),
        (4, 300_000, 0),
    ]
    assert_rows_equal(allocated_df, expected)

    mixed_df = mixing.mix(docs.withColumn("copy", F.lit("old")), weights_df)
    assert mixed_df.columns == [*docs.columns, "copy"]
    copy_counts = Counter((row.doc_id, row["copy"]) for row in mixed_df.collect())
    assert copy_counts == {
        (doc_id, copy): n for doc_id, n in [(None, 1), (3, 2)] for copy in (1, 2, 3)
    }
    assert not re.search("Python|Pandas", get_physical_plan(mixed_df))


def test_empty_corpus_yields_empty_allocation(spark):
    docs = documents(spark, [])
    assert_rows_equal(
        mixing.allocate_copies(docs, mixing.assign_cyclic_weights(docs, [1])), []
    )
