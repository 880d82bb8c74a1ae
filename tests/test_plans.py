"""Tests for the skew-handling and execution utilities, and the main queries' physical plans."""

import random
import re
import tempfile
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F

from plaudit.plans import fixed_point, ranking, skew, workspace
from plaudit.plans.sizing import can_broadcast, repartition_small_scan
from plaudit.plans.vectors import sum_over_batches
from plaudit.queries import catalog
from tests.support import assert_rows_equal, frame, settings

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(large_spark, how):
    keys = [1] * 300 + [None] * 100 + [2] * 100 + list(range(3, 50))
    left = frame(
        large_spark, [(key, i % 3) for i, key in enumerate(keys)], "key int, a int"
    )
    right = frame(
        large_spark, [(1, 1), (1, 2), (None, 3), (4, 4), (99, 5)], "key bigint, b int"
    )
    assert_rows_equal(
        skew.skew_join(left, right, "key", how), left.join(right, "key", how).collect()
    )


def test_salted_join_spreads_duplicate_hot_key_rows_across_partitions(large_spark):
    left = large_spark.range(3000, numPartitions=40).selectExpr(
        "if(id % 3 = 0, 0, id) AS key"
    )
    right = large_spark.range(3000).toDF("key")
    with settings(large_spark, NO_COALESCE_SETTINGS):
        joined = skew.skew_join(left, right, "key").withColumn(
            "task", F.spark_partition_id()
        )
        partition_sizes = [
            row["count"] for row in joined.groupBy("task").count().collect()
        ]
    assert sum(partition_sizes) == 3000
    assert max(partition_sizes) < 700


def test_pinned_table_is_not_reshuffled(large_spark):
    df = workspace.materialize(
        large_spark.range(900).selectExpr("greatest(id, 300) AS key", "id")
    )
    with skew.pinned(df, "key") as pinned_side:
        joined = pinned_side.join(large_spark.range(900).toDF("key"))
        plan_above_cache = get_physical_plan(joined).split("InMemoryTableScan")[0]
        assert joined.count() == 900
    assert "SortMergeJoin" in plan_above_cache and "Exchange" not in plan_above_cache


def test_exploded_dataframe_is_not_broadcastable(spark):
    assert can_broadcast(spark.range(10))
    assert not can_broadcast(spark.range(10).selectExpr("explode(sequence(0, id))"))


def test_salted_join_rejects_join_types_that_expose_replicated_rows(large_spark):
    with pytest.raises(ValueError, match="full join"):
        skew.skew_join(large_spark.range(5), large_spark.range(5), "id", "full")


def test_ranks_are_consecutive_across_partitions(spark):
    df = spark.range(1000).selectExpr("id", "nullif(least(id % 7, 2), 1) AS team")
    with settings(spark, NO_COALESCE_SETTINGS):
        overall = ranking.rank_all(df.select("id"), [F.desc("id")], first_rank=0)
        by_team = ranking.rank_all(df, ["id"], group=["team"])
    assert len(overall.inputFiles()) > 1
    assert_rows_equal(overall, [(999 - i, i) for i in range(1000)])
    window = "row_number() OVER (PARTITION BY team ORDER BY id)"
    assert_rows_equal(by_team, df.selectExpr(window, "id", "team").collect())


def test_join_top_ranked_returns_rows_up_to_requested_depth(either_spark):
    depths = [1, 8, 9, 16, 17, 4096, 4097, 8193, 20_000]
    requests = frame(either_spark, [(depth,) for depth in depths], "depth bigint")
    joined = ranking.join_top_ranked(
        requests, either_spark.range(1, 10_001).toDF("rank"), []
    )
    actual = joined.groupBy("depth").agg(F.count("*"), F.max("rank"))
    assert_rows_equal(
        actual, [(depth, min(depth, 10_000), min(depth, 10_000)) for depth in depths]
    )


@pytest.mark.slow
def test_fixed_point_solver_converges_on_ill_conditioned_system(spark):
    rng = random.Random(3)
    weights = np.zeros((12, 12))
    for node in range(2, 12):
        weights[
            node, rng.sample([other for other in range(12) if other != node], 3)
        ] = -0.2
    weights[0, 1] = weights[1, 0] = -0.9999
    constants = [rng.uniform(-1, 1) for _ in weights]
    nodes = frame(spark, enumerate(constants), "node int, constant double")
    terms = [
        (int(i), int(j), weights[i, j]) for i, j in zip(*weights.nonzero(), strict=True)
    ]
    solution = fixed_point.solve_fixed_point(
        nodes.selectExpr("*", "1e-6 AS tolerance", "1D AS importance"),
        frame(spark, terms, "node int, source int, weight double"),
    )
    expected = np.linalg.solve(np.eye(12) - weights, constants)
    assert [row.value for row in sorted(solution.collect())] == pytest.approx(
        expected, abs=0.01
    )


def get_input_files(df) -> list[Path]:
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    (file,) = get_input_files(workspace.materialize(spark.range(1, numPartitions=1)))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or tempfile.gettempdir()
    )
    assert file.is_relative_to(urlparse(checkpoint_dir).path)


def test_leaves_one_table_drops_intermediates_and_keeps_result(spark):
    intermediates = []

    @workspace.leaves_one_table
    def double_ids(df):
        intermediates.append(workspace.materialize(df))
        return intermediates[0].selectExpr("2 * id")

    with workspace.short_lived_tables():
        result = double_ids(spark.range(2))
        assert not any(file.exists() for file in get_input_files(intermediates[0]))
        assert_rows_equal(result, [(0,), (2,)])
    assert not any(file.exists() for file in get_input_files(result))


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.scratch_folder(
            SimpleNamespace(conf={}, sparkContext=context), "table"
        )


def test_cleanup_removes_only_intermediate_tables(spark, tmp_path):
    spark.range(5).write.parquet(str(tmp_path / "own"))
    external_df = spark.read.parquet(str(tmp_path / "own"))
    retained_df = workspace.materialize(external_df)
    with workspace.short_lived_tables():
        temp_df = workspace.materialize(external_df)
    workspace.drop_materialized(external_df, retained_df.select("id"))
    assert all(
        file.exists()
        for file in get_input_files(external_df) + get_input_files(retained_df)
    )
    assert not any(file.exists() for file in get_input_files(temp_df))


def test_only_small_scans_are_repartitioned(spark, data_root):
    small_scan = spark.read.parquet(
        str(data_root / "sf0.1" / "reviews.parquet")
    ).select("review_text")
    large_scan = small_scan.union(spark.range(10**12).selectExpr("string(id)"))
    assert repartition_small_scan(small_scan) is not small_scan
    assert repartition_small_scan(large_scan) is large_scan


def test_top_sentiment_uses_single_shuffle_with_partial_aggregation(spark, data_root):
    plan = get_physical_plan(
        catalog()["top_sentiment"](spark, str(data_root / "sf0.001"))
    )
    assert plan.count("Exchange") == 1
    assert "partial_sum" in plan
    assert "TakeOrderedAndProject" in plan
    assert "Python" not in plan
    assert "ReadSchema: struct<business_id:string,review_text:string>" in plan


def test_word_lists_are_broadcast_only_below_threshold(spark, large_spark, data_root):
    query = catalog()["lookup_lexicon"]
    assert (
        get_physical_plan(query(spark, str(data_root / "sf0.001"))).count(
            "BroadcastHashJoin"
        )
        == 2
    )
    assert (
        get_physical_plan(query(large_spark, str(data_root / "sf0.001"))).count(
            "SortMergeJoin"
        )
        == 2
    )


def test_matched_sentiment_uses_single_shuffle_with_small_lexicon(spark, data_root):
    plan = get_physical_plan(
        catalog()["business_sentiment_matched"](spark, str(data_root / "sf0.001"))
    )
    assert plan.count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize(
    "name", ["reviews_per_year", "top_reviewers", "region_review_rollup"]
)
def test_unused_review_text_column_is_pruned(spark, data_root, name):
    plan = get_physical_plan(catalog()[name](spark, str(data_root / "sf0.01")))
    read_schemas = re.findall(r"ReadSchema: (\S+)", plan)
    assert read_schemas and not any("review_text" in schema for schema in read_schemas)


@pytest.mark.parametrize("n_rows", [0, 30_000])
def test_arrays_are_summed_across_batches_and_partitions(either_spark, n_rows):
    def compute_histogram(batch):
        return np.bincount(
            batch["id"].to_numpy() ** 2 % 2_500, minlength=2_500
        ).reshape(50, 50)

    df = either_spark.range(n_rows, numPartitions=2)
    actual = sum_over_batches(df, compute_histogram, np.zeros((50, 50), dtype=np.int64))
    assert (
        actual.ravel() == np.bincount(np.arange(n_rows) ** 2 % 2_500, minlength=2_500)
    ).all()
