"""Test stored tables and their ingest and merge jobs, including interruptions and reruns."""

import re
from collections import Counter
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from plaudit import schemas
from plaudit.cli import main
from plaudit.dataset import Dataset
from plaudit.jobs import ingest, merges
from plaudit.queries import load_sql_statements
from plaudit.sources import lines
from plaudit.sources.stored import (
    BUCKET_BYTES_SETTING,
    AppendTable,
    BucketedTable,
    replaced,
    summed,
)
from tests.awkward import write_edge_case_dataset
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    frame,
    settings,
    stopped_at,
    write_dataset,
)

SCHEMA = "key string, n bigint"


def test_append_is_idempotent_per_label(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "odd [name] {a,b}"), SCHEMA)
    assert_rows_equal(table.read(), [])
    for label in ("one", "two", "one"):
        table.append(label, frame(spark, [(label, 1)], SCHEMA))
    assert table.labels() == ["one", "two"]
    assert_rows_equal(table.read(), [("one", 1), ("two", 1)])


def test_uncommitted_batch_is_ignored(spark, tmp_path):
    AppendTable(spark, str(tmp_path), SCHEMA).append(
        "one", frame(spark, [("half", 1)], SCHEMA)
    )
    next(tmp_path.glob("*/_SUCCESS")).unlink()
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    assert_rows_equal(table.read(), [])
    table.append("one", frame(spark, [("whole", 1)], SCHEMA))
    assert_rows_equal(table.read(), [("whole", 1)])


def test_merge_updates_inserts_and_deletes(spark, tmp_path):
    def open_table() -> BucketedTable:
        return BucketedTable(spark, str(tmp_path), SCHEMA, ["key"])

    def upsert_and_drop_zeros(df, keys):
        return replaced(df, keys).where("n != 0")

    table, expected = open_table(), {}
    batches = [
        {"a": 1, None: 2, "z": 0},
        {"a": 3, "b": 4},
        {None: 0, "a": 0, "b": 0},
        {},
    ]
    for batch_id, batch in enumerate([*batches, {None: 5, "b": 6}]):
        table.merge(
            f"batch-{batch_id}",
            frame(spark, batch.items(), SCHEMA),
            upsert_and_drop_zeros,
        )
        expected = {key: n for key, n in (expected | batch).items() if n}
        assert_rows_equal(open_table().read(), expected.items())
    for _ in range(2):
        table.merge("more", frame(spark, [(None, 10), ("a", 1)], SCHEMA), summed)
    assert_rows_equal(table.read(), [(None, 15), ("a", 1), ("b", 6)])


def test_bucket_count_scales_with_size_and_merge_rewrites_only_affected_buckets(
    spark, tmp_path
):
    def open_table() -> BucketedTable:
        return BucketedTable(spark, str(tmp_path), SCHEMA, ["key"])

    def make_zero_counts(n_keys: int):
        return spark.range(n_keys).selectExpr("md5(string(id)) AS key", "0L AS n")

    def sum_and_assert_single_shuffle(df, keys):
        result_df = summed(df, keys)
        assert (
            result_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
            == 1
        )
        return result_df

    with settings(spark, {BUCKET_BYTES_SETTING: "20000"}):
        open_table().merge("seed", make_zero_counts(1_500), summed)
        table = open_table()
        increment_df = frame(spark, [("new", 1)], SCHEMA)
        seed_folders = set(table.folders())
        for batch_id in range(4):
            table.merge(
                f"batch-{batch_id}", increment_df, sum_and_assert_single_shuffle
            )
        assert (
            len(seed_folders) == 4
            and len(seed_folders & set(open_table().folders())) == 3
        )
        assert len(table.read_buckets_of(increment_df).inputFiles()) == 1
        # Only the last two of this run's four bucket versions remain. The earlier run's is retained.
        assert len(list(tmp_path.glob("*/bucket=*"))) == len(seed_folders) + 2

        table.merge("grown", make_zero_counts(5_000), summed)
    folders = open_table().folders()
    parquet_rows = [
        row
        for folder in folders
        for row in pq.read_table(folder[len("file:") :]).to_pylist()
    ]
    assert (
        len(folders) == 16
        and len(parquet_rows) == 5_001
        and {"key": "new", "n": 4} in parquet_rows
    )


def test_bucketed_table_rejects_unpartitioned_batches(spark, tmp_path):
    AppendTable(spark, str(tmp_path), SCHEMA).append(
        "one", frame(spark, [("a", 1)], SCHEMA)
    )
    with pytest.raises(
        ValueError, match="not a batch of a table partitioned like this"
    ):
        BucketedTable(spark, str(tmp_path), SCHEMA, ["key"]).read()


def test_field_with_many_escaped_quotes_is_ingested_and_merged(spark, tmp_path):
    name = '"\t' * 100_000
    line = '{}\t"{}"'.format("b", name.replace('"', r"\"")) + "\t" * 9
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "1.tsv").write_text(f"header\n{line}\n")
    paths = f"{tmp_path}/inbox", f"{tmp_path}/out"
    ingested_df = ingest.ingest_files(spark, ingest.BUSINESS_FEED, *paths)
    assert_rows_equal(ingested_df.select("status", "name"), [("ok", name)])

    archive_df = frame(
        spark, [("1.tsv", 2, datetime(2024, 1, 1), line)], schemas.DELIVERED_LINES
    )
    seed_df = frame(spark, [], schemas.BUSINESSES)
    catalog_df = merges.upsert_catalog(seed_df, archive_df, f"{tmp_path}/catalog")
    assert_rows_equal(catalog_df.select("name"), [(name,)])


def test_only_first_line_of_split_file_is_dropped_as_header(spark, tmp_path):
    body = ["header", "", *(f"line {i}" for i in range(300))]
    for name in ("a.txt", "b +%.txt"):
        (tmp_path / name).write_text("\r\n".join(["header", *body]))
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "700",
        "spark.sql.files.openCostInBytes": "0",
        "spark.sql.files.maxPartitionNum": "3",
    }
    with settings(spark, small_split_conf):
        lines_df = lines.read_lines_without_headers(spark, str(tmp_path))
        assert lines_df.select(F.spark_partition_id()).distinct().count() > 2
        assert_rows_equal(
            lines_df, [(name, line) for name in ("a.txt", "b +%.txt") for line in body]
        )


def test_small_file_headers_are_dropped_without_python_udf_or_shuffle(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    for i in range(40):
        (tmp_path / "inbox" / f"{i}.csv").write_text(
            f"{('a,b', '')[i % 2]}\na,b\n\nc,{i}"
        )
    original_conf = spark.conf.getAll
    lines_df = lines.read_lines_without_headers(spark, f"{tmp_path}/inbox")
    plan = lines_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Exchange", plan) and plan.count("FileScan") == 1
    assert lines_df.sparkSession is spark and spark.conf.getAll == original_conf
    assert_rows_equal(
        lines_df,
        [(f"{i}.csv", line) for i in range(40) for line in ("a,b", "", f"c,{i}")],
    )
    assert (
        lines_df.where("line = 'a,b'").count()
        == lines_df.where("line LIKE 'c%'").count()
        == 40
    )
    paths = f"{tmp_path}/inbox", f"{tmp_path}/out"
    assert ingest.ingest_files(spark, ingest.FRIENDSHIP_FEED, *paths).count() == 80


def test_long_archived_file_is_restored_as_multiple_part_files(spark, tmp_path):
    rows = [("long.txt", line_no, f"line\r{line_no}\r") for line_no in range(1, 26)]
    folder = tmp_path / "files"
    lines.restore_files(
        frame(spark, rows, schemas.WORDLIST_LINES), str(folder), lines_per_piece=10
    )
    assert len(list(folder.rglob("part-*"))) == 3
    assert_rows_equal(
        lines.read_lines_without_headers(spark, str(folder)),
        [row[::2] for row in rows[1:]],
    )


def test_ingest_is_idempotent_after_interruption_or_rerun(spark, tmp_path):
    inbox = tmp_path / "inbox"
    output = str(tmp_path / "output")
    inbox.mkdir()
    (inbox / "1.csv").write_text("from,to\na,b\na,b\nc\n")
    with stopped_at("batch-0", table="quarantine", written=False):
        main(["ingest", "friendships", f"--inbox={inbox}", f"--output={output}"])
    (inbox / "2.csv").write_text('x,y\n\n"d,e",f\n,g\n')
    expected = [
        *[("1.csv", "ok", "a", "b", None)] * 2,
        ("1.csv", "field_count", None, None, "c"),
        ("2.csv", "ok", "d,e", "f", None),
        ("2.csv", "missing_end", None, None, ",g"),
    ]
    for _ in range(2):
        assert_rows_equal(
            ingest.ingest_files(spark, ingest.FRIENDSHIP_FEED, str(inbox), output),
            expected,
        )


@pytest.mark.parametrize(
    ("command", "query"),
    [
        ("catalog", "business_catalog_upsert"),
        ("reviews", "review_archive_upsert"),
        ("sentiment", "sentiment_totals_merge"),
        ("friendships", "friendship_graph_merge"),
    ],
)
def test_merge_resumes_from_first_unprocessed_delivery(spark, tmp_path, command, query):
    data_dir = write_edge_case_dataset(tmp_path / "data", seed=1)
    table_path = tmp_path / "table"
    with stopped_at("20240310T023000000000", written=True):
        main(["merge", command, f"--data={data_dir}", f"--output={table_path}"])
    assert len(list(table_path.iterdir())) == 3

    # The seed batch is already committed, so the restart must not need the export again.
    dataset = Dataset(spark, data_dir)
    merge_fn, seed_table, archive_table, *extra_args = {
        "catalog": (merges.upsert_catalog, "businesses", "business_lines"),
        "reviews": (merges.upsert_review_archive, "reviews", "review_lines"),
        "sentiment": (
            merges.merge_sentiment_totals,
            "reviews",
            "review_lines",
            dataset.scorer,
        ),
        "friendships": (merges.merge_friendships, "friendships", "friendship_lines"),
    }[command]
    for _ in range(2):
        merged_df = merge_fn(
            dataset.table(seed_table).limit(0),
            dataset.table(archive_table),
            *extra_args,
            str(table_path),
        )
    assert len(list(table_path.iterdir())) == 4
    assert_matches_sql(merged_df, load_sql_statements()[query], data_dir)


def test_late_delivery_does_not_overwrite_newer_record(spark, tmp_path):
    def make_delivery(month: int, name: str):
        row = ("file", 2, datetime(2024, month, 1), f"b\t{name}" + "\t" * 9)
        return frame(spark, [row], schemas.DELIVERED_LINES)

    seed_df = frame(spark, [], schemas.BUSINESSES)
    merges.upsert_catalog(seed_df, make_delivery(2, "new"), str(tmp_path))
    catalog_df = merges.upsert_catalog(seed_df, make_delivery(1, "old"), str(tmp_path))
    assert_rows_equal(catalog_df.select("name", "change"), [("new", "inserted")])


def test_small_batch_shuffles_only_affected_keys(spark, tmp_path):
    input_row_counts = []

    def sum_spy(df, keys):
        input_row_counts.append(df.count())
        return summed(df, keys)

    seed = {None: 1} | {f"key {i}": i for i in range(20_000)}
    table = BucketedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.merge("seed", frame(spark, seed.items(), SCHEMA), summed)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        batch_df = frame(spark, [(None, 1), ("key 7", 1), ("new", 1)], SCHEMA)
        table.merge("batch", batch_df, sum_spy)
    assert input_row_counts == [5]
    assert dict(table.read().collect()) == seed | {None: 2, "key 7": 8, "new": 1}
    assert table.read().count() == len(seed) + 1


def make_monthly_deliveries(*deliveries: list[str]) -> list[tuple]:
    return [
        (f"{month}.txt", line_no, datetime(2024, month, 1), line)
        for month, delivery_lines in enumerate(deliveries, 1)
        for line_no, line in enumerate(["header", *delivery_lines], 1)
    ]


@pytest.fixture
def rows_written(monkeypatch) -> list[int]:
    """Record the row count of each batch written to a stored table."""
    original_append = AppendTable.append
    row_counts = []

    def append_spy(self: AppendTable, *args: object) -> str:
        folder = original_append(self, *args)
        row_counts.append(self.scan([folder]).count())
        return folder

    monkeypatch.setattr(AppendTable, "append", append_spy)
    return row_counts


@pytest.mark.parametrize(("max_hashes", "n_copies"), [(100, 0), (4, 1), (2, 4)])
def test_pending_review_deliveries_share_archive_rewrite(
    spark, tmp_path, monkeypatch, rows_written, max_hashes, n_copies
):
    monkeypatch.setattr("plaudit.sources.stored._MAX_BROADCAST_HASHES", max_hashes)
    # The reviews and malformed lines are synthetic test data.
    seed_rows = [(f"r{i}", "u", "b", "text", "50") for i in range(300)]
    edge_case_rows = [
        ("r1", None, None, None, None),
        seed_rows[2],
        (None,) * 5,
        (None,) * 5,
    ]
    archive_rows = make_monthly_deliveries(
        ["r1\tu\tb\tedit\t60", "r2\tu\tb\tolder\t40", "new\t\t\t\t"],
        ["broken", "\tu\tb\tno id\t70", ""],
        ["r1\tu\tb\tlate\t55", *["r3\tu\tb\ttie\t50"] * 2, "new\tu\tb\tdated\t1"],
        ["r4\tu\tb\tundated\tsoon"],
    )
    data_dir = write_dataset(
        tmp_path / "data", reviews=seed_rows + edge_case_rows, review_lines=archive_rows
    )
    input_dfs = map(Dataset(spark, data_dir).table, ("reviews", "review_lines"))
    merged_df = merges.upsert_review_archive(*input_dfs, f"{tmp_path}/table")
    updated_rows = [("r1", "u", "b", "edit", "60"), ("r3", "u", "b", "tie", "50")]
    unchanged_rows = [row for row in seed_rows if row[0] not in ("r1", "r3")]
    assert_rows_equal(
        merged_df,
        [*unchanged_rows, *updated_rows, ("new", "u", "b", "dated", "1"), (None,) * 5],
    )
    assert (
        len(rows_written) == 5
        and sum(n_rows > 10 for n_rows in rows_written[1:]) == n_copies
    )


def test_review_export_without_deliveries_is_deduplicated_and_stored(spark, tmp_path):
    # The reviews are synthetic test data.
    latest_rows = [("r1", "u", "b", None, "60"), (None,) * 5]
    reviews_df = frame(
        spark,
        [*latest_rows, *latest_rows, ("r1", "u", "b", "old", "50")],
        schemas.REVIEWS,
    )
    archive_df = frame(spark, [], schemas.DELIVERED_LINES)
    assert_rows_equal(
        merges.upsert_review_archive(reviews_df, archive_df, str(tmp_path)), latest_rows
    )


@pytest.mark.parametrize("n_repeats", [2, 500])
def test_unaggregated_seed_stores_rows_matching_backlog_separately(
    spark, tmp_path, monkeypatch, rows_written, n_repeats
):
    monkeypatch.setattr("plaudit.sources.stored._ROWS_PER_TASK", 500)

    def open_table() -> BucketedTable:
        return BucketedTable(spark, str(tmp_path / "table"), SCHEMA, ["key"])

    seed_keys = [*[None] * n_repeats, *map(str, range(500))]
    pending_keys = [None, "7", "new"]
    frame(spark, [(key, 1) for key in seed_keys], SCHEMA).write.parquet(
        str(tmp_path / "scan")
    )
    seed_df = spark.read.parquet(str(tmp_path / "scan"))
    table = open_table()
    batch_df = frame(spark, [(key, 1) for key in pending_keys], SCHEMA)
    backlog = table.backlog_of(batch_df)
    with settings(spark, {BUCKET_BYTES_SETTING: "4000"}):
        table.merge("seed", seed_df, summed, aggregated=False, backlog=backlog)
    assert_rows_equal(open_table().read(), Counter(seed_keys).items())
    table.merge("batch", batch_df, summed, backlog=backlog)
    assert_rows_equal(open_table().read(), Counter(seed_keys + pending_keys).items())
    assert rows_written == [501, 3]


def test_backlog_rows_are_not_duplicated_after_reopening_and_other_merges(
    spark, tmp_path
):
    def open_table() -> BucketedTable:
        return BucketedTable(spark, str(tmp_path), SCHEMA, ["key"])

    def make_increments(keys):
        return frame(spark, [(key, 1) for key in keys], SCHEMA)

    def merge_and_verify(label: str, keys, **options):
        table.merge(label, make_increments(keys), summed, **options)
        expected.update(keys)
        assert_rows_equal(open_table().read(), expected.items())

    table, expected = open_table(), Counter()
    with settings(spark, {BUCKET_BYTES_SETTING: "4000"}):
        merge_and_verify("seed", [None, *map(str, range(500))])
    assert len(table.folders()) > 1
    backlog = table.backlog_of(make_increments([None, "new", *"12345678"]))
    merge_and_verify("first", ["1", "new"], backlog=backlog)
    merge_and_verify("second", [None, *"12345678"], backlog=backlog)
    merge_and_verify("empty", [], backlog=backlog)
    merge_and_verify("other", ["1", "2", "30"])
    merge_and_verify("third", [None, "1", "2", "new"], backlog=backlog)
    with settings(spark, {BUCKET_BYTES_SETTING: "1000"}):
        merge_and_verify(
            "grown", ["1"], backlog=table.backlog_of(make_increments(["1"]))
        )
    assert all("_grown_" in folder for folder in open_table().folders())


@pytest.mark.parametrize(("n_repeats", "n_shuffles"), [(2, 1), (500, 2)])
def test_unaggregated_seed_is_shuffled_twice_only_for_hot_key(
    spark, tmp_path, monkeypatch, n_repeats, n_shuffles
):
    monkeypatch.setattr("plaudit.sources.stored._ROWS_PER_TASK", 500)
    plans = []

    def sum_spy(df, keys):
        result_df = summed(df, keys)
        plans.append(result_df._jdf.queryExecution().executedPlan().toString())
        return result_df

    rows = [(str(i), 1) for i in range(2_000)]
    seed_df = frame(spark, rows + [(None, 1)] * n_repeats, SCHEMA)
    table = BucketedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.merge("seed", seed_df, sum_spy, aggregated=False)
    assert plans[-1].count("Exchange") == n_shuffles
    assert_rows_equal(table.read(), [*rows, (None, n_repeats)])


def test_friendship_graph_is_rewritten_once_per_run_not_per_delivery(
    spark, tmp_path, rows_written
):
    # The edges and malformed lines are synthetic test data.
    seed_rows = [("hub", f"u{i}") for i in range(300)]
    edge_case_rows = [
        seed_rows[0],
        ("hub", None),
        (None, "hub"),
        (None, None),
        ("", ""),
    ]
    friendships_df = frame(spark, seed_rows + edge_case_rows, schemas.FRIENDSHIPS)
    archive_rows = make_monthly_deliveries(
        ["a,b"],
        ["hub,u1", "u1,hub", "u1,hub", "a,a"],
        ["a,", ",b", "a,b,c", ""],
        ["a,a", "a,b"],
    )
    archive_df = frame(spark, archive_rows, schemas.DELIVERED_LINES)
    expected = [(*edge, None) for edge in (*seed_rows, ("", ""))]
    expected += [("u1", "hub", datetime(2024, 2, 1)), ("a", "a", datetime(2024, 2, 1))]

    on_time_df = archive_df.where("file_name != '1.txt'")
    merged_df = merges.merge_friendships(friendships_df, on_time_df, str(tmp_path))
    assert_rows_equal(merged_df, [*expected, ("a", "b", datetime(2024, 4, 1))])
    merged_df = merges.merge_friendships(friendships_df, archive_df, str(tmp_path))
    assert_rows_equal(merged_df, [*expected, ("a", "b", datetime(2024, 1, 1))])
    assert [n_rows > 10 for n_rows in rows_written] == [True, False, False, False, True]


def test_graph_seeded_without_deliveries_merges_later_deliveries(spark, tmp_path):
    # The edges are synthetic test data.
    friendships_df = frame(
        spark, [("a", "b"), ("a", "b"), ("a", None), ("", "")], schemas.FRIENDSHIPS
    )
    expected_seed = [("a", "b", None), ("", "", None)]
    archive_df = frame(
        spark, make_monthly_deliveries(["a,b", "b,a"]), schemas.DELIVERED_LINES
    )
    assert_rows_equal(
        merges.merge_friendships(friendships_df, archive_df.limit(0), str(tmp_path)),
        expected_seed,
    )
    merged_df = merges.merge_friendships(
        friendships_df.limit(0), archive_df, str(tmp_path)
    )
    assert_rows_equal(merged_df, [*expected_seed, ("b", "a", datetime(2024, 1, 1))])


def test_existing_edges_are_rewritten_without_sorting(spark, tmp_path):
    friendships_df = frame(
        spark, [("a", "b"), ("a", "b"), ("a", None)], schemas.FRIENDSHIPS
    )
    archive_df = frame(spark, make_monthly_deliveries(["b,a"]), schemas.DELIVERED_LINES)
    original_conf = spark.conf.getAll
    merged_df = merges.merge_friendships(friendships_df, archive_df, str(tmp_path))
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    plan = executions.last().physicalPlanDescription()
    assert "LeftAnti" in plan and not re.search(r"bucket#\d+ ASC", plan)
    assert spark.conf.getAll == original_conf
    assert_rows_equal(merged_df, [("a", "b", None), ("b", "a", datetime(2024, 1, 1))])
