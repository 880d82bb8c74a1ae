"""Test streaming jobs, including restarts and late-arriving reviews."""

import os
import random
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from plaudit import schemas
from plaudit.cli import main
from plaudit.dataset import Dataset
from plaudit.plans.lookup import MAX_INLINE_WORDS_SETTING
from plaudit.queries import load_sql_statements, streams
from plaudit.sources.stored import BUCKET_BYTES_SETTING, AppendTable
from plaudit.streaming import alerts, enrichment, lateness, sessions, totals
from plaudit.streaming.runner import replay, run_stream, read_parquet_stream
from tests import examples
from tests.awkward import write_edge_case_dataset
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    encode_text,
    settings,
    stopped_at,
    write_dataset,
    write_parquet,
)

SECONDS_PER_DAY = 86_400

# Maps each command to its job, input table, static inputs and the query its output must match.
JOBS = {
    "sentiment": (
        totals.keep_business_sentiment,
        "reviews",
        ["scorer"],
        "business_sentiment",
    ),
    "months": (totals.keep_monthly_counts, "reviews", [], "monthly_review_counts"),
    "degrees": (totals.keep_node_degrees, "friendships", [], "node_degrees"),
    "sessions": (sessions.keep_sessions, "reviews", [], "reviewer_sessions"),
    "alerts": (
        alerts.keep_negative_alerts,
        "reviews",
        ["scorer"],
        "negative_review_alerts",
    ),
    "enrichment": (
        enrichment.append_enriched_reviews,
        "reviews",
        ["businesses", "scorer"],
        "review_enrichment",
    ),
}


def at(seconds: int) -> datetime:
    return datetime(1970, 1, 1) + timedelta(seconds=seconds)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes rows to a new inbox file and returns the inbox as a stream."""
    inbox = tmp_path / "inbox"

    def add_file(rows, schema=schemas.REVIEWS):
        write_parquet(inbox / ".partial", rows, schema)
        (inbox / ".partial").rename(inbox / f"{len(list(inbox.iterdir()))}.parquet")
        return read_parquet_stream(spark, str(inbox), schema, files_per_batch=1)

    return add_file


def test_late_reviews_extend_and_merge_sessions(tmp_path, deliver):
    def process_batch(*timestamps: int):
        stream_df = deliver([("r", "u", "b", None, str(ts)) for ts in timestamps])
        return sessions.keep_sessions(stream_df, str(tmp_path / "output")).drop(
            "user_id"
        )

    separate_sessions = [(at(ts), at(ts), 1) for ts in (2000, 5600, 7401)]
    assert_rows_equal(process_batch(2000, 5600, 7401), separate_sessions)
    assert_rows_equal(
        process_batch(3800, 200, 7401),
        [(at(200), at(5600), 4), (at(7401), at(7401), 2)],
    )


def test_long_sessions_extend_and_merge_across_batches(spark, tmp_path, deliver):
    days, seen_days = random.Random(3).sample(range(700), 60), []
    for batch in (days[:20], days[20:40], days[40:]):
        stream_df = deliver(
            [("r", "u", "b", None, str(day * SECONDS_PER_DAY)) for day in batch]
        )
        sessions_df = sessions.keep_sessions(
            stream_df, str(tmp_path / "output"), gap_seconds=20 * SECONDS_PER_DAY
        )
        seen_days = sorted(seen_days + batch)
        boundaries = [
            i for i in range(1, len(seen_days)) if seen_days[i] - seen_days[i - 1] > 20
        ]
        expected_sessions = [
            seen_days[start:end]
            for start, end in zip([0, *boundaries], [*boundaries, None], strict=True)
        ]
        assert_rows_equal(
            sessions_df,
            [
                (
                    "u",
                    at(session[0] * SECONDS_PER_DAY),
                    at(session[-1] * SECONDS_PER_DAY),
                    len(session),
                )
                for session in expected_sessions
            ],
        )


@pytest.mark.parametrize("command", ["sessions", "alerts", "enrichment"])
def test_batch_reads_only_affected_partition(
    spark, tmp_path, deliver, monkeypatch, command
):
    job, _, static_inputs, _ = JOBS[command]
    dataset = Dataset(
        spark, write_dataset(tmp_path / "data", lexicon=examples.LEXICON.items())
    )
    partitions_read = set()
    original_write = DataFrameWriter.parquet

    def write_spy(writer: DataFrameWriter, path: str) -> None:
        split_paths = (
            file.split("/") for file in writer._df.inputFiles() if "=" in file
        )
        partitions_read.update(
            (table, partition) for *_, table, _, partition, _ in split_paths
        )
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    for indices in (range(2_000), [160]):
        partitions_read.clear()
        rows = [
            ("r", f"u{i}", f"b{i}", encode_text("bad"), str(i * SECONDS_PER_DAY // 4))
            for i in indices
        ]
        with settings(
            spark, {BUCKET_BYTES_SETTING: "6000" if len(rows) > 1 else "100000"}
        ):
            stream_df = deliver(rows * 3)
            job(
                stream_df,
                *(getattr(dataset, name) for name in static_inputs),
                str(tmp_path / "output"),
            )
    expected_tables = ["days", "table"] if command == "alerts" else ["table"]
    assert sorted(table for table, _ in partitions_read) == expected_tables
    assert all(
        len(list(tmp_path.glob(f"output/{name}/*-0_*/*=*"))) > 1
        for name in expected_tables
    )


def test_sentiment_totals_resume_when_lexicon_inline_limit_changes(
    spark, tmp_path, deliver
):
    data_dir = write_dataset(tmp_path / "data", lexicon=examples.LEXICON.items())
    for n_runs, limit in enumerate(["100", "1", "100"], 1):
        with settings(spark, {MAX_INLINE_WORDS_SETTING: limit}):
            scorer = Dataset(spark, data_dir).scorer
            assert scorer.fits_in_tasks == (limit == "100")
            stream_df = deliver([("r", "u", "b", encode_text("good"), "0")])
            totals_df = totals.keep_business_sentiment(
                stream_df, scorer, str(tmp_path / "output")
            )
        assert_rows_equal(totals_df, [("b", n_runs, 3 * n_runs)])


def test_late_reviews_retract_alerts(spark, tmp_path, deliver):
    data_dir = write_dataset(tmp_path / "data", lexicon=examples.LEXICON.items())
    scorer = Dataset(spark, data_dir).scorer

    def process_batch(text: str, day: int):
        stream_df = deliver(
            [("r", "u", "b", encode_text(text), str(day * SECONDS_PER_DAY))] * 3
        )
        return alerts.keep_negative_alerts(stream_df, scorer, str(tmp_path / "output"))

    expected_alerts = [("b", date(1970, 1, 1 + start), 3, 3) for start in range(4, 11)]
    assert_rows_equal(process_batch("bad", day=10), expected_alerts)
    assert_rows_equal(process_batch("good", day=6), expected_alerts[3:])


def test_delivery_cutoff_is_stable_across_batches_and_restarts(
    spark, tmp_path, deliver
):
    def deliver_lines(month: int, **timestamps):
        rows = [
            ("f", 2, datetime(2024, month, 1), f"{review_id}\t\t\t\t{ts}")
            for review_id, ts in timestamps.items()
        ]
        return deliver(rows, schemas.DELIVERED_LINES)

    output = str(tmp_path / "output")
    lateness.route_reviews(deliver_lines(1, first=10 * SECONDS_PER_DAY, old=0), output)
    with stopped_at("batch-1", table="late", written=False):
        lateness.route_reviews(
            deliver_lines(
                2, missed=3 * SECONDS_PER_DAY - 1, newest=90 * SECONDS_PER_DAY
            ),
            output,
        )
    summary_df = lateness.route_reviews(
        deliver_lines(2, just=3 * SECONDS_PER_DAY, blank=""), output
    )

    assert_rows_equal(
        summary_df,
        [
            (datetime(2024, 1, 1), None, 2, 0, 0),
            (datetime(2024, 2, 1), at(3 * SECONDS_PER_DAY), 2, 1, 1),
        ],
    )
    expected_ids_by_route = {
        "timely": ["first", "old", "newest", "just"],
        "late": ["missed"],
        "undated": ["blank"],
    }
    for route, review_ids in expected_ids_by_route.items():
        routed_df = AppendTable(
            spark, f"{output}/{route}", lateness.ROUTED_SCHEMA
        ).read()
        assert_rows_equal(
            routed_df.select("review_id"), [(review_id,) for review_id in review_ids]
        )


def test_routing_fails_on_out_of_order_delivery(spark, tmp_path, deliver):
    def deliver_lines(month: int):
        return deliver(
            [("f", 2, datetime(2024, month, 1), "r\t\t\t\t0")], schemas.DELIVERED_LINES
        )

    output = str(tmp_path / "output")
    lateness.route_reviews(deliver_lines(2), output)
    with pytest.raises(
        Exception, match="2024-01-01 00:00:00 arrived after a later one"
    ):
        lateness.route_reviews(deliver_lines(1), output)
    assert AppendTable(spark, f"{output}/timely", lateness.ROUTED_SCHEMA).labels() == [
        "batch-0"
    ]


def test_archive_is_routed_in_order_regardless_of_file_mtimes(
    spark, tmp_path, monkeypatch
):
    inbox = tmp_path / "inbox"
    original_route = lateness.route_reviews

    def route_with_reversed_mtimes(*args):
        for age, file in enumerate(sorted(inbox.rglob("*.parquet"))):
            os.utime(file, (1e9 - age, 1e9 - age))
        return original_route(*args)

    monkeypatch.setattr(lateness, "scratch_folder", lambda *_: str(inbox))
    monkeypatch.setattr(lateness, "route_reviews", route_with_reversed_mtimes)
    data_dir = write_edge_case_dataset(tmp_path / "data")
    routed_df = streams.stream_late_review_routing(spark, data_dir)
    assert_matches_sql(
        routed_df, load_sql_statements()["stream_late_review_routing"], data_dir
    )


@pytest.mark.parametrize("n_files", [1, 7])
def test_replay_produces_multiple_batches_and_preserves_session_conf(
    spark, tmp_path, n_files
):
    spark.range(70, numPartitions=n_files).write.parquet(str(tmp_path / "table"))
    original_conf, batch_sizes = spark.conf.getAll, []
    stream_df = replay(spark, str(tmp_path / "table"), "id bigint")
    run_stream(
        stream_df,
        lambda batch_df, _: batch_sizes.append(batch_df.count()),
        str(tmp_path / "checkpoint"),
    )
    assert len(batch_sizes) >= 3 and sum(batch_sizes) == 70
    assert spark.conf.getAll == original_conf


def test_running_stream_picks_up_new_files(spark, tmp_path, deliver):
    stream_df = deliver([("a", "b")], schemas.FRIENDSHIPS)
    output = str(tmp_path / "output")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            totals.keep_node_degrees, stream_df, output, every="100 milliseconds"
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            deliver([("a", "c")], schemas.FRIENDSHIPS)
            query.processAllAvailable()
        finally:
            query.stop()
    assert_rows_equal(future.result(), [("a", 2, 0), ("b", 0, 1), ("c", 0, 1)])


def count_rows_per_file(df) -> list[int]:
    return [pq.read_metadata(urlparse(file).path).num_rows for file in df.inputFiles()]


def test_sessions_in_one_bucket_are_merged_by_multiple_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("plaudit.sources.stored._ROWS_PER_TASK", 100)
    rows = [
        ("r", f"u{user}", "b", None, ts)
        for user in range(400)
        for ts in ("1700", "1900")
    ]
    write_parquet(tmp_path / "inbox" / "1.parquet", rows, schemas.REVIEWS)
    stream_df = read_parquet_stream(spark, f"{tmp_path}/inbox", schemas.REVIEWS)
    sessions_df = sessions.keep_sessions(stream_df, f"{tmp_path}/out")
    assert_rows_equal(
        sessions_df.select("user_id", "n_reviews"),
        [(f"u{user}", 2) for user in range(400)],
    )
    assert max(count_rows_per_file(sessions_df)) <= 100


def test_alerts_in_one_bucket_are_merged_by_multiple_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("plaudit.sources.stored._ROWS_PER_TASK", 200)
    rows = [("r", "u", f"b{i}", encode_text("bad"), "864000") for i in range(200)] * 3
    write_parquet(tmp_path / "inbox" / "1.parquet", rows, schemas.REVIEWS)
    scorer = Dataset(
        spark, write_dataset(tmp_path / "data", lexicon=[("bad", -3)])
    ).scorer
    stream_df = read_parquet_stream(spark, f"{tmp_path}/inbox", schemas.REVIEWS)
    alerts_df = alerts.keep_negative_alerts(stream_df, scorer, f"{tmp_path}/out")
    window_starts = [date(1970, 1, day) for day in range(5, 12)]
    assert_rows_equal(
        alerts_df,
        [(f"b{i}", start, 3, 3) for i in range(200) for start in window_starts],
    )
    assert max(count_rows_per_file(alerts_df)) <= 400


@pytest.mark.parametrize("n_businesses", [500, 2_000])
def test_recomputed_windows_per_task_stay_bounded_as_table_grows(
    spark, tmp_path, deliver, monkeypatch, n_businesses
):
    monkeypatch.setattr("plaudit.sources.stored._ROWS_PER_TASK", 200)
    original_recount = alerts._recount
    windows_per_task = []

    def recount_spy(*args):
        windows_df = original_recount(*args)
        partition_ids = windows_df.selectExpr("spark_partition_id()").collect()
        windows_per_task.extend(Counter(partition_ids).values())
        return windows_df

    monkeypatch.setattr(alerts, "_recount", recount_spy)
    business_ids = [f"b{i}" for i in range(n_businesses)]
    stream_df = deliver(
        [
            ("r", "u", business_id, encode_text("bad"), str(10 * SECONDS_PER_DAY))
            for business_id in business_ids
        ]
        * 3
    )
    scorer = Dataset(
        spark, write_dataset(tmp_path / "data", lexicon=[("bad", -3)])
    ).scorer
    alerts_df = alerts.keep_negative_alerts(stream_df, scorer, f"{tmp_path}/out")
    window_starts = [date(1970, 1, day) for day in range(5, 12)]
    assert_rows_equal(
        alerts_df,
        [
            (business_id, start, 3, 3)
            for business_id in business_ids
            for start in window_starts
        ],
    )
    assert max(windows_per_task) <= 150 * len(window_starts)


def test_review_batch_does_not_rewrite_or_shuffle_unaffected_days(
    spark, tmp_path, deliver, monkeypatch
):
    original_recount = alerts._recount
    input_row_counts = []

    def recount_spy(counts_df, *args):
        input_row_counts.append(counts_df.count())
        return original_recount(counts_df, *args)

    monkeypatch.setattr(alerts, "_recount", recount_spy)
    deliver(
        [
            ("r", "u", "b", encode_text("fine"), str(day * SECONDS_PER_DAY))
            for day in range(2_000)
        ]
    )
    stream_df = deliver(
        [("r", "u", "b", encode_text("bad"), str(28 * SECONDS_PER_DAY))] * 8
    )
    scorer = Dataset(
        spark, write_dataset(tmp_path / "data", lexicon=[("bad", -3)])
    ).scorer
    alerts_df = alerts.keep_negative_alerts(stream_df, scorer, f"{tmp_path}/out")
    assert_rows_equal(
        alerts_df,
        [("b", at(day * SECONDS_PER_DAY).date(), 15, 8) for day in range(22, 29)],
    )
    written_files = tmp_path.glob("out/days/*_batch-1_*/*/*.parquet")
    assert sum(pq.read_metadata(file).num_rows for file in written_files) == 1
    assert max(input_row_counts) < 100


@pytest.mark.parametrize("max_hashes", [1_000, 0])
def test_alerts_handle_late_duplicate_and_malformed_reviews(
    spark, tmp_path, deliver, monkeypatch, max_hashes
):
    monkeypatch.setattr("plaudit.sources.stored._MAX_BROADCAST_HASHES", max_hashes)
    monkeypatch.setattr("plaudit.sources.stored._MAX_FOLDERS", 3)
    # The reviews, including their malformed texts and dates, are synthetic test data.
    texts = [*[encode_text("bad")] * 3, encode_text("fine"), None, "A"]
    timestamps = [*(str(day * SECONDS_PER_DAY) for day in range(120)), None, "soon"]
    choice = random.Random(5).choice
    rows = [
        ("r", None, choice([*"abc", "", None]), choice(texts), choice(timestamps))
        for _ in range(300)
    ]
    neutral_rows = [(*row[:3], encode_text("fine"), row[4]) for row in rows[::3]]
    batches = [rows[:200], rows[200:290], neutral_rows, rows[280:], []]
    reviews = [row for batch in batches for row in batch]
    data_dir = write_dataset(tmp_path / "data", reviews=reviews, lexicon=[("bad", -3)])
    scorer = Dataset(spark, data_dir).scorer
    for batch in batches:
        stream_df = deliver(batch)
    with stopped_at("batch-1", written=True, table="days"):
        alerts.keep_negative_alerts(stream_df, scorer, f"{tmp_path}/out")
    alerts_df = alerts.keep_negative_alerts(stream_df, scorer, f"{tmp_path}/out")
    assert_matches_sql(
        alerts_df, load_sql_statements()["stream_negative_review_alerts"], data_dir
    )
    assert not alerts_df.isEmpty()
