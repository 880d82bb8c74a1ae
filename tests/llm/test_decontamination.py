"""Test greedy string tiling against a naive reference, and leak detection on synthetic data."""

import random
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from plaudit.llm import decontamination
from plaudit.llm.tiling import greedy_string_tiling
from tests.llm.samples import (
    BENCHMARK_SCHEMA,
    documents,
    replace_random_words,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_rows_equal, frame

BENCHMARK_ITEM = generate_text("item", 40)
WORDS_STRATEGY = st.lists(st.integers(1, 3), max_size=25)


def reference_tiles(item, text, min_match):
    item, text, tiles = list(item), list(text), []

    def match_length(i, j):
        pairs = zip([*item[i:], None], [*text[j:], None])
        return next(n for n, (a, b) in enumerate(pairs) if a is None or a != b)

    while True:
        matches = (
            (-match_length(i, j), i, j)
            for i in range(len(item))
            for j in range(len(text))
        )
        neg_length, i, j = min(matches, default=(0, 0, 0))
        if (length := -neg_length) < min_match:
            return tiles
        tiles.append((i, j, length))
        item[i : i + length] = text[j : j + length] = [None] * length


@settings(deadline=None, database=None, max_examples=300)
@given(WORDS_STRATEGY, WORDS_STRATEGY, st.integers(1, 4))
def test_running_karp_rabin_matches_naive_greedy_tiling(item, text, min_match):
    assert greedy_string_tiling(item, text, min_match) == reference_tiles(
        item, text, min_match
    )


@pytest.mark.parametrize(
    "period", [None, 7], ids=["one word", "runs between other words"]
)
def test_tiles_repeated_words_in_near_linear_time(period):
    def make_repeated_words(n_words: int, separator: int) -> list[int]:
        return [
            separator if period and i % period == 0 else 1
            for i in range(1, n_words + 1)
        ]

    start_time = time.process_time()
    tiles = greedy_string_tiling(
        make_repeated_words(7_000, 2), make_repeated_words(700_000, 3), 4
    )
    # Enumerating all pairs of matching positions would take five billion steps.
    assert time.process_time() - start_time < 10
    assert tiles == (
        [(i, i, 6) for i in range(0, 7_000, 7)] if period else [(0, 0, 7_000)]
    )


def test_hash_collisions_do_not_produce_tiles():
    # A Thue-Morse sequence and its complement have the same polynomial hash modulo 2**64.
    item = [1 + i.bit_count() % 2 for i in range(2048)]
    assert greedy_string_tiling(item, [3 - word for word in item], 4) == [
        (0, 1024, 1024),
        (1024, 0, 1024),
    ]


def test_leaks_match_all_pairs_tiling(either_spark):
    rng = random.Random(1)
    # Most items share a prefix, as templated questions do.
    items = [
        list("abcabc") * (i > 3) + rng.choices("abcdef", k=i % 12) for i in range(26)
    ]
    texts = [rng.choices("abcdef", k=25) + rng.choice(items)[2:] for _ in range(30)]
    coverage_by_pair = {
        (doc_id, item_id): sum(tile[2] for tile in reference_tiles(item, text, 3))
        / max(len(item), 1)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
    }
    leaks_df = decontamination.find_leaks(
        documents(either_spark, enumerate(map(" ".join, texts))),
        frame(either_spark, enumerate(map(" ".join, items)), BENCHMARK_SCHEMA),
        min_coverage=0.6,
        min_match=3,
    )
    expected = [
        (*pair, coverage)
        for pair, coverage in coverage_by_pair.items()
        if coverage >= 0.6
    ]
    assert len(expected) > 30
    assert_rows_equal(leaks_df.drop("tiles"), expected)


def test_report_flags_reordered_reformatted_and_edited_items_and_handles_edge_cases(
    spark,
):
    words = BENCHMARK_ITEM.split()
    reordered = " and then ".join(" ".join(words[i : i + 5]) for i in range(35, -1, -5))
    long_text = f"é😀 {generate_text('long', 150_000)} "
    rows = [
        (1, reordered),
        (2, ",\n".join(words).upper()),
        (3, replace_random_words(BENCHMARK_ITEM, 3, 2)),
        (4, long_text + BENCHMARK_ITEM),
        (5, " ".join(words[:19] * 9)),
        (6, generate_text("clean", 500)),
        (6, BENCHMARK_ITEM),
        (None, BENCHMARK_ITEM),
        (None, BENCHMARK_ITEM),
        (7, None),
        (8, ""),
    ]
    items = [
        (9, BENCHMARK_ITEM),
        (2, BENCHMARK_ITEM),
        (2, BENCHMARK_ITEM),
        (3, None),
        (4, "too short"),
        (None, generate_text("x", 9)),
    ]
    benchmark_df = with_clashing_columns(frame(spark, items, BENCHMARK_SCHEMA))
    report_df = decontamination.contamination_report(
        documents(spark, rows), benchmark_df
    )

    contaminated_rows = [(doc_id, True, 2, 2) for doc_id in (1, 2, 3, 4, 6, None, None)]
    clean_rows = [(doc_id, False, 0, None) for doc_id in (5, 6, 7, 8)]
    assert_rows_equal(
        report_df.select("doc_id", "contaminated", "n_items", "item_id"),
        contaminated_rows + clean_rows,
    )
    tiles_by_doc = {row.doc_id: row.tiles for row in report_df.collect()}
    assert [tile.item_word for tile in tiles_by_doc[1]] == list(range(35, -1, -5))
    assert tiles_by_doc[4] == [(len(long_text), len(long_text + BENCHMARK_ITEM), 0, 40)]


def test_finds_every_item_of_large_benchmark_in_single_document(spark):
    items = [generate_text(seed, 30) for seed in range(5_000)]
    docs_df = documents(spark, [(1, "\n".join(items))])
    leaks_df = decontamination.find_leaks(
        docs_df, frame(spark, enumerate(items), BENCHMARK_SCHEMA)
    )
    assert_rows_equal(
        leaks_df.groupBy("coverage", F.size("tiles")).count(), [(1.0, 1, len(items))]
    )


def test_decontaminate_keeps_clean_rows_unchanged(spark):
    docs_df = documents(
        spark,
        [
            (1, BENCHMARK_ITEM),
            (1, "other"),
            (2, None),
            (2, None),
            (None, BENCHMARK_ITEM),
        ],
    )
    clean_df = decontamination.decontaminate(
        docs_df, frame(spark, [(1, BENCHMARK_ITEM)], BENCHMARK_SCHEMA)
    )
    assert clean_df.columns == docs_df.columns
    assert_rows_equal(
        clean_df, [row for row in docs_df.collect() if row.text != BENCHMARK_ITEM]
    )


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, BENCHMARK_ITEM)]), ([(1, BENCHMARK_ITEM)], [])]
)
def test_empty_input_has_no_leaks(spark, rows, items):
    docs_df = documents(spark, rows)
    benchmark_df = frame(spark, items, BENCHMARK_SCHEMA)
    assert_rows_equal(decontamination.find_leaks(docs_df, benchmark_df), [])
