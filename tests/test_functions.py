"""Test decoding and parsing expressions. The malformed inputs are synthetic."""

import base64
import random
import re
from datetime import datetime

from pyspark.sql import functions as F

from plaudit.functions import fields, text, time, values
from plaudit.functions.sketches import estimate_distinct_count
from tests.support import encode_text, frame

VALUE_COLUMN = "value"


def evaluate(spark, expression, inputs) -> dict:
    input_df = frame(spark, [(value,) for value in inputs], f"{VALUE_COLUMN} string")
    return dict(input_df.select(VALUE_COLUMN, expression).collect())


def assert_evaluates_to(spark, expression, expected: dict) -> None:
    assert evaluate(spark, expression, expected) == expected


def test_decode_base64_accepts_only_well_formed_values(spark):
    def reference_decode(value: str) -> bytes | None:
        cleaned = re.sub(r"[^A-Za-z0-9+/=]", "", value)
        if not re.fullmatch(r"([^=]{4})*([^=]{2}(==)?|[^=]{3}=?)?", cleaned):
            return None
        return base64.b64decode(cleaned.rstrip("=") + "==")

    rng = random.Random(1)
    inputs = {
        "".join(rng.choices('Zg9+/A="\n é-', k=rng.randrange(11))) for _ in range(3000)
    }
    assert_evaluates_to(
        spark,
        text.decode_base64(VALUE_COLUMN),
        {value: reference_decode(value) for value in inputs},
    )


def test_each_malformed_utf8_sequence_becomes_one_replacement_character(spark):
    rng = random.Random(2)
    boundary_bytes = (
        b"A\x80\x8f\x90\x9f\xa0\xbf\xc0\xc2\xe0\xe1\xed\xf0\xf1\xf4\xf5\xff"
    )
    inputs = {
        bytes(rng.choices(boundary_bytes, k=rng.randrange(7))) for _ in range(3000)
    }
    expected = {encode_text(data): data.decode(errors="replace") for data in inputs}
    assert_evaluates_to(
        spark, text.decode_utf8(text.decode_base64(VALUE_COLUMN)), expected
    )


def test_utf16_length_counts_surrogate_pair_as_two(spark):
    assert_evaluates_to(
        spark, text.utf16_length(VALUE_COLUMN), {"é😀": 3, "": 0, None: None}
    )


def test_words_splits_only_on_spaces(spark):
    expected = {
        "Great food,  GREAT!": ["great", "food", "great"],
        "good\nbad\tday\u00a0out": ["goodbaddayout"],
        "naïve n00b a_b cover-up": ["nave", "n00b", "a_b", "coverup"],
        "\u212aing": ["ing"],
        "?! 😀": [],
        None: [],
    }
    assert_evaluates_to(spark, text.words(VALUE_COLUMN), expected)


def test_parse_review_time_truncates_to_seconds_and_returns_null_for_invalid_input(
    spark,
):
    expected = {
        "1293839999.9": datetime(2010, 12, 31, 23, 59, 59),
        "0": datetime(1970, 1, 1),
        "9999999999": datetime(2286, 11, 20, 17, 46, 39),
        **dict.fromkeys(
            ["1.5E9", "-1", "12.", "12\n", " 12", "1293839999000", "", None]
        ),
    }
    assert_evaluates_to(spark, time.parse_review_time(F.col(VALUE_COLUMN)), expected)


def test_parse_review_time_converts_to_given_time_zone(spark):
    oslo_time = time.parse_review_time(F.col(VALUE_COLUMN), "Europe/Oslo")
    assert_evaluates_to(
        spark, oslo_time, {"1293839999": datetime(2011, 1, 1, 0, 59, 59)}
    )


def test_epoch_seconds_round_trip_across_session_dst_transitions(spark):
    epoch_seconds = time.to_epoch_seconds(time.parse_review_time(F.col(VALUE_COLUMN)))
    assert_evaluates_to(
        spark, epoch_seconds, {"1583634600": 1583634600, "1604194200": 1604194200}
    )


def test_plain_decimal_rejects_other_number_formats(spark):
    malformed = dict.fromkeys(
        ["NaN", "4,5", "1e3", "+4", ".5", "4.", " 4", "4\n", "", None]
    )
    assert_evaluates_to(
        spark,
        values.plain_decimal(F.col(VALUE_COLUMN)),
        {"-12.5": -12.5, "04": 4.0, **malformed},
    )


def test_parse_categories_trims_spaces_drops_empty_values_and_deduplicates(spark):
    expected = {
        " Bars,,Hot Food ,Bars, bars, ,\tGym ": ["Bars", "Hot Food", "bars", "\tGym"],
        "": [],
    }
    assert_evaluates_to(spark, values.parse_categories(VALUE_COLUMN), expected)


def test_row_digest_distinguishes_nulls_empty_strings_and_field_boundaries(spark):
    rows = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("", "a"),
        ("a", "-"),
        ("1:a", ""),
        (None, None),
    ]
    digests_df = frame(spark, rows, "a string, b string").select(
        values.row_digest(["a", "b"])
    )
    assert digests_df.distinct().count() == len(rows)


def test_quoting_applies_only_to_fully_quoted_fields(spark):
    long_field = "x" * 100_000
    expected = {
        "a,b": ["a", "b"],
        ",": ["", ""],
        '"a,b","",c': ["a,b", "", "c"],
        r'"\"Hi\", all",x': ['"Hi", all', "x"],
        r'say "a,b" \"c': ['say "a', r'b" \"c'],
        '"a",': ["a", ""],
        f'"{long_field}",y': [long_field, "y"],
    }
    assert_evaluates_to(spark, fields.quoted_fields(F.col(VALUE_COLUMN), ","), expected)


def test_distinct_count_estimate_ignores_order_and_duplicates(spark):
    ids_df = spark.range(20_000, numPartitions=1)
    estimate_expr = estimate_distinct_count(F.hll_sketch_agg("id", 10))
    input_dfs = (
        ids_df,
        ids_df.orderBy(F.desc("id")),
        ids_df.union(ids_df).repartition(7),
    )
    (estimate,) = {df.agg(estimate_expr).first()[0] for df in input_dfs}
    assert abs(estimate - 20_000) < 2_000
