"""Test vectorized tokenization against regex and string-splitting references."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from plaudit.llm import words
from plaudit.llm.running import with_exclusive_running_sum
from tests.support import assert_rows_equal
from tests.support import settings as session_settings

TEXTS_STRATEGY = st.lists(
    st.text("aAbé É1,\t\n\x0b\x00\xa0語𝐀", max_size=30), min_size=1, max_size=6
)
HYPOTHESIS_SETTINGS = settings(deadline=None, database=None)


def assert_hashes_one_to_one(hashes: words.Lists, expected: list[list]) -> None:
    assert hashes.sizes().tolist() == [len(tokens) for tokens in expected]
    all_tokens = [token for tokens in expected for token in tokens]
    assert (
        len(set(zip(all_tokens, hashes.values)))
        == len(set(all_tokens))
        == len(set(hashes.values))
    )


@HYPOTHESIS_SETTINGS
@given(TEXTS_STRATEGY)
def test_whitespace_tokenizer_splits_on_ascii_whitespace_and_lowercases_ascii(texts):
    expected = [text.encode().lower().split() for text in texts]
    assert_hashes_one_to_one(
        words.hash_whitespace_tokens(pa.array(["skipped", *texts])[1:]), expected
    )


@HYPOTHESIS_SETTINGS
@given(TEXTS_STRATEGY)
def test_alphanumeric_tokenizer_extracts_lowercased_letters_and_digits(texts):
    expected = [re.findall(r"語|[^\W語]+", text.lower()) for text in texts]
    assert_hashes_one_to_one(
        words.hash_alphanumeric_words(pa.array(texts, pa.large_string())).hashes,
        expected,
    )


@HYPOTHESIS_SETTINGS
@given(TEXTS_STRATEGY, st.integers(1, 4), st.integers(1, 2))
def test_windows_do_not_cross_text_boundaries(texts, width, stride):
    token_lists = [text.encode().lower().split() for text in texts]
    expected = [
        [tuple(tokens[i::stride][:width]) for i in range(len(tokens))]
        for tokens in token_lists
    ]
    hashes = words.hash_whitespace_tokens(pa.array(texts))
    assert_hashes_one_to_one(
        words.Lists(words.window_hashes(hashes, width, stride), hashes.bounds), expected
    )


def test_slices_cover_batch_without_splitting_texts():
    texts = pa.array(["", "abc", "d" * 50, "", "e", "fg"])
    chunks = [
        texts[text_slice].to_pylist()
        for text_slice in words.iter_text_slices(texts, n_bytes=8)
    ]
    assert len(chunks) > 1 and sum(chunks, []) == texts.to_pylist()


def test_running_sum_continues_across_partitions(spark):
    input_df = spark.range(900).selectExpr(
        "id", "least(id % 5, 2) AS team", "id % 7 AS amount"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result_df = with_exclusive_running_sum(
            input_df, "team", ["id"], "amount", "before"
        )
    window_expr = "sum(amount) OVER (PARTITION BY team ORDER BY id) - amount"
    assert_rows_equal(result_df, input_df.selectExpr("*", window_expr).collect())
