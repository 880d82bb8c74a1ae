"""Tests for Kneser-Ney character models and language identification on synthetic languages."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from plaudit.llm import kneser_ney, language
from plaudit.llm.shards import MemoryMappedShards
from tests.llm.samples import documents, generate_text
from tests.support import assert_rows_equal, frame

SYLLABLES = {
    "ka": "ka lo mi ne ru sa",
    "zu": "sch ung ei zü ber ach",
    "да": "да не то жи вы ло",
}
MISLABELLED_TEXT = generate_text("junk", 60, "x y q w f o g j p")
TRAINING_TEXTS = [
    "Abab, cab! 12 Éa",
    "bab  cabab",
    "",
    "a",
    generate_text("training", 60),
]


@pytest.fixture(scope="module")
def shares(spark):
    texts_df = frame(
        spark, [(0, text) for text in TRAINING_TEXTS], "group int, text string"
    )
    return kneser_ney.estimate_models(kneser_ney.count_ngrams(texts_df))


@pytest.fixture(scope="module")
def model(shares):
    return MemoryMappedShards(
        kneser_ney.write_model_shards(shares, entries_per_shard=100)
    )


def reference_ngrams(text: str) -> list[str]:
    padded = "   " + "".join(
        f"{word} " for word in re.findall(r"[^\W\d_]+", text.lower())
    )
    return [padded[i : i + 4] for i in range(len(padded) - 3)]


def reference_probability(counts: Counter, ngram: str) -> float:
    if not ngram:
        return 2.0**-16
    lower_order_prob = reference_probability(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    context_counts = [
        n for observed, n in counts.items() if observed[:-1] == ngram[:-1]
    ]
    if not context_counts:
        return lower_order_prob
    count_of_counts = Counter(counts.values())
    discount = np.clip(
        (count_of_counts[1] + 1) / (count_of_counts[1] + 2 * count_of_counts[2] + 2),
        0.1,
        0.9,
    )
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(context_counts) * lower_order_prob
    ) / sum(context_counts)


def test_cross_entropies_match_interpolated_kneser_ney(model):
    texts = ["cab abba", "ÉA, kalo!", "unseen ω", "…", "a"]
    counts = Counter(
        ngram for text in TRAINING_TEXTS for ngram in reference_ngrams(text)
    )
    surprisals = [
        [-math.log2(reference_probability(counts, g)) for g in reference_ngrams(t)]
        for t in texts
    ]
    entropies, lengths = kneser_ney.cross_entropies(model, [0], pa.array(texts))
    assert lengths.tolist() == [len(values) for values in surprisals]
    assert entropies[:, 0] == pytest.approx(
        [sum(values) / max(len(values), 1) for values in surprisals]
    )


def test_model_retains_all_ngrams_and_probabilities_sum_to_one(shares, model):
    training_ngrams = {
        ngram for text in TRAINING_TEXTS for ngram in reference_ngrams(text)
    }
    order_counts_df = shares.where("NOT is_context").groupBy("order").count()
    assert_rows_equal(
        order_counts_df,
        [(n, len({ngram[-n:] for ngram in training_ngrams})) for n in (1, 2, 3, 4)],
    )
    for ngram in kneser_ney.extract_char_ngrams(pa.array(["the kalo xy"])).values:
        continuations = (ngram & ~np.uint64(0xFFFF)) + np.arange(
            1 << 16, dtype=np.uint64
        )
        assert kneser_ney.probabilities(
            model, [0], continuations
        ).sum() == pytest.approx(1)


@pytest.fixture(scope="module")
def languages(spark):
    rows = [
        (i, generate_text(i, 40, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for i in range(80)
    ]
    edge_cases = [
        (None, None, "ka"),
        (1, "123", "digits"),
        (1, generate_text(1, 40, "xq wj"), None),
        rows[0],
    ]
    return language.fit_languages(
        documents(spark, [*rows, *edge_cases, (2, MISLABELLED_TEXT, "ka")])
    )


def test_identifies_unseen_texts_regardless_of_label(spark, languages):
    assert [lang.name for lang in languages] == list(SYLLABLES)
    expected_langs = list(SYLLABLES) * 30
    rows = [
        (i, generate_text(900 + i, 3 + i, SYLLABLES[lang]), "ka")
        for i, lang in enumerate(expected_langs)
    ]
    result_df = language.identify_languages(documents(spark, rows), languages)
    predictions_df = result_df.selectExpr(
        "doc_id", "lang_pred", "rejected", "score BETWEEN 0.9 AND 1"
    )
    assert_rows_equal(
        predictions_df,
        [(i, lang, False, True) for i, lang in enumerate(expected_langs)],
    )


def test_rejects_unknown_languages_and_texts_without_letters(spark, languages):
    mixed_language_text = generate_text(1, 2_000, SYLLABLES["ka"]) + generate_text(
        2, 150_000, SYLLABLES["zu"]
    )
    accepted = [(1, mixed_language_text), *[(None, "SCHUNG, BERACH!")] * 2]
    unknown = [(2, MISLABELLED_TEXT), (3, "αβγδ εζηθ " * 20)]
    non_alphabetic = [(4, None), (5, ""), (6, "12 … 😀")]
    docs = documents(spark, accepted + unknown + non_alphabetic)

    predictions = {
        row.doc_id: row
        for row in language.identify_languages(docs, languages).collect()
    }
    assert predictions[1].lang_pred == predictions[None].lang_pred == "zu"
    assert all(
        predictions[doc_id].lang_pred in SYLLABLES and predictions[doc_id].score < 0.5
        for doc_id, _ in unknown
    )
    assert all(
        predictions[doc_id][1:] == ("und", 0, True, None)
        for doc_id, _ in non_alphabetic
    )
    filtered_df = language.keep_known_languages(docs, languages)
    assert_rows_equal(filtered_df, documents(spark, accepted).collect())


def test_handles_single_document_and_empty_training_sets(spark):
    docs = documents(spark, [(1, "kalo mine", "ka")])
    empty_df = documents(spark, [])
    for training_df, expected in [(docs, ("ka", False)), (empty_df, ("und", False))]:
        languages = language.fit_languages(training_df)
        result_df = language.identify_languages(docs, languages)
        assert_rows_equal(result_df.select("lang_pred", "rejected"), [expected])
        assert_rows_equal(language.identify_languages(empty_df, languages), [])


def test_sharding_does_not_change_predictions(large_spark):
    syllables_by_lang = SYLLABLES | {"語": "語 言 雨 雪 龍 風"}
    rows = [
        (i, generate_text(i, 12, syllables), lang)
        for lang, syllables in syllables_by_lang.items()
        for i in range(8)
    ]
    rows += [
        (None, None, "ka"),
        (8, "123", "ka"),
        (9, "αβγδ εζηθ " * 20),
        (10, "kalo"),
        rows[0],
    ]
    docs = documents(large_spark, rows)

    def collect_predictions(languages) -> list:
        predictions = language.identify_languages(docs, languages).collect()
        return sorted(predictions, key=lambda row: (str(row.doc_id), row.lang_pred))

    expected = collect_predictions(language.fit_languages(docs))
    sharded = language.fit_languages(docs, entries_per_shard=400)
    assert len(sharded[0].models) > 10 and collect_predictions(sharded) == expected
    assert {row.doc_id for row in expected if row.rejected} == {None, 8, 9}
    accepted = docs.where("doc_id NOT IN (8, 9)").collect()
    assert_rows_equal(language.keep_known_languages(docs, sharded), accepted)


def test_ties_are_broken_by_language_name(spark):
    rows = [
        (i, generate_text(i, 30), lang)
        for lang in ("second", "first")
        for i in range(20)
    ]
    languages = language.fit_languages(documents(spark, rows))
    docs = documents(spark, [rows[0], (20, generate_text("unseen", 30), "second")])
    result_df = language.identify_languages(docs, languages)
    assert_rows_equal(
        result_df.selectExpr("lang_pred", "score <= 0.5"), [("first", True)] * 2
    )


def test_only_unseen_texts_are_scored_with_full_training_counts(spark):
    training_texts = [generate_text(i, 10) for i in range(8)]
    languages = language.fit_languages(
        documents(spark, [(0, text, "ka") for text in training_texts])
    )
    counts = Counter(
        ngram for text in training_texts for ngram in reference_ngrams(text)
    )
    for texts in (
        training_texts + ["kalo mine"],
        [training_texts[0], "kalo mine", generate_text("new", 10)],
    ):
        result_df = language.identify_languages(
            documents(spark, enumerate(texts)), languages
        )
        for text, row in zip(texts, sorted(result_df.collect()), strict=True):
            entropy = np.mean(
                [
                    -math.log2(reference_probability(counts, g))
                    for g in reference_ngrams(text)
                ]
            )
            assert (row.cross_entropy == pytest.approx(entropy)) == (
                text not in training_texts
            )
