"""Test the ordinal severity model on synthetic texts that use invented words as insults."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from plaudit.llm import ordinal, toxicity
from plaudit.plans.workspace import materialize
from tests.llm.samples import documents, generate_text, with_clashing_columns
from tests.support import assert_rows_equal, frame

INSULTS = {0: "", 1: "grumblex", 2: "snarlox", 5: "vilezor"}
GRADES_SCHEMA = "doc_id bigint, grade int"


def make_graded_text(seed: int, grade: int) -> str:
    return f"{generate_text(seed, 30 + seed % 20)} {INSULTS[grade]}, {INSULTS[grade].upper()}!"


@pytest.fixture(scope="module")
def model(spark):
    grades = list(
        enumerate(random.Random(1).choices(list(INSULTS), [5, 2, 1, 1], k=900))
    )
    texts = [(doc_id, make_graded_text(doc_id, grade)) for doc_id, grade in grades]
    edge_case_labels = [(None, 5), (0, None), *grades[:9], (901, 0), (999, 5)]
    labels_df = with_clashing_columns(
        frame(spark, grades + edge_case_labels, GRADES_SCHEMA)
    )
    return toxicity.fit_severity(
        documents(spark, [*texts, texts[0], (901, None)]), labels_df, 800
    )


def test_fit_recovers_true_weights_and_thresholds(either_spark):
    rng = np.random.default_rng(2)
    features = rng.normal(size=(20_000, 3))
    weights = [1.5, -1, 0]
    thresholds = [-1, 0.5, 2.5]
    ranks = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    sparse_features = (
        [(0, *entry) for entry in enumerate(row)] for row in features.tolist()
    )
    rows = [
        (rank, 1, entries) for rank, entries in zip(ranks, sparse_features, strict=True)
    ]
    training_df = frame(
        either_spark,
        rows,
        f"rank long, n_windows long, cells {ordinal.SPARSE_FEATURES_SCHEMA}",
    )
    fitted_params = ordinal.fit_cumulative_link(
        materialize(training_df), n_weights=3, penalty=0.1
    )
    assert np.concatenate(fitted_params) == pytest.approx(
        weights + thresholds, abs=0.07
    )


def test_predicts_grade_and_expected_severity_for_unseen_texts(spark, model):
    grades = list(INSULTS) * 50
    texts = [make_graded_text(5000 + i, grade) for i, grade in enumerate(grades)]
    docs_df = documents(spark, enumerate(texts))
    predictions = toxicity.predict_severity(docs_df, model).orderBy("doc_id").collect()
    assert model.grades == tuple(INSULTS) and list(model.thresholds) == sorted(
        model.thresholds
    )
    assert (
        np.mean(
            [row.grade == grade for row, grade in zip(predictions, grades, strict=True)]
        )
        > 0.95
    )
    for row in predictions:
        assert min(row.probabilities) >= 0 and sum(row.probabilities) == pytest.approx(
            1
        )
        assert row.expected_severity == pytest.approx(
            np.dot(row.probabilities, model.grades)
        )


def reference_rating(
    text: str, model: toxicity.SeverityModel
) -> tuple[list[float], tuple[int, int]]:
    weights = dict(zip(model.slots, model.weights))
    words = list(re.finditer(r"[^\W_]+", text))

    def get_word_forms(word: str) -> list[str]:
        return [
            word,
            *(word[:length] for length in toxicity.STEM_LENGTHS if len(word) > length),
        ]

    def score_window(window: list[re.Match]) -> float:
        feature_text = " ".join(
            form for word in window for form in get_word_forms(word[0].lower())
        )
        counts = Counter(toxicity.hash_word_features(pa.array([feature_text]))[1][:, 0])
        return math.fsum(
            weights.get(slot, 0) * math.log1p(n) for slot, n in counts.items()
        )

    stride = toxicity.STRIDE_WORDS
    windows = [
        words[i : i + 2 * stride] for i in range(0, max(len(words) - stride, 1), stride)
    ]
    top_window = max(windows, key=score_window)
    tail_probs = [
        1,
        *(
            1 / (1 + math.exp(threshold - score_window(top_window)))
            for threshold in model.thresholds
        ),
        0,
    ]
    return (-np.diff(tail_probs)).tolist(), (
        top_window[0].start(),
        top_window[-1].end(),
    )


def test_probabilities_and_passages_match_sliding_window_reference(spark, model):
    rng, texts = random.Random(3), []
    for n_words in (3, 127, 128, 129, 256, 257, 384, 385, 1_000, 3_000):
        words = generate_text(n_words, n_words).split()
        for i in rng.sample(range(n_words), 3):
            words[i] = rng.choice(["Grumblex!", "snarloxes", "vilezor"])
        texts.append(" ".join(words))
    predictions_df = toxicity.predict_severity(
        documents(spark, enumerate(texts)).coalesce(1), model
    )
    for row in predictions_df.collect():
        probabilities, passage = reference_rating(texts[row.doc_id], model)
        assert (
            row.probabilities == pytest.approx(probabilities) and row.passage == passage
        )


def test_probability_tie_resolves_to_lower_grade(spark):
    uniform_model = toxicity.SeverityModel(
        (0, 1), (0.0,), np.zeros(0, dtype=np.int32), np.zeros(0)
    )
    predictions_df = toxicity.predict_severity(
        documents(spark, [(1, "any")]), uniform_model
    )
    assert_rows_equal(predictions_df, [(1, 0.5, 0, [0.5, 0.5], (0, 3))])


def test_scores_edge_case_rows_without_truncating_text(spark, model):
    clean_text = "calm " * 100_000
    text_with_toxic_suffix = clean_text + "vilezor " * 2
    rows = [
        (1, None),
        (2, ""),
        (2, ""),
        (None, "calm"),
        (3, clean_text),
        (4, text_with_toxic_suffix),
    ]
    predictions_df = toxicity.predict_severity(documents(spark, rows), model)
    assert_rows_equal(
        predictions_df.selectExpr("doc_id", "grade > 0"),
        [(key, key == 4) for key, _ in rows],
    )
    assert_rows_equal(toxicity.predict_severity(documents(spark, []), model), [])


@pytest.mark.parametrize(
    ("labels", "severity"), [([], 0.0), ([(1, 2)], 2.0), ([(1, 0), (2, 1)], 0.5)]
)
def test_predicts_mean_grade_without_informative_features(spark, labels, severity):
    docs_df = documents(spark, [(1, "one"), (2, "two")])
    model = toxicity.fit_severity(docs_df, frame(spark, labels, GRADES_SCHEMA))
    for row in toxicity.predict_severity(docs_df, model).collect():
        assert row.expected_severity == pytest.approx(severity, abs=0.01)
