"""Toxicity severity scoring with cumulative-link ordinal regression on hashed words and stems.

Each text is split into overlapping windows, which are scored by a linear model. The text's score,
``s``, is the maximum window score, so surrounding clean text does not dilute a toxic passage.
Ordered thresholds map the score to grades: ``P(grade > k) = sigmoid(s - threshold[k])``. All grades
share the same weights, so rare grades benefit from the examples of the others (McCullagh,
"Regression Models for Ordinal Data", 1980).
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.llm.corpus import frugal_steps, whole_text
from plaudit.llm.ordinal import (
    SPARSE_FEATURES_SCHEMA,
    fit_cumulative_link,
    argmax_windows,
)
from plaudit.llm.words import (
    Lists,
    HashedWords,
    hash_alphanumeric_words,
    iter_text_slices,
)
from plaudit.plans.sizing import repartition_small_scan
from plaudit.plans.workspace import materialize, short_lived_tables

# Size of the feature hashing space, which bounds the size of the model and of each gradient.
_N_HASH_BUCKETS = 1 << 22

# Longer words also emit prefix stems, so that word forms missing from the training data match.
STEM_LENGTHS = (4, 6)

# A window is two strides long, so any passage of up to this many words fits entirely in one.
STRIDE_WORDS = 128

# A feature is selected only if, for some grade threshold, the share of its texts above the
# threshold differs from the overall share by at least this many standard errors.
_MIN_Z_SCORE = 3.0

# The effect size, smoothed with a prior of ``_PRIOR_TEXTS`` average texts, must also reach
# ``_MIN_EFFECT`` standard deviations.
_PRIOR_TEXTS = 3
_MIN_EFFECT = 0.25


@dataclass(frozen=True)
class SeverityModel:
    """A fitted ordinal regression model.

    Holds the ascending ``grades``, the ``thresholds`` between them, and the ``weights`` of the
    selected hash buckets (``slots``).
    """

    grades: tuple[int, ...]
    thresholds: tuple[float, ...]
    slots: np.ndarray
    weights: np.ndarray


class _WindowMatrix(NamedTuple):
    """A sparse matrix in COO format. Text ``i`` covers rows ``bounds[i]:bounds[i + 1]``."""

    bounds: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray


def fit_severity(
    docs: DataFrame, grades: DataFrame, max_examples: int = 50_000, penalty: float = 3.0
) -> SeverityModel:
    """Fit a model on the documents labelled in ``grades`` (``doc_id``, integer ``grade``).

    At most ``max_examples`` labelled documents are sampled by a hash of their id, then deduplicated
    by text. The examples stay in Spark, which aggregates the gradients. ``penalty`` is the L2
    (ridge) regularization strength. It is reduced for the features with the largest effect sizes,
    which keeps spuriously correlated words from absorbing their weight.

    Labels containing a null are ignored. If a document or text has several labels, the highest is
    used. With fewer than two distinct grades, the model always predicts the only grade, or 0 if
    there is none.
    """
    with short_lived_tables(), frugal_steps(docs.sparkSession):
        labels = materialize(
            grades.dropna(subset=["doc_id", "grade"])
            .groupBy("doc_id")
            .agg(F.max("grade").cast("int").alias("grade"))
            .orderBy(F.xxhash64("doc_id"), "doc_id")
            .limit(max_examples)
        )
        examples = materialize(
            docs.select("doc_id", "text")
            .join(F.broadcast(labels), "doc_id")
            .groupBy(whole_text().alias("text"))
            .agg(F.max("grade").alias("grade"))
        )
        grade_counts = dict(sorted(examples.groupBy("grade").count().collect()))
        levels = tuple(grade_counts) or (0,)
        if len(levels) == 1:
            return SeverityModel(levels, (), np.zeros(0, dtype=np.int32), np.zeros(0))

        examples = repartition_small_scan(examples)
        buckets, scales = _select_features(examples, grade_counts)
        rank = F.array_position(F.lit(list(levels)), F.col("grade")) - 1
        features = examples.select(
            rank.alias("rank"), _sparse_window_features(buckets, scales).alias("own")
        )
        weights, thresholds = fit_cumulative_link(
            materialize(features.select("rank", "own.*")), len(buckets), penalty
        )
    return SeverityModel(levels, tuple(thresholds.tolist()), buckets, weights * scales)


def predict_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Predict the severity of each row.

    Returns ``doc_id``, ``expected_severity``, ``grade``, ``probabilities`` and ``passage``.
    ``grade`` is the median of the predicted distribution, or the lower grade on an exact 50/50
    split. The probabilities follow the order of ``model.grades``. A text of any length is scored by
    its highest-scoring window (the first on ties), and ``passage`` holds that window's ``start``
    and exclusive ``end`` in code points.

    A null or empty text is scored like a text with no selected features. Duplicate rows and null
    ids are preserved, other columns are ignored, and empty input returns no rows.
    """
    score = F.col("worst.score")
    tail_probs = [
        (1 + F.tanh((score - threshold) / 2)) / 2 for threshold in model.thresholds
    ]
    grade_probs = [
        high - low
        for high, low in zip([F.lit(1.0), *tail_probs], [*tail_probs, F.lit(0.0)])
    ]
    median_index = sum(((prob > 0.5).cast("int") for prob in tail_probs), F.lit(0))
    return docs.select("doc_id", _score_worst_window(model).alias("worst")).select(
        "doc_id",
        sum(grade * prob for grade, prob in zip(model.grades, grade_probs)).alias(
            "expected_severity"
        ),
        F.lit(list(model.grades))[median_index].alias("grade"),
        F.array(*grade_probs).alias("probabilities"),
        F.struct("worst.start", "worst.end").alias("passage"),
    )


def hash_word_features(texts: pa.Array) -> tuple[HashedWords, np.ndarray]:
    """Return the hashed words and a matrix of hash buckets with one row per word.

    Each row holds the word's bucket, then those of its stems (-1 if the stem is the whole word).
    """
    words = hash_alphanumeric_words(texts)
    stems = (
        hash_alphanumeric_words(texts, length).hashes.values for length in STEM_LENGTHS
    )
    hashes = np.stack([words.hashes.values, *stems], axis=1)
    buckets = hashes.astype(np.int32) & (_N_HASH_BUCKETS - 1)
    buckets[:, 1:][hashes[:, 1:] == hashes[:, :1]] = -1
    return words, buckets


def _select_features(
    examples: DataFrame, grade_counts: dict[int, int]
) -> list[np.ndarray]:
    """Return the selected hash buckets in ascending order, and the feature scale of each."""

    @F.arrow_udf("array<int>")
    def distinct_buckets(texts: pa.Array) -> pa.Array:
        chunks = []
        for text_slice in iter_text_slices(texts):
            words, buckets = hash_word_features(texts[text_slice])
            text_buckets = Lists(
                buckets.ravel(), buckets.shape[1] * words.hashes.bounds
            )
            chunks.append(
                text_buckets.where(text_buckets.values >= 0).distinct().to_arrow()
            )
        return pa.concat_arrays(chunks)

    selected_features = (
        examples.select(
            "grade", F.explode_outer(distinct_buckets("text")).alias("slot")
        )
        .groupBy("slot")
        .agg(_grade_z_score(grade_counts).alias("surplus"), F.count("slot").alias("n"))
        .withColumn("effect", F.col("surplus") / (F.col("n") + _PRIOR_TEXTS))
        .where(
            f"try_divide(surplus, sqrt(n)) >= {_MIN_Z_SCORE} AND effect >= {_MIN_EFFECT}"
        )
        .selectExpr("slot", "effect * effect AS scale")
    )
    return [column.to_numpy() for column in selected_features.toArrow().sort_by("slot")]


def _grade_z_score(grade_counts: dict[int, int]) -> Column:
    """Build an aggregate for the largest deviation from the expected row count above any grade.

    The result is in per-row standard deviations. Dividing it by ``sqrt(n)`` gives the z-score.
    """
    cumulative_shares = np.cumsum(list(grade_counts.values()))[:-1] / sum(
        grade_counts.values()
    )
    deviations = (
        F.abs(F.count_if(F.col("grade") <= grade) - F.count("*") * share)
        / (share * (1 - share)) ** 0.5
        for grade, share in zip(grade_counts, cumulative_shares.tolist())
    )
    return F.array_max(F.array(*deviations))


def _build_window_matrix(
    texts: pa.Array, selected_buckets: np.ndarray
) -> tuple[HashedWords, _WindowMatrix]:
    """Return the hashed words and the ``log1p`` count of each selected bucket in each window."""
    words, buckets = hash_word_features(texts)
    n_windows = np.maximum((words.hashes.sizes() - 1) // STRIDE_WORDS, 1)
    bounds = np.append(0, np.cumsum(n_windows))
    word_idx, variant_idx = np.nonzero(np.isin(buckets, selected_buckets, kind="table"))
    columns = np.searchsorted(selected_buckets, buckets[word_idx, variant_idx])
    text_idx = words.hashes.owners()[word_idx]
    window_idx = (word_idx - words.hashes.bounds[text_idx]) // STRIDE_WORDS - np.array(
        [[0], [1]]
    )
    in_range = (window_idx >= 0) & (window_idx < n_windows[text_idx])
    keys = (bounds[text_idx] + window_idx) * _N_HASH_BUCKETS + columns
    unique_keys, counts = np.unique(keys[in_range], return_counts=True)
    return words, _WindowMatrix(
        bounds, *np.divmod(unique_keys, _N_HASH_BUCKETS), np.log1p(counts)
    )


def _sparse_window_features(buckets: np.ndarray, scales: np.ndarray) -> Column:
    def featurize(texts: pa.Array) -> pa.Array:
        bounds, rows, columns, values = _build_window_matrix(texts, buckets)[1]
        offsets = np.searchsorted(rows, bounds).astype(np.int32)
        window_idx = rows - np.repeat(bounds[:-1], np.diff(offsets))
        cells = {
            "window": window_idx,
            "column": columns,
            "value": values * scales[columns],
        }
        cell_lists = pa.ListArray.from_arrays(
            offsets, pa.record_batch(cells).to_struct_array()
        )
        return pa.record_batch(
            {"n_windows": np.diff(bounds), "cells": cell_lists}
        ).to_struct_array()

    @F.arrow_udf(f"n_windows long, cells {SPARSE_FEATURES_SCHEMA}")
    def window_features(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [featurize(texts[text_slice]) for text_slice in iter_text_slices(texts)]
        )

    return window_features("text")


def _score_worst_window(model: SeverityModel) -> Column:
    def score_texts(texts: pa.Array) -> pa.Array:
        words, (bounds, rows, columns, values) = _build_window_matrix(
            texts, model.slots
        )
        scores = np.bincount(rows, model.weights[columns] * values, bounds[-1]).astype(
            float
        )
        worst_idx = argmax_windows(Lists(scores, bounds))

        has_words = words.hashes.sizes() > 0
        spans = np.zeros((2, len(texts)), dtype=np.int64)
        first_word = words.hashes.bounds[:-1] + (worst_idx - bounds[:-1]) * STRIDE_WORDS
        last_word = (
            np.minimum(first_word + 2 * STRIDE_WORDS, words.hashes.bounds[1:]) - 1
        )
        batch_spans = np.stack(
            [words.starts[first_word[has_words]], words.ends[last_word[has_words]]]
        )
        spans[:, has_words] = batch_spans - words.text_starts[has_words]
        return pa.StructArray.from_arrays(
            [scores[worst_idx], *spans], ["score", "start", "end"]
        )

    @F.arrow_udf("score double, start long, end long")
    def worst_window(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [score_texts(texts[text_slice]) for text_slice in iter_text_slices(texts)]
        )

    return worst_window(whole_text())
