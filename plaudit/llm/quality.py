"""Text quality scoring with k-nearest neighbours (k-NN) in a latent semantic (LSA) space.

A text's terms are its words, character shape trigrams and repeat distances, feature-hashed into a
fixed number of buckets. The top singular vectors of the labelled texts' TF-IDF matrix span the
space (Deerwester et al., "Indexing by Latent Semantic Analysis", 1990).

The labelled vectors are capped in number and broadcast. Each document is compared with all of them
by exact search, in chunks and without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.llm.corpus import frugal_steps, whole_text
from plaudit.llm.words import (
    Lists,
    iter_text_slices,
    hash_whitespace_tokens,
    utf8_bytes,
    window_hashes,
)
from plaudit.plans.vectors import top_eigenvectors, sum_over_batches
from plaudit.plans.workspace import materialize, short_lived_tables

_WORD_SLOTS = 512
_SHAPE_SLOTS = 256
_DISTANCE_SLOTS = 32

# Repeat distances are computed for word unigrams and trigrams.
_REPEAT_NGRAM_SIZES = (1, 3)
N_TERMS = _WORD_SLOTS + _SHAPE_SLOTS + len(_REPEAT_NGRAM_SIZES) * _DISTANCE_SLOTS

_MAX_TEXTS_PER_CHUNK = 128

# Tolerance for cosine similarity ties, so results do not depend on floating-point summation order.
_EPSILON = 1e-9


@dataclass(frozen=True)
class QualityModel:
    """The term-to-LSA ``projection`` matrix and the labelled examples' unit ``vectors``."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    n_dimensions: int = 48,
) -> QualityModel:
    """Fit a quality model on the documents listed in ``labels`` (``doc_id``, ``label`` 0 or 1).

    At most ``max_examples`` labelled texts are sampled by hash, so the model has at most that many
    vectors. Duplicate texts count as one example. Label rows with a null are dropped, and multiple
    labels for one document or text are averaged. Empty input gives a model with no examples.
    """
    with short_lived_tables(), frugal_steps(docs.sparkSession):
        sampled_labels = materialize(
            labels.select("doc_id", "label")
            .dropna()
            .groupBy("doc_id")
            .agg(F.avg((F.col("label") > 0).cast("int")).alias("label"))
            .orderBy(F.xxhash64("doc_id"), "doc_id")
            .limit(max_examples)
        )
        texts = materialize(
            docs.select("doc_id", "text")
            .join(F.broadcast(sampled_labels), "doc_id")
            .select(whole_text().alias("text"), "label")
        )
        projection = _fit_lsa_projection(texts.select("text"), n_dimensions)

        @F.arrow_udf("binary")
        def embed(batch: pa.Array) -> pa.Array:
            blocks = (
                latent_vectors(chunk, projection) for chunk in _iter_chunks(batch)
            )
            return pa.array(
                [row.tobytes() for block in blocks for row in block], pa.binary()
            )

        # doc_id may not be unique, so apply the limit to the texts as well.
        examples = (
            texts.select(
                F.xxhash64("text").alias("key"), embed("text").alias("vector"), "label"
            )
            .groupBy("key")
            .agg(F.min("vector").alias("vector"), F.avg("label").alias("label"))
            .orderBy("key")
            .take(max_examples)
        )
    vectors = np.frombuffer(b"".join(row.vector for row in examples))
    example_labels = np.array([row.label for row in examples])
    return QualityModel(
        projection, vectors.reshape(-1, projection.shape[1]), example_labels
    )


def score_quality(docs: DataFrame, model: QualityModel, k: int = 15) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1), ``predicted`` and the top ``similarity`` for each row.

    The score is the similarity-weighted mean label of the ``k`` nearest examples, including ties
    with the k-th. ``predicted`` is 1 if the score is at least 0.5. Only the text is used, and it is
    never truncated.

    A null or empty text has no neighbours and gets the mean label of all examples, or 0.5 if the
    model has none. Duplicate rows and null ids are preserved, other columns are ignored, and empty
    input returns no rows.
    """
    if k < 1:
        raise ValueError("a vote needs at least one neighbour")
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("score double, similarity double")
    def knn_vote(texts: pa.Array) -> pa.Array:
        votes = [_knn_scores(chunk, model_bc.value, k) for chunk in _iter_chunks(texts)]
        return pa.StructArray.from_arrays(
            list(np.hstack(votes).round(9)), ["score", "similarity"]
        )

    predictions = docs.select(
        "doc_id", knn_vote(whole_text()).alias("vote")
    ).selectExpr(
        "doc_id", "vote.score", "int(vote.score >= 0.5) AS predicted", "vote.similarity"
    )
    with frugal_steps(docs.sparkSession):
        scored = materialize(predictions)
    model_bc.destroy()
    return scored


def term_weights(texts: pa.Array) -> np.ndarray:
    """Return square-rooted term frequencies, normalized per feature group, one row per text."""
    words = hash_whitespace_tokens(texts)
    ngram_lists = (
        Lists(window_hashes(words, n), words.bounds) for n in _REPEAT_NGRAM_SIZES
    )
    feature_groups = [
        (words, _WORD_SLOTS),
        (_shape_trigram_hashes(texts), _SHAPE_SLOTS),
        *((_repeat_distances(ngrams), _DISTANCE_SLOTS) for ngrams in ngram_lists),
    ]
    frequencies = []
    for terms, n_buckets in feature_groups:
        flat_idx = terms.owners() * n_buckets + (
            terms.values.astype(np.int64) & (n_buckets - 1)
        )
        counts = np.bincount(flat_idx, minlength=len(texts) * n_buckets).reshape(
            -1, n_buckets
        )
        frequencies.append(counts / np.maximum(terms.sizes(), 1)[:, None])
    return np.sqrt(np.hstack(frequencies))


def latent_vectors(texts: pa.Array, projection: np.ndarray) -> np.ndarray:
    """Return each text's L2-normalized LSA vector, or zeros if its projection is near zero."""
    vectors = term_weights(texts) @ projection
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > _EPSILON, norms, np.inf)


def _iter_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield chunks of whole texts, bounded by both byte size and row count."""
    for text_slice in iter_text_slices(texts):
        for start in range(text_slice.start, text_slice.stop, _MAX_TEXTS_PER_CHUNK):
            yield texts[start : min(start + _MAX_TEXTS_PER_CHUNK, text_slice.stop)]


def _build_shape_table() -> np.ndarray:
    """Map uppercase letters to ``A``, digits to ``0``, and lowercase or non-ASCII bytes to ``a``."""
    table = np.full(256, ord("a"), dtype=np.uint8)
    for character in map(chr, range(128)):
        if not character.islower():
            shape = (
                "A"
                if character.isupper()
                else "0" if character.isdigit() else character
            )
            table[ord(character)] = ord(shape)
    return table


_SHAPE_TABLE = _build_shape_table()


def _shape_trigram_hashes(texts: pa.Array) -> Lists:
    """Hash character shape trigrams after collapsing runs of the same shape."""
    data, offsets = utf8_bytes(texts)
    shapes = Lists(_SHAPE_TABLE.take(data), offsets)
    runs = shapes.where(shapes.run_starts())
    return Lists(window_hashes(runs, 3), runs.bounds)


def _repeat_distances(terms: Lists) -> Lists:
    """Return the bit length of each term's distance to its previous occurrence, or 0 if none."""
    keys = terms.values + terms.owners().astype(np.uint64)
    order = np.argsort(keys, kind="stable")
    distances = np.zeros(len(keys))
    distances[order[1:]] = np.diff(order) * (np.diff(keys[order]) == 0)
    return Lists(np.frexp(distances)[1], terms.bounds)


def _fit_lsa_projection(texts: DataFrame, n_dimensions: int) -> np.ndarray:
    """Compute the IDF-weighted right singular vectors from moments aggregated in Spark."""

    def compute_moments(batch: pa.RecordBatch) -> np.ndarray:
        weights = np.vstack(
            [term_weights(chunk) for chunk in _iter_chunks(batch["text"])]
        )
        n_with_term = np.count_nonzero(weights, axis=0)
        return np.vstack([n_with_term, len(weights) - n_with_term, weights.T @ weights])

    moments = sum_over_batches(texts, compute_moments, np.zeros((N_TERMS + 2, N_TERMS)))
    doc_freq = moments[0]
    n_without_term = moments[1]
    gram_matrix = moments[2:]
    idf = 1 + np.log1p(n_without_term / (doc_freq + 1))
    return idf[:, None] * top_eigenvectors(
        gram_matrix * np.outer(idf, idf), n_dimensions
    )


def _knn_scores(texts: pa.Array, model: QualityModel, k: int) -> np.ndarray:
    """Return a two-row array with each text's k-NN score and its maximum similarity."""
    n_examples = len(model.labels)
    if not n_examples:
        return np.repeat([[0.5], [0.0]], len(texts), axis=1)
    similarities = latent_vectors(texts, model.projection) @ model.vectors.T
    kth = max(n_examples - k, 0)
    top_k = np.partition(similarities, kth, axis=1)[:, kth:]
    cutoffs = np.maximum(top_k[:, :1] - _EPSILON, _EPSILON)
    rows, neighbours = np.divmod(np.flatnonzero(similarities >= cutoffs), n_examples)
    weights = similarities[rows, neighbours]
    totals = np.bincount(rows, weights, len(texts))
    pos_votes = np.bincount(rows, weights * model.labels[neighbours], len(texts))
    scores = np.divide(
        pos_votes,
        totals,
        out=np.full(len(texts), model.labels.mean()),
        where=totals > 0,
    )
    return np.stack([scores, top_k.max(axis=1)])
