"""Latent Dirichlet allocation by online variational Bayes (Hoffman, Blei and Bach, 2010).

In each pass, tasks infer the topic mixtures of their documents, and Spark sums the resulting
sufficient statistics. The driver only holds model-sized arrays.

The updates and random draws match MLlib's ``LDA`` with ``subsamplingRate=1``, so the same seed
and partitioning give the same model. MLlib infers one document at a time, which is slower than
the vectorized blocks used here.
"""

import sys
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.plans.vectors import sum_over_batches

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A mixture has converged when its mean absolute change in one iteration is at most this.
_TOLERANCE = 1e-3

# A fitted MLlib model initializes every mixture from this seed, regardless of the training seed.
_INFERENCE_SEED = 1_421_925_485

# Sized so that a block's topic weights stay in the CPU cache between iterations.
_WORDS_PER_BLOCK = 8_000

# digamma(x) equals log(x + 6.5) - sum(weight[i] / (x + i)) to within 1e-12.
# The weights are a least-squares fit, which needs far fewer array operations than the usual series.
_DIGAMMA_WEIGHTS = np.array(
    [
        1.0,
        1.000000010375937,
        0.9999985108497831,
        1.0000451980868583,
        0.9993901349922939,
        1.0053500306751084,
        0.945140657144924,
        0.05459487150184315,
        -0.00488997761901821,
        0.0003705637037605607,
    ]
)
_DIGAMMA_OFFSETS = np.arange(10.0)[:, None]


class TopicModel(NamedTuple):
    """LDA model: a word-by-topic ``weights`` matrix and the Dirichlet ``prior`` on mixtures."""

    weights: np.ndarray
    prior: np.ndarray


def fit_topics(
    documents: DataFrame,
    n_topics: int,
    seed: int,
    n_passes: int,
    offset: float,
    decay: float,
) -> TopicModel:
    """Fit an LDA model on the sparse, non-empty vectors in the ``features`` column.

    Each pass samples the documents with replacement at a fraction of 1. Pass ``t`` updates the
    model with the learning rate ``(offset + t) ** -decay``.
    """
    spark = documents.sparkSession
    rng = spark._jvm.java.util.Random(seed)
    indexed_docs = _unpack_features(documents).withColumns(
        {"number": F.monotonically_increasing_id(), "partition": F.spark_partition_id()}
    )
    partitions = range(indexed_docs.rdd.getNumPartitions())
    vocab_size = documents.first().features.size
    counts = _random_gamma_matrix(spark, rng.nextLong(), n_topics, vocab_size).T.copy()
    prior = np.full(n_topics, 1 / n_topics)
    zero_stats = np.zeros((vocab_size + 2, n_topics))

    n_updates, sample_seed = 0, rng.nextLong()
    for _ in range(n_passes):
        sample, next_seed = indexed_docs.sample(True, 1.0, sample_seed), rng.nextLong()
        starts = np.vstack(
            [
                _random_gamma_matrix(spark, next_seed + i, 1, n_topics)
                for i in partitions
            ]
        )
        model = TopicModel(np.exp(_dirichlet_expectation(counts), order="C"), prior)
        compute_stats = partial(_compute_sufficient_stats, model, starts)
        stats = sum_over_batches(
            sample, compute_stats, zero_stats, keep_partitions=len(partitions) > 1
        )
        if n_sampled := stats[-1, 0]:
            n_updates += 1
            learning_rate = (offset + n_updates) ** -decay
            counts = (1 - learning_rate) * counts + learning_rate * (
                stats[:-2] * model.weights + 1 / n_topics
            )
            prior = _update_prior(prior, stats[-2] / n_sampled, learning_rate)
        # An empty sample skips the update, so its unused second seed goes to the next sample.
        sample_seed = rng.nextLong() if n_sampled else next_seed
    return TopicModel(np.exp(_dirichlet_expectation(counts), order="C"), prior)


def infer_topic_distributions(
    documents: DataFrame, key: str, model: TopicModel
) -> DataFrame:
    """Return each document's ``key`` and its topic distribution ``shares``, which sums to 1."""
    n_topics = len(model.prior)
    initial_mixture = _random_gamma_matrix(
        documents.sparkSession, _INFERENCE_SEED, 1, n_topics
    )

    def infer_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            mixtures = _infer_topic_mixtures(
                model, batch, initial_mixture.repeat(len(batch), axis=0)
            )
            shares = (mixtures / mixtures.sum(axis=1, keepdims=True)).ravel()
            distributions = pa.ListArray.from_arrays(
                np.arange(len(batch) + 1) * n_topics, shares
            )
            yield pa.record_batch({key: batch[key], "shares": distributions})

    schema = f"{documents.select(key).schema.toDDL()}, shares array<double>"
    return _unpack_features(documents, key).mapInArrow(infer_batches, schema)


def _unpack_features(documents: DataFrame, *keep: str) -> DataFrame:
    vector = F.unwrap_udt("features")
    word_ids = vector["indices"].alias("words")
    amounts = vector["values"].alias("amounts")
    return documents.select(*keep, word_ids, amounts)


def _random_gamma_matrix(
    spark: SparkSession, seed: int, n_rows: int, n_columns: int
) -> np.ndarray:
    """Sample Gamma-distributed initial values with the same random generator as MLlib."""
    jvm = spark._jvm
    # Split the seed into two ints: Py4J would pass a small seed as an int, which seeds the
    # generator differently from a long.
    seed_parts = spark.sparkContext._gateway.new_array(jvm.int, 2)
    seed_parts[0], seed_parts[1] = (
        np.array([seed >> 32, seed & 0xFFFFFFFF]).astype(np.int32).tolist()
    )
    rng = jvm.org.apache.commons.math3.random.MersenneTwister(seed_parts)
    distributions = jvm.breeze.stats.distributions
    gamma = distributions.Gamma(100.0, 0.01, distributions.RandBasis(rng))
    rows = (gamma.sample(n_columns).mkString(" ") for _ in range(n_rows))
    return np.array([np.fromstring(row, sep=" ") for row in rows])


def _compute_sufficient_stats(
    model: TopicModel, starts: np.ndarray, drawn: pa.RecordBatch
) -> np.ndarray:
    """Compute the sufficient statistics of a batch of sampled documents, one column per topic.

    Each word's row holds its expected count in the topic, divided by its weight in that topic. The
    last two rows hold the sum of the documents' expected log topic shares and the document count.
    """
    _, first_indices, sample_counts = np.unique(
        drawn["number"], return_index=True, return_counts=True
    )
    batch = drawn.take(first_indices)
    log_shares = _dirichlet_expectation(
        _infer_topic_mixtures(model, batch, starts[batch["partition"]]).T
    )
    lengths, word_ids, amounts = _flatten_batch(batch)

    shares = np.exp(log_shares)
    by_topic = zip(shares, model.weights.T.copy(), strict=True)
    normalizers = sum(
        share.repeat(lengths) * weights.take(word_ids) for share, weights in by_topic
    )
    ratios = amounts * sample_counts.repeat(lengths) / (normalizers + 1e-100)
    word_stats = [
        np.bincount(word_ids, ratios * share.repeat(lengths), len(model.weights))
        for share in shares
    ]
    return np.vstack(
        [
            np.transpose(word_stats),
            log_shares @ sample_counts,
            np.full(len(shares), len(drawn)),
        ]
    )


def _flatten_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document lengths and the flattened word ids and feature values."""
    return (
        batch["words"].value_lengths().to_numpy().astype(np.intp),
        batch["words"].flatten().to_numpy().astype(np.intp),
        batch["amounts"].flatten().to_numpy(),
    )


def _infer_topic_mixtures(
    model: TopicModel, batch: pa.RecordBatch, starts: np.ndarray
) -> np.ndarray:
    """Infer the Dirichlet parameters of each document's topic distribution.

    Documents are processed in blocks, shortest first, and padded to equal length. Those that
    converge slowly carry over to the next block so that they do not delay the others.
    """
    lengths, word_ids, amounts = _flatten_batch(batch)
    doc_offsets = np.cumsum(lengths) - lengths
    mixtures = starts.copy()
    pending = np.argsort(lengths)
    while len(pending):
        next_lengths = lengths[pending[: _WORDS_PER_BLOCK // lengths[pending[0]]]]
        block_size = np.count_nonzero(
            next_lengths * np.arange(1, len(next_lengths) + 1) <= _WORDS_PER_BLOCK
        )
        block, pending = np.split(pending, [max(block_size, 1)])
        columns = np.arange(lengths[block[-1]])
        flat_indices = doc_offsets[block, None] + columns
        padded_amounts = amounts.take(flat_indices, mode="clip") * (
            columns < lengths[block, None]
        )
        weights = model.weights.take(word_ids.take(flat_indices, mode="clip"), axis=0)
        mixtures[block], is_active = _iterate_mixture_block(
            mixtures[block], weights, padded_amounts, model.prior
        )
        pending = np.concatenate([block[is_active], pending])
    return mixtures


def _iterate_mixture_block(
    mixtures: np.ndarray, weights: np.ndarray, amounts: np.ndarray, prior: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Update a block's mixtures until at least a third have converged.

    Returns the mixtures and a mask of those that have not converged.
    """
    weights = np.ascontiguousarray(weights.transpose(0, 2, 1))
    ratios = np.empty_like(amounts)
    is_active = np.ones(len(mixtures), bool)
    row_view = ratios[:, None]
    column_view = ratios[:, :, None]
    mean_weights = np.full(len(prior), 1 / len(prior))
    while 3 * np.count_nonzero(is_active) > 2 * len(mixtures):
        # Skip normalization, since a factor common to all of a document's shares cancels out.
        shares = np.exp(_digamma(mixtures))
        np.matmul(shares[:, None], weights, out=row_view)
        ratios += 1e-100
        np.divide(amounts, ratios, out=ratios)
        updated = shares * (weights @ column_view)[:, :, 0] + prior
        exceeds_tolerance = np.abs(updated - mixtures).dot(mean_weights) > _TOLERANCE
        np.copyto(mixtures, updated, where=is_active[:, None])
        is_active &= exceeds_tolerance
    return mixtures, is_active


def _update_prior(
    prior: np.ndarray, mean_log_shares: np.ndarray, learning_rate: float
) -> np.ndarray:
    """Apply a damped Newton step to ``prior``, unless it would make any entry non-positive."""
    gradient = mean_log_shares - _dirichlet_expectation(prior)
    hessian_diag = -_trigamma(prior)
    correction = (gradient / hessian_diag).sum() / (
        1 / _trigamma(prior.sum()) + (1 / hessian_diag).sum()
    )
    updated = prior - learning_rate * (gradient - correction) / hessian_diag
    return updated if (updated > 0).all() else prior


def _dirichlet_expectation(parameters: np.ndarray) -> np.ndarray:
    """Return E[log(theta)] under the Dirichlet distribution parameterized by each column."""
    return np.apply_along_axis(_digamma, 0, parameters) - _digamma(
        parameters.sum(axis=0)
    )


def _digamma(x: np.ndarray) -> np.ndarray:
    """Match MLlib's digamma, which is up to 3e-9 too low and affects a share's sixth digit."""
    terms = _DIGAMMA_OFFSETS + x.ravel()
    np.divide(1.0, terms, out=terms)
    shifted = np.maximum(x, x - np.floor(x) + 49)
    inv_square = 1 / (shifted * shifted)
    mllib_bias = inv_square * inv_square * (1 / 60 - inv_square / 126)
    return np.log(x + 6.5) - _DIGAMMA_WEIGHTS.dot(terms).reshape(x.shape) - mllib_bias


def _trigamma(x: np.ndarray) -> np.ndarray:
    shifted = x + 1000
    partial_sum = (np.add.outer(x, np.arange(1000)) ** -2).sum(axis=-1)
    return partial_sum + 1 / shifted + 1 / (2 * shifted**2) + 1 / (6 * shifted**3)
