"""Tests comparing batched LDA topic inference with MLlib and with per-document inference."""

from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.clustering import LDA
from pyspark.ml.linalg import SparseVector

from plaudit.learning import lda

N_WORDS, N_TOPICS = 60, 4


def make_synthetic_vectors(n_documents: int) -> list[SparseVector]:
    """Generate documents of varying length, each drawn mostly from a quarter of the vocabulary."""
    rng, vectors = np.random.default_rng(5), []
    for doc_index in range(n_documents):
        weights = 1 + 9 * (np.arange(N_WORDS) % N_TOPICS == doc_index % N_TOPICS)
        tokens = rng.choice(N_WORDS, rng.integers(1, 50), p=weights / weights.sum())
        word_ids, counts = np.unique(tokens, return_counts=True)
        vectors.append(SparseVector(N_WORDS, word_ids, 0.7 * counts))
    return vectors


@pytest.mark.parametrize(
    ("n_documents", "n_partitions", "seed"), [(120, 1, 1), (120, 3, -7), (1, 2, 1)]
)
def test_topics_match_mllib_for_same_seed(spark, n_documents, n_partitions, seed):
    rows = list(enumerate(make_synthetic_vectors(n_documents)))
    documents = spark.createDataFrame(rows, ["id", "features"]).repartition(
        n_partitions
    )
    params = {
        "maxIter": 5,
        "subsamplingRate": 1.0,
        "learningOffset": 0.1,
        "learningDecay": 0.51,
    }
    expected = LDA(k=N_TOPICS, seed=seed, **params).fit(documents)

    model = lda.fit_topics(
        documents, N_TOPICS, seed, n_passes=5, offset=0.1, decay=0.51
    )
    distributions = dict(
        lda.infer_topic_distributions(documents, "id", model).collect()
    )
    assert model.prior == pytest.approx(
        expected.estimatedDocConcentration().toArray(), rel=1e-9
    )
    assert distributions == {
        row.id: pytest.approx(list(row.topicDistribution), rel=1e-9)
        for row in expected.transform(documents).collect()
    }


def test_batched_inference_matches_per_document_inference_in_fewer_steps(monkeypatch):
    vectors = make_synthetic_vectors(500)
    rng = np.random.default_rng(2)
    batch = pa.record_batch(
        {
            "words": [vec.indices for vec in vectors],
            "amounts": [vec.values for vec in vectors],
        }
    )
    model = lda.TopicModel(
        rng.dirichlet(np.ones(N_WORDS), N_TOPICS).T, np.full(N_TOPICS, 0.2)
    )
    initial_gamma = rng.uniform(0.8, 1.2, (len(vectors), N_TOPICS))
    monkeypatch.setattr(lda, "_digamma", digamma_spy := Mock(wraps=lda._digamma))
    batched = lda._infer_topic_mixtures(model, batch, initial_gamma)
    n_batched_calls = digamma_spy.call_count

    digamma_spy.reset_mock()
    monkeypatch.setattr(lda, "_WORDS_PER_BLOCK", 1)
    assert batched == pytest.approx(
        lda._infer_topic_mixtures(model, batch, initial_gamma), rel=1e-9
    )
    assert 10 * n_batched_calls < digamma_spy.call_count


def test_digamma_matches_mllib_implementation(spark):
    x = np.geomspace(1e-4, 1e7, 300)
    reference = spark._jvm.org.apache.commons.math3.special.Gamma
    assert lda._digamma(x) == pytest.approx(
        list(map(reference.digamma, x.tolist())), 1e-14, 1e-12
    )
