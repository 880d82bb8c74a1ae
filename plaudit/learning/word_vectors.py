"""Word embeddings and nearest-neighbour search for suggesting new lexicon terms.

Context words are hashed into a fixed number of buckets. Each word is represented by how much more
often than expected it co-occurs with each context, and PCA reduces that to its embedding. Unlike
embeddings trained by gradient descent, these are count-based, so they need a single pass and do
not degrade as the number of partitions grows.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.learning.cells import (
    ROWS_PER_BLOCK,
    Cells,
    exact_neighbours,
    indexed_neighbours,
)
from plaudit.learning.evaluation import EvaluationResult, leaves_only_its_rows
from plaudit.operators.tokens import remove_stopwords, tokenize
from plaudit.plans.vectors import top_eigenvectors, sum_over_batches
from plaudit.plans.workspace import (
    leaves_one_table,
    materialize,
    materialize_with_count,
)

# Terms sampled for exact search. Half tune the number of probes, and half measure recall.
_N_SAMPLE_TERMS = 512


@leaves_one_table
def word_vectors(
    reviews: DataFrame,
    stopwords: DataFrame,
    n_dimensions: int = 32,
    n_contexts: int = 512,
    window: int = 5,
) -> DataFrame:
    """Compute a unit ``vector`` for every ``token`` within ``window`` positions of another word.

    If the data has rank below ``n_dimensions``, the remaining components are 0.
    """
    cooccurrences = materialize(
        _count_cooccurrences(
            remove_stopwords(tokenize(reviews, []), stopwords), n_contexts, window
        )
    )
    context_totals = dict(cooccurrences.groupBy("context").sum("n").collect())
    if len(context_totals) < 2:
        return cooccurrences.selectExpr("token", "array(1D) AS vector")

    context_counts = F.collect_list(F.struct("context", "n")).alias("met")
    words = materialize(cooccurrences.groupBy("token").agg(context_counts))
    totals = np.array([context_totals.get(context, 0) for context in range(n_contexts)])
    vector = _principal_components(words, totals / totals.sum(), n_dimensions)
    return words.select("token", vector.alias("vector"))


def _principal_components(
    words: DataFrame, context_probs: np.ndarray, n_dimensions: int
) -> Column:
    """Fit PCA on the co-occurrence residuals and return a column of normalized projections.

    Spark aggregates the moments, so the driver only decomposes a small covariance matrix.
    """

    def compute_residuals(context_counts: pa.Array) -> np.ndarray:
        """Return the word-by-context matrix of Pearson residuals of the co-occurrence counts."""
        counts = np.zeros((len(context_counts), len(context_probs)))
        contexts, n = context_counts.flatten().flatten()
        counts[context_counts.value_parent_indices(), contexts] = n
        expected = np.outer(counts.sum(axis=1), context_probs)
        return (counts - expected) / np.sqrt(np.where(context_probs > 0, expected, 1))

    def compute_moments(batch: pa.RecordBatch) -> np.ndarray:
        augmented = np.hstack(
            [compute_residuals(batch["met"]), np.ones((len(batch), 1))]
        )
        return augmented.T @ augmented

    moments = sum_over_batches(
        words.select("met"), compute_moments, np.zeros((len(context_probs) + 1,) * 2)
    )
    gram_matrix = moments[:-1, :-1]
    sums = moments[-1, :-1]
    n_words = moments[-1, -1]
    components = top_eigenvectors(
        gram_matrix - np.outer(sums, sums) / n_words, n_dimensions
    )

    @F.arrow_udf("array<double>")
    def project(context_counts: pa.Array) -> pa.Array:
        vectors = compute_residuals(context_counts) @ components
        norms = np.linalg.norm(vectors, axis=1, keepdims=True)
        return pa.array(
            list(vectors / np.where(norms > 0, norms, 1)), pa.list_(pa.float64())
        )

    return project("met")


def _count_cooccurrences(
    tokenized: DataFrame, n_contexts: int, window: int
) -> DataFrame:
    """Count, as ``n``, the co-occurrences of each ``token`` and hashed ``context`` in the window."""
    contexts = F.transform(
        "tokens", lambda word: F.pmod(F.hash(word), F.lit(n_contexts))
    )
    context_exprs = (
        f"get(contexts, at + {offset})"
        for offset in range(-window, window + 1)
        if offset
    )
    return (
        tokenized.withColumn("contexts", contexts)
        .selectExpr("contexts", "posexplode(tokens) AS (at, token)")
        .selectExpr("token", f"explode(array({', '.join(context_exprs)})) AS context")
        .where("context IS NOT NULL")
        .groupBy("token", "context")
        .agg(F.count("*").alias("n"))
    )


@leaves_only_its_rows
def similar_words(
    vectors: DataFrame,
    lexicon: DataFrame,
    k: int = 5,
    recall: float = 0.97,
    words_per_block: int = ROWS_PER_BLOCK,
) -> EvaluationResult:
    """Find the ``k`` nearest out-of-lexicon words for each lexicon term that has a vector.

    Every word is assigned to an index cell, and each term probes enough cells to approximately
    reach the target ``recall``. With a ``recall`` of 1 the search is exact.

    The metrics report the ``recall`` measured against exact search, and the fraction of terms
    whose nearest other lexicon term has a score of the same sign.
    """
    scores = lexicon.selectExpr("term AS token", "score")
    kind = F.when(F.isnull("score"), "word").otherwise("term").alias("kind")
    words, n_words = materialize_with_count(
        vectors.join(scores, "token", "left").select("*", kind)
    )
    terms, n_terms = materialize_with_count(words.where("kind = 'term'"))
    if recall >= 1 or not n_terms:
        neighbours = exact_neighbours(terms, words, k, words_per_block)
        search_metrics = {"recall": 1.0}
    else:
        cells = Cells.fit(words, n_words)
        neighbours, search_metrics = _search_approximate_neighbours(
            terms, words, cells, k, recall, words_per_block
        )

    scored = neighbours.join(scores.toDF("seeker", "score"), "seeker")
    sign_agreement = (
        scored.where("rank = 1")
        .join(scores.toDF("item", "item_score"), "item")
        .where("score != 0 AND item_score != 0")
        .withColumn("agrees", F.sign("score") == F.sign("item_score"))
        .selectExpr("count(*) AS n_terms", "avg(int(agrees)) AS sign_agreement")
    )
    additions = scored.where("kind = 'word'").selectExpr(
        "seeker AS term", "score", "rank", "item AS word", "similarity"
    )
    return EvaluationResult(additions, sign_agreement.first().asDict() | search_metrics)


def _search_approximate_neighbours(
    terms: DataFrame,
    words: DataFrame,
    cells: Cells,
    k: int,
    recall: float,
    block_size: int,
) -> tuple[DataFrame, dict]:
    """Return the approximate nearest neighbours of each term, along with search metrics.

    Terms whose probed cells hold fewer than ``k`` words fall back to exact search.
    """
    sample_terms = materialize(
        terms.orderBy(F.xxhash64("token"), "token").limit(_N_SAMPLE_TERMS)
    )
    ground_truth = exact_neighbours(sample_terms, words, k, block_size).where(
        "kind = 'word'"
    )
    is_tuning = F.hash("seeker") % 2 == 0
    tuning_set = ground_truth.where(is_tuning).join(
        sample_terms.selectExpr("token AS seeker", "vector"), "seeker"
    )
    pairs = words.selectExpr("token AS item", "vector AS other").join(
        F.broadcast(tuning_set), "item"
    )
    pair_vectors = [
        column.to_numpy() for column in pairs.select("vector", "other").toArrow()
    ]
    n_cells = len(cells.centres)
    n_probes = (
        cells.probes_for(*map(np.stack, pair_vectors), recall)
        if len(pair_vectors[0])
        else n_cells
    )

    neighbours = indexed_neighbours(terms, words, k, cells, n_probes, block_size)
    complete_terms = neighbours.where(f"kind = 'word' AND rank = {k:d}").select(
        "seeker"
    )
    fallback_terms, n_fallback = materialize_with_count(
        terms.join(complete_terms.toDF("token"), "token", "left_anti")
    )
    if n_fallback:
        fallback_neighbours = exact_neighbours(fallback_terms, words, k, block_size)
        neighbours = materialize(
            neighbours.join(complete_terms, "seeker", "left_semi").unionByName(
                fallback_neighbours
            )
        )

    hits = neighbours.selectExpr("seeker", "item", "1D AS hit")
    evaluation_set = (
        ground_truth.where(~is_tuning)
        .join(hits, ["seeker", "item"], "left")
        .fillna({"hit": 0})
    )
    measured_recall = evaluation_set.agg(F.avg("hit")).first()[0]
    return neighbours, {
        "recall": measured_recall,
        "n_probes": n_probes,
        "n_cells": n_cells,
    }
