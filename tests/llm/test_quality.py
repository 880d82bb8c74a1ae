"""Tests for k-NN quality scoring against a dense SVD and brute-force search, on synthetic text."""

import random
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from plaudit.llm import quality, queries
from tests.llm.samples import documents, generate_text, with_clashing_columns
from tests.support import assert_rows_equal, frame

LABELS_SCHEMA = "doc_id bigint, label int"

TEXT_CORRUPTIONS = [
    lambda text: text.upper().replace(" ", "?! "),
    lambda text: " ".join(word for word in text.split()[:4] for _ in range(15)),
    lambda text: text.replace(" ", " > "),
]


def sample_text(at: int) -> tuple[str, int]:
    text = generate_text(at, 30 + at % 50)
    return (text, 1) if at % 2 else (TEXT_CORRUPTIONS[at % 3](text), 0)


def make_labels(spark, rows):
    return with_clashing_columns(frame(spark, rows, LABELS_SCHEMA))


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = zip(*map(sample_text, range(300)))
    edge_case_labels = [(None, 1), (0, None), (1, 1), (999, 0)]
    return quality.fit_quality(
        documents(spark, enumerate(texts)),
        make_labels(spark, [*enumerate(labels), *edge_case_labels]),
        250,
    )


def test_scores_match_brute_force_knn_on_dense_svd(either_spark):
    rng = random.Random(1)
    texts = [sample_text(i)[0] for i in range(400)]
    labels = np.array([rng.randrange(2) for _ in range(150)])
    docs = documents(either_spark, enumerate(texts)).repartition(2)
    fitted_model = quality.fit_quality(
        docs, make_labels(either_spark, enumerate(labels)), n_dimensions=9
    )

    term_matrix = np.vstack([quality.term_weights(pa.array([text])) for text in texts])
    term_matrix *= 1 + np.log(151 / (1 + np.count_nonzero(term_matrix[:150], axis=0)))
    vectors = (
        term_matrix @ np.linalg.svd(term_matrix[:150], full_matrices=False)[2][:9].T
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    for row in quality.score_quality(docs, fitted_model, k=7).collect():
        similarities = np.array(
            [vectors[row.doc_id] @ train_vector for train_vector in vectors[:150]]
        )
        neighbours = np.argsort(-similarities)[:7]
        score = np.average(labels[neighbours], weights=similarities[neighbours])
        assert row[1:] == pytest.approx(
            (score, int(score >= 0.5), similarities.max()), abs=1e-7
        )


def test_size_limited_model_classifies_unseen_texts(spark, model):
    texts, labels = zip(*map(sample_text, range(1_000, 1_200)))
    scored_df = quality.score_quality(documents(spark, enumerate(texts)), model)
    assert 240 < len(model.vectors) <= 250
    assert_rows_equal(scored_df.select("doc_id", "predicted"), enumerate(labels))


def test_edge_case_rows_are_scored_on_full_text(spark, model):
    text_with_corrupt_tail = (
        generate_text(1, 3_000) + " " + TEXT_CORRUPTIONS[0](generate_text(2, 200_000))
    )
    rows = [
        (1, None),
        (2, ""),
        (3, text_with_corrupt_tail),
        *[(None, generate_text(3, 60))] * 2,
    ]
    scored_df = quality.score_quality(documents(spark, rows), model).select(
        "doc_id", "score"
    )
    prior = round(model.labels.mean(), 9)
    assert_rows_equal(
        scored_df, [(1, prior), (2, prior), (3, 0.0), (None, 1.0), (None, 1.0)]
    )
    assert_rows_equal(quality.score_quality(documents(spark, []), model), [])


def test_vote_includes_all_examples_tied_with_kth_neighbour(spark):
    # Extra spaces do not affect the terms, and exact duplicates count as one training example.
    texts = [
        "one two",
        "one two",
        "one two",
        "one  two",
        "one   two",
        "one    two",
        "3 4 5",
    ]
    docs = documents(spark, enumerate(texts))
    fitted_model = quality.fit_quality(
        docs, make_labels(spark, enumerate([1, 1, 1, 1, 0, 0, 0]))
    )
    scored_df = quality.score_quality(docs.where("doc_id = 0"), fitted_model, k=1)
    assert_rows_equal(scored_df, [(0, 0.5, 1, 1.0)])


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(1, 0)], 0.0), ([(2, 1)], 1.0)]
)
def test_scores_with_zero_or_one_training_example(spark, labels, score):
    docs = documents(spark, [(1, "one"), (2, None)])
    scored_df = quality.score_quality(
        docs, quality.fit_quality(docs, make_labels(spark, labels))
    )
    assert_rows_equal(scored_df.select("score"), [(score,)] * 2)


def test_classifies_held_out_documents_without_label_leakage(
    spark, data_root, tmp_path
):
    def run_query(data_dir) -> pd.DataFrame:
        result = queries.document_quality(spark, str(data_dir)).toArrow().to_pandas()
        return result.set_index("doc_id").sort_index()

    sample_dir = data_root / "sf0.01"
    result = run_query(sample_dir)
    labels = pd.read_parquet(sample_dir / "labels.parquet").set_index("doc_id")
    assert result.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in result.index
    ]
    held_out = labels[result.held_out[labels.index]]
    is_correct = result.predicted[held_out.index] == held_out.quality
    assert (
        result.score.between(0, 1).all()
        and is_correct.groupby(held_out.quality).mean().min() > 0.9
    )

    labels.loc[held_out.index, "quality"] = 1 - held_out.quality
    labels.reset_index().to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(sample_dir / "documents.parquet")
    assert run_query(tmp_path).score.tolist() == pytest.approx(
        result.score.tolist(), abs=1e-8
    )
