"""Tests for the ML jobs on synthetic reviews with a known signal. Held-out labels must not leak."""

import random
from collections import defaultdict
from datetime import datetime
from functools import partial

import numpy as np
import pytest

from plaudit import schemas
from plaudit.dataset import Dataset
from plaudit.learning import (
    bias,
    catalog,
    links,
    polarity,
    recommendations,
    segments,
    word_vectors,
)
from plaudit.learning.evaluation import area_under_curve
from plaudit.operators.reviews import parse_review_dates
from plaudit.operators.sentiment import SentimentScorer
from plaudit.plans.concurrency import run_concurrently
from plaudit.sources.word_lists import read_lexicon
from tests.support import assert_rows_equal, encode_text, frame, write_dataset

NUMBERS = range(100)


def is_held_out(index: int) -> bool:
    return index % 5 == 0


def business_id(index: int) -> str:
    return f"b{index}" if is_held_out(index) else f"b{index}x"


def is_liked(index: int, flip_held_out: bool) -> bool:
    return (index % 2 == 0) != (flip_held_out and is_held_out(index))


@pytest.fixture
def reviews(spark):
    texts = ["nice tasty plate", "poor soggy plate"]
    rows = [(f"r{i}", business_id(i), texts[i % 2]) for i in NUMBERS]
    return frame(spark, rows, "review_id string, business_id string, text string")


@pytest.fixture
def word_lists(spark):
    lexicon = frame(spark, [("nice", 3), ("poor", -2)], schemas.LEXICON)
    return lexicon, frame(spark, [], schemas.STOPWORDS)


def make_ratings(spark, flip: bool = False):
    rows = [(f"r{i}", 5 if is_liked(i, flip) else 1, is_held_out(i)) for i in NUMBERS]
    return frame(spark, rows, schemas.REVIEW_RATINGS)


def businesses(spark, flip: bool = False):
    rows = [
        (business_id(i), *((4.5, "A") if is_liked(i, flip) else (2.0, "B")))
        for i in NUMBERS
    ]
    return frame(spark, rows, "business_id string, stars double, categories string")


def test_auc_counts_ties_as_half(spark):
    predictions = frame(
        spark,
        [(0.9, True), (0.5, True), (0.5, False), (0.1, False)],
        "p double, y boolean",
    )
    assert area_under_curve(predictions, "p", "y") == 3.5 / 4
    assert area_under_curve(predictions.where("y"), "p", "y") is None


def test_polarity_ignores_held_out_ratings(spark, reviews):
    original = polarity.classify_polarity(reviews, make_ratings(spark))
    flipped = polarity.classify_polarity(reviews, make_ratings(spark, flip=True))
    assert (original.quality["test_auc"], flipped.quality["test_auc"]) == (1, 0)
    assert_rows_equal(flipped.rows, original.rows.collect())


def test_polarity_probability_is_half_with_single_training_class(spark, reviews):
    result = polarity.classify_polarity(
        reviews, make_ratings(spark).where("rating = 5 OR held_out")
    )
    assert_rows_equal(result.rows.select("p_positive").distinct(), [(0.5,)])


def test_learned_term_scores_ignore_held_out_ratings_and_load_as_lexicon(
    spark, reviews, word_lists, tmp_path
):
    original = polarity.learn_term_scores(reviews, make_ratings(spark), *word_lists)
    flipped = polarity.learn_term_scores(
        reviews, make_ratings(spark, flip=True), *word_lists
    )
    assert_rows_equal(flipped, original.collect())
    polarity.write_lexicon_additions(original, str(tmp_path / "additions"))
    assert_rows_equal(
        read_lexicon(spark, str(tmp_path / "additions")), [("tasty", 3), ("soggy", -3)]
    )


def test_star_predictions_ignore_held_out_stars(spark, reviews, word_lists):
    scorer = SentimentScorer(*word_lists)
    original = catalog.predict_stars(reviews, businesses(spark), scorer)
    flipped = catalog.predict_stars(reviews, businesses(spark, flip=True), scorer)
    assert original.quality["test_rmse"] < 0.1 < original.quality["baseline_rmse"]
    assert_rows_equal(flipped.rows.drop("stars"), original.rows.drop("stars").collect())


def test_inferred_categories_ignore_held_out_categories(spark, reviews):
    original = catalog.infer_categories(reviews, businesses(spark))
    flipped = catalog.infer_categories(reviews, businesses(spark, flip=True))
    assert (original.quality["test_accuracy"], flipped.quality["test_accuracy"]) == (
        1,
        0,
    )
    assert_rows_equal(flipped.rows, original.rows.collect())


def test_recommendations_stay_in_user_city_and_ignore_held_out_reviews(spark):
    # Each user has reviewed all but one business in their city, and reviews that one in 2023.
    cutoff_ts = 1672531200
    review_rows = [
        (
            "r",
            f"{city}{user}",
            f"{city}{business}",
            None,
            str(cutoff_ts - (business != user)),
        )
        for city in "xyz"
        for user in range(6)
        for business in range(6)
    ]
    dated_reviews = parse_review_dates(frame(spark, review_rows, schemas.REVIEWS))
    result = recommendations.recommend_businesses(dated_reviews, k=1)
    assert result.quality == {
        "n_targets": 18,
        "model_hits": 18,
        "most_reviewed_hits": 6,
    }
    train_only = recommendations.recommend_businesses(
        dated_reviews.where("year < 2023"), k=1
    )
    assert_rows_equal(train_only.rows, result.rows.collect())


def test_label_propagation_stops_on_convergence(spark, monkeypatch):
    updated_sides = []
    materialize_measured = recommendations.materialize_measured

    def materialize_spy(df, **metrics):
        if "label" in df.columns:
            updated_sides.append(df.columns[0])
        return materialize_measured(df, **metrics)

    monkeypatch.setattr(recommendations, "materialize_measured", materialize_spy)
    review_rows = [("r", f"u{user}", f"b{user % 2}", None, "0") for user in range(6)]
    dated_reviews = parse_review_dates(frame(spark, review_rows, schemas.REVIEWS))
    actual = recommendations.recommend_businesses(dated_reviews, k=1).rows.select(
        "user_id", "business_id"
    )
    assert_rows_equal(actual, [(f"u{user}", f"b{1 - user % 2}") for user in range(6)])
    assert updated_sides == ["user_id", "business_id", "user_id"]


@pytest.mark.slow
def test_adjusted_sentiment_matches_ridge_solution_with_many_duplicates(
    either_spark, tmp_path
):
    rng = random.Random(8)
    texts = [encode_text("nice " * repeats + "poor") for repeats in range(6)]
    rows = [
        ("r", f"u{rng.randrange(9)}", f"b{rng.randrange(9)}", rng.choice(texts))
        for _ in NUMBERS
    ]
    rows += [("r", "u0", "b0", texts[5])] * 20_000 + [
        ("r", "alone", "apart", texts[0])
    ] * 5_000
    lexicon = [("nice", 3), ("poor", -2)]
    data_dir = write_dataset(
        tmp_path, reviews=[(*row, "1") for row in rows], lexicon=lexicon
    )
    scored = Dataset(either_spark, data_dir).scored_reviews("user_id", "business_id")

    entity_ids = sorted({entity_id for row in rows for entity_id in row[1:3]})
    design = np.array(
        [[entity_id in row[1:3] for entity_id in entity_ids] for row in rows],
        dtype=float,
    )
    sentiment = np.array([3 * texts.index(row[3]) - 2 for row in rows])
    normal_matrix = design.T @ design + 5 * np.eye(len(entity_ids))
    offsets = np.linalg.solve(normal_matrix, design.T @ (sentiment - sentiment.mean()))
    actual = bias.adjusted_sentiment(scored).collect()
    assert len(actual) == 10
    for row in actual:
        expected = sentiment.mean() + offsets[entity_ids.index(row.business_id)]
        assert row.adjusted_sentiment == pytest.approx(expected, abs=0.01)


def test_identical_users_share_one_segment(spark):
    scored = frame(
        spark,
        [(user, 7, 1) for user in "abc"],
        "user_id string, n_chars int, sentiment int",
    )
    actual = segments.segment_reviewers(scored, frame(spark, [], schemas.FRIENDSHIPS))
    assert_rows_equal(actual, [(user, 1, 7.0, 1.0, 0, 0) for user in "abc"])


def test_similar_words_match_brute_force_when_terms_are_batched(spark):
    rng = random.Random(4)
    matrix = np.array([[rng.gauss(0, 1) for _ in range(4)] for _ in range(60)])
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    rows = [(f"w{i}", vector) for i, vector in enumerate(matrix.tolist())]
    vectors = frame(spark, rows, "token string, vector array<double>")
    lexicon = frame(spark, [(f"w{i}", 1) for i in range(7)], schemas.LEXICON)
    actual = word_vectors.similar_words(
        vectors, lexicon, k=2, recall=1, words_per_block=3
    ).rows
    expected = [
        (f"w{term}", rank, f"w{word + 7}")
        for term, cosines in enumerate(matrix[:7] @ matrix[7:].T)
        for rank, word in enumerate(np.argsort(-cosines)[:2], 1)
    ]
    assert_rows_equal(actual.select("term", "rank", "word"), expected)


def test_ivf_index_recall_is_at_least_90_percent(spark, data_root):
    dataset = Dataset(spark, str(data_root / "sf0.01"))
    vectors = word_vectors.word_vectors(dataset.decoded_reviews, dataset.stopwords)
    indexed = word_vectors.similar_words(vectors, dataset.lexicon, words_per_block=200)
    exact = word_vectors.similar_words(vectors, dataset.lexicon, recall=1)
    actual, expected = (
        set(result.rows.select("term", "word").collect()) for result in (indexed, exact)
    )
    recall = len(actual & expected) / len(expected)
    assert len(actual) == len(expected) > 3_000 and recall >= 0.9
    assert indexed.quality["recall"] == pytest.approx(recall, abs=0.03)
    assert indexed.quality["n_probes"] < indexed.quality["n_cells"] / 2


def test_similar_words_fall_back_to_exact_search_for_sparse_cells(spark):
    def make_cluster(prefix: str, start_angle: float, n_rows: int) -> list[tuple]:
        angles = start_angle + np.arange(n_rows) / 1000
        return [
            (f"{prefix}{i}", [np.cos(angle), np.sin(angle)])
            for i, angle in enumerate(angles)
        ]

    terms = make_cluster("near", 0, 200) + make_cluster("apart", 2, 40)
    vectors = frame(
        spark,
        terms + make_cluster("word", 0, 200),
        "token string, vector array<double>",
    )
    lexicon = frame(spark, [(term, 1) for term, _ in terms], schemas.LEXICON)
    result = word_vectors.similar_words(vectors, lexicon, k=2, recall=0.5)
    assert result.quality["n_probes"] == 1 and result.rows.count() == 2 * len(terms)
    fallback_matches = result.rows.where("term LIKE 'apart%'").select("rank", "word")
    assert_rows_equal(fallback_matches, [(1, "word199"), (2, "word198")] * 40)


def test_low_rank_cooccurrence_matrix_yields_unit_vectors(spark):
    # Forty words co-occur only with "hub", so there are just two distinct co-occurrence profiles.
    texts = frame(spark, [(f"w{i} hub",) for i in range(40)], "text string")
    vectors_df = word_vectors.word_vectors(texts, frame(spark, [], "word string"))
    vectors = np.array([row.vector for row in vectors_df.orderBy("token").collect()])
    assert vectors.shape == (41, 32) and not vectors[:, 1:].any()
    assert vectors[:, 0] * vectors[0, 0] == pytest.approx([1] + [-1] * 40)


def test_link_prediction_returns_top_scoring_non_friends_for_any_hub_size(spark):
    rng = random.Random(9)
    users = [f"u{i:03d}" for i in range(260)]
    edges = [(hub, user) for hub in ("hub1", "hub2") for user in users]
    edges += [
        *(tuple(rng.sample(users[:90], 2)) for _ in range(150)),
        ("alone", "apart"),
    ]
    review_rows = [(rng.choice(users), f"b{rng.randrange(30)}") for _ in range(200)]
    # The last new edge connects two cold-start users, so it cannot be predicted.
    new_edges = [
        (*rng.sample(users[:40], 2), datetime(2024, 1 + i % 2, 1)) for i in range(80)
    ]
    new_edges.append(("new", "newer", datetime(2024, 2, 1)))
    inputs = (
        frame(spark, edges, schemas.FRIENDSHIPS),
        frame(spark, new_edges, f"{schemas.FRIENDSHIPS}, delivered_at timestamp_ntz"),
        frame(spark, review_rows, "user_id string, business_id string"),
    )
    first, *others = run_concurrently(
        spark,
        [
            partial(links.predict_friendships, *inputs, hub_size=n)
            for n in (2, 256, 10**9)
        ],
    )
    rows = first.rows.collect()
    for other in others:
        assert other.quality == first.quality
        assert_rows_equal(other.rows, rows)

    known_edges = {frozenset(edge[:2]) for edge in edges + new_edges[:-1:2]}
    assert first.quality["n_later_links"] == len(
        {frozenset(edge[:2]) for edge in new_edges} - known_edges
    )
    adjacency = defaultdict(set)
    reviewed = defaultdict(set)
    for src, other in known_edges:
        adjacency[src].add(other)
        adjacency[other].add(src)
    for user, business in review_rows:
        reviewed[user].add(business)

    def compute_features(src: str, dst: str) -> list[float]:
        shared_counts = [
            len(lookup[src] & lookup[dst]) for lookup in (adjacency, reviewed)
        ]
        return [
            1,
            *np.log1p(shared_counts),
            np.log(len(adjacency[src]) * len(adjacency[dst])),
        ]

    log_odds = [np.log(row.p_friends / (1 - row.p_friends)) for row in rows]
    design = [compute_features(row.user_id, row.candidate_id) for row in rows]
    weights = np.linalg.lstsq(design, log_odds)[0]
    for user, neighbours in adjacency.items():
        scores = [
            weights @ compute_features(user, other)
            for other in set(adjacency) - neighbours - {user}
        ]
        actual = [
            score
            for row, score in zip(rows, log_odds, strict=True)
            if row.user_id == user
        ]
        assert sorted(actual) == pytest.approx(sorted(scores)[-5:])


def test_random_neighbour_pairs_are_independent_of_group_size_threshold(
    spark, monkeypatch
):
    members = [(f"u{user}", f"f{size}") for size in (1, 4, 30) for user in range(size)]
    memberships = frame(spark, members, "user_id string, via string")
    windowed_pairs = links._pair_random_neighbours(memberships).collect()
    assert sorted(row["count"] for row in windowed_pairs) == [4] * 3 + [30] * 29
    monkeypatch.setattr(links, "_LONGEST_LINE_IN_A_TASK", 10)
    assert_rows_equal(links._pair_random_neighbours(memberships), windowed_pairs)


def test_token_count_parallelism_scales_with_text_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("plaudit.plans.sizing._BYTES_TO_EXPLODE_IN_A_TASK", 100)
    monkeypatch.setattr(catalog, "_REVIEWS_PER_PART", 10)
    texts = [(f"b{i}", "tea tea") for i in NUMBERS]
    texts += [("busy", f"tea w{i % 20}") for i in NUMBERS]
    rows = [("r", "u", business, encode_text(text), "1") for business, text in texts]
    dataset = Dataset(spark, write_dataset(tmp_path, reviews=rows))
    weights = catalog._compute_token_weights(dataset.decoded_reviews)
    expected = [("busy", "tea", 100), *(("busy", f"w{i}", 5) for i in range(20))]
    expected += [(f"b{i}", "tea", 2) for i in NUMBERS]
    assert_rows_equal(
        weights.selectExpr("business_id", "token", "int(round(expm1(amount)))"),
        expected,
    )
    assert len(weights.inputFiles()) > 12
