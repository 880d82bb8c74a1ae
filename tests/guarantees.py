"""Brute-force checks of the guarantees made by the approximate, iterative and ML queries.

Each check is named after its query and takes the query's result rows and the dataset directory.
"""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import Row

from tests.support import select


def _load_adjacency_sets(data_dir: str) -> dict[str, set[str]]:
    friend_lists = select(
        data_dir, "SELECT user_id, list(friend_id) FROM friends GROUP BY user_id"
    )
    return {user: set(friends) for user, friends in friend_lists}


def _group_rows(rows: list[Row], key: str) -> dict[str, list[Row]]:
    groups = defaultdict(list)
    for row in rows:
        groups[row[key]].append(row)
    return groups


def _assert_within_tolerance(
    pairs: list[tuple[int, int]], p95_tol: tuple, max_tol: tuple
) -> None:
    """Assert that 95% of the estimates are within ``p95_tol`` and all are within ``max_tol``.

    Each tolerance is a (relative, absolute) pair; the larger of the two bounds applies.
    """

    def count_within(rel_tol: float, abs_tol: int) -> int:
        return sum(
            abs(estimate - exact) <= max(rel_tol * exact, abs_tol)
            for estimate, exact in pairs
        )

    assert count_within(*p95_tol) >= int(0.95 * len(pairs))
    assert count_within(*max_tol) == len(pairs)


def _assert_ranked(rows: list[Row], sort_key) -> None:
    assert [row.rank for row in sorted(rows, key=sort_key)] == list(
        range(1, len(rows) + 1)
    )


def approx_distinct_reviewers(rows: list[Row], data_dir: str) -> None:
    exact_rows = select(
        data_dir,
        """SELECT city, year, count(*), count(DISTINCT user_id)
           FROM decoded JOIN businesses USING (business_id)
           WHERE user_id IS NOT NULL AND year IS NOT NULL AND city IS NOT NULL
           GROUP BY ROLLUP (city, year) HAVING count(*) > 0""",
    )
    reviewer_counts = {row[:3]: row[3] for row in exact_rows}
    assert Counter(row[:3] for row in rows) == Counter(list(reviewer_counts))
    _assert_within_tolerance(
        [(row.approx_reviewers, reviewer_counts[row[:3]]) for row in rows],
        (0.05, 2),
        (0.15, 3),
    )


def approx_friend_reach(rows: list[Row], data_dir: str) -> None:
    adjacency = _load_adjacency_sets(data_dir)
    assert sorted(row[:2] for row in rows) == sorted(
        (u, len(friends)) for u, friends in adjacency.items()
    )

    def exact_reach(user: str) -> int:
        return (
            len(
                adjacency[user].union(
                    *(adjacency[friend] for friend in adjacency[user])
                )
            )
            - 1
        )

    _assert_within_tolerance(
        [(row.approx_reach, exact_reach(row.user_id)) for row in rows],
        (0.1, 2),
        (0.3, 5),
    )


def approx_frequent_words(rows: list[Row], data_dir: str) -> None:
    counts = dict(
        select(data_dir, "SELECT token, count(*) FROM kept_words GROUP BY token")
    )
    lexicon = dict(select(data_dir, "SELECT * FROM lexicon"))
    total = sum(counts.values())
    reported_tokens = {row.token for row in rows}
    assert len(reported_tokens) == len(rows)
    assert reported_tokens >= {
        token for token, count in counts.items() if 1000 * count >= total
    }
    for row in rows:
        assert counts[row.token] >= 0.0008 * total
        assert abs(row.approx_count - counts[row.token]) <= 0.0002 * total
        assert row.in_lexicon == (row.token in lexicon)


def friendship_pagerank(rows: list[Row], data_dir: str) -> None:
    edges = select(
        data_dir, "SELECT DISTINCT src, dst FROM friendships WHERE src != dst"
    )
    user_index = {
        user: i
        for i, user in enumerate(sorted({node for edge in edges for node in edge}))
    }
    assert sorted(row.user_id for row in rows) == list(user_index)
    if not user_index:
        return
    sources, targets = np.array(
        [[user_index[node] for node in edge] for edge in edges]
    ).T
    out_degree = np.bincount(sources, minlength=len(user_index))
    scores = np.full(len(user_index), 1 / len(user_index))
    for _ in range(300):
        inflow = np.bincount(
            targets, scores[sources] / out_degree[sources], len(user_index)
        )
        scores = (0.15 + 0.85 * scores[out_degree == 0].sum()) / len(
            user_index
        ) + 0.85 * inflow
    assert [row.score for row in sorted(rows)] == pytest.approx(scores, rel=1e-3)
    assert sum(row.score for row in rows) == pytest.approx(1)


def friendship_core_numbers(rows: list[Row], data_dir: str) -> None:
    adjacency = _load_adjacency_sets(data_dir)
    remaining, core_numbers, k = set(adjacency), {}, 0
    while remaining:
        peeled = {user for user in remaining if len(adjacency[user] & remaining) <= k}
        core_numbers.update(dict.fromkeys(peeled, k))
        remaining -= peeled
        k += not peeled
    assert sorted(rows) == sorted(
        (user, len(adjacency[user]), k) for user, k in core_numbers.items()
    )


def compute_modularity(rows: list[Row], adjacency: dict[str, set[str]]) -> float:
    """Return the modularity of the community assignment in ``rows``."""
    total_degree = sum(map(len, adjacency.values()))
    modularity = 0.0
    for community in _group_rows(rows, "community_id").values():
        members = {row.user_id for row in community}
        internal_degree = sum(len(adjacency[user] & members) for user in members)
        modularity += (
            internal_degree / total_degree
            - (sum(len(adjacency[user]) for user in members) / total_degree) ** 2
        )
    return modularity


def friendship_communities(rows: list[Row], data_dir: str) -> None:
    adjacency = _load_adjacency_sets(data_dir)
    assert sorted(row.user_id for row in rows) == sorted(adjacency)
    for community_id, community in _group_rows(rows, "community_id").items():
        members = {row.user_id for row in community}
        assert community_id == min(members)
        assert {row.community_size for row in community} == {len(members)}
        visited, frontier = set(), {community_id}
        while frontier and not members <= visited:
            visited |= frontier
            frontier = set().union(*(adjacency[user] for user in frontier)) - visited
        assert members <= visited
    assert compute_modularity(rows, adjacency) >= (0.55 if len(adjacency) >= 500 else 0)


def bias_adjusted_business_sentiment(rows: list[Row], data_dir: str) -> None:
    observations = select(
        data_dir,
        """SELECT dense_rank() OVER (ORDER BY user_id) - 1,
                  dense_rank() OVER (ORDER BY business_id) - 1, sentiment
           FROM scored WHERE user_id IS NOT NULL AND business_id IS NOT NULL""",
    )
    assert bool(rows) == bool(observations)
    if not observations:
        return
    users, businesses, sentiment = np.array(observations).T
    counts = np.bincount(businesses)
    centred = sentiment - sentiment.mean()
    business_bias = np.zeros(len(counts))
    for _ in range(3000):
        user_bias = np.bincount(users, centred - business_bias[businesses]) / (
            np.bincount(users) + 5
        )
        business_bias = np.bincount(businesses, centred - user_bias[users]) / (
            counts + 5
        )
    _, n_reviews, means, adjusted = zip(*sorted(rows), strict=True)
    assert list(n_reviews) == list(counts)
    assert means == pytest.approx(np.bincount(businesses, sentiment) / counts)
    assert adjusted == pytest.approx(sentiment.mean() + business_bias, abs=0.01)


def review_polarity_classifier(rows: list[Row], data_dir: str) -> None:
    expected = select(
        data_dir,
        """SELECT review_id,
                  CASE WHEN rating != 3 THEN if(held_out, 'test', 'train') ELSE 'none' END
           FROM reviews LEFT JOIN review_ratings USING (review_id)""",
    )
    assert sorted(row[:2] for row in rows) == sorted(expected)
    assert all(0 <= row.p_positive <= 1 for row in rows)
    n_train = len({row.review_id for row in rows if row.split == "train"})
    if n_train >= 500:
        ratings = dict(select(data_dir, "SELECT review_id, rating FROM review_ratings"))
        test_rows = [row for row in rows if row.split == "test"]
        positive_scores = [
            row.p_positive for row in test_rows if ratings[row.review_id] > 3
        ]
        negative_scores = [
            row.p_positive for row in test_rows if ratings[row.review_id] < 3
        ]
        auc = (
            np.sign(np.subtract.outer(positive_scores, negative_scores)).mean() + 1
        ) / 2
        assert auc >= (0.82 if n_train >= 5000 else 0.72)


def learned_term_scores(rows: list[Row], data_dir: str) -> None:
    expected = select(
        data_dir,
        """SELECT token, count(DISTINCT review_id) AS n, max(score)
           FROM kept_words JOIN decoded USING (row_no) JOIN review_ratings USING (review_id)
           LEFT JOIN lexicon ON token = term
           WHERE NOT held_out GROUP BY token HAVING n >= 20""",
    )
    assert sorted(row[:3] for row in rows) == sorted(expected)
    assert all(-5 <= row.learned_score <= 5 for row in rows)
    sign_matches = [
        row.lexicon_score * row.learned_score > 0 for row in rows if row.lexicon_score
    ]
    assert len(sign_matches) < 20 or np.mean(sign_matches) >= 0.85


def business_stars_regression(rows: list[Row], data_dir: str) -> None:
    expected = select(
        data_dir,
        """SELECT business_id,
                  CASE WHEN stars BETWEEN 1 AND 5
                       THEN if(business_id[-1] SIMILAR TO '[0-9]', 'test', 'train') ELSE 'none' END,
                  CASE WHEN stars BETWEEN 1 AND 5 THEN stars END
           FROM typed SEMI JOIN reviews USING (business_id)""",
    )
    assert sorted(row[:3] for row in rows) == sorted(expected)
    assert all(1 <= row.predicted_stars <= 5 for row in rows)
    splits = _group_rows(rows, "split")
    if len(splits["train"]) >= 300:
        train_mean = np.mean([row.stars for row in splits["train"]])
        model_error = math.hypot(
            *(row.stars - row.predicted_stars for row in splits["test"])
        )
        baseline_error = math.hypot(*(row.stars - train_mean for row in splits["test"]))
        assert model_error < 0.9 * baseline_error


def business_category_inference(rows: list[Row], data_dir: str) -> None:
    ids_by_category = dict(
        select(
            data_dir,
            """SELECT category, list(business_id) FROM listings
               GROUP BY category ORDER BY count(*) DESC, category LIMIT 10""",
        )
    )
    labelled_ids = set().union(*ids_by_category.values())
    reviewed_businesses = select(
        data_dir, "SELECT business_id FROM typed SEMI JOIN reviews USING (business_id)"
    )
    assert sorted(row[:1] for row in rows) == sorted(reviewed_businesses)
    splits = _group_rows(rows, "split")
    for row in rows:
        is_held_out = row.business_id.endswith(tuple("0123456789"))
        expected_split = "test" if is_held_out else "train"
        assert row.split == (
            expected_split if row.business_id in labelled_ids else "none"
        )
        assert row.predicted_category in (
            ids_by_category if splits["train"] else [None]
        )
    if len(splits["train"]) >= 250:
        accuracy = np.mean(
            [
                row.business_id in ids_by_category[row.predicted_category]
                for row in splits["test"]
            ]
        )
        assert accuracy >= (0.8 if len(splits["train"]) >= 2500 else 0.55)


def business_recommendations(rows: list[Row], data_dir: str) -> None:
    interactions = select(
        data_dir,
        """SELECT user_id, business_id, min(year) < 2023 FROM decoded
           WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND year IS NOT NULL
           GROUP BY ALL""",
    )
    history, popularity = defaultdict(set), Counter()
    for user, business, is_train in interactions:
        if is_train:
            history[user].add(business)
            popularity[business] += 1
    recommendations = _group_rows(rows, "user_id")
    assert set(recommendations) <= set(history)
    for user, seen_ids in history.items():
        recommended_ids = {row.business_id for row in recommendations[user]}
        assert (
            len(recommended_ids)
            == len(recommendations[user])
            == min(10, len(popularity) - len(seen_ids))
        )
        assert all(
            business in popularity and business not in seen_ids
            for business in recommended_ids
        )
        _assert_ranked(recommendations[user], lambda row: (-row.score, row.business_id))

    test_pairs = {
        (u, b)
        for u, b, is_train in interactions
        if not is_train and u in history and b in popularity
    }
    if len(test_pairs) >= 100:
        most_popular = sorted(
            popularity, key=lambda business: (-popularity[business], business)
        )
        baseline_hits = sum(
            business
            in [
                candidate
                for candidate in most_popular
                if candidate not in history[user]
            ][:10]
            for user, business in test_pairs
        )
        assert (
            sum((row.user_id, row.business_id) in test_pairs for row in rows)
            > baseline_hits
        )


def reviewer_segments(rows: list[Row], data_dir: str) -> None:
    expected = select(
        data_dir,
        """SELECT user_id, count(*), avg(coalesce(n_chars, 0)), avg(sentiment),
                  (SELECT count(*) FROM friends WHERE friends.user_id = scored.user_id)
           FROM scored WHERE user_id IS NOT NULL GROUP BY user_id""",
    )
    assert [row[:5] for row in sorted(rows)] == [
        pytest.approx(row) for row in sorted(expected)
    ]
    segments = np.array([row.segment for row in rows])
    assert set(segments) <= set(range(5))
    if len(rows) >= 100:
        assert len(set(segments)) == 5
        features = np.array([row[1:5] for row in rows])
        features[:, [0, 1, 3]] = np.log1p(features[:, [0, 1, 3]])
        features = (features - features.mean(axis=0)) / features.std(axis=0)
        centroids = np.array(
            [features[segments == segment].mean(axis=0) for segment in range(5)]
        )
        sq_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
        assert np.mean(sq_distances.argmin(axis=1) == segments) >= 0.95
        assert (
            sq_distances[np.arange(len(rows)), segments].sum()
            <= 0.65 * (features**2).sum()
        )


def review_topics(rows: list[Row], data_dir: str) -> None:
    mixtures = _group_rows(rows, "business_id")
    businesses_with_tokens = select(
        data_dir, "SELECT DISTINCT business_id FROM kept_words"
    )
    assert set(mixtures) == {business for (business,) in businesses_with_tokens} - {
        None
    }
    for mixture in mixtures.values():
        assert sorted(row.topic for row in mixture) == list(range(len(mixture)))
        assert sum(row.share for row in mixture) == pytest.approx(1)
    vocabulary = {
        token for (token,) in select(data_dir, "SELECT DISTINCT token FROM kept_words")
    }
    assert all(
        row.topic_words and vocabulary.issuperset(row.topic_words) for row in rows
    )
    if len(mixtures) >= 300:
        # The model never sees categories, but businesses in a category should have similar topics.
        categories = select(
            data_dir, "SELECT list(business_id) FROM listings GROUP BY category"
        )
        shares = {
            business: [row.share for row in sorted(mixture)]
            for business, mixture in mixtures.items()
        }
        groups = [
            [shares[business] for business in members if business in shares]
            for (members,) in categories
        ]
        within_variance = np.mean(
            [
                np.var(group, axis=0, ddof=1).sum()
                for group in groups
                if len(group) >= 30
            ]
        )
        assert (
            within_variance < 0.75 * np.var(list(shares.values()), axis=0, ddof=1).sum()
        )


def similar_review_words(rows: list[Row], data_dir: str) -> None:
    lexicon = dict(select(data_dir, "SELECT * FROM lexicon"))
    tokens_with_context = select(
        data_dir,
        "SELECT token FROM kept_words QUALIFY count(*) OVER (PARTITION BY row_no) > 1",
    )
    vocabulary = {token for (token,) in tokens_with_context}
    n_neighbours = min(5, len(vocabulary - set(lexicon)))
    assert Counter(row.term for row in rows) == Counter(
        [*vocabulary & set(lexicon)] * n_neighbours
    )
    for term, neighbours in _group_rows(rows, "term").items():
        assert all(
            row.score == lexicon[term] and row.word not in lexicon for row in neighbours
        )
        assert all(abs(row.similarity) <= 1 + 1e-9 for row in neighbours)
        _assert_ranked(neighbours, lambda row: (-row.similarity, row.word))
    if len(rows) >= 1000:
        # The model never sees ratings, but neighbours of positive terms should come from
        # higher-rated reviews.
        ratings = dict(
            select(
                data_dir,
                """SELECT token, avg(rating) FROM kept_words JOIN decoded USING (row_no)
                   JOIN review_ratings USING (review_id) GROUP BY token""",
            )
        )
        rated_rows = [row for row in rows if row.word in ratings]
        positive_mean = np.mean(
            [ratings[row.word] for row in rated_rows if row.score > 0]
        )
        negative_mean = np.mean(
            [ratings[row.word] for row in rated_rows if row.score < 0]
        )
        assert positive_mean > negative_mean + 0.1


def friendship_link_prediction(rows: list[Row], data_dir: str) -> None:
    adjacency = defaultdict(set, _load_adjacency_sets(data_dir))
    future_edges = set()
    businesses_by_user = dict(
        select(data_dir, "SELECT user_id, list(business_id) FROM reviews GROUP BY ALL")
    )
    delivered_edges = select(
        data_dir,
        """SELECT src, dst, delivered_at - min(delivered_at) OVER ()
                            <= max(delivered_at) OVER () - delivered_at
           FROM delivered_friendships WHERE n_fields = 2 QUALIFY src != dst""",
    )
    for *edge, is_before_cutoff in delivered_edges:
        for src, dst in (edge, edge[::-1]):
            if is_before_cutoff:
                adjacency[src].add(dst)
            else:
                future_edges.add((src, dst))
    non_friend_counts = {
        user: len(adjacency) - 1 - len(friends) for user, friends in adjacency.items()
    }
    expected_counts = Counter(
        {user: min(5, count) for user, count in non_friend_counts.items()}
    )
    assert Counter(row.user_id for row in rows) == expected_counts
    for user, candidates in _group_rows(rows, "user_id").items():
        _assert_ranked(
            candidates, lambda row: (-row.p_friends, -row.n_mutual, row.rank)
        )
        for row in candidates:
            candidate = row.candidate_id
            shared_businesses = set(businesses_by_user.get(user, ())) & set(
                businesses_by_user.get(candidate, ())
            ) - {None}
            assert candidate != user and candidate not in adjacency[user]
            assert row.n_mutual == len(adjacency[user] & adjacency[candidate])
            assert row.n_shared_businesses == len(shared_businesses)
            assert row.became_friends == ((user, candidate) in future_edges)
    if len(rows) >= 1000:
        base_rate = len(future_edges) / sum(non_friend_counts.values())
        assert np.mean([row.became_friends for row in rows]) > 5 * base_rate
        rows_by_label = _group_rows(rows, "became_friends")
        positive_scores, negative_scores = (
            [row.p_friends for row in rows_by_label[label]] for label in (True, False)
        )
        assert np.mean(positive_scores) > np.mean(negative_scores)
