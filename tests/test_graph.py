"""Stress tests for graph algorithms on graphs with multiple hubs, long chains and cliques."""

import itertools
import random
from collections import defaultdict

import pytest

from plaudit import schemas
from plaudit.dataset import Dataset
from plaudit.graph import communities, connectivity, cores, friends, social
from plaudit.operators.similarity import co_reviewed_businesses
from plaudit.plans import overlap, ranking, skew
from plaudit.queries import load_sql_statements
from tests import guarantees
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    frame,
    recorded_jobs,
    write_dataset,
)

STATEMENTS = load_sql_statements()


def make_hub_heavy_edges(seed: int, n_hubs: int = 5) -> list[tuple[str, str]]:
    """Build a sparse graph where most users link to several hubs and many pairs share only hubs."""
    rng = random.Random(seed)
    users = [f"u{i:03d}" for i in range(150)]
    hubs = rng.sample(users, n_hubs)
    hub_edges = [(hub, user) for hub in hubs for user in users if rng.random() < 0.75]
    # The first users form a clique, so their top candidates with the same hubs are already friends.
    clique = itertools.combinations(users[:12], 2)
    return [*hub_edges, *clique, *(tuple(rng.sample(users, 2)) for _ in range(120))]


@pytest.mark.parametrize(("n_hubs", "hub_size"), [(2, 30), (5, 30), (5, 3)])
def test_friend_suggestions_match_sql_for_any_hub_threshold(
    spark, tmp_path, n_hubs, hub_size
):
    data_dir = write_dataset(
        tmp_path, friendships=make_hub_heavy_edges(hub_size, n_hubs)
    )
    actual = friends.suggestions(
        Dataset(spark, data_dir).friendships, hub_size=hub_size
    )
    assert_matches_sql(actual, STATEMENTS["friend_suggestions"], data_dir)


def test_co_reviewed_businesses_match_sql_with_skewed_users(either_spark, tmp_path):
    reviews = [
        ("r", user, business, None, None) for user, business in make_hub_heavy_edges(7)
    ]
    data_dir = write_dataset(tmp_path, reviews=reviews)
    actual = co_reviewed_businesses(
        Dataset(either_spark, data_dir).dated_reviews, hub_size=20
    )
    assert_matches_sql(actual, STATEMENTS["co_reviewed_businesses"], data_dir)


def test_friend_candidates_avoid_quadratic_blowup_with_shared_hubs(spark):
    edges = spark.range(3000).selectExpr(
        "explode(array('hub1', 'hub2')) AS src", "string(id) AS dst"
    )
    assert 5 * 3000 <= friends.find_friend_candidates(edges, k=5).count() <= 10 * 3000


@pytest.mark.parametrize(("session", "hub_size"), [("spark", 3), ("large_spark", 15)])
def test_liked_by_friends_matches_sql_with_multiple_hubs(
    request, tmp_path, session, hub_size
):
    rng = random.Random(5)
    edges = make_hub_heavy_edges(5)
    # "Z29vZA==" and "YmFk" are base64 for "good" and "bad".
    reviews = [
        (
            "r",
            user,
            f"b{rng.randrange(60)}",
            rng.choice(["Z29vZA=="] * 3 + ["YmFk"]),
            "1",
        )
        for edge in edges
        for user in edge
        if rng.random() < 0.5
    ]
    lexicon = [("good", 3), ("bad", -2)]
    data_dir = write_dataset(
        tmp_path, reviews=reviews, friendships=edges, lexicon=lexicon
    )
    dataset = Dataset(request.getfixturevalue(session), data_dir)
    scored = dataset.scored_reviews("user_id", "business_id")
    actual = social.liked_by_friends(scored, dataset.friendships, hub_size=hub_size)
    assert_matches_sql(actual, STATEMENTS["friend_recommended_businesses"], data_dir)


def test_liked_by_friends_avoids_fanning_out_hub_likes_to_mutual_friends(
    spark, monkeypatch
):
    n, join_row_counts = 2000, []

    def fan_out_join_spy(*args):
        joined = skew.fan_out_join(*args)
        join_row_counts.append(joined.count())
        return joined

    for module in (social, ranking):
        monkeypatch.setattr(module, "fan_out_join", fan_out_join_spy)
    hub_pairs = spark.range(n).selectExpr("explode(array('hub1', 'hub2')) AS hub", "id")
    edges = hub_pairs.selectExpr("hub AS src", "string(id) AS dst")
    scored = hub_pairs.selectExpr(
        "hub AS user_id", "string(id) AS business_id", "id + 1 AS sentiment"
    )
    liked = social.liked_by_friends(scored, edges)
    actual = liked.groupBy("rank", "business_id", "sentiment").count()
    assert_rows_equal(
        actual, [(rank, str(n - rank), 2 * (n - rank + 1), n) for rank in range(1, 6)]
    )
    # The joins emit one hub's likes, plus the first ranking tier (eight rows) per friend.
    assert sum(join_row_counts) == n + 8 * n


def test_long_chain_is_single_connected_component(spark):
    edges = spark.range(2000).selectExpr(
        "string(10000 + id) AS src", "string(10001 + id) AS dst"
    )
    actual = (
        connectivity.components(edges).groupBy("component_id", "component_size").count()
    )
    assert_rows_equal(actual, [("10000", 2001, 2001)])


@pytest.mark.slow
def test_core_numbers_converge_on_long_peeling_cascade(either_spark, tmp_path):
    # The band is peeled one vertex at a time, long after the rest of the graph has converged.
    clique = itertools.combinations(range(6), 2)
    chain = itertools.pairwise(range(5, 15))
    band = [(1, 20), (2, 20), (2, 21)]
    band += [(i, i + step) for i in range(20, 45) for step in (1, 2)]
    leaves = ((0, leaf) for leaf in range(100, 400))
    edges = [(str(a), str(b)) for a, b in (*clique, *chain, *band, *leaves)]
    data_dir = write_dataset(tmp_path, friendships=edges)
    actual = cores.core_numbers(Dataset(either_spark, data_dir).friendships)
    guarantees.friendship_core_numbers(actual.collect(), data_dir)


def make_chained_edges() -> list[tuple[str, str]]:
    """Build a clique with a 1,000-vertex chain, a long cycle and a tree, plus a separate cycle."""
    clique = itertools.combinations(range(5), 2)
    long_cycle = [0, *range(2000, 2101), 1]
    isolated_cycle = [7000, 7001, 7002, 7000]
    paths = [range(4, 1005), long_cycle, [2, *range(3000, 3004)], isolated_cycle]
    leaf_edges = ((parent, parent + 500) for parent in range(3000, 3004))
    pairs = itertools.chain(clique, leaf_edges, *map(itertools.pairwise, paths))
    return [(str(a), str(b)) for a, b in pairs]


def test_core_numbers_job_count_is_bounded_on_long_chains(spark, tmp_path):
    data_dir = write_dataset(tmp_path, friendships=make_chained_edges())
    with recorded_jobs(spark) as jobs:
        actual = cores.core_numbers(Dataset(spark, data_dir).friendships)
    guarantees.friendship_core_numbers(actual.collect(), data_dir)
    assert 0 < len(jobs) < 200


def reference_hops(sources: list[str], edges: list[tuple[str, str]]) -> list[tuple]:
    """Return each user's hop count and nearest source, using breadth-first search."""
    expected, frontier = {}, {source: (0, source) for source in sources}
    while frontier:
        expected |= frontier
        steps = [
            (b, a) for edge in edges for a, b in (edge, edge[::-1]) if a in frontier
        ]
        routes = [
            ((frontier[a][0] + 1, frontier[a][1]), b)
            for b, a in steps
            if b not in expected
        ]
        frontier = {user: route for route, user in sorted(routes, reverse=True)}
    users = {user for edge in edges for user in edge}.union(sources)
    return [(user, *expected.get(user, (None, None))) for user in users]


def compute_hops(spark, sources: list[str], edges: list[tuple[str, str]]):
    sources_df = frame(spark, zip(sources), "user_id string")
    return connectivity.hops_from(sources_df, frame(spark, edges, schemas.FRIENDSHIPS))


def test_hops_job_count_is_bounded_on_long_chains(spark):
    edges = make_chained_edges()
    sources = ["3", "901"]
    with recorded_jobs(spark) as jobs:
        actual = compute_hops(spark, sources, edges)
    assert_rows_equal(actual, reference_hops(sources, edges))
    assert 0 < len(jobs) < 150


def test_hops_match_bfs_when_multi_edge_path_is_shorter_than_chain(either_spark):
    rng = random.Random(4)
    interior_ids = itertools.count(1000)
    pairs = [(i, i + step) for i in range(24) for step in (1, 2)]
    for _ in range(8):
        start, end = rng.sample(range(26), 2)
        pairs += itertools.pairwise(
            [start, *itertools.islice(interior_ids, rng.randint(3, 20)), end]
        )
    edges = [(str(a), str(b)) for a, b in pairs]
    sources = ["0", "1001"]
    assert_rows_equal(
        compute_hops(either_spark, sources, edges), reference_hops(sources, edges)
    )


def test_hops_prune_settled_users_from_later_iterations(spark, monkeypatch):
    row_counts = []
    materialize_measured = connectivity.materialize_measured

    def materialize_spy(df, **metrics):
        table, metric_values = materialize_measured(df, **metrics)
        row_counts.append(table.count())
        return table, metric_values

    monkeypatch.setattr(connectivity, "materialize_measured", materialize_spy)
    band = [(i, i + step) for i in range(24) for step in (1, 2)]
    edges = [
        (str(a), str(b)) for a, b in (*band, *((0, leaf) for leaf in range(100, 600)))
    ]
    assert_rows_equal(compute_hops(spark, ["0"], edges), reference_hops(["0"], edges))
    assert row_counts[0] > 500 and len(row_counts) > 3 and max(row_counts[1:]) < 15


def test_hops_break_ties_by_smallest_source_id(spark):
    edges = frame(spark, map(tuple, "zm am mn xy".split()), schemas.FRIENDSHIPS)
    sources = frame(spark, [("z",), ("a",), ("q",)], "user_id string")
    reachable = [
        ("a", 0, "a"),
        ("z", 0, "z"),
        ("q", 0, "q"),
        ("m", 1, "a"),
        ("n", 2, "a"),
    ]
    assert_rows_equal(
        connectivity.hops_from(sources, edges),
        [*reachable, ("x", None, None), ("y", None, None)],
    )


@pytest.mark.slow
def test_communities_detect_ring_of_cliques_regardless_of_row_order(spark):
    cliques = [[f"{prefix}{i}" for i in range(6)] for prefix in "abcde"]
    edges = [pair for clique in cliques for pair in itertools.combinations(clique, 2)]
    edges += [(cliques[i - 1][0], clique[1]) for i, clique in enumerate(cliques)]
    expected = [(user, clique[0], 6) for clique in cliques for user in clique]
    for rows in (edges, [edge[::-1] for edge in reversed(edges)] * 2):
        assert_rows_equal(
            communities.communities(frame(spark, rows, schemas.FRIENDSHIPS)), expected
        )


def make_dense_community_edges() -> list[tuple[int, int]]:
    """Build five communities so dense that merging any two users gains little modularity."""
    rng = random.Random(6)
    pairs = itertools.combinations(range(500), 2)
    return [
        (a, b) for a, b in pairs if rng.random() < (0.6 if a % 5 == b % 5 else 0.03)
    ]


@pytest.mark.slow
@pytest.mark.parametrize(
    "numbered", [make_dense_community_edges(), list(itertools.pairwise(range(500)))]
)
def test_communities_have_high_modularity_on_dense_and_chain_graphs(spark, numbered):
    edges = [(f"{a:03d}", f"{b:03d}") for a, b in numbered]
    adjacency = defaultdict(set)
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    assignments = communities.communities(frame(spark, edges, schemas.FRIENDSHIPS))
    assert guarantees.compute_modularity(assignments.collect(), adjacency) > 0.5


def test_friend_candidates_are_pruned_to_top_k(spark):
    edges = spark.range(100, 300).selectExpr(
        "explode(array('a', 'b')) AS src", "string(id) AS dst"
    )
    actual = friends.find_friend_candidates(edges, k=5).select(
        "user_id", "candidate_id", "n_mutual"
    )
    expected = [("a", "b", 200), ("b", "a", 200)]
    for user in range(100, 300):
        expected += [
            (str(user), str(other), 2) for other in range(100, 106) if other != user
        ][:5]
    assert_rows_equal(actual, expected)


def test_friend_suggestions_match_sql_with_chunked_lists_and_users(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(overlap, "_LIST_LENGTH", 16)
    monkeypatch.setattr(overlap, "_MEETINGS_PER_SLICE", 400)
    data_dir = write_dataset(tmp_path, friendships=make_hub_heavy_edges(1))
    actual = friends.suggestions(Dataset(spark, data_dir).friendships)
    assert_matches_sql(actual, STATEMENTS["friend_suggestions"], data_dir)
