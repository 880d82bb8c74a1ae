"""Tests for MinHash deduplication: agreement with brute force and cost on large clusters."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from plaudit.llm import linking, minhash, pruned_jaccard
from plaudit.llm.components import find_component_roots
from plaudit.plans.workspace import materialize
from tests.llm.samples import (
    documents,
    replace_random_words,
    reference_jaccard_clusters,
    generate_text,
)
from tests.support import assert_rows_equal

BASE_TEXT = generate_text("story", 200)


def shingles(text: str) -> set[tuple]:
    words = text.encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


@pytest.mark.parametrize("n_words", [4, 40, 2000])
def test_densified_signatures_estimate_jaccard_similarity_at_any_set_size(n_words):
    texts = [
        " ".join(f"{trial}w{i}" for i in range(n_words * quarters // 4))
        for trial in range(100)
        for quarters in (4, 3)
    ]
    signatures = minhash.compute_signatures(
        minhash.compute_shingle_sets(pa.array(texts), 1),
        minhash.build_probe_orders(120),
    )
    assert signatures.all()
    assert np.mean(signatures[::2] == signatures[1::2]) == pytest.approx(0.75, abs=0.02)


def test_groups_match_all_pairs_comparison(either_spark):
    # Each text is an edit of an earlier one, so many edges do not involve their LSH bucket's hub.
    rng = random.Random(4)
    texts = [generate_text(cluster, 60 + 40 * cluster) for cluster in range(5)]
    for seed in range(200):
        texts.append(replace_random_words(rng.choice(texts), seed, rng.randrange(5)))
    rng.shuffle(texts)
    shingle_sets = dict(enumerate(map(shingles, texts)))
    expected = reference_jaccard_clusters(shingle_sets, "0.85")
    assert 20 < len(set(expected.values())) < 150
    groups_df = minhash.near_duplicate_groups(
        documents(either_spark, enumerate(texts)), 0.85
    )
    expected_rows = [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in expected.items()
    ]
    assert_rows_equal(groups_df.drop("group_size"), expected_rows)


def test_grouping_handles_ties_and_edge_cases(spark):
    words = [f"w{i}" for i in range(24)]
    long_text = " ".join(map(str, range(200_000)))
    cases = [
        ((1, " ".join(words)), (20, 1, True)),
        ((2, "\t".join(words[:21]).upper()), (17, 1, False)),
        ((3, " ".join(words[4:])), (16, 3, True)),
        ((4, "Été two"), (1, 4, True)),
        ((4, "Été two"), (1, 4, False)),
        ((None, "Été  TWO"), (1, 4, False)),
        ((5, "été two"), (1, 5, True)),
        ((6, None), (0, 6, True)),
        ((7, " \n"), (0, 7, True)),
        ((8, long_text), (199_996, 8, True)),
        ((9, long_text + " more"), (199_997, 8, False)),
    ]
    groups_df = minhash.near_duplicate_groups(
        documents(spark, [row for row, _ in cases]), 0.85
    )
    assert_rows_equal(
        groups_df.drop("group_size"), [(row[0], *expected) for row, expected in cases]
    )
    assert_rows_equal(minhash.near_duplicate_groups(documents(spark, [])), [])


def test_deduplication_keeps_one_full_row_per_group(spark):
    retained = [(1, BASE_TEXT), (1, "other"), (4, None), (5, None), (None, "alone")]
    duplicates = [
        (1, BASE_TEXT),
        (2, replace_random_words(BASE_TEXT, 1, 1)),
        (None, BASE_TEXT),
    ]
    deduplicated_df = minhash.drop_near_duplicates(
        documents(spark, duplicates + retained)
    )
    assert deduplicated_df.columns == documents(spark, []).columns
    assert_rows_equal(deduplicated_df, documents(spark, retained).collect())


@pytest.fixture
def compared(monkeypatch) -> list[int]:
    """Record the number of candidate pairs whose full shingle sets are compared at each step."""
    counts = []
    original_merge = linking.merge_confirmed

    def counting_merge(labels, pairs, *args):
        counts.append(pairs.distinct().count())
        return original_merge(labels, pairs, *args)

    for module in (linking, pruned_jaccard):
        monkeypatch.setattr(module, "merge_confirmed", counting_merge)
    return counts


def test_comparison_count_is_linear_in_cluster_size(spark, compared):
    # The templated texts share a prefix that puts each pair just below the similarity threshold.
    near_duplicates = [replace_random_words(BASE_TEXT, i, 1) for i in range(1500)]
    templated = [
        f"{generate_text('template', 180)} {replace_random_words(generate_text(i, 24), i, 24)}"
        for i in range(1500)
    ]
    docs = documents(spark, enumerate([BASE_TEXT] * 1500 + near_duplicates + templated))
    assert minhash.near_duplicate_groups(docs, 0.85).where("kept").count() == 1 + 1500
    assert sum(compared) < 8 * 3000


def test_cluster_without_a_hub_is_merged_without_enumerating_all_edges(spark, compared):
    # Two texts match only if they share an edit position, which is true of two million pairs.
    def make_variant(seed: int) -> str:
        positions = random.Random(seed).sample(range(5, 195, 6), 2)
        return " ".join(
            f"{seed}x" if i in positions else w for i, w in enumerate(BASE_TEXT.split())
        )

    docs = documents(spark, enumerate(map(make_variant, range(6000))))
    assert minhash.near_duplicate_groups(docs, 0.85).where("kept").count() == 1
    assert sum(compared) < 25 * 6000


def test_finds_connected_components_across_tasks(spark):
    chain_df = spark.range(300).selectExpr("id AS src", "id + 1 AS dst")
    stars_df = spark.range(1000, 1900).selectExpr("id", "5000 + least(id % 9, 2)")
    edges_df = materialize(chain_df.union(stars_df).repartition(8))
    roots_df = find_component_roots(edges_df, links_per_task=100)
    components_df = (
        roots_df.groupBy("root").agg(F.max("node"), F.count("*")).drop("root")
    )
    assert_rows_equal(
        components_df, [(300, 301), (5000, 101), (5001, 101), (5002, 701)]
    )
