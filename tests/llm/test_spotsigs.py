"""Test SpotSigs against a reference implementation and brute-force all-pairs clustering."""

import itertools
import random
from fractions import Fraction

import pytest

from plaudit.llm import spotsigs
from plaudit.llm.pruned_jaccard import length_partition_starts
from tests.llm.samples import (
    documents,
    replace_random_words,
    reference_jaccard_clusters,
    get_physical_plan,
    generate_text,
    count_python_workers_per_task,
)
from tests.support import assert_rows_equal, frame

BASE_TEXT = generate_text("story", 120)

# Synthetic licence boilerplate.
FOOTER = (
    "this is free text and the authors have waived all rights under a public licence"
)


def make_numbered_words(prefix: str, n_words: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(n_words))


def plain_signatures(text: str, scheme=spotsigs.SpotSigsConfig()) -> set[tuple]:
    words = text.split()
    skipped_words = {*scheme.anchors, *scheme.stop_words}
    content_words = [word for word in words if word not in skipped_words]
    positions = list(
        itertools.accumulate(int(word not in skipped_words) for word in words)
    )
    chain_slice = slice(0, scheme.chain_length * scheme.distance, scheme.distance)
    spots = [
        (position, word, content_words[position:][chain_slice])
        for position, word in zip(positions, words)
        if word in scheme.anchors and content_words[position:]
    ]
    spot_positions = [
        next(run)[0] for _, run in itertools.groupby(spots, lambda spot: spot[2])
    ]

    def is_in_prose(position: int) -> bool:
        return all(
            sum(abs(spot - position) <= n * scheme.reach for spot in spot_positions)
            >= n
            for n in range(1, scheme.min_spots + 1)
        )

    non_prose_indices = (
        i for i, position in enumerate(positions) if not is_in_prose(position)
    )
    fallback_shingles = {
        (None, *words[i : i + scheme.chain_length]) for i in non_prose_indices
    }
    return {(word, *chain) for _, word, chain in spots} | fallback_shingles


def likenesses(spark, pairs, scheme=spotsigs.SpotSigsConfig()) -> list[float]:
    pairs_df = frame(spark, pairs, "a string, b string")
    fingerprints_df = pairs_df.select(
        *(spotsigs.fingerprint(name, scheme).alias(name) for name in "ab")
    )
    return [
        value
        for (value,) in fingerprints_df.select(
            spotsigs.fingerprint_similarity("a", "b")
        ).collect()
    ]


@pytest.mark.parametrize(
    "scheme",
    [spotsigs.SpotSigsConfig(), spotsigs.SpotSigsConfig(chain_length=2, distance=2)],
)
def test_similarity_equals_jaccard_of_signatures(spark, scheme):
    variants = [
        replace_random_words(BASE_TEXT, n_edits, n_edits) for n_edits in (0, 1, 5, 30)
    ]
    base_signatures = plain_signatures(BASE_TEXT, scheme)
    variant_signatures = [plain_signatures(variant, scheme) for variant in variants]
    expected = [
        len(base_signatures & other) / len(base_signatures | other)
        for other in variant_signatures
    ]
    assert (
        likenesses(spark, [(BASE_TEXT, variant) for variant in variants], scheme)
        == expected
    )


def test_similarity_ignores_boilerplate_and_formatting_and_handles_missing_anchors(
    spark,
):
    pairs = {
        (
            BASE_TEXT,
            "Home | Shop | Contact\n" + BASE_TEXT.upper().replace(" ", ", of "),
        ): 1,
        (None, ""): 1,
        ("***", "***"): 1,
        ("***", "###"): 0,
        ("", BASE_TEXT): 0,
        ("red green blue pink", "grey green blue pink"): 3 / 5,
        ("今日は晴れ", "明日は晴れ"): 4 / 6,
    }
    assert likenesses(spark, pairs) == list(pairs.values())


def test_compare_texts_matches_per_column_fingerprints(spark):
    texts = [
        BASE_TEXT,
        replace_random_words(BASE_TEXT, 1, 5),
        None,
        "",
        "***",
        "今日は晴れ",
        generate_text("long", 100_000),
        BASE_TEXT,
    ]
    rows = zip(texts, texts[1:] + texts[:1], reversed(texts), strict=True)
    texts_df = frame(spark, rows, "a string, b string, c string").coalesce(1)
    fingerprints_df = texts_df.select(
        "*", *(spotsigs.fingerprint(name).alias(f"of_{name}") for name in "abc")
    )
    expected_df = fingerprints_df.select(
        "*", *(spotsigs.fingerprint_similarity("of_a", f"of_{name}") for name in "bc")
    )

    result_df = texts_df.withColumn(
        "found", spotsigs.compare_texts("a", ["b", "c"])
    ).selectExpr(
        *"abc",
        *(f"found.fingerprints[{i}]" for i in range(3)),
        *(f"found.likenesses[{i}]" for i in range(2)),
    )
    assert count_python_workers_per_task(get_physical_plan(result_df)) == 1
    assert_rows_equal(result_df, expected_df.collect())


def test_shared_footer_does_not_cluster_unrelated_documents(spark):
    bodies = [
        make_numbered_words("part", 150),
        make_numbered_words("town", 500),
        make_numbered_words("part", 149),
    ]
    texts = [f"{body} {FOOTER}" for body in bodies] + [bodies[0]]
    texts += [
        f"{body} the the the licensed under cc"
        for body in ("red green blue", "one two six")
    ]
    clusters_df = spotsigs.cluster_similar_documents(documents(spark, enumerate(texts)))
    assert_rows_equal(
        clusters_df.select("doc_id", "class_id"), enumerate([0, 1, 0, 0, 4, 5])
    )


def test_signatures_cover_both_prose_and_list_sections(spark):
    text = f"{make_numbered_words('part', 60)} {BASE_TEXT} {make_numbered_words('town', 90)} {FOOTER}"
    others = [
        BASE_TEXT,
        make_numbered_words("part", 60),
        make_numbered_words("town", 90),
        FOOTER,
        replace_random_words(text, 1, 40),
    ]
    signatures = plain_signatures(text)
    expected = [
        len(signatures & other) / len(signatures | other)
        for other in map(plain_signatures, others)
    ]
    assert (
        all(expected)
        and likenesses(spark, [(text, other) for other in others]) == expected
    )


def test_clusters_near_duplicate_with_edits_inside_chains(spark):
    text = " ".join("the" if i % 9 == 4 else f"word{i}" for i in range(128))
    near_duplicate = text.replace("word23 ", "one ").replace("word68 ", "other ")
    clusters_df = spotsigs.cluster_similar_documents(
        documents(spark, enumerate([text, near_duplicate, BASE_TEXT]))
    )
    assert_rows_equal(clusters_df.select("doc_id", "class_id"), enumerate([0, 0, 2]))


@pytest.mark.parametrize("threshold", [Fraction(11, 25), Fraction(4, 5), Fraction(1)])
def test_similar_sizes_are_at_most_one_partition_apart(threshold):
    for size in range(1, 400):
        start, previous_start = length_partition_starts(size, threshold)
        assert previous_start < start <= size and previous_start - 1 < size * threshold


@pytest.mark.parametrize(
    ("session", "threshold"), [("spark", "0.5"), ("large_spark", "0.8")]
)
def test_clusters_match_all_pairs_reference(request, session, threshold):
    rng = random.Random(2)
    base_texts = [generate_text(i % 6, rng.randint(50, 110)) for i in range(150)]
    texts = [
        replace_random_words(base_text, i, rng.randrange(14))
        for i, base_text in enumerate(base_texts)
    ]
    expected = reference_jaccard_clusters(
        dict(enumerate(map(plain_signatures, texts))), threshold
    )
    assert 5 < len(set(expected.values())) < 140
    docs_df = documents(request.getfixturevalue(session), enumerate(texts))
    clusters_df = spotsigs.cluster_similar_documents(docs_df, float(threshold))
    assert_rows_equal(clusters_df.select("doc_id", "class_id"), expected.items())


def test_clusters_null_empty_duplicate_and_long_documents(spark):
    long_text = generate_text("long", 200_000)
    rows = [
        (5, BASE_TEXT),
        (5, BASE_TEXT),
        (None, BASE_TEXT),
        (1, None),
        (2, ""),
        (5, "x"),
        (None, "y"),
    ]
    rows += [(7, long_text), (8, replace_random_words(long_text, 1, 50))]
    expected = [(5, 5, 3), (5, 5, 3), (None, 5, 3), (1, 1, 2), (2, 1, 2)]
    expected += [(5, 5, 1), (None, None, 1)]
    clusters_df = spotsigs.cluster_similar_documents(documents(spark, rows)).drop(
        "n_signatures"
    )
    assert_rows_equal(clusters_df, [*expected, (7, 7, 2), (8, 7, 2)])
    assert_rows_equal(spotsigs.cluster_similar_documents(documents(spark, [])), [])
