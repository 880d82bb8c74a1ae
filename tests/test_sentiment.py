"""Test sentiment scoring against hand-computed examples, with both small and large word lists."""

from plaudit import schemas
from plaudit.operators import collocations, phrases, reviews, sentiment, tokens
from tests import examples
from tests.support import assert_rows_equal, encode_text, frame


def make_inputs(spark, rows=examples.REVIEWS, lexicon=examples.LEXICON):
    return (
        reviews.decode_reviews(frame(spark, rows, schemas.REVIEWS)),
        frame(spark, lexicon.items(), schemas.LEXICON),
        frame(spark, examples.STOPWORDS, schemas.STOPWORDS),
    )


def test_rows_with_duplicate_ids_are_scored_independently(either_spark):
    edits = [("r1", "u1", "b1", encode_text("bad"), "1"), ("r1", "u1", "b1", None, "1")]
    decoded_df, *word_lists = make_inputs(
        either_spark, examples.REVIEWS[:2] * 2 + edits
    )
    assert_rows_equal(
        sentiment.SentimentScorer(*word_lists).score_in_detail(
            decoded_df, ["review_id"]
        ),
        [("r1", 4, 2, 6), ("r2", 1, 1, 3)] * 2 + [("r1", 1, 1, -3), ("r1", 0, 0, 0)],
    )


def test_business_without_lexicon_matches_is_ranked_with_zero_score(either_spark):
    decoded_df, *word_lists = make_inputs(either_spark)
    totals_df = sentiment.business_sentiment(
        decoded_df, sentiment.SentimentScorer(*word_lists)
    )
    expected = [(0, "b1", 9), (1, "b9", 3), (2, "b2", 0), (3, "b4", 0), (4, "b3", -2)]
    assert_rows_equal(sentiment.rank_by_sentiment(totals_df), expected)
    assert_rows_equal(sentiment.top_sentiment(totals_df, 3), expected[:3])


def test_matched_sentiment_drops_unmatched_businesses_but_keeps_zero_totals(
    either_spark,
):
    totals_df = sentiment.matched_business_sentiment(*make_inputs(either_spark))
    assert_rows_equal(totals_df, [("b1", 9), ("b9", 3), ("b4", 0), ("b3", -2)])


def test_remove_stopwords_preserves_order_and_duplicates(either_spark):
    decoded_df, _, stopwords_df = make_inputs(either_spark, examples.REVIEWS[4:5])
    filtered_df = tokens.remove_stopwords(tokens.tokenize(decoded_df, []), stopwords_df)
    assert_rows_equal(filtered_df, [(["fun", "terrible", "terrible"],)])


def test_very_long_term_disables_lexicon_inlining(spark):
    term = "ha" * 500
    decoded_df, *word_lists = make_inputs(
        spark, [("r", "u", "b", encode_text(f"{term}!"), "1")], {term: 2}
    )
    scorer = sentiment.SentimentScorer(*word_lists)
    assert not scorer.fits_in_tasks
    assert_rows_equal(scorer.score(decoded_df, []), [(2,)])


def test_phrase_matching_uses_longest_non_overlapping_match(either_spark):
    lexicon = {
        "a b": 1,
        "b c": 10,
        "a b c d": 100,
        "c": 1000,
        "naïve": 2,
        "no": 7,
        "not good": -2,
    }
    expected = {
        "a b c": (1001, 2, 1),
        "a b c d c": (1100, 2, 1),
        "x b c a": (10, 1, 1),
        "no, NOT  good; naïve": (0, 2, 1),
        "": (0, 0, 0),
    }
    rows = [("r", "u", text, encode_text(text), "1") for text in expected]
    result_df = phrases.phrase_aware_sentiment(
        *make_inputs(either_spark, rows, lexicon)
    )
    assert_rows_equal(
        result_df, [(text, *metrics) for text, metrics in expected.items()]
    )


def test_phrases_are_materialized_per_review_only_for_duplicate_ids(
    either_spark, monkeypatch
):
    row_counts = []
    original_materialize = collocations.materialize

    def materialize_spy(df):
        materialized_df = original_materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(collocations, "materialize", materialize_spy)
    texts = [(f"r{i}", "a b c a b") for i in range(20)]
    texts += [("r0", "a b"), ("r1", "a b c a b"), ("empty", ""), ("short", "a")]
    rows = [(review_id, "u", "b", encode_text(text), "1") for review_id, text in texts]
    decoded_df, *word_lists = make_inputs(either_spark, rows)
    ratings_df = frame(
        either_spark, [("r0", 1), ("r2", 4)], "review_id string, rating int"
    )
    result_df = collocations.frequent_phrases(
        decoded_df, ratings_df, *word_lists, min_lift=1
    )
    assert_rows_equal(
        result_df.select("phrase", "n_occurrences", "n_reviews", "avg_rating"),
        [("a b", 43, 20, 2.5), ("b c", 21, 20, 2.5), ("c a", 21, 20, 2.5)],
    )
    assert max(row_counts) <= len(rows)
