"""Test review, business and degree statistics against hand-computed examples."""

import pytest

from plaudit import schemas
from plaudit.graph import degrees
from plaudit.operators import businesses, reviews
from tests import examples
from tests.support import assert_rows_equal, encode_text, frame


@pytest.fixture
def decoded(spark):
    return reviews.decode_reviews(
        frame(spark, examples.REVIEWS, schemas.REVIEWS), strict=True
    )


@pytest.fixture
def catalog(spark):
    raw_df = frame(spark, examples.BUSINESSES, schemas.BUSINESSES)
    return businesses.cast_business_columns(raw_df, strict=True)


def test_char_utf16_and_byte_lengths_differ(decoded):
    lengths_df = decoded.where("review_id = 'r4'").select(
        "n_chars", "n_utf16", "n_bytes"
    )
    assert_rows_equal(lengths_df, [(12, 13, 17)])


def test_summary_includes_report_metrics_and_pearson_correlation(decoded):
    summary = reviews.review_summary(decoded).first()
    assert (summary.n_reviews, summary.n_users) == (7, 4)
    assert (summary.avg_length, summary.avg_reviews) == (13, 1)
    assert summary.report_pcc == pytest.approx(0.32)
    assert summary.pearson == pytest.approx(0.640334, abs=1e-6)


def test_means_include_exact_and_integer_values(decoded):
    assert_rows_equal(reviews.mean_review_length(decoded), [(93 / 7, 13)])
    assert_rows_equal(reviews.reviews_per_user(decoded), [(4, 1.75, 1)])
    assert_rows_equal(
        reviews.reviewer_profiles(decoded),
        [
            ("u1", 3, 13, 40 / 3),
            ("u2", 2, 21, 19.0),
            ("u3", 1, 7, 7.0),
            ("u4", 1, 8, 8.0),
        ],
    )


def test_correlation_is_null_when_review_counts_have_zero_variance(spark):
    rows = [
        (f"r{length}", f"u{length}", "b", encode_text("x" * length), "1")
        for length in range(1, 4)
    ]
    summary_df = reviews.review_summary(
        reviews.decode_reviews(frame(spark, rows, schemas.REVIEWS))
    )
    assert_rows_equal(summary_df.select("report_pcc", "pearson"), [(None, None)])


def test_reviews_per_year_and_time_range(decoded):
    yearly_df = reviews.reviews_per_year(decoded).select("year", "n_reviews")
    assert_rows_equal(yearly_df, [(2010, 2), (2011, 1), (2012, 2), (2013, 2)])
    assert_rows_equal(
        reviews.review_time_range(decoded),
        [("2010/01/01 00:00:00", "2013/07/01 14:30:00")],
    )
    twelve_hour_df = reviews.review_time_range(decoded, twelve_hour=True)
    assert_rows_equal(twelve_hour_df, [("2010/01/01 12:00:00", "2013/07/01 02:30:00")])


@pytest.mark.parametrize(
    ("text", "date", "message"),
    [
        ("Z29vZ", "1", "undecodable text in review r9"),
        ("", "1.5E9", "malformed date in review r9"),
    ],
)
def test_strict_decoding_fails_even_if_column_is_unused(spark, text, date, message):
    raw_df = frame(spark, [("r9", "u", "b", text, date)], schemas.REVIEWS)
    assert reviews.decode_reviews(raw_df).count() == 1
    with pytest.raises(Exception, match=message):
        reviews.decode_reviews(raw_df, strict=True).count()


def test_strict_cast_fails_on_malformed_number(spark):
    raw_df = frame(spark, [("b9", *[None] * 7, "4,5", None, None)], schemas.BUSINESSES)
    assert_rows_equal(
        businesses.cast_business_columns(raw_df).select("stars", "n_bad_values"),
        [(None, 1)],
    )
    with pytest.raises(Exception, match="malformed number in business b9"):
        businesses.cast_business_columns(raw_df, strict=True).count()


def test_burst_requires_ten_times_trailing_28_day_mean(spark):
    daily_counts = {
        ("quiet", 0): 14,
        ("quiet", 28): 5,
        ("busy", 0): 15,
        ("busy", 28): 5,
        ("busy", 29): 5,
    }
    rows = [
        (f"{day}-{i}", "u", business_id, None, str(day * 86400))
        for (business_id, day), count in daily_counts.items()
        for i in range(count)
    ]
    bursts_df = reviews.detect_review_bursts(
        reviews.parse_review_dates(frame(spark, rows * 2, schemas.REVIEWS))
    )
    assert_rows_equal(
        bursts_df.selectExpr("business_id", "unix_date(day)", "n_reviews", "n_before"),
        [
            ("quiet", 0, 14, 0),
            ("quiet", 28, 5, 14),
            ("busy", 0, 15, 0),
            ("busy", 29, 5, 5),
        ],
    )


def test_city_ratings_and_postal_centroids(catalog):
    ratings_df = businesses.avg_rating_by_city(catalog).select("city", "avg_stars")
    assert_rows_equal(
        ratings_df, [("Boston", 4.5), ("Phoenix", 3.75), ("Toronto", 2.0)]
    )
    assert_rows_equal(
        businesses.postal_centroids(catalog),
        [
            ("85001", 2, 33.25, -112.25),
            ("M5V 2T6", 1, 43.5, -79.5),
            ("02108", 1, 42.25, -71.0),
            (None, 1, 42.5, -71.25),
        ],
    )


def test_top_categories_with_and_without_splitting(catalog):
    expected_unsplit = [(1, "Bars", 2), (2, "Cafes, Food", 2), (3, "Food, Cafes", 1)]
    assert_rows_equal(businesses.top_categories(catalog), expected_unsplit)
    assert_rows_equal(
        businesses.top_categories(catalog, 2, split=True),
        [(1, "Cafes", 3), (2, "Food", 3)],
    )


def test_degrees_count_duplicate_edges_and_self_loops(spark):
    degrees_df = degrees.node_degrees(
        frame(spark, examples.FRIENDSHIPS, schemas.FRIENDSHIPS)
    )
    assert_rows_equal(
        degrees_df, [("a", 3, 1), ("b", 2, 2), ("c", 1, 3), ("d", 1, 0), ("e", 0, 1)]
    )
    assert_rows_equal(degrees.mean_degree(degrees_df), [(5, 1.4, 1.4)])


@pytest.mark.parametrize(
    ("edges", "median", "report_median"),
    [
        ("ab ac bc", 1.0, 0.0),
        ("ab bc", 1.0, 0.5),
        ("ab", 0.5, 0.0),
        ("ab ab", 1.0, 1.0),
        ("aa", 1.0, 1.0),
    ],
)
def test_medians_for_odd_and_even_node_and_edge_counts(
    spark, edges, median, report_median
):
    degrees_df = degrees.node_degrees(
        frame(spark, map(tuple, edges.split()), schemas.FRIENDSHIPS)
    )
    medians_df = degrees.degree_mean_median(degrees_df).select(
        "median_degree", "report_median"
    )
    assert_rows_equal(medians_df, [(median, report_median)] * 2)
