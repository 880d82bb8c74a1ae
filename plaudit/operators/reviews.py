"""Review decoding and statistics on review volume, length and timing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plaudit.functions.text import decode_base64, decode_utf8, utf16_length
from plaudit.functions.time import utc_to_local, parse_review_time
from plaudit.functions.values import is_malformed, assert_valid_row
from plaudit.plans.histogram import value_at_position, with_running_counts
from plaudit.plans.ranking import top_k


def _passthrough_columns(raw: DataFrame) -> list[str]:
    return [name for name in raw.columns if name not in ("review_text", "review_date")]


def parse_review_dates(raw: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Parse review dates into ``review_ts`` and ``year`` (null if undated) and drop the text."""
    review_ts = parse_review_time(F.col("review_date"), time_zone).alias("review_ts")
    return raw.select(*_passthrough_columns(raw), review_ts).withColumn(
        "year", F.year("review_ts")
    )


def decode_reviews(
    raw: DataFrame, strict: bool = False, time_zone: str = "UTC"
) -> DataFrame:
    """Decode raw reviews into ``text``, three length columns, ``review_ts`` and ``year``.

    ``n_chars`` counts code points, ``n_utf16`` UTF-16 code units and ``n_bytes`` the bytes before
    malformed UTF-8 is replaced. Unparseable values produce nulls, or fail the job if ``strict`` is
    set.
    """
    text_bytes = F.col("data")
    parsed = raw.withColumns(
        {
            "data": decode_base64("review_text"),
            "review_ts": parse_review_time(F.col("review_date"), time_zone),
        }
    )
    if strict:
        bad_text = is_malformed(F.col("review_text"), text_bytes)
        bad_date = is_malformed(F.col("review_date"), F.col("review_ts"))
        parsed = parsed.where(
            assert_valid_row(bad_text, "undecodable text in review", "review_id")
            & assert_valid_row(bad_date, "malformed date in review", "review_id")
        )
    return parsed.withColumn("text", decode_utf8(text_bytes)).select(
        *_passthrough_columns(raw),
        "text",
        F.expr("bigint(length(text)) AS n_chars"),
        utf16_length("text").cast("long").alias("n_utf16"),
        F.expr("bigint(length(data)) AS n_bytes"),
        "review_ts",
        F.expr("year(review_ts) AS year"),
    )


def reviews_per_year(reviews: DataFrame) -> DataFrame:
    """Count reviews per year, with first and last timestamps. Undated rows have a null year."""
    return reviews.groupBy("year").agg(
        F.count("*").alias("n_reviews"),
        F.min("review_ts").alias("first_review"),
        F.max("review_ts").alias("last_review"),
    )


def reviews_per_local_year(reviews: DataFrame, time_zone: str) -> DataFrame:
    """Compute ``reviews_per_year`` in ``time_zone`` from UTC timestamps, excluding undated rows.

    The min and max are taken before conversion because local time repeats an hour when DST ends.
    """
    return (
        reviews.groupBy(
            F.year(utc_to_local(F.col("review_ts"), time_zone)).alias("year")
        )
        .agg(
            F.count("review_ts").alias("n_reviews"),
            utc_to_local(F.min("review_ts"), time_zone).alias("first_review"),
            utc_to_local(F.max("review_ts"), time_zone).alias("last_review"),
        )
        .where("n_reviews > 0")
    )


def review_time_range(reviews: DataFrame, twelve_hour: bool = False) -> DataFrame:
    """One row with the times of the first and the last review, as ``2013/07/01 14:30:00``.

    ``twelve_hour`` gives the statistics report's clock, which runs from 01 to 12 without AM or PM.
    """
    bounds = reviews.agg(
        F.min("review_ts").alias("first"), F.max("review_ts").alias("last")
    )
    return bounds.select(
        _format_timestamp("first", twelve_hour).alias("first_review"),
        _format_timestamp("last", twelve_hour).alias("last_review"),
    )


def _format_timestamp(ts_col: str, twelve_hour: bool) -> Column:
    # Avoid date_format: it uses the session time zone, which shifts times that fall in a DST gap.
    hour = (F.hour(ts_col) + 11) % 12 + 1 if twelve_hour else F.hour(ts_col)
    parts = (
        F.year(ts_col),
        F.month(ts_col),
        F.day(ts_col),
        hour,
        F.minute(ts_col),
        F.second(ts_col),
    )
    return F.when(
        F.isnotnull(ts_col), F.format_string("%04d/%02d/%02d %02d:%02d:%02d", *parts)
    )


def top_k_by_review_count(reviews: DataFrame, key: str, k: int) -> DataFrame:
    """Return the ``k`` values of ``key``, such as ``business_id``, with the most review rows."""
    counts = reviews.groupBy(key).agg(F.count("*").alias("n_reviews"))
    return top_k(counts, k, [F.desc("n_reviews"), key])


def reviews_per_user(reviews: DataFrame) -> DataFrame:
    """Return one row with the distinct user count and exact and truncated mean reviews per user.

    All null user ids count as a single user.
    """
    user_counts = reviews.groupBy("user_id").count()
    return user_counts.selectExpr(
        "count(*) AS n_users",
        "avg(count) AS mean_reviews",
        "sum(count) div nullif(count(*), 0) AS avg_reviews",
    )


def mean_review_length(reviews: DataFrame) -> DataFrame:
    """Return one row with the mean length in code points and, truncated, in UTF-16 code units.

    Null text counts as length 0.
    """
    return reviews.selectExpr(
        "avg(coalesce(n_chars, 0)) AS avg_chars",
        "sum(coalesce(n_utf16, 0)) div nullif(count(*), 0) AS avg_length",
    )


def _user_totals(reviews: DataFrame) -> DataFrame:
    return reviews.groupBy("user_id").agg(
        F.count("*").alias("n_reviews"),
        F.expr("coalesce(sum(n_chars), 0) AS n_chars"),
        F.expr("coalesce(sum(n_utf16), 0) AS n_utf16"),
        F.expr("coalesce(sum(n_bytes), 0) AS n_bytes"),
    )


def reviewer_profiles(reviews: DataFrame) -> DataFrame:
    """Compute each user's review count, truncated ``avg_bytes`` and exact ``avg_chars``."""
    return _user_totals(reviews).selectExpr(
        "user_id",
        "n_reviews",
        "n_bytes div n_reviews AS avg_bytes",
        "n_chars / n_reviews AS avg_chars",
    )


def review_summary(reviews: DataFrame) -> DataFrame:
    """Return one row of totals, means and the correlation of users' review counts and lengths.

    ``pearson`` is the standard coefficient, using mean length in code points. ``report_pcc`` is the
    statistics report's variant, using truncated mean length in bytes. It is centred on two integer
    means: ``avg_reviews`` per user and the ``avg_length`` of all reviews in UTF-16 code units.
    Undefined statistics are null.
    """
    user_stats = _user_totals(reviews).selectExpr(
        "*",
        "n_chars / n_reviews AS avg_chars",
        "CAST(n_reviews AS decimal(18)) AS x",
        "CAST(n_bytes div n_reviews AS decimal(18)) AS y",
    )
    # The means are known only after aggregation, so compute exact raw sums and centre them later.
    sums = user_stats.selectExpr(
        "count(*) AS n_users",
        "coalesce(sum(n_reviews), 0) AS n_rows",
        "sum(n_reviews) div nullif(count(*), 0) AS cx",
        "sum(n_utf16) div sum(n_reviews) AS cy",
        "sum(x) AS sx",
        "sum(y) AS sy",
        "sum(x * x) AS sxx",
        "sum(x * y) AS sxy",
        "sum(y * y) AS syy",
        """try_divide(covar_pop(n_reviews, avg_chars),
                      stddev_pop(n_reviews) * stddev_pop(avg_chars)) AS pearson""",
        "min(n_reviews) < max(n_reviews) AND min(avg_chars) < max(avg_chars) AS both_vary",
    )
    return sums.selectExpr(
        "n_rows AS n_reviews",
        "n_users",
        "cy AS avg_length",
        "cx AS avg_reviews",
        "if(both_vary, pearson, NULL) AS pearson",
        """try_divide(double(sxy - cx * sy - cy * (sx - cx * n_users)),
                      sqrt(double(sxx - cx * (2 * sx - cx * n_users))
                           * double(syy - cy * (2 * sy - cy * n_users)))) AS report_pcc""",
    )


def length_quantiles(
    reviews: DataFrame, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute percentiles of review length in code points per year, as columns such as ``p50``.

    Uses a length histogram, which is as compact and mergeable as a quantile sketch but exact.
    """
    histogram = reviews.groupBy(
        "year", F.expr("coalesce(n_chars, 0) AS length")
    ).count()
    percentiles = (
        value_at_position("length", f"(n_total * {percent:d} + 99) div 100").alias(
            f"p{percent}"
        )
        for percent in percents
    )
    cumulative = with_running_counts(histogram, ["year"], "length", "count")
    return cumulative.groupBy("year").agg(
        F.sum("count").alias("n_reviews"), *percentiles
    )


def cohort_retention(reviews: DataFrame) -> DataFrame:
    """Compute yearly retention for user cohorts defined by the year of their first review."""
    user_years = (
        reviews.where("user_id IS NOT NULL AND year IS NOT NULL")
        .groupBy("user_id", "year")
        .count()
        .withColumn("cohort_year", F.min("year").over(Window.partitionBy("user_id")))
    )
    # Every user is active in their cohort year, so the maximum yearly count is the cohort size.
    cohort_size = F.max("n_users").over(Window.partitionBy("cohort_year"))
    return (
        user_years.groupBy("cohort_year", "year")
        .agg(F.count("*").alias("n_users"), F.sum("count").alias("n_reviews"))
        .withColumn("retention", F.col("n_users") / cohort_size)
    )


def detect_review_bursts(
    reviews: DataFrame, min_reviews: int = 5, factor: int = 10, history_days: int = 28
) -> DataFrame:
    """Find days when a business's review count is at least ``factor`` times its trailing mean.

    Daily counts use distinct review ids, so duplicates do not cause false positives. The window
    runs over one pre-aggregated row per business and day.
    """
    daily_counts = (
        reviews.where("business_id IS NOT NULL AND review_ts IS NOT NULL")
        .groupBy("business_id", F.expr("date(review_ts) AS day"))
        .agg(
            F.count_distinct("review_id").alias("n_reviews"),
            F.count_distinct("user_id").alias("n_reviewers"),
        )
    )
    trailing_window = (
        Window.partitionBy("business_id")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-history_days, -1)
    )
    n_reviews = F.col("n_reviews")
    return daily_counts.withColumn(
        "n_before", F.coalesce(F.sum(n_reviews).over(trailing_window), F.lit(0))
    ).where(
        (n_reviews >= min_reviews)
        & (n_reviews * history_days >= F.col("n_before") * factor)
    )
