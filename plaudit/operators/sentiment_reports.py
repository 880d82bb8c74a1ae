"""Sentiment reports on scored reviews, by business, location, category, rating and time.

Reviews are pre-aggregated to a few rows per business before any catalog join or window function,
so a business with a large share of the reviews does not skew those stages.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plaudit.functions.time import month_start
from plaudit.functions.values import parse_categories
from plaudit.operators.sentiment import top_sentiment
from plaudit.plans.histogram import median, with_running_counts
from plaudit.plans.ranking import top_k, top_k_per_group
from plaudit.plans.workspace import leaves_one_table, materialize, materialize_measured


def top_and_bottom_businesses(
    totals: DataFrame, businesses: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top and bottom ``k`` businesses by sentiment, with catalog names if available."""
    scores = totals.select("business_id", "sentiment")
    best = top_sentiment(scores, k).withColumn("side", F.lit("best"))
    worst = top_k(scores, k, ["sentiment", "business_id"], 0).withColumn(
        "side", F.lit("worst")
    )
    # Filter the catalog with a broadcast semi join first; a plain left join would shuffle it all.
    ranked = materialize(best.unionByName(worst))
    names = businesses.join(F.broadcast(ranked), "business_id", "left_semi")
    return ranked.join(names, "business_id", "left").select(
        "side", "rank", "business_id", "name", "city", "sentiment"
    )


def scorecard(scored: DataFrame, businesses: DataFrame) -> DataFrame:
    """Summarize review counts, sentiment and dates for every catalog business, reviewed or not."""
    aggregations = {
        "n_reviews": F.count("*"),
        "n_reviewers": F.count_distinct("user_id"),
        "n_positive": F.expr("count_if(sentiment > 0)"),
        "n_negative": F.expr("count_if(sentiment < 0)"),
        "sentiment": F.sum("sentiment"),
    }
    metrics = scored.groupBy("business_id").agg(
        *(agg.alias(name) for name, agg in aggregations.items()),
        F.avg("sentiment").alias("avg_sentiment"),
        F.min("review_ts").alias("first_review"),
        F.max("review_ts").alias("last_review"),
    )
    catalog = businesses.select("business_id", "name", "city")
    return catalog.join(metrics, "business_id", "left").fillna(0, list(aggregations))


def top_businesses_by_city(
    totals: DataFrame, businesses: DataFrame, k: int = 3
) -> DataFrame:
    """Return the top ``k`` businesses by sentiment for each state and city, ranked from 0."""
    joined = totals.join(
        businesses.select("business_id", "name", "state", "city"), "business_id"
    )
    ranked = top_k_per_group(
        joined, ["state", "city"], k, [F.desc("sentiment"), "business_id"], 0
    )
    return ranked.select(
        "state", "city", "rank", "business_id", "name", "n_reviews", "sentiment"
    )


def category_sentiment_by_year(scored: DataFrame, businesses: DataFrame) -> DataFrame:
    """Compute review count, reviewed business count and mean sentiment per category and year."""
    yearly_totals = (
        scored.where("year IS NOT NULL")
        .groupBy("business_id", "year")
        .agg(F.count("*").alias("n_reviews"), F.sum("sentiment").alias("sentiment"))
    )
    return (
        yearly_totals.join(
            businesses.select("business_id", "categories"), "business_id"
        )
        .withColumn("category", F.explode(parse_categories("categories")))
        .groupBy("category", "year")
        .agg(
            F.sum("n_reviews").alias("n_reviews"),
            F.count("*").alias("n_businesses"),
            F.expr("sum(sentiment) / sum(n_reviews) AS avg_sentiment"),
        )
    )


def sentiment_by_stars(scored: DataFrame, businesses: DataFrame) -> DataFrame:
    """Compute the mean, exact median and negative share of review sentiment per business rating."""
    min_sentiment = F.min("sentiment").over(Window.partitionBy("business_id"))
    histogram = (
        scored.groupBy("business_id", "sentiment")
        .count()
        .withColumn("counts_business", F.col("sentiment") == min_sentiment)
        .join(businesses.select("business_id", "stars"), "business_id")
        .groupBy("stars", "sentiment")
        .agg(
            F.sum("count").alias("count"),
            F.count_if("counts_business").alias("n_businesses"),
        )
    )
    return (
        with_running_counts(histogram, ["stars"], "sentiment", "count")
        .groupBy("stars")
        .agg(
            F.sum("n_businesses").alias("n_businesses"),
            F.sum("count").alias("n_reviews"),
            F.expr("sum(sentiment * count) / sum(count) AS avg_sentiment"),
            median("sentiment").alias("median_sentiment"),
            F.expr("sum(if(sentiment < 0, count, 0)) / sum(count) AS negative_share"),
        )
    )


def monthly_trend(scored: DataFrame, trailing_months: int = 12) -> DataFrame:
    """Compute monthly sentiment per business, with a running total and trailing mean per review."""
    monthly_totals = (
        scored.where("business_id IS NOT NULL AND review_ts IS NOT NULL")
        .groupBy("business_id", month_start(F.col("review_ts")).alias("month"))
        .agg(F.count("*").alias("n_reviews"), F.sum("sentiment").alias("sentiment"))
    )
    window = Window.partitionBy("business_id").orderBy(
        F.expr("year(month) * 12 + month(month)")
    )
    trailing = window.rangeBetween(1 - trailing_months, 0)
    return monthly_totals.withColumns(
        {
            "running_sentiment": F.sum("sentiment").over(window),
            "trailing_avg": F.sum("sentiment").over(trailing)
            / F.sum("n_reviews").over(trailing),
        }
    )


@leaves_one_table
def ranking_by_year_end(scored: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` businesses at the end of each year with reviews, with prior-year ranks.

    To avoid ranking any year in full, ``previous_rank`` is computed by counting the businesses
    that ranked higher the year before.
    """
    yearly_totals, metrics = materialize_measured(
        scored.where("business_id IS NOT NULL AND year IS NOT NULL")
        .groupBy("business_id", "year")
        .agg(F.sum("sentiment").alias("gain")),
        years=F.collect_set("year"),
    )
    cumulative = _year_end_totals(yearly_totals, sorted(metrics["years"]))
    top_ranked = materialize(
        top_k_per_group(
            cumulative, ["year"], k, [F.desc("sentiment"), "business_id"], first_rank=0
        )
    )
    # Safe to broadcast: there are at most k rows per calendar year.
    targets = F.broadcast(
        top_ranked.selectExpr(
            "year", "rank", "business_id AS leader", "before AS leader_before"
        )
    )
    ranked_higher = (
        "before > leader_before OR before = leader_before AND business_id < leader"
    )
    previous_ranks = (
        cumulative.join(targets.where("leader_before IS NOT NULL"), "year")
        .groupBy("year", "rank")
        .agg(F.expr(f"count_if({ranked_higher}) AS previous_rank"))
    )
    return top_ranked.join(previous_ranks, ["year", "rank"], "left").selectExpr(
        "year", "bigint(rank) AS rank", "business_id", "sentiment", "previous_rank"
    )


def _year_end_totals(yearly_totals: DataFrame, years: list[int]) -> DataFrame:
    """Compute cumulative sentiment per business and year, forward-filled from its first year.

    ``sentiment`` is the total at the end of the year and ``before`` is the total at its start.
    """
    window = Window.partitionBy("business_id").orderBy("year")
    intervals = yearly_totals.select(
        "business_id",
        F.col("year").alias("since"),
        F.lead("year").over(window).alias("until"),
        F.sum("gain").over(window).alias("sentiment"),
        F.sum("gain")
        .over(window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("earlier"),
    )
    return (
        intervals.withColumn("year", F.explode(F.lit(years).cast("array<int>")))
        .where("year >= since AND (until IS NULL OR year < until)")
        .selectExpr(
            "year",
            "business_id",
            "sentiment",
            "if(year = since, earlier, sentiment) AS before",
        )
    )


def rating_agreement(scored: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute the shares of positive, neutral and negative reviews for each reviewer rating."""
    polarity = """CASE WHEN sentiment > 0 THEN 'positive' WHEN sentiment < 0 THEN 'negative'
                       ELSE 'neutral' END AS polarity"""
    rating_total = F.sum("n_reviews").over(Window.partitionBy("rating"))
    return (
        scored.groupBy("review_id", F.expr(polarity))
        .count()
        .join(ratings.select("review_id", "rating"), "review_id")
        .groupBy("rating", "polarity")
        .agg(F.sum("count").alias("n_reviews"))
        .withColumn("share", F.col("n_reviews") / rating_total)
    )
