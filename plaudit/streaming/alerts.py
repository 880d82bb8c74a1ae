"""Alerts for weeks in which most of a business's reviews are negative."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plaudit.operators.reviews import decode_reviews
from plaudit.operators.sentiment import SentimentScorer
from plaudit.plans.workspace import materialize
from plaudit.sources.stored import (
    BucketedTable,
    repartition_by_row_count,
    filter_by_hashes,
    replaced,
    summed,
)
from plaudit.streaming.runner import run_stream


def keep_negative_alerts(
    raw_reviews: DataFrame,
    scorer: SentimentScorer,
    output: str,
    window_days: int = 7,
    min_negative: int = 3,
    every: str | None = None,
) -> DataFrame:
    """Maintain sliding-window negative review alerts in ``output/table``.

    A window raises an alert if it has at least ``min_negative`` negative reviews and more than half
    of its reviews are negative. A new window starts every midnight.

    Each batch adds its daily counts to ``output/days``, where the rows for a day sum to that day's
    totals. Only a negative review can raise an alert, but any review can update or retract one.
    Each batch therefore recomputes the windows of its negative reviews and of the existing alerts,
    reading only the buckets that contain its businesses.
    """

    def open_table(date_col: str, name: str) -> BucketedTable:
        schema = (
            f"business_id string, {date_col} date, n_reviews bigint, n_negative bigint"
        )
        keys = ["business_id", date_col]
        return BucketedTable(
            raw_reviews.sparkSession, f"{output}/{name}", schema, keys, keys[:1]
        )

    daily_table = open_table("day", "days")
    alerts_table = open_table("window_start", "table")
    reach = window_days - 1

    def write_batch(batch: DataFrame, label: str) -> None:
        batch_counts = materialize(
            scorer.score(batch, ["business_id", "day"])
            .groupBy("business_id", "day")
            .agg(
                F.count("*").alias("n_reviews"),
                F.expr("count_if(sentiment < 0) AS n_negative"),
            )
        )
        counts = daily_table.read_buckets_of(batch_counts)
        if label not in daily_table.labels():
            counts = counts.unionByName(batch_counts)
            daily_table.merge(label, batch_counts, summed, additive=True)
        negative_days = batch_counts.where("n_negative > 0").select(
            "business_id", "day"
        )
        existing_alerts = alerts_table.read_buckets_of(batch_counts).select(
            "business_id", "window_start"
        )
        marked = materialize(negative_days.union(existing_alerts))
        windows = _recount(
            _filter_nearby_counts(counts, marked, reach), marked, reach, min_negative
        )
        alerts_table.merge(label, windows, _filter_negative_windows)

    reviews = (
        decode_reviews(raw_reviews)
        .selectExpr("business_id", "date(review_ts) AS day", "text")
        .where("business_id IS NOT NULL AND day IS NOT NULL")
    )
    run_stream(reviews, write_batch, f"{output}/checkpoint", every)
    return alerts_table.read()


def _filter_negative_windows(windows: DataFrame, keys: list[str]) -> DataFrame:
    return replaced(windows, keys).where("2 * n_negative > n_reviews")


def _filter_nearby_counts(
    counts: DataFrame, marked: DataFrame, reach: int
) -> DataFrame:
    """Return a superset of the counts within ``reach`` days of a day in ``marked``.

    This pre-filter avoids shuffling unrelated counts. Days are matched by periods four windows
    long, so the range around a marked day overlaps one or two periods.
    """

    def hash_period(offset_days: int) -> Column:
        return F.xxhash64(
            "business_id",
            F.floor((F.unix_date("day") + offset_days) / (4 * (reach + 1))),
        )

    period_hashes = marked.select(
        F.explode(F.array(hash_period(-reach), hash_period(reach)))
    )
    return filter_by_hashes(counts, hash_period(0), period_hashes)


def _recount(
    stored: DataFrame, marked: DataFrame, reach: int, min_negative: int
) -> DataFrame:
    """Recompute totals for windows with a marked day and at least ``min_negative`` negative reviews.

    Counts only increase, so a window below the minimum has never had an alert to retract. A day is
    exploded into its windows only if the surrounding days could make one of them qualify. Each
    business has few stored rows per day regardless of its review volume, and the number of tasks
    scales with the row count.
    """
    business_window = Window.partitionBy("business_id").orderBy(F.unix_date("day"))
    nearby_days = business_window.rangeBetween(-reach, reach)
    has_min_negative = F.sum("n_negative").over(nearby_days) >= min_negative
    markers = marked.selectExpr("business_id", "day", "true AS is_touched")
    return (
        repartition_by_row_count(
            stored.unionByName(markers, allowMissingColumns=True), "business_id"
        )
        .withColumn(
            "could_qualify", F.max("is_touched").over(nearby_days) & has_min_negative
        )
        .where("could_qualify")
        .withColumn("window_start", F.expr(f"explode(sequence(day - {reach}, day))"))
        .groupBy("business_id", "window_start")
        .agg(
            F.sum("n_reviews").alias("n_reviews"),
            F.sum("n_negative").alias("n_negative"),
            F.max("is_touched").alias("is_touched"),
        )
        .where(f"is_touched AND n_negative >= {min_negative:d}")
    )
