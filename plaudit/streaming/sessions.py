"""Sessionize streaming reviews by user.

An arbitrarily late review can extend a session or merge two. Without a watermark, Spark's streaming
session windows only support complete mode, which re-emits every session after each batch. Instead,
the sessions table serves as the state, and each batch merges its reviews into its users' buckets.

Reviews are pre-aggregated to at most one row per user and time slot, regardless of how many a user
writes. Each slot is as long as the session gap.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plaudit.functions.time import to_epoch_seconds
from plaudit.operators.reviews import parse_review_dates
from plaudit.sources.stored import BucketedTable
from plaudit.streaming.runner import run_stream

_SCHEMA = "user_id string, session_start timestamp_ntz, session_end timestamp_ntz, n_reviews bigint"


def keep_sessions(
    raw_reviews: DataFrame,
    output: str,
    gap_seconds: int = 1800,
    every: str | None = None,
) -> DataFrame:
    """Maintain user sessions in ``output/table``. A gap over ``gap_seconds`` starts a new one."""
    table = BucketedTable(
        raw_reviews.sparkSession, f"{output}/table", _SCHEMA, ["user_id"]
    )

    def write_batch(batch: DataFrame, label: str) -> None:
        table.merge(
            label,
            _build_partial_sessions(batch, gap_seconds),
            partial(_merge_sessions, gap_seconds),
        )

    reviews = parse_review_dates(raw_reviews).select("user_id", "review_ts").dropna()
    run_stream(reviews, write_batch, f"{output}/checkpoint", every)
    return table.read()


def _build_partial_sessions(reviews: DataFrame, gap_seconds: int) -> DataFrame:
    """Aggregate reviews by user and ``gap_seconds`` slot. Each group always shares one session."""
    slot = F.floor(to_epoch_seconds(F.col("review_ts")) / gap_seconds).alias("slot")
    return (
        reviews.groupBy("user_id", slot)
        .agg(
            F.min("review_ts").alias("session_start"),
            F.max("review_ts").alias("session_end"),
            F.count("*").alias("n_reviews"),
        )
        .drop("slot")
    )


def _merge_sessions(gap_seconds: int, parts: DataFrame, user: list[str]) -> DataFrame:
    user_window = Window.partitionBy(*user).orderBy("session_start")
    previous_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    idle_seconds = to_epoch_seconds(F.col("session_start")) - to_epoch_seconds(
        previous_end
    )
    return (
        parts.withColumn("opens", idle_seconds > gap_seconds)
        .withColumn("number", F.count_if("opens").over(user_window))
        .groupBy(*user, "number")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("n_reviews").alias("n_reviews"),
        )
    )
