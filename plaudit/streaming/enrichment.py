"""Appending each arriving review once, scored and labelled with its business."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit import schemas
from plaudit.functions.time import partition_period
from plaudit.functions.values import row_digest
from plaudit.operators.reviews import decode_reviews
from plaudit.operators.sentiment import SentimentScorer
from plaudit.plans.skew import skew_join
from plaudit.plans.workspace import materialize
from plaudit.sources.stored import AppendTable
from plaudit.streaming.runner import run_stream

_SCHEMA = """review_id string, user_id string, business_id string, review_ts timestamp_ntz,
             name string, city string, sentiment bigint, digest binary"""
_UNDATED_PARTITION = -1


def append_enriched_reviews(
    raw_reviews: DataFrame,
    businesses: DataFrame,
    scorer: SentimentScorer,
    output: str,
    every: str | None = None,
) -> DataFrame:
    """Append each distinct review row to ``output/table``. Edits are distinct; copies are not.

    Reviews are scored where they are read, and only a digest stands for their text after that. A
    copy can come any time later, but it has its original's date, so only that period is searched.
    """
    table = AppendTable(raw_reviews.sparkSession, f"{output}/table", _SCHEMA, "period")
    names = businesses.select("business_id", "name", "city")

    def store(batch: DataFrame, label: str) -> None:
        keep = ["review_id", "user_id", "business_id", "review_ts", "digest"]
        scored = materialize(scorer.score(decode_reviews(batch), keep).distinct())
        period = F.coalesce(
            partition_period("review_ts"), F.lit(_UNDATED_PARTITION)
        ).alias("period")
        known = table.read(
            [row.period for row in scored.select(period).distinct().collect()]
        )
        # This way round, a small batch is broadcast and the stored digests are not shuffled.
        copies = known.select("digest").join(scored, "digest", "left_semi")
        new = skew_join(scored, names, "business_id", "left").join(
            copies, "digest", "left_anti"
        )
        table.append(label, new.select("*", period).hint("rebalance", "period"))

    digested = raw_reviews.withColumn("digest", row_digest(schemas.REVIEW_COLUMNS))
    run_stream(digested, store, f"{output}/checkpoint", every)
    return table.read().drop("digest")
