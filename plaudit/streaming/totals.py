"""Running aggregates, maintained by upserting each batch's changed keys into a stored table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.functions.time import month_start
from plaudit.graph.degrees import node_degrees
from plaudit.operators.reviews import decode_reviews
from plaudit.operators.sentiment import SentimentScorer, business_sentiment
from plaudit.sources.stored import BucketedTable, replaced, summed
from plaudit.streaming.runner import run_stream


def _materialize_aggregate(
    updates: DataFrame, keys: Sequence[str], output: str, every: str | None
) -> DataFrame:
    """Upsert a streaming aggregate into ``output/table`` and return the table's contents."""
    table = BucketedTable(
        updates.sparkSession, f"{output}/table", updates.schema.toDDL(), keys
    )

    def write_batch(batch: DataFrame, label: str) -> None:
        if label in table.labels():
            # Spark commits state as it computes the rows, so a retried batch must still be evaluated.
            batch.write.format("noop").mode("append").save()
        table.merge(label, batch, replaced)

    run_stream(updates, write_batch, f"{output}/checkpoint", every)
    return table.read()


def keep_business_sentiment(
    raw_reviews: DataFrame,
    scorer: SentimentScorer,
    output: str,
    every: str | None = None,
) -> DataFrame:
    """Maintain the review count and total sentiment for each business.

    Each batch is scored as a static DataFrame and added to the stored totals, so the word lists can
    be any size and can change size between runs.
    """
    reviews = decode_reviews(raw_reviews)
    schema = "business_id string, n_reviews bigint, sentiment bigint"
    table = BucketedTable(
        reviews.sparkSession, f"{output}/table", schema, ["business_id"]
    )

    def write_batch(batch: DataFrame, label: str) -> None:
        table.merge(label, business_sentiment(batch, scorer), summed)

    run_stream(
        reviews.select("business_id", "text"),
        write_batch,
        f"{output}/checkpoint",
        every,
    )
    return table.read()


def keep_monthly_counts(
    raw_reviews: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Maintain the review count, mean length and latest review timestamp for each month.

    Undated reviews are grouped under a null month.
    """
    monthly_stats = (
        decode_reviews(raw_reviews)
        .groupBy(month_start(F.col("review_ts")).alias("month"))
        .agg(
            F.count("*").alias("n_reviews"),
            F.expr("sum(coalesce(n_chars, 0)) / count(*) AS avg_chars"),
            F.max("review_ts").alias("last_review"),
        )
    )
    return _materialize_aggregate(monthly_stats, ["month"], output, every)


def keep_node_degrees(
    edges: DataFrame, output: str, every: str | None = None
) -> DataFrame:
    """Maintain the out-degree and in-degree of each node."""
    return _materialize_aggregate(node_degrees(edges), ["node"], output, every)
