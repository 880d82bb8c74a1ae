"""Incrementally update stored tables by merging deliveries into them, oldest first.

Each job seeds the table at ``path`` from a full export, then merges the deliveries (input batches)
from a line archive. Each delivery is committed atomically under a label derived from its arrival
time, so a restart resumes at the first unapplied delivery and replays are idempotent.

A merge rewrites the buckets that contain the delivery's keys. This skips most of the table only
when the delivery has fewer keys than the table has buckets. A larger delivery costs one full table
rewrite, in which only rows with a delivered key are shuffled. Deliveries merged as a backlog share
that rewrite: the first merge isolates the rows matched by any of them, and later merges rewrite
only those rows. A backlog already pending at seed time needs no full rewrite, because the initial
load isolates those rows.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit import schemas
from plaudit.functions.time import parse_review_time
from plaudit.functions.values import row_digest
from plaudit.operators.reviews import decode_reviews
from plaudit.operators.sentiment import (
    SentimentScorer,
    business_sentiment,
    aggregate_business_sentiment,
)
from plaudit.plans.ranking import top_k_per_group
from plaudit.plans.sizing import repartition_small_scan
from plaudit.plans.workspace import (
    drop_materialized,
    materialize_partitioned,
    short_lived_tables,
)
from plaudit.sources import exports
from plaudit.sources.lines import Delivery, filter_data_lines, deliveries, parse_records
from plaudit.sources.stored import BucketedTable, CombineFn, summed

_SEED = "seed"
_DELIVERIES_PER_PASS = 32

_MAX_WRITERS_CONFIG_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_WRITERS_PER_TASK = 16


def _iter_pending_deliveries(
    table: BucketedTable,
    archive: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
) -> Iterator[tuple[DataFrame, list[Delivery]]]:
    """Yield ``(staged rows, deliveries)`` for each group of unapplied deliveries, oldest first.

    ``transform`` converts lines to rows and must preserve ``delivered_at``. It runs on many
    deliveries at once, so that a backlog is parsed in few passes.
    """
    applied = set(table.labels())
    backlog = (
        delivery for delivery in deliveries(archive) if delivery.label not in applied
    )
    while pending := list(islice(backlog, _DELIVERIES_PER_PASS)):
        transformed = transform(
            filter_data_lines(archive).where(_build_delivery_predicate(pending))
        )
        staged = materialize_partitioned(transformed, "delivered_at")
        yield staged, pending
        drop_materialized(staged)


def _build_delivery_predicate(pending: Sequence[Delivery]) -> str:
    return " OR ".join(delivery.condition for delivery in pending)


@contextmanager
def _concurrent_output_writers(spark: SparkSession) -> Iterator[None]:
    """Let each task write its few partitions concurrently, to avoid buffering and sorting rows."""
    is_unset = spark.conf.get(_MAX_WRITERS_CONFIG_KEY, None) is None
    if is_unset:
        spark.conf.set(_MAX_WRITERS_CONFIG_KEY, _MAX_WRITERS_PER_TASK)
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(_MAX_WRITERS_CONFIG_KEY)


def _merge_backlog(
    table: BucketedTable,
    seed: DataFrame,
    staged: DataFrame,
    pending: Sequence[Delivery],
    combine: CombineFn,
) -> None:
    """Merge pending deliveries one at a time, loading ``seed`` first if not yet applied.

    A backlog with too many keys to broadcast is recursively split in half.
    """
    with short_lived_tables(), _concurrent_output_writers(staged.sparkSession):
        backlog = table.backlog_of(staged.where(_build_delivery_predicate(pending)))
        if backlog or len(pending) == 1:
            table.merge(_SEED, seed, combine, aggregated=False, backlog=backlog)
            for label, condition in pending:
                table.merge(label, staged.where(condition), combine, backlog=backlog)
        else:
            midpoint = len(pending) // 2
            _merge_backlog(table, seed, staged, pending[:midpoint], combine)
            _merge_backlog(table, seed, staged, pending[midpoint:], combine)


def last_business_records(lines: DataFrame) -> DataFrame:
    """Return the last record per delivery and business, ordered by file name and line number."""
    records = parse_records(lines, exports.BUSINESSES).where("business_id IS NOT NULL")
    sort_order = [F.desc("file_name"), F.desc("line_no")]
    return top_k_per_group(records, ["delivered_at", "business_id"], 1, sort_order)


def upsert_catalog(businesses: DataFrame, archive: DataFrame, path: str) -> DataFrame:
    """Upsert the latest delivered record for each business and return the raw catalog.

    ``change`` is relative to the seed: ``inserted``, ``updated`` or ``unchanged``. ``delivered_at``
    comes from the latest delivered record, and is null if there is none.
    """
    table = BucketedTable(
        businesses.sparkSession,
        path,
        f"{schemas.BUSINESSES}, change string, delivered_at timestamp_ntz, seed_digest binary",
        keys=["business_id"],
    )
    digest = row_digest(schemas.BUSINESS_COLUMNS).alias("seed_digest")
    table.merge(
        _SEED, businesses.select(*schemas.BUSINESS_COLUMNS, digest), _get_latest_records
    )
    for staged, pending in _iter_pending_deliveries(
        table, archive, last_business_records
    ):
        for label, condition in pending:
            table.merge(label, staged.where(condition), _get_latest_records)
    return table.read().drop("seed_digest")


def _get_latest_records(rows: DataFrame, keys: list[str]) -> DataFrame:
    value_columns = (name for name in schemas.BUSINESS_COLUMNS if name not in keys)
    latest_record = F.max(F.struct("delivered_at", *value_columns)).alias("last")
    change_type = (
        F.when(F.isnull("seed_digest"), "inserted")
        .when(F.col("seed_digest") == row_digest(schemas.BUSINESS_COLUMNS), "unchanged")
        .otherwise("updated")
    )
    merged = rows.groupBy(*keys).agg(
        latest_record, F.max("seed_digest").alias("seed_digest")
    )
    return merged.select(*keys, "last.*", "seed_digest").withColumn(
        "change", change_type
    )


def latest_versions(
    versions: DataFrame, keys: Sequence[str] = ("review_id",)
) -> DataFrame:
    """Deduplicate raw review rows on ``keys``, keeping the row with the latest timestamp.

    Rows without a timestamp rank lowest and ties go to the greatest raw values, so the result does
    not depend on arrival order.
    """
    sort_columns = ("time", "review_text", "user_id", "business_id", "review_date")
    timestamped = versions.withColumn("time", parse_review_time(F.col("review_date")))
    return top_k_per_group(
        timestamped, keys, 1, [F.desc(name) for name in sort_columns]
    ).drop("time", "rank")


def _get_latest_review_records(lines: DataFrame) -> DataFrame:
    records = parse_records(lines, exports.REVIEWS).where("review_id IS NOT NULL")
    return latest_versions(records, ["delivered_at", "review_id"])


def upsert_review_archive(
    reviews: DataFrame, archive: DataFrame, path: str
) -> DataFrame:
    """Upsert and return the latest raw version of each review, ignoring late older versions."""
    table = BucketedTable(
        reviews.sparkSession, path, schemas.REVIEWS, keys=["review_id"]
    )
    for staged, pending in _iter_pending_deliveries(
        table, archive, _get_latest_review_records
    ):
        _merge_backlog(table, reviews, staged, pending, latest_versions)
    # The seed must still be written if there were no deliveries.
    table.merge(_SEED, reviews, latest_versions, aggregated=False)
    return table.read()


def merge_sentiment_totals(
    reviews: DataFrame, archive: DataFrame, scorer: SentimentScorer, path: str
) -> DataFrame:
    """Update and return business sentiment totals, with the ``sentiment_change`` since the seed.

    Each merge scores only the delivered text. Duplicates and edits count as additional reviews.
    """
    table = BucketedTable(
        reviews.sparkSession,
        path,
        "business_id string, n_reviews bigint, sentiment bigint, sentiment_change bigint",
        keys=["business_id"],
    )
    if _SEED not in table.labels():
        seed = business_sentiment(
            decode_reviews(repartition_small_scan(reviews)), scorer
        )
        table.merge(_SEED, seed.selectExpr("*", "0L AS sentiment_change"), summed)

    def compute_deltas(lines: DataFrame) -> DataFrame:
        decoded = decode_reviews(parse_records(lines, exports.REVIEWS))
        keys = ["delivered_at", "business_id"]
        totals = aggregate_business_sentiment(scorer.score(decoded, keys), keys)
        return totals.selectExpr("*", "sentiment AS sentiment_change")

    for deltas, pending in _iter_pending_deliveries(table, archive, compute_deltas):
        for label, condition in pending:
            table.merge(label, deltas.where(condition).drop("delivered_at"), summed)
    return table.read()


def _deduplicate_edges(lines: DataFrame) -> DataFrame:
    edges = parse_records(lines, exports.FRIENDSHIPS).select(
        "src", "dst", "delivered_at"
    )
    return edges.dropna().distinct()


def merge_friendships(
    friendships: DataFrame, archive: DataFrame, path: str
) -> DataFrame:
    """Merge and return distinct directed edges, with the first delivery time as ``added_at``.

    ``added_at`` is null for edges in the seed.
    """
    key_columns = schemas.FRIENDSHIP_COLUMNS
    schema = f"{schemas.FRIENDSHIPS}, added_at timestamp_ntz"
    table = BucketedTable(friendships.sparkSession, path, schema, keys=key_columns)
    keep_earliest = partial(top_k_per_group, k=1, order=[F.asc_nulls_first("added_at")])
    seed_edges = friendships.select(*key_columns).dropna()
    for staged, pending in _iter_pending_deliveries(table, archive, _deduplicate_edges):
        delivered_edges = staged.withColumn("added_at", F.col("delivered_at"))
        _merge_backlog(table, seed_edges, delivered_edges, pending, keep_earliest)
    # The seed must still be written if there were no deliveries.
    table.merge(_SEED, seed_edges, keep_earliest, aggregated=False)
    return table.read()
