"""Split deliveries into timely and late reviews, so closed periods can be corrected separately."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plaudit import schemas
from plaudit.filesystem import make_directory
from plaudit.functions.time import parse_review_time
from plaudit.plans.concurrency import run_concurrently
from plaudit.plans.skew import skew_join
from plaudit.plans.workspace import materialize, scratch_folder
from plaudit.sources import exports
from plaudit.sources.lines import filter_data_lines, deliveries, parse_records
from plaudit.sources.stored import AppendTable
from plaudit.streaming.runner import run_stream, read_parquet_stream

ROUTES = ("timely", "late", "undated")
ROUTED_SCHEMA = f"delivered_at timestamp_ntz, {schemas.REVIEWS}"

_LEDGER_SCHEMA = """delivered_at timestamp_ntz, cutoff timestamp_ntz, review_ts timestamp_ntz,
                    n_timely bigint, n_late bigint, n_undated bigint"""

_ROUTE_EXPR = """CASE WHEN review_ts IS NULL THEN 'undated' WHEN review_ts < cutoff THEN 'late'
                 ELSE 'timely' END"""


def route_reviews(
    lines: DataFrame, output: str, grace_days: int = 7, every: str | None = None
) -> DataFrame:
    """Route a stream of review lines to ``timely``, ``late`` and ``undated`` under ``output``.

    A review is late if it is older than its delivery's ``cutoff``, a watermark ``grace_days``
    before the latest review in all earlier deliveries. Deliveries must arrive oldest first, but a
    batch may contain several deliveries or part of one. An out-of-order delivery fails the job
    before any of its batch is written. Returns the cutoff and counts for each delivery.
    """
    spark = lines.sparkSession
    route_tables = {
        route: AppendTable(spark, f"{output}/{route}", ROUTED_SCHEMA)
        for route in ROUTES
    }
    ledger = _open_ledger(spark, output)

    def write_batch(batch: DataFrame, label: str) -> None:
        reviews = materialize(batch)
        if label not in ledger.labels():
            _validate_delivery_order(reviews, ledger.read())
        cutoffs = materialize(_compute_cutoffs(reviews, ledger.read(), grace_days))
        routed = skew_join(reviews, cutoffs, "delivered_at").withColumn(
            "route", F.expr(_ROUTE_EXPR)
        )
        ledger_entries = routed.groupBy("delivered_at", "cutoff").agg(
            F.max("review_ts").alias("review_ts"),
            *(F.expr(f"count_if(route = '{route}') AS n_{route}") for route in ROUTES),
        )
        append_tasks = [
            partial(table.append, label, routed.where(f"route = '{route}'"))
            for route, table in route_tables.items()
        ]
        run_concurrently(
            spark, [*append_tasks, partial(ledger.append, label, ledger_entries)]
        )

    reviews = parse_records(filter_data_lines(lines), exports.REVIEWS)
    timestamped_reviews = reviews.withColumn(
        "review_ts", parse_review_time(F.col("review_date"))
    )
    run_stream(timestamped_reviews, write_batch, f"{output}/checkpoint", every)
    return _summarize_ledger(ledger)


def _open_ledger(spark: SparkSession, output: str) -> AppendTable:
    return AppendTable(spark, f"{output}/deliveries", _LEDGER_SCHEMA)


def _summarize_ledger(ledger: AppendTable) -> DataFrame:
    totals = (F.sum(f"n_{route}").alias(f"n_{route}") for route in ROUTES)
    return ledger.read().groupBy("delivered_at", "cutoff").agg(*totals)


def _validate_delivery_order(reviews: DataFrame, ledger: DataFrame) -> None:
    max_delivered_at = ledger.agg(F.max("delivered_at")).scalar()
    out_of_order_row = reviews.where(F.col("delivered_at") < max_delivered_at).first()
    if out_of_order_row:
        raise ValueError(
            f"the delivery of {out_of_order_row.delivered_at} arrived after a later one"
        )


def _compute_cutoffs(
    reviews: DataFrame, ledger: DataFrame, grace_days: int
) -> DataFrame:
    """Compute the cutoff for each delivery.

    The unpartitioned window processes only one row per open delivery, plus a single row for all
    closed deliveries.
    """
    min_delivered_at = reviews.agg(F.min("delivered_at")).scalar()
    open_delivered_at = F.when(
        F.col("delivered_at") >= min_delivered_at, F.col("delivered_at")
    )
    history = ledger.select(open_delivered_at.alias("delivered_at"), "review_ts")
    review_times = history.union(reviews.select(*history.columns))
    preceding_window = Window.orderBy("delivered_at").rowsBetween(
        Window.unboundedPreceding, -1
    )
    cutoff = F.max("latest").over(preceding_window) - F.expr(
        f"INTERVAL {grace_days:d} DAYS"
    )
    latest_per_delivery = review_times.groupBy("delivered_at").agg(
        F.max("review_ts").alias("latest")
    )
    return latest_per_delivery.select("delivered_at", cutoff.alias("cutoff"))


def route_archive(archive: DataFrame, output: str, grace_days: int = 7) -> DataFrame:
    """Backfill ``route_reviews`` from a line archive into a new ``output``.

    A file stream orders files by modification time, which copying and coarse clock resolution make
    unreliable. Each delivery is therefore staged only after the previous one has been routed.
    """
    spark = archive.sparkSession
    staging_dir = scratch_folder(spark, "deliveries")
    make_directory(spark, staging_dir)
    lines = read_parquet_stream(spark, staging_dir, schemas.DELIVERED_LINES)
    for label, condition in deliveries(archive):
        archive.where(condition).write.parquet(f"{staging_dir}/{label}")
        route_reviews(lines, output, grace_days)
    return _summarize_ledger(_open_ledger(spark, output))
