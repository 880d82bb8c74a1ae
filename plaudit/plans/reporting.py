"""Helpers for collecting small report results and building DataFrames from driver-side rows."""

import json
from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from plaudit.plans.concurrency import run_concurrently


def collect_concurrently(
    spark: SparkSession, summaries: Mapping[str, DataFrame]
) -> dict[str, list[Row]]:
    """Collect several DataFrames of bounded size, running their Spark jobs concurrently."""
    results = run_concurrently(
        spark, [summary_df.collect for summary_df in summaries.values()]
    )
    return dict(zip(summaries, results, strict=True))


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Build a small DataFrame without starting Python workers, unlike ``createDataFrame``."""
    rows_json = json.dumps(list(rows), default=datetime.isoformat)
    parsed_rows = F.from_json(F.lit(rows_json), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(parsed_rows))
