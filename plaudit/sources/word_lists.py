"""Readers for manually maintained word lists: headerless files with no trimming or quoting.

A lexicon file has a tab-separated term and score per line. A stop-word file has one word per line.
"""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit import schemas
from plaudit.functions.fields import plain_fields
from plaudit.functions.values import assert_valid_row, parse_term_score
from plaudit.sources.exports import is_parquet
from plaudit.sources.lines import read_lines


def _read_non_empty_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each non-empty ``line`` with a ``position`` that orders it across splits and files."""
    position_expr = (
        "struct(path, split_start, monotonically_increasing_id() AS number) AS position"
    )
    return (
        read_lines(spark.read, path)
        .where("line != ''")
        .selectExpr("line", position_expr)
    )


def read_term_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the non-empty lines of a lexicon file, adding ``term``, ``score`` and ``is_valid``."""
    fields = plain_fields("line", "\t")
    return (
        _read_non_empty_lines(spark, path)
        .withColumns(
            {"term": F.get(fields, 0), "score": parse_term_score(F.get(fields, 1))}
        )
        .withColumn("is_valid", F.expr("term != '' AND score IS NOT NULL"))
    )


def aggregate_term_lines(term_lines_df: DataFrame) -> DataFrame:
    """Aggregate the valid lexicon lines into one row per ``term``.

    ``score`` comes from the term's last line and ``total_score`` is the sum over its ``n_lines``
    lines. ``conflicting`` is true if those lines have different scores.
    """
    return (
        term_lines_df.where("is_valid")
        .groupBy("term")
        .agg(
            F.max_by("score", "position").alias("score"),
            F.sum("score").alias("total_score"),
            F.count("*").alias("n_lines"),
            F.expr("min(score) != max(score) AS conflicting"),
        )
    )


def read_stopword_entries(spark: SparkSession, path: str) -> DataFrame:
    """Read a stop-word file as one row per ``word``, with its occurrence count in ``n_lines``."""
    words_df = _read_non_empty_lines(spark, path).selectExpr("line AS word")
    return words_df.groupBy("word").agg(F.count("*").alias("n_lines"))


def read_lexicon(
    spark: SparkSession, path: str, repeated: Literal["fail", "last", "sum"] = "fail"
) -> DataFrame:
    """Read a lexicon as unique ``term`` values with their ``score``, skipping invalid lines.

    ``repeated`` controls how duplicate terms are handled: fail the job, keep the last score, or sum
    the scores. A Parquet lexicon is assumed to be deduplicated already.
    """
    if repeated not in ("fail", "last", "sum"):
        raise ValueError(f"unknown rule for repeated terms: {repeated!r}")
    if is_parquet(path):
        return spark.read.schema(schemas.LEXICON).parquet(path)
    entries_df = aggregate_term_lines(read_term_lines(spark, path))
    if repeated == "fail":
        is_duplicate = F.col("n_lines") > 1
        entries_df = entries_df.where(
            assert_valid_row(is_duplicate, "repeated lexicon term", "term")
        )
    score_col = "total_score" if repeated == "sum" else "score"
    return entries_df.select("term", F.col(score_col).alias("score"))


def read_stopwords(spark: SparkSession, path: str) -> DataFrame:
    """Read the distinct ``word`` values of a stop-word list."""
    if is_parquet(path):
        return spark.read.schema(schemas.STOPWORDS).parquet(path)
    return read_stopword_entries(spark, path).select("word")
