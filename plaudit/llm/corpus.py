"""Helpers for reading corpus tables and joining narrow result tables back to their documents."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.llm.bloom import might_contain
from plaudit.plans.sizing import repartition_small_scan

_STAGE_SPARK_CONF = {
    # Each step writes its result to a table, so its shuffle files are never read again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``NAME.parquet`` from a corpus directory."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning small scans for expensive per-row processing."""
    return repartition_small_scan(read_table(spark, data_dir, "documents"))


def whole_text(column: str = "text") -> Column:
    """Return a text column as valid UTF-8, replacing nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def text_hash() -> Column:
    """Return a hash of the text that distinguishes rows with a duplicate or null ``doc_id``."""
    return F.xxhash64("text").alias("text_hash")


def document_join_condition(docs: DataFrame, doc_keys: DataFrame) -> Column:
    """Return the join condition for a materialized table keyed by ``doc_id`` and ``text_hash``."""
    text_matches = F.xxhash64(docs["text"]) == doc_keys["text_hash"]
    return docs["doc_id"].eqNullSafe(doc_keys["doc_id"]) & text_matches


def might_match_document(docs: DataFrame, doc_keys: DataFrame) -> Column:
    """Return a Bloom filter predicate for ``document_join_condition``.

    It is false for most non-matching documents, so their text does not need to be shuffled.
    """
    key_hash = F.xxhash64(docs["doc_id"], F.xxhash64(docs["text"]))
    return might_contain(key_hash, doc_keys.select(F.xxhash64("doc_id", "text_hash")))


def anti_join_documents(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Return the documents not in ``doc_keys``. Only Bloom filter matches are shuffled."""
    is_candidate = might_match_document(docs, doc_keys)
    false_positives = docs.where(is_candidate).join(
        doc_keys, document_join_condition(docs, doc_keys), "left_anti"
    )
    return docs.where(~is_candidate).union(false_positives)


@contextmanager
def frugal_steps(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup on job completion and use small Arrow batches."""
    previous_conf = {key: spark.conf.get(key, None) for key in _STAGE_SPARK_CONF}
    for key, value in _STAGE_SPARK_CONF.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
