"""Build a training data mix from raw documents.

The stages are language filtering, near-duplicate removal, benchmark decontamination, secret
redaction and weighted source mixing.

Each stage takes ``(spark, docs, sf_dir)``, processes the full output of the previous stage, and is
written as Parquet before the next one starts. Every stage passes extra columns through, allows
nulls in any column, processes texts without truncation, and returns empty output for empty input.
With ``spark.plaudit.ledger.dir`` set, later runs scan only new texts for secrets.

Each stage runs its Python work eagerly, so writing its output needs no Python worker.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.llm import decontamination, language, minhash, mixing
from plaudit.llm.corpus import read_documents, read_table
from plaudit.llm.queries import SOURCE_WEIGHTS, get_configured_ledger
from plaudit.plans.workspace import drop_materialized, leaves_one_table
from plaudit.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that match no corpus language, including null texts and texts without letters.

    Language models are fitted on rows with a non-null ``lang``. Unlabeled rows are classified by
    their text like any other row. Duplicate rows each count toward the models and are kept or
    dropped together. Ties between languages are broken by name.
    """
    return language.keep_known_languages(docs, language.fit_languages(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at 80% shingle similarity, keeping the smallest id in each cluster.

    The threshold is inclusive, null ids sort last, and duplicate rows are reduced to one. Null,
    empty and blank texts never match anything and are all kept.
    """
    return minhash.drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of any benchmark item in ``sf_dir``.

    The threshold is inclusive, and the overlap can be anywhere in a text of any length. Null and
    empty texts are kept, and duplicate rows are kept or dropped together.
    """
    return decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars`` from the redacted text.

    No rows are dropped. Overlapping secrets share one placeholder and null texts stay null.
    Duplicate texts are scanned once, and every copy is redacted.
    """
    redacted_df = get_configured_ledger(spark).redact(docs)
    return redacted_df.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, using the input word count as the budget.

    ``copy`` numbers the repeats of a document. Null is treated as a regular source, and texts
    without words are never sampled. Long texts are never truncated. Duplicate rows tie in the
    sampling order and are selected together.
    """
    return mixing.mix(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a corpus directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        previous_docs = docs
        docs = leaves_one_table(stage)(spark, docs, sf_dir)
        drop_materialized(previous_docs)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the mix")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.corpus).write.parquet(
        arguments.output
    )
