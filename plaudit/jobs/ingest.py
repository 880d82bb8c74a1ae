"""Ingest delivered files into typed tables and quarantine invalid lines with a rejection reason."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit import schemas
from plaudit.filesystem import require_paths_absent
from plaudit.functions.text import decode_base64, decode_utf8
from plaudit.functions.time import parse_review_time
from plaudit.operators.businesses import cast_business_columns
from plaudit.plans.workspace import materialize
from plaudit.sources import exports, word_lists
from plaudit.sources.lines import (
    create_single_split_session,
    read_lines,
    with_parsed_fields,
    drop_headers,
)
from plaudit.sources.sinks import write_table
from plaudit.sources.stored import AppendTable
from plaudit.streaming.runner import build_file_stream_reader, run_stream

_QUARANTINE_SCHEMA = "file_name string, status string, rejected_line string"


@dataclass(frozen=True)
class Feed:
    """The layout, target schema and validation for one type of input file.

    ``check`` takes parsed lines and returns them with the columns of ``typed_schema`` and a
    ``status``: the name of the first failed validation rule, or ``ok``.
    """

    layout: exports.ExportLayout
    typed_schema: str
    check: Callable[[DataFrame], DataFrame]


def _validation_status(layout: exports.ExportLayout, **error_conditions: str) -> Column:
    checks = {"field_count": f"n_fields != {len(layout.columns)}", **error_conditions}
    cases = " ".join(
        f"WHEN {condition} THEN '{error}'" for error, condition in checks.items()
    )
    return F.expr(f"CASE {cases} ELSE 'ok' END")


def _validate_reviews(lines: DataFrame) -> DataFrame:
    typed = lines.withColumns(
        {
            "text": decode_utf8(decode_base64("review_text")),
            "review_ts": parse_review_time(F.col("review_date")),
        }
    )
    status = _validation_status(
        exports.REVIEWS,
        no_id="review_id IS NULL",
        bad_text="review_text IS NOT NULL AND text IS NULL",
        bad_date="review_ts IS NULL",
    )
    return typed.withColumn("status", status)


def _validate_businesses(lines: DataFrame) -> DataFrame:
    status = _validation_status(
        exports.BUSINESSES, no_id="business_id IS NULL", bad_number="n_bad_values > 0"
    )
    return cast_business_columns(lines).withColumn("status", status)


def _validate_friendships(lines: DataFrame) -> DataFrame:
    status = _validation_status(
        exports.FRIENDSHIPS, missing_end="src IS NULL OR dst IS NULL"
    )
    return lines.withColumn("status", status)


REVIEW_FEED = Feed(
    exports.REVIEWS,
    "review_id string, user_id string, business_id string, text string, review_ts timestamp_ntz",
    _validate_reviews,
)
BUSINESS_FEED = Feed(
    exports.BUSINESSES,
    """business_id string, name string, address string, city string, state string,
       postal_code string, latitude double, longitude double, stars double, review_count bigint,
       categories string""",
    _validate_businesses,
)
FRIENDSHIP_FEED = Feed(exports.FRIENDSHIPS, schemas.FRIENDSHIPS, _validate_friendships)


def ingest_files(
    spark: SparkSession, feed: Feed, input_dir: str, output: str
) -> DataFrame:
    """Incrementally load the files in ``input_dir`` not yet ingested into ``output``.

    Valid rows go to the table ``output/accepted``, and all other non-empty lines go unchanged to
    ``output/quarantine``. Reruns are idempotent, even after an interruption. Returns all rows of
    both tables, each with its ``file_name`` and ``status``.
    """
    accepted = AppendTable(
        spark, f"{output}/accepted", f"file_name string, {feed.typed_schema}"
    )
    quarantine = AppendTable(spark, f"{output}/quarantine", _QUARANTINE_SCHEMA)

    def write_batch(batch: DataFrame, batch_label: str) -> None:
        data_lines = drop_headers(batch).where("line != ''")
        lines = feed.check(with_parsed_fields(data_lines, feed.layout)).persist()
        try:
            accepted.append(batch_label, lines.where("status = 'ok'"))
            rejected = lines.where("status != 'ok'").withColumnRenamed(
                "line", "rejected_line"
            )
            quarantine.append(batch_label, rejected)
        finally:
            lines.unpersist()

    line_stream = read_lines(
        build_file_stream_reader(create_single_split_session(spark)), input_dir
    )
    run_stream(line_stream, write_batch, f"{output}/checkpoint")

    valid_rows = accepted.read()
    with_status = valid_rows.selectExpr(
        "file_name", "'ok' AS status", *valid_rows.columns[1:]
    )
    return with_status.unionByName(quarantine.read(), allowMissingColumns=True)


def load_word_lists(
    spark: SparkSession, terms_path: str, stopwords_path: str, output: str
) -> tuple[DataFrame, DataFrame]:
    """Load manually maintained word lists into deduplicated tables and return both.

    Writes ``lexicon.parquet`` and ``stopwords.parquet`` to ``output`` for the ranking jobs.
    Non-empty lexicon lines missing a term or an integer score go to ``quarantine.parquet``.
    """
    require_paths_absent(spark, output)
    term_lines = materialize(word_lists.read_term_lines(spark, terms_path))
    rejected = term_lines.where("NOT is_valid").selectExpr(
        "position.path AS file_name",
        "if(term = '', 'no_term', 'bad_score') AS status",
        "line AS rejected_line",
    )
    write_table(rejected, f"{output}/quarantine.parquet")
    stopwords = word_lists.read_stopword_entries(spark, stopwords_path)
    return (
        write_table(
            word_lists.aggregate_term_lines(term_lines), f"{output}/lexicon.parquet"
        ),
        write_table(stopwords, f"{output}/stopwords.parquet"),
    )
