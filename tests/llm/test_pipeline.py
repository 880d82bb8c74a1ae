"""End-to-end pipeline tests with a case for each stage. The corpus and credential are synthetic."""

import corpus_pipeline
import pytest
from pyspark.sql import DataFrameWriter

from plaudit.plans.workspace import materialize
from tests.llm.samples import (
    BENCHMARK_SCHEMA,
    documents,
    replace_random_words,
    get_physical_plan,
    generate_text,
    count_python_workers_per_task,
)
from tests.support import assert_rows_equal, write_parquet

BENCHMARK_ITEM = generate_text("item", 30)
CLEAN_DOCS = [(i, generate_text(i, 80), "ka", f"source{i % 2}", 0) for i in range(60)]
EDGE_CASE_DOCS = [
    (None, generate_text("no id", 80)),
    (70, generate_text("long", 100_000), None, "source0"),
    CLEAN_DOCS[1],
]
BAD_DOCS_BY_STAGE = {
    "language_id": [(100, "αβγδ εζηθ " * 30), (101, None, "ka"), (102, "", "ka")],
    "near_duplicates": [
        (103, CLEAN_DOCS[0][1], "ka"),
        (104, replace_random_words(CLEAN_DOCS[0][1], 1, 1), "ka"),
    ],
    "decontamination": [(105, f"{generate_text('host', 60)} {BENCHMARK_ITEM}", "ka")],
}
DOC_WITH_SECRET = (
    106,
    f"{generate_text('leaky', 80)} password=madeup1234",
    "ka",
    "source1",
)


@pytest.fixture
def corpus(tmp_path):
    write_parquet(
        tmp_path / "benchmark.parquet", [(1, BENCHMARK_ITEM)], BENCHMARK_SCHEMA
    )
    return str(tmp_path)


def test_each_stage_removes_only_its_bad_documents(spark, corpus):
    docs = documents(
        spark,
        [
            *CLEAN_DOCS,
            *EDGE_CASE_DOCS,
            *sum(BAD_DOCS_BY_STAGE.values(), []),
            DOC_WITH_SECRET,
        ],
    )
    docs.write.parquet(f"{corpus}/documents.parquet")
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        filtered_df = materialize(stage(spark, docs, corpus))
        assert filtered_df.dtypes == docs.dtypes
        removed_ids = {row.doc_id for row in docs.collect()} - {
            row.doc_id for row in filtered_df.collect()
        }
        assert removed_ids == {row[0] for row in BAD_DOCS_BY_STAGE.get(name, ())}
        docs = filtered_df

    redacted_row = (106, DOC_WITH_SECRET[1].replace("password=madeup1234", "[SECRET]"))
    expected = [
        (*row[:2], len(row[1]))
        for row in (*CLEAN_DOCS, *EDGE_CASE_DOCS[:2], redacted_row)
    ]
    assert_rows_equal(docs.select("doc_id", "text", "n_chars"), expected)
    mixed_rows = mix_stage(spark, docs, corpus).collect()
    assert sorted(row["copy"] for row in mixed_rows if row.doc_id == 106) == [1, 2, 3]
    assert_rows_equal(corpus_pipeline.run(spark, corpus), mixed_rows)


def test_tasks_use_at_most_one_python_worker_and_small_arrow_batches(
    spark, corpus, monkeypatch
):
    docs = materialize(
        documents(
            spark, [*CLEAN_DOCS, *sum(BAD_DOCS_BY_STAGE.values(), []), DOC_WITH_SECRET]
        )
    )
    writes = []
    original_write = DataFrameWriter.parquet

    def recording_write(writer: DataFrameWriter, path: str) -> None:
        batch_bytes = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
        writes.append(
            (count_python_workers_per_task(get_physical_plan(writer._df)), batch_bytes)
        )
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", recording_write)
    for _, stage in corpus_pipeline.STAGES:
        # The caller writes stage output with its own Spark config, so the plan must not use Python.
        assert (
            count_python_workers_per_task(get_physical_plan(stage(spark, docs, corpus)))
            == 0
        )
    assert {write for write in writes if write[0]} == {(1, "4m")}


def test_pipeline_handles_empty_corpus(spark, corpus):
    documents(spark, []).write.parquet(f"{corpus}/documents.parquet")
    assert_rows_equal(corpus_pipeline.run(spark, corpus), [])
