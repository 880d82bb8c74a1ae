"""Tests for corpus queries on sample data, checked against SQL, brute force and held-out labels."""

import hashlib
import itertools
import re
import zlib
from functools import partial, reduce

import duckdb
import pandas as pd
import pytest
from pyspark.sql import DataFrame

from plaudit.llm import queries, toxicity
from plaudit.llm.corpus import read_documents, read_table
from plaudit.plans.concurrency import run_concurrently
from tests.support import assert_rows_equal, frame


@pytest.fixture(scope="module")
def sample(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def docs(sample):
    return (
        pd.read_parquet(f"{sample}/documents.parquet").set_index("doc_id").sort_index()
    )


@pytest.fixture
def run(spark, sample, docs):
    def run_query(query) -> pd.DataFrame:
        result = (
            query(spark, sample).toArrow().to_pandas().set_index("doc_id").sort_index()
        )
        assert result.index.equals(docs.index)
        return result

    return run_query


def test_contamination_flags_only_documents_containing_a_benchmark_item(
    run, sample, docs
):
    def normalize(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.lower()))

    benchmark_items = pd.read_parquet(f"{sample}/benchmark.parquet").text.map(normalize)
    contains_item = docs.text.map(normalize).map(
        lambda text: any(item in text for item in benchmark_items)
    )
    assert contains_item.any() and run(
        queries.benchmark_contamination
    ).contaminated.equals(contains_item)


def test_base_rule_findings_match_reference_regex_search(run, docs):
    assignment_pattern = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 6),
        ("access", "(AKIA[A-Z0-9]+)", 20),
        ("hex", "([0-9a-f]+)", 24),
    ]

    def hash_findings(text: str) -> str:
        spans = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, pattern, min_length) in enumerate(rules)
            for match in re.finditer(pattern, text)
            if len(match[1]) >= min_length
        )
        return hashlib.sha256(",".join(span[2] for span in spans).encode()).hexdigest()

    result = run(queries.secret_findings)
    assert result.n_assign.any() and result.base_sha256.equals(
        docs.text.map(hash_findings)
    )


def test_replaces_all_pii_and_leaves_other_texts_unchanged(run, docs):
    pii_values = docs.text.str.findall(
        r"\d{16}|\d+\.\d+\.\d+\.\d+|\(\d+\) \d+-\d+|\S+@\S+"
    )
    result = run(queries.pseudonymized_documents)
    assert (result.n_replaced == pii_values.map(len)).all() and result.n_replaced.any()
    assert not any(
        value in text
        for text, doc_values in zip(result.text, pii_values)
        for value in doc_values
    )
    assert ((result.text == docs.text) == (result.n_replaced == 0)).all()


def test_toxicity_predictions_match_labels(run, sample):
    labels = pd.read_parquet(f"{sample}/labels.parquet").set_index("doc_id")
    assert (
        run(queries.toxicity_severity).toxic[labels.index] == labels.toxic
    ).mean() > 0.97


def test_detects_toxicity_in_held_out_documents_padded_with_clean_text(
    spark, data_root
):
    sample = data_root / "sf0.1"
    docs = read_documents(spark, sample)
    grades_df = read_table(spark, sample, "labels").selectExpr(
        "doc_id", "toxic AS grade"
    )
    labelled = pd.read_parquet(sample / "documents.parquet").merge(
        pd.read_parquet(sample / "labels.parquet")
    )

    def predict_held_out_fold(fold: int):
        held_out = labelled[labelled.doc_id % 4 == fold]
        words = " ".join(
            held_out.text[(held_out.toxic == 0) & (held_out.quality == 1)]
        ).split()
        clean_texts = [
            " ".join(words[end - 20_000 : end])
            for end in range(20_000, len(words), 20_000)
        ]
        padded_texts = map(
            " ".join,
            zip(held_out.text[held_out.toxic == 1], itertools.cycle(clean_texts)),
        )
        rows = [
            (("clean", "toxic")[toxic], text)
            for toxic, text in zip(held_out.toxic, held_out.text)
        ]
        rows += [
            *(("long clean", text) for text in clean_texts),
            *(("long toxic", text) for text in padded_texts),
        ]
        model = toxicity.fit_severity(docs, grades_df.where(f"doc_id % 4 != {fold}"))
        return toxicity.predict_severity(
            frame(spark, rows, "doc_id string, text string"), model
        )

    fold_predictions = run_concurrently(
        spark, [partial(predict_held_out_fold, fold) for fold in range(4)]
    )
    flag_rates = dict(
        reduce(DataFrame.union, fold_predictions)
        .groupBy("doc_id")
        .avg("grade")
        .collect()
    )
    assert flag_rates["toxic"] > 0.9 and flag_rates["clean"] < 0.01
    assert flag_rates["long toxic"] > 0.9 and flag_rates["long clean"] < 0.01


def test_each_source_is_within_tolerance_of_its_target(run, docs):
    result = run(queries.source_mix)
    assert result["size"].equals(docs.text.str.count(r"[^\x20\x09-\x0D]+"))
    source_stats = result.groupby("source").agg(
        {"taken": "sum", "target": "max", "size": "max"}
    )
    assert source_stats.target.sum() == pytest.approx(result["size"].sum())
    assert (
        (source_stats.taken - source_stats.target).abs() <= source_stats["size"] / 2
    ).all()


def test_rendered_conversations_preserve_turn_order(spark, sample):
    turns = pd.read_parquet(f"{sample}/conversations.parquet").sort_values("turn")
    rendered_turns = "<|im_start|>" + turns.role + "\n" + turns.text + "<|im_end|>\n"
    conversations = rendered_turns.groupby(turns.conv_id).sum().drop_duplicates()
    non_prefix_conversations = conversations[
        [conversations.str.startswith(text).sum() == 1 for text in conversations]
    ]
    rendered_df = queries.rendered_conversations(spark, sample)
    assert_rows_equal(
        rendered_df.select("conv_id", "text"), non_prefix_conversations.items()
    )


def test_near_duplicates_match_reference_sql(spark, sample):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample}/documents.parquet").create_view("documents")
        expected = connection.sql(queries.NEAR_DUPLICATES_SQL).fetchall()
    assert_rows_equal(queries.near_duplicates(spark, sample), expected)


def test_identifies_language_of_held_out_documents(run, docs):
    result = run(queries.document_languages)
    assert result.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in docs.index
    ]
    assert (result.lang_pred == docs.lang)[result.held_out].mean() > 0.98
    assert result.score.between(0, 1).all() and result.rejected.mean() < 0.01
