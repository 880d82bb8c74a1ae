"""End-to-end tests for the corpus CLI commands. The web page and the credential are fake."""

import gzip
import os

import pytest

from plaudit.llm import cli, queries, warc
from plaudit.llm.secret_ledger import SecretLedger
from tests.llm.samples import documents, generate_text
from tests.support import assert_rows_equal, frame, settings

LEAKED_SECRET = "password=madeup1234"


def run(*args: object) -> None:
    cli.main([str(arg) for arg in args])


def test_incremental_scan_adds_only_new_blobs_and_reports_every_path(spark, tmp_path):
    def scan(name: str, revisions: list[tuple]):
        input_path = str(tmp_path / name)
        output_path = str(tmp_path / f"{name}-findings")
        frame(spark, revisions, "path string, revision int, text string").write.parquet(
            input_path
        )
        run(
            "secrets",
            input_path,
            output_path,
            "--ledger",
            tmp_path / "ledger",
            "--keys",
            "path",
            "revision",
        )
        return spark.read.parquet(output_path).drop("blob_id")

    history = [("a", 1, LEAKED_SECRET), ("a", 2, "removed")]
    finding = ("assign", 0, len(LEAKED_SECRET))
    assert_rows_equal(scan("first", history), [("a", 1, finding)])
    history += [("b", 3, LEAKED_SECRET), ("c", 3, "new")]
    assert_rows_equal(scan("second", history), [("a", 1, finding), ("b", 3, finding)])
    assert SecretLedger(spark, tmp_path / "ledger").entries().count() == 3


def test_configured_ledger_persists_across_runs(spark, tmp_path):
    documents(spark, [(1, LEAKED_SECRET), (2, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    with settings(spark, {queries.LEDGER_DIR_SETTING: str(tmp_path / "ledger")}):
        for _ in range(2):
            findings_df = queries.secret_findings(spark, str(tmp_path))
            assert_rows_equal(
                findings_df.select("doc_id", "n_assign"), [(1, 1), (2, 0)]
            )
        assert queries.get_configured_ledger(spark).entries().count() == 2
    assert queries.get_configured_ledger(spark).entries().isEmpty()


def test_derivatives_command_writes_text_and_metadata_archives(spark, tmp_path):
    http_response = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n<p>Hello <b>there"
    )
    warc_header = b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <a>\r\nContent-Length: %d\r\n\r\n"
    (tmp_path / "crawl.warc.gz").write_bytes(
        gzip.compress(warc_header % len(http_response) + http_response)
    )
    run("derivatives", tmp_path / "crawl.warc.gz", tmp_path / "out")

    (text_row,) = warc.read_archives(
        spark, tmp_path / "out" / "record_type=conversion"
    ).collect()
    assert b"WARC-Refers-To: <a>" in text_row.record and text_row.record.endswith(
        b"\r\n\r\nHello there"
    )
    assert warc.read_archives(spark, tmp_path / "out").count() == 2


def test_corpus_command_writes_output_and_never_overwrites(spark, tmp_path):
    texts = [generate_text(1, 80), generate_text(2, 80), generate_text(1, 80).upper()]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    run("similar", tmp_path, tmp_path / "out")
    with pytest.raises(FileExistsError):
        run("languages", tmp_path, tmp_path / "out")
    clusters_df = spark.read.parquet(str(tmp_path / "out")).select("doc_id", "class_id")
    assert_rows_equal(clusters_df, [(0, 0), (1, 1), (2, 0)])


def test_pseudonyms_command_requires_secret_key(spark, tmp_path):
    documents(spark, [(1, "jo@example.com")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    with pytest.raises(SystemExit, match="secret key"):
        run("pseudonyms", tmp_path, tmp_path / "out")
    with settings(spark, {queries.PSEUDONYM_KEY_SETTING: "made-up key"}):
        run("pseudonyms", tmp_path, tmp_path / "out")
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "out")).select("n_replaced"), [(1,)]
    )


def test_alignment_and_infilling_commands_write_full_output(spark, tmp_path):
    documents(spark, [(1, "the cat the")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    tokenizer_dir = os.environ["TOKENIZER_DIR"]
    tokenizer_args = (
        f"--byte-bpe={tokenizer_dir}/byte_bpe_50k.json",
        f"--piece-model={tokenizer_dir}/piece_bpe_32k.model",
    )
    run("alignment", tmp_path, tmp_path / "aligned", *tokenizer_args)
    assert (
        spark.read.parquet(f"{tmp_path}/aligned/documents").first().groups.count("|")
        == 3
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/aligned/link_counts").select("n"), [(1,), (2,)]
    )

    run("infilling", tmp_path, tmp_path / "examples", "--seed=2")
    example = spark.read.parquet(f"{tmp_path}/examples").first().example
    assert sorted(example) == sorted("<P><S><M>the cat the")


def test_help_describes_commands(capsys):
    with pytest.raises(SystemExit):
        run("--help")
    assert "agree to 85%" in " ".join(capsys.readouterr().out.split())
