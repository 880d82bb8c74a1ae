"""Run a corpus operator on an input path and write the result to a new output folder."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from plaudit.filesystem import require_paths_absent
from plaudit.llm import alignment, frames, queries, warc
from plaudit.llm.corpus import frugal_steps, read_documents
from plaudit.llm.infilling import InfillingConfig
from plaudit.llm.secret_ledger import SecretLedger
from plaudit.llm.tokenizer_pair import TokenizerPair
from plaudit.plans.workspace import materialize
from plaudit.session import build_session
from plaudit.sources.sinks import write_table

_CORPUS_QUERIES = {
    "contamination": queries.benchmark_contamination,
    "similar": queries.similar_documents,
    "toxicity": queries.toxicity_severity,
    "mix": queries.source_mix,
    "conversations": queries.rendered_conversations,
    "near-duplicates": queries.near_duplicates,
    "languages": queries.document_languages,
    "quality": queries.document_quality,
}


def _handle_secrets(spark: SparkSession, args: argparse.Namespace) -> None:
    """List every secret in a table of file versions. Subsequent runs scan incrementally."""
    scanned = SecretLedger(spark, args.ledger).scan(
        spark.read.parquet(args.input), args.keys
    )
    findings = scanned.selectExpr("* EXCEPT (findings)", "explode(findings) AS finding")
    findings.write.parquet(args.output)


def _handle_derivatives(spark: SparkSession, args: argparse.Namespace) -> None:
    """Convert WARC files into archives of metadata records and plain-text records."""
    warc.write_archives(
        warc.derive_records(warc.read_archives(spark, args.input)), args.output
    )


def _handle_pseudonyms(spark: SparkSession, args: argparse.Namespace) -> None:
    """Pseudonymize personal data using the key in spark.plaudit.pseudonym.secret."""
    if not spark.conf.get(queries.PSEUDONYM_KEY_SETTING, None):
        raise SystemExit(f"set {queries.PSEUDONYM_KEY_SETTING} to a secret key")
    queries.pseudonymized_documents(spark, args.input).write.parquet(args.output)


def _handle_alignment(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write each text's token alignment between two tokenizers, and the counts of linked ids."""
    pair = TokenizerPair(args.byte_bpe, args.piece_model)
    aligned = alignment.align_tokens(read_documents(spark, args.input), pair)
    persisted = write_table(aligned, f"{args.output}/documents")
    alignment.count_links(persisted, pair).write.parquet(f"{args.output}/link_counts")


def _handle_infilling(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write each text as a fill-in-the-middle training example."""
    infilling = InfillingConfig()
    framed_docs = materialize(infilling.frame(read_documents(spark, args.input)))
    examples = infilling.draw(framed_docs, args.seed)
    examples.withColumn("example", frames.to_text("example")).write.parquet(args.output)


def _handle_corpus_query(spark: SparkSession, args: argparse.Namespace) -> None:
    _CORPUS_QUERIES[args.command](spark, args.input).write.parquet(args.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m plaudit.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)

    def add_command(
        name: str, handler: Callable, input_help: str, description: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0].replace("%", "%%")
        )
        subparser.add_argument("input", help=input_help)
        subparser.add_argument("output", help="new folder for the result")
        subparser.set_defaults(run=handler)
        return subparser

    corpus_help = "corpus folder, with each table as NAME.parquet"
    for name, query in _CORPUS_QUERIES.items():
        add_command(name, _handle_corpus_query, corpus_help, query.__doc__)
    add_command(
        "pseudonyms", _handle_pseudonyms, corpus_help, _handle_pseudonyms.__doc__
    )
    alignment_parser = add_command(
        "alignment", _handle_alignment, corpus_help, _handle_alignment.__doc__
    )
    alignment_parser.add_argument(
        "--byte-bpe", required=True, help="JSON file of a byte-level BPE"
    )
    alignment_parser.add_argument(
        "--piece-model", required=True, help="SentencePiece model file"
    )
    infilling_parser = add_command(
        "infilling", _handle_infilling, corpus_help, _handle_infilling.__doc__
    )
    infilling_parser.add_argument(
        "--seed", type=int, default=1, help="another seed gives other cuts"
    )
    add_command(
        "derivatives",
        _handle_derivatives,
        "WARC file, or a folder of them",
        _handle_derivatives.__doc__,
    )
    secrets_parser = add_command(
        "secrets",
        _handle_secrets,
        "Parquet table with the keys and a text",
        _handle_secrets.__doc__,
    )
    secrets_parser.add_argument(
        "--ledger", required=True, help="folder that lasts from run to run"
    )
    secrets_parser.add_argument(
        "--keys", nargs="+", default=["doc_id"], help="such as: path revision"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, failing before any work is done if the output path already exists."""
    args = _build_parser().parse_args(argv)
    spark = build_session(f"plaudit-{args.command}")
    require_paths_absent(spark, args.output)
    with frugal_steps(spark):
        args.run(spark, args)
