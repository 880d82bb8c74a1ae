"""Entry points that run each corpus operator on a corpus directory with production settings."""

import os
from importlib import resources
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.llm import (
    alignment,
    chat,
    decontamination,
    frames,
    language,
    minhash,
    mixing,
    pseudonyms,
    quality,
    spotsigs,
    toxicity,
)
from plaudit.llm.corpus import frugal_steps, read_documents, read_table
from plaudit.llm.infilling import InfillingConfig
from plaudit.llm.secret_ledger import BASE_RULES, SecretLedger
from plaudit.llm.tokenizer_pair import TokenizerPair
from plaudit.plans.workspace import drop_materialized, materialize, scratch_folder

LEDGER_DIR_SETTING = "spark.plaudit.ledger.dir"
PSEUDONYM_KEY_SETTING = "spark.plaudit.pseudonym.secret"
SOURCE_WEIGHTS = (1, 2, 3)

# Reference implementation of ``near_duplicates`` in plain DuckDB SQL. Not designed to scale.
NEAR_DUPLICATES_SQL = (
    resources.files(__package__) / "sql/near_duplicates.sql"
).read_text("utf-8")

_DEMO_KEY = "public key for trials only"


def get_configured_ledger(spark: SparkSession) -> SecretLedger:
    """Return the ledger in ``spark.plaudit.ledger.dir``, or an empty temporary one if unset."""
    ledger_dir = spark.conf.get(LEDGER_DIR_SETTING, None) or scratch_folder(
        spark, "ledger"
    )
    return SecretLedger(spark, ledger_dir)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains at least half of a benchmark item, in any order."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.contamination_report(
        read_documents(spark, data_dir), benchmark
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts and spans of each document's secrets, using ``get_configured_ledger``.

    ``spans`` lists all findings as ``kind:start:end``, and ``base_sha256`` is the digest of that
    list restricted to the base rules.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings,
            lambda span: F.format_string("%s:%d:%d", span.kind, span.start, span.end),
        )
        return F.array_join(spans, ",")

    kinds = [rule.kind for rule in BASE_RULES]
    scanned = get_configured_ledger(spark).scan(read_documents(spark, data_dir))
    return scanned.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
        "blob_id",
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each text with format-preserving pseudonyms.

    The key is read from ``spark.plaudit.pseudonym.secret``. If it is unset, a public demo key is
    used, which lets anyone reverse the result. The CLI rejects this fallback.
    """
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None) or _DEMO_KEY
    texts = read_documents(spark, data_dir).select("doc_id", "text")
    pseudonymized = pseudonyms.pseudonymize(texts, key)
    return pseudonymized.selectExpr(
        "doc_id", "text", "size(replaced) AS n_replaced", "replaced"
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by SpotSigs fingerprint at a Jaccard similarity threshold of 0.7."""
    return spotsigs.cluster_similar_documents(read_documents(spark, data_dir))


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a severity model on the grades in ``labels.toxic`` and score every document."""
    docs = read_documents(spark, data_dir)
    grades = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "toxic AS grade"
    )
    predictions = toxicity.predict_severity(docs, toxicity.fit_severity(docs, grades))
    return predictions.selectExpr(
        "doc_id",
        "grade > 0 AS toxic",
        "expected_severity",
        "grade",
        "probabilities",
        "passage",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in a weighted source mix the size of the corpus."""
    weights = mixing.assign_cyclic_weights(
        read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS
    )
    return mixing.allocate_copies(read_documents(spark, data_dir), weights)


def rendered_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render conversations, skipping duplicates and earlier snapshots of other conversations."""
    return chat.render_conversations(read_table(spark, data_dir, "conversations"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates (five-word shingle similarity >= 0.85) and keep one per group."""
    return minhash.near_duplicate_groups(
        read_documents(spark, data_dir), threshold=0.85
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a language identifier on 80% of the documents and predict every document's language."""
    docs = read_documents(spark, data_dir)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)
    predictions = language.identify_languages(
        docs, language.fit_languages(docs.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), *predictions.columns[1:]
    )


def load_configured_tokenizers(directory: str | None = None) -> TokenizerPair:
    """Load the tokenizer pair from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    base_dir = Path(directory or os.environ["TOKENIZER_DIR"])
    return TokenizerPair(
        base_dir / "byte_bpe_50k.json", base_dir / "piece_bpe_32k.model"
    )


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each text's tokens across the configured tokenizers and score links by corpus counts."""
    tokenizers = load_configured_tokenizers()
    summary = alignment.align_tokens(
        read_documents(spark, data_dir), tokenizers
    ).selectExpr(
        "doc_id",
        "bigint(size(a_ids)) AS n_a",
        "bigint(size(b_ids)) AS n_b",
        "n_groups",
        "if(n_groups > 0, sha2(groups, 256), '') AS groups_sha256",
        "links",
    )
    with frugal_steps(spark):
        aligned = materialize(summary)
    link_counts = alignment.count_links(aligned, tokenizers)
    scored = alignment.score_links(aligned, link_counts, tokenizers)
    drop_materialized(aligned, link_counts)
    return scored.selectExpr("* EXCEPT (groups_sha256)", "groups_sha256")


def infilling_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build fill-in-the-middle examples and return digests of each one and its restored text."""
    config = InfillingConfig()
    with frugal_steps(spark):
        framed = materialize(config.frame(read_documents(spark, data_dir)))
        digest_cols = {
            "output_sha256": frames.sha256("example"),
            "restored_sha256": frames.sha256(config.restore("example")),
        }
        result = materialize(
            config.draw(framed).withColumns(digest_cols).drop("example")
        )
    drop_materialized(framed)
    return result


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on ``labels.quality`` for two thirds of the documents and score all of them."""
    docs = read_documents(spark, data_dir)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    labels = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality AS label"
    )
    scored = quality.score_quality(
        docs, quality.fit_quality(docs, labels.where(~held_out))
    )
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])
