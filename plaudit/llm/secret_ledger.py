"""Incremental secret scanning across all file versions, backed by a ledger of scanned blobs.

A blob is a text, content-addressed by its SHA-256, and a rule version is a digest of the rule's
definition. The ledger records which rule versions have scanned which blobs, and what they found.
Each run scans only the missing (blob, rule version) pairs: copies, renames and reverts need no
rescan, and changing a rule reruns only that rule. The ledger stores offsets, never secret values.
"""

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.filesystem import make_directory, without_wildcards
from plaudit.functions.values import with_pushdown_barrier
from plaudit.llm.bloom import might_contain
from plaudit.llm.corpus import frugal_steps, whole_text
from plaudit.plans.skew import skew_join
from plaudit.plans.workspace import (
    leaves_one_table,
    materialize,
    materialize_measured,
    short_lived_tables,
)

_FINDINGS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"
_LEDGER_SCHEMA = (
    "blob_id binary, rule_versions array<string>, "
    "hits array<struct<rule_version: string, start: int, end: int>>"
)
_HIT_ARROW_TYPE = pa.struct(
    [("rule_version", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
)


@dataclass(frozen=True)
class SecretRule:
    """Detects one ``kind`` of secret as the leftmost, non-overlapping matches of ``pattern``.

    A match is dropped if its capture ``group`` has fewer than ``min_length`` characters. Character
    classes and case folding are ASCII-only. The pattern must be valid in both Python and RE2, so it
    cannot use lookarounds or backreferences.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule definition changes."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Return the start and exclusive end offset of each full match, in code points."""
        matches = re.finditer(self.pattern, text, re.ASCII)
        return [
            match.span()
            for match in matches
            if len(match[self.group] or "") >= self.min_length
        ]


# Credential assignments, cloud access key ids and long hexadecimal keys.
BASE_RULES = (
    SecretRule(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
        group=2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# The base rules plus PEM private keys, JSON web tokens, bearer tokens and passwords in URLs.
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"([A-Za-z0-9+/=\s]*-----END [A-Z ]{0,20}PRIVATE KEY-----|(\s+[A-Za-z0-9+/=]{16,})*)",
    ),
    # Header-only matches are consumed and then dropped, so a long run is scanned only once.
    SecretRule("web_token", r"\beyJ[\w-]{8,}(\.eyJ[\w-]{8,}\.[\w-]*)?", group=1),
    SecretRule("bearer", r"\bBearer [\w.~+/-]{20,}=*"),
    SecretRule("url_password", r"://[^\s:/@]+:[^\s/@]+@"),
)


class SecretLedger:
    """A scan ledger stored in a Parquet directory, which is created if it does not exist.

    Each row is a completed scan of one blob, and duplicates are ignored on read. Task retries and
    interrupted runs are therefore safe: the next run scans whatever is still missing.
    """

    def __init__(
        self,
        spark: SparkSession,
        directory: str,
        rules: Sequence[SecretRule] = DEFAULT_RULES,
    ):
        if not rules:
            raise ValueError("a scan needs at least one rule")
        self._spark, self._folder = spark, str(directory)
        self._rules = tuple(dict.fromkeys(rules))
        make_directory(spark, self._folder)

    def entries(self) -> DataFrame:
        """Return the recorded scans: ``blob_id``, the applied ``rule_versions`` and ``hits``."""
        return self._spark.read.schema(_LEDGER_SCHEMA).parquet(
            without_wildcards(self._folder)
        )

    def scan(self, docs: DataFrame, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Return each row's ``keys`` (such as path and revision), ``blob_id`` and ``findings``.

        A finding has a ``kind``, a ``start`` and an exclusive ``end`` in code points. Findings are
        sorted by start, then by rule. A null ``text`` is treated as the empty blob and has no
        findings. Null keys and duplicate rows are preserved, other columns are ignored, and empty
        input returns no rows.
        """
        blob_refs = materialize(docs.select(F.struct(*keys).alias("path"), _blob_id()))
        self._scan_unseen(docs, blob_refs)
        return skew_join(blob_refs, self._findings(), "blob_id", "left").select(
            "path.*",
            F.lower(F.hex("blob_id")).alias("blob_id"),
            F.coalesce("findings", F.array().cast(_FINDINGS_SCHEMA)).alias("findings"),
        )

    def redact(self, docs: DataFrame, marker: str = "[SECRET]") -> DataFrame:
        """Replace each secret in ``text`` with ``marker``, preserving all rows and columns.

        Overlapping findings merge into one marker. Nulls and texts without findings are unchanged.
        """
        rows = docs.select(F.struct("*").alias("row"), _blob_id())
        self._scan_unseen(docs, rows)
        findings = self._findings()
        is_candidate = _might_contain_blob(findings)
        with frugal_steps(self._spark):
            redacted = _redact_rows(rows.where(is_candidate), findings, marker)
        return rows.where(~is_candidate).select("row").union(redacted).select("row.*")

    def _rule_versions(self) -> Column:
        return F.lit([rule.version for rule in self._rules])

    def _scan_unseen(self, docs: DataFrame, blob_refs: DataFrame) -> None:
        applied = F.flatten(F.collect_set("rule_versions"))
        with short_lived_tables(), frugal_steps(self._spark):
            pending, metrics = materialize_measured(
                blob_refs.groupBy("blob_id")
                .agg((F.count("*") > 1).alias("has_copies"))
                .join(self.entries(), "blob_id", "left")
                .groupBy("blob_id", "has_copies")
                .agg(
                    F.array_except(self._rule_versions(), applied).alias(
                        "rule_versions"
                    )
                ),
                n_unseen=F.count_if(F.size("rule_versions") > 0),
            )
            if metrics["n_unseen"]:
                unscanned = _get_unscanned_blobs(docs, pending)
                _scan_blobs(unscanned, self._rules).write.mode("append").parquet(
                    self._folder
                )

    def _findings(self) -> DataFrame:
        """Return the deduplicated findings of each blob that matched one of the current rules."""
        kinds = F.lit([rule.kind for rule in self._rules])

        def to_sort_key(hit: Column) -> Column:
            rule_pos = F.array_position(
                self._rule_versions(), hit["rule_version"]
            ).cast("int")
            return F.struct(
                hit.start.alias("start"), rule_pos.alias("rule"), hit.end.alias("end")
            )

        def to_finding(hit: Column) -> Column:
            return F.struct(F.element_at(kinds, hit["rule"]), hit["start"], hit["end"])

        hits = F.transform(F.flatten(F.collect_set("hits")), to_sort_key)
        current_hits = F.sort_array(F.filter(hits, lambda hit: hit["rule"] > 0))
        sorted_hits = F.col("ordered")
        deduped = F.filter(
            sorted_hits, lambda hit, i: ~hit.eqNullSafe(F.get(sorted_hits, i - 1))
        )
        return materialize(
            self.entries()
            .where("size(hits) > 0")
            .groupBy("blob_id")
            .agg(current_hits.alias("ordered"))
            .where("size(ordered) > 0")
            .select(
                "blob_id",
                F.transform(deduped, to_finding)
                .cast(_FINDINGS_SCHEMA)
                .alias("findings"),
            )
        )


def _blob_id() -> Column:
    return with_pushdown_barrier(F.unhex(F.sha2(whole_text(), 256))).alias("blob_id")


def _might_contain_blob(blobs: DataFrame) -> Column:
    return might_contain(F.xxhash64("blob_id"), blobs.select(F.xxhash64("blob_id")))


def _get_unscanned_blobs(docs: DataFrame, pending: DataFrame) -> DataFrame:
    """Return one row, including ``text``, for each blob that has pending ``rule_versions``.

    Most blobs have the same pending rules: all of them on the first run, one after a rule change,
    and none otherwise. These blobs are scanned or skipped without a shuffle. Only the exceptions
    are shuffled, to join them with their own pending rules or to deduplicate them.
    """
    rule_set_counts = pending.groupBy("rule_versions").count()
    common_rules = (
        rule_set_counts.orderBy(F.desc("count"), "rule_versions").first().rule_versions
    )
    common_rules_col = F.lit(common_rules).cast("array<string>")
    needs_scan = F.size("rule_versions") > 0
    needs_shuffle = _might_contain_blob(
        pending.where(
            (F.col("rule_versions") != common_rules_col)
            | (needs_scan & F.col("has_copies"))
        )
    )
    blobs = docs.select(_blob_id(), whole_text().alias("text"))
    joined = (
        blobs.where(needs_shuffle)
        .dropDuplicates(["blob_id"])
        .join(pending.where(needs_scan).drop("has_copies"), "blob_id")
    )
    if not common_rules:
        return joined
    return joined.unionByName(
        blobs.where(~needs_shuffle).withColumn("rule_versions", common_rules_col)
    )


def _scan_blobs(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Prefilter blobs with RE2, then extract spans only from the few that match."""

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = [[] for _ in range(len(batch))]
            pending = batch["rule_versions"]
            for rule in rules:
                version = rule.version
                rows = pc.list_parent_indices(pending).filter(
                    pc.equal(pending.flatten(), version)
                )
                texts = batch["text"].take(rows)
                for i in np.flatnonzero(pc.match_substring_regex(texts, rule.pattern)):
                    spans = rule.spans(texts[i].as_py())
                    hits[rows[i].as_py()] += [(version, *span) for span in spans]
            hits_array = pa.array(hits, pa.list_(_HIT_ARROW_TYPE))
            yield batch.select(["blob_id", "rule_versions"]).append_column(
                "hits", hits_array
            )

    return blobs.mapInArrow(scan_batches, _LEDGER_SCHEMA)


@leaves_one_table
def _redact_rows(rows: DataFrame, findings: DataFrame, marker: str) -> DataFrame:
    joined = skew_join(materialize(rows), findings, "blob_id", "left")
    text = F.coalesce(
        _mask_findings(whole_text("row.text"), F.col("findings"), marker), "row.text"
    )
    return joined.select(F.col("row").withField("text", text).alias("row"))


def _mask_findings(text: Column, findings: Column, marker: str) -> Column:
    def mask_spans(content: str, spans: list[dict]) -> str:
        parts, cursor = [], 0
        for span in spans:
            if span["start"] >= cursor:
                parts += [content[cursor : span["start"]], marker]
            cursor = max(cursor, span["end"])
        return "".join(parts) + content[cursor:]

    @F.arrow_udf("string")
    def mask_secrets(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), span_lists.to_pylist(), strict=True)
        return pa.array(
            [mask_spans(*row) if row[1] else None for row in rows], pa.string()
        )

    return mask_secrets(text, findings)
