"""Tests for incremental secret scanning and redaction. All credentials are fake."""

import hashlib

import pytest

from plaudit.llm import bloom
from plaudit.llm.secret_ledger import (
    BASE_RULES,
    DEFAULT_RULES,
    SecretRule,
    SecretLedger,
)
from tests.llm.samples import documents, generate_text
from tests.support import assert_rows_equal, frame

HEX_SECRET = "0123456789abcdef" * 2
ACCESS_KEY = "AKIA" + "MADEUP00" * 2
VERSIONS_SCHEMA = "path string, revision int, text string"

CASES = {
    f'😀 Token = "{HEX_SECRET}"': [("assign", 2, 43), ("hex", 11, 43)],
    f"{ACCESS_KEY} {ACCESS_KEY[:-1]} {HEX_SECRET[:23]}": [("access", 0, 20)],
    "password: short": [],
    "token=token=abcdef": [("assign", 0, 18)],
    "token: token: abcdef": [],
    "toKen=abcdefgh": [],
    "db://user:madeup@host Bearer "
    + "x" * 20: [("url_password", 2, 17), ("bearer", 22, 49)],
    "-----BEGIN PRIVATE KEY-----\nbm9uZQ==\n-----END PRIVATE KEY-----!": [
        ("private_key", 0, 62)
    ],
    "eyJmadeupmadeup.eyJmadeupmadeup.sig": [("web_token", 0, 35)],
    "z " * 500_000 + HEX_SECRET: [("hex", 1_000_000, 1_000_032)],
    generate_text("clean", 200): [],
    "": [],
    None: [],
}


@pytest.fixture
def ledger(either_spark, tmp_path):
    return SecretLedger(either_spark, tmp_path / "ledger")


def count_scanned_pairs(ledger: SecretLedger) -> int:
    return sum(len(row.rule_versions) for row in ledger.entries().collect())


def test_scan_returns_content_hash_and_findings_for_each_row(either_spark, ledger):
    rows = [*enumerate(CASES), (0, HEX_SECRET), (0, HEX_SECRET), (None, HEX_SECRET)]
    expected = CASES | {HEX_SECRET: [("hex", 0, 32)]}
    content_hashes = {
        text: hashlib.sha256((text or "").encode()).hexdigest() for text in expected
    }
    assert_rows_equal(
        ledger.scan(documents(either_spark, rows)),
        [(doc_id, content_hashes[text], expected[text]) for doc_id, text in rows],
    )


def test_scans_only_new_blobs_and_rule_versions(either_spark, tmp_path):
    def run_scan(rows, rules):
        ledger = SecretLedger(either_spark, tmp_path, rules)
        results = ledger.scan(
            frame(either_spark, rows, VERSIONS_SCHEMA), ["path", "revision"]
        ).collect()
        kinds_by_version = {
            (row.path, row.revision): [finding.kind for finding in row.findings]
            for row in results
        }
        return {
            version: kinds for version, kinds in kinds_by_version.items() if kinds
        }, count_scanned_pairs(ledger)

    history = [("a", 1, HEX_SECRET), ("a", 2, "removed"), ("copy", 2, HEX_SECRET)]
    leaks = {("a", 1): ["hex"], ("copy", 2): ["hex"]}
    assert run_scan(history, BASE_RULES) == (leaks, 6)
    assert run_scan(history, BASE_RULES) == (leaks, 6)

    history += [("a", 3, HEX_SECRET), ("new", 3, ACCESS_KEY)]
    assert run_scan(history, BASE_RULES) == (
        leaks | {("a", 3): ["hex"], ("new", 3): ["access"]},
        9,
    )

    stricter_rules = [*BASE_RULES[:2], SecretRule("hex", "[0-9a-f]+", min_length=40)]
    assert run_scan(history, stricter_rules) == ({("new", 3): ["access"]}, 12)


@pytest.mark.parametrize(
    "filter_words", [1, 1 << 23], ids=["overfull filter", "roomy filter"]
)
def test_blobs_with_different_pending_rules_are_scanned_once_per_rule(
    large_spark, tmp_path, monkeypatch, filter_words
):
    monkeypatch.setattr(bloom, "_MAX_WORDS", filter_words)
    rows = [(i, f"{HEX_SECRET} {ACCESS_KEY} version {i}") for i in range(200)]
    SecretLedger(large_spark, tmp_path, BASE_RULES).scan(
        documents(large_spark, rows[:10])
    )
    SecretLedger(large_spark, tmp_path, BASE_RULES[:2]).scan(
        documents(large_spark, rows[:190])
    )

    ledger = SecretLedger(large_spark, tmp_path, BASE_RULES)
    rows_with_duplicates = rows + rows[::13]
    findings_df = ledger.scan(documents(large_spark, rows_with_duplicates)).select(
        "doc_id", "findings"
    )
    assert_rows_equal(
        findings_df,
        [
            (doc_id, [("hex", 0, 32), ("access", 33, 53)])
            for doc_id, _ in rows_with_duplicates
        ],
    )
    assert count_scanned_pairs(ledger) == len(rows) * len(BASE_RULES)


def test_duplicate_ledger_entries_do_not_duplicate_findings(spark, tmp_path):
    docs = documents(spark, [(1, HEX_SECRET)])
    ledger = SecretLedger(spark, tmp_path)
    ledger.scan(docs)
    ledger.entries().write.mode("append").parquet(str(tmp_path))
    assert count_scanned_pairs(ledger) == 2 * len(DEFAULT_RULES)
    assert_rows_equal(ledger.scan(docs).select("findings"), [([("hex", 0, 32)],)])


def test_redaction_merges_overlapping_findings_and_preserves_other_text(
    either_spark, ledger
):
    rows = [
        (1, f"é token={HEX_SECRET} and {ACCESS_KEY}."),
        (2, None),
        (3, "clean"),
        (3, "clean"),
        (None, HEX_SECRET),
    ]
    expected_rows = [(1, "é [SECRET] and [SECRET]."), *rows[1:4], (None, "[SECRET]")]
    expected_df = documents(either_spark, expected_rows)
    redacted_df = ledger.redact(documents(either_spark, rows))
    assert redacted_df.columns == expected_df.columns
    assert_rows_equal(redacted_df, expected_df.collect())


def test_empty_table_has_no_findings(spark, tmp_path):
    assert_rows_equal(SecretLedger(spark, tmp_path).scan(documents(spark, [])), [])


def test_redacts_jwt_with_long_header(spark, tmp_path):
    # The token is fake. The repeated prefixes each look like the start of a JWT but must not match.
    token = "eyJ" + "madeup" * 2_000 + ".eyJmadeupmadeup.sig"
    repeated_prefixes = "eyJ-" * 100_000
    docs = documents(
        spark,
        [
            (1, f"see {token}!"),
            (2, f"{repeated_prefixes}.x {token}"),
            (3, repeated_prefixes),
        ],
    )
    redacted_df = SecretLedger(spark, tmp_path).redact(docs).select("doc_id", "text")
    assert_rows_equal(
        redacted_df,
        [
            (1, "see [SECRET]!"),
            (2, f"{repeated_prefixes}.x [SECRET]"),
            (3, repeated_prefixes),
        ],
    )
