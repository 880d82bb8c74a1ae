"""Tests for format-preserving pseudonymization. All numbers, dates and addresses are synthetic."""

import hashlib
import ipaddress
import itertools
import random
import re
import string
import unicodedata
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from plaudit.llm.pseudonyms import feistel_permute, pseudonymize, depseudonymize
from tests.llm.samples import documents, get_physical_plan, generate_text
from tests.support import assert_rows_equal

KEY = "made-up key"

EXPECTED_KINDS = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "4111111111111112": "account",
    "123-45-6789": "social_security",
    "203.0.113.77": "ip_address",
    "+1 (202) 555-0143": "phone",
    "202-555-0143": "phone",
    "+44 20 7946 0958": "phone",
    "1984-02-29": "date",
    "29.02.1984": "date",
    "02/29/1984": "date",
    "Jo.Doe42@example.com": "email",
    "jo.doe42@example.com": "email",
    **dict.fromkeys(["202 555 0143", "(202) 555 0143"], "phone"),
    **dict.fromkeys(["25/12/1984", "12/25/1984", "1984-12-25"], "date"),
    **dict.fromkeys(["1/2/1984", "1984/01/02", "1984.2.1", "10-7-2001"], "date"),
    **dict.fromkeys(["josé.müller@example.com", "JOSÉ.MÜLLER@example.com"], "email"),
    **dict.fromkeys(["Łukasz.Weiß@münchen.example", "иван@пример.example"], "email"),
    **dict.fromkeys(["用户𠀀@例子.example", "अमित@example.com"], "email"),
    "x" * 60 + "john.smith@example.com": "email",
    "john@a.b.c.d.e.f.g.h.example.com": "email",
}
INVALID_IDENTIFIERS = [
    "1983-02-29",
    "1850-01-01",
    "666-12-3456",
    "256.1.1.1",
    "1.2.3.4.5",
    "1234567890123",
]
INVALID_IDENTIFIERS += [
    "13/13/1984",
    "31/4/1984",
    "1984-25-12",
    "0/1/1984",
    "0.4111111111111111",
    "v@1.2",
]


def layout(text: str) -> str:
    placeholders = {
        "Nd": "9",
        "Ll": "a",
        "Lu": "A",
        "Lo": "o",
        "Lm": "o",
        "Mn": "m",
        "Mc": "m",
    }
    return "".join(placeholders.get(unicodedata.category(char), char) for char in text)


def reference_feistel(symbols: list[int], radices: list[int], tweak: str) -> list[int]:
    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    for round_index in range(10):
        seed = sha256(
            f"{sha256(KEY)}|{tweak}|{radices}|{round_index}|{symbols[1 - round_index % 2 :: 2]}"
        )
        for i in range(round_index % 2, len(symbols), 2):
            symbols[i] = (symbols[i] + int(sha256(f"{seed}{i}")[:15], 16)) % radices[i]
    return symbols


def reference_pseudonym(text: str, kind: str) -> str:
    alphabets = string.digits, string.ascii_lowercase, "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
    alphabet_by_pos = {
        i: alphabet
        for i, char in enumerate(text)
        for alphabet in alphabets
        if char in alphabet
    }
    symbols = [alphabet.index(text[i]) for i, alphabet in alphabet_by_pos.items()]
    permuted = dict(
        zip(
            alphabet_by_pos,
            reference_feistel(
                symbols, [len(alphabet) for alphabet in alphabet_by_pos.values()], kind
            ),
        )
    )
    return "".join(
        alphabet_by_pos[i][permuted[i]] if i in alphabet_by_pos else char
        for i, char in enumerate(text)
    )


def digits(text: str) -> str:
    return re.sub(r"\D", "", text)


def passes_luhn(number: str) -> bool:
    indexed_digits = enumerate(map(int, reversed(digits(number))))
    return sum(sum(divmod(digit << i % 2, 10)) for i, digit in indexed_digits) % 10 == 0


@pytest.fixture(scope="module")
def pseudonyms(spark):
    rows = [(i, f"é, {value}. End") for i, value in enumerate(EXPECTED_KINDS)]
    results = pseudonymize(documents(spark, rows), KEY).orderBy("doc_id").collect()
    assert all(row.text == f"é, {row.replaced[0].value}. End" for row in results)
    assert [row.replaced[0].kind for row in results] == list(EXPECTED_KINDS.values())
    return {
        value: row.replaced[0].value
        for value, row in zip(EXPECTED_KINDS, results, strict=True)
    }


def test_values_change_but_preserve_format_and_validity(pseudonyms):
    assert all(
        pseudonym != original and layout(pseudonym) == layout(original)
        for original, pseudonym in pseudonyms.items()
    )
    for original, kind in EXPECTED_KINDS.items():
        if kind in ("card", "account"):
            assert passes_luhn(pseudonyms[original]) == (kind == "card")
    assert ipaddress.ip_address(pseudonyms["203.0.113.77"])


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    assert digits(pseudonyms["4111 1111 1111 1111"]) == pseudonyms["4111111111111111"]
    assert digits(pseudonyms["+1 (202) 555-0143"]) == "1" + digits(
        pseudonyms["202-555-0143"]
    )
    assert (
        pseudonyms["Jo.Doe42@example.com"].lower() == pseudonyms["jo.doe42@example.com"]
    )
    expected_date = date.fromisoformat(pseudonyms["1984-02-29"])
    assert (
        datetime.strptime(pseudonyms["29.02.1984"], "%d.%m.%Y").date() == expected_date
    )
    assert (
        datetime.strptime(pseudonyms["02/29/1984"], "%m/%d/%Y").date() == expected_date
    )


def test_pseudonyms_are_consistent_across_day_month_order_and_letter_case(pseudonyms):
    def parse_pseudonym(value: str, *formats: str) -> set[datetime]:
        return {datetime.strptime(pseudonyms[value], fmt) for fmt in formats}

    unambiguous_date = parse_pseudonym("1984-12-25", "%Y-%m-%d")
    assert (
        parse_pseudonym("25/12/1984", "%d/%m/%Y")
        == parse_pseudonym("12/25/1984", "%m/%d/%Y")
        == unambiguous_date
    )
    candidate_dates = parse_pseudonym("1984/01/02", "%Y/%m/%d") | parse_pseudonym(
        "1984.2.1", "%Y.%m.%d"
    )
    assert parse_pseudonym("1/2/1984", "%m/%d/%Y", "%d/%m/%Y") == candidate_dates
    assert (
        pseudonyms["JOSÉ.MÜLLER@example.com"].lower()
        == pseudonyms["josé.müller@example.com"]
    )
    assert digits(pseudonyms["(202) 555 0143"]) == digits(pseudonyms["202-555-0143"])


def test_pseudonyms_match_reference_feistel_network(pseudonyms):
    assert pseudonyms["202 555 0143"] == reference_pseudonym("202 555 0143", "phone")
    assert pseudonyms["4111111111111111"][:-1] == reference_pseudonym(
        "411111111111111", "card"
    )
    for local_part in ("jo.doe42", "josé.müller", "x" * 60 + "john.smith"):
        assert (
            pseudonyms[f"{local_part}@example.com"]
            == f"{reference_pseudonym(local_part, 'email')}@example.com"
        )
    octet_offsets = reference_feistel(
        [103, 0, 13, 67], [156, 10, 156, 90], "ip_address"
    )
    address = ".".join(
        str(base + offset) for base, offset in zip([100, 0, 100, 10], octet_offsets)
    )
    assert pseudonyms["203.0.113.77"] == address
    units, tens, pair_index = reference_feistel([4, 8, 0], [10, 20, 36], "date")
    low, high = list(itertools.combinations(range(1, 10), 2))[pair_index]
    assert pseudonyms["1/2/1984"] == f"{low}/{high}/{1900 + 10 * tens + units}"


def test_dates_map_to_distinct_valid_dates(spark):
    dates = [date(2095, 1, 1) + timedelta(offset) for offset in range(731)]
    pseudonymized_df = pseudonymize(
        documents(spark, enumerate(map(str, dates))), KEY
    ).orderBy("doc_id")
    mapped_dates = [date.fromisoformat(row.text) for row in pseudonymized_df.collect()]
    assert (
        len(set(mapped_dates)) == len(dates)
        and sum(map(date.__eq__, mapped_dates, dates)) < 3
    )


def test_detects_values_next_to_hyphens_in_unspaced_text_and_of_any_length(spark):
    long_address = f"{'é' * 50}{'x' * 20_000}@{'a.' * 20_000}example"
    kinds_by_text = {
        "4111111111111111-12": ["card"],
        "203.0.113.1-203.0.113.9": ["ip_address"] * 2,
        "请联系john@example.com或者jane@example.com": ["email"] * 2,
        long_address: ["email"],
        **{value: [kind] for value, kind in EXPECTED_KINDS.items()},
    }
    pseudonymized = (
        pseudonymize(documents(spark, enumerate(kinds_by_text)), KEY)
        .orderBy("doc_id")
        .collect()
    )
    assert [
        [replacement.kind for replacement in row.replaced] for row in pseudonymized
    ] == list(kinds_by_text.values())
    assert pseudonymized[0].text.endswith("-12") and pseudonymized[2].text.startswith(
        "请联系"
    )
    restored_df = depseudonymize(
        documents(spark, [row[:2] for row in pseudonymized]), KEY
    )
    assert_rows_equal(restored_df.select("doc_id", "text"), enumerate(kinds_by_text))


def test_feistel_network_is_a_key_dependent_permutation(spark):
    symbols = F.expr("array(id % 3, id div 3 % 26, id div 78)")
    permuted = [
        feistel_permute(symbols, F.lit([3, 26, 10]), F.lit("tweak"), key, 1)
        for key in "ab"
    ]
    plaintext, ciphertext_a, ciphertext_b = zip(
        *spark.range(780).select(symbols, *permuted).collect()
    )
    assert sorted(plaintext) == sorted(ciphertext_a) == sorted(ciphertext_b)
    assert (
        sum(a == b or a == c for a, b, c in zip(ciphertext_a, ciphertext_b, plaintext))
        < 10
    )


def test_pseudonymization_round_trips_arbitrary_text(spark):
    rng = random.Random(3)
    fragments = [
        *EXPECTED_KINDS,
        *INVALID_IDENTIFIERS,
        *" \n.-+@/x7",
        " ",
        " ",
        " ",
        ", ",
        "😀",
    ]

    def mutate_digits(fragment: str) -> str:
        return re.sub(
            "[0-9]", lambda match: rng.choice([match[0]] * 3 + list("0129")), fragment
        )

    texts = [
        "".join(map(mutate_digits, rng.choices(fragments, k=12))) for _ in range(400)
    ]
    texts.append(generate_text("long", 200_000) + " 203.0.113.77" * 2_000)
    docs = documents(spark, enumerate(texts))
    pseudonymized = pseudonymize(docs, KEY).select("doc_id", "text").collect()
    assert sum(text != texts[doc_id] for doc_id, text in pseudonymized) > 200
    assert_rows_equal(
        depseudonymize(documents(spark, pseudonymized), KEY).select("doc_id", "text"),
        enumerate(texts),
    )


def test_invalid_values_and_edge_case_rows_are_unchanged(spark):
    texts = [
        *INVALID_IDENTIFIERS,
        "Version 2.0.",
        generate_text("clean", 50),
        "",
        None,
        None,
    ]
    docs = documents(spark, [(None, text) for text in texts])
    result_df = pseudonymize(docs.withColumn("replaced", F.lit(1)), KEY)
    assert_rows_equal(result_df, [(*row, []) for row in docs.collect()])
    assert_rows_equal(pseudonymize(documents(spark, []), KEY), [])


def test_plan_has_no_python_udf_or_shuffle(spark):
    texts_df = spark.range(5).selectExpr("string(id) AS text")
    assert not re.search(
        "Python|Arrow|Exchange", get_physical_plan(pseudonymize(texts_df, KEY))
    )
