"""Test token alignment against a reference that encodes whole texts and compares all tokens."""

import hashlib
import itertools
import os
import random
from collections import Counter
from pathlib import Path

import pandas as pd
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from plaudit.llm import alignment, queries
from plaudit.llm.tokenizer_pair import TokenizerPair
from plaudit.plans.workspace import materialize
from tests.llm.samples import (
    documents,
    get_physical_plan,
    generate_text,
    count_python_workers_per_task,
)
from tests.support import assert_rows_equal

# Synthetic text fragments that are edge cases for at least one of the tokenizers.
TEXT_FRAGMENTS = [
    *"a the The 's 'll 12 é è 語 😀 ﬁ . ), <s> <unk> <0x41> <|endoftext|> \0 � \u180e".split(
        " "
    ),
    *"      \n\t\r\x1c\x85\xa0\u2003\u2028\u3000",
]


@pytest.fixture(scope="module")
def pair():
    return queries.load_configured_tokenizers()


@pytest.fixture(scope="module")
def plain_groups():
    """Return a reference aligner that maps a text to its (A ids, B ids) token groups."""
    tokenizer_dir = Path(os.environ["TOKENIZER_DIR"])
    tokenizer_a = Tokenizer.from_file(str(tokenizer_dir / "byte_bpe_50k.json"))
    tokenizer_a.encode_special_tokens = True
    tokenizer_b = SentencePieceProcessor(
        model_file=str(tokenizer_dir / "piece_bpe_32k.model")
    )

    def get_piece_bytes(b_id: int) -> bytes:
        piece = tokenizer_b.id_to_piece(b_id).replace("▁", " ")
        return (
            bytes([int(piece[1:-1], 16)])
            if tokenizer_b.is_byte(b_id)
            else piece.encode()
        )

    def align_text(text: str | None) -> list[tuple[list[int], list[int]]]:
        a_encoding = tokenizer_a.encode(f" {text}", add_special_tokens=False)
        b_ids = tokenizer_b.encode(text or "")
        if not text or b"".join(map(get_piece_bytes, b_ids)) != f" {text}".encode():
            return []
        a_ids = a_encoding.ids
        a_ends = [0, *itertools.accumulate(map(len, a_encoding.tokens))]
        b_ends = [
            0,
            *itertools.accumulate(len(get_piece_bytes(b_id)) for b_id in b_ids),
        ]
        b_index_by_end = {end: n for n, end in enumerate(b_ends)}
        boundaries = [
            (n, b_index_by_end[end])
            for n, end in enumerate(a_ends)
            if end in b_index_by_end
        ]
        return [
            (a_ids[i:k], b_ids[j:m])
            for (i, j), (k, m) in itertools.pairwise(boundaries)
        ]

    return align_text


def format_groups(groups) -> str:
    return ";".join(
        "|".join(",".join(map(str, ids)) for ids in group) for group in groups
    )


def get_links(groups) -> list[tuple[int, int]]:
    return [(a_ids[-1], b_ids[-1]) for a_ids, b_ids in groups]


def reference_rows(rows, align_text) -> list[tuple]:
    doc_groups = [(doc_id, align_text(text)) for doc_id, text in rows]
    link_counts = Counter(
        link for _, groups in doc_groups for link in get_links(groups)
    )
    max_counts = Counter()
    for (_, b_id), n in link_counts.items():
        max_counts[b_id] = max(max_counts[b_id], n)
    return [
        (
            doc_id,
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            len(groups),
            sum(link_counts[link] == max_counts[link[1]] for link in get_links(groups)),
            sum(link_counts[link] for link in get_links(groups)),
            (
                hashlib.sha256(format_groups(groups).encode()).hexdigest()
                if groups
                else ""
            ),
        )
        for doc_id, groups in doc_groups
    ]


def test_ids_groups_and_counts_match_whole_text_encoding(
    either_spark, pair, plain_groups, monkeypatch
):
    monkeypatch.setattr(alignment, "_BYTES_AT_ONCE", 1_000)
    rng = random.Random(1)
    texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=i % 14)) for i in range(3_000)]
    aligned_df = alignment.align_tokens(documents(either_spark, enumerate(texts)), pair)
    assert (
        "Exchange" not in get_physical_plan(aligned_df)
        and count_python_workers_per_task(get_physical_plan(aligned_df)) == 1
    )

    materialized_df = materialize(aligned_df)
    doc_groups = [plain_groups(text) for text in texts]
    expected = [
        (
            doc_id,
            *(sum((group[side] for group in groups), []) for side in (0, 1)),
            len(groups),
            format_groups(groups),
        )
        for doc_id, groups in enumerate(doc_groups)
    ]
    assert_rows_equal(materialized_df.drop("links"), expected)
    link_counts = Counter(link for groups in doc_groups for link in get_links(groups))
    assert_rows_equal(
        alignment.count_links(materialized_df, pair),
        [(*link, n) for link, n in link_counts.items()],
    )


def test_stores_only_irregular_groups_as_pairs(spark, pair):
    aligned_df = alignment.align_tokens(
        documents(spark, [(1, "the cat sat"), (2, "1234")]), pair
    )
    regular_links, digit_links = (
        row.links for row in aligned_df.orderBy("doc_id").collect()
    )
    assert regular_links.same and not regular_links.irregular and digit_links.irregular


def test_query_matches_reference_on_sample_and_edge_cases(
    spark, tmp_path, data_root, plain_groups
):
    sample = pd.read_parquet(data_root / "sf0.001" / "documents.parquet")
    unalignable_rows = [(-1, None), (-2, ""), (-3, "a block ▁ amid words")]
    rows = [
        *zip(sample.doc_id, sample.text),
        *unalignable_rows,
        (-4, " "),
        *[(None, "again ")] * 2,
    ]
    rows += [(-5, generate_text("long", 90_000)), (-6, "x" * 20_000)]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = reference_rows(rows, plain_groups)
    assert all(
        (doc_id, 0, 0, 0, 0, 0, 0, "") in expected for doc_id, _ in unalignable_rows
    )
    assert_rows_equal(queries.token_alignment(spark, str(tmp_path)), expected)


def test_tied_links_score_as_best_and_unseen_links_do_not(spark, pair):
    # Tokenizer A encodes each number as one token; tokenizer B ends each with its token for 1.
    texts = ["11", "21", "21", "31", "31", "41"]
    aligned_df = materialize(
        alignment.align_tokens(documents(spark, enumerate(texts)), pair)
    )
    counts_df = alignment.count_links(aligned_df.where("doc_id < 5"), pair)
    scored_df = alignment.score_links(
        aligned_df.select("doc_id", "links"), counts_df, pair
    )
    assert_rows_equal(
        scored_df,
        [(0, 1, 0, 1), *((doc_id, 1, 1, 2) for doc_id in range(1, 5)), (5, 1, 0, 0)],
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no rows", "no tokens"])
def test_corpus_without_tokens_has_no_links(spark, tmp_path, plain_groups, rows):
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows_equal(
        queries.token_alignment(spark, str(tmp_path)),
        reference_rows(rows, plain_groups),
    )


def test_rejects_tokenizer_that_drops_whitespace():
    tokenizer_dir = Path(os.environ["TOKENIZER_DIR"])
    with pytest.raises(ValueError, match="byte-level"):
        TokenizerPair(
            tokenizer_dir / "word_bpe_49k.json", tokenizer_dir / "piece_bpe_32k.model"
        )
