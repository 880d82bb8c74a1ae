"""Test frame-compressed text and fill-in-the-middle examples against plain string slicing."""

import hashlib
import io
import random

import pandas as pd
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from plaudit.llm import frames, queries
from plaudit.llm.frames import Codec, Framed
from plaudit.llm.infilling import InfillingConfig
from plaudit.plans.workspace import materialize
from tests.llm.samples import (
    documents,
    get_physical_plan,
    generate_text,
    count_python_workers_per_task,
)
from tests.support import assert_rows_equal


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reference_example(doc_id: int | None, text: str, seed: int = 1) -> tuple:
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}")
    split_draw_a, split_draw_b, fim_draw, spm_draw = (
        int(digest[i : i + 8], 16) for i in range(0, 32, 8)
    )
    if (
        not text
        or any(sentinel in text for sentinel in ("<P>", "<S>", "<M>"))
        or fim_draw % 100 >= 90
    ):
        return doc_id, len(text), "plain", None, None, text
    start, end = sorted(draw % (len(text) + 1) for draw in (split_draw_a, split_draw_b))
    prefix = f"<P>{text[:start]}"
    middle = f"<M>{text[start:end]}"
    suffix = f"<S>{text[end:]}"
    fim_format, context = (
        ("spm", suffix + prefix) if spm_draw % 100 < 20 else ("psm", prefix + suffix)
    )
    return doc_id, len(text), fim_format, start, end - start, context + middle


@settings(deadline=None, database=None)
@given(st.text("ab<é😀", max_size=20), st.integers(1, 6), st.data())
def test_codec_select_and_index_match_string_slice_and_index(text, frame_chars, data):
    codec = Codec()
    start, end = sorted(data.draw(st.integers(0, len(text))) for _ in range(2))
    framed = codec.pack(text, frame_chars)
    selected = codec.select(framed, start, end)
    chunks = [chunk.decode() for chunk in codec.stream(selected)]
    assert "".join(chunks) == text[start:end] and all(chunks)
    assert selected.ends == [len("".join(chunks[: i + 1])) for i in range(len(chunks))]
    assert start == end or codec.index(framed, text[start:end]) == text.index(
        text[start:end]
    )


def test_select_decompresses_only_boundary_frames():
    codec = Codec()
    framed = codec.pack("0123456789" * 5, 10)
    # Corrupt all but the two boundary frames, so decompressing any other frame would fail.
    corrupted_frames = [
        frame if i in (1, 3) else b"spoiled" for i, frame in enumerate(framed.frames)
    ]
    first, middle, last = codec.select(
        Framed(corrupted_frames, framed.ends), 17, 32
    ).frames
    assert middle == b"spoiled" and list(codec.stream(Framed([first, last], []))) == [
        b"789",
        b"01",
    ]


def test_examples_match_reference_and_round_trip(spark):
    rng, config = random.Random(1), InfillingConfig()
    texts = ["".join(rng.choices("<<PSM>>aé😀\n\0", k=i % 40)) for i in range(1_500)]
    framed_df = materialize(
        config.frame(documents(spark, enumerate(texts)), frame_chars=4)
    )
    examples_df = config.draw(framed_df, seed=7)
    decoded_df = examples_df.select(
        *examples_df.columns[:-1],
        frames.to_text("example"),
        frames.to_text(config.restore()),
    )
    expected = [
        (*reference_example(doc_id, text, seed=7), text)
        for doc_id, text in enumerate(texts)
    ]
    assert {row[2] for row in expected} == {"plain", "psm", "spm"}
    assert any(row[4] == 0 for row in expected) and any("<M>" in text for text in texts)
    assert (
        "Exchange" not in get_physical_plan(decoded_df)
        and count_python_workers_per_task(get_physical_plan(decoded_df)) == 1
    )
    assert_rows_equal(decoded_df, expected)

    stream = io.BytesIO(
        b"".join(examples_df.where("doc_id = 39").first().example.frames)
    )
    reader = zstandard.ZstdDecompressor().stream_reader(stream, read_across_frames=True)
    assert reader.read().decode() == expected[39][5]


def test_query_matches_reference_on_sample_and_edge_cases(spark, tmp_path, data_root):
    sample = pd.read_parquet(data_root / "sf0.01" / "documents.parquet")
    rows = [
        *zip(sample.doc_id, sample.text),
        (-1, None),
        (-2, ""),
        (-3, "has <S> inside"),
    ]
    rows += [(2**62, generate_text("long", 300_000) + "😀"), *[(None, "no id")] * 2]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    examples = [
        (reference_example(doc_id, text or ""), text or "") for doc_id, text in rows
    ]
    expected = [
        (*example[:-1], sha256(example[-1]), sha256(text)) for example, text in examples
    ]
    assert_rows_equal(queries.infilling_digests(spark, str(tmp_path)), expected)


def test_empty_corpus_produces_no_examples(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows_equal(queries.infilling_digests(spark, str(tmp_path)), [])


@pytest.mark.parametrize("first", ["<M>", "", "M", "##", "S>x"])
def test_rejects_ambiguous_sentinels(first):
    with pytest.raises(ValueError, match="overlap"):
        InfillingConfig(sentinels=(first, "<M>", "<S>"))
