"""Test derived WARC records using synthetic pages, some of them deliberately corrupted."""

import base64
import gzip
import hashlib
import itertools
import json
import random
import tracemalloc
import uuid
import zlib
from encodings.aliases import aliases
from html.parser import HTMLParser

import pandas as pd
import pytest

from plaudit.llm import html_text, payloads, warc
from tests.llm.samples import get_physical_plan, with_clashing_columns
from tests.support import assert_rows_equal, frame, settings

HTML_PAGE = """<!DOCTYPE html><title>Caf&eacute; menu</title><style>p{}</style>
<script>let a = "</p>";</script><!-- <p>hidden --><h1>Crème  brûlée</h1>
<p>One <b>bold</b>ly, 1 < 2 &amp; <A title="a > b" HREF='/x?a=1&amp;copy=2'>more</A><br>Next"""
EXPECTED_TEXT = "Crème brûlée\nOne boldly, 1 < 2 & more\nNext"


def sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def response(
    name: str,
    body: bytes,
    http_headers: str = "Content-Type: text/html",
    **overrides: str,
) -> bytes:
    block = f"HTTP/1.1 200 OK\r\n{http_headers}\r\n\r\n".encode() + body
    warc_fields = {
        "Type": "response",
        "Record-ID": f"<{name}>",
        "Date": "2020-02-02T00:00:00Z",
        "Target-URI": f"http://example.com/{name}",
        "Payload-Digest": sha1(body),
    } | {field.replace("_", "-"): value for field, value in overrides.items()}
    header = "".join(
        f"WARC-{field}: {value}\r\n" for field, value in warc_fields.items()
    )
    return (
        f"WARC/1.0\r\n{header}content-length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def derive_warc_records(spark, records):
    records_df = with_clashing_columns(
        frame(spark, enumerate(records), "number int, record binary")
    )
    return warc.derive_records(records_df, keys=["number"])


def parse_header_fields(header: str) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in header.split("\r\n")[1:-2])


def test_derived_records_reference_response_and_preserve_headers(spark):
    http_headers = (
        "Content-Type: text/html;\r\n charset=latin-1\r\nSet-Cookie: a\r\nSet-Cookie: b"
    )
    body = HTML_PAGE.encode("latin-1")
    conversion, metadata = (
        derive_warc_records(spark, [response("a", body, http_headers)])
        .sort("record_type")
        .collect()
    )

    for row in (conversion, metadata):
        fields = parse_header_fields(row.header)
        content = row.content.encode()
        assert (fields["WARC-Type"], fields["WARC-Record-ID"]) == (
            row.record_type,
            row.record_id,
        )
        assert uuid.UUID(row.record_id.strip("<>")).version == 3
        assert fields["WARC-Refers-To"] == row.refers_to == "<a>"
        assert fields["WARC-Target-URI"] == "http://example.com/a"
        assert fields["WARC-Date"] == "2020-02-02T00:00:00Z"
        assert fields["Source-Payload-Digest"] == row.source_digest == sha1(body)
        assert fields["WARC-Block-Digest"] == sha1(content)
        assert fields["Content-Length"] == str(len(content))
    assert (
        parse_header_fields(metadata.header)["WARC-Concurrent-To"]
        == conversion.record_id
    )
    assert conversion.record_id != metadata.record_id
    assert conversion.content == EXPECTED_TEXT

    page_metadata = json.loads(metadata.content)
    assert page_metadata["title"] == "Café menu"
    assert page_metadata["links"] == [{"element": "a", "url": "/x?a=1&copy=2"}]
    assert [field["value"] for field in page_metadata["http_headers"]][1:] == ["a", "b"]
    assert {"name": "WARC-Payload-Digest", "value": sha1(body)} in page_metadata[
        "warc_headers"
    ]


def test_derive_records_handles_edge_cases(spark):
    compressed = gzip.compress(b"<p>packed")
    chunked = b"5\r\n%b\r\n%x\r\n%b\r\n0\r\n\r\n" % (
        compressed[:5],
        len(compressed) - 5,
        compressed[5:],
    )
    sha256 = f"sha256:{hashlib.sha256(b'hex').hexdigest()}"
    encoding_headers = "Transfer-Encoding: chunked\r\nContent-Encoding: gzip"
    cases = [
        (response("a", chunked, encoding_headers), True, "packed"),
        (
            response("b", b"\xff\r\n\r\n<b>", "Content-Type: text/plain"),
            True,
            "�\r\n\r\n<b>",
        ),
        (response("c", b"\x89PNG\xf0", "Content-Type: image/png"), True, None),
        (response("d", b"not gzip", "Content-Encoding: gzip"), True, None),
        (response("e", b"hex", Payload_Digest=sha256), True, "hex"),
        (response("f", b"altered", Payload_Digest=sha1(b"original")), False, "altered"),
        (response("g", b"cut short")[:-10], False, "cut"),
        (response("h", b"<p>long" * 200_000), True, "\n".join(["long"] * 200_000)),
        *[(response("i", b""), True, "")] * 2,
    ]
    ignored_records = [None, b"", b"\xff junk", response("j", b"", Type="request")]
    derived_df = derive_warc_records(
        spark, [record for record, _, _ in cases] + ignored_records
    )
    assert "Exchange" not in get_physical_plan(derived_df)
    assert_rows_equal(
        derived_df.where("record_type = 'metadata'").select("number", "source_intact"),
        [(i, is_intact) for i, (_, is_intact, _) in enumerate(cases)],
    )
    assert_rows_equal(
        derived_df.where("record_type = 'conversion'").select("number", "content"),
        [(i, text) for i, (_, _, text) in enumerate(cases) if text is not None],
    )
    assert_rows_equal(derive_warc_records(spark, []), [])


def test_archives_round_trip_exactly(spark, tmp_path):
    body_with_warc_header = (
        b"before\r\n\r\nWARC/1.0\r\nWARC-Type: response\r\n\r\nafter"
    )
    records = [
        response("a", HTML_PAGE.encode()),
        response("b", body_with_warc_header, "Content-Type: text/plain"),
    ]
    (tmp_path / "crawl").mkdir()
    (tmp_path / "crawl" / "1.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records))
    )
    (tmp_path / "crawl" / "2.warc").write_bytes(response("c", b""))

    derived_df = warc.derive_records(warc.read_archives(spark, tmp_path / "crawl"))
    warc.write_archives(derived_df, tmp_path / "derived")
    reloaded_df = warc.read_archives(spark, tmp_path / "derived")
    written_records = sorted(row.record for row in reloaded_df.collect())
    assert len(written_records) == 6
    assert written_records == sorted(
        (row.header + row.content).encode() for row in derived_df.collect()
    )


def test_read_preserves_bytes_across_batches_files_and_embedded_headers(
    spark, tmp_path
):
    rng = random.Random(1)
    bodies = [
        rng.randbytes(i * 999) + response("quoted", b"WWARC/WARC/") for i in range(30)
    ]
    records = [
        response(str(i), body, "Content-Type: image/png")
        for i, body in enumerate(bodies)
    ]
    files = {
        "members.warc.gz": b"".join(map(gzip.compress, records)),
        "solid.warc.gz": gzip.compress(b"stray line\r\n" + b"".join(records)),
        "plain.warc": b"".join(records),
        "misnamed.warc": gzip.compress(b"".join(records)),
    }
    for name, content in (
        files | {"empty.warc": b"", "empty.gz": gzip.compress(b"")}
    ).items():
        (tmp_path / name).write_bytes(content)

    small_batch_settings = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        "spark.sql.files.maxPartitionNum": "1",
        "spark.sql.files.maxPartitionBytes": "10000",
    }
    with settings(spark, small_batch_settings):
        rows = warc.read_archives(spark, tmp_path).collect()
    assert sorted((row.file.rpartition("/")[2], row.record) for row in rows) == sorted(
        (name, record.removesuffix(b"\r\n\r\n")) for name in files for record in records
    )


def test_gzip_file_is_streamed(spark, tmp_path):
    (tmp_path / "large.warc.gz").write_bytes(
        gzip.compress(response("a", b"page")) * 100
    )
    with settings(spark, {"spark.sql.sources.binaryFile.maxLength": "1000"}):
        assert len(warc.read_archives(spark, tmp_path).collect()) == 100


def test_truncated_gzip_file_fails_job(spark, tmp_path):
    compressed = gzip.compress(response("a", random.Random(1).randbytes(9000)))
    (tmp_path / "cut.warc.gz").write_bytes(compressed + compressed[:4000])
    with pytest.raises(Exception, match="cut.warc.gz"):
        warc.read_archives(spark, tmp_path).collect()


@pytest.mark.parametrize("opening", ["<a ", "<!--", "<script>", '<a b="', "<title "])
def test_repeated_unclosed_markup_is_parsed_in_one_pass(opening):
    assert parse_page("seen" + opening * 200_000).text == "seen"


def parse_page(page: str, piece_chars: int = 1 << 20) -> html_text.HtmlFragment:
    chunks = (page[i : i + piece_chars] for i in range(0, len(page), piece_chars))
    return html_text.joined(list(html_text.parse_html(chunks)))


def generate_malformed_html(rng: random.Random) -> str:
    tokens = """< </ > /> = " ' & &# &#x ; 0 00000000 65 99999999 amp not <!-- -- --> <p <a <br href
                <script </script <title> </title> <style> <? é 😀 word""".split()
    return "".join(rng.choices([*tokens, *"    \n\xa0\0"], k=rng.randrange(60)))


class ReferenceHtmlParser(HTMLParser):
    """Extract visible text using the standard library's HTML parser."""

    HIDDEN = ("script", "style", "title", "noscript", "template")

    def __init__(self, page: str):
        super().__init__()
        self.blocks, self.is_hidden = [""], False
        self.feed(page)
        self.close()
        self.text = "\n".join(
            filter(None, (" ".join(block.split()) for block in self.blocks))
        )

    def handle_starttag(self, tag, attributes):
        self.blocks += [""] * (tag in html_text.BLOCK_TAGS and not self.is_hidden)
        self.is_hidden |= tag in self.HIDDEN

    def handle_endtag(self, tag):
        self.blocks += [""] * (tag in html_text.BLOCK_TAGS and not self.is_hidden)
        self.is_hidden &= tag not in self.HIDDEN

    def handle_data(self, data):
        self.blocks[-1] += data * (not self.is_hidden)


def test_extracted_text_matches_reference_parser(data_root):
    pages = pd.read_parquet(data_root / "sf0.01" / "pages.parquet").html.dropna()
    for page in [
        *pages,
        HTML_PAGE,
        '<script src="a.js"/><p>Body &#000000000065;</p><title/>End',
    ]:
        assert (
            parse_page(page).text
            == parse_page(page, 97).text
            == ReferenceHtmlParser(page).text
        )


def test_parsing_is_independent_of_chunk_boundaries():
    rng = random.Random(1)
    for page in (generate_malformed_html(rng) for _ in range(5_000)):
        assert parse_page(page, rng.randint(1, 9)) == parse_page(page), page


@pytest.mark.parametrize(
    ("markup", "is_lost"),
    [
        ("<!--{}-->", False),
        ("<script>{}</script   >", False),
        ("<style {}>hidden</style>", False),
        ("<title>{}</title>", True),
        ('<img src="{}>" alt=">">', True),
        ("<img src='{}>'>", True),
        ("<b {}=   '>'>", True),
    ],
)
def test_oversized_markup_preserves_text_and_reports_loss(monkeypatch, markup, is_lost):
    monkeypatch.setattr(html_text, "MAX_MARKUP_CHARS", 24)
    for length in range(40, 70):
        fragment = parse_page(
            f"before {markup.format('x' * length)} after", piece_chars=1 + length % 3
        )
        assert (fragment.text, fragment.lost_markup) == ("before after", is_lost)


def test_edge_case_pages_are_converted_or_report_skip_reason(spark):
    raw_deflate = zlib.compress(b"<p>raw deflate", wbits=-zlib.MAX_WBITS)
    nested_gzip = gzip.compress(gzip.compress(bytes(20_000_000)))
    cases = [
        (b"<p>&#" + b"1" * 5_000 + b";!", "Content-Type: text/html", "�!", None),
        (
            b'<script src="a.js"/><p>Body</p>',
            "Content-Type: application/xhtml+xml",
            "Body",
            None,
        ),
        (raw_deflate, "Content-Encoding: deflate", "raw deflate", None),
        (gzip.compress(b"twice ") * 2, "Content-Encoding: gzip", "twice twice", None),
        (b"%PDF", "Content-Type: application/pdf", None, "not_text"),
        (b"packed", "Content-Encoding: br", None, "unknown_coding"),
        (b"not gzip", "Content-Encoding: gzip", None, "damaged_coding"),
        (nested_gzip, "Content-Encoding: gzip, gzip", None, "decompression_bomb"),
    ]
    rows = derive_warc_records(
        spark, [response("a", body, http_headers) for body, http_headers, _, _ in cases]
    ).collect()
    texts = {row.number: row.content for row in rows if row.record_type == "conversion"}
    for row in (row for row in rows if row.record_type == "metadata"):
        assert (texts.get(row.number), row.no_conversion) == cases[row.number][2:]
        assert json.loads(row.content).get("no_conversion") == row.no_conversion
    assert len(rows) == len(cases) + len(texts)


def test_fuzzed_records_do_not_fail_job(spark):
    rng = random.Random(2)
    charsets = "utf-8 utf-16 utf-32 utf-7 idna punycode hex rot13 unicode_escape gbk undefined no"
    encoders = {
        "": bytes,
        "gzip": gzip.compress,
        "deflate": zlib.compress,
        "chunked": bytes,
    }

    def maybe_corrupt(data: bytes) -> bytes:
        offset = rng.randrange(len(data) + 1)
        return rng.choice(
            [
                data,
                data,
                data[:offset],
                data[:offset] + rng.randbytes(3) + data[offset + 1 :],
            ]
        )

    def make_record(number: int) -> bytes:
        content_encoding = rng.choice(list(encoders))
        charset = rng.choice(charsets.split())
        body = maybe_corrupt(
            encoders[content_encoding](
                (generate_malformed_html(rng) + "+2AA- \\ud800").encode()
            )
        )
        http_headers = f"Content-Type: text/html; charset={charset}\r\nContent-Encoding: {content_encoding}"
        return maybe_corrupt(response(str(number), body, http_headers))

    rows = derive_warc_records(spark, map(make_record, range(3_000))).collect()
    skip_reasons = {
        row.number: row.no_conversion for row in rows if row.record_type == "metadata"
    }
    converted = {row.number for row in rows if row.record_type == "conversion"}
    assert len(converted) > 2_000
    assert converted == {
        number for number, reason in skip_reasons.items() if reason is None
    }


def test_random_bytes_decode_without_error_in_every_charset():
    rng = random.Random(3)
    control_sequences = [b"\x1b.J\x1bN!", b"\x1b$", b"\x1b(((((((((", b"\xff\xfe"]
    for charset, _ in itertools.product(sorted(set(aliases.values())), range(50)):
        chunks = [rng.choice([*control_sequences, rng.randbytes(9)]) for _ in range(6)]
        text = "".join(
            payloads.iter_decoded_text(iter(chunks), f"text/html; charset={charset}")
        )
        assert text.encode().decode() == text


def test_long_text_is_segmented_without_data_loss(spark, tmp_path):
    lines = [f"{i} {'é' * 1_000}" for i in range(10_000)]
    body = gzip.compress(("<p>".join(lines) + "<a href=last>").encode())
    derived_df = derive_warc_records(
        spark, [response("a", body, "Content-Encoding: gzip")]
    )
    first, *continuations = (
        derived_df.where("record_type != 'metadata'").orderBy("segment").collect()
    )
    text = "".join(row.content for row in (first, *continuations))
    assert len(continuations) > 1 and text == "\n".join(lines)
    assert (
        first.record_type == "conversion" and "WARC-Segment-Number: 1\r" in first.header
    )
    for number, fields in enumerate(
        (parse_header_fields(row.header) for row in continuations), 2
    ):
        assert (fields["WARC-Type"], fields["WARC-Segment-Number"]) == (
            "continuation",
            str(number),
        )
        assert (
            fields["WARC-Segment-Origin-ID"]
            == first.record_id
            != fields["WARC-Record-ID"]
        )
    assert fields["WARC-Segment-Total-Length"] == str(len(text.encode()))

    metadata_rows = derived_df.where("record_type = 'metadata'").collect()
    assert [
        link["url"]
        for row in metadata_rows
        for link in json.loads(row.content)["links"]
    ] == ["last"]
    warc.write_archives(derived_df, tmp_path / "out")
    reloaded_df = warc.read_archives(spark, tmp_path / "out" / "record_type=conversion")
    assert reloaded_df.count() == 1 + len(continuations)


def test_converts_300_mb_payload_in_bounded_memory():
    compressor = zlib.compressobj(1)
    chunk = b"x" * payloads.BLOCK_BYTES
    body = b"".join(
        [*(compressor.compress(chunk) for _ in range(300)), compressor.flush()]
    )
    tracemalloc.start()
    try:
        n_chars = sum(
            len(text)
            for text, *_ in warc.iter_page_segments(body, "text/html", "deflate")
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert n_chars == 300 * len(chunk) and peak_bytes < 40_000_000
