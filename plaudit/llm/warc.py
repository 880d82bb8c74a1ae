"""Derive a metadata record and a plain-text record from each response in a web archive.

Records follow ISO 28500 (WARC 1.1). Record parsing, digest verification and record assembly use
Spark expressions, and only the HTML is processed in Python. There is no shuffle, and record ids are
derived from the source record, so a retried task writes identical bytes.

Bodies are decompressed, decoded and parsed in chunks, and long texts are written as segmented
records, as defined by the standard. Pages of any size are thus fully converted in bounded memory.
"""

import gzip
import io
import itertools
import re
from collections.abc import Iterator, Mapping, Sequence
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from plaudit.llm.html_text import HtmlFragment, joined, parse_html
from plaudit.llm.payloads import (
    UnreadablePayloadError,
    iter_decoded_text,
    iter_entity_body,
)

HEADER_TERMINATOR = "\r\n\r\n"

# Spark's base-32 alphabet, followed by the RFC 4648 alphabet.
_BASE32_ALPHABETS = (
    "0123456789ABCDEFGHIJKLMNOPQRSTUV",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
)

_RECORD_PREFIX = b"WARC/"
_BATCH_BYTES = 8 << 20

SEGMENT_CHARS = 1 << 22

_HTML_TYPES = ("", "text/html", "application/xhtml+xml")

# The ``HtmlFragment`` fields, the segment number, the total text length in bytes (last segment
# only), and the reason if no text was extracted.
_SEGMENT_SCHEMA = """text string, title string, links array<struct<element: string, url: string>>,
              lost_markup boolean, segment int, total_length long, no_conversion string"""


def labelled_digest(data: Column) -> Column:
    """Return the base32 SHA-1 digest with a ``sha1:`` prefix, the format used by web archives."""
    digest = F.sha1(data)
    groups = (F.conv(F.substring(digest, pos, 10), 16, 32) for pos in range(1, 40, 10))
    digits = F.concat(*(F.lpad(group, 8, "0") for group in groups))
    return F.concat(F.lit("sha1:"), F.translate(digits, *_BASE32_ALPHABETS))


def record_id(*names: Column) -> Column:
    """Build a name-based UUID, so that the same inputs always produce the same record id."""
    digest = F.md5(F.concat_ws("\n", *names))
    uuid_pattern = "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$"
    return F.regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def format_header_block(fields: Mapping[str, Column]) -> Column:
    """Format a WARC header: the version line, the non-null fields and the closing blank line."""
    lines = (
        F.concat(
            F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), r"[\r\n]", " ")
        )
        for name, value in fields.items()
    )
    return F.concat(
        F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines), F.lit(HEADER_TERMINATOR)
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into rows of ``file`` path and ``record`` bytes.

    A ``.gz`` file, the usual format for crawls, is streamed by a single task and can be any size.
    Any other file is loaded fully into memory and must be under 2 GB. Spark would otherwise split
    it, and a reader starting mid-file cannot distinguish a record from a page that quotes one.

    A truncated final record is kept, and lines between records are skipped. A corrupt gzip file
    fails the job.
    """

    def split_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["file"].to_pylist(), batch["piece"])
        )
        for file_path, file_rows in itertools.groupby(rows, key=itemgetter(0)):
            for records in _iter_record_batches(
                _ReassembledStream(chunk.as_py() for _, chunk in file_rows)
            ):
                yield pa.record_batch(
                    {"file": [file_path] * len(records), "record": records}
                )

    file_col = F.col("_metadata.file_path").alias("file")
    is_gzip = F.col("_metadata.file_name").endswith(".gz")
    gzip_chunks = spark.read.text(str(path), lineSep=_RECORD_PREFIX.decode()).where(
        is_gzip
    )
    whole_files = spark.read.format("binaryFile").load(str(path)).where(~is_gzip)
    chunks = gzip_chunks.select(file_col, F.col("value").cast("binary").alias("piece"))
    chunks = chunks.union(whole_files.select(file_col, "content"))
    return chunks.mapInArrow(split_records, "file string, record binary")


def derive_records(records: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Derive a ``metadata`` and a ``conversion`` record for each response in the ``record`` column.

    Each output row has the ``keys`` of its source row, then ``record_type``, ``record_id``,
    ``refers_to`` (the response's id), ``target_uri``, ``source_digest`` (the payload digest),
    ``source_intact``, ``no_conversion``, ``segment``, and the record itself as ``header`` and
    ``content``. A metadata record is JSON with all WARC and HTTP headers of the response, plus its
    digests, title and links. A conversion record holds the visible text.

    After about ``SEGMENT_CHARS`` characters, the text overflows into ``continuation`` records and
    the links into additional metadata records, numbered by ``segment``. A response without text
    produces only metadata, and ``no_conversion`` gives the reason: ``not_text``,
    ``unknown_coding``, ``damaged_coding``, or ``decompression_bomb`` for nested compression that
    expands more than a single layer can.

    A response that is truncated or does not match its SHA-1 or SHA-256 digests is still processed,
    with ``source_intact`` set to false. An empty page produces an empty conversion, and malformed
    markup never fails the job. Nulls and non-response records are dropped. Duplicate rows produce
    duplicate records, other columns are ignored, and empty input returns no rows.
    """
    # Omit the struct when there are no keys, because an empty struct cannot be star-expanded.
    key_cols = [F.struct(*keys).alias("keys")] if keys else []
    segments = _explode_segments(_parse_responses(records.select(*key_cols, "record")))
    is_first = F.col("segment") == 1
    has_text = F.isnull("no_conversion")
    has_metadata = is_first | F.expr(
        "title IS NOT NULL OR size(links) > 0 OR lost_markup"
    )
    contents = F.stack(
        F.lit(2),
        *(F.lit("metadata"), F.when(has_metadata, _metadata())),
        *(F.when(is_first, "conversion").otherwise("continuation"), "text"),
    )
    is_metadata = F.col("record_type") == "metadata"
    is_continuation = F.col("record_type") == "continuation"
    is_segmented = is_continuation | (~is_metadata & F.isnull("total_length"))

    def derive_id(record_type: Column, *extra_cols: Column) -> Column:
        source_cols = map(F.col, ("refers_to", "target_uri", "block_digest"))
        return record_id(record_type, *source_cols, *extra_cols)

    conversion_id = derive_id(F.lit("conversion"))
    header = format_header_block(
        {
            "WARC-Type": F.col("record_type"),
            "WARC-Record-ID": F.col("record_id"),
            "WARC-Date": F.col("date"),
            "WARC-Target-URI": F.col("target_uri"),
            "WARC-Refers-To": F.when(~is_continuation, F.col("refers_to")),
            "WARC-Concurrent-To": F.when(is_metadata & has_text, conversion_id),
            "WARC-Segment-Number": F.when(is_segmented, F.col("segment")),
            "WARC-Segment-Origin-ID": F.when(is_continuation, conversion_id),
            "WARC-Segment-Total-Length": F.when(is_continuation, F.col("total_length")),
            "WARC-Block-Digest": labelled_digest(F.col("content")),
            "Source-Payload-Digest": F.col("source_digest"),
            "Content-Type": F.when(is_metadata, "application/json").when(
                ~is_continuation, "text/plain; charset=utf-8"
            ),
            "Content-Length": F.octet_length("content"),
        }
    )
    record_id_col = derive_id(
        F.col("record_type"), F.when(~is_first, F.col("segment").cast("string"))
    )
    return (
        segments.select("*", contents.alias("record_type", "content"))
        .where("content IS NOT NULL")
        .withColumn("record_id", record_id_col)
        .select(
            *["keys.*"] * len(key_cols),
            *("record_type", "record_id", "refers_to", "target_uri", "source_digest"),
            *(
                "source_intact",
                "no_conversion",
                "segment",
                header.alias("header"),
                "content",
            ),
        )
    )


def write_archives(derived: DataFrame, folder: str, compression: str = "gzip") -> None:
    """Write derived records as WARC files to a new directory, partitioned by record type.

    Continuation records are written to the ``conversion`` partition.
    """
    records = derived.select(
        "record_type", F.concat("header", "content").alias("record")
    )
    records = records.replace("continuation", "conversion", "record_type")
    records.write.partitionBy("record_type").text(
        str(folder), compression, lineSep=HEADER_TERMINATOR
    )


class _ReassembledStream(io.RawIOBase):
    """A byte stream that reassembles a file from chunks that were split on ``_RECORD_PREFIX``."""

    def __init__(self, chunks: Iterator[bytes]):
        self._pieces = chunks
        self._current = io.BytesIO(next(chunks))

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not (n_read := self._current.readinto(buffer)):
            if (chunk := next(self._pieces, None)) is None:
                break
            self._current = io.BytesIO(_RECORD_PREFIX + chunk)
        return n_read


def _iter_record_batches(raw_stream: io.RawIOBase) -> Iterator[list[bytes]]:
    stream = io.BufferedReader(raw_stream)
    if stream.peek(2).startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    records, n_bytes = [], 0
    while line := stream.readline():
        if not line.startswith(_RECORD_PREFIX):
            continue
        header = line + b"".join(iter(lambda: stream.readline() or b"\r\n", b"\r\n"))
        length_match = re.search(rb"(?im)^Content-Length:[ \t]*([0-9]{1,10})", header)
        records.append(
            header + b"\r\n" + stream.read(int(length_match[1]) if length_match else 0)
        )
        n_bytes += len(records[-1])
        if n_bytes >= _BATCH_BYTES:
            yield records
            records, n_bytes = [], 0
    if records:
        yield records


def _extract_header(message_col: str) -> Column:
    """Return everything before the first blank line. Searches by byte, so bodies may be binary."""
    return F.substring_index(F.col(message_col).cast("string"), HEADER_TERMINATOR, 1)


def _body_offset(header_col: str) -> Column:
    return F.octet_length(header_col) + len(HEADER_TERMINATOR) + 1


def _unfold_header(header_col: str) -> Column:
    return F.regexp_replace(F.make_valid_utf8(header_col), r"\r\n[ \t]+", " ")


def _get_header_field(header_col: str, name: str) -> Column:
    return F.trim(F.regexp_extract(header_col, rf"\n(?i:{name}):[ \t]*([^\r\n]*)", 1))


def _parse_header_fields(header_col: str) -> Column:
    """Parse a header into an ordered array of name-value pairs, since field names can repeat."""
    pattern = F.lit(r"\n([^:\r\n]+):[ \t]*([^\r\n]*)")
    pairs = F.arrays_zip(
        *(F.regexp_extract_all(header_col, pattern, group) for group in (1, 2))
    )
    return pairs.cast("array<struct<name: string, value: string>>")


def _digest_matches(declared: Column, data_col: str, computed_col: str) -> Column:
    """Return false only if the declared digest has a known format and does not match the data."""
    normalized = F.lower(declared)
    return (
        F.when(declared == F.col(computed_col), True)
        .when(
            normalized.rlike("^sha1:[0-9a-f]{40}$"),
            normalized.endswith(F.sha1(data_col)),
        )
        .when(
            normalized.rlike("^sha256:[0-9a-f]{64}$"),
            normalized.endswith(F.sha2(data_col, 256)),
        )
        .otherwise(
            ~normalized.startswith("sha1:") | (normalized == F.lower(computed_col))
        )
    )


def _parse_responses(records: DataFrame) -> DataFrame:
    length = _get_header_field("warc", "Content-Length").try_cast("int")
    block = F.substring(
        "record", _body_offset("raw_warc"), F.coalesce(length, F.length("record"))
    )
    is_intact = (
        length.eqNullSafe(F.length("block"))
        & _digest_matches(
            _get_header_field("warc", "WARC-Block-Digest"), "block", "block_digest"
        )
        & _digest_matches(
            _get_header_field("warc", "WARC-Payload-Digest"), "payload", "source_digest"
        )
    )
    codings = (
        _get_header_field("http", name)
        for name in ("Content-Encoding", "Transfer-Encoding")
    )
    warc_fields = {
        "refers_to": "WARC-Record-ID",
        "target_uri": "WARC-Target-URI",
        "date": "WARC-Date",
    }
    return (
        records.withColumns(
            {
                "record": F.col("record").cast("binary"),
                "raw_warc": _extract_header("record"),
            }
        )
        .where(F.col("raw_warc").rlike(r"(?s)^WARC/.*?\n(?i:WARC-Type:\s*response)\b"))
        .withColumn("warc", _unfold_header("raw_warc"))
        .withColumn("block", block)
        .withColumn("raw_http", _extract_header("block"))
        .withColumn("http", _unfold_header("raw_http"))
        .withColumn("payload", F.substr("block", _body_offset("raw_http")))
        .withColumn("payload_length", F.length("payload"))
        .withColumn("block_digest", labelled_digest(F.col("block")))
        .withColumn("source_digest", labelled_digest(F.col("payload")))
        .withColumns(
            {
                key: F.nullif(_get_header_field("warc", warc_fields[key]), F.lit(""))
                for key in warc_fields
            }
        )
        .withColumns(
            {"source_intact": is_intact, "codings": F.concat_ws(",", *codings)}
        )
        .withColumn("content_type", _get_header_field("http", "Content-Type"))
        .drop("record", "raw_warc", "block", "raw_http")
    )


def _metadata() -> Column:
    return F.to_json(
        F.struct(
            F.col("refers_to"),
            _parse_header_fields("warc").alias("warc_headers"),
            F.substring_index("http", "\r\n", 1).alias("status_line"),
            _parse_header_fields("http").alias("http_headers"),
            F.col("block_digest"),
            F.col("source_digest").alias("payload_digest"),
            F.col("payload_length"),
            F.col("source_intact").alias("intact"),
            *map(F.col, ("no_conversion", "segment", "title", "links")),
            F.nullif(F.col("lost_markup"), F.lit(False)).alias("lost_markup"),
        )
    )


def iter_page_segments(
    payload: bytes, content_type: str, codings: str
) -> Iterator[tuple]:
    """Yield a ``_SEGMENT_SCHEMA`` tuple for each segment of a payload, always at least one."""
    media_type = content_type.partition(";")[0].strip().lower()
    try:
        if media_type not in (*_HTML_TYPES, "text/plain"):
            raise UnreadablePayloadError("not_text")
        chunks = filter(
            None, iter_decoded_text(iter_entity_body(payload, codings), content_type)
        )
    except UnreadablePayloadError as error:
        yield *HtmlFragment(None), 1, None, str(error)
        return

    buffered = []
    n_chars = 0
    segment_number = 1
    n_bytes = 0
    for fragment in (
        parse_html(chunks) if media_type in _HTML_TYPES else map(HtmlFragment, chunks)
    ):
        if n_chars >= SEGMENT_CHARS:
            yield *joined(buffered), segment_number, None, None
            buffered = []
            n_chars = 0
            segment_number = segment_number + 1
        buffered.append(fragment)
        n_chars += _estimate_record_chars(fragment.text, fragment.links)
        n_bytes += len(fragment.text.encode())
    yield *joined(buffered), segment_number, n_bytes, None


def _estimate_record_chars(text: str | None, links: Sequence[tuple[str, str]]) -> int:
    """Estimate the serialized size of a text and its links, in characters."""
    return len(text or "") + sum(len(url) + 32 for _, url in links)


def _explode_segments(responses: DataFrame) -> DataFrame:
    """Explode responses into one row per segment, replacing the payload with the segment fields."""
    payload_cols = ["payload", "content_type", "codings"]
    segment_type = to_arrow_type(StructType.fromDDL(_SEGMENT_SCHEMA))

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            passthrough_batch = batch.drop_columns(payload_cols)
            for row_indices, segments in _iter_segment_batches(
                batch.select(payload_cols)
            ):
                yield passthrough_batch.take(row_indices).append_column(
                    "page", pa.array(segments, segment_type)
                )

    passthrough_df = responses.drop(*payload_cols)
    schema = StructType([*passthrough_df.schema]).add(
        "page", StructType.fromDDL(_SEGMENT_SCHEMA)
    )
    return responses.mapInArrow(explode_batches, schema).select(
        *passthrough_df.columns, "page.*"
    )


def _iter_segment_batches(
    batch: pa.RecordBatch,
) -> Iterator[tuple[list[int], list[tuple]]]:
    """Yield the source row indices and segments of a batch, in chunks of bounded size."""
    row_indices, segments, n_chars = [], [], 0
    for row_idx, values in enumerate(zip(*batch.columns)):
        for segment in iter_page_segments(*(value.as_py() for value in values)):
            if n_chars >= SEGMENT_CHARS:
                yield row_indices, segments
                row_indices, segments, n_chars = [], [], 0
            row_indices.append(row_idx)
            segments.append(segment)
            n_chars += _estimate_record_chars(segment[0], segment[2])
    yield row_indices, segments
