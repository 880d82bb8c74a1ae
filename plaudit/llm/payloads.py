"""Decode stored HTTP payloads to text in blocks, without holding a whole decoded body in memory."""

import codecs
import itertools
import re
import zlib
from collections.abc import Iterator, Sequence

BLOCK_BYTES = 1 << 20

_CHARSET_PATTERN = re.compile(rb"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)
_CHUNK_SIZE_PATTERN = re.compile(rb"([0-9A-Fa-f]++)[^\r\n]*+\r\n")

# HTML requires a page to declare its encoding within this many bytes.
_CHARSET_SNIFF_BYTES = 1024

# Text codecs that browsers do not support. Some of them would buffer the entire body.
_UNSUPPORTED_CHARSETS = (
    "idna",
    "punycode",
    "raw-unicode-escape",
    "unicode-escape",
    "utf-7",
)

# The zlib window bits to try for each encoding. Many servers send deflate without the zlib wrapper.
_WRAPPED = zlib.MAX_WBITS + 32
_RAW = -zlib.MAX_WBITS
_WINDOW_BITS_BY_ENCODING = {
    "gzip": [_WRAPPED],
    "x-gzip": [_WRAPPED],
    "deflate": [_WRAPPED, _RAW],
}

# The maximum compression ratio of one deflate layer. Only a nested decompression bomb exceeds it.
_MAX_DEFLATE_RATIO = 1032
_MAX_NESTING = 8


class UnreadablePayloadError(Exception):
    """Raised when no text can be read from a payload. The only argument is the reason code."""


def iter_entity_body(payload: bytes, encodings: str) -> Iterator[bytes]:
    """Dechunk and decompress a payload. A truncated body is read up to the point of truncation.

    Compressed bodies are validated up front, so ``UnreadablePayloadError`` is raised by this call
    and never during iteration. Its reason is ``unknown_coding``, ``damaged_coding`` or
    ``decompression_bomb``.
    """
    names = [
        name
        for name in encodings.lower().replace(",", " ").split()
        if name != "identity"
    ]
    if names[-1:] == ["chunked"]:
        payload, names = _dechunk(payload), names[:-1]
    if not _WINDOW_BITS_BY_ENCODING.keys() >= set(names):
        raise UnreadablePayloadError("unknown_coding")
    if len(names) > _MAX_NESTING:
        raise UnreadablePayloadError("decompression_bomb")
    layers = []
    for name in reversed(names):
        candidates = (
            [*layers, window_bits] for window_bits in _WINDOW_BITS_BY_ENCODING[name]
        )
        layers = next(
            (
                candidate
                for candidate in candidates
                if _can_decompress(payload, candidate)
            ),
            None,
        )
        if layers is None:
            raise UnreadablePayloadError("damaged_coding")
    return _pieces(payload, layers)


def iter_decoded_text(blocks: Iterator[bytes], content_type: str) -> Iterator[str]:
    """Decode using the header's charset, falling back to the page's and then to UTF-8.

    Invalid bytes are replaced with U+FFFD.
    """
    head = b""
    while len(head) < _CHARSET_SNIFF_BYTES and (block := next(blocks, b"")):
        head += block
    utf8_decoder = codecs.getincrementaldecoder("utf-8-sig")("replace")
    decoder = _get_declared_decoder(head, content_type) or utf8_decoder
    for block in itertools.chain(filter(None, [head]), blocks, [b""]):
        try:
            text = decoder.decode(block, not block)
        except (UnicodeError, RuntimeError):
            # Some decoders raise on an invalid start or escape sequence even with errors="replace".
            decoder, text = utf8_decoder, utf8_decoder.decode(block, not block)
        # Some charsets can decode to lone surrogates, which a string column cannot store.
        yield (
            text if decoder is utf8_decoder else text.encode(errors="replace").decode()
        )


def _get_declared_decoder(
    head: bytes, content_type: str
) -> codecs.IncrementalDecoder | None:
    charset_match = _CHARSET_PATTERN.search(
        content_type.encode() + b"\n" + head[:_CHARSET_SNIFF_BYTES]
    )
    if not charset_match or head.startswith(codecs.BOM_UTF8):
        return None
    try:
        # This also rejects codecs that are not text encodings.
        b"text".decode(charset := charset_match[1].decode(), "replace")
    except (LookupError, UnicodeError):
        return None
    codec = codecs.lookup(charset)
    return (
        None
        if codec.name in ("utf-8", *_UNSUPPORTED_CHARSETS)
        else codec.incrementaldecoder("replace")
    )


def _pieces(payload: bytes, layers: Sequence[int]) -> Iterator[bytes]:
    blocks = (
        payload[offset : offset + BLOCK_BYTES]
        for offset in range(0, len(payload), BLOCK_BYTES)
    )
    for window_bits in layers:
        blocks = filter(None, _inflate(blocks, window_bits))
    return blocks


def _can_decompress(payload: bytes, layers: Sequence[int]) -> bool:
    try:
        for n_bytes in itertools.accumulate(map(len, _pieces(payload, layers))):
            if n_bytes > _MAX_DEFLATE_RATIO * len(payload):
                raise UnreadablePayloadError("decompression_bomb")
    except zlib.error:
        return False
    return True


def _inflate(blocks: Iterator[bytes], window_bits: int) -> Iterator[bytes]:
    """Decompress a stream and any further gzip members, ignoring other trailing data as padding."""
    decompressor = zlib.decompressobj(window_bits)
    for data in blocks:
        has_pending_output = False
        while data or has_pending_output:
            if decompressor.eof:
                if not b"\x1f\x8b".startswith(data[:2]):
                    return
                decompressor = zlib.decompressobj(window_bits)
            yield (block := decompressor.decompress(data, BLOCK_BYTES))
            data = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
            has_pending_output = len(block) == BLOCK_BYTES and not decompressor.eof


def _dechunk(payload: bytes) -> bytes:
    """Decode chunked transfer encoding.

    Some crawlers dechunk the body but keep the header, so a payload without chunks is returned
    unchanged.
    """
    chunks, offset = [], 0
    while offset < len(payload) and (
        header := _CHUNK_SIZE_PATTERN.match(payload, offset)
    ):
        end = header.end() + int(header[1], 16)
        chunks.append(payload[header.end() : end])
        offset = end + 2 if chunks[-1] else len(payload)
    return b"".join(chunks) if chunks else payload
