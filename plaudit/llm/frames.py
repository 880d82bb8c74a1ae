"""Store texts as seekable compressed frames.

A framed text is a struct of independent zstandard ``frames`` and their ``ends``, the cumulative
code point count at the end of each frame. A range is located by binary search on the ends, and only
partially covered frames are decompressed. Concatenated, the frames form a valid zstandard stream.

The column functions here take a single struct, so Spark runs nested calls in one Python worker.
"""

import bisect
import hashlib
import itertools
from collections.abc import Callable, Iterator
from typing import Any, NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

FRAMED_TEXT_SCHEMA = "frames array<binary>, ends array<long>"
FRAME_CHARS = 16_384


class Framed(NamedTuple):
    """A text stored as non-empty compressed frames."""

    frames: list[bytes]
    ends: list[int]

    @classmethod
    def of(cls, row: dict) -> "Framed":
        """Create an instance from a struct with at least the ``frames`` and ``ends`` fields."""
        return cls(row["frames"], row["ends"])

    @classmethod
    def joined(cls, *parts: "Framed") -> "Framed":
        """Concatenate framed texts without decompressing any frames."""
        starts = itertools.accumulate((part.length for part in parts), initial=0)
        ends = [start + end for part, start in zip(parts, starts) for end in part.ends]
        return cls([frame for part in parts for frame in part.frames], ends)

    @property
    def length(self) -> int:
        """The text length in code points."""
        return self.ends[-1] if self.ends else 0


class Codec:
    """Compresses, decompresses and slices framed texts, one frame at a time."""

    def __init__(self):
        self._compressor = zstandard.ZstdCompressor()
        self._expander = zstandard.ZstdDecompressor()

    def pack(self, text: str, frame_chars: int = FRAME_CHARS) -> Framed:
        """Compress text into frames of ``frame_chars`` code points. The last may be shorter."""
        chunks = (
            text[offset : offset + frame_chars]
            for offset in range(0, len(text), frame_chars)
        )
        frames = [self._compressor.compress(chunk.encode()) for chunk in chunks]
        return Framed(
            frames, [min(len(text), frame_chars * (i + 1)) for i in range(len(frames))]
        )

    def stream(self, text: Framed) -> Iterator[bytes]:
        """Iterate over the decompressed UTF-8 bytes of each frame."""
        return map(self._expander.decompress, text.frames)

    def select(self, text: Framed, start: int, end: int) -> Framed:
        """Slice the code point range ``[start, end)``, reusing fully covered frames as is."""
        if start >= end:
            return Framed([], [])
        first = bisect.bisect_right(text.ends, start)
        last = bisect.bisect_left(text.ends, end)
        frames = text.frames[first : last + 1]
        for i in {first, last}:
            frame_start = text.ends[i - 1] if i else 0
            if frame_start < start or end < text.ends[i]:
                frame_text = self._expander.decompress(text.frames[i]).decode()
                trimmed = frame_text[max(start - frame_start, 0) : end - frame_start]
                frames[i - first] = self._compressor.compress(trimmed.encode())
        return Framed(
            frames,
            [min(frame_end, end) - start for frame_end in text.ends[first : last + 1]],
        )

    def index(self, text: Framed, substring: str) -> int:
        """Return the offset of the first occurrence of ``substring``, which may span frames.

        Raises ``ValueError`` if it is not found.
        """
        window = ""
        for chunk, end in zip(self.stream(text), text.ends):
            window = window[-len(substring) :] + chunk.decode()
            if (pos := window.find(substring)) >= 0:
                return end - len(window) + pos
        raise ValueError(f"the text does not contain {substring!r}")


def apply_with_codec(
    convert: Callable[[Codec, Any], Any], column: Column | str, return_type: str
) -> Column:
    """Apply ``convert`` to each value of a non-null column. ``return_type`` is a DDL string."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def convert_batch(values: pa.Array) -> pa.Array:
        codec = Codec()
        return pa.array(
            [convert(codec, value) for value in values.to_pylist()], arrow_type
        )

    convert_batch.__name__ = convert.__name__
    return F.arrow_udf(convert_batch, return_type)(column)


def from_text(text: Column, frame_chars: int = FRAME_CHARS) -> Column:
    """Compress a non-null text column into framed texts."""
    if frame_chars < 1:
        raise ValueError("a frame needs at least one code point")

    def pack_frames(codec: Codec, plain_text: str) -> Framed:
        return codec.pack(plain_text, frame_chars)

    return apply_with_codec(pack_frames, text, FRAMED_TEXT_SCHEMA)


def to_text(framed: Column | str) -> Column:
    """Decompress a framed text column into strings."""

    def unpack_frames(codec: Codec, row: dict) -> str:
        return b"".join(codec.stream(Framed.of(row))).decode()

    return apply_with_codec(unpack_frames, framed, "string")


def sha256(framed: Column | str) -> Column:
    """Return the hex SHA-256 of a framed text's UTF-8 bytes, streaming one frame at a time."""

    def digest_frames(codec: Codec, row: dict) -> str:
        digest = hashlib.sha256()
        for chunk in codec.stream(Framed.of(row)):
            digest.update(chunk)
        return digest.hexdigest()

    return apply_with_codec(digest_frames, framed, "string")
