"""Tokenize an Arrow batch of texts into hashed words, without creating a Python object per word."""

import itertools
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# The odd number nearest to 2**64 divided by the golden ratio.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)

_SLICE_BYTES = 1 << 19
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)
_LETTER_CODE_POINT_LIMIT = 0x33500
_SURROGATES = range(0xD800, 0xE000)
_UNSPACED_SCRIPTS = range(0x3040, 0xA000)


class Lists(NamedTuple):
    """A ragged array with one list per text. List ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    def sizes(self) -> np.ndarray:
        """Return the length of each list."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the parent list index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes())

    def sums(self) -> np.ndarray:
        """Return the sum of each list. The values must be integers."""
        return np.diff(np.append(0, np.cumsum(self.values))[self.bounds])

    def each(self) -> list[np.ndarray]:
        """Return the lists as views of ``values``."""
        return [
            self.values[start:end]
            for start, end in itertools.pairwise(self.bounds.tolist())
        ]

    def where(self, mask: np.ndarray) -> "Lists":
        """Filter each list by a boolean mask over ``values``."""
        indices = np.flatnonzero(mask)
        return Lists(self.values[indices], np.searchsorted(indices, self.bounds))

    def run_starts(self) -> np.ndarray:
        """Return a mask of the values that start a list or differ from the previous value."""
        is_run_start = np.ones(len(self.values) + 1, dtype=bool)
        is_run_start[1:-1] = self.values[1:] != self.values[:-1]
        is_run_start[self.bounds] = True
        return is_run_start[:-1]

    def sorted(self) -> "Lists":
        """Return a copy with each list sorted in ascending order."""
        sorted_lists = Lists(self.values.copy(), self.bounds)
        for values in sorted_lists.each():
            values.sort()
        return sorted_lists

    def distinct(self) -> "Lists":
        """Return a copy with each list sorted and deduplicated."""
        sorted_lists = self.sorted()
        return sorted_lists.where(sorted_lists.run_starts())

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array, reinterpreting hashes as signed, as Spark requires."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), values)

    def packed(self) -> pa.BinaryArray:
        """Pack into an Arrow binary array, which Spark transfers much faster than lists."""
        return pa.array([values.tobytes() for values in self.each()], pa.binary())


class HashedWords(NamedTuple):
    """The word hashes of each text, and each word's code point offsets within the batch."""

    hashes: Lists
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray


def build_symbol_table(is_word_char: Callable[[str], bool]) -> np.ndarray:
    """Build a lookup table from code point to 16-bit lowercase code (0 for non-word characters)."""
    code_points = np.array(
        [cp for cp in range(_LETTER_CODE_POINT_LIMIT) if is_word_char(chr(cp))]
    )
    lowercase = np.array([ord(chr(cp).lower()[0]) for cp in code_points.tolist()])
    surrogate_codes = _SURROGATES.start + lowercase % len(_SURROGATES)
    table = np.zeros(_LETTER_CODE_POINT_LIMIT + 1, dtype=np.uint16)
    table[code_points] = np.where(lowercase <= 0xFFFF, lowercase, surrogate_codes)
    return table


_ALPHANUMERIC_TABLE = build_symbol_table(str.isalnum)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit values."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def expand_ranges(starts: np.ndarray, ends: np.ndarray) -> Lists:
    """Expand each half-open range ``[start, end)`` into a list of integers."""
    bounds = np.concatenate([[0], np.cumsum(ends - starts)])
    return Lists(
        np.repeat(starts - bounds[:-1], ends - starts) + np.arange(bounds[-1]), bounds
    )


def unpack_hashes(packed: bytes) -> np.ndarray:
    """Decode one value produced by ``Lists.packed`` into an array of hashes."""
    return np.frombuffer(packed, dtype=np.uint64)


def iter_text_slices(texts: pa.Array, n_bytes: int = _SLICE_BYTES) -> Iterator[slice]:
    """Split a batch at text boundaries into slices of about ``n_bytes``, to bound memory use."""
    slice_ids = utf8_bytes(texts).bounds[:-1] // n_bytes
    split_points = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(texts)]
    return itertools.starmap(slice, itertools.pairwise(split_points))


def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches by applying ``iter_text_slices`` to their ``text`` column."""
    return (
        batch[text_slice]
        for batch in batches
        for text_slice in iter_text_slices(batch["text"])
    )


def symbols(texts: pa.Array, table: np.ndarray) -> Lists:
    """Map each text's code points through a lookup table from ``build_symbol_table``."""
    decoded = texts.to_pylist()
    code_points = np.frombuffer("".join(decoded).encode("utf-32-le"), dtype=np.uint32)
    return Lists(
        table.take(code_points, mode="clip"), np.cumsum([0, *map(len, decoded)])
    )


def hash_alphanumeric_words(
    texts: pa.Array, stem_length: int | None = None
) -> HashedWords:
    """Hash lowercased runs of letters and digits. Each kana or ideograph is a separate word.

    If ``stem_length`` is set, only that many leading characters of each word are hashed.
    """
    codes, bounds = symbols(texts, _ALPHANUMERIC_TABLE)
    cjk_positions = np.flatnonzero(
        (codes >= _UNSPACED_SCRIPTS.start) & (codes < _UNSPACED_SCRIPTS.stop)
    )
    starts, ends = _find_run_bounds(
        codes != 0, np.concatenate([bounds, cjk_positions, cjk_positions + 1])
    )
    hashed_ends = np.minimum(ends, starts + stem_length) if stem_length else ends
    hashes = _hash_ranges(codes.view(np.uint8), 2 * starts, 2 * hashed_ends)
    return HashedWords(
        Lists(hashes, np.searchsorted(starts, bounds)), starts, ends, bounds[:-1]
    )


def hash_whitespace_tokens(texts: pa.Array) -> Lists:
    """Hash the tokens delimited by ASCII whitespace, lowercasing only A-Z."""
    data, bounds = utf8_bytes(texts)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    is_upper = (data >= ord("A")) & (data <= ord("Z"))
    starts, ends = _find_run_bounds(~is_space, bounds)
    hashes = _hash_ranges(data + is_upper * np.uint8(32), starts, ends)
    return Lists(hashes, np.searchsorted(starts, bounds))


def window_hashes(words: Lists, width: int, stride: int = 1) -> np.ndarray:
    """Hash the n-gram of ``width`` words starting at each word, truncated at its text's end."""
    max_offset = (width - 1) * stride
    positions = np.arange(len(words.values)) + max_offset * words.owners()
    length = len(words.values) + max_offset * len(words.bounds)
    padded = np.zeros(length + max_offset, dtype=np.uint64)
    padded[positions] = words.values
    hashes = np.zeros(length, dtype=np.uint64)
    for offset in range(0, max_offset + 1, stride):
        hashes *= HASH_BASE
        hashes += padded[offset : offset + length]
    return mix(hashes[positions])


def count_remaining_words(words: Lists) -> np.ndarray:
    """Count the words from each word (inclusive) to the end of its text."""
    return np.repeat(words.bounds[1:], words.sizes()) - np.arange(len(words.values))


def utf8_bytes(texts: pa.Array) -> Lists:
    """Return a zero-copy view of the bytes of each string or binary value."""
    _, offsets, data = texts.buffers()
    offset_dtype = (
        np.int64 if texts.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    bounds = np.frombuffer(offsets, offset_dtype, texts.offset + len(texts) + 1)[
        texts.offset :
    ]
    content = np.frombuffer(data or b"", dtype=np.uint8)[bounds[0] : bounds[-1]]
    return Lists(content, bounds.astype(np.int64) - bounds[0])


def _find_run_bounds(
    mask: np.ndarray, split_points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    continues_run = np.zeros(len(mask) + 1, dtype=bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[split_points] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def _hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte range in 8-byte blocks, mixing each block with its position in the range."""
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    n_blocks = (ends - starts + 7) >> 3
    first_block_idx = np.cumsum(n_blocks) - n_blocks
    range_idx = np.repeat(np.arange(len(starts)), n_blocks)
    byte_offsets = (starts - 8 * first_block_idx)[range_idx] + 8 * np.arange(
        len(range_idx)
    )
    bytes_left = ends[range_idx] - byte_offsets
    blocks = uint64_view[byte_offsets] & _LOW_BYTE_MASKS.take(bytes_left, mode="clip")
    blocks += bytes_left.view(np.uint64) * HASH_BASE
    return np.diff(
        np.cumsum(mix(blocks))[first_block_idx + n_blocks - 1], prepend=np.uint64(0)
    )
