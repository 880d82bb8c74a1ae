"""Greedy string tiling of two word sequences, with running Karp-Rabin matching.

Prefix hashes give the hash of any window in constant time. A binary search finds the length of the
longest common unmarked run, and a single pass marks all tiles of that length. Pairs of matching
positions are never enumerated, so repeated words add no extra cost: each pass is linear, and an
item of ``m`` words has at most ``sqrt(2 m)`` distinct tile lengths.

See Wise, "String Similarity via Greedy String Tiling and Running Karp-Rabin Matching", 1993.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from plaudit.llm.words import HASH_BASE, mix

# Sentinel for a word that never matches because it is excluded or already covered by a tile.
BLANK = 0

_HASH_BASE_INVERSE = np.uint64(pow(int(HASH_BASE), -1, 1 << 64))


class Tile(NamedTuple):
    """A match of ``length`` words starting at ``item_at`` in the item and ``text_at`` in the text."""

    item_at: int
    text_at: int
    length: int


def greedy_string_tiling(
    item: Sequence[int], text: Sequence[int], min_match: int
) -> list[Tile]:
    """Repeatedly mark the longest common unmarked run of at least ``min_match`` words as a tile.

    Ties are broken by the earliest position in the item, then in the text. Tiles never overlap.
    """
    sequences = (_TilingSequence(item), _TilingSequence(text))
    tiles = []
    max_length = len(item)
    while length := _longest_match_length(*sequences, min_match, max_length):
        tiles += _mark_tiles(*sequences, length)
        for sequence in sequences:
            sequence.measure_runs()
        max_length = length - 1
    return tiles


class _TilingSequence:
    """A sequence of ``words``, where ``run[i]`` is the length of the unmarked run starting at i."""

    def __init__(self, words: Sequence[int]):
        self.words = np.array(words, dtype=np.int64)
        terms = mix(self.words.view(np.uint64)) * np.cumprod(
            np.full(len(words), HASH_BASE)
        )
        self._prefixes = np.concatenate(
            [np.zeros(1, dtype=np.uint64), np.cumsum(terms)]
        )
        self._shifts_back = np.cumprod(np.full(len(words), _HASH_BASE_INVERSE))
        self.measure_runs()

    def measure_runs(self) -> None:
        positions = np.arange(len(self.words))
        blank_positions = np.where(self.words == BLANK, positions, len(positions))
        self.run = np.minimum.accumulate(blank_positions[::-1])[::-1] - positions

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and hashes of all windows of ``length`` unmarked words."""
        starts = np.flatnonzero(self.run >= length)
        sums = self._prefixes[starts + length] - self._prefixes[starts]
        return starts, sums * self._shifts_back[starts]


def _longest_match_length(
    item: _TilingSequence, text: _TilingSequence, min_length: int, max_length: int
) -> int:
    """Return the longest window length within the bounds that has a hash match, or 0 if none."""

    def has_match(length: int) -> bool:
        item_hashes = np.sort(item.windows(length)[1])
        text_hashes = text.windows(length)[1]
        return (
            item_hashes.take(np.searchsorted(item_hashes, text_hashes), mode="clip")
            == text_hashes
        ).any()

    low = min_length
    high = int(min(max_length, item.run.max(initial=0), text.run.max(initial=0)))
    if high < low or not has_match(low):
        return 0
    # A verbatim copy is the common case, so try the maximum length first.
    candidate = high
    while low < high:
        low, high = (candidate, high) if has_match(candidate) else (low, candidate - 1)
        candidate = (low + high + 1) // 2
    return low


def _mark_tiles(
    item: _TilingSequence, text: _TilingSequence, length: int
) -> Iterator[Tile]:
    """Match each item window, in order, to the first equal unmarked text window and mark both."""
    item_starts, item_hashes = item.windows(length)
    text_starts, text_hashes = text.windows(length)
    order = np.argsort(text_hashes, kind="stable")
    text_starts, text_hashes = text_starts[order], text_hashes[order]
    lows, highs = (
        np.searchsorted(text_hashes, item_hashes, side) for side in ("left", "right")
    )

    def is_marked(sequence: _TilingSequence, start: int) -> bool:
        # Checking the endpoints is enough: an overlapping tile of the same length must cover one.
        return (
            sequence.words[start] == BLANK
            or sequence.words[start + length - 1] == BLANK
        )

    next_unmarked: dict[int, int] = {}
    for item_at, low, high in np.column_stack([item_starts, lows, highs])[
        lows < highs
    ].tolist():
        if is_marked(item, item_at):
            continue
        cursor = next_unmarked.get(low, low)
        while cursor < high and is_marked(text, text_starts[cursor]):
            cursor += 1
        next_unmarked[low] = cursor
        item_window = item.words[item_at : item_at + length]
        for text_at in map(int, text_starts[cursor:high]):
            if np.array_equal(item_window, text.words[text_at : text_at + length]):
                item_window[:] = text.words[text_at : text_at + length] = BLANK
                yield Tile(item_at, text_at, length)
                break
