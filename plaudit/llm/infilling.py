"""Fill-in-the-middle (FIM) examples, generated from texts stored as seekable compressed frames.

A text is split into a prefix, a middle and a suffix, and the middle is moved to the end (Bavarian
et al., "Efficient Training of Language Models to Fill in the Middle", 2022). The corpus is framed
once. Each sample then decompresses at most the two frames that contain its split points, and
reorders the rest without decompressing them. Sampling is hash-based, so it is deterministic across
reruns and task retries. No shuffle is required.
"""

import itertools
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.llm import frames
from plaudit.llm.corpus import whole_text
from plaudit.llm.frames import Codec, Framed

PLAIN_FORMAT = "plain"

# The order of the prefix (0), middle (1) and suffix (2) in each FIM format.
_SEGMENT_ORDERS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}


@dataclass(frozen=True)
class InfillingConfig:
    """The sentinel tokens that precede the prefix, middle and suffix, and the FIM sampling rates.

    ``percent`` of all texts are transformed, and ``spm_percent`` of those put the suffix first.
    """

    sentinels: tuple[str, str, str] = ("<P>", "<M>", "<S>")
    percent: int = 90
    spm_percent: int = 20

    def __post_init__(self) -> None:
        has_substring = any(
            a in b for a, b in itertools.permutations(self.sentinels, 2)
        )
        suffixes = {token[i:] for token in self.sentinels for i in range(1, len(token))}
        if has_substring or any(
            token.startswith(tuple(suffixes)) for token in self.sentinels
        ):
            raise ValueError(
                "sentinels that overlap could not be found again in an example"
            )

    def frame(
        self, docs: DataFrame, frame_chars: int = frames.FRAME_CHARS
    ) -> DataFrame:
        """Return the table to store: ``doc_id``, the framed ``text`` and a ``has_sentinel`` flag.

        Null texts are treated as empty, and texts are never truncated. Duplicate rows and null ids
        pass through, other columns are ignored, and empty input returns no rows.
        """
        has_sentinel = reduce(or_, map(whole_text().contains, self.sentinels))
        framed = frames.from_text(whole_text(), frame_chars)
        return docs.select(
            "doc_id", framed.alias("text"), has_sentinel.alias("has_sentinel")
        )

    def draw(self, framed_docs: DataFrame, seed: int = 1) -> DataFrame:
        """Sample one FIM example per row.

        Returns ``doc_id``, ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and a framed
        ``example``. Only the seed and the id determine the format and the two split points among
        the text's ``n`` code points, so duplicate rows produce duplicate examples. A null id is
        treated as an empty string. Equal split points give an empty middle. A text that is empty or
        contains a sentinel is always ``plain``: it is returned unchanged, with both lengths null.
        """
        digest = F.sha2(
            F.concat_ws("", F.lit(f"{seed:d}:"), F.col("doc_id").cast("string")), 256
        )
        split_a, split_b, fim_draw, spm_draw = (
            F.conv(F.substring(digest, pos, 8), 16, 10).cast("long")
            for pos in (1, 9, 17, 25)
        )
        n = F.coalesce(F.try_element_at("text.ends", F.lit(-1)), F.lit(0))
        is_plain = (n == 0) | F.col("has_sentinel") | (fim_draw % 100 >= self.percent)
        form = (
            F.when(is_plain, PLAIN_FORMAT)
            .when(spm_draw % 100 < self.spm_percent, "spm")
            .otherwise("psm")
        )
        split_a = split_a % (n + 1)
        split_b = split_b % (n + 1)
        split_cols = (
            form.alias("form"),
            F.when(~is_plain, F.least(split_a, split_b)).alias("prefix_chars"),
            F.when(~is_plain, F.abs(split_a - split_b)).alias("middle_chars"),
        )
        udf_input = F.struct("text.frames", "text.ends", *split_cols)
        example = frames.apply_with_codec(
            self._rearrange, udf_input, f"{frames.FRAMED_TEXT_SCHEMA}, form string"
        )
        return framed_docs.select(
            "doc_id", n.alias("n"), *split_cols, example.alias("example")
        )

    def restore(self, example: Column | str = "example") -> Column:
        """Reconstruct an example's original framed text using only its format and sentinels."""
        return frames.apply_with_codec(
            self._put_back, example, frames.FRAMED_TEXT_SCHEMA
        )

    def _rearrange(self, codec: Codec, row: dict) -> tuple:
        text, form = Framed.of(row), row["form"]
        if form == PLAIN_FORMAT:
            return *text, form
        bounds = (
            0,
            row["prefix_chars"],
            row["prefix_chars"] + row["middle_chars"],
            text.length,
        )
        parts = []
        for i in _SEGMENT_ORDERS[form]:
            parts += [
                codec.pack(self.sentinels[i]),
                codec.select(text, bounds[i], bounds[i + 1]),
            ]
        return *Framed.joined(*parts), form

    def _put_back(self, codec: Codec, row: dict) -> Framed:
        example = Framed.of(row)
        if row["form"] == PLAIN_FORMAT:
            return example
        order = _SEGMENT_ORDERS[row["form"]]
        offsets = [
            *(codec.index(example, self.sentinels[i]) for i in order),
            example.length,
        ]
        segments = {
            i: codec.select(example, start + len(self.sentinels[i]), end)
            for i, (start, end) in zip(order, itertools.pairwise(offsets))
        }
        return Framed.joined(*(segments[i] for i in sorted(segments)))
