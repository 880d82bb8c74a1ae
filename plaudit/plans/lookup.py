"""Table lookups for each word in an array column, preserving one row per input row."""

import json
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.plans.skew import skew_join
from plaudit.plans.workspace import materialize

MAX_INLINE_WORDS_SETTING = "spark.plaudit.maxInlineWords"
_DEFAULT_MAX_INLINE_WORDS = 20_000
_MAX_INLINE_WORD_BYTES = 200

Lookup = Callable[[Column], Column]


class WordLookupTable:
    """A lookup table mapping unique ``word`` strings to an ``entry`` of a fixed-width type.

    A table that passes a size check is inlined in the plan as a literal, so lookups need no
    shuffle. A larger table stays distributed and is joined to the words in the input.
    """

    def __init__(self, entries: DataFrame):
        self._entries = entries.select("word", "entry")

    @property
    def fits_in_tasks(self) -> bool:
        """Whether the table is small enough to inline, so that lookups need no shuffle."""
        return self._inline_lookup is not None

    def attach(self, df: DataFrame, words: Column) -> tuple[DataFrame, Lookup]:
        """Prepare ``df`` for looking up the elements of the array column ``words``.

        Returns the DataFrame, possibly with a helper column, and a function that maps a word to
        its entry, or to null if the word is not in the table.
        """
        if self.fits_in_tasks:
            return df, self._inline_lookup
        # Generated IDs are nondeterministic, so materialize them before using them as a join key.
        indexed = materialize(df.withColumn("_row", F.monotonically_increasing_id()))
        row_words = indexed.select(
            "_row", F.explode(F.array_distinct(words)).alias("word")
        )
        entries_col = f"_entries_{len(df.columns)}"
        row_entries = (
            skew_join(row_words, self._entries, "word")
            .groupBy("_row")
            .agg(
                F.map_from_entries(F.collect_list(F.struct("word", "entry"))).alias(
                    entries_col
                )
            )
        )
        joined = indexed.join(row_entries, "_row", "left").drop("_row")
        return joined, lambda word: F.col(entries_col)[word]

    @cached_property
    def _inline_lookup(self) -> Lookup | None:
        setting = self._entries.sparkSession.conf.get(MAX_INLINE_WORDS_SETTING, None)
        limit = int(setting or _DEFAULT_MAX_INLINE_WORDS)
        rows = self._entries.selectExpr(
            f"if(octet_length(word) <= {_MAX_INLINE_WORD_BYTES}, word, NULL) AS word",
            "hash(word) AS word_hash",
            "entry",
        ).take(limit + 1)
        if len(rows) > limit or any(row.word is None for row in rows):
            return None

        # Map lookups in Spark are linear scans, so hash the words into many small buckets.
        buckets: list[dict] = [{} for _ in range(len(rows) + 1)]
        for row in rows:
            buckets[row.word_hash % len(buckets)][row.word] = row.asDict(
                recursive=True
            )["entry"]
        entry_type = self._entries.schema["entry"].dataType.simpleString()
        bucket_maps = F.from_json(
            F.lit(json.dumps(buckets)), f"array<map<string, {entry_type}>>"
        )
        return lambda word: bucket_maps[F.pmod(F.hash(word), len(buckets))][word]
