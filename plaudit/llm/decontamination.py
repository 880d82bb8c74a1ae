"""Detect benchmark items in documents with greedy string tiling, even when they are reordered.

A *seed* is an n-gram of ``min_match`` words, and every tile consists of seeds present on both
sides. A single corpus scan therefore reduces each document to its *hits*: the seeds that pass a
Bloom filter of the benchmark's seeds. Hits are joined to items by seed, and each pair that could
reach the coverage threshold is tiled from its shared seeds alone. No document text is shuffled, the
benchmark can be of any size, and a single document may contain the entire benchmark.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.llm import bloom
from plaudit.llm.corpus import frugal_steps, text_hash, whole_text, anti_join_documents
from plaudit.llm.linking import threshold_to_fraction
from plaudit.llm.tiling import BLANK, greedy_string_tiling
from plaudit.llm.words import (
    Lists,
    hash_alphanumeric_words,
    iter_text_slices,
    split_batches,
    window_hashes,
    count_remaining_words,
)
from plaudit.plans.skew import skew_join
from plaudit.plans.workspace import leaves_one_table, materialize

# Seeds that occur more than this many times in the benchmark are treated as template text.
_TEMPLATE_REPEAT_THRESHOLD = 16


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, min_coverage: float = 0.5, min_match: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``coverage`` and ``tiles`` per document and leaked item.

    ``coverage`` is the fraction of the item's words covered by tiles of at least ``min_match``
    words, in any order. An item has leaked if its coverage is at least ``min_coverage``. Matching
    ignores case, punctuation and whitespace. Each tile has its code point offsets in the document
    (``start``, ``end`` exclusive), the index of its first word in the item (``item_word``) and its
    length (``n_words``).

    Null or empty texts and items shorter than ``min_match`` never match. Duplicate documents are
    reported separately, while duplicate items are reported once. Null ids are preserved, other
    columns are ignored, and the result is empty if either input is empty.
    """
    leaks = _find_leaks_per_row(docs, benchmark, min_coverage, min_match).where(
        "coverage IS NOT NULL"
    )
    return leaks.select("doc_id", "item_id", "coverage", "tiles")


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, min_coverage: float = 0.5, min_match: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the highest-coverage leak per row.

    Leaks are defined as in ``find_leaks``. Ties are broken by the smallest ``item_id``. A clean row
    has a coverage of 0 and a null item.
    """
    top_leak = F.expr(
        "min(struct(-coverage AS order, item_id, coverage, tiles)) AS worst"
    )
    return (
        _find_leaks_per_row(docs, benchmark, min_coverage, min_match)
        .groupBy("row_number", "doc_id")
        .agg(F.count("coverage").alias("n_items"), top_leak)
        .selectExpr(
            "doc_id",
            "n_items > 0 AS contaminated",
            "n_items",
            "coalesce(worst.coverage, 0D) AS coverage",
            "worst.item_id",
            "worst.tiles",
        )
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, min_coverage: float = 0.5, min_match: int = 4
) -> DataFrame:
    """Drop the rows in which ``find_leaks`` detects a leak, preserving all columns."""
    leaks = _find_leaks_per_row(docs, benchmark, min_coverage, min_match).where(
        "coverage IS NOT NULL"
    )
    return anti_join_documents(
        docs, materialize(leaks.select("doc_id", "text_hash").distinct())
    )


@leaves_one_table
def _find_leaks_per_row(
    docs: DataFrame, benchmark: DataFrame, min_coverage: float, min_match: int
) -> DataFrame:
    """Left join each document to its leaks. Clean documents get null leak columns."""
    if min_match < 1:
        raise ValueError("a tile needs at least one word")
    with frugal_steps(docs.sparkSession):
        items = materialize(
            _prepare_benchmark_items(
                benchmark, threshold_to_fraction(min_coverage), min_match
            )
        )
        doc_hits = _with_seed_hits(docs, items, min_match)
        hits = doc_hits.selectExpr("row_number", "inline(hits)")
        candidates = materialize(
            _find_candidate_pairs(doc_hits, _build_seed_index(items, min_match))
        )
        leaks = materialize(
            skew_join(
                _collect_shared_hits(candidates, items, hits),
                items.drop("seeds"),
                "item_number",
            )
            .withColumn("tiles", _compute_tiles(min_match))
            .withColumn(
                "covered",
                F.expr("aggregate(tiles.n_words, 0, (total, n) -> total + n)"),
            )
            .where("covered >= needed")
            .selectExpr(
                "row_number",
                "item_id",
                "covered / size(item_words) AS coverage",
                "tiles",
            )
        )
    return doc_hits.drop("hits").join(leaks, "row_number", "left")


def _prepare_benchmark_items(
    benchmark: DataFrame, min_coverage: Fraction, min_match: int
) -> DataFrame:
    """Return each item's word hashes, seeds and the covered word count ``needed`` for a leak."""

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = hash_alphanumeric_words(batch["text"]).hashes
            windows = Lists(window_hashes(words, min_match), words.bounds)
            seeds = windows.where(count_remaining_words(words) >= min_match).to_arrow()
            yield pa.record_batch(
                {
                    "item_id": batch["item_id"],
                    "item_words": words.to_arrow(),
                    "seeds": seeds,
                }
            )

    texts = benchmark.select("item_id", whole_text().alias("text")).distinct()
    schema = f"{texts.drop('text').schema.toDDL()}, item_words array<long>, seeds array<long>"
    return texts.mapInArrow(tokenize_batches, schema).selectExpr(
        "*",
        "monotonically_increasing_id() AS item_number",
        f"ceil(size(item_words) * {min_coverage.numerator}L / {min_coverage.denominator}) AS needed",
    )


def _find_seed_hits(
    texts: pa.Array, seed_filter: np.ndarray, seed_length: int
) -> pa.ListArray:
    words, starts, ends, text_starts = hash_alphanumeric_words(texts)
    seeds = window_hashes(words, seed_length)
    is_hit = bloom.passes(seed_filter, seeds) & (
        count_remaining_words(words) >= seed_length
    )
    hit_seeds = Lists(seeds, words.bounds).where(is_hit)
    word_indices = np.flatnonzero(is_hit)
    text_indices = hit_seeds.owners()
    columns = {
        "seed": hit_seeds.values.view(np.int64),
        "word": word_indices - words.bounds[text_indices],
        "start": starts[word_indices] - text_starts[text_indices],
        "end": ends[word_indices + seed_length - 1] - text_starts[text_indices],
    }
    hits = pa.record_batch(columns).to_struct_array()
    return pa.ListArray.from_arrays(hit_seeds.bounds.astype(np.int32), hits)


def _with_seed_hits(docs: DataFrame, items: DataFrame, min_match: int) -> DataFrame:
    """Return each row's ``hits``, each with a ``seed``, first ``word`` index and offsets."""
    seeds = items.selectExpr("explode(seeds)")
    seed_filter = docs.sparkSession.sparkContext.broadcast(bloom.build_filter(seeds))

    @F.arrow_udf("array<struct<seed: long, word: long, start: long, end: long>>")
    def find_hits(texts: pa.Array) -> pa.Array:
        chunks = [
            _find_seed_hits(texts[part], seed_filter.value, min_match)
            for part in iter_text_slices(texts)
        ]
        return pa.concat_arrays(chunks)

    row_id = F.monotonically_increasing_id().alias("row_number")
    hits = find_hits(whole_text()).alias("hits")
    doc_hits = materialize(docs.select(row_id, "doc_id", text_hash(), hits))
    seed_filter.destroy()
    return doc_hits


def _build_seed_index(items: DataFrame, min_match: int) -> DataFrame:
    """Build an inverted index from seeds to benchmark items.

    ``may_cover`` is an upper bound on the words that a seed covers in an item, and ``lacking`` is
    the number of words that must still be covered for the item to leak.

    Template text would pair every document that contains it with every item that contains it.
    Template seeds are therefore excluded from the join and their words are assumed to be covered,
    unless they alone could reach the item's coverage threshold.
    """
    seeds = items.selectExpr("item_number", "needed", "posexplode(seeds) AS (at, seed)")
    template_seeds = (
        seeds.groupBy("seed").count().where(f"count > {_TEMPLATE_REPEAT_THRESHOLD}")
    )
    flagged_seeds = skew_join(
        seeds, template_seeds.selectExpr("seed", "true AS is_template"), "seed", "left"
    )
    template_coverage = (
        flagged_seeds.where("is_template")
        .selectExpr(
            "item_number",
            "needed",
            f"explode(sequence(at, at + {min_match - 1})) AS word",
        )
        .groupBy("item_number", "needed")
        .agg(F.count_distinct("word").alias("presumed"))
        .where("presumed < needed")
        .drop("needed")
    )
    return materialize(
        flagged_seeds.join(template_coverage, "item_number", "left")
        .where("is_template IS NULL OR presumed IS NULL")
        .groupBy(
            "seed", "item_number", F.expr("needed - coalesce(presumed, 0) AS lacking")
        )
        .agg((F.count("*") * min_match).alias("may_cover"))
    )


def _find_candidate_pairs(doc_hits: DataFrame, seed_index: DataFrame) -> DataFrame:
    seeds = doc_hits.selectExpr(
        "row_number", "explode(array_distinct(hits.seed)) AS seed"
    )
    return (
        skew_join(seeds, seed_index, "seed")
        .groupBy("row_number", "item_number", "lacking")
        .agg(F.sum("may_cover").alias("may_cover"))
        .where("may_cover >= lacking")
        .select("row_number", "item_number")
    )


def _collect_shared_hits(
    candidates: DataFrame, items: DataFrame, hits: DataFrame
) -> DataFrame:
    """Collect the ``hits`` shared by each candidate pair, with their ``item_word`` index."""
    pair_key = ["row_number", "item_number"]
    seeds = (
        skew_join(candidates, items.select("item_number", "seeds"), "item_number")
        .selectExpr(*pair_key, "posexplode(seeds) AS (item_word, seed)")
        .groupBy(*pair_key, "seed")
        .agg(F.min("item_word").alias("item_word"))
    )
    # Force a sort-merge join: the planner cannot size the exploded rows and might broadcast them.
    return materialize(
        seeds.join(hits.hint("merge"), ["row_number", "seed"])
        .groupBy(*pair_key)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(word, item_word, start, end))) AS hits"
            )
        )
    )


def _tile_pair(
    item_words: list[int], hits: list[dict], seed_length: int
) -> list[tuple[int, int, int, int]]:
    """Reconstruct the document words covered by hits, with ``BLANK`` for gaps, and tile them."""
    doc_words, hit_by_pos, prev_end = [], {}, 0
    for hit in hits:
        if hit["word"] > prev_end:
            doc_words.append(BLANK)
        overlap = max(prev_end - hit["word"], 0)
        hit_by_pos[len(doc_words) - overlap] = hit
        doc_words += item_words[
            hit["item_word"] + overlap : hit["item_word"] + seed_length
        ]
        prev_end = hit["word"] + seed_length
    return sorted(
        (
            hit_by_pos[doc_pos]["start"],
            hit_by_pos[doc_pos + length - seed_length]["end"],
            item_pos,
            length,
        )
        for item_pos, doc_pos, length in greedy_string_tiling(
            item_words, doc_words, seed_length
        )
    )


def _compute_tiles(min_match: int) -> Column:
    field_names = ("start", "end", "item_word", "n_words")
    tiles_type = pa.list_(pa.struct([(name, pa.int32()) for name in field_names]))

    @F.arrow_udf("array<struct<start: int, end: int, item_word: int, n_words: int>>")
    def tile(items: pa.Array, shared_hits: pa.Array) -> pa.Array:
        pairs = zip(items, shared_hits, strict=True)
        tiles = [
            _tile_pair(item.as_py(), hits.as_py(), min_match) for item, hits in pairs
        ]
        return pa.array(tiles, tiles_type)

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for the later filter.
    return tile.asNondeterministic()("item_words", "hits")
