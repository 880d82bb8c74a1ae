"""Interpolated Kneser-Ney character n-gram models, counted and estimated with Spark.

Models are not pruned. Regardless of size, they are stored as sorted hash arrays in memory-mapped
shards, so texts are scored without a shuffle.

Texts are normalized to lowercase letters, with a single boundary symbol between words. A symbol
takes 16 bits, so an n-gram of up to four symbols packs into one 64-bit integer with its last symbol
in the lowest bits: a shift gives its context and a mask its suffix. Hashing these integers is
collision-free.

See Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling", 1998.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.llm.shards import ENTRIES_PER_SHARD, MemoryMappedShards, write_shards
from plaudit.llm.words import Lists, iter_text_slices, build_symbol_table, symbols
from plaudit.plans.skew import skew_join
from plaudit.plans.workspace import leaves_one_table, materialize

NGRAM_ORDER = 4

_SYMBOL_BITS = 16
_LETTERS = build_symbol_table(str.isalpha)

# Each distinct n-gram is looked up once per slice, so larger slices save more lookups.
_SLICE_BYTES = 1 << 20

# Caps the probabilities held in memory, regardless of the number of models and distinct n-grams.
_MAX_CELLS_PER_BATCH = 1 << 21


def extract_char_ngrams(texts: pa.Array) -> Lists:
    """Return the n-gram ending at each symbol of each text. A text without letters has none."""
    encoded = symbols(pc.utf8_replace_slice(texts, 2**31, 2**31, " "), _LETTERS)
    is_letter = encoded.values != 0
    codes, bounds = encoded.where(is_letter | np.roll(is_letter, 1))
    reversed_codes = np.concatenate(
        [codes[::-1], np.zeros(NGRAM_ORDER, dtype=np.uint16)]
    ).astype("<u2")
    ngrams = np.ndarray(len(codes), "<u8", reversed_codes, strides=(2,))[::-1].copy()
    for offset in range(NGRAM_ORDER - 1):
        ngrams[bounds[:-1][np.diff(bounds) > offset] + offset] &= _ngram_mask(
            offset + 1
        )
    return Lists(ngrams, bounds)


def count_ngrams(texts: DataFrame) -> DataFrame:
    """Return the count ``n`` of each ``gram`` within each integer ``group`` of texts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in pc.unique(batch["group"]):
                group_texts = batch["text"].filter(pc.equal(batch["group"], group))
                ngrams = (
                    extract_char_ngrams(group_texts[s]).values
                    for s in iter_text_slices(group_texts, _SLICE_BYTES)
                )
                slice_counts = pa.chunked_array(
                    [pc.value_counts(chunk.view(np.int64)) for chunk in ngrams]
                )
                grouped = pa.Table.from_struct_array(slice_counts).group_by(
                    "values", use_threads=False
                )
                totals = grouped.aggregate([("counts", "sum")]).rename_columns(
                    ["gram", "n"]
                )
                yield from totals.append_column(
                    "group", pa.repeat(group, len(totals))
                ).to_batches()

    counts = texts.select("group", "text").mapInArrow(
        count_partition, "gram long, n long, group int"
    )
    return counts.groupBy("group", "gram").agg(F.sum("n").alias("n"))


@leaves_one_table
def estimate_models(counts: DataFrame) -> DataFrame:
    """Estimate a model for each ``group`` in ``counts``, with rows per ``order`` and ``key``.

    For an n-gram, ``share`` is its discounted probability. For a context (``is_context``), it is
    the backoff weight given to the next lower order.
    """
    ngrams = materialize(_add_lower_order_counts(counts))
    n1, n2 = (F.count_if(F.col("n") == n) for n in (1, 2))
    discount = F.least(F.greatest((n1 + 1) / (n1 + 2 * n2 + 2), F.lit(0.1)), F.lit(0.9))
    discounts = ngrams.groupBy("group", "order").agg(discount.alias("discount"))

    context_keys = ["group", "order", "context"]
    totals = materialize(
        ngrams.groupBy(*context_keys)
        .agg(F.sum("n").alias("total"), F.count("*").alias("n_grams"))
        .join(F.broadcast(discounts), ["group", "order"])
    )
    discounted_probs = skew_join(ngrams, totals, context_keys).selectExpr(
        "`group`", "`order`", "false", "gram", "(n - discount) / total"
    )
    backoff_weights = totals.selectExpr(
        "`group`", "`order`", "true", "context", "discount * n_grams / total"
    )
    return discounted_probs.union(backoff_weights).toDF(
        "group", "order", "is_context", "key", "share"
    )


def write_model_shards(
    estimates: DataFrame, entries_per_shard: int = ENTRIES_PER_SHARD
) -> tuple[str, ...]:
    """Write the output of ``estimate_models`` as shards. One lookup finds a key in all models."""
    column = _shard_column_index(
        F.col("group"), F.col("order"), F.col("is_context").cast("int")
    )
    entries = estimates.select(
        "key", column.alias("column"), F.col("share").alias("value")
    )
    return write_shards(entries, entries_per_shard)


def probabilities(
    models: MemoryMappedShards,
    groups: Sequence[int],
    ngrams: np.ndarray,
    order: int = NGRAM_ORDER,
) -> np.ndarray:
    """Return P(last symbol | context) for each n-gram (column) under each group's model (row)."""
    if not order:
        return np.full((len(groups), len(ngrams)), 2.0**-_SYMBOL_BITS)
    suffixes, suffix_indices = _dictionary_encode(ngrams & _ngram_mask(order - 1))
    contexts, context_indices = _dictionary_encode(ngrams >> np.uint64(_SYMBOL_BITS))
    ngram_cols, context_cols = (
        [_shard_column_index(group, order, kind) for group in groups] for kind in (0, 1)
    )
    result = probabilities(models, groups, suffixes, order - 1).take(
        suffix_indices, axis=1
    )
    result *= models.look_up(contexts, context_cols, absent=1.0).take(
        context_indices, axis=1
    )
    result += models.look_up(ngrams, ngram_cols, absent=0.0)
    return result


def cross_entropies(
    models: MemoryMappedShards, groups: Sequence[int], texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's (row) bits per symbol under each group's model, and its symbol count."""
    bits = np.zeros((len(texts), len(groups)))
    lengths = np.zeros(len(texts), dtype=np.int64)
    for text_slice in iter_text_slices(texts, _SLICE_BYTES):
        ngrams = extract_char_ngrams(texts[text_slice])
        distinct, indices = _dictionary_encode(ngrams.values)
        lengths[text_slice] = ngrams.sizes()
        rows = np.flatnonzero(lengths[text_slice])
        step = max(1, _MAX_CELLS_PER_BATCH // (len(distinct) + 1))
        for start in range(0, len(groups), step):
            probs = probabilities(models, groups[start : start + step], distinct)
            for column, model_probs in enumerate(probs, start):
                surprisals = np.negative(np.log2(model_probs))[indices]
                bits[text_slice.start + rows, column] = np.add.reduceat(
                    surprisals, ngrams.bounds[rows]
                )
    return bits / np.maximum(lengths, 1)[:, None], lengths


def _add_lower_order_counts(counts: DataFrame) -> DataFrame:
    """Add lower-order continuation counts: the number of distinct symbols preceding an n-gram."""
    levels = [counts.select("group", F.lit(NGRAM_ORDER).alias("order"), "gram", "n")]
    for order in range(NGRAM_ORDER - 1, 0, -1):
        suffixes = levels[-1].withColumns(
            {
                "order": F.lit(order),
                "gram": F.col("gram").bitwiseAND(int(_ngram_mask(order))),
            }
        )
        levels.append(
            suffixes.groupBy("group", "order", "gram").agg(F.count("*").alias("n"))
        )
    context = F.shiftrightunsigned("gram", _SYMBOL_BITS)
    return reduce(DataFrame.union, levels).withColumn("context", context)


def _shard_column_index(
    group: int | Column, order: int | Column, is_context: int | Column
) -> int | Column:
    """Return the shard column that stores a model's n-grams or contexts of the given order."""
    return 2 * (NGRAM_ORDER * group + order - 1) + is_context


def _ngram_mask(order: int) -> np.uint64:
    return np.uint64((1 << _SYMBOL_BITS * order) - 1)


def _dictionary_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    encoded = pc.dictionary_encode(pa.array(values))
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.intp)
