"""Size-bounded Bloom filters that drop most non-matching rows before a join's shuffle.

A filter has no false negatives, but its false positive rate grows as it fills up, so it must always
be followed by an exact join.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 64 MB, which gives a false positive rate of about 10% with 100 million hashes.
_MAX_WORDS = 1 << 23

# Each hash sets bits in a single 64-bit word. The bit indices are read at these hash offsets.
_HASH_BIT_OFFSETS = (32, 38, 44, 50)


def build_filter(hashes: DataFrame) -> np.ndarray:
    """Build a Bloom filter from a single column of 64-bit hashes. The input is scanned twice."""
    n_words = min(1 << hashes.count().bit_length(), _MAX_WORDS)
    nonzero_words = (
        hashes.toDF("hash")
        .groupBy(_word_index(F.col("hash"), n_words).alias("word"))
        .agg(F.bit_or(_bit_mask(F.col("hash"))).alias("bits"))
        .toArrow()
    )
    words = np.zeros(n_words, dtype=np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return words


def passes(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the hashes that the filter might contain."""
    signed_hashes = hashes.view(np.int64)
    probed_words = words[signed_hashes & (len(words) - 1)]
    all_bits_set = 1
    for offset in _HASH_BIT_OFFSETS:
        all_bits_set &= probed_words >> ((signed_hashes >> offset) & 63)
    return all_bits_set.astype(bool)


def might_contain(value: Column, hashes: DataFrame) -> Column:
    """Return a predicate that is false only if the hash ``value`` is definitely not in ``hashes``.

    ``hashes`` must have a single column. The filter is a scalar subquery, so it needs no Python
    worker and is freed with its query.
    """
    words = build_filter(hashes)
    filter_table = pa.table({"words": pa.ListArray.from_arrays([0, len(words)], words)})
    probed_word = hashes.sparkSession.createDataFrame(filter_table).scalar()[
        _word_index(value, len(words))
    ]
    # Bind ``value`` to a lambda argument so that it is evaluated once rather than once per bit.
    mask = F.transform(F.array(value), _bit_mask)[0]
    return mask.bitwiseAND(F.bitwise_not(probed_word)) == 0


def _word_index(hashed: Column, n_words: int) -> Column:
    return hashed.bitwiseAND(n_words - 1).cast("int")


def _bit_mask(hashed: Column) -> Column:
    mask = F.lit(0).cast("long")
    one = F.lit(1).cast("long")
    for offset in _HASH_BIT_OFFSETS:
        bit_index = F.shiftright(hashed, offset).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", one, bit_index))
    return mask
