"""Exact Jaccard similarity clustering using a pruned index partitioned by set length.

Four filters prune candidate pairs, and none of them can drop a true match:

1. *Length.* Sets are partitioned by size so that similar ones are at most one partition apart
   (Theobald, Siddharth and Paepcke, "SpotSigs", 2008).
2. *Prefix.* With elements ordered from rare to common, similar sets share an element of their
   prefixes. Boilerplate sorts last and is not indexed.
3. *Position.* The overlap of two sets is bounded by the elements remaining from their first common
   one (Xiao and others, "Efficient Similarity Joins for Near Duplicate Detection", 2008).
4. *Parity.* The Hamming distance between two sets' parity bitmaps is a lower bound on the size of
   their symmetric difference.

Each bucket's members are first compared only with its hub, the most typical member, which merges a
group of near-duplicates in linear time. After that, only members outside the bucket's largest
cluster are compared with the rest: in small random blocks, then in progressively larger ones, and
finally across the whole bucket. A cluster with no central member is therefore merged long before
all of its pairs are compared.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.llm.linking import (
    merge_confirmed,
    find_unresolved_buckets,
    salted_join,
    star_pairs,
    meets_jaccard_threshold,
)
from plaudit.llm.words import unpack_hashes
from plaudit.plans.skew import fan_out_join, skew_join
from plaudit.plans.workspace import leaves_one_table, materialize

# Frequencies only order the elements, so counter collisions are safe. This caps the broadcast size.
_N_FREQUENCY_COUNTERS = 1 << 20
_PARITY_WORDS = 16

_FIRST_BLOCK_SIZE = 128
_BLOCK_GROWTH_FACTOR = 32

_INDEX_SCHEMA = (
    "node long, size long, priority double, parity array<long>, prefix array<long>, "
    "partition_start long, previous_start long"
)


@leaves_one_table
def link_similar_sets(
    sets: DataFrame, labels: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return ``labels`` after merging every pair of the non-empty ``sets`` that meets the threshold."""
    index = _build_prefix_index(sets, threshold)
    unresolved, n_unresolved = find_unresolved_buckets(
        _assign_prefix_buckets(index, threshold), labels
    )
    if not n_unresolved:
        return labels
    labels = merge_confirmed(labels, star_pairs(unresolved, threshold), sets, threshold)

    pending = unresolved.where("node != hub.node AND n_members > 2")
    block_size = _FIRST_BLOCK_SIZE
    while not pending.isEmpty():
        # Use cluster size as the priority, so each bucket's hub belongs to its largest cluster.
        cluster_sizes = materialize(
            labels.groupBy("label").agg(F.count("*").alias("priority"))
        )
        unresolved, n_unresolved = find_unresolved_buckets(
            pending.drop("priority"), skew_join(labels, cluster_sizes, "label")
        )
        if n_unresolved:
            pairs = _find_non_hub_pairs(unresolved, index, threshold, block_size)
            labels = merge_confirmed(labels, pairs, sets, threshold)
        pending = unresolved.where(F.col("n_members") > block_size)
        block_size *= _BLOCK_GROWTH_FACTOR
    return labels


def length_partition_starts(size: int, threshold: Fraction) -> tuple[int, int]:
    """Return the lower bounds of the length partition containing ``size`` and the previous one."""
    previous_start, start = 0, 1
    while (
        next_start := start * threshold.denominator // threshold.numerator + 1
    ) <= size:
        previous_start, start = start, next_start
    return start, previous_start


def _counter_index(elements: np.ndarray) -> np.ndarray:
    return elements.view(np.int64) & (_N_FREQUENCY_COUNTERS - 1)


def _log_frequencies(sets: DataFrame) -> np.ndarray:
    def count_elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_N_FREQUENCY_COUNTERS, dtype=np.int64)
        for batch in batches:
            np.add.at(
                counts,
                _counter_index(unpack_hashes(b"".join(batch["elements"].to_pylist()))),
                1,
            )
        nonzero = np.flatnonzero(counts)
        yield pa.record_batch(
            {"counter": nonzero.astype(np.int32), "n": counts[nonzero]}
        )

    totals = (
        sets.select("elements")
        .mapInArrow(count_elements, "counter int, n long")
        .groupBy("counter")
        .agg(F.log(F.sum("n")).cast("float").alias("log_n"))
        .toArrow()
    )
    frequencies = np.zeros(_N_FREQUENCY_COUNTERS, dtype=np.float32)
    frequencies[totals["counter"].to_numpy()] = totals["log_n"].to_numpy()
    return frequencies


def _build_index_row(
    node: int, elements: np.ndarray, frequencies: np.ndarray, threshold: Fraction
) -> dict:
    size, n_bits = len(elements), 64 * _PARITY_WORDS
    element_frequencies = frequencies[_counter_index(elements)]
    prefix_indices = np.argsort(element_frequencies, kind="stable")[
        : size - math.ceil(size * threshold) + 1
    ]
    parity_bits = np.bincount(_counter_index(elements) % n_bits, minlength=n_bits) & 1
    start, previous_start = length_partition_starts(size, threshold)
    return {
        "node": node,
        "size": size,
        "priority": float(element_frequencies.sum()) / size,
        "parity": np.packbits(parity_bits).view(np.int64),
        "prefix": elements[prefix_indices].view(np.int64),
        "partition_start": start,
        "previous_start": previous_start,
    }


def _build_prefix_index(sets: DataFrame, threshold: Fraction) -> DataFrame:
    frequencies = sets.sparkSession.sparkContext.broadcast(_log_frequencies(sets))

    def build_index_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield pa.RecordBatch.from_pylist(
                [
                    _build_index_row(
                        row["node"],
                        unpack_hashes(row["elements"]),
                        frequencies.value,
                        threshold,
                    )
                    for row in batch.to_pylist()
                ]
            )

    index = materialize(
        sets.select("node", "elements").mapInArrow(build_index_batches, _INDEX_SCHEMA)
    )
    frequencies.destroy()
    return index


def _assign_prefix_buckets(index: DataFrame, threshold: Fraction) -> DataFrame:
    """Bucket each set by prefix element, in its own length partition and the previous one.

    ``reach`` is the number of elements in the set from that prefix element onward.
    """
    can_match_previous = meets_jaccard_threshold(
        F.col("longest_before"), "size", "longest_before", threshold
    )
    previous_partition = F.when(can_match_previous, F.col("previous_start"))
    partitions = F.array_compact(F.array("partition_start", previous_partition))
    entries = (
        index.withColumn("longest_before", F.col("partition_start") - 1)
        .select(
            "node",
            "size",
            "priority",
            "prefix",
            F.explode(partitions).alias("shortest"),
        )
        .selectExpr(
            "node",
            "size",
            "priority",
            "shortest",
            "posexplode(prefix) AS (at, element)",
        )
        .withColumn("reach", F.col("size") - F.col("at"))
        .where(meets_jaccard_threshold(F.col("reach"), "size", "shortest", threshold))
        .selectExpr(
            "xxhash64(element, shortest) AS bucket", "node", "size", "priority", "reach"
        )
    )
    shared_buckets = materialize(
        entries.groupBy("bucket")
        .agg(F.min("size").alias("shortest"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    passes_position_filter = meets_jaccard_threshold(
        F.col("reach"), "size", "shortest", threshold
    )
    return (
        salted_join(entries, shared_buckets, "bucket")
        .where(passes_position_filter)
        .drop("shortest")
    )


def _find_non_hub_pairs(
    unresolved: DataFrame, index: DataFrame, threshold: Fraction, block_size: int
) -> DataFrame:
    """Pair members outside the hub's cluster with members of other clusters in the same block.

    Only pairs that pass the position and parity filters are returned.
    """
    columns = ("node", "label", "size", "reach", "parity")
    block_key_sql = f"xxhash64(bucket, pmod(xxhash64(node), ceil(n_members / {block_size}))) AS block"
    members = materialize(
        unresolved.join(
            index.select("node", "parity").hint("merge"), "node"
        ).selectExpr(block_key_sql, *columns, "label != hub.label AS is_stray")
    )
    non_hub_members = members.where("is_stray").selectExpr(
        "block", *(f"{name} AS other_{name}" for name in columns)
    )
    hamming_distance_sql = " + ".join(
        f"bit_count(parity[{word}] ^ other_parity[{word}])"
        for word in range(_PARITY_WORDS)
    )
    max_overlap = F.expr(f"(size + other_size - ({hamming_distance_sql})) div 2")
    return (
        fan_out_join(members, non_hub_members, "block")
        .where("NOT is_stray OR label < other_label")
        .where(
            meets_jaccard_threshold(
                F.least("reach", "other_reach"), "size", "other_size", threshold
            )
        )
        .where(meets_jaccard_threshold(max_overlap, "size", "other_size", threshold))
        .select("node", "label", "other_node", "other_label")
    )
