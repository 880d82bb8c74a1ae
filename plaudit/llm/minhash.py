"""Near-duplicate detection with one-permutation MinHash, LSH banding and star-shaped candidates.

1. Each shingle is hashed once and assigned to one bin, which keeps its minimum. An empty bin copies
   the value of the first filled bin in its own probe order (Shrivastava, "Optimal
   Densification for Fast and Accurate Minwise Hashing", 2017).
2. Documents with identical shingle sets collapse into one node, so exact duplicates add no work.
3. Nodes that match on a band of bins share a bucket. Each is compared only with the bucket's hub,
   using the full sets, so a bucket of any size produces fewer pairs than it has members.
4. Two members may be similar to each other but not to the hub. Members of buckets that still span
   multiple clusters therefore go through an exact pruned search, so star pairing loses no matches.
"""

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.llm import linking
from plaudit.llm.corpus import (
    frugal_steps,
    might_match_document,
    document_join_condition,
    text_hash,
    whole_text,
    anti_join_documents,
)
from plaudit.llm.pruned_jaccard import link_similar_sets
from plaudit.llm.words import (
    Lists,
    mix,
    split_batches,
    hash_whitespace_tokens,
    window_hashes,
    count_remaining_words,
)
from plaudit.plans.workspace import (
    drop_materialized,
    leaves_one_table,
    materialize,
    materialize_with_count,
)

_BINS_PER_BAND = 5

# Target false negative rate for a pair exactly at the threshold. Determines the number of bands.
_MISS_RATE = 1e-6
_MIN_THRESHOLD = 0.6


def near_duplicate_groups(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``group_size`` per row.

    Texts are tokenized on ASCII whitespace, with A-Z lowercased. Two documents are linked if the
    Jaccard similarity of their shingle sets is at least ``threshold``. ``component_id`` is the
    smallest ``doc_id`` in the connected component. Exactly one row per group is ``kept``: the one
    with that id, even if the row is duplicated. Null ids sort last.

    A text shorter than ``shingle_words`` words is a single shingle. A null, empty or blank text has
    no shingles and forms its own group. Other columns are ignored, and empty input returns no rows.
    """
    with frugal_steps(docs.sparkSession):
        return _cluster_documents(docs, threshold, shingle_words).drop("text_hash")


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Return the rows that ``near_duplicate_groups`` keeps, with all their columns."""
    with frugal_steps(docs.sparkSession):
        groups = _cluster_documents(docs, threshold, shingle_words)
        duplicate_keys = materialize(
            groups.where("group_size > 1")
            .groupBy("doc_id", "text_hash")
            .agg(F.max("kept").alias("one_stays"), F.min("kept").alias("all_stay"))
            .where("NOT all_stay")
        )
        drop_materialized(groups)
    deduplicated = anti_join_documents(docs, duplicate_keys)

    # The anti join cannot distinguish copies of a row and removes them all, so restore one copy.
    restore_keys, n_restore_keys = materialize_with_count(
        duplicate_keys.where("one_stays")
    )
    if not n_restore_keys:
        return deduplicated
    candidates = docs.where(might_match_document(docs, restore_keys))
    copies = candidates.join(
        restore_keys, document_join_condition(docs, restore_keys), "left_semi"
    )
    return deduplicated.union(copies.dropDuplicates(["doc_id", "text"]))


def compute_shingle_sets(texts: pa.Array, width: int) -> Lists:
    """Return each text's distinct shingle hashes in ascending order."""
    words = hash_whitespace_tokens(texts)
    min_words = np.repeat(np.minimum(words.sizes(), width), words.sizes())
    shingles = Lists(window_hashes(words, width), words.bounds)
    return shingles.where(count_remaining_words(words) >= min_words).distinct()


def build_probe_orders(n_bins: int) -> np.ndarray:
    """Return a matrix whose row ``t`` holds each bin's probe at attempt ``t``, without repeats."""
    hashes = mix(np.arange(1, n_bins * n_bins + 1, dtype=np.uint64))
    return np.argsort(hashes.reshape(n_bins, n_bins), axis=0)


def compute_signatures(sets: Lists, probes: np.ndarray) -> np.ndarray:
    """Return the densified one-permutation signature of each sorted set, or zeros if it is empty."""
    n_bins, shift = len(probes), np.uint64(32)
    bins = Lists(
        ((sets.values >> shift) * np.uint64(n_bins) >> shift).view(np.int64),
        sets.bounds,
    )
    is_minimum = bins.run_starts()
    cells = sets.owners()[is_minimum], bins.values[is_minimum]
    minima = np.zeros((len(sets.sizes()), n_bins), dtype=np.uint64)
    filled = np.zeros(minima.shape, dtype=bool)
    minima[cells], filled[cells] = sets.values[is_minimum], True

    rows, empty_bins = np.nonzero(~filled & (sets.sizes() > 0)[:, None])
    for probe in probes:
        if not len(rows):
            break
        source_bins = probe[empty_bins]
        found = filled[rows, source_bins]
        minima[rows[found], empty_bins[found]] = minima[rows[found], source_bins[found]]
        rows = rows[~found]
        empty_bins = empty_bins[~found]
    return minima


def _compute_sketches(docs: DataFrame, threshold: float, width: int) -> DataFrame:
    if threshold < _MIN_THRESHOLD:
        raise ValueError(f"banding cannot separate similarities below {_MIN_THRESHOLD}")
    band_miss_rate = max(1 - threshold**_BINS_PER_BAND, _MISS_RATE)
    n_bands = math.ceil(math.log(_MISS_RATE) / math.log(band_miss_rate))
    probes = build_probe_orders(n_bands * _BINS_PER_BAND)

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sets = compute_shingle_sets(batch["text"], width)
            bin_hashes = mix(
                compute_signatures(sets, probes)
                + np.arange(len(probes), dtype=np.uint64)
            )
            band_hashes = bin_hashes.reshape(-1, _BINS_PER_BAND).sum(axis=1)
            digests = [
                hashlib.sha256(elements).digest()[:16] for elements in sets.each()
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text_hash": batch["text_hash"],
                    "digest": pa.array(digests, pa.binary()),
                    "size": sets.sizes(),
                    "buckets": Lists(
                        band_hashes, np.arange(len(batch) + 1) * n_bands
                    ).to_arrow(),
                }
            )

    texts = docs.select("doc_id", text_hash(), whole_text().alias("text"))
    schema = f"{texts.drop('text').schema.toDDL()}, digest binary, size long, buckets array<long>"
    return texts.mapInArrow(sketch_partition, schema)


def _recompute_shingle_sets(
    docs: DataFrame, candidates: DataFrame, width: int
) -> DataFrame:
    """Recompute the few candidates' shingle sets, which is far cheaper than storing every set."""

    def shingle_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            elements = compute_shingle_sets(batch["text"], width).packed()
            yield pa.record_batch({"node": batch["node"], "elements": elements})

    texts = docs.select("doc_id", "text")
    return (
        texts.where(might_match_document(texts, candidates))
        .join(candidates.hint("merge"), document_join_condition(texts, candidates))
        .select("node", whole_text().alias("text"))
        .dropDuplicates(["node"])
        .mapInArrow(shingle_partition, "node long, elements binary")
    )


@leaves_one_table
def _cluster_documents(docs: DataFrame, threshold: float, width: int) -> DataFrame:
    min_jaccard = linking.threshold_to_fraction(threshold)
    sketches = materialize(
        _compute_sketches(docs, threshold, width).withColumn(
            "row_number", F.monotonically_increasing_id()
        )
    )
    first_row = F.expr(
        "min(struct(row_number AS node, doc_id, text_hash, size, buckets)) AS first"
    )
    distinct_sets = sketches.where("size > 0").groupBy("digest").agg(first_row)
    nodes = materialize(distinct_sets.select("digest", "first.*"))

    entries = nodes.selectExpr(
        "explode(buckets) AS bucket", "node", "size", "-node AS priority"
    )
    shared_buckets = materialize(
        entries.groupBy("bucket").count().where("count > 1").select("bucket")
    )
    members = materialize(
        linking.salted_join(entries, shared_buckets, "bucket", "left_semi")
    )
    candidates = materialize(
        nodes.select("node", "doc_id", "text_hash").join(members, "node", "left_semi")
    )
    labels = linking.init_singleton_labels(candidates)
    unresolved, n_unresolved = linking.find_unresolved_buckets(members, labels)
    if n_unresolved:
        sets = materialize(_recompute_shingle_sets(docs, candidates, width))
        labels = linking.merge_confirmed(
            labels, linking.star_pairs(unresolved, min_jaccard), sets, min_jaccard
        )
        remaining, n_remaining = linking.find_unresolved_buckets(
            unresolved.where("node != hub.node"), labels
        )
        if n_remaining:
            remaining_sets = materialize(
                sets.join(remaining.select("node").distinct(), "node", "left_semi")
            )
            labels = link_similar_sets(remaining_sets, labels, min_jaccard)

    return linking.with_clusters(sketches.drop("buckets"), nodes, labels).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "class_id AS component_id",
        "leads AS kept",
        "class_size AS group_size",
        "text_hash",
    )
