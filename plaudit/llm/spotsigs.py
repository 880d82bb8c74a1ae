"""SpotSigs fingerprints, built from the chains of content words that follow common anchor words.

Articles and auxiliary verbs are frequent in prose but rare in menus, lists and advertisements, so
these signatures capture a page's main content rather than its boilerplate (Theobald, Siddharth and
Paepcke, "SpotSigs: Robust and Efficient Near Duplicate Detection in Large Web Collections", 2008).
Long spans with few anchors fall back to word shingles, since they may be a page's only content.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.llm import linking
from plaudit.llm.corpus import frugal_steps, text_hash, whole_text
from plaudit.llm.pruned_jaccard import link_similar_sets
from plaudit.llm.words import (
    Lists,
    mix,
    hash_alphanumeric_words,
    iter_text_slices,
    unpack_hashes,
    window_hashes,
)
from plaudit.plans.workspace import leaves_one_table, materialize

# Articles and auxiliary verbs of English, French, German and Spanish.
ANCHORS = tuple("""
    a an the is are was were be been has have had can will do does did
    le la les un une est sont ont
    der die das den dem ein eine ist sind wird hat
    el los las una son fue
    """.split())

# The most common prepositions, conjunctions and pronouns of the same languages.
STOP_WORDS = tuple("""
    of and to in that it for on with as by this at from or not but
    de des du et en que qui dans pour par sur au avec
    und zu von mit nicht auf für im sich auch
    y del por con para se no al
    """.split())


@dataclass(frozen=True)
class SpotSigsConfig:
    """Parameters for signature extraction.

    A spot signature is an anchor plus ``chain_length`` following content words, taken with a stride
    of ``distance``. Anchors and ``stop_words`` are not content words.

    Spot signatures only represent nearby prose. A word counts as prose if there is one spot within
    ``reach`` content words of it, two within twice that distance, and so on up to ``min_spots``.
    Consecutive spots with the same chain count once. Each non-prose word starts its own shingle, so
    the signatures of lists, tables and other languages do not depend on distant prose.
    """

    anchors: Sequence[str] = ANCHORS
    stop_words: Sequence[str] = STOP_WORDS
    chain_length: int = 3
    distance: int = 1
    min_spots: int = 3
    reach: int = 12

    def __post_init__(self) -> None:
        if min(self.chain_length, self.distance, self.min_spots, self.reach) < 1:
            raise ValueError(
                "chain_length, distance, min_spots and reach must be at least 1"
            )


def fingerprint(
    text_col: str = "text", scheme: SpotSigsConfig = SpotSigsConfig()
) -> Column:
    """Return a text column's signature set as sorted 64-bit hashes packed into a binary value.

    Case and punctuation are ignored. A text with no words gets a single signature, the hash of the
    full text, so the set is never empty. Null is treated as the empty string.
    """

    @F.arrow_udf("binary")
    def spot_signatures(texts: pa.Array) -> pa.Array:
        return _compute_fingerprints(texts, scheme)

    return spot_signatures(whole_text(text_col))


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the Jaccard similarity of two fingerprints, from 0 to 1."""
    n_shared = linking.overlap(left, right)
    return n_shared / ((F.length(left) + F.length(right)) / 8 - n_shared)


def compare_texts(
    text_col: str, other_cols: Sequence[str], scheme: SpotSigsConfig = SpotSigsConfig()
) -> Column:
    """Compare a text column with others, returning a struct of fingerprints and similarities.

    ``fingerprints`` holds the fingerprint of ``text_col`` followed by those of ``other_cols``.
    ``likenesses`` holds the similarity of ``text_col`` to each of ``other_cols``. The results match
    ``fingerprint`` and ``fingerprint_similarity``, but need only one Python worker, and a text
    repeated across the rows or columns of a batch is fingerprinted once.
    """

    @F.arrow_udf("fingerprints array<binary>, likenesses array<double>")
    def compare_signatures(*columns: pa.Array) -> pa.Array:
        encoded = pa.chunked_array(columns).dictionary_encode().combine_chunks()
        fingerprints = _compute_fingerprints(encoded.dictionary, scheme).to_pylist()
        indices = encoded.indices.to_numpy().reshape(len(columns), -1).T
        rows = [[fingerprints[i] for i in row] for row in indices.tolist()]
        similarities = [
            [_jaccard(first, other) for other in rest] for first, *rest in rows
        ]
        fields = {
            "fingerprints": pa.array(rows, pa.list_(pa.binary())),
            "likenesses": pa.array(similarities, pa.list_(pa.float64())),
        }
        return pa.record_batch(fields).to_struct_array()

    return compare_signatures(*map(whole_text, [text_col, *other_cols]))


def cluster_similar_documents(
    docs: DataFrame, threshold: float = 0.7, scheme: SpotSigsConfig = SpotSigsConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_signatures``, ``class_id`` and ``class_size`` for each row.

    Documents are linked if the Jaccard similarity of their fingerprints is at least ``threshold``,
    and ``class_id`` is the smallest ``doc_id`` in the connected component. The search is exact:
    fingerprints are partitioned by length and pruned only by bounds with no false negatives.

    Signatures are sparse, so their similarity is a noisy estimate of full shingle similarity. The
    default threshold links most texts with a five-word shingle similarity of 0.8, and keeps
    unrelated texts apart.

    Identical texts, including null and empty ones, share a cluster. Duplicate rows are counted
    separately, null ids sort last, other columns are ignored, and empty input returns no rows.
    """
    with frugal_steps(docs.sparkSession):
        return _assign_clusters(docs, threshold, scheme)


@leaves_one_table
def _assign_clusters(
    docs: DataFrame, threshold: float, scheme: SpotSigsConfig
) -> DataFrame:
    min_similarity = linking.threshold_to_fraction(threshold)
    elements = fingerprint("text", scheme).alias("elements")
    fingerprinted = materialize(
        docs.select("doc_id", text_hash(), elements).selectExpr(
            "*",
            "unhex(left(sha2(elements, 256), 32)) AS digest",
            "length(elements) div 8 AS n_signatures",
            "monotonically_increasing_id() AS row_number",
        )
    )
    node_aggs = F.min("row_number").alias("node"), F.first("elements").alias("elements")
    nodes = materialize(fingerprinted.groupBy("digest").agg(*node_aggs))
    labels = link_similar_sets(
        nodes, linking.init_singleton_labels(nodes), min_similarity
    )
    return linking.with_clusters(fingerprinted.drop("elements"), nodes, labels).select(
        "doc_id", "n_signatures", "class_id", "class_size"
    )


def _compute_fingerprints(texts: pa.Array, scheme: SpotSigsConfig) -> pa.Array:
    anchors = _hash_words(scheme.anchors)
    skip_words = _hash_words([*scheme.anchors, *scheme.stop_words])
    chunks = (
        hash_alphanumeric_words(texts[text_slice]).hashes
        for text_slice in iter_text_slices(texts)
    )
    packed = pa.concat_arrays(
        [_extract_signatures(words, anchors, skip_words, scheme) for words in chunks]
    )
    wordless = texts.filter(packed.is_null()).to_pylist()
    fallbacks = [
        hashlib.md5(text.encode(), usedforsecurity=False).digest()[:8]
        for text in wordless
    ]
    return pc.replace_with_mask(
        packed, packed.is_null(), pa.array(fallbacks, pa.binary())
    )


def _jaccard(left: bytes, right: bytes) -> float:
    merged = np.sort(unpack_hashes(left + right), kind="stable")
    n_shared = np.count_nonzero(merged[1:] == merged[:-1])
    return n_shared / (len(merged) - n_shared)


def _hash_words(words: Sequence[str]) -> pa.Array:
    return pa.array(hash_alphanumeric_words(pa.array([" ".join(words)])).hashes.values)


def _is_in(words: Lists, value_set: pa.Array) -> np.ndarray:
    return pc.is_in(pa.array(words.values), value_set).to_numpy(zero_copy_only=False)


def _extract_signatures(
    words: Lists, anchors: pa.Array, skip_words: pa.Array, scheme: SpotSigsConfig
) -> pa.Array:
    """Return each text's packed signatures, or null if it has no words."""
    is_content = ~_is_in(words, skip_words)
    content = words.where(is_content)
    text_idx = words.owners()
    next_content = np.cumsum(is_content)
    is_spot = _is_in(words, anchors) & (next_content < content.bounds[1:][text_idx])
    chains = window_hashes(content, scheme.chain_length, scheme.distance)[
        next_content[is_spot]
    ]
    spot_hashes = np.zeros_like(words.values)
    spot_hashes[is_spot] = mix(words.values[is_spot] + chains)

    is_new_spot = is_spot.copy()
    is_new_spot[is_spot] = Lists(chains, words.where(is_spot).bounds).run_starts()
    # Pad positions between texts so that a spot in one text cannot affect its neighbours.
    positions = next_content + text_idx * (scheme.min_spots * scheme.reach + 1)
    is_non_prose = ~_prose_mask(positions, is_new_spot, scheme)

    candidates = np.stack(
        [spot_hashes, window_hashes(words, scheme.chain_length)], axis=1
    )
    is_signature = np.stack([is_spot, is_non_prose], axis=1)
    signatures = (
        Lists(candidates.ravel(), 2 * words.bounds)
        .where(is_signature.ravel())
        .distinct()
    )
    return pc.if_else(signatures.sizes() > 0, signatures.packed(), None)


def _prose_mask(
    positions: np.ndarray, is_spot: np.ndarray, scheme: SpotSigsConfig
) -> np.ndarray:
    """Return a mask of the words with enough spots nearby. ``positions`` must be ascending."""
    margin = scheme.min_spots * scheme.reach + 1
    length = positions.max(initial=0) + 1
    spot_cumsum = np.cumsum(
        np.bincount(positions[is_spot] + margin, minlength=length + 2 * margin)
    )
    is_dense = np.ones(length, dtype=bool)
    for n_spots in range(1, scheme.min_spots + 1):
        radius = n_spots * scheme.reach
        high = spot_cumsum[margin + radius :]
        low = spot_cumsum[margin - radius - 1 :]
        is_dense &= high[:length] - low[:length] >= n_spots
    return is_dense[positions]
