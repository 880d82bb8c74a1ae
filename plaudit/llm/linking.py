"""Clustering of sets by verified Jaccard similarity, using star-shaped candidate generation.

The functions in this module work with three kinds of table:

- *sets*: a ``node`` and its ``elements``, as packed sorted hashes;
- *members*: a ``bucket`` and a ``node`` in it, with the node's ``size`` and hub ``priority``;
- *labels*: a ``node`` and its ``label``, the representative node of its current cluster.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.llm.bloom import might_contain
from plaudit.llm.components import find_component_roots
from plaudit.llm.words import unpack_hashes
from plaudit.plans.skew import SaltedSide, skew_join
from plaudit.plans.workspace import (
    leaves_one_table,
    materialize,
    materialize_with_count,
)


def threshold_to_fraction(threshold: float) -> Fraction:
    """Convert a similarity threshold to a fraction, so boundary cases use exact integer math."""
    if not 0 < threshold <= 1:
        raise ValueError(f"a threshold must be above 0 and at most 1, not {threshold}")
    return Fraction(threshold).limit_denominator(10_000)


def overlap(left: Column | str, right: Column | str) -> Column:
    """Return the intersection size of two packed sets."""

    @F.arrow_udf("long")
    def intersection_size(left_sets: pa.Array, right_sets: pa.Array) -> pa.Array:
        counts = []
        for left_set, right_set in zip(left_sets, right_sets, strict=True):
            merged = np.sort(
                unpack_hashes(left_set.as_py() + right_set.as_py()), kind="stable"
            )
            counts.append(np.count_nonzero(merged[1:] == merged[:-1]))
        return pa.array(counts, pa.int64())

    return intersection_size(left, right)


def meets_jaccard_threshold(
    intersection: Column, size: str, other_size: str, threshold: Fraction
) -> Column:
    """Return whether two sets with these sizes and intersection size meet the Jaccard threshold."""
    union = F.col(size) + F.col(other_size) - intersection
    return intersection * threshold.denominator >= union * threshold.numerator


def salted_join(
    left: DataFrame, right: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Like ``skew_join``, but never broadcasts, for two tables that both grow with the corpus."""
    return SaltedSide(left, on).join(right.hint("merge"), how)


def init_singleton_labels(nodes: DataFrame) -> DataFrame:
    """Return labels that assign each node to its own cluster."""
    return nodes.select("node", F.col("node").alias("label"))


def find_unresolved_buckets(
    members: DataFrame, labels: DataFrame
) -> tuple[DataFrame, int]:
    """Return the members of buckets that span multiple clusters, and the row count.

    Adds each row's ``label``, and the bucket's ``n_members`` and ``hub``: the ``node``,
    ``label`` and ``size`` of the member with the highest priority.
    """
    labelled = materialize(
        members.drop("label", "hub", "n_members").join(labels, "node")
    )
    hubs = materialize(
        labelled.groupBy("bucket")
        .agg(
            F.max(F.struct("priority", "node", "label", "size")).alias("hub"),
            F.count("*").alias("n_members"),
            (F.min("label") < F.max("label")).alias("is_open"),
        )
        .where("is_open")
        .drop("is_open")
    )
    return materialize_with_count(skew_join(labelled, hubs, "bucket"))


def star_pairs(unresolved: DataFrame, threshold: Fraction) -> DataFrame:
    """Return at most one member-to-hub candidate pair per row of ``find_unresolved_buckets``."""
    passes_size_filter = meets_jaccard_threshold(
        F.least("size", "hub.size"), "size", "hub.size", threshold
    )
    return unresolved.where(
        passes_size_filter & (F.col("label") != F.col("hub.label"))
    ).selectExpr("node", "label", "hub.node AS other_node", "hub.label AS other_label")


@leaves_one_table
def merge_confirmed(
    labels: DataFrame, pairs: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Verify candidate pairs on their full sets and return labels with matching clusters merged.

    ``pairs`` has ``node``, ``label``, ``other_node`` and ``other_label``. Only ``other_node`` may
    be skewed.
    """
    pairs, n_pairs = materialize_with_count(pairs.distinct())
    if not n_pairs:
        return labels
    node_hashes = pairs.selectExpr(
        "explode(array(xxhash64(node), xxhash64(other_node)))"
    )
    node_sets = materialize(
        sets.where(might_contain(F.xxhash64("node"), node_hashes)).selectExpr(
            "node", "elements", "length(elements) div 8 AS size"
        )
    )
    other_sets = node_sets.toDF("other_node", "other_elements", "other_size")
    paired_sets = salted_join(
        pairs.join(node_sets.hint("merge"), "node"), other_sets, "other_node"
    )
    is_match = meets_jaccard_threshold(
        overlap("elements", "other_elements"), "size", "other_size", threshold
    )
    edges = materialize(
        paired_sets.where(is_match).selectExpr("label AS src", "other_label AS dst")
    )
    label_mapping = materialize(find_component_roots(edges).toDF("label", "merged"))
    return skew_join(labels, label_mapping, "label", "left").selectExpr(
        "node", "coalesce(merged, label) AS label"
    )


def with_clusters(rows: DataFrame, nodes: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``class_id`` (the cluster's smallest ``doc_id``), ``class_size`` and ``leads`` columns.

    ``rows`` have a unique ``row_number`` and the ``digest`` of their set, and ``nodes`` maps
    digests to nodes, which are row numbers. A row without a node is a singleton cluster. ``leads``
    marks exactly one representative per cluster: the first row by ``doc_id``, then ``text_hash``.
    """
    digest_labels = nodes.join(labels, "node", "left").selectExpr(
        "digest", "coalesce(label, node) AS label"
    )
    labelled = materialize(
        skew_join(rows, digest_labels, "digest", "left")
        .withColumn("label", F.coalesce("label", "row_number"))
        .drop("digest")
    )
    sort_key = F.struct(
        F.isnull("doc_id").alias("lacks_id"), "doc_id", "text_hash", "row_number"
    )
    aggregates = F.min(sort_key).alias("leader"), F.count("*").alias("class_size")
    representatives = materialize(labelled.groupBy("label").agg(*aggregates))
    return (
        skew_join(labelled, representatives, "label")
        .selectExpr(
            "*", "leader.doc_id AS class_id", "leader.row_number = row_number AS leads"
        )
        .drop("label", "leader", "row_number")
    )
