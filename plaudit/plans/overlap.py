"""Exact top-k search for partner items by common neighbours, without generating every pair.

The input is a bipartite graph linking an ``item`` to a ``via``, such as a business to its
reviewers or a user to their friends. A self-join on ``via`` is quadratic in the largest degree, so
vias are split by degree.

* For a non-hub via, its adjacency list is joined to each of its items. The task that receives an
  item's lists counts co-occurrences locally and emits only the top ``k`` partners for each count.
* The few highest-degree vias are *hubs*. Each is one bit in a bitmask stored with every listed
  item, so the hubs shared by two items are counted without a join.
* The remaining partners share only hubs. Items with the same hub mask have the same hub overlap
  with any other item, so only the top-ranked items for each mask can reach a top ``k``, and only
  those are generated as candidates.
* Partners that share ``min_shared`` hubs must share one outside the ``min_shared - 1`` largest
  hubs of either item, so those largest hubs are never used as join keys (prefix filtering).

The choice of hubs affects only performance: all counts are exact.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.plans.ranking import join_top_ranked, rank_all, top_k
from plaudit.plans.skew import fan_out_join, skew_join
from plaudit.plans.workspace import (
    materialize,
    materialize_with_count,
    materialize_measured,
)

_MIN_HUB_SIZE = 256
_MASK_BITS = 63
_LIST_LENGTH = 4096

# A co-occurrence ("meeting") is one entry of an adjacency list joined to an item.
_COOCCURRENCES_PER_TASK = 2_000_000
_MEETINGS_PER_SLICE = 500_000

_OFFERED, _PLAIN, _MARKED, _EXCLUDED = range(4)
_COUNTS_SCHEMA = "number long, partner long, n_shared long, n_marked long"


def find_overlap_candidates(
    links: DataFrame,
    min_shared: int,
    tiebreak_cols: Sequence[str],
    k: int,
    hub_size: int | None = None,
    excluded: DataFrame | None = None,
) -> DataFrame:
    """Return candidate (``item``, ``other``) pairs with their exact overlap ``n_shared``.

    ``item_size`` and ``other_size`` give the number of vias on each side of the pair.

    ``links`` and the ``excluded`` (``item``, ``other``) pairs must be deduplicated and cheap to
    rescan. ``tiebreak_cols``, chosen from ``item_size`` and ``item``, are the columns by which the
    caller ranks partners with equal ``n_shared``. A non-excluded pair sharing at least
    ``min_shared`` vias is pruned only if ``k`` partners share as many with ``item`` and win the
    tiebreak.

    If there are two types of via, an ``is_marked`` column distinguishes them and ``n_marked``
    counts the shared vias that are marked. Those ``k`` partners then share as many of each type.

    A hub has more than ``hub_size`` items. The default is derived from the number of links.
    """
    if "is_marked" not in links.columns:
        links = links.withColumn("is_marked", F.lit(False))
    if excluded is None:
        excluded = links.selectExpr("item", "item AS other").limit(0)
    vias, marked_hub_mask = _via_profiles(links, hub_size)
    tagged_links = materialize(skew_join(links, vias, "via"))
    profiles, metrics = materialize_measured(
        _item_profiles(tagged_links, excluded, k).where(f"item_size >= {min_shared:d}"),
        most_hubs=F.expr("coalesce(max(bit_count(hubs)), 0)"),
        n_meetings=F.expr("coalesce(sum(n_meetings), 0)"),
    )
    items = rank_all(profiles, tiebreak_cols).withColumnRenamed("rank", "number")
    item_attrs = items.select("item", "number", "hubs", "depth", "n_slices")
    enriched_links = materialize(
        skew_join(tagged_links, item_attrs, "item").drop("item")
    )

    partners = items.selectExpr(
        "item AS other", "number AS partner", "hubs AS partner_hubs"
    )
    excluded_pairs = skew_join(
        materialize(skew_join(excluded, item_attrs, "item")), partners, "other"
    )
    fallbacks = _fallback_candidates(
        enriched_links, item_attrs, min_shared, metrics["most_hubs"]
    )
    explicit_pairs, n_explicit_pairs = materialize_with_count(
        reduce(
            DataFrame.union,
            (_pairs_to_cooccurrences(candidates, _OFFERED) for candidates in fallbacks),
            _pairs_to_cooccurrences(excluded_pairs, _EXCLUDED),
        )
    )
    n_cooccurrences = metrics["n_meetings"] + n_explicit_pairs
    n_cores = links.sparkSession.sparkContext.defaultParallelism
    n_tasks = (
        max(
            n_cooccurrences // _COOCCURRENCES_PER_TASK,
            min(n_cores - 1, n_cooccurrences // _LIST_LENGTH),
        )
        + 1
    )
    pairs = materialize(
        _build_cooccurrences(
            enriched_links.where("hub = 0 AND via_size > 1"), explicit_pairs
        )
        .repartition(n_tasks, "number", "slice")
        .mapInArrow(
            _make_overlap_counter(min_shared, k, marked_hub_mask), _COUNTS_SCHEMA
        )
    )
    item_lookup = items.select("number", "item", "item_size")
    # Only the partner key can be skewed: many items may share a partner, but each has few partners.
    return (
        skew_join(pairs, item_lookup.toDF("partner", "other", "other_size"), "partner")
        .join(item_lookup, "number")
        .select("item", "item_size", "other", "other_size", "n_shared", "n_marked")
    )


def _via_profiles(links: DataFrame, hub_size: int | None) -> tuple[DataFrame, int]:
    """Return each via's degree and ``hub`` bit (0 for non-hubs), and the bitmask of marked hubs.

    Larger hubs get lower bits. By default, a via qualifies as a hub when it would generate over
    four times as many pairs as there are links.
    """
    via_sizes, metrics = materialize_measured(
        links.groupBy("via", "is_marked").agg(F.count("*").alias("via_size")),
        n_links=F.expr("coalesce(sum(via_size), 0)"),
    )
    if hub_size is None:
        hub_size = max(_MIN_HUB_SIZE, 2 * math.isqrt(metrics["n_links"]))
    sort_order = [F.desc("via_size"), "via"]
    largest_vias = top_k(
        via_sizes.where(f"via_size > {hub_size:d}"), _MASK_BITS, sort_order, 0
    )
    hubs, metrics = materialize_measured(
        largest_vias.withColumn("hub", F.expr("shiftleft(1L, rank)")),
        marked=F.expr("coalesce(bit_or(hub) FILTER (WHERE is_marked), 0)"),
    )
    vias = via_sizes.join(F.broadcast(hubs.select("via", "hub")), "via", "left")
    return (
        vias.selectExpr("via", "via_size", "coalesce(hub, 0) AS hub"),
        metrics["marked"],
    )


def _item_profiles(tagged_links: DataFrame, excluded: DataFrame, k: int) -> DataFrame:
    """Compute each item's degree, ``hubs`` bitmask, search ``depth`` and slice count.

    ``depth`` is the rank cutoff that leaves ``k`` partners after skipping the item itself and its
    exclusions. The partners of an item with many co-occurrences are hash-partitioned into
    ``n_slices`` slices, which are counted separately.
    """
    return (
        tagged_links.groupBy("item")
        .agg(
            F.count("*").alias("item_size"),
            F.bit_or("hub").alias("hubs"),
            F.expr("sum(if(hub = 0, via_size, 0)) AS n_meetings"),
        )
        .join(excluded.groupBy("item").agg(F.count("*").alias("depth")), "item", "left")
        .withColumn("depth", F.expr(f"coalesce(depth, 0) + {k + 1:d}"))
        .withColumn(
            "n_slices", F.expr(f"(n_meetings + depth) div {_MEETINGS_PER_SLICE} + 1")
        )
    )


def _fallback_candidates(
    enriched_links: DataFrame, items: DataFrame, min_shared: int, most_hubs: int
) -> Iterator[DataFrame]:
    """Yield candidate pairs that could reach an item's top ``k`` without sharing a non-hub via."""

    def join_top_candidates(queries: DataFrame, ranked: DataFrame) -> DataFrame:
        candidates = ranked.selectExpr(
            "hub", "rank", "number AS partner", "hubs AS partner_hubs"
        )
        return join_top_ranked(queries, candidates, ["hub"])

    hub_links = enriched_links.where("hub != 0").drop("via", "via_size", "is_marked")
    if min_shared < 1:
        all_items = items.drop("item").withColumn("hub", F.lit(0))
        yield join_top_candidates(
            all_items, all_items.withColumn("rank", F.col("number"))
        )
    if min_shared <= 1 <= most_hubs:
        yield join_top_candidates(
            hub_links, materialize(rank_all(hub_links, ["number"], group=["hub"]))
        )
    if most_hubs >= (min_hubs := max(min_shared, 2)):
        eligible = items.where(f"bit_count(hubs) >= {min_hubs:d}").select(
            "hubs", "number"
        )
        ranks_by_mask = rank_all(eligible, ["number"], group=["hubs"]).drop("hubs")
        prefix_links = hub_links.where(
            f"bit_count(hubs & (hub - 1)) >= {min_hubs - 1:d}"
        )
        yield join_top_candidates(
            prefix_links, materialize(prefix_links.join(ranks_by_mask, "number"))
        )


def _pairs_to_cooccurrences(pairs: DataFrame, kind: int) -> DataFrame:
    columns = ("number", "hubs", "n_slices", "partner", "partner_hubs")
    return pairs.select(*columns, F.lit(kind).alias("kind"))


def _build_cooccurrences(
    non_hub_links: DataFrame, explicit_pairs: DataFrame
) -> DataFrame:
    """Build arrays of ``partners`` and their hub ``masks``, keyed by item and ``slice``."""
    bucket = F.expr(f"pmod(hash(number), ceil(via_size / {_LIST_LENGTH})) AS piece")
    adjacency_lists = materialize(
        non_hub_links.groupBy("via", bucket)
        .agg(F.collect_list(F.struct("number", "hubs")).alias("members"))
        .selectExpr("via", "members.number AS partners", "members.hubs AS masks")
    )
    queries = non_hub_links.withColumn(
        "kind", F.expr(f"if(is_marked, {_MARKED}, {_PLAIN})")
    )
    item_cols = ("number", "hubs", "kind")
    unsliced = fan_out_join(queries.where("n_slices = 1"), adjacency_lists, "via")
    sliced = fan_out_join(
        queries.where("n_slices > 1"), adjacency_lists, "via"
    ).selectExpr(
        *item_cols,
        "n_slices",
        "inline(arrays_zip(partners, masks)) AS (partner, partner_hubs)",
    )
    singleton_lists = explicit_pairs.unionByName(sliced).selectExpr(
        *item_cols,
        "pmod(hash(partner), n_slices)",
        "array(partner)",
        "array(partner_hubs)",
    )
    return unsliced.selectExpr(*item_cols, "0L AS slice", "partners", "masks").union(
        singleton_lists
    )


def _make_overlap_counter(min_shared: int, k: int, marked_hub_mask: int) -> Callable:
    """Build a ``mapInArrow`` function that counts the co-occurrences in a partition.

    It emits each item's first ``k`` partners for every (``n_shared``, ``n_marked``) combination.
    """

    def popcount(masks: np.ndarray) -> np.ndarray:
        counts = np.zeros(len(masks), np.int64)
        nonzero_idx = np.flatnonzero(masks)
        masks = masks[nonzero_idx]
        while len(nonzero_idx):
            counts[nonzero_idx] += 1
            masks = masks & (masks - 1)
            nonzero_idx = nonzero_idx[masks != 0]
            masks = masks[masks != 0]
        return counts

    def count_overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (non_empty_batches := [batch for batch in batches if len(batch)]):
            return
        table = pa.Table.from_batches(non_empty_batches)
        partner_lists, masks = (
            table[name].combine_chunks() for name in ("partners", "masks")
        )
        unique_item_ids, item_idx = np.unique(
            table["number"].to_numpy(), return_inverse=True
        )
        row_idx, partner_ids = (
            partner_lists.value_parent_indices().to_numpy(),
            partner_lists.flatten().to_numpy(),
        )

        pair_keys = item_idx[row_idx] * (partner_ids.max() + 1) + partner_ids
        order = np.argsort(pair_keys)
        group_starts = np.flatnonzero(np.diff(pair_keys[order], prepend=-1))
        kinds = table["kind"].to_numpy().astype(np.int8)[row_idx][order]
        n_unmarked, n_marked, n_excluded = (
            np.add.reduceat(kinds == kind, group_starts, dtype=np.int64)
            for kind in (_PLAIN, _MARKED, _EXCLUDED)
        )
        first_idx = order[group_starts]
        row_idx, partner_ids = row_idx[first_idx], partner_ids[first_idx]
        item_ids = unique_item_ids[item_idx[row_idx]]
        shared_hubs = (
            table["hubs"].to_numpy()[row_idx] & masks.flatten().to_numpy()[first_idx]
        )
        n_shared = n_unmarked + n_marked + popcount(shared_hubs)
        n_marked += popcount(shared_hubs & marked_hub_mask)

        valid_idx = np.flatnonzero(
            (n_shared >= min_shared) & (n_excluded == 0) & (item_ids != partner_ids)
        )
        # The sort is stable, so partners with equal counts stay in tiebreak order.
        valid_idx = valid_idx[np.lexsort((n_marked[valid_idx], n_shared[valid_idx]))]
        is_top_k = np.arange(len(valid_idx)) < k
        for values in (item_ids[valid_idx], n_shared[valid_idx], n_marked[valid_idx]):
            is_top_k |= values != np.roll(values, k)
        output_arrays = [
            values[valid_idx[is_top_k]]
            for values in (item_ids, partner_ids, n_shared, n_marked)
        ]
        yield pa.record_batch(
            output_arrays, ["number", "partner", "n_shared", "n_marked"]
        )

    return count_overlaps
