"""Connected components of a document graph that consists mostly of small stars.

Each task contracts its edges to local roots. When different tasks assign different roots to a node,
new edges connect those roots to the lowest one, and the process repeats on this smaller edge set
until no edges remain. Nodes are ordered by hash, so even a chain converges in a logarithmic number
of iterations.
"""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plaudit.llm.words import mix
from plaudit.plans.skew import skew_join
from plaudit.plans.workspace import materialize, materialize_measured

LINKS_PER_TASK = 1_000_000

# Bounds task memory even when skewed input files give a task far more edges than the target.
_MAX_BUFFERED_BATCHES = 200


def find_component_roots(
    edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return the component ``root`` of each ``node`` in materialized edges (``src``, ``dst``)."""
    levels, n_edges = [], edges.count()
    while n_edges or not levels:
        coalesced = edges.select("src", "dst").coalesce(
            max(1, math.ceil(n_edges / links_per_task))
        )
        # Each node has at most one row per task, regardless of its degree.
        min_root = F.min_by("local_root", "order").over(Window.partitionBy("node"))
        level, metrics = materialize_measured(
            coalesced.mapInArrow(
                _contract_partition, "node long, local_root long, order long"
            ).select("node", "local_root", min_root.alias("root")),
            n_links=F.expr("count_if(local_root != root)"),
        )
        levels.append(level.where("local_root = root").select("node", "root"))
        edges = level.where("local_root != root").selectExpr(
            "local_root AS src", "root AS dst"
        )
        n_edges = metrics["n_links"]

    roots = levels.pop().distinct()
    for level in reversed(levels):
        parent_roots = materialize(roots.toDF("root", "higher"))
        roots = skew_join(level.distinct(), parent_roots, "root", "left")
        roots = roots.selectExpr("node", "coalesce(higher, root) AS root")
    return roots


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    while buffered := list(itertools.islice(batches, _MAX_BUFFERED_BATCHES)):
        ids = np.concatenate(
            [
                batch[column].to_numpy()
                for column in ("src", "dst")
                for batch in buffered
            ]
        )
        hashes = mix(ids.view(np.uint64)).view(np.int64)
        sorted_hashes, first_indices, node_indices = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        parents = _union_find_roots(node_indices.reshape(2, -1), len(sorted_hashes))
        nodes = ids[first_indices]
        roots = ids[first_indices[parents]]
        yield pa.record_batch(
            {"node": nodes, "local_root": roots, "order": sorted_hashes[parents]}
        )


def _union_find_roots(edges: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return each node's root using union-find with union by lowest index and path compression."""
    parents = np.arange(n_nodes)
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while (parents != (grandparents := parents[parents])).any():
            parents = grandparents
        edges = parents[edges]
    return parents
