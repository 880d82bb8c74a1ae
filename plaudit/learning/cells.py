"""Cosine nearest-neighbour search using an inverted file (IVF) index over the unit sphere.

Each item is assigned to the cell of its nearest centroid, and each query probes only its few
nearest cells (Sivic and Zisserman, "Video Google", 2003). With a single cell the search is exact.

The queries (``seekers``) and ``items`` are materialized tables with a unique ``token`` and a unit
``vector``. Items also have a ``kind``, and each kind is ranked separately.
"""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.plans.ranking import top_k_per_group
from plaudit.plans.workspace import leaves_one_table, materialize

ROWS_PER_BLOCK = 2_500

_SAMPLES_PER_CENTROID = 16
_FIT_ITERATIONS = 8

# Number of vectors compared against all centroids in one batch.
_ROWS_PER_BATCH = 1_000


@dataclass(frozen=True)
class Cells:
    """The cells of an IVF index. ``centres`` holds their unit-length centroids."""

    centres: np.ndarray

    @classmethod
    def fit(cls, items: DataFrame, n_items: int, max_sample: int = 50_000) -> "Cells":
        """Fit about ``sqrt(n_items)`` centroids by k-means on at most ``max_sample`` items."""
        sampled_items = items.orderBy(F.xxhash64("token"), "token").limit(max_sample)
        sample = np.stack(sampled_items.select("vector").toArrow()["vector"].to_numpy())
        centroids = sample[
            : max(1, min(math.isqrt(n_items), len(sample) // _SAMPLES_PER_CENTROID))
        ]
        for _ in range(_FIT_ITERATIONS):
            sums = np.zeros_like(centroids)
            for batch in np.split(
                sample, range(_ROWS_PER_BATCH, len(sample), _ROWS_PER_BATCH)
            ):
                np.add.at(sums, (batch @ centroids.T).argmax(axis=1), batch)
            norms = np.linalg.norm(sums, axis=1, keepdims=True)
            centroids = np.divide(sums, norms, out=centroids.copy(), where=norms > 0)
        return cls(centroids)

    def nearest(self, n_cells: int) -> Column:
        """Return the IDs of the ``n_cells`` cells nearest to each row's ``vector``."""
        centroids = self.centres

        @F.arrow_udf("array<int>")
        def nearest_cells(vectors: pa.Array) -> pa.Array:
            matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1)
            cell_ids = []
            for batch in np.split(
                matrix, range(_ROWS_PER_BATCH, len(matrix), _ROWS_PER_BATCH)
            ):
                cell_ids += np.argpartition(-batch @ centroids.T, n_cells - 1)[
                    :, :n_cells
                ].tolist()
            return pa.array(cell_ids, pa.list_(pa.int32()))

        return nearest_cells("vector")

    def probes_for(
        self, seekers: np.ndarray, neighbours: np.ndarray, recall: float
    ) -> int:
        """Return the number of probes needed to reach ``recall``, given one query per row."""
        similarities = seekers @ self.centres.T
        target_similarity = similarities[
            np.arange(len(seekers)), (neighbours @ self.centres.T).argmax(axis=1)
        ]
        required_probes = (similarities >= target_similarity[:, None]).sum(axis=1)
        return int(np.quantile(required_probes, recall, method="higher"))


@leaves_one_table
def exact_neighbours(
    seekers: DataFrame, items: DataFrame, k: int, rows_per_block: int = ROWS_PER_BLOCK
) -> DataFrame:
    """Return the top ``k`` items per ``seeker`` and ``kind``, with ``rank`` and ``similarity``.

    Self-matches are excluded, and ties go to the smaller ``item``.
    """
    single_cell_inputs = (df.withColumn("cell", F.lit(0)) for df in (seekers, items))
    return _search_cells(*single_cell_inputs, k, rows_per_block)


@leaves_one_table
def indexed_neighbours(
    seekers: DataFrame,
    items: DataFrame,
    k: int,
    cells: Cells,
    n_probes: int,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Approximate ``exact_neighbours`` by searching each query's ``n_probes`` nearest cells."""
    query_probes, indexed_items = (
        materialize(df.withColumn("cell", F.explode_outer(cells.nearest(n_cells))))
        for df, n_cells in ((seekers, n_probes), (items, 1))
    )
    return _search_cells(query_probes, indexed_items, k, rows_per_block)


def _search_cells(
    seekers: DataFrame, items: DataFrame, k: int, rows_per_block: int
) -> DataFrame:
    """Find neighbours within each cell, splitting large cells into blocks compared pairwise."""
    cell_members = seekers.selectExpr("cell", "1 AS seeker").union(
        items.selectExpr("cell", "0")
    )
    block_counts = materialize(
        cell_members.groupBy("cell")
        .agg(
            F.expr(f"int(ceil(sum(seeker) / {rows_per_block})) AS n_seeker_blocks"),
            F.expr(f"int(ceil(sum(1 - seeker) / {rows_per_block})) AS n_item_blocks"),
        )
        .where("n_seeker_blocks > 0 AND n_item_blocks > 0")
    )

    def group_by_block_pair(df: DataFrame, block_col: str, other_block_col: str):
        # Safe to broadcast: one row per cell, and the training sample size bounds the cell count.
        replicated = df.join(F.broadcast(block_counts), "cell").selectExpr(
            *df.columns,
            f"int(pmod(xxhash64(token), n_{block_col}s)) AS {block_col}",
            f"explode(sequence(0, n_{other_block_col}s - 1)) AS {other_block_col}",
        )
        return replicated.groupBy("cell", "seeker_block", "item_block")

    def find_block_neighbours(
        query_pdf: pd.DataFrame, item_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        if query_pdf.empty or item_pdf.empty:
            return pd.DataFrame()
        query_matrix = np.stack(query_pdf["vector"])
        matches = []
        for kind, kind_items in item_pdf.sort_values("token").groupby("kind"):
            similarities = (query_matrix @ np.stack(kind_items["vector"]).T).round(12)
            # Keep k + 1 matches, since a query may match itself among the items.
            for _ in range(min(k + 1, len(kind_items))):
                best_idx = np.arange(len(query_pdf)), similarities.argmax(axis=1)
                tokens = (
                    query_pdf["token"].to_numpy(),
                    kind_items["token"].to_numpy()[best_idx[1]],
                )
                matches.append(
                    [*tokens, np.full(len(query_pdf), kind), similarities[best_idx]]
                )
                similarities[best_idx] = -np.inf
        return pd.DataFrame(dict(enumerate(map(np.concatenate, zip(*matches)))))

    columns = ("cell", "token", "vector")
    candidates = (
        group_by_block_pair(seekers.select(*columns), "seeker_block", "item_block")
        .cogroup(
            group_by_block_pair(
                items.select(*columns, "kind"), "item_block", "seeker_block"
            )
        )
        .applyInPandas(
            find_block_neighbours,
            "seeker string, item string, kind string, similarity double",
        )
        .where("seeker != item")
    )
    return top_k_per_group(
        candidates, ["seeker", "kind"], k, [F.desc("similarity"), "item"]
    )
