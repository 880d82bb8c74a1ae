"""Distributed sums of fixed-size arrays, such as counts, moments and gradients."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from plaudit.plans.sizing import is_within_broadcast_threshold

_CHUNK_SCHEMA = "start long, piece binary"
_CHUNK_LENGTH = 1024


def sum_over_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    zero_value: np.ndarray,
    keep_partitions: bool = False,
) -> np.ndarray:
    """Sum ``batch_fn`` over the batches of ``df``, with the shape and dtype of ``zero_value``.

    Each task computes a partial sum. These are split into chunks and reduced in parallel, so the
    driver receives one array regardless of the number of tasks. A small table is coalesced to one
    partition unless ``keep_partitions`` is set, which is useful when ``batch_fn`` is expensive.
    """
    shape, dtype = zero_value.shape, zero_value.dtype

    def serialize_chunks(
        chunks: Iterable[tuple[int, np.ndarray]],
    ) -> Iterator[pa.RecordBatch]:
        if records := [
            {"start": start, "piece": chunk.tobytes()}
            for start, chunk in chunks
            if chunk.any()
        ]:
            yield pa.RecordBatch.from_pylist(records)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(batch_fn, filter(len, batches)), np.zeros(shape, dtype)).ravel()
        starts = range(0, len(total), _CHUNK_LENGTH)
        return serialize_chunks(
            (start, total[start : start + _CHUNK_LENGTH]) for start in starts
        )

    def reduce_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for row in (row for batch in batches for row in batch.to_pylist()):
            totals[row["start"]] = totals.get(row["start"], 0) + np.frombuffer(
                row["piece"], dtype
            )
        return serialize_chunks(totals.items())

    if is_within_broadcast_threshold(df) and not keep_partitions:
        sums_df = df.coalesce(1).mapInArrow(sum_partition, _CHUNK_SCHEMA)
    else:
        partial_sums_df = df.mapInArrow(sum_partition, _CHUNK_SCHEMA)
        sums_df = partial_sums_df.repartition("start").mapInArrow(
            reduce_chunks, _CHUNK_SCHEMA
        )
    total = zero_value.flatten()
    for start, chunk in sums_df.collect():
        total[start : start + _CHUNK_LENGTH] += np.frombuffer(chunk, dtype)
    return total.reshape(shape)


def top_eigenvectors(matrix: np.ndarray, n_components: int) -> np.ndarray:
    """Return the top ``n_components`` eigenvectors of a symmetric matrix as columns, by eigenvalue.

    Columns beyond the rank of the matrix are set to zero because their direction is arbitrary.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(matrix)
    is_above_tolerance = eigenvalues > 1e-10 * max(eigenvalues[-1], 1e-10)
    return np.ascontiguousarray(
        (eigenvectors * is_above_tolerance)[:, ::-1][:, :n_components]
    )
