"""An arbitrarily large sparse lookup table, stored as memory-mapped shards sorted by key hash.

Entries are range-partitioned by key hash, and each task writes its sorted range as an Arrow stream.
Each executor downloads the shards to local disk once. Its workers share them through the page
cache, so the table is never held on the driver or on any heap, and only accessed pages are read.
"""

import itertools
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.filesystem import resolve_hadoop_path, glob_paths
from plaudit.llm.words import mix, expand_ranges
from plaudit.plans.workspace import scratch_folder

# 20 MB per shard. The writing task holds a whole shard in memory.
ENTRIES_PER_SHARD = 1_000_000


def write_shards(
    entries: DataFrame, entries_per_shard: int = ENTRIES_PER_SHARD
) -> tuple[str, ...]:
    """Write materialized entries as shards and return the file names for ``MemoryMappedShards``.

    Each entry has a 64-bit ``key``, a small integer ``column`` index and a ``value``. The files are
    kept until the application ends, because replacement executors need to fetch them again.
    """
    spark = entries.sparkSession
    n_shards = max(1, math.ceil(entries.count() / entries_per_shard))

    @F.arrow_udf("long")
    def hash_keys(keys: pa.Array) -> pa.Array:
        return pa.array(_hashes(keys.to_numpy()))

    shard_dir = scratch_folder(spark, "shards")
    (
        entries.select(
            hash_keys("key").alias("hash"), F.col("column").cast("int"), "value"
        )
        .repartitionByRange(n_shards, "hash")
        .mapInArrow(_serialize_sorted_shard, "shard binary")
        .select(F.col("shard").cast("string"))
        .write.text(shard_dir, compression="none")
    )
    paths = glob_paths(spark, shard_dir, "part-*")
    for path in paths:
        spark.sparkContext.addFile(
            resolve_hadoop_path(spark, path)[1].toUri().toString()
        )
    return tuple(path.rpartition("/")[2] for path in paths)


class MemoryMappedShards:
    """A memory-mapped reader for the files produced by ``write_shards``."""

    def __init__(self, file_names: Sequence[str]):
        shards = filter(
            None, (_memory_map_shard(SparkFiles.get(name)) for name in file_names)
        )
        self._shards = sorted(shards, key=lambda shard: shard[0][0])
        self._first_hashes = np.array(
            [hashes[0] for hashes, _, _ in self._shards], dtype=np.int64
        )

    def look_up(
        self, keys: np.ndarray, columns: Sequence[int], absent: float
    ) -> np.ndarray:
        """Return a ``columns`` x ``keys`` matrix of values, with ``absent`` for missing entries.

        ``columns`` must not contain duplicates.
        """
        key_hashes = _hashes(keys)
        order = np.argsort(key_hashes)
        key_hashes = key_hashes[order]
        # Entries of unrequested columns go to an extra row, which is dropped on return.
        result = np.full((len(columns) + 1, len(keys)), absent)
        col_to_row = np.full(max(columns) + 2, len(columns))
        col_to_row[list(columns)] = np.arange(len(columns))

        bounds = [
            *np.searchsorted(key_hashes, self._first_hashes).tolist(),
            len(key_hashes),
        ]
        for (hashes, col_ids, values), (start, end) in zip(
            self._shards, itertools.pairwise(bounds)
        ):
            if start < end:
                left = np.searchsorted(hashes, key_hashes[start:end])
                matches = expand_ranges(
                    left, np.searchsorted(hashes, key_hashes[start:end], "right")
                )
                rows = col_to_row.take(col_ids[matches.values], mode="clip")
                result[rows, np.repeat(order[start:end], matches.sizes())] = values[
                    matches.values
                ]
        return result[:-1]


def _hashes(keys: np.ndarray) -> np.ndarray:
    """Hash keys with a bijective mixer, so distinct keys never collide."""
    return mix(keys.view(np.uint64)).view(np.int64)


def _serialize_sorted_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if non_empty := list(filter(len, batches)):
        shard = pa.concat_batches(non_empty).sort_by("hash")
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, shard.schema) as writer:
            writer.write_batch(shard)
        yield pa.record_batch({"shard": [sink.getvalue().to_pybytes()]})


def _memory_map_shard(path: str) -> list[np.ndarray]:
    """Return a shard's hash, column and value arrays, or ``[]`` for an empty partition's file."""
    with pa.memory_map(path) as file:
        buffer = file.read_buffer()
    if not buffer.size:
        return []
    return [
        column.to_numpy()
        for column in pa.ipc.open_stream(buffer).read_next_batch().columns
    ]
