"""Plain Parquet tables updated in atomic, idempotent batches.

Each batch is written to a new folder and committed by its ``_SUCCESS`` marker. An interrupted job
never exposes a partial batch, a batch label is never applied twice, and stored files are never
renamed or modified, which suits object stores. A table supports one writer at a time.
"""

import math
import re
import uuid
from collections.abc import Callable, Collection, Iterable, Sequence, Sized
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plaudit.filesystem import (
    resolve_hadoop_path,
    make_directory,
    write_success_marker,
    glob_paths,
    without_wildcards,
)
from plaudit.plans.ranking import top_k_per_group
from plaudit.plans.sizing import (
    estimated_bytes,
    is_within_broadcast_threshold,
    source_bytes,
)
from plaudit.plans.workspace import (
    materialize,
    materialize_with_count,
    short_lived_tables,
)

BUCKET_BYTES_SETTING = "spark.plaudit.bucketBytes"
_DEFAULT_BUCKET_BYTES = 128 * 1024 * 1024

# Narrow rows compress so well that a bucket can hold far more than one task should sort or group.
_ROWS_PER_TASK = 250_000

# If the stored data is this many times larger than a batch, most stored rows are unaffected by it.
_SPARSE_MERGE_FACTOR = 8
_MAX_BROADCAST_HASHES = 2_000_000

# A key is hot if it fills this fraction of a task, which shows up as skew across a few hash groups.
_HOT_KEY_FRACTION = 0.1
_NUM_KEY_GROUPS = 256

# A bucket's first folder ID is the bucket ID. Each additional folder adds this offset.
_NEXT_FOLDER = 10_000_000
_MAX_FOLDERS = 16

_LABEL_PATTERN = re.compile(r"[A-Za-z0-9-]+")

# Takes the union of stored and new rows and the grouping columns, and returns the merged rows.
CombineFn = Callable[[DataFrame, list[str]], DataFrame]

# The rows to write, with their folder ID in ``bucket``, and the IDs of all folders to write.
_Rewrite = tuple[DataFrame, Collection[int]]


class PendingKeyHashes(NamedTuple):
    """The key hashes of rows waiting to be merged, small enough to broadcast."""

    hashes: DataFrame
    n_keys: int


class AppendTable:
    """An append-only table.

    ``partition_by`` names an integer column that input rows have in addition to ``schema``. It only
    selects a row's partition folder within its batch. ``options`` are passed to the Parquet writer.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str = "",
        **options: str,
    ):
        self._spark = spark
        self._options = options
        self.path = path.rstrip("/")
        self._schema = StructType.fromDDL(schema)
        self._partition_by = partition_by
        self._batches: list[str] = []
        self._listed: list[dict[int, str]] = []

    def labels(self) -> list[str]:
        """Return the labels of the committed batches, oldest first."""
        return [folder.rsplit("_", 2)[1] for folder in self._finished()]

    def append(
        self, label: str, rows: DataFrame, partitions: Collection[int] = ()
    ) -> str | None:
        """Write ``rows`` as a batch and return its folder, or None if ``label`` is already committed.

        A folder is created for each of ``partitions``, even if it has no rows.
        """
        if not _LABEL_PATTERN.fullmatch(label):
            raise ValueError(
                f"a label consists of letters, digits and hyphens: {label!r}"
            )
        labels = self.labels()
        if label in labels:
            return None
        folder = f"{self.path}/{len(labels):010d}_{label}_{uuid.uuid4().hex}"
        partition_cols = [self._partition_by] if self._partition_by else []
        writer = rows.select(*self._schema.names, *partition_cols).write.partitionBy(
            partition_cols
        )
        writer = writer.options(**self._options)
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
        ).parquet(folder)
        for empty_partition in set(partitions).difference(
            self.partitions(folder) if partitions else ()
        ):
            make_directory(
                self._spark, f"{folder}/{self._partition_by}={empty_partition}"
            )
        write_success_marker(self._spark, folder)
        return folder

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read all committed batches, optionally pruned to the given partitions."""
        if partitions is None:
            return self.scan(self._finished())
        self._listed += map(self.partitions, self._finished()[len(self._listed) :])
        return self.scan(
            listing[partition]
            for listing in self._listed
            for partition in listing.keys() & set(partitions)
        )

    def scan(self, folders: Iterable[str]) -> DataFrame:
        """Read the given folders of the table."""
        reader = self._spark.read.schema(self._schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*map(without_wildcards, folders))

    def partitions(self, *batches: str) -> dict[int, str]:
        """Map each partition to its folder in the last of ``batches`` (default: all) that has it."""
        partition_folders = {}
        for batch in batches or self._finished():
            for folder in glob_paths(self._spark, batch, "{*=*,*.parquet}"):
                column, _, value = folder.rpartition("/")[2].partition("=")
                if column != self._partition_by:
                    raise ValueError(
                        f"not a batch of a table partitioned like this one: {batch}"
                    )
                partition_folders[int(value)] = folder
        return partition_folders

    def _finished(self) -> list[str]:
        """Return the committed batches. They are immutable, so later calls only list new ones."""
        while True:
            prefix = f"{len(self._batches):010d}" if self._batches else "*"
            markers = glob_paths(self._spark, self.path, f"{prefix}_*_*/_SUCCESS")
            if not markers:
                return self._batches
            self._batches += [marker.removesuffix("/_SUCCESS") for marker in markers]


class BucketedTable:
    """A hash-bucketed, copy-on-write table stored as folders of plain Parquet.

    Rows are bucketed by ``bucket_by``, which is all or a subset of ``keys``. Null is a valid key.
    A merge rewrites the buckets that its rows hash to and does not read the others. The bucket
    count doubles whenever the buckets exceed ``spark.plaudit.bucketBytes``. With ``n`` buckets,
    bucket IDs start at ``n``. A bucket may span several folders, and writing one of them also
    supersedes those after it.

    An instance sees a snapshot of the table as it was opened, plus its own merges. A superseded
    folder stays available to readers until the next merge. It is then deleted, but only if this
    instance wrote it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        bucket_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._keys = list(keys)
        self._bucket_by = list(bucket_by or keys)
        # Every merge rewrites its buckets, so stronger compression pays off each time.
        self._batches = AppendTable(spark, path, schema, "bucket", compression="zstd")
        self._folders = _current(self._batches.partitions())
        self._written: set[str] = set()
        self._set_aside: PendingKeyHashes | None = None

    def labels(self) -> list[str]:
        """Return the labels of the merged batches, oldest first."""
        return self._batches.labels()

    def folders(self) -> list[str]:
        """Return the folders that hold exactly the current rows, for use by any Parquet reader."""
        return list(self._folders.values())

    def read(self) -> DataFrame:
        """Read the current rows with a plain Parquet scan."""
        return self._batches.scan(self.folders())

    def read_buckets_of(self, rows: DataFrame) -> DataFrame:
        """Read the current rows of the buckets that ``rows`` hash to."""
        return self._scan(self._touched(rows))

    def backlog_of(self, rows: DataFrame) -> PendingKeyHashes | None:
        """Return the distinct key hashes of ``rows``, or None if there are too many to broadcast."""
        hashes_df, n_keys = materialize_with_count(self._hashes(rows).distinct())
        return (
            PendingKeyHashes(hashes_df, n_keys)
            if n_keys <= _MAX_BROADCAST_HASHES
            else None
        )

    def merge(
        self,
        label: str,
        incoming_df: DataFrame,
        combine: CombineFn,
        *,
        aggregated: bool = True,
        backlog: PendingKeyHashes | None = None,
        additive: bool = False,
    ) -> None:
        """Merge ``incoming_df`` into the table, unless ``label`` is already merged.

        ``combine`` receives both stored and new rows, distinguished by ``is_new``. They are
        shuffled once, and grouping them needs no extra shuffle. Stored rows whose ``bucket_by``
        value matches no new row may bypass ``combine``.

        ``incoming_df`` should be pre-aggregated to avoid hot keys. A raw scan can be passed instead
        with ``aggregated=False``, provided that ``combine`` also accepts its own output.

        Batches taken from one materialized table can share its ``backlog``, provided that this
        table has one row per ``bucket_by`` value. Only the first batch then reads whole buckets,
        and none does if the preceding raw scan was merged with the same ``backlog``.

        If readers sum the rows of each key, a materialized batch can be ``additive``. It is then
        appended alongside the stored rows, which are read only for compaction, when a bucket has
        too many folders or bytes.
        """
        if label in self.labels():
            return
        if (
            aggregated
            and backlog
            and backlog is not self._set_aside
            and self._is_outgrown()
        ):
            backlog = None
        with short_lived_tables():
            if not aggregated:
                merged_df, folder_ids = self._merged_from_scan(
                    incoming_df, combine, backlog
                )
            elif backlog:
                merged_df, folder_ids = self._merged_aside(
                    incoming_df, combine, backlog
                )
            elif additive and not self._is_outgrown():
                merged_df, folder_ids = self._added(incoming_df, combine)
            else:
                merged_df, folder_ids = self._merged(incoming_df, combine)
            batch_folder = self._batches.append(label, merged_df, folder_ids)

        for folder in self._written.difference(self.folders()):
            file_system, hadoop_path = resolve_hadoop_path(self._spark, folder)
            file_system.delete(hadoop_path, True)
        new_folders = self._batches.partitions(batch_folder)
        self._written = self._written.intersection(self.folders()).union(
            new_folders.values()
        )
        self._folders = _current(self._folders | new_folders)
        self._set_aside = backlog

    def _merged(self, incoming_df: DataFrame, combine: CombineFn) -> _Rewrite:
        """Plan a rewrite of the affected buckets, or of all buckets if their count must grow."""
        incoming_df = materialize(incoming_df)
        stored_df = self.read()
        n_buckets = self._buckets_for(
            estimated_bytes(stored_df) + estimated_bytes(incoming_df)
        )
        affected_buckets = range(n_buckets, 2 * n_buckets)
        unaffected_df = None
        if n_buckets == self._n_buckets:
            affected_buckets = self._touched(incoming_df)
            stored_df, unaffected_df = self._split(
                self._scan(affected_buckets), incoming_df
            )
        union_df = _union_with_new_flag(stored_df, incoming_df)
        merged_df = self._combined(
            union_df, union_df.count(), combine, n_buckets, affected_buckets
        )
        return (
            merged_df
            if unaffected_df is None
            else self._with_copied(merged_df, unaffected_df)
        ), affected_buckets

    def _merged_from_scan(
        self, scan_df: DataFrame, combine: CombineFn, backlog: PendingKeyHashes | None
    ) -> _Rewrite:
        """Plan a full rewrite, routing rows that match ``backlog`` to each bucket's second folder.

        Duplicate keys cost an extra pre-aggregation shuffle only if one of them is hot.
        """
        union_df = _union_with_new_flag(self.read(), scan_df)
        group_counts_df = union_df.groupBy(
            F.pmod(self._key_hash(), F.lit(_NUM_KEY_GROUPS))
        ).count()
        group_sizes = [size for _, size in group_counts_df.collect()]
        if (
            max(group_sizes, default=0) - sum(group_sizes) / _NUM_KEY_GROUPS
            > _HOT_KEY_FRACTION * _ROWS_PER_TASK
        ):
            union_df = combine(union_df, self._keys)
        # Leave headroom in buckets, as hash order compresses worse, and in tasks, for duplicate keys.
        n_buckets = self._buckets_for(2 * source_bytes(union_df))
        n_rows = sum(group_sizes) / (1 - _HOT_KEY_FRACTION)
        affected_buckets = range(n_buckets, 2 * n_buckets)
        if not backlog:
            return (
                self._combined(union_df, n_rows, combine, n_buckets, affected_buckets),
                affected_buckets,
            )
        # Flag rows before the shuffle so that the aggregation tasks do not hold the broadcast hashes.
        joined_df = union_df.join(
            F.broadcast(backlog.hashes), self._key_hash() == F.col("arrived"), "left"
        )
        flagged_df = joined_df.select(
            *union_df.columns, F.isnotnull("arrived").alias("is_met")
        )
        merged_df = self._combined(
            flagged_df, n_rows, combine, n_buckets, affected_buckets, carried=["is_met"]
        )
        offset = F.when(F.col("is_met"), _NEXT_FOLDER).otherwise(0)
        return (
            merged_df.withColumn("bucket", F.col("bucket") + offset),
            affected_buckets,
        )

    def _merged_aside(
        self, incoming_df: DataFrame, combine: CombineFn, backlog: PendingKeyHashes
    ) -> _Rewrite:
        """Plan a merge into the second folders. A backlog's first batch moves all its keys there."""
        if backlog is self._set_aside:
            affected_buckets, hashes_df = self._touched(incoming_df), self._hashes(
                incoming_df
            )
            start_offset = _NEXT_FOLDER
        else:
            affected_buckets, hashes_df = (
                self._touched_by(backlog.hashes),
                backlog.hashes,
            )
            start_offset = 0
        stored_df, unaffected_df = self._split_by(
            self._scan(affected_buckets, start_offset), hashes_df
        )
        union_df = _union_with_new_flag(stored_df, incoming_df)
        merged_df = self._combined(
            union_df, 2 * backlog.n_keys, combine, self._n_buckets, affected_buckets
        )
        second_folder_df = merged_df.withColumn(
            "bucket", F.col("bucket") + _NEXT_FOLDER
        )
        folder_ids = {
            bucket_id + offset
            for bucket_id in affected_buckets
            for offset in (start_offset, _NEXT_FOLDER)
        }
        return (
            self._with_copied(second_folder_df, unaffected_df, start_offset),
            folder_ids,
        )

    def _added(self, incoming_df: DataFrame, combine: CombineFn) -> _Rewrite:
        """Plan a new delta folder for each affected bucket, or a compaction at the folder limit."""
        affected_buckets = set(self._touched(incoming_df))
        used_slots = (
            folder_id // _NEXT_FOLDER
            for folder_id in self._folders
            if folder_id % _NEXT_FOLDER in affected_buckets
        )
        n_folders = max(used_slots, default=0) + 1
        if n_folders >= _MAX_FOLDERS:
            return self._merged(incoming_df, combine)
        new_df = incoming_df.withColumn("is_new", F.lit(True))
        offset = n_folders * _NEXT_FOLDER
        delta_df = self._combined(
            new_df, new_df.count(), combine, self._n_buckets, affected_buckets
        )
        return delta_df.withColumn("bucket", F.col("bucket") + offset), [
            bucket_id + offset for bucket_id in affected_buckets
        ]

    def _split(
        self, stored_df: DataFrame, incoming_df: DataFrame
    ) -> tuple[DataFrame, DataFrame | None]:
        """Return the stored rows to merge and, for a sparse batch, the rest, which skip the shuffle."""
        is_sparse = estimated_bytes(stored_df) > _SPARSE_MERGE_FACTOR * estimated_bytes(
            incoming_df
        )
        if is_within_broadcast_threshold(stored_df) or not is_sparse:
            return stored_df, None
        pending_keys = self.backlog_of(incoming_df)
        return (
            self._split_by(stored_df, pending_keys.hashes)
            if pending_keys
            else (stored_df, None)
        )

    def _split_by(
        self, stored_df: DataFrame, hashes_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Split rows into matched and unmatched by key hash. A collision only causes extra work."""
        broadcast_df = F.broadcast(hashes_df)
        join_condition = self._key_hash() == F.col("arrived")
        return stored_df.join(
            broadcast_df, join_condition, "left_semi"
        ), stored_df.join(broadcast_df, join_condition, "left_anti")

    def _combined(
        self,
        rows: DataFrame,
        n_rows: float,
        combine: CombineFn,
        n_buckets: int,
        affected_buckets: Sized,
        carried: Sequence[str] = (),
    ) -> DataFrame:
        """Repartition and combine ``rows``, adding ``bucket``. Large buckets span several tasks.

        The ``carried`` columns must have one value per key and are passed through to the output.
        """
        n_affected = max(len(affected_buckets), 1)
        tasks_per_bucket = max(math.ceil(n_rows / n_affected / _ROWS_PER_TASK), 1)
        bucket_index = self._bucket(n_buckets) % n_affected
        # Use the high bits of the hash, since the low bits already determine the bucket.
        subpartition = F.pmod(
            F.shiftright(self._key_hash(), 32), F.lit(tasks_per_bucket)
        )
        assigned_df = rows.withColumn(
            "task", (bucket_index * tasks_per_bucket + subpartition).cast("int")
        )
        partitioned_df = assigned_df.repartitionById(
            n_affected * tasks_per_bucket, "task"
        )
        combined_df = combine(partitioned_df, ["task", *self._keys, *carried])
        return combined_df.withColumn("bucket", self._bucket(n_buckets))

    def _with_copied(
        self, merged_df: DataFrame, unaffected_df: DataFrame, offset: int = 0
    ) -> DataFrame:
        copied_df = unaffected_df.withColumn(
            "bucket", self._bucket(self._n_buckets) + offset
        )
        return copied_df.union(merged_df.select(*copied_df.columns))

    @property
    def _n_buckets(self) -> int:
        return sum(folder_id < _NEXT_FOLDER for folder_id in self._folders)

    def _is_outgrown(self) -> bool:
        return self._buckets_for(estimated_bytes(self.read())) > self._n_buckets

    def _buckets_for(self, n_bytes: int) -> int:
        max_bucket_bytes = int(
            self._spark.conf.get(BUCKET_BYTES_SETTING, None) or _DEFAULT_BUCKET_BYTES
        )
        return max(self._n_buckets, 1 << (n_bytes // max_bucket_bytes).bit_length())

    def _key_hash(self) -> Column:
        return F.xxhash64(*(F.col(key).cast("string") for key in self._bucket_by))

    def _hashes(self, rows: DataFrame) -> DataFrame:
        return rows.select(self._key_hash().alias("arrived"))

    def _bucket(self, n_buckets: int) -> Column:
        return _compute_bucket_id(self._key_hash(), n_buckets)

    def _touched(self, rows: DataFrame) -> list[int]:
        return self._touched_by(self._hashes(rows))

    def _touched_by(self, hashes_df: DataFrame) -> list[int]:
        if self._n_buckets <= 1:
            return [1] * self._n_buckets
        buckets_df = hashes_df.select(
            _compute_bucket_id(F.col("arrived"), self._n_buckets)
        )
        return [bucket_id for (bucket_id,) in buckets_df.distinct().collect()]

    def _scan(self, buckets: Iterable[int], start_offset: int = 0) -> DataFrame:
        """Read the given buckets, skipping folders whose ID is below ``start_offset``."""
        bucket_ids = set(buckets)
        folder_ids = (
            folder_id
            for folder_id in self._folders
            if folder_id >= start_offset and folder_id % _NEXT_FOLDER in bucket_ids
        )
        return self._batches.scan(self._folders[folder_id] for folder_id in folder_ids)


def repartition_by_row_count(rows: DataFrame, key: str) -> DataFrame:
    """Repartition stored ``rows`` by ``key``, deriving the partition count from the row count."""
    return rows.repartition(max(math.ceil(rows.count() / _ROWS_PER_TASK), 1), key)


def filter_by_hashes(
    rows: DataFrame, row_hash: Column, hashes_df: DataFrame
) -> DataFrame:
    """Semi-join stored ``rows`` to ``hashes_df``, or return all if it is too large to broadcast."""
    distinct_hashes_df, n_hashes = materialize_with_count(
        hashes_df.toDF("wanted").distinct()
    )
    if n_hashes > _MAX_BROADCAST_HASHES:
        return rows
    return materialize(
        rows.join(
            F.broadcast(distinct_hashes_df), row_hash == F.col("wanted"), "left_semi"
        )
    )


def summed(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Combine rows by summing each value column per key. All values must be counts or sums."""
    value_cols = (name for name in rows.columns if name not in (*keys, "is_new"))
    return rows.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in value_cols))


def replaced(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Combine rows as an upsert: for each key, the new row replaces the stored one."""
    return top_k_per_group(rows, keys, 1, [F.desc("is_new")])


def _union_with_new_flag(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    return stored_df.withColumn("is_new", F.lit(False)).unionByName(
        incoming_df.withColumn("is_new", F.lit(True)), allowMissingColumns=True
    )


def _compute_bucket_id(key_hash: Column, n_buckets: int) -> Column:
    return (n_buckets + F.pmod(key_hash, F.lit(n_buckets))).cast("int")


def _filter_latest_generation(folders: dict[int, str]) -> dict[int, str]:
    generations = {
        folder_id: (folder_id % _NEXT_FOLDER).bit_length() for folder_id in folders
    }
    latest_generation = max(generations.values(), default=0)
    return {
        folder_id: folder
        for folder_id, folder in folders.items()
        if generations[folder_id] == latest_generation
    }


def _current(folders: dict[int, str]) -> dict[int, str]:
    """Return the folders not superseded by a newer, lower-numbered folder in the same bucket."""
    current_folders, latest_batches = {}, {}
    for folder_id, folder in sorted(_filter_latest_generation(folders).items()):
        bucket_id = folder_id % _NEXT_FOLDER
        batch = folder.split("/")[-2]
        if batch >= latest_batches.get(bucket_id, ""):
            current_folders[folder_id], latest_batches[bucket_id] = folder, batch
    return current_folders
