"""Start file streams and write their micro-batches to stored tables."""

import math
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from plaudit.plans.sizing import estimated_bytes
from plaudit.plans.workspace import scratch_folder, short_lived_tables

# Limits the size of a micro-batch, and therefore how much is reprocessed after a failure.
_BATCH_BYTES_PER_CORE = 512 * 1024 * 1024

# By default, Spark skips files that are over a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"

_REPLAY_FILE_BYTES = 1024 * 1024

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def build_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Build a reader that processes each file once, oldest first, in batches of bounded size."""
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    cores = spark.sparkContext.defaultParallelism
    return reader.option("maxBytesPerTrigger", cores * _BATCH_BYTES_PER_CORE)


def read_parquet_stream(
    spark: SparkSession, directory: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive in ``directory`` or its subdirectories."""
    reader = build_file_stream_reader(spark, files_per_batch).option(
        "recursiveFileLookup", "true"
    )
    return reader.schema(schema).parquet(directory)


def replay(
    spark: SparkSession, path: str, schema: str, n_batches: int = 3
) -> DataFrame:
    """Replay a Parquet table as a stream of several batches to backfill a streaming job.

    A table with at least ``n_batches`` files is read in place. Otherwise, it is first repartitioned
    into a temporary copy with more files.
    """
    table = spark.read.schema(schema).parquet(path)
    cores = spark.sparkContext.defaultParallelism
    n_files = len(table.inputFiles())
    if n_files >= n_batches:
        return read_parquet_stream(
            spark, path, schema, min(n_files // n_batches, 4 * cores)
        )
    files_per_batch = min(
        cores, math.ceil(estimated_bytes(table) / n_batches / _REPLAY_FILE_BYTES)
    )
    staging_dir = scratch_folder(spark, "replay")
    table.repartition(n_batches * max(1, files_per_batch)).write.parquet(staging_dir)
    return read_parquet_stream(spark, staging_dir, schema, files_per_batch)


def run_stream(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, str], None],
    checkpoint_path: str,
    every: str | None = None,
) -> None:
    """Call ``write_batch`` with each micro-batch of new or updated rows and its batch label.

    A batch retried after a restart has the same rows and label, which lets stored tables commit it
    exactly once. By default, this returns once all available files are processed. If ``every`` is a
    trigger interval, such as ``"1 minute"``, it polls for new files until the query is stopped.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with short_lived_tables():
            write_batch(batch, f"batch-{batch_id}")

    spark = stream_df.sparkSession
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .trigger(**trigger)
        .foreachBatch(process_batch)
    )
    with _apply_session_defaults(spark, _get_state_store_settings(spark)):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _get_state_store_settings(spark: SparkSession) -> dict[str, str]:
    """Return RocksDB settings that keep state on disk instead of the heap, as it never expires."""
    settings = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if spark.sparkContext.master.startswith("local"):
        # Each shuffle partition has a state store, and the default 200 would overload one machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return settings


@contextmanager
def _apply_session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A query copies them when it starts."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
