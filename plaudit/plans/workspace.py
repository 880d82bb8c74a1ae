"""Intermediate tables in the cluster's shared checkpoint directory.

Materializing a table truncates lineage in a way that survives executor loss. It also gives the
planner the table's actual size, whereas size estimates compound across iterations.

Each run uses its own directory, which is deleted when the application exits.
"""

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any, ParamSpec
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.filesystem import resolve_hadoop_path
from plaudit.plans.sizing import coalesce_if_small

Arguments = ParamSpec("Arguments")

_run_dirs: dict[str, str] = {}
_table_dirs: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_temporary_tables: ContextVar[list[DataFrame] | None] = ContextVar(
    "short_lived", default=None
)


def _get_shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"file:{tempfile.gettempdir()}"


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path on shared storage that is valid until the application exits."""
    shared_dir = _get_shared_dir(spark)
    if shared_dir not in _run_dirs:
        run_dir = f"{shared_dir.rstrip('/')}/plaudit-{uuid.uuid4().hex}"
        fs, hadoop_path = resolve_hadoop_path(spark, run_dir)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        _run_dirs[shared_dir] = run_dir
    return f"{_run_dirs[shared_dir]}/{label}-{uuid.uuid4().hex}"


@contextmanager
def short_lived_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a ``scratch_folder`` path and delete the directory when the block exits."""
    temp_dir = scratch_folder(spark, label)
    try:
        yield temp_dir
    finally:
        fs, hadoop_path = resolve_hadoop_path(spark, temp_dir)
        fs.delete(hadoop_path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to an intermediate Parquet table and return a DataFrame that reads it."""
    spark = rows.sparkSession
    table_dir = scratch_folder(spark, "table")
    rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(table_dir)
    return _register_table(spark.read.schema(rows.schema).parquet(table_dir), table_dir)


def materialize_partitioned(rows: DataFrame, partition_column: str) -> DataFrame:
    """Materialize ``rows`` partitioned by ``partition_column`` to enable partition pruning."""
    spark = rows.sparkSession
    table_dir = scratch_folder(spark, "table")
    rows.write.partitionBy(partition_column).parquet(table_dir)
    return _register_table(spark.read.schema(rows.schema).parquet(table_dir), table_dir)


def _register_table(table: DataFrame, table_dir: str) -> DataFrame:
    _table_dirs[table] = table_dir
    if (scoped_tables := _temporary_tables.get()) is not None:
        scoped_tables.append(table)
    return table


def materialize_measured(
    rows: DataFrame, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and return the table with the values of the given global aggregates."""
    table = materialize(rows)
    agg_exprs = [measure.alias(name) for name, measure in measures.items()]
    return table, coalesce_if_small(table).agg(*agg_exprs).collect()[0].asDict()


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and return the table with its row count."""
    table, metrics = materialize_measured(rows, n_rows=F.count("*"))
    return table, metrics["n_rows"]


def union_materialized(tables: Sequence[DataFrame]) -> DataFrame:
    """Union materialized tables that share a schema, using a single scan."""
    paths = [_table_dirs[table] for table in tables]
    return tables[0].sparkSession.read.schema(tables[0].schema).parquet(*paths)


def drop_materialized(*tables: DataFrame) -> None:
    """Delete the files of materialized tables. Other DataFrames are ignored."""
    for table in tables:
        table_dir = _table_dirs.pop(table, None)
        if table_dir:
            fs, hadoop_path = resolve_hadoop_path(table.sparkSession, table_dir)
            fs.delete(hadoop_path, True)


@contextmanager
def short_lived_tables() -> Iterator[None]:
    """Drop the tables materialized in the block on exit, to bound storage in long-running jobs."""
    tables: list[DataFrame] = []
    token = _temporary_tables.set(tables)
    try:
        yield
    finally:
        _temporary_tables.reset(token)
        drop_materialized(*tables)


def leaves_one_table(
    build: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """Decorate a function to materialize its result and drop its intermediate tables."""

    @functools.wraps(build)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        with short_lived_tables():
            table = materialize(build(*args, **kwargs))
            table_dir = _table_dirs.pop(table)
        return _register_table(table, table_dir)

    return wrapper
