"""Helpers for building small test inputs and comparing results."""

import base64
import json
import math
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plaudit.dataset import TABLES
from plaudit.plans.lookup import MAX_INLINE_WORDS_SETTING
from plaudit.plans.skew import ROWS_PER_SALT_SETTING
from plaudit.queries import with_shared_views
from plaudit.sources.stored import BUCKET_BYTES_SETTING, AppendTable

# Force large-data plans on small inputs: no broadcast joins, salted keys, join-based word lookups.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    ROWS_PER_SALT_SETTING: "20",
    MAX_INLINE_WORDS_SETTING: "1",
    BUCKET_BYTES_SETTING: "8000",
}

_DUCKDB_TYPES = {
    "string": "VARCHAR",
    "array<string>": "VARCHAR[]",
    "int": "INTEGER",
    "timestamp_ntz": "TIMESTAMP",
}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stopped_at(label: str, written: bool, table: str = "") -> Iterator[None]:
    """Inject a failure when appending batch ``label``: after the write if ``written``, else before."""
    original_append = AppendTable.append

    def append_or_fail(self: AppendTable, batch: str, *args: object) -> str | None:
        if batch != label or not self.path.endswith(table):
            return original_append(self, batch, *args)
        if written:
            original_append(self, batch, *args)
        raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(AppendTable, "append", append_or_fail)
        with pytest.raises(Exception, match="stopped by the test"):
            yield


@contextmanager
def recorded_jobs(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of the Spark jobs run in the block."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    job_ids += sc.statusTracker().getJobIdsForGroup(group_id)


def encode_text(text: str | bytes) -> str:
    """Base64-encode text to match the export format."""
    return base64.b64encode(text.encode() if isinstance(text, str) else text).decode()


def _to_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def frame(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema."""
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def write_parquet(path: Path, rows: Iterable[Sequence], schema: str) -> None:
    """Write tuples to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)


def write_dataset(directory: Path, **tables: Iterable[Sequence]) -> str:
    """Write a dataset directory and return its path. Omitted tables are written empty."""
    for name, schema in TABLES.items():
        write_parquet(directory / f"{name}.parquet", tables.get(name, ()), schema)
    return str(directory)


def read_part_file_lines(directory: Path | str) -> list[list[str]]:
    """Return the lines of each part file in a Spark output directory."""
    part_files = sorted(Path(directory).glob("part-*"))
    return [
        part_file.read_text(encoding="utf-8").splitlines() for part_file in part_files
    ]


def _sort_key(row: Sequence) -> str:
    non_floats = [value for value in row if not isinstance(value, float)]
    rounded_floats = [f"{value + 0.0:.6g}" for value in row if isinstance(value, float)]
    return json.dumps([non_floats, rounded_floats], default=str)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, int | float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows_equal(result_df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal as multisets, with a 1e-9 tolerance for floats."""
    actual_rows = sorted(map(tuple, result_df.collect()), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        matches = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert matches, f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def _connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLES:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def select(data_dir: str, statement: str) -> list[tuple]:
    """Run DuckDB SQL over a dataset's tables and the shared views."""
    with _connect_duckdb(data_dir) as connection:
        return connection.sql(with_shared_views(statement)).fetchall()


def assert_matches_sql(result_df: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that column names, column types and rows match the result of a DuckDB query."""
    with _connect_duckdb(data_dir) as connection:
        expected = connection.sql(statement)
        actual_schema = [
            (name, _DUCKDB_TYPES.get(dtype, dtype.upper()))
            for name, dtype in result_df.dtypes
        ]
        expected_schema = list(
            zip(expected.columns, map(str, expected.types), strict=True)
        )
        assert (
            actual_schema == expected_schema
        ), f"got columns {actual_schema}, expected {expected_schema}"
        assert_rows_equal(result_df, expected.fetchall())
