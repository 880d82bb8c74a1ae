"""Writers for output files. None of them overwrites an existing folder.

Rows are sorted and formatted in parallel, into part files whose names sort in row order. With
``single_file=True``, the part files are then concatenated byte for byte.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plaudit.filesystem import (
    concatenate,
    write_success_marker,
    glob_paths,
    require_paths_absent,
)
from plaudit.plans.ranking import SortOrder
from plaudit.plans.sizing import is_within_broadcast_threshold
from plaudit.plans.workspace import short_lived_folder

_VERBATIM_CSV_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
}


def write_delimited(
    rows: DataFrame,
    folder: str,
    separator: str,
    order: SortOrder = (),
    single_file: bool = True,
) -> None:
    """Write headerless delimited text. Nulls become empty fields and whitespace is preserved."""
    sorted_df = rows.orderBy(*order) if order else rows
    write = partial(sorted_df.write.csv, sep=separator, **_VERBATIM_CSV_OPTIONS)
    _write_part_files(rows.sparkSession, write, folder, single_file)


def read_delimited(
    spark: SparkSession, folder: str, separator: str, schema: str
) -> DataFrame:
    """Read the output of ``write_delimited``, including all-null rows and multiline values."""
    # With a null sentinel that never occurs, an empty field reads as null and "" as an empty string.
    options = {"multiLine": True, "nullValue": "\0", **_VERBATIM_CSV_OPTIONS}
    return spark.read.csv(folder, schema, sep=separator, **options)


def write_ranking(ranking_df: DataFrame, folder: str, single_file: bool = True) -> None:
    """Write ``(business_id,sentiment)`` lines sorted by ``rank``. Null IDs are written as empty."""
    line_expr = "concat('(', coalesce(business_id, ''), ',', sentiment, ')')"
    use_single_partition = single_file and is_within_broadcast_threshold(ranking_df)
    partitioned_df = (
        ranking_df.coalesce(1)
        if use_single_partition
        else ranking_df.repartitionByRange("rank")
    )
    lines_df = partitioned_df.sortWithinPartitions("rank").selectExpr(line_expr)
    _write_part_files(ranking_df.sparkSession, lines_df.write.text, folder, single_file)


def write_document(spark: SparkSession, text: str, folder: str) -> None:
    """Write a short text, such as a report, to a single file in ``folder``."""
    spark.range(1, numPartitions=1).select(F.lit(text)).write.text(folder)


def write_table(rows: DataFrame, folder: str) -> DataFrame:
    """Write a Parquet table and return a DataFrame that reads it back."""
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _write_part_files(
    spark: SparkSession, write: Callable[[str], None], folder: str, single_file: bool
) -> None:
    if not single_file:
        return write(folder)
    require_paths_absent(spark, folder)
    with short_lived_folder(spark, "parts") as staging_folder:
        write(staging_folder)
        part_files = glob_paths(spark, staging_folder, "part-*")
        concatenate(spark, part_files, f"{folder}/{part_files[0].rpartition('/')[2]}")
    write_success_marker(spark, folder)
