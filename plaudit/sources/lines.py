"""Line-level readers for delivered files, from a folder or a line archive.

A line archive is a table with one row per line of each file: ``file_name``, a 1-based ``line_no``,
``line`` and, for deliveries, ``delivered_at``.
"""

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from plaudit.functions.fields import fields_to_columns, plain_fields, quoted_fields
from plaudit.functions.values import with_pushdown_barrier
from plaudit.sources.exports import ExportLayout

LINES_PER_CHUNK = 250_000

_DELIVERIES_PER_PAGE = 10_000

# ``monotonically_increasing_id`` stores the row number within a partition in this many low bits.
_ROW_NUMBER_BITS = 33

# ``restore_files`` writes a file's chunks under a partition folder with the escaped file name.
_RESTORED_FILE_NAME_PATTERN = r"/file_name=([^/]+)/piece=[0-9]+/[^/]+\z"


class Delivery(NamedTuple):
    """A batch of files with the same arrival time: its ``label`` and a SQL filter for its rows."""

    label: str
    condition: str


def filter_data_lines(archive_df: DataFrame) -> DataFrame:
    """Drop header and empty lines from an archive in which every file has a header."""
    return archive_df.where("line_no != 1 AND line != ''")


def deliveries(archive_df: DataFrame) -> Iterator[Delivery]:
    """Yield the deliveries in an archive, oldest first, paginating over their arrival times."""
    arrivals_df = remaining_df = archive_df.select("delivered_at").distinct()
    while True:
        page = remaining_df.orderBy("delivered_at").take(_DELIVERIES_PER_PAGE)
        for (delivered_at,) in page:
            yield Delivery(
                f"{delivered_at:%Y%m%dT%H%M%S%f}",
                f"delivered_at = TIMESTAMP_NTZ '{delivered_at}'",
            )
        if len(page) < _DELIVERIES_PER_PAGE:
            return
        remaining_df = arrivals_df.where(
            f"delivered_at > TIMESTAMP_NTZ '{delivered_at}'"
        )


def with_parsed_fields(
    lines_df: DataFrame, layout: ExportLayout, quoted: bool = True
) -> DataFrame:
    """Parse the ``line`` column, adding ``n_fields`` and the layout's columns."""
    split_fields = quoted_fields if quoted else plain_fields
    fields = with_pushdown_barrier(split_fields(F.col("line"), layout.separator))
    return lines_df.withColumn("_fields", fields).select(
        *lines_df.columns,
        F.size("_fields").alias("n_fields"),
        *fields_to_columns("_fields", layout.columns),
    )


def parse_records(lines_df: DataFrame, layout: ExportLayout) -> DataFrame:
    """Parse lines into columns, dropping those whose field count does not match the layout."""
    valid_df = with_parsed_fields(lines_df, layout).where(
        f"n_fields = {len(layout.columns)}"
    )
    return valid_df.drop("line", "n_fields")


def read_lines(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    """Read each ``line`` of a file or folder, with its ``path`` and ``split_start`` byte offset.

    Lines end in LF or CRLF. Any other carriage return is preserved.
    """
    return reader.text(folder, lineSep="\n", recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS split_start",
        "if(endswith(value, char(13)), left(value, length(value) - 1), value) AS line",
    )


def read_lines_without_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder as ``file_name`` and ``line``, skipping the first line of each file.

    Blank lines are kept. Large files are read in parallel splits, in one pass and with no shuffle.
    """
    data_lines_df = drop_headers(
        read_lines(create_single_split_session(spark).read, folder)
    )
    # A union uses the session of its left side, so this binds the result to the caller's session.
    return spark.sql("SELECT '' AS file_name, '' AS line WHERE false").union(
        data_lines_df
    )


def create_single_split_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same config as ``spark`` that reads one file split per task."""
    session = spark.newSession()
    settings = spark.conf.getAll
    for key, value in settings.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    # Set the file open cost to a full partition so that splits are never packed together.
    max_partition_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    session.conf.set("spark.sql.files.openCostInBytes", max_partition_bytes)
    session.conf.set("spark.sql.files.maxPartitionNum", 2**31 - 1)
    return session


def drop_headers(lines_df: DataFrame) -> DataFrame:
    """Drop the first line of each file from the output of ``read_lines``.

    The lines must be read with a session from ``create_single_split_session``, so that a header is
    the first row of a partition whose split starts at offset 0.
    """
    first_row_id = F.shiftleft(F.spark_partition_id().cast("long"), _ROW_NUMBER_BITS)
    flagged_df = lines_df.withColumn(
        "opens_task", F.monotonically_increasing_id() == first_row_id
    )
    data_lines_df = flagged_df.where("NOT (opens_task AND split_start = 0)")
    return data_lines_df.select(
        _extract_file_name(F.col("path")).alias("file_name"), "line"
    )


def _extract_file_name(uri: Column) -> Column:
    def percent_decode(name: Column) -> Column:
        return F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))

    restored_name = percent_decode(
        F.regexp_extract(uri, _RESTORED_FILE_NAME_PATTERN, 1)
    )
    return percent_decode(
        F.when(restored_name != "", restored_name).otherwise(
            F.substring_index(uri, "/", -1)
        )
    )


def scan_positional(
    spark: SparkSession, folder: str, layout: ExportLayout
) -> DataFrame:
    """Read a folder's data lines, split on every separator, with ``file_name`` and ``n_fields``.

    Quotes are literal characters and empty lines are kept, so the result reflects the raw delivery.
    """
    lines_df = read_lines_without_headers(spark, folder)
    return with_parsed_fields(lines_df, layout, quoted=False).drop("line")


def restore_files(
    archive_df: DataFrame,
    folder: str,
    headed: bool = True,
    lines_per_piece: int = LINES_PER_CHUNK,
) -> None:
    """Write the files of a line archive to ``folder/file_name=NAME/``, preserving line order.

    Long files are split into chunks that are written in parallel and whose paths sort in line
    order. If ``headed`` is true, each chunk starts with its file's header.
    """
    lines_df = archive_df.selectExpr(
        "file_name",
        f"format_string('%012d', greatest(line_no, 0) div {lines_per_piece:d}) AS piece",
        "line_no",
        "line",
    )
    if headed:
        headers_df = lines_df.where("line_no = 1").select("file_name", "line")
        chunks_df = lines_df.select("file_name", "piece").distinct()
        chunk_headers_df = chunks_df.join(headers_df, "file_name", "left").fillna(
            {"line": "header"}
        )
        lines_df = lines_df.where("line_no != 1").unionByName(
            chunk_headers_df, allowMissingColumns=True
        )
    (
        lines_df.repartition("file_name", "piece")
        .sortWithinPartitions("file_name", "piece", "line_no")
        .drop("line_no")
        .write.partitionBy("file_name", "piece")
        .text(folder, lineSep="\r\n")
    )
