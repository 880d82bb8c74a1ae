"""Readers for the three exports: reviews, businesses and friendships."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from plaudit import schemas


@dataclass(frozen=True)
class ExportLayout:
    """An export's column names, in file order, and its field separator."""

    columns: tuple[str, ...]
    separator: str

    @property
    def schema(self) -> str:
        """The all-string DDL schema of the raw export."""
        return schemas.build_string_schema(self.columns)


REVIEWS = ExportLayout(schemas.REVIEW_COLUMNS, "\t")
BUSINESSES = ExportLayout(schemas.BUSINESS_COLUMNS, "\t")
FRIENDSHIPS = ExportLayout(schemas.FRIENDSHIP_COLUMNS, ",")


def is_parquet(path: str) -> bool:
    """Return whether a path has a Parquet extension. Other paths are read as delimited text."""
    return path.rstrip("/").endswith(".parquet")


def read_export(
    spark: SparkSession,
    path: str,
    layout: ExportLayout,
    quoted: bool = True,
    **csv_options: str
) -> DataFrame:
    """Read a file or folder as string columns.

    For delimited files, each file's header is skipped and fields are mapped by position. Empty and
    missing fields are null, extra fields are ignored and blank lines are skipped. With
    ``quoted=False``, quotes are literal characters. ``csv_options`` go to Spark's CSV reader.

    The CSV reader also treats a lone carriage return as a line ending, unescapes double backslashes
    inside quotes, and uses the first non-blank line as the header. ``sources.lines``, which the
    ingest jobs use, does none of this and accounts for every line.
    """
    reader = spark.read.schema(layout.schema)
    if is_parquet(path):
        return reader.parquet(path)
    options = {
        "header": "true",
        "sep": layout.separator,
        "quote": '"' if quoted else "",
        "recursiveFileLookup": "true",
    }
    return reader.options(**{**options, **csv_options}).csv(path)
