"""Queries that read, validate and merge the files stored in a dataset's line archives."""

from pyspark.sql import DataFrame, SparkSession

from plaudit.dataset import STOPWORDS_FILE, TERMS_FILE, Dataset
from plaudit.jobs import ingest, merges
from plaudit.operators import audit
from plaudit.plans.workspace import scratch_folder
from plaudit.sources import exports, lines, word_lists

_EXPORT_TABLES = ("reviews", "businesses", "friendships")


def scan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered review files as strings, respecting quotes and leaving text encoded."""
    input_dir = Dataset(spark, data_dir).delivered_files("review_lines")
    return exports.read_export(spark, input_dir, exports.REVIEWS)


def scan_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered business files as strings, respecting quotes."""
    input_dir = Dataset(spark, data_dir).delivered_files("business_lines")
    return exports.read_export(spark, input_dir, exports.BUSINESSES)


def scan_friendships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered edge lists as strings, respecting quotes."""
    input_dir = Dataset(spark, data_dir).delivered_files("friendship_lines")
    return exports.read_export(spark, input_dir, exports.FRIENDSHIPS)


def scan_business_files_positional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each delivered business line on tabs, treating quotes as literal characters."""
    input_dir = Dataset(spark, data_dir).delivered_files("business_lines")
    return lines.scan_positional(spark, input_dir, exports.BUSINESSES)


def scan_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the custom lexicon file, keeping the last score for duplicate terms."""
    terms_path, _ = Dataset(spark, data_dir).word_list_files()
    return word_lists.read_lexicon(spark, terms_path, repeated="last")


def scan_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the distinct words from the custom stopword file."""
    _, stopwords_path = Dataset(spark, data_dir).word_list_files()
    return word_lists.read_stopwords(spark, stopwords_path)


def _ingest(
    spark: SparkSession, data_dir: str, archive_name: str, feed: ingest.Feed
) -> DataFrame:
    input_dir = Dataset(spark, data_dir).delivered_files(archive_name)
    return ingest.ingest_files(spark, feed, input_dir, scratch_folder(spark, "ingest"))


def ingest_review_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and decode the delivered review files, quarantining invalid lines."""
    return _ingest(spark, data_dir, "review_lines", ingest.REVIEW_FEED)


def ingest_business_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivered business files into typed columns, quarantining invalid lines."""
    return _ingest(spark, data_dir, "business_lines", ingest.BUSINESS_FEED)


def ingest_friendship_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivered edge lists, quarantining invalid lines."""
    return _ingest(spark, data_dir, "friendship_lines", ingest.FRIENDSHIP_FEED)


def load_word_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the custom word lists into tables and report their entries, duplicates and conflicts."""
    paths = Dataset(spark, data_dir).word_list_files()
    terms_df, stopwords_df = ingest.load_word_lists(
        spark, *paths, scratch_folder(spark, "word-lists")
    )
    return terms_df.selectExpr(
        f"'{TERMS_FILE}' AS file_name",
        "term AS entry",
        "score",
        "n_lines",
        "conflicting",
    ).union(
        stopwords_df.selectExpr(
            f"'{STOPWORDS_FILE}'", "word", "NULL", "n_lines", "false"
        )
    )


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each of the three export tables."""
    dataset = Dataset(spark, data_dir)
    return audit.table_counts({name: dataset.table(name) for name in _EXPORT_TABLES})


def input_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the data quality issues in the three export tables."""
    return audit.quality_audit(*map(Dataset(spark, data_dir).table, _EXPORT_TABLES))


def business_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalog and upsert each delivered batch of business records."""
    input_dfs = map(Dataset(spark, data_dir).table, ("businesses", "business_lines"))
    return merges.upsert_catalog(*input_dfs, scratch_folder(spark, "catalog"))


def review_archive_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest version of each review and upsert each delivered batch."""
    input_dfs = map(Dataset(spark, data_dir).table, ("reviews", "review_lines"))
    return merges.upsert_review_archive(*input_dfs, scratch_folder(spark, "archive"))


def sentiment_totals_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write business sentiment totals and merge each delivered batch without rescoring reviews."""
    dataset = Dataset(spark, data_dir)
    input_dfs = map(dataset.table, ("reviews", "review_lines"))
    return merges.merge_sentiment_totals(
        *input_dfs, dataset.scorer, scratch_folder(spark, "totals")
    )


def friendship_graph_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the deduplicated edges and insert the new edges from each delivered batch."""
    input_dfs = map(Dataset(spark, data_dir).table, ("friendships", "friendship_lines"))
    return merges.merge_friendships(*input_dfs, scratch_folder(spark, "edges"))
