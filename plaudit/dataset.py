"""Access to a directory of ``NAME.parquet`` tables and common views derived from them."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from plaudit import schemas
from plaudit.filesystem import make_directory
from plaudit.operators.businesses import cast_business_columns
from plaudit.operators.reviews import parse_review_dates, decode_reviews
from plaudit.operators.sentiment import SentimentScorer, business_sentiment
from plaudit.plans.sizing import repartition_small_scan
from plaudit.plans.workspace import scratch_folder
from plaudit.sources.lines import restore_files

TABLES = {
    "reviews": schemas.REVIEWS,
    "businesses": schemas.BUSINESSES,
    "friendships": schemas.FRIENDSHIPS,
    "lexicon": schemas.LEXICON,
    "stopwords": schemas.STOPWORDS,
    "review_ratings": schemas.REVIEW_RATINGS,
    "review_lines": schemas.DELIVERED_LINES,
    "business_lines": schemas.DELIVERED_LINES,
    "friendship_lines": schemas.DELIVERED_LINES,
    "wordlist_lines": schemas.WORDLIST_LINES,
}

TERMS_FILE = "terms.tsv"
STOPWORDS_FILE = "stop.txt"


class Dataset:
    """Lazy access to a dataset directory. Only the tables that a query uses need to exist."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self._folder = str(data_dir).rstrip("/")

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self._folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read the named table with its declared schema and no transformations."""
        return self.spark.read.schema(TABLES[name]).parquet(self.path(name))

    @cached_property
    def dated_reviews(self) -> DataFrame:
        """Review ids and parsed timestamps, for queries that do not need the text."""
        return parse_review_dates(self.table("reviews"))

    @cached_property
    def decoded_reviews(self) -> DataFrame:
        """Reviews with decoded text, lengths and parsed timestamps."""
        return decode_reviews(repartition_small_scan(self.table("reviews")))

    @cached_property
    def businesses(self) -> DataFrame:
        """The business catalog with its numeric columns parsed."""
        return cast_business_columns(self.table("businesses"))

    @cached_property
    def friendships(self) -> DataFrame:
        """The directed edges of the friendship graph."""
        return self.table("friendships")

    @cached_property
    def lexicon(self) -> DataFrame:
        """Lexicon terms and their sentiment scores."""
        return self.table("lexicon")

    @cached_property
    def stopwords(self) -> DataFrame:
        """Stop words excluded from sentiment scoring."""
        return self.table("stopwords")

    @cached_property
    def scorer(self) -> SentimentScorer:
        """A sentiment scorer built from the dataset's lexicon and stop words."""
        return SentimentScorer(self.lexicon, self.stopwords)

    @cached_property
    def sentiment_totals(self) -> DataFrame:
        """Review count and total sentiment for each reviewed business."""
        return business_sentiment(self.decoded_reviews, self.scorer)

    def scored_reviews(self, *columns: str) -> DataFrame:
        """Return the given columns of each decoded review, plus its ``sentiment``."""
        return self.scorer.score(self.decoded_reviews, columns)

    def delivered_files(self, archive_table: str) -> str:
        """Restore the files in a line archive table to a scratch directory and return its path."""
        scratch_dir = scratch_folder(self.spark, "files")
        restore_files(self.table(archive_table), scratch_dir)
        return scratch_dir

    def word_list_files(self) -> tuple[str, str]:
        """Restore the manually maintained lexicon and stop-word files and return their paths."""
        scratch_dir = scratch_folder(self.spark, "files")
        restore_files(self.table("wordlist_lines"), scratch_dir, headed=False)
        paths = (
            f"{scratch_dir}/file_name={TERMS_FILE}",
            f"{scratch_dir}/file_name={STOPWORDS_FILE}",
        )
        # An empty word list has no rows in the archive, so create an empty directory to read.
        for path in paths:
            make_directory(self.spark, path)
        return paths
