"""Input schema definitions.

Exports store every value as a string, and their header names vary, so the fields of delimited
files are mapped to these columns by position.
"""

from collections.abc import Iterable

REVIEW_COLUMNS = ("review_id", "user_id", "business_id", "review_text", "review_date")
BUSINESS_COLUMNS = (
    "business_id",
    "name",
    "address",
    "city",
    "state",
    "postal_code",
    "latitude",
    "longitude",
    "stars",
    "review_count",
    "categories",
)
FRIENDSHIP_COLUMNS = ("src", "dst")


def build_string_schema(columns: Iterable[str]) -> str:
    """Build a DDL schema in which every column is a string."""
    return ", ".join(f"{column} string" for column in columns)


REVIEWS = build_string_schema(REVIEW_COLUMNS)
BUSINESSES = build_string_schema(BUSINESS_COLUMNS)
FRIENDSHIPS = build_string_schema(FRIENDSHIP_COLUMNS)
LEXICON = "term string, score int"
STOPWORDS = "word string"
REVIEW_RATINGS = "review_id string, rating int, held_out boolean"
DELIVERED_LINES = (
    "file_name string, line_no bigint, delivered_at timestamp_ntz, line string"
)
WORDLIST_LINES = "file_name string, line_no bigint, line string"
