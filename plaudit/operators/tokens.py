"""Review tokenization, stop word removal, lexicon joins and token counts.

A word list is broadcast only if it passes a size check. Otherwise it stays distributed, and the
most frequent words are salted to avoid skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.functions.text import words
from plaudit.plans.lookup import WordLookupTable
from plaudit.plans.sizing import is_within_broadcast_threshold
from plaudit.plans.skew import skew_join
from plaudit.plans.workspace import materialize


def tokenize(reviews: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Return ``keep_cols`` and a ``tokens`` array of the cleaned words of ``text``, in order."""
    return reviews.select(*keep_cols, words("text").alias("tokens"))


def remove_stopwords(tokenized: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Remove stop words from each ``tokens`` array, preserving order and duplicates."""
    lookup_table = WordLookupTable(stopwords.selectExpr("word", "true AS entry"))
    df, lookup_stopword = lookup_table.attach(tokenized, F.col("tokens"))
    filtered_tokens = F.filter("tokens", lambda token: lookup_stopword(token).isNull())
    return df.withColumn("tokens", filtered_tokens).select(*tokenized.columns)


def explode_tokens(tokenized: DataFrame) -> DataFrame:
    """Explode the ``tokens`` array into one row per ``token`` occurrence."""
    return tokenized.withColumn("token", F.explode("tokens")).drop("tokens")


def tokenize_and_explode(reviews: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Apply ``tokenize`` and ``explode_tokens`` in one step."""
    return reviews.select(*keep_cols, F.explode(words("text")).alias("token"))


def anti_join_stopwords(tokens: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Return the rows whose ``token`` is not a stop word."""
    filtered = skew_join(
        tokens, stopwords.selectExpr("word AS token"), "token", "left_anti"
    )
    return filtered.select(*tokens.columns)


def _join_lexicon(tokens: DataFrame, lexicon: DataFrame, how: str) -> DataFrame:
    value_cols = [column for column in lexicon.columns if column != "term"]
    joined = skew_join(tokens, lexicon.withColumnRenamed("term", "token"), "token", how)
    return joined.select(*tokens.columns, *value_cols)


def match_lexicon(tokens: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Inner join ``tokens`` to the lexicon, adding the lexicon's non-key columns."""
    return _join_lexicon(tokens, lexicon, "inner")


def lookup_lexicon(
    tokens: DataFrame, lexicon: DataFrame, stopwords: DataFrame | None = None
) -> DataFrame:
    """Left join ``tokens`` to the lexicon, adding ``in_lexicon`` and ``score`` (0 if unmatched).

    If given, ``stopwords`` are removed in the same join, so the tokens are joined only once.
    """
    if stopwords is None:
        joined = _join_lexicon(tokens, lexicon, "left")
    else:
        stop_terms = stopwords.selectExpr("word AS term", "true AS is_stopword")
        entries = remove_lexicon_stopwords(lexicon, stopwords).unionByName(
            stop_terms, allowMissingColumns=True
        )
        joined = _join_lexicon(tokens, entries, "left").where("is_stopword IS NULL")
    return joined.selectExpr(
        *tokens.columns,
        "score IS NOT NULL AS in_lexicon",
        "coalesce(score, 0) AS score"
    )


def remove_lexicon_stopwords(lexicon: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Remove stop words from the lexicon, which avoids an extra pass over the review text."""
    return lexicon.join(stopwords.selectExpr("word AS term"), "term", "left_anti")


def _count_occurrences(tokens: DataFrame) -> DataFrame:
    return tokens.groupBy(*tokens.columns).agg(F.count("*").alias("n_occurrences"))


def token_counts(
    reviews: DataFrame, stopwords: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each group's bag of words as ``keys``, ``token`` and ``n_occurrences``."""
    tokens = tokenize_and_explode(reviews, keys)
    if is_within_broadcast_threshold(stopwords):
        return _count_occurrences(anti_join_stopwords(tokens, stopwords))
    return anti_join_stopwords(materialize(_count_occurrences(tokens)), stopwords)


def partial_term_counts(
    reviews: DataFrame, lexicon: DataFrame, stopwords: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return partial ``term_counts`` to be summed: a group may have several rows per term.

    A small lexicon is broadcast and filters the tokens without a shuffle. For a large lexicon,
    the tokens are pre-aggregated so that the join shuffles only their counts.
    """
    tokens = tokenize_and_explode(reviews, keys)
    terms = remove_lexicon_stopwords(lexicon, stopwords)
    if is_within_broadcast_threshold(terms):
        return match_lexicon(tokens.selectExpr("*", "1L AS n_occurrences"), terms)
    return match_lexicon(materialize(_count_occurrences(tokens)), terms)


def term_counts(
    reviews: DataFrame, lexicon: DataFrame, stopwords: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``token_counts`` for lexicon terms only, with the lexicon's non-key columns."""
    terms = remove_lexicon_stopwords(lexicon, stopwords)
    if is_within_broadcast_threshold(terms):
        return _count_occurrences(
            match_lexicon(tokenize_and_explode(reviews, keys), terms)
        )
    return partial_term_counts(reviews, lexicon, stopwords, keys)
