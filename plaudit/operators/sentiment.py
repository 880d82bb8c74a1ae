"""Lexicon-based sentiment scoring for reviews and businesses.

A review's sentiment is the sum of its token scores, including repeated tokens. Stop words are never
scored. There is no negation handling or length normalization.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.operators.tokens import (
    remove_stopwords,
    remove_lexicon_stopwords,
    partial_term_counts,
    tokenize,
)
from plaudit.plans.lookup import Lookup, WordLookupTable
from plaudit.plans.ranking import rank_all, top_k


class SentimentScorer:
    """Scores each review row independently, even if review ids are duplicated.

    For word lists of typical size, scoring is a projection and shuffles no text or tokens.
    """

    def __init__(self, lexicon: DataFrame, stopwords: DataFrame):
        self._stopwords = stopwords
        terms = remove_lexicon_stopwords(lexicon, stopwords)
        self._scores = WordLookupTable(
            terms.selectExpr("term AS word", "bigint(score) AS entry")
        )

    @property
    def fits_in_tasks(self) -> bool:
        """Whether the lexicon is small enough to ship with each task instead of being joined."""
        return self._scores.fits_in_tasks

    def score(self, reviews: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns of each review and the ``sentiment`` of its ``text``."""
        rows, lookup_score = self._scores.attach(
            tokenize(reviews, keep), F.col("tokens")
        )
        return rows.select(*keep, _sum_token_scores(lookup_score))

    def score_in_detail(self, reviews: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Like ``score``, but add ``n_tokens`` and ``n_hits``, the number of lexicon matches."""
        tokenized = remove_stopwords(tokenize(reviews, keep), self._stopwords)
        rows, lookup_score = self._scores.attach(tokenized, F.col("tokens"))
        hits = F.array_compact(F.transform("tokens", lookup_score))
        return rows.withColumn("hits", hits).selectExpr(
            *keep,
            "bigint(size(tokens)) AS n_tokens",
            "bigint(size(hits)) AS n_hits",
            "aggregate(hits, 0L, (total, score) -> total + score) AS sentiment",
        )


def _sum_token_scores(lookup_score: Lookup) -> Column:
    zero = F.expr("0L")
    return F.aggregate(
        "tokens", zero, lambda acc, token: acc + F.coalesce(lookup_score(token), zero)
    ).alias("sentiment")


def aggregate_business_sentiment(
    scored: DataFrame, keys: Sequence[str] = ("business_id",)
) -> DataFrame:
    """Compute ``n_reviews`` and total ``sentiment`` per business, or by finer-grained ``keys``."""
    return scored.groupBy(*keys).agg(
        F.count("*").alias("n_reviews"), F.sum("sentiment").alias("sentiment")
    )


def business_sentiment(reviews: DataFrame, scorer: SentimentScorer) -> DataFrame:
    """Score review text and aggregate by business. A business with no lexicon match scores 0."""
    return aggregate_business_sentiment(scorer.score(reviews, ["business_id"]))


def matched_business_sentiment(
    reviews: DataFrame, lexicon: DataFrame, stopwords: DataFrame
) -> DataFrame:
    """Compute sentiment for businesses with at least one lexicon match, using only joins.

    Supports word lists of any size. A business whose scores cancel out is included with 0.
    """
    hits = partial_term_counts(reviews, lexicon, stopwords, ["business_id"])
    return hits.groupBy("business_id").agg(
        F.expr("sum(n_occurrences * score) AS sentiment")
    )


def sentiment_by_duplicate_policy(
    reviews: DataFrame, entries: DataFrame, stopwords: DataFrame
) -> DataFrame:
    """Compute business sentiment under both policies for duplicate terms in a lexicon file.

    ``entries`` comes from ``sources.word_lists.aggregate_term_lines``. ``sentiment_last`` uses each
    term's last line and is 0 if nothing matches. ``sentiment_all`` sums all of a term's lines and
    is null if nothing matches.
    """
    lexicon = entries.select("term", "score", "total_score")
    hits = partial_term_counts(reviews, lexicon, stopwords, ["business_id"])
    return (
        hits.unionByName(reviews.select("business_id"), allowMissingColumns=True)
        .groupBy("business_id")
        .agg(
            F.expr("coalesce(sum(n_occurrences * score), 0) AS sentiment_last"),
            F.expr("sum(n_occurrences * total_score) AS sentiment_all"),
        )
    )


def _ranking_order() -> list[Column | str]:
    return [F.desc("sentiment"), "business_id"]


def rank_by_sentiment(totals: DataFrame) -> DataFrame:
    """Rank all businesses by descending sentiment, with a zero-based ``rank``."""
    return rank_all(
        totals.select("business_id", "sentiment"), _ranking_order(), first_rank=0
    )


def top_sentiment(totals: DataFrame, k: int = 10) -> DataFrame:
    """Return the first ``k`` rows of ``rank_by_sentiment`` without a full sort."""
    return top_k(
        totals.select("business_id", "sentiment"), k, _ranking_order(), first_rank=0
    )
