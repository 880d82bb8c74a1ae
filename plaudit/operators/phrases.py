"""Sentiment scoring that also matches multi-word, hyphenated and accented lexicon terms.

Terms are normalized the same way as review text. Stop words are retained so that phrases such as
``not good`` can match. Matching is leftmost-longest and non-overlapping.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.functions.text import words
from plaudit.operators.tokens import tokenize
from plaudit.plans.lookup import Lookup, WordLookupTable


def phrase_aware_sentiment(
    reviews: DataFrame, lexicon: DataFrame, stopwords: DataFrame
) -> DataFrame:
    """Compute ``sentiment``, ``n_matches`` and its subset ``n_phrase_matches`` per business."""
    table = WordLookupTable(_build_phrase_lookup(lexicon, stopwords))
    rows, lookup_entry = table.attach(
        tokenize(reviews, ["business_id"]), F.col("tokens")
    )
    rows = rows.select("business_id", _candidate_spans(lookup_entry).alias("spans"))
    rows, lookup_entry = table.attach(rows, F.col("spans.phrase"))
    return (
        rows.select("business_id", _score_leftmost_longest(lookup_entry).alias("tally"))
        .groupBy("business_id")
        .agg(
            F.sum("tally.sentiment").alias("sentiment"),
            F.sum("tally.n_matches").alias("n_matches"),
            F.sum("tally.n_phrase_matches").alias("n_phrase_matches"),
        )
    )


def _build_phrase_lookup(lexicon: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Map each normalized term to its ``score`` and each first word to its ``longest`` term length.

    If several terms normalize to the same words, the lexicographically smallest is used. Terms
    consisting of a single stop word are excluded.
    """
    phrases = (
        lexicon.groupBy(F.array_join(words("term"), " ").alias("word"))
        .agg(F.min_by("score", "term").alias("score"))
        .where("word != ''")
        .join(stopwords.where("NOT contains(word, ' ')"), "word", "left_anti")
    )
    stack_expr = """stack(2, word, score, NULL,
                        substring_index(word, ' ', 1), NULL, size(split(word, ' ')))
               AS (word, score, longest)"""
    return (
        phrases.selectExpr(stack_expr)
        .groupBy("word")
        .agg(F.expr("struct(max(score) AS score, max(longest) AS longest) AS entry"))
    )


def _candidate_spans(lookup_entry: Lookup) -> Column:
    """Return the spans of ``tokens`` that could match a term, leftmost first, then longest."""

    def build_anchor(token: Column, position: Column) -> Column:
        return F.struct(
            position.alias("start"), lookup_entry(token)["longest"].alias("longest")
        )

    def build_spans(anchor: Column) -> Column:
        start = anchor["start"]
        return F.transform(
            F.sequence(F.least(anchor["longest"], F.size("tokens") - start), F.lit(1)),
            lambda length: F.struct(
                start.alias("start"),
                length.alias("length"),
                F.array_join(F.slice("tokens", start + 1, length), " ").alias("phrase"),
            ),
        )

    anchors = F.filter(
        F.transform("tokens", build_anchor),
        lambda anchor: anchor["longest"].isNotNull(),
    )
    return F.flatten(F.transform(anchors, build_spans))


def _score_leftmost_longest(lookup_entry: Lookup) -> Column:
    """Score and count the ``spans`` that match a term and do not overlap the previous match."""

    def accumulate(acc: Column, span: Column) -> Column:
        score = lookup_entry(span["phrase"])["score"]
        is_phrase = (span["length"] > 1).cast("int")
        updated = F.struct(
            (span["start"] + span["length"]).alias("next"),
            (acc["sentiment"] + score).alias("sentiment"),
            (acc["n_matches"] + 1).alias("n_matches"),
            (acc["n_phrase_matches"] + is_phrase).alias("n_phrase_matches"),
        )
        return F.when(
            (span["start"] >= acc["next"]) & score.isNotNull(), updated
        ).otherwise(acc)

    initial = (
        "struct(0 AS next, 0L AS sentiment, 0L AS n_matches, 0L AS n_phrase_matches)"
    )
    return F.aggregate("spans", F.expr(initial), accumulate)
