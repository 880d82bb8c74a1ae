"""Token and vocabulary queries for review text."""

from pyspark.sql import DataFrame, SparkSession

from plaudit.dataset import Dataset
from plaudit.operators import collocations, tokens, vocabulary


def tokenize_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each review into an array of normalized tokens, including stop words."""
    return tokens.tokenize(
        Dataset(spark, data_dir).decoded_reviews, ["review_id", "business_id"]
    )


def review_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each review into an array of normalized tokens, excluding stop words."""
    stopwords_df = Dataset(spark, data_dir).stopwords
    return tokens.remove_stopwords(tokenize_reviews(spark, data_dir), stopwords_df)


def explode_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per token occurrence in each business's reviews."""
    return tokens.tokenize_and_explode(
        Dataset(spark, data_dir).decoded_reviews, ["business_id"]
    )


def anti_join_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the token occurrences that are not stop words."""
    stopwords_df = Dataset(spark, data_dir).stopwords
    return tokens.anti_join_stopwords(explode_tokens(spark, data_dir), stopwords_df)


def match_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-stop-word token occurrences that match the lexicon, with their scores."""
    dataset = Dataset(spark, data_dir)
    terms_df = tokens.remove_lexicon_stopwords(dataset.lexicon, dataset.stopwords)
    return tokens.match_lexicon(explode_tokens(spark, data_dir), terms_df)


def lookup_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each non-stop-word token occurrence with its lexicon score, or 0 if unmatched."""
    dataset = Dataset(spark, data_dir)
    return tokens.lookup_lexicon(
        explode_tokens(spark, data_dir), dataset.lexicon, dataset.stopwords
    )


def business_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return token counts per business, with each token's lexicon score."""
    dataset = Dataset(spark, data_dir)
    counts_df = tokens.token_counts(
        dataset.decoded_reviews, dataset.stopwords, ["business_id"]
    )
    return tokens.lookup_lexicon(counts_df, dataset.lexicon)


def lexicon_term_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each lexicon term's contribution to the scores, and which terms can never match."""
    dataset = Dataset(spark, data_dir)
    return vocabulary.term_usage(
        dataset.decoded_reviews, dataset.lexicon, dataset.stopwords
    )


def sentiment_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's top three positive and top three negative terms by contribution."""
    dataset = Dataset(spark, data_dir)
    return vocabulary.top_contributing_terms(
        dataset.decoded_reviews, dataset.lexicon, dataset.stopwords
    )


def business_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most distinctive words in each business's reviews."""
    dataset = Dataset(spark, data_dir)
    return vocabulary.business_keywords(dataset.decoded_reviews, dataset.stopwords)


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent words, as candidates for the stop-word list or the lexicon."""
    dataset = Dataset(spark, data_dir)
    return vocabulary.frequent_words(
        dataset.decoded_reviews, dataset.lexicon, dataset.stopwords
    )


def review_phrase_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bigrams that occur far more often than by chance, with their mean rating."""
    dataset = Dataset(spark, data_dir)
    return collocations.frequent_phrases(
        dataset.decoded_reviews,
        dataset.table("review_ratings"),
        dataset.lexicon,
        dataset.stopwords,
    )
