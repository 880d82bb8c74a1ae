"""Queries that train a model. Those with a holdout set print their evaluation metrics."""

from pyspark.sql import DataFrame, SparkSession

from plaudit.dataset import Dataset
from plaudit.learning import (
    bias,
    catalog,
    links,
    polarity,
    recommendations,
    segments,
    topics,
    word_vectors,
)
from plaudit.plans.workspace import scratch_folder
from plaudit.sources import exports
from plaudit.sources.lines import filter_data_lines, parse_records


def bias_adjusted_business_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate business sentiment adjusted for per-user bias."""
    scored_df = Dataset(spark, data_dir).scored_reviews("user_id", "business_id")
    return bias.adjusted_sentiment(scored_df)


def review_polarity_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each review's probability of being positive, training on ratings with no lexicon."""
    dataset = Dataset(spark, data_dir)
    result = polarity.classify_polarity(
        dataset.decoded_reviews, dataset.table("review_ratings")
    )
    return result.report("review polarity")


def learned_term_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn a sentiment score for each frequent word and write new terms to a lexicon file."""
    dataset = Dataset(spark, data_dir)
    term_scores_df = polarity.learn_term_scores(
        dataset.decoded_reviews,
        dataset.table("review_ratings"),
        dataset.lexicon,
        dataset.stopwords,
    )
    polarity.write_lexicon_additions(term_scores_df, scratch_folder(spark, "lexicon"))
    return term_scores_df


def business_stars_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each reviewed business's star rating from its reviews."""
    dataset = Dataset(spark, data_dir)
    result = catalog.predict_stars(
        dataset.decoded_reviews, dataset.businesses, dataset.scorer
    )
    return result.report("star ratings")


def business_category_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each reviewed business's primary category from its review text."""
    dataset = Dataset(spark, data_dir)
    return catalog.infer_categories(dataset.decoded_reviews, dataset.businesses).report(
        "categories"
    )


def business_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new businesses per user, training on user-business interactions before 2023."""
    result = recommendations.recommend_businesses(
        Dataset(spark, data_dir).dated_reviews
    )
    return result.report("recommendations")


def reviewer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by activity, review length, sentiment and friend count."""
    dataset = Dataset(spark, data_dir)
    return segments.segment_reviewers(
        dataset.scored_reviews("user_id", "n_chars"), dataset.friendships
    )


def review_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's topic distribution, with the top words of each topic."""
    dataset = Dataset(spark, data_dir)
    return topics.business_topics(dataset.decoded_reviews, dataset.stopwords)


def similar_review_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each lexicon term's five nearest words by embedding, as candidate additions."""
    dataset = Dataset(spark, data_dir)
    embeddings = word_vectors.word_vectors(dataset.decoded_reviews, dataset.stopwords)
    return word_vectors.similar_words(embeddings, dataset.lexicon).report(
        "similar words"
    )


def friendship_link_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each user's five most likely new friends, evaluated on edges delivered later."""
    dataset = Dataset(spark, data_dir)
    delivered_edges_df = parse_records(
        filter_data_lines(dataset.table("friendship_lines")), exports.FRIENDSHIPS
    )
    result = links.predict_friendships(
        dataset.friendships, delivered_edges_df, dataset.dated_reviews
    )
    return result.report("new friendships")
