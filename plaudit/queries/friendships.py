"""Queries on the friendship graph, including those that join it to reviews."""

from pyspark.sql import DataFrame, SparkSession

from plaudit.dataset import Dataset
from plaudit.graph import (
    communities,
    connectivity,
    cores,
    degrees,
    friends,
    pagerank,
    social,
)
from plaudit.operators.reviews import top_k_by_review_count


def edge_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two rows per edge, one for each endpoint."""
    return degrees.edge_endpoints(Dataset(spark, data_dir).friendships)


def node_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's out-degree and in-degree."""
    return degrees.node_degrees(Dataset(spark, data_dir).friendships)


def top_degree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten users by in-degree and the top ten by out-degree."""
    return degrees.top_degree_nodes(node_degrees(spark, data_dir))


def mean_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the node count and the mean degree in each direction."""
    return degrees.mean_degree(node_degrees(spark, data_dir))


def degree_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the in-degree and out-degree distributions, in ascending order."""
    return degrees.degree_histogram(node_degrees(spark, data_dir)).orderBy(
        "direction", "degree"
    )


def degree_mean_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and exact median degree in each direction."""
    return degrees.degree_mean_median(node_degrees(spark, data_dir))


def friendship_reciprocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's reciprocal and one-way friendships."""
    return friends.reciprocity(Dataset(spark, data_dir).friendships)


def friendship_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure local clustering around each user by counting triangles."""
    return friends.triangles(Dataset(spark, data_dir).friendships)


def friend_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest up to five new friends per user, ranked by mutual friend count."""
    return friends.suggestions(Dataset(spark, data_dir).friendships)


def approx_friend_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of users within two hops of each user."""
    return friends.two_step_reach(Dataset(spark, data_dir).friendships)


def friendship_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the friendship graph."""
    return connectivity.components(Dataset(spark, data_dir).friendships)


def hops_from_top_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's hop distance to the nearest of the 20 most active reviewers."""
    dataset = Dataset(spark, data_dir)
    top_reviewers_df = top_k_by_review_count(
        dataset.dated_reviews.where("user_id IS NOT NULL"), "user_id", 20
    )
    return connectivity.hops_from(top_reviewers_df, dataset.friendships)


def friendship_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's PageRank in the directed graph."""
    return pagerank.pagerank(Dataset(spark, data_dir).friendships)


def friendship_core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's core number in the graph's k-core decomposition."""
    return cores.core_numbers(Dataset(spark, data_dir).friendships)


def friendship_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect densely connected communities in the friendship graph."""
    return communities.communities(Dataset(spark, data_dir).friendships)


def activity_by_friend_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize users' review counts and review lengths by friend count."""
    dataset = Dataset(spark, data_dir)
    return social.activity_by_friend_count(dataset.decoded_reviews, dataset.friendships)


def friend_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each business, count the users who reviewed it after one of their friends did."""
    dataset = Dataset(spark, data_dir)
    return social.word_of_mouth(dataset.dated_reviews, dataset.friendships)


def friend_sentiment_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure sentiment agreement between friends on the businesses they both reviewed."""
    dataset = Dataset(spark, data_dir)
    scored_df = dataset.scored_reviews("user_id", "business_id")
    return social.sentiment_agreement(scored_df, dataset.friendships)


def friend_recommended_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to five businesses per user that their friends reviewed positively."""
    dataset = Dataset(spark, data_dir)
    return social.liked_by_friends(
        dataset.scored_reviews("user_id", "business_id"), dataset.friendships
    )
