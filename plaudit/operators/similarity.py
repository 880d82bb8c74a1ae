"""Business similarity based on shared reviewers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.plans.overlap import find_overlap_candidates
from plaudit.plans.ranking import top_k_per_group
from plaudit.plans.workspace import leaves_one_table, materialize


@leaves_one_table
def co_reviewed_businesses(
    reviews: DataFrame, k: int = 5, min_shared: int = 3, hub_size: int | None = None
) -> DataFrame:
    """Return each business's top ``k`` matches by Jaccard ``similarity`` of their reviewer sets.

    A pair must share at least ``min_shared`` reviewers. Highly active users are not excluded.
    """
    links = (
        reviews.selectExpr("business_id AS item", "user_id AS via").dropna().distinct()
    )
    pairs = find_overlap_candidates(
        materialize(links), min_shared, ["item_size", "item"], k, hub_size
    ).selectExpr(
        "item AS business_id",
        "other AS other_id",
        "n_shared",
        "n_shared / (item_size + other_size - n_shared) AS similarity",
    )
    return top_k_per_group(
        pairs, ["business_id"], k, [F.desc("similarity"), "other_id"]
    ).select("business_id", "rank", "other_id", "n_shared", "similarity")
