"""Impute missing star ratings and categories in the catalog from review text."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.functions.values import parse_categories
from plaudit.learning.evaluation import (
    EvaluationResult,
    business_split_expr,
    leaves_only_its_rows,
)
from plaudit.operators.businesses import top_categories
from plaudit.operators.sentiment import SentimentScorer
from plaudit.operators.tokens import tokenize_and_explode
from plaudit.plans.sizing import partitions_for_explode
from plaudit.plans.skew import skew_join
from plaudit.plans.workspace import materialize, materialize_measured

# Per-review sentiment features. All are bounded, so one long review cannot dominate a rating.
_SENTIMENT_FEATURES = {
    "mean_score": "sentiment / (n_hits + 1)",
    "strength": "tanh(sentiment / 8)",
    "density": "sentiment / (n_tokens + 5)",
    "presence": "1",
}

# Smoothing prior: each business is treated as having this many additional neutral reviews.
_PRIOR_REVIEWS = 2

# Shrinkage prior: a token with this total weight in the training set has its contribution halved.
_PRIOR_TOKEN_WEIGHT = 5

# Businesses with more reviews than this are salted before token counting, to avoid skew.
_REVIEWS_PER_PART = 5_000


@leaves_only_its_rows
def predict_stars(
    reviews: DataFrame, businesses: DataFrame, scorer: SentimentScorer
) -> EvaluationResult:
    """Compute ``predicted_stars`` for each reviewed catalog business by regression on sentiment.

    ``stars`` is the catalog rating if it is between 1 and 5, and null otherwise. The metrics
    compare the test RMSE with a baseline that always predicts the training mean.
    """
    features = (
        scorer.score_in_detail(reviews, ["business_id"])
        .groupBy("business_id")
        .agg(
            *(
                F.expr(f"sum({feature_expr}) / (count(*) + {_PRIOR_REVIEWS}) AS {name}")
                for name, feature_expr in _SENTIMENT_FEATURES.items()
            )
        )
    )
    labels = businesses.selectExpr(
        "business_id", "if(stars >= 1 AND stars <= 5, stars, NULL) AS stars"
    ).selectExpr("*", business_split_expr("stars IS NOT NULL"))
    examples, label_stats = materialize_measured(
        features.join(labels, "business_id"),
        mean=F.expr("coalesce(avg(if(split = 'train', stars, NULL)), 3D)"),
        spread=F.expr("stddev_pop(if(split = 'train', stars, NULL))"),
    )
    if label_stats["spread"]:
        examples = VectorAssembler(
            inputCols=list(_SENTIMENT_FEATURES), outputCol="features"
        ).transform(examples)
        regression = LinearRegression(labelCol="stars", regParam=0.01, solver="normal")
        examples = regression.fit(examples.where("split = 'train'")).transform(examples)
    else:
        examples = examples.withColumn("prediction", F.lit(label_stats["mean"]))

    predictions = examples.selectExpr(
        "business_id",
        "split",
        "stars",
        "greatest(least(prediction, 5D), 1D) AS predicted_stars",
    )
    metrics = predictions.where("split = 'test'").selectExpr(
        "count(*) AS n_test",
        "sqrt(avg(pow(stars - predicted_stars, 2))) AS test_rmse",
        f"sqrt(avg(pow(stars - {label_stats['mean']!r}D, 2))) AS baseline_rmse",
    )
    return EvaluationResult(predictions, metrics.first().asDict())


@leaves_only_its_rows
def infer_categories(
    reviews: DataFrame, businesses: DataFrame, n_classes: int = 10
) -> EvaluationResult:
    """Classify each reviewed catalog business into one of the ``n_classes`` most common categories.

    The model is naive Bayes over the tokens in a business's reviews. The token weights stay
    distributed, so the vocabulary size needs no limit. A prediction is correct if it matches any of
    the business's categories.
    """
    top_classes = top_categories(businesses, n_classes, split=True)
    classes = [row.categories for row in top_classes.collect()]
    labels = F.array_intersect(
        F.lit(classes).cast("array<string>"), parse_categories("categories")
    )
    labelled = materialize(
        businesses.join(reviews.select("business_id").distinct(), "business_id")
        .select("business_id", labels.alias("classes"))
        .selectExpr("*", business_split_expr("coalesce(size(classes) > 0, false)"))
    )
    training_classes = labelled.where("split = 'train'").selectExpr(
        "explode(classes) AS name"
    )
    class_counts = dict(sorted(training_classes.groupBy("name").count().collect()))
    if class_counts:
        classified = materialize(_predict_naive_bayes(reviews, labelled, class_counts))
    else:
        classified = labelled.selectExpr("*", "string(NULL) AS predicted_category")

    metrics = classified.where("split = 'test'").selectExpr(
        "count(*) AS n_test",
        "avg(int(array_contains(classes, predicted_category))) AS test_accuracy",
    )
    predictions = classified.select("business_id", "split", "predicted_category")
    return EvaluationResult(predictions, metrics.first().asDict())


def _compute_token_weights(reviews: DataFrame) -> DataFrame:
    """Compute the log-scaled term frequency (``amount``) per business and ``token``.

    Shuffles the texts rather than the exploded tokens, into partitions small enough for their token
    counts to fit in memory.
    """
    texts = reviews.select("business_id", "text").where("business_id IS NOT NULL")
    n_salts = F.ceil(F.count("*") / _REVIEWS_PER_PART).alias("n_parts")
    hot_keys = materialize(
        texts.groupBy("business_id").agg(n_salts).where("n_parts > 1")
    )
    # Hashing the partition ID spreads out identical texts. Unsalted businesses have a null part.
    salt = F.pmod(F.xxhash64("text", F.spark_partition_id()), F.col("n_parts"))
    salted = (
        skew_join(texts, hot_keys, "business_id", "left")
        .withColumn("part", salt)
        .repartition(partitions_for_explode(texts), "business_id", "part")
    )
    tokens = tokenize_and_explode(salted, ["business_id", "part"])
    counts = materialize(
        tokens.groupBy(*tokens.columns).count().sortWithinPartitions("business_id")
    )
    hot_key_counts = materialize(
        counts.where("part IS NOT NULL")
        .groupBy("business_id", "token")
        .agg(F.sum("count"))
    )
    token_counts = counts.where("part IS NULL").drop("part").union(hot_key_counts)
    return token_counts.selectExpr("business_id", "token", "log1p(count) AS amount")


def _predict_naive_bayes(
    reviews: DataFrame, labelled: DataFrame, class_counts: dict[str, int]
) -> DataFrame:
    """Add ``predicted_category`` using naive Bayes.

    Each class's token distribution is smoothed by averaging it with the overall distribution.
    """
    token_weights = _compute_token_weights(reviews)
    class_columns = {name: f"class_{index}" for index, name in enumerate(class_counts)}
    class_token_weights, totals = materialize_measured(
        skew_join(token_weights, labelled.where("split = 'train'"), "business_id")
        .groupBy("token")
        .agg(
            F.sum("amount").alias("overall"),
            *(
                F.sum(
                    F.col("amount") * F.array_contains("classes", name).cast("int")
                ).alias(column)
                for name, column in class_columns.items()
            ),
        ),
        **{column: F.sum(column) for column in ("overall", *class_columns.values())},
    )

    token_probs = {
        column: f"({column} / {total or 1.0!r}D)" for column, total in totals.items()
    }
    shrinkage = f"overall / (overall + {_PRIOR_TOKEN_WEIGHT})"
    log_ratios = class_token_weights.selectExpr(
        "token",
        *(
            f"{shrinkage} * ln((1 + {token_probs[column]} / {token_probs['overall']}) / 2) AS {column}"
            for column in class_columns.values()
        ),
    )
    log_likelihoods = (
        skew_join(token_weights, log_ratios, "token")
        .groupBy("business_id")
        .agg(
            *(
                F.expr(f"sum(amount * {column}) AS {column}")
                for column in class_columns.values()
            )
        )
    )
    class_scores = (
        F.struct(
            F.expr(f"coalesce({column}, 0) + ln({class_counts[name]}) AS score"),
            F.lit(name).alias("name"),
        )
        for name, column in class_columns.items()
    )
    return labelled.join(log_likelihoods, "business_id", "left").select(
        *labelled.columns,
        F.array_max(F.array(*class_scores))["name"].alias("predicted_category"),
    )
