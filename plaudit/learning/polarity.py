"""Sentiment models supervised by review ratings. Held-out ratings are never used for training."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.learning.evaluation import (
    EvaluationResult,
    area_under_curve,
    leaves_only_its_rows,
)
from plaudit.operators import tokens
from plaudit.plans.skew import skew_join
from plaudit.plans.workspace import leaves_one_table, materialize, materialize_measured
from plaudit.sources.sinks import write_delimited

MAX_SCORE = 5


@leaves_only_its_rows
def classify_polarity(
    reviews: DataFrame,
    ratings: DataFrame,
    n_features: int = 2**17,
    penalty: float = 0.3,
) -> EvaluationResult:
    """Predict ``p_positive`` for every review with a logistic regression on hashed tokens.

    Ratings of 4 or more are positive, and ratings of 2 or less are negative. ``split`` is one of
    ``train``, ``test`` or ``none``. If the training set lacks either class, every review gets 0.5.
    """
    texts = reviews.select("review_id", "text")
    labels = ratings.where("rating != 3").selectExpr(
        "review_id",
        "if(held_out, 'test', 'train') AS split",
        "double(rating > 3) AS label",
    )
    # Deduplicate so that a heavily repeated review cannot dominate the model.
    training = skew_join(texts, labels.where("split = 'train'"), "review_id").distinct()
    examples, stats = materialize_measured(
        _featurize(training, "label", n_features),
        n_train=F.count("*"),
        share=F.avg("label"),
    )
    if 0 < (stats["share"] or 0) < 1:
        classifier = LogisticRegression(
            regParam=penalty / stats["n_train"],
            standardization=False,
            maxIter=20,
            tol=1e-3,
        )
        predictions = classifier.fit(examples).transform(
            _featurize(texts, "review_id", n_features)
        )
        p_positive = vector_to_array("probability")[1]
        probabilities = predictions.select("review_id", p_positive.alias("p_positive"))
    else:
        probabilities = texts.selectExpr("review_id", "0.5D AS p_positive")

    scored = materialize(
        skew_join(probabilities, labels, "review_id", "left").fillna({"split": "none"})
    )
    test_auc = area_under_curve(
        scored.where("split = 'test'"), "p_positive", "label = 1"
    )
    metrics = {"n_train": stats["n_train"], "test_auc": test_auc}
    return EvaluationResult(scored.select("review_id", "split", "p_positive"), metrics)


def _featurize(
    reviews: DataFrame, passthrough_column: str, n_features: int
) -> DataFrame:
    """Encode each text as ``features``, an L2-normalized binary vector of hashed tokens."""
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="present", numFeatures=n_features, binary=True
    )
    hashed = hashing_tf.transform(tokens.tokenize(reviews, [passthrough_column]))
    normalized = Normalizer(inputCol="present", outputCol="features").transform(hashed)
    return normalized.select(passthrough_column, "features")


@leaves_one_table
def learn_term_scores(
    reviews: DataFrame,
    ratings: DataFrame,
    lexicon: DataFrame,
    stopwords: DataFrame,
    min_reviews: int = 20,
    prior_reviews: int = 20,
) -> DataFrame:
    """Compute a ``learned_score`` in [-5, 5] for tokens in ``min_reviews`` or more training reviews.

    The score is the deviation of those reviews' mean rating from the overall mean, scaled so that
    one standard deviation gives the maximum score. ``prior_reviews`` pseudo-counts at the overall
    mean shrink rare tokens towards 0. The lexicon only supplies ``lexicon_score``, for comparison.
    """
    train_ratings = ratings.where("NOT held_out").select("review_id", "rating")
    rated_reviews = skew_join(
        reviews.select("review_id", "text"), train_ratings, "review_id"
    )
    token_stats, rating_stats = materialize_measured(
        tokens.token_counts(rated_reviews, stopwords, ["review_id", "rating"])
        .groupBy("token")
        .agg(
            F.count("*").alias("n_reviews"),
            F.sum("rating").alias("total"),
            F.expr("sum(pow(rating, 2)) AS squares"),
        ),
        usual=F.expr("sum(total) / sum(n_reviews)"),
        variance=F.expr(
            "sum(squares) / sum(n_reviews) - pow(sum(total) / sum(n_reviews), 2)"
        ),
    )
    n_reviews = F.col("n_reviews")
    lift = (F.col("total") - n_reviews * rating_stats["usual"]) / (
        n_reviews + prior_reviews
    )
    scale = (
        MAX_SCORE / rating_stats["variance"] ** 0.5
        if (rating_stats["variance"] or 0) > 0
        else 0.0
    )
    score = F.greatest(F.least(lift * scale, F.lit(MAX_SCORE)), F.lit(-MAX_SCORE))
    return (
        token_stats.where(n_reviews >= min_reviews)
        .join(
            lexicon.selectExpr("term AS token", "score AS lexicon_score"),
            "token",
            "left",
        )
        .select("token", "n_reviews", "lexicon_score", score.alias("learned_score"))
    )


def write_lexicon_additions(term_scores: DataFrame, output_dir: str) -> None:
    """Write out-of-lexicon tokens with non-zero rounded scores as a lexicon file."""
    additions = term_scores.where("lexicon_score IS NULL").selectExpr(
        "token", "int(round(learned_score)) AS score"
    )
    write_delimited(additions.where("score != 0"), output_dir, "\t", order=["token"])
