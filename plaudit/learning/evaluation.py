"""Model outputs and their evaluation metrics on held-out data."""

import functools
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plaudit.plans.workspace import Arguments, leaves_one_table

_AUC_BINS = 100_000


class EvaluationResult(NamedTuple):
    """A model's output ``rows`` and its named ``quality`` metrics (None where undefined)."""

    rows: DataFrame
    quality: dict[str, float | None]

    def report(self, title: str) -> DataFrame:
        """Print the metrics on one line and return the rows."""
        formatted_metrics = (
            f"{name}={value:.4f}" if isinstance(value, float) else f"{name}={value}"
            for name, value in self.quality.items()
        )
        print(f"{title}: {', '.join(formatted_metrics)}")
        return self.rows


def leaves_only_its_rows(
    job: Callable[Arguments, EvaluationResult],
) -> Callable[Arguments, EvaluationResult]:
    """Apply ``leaves_one_table`` to a job that returns an ``EvaluationResult``."""

    @functools.wraps(job)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> EvaluationResult:
        metrics = {}

        @leaves_one_table
        def run_job() -> DataFrame:
            result = job(*args, **kwargs)
            metrics.update(result.quality)
            return result.rows

        return EvaluationResult(run_job(), metrics)

    return wrapper


def business_split_expr(has_label: str) -> str:
    """Build SQL for ``split``, holding out labelled businesses whose ID ends in a digit."""
    return f"""CASE WHEN NOT ({has_label}) THEN 'none'
                    WHEN right(business_id, 1) RLIKE '[0-9]' THEN 'test'
                    ELSE 'train' END AS split"""


def area_under_curve(
    df: DataFrame, probability: str, is_positive: str, weight: str = "1"
) -> float | None:
    """Compute ROC AUC: the probability that a positive outscores a negative, ties counting half.

    ``probability``, ``is_positive`` and ``weight`` are SQL expressions. Probabilities are binned to
    five decimal places, which bounds the size of the unpartitioned window.
    """
    bins = df.groupBy(F.expr(f"floor(({probability}) * {_AUC_BINS}) AS bin")).agg(
        F.expr(f"sum(if({is_positive}, {weight}, 0D)) AS positives"),
        F.expr(f"sum(if({is_positive}, 0D, {weight})) AS negatives"),
    )
    cumulative = bins.withColumn(
        "up_to", F.sum("negatives").over(Window.orderBy("bin"))
    )
    u_statistic = "sum(positives * (up_to - negatives / 2))"
    return cumulative.selectExpr(
        f"try_divide({u_statistic}, sum(positives) * sum(negatives))"
    ).first()[0]
