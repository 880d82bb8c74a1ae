"""Resample sources to target weights with Pareto order sampling, using only Spark expressions.

A source whose target is 2.4 times its word count contributes two full copies of every document.
The remaining 0.4 is a fixed-size sample, measured in words: documents are ranked by the odds of a
uniform draw divided by the odds of their inclusion probability, and selected in that order until
the sample size is reached (Rosén, "On Sampling with Probability Proportional to Size", 1997).

Draws are hash-based, so results are deterministic across reruns and task retries. The sampling
plan has one row per source, holding its number of full copies and the cutoff rank of its sample.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.llm.corpus import frugal_steps
from plaudit.llm.running import with_exclusive_running_sum
from plaudit.plans.ranking import rank_all
from plaudit.plans.skew import skew_join
from plaudit.plans.workspace import drop_materialized, leaves_one_table, materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixConfig:
    """Size and sampling settings for a data mix.

    The mix targets ``budget`` times the corpus word count, and no document appears more than
    ``max_copies`` times. Within a source, inclusion probabilities are proportional to
    ``preference`` applied to a document's word count. The default slightly favours full articles
    over fragments.
    """

    budget: float = 1.0
    max_copies: int = 3
    preference: Callable[[Column], Column] = F.log1p
    seed: int = 0

    def __post_init__(self) -> None:
        if self.budget < 0 or self.max_copies < 1:
            raise ValueError(
                "the budget cannot be negative, and max_copies must be at least 1"
            )


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling ``pattern`` in code point order, nulls last."""
    ranked = rank_all(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], first_rank=0
    )
    weights = F.lit([float(weight) for weight in pattern])
    return ranked.select(
        "source", weights[F.col("rank") % len(pattern)].alias("weight")
    )


def allocate_copies(
    docs: DataFrame, weights: DataFrame, recipe: MixConfig = MixConfig()
) -> DataFrame:
    """Compute how many copies of each document go into the mix.

    Returns ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``copies`` and ``source``
    for each row. Sizes are word counts, split on ASCII whitespace. The budget is divided among the
    sources according to ``weights`` (``source``, ``weight``). Each target is capped at
    ``max_copies`` times the source size, and the excess is redistributed. A source's total
    ``taken`` is within half a document of its target.

    A null source is treated like any other, and a source without a positive weight contributes
    nothing. Null, empty or blank text has size 0 and gets no copies. Duplicate rows each count
    towards the size, but are sampled together. Other columns are ignored, and empty input returns
    no rows.
    """
    measured = materialize(docs.select("doc_id", "source", *_sampling_columns(recipe)))
    with_plan = skew_join(
        measured, _build_sampling_plan(measured, weights, recipe), "source_key"
    )
    return with_plan.withColumn("copies", _copy_count(recipe)).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def mix(
    docs: DataFrame, weights: DataFrame, recipe: MixConfig = MixConfig()
) -> DataFrame:
    """Return each row, with all its columns, once per copy assigned by ``allocate_copies``.

    The ``copy`` column numbers the copies from 1 and overwrites any input column of that name.
    """
    measured = materialize(docs.select(*_sampling_columns(recipe)))
    plan = _build_sampling_plan(measured, weights, recipe)
    drop_materialized(measured)
    rows = docs.select(F.struct("*").alias("row"), *_sampling_columns(recipe))
    exploded_copies = F.posexplode(F.array_repeat(F.lit(True), _copy_count(recipe)))
    return (
        skew_join(rows, plan, "source_key")
        .select("row", exploded_copies.alias("earlier", "_"))
        .select(F.col("row").withField("copy", F.col("earlier") + 1).alias("row"))
        .select("row.*")
    )


def _null_safe_source_key() -> Column:
    """Encode ``source`` as a non-null string join key, so that null sources also match."""
    return F.coalesce(
        F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")
    ).alias("source_key")


def _sampling_columns(recipe: MixConfig) -> list[Column]:
    word_count = F.regexp_count(
        F.coalesce("text", F.lit("")), F.lit(_WORD_PATTERN)
    ).cast("long")
    hash_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(recipe.seed), "doc_id", "text"), 12
    )
    return [
        _null_safe_source_key(),
        word_count.alias("size"),
        ((hash_bits + 0.5) / 2**52).alias("draw"),
    ]


def _pareto_rank(recipe: MixConfig) -> Column:
    """Return the Pareto ranking variable: 0 if the inclusion probability is 1, null if it is 0."""
    inclusion_prob = F.least(F.col("scale") * _preference_weight(recipe), F.lit(1.0))
    return F.try_divide(
        F.col("draw") * (1 - inclusion_prob), (1 - F.col("draw")) * inclusion_prob
    )


def _preference_weight(recipe: MixConfig) -> Column:
    return F.greatest(recipe.preference(F.col("size")).cast("double"), F.lit(0.0))


def _copy_count(recipe: MixConfig) -> Column:
    is_sampled = F.coalesce(_pareto_rank(recipe) <= F.col("last_rank"), F.lit(False))
    return F.when(F.col("size") > 0, F.col("whole") + is_sampled.cast("int")).otherwise(
        0
    )


def _target_size(sources: DataFrame, recipe: MixConfig) -> Column:
    """Compute each source's target word count by water-filling.

    Raises the words per unit of weight until the uncapped sources absorb the remaining budget.
    """
    cap = F.col("source_size") * recipe.max_copies
    words_per_weight, n_capped = 0.0, -1
    while True:
        is_capped = F.col("weight") * words_per_weight >= cap
        is_capped_with_weight = is_capped & (F.col("weight") > 0)
        totals = sources.agg(
            F.count_if(is_capped).alias("n_full"),
            F.try_divide(
                F.sum("source_size") * recipe.budget
                - F.sum(cap * is_capped_with_weight.cast("int")),
                F.sum(F.when(~is_capped, F.col("weight").cast("decimal(38, 18)"))).cast(
                    "double"
                ),
            ).alias("level"),
        ).first()
        if totals.n_full <= n_capped or totals.level is None:
            return F.least(F.col("weight") * words_per_weight, cap.cast("double"))
        words_per_weight = max(words_per_weight, totals.level)
        n_capped = totals.n_full


@leaves_one_table
def _build_sampling_plan(
    measured: DataFrame, weights: DataFrame, recipe: MixConfig
) -> DataFrame:
    """Build the sampling plan, with one row per source.

    Each row has the ``target`` size, the number of ``whole`` copies, the probability ``scale`` and
    the sample cutoff ``last_rank``.
    """
    # Sum as decimals so that the result does not depend on row order.
    weighted_size = F.sum(
        (_preference_weight(recipe) * F.col("size")).cast("decimal(38, 9)")
    ).cast("double")
    source_weights = weights.groupBy(_null_safe_source_key()).agg(
        F.max("weight").cast("double").alias("weight")
    )
    with frugal_steps(measured.sparkSession):
        sources = materialize(
            measured.groupBy("source_key")
            .agg(F.sum("size").alias("source_size"), weighted_size.alias("mass"))
            .join(source_weights, "source_key", "left")
            .withColumn("weight", F.greatest("weight", F.lit(0.0)))
        )
        quotas = (
            sources.withColumn("target", _target_size(sources, recipe))
            .withColumn(
                "whole",
                F.expr("int(coalesce(floor(try_divide(target, source_size)), 0))"),
            )
            .withColumn("sample_size", F.expr("target - whole * source_size"))
            .withColumn("scale", F.expr("coalesce(try_divide(sample_size, mass), 0D)"))
            .drop("mass", "weight")
        )
        ranked = materialize(
            skew_join(
                measured.where("size > 0"),
                quotas.where("sample_size > 0"),
                "source_key",
            )
            .groupBy("source_key", "sample_size", _pareto_rank(recipe).alias("rank"))
            .agg(F.sum("size").alias("size"))
            .where("rank IS NOT NULL")
        )
        cutoffs = (
            with_exclusive_running_sum(
                ranked, "source_key", ["rank"], "size", "taken_before"
            )
            .where("taken_before + size / 2 <= sample_size")
            .groupBy("source_key")
            .agg(F.max("rank").alias("last_rank"))
        )
    return quotas.join(cutoffs, "source_key", "left").drop("sample_size")
