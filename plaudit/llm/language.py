"""Language identification by selecting the character model with the lowest cross-entropy.

A text is rejected if even the best model fits it poorly. To prevent leakage from mislabelled texts,
the training set is split into two folds by text hash, and each fold is scored by the models trained
on the other. This also makes every labelled text a held-out sample of how well its language
typically fits. Unseen texts are scored by the models trained on the full training set.
"""

import itertools
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plaudit.llm.bloom import might_contain
from plaudit.llm.corpus import frugal_steps, text_hash, whole_text, anti_join_documents
from plaudit.llm.kneser_ney import (
    count_ngrams,
    cross_entropies,
    estimate_models,
    write_model_shards,
)
from plaudit.llm.shards import ENTRIES_PER_SHARD, MemoryMappedShards
from plaudit.plans.skew import skew_join
from plaudit.plans.workspace import (
    drop_materialized,
    leaves_one_table,
    materialize,
    materialize_with_count,
    materialize_measured,
    short_lived_tables,
)

UNDETERMINED = "und"

# Every text is scored under every language, so reject high-cardinality label columns.
_MAX_LANGUAGES = 1000

# A text with this multiple of the typical cross-entropy is foreign, regardless of its label.
_FOREIGN_ENTROPY_RATIO = 2.0

# A mean over n symbols is noisy, so the threshold is relaxed by this many bits over sqrt(n).
_NOISE_BITS = 6.0

# Each language has three groups of counts: one per fold, followed by their sum.
_MODELS_PER_LANGUAGE = 3
_FULL_DATA_FOLD = 2


@dataclass(frozen=True)
class LanguageProfile:
    """A language's models, with its typical cross-entropy and rejection threshold in bits per symbol.

    ``judges`` holds the groups in ``models`` that score each fold and unseen texts. All languages
    from one fit share ``models``, the shard files, and ``trained``, a table of training text hashes.
    """

    name: str
    models: tuple[str, ...]
    trained: DataFrame
    judges: tuple[int, ...]
    typical_bits: float | None
    limit_bits: float | None


def fit_languages(
    docs: DataFrame,
    false_reject_rate: float = 0.002,
    entries_per_shard: int = ENTRIES_PER_SHARD,
) -> list[LanguageProfile]:
    """Fit a profile for each language in the ``lang`` column, using all labelled texts.

    Each threshold is calibrated to reject ``false_reject_rate`` of the language's own texts, subject
    to two bounds. It is at least the midpoint between their typical cross-entropy and that under
    the best other language, which approximates text in an unknown language, and at most twice their
    typical cross-entropy. A language whose texts all fall into one fold cannot be calibrated and
    rejects nothing.

    All n-grams are kept, in as many shards as needed. Each executor needs 20 bytes of local disk
    per n-gram and context. The shard size does not affect scores.

    Rows with a null ``lang`` or no letters are ignored, duplicate rows are counted each time, and
    empty input returns no languages.
    """
    labelled = docs.where("lang IS NOT NULL").select(
        F.col("lang").cast("string"), whole_text().alias("text")
    )
    names = sorted(
        row.lang for row in labelled.select("lang").distinct().take(_MAX_LANGUAGES + 1)
    )
    if len(names) > _MAX_LANGUAGES:
        raise ValueError(
            f"the column lang has more than {_MAX_LANGUAGES} different values"
        )
    if not names:
        return []

    with frugal_steps(docs.sparkSession):
        train_hashes = materialize(labelled.select(text_hash()).distinct())
        grouped = labelled.withColumn(
            "group", _MODELS_PER_LANGUAGE * _language_index(names) + _assign_fold()
        )
        counts = materialize(count_ngrams(grouped))
        full_group = (
            F.col("group") - F.col("group") % _MODELS_PER_LANGUAGE + _FULL_DATA_FOLD
        ).alias("group")
        full_counts = counts.groupBy(full_group, "gram").agg(F.sum("n").alias("n"))
        estimates = estimate_models(counts.unionByName(full_counts))
        drop_materialized(counts)
        models = write_model_shards(estimates, entries_per_shard)
        fitted_groups = [
            row.group for row in estimates.where("is_context AND `order` = 1").collect()
        ]
        drop_materialized(estimates)
        scoring_groups = {}
        for i, groups in itertools.groupby(
            sorted(fitted_groups), lambda group: group // _MODELS_PER_LANGUAGE
        ):
            *fold_group_ids, full_group_id = groups
            scoring_groups[names[i]] = (
                fold_group_ids[-1],
                fold_group_ids[0],
                full_group_id,
            )
        with short_lived_tables():
            thresholds = (
                _calibrate_thresholds(
                    labelled, models, scoring_groups, false_reject_rate
                )
                if scoring_groups
                else {}
            )
    return [
        LanguageProfile(
            name,
            models,
            train_hashes,
            ids,
            *(thresholds[name] if ids[0] != ids[1] else (None, None)),
        )
        for name, ids in scoring_groups.items()
    ]


def identify_languages(docs: DataFrame, languages: list[LanguageProfile]) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score``, ``rejected`` and ``cross_entropy`` for each row.

    Predictions depend only on the text. ``lang_pred`` is the best-fitting language, with ties broken
    by name, even if the text is ``rejected``. ``score`` is 0.99 for a typical text of that language
    and 0.5 at its threshold, and decreases further when other languages fit almost as well.

    A text that is null or has no letters is ``und``, scores 0 and is rejected. If no languages were
    fitted, all other texts are also ``und`` but cannot be scored and are not rejected. Duplicate
    rows and null ids pass through, and other columns are ignored.
    """
    with frugal_steps(docs.sparkSession):
        return _predict_languages(docs, languages).drop("text_hash")


def keep_known_languages(
    docs: DataFrame, languages: list[LanguageProfile]
) -> DataFrame:
    """Return the rows that ``identify_languages`` does not reject, with all their columns."""
    with frugal_steps(docs.sparkSession):
        predictions = _predict_languages(docs, languages)
        rejected = materialize(
            predictions.where("rejected").select("doc_id", "text_hash").distinct()
        )
        drop_materialized(predictions)
    return anti_join_documents(docs, rejected)


def _noise_margin(lengths: np.ndarray) -> np.ndarray:
    return _NOISE_BITS / np.sqrt(np.maximum(lengths, 1))


def _assign_fold() -> Column:
    return F.pmod(F.xxhash64(whole_text()), F.lit(2)).cast("int")


def _language_index(names: list[str]) -> Column:
    return (F.array_position(F.lit(names), F.col("lang")) - 1).cast("int")


def _with_scoring_fold(texts: DataFrame, train_hashes: DataFrame) -> DataFrame:
    """Add a ``panel`` column: the fold of a training text, or ``_FULL_DATA_FOLD`` for any other.

    Only texts that may belong to the minority class (seen or unseen) are shuffled.
    """
    hashed = texts.select("*", text_hash())
    seen = train_hashes.withColumn("is_seen", F.lit(True))
    with frugal_steps(texts.sparkSession):
        seen_flags, metrics = materialize_measured(
            hashed.select("text_hash")
            .distinct()
            .join(seen, "text_hash", "left")
            .fillna(False),
            mostly_seen=2 * F.count_if("is_seen") > F.count("*"),
        )
        majority_flag = F.lit(metrics["mostly_seen"])
        minority, n_minority = materialize_with_count(
            seen_flags.where(F.col("is_seen") != majority_flag)
        )
    drop_materialized(seen_flags)
    flagged = hashed.withColumn("is_seen", majority_flag)
    if n_minority:
        is_candidate = might_contain(F.col("text_hash"), minority.select("text_hash"))
        candidates = skew_join(
            hashed.where(is_candidate), minority, "text_hash", "left"
        )
        flagged = flagged.where(~is_candidate).unionByName(candidates)
    fold = F.when(F.coalesce("is_seen", majority_flag), _assign_fold()).otherwise(
        _FULL_DATA_FOLD
    )
    return flagged.select(*texts.columns, fold.alias("panel"))


def _score_texts(
    texts: DataFrame,
    models: tuple[str, ...],
    scoring_groups: list[tuple[int, ...]],
    result_fn: Callable[..., pa.Array],
    result_schema: str,
    *extra_cols: Column,
) -> DataFrame:
    """Add a ``verdict`` column by applying ``result_fn`` to ``cross_entropies`` and ``extra_cols``.

    Each ``text`` is scored under every language, using the models for the fold in ``panel``.
    """
    groups_by_fold = list(zip(*scoring_groups, strict=True))

    @F.arrow_udf(result_schema)
    def score_batch(*columns: pa.Array) -> pa.Array:
        batch, folds, *extra_arrays = columns
        bits = np.zeros((len(batch), len(scoring_groups)))
        lengths = np.zeros(len(batch), dtype=np.int64)
        shards = MemoryMappedShards(models)
        for fold, groups in enumerate(groups_by_fold):
            in_fold = folds.to_numpy() == fold
            if in_fold.any():
                bits[in_fold], lengths[in_fold] = cross_entropies(
                    shards, groups, batch.filter(in_fold)
                )
        return result_fn(bits, lengths, *extra_arrays)

    return texts.withColumn("verdict", score_batch("text", "panel", *extra_cols))


def _calibrate_thresholds(
    labelled: DataFrame,
    models: tuple[str, ...],
    scoring_groups: dict[str, tuple[int, ...]],
    false_reject_rate: float,
) -> dict[str, tuple[float, float]]:
    """Return each language's median cross-entropy and rejection threshold, in bits per symbol."""

    def compute_stats(
        bits: np.ndarray, lengths: np.ndarray, label_indices: pa.Array
    ) -> pa.Array:
        label_cells = np.arange(len(bits)), label_indices.to_numpy()
        label_bits = bits[label_cells]
        bits[label_cells] = _FOREIGN_ENTROPY_RATIO * label_bits
        columns = [label_bits, label_bits - _noise_margin(lengths), bits.min(axis=1)]
        names = ["own", "excess", "rival"]
        return pa.StructArray.from_arrays(columns, names, mask=pa.array(lengths == 0))

    def quantile(name: str, q: float) -> Column:
        # Round to limit the distinct values that an exact percentile keeps in memory.
        return F.percentile(F.round(f"verdict.{name}", 2), q)

    label_index = _language_index(list(scoring_groups))
    median = quantile("own", 0.5)
    midpoint = (median + quantile("rival", 0.5)) / 2
    quantile_threshold = quantile("excess", 1 - false_reject_rate) + 0.01
    texts = labelled.where(label_index >= 0).withColumn("panel", _assign_fold())
    schema = "own double, excess double, rival double"
    thresholds = (
        _score_texts(
            texts,
            models,
            list(scoring_groups.values()),
            compute_stats,
            schema,
            label_index,
        )
        .groupBy("lang")
        .agg(
            median,
            F.least(
                F.greatest(midpoint, quantile_threshold),
                _FOREIGN_ENTROPY_RATIO * median,
            ),
        )
        .collect()
    )
    return {name: (typical, threshold) for name, typical, threshold in thresholds}


@leaves_one_table
def _predict_languages(docs: DataFrame, languages: list[LanguageProfile]) -> DataFrame:
    """Return each document's ``doc_id``, ``text_hash`` and prediction columns."""
    texts = docs.select(
        F.struct("doc_id", text_hash()).alias("row"), whole_text().alias("text")
    )
    schema = "struct<lang_pred: string, score: double, rejected: boolean, cross_entropy: double>"
    if not languages:
        has_no_letters = ~whole_text().rlike(r"\p{L}")
        prediction = F.struct(
            F.lit(UNDETERMINED), F.lit(0.0), has_no_letters, F.lit(None)
        )
        return texts.withColumn("verdict", prediction.cast(schema)).select(
            "row.*", "verdict.*"
        )

    models = languages[0].models
    scoring_groups = [language.judges for language in languages]
    if any(language.models != models for language in languages):
        raise ValueError("the languages must come from one fit")
    names = np.array([language.name for language in languages], dtype=object)
    typical = np.array([language.typical_bits for language in languages], dtype=float)
    thresholds = np.array([language.limit_bits for language in languages], dtype=float)

    def predict(bits: np.ndarray, lengths: np.ndarray) -> pa.Array:
        best = bits.argmin(axis=1)
        min_bits = bits.min(axis=1)
        has_letters = lengths > 0
        margin = thresholds[best] + _noise_margin(lengths) - min_bits
        log_odds = np.log(99) * margin / np.maximum(thresholds - typical, 0.01)[best]
        fit_score = np.where(np.isnan(margin), 1.0, (1 + np.tanh(log_odds / 2)) / 2)
        posterior = 1 / np.exp2((min_bits[:, None] - bits) * lengths[:, None]).sum(
            axis=1
        )
        columns = {
            "lang_pred": pa.array(
                np.where(has_letters, names[best], UNDETERMINED), pa.string()
            ),
            "score": fit_score * posterior * has_letters,
            "rejected": ~has_letters | (margin < 0),
            "cross_entropy": pa.array(min_bits, mask=~has_letters),
        }
        return pa.record_batch(columns).to_struct_array()

    scored = _score_texts(
        _with_scoring_fold(texts, languages[0].trained),
        models,
        scoring_groups,
        predict,
        schema,
    )
    return scored.select("row.*", "verdict.*")
