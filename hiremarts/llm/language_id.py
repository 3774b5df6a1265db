"""Language identification: train a character n-gram model per language and predict by lowest cross-entropy."""

from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiremarts.llm.kneser_ney import MAX_ORDER, KneserNey, cross_entropies
from hiremarts.llm.ngram_tables import StoredModels, partial_counts
from hiremarts.llm.tables import column, texts_by_id, written
from hiremarts.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    map_partitions,
    filter_by_text,
)
from hiremarts.operators.key_sets import KeySet
from hiremarts.operators.keyed import collect_distinct_values

UNDETERMINED = "und"

_CALIBRATION_FOLDS = 10


class EntropyCalibration(NamedTuple):
    """A language's held-out cross-entropy statistics. The variance for n symbols is ``between + within / n``."""

    mean: float
    between: float
    within: float


# A wide prior, weighted as a few texts, keeps rejections low for languages with little calibration data.
_PRIOR = EntropyCalibration(0.0, 0.25, 16.0)
_PRIOR_TEXTS = 2
_UNCALIBRATED = EntropyCalibration(np.inf, 1.0, 1.0)


@dataclass(frozen=True)
class LanguageModels:
    """Maps each language to its model, or to its index in ``stored`` if the models are too large for a task."""

    order: int
    models: dict[str, KneserNey] | dict[str, int]
    usual: dict[str, EntropyCalibration] = field(default_factory=dict)
    stored: StoredModels | None = None


def train_language_models(
    docs: DataFrame,
    *,
    order: int = 4,
    max_ngrams: int = 4_000_000,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModels:
    """Train a model per language on the full text of all labelled rows. Null texts and those with no letters are ignored.

    N-grams are counted in Spark and never pruned. Models with up to ``max_ngrams`` distinct n-grams in total are
    shipped to each task. Larger models stay in a table and are applied with joins, so this setting only trades memory
    for runtime. Calibration uses 10-fold cross-validation: each text is scored by models trained on the other folds.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must be between 1 and {MAX_ORDER}")
    labelled = docs.select(
        column(text_col).cast("string"), column(lang_col).cast("string")
    ).toDF("text", "lang")
    labelled = labelled.dropna().withColumn(
        "fold", F.pmod(F.xxhash64("text"), _CALIBRATION_FOLDS).cast("int")
    )
    fold_sums = (
        F.sum(F.when(F.col("fold") == fold, F.col("n")).otherwise(0))
        for fold in range(_CALIBRATION_FOLDS)
    )
    agg_exprs = F.sum("n").alias("n"), F.array(*fold_sums).alias("by_fold")
    counts = written(
        partial_counts(labelled, order).groupBy("lang", "gram").agg(*agg_exprs)
    )
    languages = collect_distinct_values(counts, "lang")
    if counts.count() > max_ngrams:
        return _train_stored_models(labelled, counts, languages, order, max_ngrams)

    fold_scores = (
        _score_fold(labelled, counts, order, fold) for fold in range(_CALIBRATION_FOLDS)
    )
    calibrations = _calibrate(reduce(DataFrame.union, fold_scores))
    return LanguageModels(order, _build_models(counts, order), calibrations)


def identify_language(
    docs: DataFrame,
    models: LanguageModels,
    *,
    max_false_rejects: float = 0.01,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Label each document with the language whose model has the lowest cross-entropy on its full text.

    Returns ``doc_id``, ``lang_pred``, ``score`` (the posterior probability among the trained languages),
    ``cross_entropy`` and ``rejected``. A text is rejected if even the best model's cross-entropy is unusually high for
    a text of its length. The threshold comes from Cantelli's inequality, which bounds each language's false rejection
    rate by ``max_false_rejects`` regardless of the distribution.

    Texts that are null or have no letters are labelled ``und`` with score 0 and rejected. If no language was trained,
    all texts are ``und``, but only those that are null or have no letters are rejected. Ties are broken by language
    name. Rows with a null id are dropped, rows are deduplicated by id, and other columns are ignored. Empty input
    returns no rows.
    """
    limit = _z_score_threshold(max_false_rejects)
    texts = texts_by_id(docs, id_col, text_col)
    return _predict_languages(texts, models, limit)


def filter_known_languages(
    docs: DataFrame,
    models: LanguageModels,
    *,
    max_false_rejects: float = 0.01,
    text_col: str = "text",
) -> DataFrame:
    """Return the rows whose text ``identify_language`` does not reject, with all columns unchanged.

    With in-memory models this is a map-side filter, so there is no shuffle however many rows are dropped. Texts that
    are null or have no letters are dropped, long texts are not truncated, and duplicate rows get the same result.
    Empty input returns no rows.
    """
    limit = _z_score_threshold(max_false_rejects)
    text = F.coalesce(column(text_col).cast("string"), F.lit(""))
    if not models.stored:
        return filter_by_text(docs, text, partial(_is_known_language, models, limit))
    with_ids = written(
        docs.select(
            F.monotonically_increasing_id().alias("doc_id"), F.struct("*").alias("row")
        )
    )
    texts = with_ids.select(
        "doc_id",
        F.coalesce(F.col("row")[text_col].cast("string"), F.lit("")).alias("text"),
    )
    rejected_ids = (
        _predict_languages(texts, models, limit).filter("rejected").select("doc_id")
    )
    return KeySet(rejected_ids).exclude(with_ids, "doc_id").select("row.*")


def _z_score_threshold(max_false_rejects: float) -> float:
    """Return the z-score exceeded with probability at most ``max_false_rejects``, by Cantelli's inequality."""
    if not 0 < max_false_rejects < 1:
        raise ValueError("max_false_rejects must lie between 0 and 1")
    return (1 / max_false_rejects - 1) ** 0.5


def _build_models(counts: DataFrame, order: int) -> dict[str, KneserNey]:
    table = counts.select("lang", "gram", "n").filter("n > 0").toArrow()
    by_lang = {
        lang: table.filter(pc.field("lang") == lang)
        for lang in sorted(table["lang"].unique().to_pylist())
    }
    return {
        lang: KneserNey(
            rows["gram"].to_numpy().view(np.uint64), rows["n"].to_numpy(), order
        )
        for lang, rows in by_lang.items()
    }


def _score_fold(
    labelled: DataFrame, counts: DataFrame, order: int, fold: int
) -> DataFrame:
    """Score a held-out fold with models trained on the other folds. Each task holds only one fold's models."""
    models = LanguageModels(
        order,
        _build_models(
            counts.withColumn("n", F.col("n") - F.col("by_fold")[fold]), order
        ),
    )
    held_out = labelled.filter(
        (F.col("fold") == fold) & F.col("lang").isin(list(models.models))
    )
    return map_batches(
        held_out,
        partial(_score_labelled_batch, models),
        "lang string, bits double, length long",
    )


def _train_stored_models(
    labelled: DataFrame,
    counts: DataFrame,
    languages: list[str],
    order: int,
    max_ngrams: int,
) -> LanguageModels:
    """Train and calibrate equivalent models with the counts kept in Spark. Each (language, fold) gets a model id."""
    if max_ngrams < len(languages) * _CALIBRATION_FOLDS:
        raise ValueError(
            f"Raise max_ngrams: {max_ngrams} leave no room for an n-gram per language and fold"
        )
    lang_names = F.array(*map(F.lit, languages))
    lang_index = (F.array_position(lang_names, F.col("lang")) - 1).cast("int")
    model_id = (F.col("fold") * len(languages) + lang_index).alias("model")
    fold_counts = counts.select("*", F.posexplode("by_fold").alias("fold", "own"))
    train_counts = written(
        fold_counts.select(
            model_id, "gram", (F.col("n") - F.col("own")).alias("n")
        ).filter("n > 0")
    )

    held_out = labelled.filter(lang_index >= 0).select(
        F.monotonically_increasing_id().alias("doc_id"), model_id, "text"
    )
    scored = StoredModels(train_counts, order, max_ngrams).cross_entropies(
        held_out, width=1
    )
    scored = scored.join(
        F.broadcast(train_counts.select("model").distinct()), "model", "semi"
    )
    lang = lang_names[F.col("model") % len(languages)].alias("lang")
    calibrations = _calibrate(
        scored.select(lang, F.col("bits")[0].alias("bits"), "length")
    )
    stored = StoredModels(
        counts.select(lang_index.alias("model"), "gram", "n"), order, max_ngrams
    )
    return LanguageModels(
        order,
        {name: index for index, name in enumerate(languages)},
        calibrations,
        stored,
    )


def _calibrate(scored: DataFrame) -> dict[str, EntropyCalibration]:
    """Regress each language's squared cross-entropy deviations on inverse text length. Duplicate texts count once."""
    bits = F.col("bits")
    inv_length = 1 / F.col("length")
    moments = [
        F.count("*"),
        F.avg(bits),
        F.var_pop(bits),
        F.avg(inv_length),
        F.var_pop(inv_length),
    ]
    moments += [F.covar_pop(inv_length, bits), F.covar_pop(inv_length, bits * bits)]
    calibrations = {}
    for lang, *stats in written(
        scored.filter("length > 0").distinct().groupBy("lang").agg(*moments)
    ).collect():
        (
            num_texts,
            mean,
            variance,
            inv_length_mean,
            inv_length_var,
            cov_bits,
            cov_bits_squared,
        ) = stats
        slope = (
            (cov_bits_squared - 2 * mean * cov_bits) / inv_length_var
            if inv_length_var
            else 0.0
        )
        # Long texts also vary, so attribute at most half of the variance to text length.
        between = max(variance - max(slope, 0.0) * inv_length_mean, variance / 2)
        within = max(slope, (variance - between) / inv_length_mean, _PRIOR.within / 4)
        weight = num_texts / (num_texts + _PRIOR_TEXTS)
        variances = (
            weight * estimate + (1 - weight) * prior
            for estimate, prior in zip((between, within), _PRIOR[1:])
        )
        calibrations[lang] = EntropyCalibration(mean, *variances)
    return calibrations


def _score_labelled_batch(models: LanguageModels, batch: pa.RecordBatch) -> Columns:
    entropies, lengths = _compute_entropies(models, batch["text"])
    label_indices = pc.index_in(batch["lang"], pa.array(list(models.models))).to_numpy()
    return (
        batch["lang"],
        entropies[np.arange(len(label_indices)), label_indices],
        lengths,
    )


def _predict_languages(
    texts: DataFrame, models: LanguageModels, limit: float
) -> DataFrame:
    schema = "doc_id long, lang_pred string, score double, cross_entropy double, rejected boolean"
    if not models.stored:
        return map_batches(texts, partial(_identify_batch, models, limit), schema)
    scored = models.stored.cross_entropies(
        texts.withColumn("model", F.lit(0)), width=len(models.models)
    )
    return map_partitions(
        scored, partial(_identify_scored, replace(models, stored=None), limit), schema
    )


def _identify_batch(
    models: LanguageModels, limit: float, batch: pa.RecordBatch
) -> Columns:
    return batch["doc_id"], *_predict_from_entropies(
        models, limit, *_compute_entropies(models, batch["text"])
    )


def _identify_scored(
    models: LanguageModels, limit: float, batches: Batches
) -> Iterator[Columns]:
    for batch in batches:
        entropies = batch["bits"].flatten().to_numpy().reshape(len(batch), -1)
        yield batch["doc_id"], *_predict_from_entropies(
            models, limit, entropies, batch["length"].to_numpy()
        )


def _is_known_language(
    models: LanguageModels, limit: float, texts: pa.Array
) -> np.ndarray:
    *_, rejected = _predict_from_entropies(
        models, limit, *_compute_entropies(models, texts)
    )
    return ~rejected


def _compute_entropies(
    models: LanguageModels, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    return cross_entropies(list(models.models.values()), texts, models.order)


def _predict_from_entropies(
    models: LanguageModels, limit: float, entropies: np.ndarray, lengths: np.ndarray
) -> Columns:
    """Return the predicted language, score, cross-entropy and rejection flag for each text."""
    is_empty, num_rows = lengths == 0, len(lengths)
    if not models.models:
        return (
            [UNDETERMINED] * num_rows,
            np.zeros(num_rows),
            pa.nulls(num_rows),
            is_empty,
        )

    best_index = entropies.argmin(axis=1)
    bits = entropies.min(axis=1)
    posterior = 1 / np.exp2((bits[:, None] - entropies) * lengths[:, None]).sum(axis=1)
    mean, between, within = np.array(
        [models.usual.get(lang, _UNCALIBRATED) for lang in models.models]
    )[best_index].T
    z_scores = (bits - mean) / np.sqrt(between + within / np.maximum(lengths, 1))
    return (
        pa.array([*models.models, UNDETERMINED]).take(
            np.where(is_empty, len(models.models), best_index)
        ),
        np.where(is_empty, 0.0, posterior),
        pa.array(bits, mask=is_empty),
        is_empty | (z_scores > limit),
    )
