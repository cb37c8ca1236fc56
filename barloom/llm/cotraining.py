"""A quality classifier that is co-trained on two views (Blum and Mitchell, 1998).

One logistic regression model uses a document's content and another its page metadata. In each
round both score every unlabelled document, and a sample of each model's confident predictions is
added to the other's training set as pseudo-labels. Finally, both are calibrated on held-out
labelled rows, and their log-odds are blended into a single probability.

The content model target-encodes 2^18 hashed words: a word's weight is the positive rate of the
rows containing it minus the overall positive rate. Each text's mean, minimum and maximum word
weight are used as features.

Labels that are null, are not 0 or 1, or refer to unknown documents are ignored, and conflicting
labels resolve to 0. With no labels, every score is 0.5. The threshold is inclusive. Null text is
scored as an empty string, null metadata is treated as a separate value, and duplicate rows get the
same score. Each text, however long, is featurized by a single task in linear memory. Empty input
returns no rows. Output columns overwrite existing columns of the same name.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.llm.batches import to_list_array, create_small_dataframe
from barloom.llm.tables import (
    bounded_sample,
    columns_except,
    save_step,
    unique_column_name,
)
from barloom.llm.views import (
    VIEW_COLUMNS,
    VIEWS,
    WORD_BINS,
    as_matrices,
    add_view_columns,
    word_bins,
)
from barloom.llm.words import Ragged

_BATCH_ROWS = 2048
_MAX_NEWTON_STEPS = 50
_MIN_IMPROVEMENT = 1e-3
# Smooth each word with this many average rows, so that rare words get weights close to zero.
_PRIOR_PSEUDO_COUNT = 10


@dataclass(frozen=True)
class CoTrainingSettings:
    """Co-training hyperparameters. Models are fitted on the driver, using at most ``max_labelled``
    labelled rows plus ``max_pseudo_labels`` per model and round. Other steps use all documents.
    """

    max_labelled: int = 12_000
    max_pseudo_labels: int = 1_000
    n_exchanges: int = 3
    confidence: float = 0.9
    pseudo_label_weight: float = 0.5
    calibration_every: int = 4
    ridge: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class TrainingExamples:
    """View features for all documents and the ``label`` of each labelled one. They are stored
    separately because joining with all labels would shuffle the features."""

    described: DataFrame
    labels: DataFrame


@dataclass(frozen=True)
class QualityModel:
    """Fitted word weights (``leanings``) and the coefficients of each view, each view's
    calibration and the blend. The intercept is the last element of each coefficient vector.
    """

    leanings: np.ndarray
    views: list[np.ndarray]
    calibrations: list[np.ndarray]
    blend: np.ndarray
    n_pseudo_labels: list[int]


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    target: str = "quality",
    settings: CoTrainingSettings = CoTrainingSettings(),
) -> DataFrame:
    """Train on the ``target`` column of ``labels``, and return ``doc_id`` with all scores."""
    examples = prepare_examples(docs, labels, target)
    return score_documents(examples.described, co_train(examples, settings))


def prepare_examples(
    docs: DataFrame, labels: DataFrame, target: str = "quality"
) -> TrainingExamples:
    """Materialize each document's view features and label, so that texts are read only once."""
    valid_labels = labels.filter(F.col(target).isin(0, 1)).groupBy("doc_id")
    valid_labels = valid_labels.agg(F.min(target).cast("int").alias("label"))
    features = save_step(add_view_columns(docs).select("doc_id", *VIEW_COLUMNS))
    return TrainingExamples(
        features, save_step(valid_labels.join(features, "doc_id", "left_semi"))
    )


def co_train(
    examples: TrainingExamples, settings: CoTrainingSettings = CoTrainingSettings()
) -> QualityModel:
    """Fit a model to the result of ``prepare_examples``."""
    id_hash = F.xxhash64(F.lit(settings.seed), "doc_id")
    sampled_labels = bounded_sample(
        examples.labels, examples.labels.count(), settings.max_labelled, id_hash
    )
    labelled = examples.described.join(F.broadcast(sampled_labels), "doc_id")
    row_hash = F.xxhash64(F.lit(settings.seed), "doc_id", *VIEW_COLUMNS)
    sample = bounded_sample(
        labelled, labelled.count(), settings.max_labelled, row_hash
    ).toArrow()
    is_held_out = np.arange(1, len(sample) + 1) % settings.calibration_every == 0
    labels = sample["label"].to_numpy()
    positive_rate = (labels.sum() + 1) / (len(labels) + 2)

    train_sets = [_build_training_set(sample.filter(~is_held_out), 1.0) for _ in VIEWS]
    word_weights, view_weights = _fit_views(
        train_sets, settings.ridge, [None] * len(VIEWS)
    )
    candidates = examples.described.withColumn("draw", row_hash)
    for _ in range(settings.n_exchanges if len(sample) else 0):
        remaining = TrainingExamples(candidates, examples.labels)
        pseudo_labels = _select_pseudo_labels(
            remaining,
            _margins_column(word_weights, view_weights),
            positive_rate,
            settings,
        )
        if not len(pseudo_labels):
            break
        for student, train_set in enumerate(train_sets):
            new_rows = pseudo_labels.filter(
                pseudo_labels["teacher"].to_numpy() != student
            )
            train_sets[student] = pa.concat_tables(
                [train_set, _build_training_set(new_rows, settings.pseudo_label_weight)]
            )
        word_weights, view_weights = _fit_views(
            train_sets, settings.ridge, view_weights
        )
        used_hashes = create_small_dataframe(
            candidates.sparkSession,
            pseudo_labels.select(["draw"]).to_pylist(),
            "draw LONG",
        )
        candidates = candidates.join(F.broadcast(used_hashes), "draw", "anti")

    held_out = _iter_column_batches(sample.filter(is_held_out), *VIEW_COLUMNS)
    margins = np.vstack(
        [
            _compute_view_margins(columns, word_weights, view_weights)
            for columns in held_out
        ]
    ).T
    n_pseudo_labels = [
        len(train_set) - int(np.sum(~is_held_out)) for train_set in train_sets
    ]
    return QualityModel(
        word_weights,
        view_weights,
        *_calibrate(margins, labels[is_held_out]),
        n_pseudo_labels,
    )


def score_documents(
    features: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Replace the ``add_view_columns`` features with view scores, ``quality_score`` and ``kept``."""
    margins_column = unique_column_name(features, "margins")
    score_columns = [f"{view}_score" for view in VIEWS]
    logits = [
        F.col(margins_column)[view] * float(slope) + float(intercept)
        for view, (slope, intercept) in enumerate(model.calibrations)
    ]
    *weights, intercept = model.blend.tolist()
    blended = _sigmoid(
        sum(logit * weight for logit, weight in zip(logits, weights)) + intercept
    )
    return features.withColumn(
        margins_column, _margins_column(model.leanings, model.views)
    ).select(
        *columns_except(
            features, *VIEW_COLUMNS, *score_columns, "quality_score", "kept"
        ),
        *(_sigmoid(logit).alias(name) for logit, name in zip(logits, score_columns)),
        blended.alias("quality_score"),
        (blended >= threshold).alias("kept"),
    )


def fit_logistic(
    x: np.ndarray,
    y: np.ndarray,
    ridge: float,
    prior: np.ndarray,
    sample_weights: np.ndarray | float = 1.0,
    initial_weights: np.ndarray | None = None,
) -> np.ndarray:
    """Fit a logistic regression by damped Newton steps, with an L2 penalty centred on ``prior``."""

    def loss(weights: np.ndarray) -> float:
        losses = np.logaddexp(
            0, (1 - 2 * y) * (x @ weights.astype(x.dtype)).astype(float)
        )
        return np.sum(sample_weights * losses) + ridge / 2 * np.sum(
            (weights - prior) ** 2
        )

    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    weights = prior if initial_weights is None else initial_weights
    for _ in range(_MAX_NEWTON_STEPS):
        p = np.exp(-np.logaddexp(0, -(x @ weights.astype(x.dtype)).astype(float)))
        gradient = (sample_weights * (p - y)).astype(x.dtype) @ x + ridge * (
            weights - prior
        )
        scaled = x * np.sqrt(sample_weights * p * (1 - p)).astype(x.dtype)[:, None]
        step = np.linalg.solve(
            scaled.T @ scaled + ridge * np.eye(len(weights)), gradient
        )
        current_loss = loss(weights)
        while (
            step @ gradient > _MIN_IMPROVEMENT and loss(weights - step) > current_loss
        ):
            step /= 2
        weights = weights - step
        if step @ gradient <= _MIN_IMPROVEMENT:
            break
    return weights


def _select_pseudo_labels(
    examples: TrainingExamples,
    margins: Column,
    positive_rate: float,
    settings: CoTrainingSettings,
) -> pa.Table:
    """Sample unlabelled rows that a ``teacher`` view predicts confidently, and set their ``label``.

    Each teacher's positive and negative quotas follow the class balance of the labels. Rows on
    which the two views confidently disagree are excluded.
    """
    min_margin = float(np.log(settings.confidence / (1 - settings.confidence)))
    views_disagree = (F.array_max("margins") >= min_margin) & (
        F.array_min("margins") <= -min_margin
    )
    predictions = save_step(
        examples.described.withColumn("margins", margins)
        .filter(~views_disagree)
        .select("doc_id", "draw", F.posexplode("margins").alias("teacher", "margin"))
        .filter(F.abs("margin") >= min_margin)
        .select(
            "doc_id",
            "draw",
            "teacher",
            (F.col("margin") > 0).cast("int").alias("label"),
        )
    )
    # Join after materializing the predictions, or Spark would push the join down to the features.
    predictions = save_step(
        predictions.join(examples.labels, "doc_id", "left_anti").drop("doc_id")
    )
    samples = [predictions.limit(0)]
    for teacher, label, n_rows in (
        predictions.groupBy("teacher", "label").count().collect()
    ):
        limit = int(
            settings.max_pseudo_labels * (positive_rate if label else 1 - positive_rate)
        )
        stratum = predictions.filter(
            (F.col("teacher") == teacher) & (F.col("label") == label)
        )
        samples.append(
            bounded_sample(stratum, n_rows, limit, F.xxhash64("draw", F.lit(n_rows)))
        )
    # At most 2 * max_pseudo_labels rows are broadcast.
    pseudo_labels = examples.described.join(
        F.broadcast(reduce(lambda a, b: a.union(b), samples)), "draw"
    )
    return (
        pseudo_labels.distinct()
        .toArrow()
        .sort_by([("draw", "ascending"), ("teacher", "ascending")])
    )


def _calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[list, np.ndarray]:
    """Fit Platt scaling for each view, then fit the blend weights.

    With few held-out rows the priors dominate, so the views are left unscaled and averaged.
    """
    identity_prior = np.array([1.0, 0.0])
    mean_prior = np.array([0.5, 0.5, 0.0])
    if not 0 < labels.sum() < len(labels):
        return [identity_prior] * len(margins), mean_prior
    calibrations = [
        fit_logistic(margin[:, None], labels, 1.0, identity_prior) for margin in margins
    ]
    logits = np.column_stack(
        [_linear_margin(margin[:, None], x) for margin, x in zip(margins, calibrations)]
    )
    return calibrations, fit_logistic(logits, labels, 1.0, mean_prior)


def _build_training_set(table: pa.Table, weight: float) -> pa.Table:
    columns = {name: table[name] for name in (*VIEW_COLUMNS, "label")}
    return pa.table(columns | {"weight": np.full(len(table), weight)})


def _fit_views(
    train_sets: list[pa.Table], ridge: float, warm_starts: list
) -> tuple[np.ndarray, list]:
    """Fit the word weights, then fit each view's model on its own training set."""
    word_weights, word_features = _fit_word_weights(train_sets[0])
    view_weights = []
    for view, (train_set, warm_start) in enumerate(zip(train_sets, warm_starts)):
        x = np.vstack(
            [
                as_matrices(*batch)[view]
                for batch in _iter_column_batches(train_set, *VIEW_COLUMNS[1:])
            ]
        )
        x = x if view else np.hstack([x, word_features])
        labels = train_set["label"].to_numpy()
        weights = train_set["weight"].to_numpy()
        view_weights.append(
            fit_logistic(
                x, labels, ridge, np.zeros(x.shape[1] + 1), weights, warm_start
            )
        )
    return word_weights, view_weights


def _fit_word_weights(train_set: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return target-encoded word weights and the pooled features of each training row. Features
    are computed leave-one-out, since target leakage would make the model overfit to the weights.
    """
    labels = train_set["label"].to_numpy()
    weights = train_set["weight"].to_numpy()
    positive_rate = (labels @ weights + 1) / (weights.sum() + 2)

    def iter_contributions() -> Iterator[tuple[Ragged, np.ndarray, np.ndarray]]:
        for words, label, weight in _iter_column_batches(
            train_set, "word_view", "label", "weight"
        ):
            bins, weight = word_bins(words), weight.to_numpy()
            residual = weight * (label.to_numpy() - positive_rate)
            yield bins, np.repeat(residual, bins.lengths()), np.repeat(
                weight, bins.lengths()
            )

    residual_sums, weight_sums = np.zeros(WORD_BINS), np.full(
        WORD_BINS, float(_PRIOR_PSEUDO_COUNT)
    )
    for bins, residual, sample_weight in iter_contributions():
        residual_sums += np.bincount(bins.values, residual, WORD_BINS)
        weight_sums += np.bincount(bins.values, sample_weight, WORD_BINS)
    features = [
        _pool_word_weights(
            (residual_sums[bins.values] - residual)
            / (weight_sums[bins.values] - sample_weight),
            bins.offsets,
        )
        for bins, residual, sample_weight in iter_contributions()
    ]
    return (residual_sums / weight_sums).astype(np.float32), np.vstack(features)


def _pool_word_weights(word_weights: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each text's mean, minimum and maximum word weight, or zeros if it has no words."""
    lengths = np.diff(offsets)
    pooled = np.zeros((len(lengths), 3), np.float32)
    non_empty = np.flatnonzero(lengths)
    for column, reducer in enumerate((np.add, np.minimum, np.maximum)):
        pooled[non_empty, column] = reducer.reduceat(word_weights, offsets[non_empty])
    pooled[non_empty, 0] /= lengths[non_empty]
    return pooled


def _margins_column(word_weights: np.ndarray, view_weights: list[np.ndarray]) -> Column:
    """Build an array column holding each view's uncalibrated log-odds."""

    @F.arrow_udf("array<double>")
    def margins(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for columns in batches:
            for batch in _iter_column_batches(
                pa.table(list(columns), list(VIEW_COLUMNS)), *VIEW_COLUMNS
            ):
                values = _compute_view_margins(batch, word_weights, view_weights)
                yield to_list_array(
                    np.arange(0, values.size + 1, len(view_weights)), values.ravel()
                )

    # Wrap the UDF in explode so that filter pushdown cannot make Spark evaluate it twice.
    return F.explode(F.array(margins(*VIEW_COLUMNS)))


def _compute_view_margins(
    columns: list[pa.Array], word_weights: np.ndarray, view_weights: list
) -> np.ndarray:
    bins, (content, metadata) = word_bins(columns[0]), as_matrices(*columns[1:])
    features = (
        np.hstack(
            [content, _pool_word_weights(word_weights[bins.values], bins.offsets)]
        ),
        metadata,
    )
    return np.column_stack(list(map(_linear_margin, features, view_weights)))


def _iter_column_batches(table: pa.Table, *names: str) -> Iterator[list[pa.Array]]:
    """Yield the named columns in bounded batches. An empty table yields one empty batch."""
    for start in range(0, max(len(table), 1), _BATCH_ROWS):
        yield [table[name].slice(start, _BATCH_ROWS).combine_chunks() for name in names]


def _linear_margin(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute linear margins, summing per row so that scores do not depend on batch composition."""
    return (x * weights[:-1]).sum(axis=1) + weights[-1]


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
