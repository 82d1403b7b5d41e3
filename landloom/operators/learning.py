"""Training and validation of a per-pixel classifier on ground-truth points.

The classifier is a multinomial logistic regression, fitted by Newton's method. With 24 coefficients
the full Hessian is cheap to aggregate, so a few passes over the training examples suffice, whereas MLlib's
quasi-Newton optimizer runs one job per iteration and model. Each pass updates the models of all folds at once.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landloom.batches import Columns, as_numpy, map_batches
from landloom.functions.bands import BANDS, is_scorable, ndvi
from landloom.functions.classes import N_CLASSES
from landloom.functions.geometry import CELL
from landloom.model import N_FEATURES, DenseModel, classify
from landloom.operators.skew import skew_join

_SHAPE = (N_CLASSES, N_FEATURES + 1)
_N_TERMS = N_CLASSES * (N_FEATURES + 1)
# L2 regularization keeps the coefficients finite when a class is absent or perfectly separable.
_RIDGE = 1e-3
_TOLERANCE = 1e-3
_MAX_PASSES = 200
_HIDDEN_UNITS = 8


def build_training_examples(points: DataFrame, composite: DataFrame) -> DataFrame:
    """Join labelled points to their cell's six composite bands, keeping only scorable cells."""
    return skew_join(points, composite.filter(is_scorable()), CELL).select(
        "point_id", *CELL, "land_class", *BANDS
    )


@dataclass
class _FitState:
    """Optimizer state for one model: the best coefficients so far and the trial coefficients to evaluate next."""

    best: np.ndarray = field(default_factory=lambda: np.zeros(_N_TERMS))
    trial: np.ndarray = field(default_factory=lambda: np.zeros(_N_TERMS))
    loss: float = np.inf
    n_cases: float = 0
    done: bool = False

    def advance(self, stats: np.ndarray) -> None:
        """Take a Newton step from the trial coefficients, or halve the previous step if the loss increased."""
        self.n_cases, loss = stats[0], stats[1] + _RIDGE / 2 * self.trial @ self.trial
        if loss > self.loss:
            self.trial = (self.trial + self.best) / 2
            return
        gradient = stats[2 : 2 + _N_TERMS] + _RIDGE * self.trial
        hessian = stats[2 + _N_TERMS :].reshape(_N_TERMS, _N_TERMS) + _RIDGE * np.eye(
            _N_TERMS
        )
        step = np.linalg.lstsq(hessian, gradient, rcond=None)[0]
        self.best, self.loss, self.trial = self.trial, loss, self.trial - step
        self.done = gradient @ step / 2 <= _TOLERANCE * self.n_cases


def fit_classifiers(
    examples: DataFrame, subsets: Sequence[Column]
) -> list[DenseModel | None]:
    """Fit one classifier per filter condition in ``subsets``, returning None for an empty subset.

    ``examples`` is scanned once per pass, so it should be materialized. Raise RuntimeError if a fit does not converge.
    """
    subset_flags = (
        subset.alias(f"in_{model_idx}") for model_idx, subset in enumerate(subsets)
    )
    training_data = examples.select(
        *BANDS,
        ndvi().alias("ndvi"),
        F.lit(1.0).alias("intercept"),
        "land_class",
        *subset_flags,
    )
    states = [_FitState() for _ in subsets]
    for _ in range(_MAX_PASSES):
        trials = {
            model_idx: state.trial
            for model_idx, state in enumerate(states)
            if not state.done
        }
        if not trials:
            return [
                (
                    build_linear_model(state.best.reshape(_SHAPE))
                    if state.n_cases
                    else None
                )
                for state in states
            ]
        for model_idx, stats in zip(
            trials, _aggregate_loss_and_derivatives(training_data, trials)
        ):
            states[model_idx].advance(stats)
    raise RuntimeError(f"the classifier has not settled after {_MAX_PASSES} passes")


def _aggregate_loss_and_derivatives(
    training_data: DataFrame, trials: dict[int, np.ndarray]
) -> np.ndarray:
    """Aggregate the example count, loss, gradient and Hessian for each set of trial coefficients."""
    shape = (len(trials), 2 + _N_TERMS + _N_TERMS**2)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape)
        for batch in batches:
            features = np.column_stack(
                [as_numpy(column) for column in batch.columns[: N_FEATURES + 1]]
            )
            one_hot_labels = np.eye(N_CLASSES)[as_numpy(batch["land_class"])]
            for total, (model_idx, trial) in zip(totals, trials.items()):
                mask = as_numpy(batch[f"in_{model_idx}"])
                total += _compute_loss_and_derivatives(
                    features[mask], one_hot_labels[mask], trial.reshape(_SHAPE)
                )
        yield pa.record_batch(
            {"place": np.arange(totals.size), "value": totals.ravel()}
        )

    partial_sums = training_data.mapInArrow(
        aggregate_partition, "place bigint, value double"
    )
    stats = np.zeros(shape)
    for flat_idx, value in partial_sums.groupBy("place").sum("value").collect():
        stats.flat[flat_idx] = value
    return stats


def _compute_loss_and_derivatives(
    features: np.ndarray, one_hot_labels: np.ndarray, coefficients: np.ndarray
) -> np.ndarray:
    logits = features @ coefficients.T
    log_probs = logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)
    probabilities = np.exp(log_probs)
    weighted = (probabilities[:, :, None] * features[:, None, :]).reshape(-1, _N_TERMS)
    block_diag_mask = np.kron(
        np.eye(N_CLASSES), np.ones((N_FEATURES + 1, N_FEATURES + 1))
    )
    hessian = (
        block_diag_mask * np.tile(weighted.T @ features, N_CLASSES)
        - weighted.T @ weighted
    )
    gradient = (probabilities - one_hot_labels).T @ features
    return np.concatenate(
        [
            [len(features), -(log_probs * one_hot_labels).sum()],
            gradient.ravel(),
            hessian.ravel(),
        ]
    )


def build_linear_model(coefficients: np.ndarray | None = None) -> DenseModel:
    """Encode a linear classifier in the stored network format, using the identity max(0, z) - max(0, -z) = z.

    If no coefficients are given, the model predicts uniform class probabilities.
    """
    coefficients = np.zeros(_SHAPE) if coefficients is None else coefficients
    signs = np.eye(_HIDDEN_UNITS, N_CLASSES) - np.eye(
        _HIDDEN_UNITS, N_CLASSES, -N_CLASSES
    )
    hidden = signs @ coefficients
    weights = {"hidden_weights": hidden[:, :-1].T, "hidden_bias": hidden[:, -1]}
    return DenseModel(
        weights | {"output_weights": signs, "output_bias": np.zeros(N_CLASSES)}
    )


def assign_folds(examples: DataFrame, n_folds: int, block_side: int) -> DataFrame:
    """Assign ``fold`` by spatial block to limit leakage between correlated neighbouring cells."""
    block_col, block_row = (F.floor(F.col(axis) / block_side) for axis in CELL)
    return examples.withColumn(
        "fold", F.pmod(block_col + 2 * block_row, n_folds).cast("int")
    )


def cross_validate(examples: DataFrame, n_folds: int) -> DataFrame:
    """Return each example's out-of-fold class prediction, or null if all other folds are empty."""
    models = fit_classifiers(
        examples, [F.col("fold") != fold for fold in range(n_folds)]
    )

    def predict(batch: pa.RecordBatch) -> Columns:
        bands = np.stack([as_numpy(batch[band]) for band in BANDS])
        folds = as_numpy(batch["fold"])
        predictions = np.full(len(batch), np.nan)
        for fold, model in enumerate(models):
            if model is not None:
                predictions[folds == fold], _ = classify(model, bands[:, folds == fold])
        return {"prediction": predictions}

    return map_batches(
        examples,
        predict,
        "point_id bigint, fold int, land_class int, prediction bigint",
    )
