"""Per-pixel classifiers that predict bare, vegetation and water probabilities from seven features.

A model is any picklable callable that maps an ``(n, 7)`` array to an ``(n, 3)`` array and scores each row
independently. The features are the six band reflectances, followed by NDVI.
"""

import hashlib
import io
import json
import math
from collections.abc import Callable, Mapping
from typing import Any

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landloom.functions.bands import BANDS, NEAR_INFRARED, RED
from landloom.functions.classes import N_CLASSES, WATER
from landloom.sources.storage import (
    list_dir,
    exists,
    qualify_path,
    read_bytes,
    write_json,
)
from landloom.sources.tables import SCHEMAS
from landloom.workers import cache_per_worker

Model = Callable[[np.ndarray], np.ndarray]

N_FEATURES = len(BANDS) + 1
DEPLOYED = "deployed"
MAX_STORED_MODELS = 1000

_WEIGHTS = ("hidden_weights", "hidden_bias", "output_weights", "output_bias")
_RED = BANDS.index(RED)
_NEAR_INFRARED = BANDS.index(NEAR_INFRARED)
_PIXELS_PER_CALL = 4096
_VECTOR_WIDTH = 64


class DenseModel:
    """A network with one hidden ReLU layer and a softmax output, evaluated in double precision."""

    def __init__(self, weights: Mapping[str, Any]) -> None:
        try:
            self.weights = {
                name: np.array(weights[name], dtype=np.float64) for name in _WEIGHTS
            }
        except (KeyError, TypeError, ValueError) as error:
            raise ValueError(
                f"a model needs the rectangular arrays {', '.join(_WEIGHTS)}"
            ) from error
        hidden_size = self.weights["hidden_bias"].size
        shapes = [array.shape for array in self.weights.values()]
        if shapes != [
            (N_FEATURES, hidden_size),
            (hidden_size,),
            (hidden_size, N_CLASSES),
            (N_CLASSES,),
        ]:
            raise ValueError(
                f"a model must take seven features and give three classes, not have shapes {shapes}"
            )
        if not all(np.isfinite(array).all() for array in self.weights.values()):
            raise ValueError("a model's weights must be finite")

    def __call__(self, features: np.ndarray) -> np.ndarray:
        hidden_weights, hidden_bias, output_weights, output_bias = self.weights.values()
        # Pad to a multiple of the SIMD width so a pixel's result does not depend on its position in the batch.
        padded_features = np.zeros(
            (N_FEATURES, math.ceil(len(features) / _VECTOR_WIDTH) * _VECTOR_WIDTH)
        )
        padded_features[:, : len(features)] = features.T
        hidden = np.maximum(
            hidden_weights.T @ padded_features + hidden_bias[:, None], 0
        )
        logits = output_weights.T @ hidden + output_bias[:, None]
        exp_logits = np.exp(logits - logits.max(axis=0))
        return (exp_logits / exp_logits.sum(axis=0)).T[: len(features)]

    def save(self, spark: SparkSession, location: str) -> None:
        """Save the weights to a ``.json`` file that :func:`load_model` can read."""
        write_json(
            qualify_path(spark, location),
            {name: array.tolist() for name, array in self.weights.items()},
        )


class OnnxModel:
    """An ONNX graph that each worker loads once from shared storage.

    Its input may have extra singleton dimensions, e.g. ``[n, 1, 7]`` or ``[n, 1, 1, 7]``. Its last output
    must be the class probabilities.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.session = cache_per_worker(spark, lambda: _start_onnx_session(location))

    def __call__(self, features: np.ndarray) -> np.ndarray:
        [input_spec] = self.session().get_inputs()
        shape = (len(features), *[1] * (len(input_spec.shape) - 2), N_FEATURES)
        batch = features.astype(
            np.float64 if input_spec.type == "tensor(double)" else np.float32
        ).reshape(shape)
        probabilities = self.session().run(None, {input_spec.name: batch})[-1]
        return np.asarray(probabilities, np.float64).reshape(len(features), -1)


def _start_onnx_session(location: str) -> Any:
    try:
        import onnxruntime
    except ImportError as error:
        raise RuntimeError(
            "scoring with an ONNX model needs the onnxruntime package"
        ) from error
    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1
    return onnxruntime.InferenceSession(
        read_bytes(location), options, ["CPUExecutionProvider"]
    )


def load_stored_model(model_weights: DataFrame, name: str = DEPLOYED) -> DenseModel:
    """Load the named model from a ``model_weights`` table."""
    rows = model_weights.filter(F.col("model_name") == name).take(2)
    if len(rows) != 1:
        raise ValueError(f"expected exactly one model named {name!r}")
    return DenseModel(rows[0].asDict())


def load_stored_models(model_weights: DataFrame) -> dict[str, DenseModel]:
    """Load all models from a ``model_weights`` table, keyed by name."""
    rows = model_weights.take(MAX_STORED_MODELS + 1)
    if len(rows) > MAX_STORED_MODELS:
        raise ValueError(
            f"more than {MAX_STORED_MODELS} models; filter the table to those of interest"
        )
    return {row.model_name: DenseModel(row.asDict()) for row in rows}


def load_model(spark: SparkSession, location: str, name: str = DEPLOYED) -> Model:
    """Load a saved model and prove on one pixel that it takes seven features and gives three classes.

    The ending decides: ``.onnx`` is a graph, ``.json`` and ``.npz`` hold the four weight arrays, and
    ``.parquet`` or a folder of such files is a ``model_weights`` table, from which ``name`` is taken.
    """
    location = qualify_path(spark, location)
    if any(
        path.endswith(".parquet")
        for path in (location, *(e.path for e in list_dir(location) if e.is_file))
    ):
        model = load_stored_model(
            spark.read.schema(SCHEMAS["model_weights"]).parquet(location), name
        )
    elif not exists(location):
        raise FileNotFoundError(f"there is no model at {location}")
    elif location.endswith(".onnx"):
        model = OnnxModel(spark, location)
    elif location.endswith(".npz"):
        model = DenseModel(np.load(io.BytesIO(read_bytes(location))))
    elif location.endswith(".json"):
        model = DenseModel(json.loads(read_bytes(location)))
    else:
        raise ValueError(
            f"unknown model format at {location}; give an .onnx, .npz or .json file, or a Parquet table"
        )
    classify(model, np.ones((len(BANDS), 1)))
    return model


def fingerprint(model: Model) -> str:
    """Hash a model's predictions on fixed probe pixels, so a restarted job can detect a model change."""
    probes = np.random.RandomState(0).uniform(0, 0.5, (len(BANDS), 256))
    _, probabilities = classify(model, probes)
    return hashlib.sha256(probabilities.round(4).tobytes()).hexdigest()


def scorable_mask(bands: np.ndarray) -> np.ndarray:
    """Return a mask of the pixels in a ``(6, n)`` array that have finite bands and a defined NDVI."""
    return np.isfinite(bands).all(axis=0) & (bands[_RED] != -bands[_NEAR_INFRARED])


def classify(model: Model, bands: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Predict classes ``(n,)`` and probabilities ``(3, n)`` for pixels given as ``(6, n)`` reflectances.

    Unscorable pixels keep their position in the output, with class 0 and NaN probabilities.
    """
    probabilities = np.full((N_CLASSES, bands.shape[1]), np.nan)
    scorable_indices = np.flatnonzero(scorable_mask(bands))
    for start in range(0, len(scorable_indices), _PIXELS_PER_CALL):
        batch = scorable_indices[start : start + _PIXELS_PER_CALL]
        values = bands.take(batch, axis=1).astype(np.float64)
        red = values[_RED]
        near_infrared = values[_NEAR_INFRARED]
        predictions = np.asarray(
            model(np.vstack([values, (near_infrared - red) / (near_infrared + red)]).T)
        )
        if predictions.shape != (len(batch), N_CLASSES):
            raise ValueError(
                f"a model must give three classes per pixel, not an array of shape {predictions.shape}"
            )
        probabilities[:, batch] = predictions.T
    bare, vegetation, water = probabilities
    return (
        np.where(water > np.maximum(bare, vegetation), WATER, vegetation > bare),
        probabilities,
    )
