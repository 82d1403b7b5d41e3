"""Tests for model loading and inference, using synthetic weights."""

import json
import os
import random
import uuid

import numpy as np
import pytest

from landloom.batches import map_records
from landloom.functions.bands import BANDS
from landloom.model import (
    DenseModel,
    classify,
    fingerprint,
    load_model,
    load_stored_model,
)
from landloom.operators import scoring
from tests.compare import as_tuples
from tests.rows import (
    INF,
    NAN,
    model_weights,
    random_patch_bands,
    reference_prediction,
    table,
)

WEIGHTS = model_weights()
MODEL = DenseModel(WEIGHTS)


def build_onnx_model(weights: np.ndarray) -> bytes:
    """Hand-encode an ONNX protobuf for softmax(features @ weights) with input shape ``[n, 1, 7]``."""

    def encode_varint(value):
        return (
            bytes([value])
            if value < 128
            else bytes([value & 127 | 128]) + encode_varint(value >> 7)
        )

    def encode_message(*fields):
        return b"".join(
            (
                encode_varint(field_number << 3) + encode_varint(value)
                if isinstance(value, int)
                else encode_varint(field_number << 3 | 2)
                + encode_varint(len(value))
                + value
            )
            for field_number, value in fields
        )

    def encode_float_tensor_info(name, width):
        shape = encode_message(
            (1, encode_message((2, b"n"))),
            (1, encode_message((1, 1))),
            (1, encode_message((1, width))),
        )
        return encode_message(
            (1, name), (2, encode_message((1, encode_message((1, 1), (2, shape)))))
        )

    n_features, n_classes = weights.shape
    graph = encode_message(
        (
            1,
            encode_message(
                (1, b"features"), (1, b"matrix"), (2, b"scores"), (4, b"MatMul")
            ),
        ),
        (1, encode_message((1, b"scores"), (2, b"probabilities"), (4, b"Softmax"))),
        (2, b"linear"),
        (
            5,
            encode_message(
                (1, n_features),
                (1, n_classes),
                (2, 1),
                (8, b"matrix"),
                (9, weights.astype("<f4").tobytes()),
            ),
        ),
        (11, encode_float_tensor_info(b"features", n_features)),
        (12, encode_float_tensor_info(b"probabilities", n_classes)),
    )
    return encode_message((1, 8), (7, graph), (8, encode_message((2, 13))))


def test_dense_model_matches_reference_and_skips_unscorable_pixels():
    pixels = np.random.default_rng(0).uniform(0, 0.5, (50, 6)).tolist()
    pixels += [
        [0.0] * 6,
        [NAN, *[0.1] * 5],
        [*[0.1] * 5, INF],
        [0.1, 0.1, -0.2, 0.2, 0.1, 0.1],
        [1e30] * 6,
    ]
    classes, probabilities = classify(MODEL, np.array(pixels).T)
    expected = np.array(
        [reference_prediction(WEIGHTS, pixel) for pixel in pixels], float
    )
    np.testing.assert_allclose(
        np.vstack([classes, probabilities]).T, expected, rtol=1e-12
    )


@pytest.mark.parametrize("batch", [1, 7, 4097])
def test_predictions_are_independent_of_batch_size(batch):
    bands = np.random.default_rng(1).uniform(0, 0.5, (6, 5000))
    batch_probabilities = [
        classify(MODEL, bands[:, start : start + batch])[1]
        for start in range(0, 5000, batch)
    ]
    np.testing.assert_allclose(
        np.hstack(batch_probabilities), classify(MODEL, bands)[1], rtol=1e-13
    )


@pytest.mark.parametrize(
    "fault",
    [
        {"hidden_weights": WEIGHTS["hidden_weights"][:6]},
        {"hidden_weights": [[1.0], *WEIGHTS["hidden_weights"][1:]]},
        {"output_bias": [0.0, 0.0]},
        {"output_bias": [0.0, None, 0.0]},
        {"model_name": "another"},
    ],
    ids=["six features", "ragged", "two classes", "null weight", "absent"],
)
def test_invalid_or_missing_stored_model_raises(spark, fault):
    with pytest.raises(ValueError, match="model"):
        load_stored_model(table(spark, "model_weights", [WEIGHTS | fault]))


def test_loads_identical_weights_from_json_npz_and_parquet(spark, odd_dir, tmp_path):
    MODEL.save(spark, f"{tmp_path}/model.json")
    np.savez(
        tmp_path / "model.npz", **json.loads((tmp_path / "model.json").read_text())
    )
    locations = [
        f"{tmp_path}/model.json",
        f"{tmp_path}/model.npz",
        f"{odd_dir}/model_weights.parquet",
    ]
    assert {fingerprint(load_model(spark, location)) for location in locations} == {
        fingerprint(MODEL)
    }
    assert fingerprint(load_model(spark, locations[-1], "legacy")) != fingerprint(MODEL)


def test_onnx_session_is_created_once_per_worker(spark, tmp_path):
    (tmp_path / "model.onnx").write_bytes(build_onnx_model(np.ones((7, 3))))
    model = load_model(spark, f"{tmp_path}/model.onnx")

    def tag_session(_):
        yield {
            "worker": os.getpid(),
            "load": vars(model.session()).setdefault("name", uuid.uuid4().hex),
        }

    worker_pids, session_ids = zip(
        *map_records(
            spark.range(0, 80, 1, 80), tag_session, "worker int, load string"
        ).collect()
    )
    assert len(set(session_ids)) == len(set(worker_pids)) < 80


def test_load_model_rejects_four_class_model(spark, tmp_path):
    (tmp_path / "model.onnx").write_bytes(build_onnx_model(np.ones((7, 4))))
    with pytest.raises(ValueError, match="three classes"):
        load_model(spark, f"{tmp_path}/model.onnx")


def test_class_share_estimates_are_deterministic_and_unbiased_by_patch_size_or_duplicates(
    spark,
):
    rng = random.Random(4)
    water_bands = dict(
        zip(BANDS, ([value] * 4 for value in (0.05, 0.04, 0.03, 0.01, 0.01, 0.01)))
    )
    rows = [
        {"path": "large", "end_offset": n} | random_patch_bands(rng, 20_000)
        for n in range(3)
    ]
    rows += [{"path": "small", "end_offset": n} | water_bands for n in range(300)]
    classes, probabilities = classify(
        MODEL, np.hstack([[row[band] for band in BANDS] for row in rows])
    )
    counts = np.bincount(classes[~np.isnan(probabilities[0])])

    patches = table(spark, "band_patches", rows + rows[3:] * 10)
    shares = sorted(as_tuples(scoring.estimate_class_shares(patches, MODEL)))
    assert [row[:3] for row in shares] == [
        (code, counts.sum(), 25_000) for code in range(3)
    ]
    assert [row[3] for row in shares] == pytest.approx(counts / counts.sum(), abs=0.01)
    assert (
        sorted(as_tuples(scoring.estimate_class_shares(patches.repartition(3), MODEL)))
        == shares
    )
