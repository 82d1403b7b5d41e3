"""Tests for reading and writing TFRecord files with Spark. All corruption is synthetic."""

import gzip
import hashlib
import random
from collections import defaultdict
from itertools import accumulate

import pytest

from landloom.functions.bands import BANDS
from landloom.operators import resharding
from landloom.plans import rewrite
from landloom.sources import record_files
from tests.compare import assert_same_rows
from tests.plain_records import (
    encode_band_example,
    encode_example,
    encode_frames,
    parse_example,
    read_payloads,
)
from tests.rows import NAN, random_patch_bands, pixel_score, table, utc

PATCH = random_patch_bands(random.Random(0), 4) | {"b7": [NAN, -0.0, 0.5, 0.25]}
VALID_PAYLOAD = encode_band_example(PATCH)
REORDERED_PAYLOAD = encode_band_example(
    {"extra": [1, 2]} | dict(reversed(PATCH.items()))
)
INVALID_PAYLOADS = {
    "not_an_example": b"\xff\xff junk",
    "missing_band": encode_example(PATCH),
    "uneven": encode_band_example(PATCH | {"b4": [0.5]}),
    "empty": encode_band_example(dict.fromkeys(BANDS, [])),
}
MIXED_PAYLOADS = [VALID_PAYLOAD, *INVALID_PAYLOADS.values(), REORDERED_PAYLOAD]
FRAME_BYTES = len(VALID_PAYLOAD) + 16
# path -> (content, status, record count, valid patch count, valid byte count)
FILES = {
    "a/twice_1.tfrecord.gz": (
        gzip.compress(encode_frames([VALID_PAYLOAD] * 2)),
        "ok",
        2,
        2,
        2 * FRAME_BYTES,
    ),
    "a/mixed_.tfrecord": (
        encode_frames(MIXED_PAYLOADS),
        "bad_patch",
        6,
        2,
        len(encode_frames(MIXED_PAYLOADS)),
    ),
    "a/nothing.gz": (b"", "empty", 0, 0, 0),
    "a/_no_records.gz": (gzip.compress(b""), "empty", 0, 0, 0),
    "b/cut.gz": (
        gzip.compress(encode_frames([VALID_PAYLOAD] * 2))[:-3],
        "bad_gzip",
        0,
        0,
        0,
    ),
    "b/not_packed.gz": (encode_frames([VALID_PAYLOAD]), "bad_gzip", 0, 0, 0),
    "b/cut_frame": (
        encode_frames([VALID_PAYLOAD] * 2)[:-1],
        "truncated",
        1,
        1,
        FRAME_BYTES,
    ),
    "b/wrong_sum": (
        encode_frames([VALID_PAYLOAD] * 2)[:-4] + b"\0\0\0\0",
        "bad_checksum",
        1,
        1,
        FRAME_BYTES,
    ),
}
INTACT_FILES = {
    "a/twice_1.tfrecord.gz": ("1", [VALID_PAYLOAD] * 2),
    "a/mixed_.tfrecord": ("", MIXED_PAYLOADS),
}
FILE_ROWS = [
    {"path": path, "modified_at": utc(2024, 1, 1), "content": file[0]}
    for path, file in FILES.items()
]


def with_offsets(payloads):
    return zip(accumulate(len(payload) + 16 for payload in payloads), payloads)


def is_valid_patch(patch):
    band_values = [patch[band] for band in BANDS]
    return (
        all(values and None not in values for values in band_values)
        and len(set(map(len, band_values))) == 1
    )


def distinct_valid_patches(patches):
    return [
        patch
        for _, patch in sorted(
            {(p["path"], p["end_offset"]): p for p in patches}.items()
        )
        if is_valid_patch(patch)
    ]


def test_file_exceeding_buffer_limit_is_read_in_two_passes(monkeypatch):
    monkeypatch.setattr(record_files, "_HELD_BYTES", FRAME_BYTES)
    assert list(
        record_files.read_validated_records(
            {"path": "x", "content": encode_frames(MIXED_PAYLOADS)}
        )
    ) == list(with_offsets(MIXED_PAYLOADS))


@pytest.mark.usefixtures("either_plan")
def test_encoded_patches_match_protobuf_and_overwrite_previous_output(
    spark, odd, tmp_path
):
    payloads_by_path = defaultdict(dict)
    for patch in distinct_valid_patches(odd["band_patches"]):
        payloads_by_path[patch["path"]][patch["end_offset"]] = encode_band_example(
            {band: patch[band] for band in BANDS}
        )
    expected = [
        (
            path,
            old_end,
            record_no,
            len(payload),
            new_end,
            hashlib.sha256(payload).hexdigest(),
        )
        for path, payloads in payloads_by_path.items()
        for record_no, (old_end, (new_end, payload)) in enumerate(
            zip(payloads, with_offsets(list(payloads.values())))
        )
    ]
    initial_patches = [
        {"path": path, "end_offset": 1} | PATCH for path in payloads_by_path
    ]
    rewrite.write_patch_records(
        table(spark, "band_patches", initial_patches), str(tmp_path)
    )
    index = rewrite.write_patch_records(
        table(spark, "band_patches", odd["band_patches"]), str(tmp_path)
    )

    assert_same_rows(rewrite.describe_patch_records(index), expected)
    for path, location in index.select("path", "location").distinct().collect():
        assert read_payloads(location) == list(payloads_by_path[path].values())
    reasons = spark.read.parquet(f"{tmp_path}/quarantine").select("reason")
    assert_same_rows(reasons, [["missing_band"], ["uneven"], ["null_value"], ["empty"]])
    assert not list(tmp_path.rglob("*.partial"))


def test_full_size_patches_round_trip(spark, tmp_path):
    bands = random_patch_bands(random.Random(1), 256 * 256)
    rows = [
        {"path": "store://b/2024-01-01/download/image_0.tfrecord.gz", "end_offset": n}
        | bands
        for n in (1, 2)
    ]
    patches = table(spark, "band_patches", rows)
    files = (
        rewrite.write_patch_records(patches, str(tmp_path))
        .select("path", "location")
        .distinct()
    )
    assert (
        record_files.decode_patches(files).select(*BANDS).toArrow()
        == patches.select(*BANDS).toArrow()
    )


def greedy_shards(patches, max_shard_bytes):
    patches_by_run = defaultdict(list)
    for patch in distinct_valid_patches(patches):
        patches_by_run[patch["path"].rsplit("/", 2)[0]].append(patch)
    for run, run_patches in patches_by_run.items():
        run_patches.sort(
            key=lambda patch: patch["path"].rpartition("_")[2].partition(".")[0]
        )
        shard = shard_bytes = record_no = 0
        for patch_no, patch in enumerate(run_patches):
            patch_bytes = 24 * len(patch["b2"])
            if record_no and shard_bytes + patch_bytes > max_shard_bytes:
                shard, shard_bytes, record_no = shard + 1, 0, 0
            yield patch["path"], patch[
                "end_offset"
            ], run, patch_no, f"{shard:05d}", record_no
            shard_bytes = shard_bytes + patch_bytes
            record_no = record_no + 1


@pytest.fixture(scope="module")
def uneven_patches():
    rng = random.Random(5)
    rows = [
        {
            "path": f"store://{bucket}/2024-01-01/download/{rng.choice('ab')}_{n % 11}.tfrecord.gz",
            "end_offset": n,
        }
        | random_patch_bands(rng, rng.choice([0, 1, 1, 2, 3, 4, 12]))
        for bucket, n_patches in (("giant", 150), ("small", 9))
        for n in range(n_patches)
    ]
    return rows + rows[:20]


@pytest.mark.usefixtures("hot_groups")
@pytest.mark.parametrize("limit", [1, 120, 2400])
def test_chunked_resharding_of_large_run_matches_single_pass(
    spark, uneven_patches, limit
):
    assignments = resharding.assign_shards(
        table(spark, "band_patches", uneven_patches), limit, stretch_patches=7
    )
    assert_same_rows(assignments, greedy_shards(uneven_patches, limit))


def test_resharding_preserves_patch_order(spark, uneven_patches, tmp_path):
    orphan_patch = uneven_patches[0] | {"path": "stray_1.tfrecord.gz"} | PATCH
    index = rewrite.reshard(
        table(spark, "band_patches", [*uneven_patches, orphan_patch]),
        240,
        str(tmp_path),
    )
    expected = list(greedy_shards(uneven_patches, 240))
    assert_same_rows(
        index.select(
            "path", "end_offset", "run_folder", "patch_no", "new_shard", "record_no"
        ),
        expected,
    )
    b2_by_patch = {
        (patch["path"], patch["end_offset"]): patch["b2"] for patch in uneven_patches
    }
    written_payloads = [
        payload
        for file in sorted(tmp_path.rglob("*.gz"))
        for payload in read_payloads(file)
    ]
    assert [parse_example(payload)["B2"] for payload in written_payloads] == [
        b2_by_patch[row[:2]] for row in expected
    ]


def test_resharding_into_fewer_files_leaves_no_duplicates(
    spark, uneven_patches, tmp_path
):
    for max_shard_bytes in (240, 10**6):
        index = rewrite.reshard(
            table(spark, "band_patches", uneven_patches), max_shard_bytes, str(tmp_path)
        )
        assert (
            sum(len(list(read_payloads(file))) for file in tmp_path.rglob("*.gz"))
            == index.count()
        )


def test_rewrite_clears_stale_records_when_path_has_no_valid_patches(spark, tmp_path):
    patch = {
        "path": "store://b/2024-01-01/download/image_0.tfrecord.gz",
        "end_offset": 1,
    } | PATCH
    for row, expected_count in (patch, 1), (patch | {"b2": None}, 0):
        rewrite.write_patch_records(table(spark, "band_patches", [row]), str(tmp_path))
        assert [len(list(read_payloads(file))) for file in tmp_path.rglob("*.gz")] == [
            expected_count
        ]


def test_prediction_files_sort_patches_and_pixels_numerically(spark, tmp_path):
    probabilities_by_key = {
        "3,11557,0": (1, 0, 0),
        "3,9906,10": (0, 0, 1),
        "3,9906,2": (0, 1, 0),
        "3,9906,0": (NAN, 0, 0),
    }
    probabilities_by_key["3,garbled"] = None
    scores = [
        pixel_score("store://b/2024-01-01", key, probabilities)
        for key, probabilities in probabilities_by_key.items()
    ]
    rewrite.write_prediction_shards(
        table(spark, "pixel_scores", scores * 2), str(tmp_path)
    )
    first, second = map(
        parse_example, read_payloads(tmp_path / "b/2024-01-01/predict/3.tfrecord")
    )
    assert second == {
        "prediction": [0],
        "bareProb": [1],
        "vegProb": [0],
        "waterProb": [0],
    }
    assert_same_rows(
        [first.values()],
        [([0, 1, 2], [NAN, 0.0, 0.0], [NAN, 1.0, 0.0], [NAN, 0.0, 1.0])],
    )
