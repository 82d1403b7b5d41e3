"""Synthetic, deliberately dirty test data for all input tables.

The tables contain nulls, NaN, ties, duplicates, boundary values, corrupt files, malformed names and invalid
JSON. Each large table is skewed, with one hot key holding about a third of the rows.
"""

import gzip
import random
from datetime import date, datetime, time, timedelta, timezone
from itertools import product

from landloom.functions.bands import BANDS
from landloom.functions.classes import PROBABILITIES
from landloom.functions.geometry import CELL_DEGREES, EXPORT_REGION
from tests import plain_records
from tests.rows import (
    INF,
    NAN,
    SPECTRA,
    listing_entry,
    map_pixel,
    model_weights,
    observation,
    random_patch_bands,
    pixel_score,
    grid_to_lon_lat,
    sidecar,
    utc,
)

# Cells around the grid origin, across a patch boundary, and in another shard.
CELLS = [
    *product(range(-1, 5), range(-1, 3)),
    *product(range(254, 258), range(31, 33)),
    (40, 600),
]
HOT_CELL = (2, 1)
BOUNDARY_DATES = [
    "2023-01-01",
    "2023-02-27",
    "2023-02-28",
    "2023-12-31",
    "2024-01-01",
    "2024-02-29",
    "2024-12-31",
]

BIG_RUN = "store://main/2023-01-01"
SMALL_RUN = "store://main/2024-02-29"
RIVAL_RUN = "store://my_a.b/2023-01-01"
SHORT_RUN = "store://main/2024-03-01"
HOLED_RUN = "store://main/2024-03-02"
BARE_RUN = "store://main/2024-03-03"


def build() -> dict[str, list[dict]]:
    """Return the shuffled rows of every table, keyed by table name."""
    rng = random.Random(7)
    tables = {
        "observations": _with_duplicates(rng, _observations(rng)),
        "shard_files": _shard_files(rng),
        "band_patches": _with_duplicates(rng, _band_patches(rng)),
        "pixel_scores": _with_duplicates(rng, _pixel_scores(rng)),
        "run_files": _with_duplicates(rng, _sidecars() + _other_objects(rng)),
        "map_pixels": _map_pixels(rng),
        "field_points": _field_points(rng),
        "export_areas": _export_areas(),
        "model_weights": [
            model_weights("deployed"),
            model_weights("candidate", 16),
            model_weights("legacy"),
        ],
        "run_requests": _run_requests(),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    return rows + rng.sample(rows, len(rows) // 8) + [rows[0]] * 40


def _observations(rng: random.Random) -> list[dict]:
    days = [date(2022, 11, 5) + timedelta(days=19 * step) for step in range(44)]
    days += [
        *map(date.fromisoformat, BOUNDARY_DATES),
        date(2024, 12, 31),
        date(2025, 1, 1),
    ]
    rows = []
    for scene_id, day in enumerate(days):
        delay = timedelta(
            days=rng.choice([2, 14, 15, 30, 31, 400]),
            seconds=rng.choice([-1, 0, 50_000]),
        )
        ingested_at = datetime.combine(day, time.min, timezone.utc) + delay
        scene = {"acquired": day, "ingested_at": ingested_at, "tile_id": scene_id % 3}
        for col, row in [
            cell for cell in CELLS if rng.random() < 0.15 + 0.2 * (sum(cell) % 5)
        ] + [HOT_CELL] * 8:
            position = (col + rng.uniform(-0.4, 0.4), row + rng.uniform(-0.4, 0.4))
            qa_flags = (
                32
                if (col, row) == (4, 0)
                else rng.choice([0, 2, 2, 2, 2, 66, 322, 1, 8, 32, 42, None])
            )
            rows.append(
                observation(
                    scene_id,
                    *position,
                    _edge_case_spectrum(rng, col, day),
                    pixel_qa=qa_flags,
                    **scene,
                )
            )
    region = EXPORT_REGION
    corners = product(
        (region.west, region.east, region.east + 1e-9),
        (region.north, region.south, region.south - 1e-9),
    )
    coordinates = [
        *corners,
        (181.0, 0.0),
        (-180.0, 90.0),
        (NAN, region.north),
        (region.west, INF),
    ]
    rows += [observation(900, lon=lon, lat=lat) for lon, lat in coordinates]
    return rows + [
        observation(901, 700, 700, pixel_qa=8),
        observation(902, 9, 9),
        observation(903, 9, 9),
    ]


def _edge_case_spectrum(rng: random.Random, col: int, day: date) -> list[int | None]:
    is_cleared = col == 1 and day.year >= 2024
    values = [
        round(value * rng.uniform(0.8, 1.2), -1)
        for value in SPECTRA[0 if is_cleared else col % 3]
    ]
    values = [int(value) for value in values]
    edge_cases = [
        [None] * 6,
        [None, *values[1:]],
        [*values[:3], None, *values[4:]],
        [*values[:2], -values[3], *values[3:]],
        [*values[:2], -20, *values[3:]],
        [20_000] * 6,
        [value + 2500 for value in values],
    ]
    return rng.choice(edge_cases) if rng.random() < 0.2 else values


def _shard_files(rng: random.Random) -> list[dict]:
    def make_records(n_patches: int) -> bytes:
        return plain_records.encode_frames(
            plain_records.encode_band_example(random_patch_bands(rng, 4))
            for _ in range(n_patches)
        )

    contents = {
        f"{SMALL_RUN}/download/image_00000.tfrecord.gz": gzip.compress(make_records(2)),
        f"{SMALL_RUN}/download/image_00001.tfrecord.gz": gzip.compress(make_records(1)),
        f"{SHORT_RUN}/download/image_00000.tfrecord.gz": gzip.compress(make_records(1)),
        f"{SHORT_RUN}/download/image_00001.tfrecord.gz": gzip.compress(make_records(2))[
            :-9
        ],
        "elsewhere/plain_7.tfrecord": make_records(1),
    }
    return [
        {"path": path, "modified_at": utc(2024, 3, 1), "content": content}
        for path, content in contents.items()
    ]


def _band_patches(rng: random.Random) -> list[dict]:
    def make_patch(
        run: str, name: str, end_offset: int, n_pixels: int = 4, **overrides
    ) -> dict:
        return (
            {"path": f"{run}/download/{name}", "end_offset": end_offset}
            | random_patch_bands(rng, n_pixels)
            | overrides
        )

    shard = "image_00000.tfrecord.gz"
    rows = [
        make_patch(BIG_RUN, f"image_{n % 3}.tfrecord.gz", 97 * (n + 1))
        for n in range(24)
    ]
    return rows + [
        make_patch(
            SMALL_RUN, shard, 9906, b4=[0.0, 0.25, -0.5, NAN], b5=[0.0, -0.25, 0.5, 0.5]
        ),
        make_patch(SMALL_RUN, shard, 11557, b3=None),
        make_patch(
            SMALL_RUN, "copy_00000.tfrecord.gz", 20000, b7=[INF, 0.125, 0.25, 0.5]
        ),
        make_patch(SHORT_RUN, shard, 1, b6=[0.5]),
        make_patch(SHORT_RUN, shard, 2, b2=[0.5, None, 0.5, 0.5]),
        make_patch(HOLED_RUN, shard, 1, n_pixels=0),
        make_patch(HOLED_RUN, shard, 2, **dict.fromkeys(BANDS, [0.25] * 9)),
        make_patch(BARE_RUN, "image_.tfrecord.gz", 5, n_pixels=100),
        make_patch(RIVAL_RUN, shard, 5, **dict.fromkeys(BANDS, [0.0] * 4)),
        make_patch("store://main/2023-02-30", shard, 5),
        make_patch(BIG_RUN, "plain.tfrecord", 5),
    ]


def _pixel_scores(rng: random.Random) -> list[dict]:
    def random_probabilities() -> tuple[float, ...]:
        edge_cases = [
            (0.4, 0.4, 0.2),
            (0.2, 0.4, 0.4),
            (0.4, 0.4 + 1e-12, 0.2),
            (NAN, NAN, NAN),
            (0.1, INF, 0.2),
        ]
        return (
            rng.choice(edge_cases)
            if rng.random() < 0.25
            else tuple(rng.random() for _ in range(3))
        )

    def make_scores(run: str, n_patches: int) -> list[dict]:
        keys = (
            f"{('00000', '10', '9')[n % 3]},{97 * n},{idx}"
            for n in range(n_patches)
            for idx in range(4)
        )
        return [
            pixel_score(run, key, random_probabilities(), rng.randrange(60))
            for key in keys
        ]

    rows = (
        make_scores(BIG_RUN, 24)
        + make_scores(SMALL_RUN, 3)
        + make_scores(RIVAL_RUN, 2)
        + make_scores(SHORT_RUN, 2)
    )
    rows += (
        make_scores(HOLED_RUN, 2)[:-1]
        + [pixel_score(HOLED_RUN, "10,97,4")]
        + make_scores(BARE_RUN, 1)
    )
    invalid_keys = [
        "",
        "1,2",
        "1,2,3,4",
        "a,2,3",
        "1,02,3",
        "1,2,03",
        " 1,2,3",
        "1,2,3\n",
        "1,-2,3",
        "1,2,1234567890",
    ]
    rows += [
        pixel_score(BIG_RUN, key) for key in [*invalid_keys, f"1,{10**18},3", "١,2,3"]
    ]
    invalid_probabilities = [
        None,
        [],
        [0.5, 0.5],
        [0.1, 0.2, 0.3, 0.4],
        [0.5, None, 0.5],
    ]
    rows += [
        pixel_score(SMALL_RUN, f"7,7,{idx}", values)
        for idx, values in enumerate(invalid_probabilities)
    ]
    return rows + [
        pixel_score("only garbage", "?"),
        pixel_score("../outside", f"0,{10**18 - 1},999999999"),
    ]


def _sidecars() -> list[dict]:
    rows = [
        sidecar(BIG_RUN, 2, 5, 24, extra={"ignored": [1]}),
        sidecar(SMALL_RUN, 2, 2, 3, originLon=-122),
        sidecar(RIVAL_RUN, 2, 1, 2, pixelSize=CELL_DEGREES / 2),
        sidecar(SHORT_RUN, 2, 2, 3),
        sidecar(HOLED_RUN, 2, 2, 2),
        sidecar("store://wide/2024-01-01", 2**31 - 1, 2**31 - 1, 2**31 - 1),
        sidecar("store://doubled/2024-01-01", 2, 2, 2),
        listing_entry("store://doubled/2024-01-01/download/a.json", body="{}"),
    ]
    invalid_fields = [
        {"patchSize": 0},
        {"patchSize": "2"},
        {"patchSize": 2.5},
        {"totalPatches": 2**31},
        {"pixelSize": -1},
    ]
    invalid_fields += [
        {"originLat": None},
        {"originLon": NAN},
        {"originLon": "1.5"},
        {"patchesPerRow": True},
    ]
    rows += [
        sidecar(f"store://member{n}/2024-01-01", 2, 2, 2, **overrides)
        for n, overrides in enumerate(invalid_fields)
    ]
    valid_body = rows[1]["body"]
    bodies = [
        None,
        "",
        valid_body[:-1],
        valid_body + " x",
        valid_body + valid_body,
        f"[{valid_body}]",
        valid_body.replace('"', "'"),
        "null",
        f" {valid_body}\n",
    ]
    return rows + [
        listing_entry(f"store://body{n}/2024-01-01/download/a.json", body=body)
        for n, body in enumerate(bodies)
    ]


def _other_objects(rng: random.Random) -> list[dict]:
    one_year_cutoff = utc(2024, 1, 2)
    timestamps = [
        utc(2023, 5, 1),
        one_year_cutoff,
        one_year_cutoff + timedelta(microseconds=1),
        utc(2024, 8, 1),
        utc(2025, 1, 1, 6),
    ]
    names = [f"download/image_{n:05d}.tfrecord.gz" for n in range(30)]
    names += [f"predict/{n:05d}.tfrecord" for n in range(4, 33)]
    names += [
        "download/image_.tfrecord.gz",
        "download/b_00009.x.tfrecord.gz",
        "predict/9.tfrecord",
        "predict/a.json",
    ]
    paths = [f"{BIG_RUN}/{name}" for name in names]
    paths += [
        f"{run}/{name}"
        for run in (SMALL_RUN, RIVAL_RUN, BARE_RUN)
        for name in (names[4], names[30])
    ]
    paths += [
        f"{SHORT_RUN}/{names[0]}",
        f"{HOLED_RUN}/{names[30]}",
        "store://notes/2024-01-01/download/a b\n.txt",
    ]
    invalid_paths = [
        "",
        "store://",
        "STORE://a/2024-01-01/download/x.json",
        "store://a/2023-02-29/download/x.json",
    ]
    invalid_paths += [
        "store://a/2024-1-1/predict/1.tfrecord",
        "store://a/0000-01-01/predict/1.tfrecord",
    ]
    invalid_paths += [
        f"{BIG_RUN}/{name}"
        for name in ("Download/x.json", "download/", "download/a/b.json", "x.json")
    ]
    return [
        listing_entry(path, rng.choice([0, 10, 500, 70_000]), rng.choice(timestamps))
        for path in paths + invalid_paths
    ]


def _map_pixels(rng: random.Random) -> list[dict]:
    edge_cases = [
        (None, None, None),
        (NAN, 0.5, 0.5),
        (0.5, None, 0.5),
        (INF, 0, 0),
        (0.4, 0.4, 0.2),
        (0.0, 0.5, 0.5),
    ]
    rows = [map_pixel(0, 0, None, 2017)]
    for year, col, row in product(
        range(2018, 2024), [*range(-3, 9), *range(253, 259)], range(-2, 6)
    ):
        values = [rng.uniform(0, 0.4) for _ in range(3)]
        values[(col + (year < 2021 and row > 2)) % 3] += 0.25
        values = rng.choice(edge_cases) if rng.random() < 0.12 else values
        if rng.random() < 0.95:
            rows.append(
                map_pixel(col, row, None, year) | dict(zip(PROBABILITIES, values))
            )
    return rows


def _field_points(rng: random.Random) -> list[dict]:
    days = [
        None,
        date(2016, 1, 1),
        date(2022, 12, 31),
        date(2024, 7, 7),
        *map(date.fromisoformat, BOUNDARY_DATES),
    ]
    points = [
        grid_to_lon_lat(col, row)
        | {
            "surveyed_on": rng.choice(days),
            "land_class": rng.choice([*[col % 3] * 8, 0, 1, 2, 3, -1, None]),
        }
        for col, row in CELLS * 4 + [HOT_CELL] * 60 + [(7, 4), (5000, 5000)]
    ]
    points += [{"lon": lon, "lat": 38.0, "land_class": 1} for lon in (None, NAN, 0.0)]
    points.append(
        grid_to_lon_lat(3, 3) | {"surveyed_on": date(2019, 5, 5), "land_class": 2}
    )
    return [
        point | {"point_id": point_id}
        for point_id, point in enumerate(points, start=-3)
    ]


def _export_areas() -> list[dict]:
    def make_ring(*vertices: tuple[float, float]) -> list[dict]:
        return [grid_to_lon_lat(col + 0.013, row + 0.027) for col, row in vertices]

    square = make_ring((-2, -2), (6, -2), (6, 4), (-2, 4))
    hole = make_ring((1.3, 0.4), (1.3, 1.2), (3.4, 1.2), (3.4, 0.4))
    polygons = [
        [square, hole],
        [square[::-1] + square[-1:]],
        [make_ring((-1, -1), (258, 33), (258, 29))],
        [make_ring((0, 0), (4, 3), (4, 0), (0, 3))],
        [
            None,
            hole,
            [*square[:3], {"lon": NAN, "lat": 39.0}],
            [*square[:3], {"lon": None, "lat": 39.0}],
        ],
        [
            [
                {"lon": lon, "lat": lat}
                for lon, lat in ((-500.0, -500.0), (500.0, -500.0), (0.0, 900.0))
            ]
        ],
        [square[:2]],
        [[]],
        [],
        None,
    ]
    names = [
        "reserve",
        "reserve",
        None,
        "crossed",
        "partly broken",
        "beyond the globe",
        "line",
        "",
        "",
        "",
    ]
    return [
        {"area_id": n, "area_name": name, "rings": rings}
        for n, (name, rings) in enumerate(zip(names, polygons))
    ]


def _run_requests() -> list[dict]:
    valid_body = '{"input": "main"}'
    requests = [(utc(2024, 2, 29, 23, 59), valid_body), (utc(2024, 2, 29), valid_body)]
    requests += [(utc(2024, 2, 29), '{"x": 1, "input": "a.b_-"}')]
    requests += [
        (utc(2025, 1, 1), valid_body),
        (utc(2023, 12, 31, 12), valid_body),
        (utc(2019, 1, 1), valid_body),
    ]
    invalid_bodies = [
        None,
        "",
        valid_body[:-1],
        valid_body + "}",
        "{}",
        "[]",
        '"main"',
        "{'input': 'main'}",
        f"[{valid_body}]",
        '{"Input": "main"}',
    ]
    invalid_bodies += [
        f'{{"input": {value}}}'
        for value in (
            '""',
            "7",
            "true",
            "null",
            '["main"]',
            '"Main"',
            '"a/b"',
            '"a\\n"',
        )
    ]
    requests += [(utc(2024, 5, 5), body) for body in invalid_bodies]
    return [
        {"request_id": n, "requested_at": requested_at, "body": body}
        for n, (requested_at, body) in enumerate(requests)
    ]
