"""Tests for spatial operators against pure Python references, using small tiles so most shapes cross tile boundaries."""

import random
import re
from collections import Counter
from datetime import date
from itertools import count, product

import pytest
from pyspark.sql import functions as F

from landloom.operators import clumps, distance, links, maps, neighbourhoods, outlines
from tests.compare import assert_same_rows
from tests.rows import map_pixel, table

EDGE_OFFSETS = [(1, 0), (-1, 0), (0, 1), (0, -1)]
WINDOW_3X3_OFFSETS = list(product((-1, 0, 1), repeat=2))
# Covers maps that fit in four tiles, many tiles, and many tiles with links resolved over multiple block levels.
CLUMP_SETTINGS = [{}, {"tile_side": 5}, {"tile_side": 2, "max_links": 60}]


@pytest.fixture(scope="module")
def class_maps():
    """Return {cell: class or None} maps by date: speckle noise, a winding corridor, large holes, and all unclassified."""
    rng = random.Random(3)
    speckle = {
        cell: rng.choice([0, 0, 0, 1, 2, 2, None])
        for cell in product(range(-9, 40), range(-7, 9))
    }
    corridor = {
        (col, row): 0
        for col, row in product(range(14), range(11))
        if row % 2 == 0 or col == row % 4 // 2 * 13
    }
    rings = {
        (col + 30, row): max(abs(col), abs(row)) % 2
        for col, row in product(range(-5, 6), repeat=2)
    }
    holes = dict.fromkeys(product(range(-3, 22), range(4))) | {
        (-3, 0): 1,
        (-3, 3): 2,
        (30, 30): None,
    }
    return {
        date(2020, 1, 1): {
            cell: land_class
            for cell, land_class in speckle.items()
            if rng.random() < 0.95
        },
        date(2021, 1, 1): corridor | rings | {(0, 0): 2},
        date(2022, 1, 1): holes,
        date(2023, 1, 1): {(0, 0): None},
    }


@pytest.fixture(scope="module")
def map_pixels(spark, class_maps):
    rows = [
        map_pixel(*cell, code, day.year)
        for day, cells in class_maps.items()
        for cell, code in cells.items()
    ]
    return table(spark, "map_pixels", rows)


def drop_unclassified(cells):
    return {
        cell: land_class for cell, land_class in cells.items() if land_class is not None
    }


def get_neighbours(cell, offsets, candidates):
    return [
        other
        for other in ((cell[0] + dx, cell[1] + dy) for dx, dy in offsets)
        if other in candidates
    ]


def first_cell(cells):
    return min(cells, key=lambda cell: cell[::-1])


def flood_fill_clumps(cells):
    unvisited = set(cells)
    while unvisited:
        clump = [unvisited.pop()]
        for cell in clump:
            connected = [
                other
                for other in get_neighbours(cell, EDGE_OFFSETS, unvisited)
                if cells[other] == cells[cell]
            ]
            unvisited.difference_update(connected)
            clump += connected
        yield set(clump)


@pytest.mark.parametrize("tile_side", [256, 3])
def test_majority_filter(map_pixels, class_maps, tile_side):
    expected = []
    for day, cells in (
        (day, drop_unclassified(cells)) for day, cells in class_maps.items()
    ):
        for cell, old_class in cells.items():
            votes = Counter(
                cells[other]
                for other in get_neighbours(cell, WINDOW_3X3_OFFSETS, cells)
            )
            expected.append(
                (
                    day,
                    *cell,
                    old_class,
                    max([old_class, 0, 1, 2], key=votes.__getitem__),
                    votes.total(),
                )
            )
    assert_same_rows(neighbourhoods.majority_filter(map_pixels, tile_side), expected)


@pytest.mark.parametrize("tile_side", [256, 8])
def test_holes_are_filled_layer_by_layer(map_pixels, class_maps, tile_side):
    expected = []
    for day, cells in class_maps.items():
        classified = drop_unclassified(cells)
        for layer in count(1):
            votes_by_hole = {
                hole: [
                    classified[other]
                    for other in get_neighbours(hole, WINDOW_3X3_OFFSETS, classified)
                ]
                for hole in cells.keys() - classified
            }
            filled = {
                hole: max(range(3), key=votes.count)
                for hole, votes in votes_by_hole.items()
                if votes
            }
            if not filled:
                break
            expected += [
                (day, *hole, land_class, layer) for hole, land_class in filled.items()
            ]
            classified |= filled
        expected += [(day, *hole, None, None) for hole in cells.keys() - classified]
    assert max(row[-1] or 0 for row in expected) == 24
    assert_same_rows(neighbourhoods.fill_holes(map_pixels, tile_side), expected)


@pytest.mark.parametrize("tile_side", [256, 7])
def test_distance_to_water_matches_bfs_shortest_path(map_pixels, class_maps, tile_side):
    expected = []
    for day, cells in (
        (day, drop_unclassified(cells)) for day, cells in class_maps.items()
    ):
        unvisited, frontier = set(cells), {
            cell: cell for cell in cells if cells[cell] == 2
        }
        for steps in count():
            if not frontier:
                break
            expected += [
                (day, *cell, steps, *source) for cell, source in frontier.items()
            ]
            unvisited -= frontier.keys()
            candidates = {
                cell: [
                    frontier[other]
                    for other in get_neighbours(cell, EDGE_OFFSETS, frontier)
                ]
                for cell in unvisited
            }
            frontier = {
                cell: first_cell(sources)
                for cell, sources in candidates.items()
                if sources
            }
        expected += [(day, *cell, None, None, None) for cell in unvisited]
    assert max(row[3] or 0 for row in expected) > 60
    assert_same_rows(distance.distance_to_water(map_pixels, tile_side), expected)


def test_distance_along_corridor_recomputes_only_frontier_tile(spark, monkeypatch):
    tile_counts = []
    original_fn = distance._rim_claims
    monkeypatch.setattr(
        distance,
        "_rim_claims",
        lambda *args: tile_counts.append(args[0].count()) or original_fn(*args),
    )
    corridor = table(
        spark,
        "map_pixels",
        [map_pixel(col, 3, 0 if col > 1 else 2) for col in range(1, 39)],
    )
    assert (
        distance.distance_to_water(corridor, tile_side=8).agg(F.max("steps")).first()[0]
        == 37
    )
    assert tile_counts == [5, 1, 1, 1, 1]


@pytest.mark.parametrize("max_links", [40, 3])
def test_links_per_task_do_not_exceed_max_links(spark, monkeypatch, max_links):
    group_sizes, original_fn = [], links._roots_within

    def record_group_sizes(df, keys):
        group_sizes.extend(
            group["count"] for group in df.groupBy(keys).count().collect()
        )
        return original_fn(df, keys)

    monkeypatch.setattr(links, "_roots_within", record_group_sizes)
    stripes = table(
        spark,
        "map_pixels",
        [map_pixel(col, row, row % 2) for col, row in product(range(32), range(16))],
    )
    sizes = (
        clumps.sieve(stripes, min_size=1, tile_side=2, max_links=max_links)
        .groupBy("clump_size")
        .count()
    )
    assert sizes.collect() == [(32, 512)]
    assert max(group_sizes, default=0) <= max_links


def reference_sieve(class_maps):
    for day, cells in (
        (day, drop_unclassified(cells)) for day, cells in class_maps.items()
    ):
        all_clumps = list(flood_fill_clumps(cells))
        clump_size = {cell: len(clump) for clump in all_clumps for cell in clump}
        for clump in all_clumps:
            neighbours = [
                other
                for cell in clump
                for other in get_neighbours(cell, EDGE_OFFSETS, cells)
                if clump_size[other] >= 6
            ]
            largest = min(
                ((-clump_size[other], cells[other]) for other in neighbours),
                default=None,
            )
            for cell in clump:
                yield day, *cell, cells[cell], len(clump), (
                    largest[1] if largest and len(clump) < 6 else cells[cell]
                )


@pytest.mark.parametrize("settings", CLUMP_SETTINGS, ids=str)
def test_sieve_merges_small_clumps_into_largest_neighbour(
    map_pixels, class_maps, settings
):
    assert_same_rows(clumps.sieve(map_pixels, **settings), reference_sieve(class_maps))


@pytest.mark.usefixtures("hot_groups")
def test_sieve_computes_full_clump_size_under_skew(map_pixels, class_maps):
    assert_same_rows(clumps.sieve(map_pixels, tile_side=2), reference_sieve(class_maps))


@pytest.mark.parametrize("settings", CLUMP_SETTINGS[:2], ids=str)
def test_water_bodies_are_tracked_across_all_maps(map_pixels, class_maps, settings):
    water_cells = {
        cell: 2 for cells in class_maps.values() for cell in cells if cells[cell] == 2
    }
    expected = []
    for body, (day, cells) in product(
        flood_fill_clumps(water_cells), class_maps.items()
    ):
        observed = [cells[cell] for cell in body if cells.get(cell) is not None]
        expected.append(
            (
                *first_cell(body),
                day,
                len(body),
                len(observed),
                observed.count(2),
                observed.count(2) * 0.09,
            )
        )
    assert_same_rows(clumps.track_water_bodies(map_pixels, **settings), expected)


def ring_grid_corners(ring_wkt):
    """Return the grid corners along a closed WKT ring, each exactly once."""
    vertices = [tuple(map(int, point.split())) for point in ring_wkt.split(",")]
    assert vertices[0] == vertices[-1]
    corners = []
    for (x, y), (next_x, next_y) in zip(vertices, vertices[1:]):
        assert (x == next_x) != (y == next_y)
        length = abs(next_x - x) + abs(next_y - y)
        corners += [
            (x + step * (next_x - x) // length, y + step * (next_y - y) // length)
            for step in range(length)
        ]
    assert len(set(corners)) == len(corners), "a ring must not touch itself"
    return corners


def enclosed_cells(corners):
    cells, west = set(), min(corners)[0]
    for (x, y), (_, next_y) in zip(corners, corners[1:] + corners[:1]):
        if y != next_y:
            cells ^= {(col, min(y, next_y)) for col in range(west, x)}
    return cells


@pytest.mark.parametrize("settings", CLUMP_SETTINGS, ids=str)
def test_polygons_cover_exactly_their_clumps(map_pixels, class_maps, settings):
    expected = {
        (day, *first_cell(clump)): clump
        for day, cells in class_maps.items()
        for clump in flood_fill_clumps(drop_unclassified(cells))
    }
    polygons = outlines.vectorize(map_pixels, **settings).collect()
    assert sorted(polygon[:3] for polygon in polygons) == sorted(expected)
    for polygon in polygons:
        clump = expected[polygon[:3]]
        rings = [
            ring_grid_corners(ring)
            for ring in re.findall(r"\(([^()]+)\)", polygon.outline)
        ]
        outer, *holes = map(enclosed_cells, rings)
        assert polygon.outline.startswith("POLYGON ((")
        assert outer.difference(*holes) == clump
        assert polygon.n_cells == len(clump) == len(outer) - sum(map(len, holes))
        assert (
            polygon.perimeter
            == sum(map(len, rings))
            == sum(4 - len(get_neighbours(cell, EDGE_OFFSETS, clump)) for cell in clump)
        )
        assert polygon.prediction == class_maps[polygon.time_start][polygon[1:3]]


def test_single_tile_rings_skip_python_chain_stitching(spark, monkeypatch):
    monkeypatch.setattr(outlines, "_join_chains", None)
    cells = product(range(1, 4), repeat=2)
    pond = table(
        spark,
        "map_pixels",
        [map_pixel(*cell, 2 if cell == (2, 2) else 0) for cell in cells],
    )
    assert sorted(
        polygon.outline.count("(") - 1 for polygon in outlines.vectorize(pond).collect()
    ) == [1, 2]


def test_salted_top_n_preserves_rank_order(spark):
    cells = list(product(range(40), range(30)))
    ranked_df = maps.select_least_confident(
        table(spark, "map_pixels", [map_pixel(*cell, 1) for cell in cells]), 1100
    )
    expected_cells = sorted(cells, key=lambda cell: cell[::-1])[:1100]
    assert_same_rows(
        ranked_df.select("place", "grid_col", "grid_row"),
        [(rank, *cell) for rank, cell in enumerate(expected_cells, 1)],
    )
