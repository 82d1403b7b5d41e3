"""Near-duplicate detection for embeddings using collision-counting LSH on sorted one-dimensional projections.

Projected onto a random Gaussian direction, the difference between unit vectors at distance r is normally distributed
with standard deviation r. A near neighbour therefore falls within a narrow window around a vector on almost every
projection, while an unrelated vector rarely does. Cosine similarity is computed for pairs whose collision count
reaches a threshold calibrated to the target recall.

A window contains a fixed fraction of all vectors, so collision counting alone would be quadratic in a label's size.
Large labels are therefore first partitioned into cells by the signs of additional projections, over several rounds
(the ``division`` column), and collisions are counted within each cell. Cells are split into tiles that emit only
degrees and spanning edges, so a dense cluster of near-duplicates is spread across many tasks and never materialized
as pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landloom.batches import as_numpy
from landloom.llm.components import connected_components, find_component_root_ids
from landloom.llm.probability import binomial_quantile
from landloom.llm.tables import Store, scratch_tables, stored
from landloom.llm.tasks import (
    Columns,
    as_matrix,
    map_groups,
    map_partitions,
    equal_key_slices,
)
from landloom.llm.tiles import replicate_to_tiles, tile_sides

# Up to this many blocks, comparing all block pairs in a label replicates each vector less than LSH partitioning would.
_MAX_UNPARTITIONED_BLOCKS = 16


@dataclass(frozen=True)
class CollisionCountingLSH:
    """Similarity threshold and LSH parameters for finding near-duplicate vectors.

    A pair exactly at the cosine ``threshold`` is found with probability at least ``recall``, regardless of label size;
    more similar pairs have higher recall. ``block_size`` is the number of vectors on each side of a tile.
    """

    threshold: float = 0.93
    recall: float = 0.9999
    n_projections: int = 32
    block_size: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError("the threshold and the recall must lie between 0 and 1")
        if not (0 < self.n_projections < 256 and 0 < self.block_size <= 8192):
            raise ValueError("use 1 to 255 projections and blocks of 1 to 8192 vectors")

    @property
    def miss(self) -> float:
        """The false negative rate allowed per stage (partitioning and counting) for a pair at the threshold."""
        return (1 - self.recall) / 2

    @property
    def reach(self) -> float:
        """The window half-width: two standard deviations of the projected difference for a pair at the threshold."""
        return 2 * math.sqrt(2 - 2 * self.threshold)

    @property
    def least_collisions(self) -> int:
        """The minimum collision count for a pair to be verified."""
        return binomial_quantile(self.n_projections, math.erf(math.sqrt(2)), self.miss)

    def n_divisions(self, n_sign_bits: int) -> int:
        """Return the number of partitioning rounds needed for a pair at the threshold to share a cell at least once."""
        same_cell_prob = (1 - math.acos(self.threshold) / math.pi) ** n_sign_bits
        return (
            math.ceil(math.log(self.miss) / math.log1p(-same_cell_prob))
            if n_sign_bits
            else 1
        )

    def cells(
        self, unit_vectors: np.ndarray, round_idx: int, n_sign_bits: int
    ) -> np.ndarray:
        """Return each vector's cell id for the given partitioning round."""
        return (self._project(unit_vectors, 1 + round_idx, n_sign_bits) > 0) @ (
            1 << np.arange(n_sign_bits)
        )

    def collisions(self, queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Count, for each pair, the projections on which the candidate falls within the query's window."""
        counts = np.zeros((len(queries), len(candidates)), np.uint8)
        ranks = np.empty(len(candidates), np.uint16)
        for centres, values in zip(
            *(
                self._project(side, 0, self.n_projections).T
                for side in (queries, candidates)
            )
        ):
            order = values.argsort()
            ranks[order] = np.arange(len(order))
            start, end = (
                values[order]
                .searchsorted([centres - self.reach, centres + self.reach])
                .astype(np.uint16)
            )
            # Unsigned subtraction wraps ranks before the window to large values, so one comparison checks both bounds.
            counts += (ranks - start[:, None] < (end - start)[:, None]).view(np.uint8)
        return counts

    def _project(
        self, unit_vectors: np.ndarray, stream_id: int, n_directions: int
    ) -> np.ndarray:
        return unit_vectors @ np.random.default_rng(
            [self.seed, stream_id]
        ).standard_normal((unit_vectors.shape[1], n_directions))


def find_near_duplicate_vectors(
    embeddings: DataFrame, lsh: CollisionCountingLSH = CollisionCountingLSH()
) -> DataFrame:
    """Cluster vectors ``(vec_id, embedding, label)`` that share a label and meet the cosine similarity threshold.

    Returns one row per id: ``vec_id``, ``n_links`` (the number of other vectors it directly matches), ``component_id``
    (the minimum id in its connected component) and ``kept`` (whether it has that id). Similarity is computed in
    double precision.

    A vector never matches if its id or label is null, or if it is null, empty, all zeros or has a null or non-finite
    element. Vectors of different dimensions are not compared. Rows are deduplicated by id, keeping the maximum valid
    row. Empty input returns no rows.
    """
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.isnotnull("vec_id")
        & F.isnotnull("label")
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )
    with scratch_tables(embeddings.sparkSession) as store:
        rows = embeddings.select(
            F.col("vec_id").cast("long"),
            F.when(is_valid, F.struct("label", vector)).alias("point"),
        )
        rows = store(rows.groupBy("vec_id").agg(F.max("point").alias("point")))
        by_point = rows.filter(F.isnotnull("point")).groupBy("point")
        points = store(
            by_point.agg(F.min("vec_id").alias("node"), F.count("*").alias("n_copies"))
        )

        tiles = _build_tiles(points.select("node", "n_copies", "point.*"), lsh, store)
        edges = store(
            map_groups(
                tiles,
                "tile",
                lambda *args: _link_similar_vectors(*args, lsh),
                "node long, n long, root long",
            )
        )
        degrees = edges.groupBy("node").agg(F.sum("n").alias("n_near"))
        clustered = points.join(degrees, "node", "left").join(
            connected_components(edges, store), "node", "left"
        )

        component = F.coalesce("root", "node", "vec_id")
        result = rows.join(clustered, "point", "left").select(
            "vec_id",
            (
                F.coalesce("n_near", F.lit(0)) + F.coalesce("n_copies", F.lit(1)) - 1
            ).alias("n_links"),
            component.alias("component_id"),
            component.eqNullSafe(F.col("vec_id")).alias("kept"),
        )
        return stored(result)


def _build_tiles(
    points: DataFrame, lsh: CollisionCountingLSH, store: Store
) -> DataFrame:
    """Assign each distinct vector to its cells and replicate it to its tiles within each cell."""
    points = points.withColumn("width", F.size("embedding"))
    n_blocks = F.ceil(F.count("*") / lsh.block_size)
    n_sign_bits = F.when(
        n_blocks > _MAX_UNPARTITIONED_BLOCKS, F.ceil(F.log2(n_blocks))
    ).otherwise(0)
    spaces = store(
        points.groupBy("label", "width").agg(
            F.min("node").alias("space"), n_sign_bits.alias("n_signs")
        )
    )

    with_space = points.join(spaces, ["label", "width"]).select(
        "space", "n_signs", "node", "embedding"
    )
    schema = "space long, n_signs long, node long, division long, code long"
    entries = map_partitions(
        with_space, lambda batches: _partition_into_cells(batches, lsh), schema
    )
    entries = store(
        entries.withColumn("cell", F.xxhash64("space", "division", "code")).drop("code")
    )
    cells = store(
        entries.groupBy("cell")
        .agg(n_blocks.alias("n_blocks"), F.count("*").alias("n"))
        .filter("n > 1")
    )

    members = entries.join(cells, "cell").join(points, "node")
    tiles = replicate_to_tiles(
        members, "cell", F.pmod(F.xxhash64("node"), "n_blocks"), F.col("n_blocks")
    )
    return tiles.select(
        "tile", "side", "division", "n_signs", "node", "n_copies", "embedding"
    )


def _normalize_vectors(embeddings: pa.ListArray) -> np.ndarray:
    vectors = as_matrix(embeddings).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _partition_into_cells(
    batches: Iterator[pa.RecordBatch], lsh: CollisionCountingLSH
) -> Iterator[Columns]:
    for batch in (batch.sort_by("space") for batch in batches):
        for group in (
            batch[rows] for rows in equal_key_slices(as_numpy(batch["space"]))
        ):
            unit_vectors = _normalize_vectors(group["embedding"])
            n_sign_bits = group["n_signs"][0].as_py()
            columns = dict(zip(group.schema.names, group.columns))
            for round_idx in range(lsh.n_divisions(n_sign_bits)):
                cells = lsh.cells(unit_vectors, round_idx, n_sign_bits)
                yield columns | {
                    "division": np.full(len(cells), round_idx),
                    "code": cells,
                }


def _link_similar_vectors(
    batch: pa.RecordBatch, tiles: list[slice], lsh: CollisionCountingLSH
) -> Iterator[Columns]:
    """Yield the tile-local degree and component root of each vector that has a match in the tile."""
    min_collisions = lsh.least_collisions
    for tile in (batch[rows] for rows in tiles):
        unit_vectors = _normalize_vectors(tile["embedding"])
        nodes = as_numpy(tile["node"])
        n_copies = as_numpy(tile["n_copies"])
        left, right, candidates = tile_sides(as_numpy(tile["side"]))
        candidates &= (
            lsh.collisions(unit_vectors[left], unit_vectors[right]) >= min_collisions
        )

        row_mask = candidates.any(axis=1)
        col_mask = candidates.any(axis=0)
        left = left[row_mask]
        right = right[col_mask]
        candidates = candidates[row_mask][:, col_mask]
        src, dst = (
            candidates & (unit_vectors[left] @ unit_vectors[right].T >= lsh.threshold)
        ).nonzero()
        src, dst = left[src], right[dst]
        # Avoid double counting: keep a pair only in the first round in which it shares a cell.
        for prior_round in range(tile["division"][0].as_py()):
            if len(src):
                cells = lsh.cells(unit_vectors, prior_round, tile["n_signs"][0].as_py())
                cells_differ = cells[src] != cells[dst]
                src, dst = src[cells_differ], dst[cells_differ]

        degrees = np.bincount(src, n_copies[dst], len(nodes)) + np.bincount(
            dst, n_copies[src], len(nodes)
        )
        roots = find_component_root_ids(nodes, src, dst)
        has_match = degrees > 0
        yield {
            "node": nodes[has_match],
            "n": degrees[has_match].astype(np.int64),
            "root": roots[has_match],
        }
