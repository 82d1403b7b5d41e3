"""Connected components across map tiles, with a bounded number of links per task.

Links are edges ``(time_start, a, b)`` whose nodes are tile-local components, each identified by a cell ID. They are
resolved in progressively larger blocks of tiles, so the number of passes grows with the logarithm of the map's
side length rather than with a component's diameter.
"""

import itertools
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landloom.batches import Record, map_records
from landloom.functions.geometry import cell_id_to_col, cell_id_to_row
from landloom.sources.storage import materialize, new_scratch_path
from landloom.sources.tables import write_table

MAX_LINKS_PER_TASK = 500_000

# Factors by which the block side length may grow in one pass.
_GROWTH = (2, 4, 8, 16)
# Blocks this wide exceed the global extent, so the only cross-block links are those crossing the grid's two axes.
_WIDEST_BLOCK = 1 << 24


def find_component_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Map each node from 0 to n - 1 to the smallest node in its component, given links between ``a`` and ``b``."""
    parent = np.arange(n)
    while True:
        a, b = parent[a], parent[b]
        a, b = a[a != b], b[a != b]
        if not len(a):
            return parent
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent


def resolve_links(
    links: DataFrame, side: int, max_links: int = MAX_LINKS_PER_TASK
) -> DataFrame:
    """Map each linked node (``piece``) to the smallest node in its connected component (``root``).

    The links connect blocks that are ``side`` cells wide. Each pass uses the largest block size at which no block
    has more than ``max_links`` links. If no size fits, the remaining links are resolved by joins, which need more
    passes but never collect links into a single task.
    """
    links = materialize(links)
    if links.count() <= max_links:
        return _roots_within(links, ["time_start"])
    next_side = _find_max_block_side(links, side, max_links)
    if next_side is None:
        return _find_roots_by_joins(links)

    block = _block_key("a", next_side)
    in_same_block = block == _block_key("b", next_side)
    intra_block = links.filter(in_same_block)
    cross_block = links.filter(~in_same_block)
    self_loops = cross_block.select(
        "time_start", F.explode(F.array("a", "b")).alias("a")
    ).withColumn("b", F.col("a"))
    local_roots = materialize(
        _roots_within(intra_block.unionByName(self_loops), ["time_start", block])
    )
    global_roots = resolve_links(
        _replace_with_roots(cross_block, local_roots, "a", "b").distinct(),
        next_side,
        max_links,
    )
    return _replace_with_roots(local_roots, global_roots, "root")


def _block_key(piece: str, side: Column | int) -> Column:
    return F.array(
        F.floor(cell_id_to_col(piece) / side), F.floor(cell_id_to_row(piece) / side)
    )


def _find_max_block_side(links: DataFrame, side: int, max_links: int) -> int | None:
    candidates = links.withColumn(
        "side", F.explode(F.lit([side * factor for factor in _GROWTH]))
    )
    endpoint_blocks = F.array_distinct(
        F.array(*(_block_key(endpoint, F.col("side")) for endpoint in ("a", "b")))
    )
    link_counts = (
        candidates.withColumn("block", F.explode(endpoint_blocks))
        .groupBy("side", "time_start", "block")
        .count()
    )
    sides = link_counts.groupBy("side").agg((F.max("count") <= max_links).alias("fits"))
    return (
        sides.filter(F.col("fits") & (F.col("side") <= _WIDEST_BLOCK))
        .agg(F.max("side"))
        .first()[0]
    )


def _replace_with_roots(df: DataFrame, roots: DataFrame, *columns: str) -> DataFrame:
    """Replace the node IDs in ``columns`` with their roots, leaving unmatched IDs unchanged."""
    for name in columns:
        joined = df.join(
            roots.toDF("time_start", name, "replacement"), ["time_start", name], "left"
        )
        df = joined.withColumn(name, F.coalesce("replacement", name)).select(df.columns)
    return df


def _roots_within(links: DataFrame, keys: list[Column | str]) -> DataFrame:
    def find_group_roots(group: Record) -> Iterator[Record]:
        nodes, endpoints = np.unique(
            np.append(group["a"], group["b"]), return_inverse=True
        )
        yield group | {
            "piece": nodes,
            "root": nodes[find_component_roots(len(nodes), *endpoints.reshape(2, -1))],
        }

    groups = links.groupBy(keys).agg(F.collect_list(F.struct("a", "b")).alias("links"))
    schema = "time_start date, piece array<bigint>, root array<bigint>"
    roots = map_records(
        groups.select("time_start", "links.a", "links.b"), find_group_roots, schema
    )
    return roots.select("time_start", F.inline(F.arrays_zip("piece", "root")))


def _find_roots_by_joins(links: DataFrame) -> DataFrame:
    """Run the :func:`find_component_roots` algorithm with DataFrame joins.

    Point each node at its smallest neighbour, apply path compression and repeat until convergence.
    """
    scratch_path = new_scratch_path(links.sparkSession, "links")
    table_ids = itertools.count()

    def write_scratch_table(df: DataFrame) -> DataFrame:
        # A checkpoint would retain Spark's size estimate, which is squared by every self-join.
        return write_table(df, scratch_path, str(next(table_ids)))

    nodes = links.select(
        "time_start", F.explode(F.array("a", "b")).alias("piece")
    ).distinct()
    roots = nodes.withColumn("root", F.col("piece"))
    while not (
        links := write_scratch_table(links.filter(F.col("a") != F.col("b")).distinct())
    ).isEmpty():
        by_max_endpoint = links.groupBy(
            "time_start", F.greatest("a", "b").alias("piece")
        )
        parents = write_scratch_table(
            by_max_endpoint.agg(F.min(F.least("a", "b")).alias("root"))
        )
        while not parents.join(
            parents.toDF("time_start", "root", "above"), ["time_start", "root"], "semi"
        ).isEmpty():
            parents = write_scratch_table(_replace_with_roots(parents, parents, "root"))
        links = _replace_with_roots(links, parents, "a", "b")
        roots = write_scratch_table(_replace_with_roots(roots, parents, "root"))
    return roots
