"""Connected components of an edge table, scaling to large graphs and high-degree nodes."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landloom.batches import as_numpy
from landloom.llm.tables import Store
from landloom.llm.tasks import Columns, map_partitions

EDGE_SCHEMA = "node long, root long"

_MAX_EDGES_IN_MEMORY = 1 << 20


def connected_components(edges: DataFrame, store: Store) -> DataFrame:
    """Given edges ``(node, root)``, return one row per node with ``root`` set to the minimum id in its component.

    The root node itself gets no row. Each iteration merges a node's multiple roots into the smallest one, applies
    pointer jumping to halve long paths, and contracts the edges locally within each partition. Iteration stops when
    there are no roots to merge or paths to shorten. A node's edges are never collected in one task: they only pass
    through partial aggregations and joins of materialized tables, which Spark can split on skewed keys.
    """
    node = F.col("node")
    root = F.col("root")
    min_root = F.col("lowest")
    edges = edges.filter(node != root).select(
        F.greatest(node, root).alias("node"), F.least(node, root).alias("root")
    )
    while True:
        edges = store(edges.distinct())
        nodes = store(
            edges.groupBy("node").agg(
                F.min(root).alias("lowest"), (F.count("*") > 1).alias("forked")
            )
        )
        merge_edges = (
            edges.join(nodes.filter("forked"), "node")
            .filter(root != min_root)
            .select(root, min_root, "forked")
        )
        joined = nodes.union(merge_edges).join(
            nodes.select(node.alias("lowest"), min_root.alias("above")),
            "lowest",
            "left",
        )
        if joined.filter(F.col("forked") | F.isnotnull("above")).isEmpty():
            return edges
        edges = map_partitions(
            joined.select(node, F.coalesce("above", min_root)),
            _contract_edges,
            EDGE_SCHEMA,
        )


def find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum node in each node's component, for an in-memory graph with nodes 0 to ``n_nodes`` - 1."""
    roots = np.arange(n_nodes)
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def find_component_root_ids(
    ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum id in each node's component, for edges given as indices into ``ids``."""
    order = ids.argsort()
    ranks = order.argsort()
    return ids[order[find_component_roots(len(ids), ranks[left], ranks[right])[ranks]]]


def to_star_edges(left: np.ndarray, right: np.ndarray) -> Columns:
    """Return a minimal edge set with the same components, connecting each node to its component's minimum id."""
    ids, indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    roots = ids[
        find_component_roots(len(ids), indices[: len(left)], indices[len(left) :])
    ]
    return {"node": ids[roots != ids], "root": roots[roots != ids]}


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for first_batch in batches:
        buffered = [first_batch]
        n_edges = len(first_batch)
        while (
            n_edges < _MAX_EDGES_IN_MEMORY
            and (batch := next(batches, None)) is not None
        ):
            buffered.append(batch)
            n_edges += len(batch)
        yield to_star_edges(*map(as_numpy, pa.concat_batches(buffered).columns))
