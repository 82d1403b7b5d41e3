"""Near-duplicate document detection using min-max hashing.

Each permutation of a document's shingles yields two signature values: its minimum and its maximum. Each value matches
between two documents with probability equal to their Jaccard similarity, and the two are negatively correlated, so
a signature needs half the hash evaluations of standard MinHash and has slightly lower variance. Documents that match
on an entire band share an LSH bucket, and every candidate pair is verified against the full shingle sets.

Buckets are never expanded into all pairs. Identical sets are first deduplicated to one representative. Each document
is then compared with one bucket leader, which connects almost all of a duplicate cluster in linear time. Only buckets
that still span several components are searched exhaustively, tile by tile, so no edge between components is missed.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landloom.batches import as_numpy
from landloom.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    find_component_root_ids,
)
from landloom.llm.expressions import wrap_documents
from landloom.llm.probability import binomial_quantile
from landloom.llm.tables import (
    Store,
    broadcast_if_small,
    deduplicate_by_key,
    scratch_tables,
    stored,
)
from landloom.llm.tasks import (
    Columns,
    map_groups,
    map_texts,
    indices_within_groups,
    equal_key_slices,
    text_slices,
)
from landloom.llm.tiles import replicate_to_tiles, tile_sides
from landloom.llm.words import (
    Words,
    mix64,
    build_translation_table,
    to_utf8_bytes,
    window_hashes,
)

# False negative rate of the signature prefilter for a pair at the threshold.
_SIGNATURE_MISS = 1e-6
# Memory limits for one exact set comparison: shingles per side, and entries in the incidence matrix.
_SHINGLES_IN_MEMORY = 1 << 19
_MATRIX_ENTRIES = 1 << 22


@dataclass(frozen=True)
class MinMaxHashing:
    """Similarity threshold and LSH parameters for finding near-duplicate documents.

    With the default bands, the probability that a pair shares no bucket is 6e-5 at similarity 0.8 and 3e-7 at 0.85.
    ``block_size`` is the number of documents on each side of a tile.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_permutations: int = 96
    band_size: int = 6
    block_size: int = 256
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or self.n_permutations % self.band_size
        ):
            raise ValueError(
                "need shingles of a word or more, a threshold in (0, 1] and whole bands of permutations"
            )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each text."""
        words = Words.split(
            to_utf8_bytes(texts), build_translation_table(lower_case=True)
        )
        padding = self.shingle_words - 1
        windows = window_hashes(
            np.insert(words.hashes(), words.bounds[1:].repeat(padding), 0),
            self.shingle_words,
        )
        starts = words.bounds[:-1] + padding * np.arange(len(texts))
        ends = starts + np.maximum(words.counts - padding, words.counts > 0)
        return [
            _distinct(windows[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        ]

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one signature per set: a byte for each permutation's minimum, followed by a byte for each maximum.

        This layout puts a permutation's two values in different bands, where their negative correlation helps recall.
        """
        sizes = np.array([len(shingles) for shingles in sets])
        starts = (sizes.cumsum() - sizes)[sizes > 0]
        # Multiplying by an odd number permutes the odd 32-bit integers.
        values = (np.concatenate(sets) >> 32).astype(np.uint32) | 1
        factors = (
            np.random.default_rng(self.seed).integers(
                1 << 32, size=self.n_permutations, dtype=np.uint32
            )
            | 1
        )
        extrema = np.empty((2 * len(factors), len(starts)), np.uint32)
        permuted = np.empty_like(values)
        for factor, minima, maxima in zip(factors, extrema, extrema[len(factors) :]):
            np.multiply(values, factor, out=permuted)
            np.minimum.reduceat(permuted, starts, out=minima)
            np.maximum.reduceat(permuted, starts, out=maxima)
        signatures = np.zeros((len(sets), len(extrema)), np.uint8)
        signatures[sizes > 0] = mix64(extrema.astype(np.uint64)).T.astype(np.uint8)
        return signatures


def cluster_near_duplicates(
    docs: DataFrame, lsh: MinMaxHashing = MinMaxHashing()
) -> DataFrame:
    """Cluster documents ``(doc_id, text)`` connected by a Jaccard similarity at or above the threshold.

    Returns one row per id: ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in its cluster),
    ``kept`` (whether it has that id) and ``n_rows`` (the number of input rows with this ``doc_id``).

    Shingles are built from the full text with ASCII letters lowercased. A text shorter than one shingle uses its whole
    word sequence as its only shingle. Null or blank text has no shingles and never matches. Rows that share an id are
    treated as one document, which can match on any of their texts and reports their maximum ``n_shingles``. Rows with
    a null id never match and are kept. Empty input returns no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    schema = "n_shingles long, digest binary, signature binary"
    with scratch_tables(docs.sparkSession) as store:
        signatures = store(
            map_texts(texts, lambda chunk: _compute_signatures(chunk, lsh), schema)
        )
        comparable = signatures.filter(
            F.isnotnull("doc_id") & (F.col("n_shingles") > 0)
        )
        by_set = comparable.groupBy("digest", "n_shingles", "signature")
        distinct_sets = store(
            by_set.agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n_copies"))
        )
        representatives = distinct_sets.filter(F.col("n_copies") > 1).select(
            "digest", F.col("doc_id").alias("root")
        )
        exact_edges = comparable.join(representatives, "digest").select(
            F.col("doc_id").alias("node"), "root"
        )

        members = _find_candidate_buckets(distinct_sets, lsh, store)
        candidates = broadcast_if_small(members.select("doc_id").distinct())
        texts = store(texts.join(candidates, "doc_id", "semi"))
        leader_components = connected_components(
            _verify_candidates(_leader_pairs(members), texts, lsh), store
        )
        remaining_edges = _verify_candidates(
            _unresolved_candidate_groups(
                members, leader_components, distinct_sets, lsh, store
            ),
            texts,
            lsh,
        )
        clusters = connected_components(
            leader_components.union(remaining_edges).union(exact_edges), store
        )

        doc_stats = signatures.groupBy("doc_id").agg(
            F.max("n_shingles").alias("n_shingles"), F.count("*").alias("n_rows")
        )
        joined = doc_stats.join(clusters, F.col("doc_id") == F.col("node"), "left")
        component = F.coalesce("root", "doc_id").alias("component_id")
        is_representative = F.isnull("root").alias("kept")
        return stored(
            joined.select(
                "doc_id", "n_shingles", component, is_representative, "n_rows"
            )
        )


def drop_near_duplicates(
    docs: DataFrame, lsh: MinMaxHashing = MinMaxHashing()
) -> DataFrame:
    """Keep one row per :func:`cluster_near_duplicates` cluster and all null-id rows, preserving the input columns."""
    clusters = cluster_near_duplicates(docs, lsh)
    dropped_ids, duplicate_ids = (
        clusters.filter(condition).select("doc_id")
        for condition in ("NOT kept", "n_rows > 1")
    )
    rows = wrap_documents(docs, "doc_id").join(
        broadcast_if_small(dropped_ids), "doc_id", "anti"
    )
    return deduplicate_by_key(rows, duplicate_ids).select("doc.*")


def _distinct(values: np.ndarray) -> np.ndarray:
    values.sort()
    is_new = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_new[1:])
    return values[is_new]


def _compute_signatures(texts: pa.Array, lsh: MinMaxHashing) -> Columns:
    sets = lsh.shingle_sets(texts)
    return {
        "n_shingles": [len(shingles) for shingles in sets],
        "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
        "signature": [signature.tobytes() for signature in lsh.signatures(sets)],
    }


def _find_candidate_buckets(
    signatures: DataFrame, lsh: MinMaxHashing, store: Store
) -> DataFrame:
    """Return ``(bucket, doc_id, leader)`` for buckets with multiple documents; ``leader`` is the minimum id."""
    starts = range(1, 2 * lsh.n_permutations + 1, lsh.band_size)
    bands = [
        F.xxhash64(F.lit(start), F.substring("signature", start, lsh.band_size))
        for start in starts
    ]
    entries = signatures.select(F.explode(F.array(*bands)).alias("bucket"), "doc_id")
    buckets = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")
    )
    # Materialize first: Spark only splits a skewed join if neither side comes directly from an aggregation.
    candidate_buckets = store(
        buckets.filter(F.col("leader") < F.col("last")).drop("last")
    )
    return store(entries.join(candidate_buckets, "bucket"))


def _leader_pairs(members: DataFrame) -> DataFrame:
    """Pair each document with its most frequent bucket leader, as a two-document candidate group."""
    leader_counts = (
        members.filter(F.col("doc_id") != F.col("leader"))
        .groupBy("doc_id", "leader")
        .count()
    )
    top_leaders = leader_counts.groupBy("doc_id").agg(
        F.min_by("leader", F.struct(-F.col("count"), "leader")).alias("leader")
    )
    return top_leaders.select(
        F.col("doc_id").alias("group"),
        F.explode(F.array("doc_id", "leader")).alias("doc_id"),
    )


def _unresolved_candidate_groups(
    members: DataFrame,
    components: DataFrame,
    signatures: DataFrame,
    lsh: MinMaxHashing,
    store: Store,
) -> DataFrame:
    """Build size-bounded groups covering every candidate pair that shares a bucket but not yet a component.

    A bucket's first blocks hold the documents outside its largest component and are compared with all blocks. Blocks
    of the largest component do not need to be compared with each other.
    """
    assignments = members.join(components, F.col("doc_id") == F.col("node"), "left")
    assignments = assignments.select(
        "bucket", "doc_id", F.coalesce("root", "doc_id").alias("component")
    )
    component_sizes = assignments.groupBy("bucket", "component").count()
    buckets = component_sizes.groupBy("bucket").agg(
        F.max(F.struct("count", "component"))["component"].alias("largest"),
        F.ceil(F.max("count") / lsh.block_size).alias("n_inner"),
        F.ceil((F.sum("count") - F.max("count")) / lsh.block_size).alias("n_outer"),
    )
    unresolved = assignments.join(store(buckets.filter(F.col("n_outer") > 0)), "bucket")
    unresolved = unresolved.join(
        signatures.select("doc_id", "n_shingles", "signature"), "doc_id"
    )

    in_largest = F.col("component") == F.col("largest")
    doc_hash = F.xxhash64("doc_id")
    n_outer = F.col("n_outer")
    block = F.when(in_largest, n_outer + F.pmod(doc_hash, "n_inner")).otherwise(
        F.pmod(doc_hash, n_outer)
    )
    tiles = replicate_to_tiles(
        unresolved,
        "bucket",
        block,
        n_outer + F.when(in_largest, 0).otherwise(F.col("n_inner")),
    )
    tiles = tiles.select(
        "tile", "side", "doc_id", "component", "n_shingles", "signature"
    )
    groups = map_groups(
        tiles,
        "tile",
        lambda *args: _filter_candidate_groups(*args, lsh),
        "group long, doc_id long",
    )
    return groups.distinct()


def _filter_candidate_groups(
    batch: pa.RecordBatch, tiles: list[slice], lsh: MinMaxHashing
) -> Iterator[Columns]:
    sides, ids, components, sizes = (
        as_numpy(batch[name]) for name in ("side", "doc_id", "component", "n_shingles")
    )
    signatures = np.frombuffer(
        b"".join(batch["signature"].to_pylist()), np.uint8
    ).reshape(len(batch), -1)
    min_matches = binomial_quantile(signatures.shape[1], lsh.threshold, _SIGNATURE_MISS)
    for tile in tiles:
        left, right, candidates = tile_sides(sides[tile])
        left = left + tile.start
        right = right + tile.start
        candidates &= components[left, None] != components[right]
        candidates &= (signatures[left, None] == signatures[right]).sum(
            axis=2, dtype=np.int16
        ) >= min_matches
        if not candidates.any():
            continue
        candidate_rows = np.union1d(
            left[candidates.any(axis=1)], right[candidates.any(axis=0)]
        )
        chunks = [
            ids[candidate_rows[rows]]
            for rows in equal_key_slices(
                sizes[candidate_rows].cumsum() // _SHINGLES_IN_MEMORY
            )
        ]
        for group_chunks in itertools.combinations(chunks, min(len(chunks), 2)):
            group = np.sort(np.concatenate(group_chunks))
            yield {
                "group": np.full(len(group), xxhash.xxh3_64_intdigest(group) >> 1),
                "doc_id": group,
            }


def _verify_candidates(
    groups: DataFrame, texts: DataFrame, lsh: MinMaxHashing
) -> DataFrame:
    """Compute exact Jaccard similarity within groups ``(group, doc_id)`` and return edges spanning the matches."""
    # Use integer arithmetic so that a pair exactly at the threshold matches.
    numerator, denominator = (
        Fraction(lsh.threshold).limit_denominator(1_000_000).as_integer_ratio()
    )

    def find_edges(batch: pa.RecordBatch, slices: list[slice]) -> Iterator[Columns]:
        all_ids = as_numpy(batch["doc_id"])
        all_sets = itertools.chain.from_iterable(
            lsh.shingle_sets(chunk["text"]) for chunk in text_slices(batch)
        )
        for ids in (all_ids[rows] for rows in slices):
            sets = list(itertools.islice(all_sets, len(ids)))
            sizes = np.array([len(shingles) for shingles in sets])
            overlap = _intersection_sizes(np.concatenate(sets), sizes)
            is_similar = (
                denominator * overlap >= numerator * (sizes[:, None] + sizes - overlap)
            ) & (overlap > 0)
            roots = find_component_root_ids(ids, *is_similar.nonzero())
            yield {"node": ids[roots != ids], "root": roots[roots != ids]}

    return map_groups(groups.join(texts, "doc_id"), "group", find_edges, EDGE_SCHEMA)


def _intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute intersection sizes between different sets from the incidence matrix of shingles in multiple sets."""
    order = np.argsort(shingles, kind="stable")
    sorted_shingles = shingles[order]
    set_indices = np.repeat(np.arange(len(sizes)), sizes)[order]
    boundaries = np.flatnonzero(
        np.concatenate([[True], sorted_shingles[1:] != sorted_shingles[:-1], [True]])
    )
    counts = boundaries[1:] - boundaries[:-1]
    starts = boundaries[:-1][counts > 1]
    counts = counts[counts > 1]
    overlap = np.zeros((len(sizes), len(sizes)), np.int64)
    chunk_size = _MATRIX_ENTRIES // len(sizes)
    for columns in (
        slice(start, start + chunk_size) for start in range(0, len(starts), chunk_size)
    ):
        n_sets = counts[columns]
        incidence = np.zeros((len(sizes), len(n_sets)), np.float32)
        entries = starts[columns].repeat(n_sets) + indices_within_groups(n_sets)
        incidence[set_indices[entries], np.arange(len(n_sets)).repeat(n_sets)] = 1
        overlap += (incidence @ incidence.T).astype(np.int64)
    return overlap
