"""Weighted source mixing by sampling hash-ordered documents to exact word budgets, using only DataFrame functions."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landloom.llm.expressions import (
    NON_SPACE,
    SPACE,
    wrap_documents,
    unwrap_documents,
    word_count,
)
from landloom.llm.scans import assign_range_blocks, with_prefix_sums
from landloom.llm.tables import broadcast_if_small, deduplicate_by_key, stored

_SOURCE_ORDER = ("unnamed", "source")
_SAMPLING_ORDER = (*_SOURCE_ORDER, "draw", "doc_id")


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling limits for a data mix.

    ``weights`` is either a mapping from source to weight (0 for unlisted sources) or a sequence cycled over the sources
    in code point order, nulls last. The total budget, ``volume`` times the corpus word count, is allocated by weight.
    Each source is capped at ``max_epochs`` times its own word count, and the excess is redistributed by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_epochs: float = 4.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.volume, self.max_epochs) < 0:
            raise ValueError(
                "a recipe needs weights, and none of its numbers may be negative"
            )

    def weight(self, source: Column, rank: Column) -> Column:
        """Return a source's weight, given its zero-based rank among all sources."""
        if not isinstance(self.weights, Mapping):
            return F.get(
                F.lit([float(weight) for weight in self.weights]),
                (rank % len(self.weights)).cast("int"),
            )
        cases = (
            F.when(source.eqNullSafe(name), float(weight))
            for name, weight in self.weights.items()
        )
        return F.coalesce(*cases, F.lit(0.0))

    def draw(self) -> Column:
        """Return a document's deterministic pseudorandom sampling key."""
        return F.xxhash64(
            F.lit(self.seed), "doc_id", F.isnull("source"), "source", "text"
        ).alias("draw")


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how many words to sample from each document ``(doc_id, text, source)``.

    Returns one row per input row: ``doc_id``, ``source``, ``draw`` (sampling key), ``size`` (word count),
    ``source_size``, ``target`` (the source's word budget) and ``taken`` (words sampled, including repeats). Each source
    contributes exactly its target, rounded down: all documents for each full epoch, then documents in sampling key
    order up to the word that exhausts the budget. The same input and seed produce the same mix on any cluster.

    Null text counts as zero words, and a null source is treated as a separate source. Duplicate rows and rows with a
    null id are sampled like any other document. Empty input returns no rows.
    """
    doc_sizes = stored(
        docs.select(
            "doc_id", "source", config.draw(), word_count(F.col("text")).alias("size")
        )
    )
    doc_sizes = doc_sizes.withColumn("unnamed", F.isnull("source"))
    budgets = _allocate_source_budgets(
        doc_sizes.groupBy(*_SOURCE_ORDER).agg(F.sum("size").alias("source_size")),
        config,
    )

    # Use a global prefix sum so a large source can span many blocks, then subtract the preceding sources' words.
    cumulative = with_prefix_sums(
        assign_range_blocks(doc_sizes, _SAMPLING_ORDER),
        _SAMPLING_ORDER,
        words_so_far=F.col("size"),
    )
    size = F.col("size")
    budget = F.floor("target")
    source_size = F.greatest("source_size", F.lit(1))
    offset_in_source = F.col("words_so_far") - size - F.col("words_before")
    n_epochs = F.call_function("div", budget, source_size)
    remainder = budget % source_size
    sampled_words = n_epochs * size + F.least(
        size, F.greatest(remainder - offset_in_source, F.lit(0))
    )
    joined = cumulative.join(budgets, F.col("source").eqNullSafe(F.col("name")))
    return joined.select(
        "doc_id",
        "source",
        "draw",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Sample documents according to :func:`plan_mix`, preserving the input columns.

    A document appears once for each time it is sampled, with its original id. Documents with no words are dropped.
    The document that exhausts a source's budget is truncated after the last word that fits.
    """
    size = F.col("size")
    sampled_words = F.col("taken")
    allocations = stored(
        plan_mix(docs, config).select(
            F.struct("doc_id", "draw").alias("key"), size, sampled_words
        )
    )
    # Duplicate rows each have their own allocation, so keep one row per join key to avoid extra fan-out.
    duplicate_keys = stored(
        allocations.groupBy("key").count().filter(F.col("count") > 1).select("key")
    )
    rows = deduplicate_by_key(
        wrap_documents(docs, F.struct("doc_id", config.draw()).alias("key")),
        duplicate_keys,
    )

    samples = rows.join(
        broadcast_if_small(allocations.filter(sampled_words > 0)), "key"
    )
    samples = samples.withColumn(
        "left", F.explode(F.sequence(sampled_words, F.lit(1), -size))
    )
    words = F.split("doc.text", f"(?<={NON_SPACE})(?={SPACE})")
    truncated_text = F.array_join(F.slice(words, 1, F.col("left").cast("int")), "")
    return unwrap_documents(
        samples,
        F.when(F.col("left") < size, truncated_text).otherwise(F.col("doc.text")),
    )


def _allocate_source_budgets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate word budgets in proportion to source weights, capping each source at its epoch limit (water-filling).

    No single task processes all sources, so this scales to high cardinalities such as one source per website.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    ranked = with_prefix_sums(
        assign_range_blocks(sources, _SOURCE_ORDER),
        _SOURCE_ORDER,
        place=F.lit(1),
        words_so_far=size,
    )
    weighted = stored(
        ranked.select(
            F.col("source").alias("name"),
            size,
            (F.col("words_so_far") - size).alias("words_before"),
            config.weight(F.col("source"), F.col("place") - 1).alias("weight"),
        )
    )
    target = F.least(
        size * float(config.max_epochs), weight * _words_per_weight(weighted, config)
    )
    return weighted.withColumn("target", target).drop("weight")


def _words_per_weight(sources: DataFrame, config: MixConfig) -> float:
    """Compute words per unit of weight, redistributing capped sources' excess until no more sources reach their cap."""
    size = F.col("source_size")
    weight = F.col("weight")
    rate = 0.0
    while True:
        is_capped = (weight > 0) & (size * float(config.max_epochs) <= weight * rate)
        # Sum weights as decimals so that the result does not depend on aggregation order.
        n_words, n_capped_words, uncapped_weight = sources.agg(
            F.sum(size),
            F.sum(F.when(is_capped, size).otherwise(0)),
            F.sum(F.when(~is_capped, weight.cast("decimal(38, 18)"))),
        ).first()
        if not uncapped_weight:
            return rate
        next_rate = (
            n_words * config.volume - n_capped_words * config.max_epochs
        ) / float(uncapped_weight)
        if next_rate <= rate:
            return rate
        rate = next_rate
