"""Distributed suffix array and longest common prefix (LCP) construction, using only DataFrame functions.

The input text is a table of ``(doc_id, pos, symbol)``. Rows with consecutive positions in one document form a
segment, and a suffix extends from its row to the end of its segment.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from landloom.llm.scans import assign_range_blocks, with_previous_row
from landloom.llm.tables import Store

# Sorting by these columns puts suffixes in lexicographic order.
SUFFIX_ORDER = ("ranks", "doc_id", "pos")

# Rank of the empty suffix, which sorts before all others.
_END_SENTINEL = -(1 << 63)


def with_segments(symbols_df: DataFrame) -> DataFrame:
    """Add ``stretch`` (segment ID within the document), ``span`` (segment length) and ``room`` (suffix length)."""
    segmented_df = symbols_df.withColumn(
        "stretch", F.col("pos") - F.row_number().over(_document_window())
    )
    segment_window = Window.partitionBy("doc_id", "stretch")
    suffix_length = F.max("pos").over(segment_window) - F.col("pos") + 1
    return segmented_df.withColumns(
        {"span": F.count("*").over(segment_window), "room": suffix_length}
    )


def build_suffix_array(suffixes_df: DataFrame, store: Store) -> DataFrame:
    """Sort the suffixes from :func:`with_segments` and compute each one's LCP with its predecessor.

    Adds ``ranks`` and ``block`` for scans in :data:`SUFFIX_ORDER`, ``neighbour_id`` (the document ID of the
    preceding suffix) and ``lcp`` (the length of the prefix shared with that suffix).
    """
    prev_symbol = F.when(
        F.col("room") < F.col("span"), F.lag("symbol").over(_document_window())
    )
    ranked_df = _rank_by_doubling(
        suffixes_df.withColumn("symbol_before", prev_symbol), store
    )
    return store(
        _with_common_prefixes(
            assign_range_blocks(ranked_df, SUFFIX_ORDER, store), store
        )
    )


def _document_window() -> WindowSpec:
    return Window.partitionBy("doc_id").orderBy("pos")


def _rank_by_doubling(suffixes_df: DataFrame, store: Store) -> DataFrame:
    """Add ``ranks`` by prefix doubling, where entry k orders the suffixes by their first 2**k symbols.

    Each iteration pairs every rank with the rank ``step`` positions ahead and ranks only the distinct pairs, so even
    a run covering a third of the text is one row in the sort. A segment is finished once the step covers it; its
    shorter rank arrays then correctly sort first. If an iteration would break no ties, no later one would either, so
    the order is final.
    """
    finished_dfs, step = [], 1
    suffixes_df = suffixes_df.withColumn("ranks", F.array("symbol"))
    while True:
        rank = F.element_at("ranks", -1)
        next_rank = F.when(
            F.col("room") > step, F.lead(rank, step).over(_document_window())
        ).otherwise(_END_SENTINEL)
        paired_df = store(suffixes_df.withColumns({"head": rank, "tail": next_rank}))
        active_df = paired_df.filter(F.col("span") > step)
        if (
            active_df.groupBy("head")
            .agg((F.min("tail") < F.max("tail")).alias("parts"))
            .filter("parts")
            .isEmpty()
        ):
            return reduce(DataFrame.unionByName, finished_dfs, paired_df).drop(
                "head", "tail"
            )
        finished_dfs.append(paired_df.filter(F.col("span") <= step))
        rank_pairs_df = (
            active_df.select("head", "tail").distinct().orderBy("head", "tail")
        )
        joined_df = active_df.join(
            rank_pairs_df.withColumn("rank", F.monotonically_increasing_id()),
            ["head", "tail"],
        )
        suffixes_df = joined_df.withColumn(
            "ranks", F.array_append("ranks", F.col("rank"))
        ).drop("rank")
        step *= 2


def _with_common_prefixes(blocks_df: DataFrame, store: Store) -> DataFrame:
    """Add ``lcp``, comparing symbols only at the start of a maximal repeat.

    If two adjacent suffixes are preceded by the same symbol, the suffixes starting at that symbol are also adjacent,
    and their common prefix ends at the same position (the LCP is reducible). End positions are therefore computed
    only for irreducible pairs and forward-filled within each document.
    """
    adjacent_df = store(
        with_previous_row(blocks_df, SUFFIX_ORDER, "room", "symbol_before")
    )
    is_reducible = F.coalesce(
        F.col("symbol_before") == F.col("predecessor.symbol_before"), F.lit(False)
    )
    min_lcp, max_lcp = _prefix_bounds(F.col("predecessor"))
    bounds_df = adjacent_df.withColumns({"least": min_lcp, "most": max_lcp})

    pos, offset = F.col("pos"), F.col("offset")
    unresolved_df = bounds_df.filter(~is_reducible & (F.col("least") < F.col("most")))
    offsets_df = unresolved_df.withColumn(
        "offset", F.explode(F.sequence("least", F.col("most") - 1))
    )
    join_keys = F.array(
        F.struct(F.col("doc_id").alias("at_doc"), (pos + offset).alias("at")),
        F.struct(
            F.col("predecessor.doc_id").alias("at_doc"),
            (F.col("predecessor.pos") + offset).alias("at"),
        ),
    )
    text_df = blocks_df.filter(F.col("span") > 2).select(
        F.col("doc_id").alias("at_doc"), pos.alias("at"), "symbol"
    )
    symbols_df = (
        offsets_df.select("doc_id", pos, offset, F.inline(join_keys))
        .join(text_df, ["at_doc", "at"])
        .repartition("doc_id")
    )
    compared_df = symbols_df.groupBy("doc_id", pos, offset).agg(
        (F.min("symbol") < F.max("symbol")).alias("differs")
    )
    mismatches_df = (
        compared_df.filter("differs")
        .groupBy("doc_id", pos)
        .agg(F.min(offset).alias("mismatch"))
    )

    prefix_end = F.when(~is_reducible, pos + F.coalesce("mismatch", "most"))
    new_cols = {
        "lcp": F.max(prefix_end).over(_document_window()) - pos,
        "neighbour_id": F.col("predecessor.doc_id"),
    }
    lcp_df = bounds_df.join(mismatches_df, ["doc_id", "pos"], "left").withColumns(
        new_cols
    )
    return lcp_df.select(*blocks_df.columns, *new_cols).drop("symbol_before")


def _prefix_bounds(other: Column) -> tuple[Column, Column]:
    """Return inclusive LCP bounds. If the ranks first differ at entry k, then 2**k // 2 <= LCP < 2**k."""
    level = (
        F.array_position(
            F.zip_with("ranks", other["ranks"], lambda a, b: a == b), False
        )
        - 1
    )
    min_length = F.least("room", F.coalesce(other["room"], F.lit(0)))
    width = F.when(level >= 0, F.pow(2, level))
    return F.least(min_length, F.floor(width / 2)).cast("int"), F.least(
        min_length, width - 1
    ).cast("int")
