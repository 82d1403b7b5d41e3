"""Deduplication of repeated runs of lines with a suffix array, using only DataFrame functions.

Each line is identified by its 64-bit hash. A unique line cannot be part of a repeat, so only the segments between
unique lines are indexed. In their suffix array, all occurrences of a run form a contiguous interval whose
longest-common-prefix (LCP) values are at least the run's length. The suffix that occurs first in the corpus is the
interval's original. The rest are duplicates, and overlapping duplicates merge into the maximal runs that are removed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landloom.llm.expressions import (
    NON_SPACE,
    SPACE,
    bind_once,
    wrap_documents,
    unwrap_documents,
)
from landloom.llm.scans import with_prefix_sums
from landloom.llm.suffix_array import SUFFIX_ORDER, build_suffix_array, with_segments
from landloom.llm.tables import Store, scratch_tables, stored

# A repeat is not considered coincidental if the line has this many words or its duplicates total this many characters.
DISTINCTIVE_WORDS = 5
BOILERPLATE_CHARS = 200


def deduplicate_lines(
    docs: DataFrame, min_lines: int = 2, min_chars: int = 200
) -> DataFrame:
    """Remove long runs of lines that also occur earlier in the corpus from documents ``(doc_id, text)``.

    A run of consecutive lines is long if it has at least ``min_lines`` lines or ``min_chars`` characters, or contains
    a line unlikely to repeat by chance: one with at least five words, or whose duplicates across the corpus total at
    least 200 characters. A one-line footer is therefore removed, and an isolated duplicate line is kept only if it is
    both short and rare.

    Occurrences are ordered by document id, then line position, so the first occurrence of every line is kept. Lines
    must match exactly. Blank lines neither count towards nor break a run, and are removed along with the preceding
    line.

    Returns one row per input row: ``doc_id``, the remaining ``text``, ``n_removed`` (non-blank lines removed) and
    ``longest_repeat`` (the line count of its longest long run that also occurs elsewhere, or 0).

    Rows with null or empty text or a null id are unchanged. Duplicate rows count once and get the same result. If an
    id has several distinct texts, only one is processed and the rest are unchanged. Empty input returns no rows.
    """
    rows = _with_deleted_lines(docs.select("doc_id", "text"), min_lines, min_chars)
    return rows.select(
        "doc.doc_id",
        _remaining_text().alias("text"),
        F.size("deleted").cast("long").alias("n_removed"),
        F.coalesce("longest_repeat", F.lit(0)).cast("long").alias("longest_repeat"),
    )


def drop_repeated_lines(
    docs: DataFrame, min_lines: int = 2, min_chars: int = 200
) -> DataFrame:
    """Apply :func:`deduplicate_lines`, preserving the input columns and dropping documents that lose every line."""
    rows = _with_deleted_lines(docs, min_lines, min_chars)
    return unwrap_documents(
        rows.filter(~F.size("deleted").eqNullSafe(F.col("n_lines"))), _remaining_text()
    )


def _has_word(line: Column) -> Column:
    return line.rlike(NON_SPACE)


def _hash_line(line: Column) -> Column:
    is_distinctive = line.rlike(
        f"^{SPACE}*+(?:{NON_SPACE}++{SPACE}++){{{DISTINCTIVE_WORDS - 1}}}{NON_SPACE}"
    )
    return F.struct(
        F.xxhash64(line).alias("symbol"),
        F.length(line).alias("chars"),
        is_distinctive.alias("distinctive"),
    )


def _with_deleted_lines(docs: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    """Return wrapped documents with a ``deleted`` array of line indices to remove, counting non-blank lines only."""
    if min_lines < 1:
        raise ValueError("a run has one line or more")
    fingerprint = F.xxhash64("text").alias("fingerprint")
    lines = F.transform(F.filter(F.split("text", "\n"), _has_word), _hash_line)
    with scratch_tables(docs.sparkSession) as store:
        texts = docs.select("doc_id", "text").dropna()
        hashed = texts.select(
            "doc_id", F.struct(fingerprint, lines.alias("lines")).alias("hashed")
        )
        sequences = hashed.groupBy("doc_id").agg(
            F.array_min(F.collect_set("hashed")).alias("hashed")
        )
        sequences = store(
            sequences.select("doc_id", "hashed.*").withColumn(
                "n_lines", F.size("lines")
            )
        )
        symbols = sequences.select("doc_id", F.posexplode("lines")).select(
            "doc_id", "pos", "col.*"
        )

        suffixes = build_suffix_array(
            _repeated_segment_suffixes(symbols, min_lines, min_chars, store), store
        )
        deletions = _find_duplicate_runs(suffixes, min_lines, store)
        deletions = stored(deletions.join(sequences.drop("lines"), "doc_id"))
    rows = wrap_documents(docs, "doc_id", fingerprint).join(
        deletions.hint("shuffle_hash"), ["doc_id", "fingerprint"], "left"
    )
    return rows.withColumn("deleted", F.coalesce("deleted", F.array()))


def _repeated_segment_suffixes(
    symbols: DataFrame, min_lines: int, min_chars: int, store: Store
) -> DataFrame:
    """Return the suffixes of long segments of repeated lines, each with its minimum run length in ``needs``."""
    repeated = store(symbols.groupBy("symbol").count().filter(F.col("count") > 1))
    is_significant = F.col("distinctive") | (
        F.col("chars") * (F.col("count") - 1) >= BOILERPLATE_CHARS
    )
    # Weight distinctive and boilerplate lines as min_chars so that each qualifies as a long run on its own.
    weight = F.when(is_significant, min_chars).otherwise(F.col("chars")).alias("chars")
    suffixes = with_segments(
        symbols.join(repeated, "symbol").select("symbol", "doc_id", "pos", weight)
    )
    segment_window = Window.partitionBy("doc_id", "stretch")
    is_long = (F.col("span") >= min_lines) | (
        F.sum("chars").over(segment_window) >= min_chars
    )
    run_chars = (
        F.sum("chars").over(segment_window.orderBy("pos").rowsBetween(0, offset))
        for offset in range(min_lines - 1)
    )
    min_run_length = sum(
        ((chars < min_chars).cast("int") for chars in run_chars), F.lit(1)
    )
    return (
        suffixes.withColumns({"needs": min_run_length, "long": is_long})
        .filter("long")
        .drop("long", "chars", "stretch")
    )


def _find_duplicate_runs(
    suffixes: DataFrame, min_lines: int, store: Store
) -> DataFrame:
    """Return ``(doc_id, deleted, longest_repeat)`` for documents that contain a long repeated run.

    Longer runs are covered by their sub-runs of ``min_lines`` lines, so LCP intervals up to that depth are sufficient.
    """
    depths = range(1, min_lines + 1)
    lcp = F.col("lcp")
    pos = F.col("pos")
    boundaries = {f"interval_{depth}": (lcp < depth).cast("long") for depth in depths}
    intervals = F.array(
        *(
            F.struct(F.lit(d).alias("depth"), F.col(f"interval_{d}").alias("interval"))
            for d in depths
        )
    )
    members = with_prefix_sums(suffixes, SUFFIX_ORDER, **boundaries).select(
        "*", F.inline(intervals)
    )
    members = members.filter(F.col("depth").between(F.col("needs"), F.col("room")))
    members = store(members.select("depth", "interval", "doc_id", pos))

    location = F.struct("doc_id", pos)
    interval_stats = members.groupBy("depth", "interval").agg(
        F.min(location).alias("original"), F.count("*").alias("n")
    )
    originals = store(interval_stats.filter("n > 1"))
    duplicates = members.join(originals, ["depth", "interval"]).filter(
        location != F.col("original")
    )
    deleted = duplicates.select(
        "doc_id", F.explode(F.sequence(pos, pos + F.col("depth") - 1)).alias("line")
    )

    pair_doc_ids = F.explode(F.array("doc_id", "neighbour_id")).alias("doc_id")
    repeats = suffixes.filter(lcp >= F.col("needs")).select(pair_doc_ids, lcp)
    by_document = deleted.unionByName(repeats, allowMissingColumns=True).groupBy(
        "doc_id"
    )
    return by_document.agg(
        F.collect_set("line").alias("deleted"), F.max(lcp).alias("longest_repeat")
    )


def _remaining_text() -> Column:
    def remove_deleted_lines(lines: Column) -> Column:
        indices = F.sequence(F.lit(0), F.size(lines) - 1)
        starts = F.array_append(
            F.filter(indices, lambda i: _has_word(lines[i])), F.size(lines)
        )
        deleted_indices = bind_once(
            starts,
            lambda bounds: F.flatten(
                F.transform(
                    "deleted", lambda n: F.sequence(bounds[n], bounds[n + 1] - 1)
                )
            ),
        )
        return F.array_join(
            F.transform(F.array_except(indices, deleted_indices), lambda i: lines[i]),
            "\n",
        )

    text = F.col("doc.text")
    return F.when(
        F.size("deleted") > 0, bind_once(F.split(text, "\n"), remove_deleted_lines)
    ).otherwise(text)
