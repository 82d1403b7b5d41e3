"""Document quality filtering: two fixed thresholds, then outlier detection per language and source."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landloom.batches import columns_ddl
from landloom.llm.probability import chi_squared_quantile
from landloom.llm.robust import RobustEstimator
from landloom.llm.tables import Store, scratch_tables, stored
from landloom.llm.tasks import Columns, map_texts, indices_within_groups
from landloom.llm.words import (
    WHITE_SPACE,
    Words,
    mix64,
    build_translation_table,
    to_utf8_bytes,
    window_hashes,
)

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

# The character class counted by each statistic.
_COUNTED_CHARACTERS = {
    "n_symbols": b"#*$%&|<>",
    "n_digits": string.digits.encode(),
    "n_capitals": string.ascii_uppercase.encode(),
}
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
STATISTICS = (
    "n_words",
    "word_chars",
    *_COUNTED_CHARACTERS,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

# Ratio features as (numerator, denominator, standard deviation floor). They follow the first feature, mean word length.
_RATIO_FEATURES = (
    ("n_symbols", "word_chars", 0.03),
    ("n_digits", "word_chars", 0.08),
    ("n_capitals", "word_chars", 0.05),
    ("n_dup_lines", "n_lines", 0.12),
    ("n_repeat_words", "n_words", 0.12),
)
ESTIMATOR = RobustEstimator(floors=(0.06, *(floor for _, _, floor in _RATIO_FEATURES)))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Replace ``text`` with the :data:`STATISTICS` columns, which are all 0 for null or empty text.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. Blank lines are ignored, and
    ``n_dup_lines`` counts duplicates of an earlier line. ``n_repeat_words`` counts the words covered by an 8-gram that
    occurs more than once in the text.
    """
    return map_texts(docs, _compute_statistics, columns_ddl("long", *STATISTICS))


def evaluate_quality(
    docs: DataFrame,
    tail_prob: float = 1e-4,
    min_group_size: int = 50,
    estimator: RobustEstimator = ESTIMATOR,
) -> DataFrame:
    """Evaluate the quality of documents ``(doc_id, text, lang, source)`` using their full text.

    Returns one row per input row: ``doc_id``, ``lang``, ``source``, the :func:`text_statistics` columns,
    ``base_failed`` (fewer than 20 words, or more than 30% repeated words), ``distance`` and ``kept``.

    A robust estimate is fitted per language and source on all documents that pass the base rules. ``distance`` is the
    Mahalanobis distance from that estimate, or null if the base rules failed. A document is kept if the probability
    of a greater distance under a multivariate normal distribution is at least ``tail_prob``.

    A source with fewer than ``min_group_size`` passing documents falls back to an estimate over all passing documents
    in its language. A large, atypical source can inflate that covariance, so in languages with large sources, the
    inliers from the small sources are pooled for a second estimate and the greater distance is used.

    Null and empty texts fail the base rules. A null language or source is treated as a distinct value. Rows with null
    or duplicate IDs are processed normally. Empty input returns no rows.
    """
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    doc_stats = text_statistics(
        docs.select("doc_id", "lang", "source", "text")
    ).withColumn("base_failed", base_failed)
    keys = {"origin": _hash_key("lang", "source"), "language": _hash_key("lang")}
    doc_features = stored(doc_stats.withColumns({**keys, "features": _features()}))
    passed = doc_features.filter(~F.col("base_failed"))
    distance = F.when(
        ~F.col("base_failed"), F.sqrt(F.abs(estimator.squared_distance()))
    )
    threshold = chi_squared_quantile(1 - tail_prob, len(estimator.floors)) ** 0.5
    with scratch_tables(docs.sparkSession) as store:
        is_small = F.col("count") < min_group_size
        group_key = F.when(is_small, F.col("language")).otherwise(F.col("origin"))
        origins = store(passed.groupBy(*keys).count().withColumn("group", group_key))
        small_origins = origins.filter(is_small)
        large_origins = origins.filter(~is_small)
        by_source = passed.join(large_origins.select("origin", "group"), "origin")
        by_language = passed.join(small_origins, "language", "semi").withColumn(
            "group", F.col("language")
        )
        estimates = _fit_group_estimates(
            origins, by_source.unionByName(by_language), estimator, store
        )
        scored = doc_features.join(estimates, "origin", "left").select(
            *doc_features.columns, distance.alias("distance")
        )

        pooled_origins = small_origins.join(large_origins, "language", "semi").select(
            "origin", "group"
        )
        pooled_estimates = _fit_group_estimates(
            pooled_origins,
            scored.join(pooled_origins, "origin").filter(
                F.col("distance") <= threshold
            ),
            estimator,
            store,
        )

    max_distance = F.greatest("distance", distance).alias("distance")
    scored = scored.join(pooled_estimates, "origin", "left").select(
        *doc_stats.columns, max_distance
    )
    return scored.withColumn(
        "kept", F.coalesce(F.col("distance") <= threshold, F.lit(False))
    )


def _fit_group_estimates(
    origins: DataFrame, docs: DataFrame, estimator: RobustEstimator, store: Store
) -> DataFrame:
    """Fit an estimate per ``group`` of ``docs`` and return the matching estimate for each origin."""
    group_sizes = store(docs.groupBy("group").agg(F.count("*").alias("n_rows")))
    points = docs.join(group_sizes, "group").withColumn(
        "draw", F.xxhash64("doc_id", "features")
    )
    estimates = estimator.fit(
        points.select("group", "n_rows", "draw", "features"), store
    )
    return stored(
        origins.join(estimates, "group").select("origin", "centre", "precision")
    )


def _hash_key(*columns: str) -> Column:
    return F.xxhash64(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}))


def _features() -> Column:
    """Build the feature vector, using log and arcsine square root transforms to stabilize variance."""
    ratios = (
        F.asin(F.sqrt(F.try_divide(numerator, denominator)))
        for numerator, denominator, _ in _RATIO_FEATURES
    )
    return F.array(F.log(F.try_divide("word_chars", "n_words")), *ratios)


def _compute_statistics(column: pa.Array) -> Columns:
    texts = to_utf8_bytes(column)
    words = Words.split(texts, build_translation_table())
    lines_per_text = [
        [line for line in text.split(b"\n") if line and not line.isspace()]
        for text in texts
    ]
    ignored_bytes = bytes(set(range(256)).difference(*_COUNTED_CHARACTERS.values()))
    filtered_texts = [text.translate(None, ignored_bytes) for text in texts]
    return {
        "n_words": words.counts,
        "word_chars": [
            len(text.translate(None, WHITE_SPACE + _CONTINUATION_BYTES))
            for text in texts
        ],
        **{
            name: [
                len(text) - len(text.translate(None, chars)) for text in filtered_texts
            ]
            for name, chars in _COUNTED_CHARACTERS.items()
        },
        "n_lines": [len(lines) for lines in lines_per_text],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_repeated_words(words: Words) -> np.ndarray:
    n_texts = len(words.counts)
    n_windows = np.maximum(words.counts - REPEAT_WINDOW + 1, 0)
    starts = words.bounds[:-1].repeat(n_windows) + indices_within_groups(n_windows)
    # Salt the hashes per text so a single sort finds the duplicate n-grams within every text.
    salts = mix64(np.arange(n_texts, dtype=np.uint64)).repeat(n_windows)
    ngram_hashes = window_hashes(words.hashes(), REPEAT_WINDOW)[starts] + salts
    order = ngram_hashes.argsort()
    duplicate_indices = np.flatnonzero(np.diff(ngram_hashes[order]) == 0)
    repeat_starts = starts[
        np.union1d(order[duplicate_indices], order[duplicate_indices + 1])
    ]
    newly_covered = np.minimum(
        np.diff(repeat_starts, prepend=-REPEAT_WINDOW), REPEAT_WINDOW
    )
    return np.bincount(
        words.bounds.searchsorted(repeat_starts, "right") - 1, newly_covered, n_texts
    ).astype(np.int64)
