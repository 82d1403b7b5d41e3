"""Secret detection with regex patterns and statistical randomness tests, using only DataFrame functions.

Keys and tokens are sampled uniformly from an alphabet; words, names and paths are not. Each long token is assigned
the narrowest encoding that could have produced it and is tested against a uniform distribution over that alphabet.
The Benjamini-Hochberg procedure then filters out non-random tokens across the whole corpus, stratified by encoding
and length bucket. The remaining tokens are reported.
"""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landloom.llm.expressions import bind_once, cumulative_sums
from landloom.llm.tables import stored

# Span kinds, in tie-break order for spans with the same start offset.
SECRET_KINDS = ("assign", "access", "hex", "random")

# Patterns for credential assignments, cloud access keys and long hexadecimal strings.
_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_LENGTH = 6
_ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{16,}"
_HEX_PATTERN = r"[0-9a-f]{24,}"

# Alphabet of each encoding, narrowest first.
_ALPHABETS = {
    "hex": string.digits + "abcdef",
    "upper_hex": string.digits + "ABCDEF",
    "base32": string.ascii_uppercase + "234567",
    "base62": string.digits + string.ascii_uppercase + string.ascii_lowercase,
    "base64": string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/",
    "base64url": string.ascii_uppercase + string.ascii_lowercase + string.digits + "-_",
}
_CHARACTER_CLASSES = ("[0-9]", "[A-Z]", "[a-z]", "[^0-9A-Za-z]")

# P-values are binned on a log scale so that their histogram has a fixed size.
_STEPS_PER_DECADE = 16
_MIN_P_VALUE = 1e-20


def scan_secrets(
    docs: DataFrame, min_length: int = 20, fdr_level: float = 0.01
) -> DataFrame:
    """Scan the full text of documents ``(doc_id, text)`` for secrets.

    Returns one row per input row with ``doc_id`` and ``spans``, an array of ``(kind, start, end)`` sorted by start
    and then by :data:`SECRET_KINDS`. Offsets are zero-based code point positions, and the end is exclusive. The first
    three kinds are the leftmost non-overlapping matches of their patterns. ``random`` marks tokens of at least
    ``min_length`` characters that pass the randomness tests, whether or not they also match a pattern.

    ``fdr_level`` is the target false discovery rate for the shortest length bucket: an approximate upper bound on
    the expected fraction of filtered-out tokens that are truly random. The tests have more power on longer tokens, so
    the rate is divided by four each time the length doubles. Secret values are never copied into the result or an
    intermediate table.

    Null or empty text has no spans. IDs are passed through unchanged, and empty input returns no rows.
    """
    if min_length < 8 or not 0 < fdr_level < 1:
        raise ValueError(
            "tokens need 8 characters or more to be tested, at a rate between 0 and 1"
        )
    text = F.coalesce("text", F.lit(""))
    assignments = F.filter(
        _find_matches(text, _ASSIGNMENT_PATTERN),
        lambda match: F.length(F.regexp_extract(match["token"], _ASSIGNMENT_PATTERN, 2))
        >= _MIN_ASSIGNED_LENGTH,
    )
    pattern_spans = map(
        _to_spans,
        SECRET_KINDS,
        (
            assignments,
            _find_matches(text, _ACCESS_KEY_PATTERN),
            _find_matches(text, _HEX_PATTERN),
        ),
    )
    scored_tokens = F.transform(
        _find_matches(text, _long_run_pattern("[A-Za-z0-9+/_-]", min_length)),
        lambda m: _score_token(m, min_length),
    )
    candidates_df = stored(
        docs.select(
            "doc_id",
            F.concat(*pattern_spans).alias("spans"),
            scored_tokens.alias("tokens"),
        )
    )

    cutoffs = _compute_cutoffs(candidates_df.select(F.inline("tokens")), fdr_level)
    random_tokens = F.filter(
        "tokens",
        lambda token: token["evidence"] < F.try_element_at(cutoffs, token["stratum"]),
    )
    sorted_spans = F.sort_array(F.concat("spans", _to_spans("random", random_tokens)))
    spans = F.transform(
        sorted_spans,
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    return candidates_df.select("doc_id", spans.alias("spans"))


def infer_encoding(token: Column) -> Column:
    """Return the narrowest encoding that covers the token, or null if none does or the token is all digits."""
    candidates = (
        F.when(F.translate(token, alphabet, "") == "", name)
        for name, alphabet in _ALPHABETS.items()
    )
    return F.when(token.rlike("[^0-9]"), F.coalesce(*candidates))


def randomness_p_value(token: Column, alphabet: Column) -> Column:
    """Test the token against uniform sampling from the alphabet and return the Bonferroni-corrected minimum p-value."""

    def combine_p_values(symbols: Column) -> Column:
        p_values = [
            _symbol_uniformity_p_value(token, alphabet),
            _class_uniformity_p_value(token, alphabet),
            _runs_test_p_value(symbols, F.length(alphabet)),
            _serial_correlation_p_value(symbols, F.length(alphabet)),
        ]
        return F.least(F.lit(1.0), F.least(*p_values) * len(p_values))

    return bind_once(
        F.transform(F.split(token, ""), lambda char: F.position(char, alphabet) - 1),
        combine_p_values,
    )


def _long_run_pattern(char_class: str, min_length: int) -> str:
    """Build a regex for maximal runs of a character class. The lookbehind avoids retries inside a too-short run."""
    return f"(?<!{char_class}){char_class}{{{min_length},}}"


def _find_matches(text: Column, pattern: str) -> Column:
    """Return regex matches as ``(token, start, end)``, deriving offsets from the match and gap lengths."""

    def build_match(token: Column, end: Column) -> Column:
        return F.struct(
            token.alias("token"),
            (end - F.length(token)).alias("start"),
            end.alias("end"),
        )

    def add_offsets(tokens: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(tokens))
        ends = cumulative_sums(
            F.zip_with(gaps, tokens, lambda gap, token: F.length(gap) + F.length(token))
        )
        return F.when(
            F.size(tokens) > 0, F.zip_with(tokens, ends, build_match)
        ).otherwise(F.array())

    return bind_once(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)


def _to_spans(kind: str, matches: Column) -> Column:
    kind_cols = F.lit(SECRET_KINDS.index(kind)).alias("rank"), F.lit(kind).alias("kind")
    return F.transform(
        matches,
        lambda m: F.struct(
            m["start"].alias("start"), *kind_cols, m["end"].alias("end")
        ),
    )


def _score_token(match: Column, min_length: int) -> Column:
    """Return a token's offsets, stratum and ``evidence`` against randomness (its binned negative log p-value)."""
    token = match["token"]
    alphabets = F.map_from_arrays(
        F.lit(list(_ALPHABETS)), F.lit(list(_ALPHABETS.values()))
    )

    def build_score(encoding: Column) -> Column:
        p_value = bind_once(
            F.try_element_at(alphabets, encoding),
            lambda alphabet: randomness_p_value(token, alphabet),
        )
        evidence = F.floor(
            -F.log10(F.greatest(p_value, F.lit(_MIN_P_VALUE))) * _STEPS_PER_DECADE
        )
        length_bucket = F.floor(F.log2(F.length(token) / min_length))
        return F.struct(
            match["start"].alias("start"),
            match["end"].alias("end"),
            F.concat_ws("/", encoding, length_bucket).alias("stratum"),
            length_bucket.alias("doublings"),
            F.when(encoding.isNotNull(), evidence).alias("evidence"),
        )

    return bind_once(infer_encoding(token), build_score)


def _compute_cutoffs(tokens_df: DataFrame, fdr_level: float) -> Column:
    """Return a map from each stratum to the minimum evidence at which its tokens are considered non-random.

    Lengths are 32-bit integers, so at most 31 strata per encoding are collected to the driver.
    """
    counts_df = (
        tokens_df.filter(F.isnotnull("evidence"))
        .groupBy("stratum", "doublings", "evidence")
        .count()
    )
    window = Window.partitionBy("stratum")
    tail_fraction = F.sum("count").over(window.orderBy(F.desc("evidence"))) / F.sum(
        "count"
    ).over(window)
    alpha = fdr_level / F.pow(4, "doublings")
    is_significant = (
        F.pow(10, -F.col("evidence") / _STEPS_PER_DECADE) <= alpha * tail_fraction
    )
    cutoff = F.coalesce(
        F.min(F.when(F.col("passes"), F.col("evidence"))), F.max("evidence") + 1
    )
    cutoffs = dict(
        counts_df.withColumn("passes", is_significant)
        .groupBy("stratum")
        .agg(cutoff)
        .collect()
    )
    strata = F.lit(list(cutoffs)).cast("array<string>")
    evidence = F.lit(list(cutoffs.values())).cast("array<long>")
    return F.map_from_arrays(strata, evidence)


def _symbol_uniformity_p_value(token: Column, alphabet: Column) -> Column:
    """Return the chi-squared p-value for all symbols of the alphabet being equally frequent."""
    n = F.octet_length(token)
    k = F.octet_length(alphabet)
    squares = F.transform(
        F.split(alphabet, ""),
        lambda symbol: (n - F.octet_length(F.replace(token, symbol))) ** 2,
    )
    return _chi_squared_tail(_array_sum(squares) * k / n - n, k - 1)


def _class_uniformity_p_value(token: Column, alphabet: Column) -> Column:
    """Return the chi-squared p-value for digit, uppercase, lowercase and other counts. Pooling suits short tokens."""

    def compute_term(pattern: Column) -> Column:
        expected = (
            F.regexp_count(alphabet, pattern) / F.length(alphabet) * F.length(token)
        )
        return F.try_divide((F.regexp_count(token, pattern) - expected) ** 2, expected)

    terms = F.array_compact(
        F.array(*(compute_term(F.lit(pattern)) for pattern in _CHARACTER_CLASSES))
    )
    return bind_once(
        terms,
        lambda valid_terms: _chi_squared_tail(
            _array_sum(valid_terms), F.size(valid_terms) - 1
        ),
    )


def _runs_test_p_value(symbols: Column, k: Column) -> Column:
    """Return the runs test p-value. A random token switches alphabet halves with probability 0.5 at each step."""
    changes = _sum_adjacent_pairs(
        symbols, lambda a, b: ((a < k / 2) != (b < k / 2)).cast("double") - 0.5
    )
    return 2 * _normal_tail(F.abs(changes) / F.sqrt((F.size(symbols) - 1) / 4))


def _serial_correlation_p_value(symbols: Column, k: Column) -> Column:
    """Return the p-value of a lag-1 serial correlation test on the symbols' alphabet indices."""
    mean, variance = (k - 1) / 2, (k * k - 1) / 12
    products = _sum_adjacent_pairs(symbols, lambda a, b: (a - mean) * (b - mean))
    return 2 * _normal_tail(F.abs(products) / variance / F.sqrt(F.size(symbols) - 1))


def _sum_adjacent_pairs(
    symbols: Column, pair_fn: Callable[[Column, Column], Column]
) -> Column:
    n_pairs = F.size(symbols) - 1
    return _array_sum(
        F.zip_with(F.slice(symbols, 1, n_pairs), F.slice(symbols, 2, n_pairs), pair_fn)
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _chi_squared_tail(statistic: Column, dof: Column) -> Column:
    """Approximate the chi-squared upper-tail probability with the Wilson-Hilferty cube-root transformation."""
    variance = 2 / (9 * dof)
    return _normal_tail((F.cbrt(statistic / dof) - 1 + variance) / F.sqrt(variance))


def _normal_tail(z_score: Column) -> Column:
    """Approximate the standard normal upper-tail probability, with relative error under 0.3% for any z-score."""

    def compute_tail(z: Column) -> Column:
        tail_prob = (
            F.exp(-z * z / 2)
            / F.sqrt(2 * F.pi())
            / (0.661 * F.abs(z) + 0.339 * F.sqrt(z * z + 5.51))
        )
        return F.when(z < 0, 1 - tail_prob).otherwise(tail_prob)

    return bind_once(z_score, compute_tail)
