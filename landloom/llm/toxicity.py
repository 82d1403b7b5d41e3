"""Document toxicity scoring with a convolutional classifier, and filtering with per-language thresholds."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landloom.llm.tables import broadcast_if_small, scratch_tables, stored
from landloom.llm.tasks import map_texts
from landloom.llm.text_cnn import Architecture, TextCnn, train_cnn
from landloom.workers import cache_per_worker

DEFAULT_THRESHOLD = 0.7

_THRESHOLD_STEPS = 100


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_clean: int = 6000,
    max_toxic: int = 2000,
    max_sample_bytes: int = 32 << 20,
    architecture: Architecture = Architecture(),
) -> TextCnn:
    """Train a classifier on the full text of documents ``(doc_id, text)`` that have labels ``(doc_id, toxic)``.

    Training uses a bounded sample selected by ID hash: at most ``max_clean`` clean and ``max_toxic`` toxic
    documents, further capped at ``max_sample_bytes`` in total. Null labels are ignored, and a document with multiple
    labels is toxic if any of them is. Rows are deduplicated by ID, keeping the lexicographically greatest text.
    """
    labels_df = _deduplicate_labels(labels).withColumn(
        "draw", F.xxhash64("doc_id", F.lit(architecture.seed))
    )
    clean_df, toxic_df = (
        labels_df.filter(f"toxic = {y}").orderBy("draw").limit(n)
        for y, n in enumerate((max_clean, max_toxic))
    )
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    texts_df = docs.select("doc_id", "text").filter(size <= max_sample_bytes)
    sampled_df = texts_df.join(
        F.broadcast(clean_df.union(toxic_df)), "doc_id"
    ).withColumn("turn", F.xxhash64("draw"))
    with scratch_tables(docs.sparkSession) as store:
        sampled_df = store(
            sampled_df.groupBy("turn", "toxic")
            .agg(F.max("text").alias("text"))
            .withColumn("size", size)
        )
        # The unpartitioned window moves only the sampled documents' sizes to a single task, not their text.
        cumulative_df = sampled_df.select(
            "turn", F.sum("size").over(Window.orderBy("turn")).alias("bytes")
        )
        max_sort_key = (
            cumulative_df.filter(F.col("bytes") <= max_sample_bytes)
            .agg(F.max("turn"))
            .first()[0]
        )
        sample = (
            sampled_df.filter(F.col("turn") <= max_sort_key)
            .orderBy("turn")
            .select("text", "toxic")
            .toArrow()
        )
    return train_cnn(sample["text"], sample["toxic"].to_numpy(), architecture)


def score_toxicity(docs: DataFrame, model: TextCnn) -> DataFrame:
    """Return ``doc_id``, ``lang`` and a ``score`` from 0 to 1 that depends only on the text. Requires no shuffle."""
    # The model size is fixed by its architecture.
    get_model = cache_per_worker(docs.sparkSession, lambda: model)
    texts_df = docs.select("doc_id", "lang", "text")
    return map_texts(
        texts_df, lambda texts: {"score": get_model().score(texts)}, "score double"
    )


def calibrate_thresholds(
    scores: DataFrame,
    labels: DataFrame,
    default: float = DEFAULT_THRESHOLD,
    regularization: float = 5.0,
) -> DataFrame:
    """Return the ``threshold`` for each labelled ``lang`` that minimizes errors over all its labelled documents.

    A threshold is penalized by ``regularization`` errors per unit of distance from ``default``, so languages with
    few labels stay near the default. Ties are broken in favour of the highest threshold.
    """
    score_bin = F.least(
        F.floor(F.col("score") * _THRESHOLD_STEPS), F.lit(_THRESHOLD_STEPS - 1)
    )
    labelled_df = scores.select("doc_id", "lang", score_bin.alias("step")).join(
        _deduplicate_labels(labels), "doc_id"
    )
    # Raising the threshold above a document's score adds an error if it is toxic and removes one if it is clean.
    counts_df = labelled_df.groupBy("lang", "step").agg(
        F.sum(2 * F.col("toxic") - 1).alias("errors")
    )
    histograms_df = counts_df.groupBy("lang").agg(
        F.collect_list(F.struct("step", "errors")).alias("histogram")
    )

    candidates_df = histograms_df.withColumn(
        "at", F.explode(F.sequence(F.lit(1), F.lit(_THRESHOLD_STEPS - 1)))
    )
    bins_below_threshold = F.filter(
        "histogram", lambda entry: entry["step"] < F.col("at")
    )
    errors = F.aggregate(
        bins_below_threshold, F.lit(0.0), lambda acc, entry: acc + entry["errors"]
    )
    threshold = F.col("at") / _THRESHOLD_STEPS
    cost = F.struct(errors + regularization * F.abs(threshold - default), -threshold)
    return candidates_df.groupBy("lang").agg(
        F.min_by(threshold, cost).alias("threshold")
    )


def classify_toxicity(
    docs: DataFrame, labels: DataFrame, model: TextCnn | None = None
) -> DataFrame:
    """Score documents ``(doc_id, text, lang)`` and classify each using its language's threshold.

    Returns one row per input row with ``doc_id``, ``lang``, ``score``, ``threshold`` and ``rejected``, which is true
    when ``score >= threshold``. If no ``model`` is given, one is trained on the labels ``(doc_id, toxic)``.

    Null and empty texts are scored as texts with no words. A null language is treated as a separate language, and
    languages without labels use the default threshold. If either class has no labelled documents, every score is 0.5.
    Rows with null or duplicate IDs are scored normally. Empty input returns no rows.
    """
    scores_df = stored(score_toxicity(docs, model or train_classifier(docs, labels)))
    thresholds_df = stored(calibrate_thresholds(scores_df, labels)).withColumnRenamed(
        "lang", "calibrated"
    )
    joined_df = scores_df.join(
        thresholds_df, F.col("lang").eqNullSafe(F.col("calibrated")), "left"
    ).drop("calibrated")
    threshold = F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD))
    return joined_df.withColumns(
        {"threshold": threshold, "rejected": F.col("score") >= threshold}
    )


def drop_toxic(
    docs: DataFrame, labels: DataFrame, model: TextCnn | None = None
) -> DataFrame:
    """Drop the documents rejected by :func:`classify_toxicity`, preserving all input columns.

    If a row is rejected, all rows with the same ID are dropped. Null IDs are treated as equal.
    """
    rejected_df = (
        classify_toxicity(docs, labels, model).filter("rejected").select("doc_id")
    )
    return docs.join(
        broadcast_if_small(rejected_df),
        docs["doc_id"].eqNullSafe(rejected_df["doc_id"]),
        "anti",
    )


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    valid_df = labels.select(
        "doc_id", F.col("toxic").cast("boolean").cast("int").alias("toxic")
    ).dropna()
    return valid_df.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
