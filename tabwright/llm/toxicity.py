"""Toxicity scoring with a convolutional classifier and per-language thresholds.

The classifier uses only the text as input. It is trained on a bounded sample of labelled documents;
scoring and threshold calibration cover all rows.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.llm.joins import fits_broadcast, side_table, salted_join
from tabwright.llm.tasks import decode_utf8, apply_text_udf, encode_utf8
from tabwright.llm.text_cnn import TextCnn, hash_words_to_buckets, train
from tabwright.sources.storage import pinned

_THRESHOLD_STEPS = 100


@dataclass(frozen=True)
class ToxicitySettings:
    """Settings for training sample limits and per-language threshold calibration.

    The sample is limited to ``examples_per_class`` untruncated texts per class and ``sample_bytes``
    in total. A language with fewer than ``min_calibration_rows`` labels in either class uses
    ``default_threshold``.
    """

    examples_per_class: int = 3_000
    sample_bytes: int = 32 << 20
    default_threshold: float = 0.3
    min_calibration_rows: int = 20


def _known(labels: DataFrame) -> DataFrame:
    """Deduplicate labels by doc_id, ignoring non-binary values and resolving conflicts to 1."""
    valid = labels.filter(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
    return valid.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))


def fit_classifier(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> TextCnn:
    """Train on ``documents`` (doc_id, text) with ``labels`` (doc_id, toxic).

    Sampling uses a hash of the id, so the model does not depend on partitioning or row order.
    If either class has no examples, every text gets the same score of about 0.05.
    """
    sample_key = F.xxhash64("doc_id")
    matched_labels = _known(labels).join(
        documents.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    clean, toxic = (
        matched_labels.filter(F.col("toxic") == label)
        .orderBy(sample_key)
        .limit(settings.examples_per_class)
        for label in (0, 1)
    )
    texts = documents.select("doc_id", encode_utf8("text").alias("text"))
    labelled = texts.join(F.broadcast(clean.union(toxic)), "doc_id")
    sample = pinned(
        labelled.groupBy("doc_id", "toxic").agg(F.max("text").alias("text")), "examples"
    )

    remaining_bytes = [settings.sample_bytes // 2] * 2
    selected_hashes = []
    sizes = sample.select(sample_key, "toxic", F.length("text"))
    for id_hash, label, size in sorted(sizes.collect()):
        if size <= remaining_bytes[label]:
            remaining_bytes[label] -= size
            selected_hashes.append(id_hash)
    selected = sample.filter(
        F.expr(
            f"xxhash64(doc_id) IN ({', '.join(map(str, selected_hashes)) or 'NULL'})"
        )
    )
    rows = sorted(selected.select(sample_key, "toxic", "text").collect())
    return train(
        [(hash_words_to_buckets(decode_utf8(text)), label) for _, label, text in rows]
    )


def toxicity_score(text: Column | str, classifier: TextCnn) -> Column:
    """Score each full text from 0 to 1. Null and empty texts get the same low score."""
    broadcast_model = SparkSession.active().sparkContext.broadcast(classifier)
    score = apply_text_udf(
        lambda value: broadcast_model.value.score(value), text, "double"
    )
    # Make the score non-nullable; otherwise a filter's null check would evaluate the UDF again.
    return F.coalesce(score, F.lit(0.0))


def calibrate_thresholds(
    scored: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> DataFrame:
    """Return the ``(lang, threshold)`` rows that maximize F1 on all labelled rows of ``scored``.

    Thresholds are searched in steps of 0.01. Deviations from the default are penalized to account
    for sampling noise, so thresholds stay near it when labels are scarce. Ties go to the higher
    threshold. Null languages and languages with too few labels are omitted.
    """
    score_bin = F.least(
        F.floor(F.col("score") * _THRESHOLD_STEPS), F.lit(_THRESHOLD_STEPS - 1)
    ).alias("step")
    binned = (
        scored.filter("lang IS NOT NULL").select("doc_id", "lang", score_bin).distinct()
    )
    counts = salted_join(binned, _known(labels), ["doc_id"], by=["lang"]).groupBy(
        "lang", "step"
    )
    counts = counts.agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n"))

    candidate = F.explode(F.sequence(F.lit(1), F.lit(_THRESHOLD_STEPS - 1))).alias(
        "candidate"
    )
    metrics = counts.select("*", candidate).groupBy("lang", "candidate")
    metrics = metrics.agg(
        F.expr("least(sum(toxic), sum(n - toxic)) AS smaller_class"),
        F.expr("sum(if(step >= candidate, toxic, 0)) AS caught"),
        F.expr("sum(if(step >= candidate, n, 0)) + sum(toxic) AS rejected_plus_toxic"),
    )
    threshold = F.col("candidate") / _THRESHOLD_STEPS
    f1 = F.try_divide(2 * F.col("caught"), "rejected_plus_toxic")
    penalty = F.abs(threshold - settings.default_threshold) / F.sqrt(
        F.col("smaller_class") + 1
    )
    sort_key = F.struct(f1 - penalty, threshold)
    eligible = metrics.filter(F.col("smaller_class") >= settings.min_calibration_rows)
    return eligible.groupBy("lang").agg(
        F.max_by(threshold, sort_key).alias("threshold")
    )


def _apply_thresholds(
    scored: DataFrame, thresholds: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    joined = scored.join(side_table(thresholds), "lang", "left")
    filled = joined.fillna({"threshold": settings.default_threshold})
    return filled.withColumn("rejected", F.col("score") >= F.col("threshold"))


def _score_documents(documents: DataFrame, score: Column) -> DataFrame:
    return pinned(
        documents.select("doc_id", "lang", score.alias("score")), "toxicity-scores"
    )


def classify_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> DataFrame:
    """Train and calibrate, then return doc_id, lang, score, threshold and rejected for each row.

    Rows with null or duplicate ids are scored normally, a null language uses the default
    threshold, and other columns are ignored. Empty input returns an empty DataFrame.
    """
    scored = _score_documents(
        documents, toxicity_score("text", fit_classifier(documents, labels, settings))
    )
    classified = _apply_thresholds(
        scored, calibrate_thresholds(scored, labels, settings), settings
    )
    return classified.select("doc_id", "lang", "score", "threshold", "rejected")


def drop_toxic(
    documents: DataFrame,
    examples: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
) -> DataFrame:
    """Filter out rows of ``documents`` classified as toxic, preserving all columns.

    Uses the same classifier and thresholds that `classify_toxicity` learns from ``examples``.
    """
    score = toxicity_score("text", fit_classifier(examples, labels, settings))
    valid_labels = pinned(_known(labels), "labels")
    if fits_broadcast(valid_labels):
        # Optimization only. Without a broadcast, scoring every text is cheaper than shuffling it.
        examples = examples.join(F.broadcast(valid_labels), "doc_id", "left_semi")
    thresholds = calibrate_thresholds(
        _score_documents(examples, score), valid_labels, settings
    )
    scored = documents.select(
        F.struct("*").alias("document"), "lang", score.alias("score")
    )
    return (
        _apply_thresholds(scored, thresholds, settings)
        .filter("NOT rejected")
        .select("document.*")
    )
