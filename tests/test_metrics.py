"""Check ranking and confusion metrics against hand-computed values, brute force and MLlib."""

import numpy as np
import pytest
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)
from pyspark.sql import functions as F

from tabwright.operators import confusion, ranking
from tabwright.plans import evaluation
from tabwright.plans.evaluation_sql import AUC_INTERVALS
from tabwright.runtime import literal_frame, with_settings
from tests import brute_force
from tests.compare import assert_rows, query
from tests.session import NO_BROADCASTS


def make_scored_frame(spark, scores, labels):
    rows = list(zip(map(float, scores), map(int, labels)))
    return literal_frame(spark, rows, "score double, label int")


@pytest.fixture(scope="module")
def six_rows(spark):
    return make_scored_frame(spark, [0.9, 0.8, 0.8, 0.6, 0.4, 0.1], [1, 1, 0, 0, 1, 0])


@pytest.fixture(scope="module")
def many_rows(spark):
    """Generate scores that partially separate the classes, with about a third tied at 0.5."""
    rng = np.random.default_rng(5)
    labels = rng.random(9000) < 0.25
    scores = np.where(
        rng.random(9000) < 0.33, 0.5, brute_force.sigmoid(rng.normal(labels - 0.5))
    )
    return make_scored_frame(spark, scores, labels)


def test_auc_counts_ties_as_half(six_rows):
    assert_rows(ranking.roc_auc(six_rows, "score", "label"), [(3, 3, 6.5 / 9)])


@pytest.mark.parametrize("labels", [[], [1, 1], [0, 0]])
def test_auc_is_null_without_both_classes(spark, labels):
    df = make_scored_frame(spark, [0.2, 0.7], labels)
    assert_rows(
        ranking.roc_auc(df, "score", "label"),
        [(labels.count(1), labels.count(0), None)],
    )
    assert ranking.binned_roc_auc(df, "score", "label").first().auc is None


def test_roc_auc_and_pr_auc_match_mllib(many_rows):
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
    auc = ranking.roc_auc(many_rows, "score", "label").first().auc
    assert auc == pytest.approx(evaluator.evaluate(many_rows), abs=1e-12)
    pr_auc = ranking.precision_recall_area(many_rows, "score", "label").first().pr_area
    assert pr_auc == pytest.approx(
        evaluator.setMetricName("areaUnderPR").evaluate(many_rows), abs=1e-12
    )


def test_ranking_metrics_are_independent_of_partitioning(spark, many_rows):
    metrics = (ranking.roc_auc, ranking.auc_interval, ranking.best_f1_threshold)
    expected = [metric(many_rows, "score", "label").collect() for metric in metrics]
    with with_settings(spark, {"spark.sql.shuffle.partitions": 37, **NO_BROADCASTS}):
        repartitioned = many_rows.repartition(5)
        assert expected == [
            metric(repartitioned, "score", "label").collect() for metric in metrics
        ]


def test_auc_confidence_interval_width_matches_bootstrap(many_rows):
    df = many_rows.limit(600)
    interval = ranking.auc_interval(df, "score", "label").first()
    pandas_df = df.toPandas()
    resamples = (
        pandas_df.sample(frac=1, replace=True, random_state=seed) for seed in range(400)
    )
    std_error = np.std(
        [brute_force.auc(sample.score, sample.label) for sample in resamples]
    )
    assert interval.auc_high - interval.auc_low == pytest.approx(
        2 * 1.96 * std_error, rel=0.15
    )


def test_binned_auc_separates_rare_positives_from_frequent_score(spark):
    negatives = np.concatenate([np.full(20_000, 0.5), np.linspace(0, 1, 40_000)])
    scores = np.concatenate([negatives, 0.5 + np.arange(1, 11) * 1e-9])
    labels = np.arange(len(scores)) >= len(negatives)
    estimate = ranking.binned_roc_auc(
        make_scored_frame(spark, scores, labels), "score", "label"
    ).first()
    assert estimate.n_bins <= 1000
    assert estimate.auc == pytest.approx(brute_force.auc(scores, labels), abs=0.002)


@pytest.mark.parametrize("max_broadcast_groups", [ranking.MAX_BROADCAST_GROUPS, 1])
def test_binned_auc_is_close_to_exact_per_model(
    spark, data_dir, monkeypatch, max_broadcast_groups
):
    monkeypatch.setattr(ranking, "MAX_BROADCAST_GROUPS", max_broadcast_groups)
    exact_by_model = {
        row[0]: row[1:4] for row in query(data_dir, AUC_INTERVALS).fetchall()
    }
    with with_settings(spark, NO_BROADCASTS):
        estimates = evaluation.approx_roc_auc(spark, data_dir).collect()
    assert sorted(row.model_name for row in estimates) == sorted(exact_by_model)
    for model, n_positive, n_negative, n_bins, auc in estimates:
        assert 1 <= n_bins <= 1000
        assert (n_positive, n_negative, auc) == pytest.approx(
            exact_by_model[model], abs=0.002
        )


def test_precision_recall_and_f1_use_positive_class(six_rows):
    predictions = confusion.get_valid_predictions(six_rows, "score", "label")
    metrics = confusion.precision_recall_f1(predictions, "prediction", "label")
    assert_rows(metrics, [(2, 2, 1, 1, 1 / 2, 2 / 3, 4 / 7)])
    all_negative = confusion.precision_recall_f1(
        six_rows.withColumn("p", F.lit(0)), "p", "label"
    )
    assert_rows(all_negative, [(0, 0, 3, 3, None, 0.0, 0.0)])


def test_weighted_f1_matches_mllib(many_rows):
    predictions = many_rows.withColumn(
        "prediction", (F.col("score") > 0.5).cast("double")
    )
    metrics = confusion.per_class_metrics(predictions, "prediction", "label")
    expected = MulticlassClassificationEvaluator(metricName="f1").evaluate(predictions)
    assert metrics.where("scope = 'weighted'").first().f1 == pytest.approx(expected)
