"""Validate trained models against reference fits, model definitions and test-set metrics."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from tabwright.operators import models
from tabwright.operators.comparison import compare_models
from tabwright.plans import backtests, scoring, training
from tabwright.plans.encoding_sql import REQUEST_VECTORS
from tabwright.plans.samples import encode_user_split
from tabwright.plans.samples_sql import DATED_SAMPLES, IS_VALID
from tabwright.schema import USER_ROLES
from tests import brute_force, odd_tables
from tests.brute_force import auc, log_loss, fit_logistic_newton, sigmoid, term_values
from tests.compare import assert_rows, query
from tests.session import count_cached_rdds

SCORING_JOBS = {
    "logistic": training.logistic_test_scores,
    "tree": training.tree_test_scores,
    "forest": training.forest_test_scores,
    "boosted": training.boosted_test_scores,
}


@pytest.fixture(scope="module")
def usable(usual_dir):
    return brute_force.read_valid_samples(usual_dir)


@pytest.fixture(scope="module")
def train(usable):
    return usable[usable.side == "train"]


@pytest.fixture(scope="module")
def held_out(usable):
    return usable[usable.side == "test"]


@pytest.fixture(scope="module")
def scores(spark, usual_dir):
    return {
        name: collect_by_sample_id(job(spark, usual_dir))
        for name, job in SCORING_JOBS.items()
    }


def collect_by_sample_id(df):
    return df.toPandas().set_index("sample_id").sort_index()


def rows_by_node(rules, samples):
    node_rows = {1: samples}
    for node in rules.dropna(subset="term").sort_values("node_id").itertuples():
        rows = node_rows[node.node_id]
        is_left = term_values(rows, node.term) <= node.threshold
        node_rows[2 * node.node_id], node_rows[2 * node.node_id + 1] = (
            rows[is_left],
            rows[~is_left],
        )
    return node_rows


@pytest.mark.parametrize("name", SCORING_JOBS)
def test_scores_cover_test_set_and_meet_auc_baseline(scores, held_out, name):
    scored = scores[name]
    assert scored.label.to_dict() == held_out.label.to_dict() and scored.index.is_unique
    assert (scored.prediction == (scored.probability > 0.5)).all()
    auc_gain = auc(
        scored.probability, scored.label
    ) - brute_force.best_single_feature_auc(held_out)
    assert auc_gain >= (-0.1 if name == "tree" else 0.03)


def test_probabilities_match_transformed_raw_scores(scores):
    inverse_links = {
        "logistic": sigmoid,
        "forest": lambda raw: raw / 20,
        "boosted": lambda raw: sigmoid(2 * raw),
    }
    for name, inverse_link in inverse_links.items():
        np.testing.assert_allclose(
            scores[name].probability, inverse_link(scores[name].raw_score)
        )


def test_comparison_metrics_match_individual_model_scores(
    spark, usual_dir, scores, train
):
    expected = []
    for name, s in scores.items():
        tp = (s.prediction & s.label).sum()
        pred_pos = s.prediction.sum()
        actual_pos = s.label.sum()
        aucs = auc(s.probability, s.label), auc(s.raw_score, s.label)
        precision_recall_f1 = (
            tp / pred_pos,
            tp / actual_pos,
            2 * tp / (pred_pos + actual_pos),
        )
        expected.append((name, len(train), len(s), *aucs, *precision_recall_f1))
    cached_before = count_cached_rdds(spark)
    assert_rows(training.compare_classifiers(spark, usual_dir), expected)
    assert count_cached_rdds(spark) <= cached_before


def test_logistic_coefficients_reproduce_scores_with_near_optimal_loss(
    spark, usual_dir, scores, train, held_out
):
    coefficients = training.logistic_coefficients(spark, usual_dir).collect()
    assert [row.term for row in coefficients] == brute_force.terms(train)
    assert [row.slot for row in coefficients] == [None, *range(len(coefficients) - 1)]

    def log_odds(samples):
        return sum(
            row.coefficient * term_values(samples, row.term) for row in coefficients
        )

    np.testing.assert_allclose(
        scores["logistic"].raw_score, log_odds(held_out), atol=1e-9
    )
    min_loss = log_loss(fit_logistic_newton(train)(train), train.label)
    assert min_loss <= log_loss(log_odds(train), train.label) <= 1.01 * min_loss


def test_training_summary_converges_to_reference_fit(spark, usual_dir, train):
    summary = training.logistic_training_summary(spark, usual_dir).toPandas()
    summary = summary.set_index(["metric", "iteration"]).sort_index().value
    losses = summary["objective"]
    ref_logits = fit_logistic_newton(train)(train)
    last_iter = len(losses) - 1
    assert list(losses.index) == list(range(last_iter + 1)) and last_iter <= 10
    assert losses.is_monotonic_decreasing and losses[0] <= np.log(2)
    assert 1 <= losses[last_iter] / log_loss(ref_logits, train.label) <= 1.01
    assert summary["auc", last_iter] == pytest.approx(
        auc(ref_logits, train.label), abs=0.01
    )
    assert summary["accuracy", last_iter] == pytest.approx(
        ((ref_logits > 0) == train.label).mean(), abs=0.01
    )


def test_tree_rules_match_training_counts_and_test_scores(
    spark, usual_dir, scores, train, held_out
):
    rules = training.tree_rules(spark, usual_dir).toPandas()
    train_by_node = rows_by_node(rules, train)
    test_by_node = rows_by_node(rules, held_out)
    assert sorted(train_by_node) == sorted(rules.node_id) and max(train_by_node) < 16
    impurity = dict(
        zip(rules.node_id, brute_force.weighted_gini(rules.n_rows, rules.n_positive))
    )
    for node_id, term, _, n_rows, n_positive, prediction in rules.itertuples(
        index=False
    ):
        assert (n_rows, n_positive) == (
            len(train_by_node[node_id]),
            train_by_node[node_id].label.sum(),
        )
        assert prediction == (2 * n_positive > n_rows)
        if term is None:
            leaf = scores["tree"].loc[test_by_node[node_id].index]
            assert set(zip(leaf.raw_score, leaf.probability)) <= {
                (n_positive, n_positive / n_rows)
            }
        else:
            assert impurity[2 * node_id] + impurity[2 * node_id + 1] < impurity[node_id]
    assert impurity[1] - impurity[2] - impurity[
        3
    ] >= 0.9 * brute_force.best_gini_decrease(train)


@pytest.mark.parametrize("label_of_b", [0, 1])
def test_categorical_split_routes_matching_rows_to_right_child(
    spark, tmp_path, label_of_b
):
    samples = odd_tables.rows()["labelled_samples"]
    for row in samples:
        row["label"] = label_of_b if row["feature_2"] == "B" else 1 - label_of_b
    data_dir = odd_tables.write(tmp_path, {"labelled_samples": samples})
    root, left, right = training.tree_rules(spark, data_dir).collect()
    assert (root.term, root.threshold) == ("feature_2=B", 0.5)
    assert (left.prediction, right.prediction) == (1 - label_of_b, label_of_b)
    assert (
        training.forest_feature_importance(spark, data_dir).first().column_name
        == "feature_2"
    )


def test_feature_importances_are_complete_normalized_and_ranked(
    spark, usual_dir, train
):
    ranked = (
        training.forest_feature_importance(spark, usual_dir)
        .toPandas()
        .sort_values("rank")
    )
    assert sorted(ranked.column_name) == sorted(USER_ROLES.features)
    assert (
        ranked.importance.sum() == pytest.approx(1)
        and ranked.importance.is_monotonic_decreasing
    )
    top_feature = max(
        USER_ROLES.numeric, key=lambda name: abs(auc(train[name], train.label) - 0.5)
    )
    assert top_feature in set(ranked.column_name[:2])


def test_boosting_training_loss_decreases_monotonically(
    spark, usual_dir, scores, train, held_out
):
    losses = (
        training.boosting_round_metrics(spark, usual_dir)
        .toPandas()
        .set_index("n_rounds")
    )
    assert (
        list(losses.index) == list(range(1, 11))
        and losses.train_loss.is_monotonic_decreasing
    )
    assert set(zip(losses.n_train, losses.n_test)) == {(len(train), len(held_out))}
    final_loss = log_loss(2 * scores["boosted"].raw_score, held_out.label)
    assert losses.test_loss[10] == pytest.approx(final_loss)
    positive_rate = train.label.mean()
    assert final_loss <= 0.9 * log_loss(
        np.log(positive_rate / (1 - positive_rate)), held_out.label
    )


def test_feature_set_auc_matches_reference_fit(spark, usual_dir, train, held_out):
    results = training.compare_feature_sources(spark, usual_dir).collect()
    roles = {
        "base": replace(USER_ROLES, features=USER_ROLES.features[:8]),
        "both": USER_ROLES,
        "extra": replace(USER_ROLES, features=USER_ROLES.features[8:], categorical=()),
    }
    assert sorted(row.feature_set for row in results) == list(roles)
    for name, *actual in results:
        ref_logits = fit_logistic_newton(train, roles[name])(held_out)
        expected = [len(train), len(held_out), auc(ref_logits, held_out.label)]
        assert actual == pytest.approx(expected, abs=0.015)


def test_out_of_fold_scores_match_reference_fit_on_other_folds(
    spark, usual_dir, usable
):
    scored = collect_by_sample_id(backtests.out_of_fold_scores(spark, usual_dir))
    assert scored.index.equals(usable.index) and set(scored.fold) == set(range(5))
    assert scored.fold.groupby(usable.user_id).nunique().max() == 1
    for fold, fold_rows in usable.groupby(scored.fold):
        ref_probabilities = sigmoid(
            fit_logistic_newton(usable[scored.fold != fold])(fold_rows)
        )
        assert (
            np.abs(scored.probability[fold_rows.index] - ref_probabilities).mean()
            <= 0.01
        )


def test_weekly_models_train_on_prior_weeks_only(spark, usual_dir, empty_dir):
    samples = query(usual_dir, f"FROM ({DATED_SAMPLES}) WHERE {IS_VALID}").df()
    week_starts = (
        samples.ready_day - pd.to_timedelta(samples.ready_day.dt.weekday, "D")
    ).dt.date
    weekly_metrics = sorted(backtests.retrain_weekly(spark, usual_dir).collect())
    assert [row.week_start for row in weekly_metrics] == sorted(set(week_starts))[1:]
    for week, *actual in weekly_metrics:
        train_rows = samples[week_starts < week]
        test_rows = samples[week_starts == week]
        ref_auc = auc(fit_logistic_newton(train_rows)(test_rows), test_rows.label)
        assert actual == pytest.approx(
            [len(train_rows), len(test_rows), ref_auc], abs=0.015
        )
    assert backtests.retrain_weekly(spark, empty_dir).count() == 0


def test_saved_forest_scores_each_request_once(spark, usual_dir, usable, tmp_path):
    scoring.score_new_samples(spark, usual_dir, str(tmp_path))
    predictions_df = spark.read.parquet(f"{tmp_path}/predictions")
    statuses = query(usual_dir, f"SELECT request_id, status FROM ({REQUEST_VECTORS})")
    assert_rows(predictions_df.select("request_id", "status"), statuses.fetchall())
    scored = predictions_df.toPandas().set_index("request_id")
    assert (scored.probability.notna() == (scored.status == "ok")).all()
    scored = scored.dropna(subset="prediction")
    requests = (
        query(usual_dir, "SELECT DISTINCT * FROM new_samples")
        .df()
        .set_index("request_id")
    )
    ref_probabilities = sigmoid(fit_logistic_newton(usable)(requests.loc[scored.index]))
    assert np.corrcoef(scored.probability, ref_probabilities)[0, 1] >= 0.75


@pytest.mark.parametrize("name", SCORING_JOBS)
def test_no_test_label_leakage_on_edge_case_data(spark, odd_dir, tmp_path, name):
    valid_samples = brute_force.read_valid_samples(odd_dir)
    samples = odd_tables.rows()["labelled_samples"]
    for row in samples:
        if valid_samples.side.get(row["sample_id"]) == "test":
            row["label"] = 1 - row["label"]
    flipped_dir = odd_tables.write(tmp_path, {"labelled_samples": samples})
    original, flipped = (
        collect_by_sample_id(SCORING_JOBS[name](spark, path))
        for path in (odd_dir, flipped_dir)
    )
    assert original.index.equals(valid_samples.index[valid_samples.side == "test"])
    assert original.probability.between(0, 1).all() and original.probability.equals(
        flipped.probability
    )


@pytest.mark.parametrize("label", [0, 1])
def test_models_trained_on_single_class_predict_that_class(spark, odd_dir, label):
    train_df, test_df, _ = encode_user_split(spark, odd_dir)
    fitted = models.fit_models(
        train_df.where(train_df.label == label), models.CLASSIFIERS
    )
    predictions_df = (
        models.predict_all(fitted, test_df).select("model", "prediction").distinct()
    )
    assert_rows(predictions_df, [(name, label) for name in fitted])


def test_empty_test_set_returns_null_metrics_and_empty_training_set_raises(
    spark, odd_dir
):
    train_df, test_df, _ = encode_user_split(spark, odd_dir)
    metrics_df = compare_models(train_df, test_df.limit(0), ["tree"])
    assert_rows(metrics_df, [("tree", train_df.count(), 0, *[None] * 5)])
    with pytest.raises(ValueError, match="no rows to train on"):
        models.fit_logistic(train_df.limit(0))


def test_forest_is_independent_of_partitioning_and_row_order(spark, usual_dir):
    train_df = encode_user_split(spark, usual_dir).train

    def fit_and_dump_trees(df):
        with models.training_set(df, tasks=3) as train_set:
            return models.fit_forest(train_set).toDebugString.partition("\n")[2]

    assert fit_and_dump_trees(train_df.repartition(7)) == fit_and_dump_trees(
        train_df.orderBy("feature_3")
    )


@pytest.fixture(scope="module", params=["empty", "unusable", "only_test_rows"])
def untrainable_dir(request, odd_dir, tmp_path_factory):
    """Write the edge-case tables with no valid training samples and return their directory."""
    tables = odd_tables.rows()
    splits = brute_force.read_valid_samples(odd_dir).side
    included_splits = {
        "empty": [],
        "unusable": [None],
        "only_test_rows": [None, "test"],
    }[request.param]
    samples = [
        row
        for row in tables["labelled_samples"]
        if splits.get(row["sample_id"]) in included_splits
    ]
    data_dir = tmp_path_factory.mktemp(request.param)
    return odd_tables.write(data_dir, tables | {"labelled_samples": samples})


def test_scores_and_metrics_are_null_without_training_rows(spark, untrainable_dir):
    labels = brute_force.read_valid_samples(untrainable_dir).label
    n_test = len(labels)
    unscored = [(*row, None, None, None) for row in labels.items()]
    expected = {
        training.logistic_test_scores: unscored,
        training.boosting_round_metrics: [
            (n, 0, n_test, None, None) for n in range(1, 11)
        ],
        training.compare_classifiers: [
            (name, 0, n_test, *[None] * 5) for name in SCORING_JOBS
        ],
        training.tree_rules: [],
        training.logistic_training_summary: [],
    }
    for job, rows in expected.items():
        assert_rows(job(spark, untrainable_dir), rows)
    tuned_df = training.tuned_test_scores(spark, untrainable_dir)
    assert_rows(
        tuned_df.select("sample_id", "label", "cv_auc", "raw_score", "prediction"),
        unscored,
    )


def test_requests_are_not_scored_without_valid_samples(spark, tmp_path):
    data_dir = odd_tables.write(
        tmp_path, {"new_samples": odd_tables.rows()["new_samples"]}
    )
    scores_df = (
        scoring.score_new_samples(spark, data_dir)
        .select("status", "probability")
        .distinct()
    )
    assert_rows(scores_df, [("unseen", None), ("invalid", None)])
    assert_rows(backtests.out_of_fold_scores(spark, data_dir), [])
