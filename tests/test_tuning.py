"""Validate grid search against MLlib's CrossValidator and test-set metrics."""

from itertools import product

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.tuning import CrossValidator

from tabwright.operators.models import training_set
from tabwright.operators.serving import Classifier
from tabwright.operators.split import assign_folds
from tabwright.operators.tuning import cross_validate, training_set_with_folds
from tabwright.plans import training
from tabwright.plans.samples import encode_user_split
from tabwright.schema import KEY
from tests import brute_force
from tests.compare import assert_rows
from tests.session import count_cached_rdds


@pytest.mark.parametrize(
    "kind, grid",
    [
        (GBTClassifier, {"maxDepth": (1, 2), "maxIter": (2, 5)}),
        (LogisticRegression, {"regParam": (5.0, 0.0), "maxIter": (1, 10)}),
    ],
)
def test_cross_validate_matches_mllib_cross_validator(spark, usual_dir, kind, grid):
    train_df = encode_user_split(spark, usual_dir).train
    estimator = kind()
    model, results_df = cross_validate(train_df, estimator, grid, folds=2, key=KEY)
    mllib_cv = CrossValidator(
        estimator=estimator,
        estimatorParamMaps=[
            dict(zip(map(estimator.getParam, grid), values))
            for values in product(*grid.values())
        ],
        evaluator=BinaryClassificationEvaluator(numBins=0),
        numFolds=2,
        foldCol="fold",
        parallelism=4,
    ).fit(assign_folds(train_df, 2, key=KEY))
    cv_results = results_df.toPandas()
    assert list(cv_results.mean_auc) == pytest.approx(mllib_cv.avgMetrics, abs=1e-6)
    assert list(cv_results.std_auc) == pytest.approx(mllib_cv.stdMetrics, abs=1e-6)
    (best,) = cv_results[cv_results.is_best].to_dict("records")
    for name in grid:
        assert (
            model.getOrDefault(name)
            == mllib_cv.bestModel.getOrDefault(name)
            == best[name]
        )


def test_single_class_fold_yields_null_metrics_and_is_logged(spark, odd_dir, caplog):
    folds_df = assign_folds(encode_user_split(spark, odd_dir).train, 3, key=KEY)
    train_df = folds_df.where("fold != 1 OR label = 1").drop("fold")
    model, results_df = cross_validate(
        train_df, GBTClassifier(), {"maxIter": (1, 2)}, folds=3, key=KEY
    )
    assert_rows(results_df, [(1, None, None, True), (2, None, None, False)])
    assert model.getNumTrees == 1 and "folds [1] lack a class" in caplog.text


def test_grid_search_and_refit_share_cached_training_set(spark, odd_dir):
    train_df = encode_user_split(spark, odd_dir).train.repartition(5)
    cached_before = count_cached_rdds(spark)
    with training_set_with_folds(train_df) as search_set, training_set(
        search_set
    ) as refit_set:
        assert refit_set.rows.count() == search_set.n_rows
        assert count_cached_rdds(spark) <= cached_before + 1


def test_best_model_is_saved_and_scores_test_set(spark, usual_dir, tmp_path):
    samples = brute_force.read_valid_samples(usual_dir)
    model_path = f"{tmp_path}/model"
    held_out = samples[samples.side == "test"]
    scored = training.tuned_test_scores(spark, usual_dir, model_path).toPandas()
    scored = scored.set_index("sample_id").sort_index()
    assert scored.label.to_dict() == held_out.label.to_dict()
    features = [
        brute_force.term_values(held_out, term)
        for term in brute_force.terms(samples)[1:]
    ]
    np.testing.assert_array_equal(np.vstack(scored.features), np.column_stack(features))
    np.testing.assert_allclose(
        scored.probability, brute_force.sigmoid(2 * scored.raw_score)
    )
    ((depth, bins, n_trees, cv_auc),) = set(scored.iloc[:, 2:6].itertuples(index=False))
    model = Classifier.load(model_path).model
    assert (model.getMaxDepth(), model.getMaxBins(), model.getNumTrees) == (
        depth,
        bins,
        n_trees,
    )
    auc = brute_force.auc(scored.probability, scored.label)
    assert auc >= brute_force.best_single_feature_auc(held_out) + 0.03
    assert auc == pytest.approx(cv_auc, abs=0.06)


def test_full_grid_search_selects_params_that_generalize(spark, usual_dir):
    splits = dict(list(brute_force.read_valid_samples(usual_dir).groupby("side")))
    cv_results = training.cross_validate_boosted(spark, usual_dir).toPandas()
    param_grid = sorted(
        zip(cv_results.max_depth, cv_results.max_bins, cv_results.n_rounds)
    )
    assert param_grid == list(product((2, 4, 6), (20, 60), (10, 20)))
    assert set(cv_results.n_train) == {len(splits["train"])}
    assert cv_results.mean_auc.min() > brute_force.best_single_feature_auc(
        splits["train"]
    )
    assert (cv_results.test_auc.notna() == cv_results.is_best).all()
    (best,) = cv_results[cv_results.is_best].itertuples()
    assert (
        best.mean_auc
        == cv_results.mean_auc.max()
        == pytest.approx(best.test_auc, abs=0.06)
    )
    assert best.test_auc >= brute_force.best_single_feature_auc(splits["test"]) + 0.03
