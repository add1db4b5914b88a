"""Compare shared-pass GBT training with separate MLlib fits on results and job/task counts."""

from contextlib import contextmanager
from dataclasses import replace
from uuid import uuid4

import numpy as np
import pytest
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tabwright.operators import fold_boosting, models, tuning
from tabwright.operators.features import FEATURES, fit_features
from tabwright.operators.models import ROWS_PER_TASK, fit, predict, training_set
from tabwright.operators.serving import Classifier
from tabwright.plans.workflow import run_tuning_workflow
from tabwright.schema import KEY, USER_ROLES
from tests.session import count_cached_rdds


def samples(spark, n_rows):
    """Generate synthetic rows with a very rare category, a sparse feature and a constant one."""
    kind = F.when(F.col("id") < 3, 9).otherwise(F.floor(4 * F.rand(1) ** 2))
    df = spark.range(0, n_rows, 1, 4).select(
        "id",
        kind.cast("string").alias("kind"),
        F.randn(2).alias("x"),
        F.floor(5 * F.rand(3)).cast("double").alias("y"),
        F.greatest(F.randn(4) - 1, F.lit(0.0)).alias("z"),
        F.lit(2.0).alias("constant"),
    )
    signal = df.x * (df.y - 1) + 3 * df.z - 2 * (df.kind == "1").cast("int")
    return df.withColumn("label", (signal > 3 * F.randn(5)).cast("int"))


@pytest.fixture(scope="module")
def shared(spark):
    df = samples(spark, ROWS_PER_TASK + 1_000)
    encoded_df = fit_features(df, ["kind"], ["x", "y", "z", "constant"]).transform(df)
    with tuning.training_set_with_folds(encoded_df, folds=3, key="id") as train_set:
        train_set.rows.count()
        yield train_set


@pytest.fixture(scope="module")
def spread(spark, shared):
    """Repartition the `shared` training set to the partition count used for millions of rows."""
    n_partitions = max(48, 6 * spark.sparkContext.defaultParallelism)
    with training_set(shared.rows, "fold", tasks=n_partitions) as train_set:
        train_set.rows.count()
        yield train_set


@contextmanager
def job_ids(spark):
    """Yield a list that is populated on exit with the IDs of the Spark jobs run in the block."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    ids += sc.statusTracker().getJobIdsForGroup(job_group)


def count_completed_tasks(spark, jobs):
    tracker = spark.sparkContext.statusTracker()
    stages = {stage for job in jobs for stage in tracker.getJobInfo(job).stageIds}
    return sum(
        info.numCompletedTasks for info in map(tracker.getStageInfo, stages) if info
    )


def test_shared_pass_predictions_match_separate_fits(spark, shared, monkeypatch):
    monkeypatch.setattr(fold_boosting, "TREES_PER_LINEAGE", 2)
    trials = [
        (GBTClassifier(maxDepth=4, maxBins=60, maxIter=5, seed=7), 0),
        (GBTClassifier(maxDepth=1, maxBins=2, maxIter=1, seed=7), 1),
        (GBTClassifier(maxDepth=4, maxBins=150, maxIter=5, stepSize=0.3, seed=1), 2),
    ]
    df = shared.rows
    n_cached_before = count_cached_rdds(spark)
    ensembles = fold_boosting.fit_gbt_folds(shared, trials, 2)
    assert count_cached_rdds(spark) <= n_cached_before
    for (estimator, fold), trees in zip(trials, ensembles):
        validation_df = df.where(df.fold == fold)
        expected = predict(estimator.fit(df.where(df.fold != fold)), validation_df)
        actual = fold_boosting.predict_ensembles({"shared": trees}, validation_df)
        probabilities = (
            result.select("probability").toPandas() for result in (actual, expected)
        )
        np.testing.assert_allclose(*probabilities, atol=1e-9, rtol=0)


def test_shared_pass_grid_search_gives_same_results_in_fewer_jobs(
    spark, shared, monkeypatch
):
    grid = {"maxDepth": (2, 3), "maxBins": (8, 20), "maxIter": (2, 8)}

    def run_search():
        with job_ids(spark) as jobs:
            results_df = tuning.search_grid(
                shared, GBTClassifier(seed=7), grid, folds=3
            ).settings
        return results_df.toPandas().astype(float), len(jobs)

    actual, n_jobs = run_search()
    monkeypatch.setattr(tuning, "can_share_passes", lambda *_: False)
    expected, n_separate_jobs = run_search()
    np.testing.assert_allclose(actual, expected, atol=1e-9, rtol=0)
    assert n_jobs < n_separate_jobs / 2


def test_unsupported_estimators_and_nominal_features_fall_back_to_mllib(shared):
    unsupported = [
        LogisticRegression(),
        GBTClassifier(subsamplingRate=0.5),
        GBTClassifier(minInstancesPerNode=10),
        GBTClassifier(maxDepth=0),
        GBTClassifier(maxDepth=20),
    ]
    assert not any(
        fold_boosting.can_share_passes(est, shared.rows) for est in unsupported
    )
    metadata = {
        "ml_attr": {"attrs": {"nominal": [{"idx": 5, "num_vals": 5}]}, "num_attrs": 8}
    }
    gbt = GBTClassifier()
    assert fold_boosting.can_share_passes(gbt, shared.rows)
    assert not fold_boosting.can_share_passes(
        gbt, shared.rows.withMetadata(FEATURES, metadata)
    )


def test_extra_trees_add_less_than_one_task_per_partition_per_level(spark, shared):
    tracker = spark.sparkContext.statusTracker()
    n_partitions = 3 * spark.sparkContext.defaultParallelism

    def count_tasks(df, n_trees):
        estimator = GBTClassifier(maxDepth=2)
        grid = {"maxIter": (n_trees,)}
        with job_ids(spark) as jobs:
            tuning.search_grid(shared._replace(rows=df), estimator, grid, folds=3)
        stages = {stage for job in jobs for stage in tracker.getJobInfo(job).stageIds}
        return sum(
            info.numCompletedTasks for info in map(tracker.getStageInfo, stages) if info
        )

    df = shared.rows.repartition(n_partitions).checkpoint()
    added_levels = 10
    assert 0 < count_tasks(df, 6) - count_tasks(df, 1) < added_levels * n_partitions


def test_large_tuning_workflow_fits_only_final_models_separately(spark, monkeypatch):
    df = samples(spark, ROWS_PER_TASK * 13 // 10).withColumn(
        KEY, F.col("id").cast("string")
    )
    roles = replace(USER_ROLES, features=("kind", "x", "y", "z"), categorical=("kind",))
    sources = {
        "base": df.select(KEY, *roles.features),
        "labels": df.select(KEY, "label"),
    }
    depths, original_fit = [], GBTClassifier.fit

    def spy_fit(estimator, train):
        depths.append(estimator.getMaxDepth())
        return original_fit(estimator, train)

    grid = {"maxDepth": (1, 3), "maxBins": (20,), "maxIter": (2,)}
    monkeypatch.setattr(GBTClassifier, "fit", spy_fit)
    monkeypatch.setattr(tuning, "BOOSTED_GRID", grid)
    tuned = (
        run_tuning_workflow(sources, roles)["metrics"].where("model = 'tuned'").first()
    )
    assert sorted(depths) == [3, 5] and tuned.max_depth == 3
    assert tuned.cv_auc == pytest.approx(tuned.auc, abs=0.02)


def test_best_model_refit_runs_less_than_one_task_per_partition_per_level(
    spark, spread
):
    grid = {"maxDepth": (3,), "maxIter": (3,)}
    n_levels = 9
    fit_best = tuning.search_grid(spread, GBTClassifier(seed=7), grid, folds=3).fit_best
    with job_ids(spark) as jobs:
        model = fit_best(spread)
    assert sum(tree.depth for tree in model.trees) == n_levels
    assert (
        0
        < count_completed_tasks(spark, jobs)
        < n_levels * spread.rows.rdd.getNumPartitions()
    )


@pytest.mark.parametrize("label", ["label", "int(y > 2)", "1"])
def test_fit_on_many_partitions_saves_as_native_mllib_model(
    spark, spread, tmp_path, label
):
    df = spread.rows.withColumn("y", vector_to_array(FEATURES)[5])
    df, n_cached_before = df.withColumn("label", F.expr(label)), count_cached_rdds(
        spark
    )
    estimator = GBTClassifier(maxDepth=3, maxBins=60, maxIter=3, stepSize=0.3, seed=7)
    fit(estimator, spread._replace(rows=df)).save(f"{tmp_path}/model")
    assert count_cached_rdds(spark) <= n_cached_before
    actual = GBTClassificationModel.load(f"{tmp_path}/model")
    expected = estimator.fit(df)
    assert actual.extractParamMap() == expected.extractParamMap()
    assert (actual.numFeatures, actual.treeWeights) == (
        expected.numFeatures,
        expected.treeWeights,
    )
    scores = (
        predict(model, df).select("raw_score").toPandas()
        for model in (actual, expected)
    )
    np.testing.assert_allclose(*scores, atol=1e-9, rtol=0)
    assert actual.trees[0].numNodes == expected.trees[0].numNodes


def test_fit_on_many_partitions_matches_mllib_importances_and_losses(spread):
    estimator = GBTClassifier(maxDepth=3, maxIter=2, seed=7)
    actual, expected = (
        [
            model.totalNumNodes,
            *model.featureImportances,
            *model.evaluateEachIteration(spread.rows),
        ]
        for model in (fit(estimator, spread), estimator.fit(spread.rows))
    )
    np.testing.assert_allclose(actual, expected, atol=1e-9, rtol=0)


def test_workflow_on_many_partitions_never_calls_mllib_gbt_fit(
    spark, monkeypatch, tmp_path
):
    df = samples(spark, ROWS_PER_TASK * 13 // 10).withColumn(
        KEY, F.col("id").cast("string")
    )
    roles = replace(USER_ROLES, features=("kind", "x", "y", "z"), categorical=("kind",))
    sources = {
        "base": df.select(KEY, *roles.features),
        "labels": df.select(KEY, "label"),
    }
    grid = {"maxDepth": (1, 3), "maxBins": (20,), "maxIter": (2,)}
    monkeypatch.setattr(tuning, "BOOSTED_GRID", grid)
    monkeypatch.setattr(models, "ROWS_PER_TASK", 2_000)
    monkeypatch.setattr(
        GBTClassifier, "fit", lambda *_: pytest.fail("Boosted by partition.")
    )
    metrics = run_tuning_workflow(sources, roles, output=f"{tmp_path}/out")["metrics"]
    by_model = {row.model: row for row in metrics.collect()}
    assert by_model.keys() == {"tuned", *models.CLASSIFIERS}
    assert by_model["tuned"].auc == pytest.approx(by_model["tuned"].cv_auc, abs=0.02)
    assert by_model["boosted"].auc > by_model["tree"].auc
    loaded = Classifier.load(f"{tmp_path}/out/model").model
    assert (loaded.getMaxDepth(), loaded.getMaxBins(), loaded.getNumTrees) == (3, 20, 2)


def test_extra_partitions_add_only_threshold_sampling_tasks_to_grid_search(
    spark, spread
):
    n_folds = 3
    n_partitions = spread.rows.rdd.getNumPartitions()

    def count_tasks(train_set):
        with job_ids(spark) as jobs:
            tuning.search_grid(
                train_set, GBTClassifier(maxDepth=1), {"maxIter": (1,)}, n_folds
            )
        return count_completed_tasks(spark, jobs)

    with training_set(spread.rows, "fold", tasks=2 * n_partitions) as repartitioned:
        repartitioned.rows.count()
        assert (
            0
            < count_tasks(repartitioned) - count_tasks(spread)
            < (n_folds + 1) * n_partitions
        )


def test_grid_search_auc_on_many_partitions_matches_separate_fits(spread):
    estimator = GBTClassifier(maxDepth=2, maxIter=1, seed=7)
    df = spread.rows
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability", numBins=0)
    aucs = []
    for fold in range(3):
        model = estimator.fit(df.where(df.fold != fold))
        aucs.append(evaluator.evaluate(model.transform(df.where(df.fold == fold))))
    actual = tuning.search_grid(
        spread, estimator, {"maxIter": (1,)}, folds=3
    ).settings.first()
    assert (actual.mean_auc, actual.std_auc) == pytest.approx(
        (np.mean(aucs), np.std(aucs)), abs=1e-9
    )


def test_logistic_regression_runs_less_than_one_task_per_partition_per_iteration(
    spark, spread
):
    estimator = LogisticRegression(maxIter=5)
    with job_ids(spark) as jobs:
        model = fit(estimator, spread)
    assert model.summary.totalIterations == 5
    assert (
        0 < count_completed_tasks(spark, jobs) < 5 * spread.rows.rdd.getNumPartitions()
    )
    weights = (
        [m.intercept, *m.coefficients] for m in (model, estimator.fit(spread.rows))
    )
    np.testing.assert_allclose(*weights, atol=1e-9, rtol=0)
