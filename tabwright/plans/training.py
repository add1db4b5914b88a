"""Jobs that train, inspect and evaluate classifiers using an 80/20 split by user."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.operators import inspection
from tabwright.operators.comparison import compare_models
from tabwright.operators.features import FEATURES, as_array
from tabwright.operators.models import (
    FitFunction,
    fit_boosted,
    fit_forest,
    fit_if_possible,
    fit_logistic,
    fit_on_slots,
    fit_tree,
    predict,
    training_set,
)
from tabwright.operators.ranking import roc_auc
from tabwright.operators.serving import Classifier
from tabwright.operators.tuning import (
    BOOSTED_COLUMNS,
    training_set_with_folds,
    search_boosted,
    select_best_params,
)
from tabwright.plans.samples import (
    encode_split,
    encode_user_split,
    read_valid_samples,
    user_split,
)
from tabwright.schema import BASE_FEATURES, EXTRA_FEATURES, KEY, LABEL, USER_ROLES
from tabwright.sources.storage import new_temp_path

BOOSTED_TREES = 10
FEATURE_SETS = {
    "base": BASE_FEATURES,
    "extra": EXTRA_FEATURES,
    "both": USER_ROLES.features,
}


def _test_scores(spark: SparkSession, data_dir: str, fit: FitFunction) -> DataFrame:
    train, test, _ = encode_user_split(spark, data_dir)
    scored = predict(fit_if_possible(fit, train), test)
    return scored.select("sample_id", LABEL, "raw_score", "probability", "prediction")


def logistic_test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train logistic regression and score every held-out sample."""
    return _test_scores(spark, data_dir, fit_logistic)


def tree_test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a decision tree of depth 3 and score every held-out sample."""
    return _test_scores(spark, data_dir, fit_tree)


def forest_test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest and score every held-out sample."""
    return _test_scores(spark, data_dir, fit_forest)


def boosted_test_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train gradient-boosted trees and score every held-out sample."""
    return _test_scores(spark, data_dir, fit_boosted)


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit logistic regression and report its intercept and a named coefficient per vector slot."""
    train, _, encoding = encode_user_split(spark, data_dir)
    return inspection.coefficients(
        spark, fit_if_possible(fit_logistic, train), encoding
    )


def logistic_training_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit logistic regression and report loss per iteration, training AUC and accuracy."""
    with training_set(encode_user_split(spark, data_dir).train) as train_set:
        return inspection.training_summary(
            fit_if_possible(fit_logistic, train_set), train_set.rows
        )


def tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a decision tree of depth 3 and return its rules with class counts per node."""
    train, _, encoding = encode_user_split(spark, data_dir)
    return inspection.extract_tree_rules(
        spark, fit_if_possible(fit_tree, train), encoding
    )


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest and rank the ten features by impurity-based importance."""
    train, _, encoding = encode_user_split(spark, data_dir)
    forest = fit_if_possible(fit_forest, train)
    return inspection.feature_importance(spark, forest, encoding, USER_ROLES.features)


def boosting_round_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report training and test loss per boosting round, to help choose the number of trees."""
    train, test, _ = encode_user_split(spark, data_dir)
    with training_set(train) as train_set:
        model = fit_if_possible(partial(fit_boosted, max_iter=BOOSTED_TREES), train_set)
        return inspection.boosting_losses(model, train_set.rows, test, BOOSTED_TREES)


def compare_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train all four classifiers on the same split and compare AUC, precision, recall and F1."""
    train, test, _ = encode_user_split(spark, data_dir)
    return compare_models(train, test)


def compare_feature_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare logistic regression AUC using the base features, the extra features and both."""
    train, test, encoding = encode_user_split(spark, data_dir)
    fit_functions = {}
    for name, columns in FEATURE_SETS.items():
        slots = sorted(slot for column in columns for slot in encoding.slots[column])
        fit_functions[name] = partial(fit_on_slots, fit_logistic, slots)
    metrics = compare_models(train, test, fit_functions)
    return metrics.select(
        metrics.model.alias("feature_set"), "n_train", "n_test", "auc"
    )


def cross_validate_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune boosted trees on five user-grouped folds, refit the best model and report test AUC."""
    train, test, _ = encode_user_split(spark, data_dir)
    with training_set_with_folds(train, key=KEY) as train_set:
        fit_best, cv_results = search_boosted(train_set)
        best_model = fit_if_possible(fit_best, train_set)
    test_auc = (
        roc_auc(predict(best_model, test), "probability", LABEL).select("auc").scalar()
    )
    return cv_results.select(
        *BOOSTED_COLUMNS.values(),
        F.lit(train_set.n_rows).cast("bigint").alias("n_train"),
        "mean_auc",
        "std_auc",
        "is_best",
        F.when(cv_results.is_best, test_auc).alias("test_auc"),
    )


def tuned_test_scores(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Tune boosted trees, save the best model, and reload it to score every held-out sample.

    The encoding is fitted on both splits and saved with the model to ``output``, so later runs can
    score without retuning. Each output row includes the best hyperparameters.
    """
    output = output or new_temp_path(spark, "tuned-model")
    raw_train, raw_test = user_split(spark, data_dir)
    train, _, encoding = encode_split(
        raw_train, raw_test, fit_on=read_valid_samples(spark, data_dir)
    )
    with training_set_with_folds(train, key=KEY) as train_set:
        fit_best, cv_results = search_boosted(train_set)
        Classifier(encoding, fit_if_possible(fit_best, train_set)).save(output)
    best_params = select_best_params(cv_results)
    scored = Classifier.load(output).predict(raw_test)
    return scored.select(
        "sample_id",
        LABEL,
        as_array(FEATURES).alias(FEATURES),
        *(
            best_params.select(name).scalar().alias(name)
            for name in best_params.columns
        ),
        "raw_score",
        "probability",
        "prediction",
    )
