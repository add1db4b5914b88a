"""Jobs that evaluate the logged scores of previous models and a single-feature baseline."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.operators import confusion, ranking
from tabwright.operators.profiling import complete_column_report
from tabwright.schema import KEY, LABEL, USER_ROLES
from tabwright.sources.tables import read_table

MODEL = "model_name"


def _read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "past_scores")


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return confusion.get_valid_predictions(
        _read_scores(spark, data_dir), "probability", LABEL
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact ROC AUC, ranking by probability and by raw score."""
    score_cols = ["probability", "raw_score"]
    scores = _read_scores(spark, data_dir).unpivot(
        [MODEL, LABEL], score_cols, "ranked_by", "score"
    )
    return ranking.roc_auc(scores, "score", LABEL, [MODEL, "ranked_by"])


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's AUC from at most 1000 score bins, without shuffling the scores."""
    return ranking.binned_roc_auc(
        _read_scores(spark, data_dir), "probability", LABEL, [MODEL]
    )


def auc_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact AUC per category, to find user segments where it underperforms."""
    predictions = _read_predictions(spark, data_dir)
    return ranking.roc_auc(predictions, "probability", LABEL, [MODEL, "feature_2"])


def auc_confidence_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's 95% AUC confidence interval, to separate real differences from noise."""
    return ranking.auc_interval(
        _read_scores(spark, data_dir), "probability", LABEL, [MODEL]
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC and precision-recall curves, with one point per distinct score."""
    return ranking.roc_curve(
        _read_scores(spark, data_dir), "probability", LABEL, [MODEL]
    )


def precision_recall_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's PR AUC, which is more informative when classes are imbalanced."""
    return ranking.precision_recall_area(
        _read_scores(spark, data_dir), "probability", LABEL, [MODEL]
    )


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each model's decision threshold with the highest F1, as an alternative to 0.5."""
    return ranking.best_f1_threshold(
        _read_scores(spark, data_dir), "probability", LABEL, [MODEL]
    )


def precision_recall_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, and its precision, recall and F1 for class 1."""
    predictions = _read_predictions(spark, data_dir)
    return confusion.precision_recall_f1(predictions, "prediction", LABEL, [MODEL])


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision, recall and F1 per class and averaged across classes."""
    return confusion.per_class_metrics(
        _read_predictions(spark, data_dir), "prediction", LABEL, [MODEL]
    )


def paired_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of models on their latest predictions for users scored by both."""
    # Break timestamp ties by the higher probability, then by the higher label.
    is_correct = (F.col("prediction") == F.col(LABEL)).alias("right")
    latest = (
        _read_predictions(spark, data_dir)
        .filter(F.isnotnull(KEY))
        .groupBy(MODEL, KEY)
        .agg(
            F.max(F.struct("scored_at", "probability", LABEL, is_correct))[
                "right"
            ].alias("right")
        )
    )
    outcomes = confusion.count_paired_outcomes(latest, MODEL, KEY, "right")
    return outcomes.withColumnRenamed("n_keys", "n_users")


def single_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric feature's univariate AUC, as a baseline and a label leakage check."""
    samples = read_table(spark, data_dir, "labelled_samples")
    values = samples.unpivot(LABEL, list(USER_ROLES.numeric), "column_name", "value")
    aucs = ranking.roc_auc(values, "value", LABEL, ["column_name"])
    return complete_column_report(
        aucs, USER_ROLES.numeric, counts=["n_positive", "n_negative"]
    )
