"""Compare classifiers on the same train/test split."""

from collections.abc import Mapping, Sequence

from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.operators.confusion import precision_recall_f1
from tabwright.operators.models import (
    CLASSIFIERS,
    FitFunction,
    fit_models,
    predict_all,
    training_set,
)
from tabwright.operators.ranking import roc_auc
from tabwright.runtime import cached, literal_frame, run_together
from tabwright.schema import LABEL

_METRICS = ("auc", "auc_raw", "precision", "recall", "f1")


def evaluate_models(
    models: Mapping[str, Transformer | None], test: DataFrame
) -> DataFrame:
    """Return one row per ``model`` with ``n_test`` and its test metrics, null where undefined.

    ``auc`` ranks by probability and ``auc_raw`` by raw score. They differ for a single tree, whose
    raw score is a count and so favours large leaves.
    """
    spark = test.sparkSession
    with cached(predict_all(models, test)) as predictions:
        score_cols = [
            F.col("probability").alias("auc"),
            F.col("raw_score").alias("auc_raw"),
        ]
        scores = predictions.unpivot(["model", LABEL], score_cols, "metric", "score")
        auc_rows, confusion_rows, n_predictions = run_together(
            spark,
            [
                lambda: roc_auc(scores, "score", LABEL, ["model", "metric"]).collect(),
                precision_recall_f1(
                    predictions, "prediction", LABEL, ["model"]
                ).collect,
                predictions.count,
            ],
        )
    metrics_by_model = {
        name: {"n_test": n_predictions // len(models)} for name in models
    }
    for row in confusion_rows:
        metrics_by_model[row.model].update(row.asDict())
    for row in auc_rows:
        metrics_by_model[row.model][row.metric] = row.auc
    rows = [
        (name, *map(metrics_by_model[name].get, ("n_test", *_METRICS)))
        for name in models
    ]
    schema = "model string, n_test bigint, " + ", ".join(
        f"{name} double" for name in _METRICS
    )
    return literal_frame(spark, rows, schema)


def compare_models(
    train: DataFrame,
    test: DataFrame,
    models: Sequence[str] | Mapping[str, FitFunction] = tuple(CLASSIFIERS),
) -> DataFrame:
    """Fit classifiers on ``train`` and evaluate them on ``test``; see `evaluate_models`.

    ``models`` is a sequence of `CLASSIFIERS` keys or a mapping of custom names to fit functions.
    """
    fit_fns = (
        models
        if isinstance(models, Mapping)
        else {name: CLASSIFIERS[name] for name in models}
    )
    with training_set(train) as train_data:
        fitted = fit_models(train_data, fit_fns)
    n_train = F.lit(train_data.n_rows).cast("bigint").alias("n_train")
    return evaluate_models(fitted, test).select("model", n_train, "n_test", *_METRICS)
