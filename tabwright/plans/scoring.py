"""Jobs that save a classifier and load it to score new samples."""

from pyspark.sql import DataFrame, SparkSession

from tabwright.operators.incremental import deduplicate_by_key
from tabwright.operators.models import CLASSIFIERS
from tabwright.operators.serving import Classifier, fit_classifier, score_with_status
from tabwright.plans.samples import read_valid_samples
from tabwright.schema import KEY, USER_ROLES
from tabwright.sources.storage import new_temp_path, write_table
from tabwright.sources.tables import read_table


def train_and_save(
    spark: SparkSession, data_dir: str, model: str, model_path: str
) -> None:
    """Fit the named classifier and its encoding on all valid samples and save them together."""
    fit_classifier(
        read_valid_samples(spark, data_dir), USER_ROLES, CLASSIFIERS[model]
    ).save(model_path)


def score_requests(requests: DataFrame, model_path: str) -> DataFrame:
    """Deduplicate and score batch or streaming requests.

    The prediction is null unless ``status`` is "ok".
    """
    deduped = deduplicate_by_key(
        requests.select("request_id", KEY, *USER_ROLES.features), "request_id"
    )
    scored = score_with_status(Classifier.load(model_path), deduped)
    return scored.select("request_id", KEY, "status", "probability", "prediction")


def write_predictions(
    spark: SparkSession, data_dir: str, model_path: str, path: str
) -> DataFrame:
    """Score the new samples with a saved classifier and write the predictions to ``path``."""
    return write_table(
        score_requests(read_table(spark, data_dir, "new_samples"), model_path), path
    )


def score_new_samples(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save a forest to ``<output>/model`` and write its scores to ``<output>/predictions``."""
    output = output or new_temp_path(spark, "scoring")
    train_and_save(spark, data_dir, "forest", f"{output}/model")
    return write_predictions(
        spark, data_dir, f"{output}/model", f"{output}/predictions"
    )
