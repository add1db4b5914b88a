"""Classifiers bundled with their feature encoding, for scoring unvalidated input."""

from typing import NamedTuple

from pyspark.ml import Model, PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.operators.features import FEATURES, Encoding, fit_features
from tabwright.operators.models import FitFunction, fit_if_possible, predict
from tabwright.schema import LABEL, ColumnRoles


class Classifier(NamedTuple):
    """A feature encoding and its fitted model, which is None if the training data was empty."""

    encoding: Encoding
    model: Model | None

    def predict(self, df: DataFrame) -> DataFrame:
        """Encode ``df`` and add the output columns of `predict`."""
        return predict(self.model, self.encoding.transform(df))

    def save(self, path: str) -> None:
        self.encoding.save(f"{path}/encoding")
        PipelineModel([] if self.model is None else [self.model]).save(f"{path}/model")

    @classmethod
    def load(cls, path: str) -> "Classifier":
        stages = PipelineModel.load(f"{path}/model").stages
        return cls(Encoding.load(f"{path}/encoding"), stages[0] if stages else None)


def fit_classifier(
    df: DataFrame, roles: ColumnRoles, fit_fn: FitFunction
) -> Classifier:
    """Fit a feature encoding and then a model. ``df`` should contain only valid rows."""
    encoding = fit_features(df, roles.categorical, roles.numeric, "keep")
    train_df = encoding.transform(df).withColumnRenamed(roles.label, LABEL)
    return Classifier(encoding, fit_if_possible(fit_fn, train_df))


def _mask_invalid_outputs(
    transformed_df: DataFrame, encoding: Encoding, *output_columns: str
) -> DataFrame:
    status_df = transformed_df.withColumn("status", encoding.status())
    is_valid = status_df.status == "ok"
    return status_df.withColumns(
        {name: F.when(is_valid, status_df[name]) for name in output_columns}
    )


def encode_with_status(encoding: Encoding, df: DataFrame) -> DataFrame:
    """Add ``status`` (see `Encoding.status`) and ``features``, which is null for invalid rows."""
    return _mask_invalid_outputs(encoding.transform(df), encoding, FEATURES)


def score_with_status(classifier: Classifier, df: DataFrame) -> DataFrame:
    """Add ``status`` (see `Encoding.status`) and the `predict` columns (null for invalid rows)."""
    scored_df = classifier.predict(df)
    return _mask_invalid_outputs(
        scored_df, classifier.encoding, "raw_score", "probability", "prediction"
    )
