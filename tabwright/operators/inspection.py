"""Human-readable summary tables for fitted models.

A model of None means there were no training rows; its metrics are null or omitted.
"""

from collections import Counter
from collections.abc import Iterator, Sequence

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    GBTClassificationModel,
    LogisticRegressionModel,
    RandomForestClassificationModel,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.operators.features import Encoding
from tabwright.operators.models import predict
from tabwright.operators.ranking import roc_auc
from tabwright.runtime import literal_frame, run_together
from tabwright.schema import LABEL
from tabwright.sources.storage import new_temp_path


def coefficients(
    spark: SparkSession, model: LogisticRegressionModel | None, encoding: Encoding
) -> DataFrame:
    """Return the intercept and each feature slot's coefficient, on the original feature scale."""
    weights = (
        [] if model is None else list(enumerate(model.coefficients.toArray().tolist()))
    )
    weights_df = literal_frame(spark, weights, "slot int, coefficient double")
    intercept = [("intercept", None, None if model is None else model.intercept)]
    intercept_df = literal_frame(
        spark, intercept, "term string, slot int, coefficient double"
    )
    return intercept_df.unionByName(
        encoding.terms(spark).join(weights_df, "slot", "left")
    ).orderBy("slot")


def training_summary(
    model: LogisticRegressionModel | None, train_df: DataFrame
) -> DataFrame:
    """Return the mean log loss per iteration, then the final model's exact AUC and accuracy."""
    spark = train_df.sparkSession
    predictions_df = predict(model, train_df)
    ddl = "metric string, iteration int, value double"
    if model is None:
        return literal_frame(spark, [], ddl)
    is_correct = (F.col("prediction") == F.col(LABEL)).cast("double")
    auc, accuracy = run_together(
        spark,
        [
            lambda: roc_auc(predictions_df, "probability", LABEL).first().auc,
            lambda: predictions_df.agg(F.avg(is_correct)).first()[0],
        ],
    )
    rows = [("objective", *step) for step in enumerate(model.summary.objectiveHistory)]
    last_iteration = len(rows) - 1
    rows += [("auc", last_iteration, auc), ("accuracy", last_iteration, accuracy)]
    return literal_frame(spark, rows, ddl)


def extract_tree_rules(
    spark: SparkSession,
    model: DecisionTreeClassificationModel | None,
    encoding: Encoding,
) -> DataFrame:
    """Return one row per node with its split condition, training row counts and majority class.

    Node 1 is the root. From node ``i``, rows whose ``term`` is at most ``threshold`` go to node
    ``2i`` and the others to ``2i + 1``; a category's term is 1 on a match and 0 otherwise.
    """
    nodes = {}
    if model is not None:
        # Saving the model is the only public way to read its nodes; max depth bounds the collect.
        model.save(model_path := new_temp_path(spark, "tree"))
        nodes = {
            node.id: node for node in spark.read.parquet(f"{model_path}/data").collect()
        }

    def traverse(node, node_id: int) -> Iterator[tuple]:
        n_negative, n_positive = map(round, node.impurityStats)
        node_stats = n_negative + n_positive, n_positive, int(n_positive > n_negative)
        if node.leftChild < 0:
            yield node_id, None, None, *node_stats
            return
        children = [nodes[node.leftChild], nodes[node.rightChild]]
        (threshold,) = node.split.leftCategoriesOrThreshold
        if node.split.numCategories > 0:
            # A one-hot split stores the category that goes left; swap the children if it is 1.
            children = children[::-1] if threshold == 1 else children
            threshold = 0.5
        yield node_id, node.split.featureIndex, threshold, *node_stats
        for child_id, child in enumerate(children, start=2 * node_id):
            yield from traverse(child, child_id)

    ddl = "node_id int, slot int, threshold double, n_rows long, n_positive long, prediction int"
    rules_df = literal_frame(spark, list(traverse(nodes[0], 1)) if nodes else [], ddl)
    joined_df = rules_df.join(encoding.terms(spark), "slot", "left")
    return joined_df.select("node_id", "term", *rules_df.columns[2:]).orderBy("node_id")


def feature_importance(
    spark: SparkSession,
    model: RandomForestClassificationModel | None,
    encoding: Encoding,
    columns: Sequence[str],
) -> DataFrame:
    """Rank ``columns`` by their share of the model's total impurity reduction.

    A categorical column's slots are summed, so it ranks as one feature alongside numeric columns.
    """
    importances = Counter(dict.fromkeys(columns, 0.0))
    if model is not None:
        slot_importances = model.featureImportances.toArray()
        importances.update(
            {
                name: float(slot_importances[slots].sum())
                for name, slots in encoding.slots.items()
            }
        )
    rows = [
        (name, importance, rank)
        for rank, (name, importance) in enumerate(importances.most_common(), start=1)
    ]
    return literal_frame(spark, rows, "column_name string, importance double, rank int")


def boosting_losses(
    model: GBTClassificationModel | None,
    train_df: DataFrame,
    test_df: DataFrame,
    n_trees: int,
) -> DataFrame:
    """Return mean train and test log loss for rounds 1 to ``n_trees``; null for an empty set."""

    def compute_losses(df: DataFrame) -> tuple[int, list]:
        n_rows = df.count()
        if n_rows == 0 or model is None:
            return n_rows, [None] * n_trees
        # One pass evaluates every boosting round. MLlib's loss is twice the log loss.
        return n_rows, [loss / 2 for loss in model.evaluateEachIteration(df)]

    spark = train_df.sparkSession
    (n_train, train_losses), (n_test, test_losses) = run_together(
        spark, [lambda: compute_losses(train_df), lambda: compute_losses(test_df)]
    )
    rows = [
        (n_rounds, n_train, n_test, *losses)
        for n_rounds, losses in enumerate(zip(train_losses, test_losses), start=1)
    ]
    ddl = "n_rounds int, n_train bigint, n_test bigint, train_loss double, test_loss double"
    return literal_frame(spark, rows, ddl)
