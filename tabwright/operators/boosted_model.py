"""Convert trees trained in shared passes to a standard MLlib model to score, inspect and save.

The node, tree and ensemble constructors are only accessible through the JVM.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import SparkSession

Levels = Sequence[tuple[np.ndarray, np.ndarray]]


def build_gbt_model(
    estimator: GBTClassifier,
    splits: Sequence[Levels],
    leaf_stats: np.ndarray,
    n_features: int,
) -> GBTClassificationModel:
    """Build a model for ``estimator`` from each tree's per-level feature indices and thresholds.

    ``leaf_stats`` holds the count, sum and sum of squares of the residuals per tree and leaf.
    """
    jvm = SparkSession.active()._jvm
    java_array = estimator._new_java_array
    ml, double = jvm.org.apache.spark.ml, jvm.double
    leaf_cls = ml.tree.LeafNode
    internal_cls = ml.tree.InternalNode
    split_cls = ml.tree.ContinuousSplit
    calculator_cls = jvm.org.apache.spark.mllib.tree.impurity.VarianceCalculator

    def build_node(levels: Levels, leaves: np.ndarray, index: int = 0):
        count, total, sum_squares = moments = leaves.sum(axis=0).tolist()
        mean = total / count
        variance = (sum_squares - total * total / count) / count
        stats = calculator_cls(java_array(moments, double), int(count))
        left, right = np.split(leaves, [len(leaves) // 2])
        (n_left, left_total, _), (n_right, right_total, _) = left.sum(
            axis=0
        ), right.sum(axis=0)
        if not (n_left and n_right):
            return leaf_cls(mean, variance, stats)
        (feature_indices, thresholds), *sublevels = levels
        gain = (
            n_left
            * n_right
            * ((left_total / n_left - right_total / n_right) / count) ** 2
        )
        children = build_node(sublevels, left, 2 * index), build_node(
            sublevels, right, 2 * index + 1
        )
        split = split_cls(int(feature_indices[index]), float(thresholds[index]))
        return internal_cls(mean, variance, float(gain), *children, split, stats)

    tree_cls = ml.regression.DecisionTreeRegressionModel
    roots = map(build_node, splits, leaf_stats)
    trees = [
        tree_cls(f"{estimator.uid}_tree_{i}", root, n_features)
        for i, root in enumerate(roots)
    ]
    weights = [1.0] + [estimator.getStepSize()] * (len(trees) - 1)
    ensemble = ml.classification.GBTClassificationModel(
        estimator.uid,
        java_array(trees, tree_cls),
        java_array(weights, double),
        n_features,
        2,
    )
    return estimator._copyValues(GBTClassificationModel(ensemble))
