"""Training and scoring for the four MLlib classifiers.

Training data has a ``features`` vector and a ``label`` of 0 or 1. Every estimator is seeded.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

from pyspark.ml import Estimator, Model, PipelineModel, Transformer
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.operators.features import FEATURES
from tabwright.operators.fold_boosting import fit_gbt_on_all_rows, can_share_passes
from tabwright.operators.split import COPY, add_duplicate_index
from tabwright.runtime import SEED, cached, run_together
from tabwright.schema import LABEL
from tabwright.sources.storage import enable_checkpoints

THRESHOLD = 0.5

# With fewer rows, scheduling a task takes longer than running it.
ROWS_PER_TASK = 50_000
MAX_TASKS = 20_000
ROWS_PER_PASS_TASK = 1_000_000

# MLlib's GBT collects two task results per partition for every level of every tree. Coalescing
# would change its bins, so data with more partitions is trained with `fit_gbt_on_all_rows`.
MAX_BOOSTING_PARTITIONS = 20

# Each concurrent fit caches its own copy of the data; this many rows take a few hundred megabytes.
CACHED_ROWS_PER_CORE = 2_000_000
MAX_CONCURRENT_FITS = 16


class TrainingSet(NamedTuple):
    """Cached training data shared by several fits; see `training_set`."""

    rows: DataFrame
    n_rows: int

    @property
    def coalesced(self) -> DataFrame:
        """The rows coalesced into a few large partitions, for partitioning-independent passes.

        Each task returns a few kilobytes to the driver, which adds up over many passes.
        """
        cores = self.rows.sparkSession.sparkContext.defaultParallelism
        tasks_per_core = math.ceil(max(self.n_rows, 1) / (cores * ROWS_PER_PASS_TASK))
        return self.rows.coalesce(cores * tasks_per_core)


TrainingData = DataFrame | TrainingSet
FitFunction = Callable[[TrainingData], Model]


@contextmanager
def training_set(
    train: TrainingData, *extra: str, tasks: int | None = None
) -> Iterator[TrainingSet]:
    """Cache the label, features and ``extra`` columns for reuse across training passes.

    Tree bins and bootstrap samples depend on partitioning and row order, so rows are split into
    ``tasks`` partitions by a content hash and sorted by that hash. The same rows then produce the
    same model regardless of input partitioning, cluster or executor loss. The default is one
    partition per `ROWS_PER_TASK` rows.
    """
    if isinstance(train, TrainingSet):
        yield train
        return
    enable_checkpoints(train.sparkSession)
    n_rows = train.count()
    tasks = tasks or min(math.ceil(max(n_rows, 1) / ROWS_PER_TASK), MAX_TASKS)
    indexed_df = add_duplicate_index(train.select(LABEL, FEATURES, *extra))
    row_hash = F.xxhash64(LABEL, FEATURES, COPY)
    partitioned_df = (
        indexed_df.repartition(tasks, row_hash)
        .sortWithinPartitions(row_hash, *extra)
        .drop(COPY)
    )
    # Checkpoint to truncate the lineage, which every training task would otherwise carry.
    with cached(partitioned_df.checkpoint()) as rows:
        yield TrainingSet(rows, n_rows)


def choose_fit_parallelism(spark: SparkSession, n_rows: int) -> int:
    """Return how many concurrent fits of ``n_rows`` rows memory allows, with a minimum of two."""
    max_cached_rows = CACHED_ROWS_PER_CORE * spark.sparkContext.defaultParallelism
    return max(2, min(MAX_CONCURRENT_FITS, max_cached_rows // max(n_rows, 1)))


def _has_too_many_partitions(rows: DataFrame) -> bool:
    return rows.rdd.getNumPartitions() > MAX_BOOSTING_PARTITIONS


def fit(estimator: Estimator, train: TrainingData) -> Model:
    """Fit any MLlib classifier. Use ``partial(fit, estimator)`` to get a `FitFunction`."""
    with training_set(train) as train_set:
        rows, n_rows = train_set
        if not n_rows:
            raise ValueError("There are no rows to train on.")
        if can_share_passes(estimator, rows) and _has_too_many_partitions(rows):
            return fit_gbt_on_all_rows(train_set, estimator)
        if isinstance(estimator, LogisticRegression) and _has_too_many_partitions(rows):
            rows = train_set.coalesced
        if isinstance(estimator, DecisionTreeClassifier | RandomForestClassifier):
            # Saves a pass, and keeps a class-1 score even if no training row has that class.
            rows = rows.withMetadata(
                LABEL, {"ml_attr": {"type": "nominal", "num_vals": 2}}
            )
        return estimator.fit(rows)


def fit_if_possible(step: FitFunction, train: TrainingData) -> Model | None:
    """Fit a model with ``step``, or return None if the training data is empty; see `predict`."""
    with training_set(train) as train_set:
        return step(train_set) if train_set.n_rows else None


def fit_logistic(
    train: TrainingData, max_iter: int = 10, **params
) -> LogisticRegressionModel:
    """Fit a logistic regression with an intercept and no regularization."""
    return fit(LogisticRegression(maxIter=max_iter, **params), train)


def fit_tree(
    train: TrainingData, max_depth: int = 3, seed: int = SEED, **params
) -> DecisionTreeClassificationModel:
    """Fit a decision tree using Gini impurity and 32 bins."""
    return fit(DecisionTreeClassifier(maxDepth=max_depth, seed=seed, **params), train)


def fit_forest(
    train: TrainingData, seed: int = SEED, **params
) -> RandomForestClassificationModel:
    """Fit a random forest of 20 bootstrapped trees of depth 5."""
    return fit(RandomForestClassifier(seed=seed, **params), train)


def fit_boosted(
    train: TrainingData, max_iter: int = 10, seed: int = SEED, **params
) -> GBTClassificationModel:
    """Fit gradient-boosted trees of depth 5 with logistic loss and a learning rate of 0.1."""
    return fit(GBTClassifier(maxIter=max_iter, seed=seed, **params), train)


def fit_on_slots(
    step: Callable[..., Model], slots: Sequence[int], train: TrainingData
) -> PipelineModel:
    """Fit ``step`` on the feature indices in ``slots``. The model accepts full feature vectors."""
    slicer = VectorSlicer(
        inputCol=FEATURES, outputCol="chosen_features", indices=list(slots)
    )
    with training_set(train) as (rows, n_rows):
        model = step(
            TrainingSet(slicer.transform(rows), n_rows), featuresCol="chosen_features"
        )
    return PipelineModel([slicer, model])


CLASSIFIERS: dict[str, FitFunction] = {
    "logistic": fit_logistic,
    "tree": fit_tree,
    "forest": fit_forest,
    "boosted": fit_boosted,
}


def fit_models(
    train: TrainingData, fit_fns: Mapping[str, FitFunction]
) -> dict[str, Model | None]:
    """Run `fit_if_possible` for several classifiers concurrently on one cached training set."""
    with training_set(train) as train_set:
        spark = train_set.rows.sparkSession
        jobs = [
            partial(fit_if_possible, fit_fn, train_set) for fit_fn in fit_fns.values()
        ]
        models = run_together(
            spark, jobs, choose_fit_parallelism(spark, train_set.n_rows)
        )
    return dict(zip(fit_fns, models))


def predicted_class(probability: Column) -> Column:
    """Return 1 if the probability exceeds `THRESHOLD` and 0 otherwise, preserving nulls."""
    return (probability > THRESHOLD).cast("int")


def predict(model: Transformer | None, df: DataFrame) -> DataFrame:
    """Add the class-1 ``raw_score`` and ``probability``, and the ``prediction``.

    The raw score is model-specific: log-odds for logistic regression, the leaf's class count for a
    tree, the summed leaf probabilities for a forest and half the log-odds for boosted trees. If
    ``model`` is None, all three columns are null.
    """
    if model is None:
        null_score = F.lit(None).cast("double")
        scores = {"raw_score": null_score, "probability": null_score}
        return df.withColumns({**scores, "prediction": predicted_class(null_score)})
    raw_score, probability = (
        vector_to_array(name)[1] for name in ("rawPrediction", "probability")
    )
    scores = {
        "rawPrediction": raw_score,
        "probability": probability,
        "prediction": predicted_class(probability),
    }
    return (
        model.transform(df)
        .withColumns(scores)
        .withColumnRenamed("rawPrediction", "raw_score")
    )


def predict_all(models: Mapping[str, Transformer | None], df: DataFrame) -> DataFrame:
    """Score ``df`` in a single pass, returning the label and scores per input row and ``model``."""
    score_columns = []
    for name, model in models.items():
        score = F.struct(
            F.lit(name).alias("model"), "raw_score", "probability", "prediction"
        )
        score_columns.append(f"_score_{len(score_columns)}")
        df = predict(model, df).select(*df.columns, score.alias(score_columns[-1]))
    return df.select(LABEL, F.inline(F.array(*score_columns)))
