"""Grid search using cross-validated AUC.

MLlib's ``CrossValidator`` processes folds sequentially, caches a copy of the data for each, and
fits every parameter set from scratch. Here all folds read one cached table and run concurrently.
GBT parameter sets that differ only in their number of trees share a fit, because a smaller ensemble
is a prefix of a larger one. When the data exceeds a single task, GBT fits also share their passes
over it; see `fold_boosting`.
"""

import logging
import statistics
from collections import defaultdict
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from functools import partial
from itertools import product
from typing import Any, NamedTuple

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import DataFrame, SparkSession

from tabwright.operators.features import FEATURES
from tabwright.operators.fold_boosting import (
    Tree,
    fit_gbt_folds,
    can_share_passes,
    predict_ensembles,
)
from tabwright.operators.models import (
    ROWS_PER_TASK,
    FitFunction,
    TrainingSet,
    fit,
    fit_if_possible,
    choose_fit_parallelism,
    predict_all,
    training_set,
)
from tabwright.operators.ranking import roc_auc
from tabwright.operators.split import FOLDS, assign_folds
from tabwright.runtime import SEED, cached, literal_frame, run_together
from tabwright.schema import LABEL

ParamSet = dict[str, Any]

# Hyperparameter grid for gradient-boosted trees: depth, bins and number of trees.
BOOSTED_GRID = {"maxDepth": (2, 4, 6), "maxBins": (20, 60), "maxIter": (10, 20)}
BOOSTED_COLUMNS = {
    "maxDepth": "max_depth",
    "maxBins": "max_bins",
    "maxIter": "n_rounds",
}

_SQL_TYPES = {bool: "boolean", int: "int", float: "double", str: "string"}

log = logging.getLogger(__name__)


class SearchResult(NamedTuple):
    """A fit function for the best parameter set, and a results table with one row per set.

    The table has the parameters, the mean and population standard deviation of the held-out AUCs,
    and ``is_best``, with ties going to the first set. If any fold is missing a class, its AUC is
    undefined, so all means are null and treated as tied.
    """

    fit_best: FitFunction
    settings: DataFrame


def _copy_with_params(estimator: Estimator, setting: ParamSet) -> Estimator:
    return estimator.copy(
        {estimator.getParam(name): value for name, value in setting.items()}
    )


def _group_param_sets(
    estimator: Estimator, param_sets: Sequence[ParamSet]
) -> list[dict[int, ParamSet]]:
    """Group parameter sets that can share a single fit. Each group is keyed by grid index."""
    ignored_param = "maxIter" if isinstance(estimator, GBTClassifier) else None
    groups = defaultdict(dict)
    for index, params in enumerate(param_sets):
        group_key = tuple(
            value for name, value in params.items() if name != ignored_param
        )
        groups[group_key][index] = params
    return list(groups.values())


def _extract_submodel(setting: ParamSet, model: Model) -> Model:
    """Truncate a GBT model to the ``maxIter`` of ``setting``. Return other models unchanged."""
    n_trees = (
        setting.get("maxIter") if isinstance(model, GBTClassificationModel) else None
    )
    if n_trees is None or n_trees >= model.getNumTrees:
        return model
    # The ensemble constructor is only public in the JVM API.
    jvm = SparkSession.active()._jvm
    java_model = model._java_obj
    trees = java_model.trees()[:n_trees]
    weights = java_model.treeWeights()[:n_trees]
    java_class = jvm.org.apache.spark.ml.classification.GBTClassificationModel
    submodel = GBTClassificationModel(
        java_class(f"{model.uid}_{n_trees}", trees, weights)
    )
    return submodel.setFeaturesCol(model.getFeaturesCol())


def _truncate_trees(setting: ParamSet, trees: Sequence[Tree]) -> Sequence[Tree]:
    """Truncate the trees from `fit_gbt_folds` to ``maxIter``, like `_extract_submodel`."""
    return trees[: setting.get("maxIter")]


def _estimator_for_group(
    estimator: Estimator, group: Mapping[int, ParamSet]
) -> Estimator:
    max_iter_params = max(group.values(), key=lambda params: params.get("maxIter", 0))
    return _copy_with_params(estimator, max_iter_params)


def _held_out_scores(
    shared: TrainingSet,
    estimator: Estimator,
    param_sets: Sequence[ParamSet],
    folds: int,
    parallelism: int,
) -> list[DataFrame]:
    """Score each held-out fold with every parameter set, using its grid index as ``model``."""
    df = shared.rows
    # The most expensive fits are usually at the end of the grid and should start first.
    trials = list(
        product(reversed(_group_param_sets(estimator, param_sets)), range(folds))
    )
    fits = [(_estimator_for_group(estimator, group), fold) for group, fold in trials]
    # Small datasets often have tied splits, and only MLlib breaks ties the same way as the refit.
    if shared.n_rows > ROWS_PER_TASK and all(
        can_share_passes(est, df) for est, _ in fits
    ):
        fitted = fit_gbt_folds(shared, fits, parallelism)
        get_submodel, predict = _truncate_trees, predict_ensembles
    else:
        tasks = [partial(est.fit, df.filter(df.fold != fold)) for est, fold in fits]
        fitted = run_together(df.sparkSession, tasks, parallelism)
        get_submodel, predict = _extract_submodel, predict_all
    models = defaultdict(dict)
    for (group, fold), model in zip(trials, fitted):
        models[fold] |= {
            str(index): get_submodel(params, model) for index, params in group.items()
        }
    held_out = shared.coalesced
    return [
        predict(models[fold], held_out.filter(held_out.fold == fold))
        for fold in range(folds)
    ]


def _held_out_aucs(scored: DataFrame) -> dict[int, float]:
    with cached(scored.select("model", "probability", LABEL)) as scores:
        auc_rows = roc_auc(scores, "probability", LABEL, ["model"]).collect()
    return {int(row.model): row.auc for row in auc_rows}


def _folds_missing_a_class(rows: DataFrame, folds: int) -> list[int]:
    fold_ids = [fold for fold, _ in rows.select("fold", LABEL).distinct().collect()]
    return [fold for fold in range(folds) if fold_ids.count(fold) < 2]


def training_set_with_folds(
    train: DataFrame, folds: int = FOLDS, seed: int = SEED, key: str | None = None
) -> AbstractContextManager[TrainingSet]:
    """Build a `training_set` with a ``fold`` column, grouping rows by ``key`` if given."""
    df = train.select(LABEL, FEATURES, *([key] if key else []))
    return training_set(assign_folds(df, folds, seed, key), "fold")


def search_grid(
    shared: TrainingSet,
    estimator: Estimator,
    grid: Mapping[str, Sequence],
    folds: int = FOLDS,
    parallelism: int | None = None,
) -> SearchResult:
    """Evaluate every parameter combination in ``grid`` on each fold of a `training_set_with_folds`.

    ``parallelism`` is the number of concurrent fits and defaults to `choose_fit_parallelism`.
    """
    spark = shared.rows.sparkSession
    param_sets = [dict(zip(grid, values)) for values in product(*grid.values())]
    auc_stats, best_index = [(None, None)] * len(param_sets), 0
    if invalid_folds := _folds_missing_a_class(shared.coalesced, folds):
        log.warning(
            "The settings cannot be compared: the folds %s lack a class.", invalid_folds
        )
    else:
        fit_parallelism = parallelism or choose_fit_parallelism(spark, shared.n_rows)
        scored = _held_out_scores(shared, estimator, param_sets, folds, fit_parallelism)
        aucs_by_fold = run_together(
            spark, [partial(_held_out_aucs, df) for df in scored], fit_parallelism
        )
        aucs = [
            [fold_aucs[index] for fold_aucs in aucs_by_fold]
            for index in range(len(param_sets))
        ]
        auc_stats = [
            (statistics.fmean(values), statistics.pstdev(values)) for values in aucs
        ]
        best_index = max(range(len(param_sets)), key=lambda index: auc_stats[index][0])
    result_rows = [
        (*params.values(), *auc_stats[index], index == best_index)
        for index, params in enumerate(param_sets)
    ]
    param_ddl = "".join(
        f"{name} {_SQL_TYPES[type(values[0])]}, " for name, values in grid.items()
    )
    ddl = param_ddl + "mean_auc double, std_auc double, is_best boolean"
    fit_best = partial(fit, _copy_with_params(estimator, param_sets[best_index]))
    return SearchResult(fit_best, literal_frame(spark, result_rows, ddl))


def cross_validate(
    train: DataFrame,
    estimator: Estimator,
    grid: Mapping[str, Sequence],
    folds: int = FOLDS,
    seed: int = SEED,
    key: str | None = None,
    parallelism: int | None = None,
) -> tuple[Model | None, DataFrame]:
    """Return the best `search_grid` model refitted on all rows (None if empty) and the results."""
    with training_set_with_folds(train, folds, seed, key) as train_set:
        fit_best, cv_results = search_grid(
            train_set, estimator, grid, folds, parallelism
        )
        return fit_if_possible(fit_best, train_set), cv_results


def search_boosted(shared: TrainingSet) -> SearchResult:
    """Run `search_grid` for gradient-boosted trees over `BOOSTED_GRID`."""
    fit_best, cv_results = search_grid(shared, GBTClassifier(seed=SEED), BOOSTED_GRID)
    return SearchResult(fit_best, cv_results.withColumnsRenamed(BOOSTED_COLUMNS))


def select_best_params(cv_results: DataFrame) -> DataFrame:
    """Select the best parameters from `search_boosted`, with their mean AUC as ``cv_auc``."""
    cv_auc = cv_results.mean_auc.alias("cv_auc")
    return cv_results.filter("is_best").select(*BOOSTED_COLUMNS.values(), cv_auc)
