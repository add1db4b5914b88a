"""End-to-end pipeline from source tables to evaluated classifiers, with configurable columns.

The sources are merged once into ``<output>/samples``, partitioned into ``side=train``,
``side=test`` and ``side=quarantine``. Profiling, encoding and training all read that table, so the
split stays consistent across task retries. Reports are written to ``<output>/reports``. Workflows
that perform model selection save the best model to ``<output>/model``.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.operators.columns import select_model_columns
from tabwright.operators.comparison import compare_models, evaluate_models
from tabwright.operators.features import FEATURES
from tabwright.operators.keys import (
    Sources,
    audit_merge,
    count_rows_by_key,
    merged_row_count,
    rows_in,
)
from tabwright.operators.merge import merge_sources
from tabwright.operators.models import (
    CLASSIFIERS,
    FitFunction,
    fit_if_possible,
    fit_models,
)
from tabwright.operators.profiling import class_balance, schema_report
from tabwright.operators.serving import Classifier, score_with_status
from tabwright.operators.split import assign_splits, separate_splits
from tabwright.operators.tuning import (
    training_set_with_folds,
    search_boosted,
    select_best_params,
)
from tabwright.operators.validation import with_rejection_reason
from tabwright.plans.reports import profile_reports, publish
from tabwright.plans.samples import (
    EncodedSplit,
    encode_split,
    merge_typed,
    cast_sources,
)
from tabwright.runtime import run_together
from tabwright.schema import LABEL, USER_ROLES, ColumnRoles
from tabwright.sources.storage import (
    QUARANTINE,
    REASON,
    new_temp_path,
    pinned,
    write_table,
)
from tabwright.sources.tables import read_sources

DEFAULT_MODELS = ("logistic", "tree", "forest")

FitOn = Literal["train", "all"]
Reports = dict[str, DataFrame]


def _write_samples(sources: Sources, roles: ColumnRoles, output: str) -> DataFrame:
    samples = with_rejection_reason(
        assign_splits(merge_typed(sources, roles)), roles
    ).drop("bucket")
    split_col = F.when(F.isnull(REASON), samples.side).otherwise(QUARANTINE)
    return write_table(
        samples.withColumn("side", split_col), f"{output}/samples", ["side"]
    )


def _run_pipeline(
    sources: Sources,
    roles: ColumnRoles,
    fit_on: FitOn,
    output: str | None,
    train_and_evaluate: Callable[[EncodedSplit, str], Reports],
) -> Reports:
    if fit_on not in ("train", "all"):
        raise ValueError(f"fit_on must be train or all, not {fit_on!r}")
    spark = next(iter(sources.values())).sparkSession
    output = output or new_temp_path(spark, "workflow")
    samples = _write_samples(sources, roles, output).drop(REASON)

    def profile_data() -> Reports:
        reports = {
            "merge_audit": audit_merge(sources, roles.key),
            **profile_reports(samples.drop("side"), roles),
            "split_sizes": class_balance(samples, "side"),
        }
        return publish(reports, output)

    def build_models() -> Reports:
        fit_df = samples.filter(samples.side != QUARANTINE) if fit_on == "all" else None
        split = encode_split(*separate_splits(samples), roles, fit_df)
        encoded = select_model_columns(
            split.train, LABEL, roles.features, roles.key, FEATURES
        )
        reports = train_and_evaluate(split, f"{output}/model")
        return publish({"encoded_schema": schema_report(encoded), **reports}, output)

    data_reports, model_reports = run_together(spark, [profile_data, build_models])
    return data_reports | model_reports


def _with_valid_row_count(metrics: DataFrame) -> DataFrame:
    n_usable = (metrics.n_train + metrics.n_test).alias("n_usable")
    return metrics.select("model", n_usable, *metrics.columns[1:])


def run_workflow(
    sources: Sources,
    roles: ColumnRoles = USER_ROLES,
    models: Sequence[str] | Mapping[str, FitFunction] = DEFAULT_MODELS,
    fit_on: FitOn = "train",
    output: str | None = None,
) -> Reports:
    """Merge, audit, profile, split 80/20 at random, encode, train ``models`` and evaluate them.

    Returns the written reports by name, with test results under ``metrics``. The encoding is
    fitted on the training set, or on both splits when ``fit_on="all"``.
    """

    def compare(split: EncodedSplit, _model_path: str) -> Reports:
        return {
            "metrics": _with_valid_row_count(
                compare_models(split.train, split.test, models)
            )
        }

    return _run_pipeline(sources, roles, fit_on, output, compare)


def _tune(split: EncodedSplit, model_path: str) -> Reports:
    with training_set_with_folds(split.train) as train_set:
        fit_best, cv_results = search_boosted(train_set)
        models = fit_models(train_set, {"tuned": fit_best, **CLASSIFIERS})
    Classifier(split.encoding, models["tuned"]).save(model_path)
    n_train = F.lit(train_set.n_rows).cast("bigint").alias("n_train")
    metrics = evaluate_models(models, split.test)
    metrics = _with_valid_row_count(metrics.select("model", n_train, "n_test", "auc"))
    best_params = select_best_params(cv_results).withColumn("model", F.lit("tuned"))
    return {
        "grid_search": cv_results,
        "metrics": metrics.join(best_params, "model", "left"),
    }


def run_tuning_workflow(
    sources: Sources,
    roles: ColumnRoles = USER_ROLES,
    fit_on: FitOn = "train",
    output: str | None = None,
) -> Reports:
    """Like `run_workflow`, with all four classifiers plus grid-searched boosted trees (``tuned``).

    The ``grid_search`` report contains the cross-validated AUC of each hyperparameter combination.
    The tuned model is saved with its encoding as a `Classifier`.
    """
    return _run_pipeline(sources, roles, fit_on, output, _tune)


def _select_best_and_refit(split: EncodedSplit, model_path: str) -> Reports:
    metrics = _with_valid_row_count(
        compare_models(split.train, split.test, DEFAULT_MODELS)
    )
    best_name = max(metrics.collect(), key=lambda row: row.auc or 0.0).model
    model = fit_if_possible(CLASSIFIERS[best_name], split.train.unionByName(split.test))
    Classifier(split.encoding, model).save(model_path)
    is_best = (metrics.model == best_name) & (metrics.n_usable > 0)
    return {"metrics": metrics.withColumn("is_best", is_best)}


def _unlabelled_samples(sources: Sources, roles: ColumnRoles) -> DataFrame:
    """Return the merged features for keys missing from the label source."""
    feature_sources = {
        name: df for name, df in sources.items() if roles.label not in df.columns
    }
    (label_source,) = sources.keys() - feature_sources.keys()
    is_unlabelled = (rows_in(label_source) == 0) & (
        merged_row_count(feature_sources) > 0
    )
    keys = pinned(
        count_rows_by_key(sources, roles.key).filter(is_unlabelled).select(roles.key),
        "unlabelled",
    )
    return merge_sources(
        {label_source: keys, **cast_sources(feature_sources, roles)}, roles.key
    )


def predict_unlabelled(
    sources: Sources, output: str, roles: ColumnRoles = USER_ROLES
) -> DataFrame:
    """Score the keys that have all their features but no label, into ``<output>/predictions``.

    The ``model`` is that of `DEFAULT_MODELS` with the best test AUC, refitted on all usable rows
    and saved. It is null if no row is usable, and then no row has the status "ok".
    """
    metrics = _run_pipeline(sources, roles, "all", output, _select_best_and_refit)[
        "metrics"
    ]
    model_name = metrics.filter("is_best").select("model").scalar().alias("model")
    scored = score_with_status(
        Classifier.load(f"{output}/model"), _unlabelled_samples(sources, roles)
    )
    result_cols = "status", "probability", "prediction"
    predictions = scored.select(roles.key, *roles.features, model_name, *result_cols)
    return write_table(predictions, f"{output}/predictions")


def classify_loaded_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the full workflow on the three source tables and return the test metrics."""
    return run_workflow(read_sources(spark, data_dir), output=output)["metrics"]
