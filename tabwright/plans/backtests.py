"""Backtesting jobs that produce out-of-sample scores."""

from collections.abc import Mapping
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.operators.merge import merge_sources
from tabwright.operators.models import fit_logistic, choose_fit_parallelism
from tabwright.operators.ranking import roc_auc
from tabwright.operators.serving import fit_classifier
from tabwright.operators.split import FOLDS, assign_folds
from tabwright.operators.validation import is_valid
from tabwright.plans.samples import (
    cast_sources_with_load_day,
    read_valid_samples,
    with_ready_day,
)
from tabwright.runtime import literal_frame, run_together, union_all
from tabwright.schema import KEY, LABEL, USER_ROLES
from tabwright.sources.storage import pinned
from tabwright.sources.tables import read_loaded_sources


def _score_held_out_groups(
    rows: DataFrame, group_col: str, train_filters: Mapping[object, Column]
) -> DataFrame:
    """Score each group with a logistic model fitted on the rows matching its training filter."""

    def score_group(group_value, train_filter: Column) -> DataFrame:
        classifier = fit_classifier(rows.filter(train_filter), USER_ROLES, fit_logistic)
        scored = classifier.predict(rows.filter(F.col(group_col) == group_value))
        return scored.select(*rows.columns, "probability")

    spark = rows.sparkSession
    tasks = [partial(score_group, *item) for item in train_filters.items()]
    return union_all(
        run_together(spark, tasks, choose_fit_parallelism(spark, rows.count()))
    )


def out_of_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every valid sample with a logistic model fitted on the other four folds of users."""
    samples = assign_folds(read_valid_samples(spark, data_dir), key=KEY).drop(KEY)
    samples = pinned(samples, "folds", ["fold"])
    scored = _score_held_out_groups(
        samples, "fold", {fold: samples.fold != fold for fold in range(FOLDS)}
    )
    return scored.select("sample_id", LABEL, "fold", "probability")


def retrain_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a walk-forward backtest: train on all prior weeks and compute each week's AUC.

    A sample belongs to the week (starting Monday) in which its last source record was loaded. The
    merged data is written once, partitioned by week, so each fit reads only the weeks it needs.
    """
    merged = with_ready_day(
        merge_sources(
            cast_sources_with_load_day(read_loaded_sources(spark, data_dir)), KEY
        )
    )
    week_start = F.trunc("ready_day", "week").alias("week_start")
    samples = merged.filter(is_valid(USER_ROLES)).select(
        LABEL, *USER_ROLES.features, week_start
    )
    samples = pinned(samples, "weeks", ["week_start"])

    # Safe to collect: one row per calendar week, regardless of the number of samples.
    weekly_counts = sorted(samples.groupBy("week_start").count().collect())
    cumulative_counts = accumulate(n_rows for _, n_rows in weekly_counts)
    test_weeks = [
        (week, n_train, n_test)
        for (week, n_test), n_train in zip(weekly_counts[1:], cumulative_counts)
    ]
    split_sizes = literal_frame(
        spark, test_weeks, "week_start date, n_train bigint, n_test bigint"
    )
    if not test_weeks:
        return split_sizes.withColumn("auc", F.lit(None).cast("double"))
    train_filters = {week: samples.week_start < week for week, _, _ in test_weeks}
    scored = _score_held_out_groups(samples, "week_start", train_filters)
    aucs = roc_auc(scored, "probability", LABEL, ["week_start"])
    return split_sizes.join(aucs.select("week_start", "auc"), "week_start", "left")
