"""Daily monitoring reports maintained as streaming aggregations.

There is no watermark, so late rows always count toward their own day. The aggregations keep one
state row per day and group.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import functions as F

from tabwright.operators.confusion import get_valid_predictions, precision_recall_f1
from tabwright.operators.incremental import deduplicate_by_key
from tabwright.operators.profiling import profile_columns, with_fraction
from tabwright.plans.samples import cast_source
from tabwright.schema import LABEL, USER_ROLES
from tabwright.sources.inbox import Inbox
from tabwright.streaming.sinks import StreamingJob, Target

DAILY_STATE_PARTITIONS = 2


def _with_daily_state_partitions(target: Target) -> Target:
    """Default the number of state partitions to `DAILY_STATE_PARTITIONS`.

    Rows are pre-aggregated before the shuffle, so more partitions would only add files per batch.
    """
    return replace(
        target, state_partitions=target.state_partitions or DAILY_STATE_PARTITIONS
    )


def watch_class_balance(inbox: Inbox, target: Target) -> StreamingJob:
    """Count incoming labels per day and class, with each class's fraction of the daily total."""
    labels = cast_source(inbox.stream("user_labels"))
    counts = labels.groupBy(F.to_date("loaded_at").alias("day"), LABEL).agg(
        F.count("*").alias("n")
    )
    return _with_daily_state_partitions(target).keep_current(
        counts, partial(with_fraction, within=["day"])
    )


def watch_feature_profile(inbox: Inbox, target: Target) -> StreamingJob:
    """Track missing values and statistics for each numeric feature per observation day.

    Redelivered requests are deduplicated by ``request_id``.
    """
    features_df = inbox.stream("new_samples").select(
        "request_id", F.to_date("observed_at").alias("day"), *USER_ROLES.numeric
    )
    deduped_df = deduplicate_by_key(features_df, "request_id").drop("request_id")
    profile_df = profile_columns(deduped_df, USER_ROLES.numeric, ["day"])
    return target.keep_current(
        profile_df.drop("dtype").withColumnRenamed("n_rows", "n_requests")
    )


def watch_daily_metrics(inbox: Inbox, target: Target) -> StreamingJob:
    """Track confusion counts, precision, recall and F1 per model and scoring day."""
    scores_df = get_valid_predictions(inbox.stream("past_scores"), "probability", LABEL)
    dated_scores_df = scores_df.withColumn("day", F.to_date("scored_at"))
    metrics_df = precision_recall_f1(
        dated_scores_df, "prediction", LABEL, ["model_name", "day"]
    )
    return _with_daily_state_partitions(target).keep_current(metrics_df)
