"""Helpers for inspecting query plans, input metrics and cached RDDs in the shared Spark session."""

import contextlib
import io

from pyspark.sql import DataFrame, SparkSession

from tabwright.runtime import with_settings

# Simulate joins between large tables by disabling auto-broadcast and AQE partition coalescing.
NO_BROADCASTS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


def plan_of(df: DataFrame) -> str:
    with with_settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": 1000}):
        with contextlib.redirect_stdout(io.StringIO()) as stdout:
            df.explain()
    return stdout.getvalue()


def count_input_rows(spark: SparkSession, job_group: str) -> int:
    """Return the number of input rows read by the completed jobs in a job group."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    context.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = {
        stage for job in jobs for stage in job.stageIds if tracker.getStageInfo(stage)
    }
    return sum(
        context.statusStore().lastStageAttempt(stage).inputRecords() for stage in stages
    )


def count_cached_rdds(spark: SparkSession) -> int:
    return spark.sparkContext._jsc.getPersistentRDDs().size()
