"""Test the physical plan properties that scalability depends on."""

import re

import pytest

from tabwright.plans import encoding, evaluation, intake, merging, profiles, splitting
from tabwright.runtime import with_settings
from tests.session import NO_BROADCASTS, plan_of

# Maximum (table scans, shuffles) per plan when no input is small enough to broadcast.
BUDGETS = {
    intake.validate_sample_files: (3, 1),
    merging.join_feature_sources: (2, 2),
    merging.merge_typed_samples: (3, 3),
    merging.audit_merge: (3, 2),
    merging.unmatched_users: (3, 1),
    merging.conflicting_labels: (1, 1),
    merging.approx_key_overlap: (3, 2),
    profiles.class_balance: (3, 5),
    profiles.missing_counts: (3, 2),
    profiles.describe_by_class: (1, 1),
    profiles.class_balance_by_category: (1, 3),
    encoding.one_hot_encode: (2, 2),
    encoding.unseen_categories: (2, 3),
    splitting.split_by_user: (1, 0),
    splitting.assign_folds: (1, 0),
    evaluation.roc_auc: (1, 3),
    evaluation.roc_curve: (1, 4),
    evaluation.per_class_metrics: (1, 1),
    evaluation.paired_model_comparison: (1, 4),
}

# Maximum Spark jobs run while building a plan, to compute hot keys, vocabularies and score splits.
EAGER_PASSES = dict.fromkeys(BUDGETS, 0) | {
    merging.join_feature_sources: 1,
    merging.merge_typed_samples: 1,
    profiles.describe_features: 1,
    encoding.one_hot_encode: 3,
    evaluation.roc_auc: 2,
    evaluation.roc_curve: 2,
}


@pytest.fixture
def plan_at_scale(spark, usual_dir):
    with with_settings(spark, {**NO_BROADCASTS, "spark.sql.adaptive.enabled": False}):
        yield lambda job: plan_of(job(spark, usual_dir))


@pytest.mark.parametrize("job", BUDGETS, ids=lambda job: job.__name__)
def test_job_stays_within_scan_and_shuffle_budget(plan_at_scale, job):
    plan, (max_scans, max_shuffles) = plan_at_scale(job), BUDGETS[job]
    assert 1 <= plan.count("FileScan") <= max_scans
    assert plan.count("- Exchange") <= max_shuffles
    assert not re.search("Broadcast|Cartesian|ExistingRDD", plan)
    # The only Python UDF allowed is the fallback parser for oversized JSON lines.
    assert plan.count("Python") == plan.count("ArrowEvalPython [tokens(") <= 1


@pytest.mark.parametrize("job", EAGER_PASSES, ids=lambda job: job.__name__)
def test_job_stays_within_eager_pass_budget(spark, plan_at_scale, job):
    sc = spark.sparkContext
    sc.setJobGroup(group_id := f"eager-{job.__name__}", "")
    try:
        plan_at_scale(job)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    assert len(sc.statusTracker().getJobIdsForGroup(group_id)) <= EAGER_PASSES[job]


def test_merge_audit_reads_only_join_keys(plan_at_scale):
    schemas = re.findall(r"ReadSchema: (\S+)", plan_at_scale(merging.audit_merge))
    assert schemas == ["struct<user_id:string>"] * 3


def test_filters_are_pushed_down_to_scan(plan_at_scale):
    pushed_filters = plan_at_scale(evaluation.precision_recall_f1).partition(
        "PushedFilters"
    )[2]
    assert (
        "In(label, [0,1])" in pushed_filters
        and "LessThan(probability,Infinity)" in pushed_filters
    )
