"""Compare each exact-result job with its reference SQL on typical, edge-case and empty tables."""

import pytest

from tabwright.plans import (
    encoding,
    encoding_sql,
    evaluation,
    evaluation_sql,
    intake,
    intake_sql,
    merging,
    merging_sql,
    profiles,
    profiles_sql,
    samples_sql,
    splitting,
    splitting_sql,
)
from tests.compare import assert_matches_sql

SQL_BY_JOB = {
    intake.validate_sample_files: intake_sql.FILE_VALIDATION_RESULTS,
    intake.quarantine_malformed_lines: intake_sql.MALFORMED_LINES,
    intake.cast_loss_report: intake_sql.CAST_FAILURES,
    merging.join_feature_sources: merging_sql.JOINED_FEATURES,
    merging.merge_typed_samples: samples_sql.TYPED_SAMPLES,
    merging.audit_merge: merging_sql.JOIN_AUDIT,
    merging.shape_and_schema_report: merging_sql.STAGE_SHAPES,
    merging.unmatched_users: merging_sql.UNMATCHED_USERS,
    merging.repeated_user_keys: merging_sql.DUPLICATE_USERS,
    merging.conflicting_labels: merging_sql.CONFLICTING_LABELS,
    merging.merge_loss_by_class: merging_sql.LABEL_JOIN_OUTCOMES,
    profiles.class_balance: profiles_sql.CLASS_BALANCE,
    profiles.missing_counts: profiles_sql.MISSING_COUNTS,
    profiles.describe_features: profiles_sql.FEATURE_STATISTICS,
    profiles.value_domains: profiles_sql.VALUE_DOMAINS,
    profiles.describe_by_class: profiles_sql.STATISTICS_BY_CLASS,
    profiles.class_balance_by_category: profiles_sql.BALANCE_BY_CATEGORY,
    encoding.validate_model_rows: encoding_sql.ROW_PROBLEMS,
    encoding.index_categories: encoding_sql.CATEGORY_INDEX,
    encoding.one_hot_encode: encoding_sql.ONE_HOT_VECTORS,
    encoding.prepare_model_input: encoding_sql.MODEL_INPUT,
    encoding.assemble_train_test_sets: encoding_sql.TRAIN_TEST_VECTORS,
    encoding.encode_new_samples: encoding_sql.REQUEST_VECTORS,
    encoding.unseen_categories: encoding_sql.UNSEEN_CATEGORIES,
    splitting.random_split: splitting_sql.SPLITS_BY_ROW,
    splitting.split_by_user: splitting_sql.SPLITS_BY_USER,
    splitting.assign_folds: splitting_sql.TRAINING_FOLDS,
    splitting.split_balance: splitting_sql.SPLIT_BALANCE,
    evaluation.roc_auc: evaluation_sql.AUC_BY_MODEL,
    evaluation.auc_by_category: evaluation_sql.AUC_BY_CATEGORY,
    evaluation.auc_confidence_interval: evaluation_sql.AUC_INTERVALS,
    evaluation.roc_curve: evaluation_sql.CURVE_POINTS,
    evaluation.precision_recall_area: evaluation_sql.PRECISION_RECALL_AREA,
    evaluation.best_f1_threshold: evaluation_sql.BEST_F1_THRESHOLD,
    evaluation.precision_recall_f1: evaluation_sql.POSITIVE_CLASS_METRICS,
    evaluation.per_class_metrics: evaluation_sql.PER_CLASS_METRICS,
    evaluation.paired_model_comparison: evaluation_sql.PAIRED_OUTCOMES,
    evaluation.single_feature_auc: evaluation_sql.AUC_BY_FEATURE,
}


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), data_dir, SQL_BY_JOB[job])
