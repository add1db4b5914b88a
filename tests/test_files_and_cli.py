"""Tests for the file-based jobs and the CLI."""

from functools import partial
from itertools import groupby

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tabwright import cli
from tabwright.operators.models import fit_tree
from tabwright.operators.validation import is_valid
from tabwright.plans import files, workflow
from tabwright.plans.intake_sql import FILE_VALIDATION_RESULTS, MALFORMED_LINES
from tabwright.plans.profiles_sql import CLASS_BALANCE
from tabwright.plans.samples_sql import IS_VALID, TYPED_SAMPLES
from tabwright.schema import USER_ROLES, ColumnRoles
from tests import brute_force, odd_tables
from tests.compare import assert_matches_sql, assert_rows, query


@pytest.fixture(scope="module")
def folder(usual_dir, tmp_path_factory):
    """Rebuild the daily input files from the raw line tables and return their directory."""
    folder = tmp_path_factory.mktemp("samples")
    for table in ("json_lines", "marker_lines", "label_lines"):
        lines = query(usual_dir, f"FROM {table} ORDER BY file_name, line_no").fetchall()
        for name, rows in groupby(lines, key=lambda row: row[0]):
            (folder / name).write_bytes("".join(f"{row[2]}\n" for row in rows).encode())
    return str(folder)


@pytest.fixture(scope="module")
def usable(spark, folder):
    return files.merge_files(spark, folder).where(is_valid(USER_ROLES)).toPandas()


@pytest.fixture
def small_folder(tmp_path):
    """Write three synthetic files, each with one malformed line. One user has no label."""
    file_contents = {
        "s.json": '{"user_id":1,"feature_1":"2.5","feature_2":"A"}\n{"user_id":"2"}\n\n{"user_id',
        "s.custom": "user_id=1feature_10=xfeature_9=9\nuser_id=2feature_9=1feature_10=1\nuser_id=3",
        "s.tsv": "1\t1.0\n1\t0\n2",
    }
    (tmp_path / "in").mkdir()
    for name, text in file_contents.items():
        (tmp_path / "in" / name).write_text(text)
    return f"{tmp_path}/in"


def read_report(output, name):
    return pq.read_table(f"{output}/reports/{name}").to_pandas()


def assert_plausible_metrics(metrics, valid_df, model_names):
    assert sorted(metrics.model) == sorted(model_names)
    ((n_usable, n_train, n_test),) = set(
        zip(metrics.n_usable, metrics.n_train, metrics.n_test)
    )
    assert n_usable == len(valid_df) == n_train + n_test
    assert abs(n_train - 0.8 * n_usable) <= 5 * (0.16 * n_usable) ** 0.5
    auc_gains = metrics.set_index("model").auc - brute_force.best_single_feature_auc(
        valid_df
    )
    assert auc_gains["tree"] >= -0.1 and auc_gains.drop("tree").min() >= 0.03


def test_merge_files_writes_samples_audit_and_quarantine(spark, small_folder, tmp_path):
    output = f"{tmp_path}/out"
    files.merge_files(spark, small_folder, output)
    features = (2.5, "A", *[None] * 6, 9.0, None)
    assert_rows(
        spark.read.parquet(f"{output}/samples"), [("1", y, *features) for y in (0, 1)]
    )
    audit = read_report(output, "merge_audit")
    assert list(audit.row_count_preserved) == [True, True]
    assert list(audit.keys_match) == [True, False]
    assert len(read_report(output, "merged_schema")) == 12
    for file_type, line in {
        "json": '{"user_id',
        "marker": "user_id=3",
        "label": "2",
    }.items():
        quarantine_df = spark.read.parquet(
            f"{output}/loaded/{file_type}/part=quarantine"
        )
        assert_rows(quarantine_df.select("line_text"), [(line,)])


def test_marker_fields_can_be_parsed_by_position(spark, small_folder, tmp_path):
    cli.main(["merge", small_folder, f"{tmp_path}/out", "--by-position"])
    merged_df = spark.read.parquet(f"{tmp_path}/out/samples")
    assert_rows(merged_df.select("feature_9", "feature_10"), [(None, 9.0)] * 2)


def test_profile_files_reports_column_stats_and_class_balance(
    spark, small_folder, tmp_path
):
    profile = files.profile_files(spark, small_folder, f"{tmp_path}/out").collect()
    column_stats = {row.column_name: row[1:] for row in profile}
    assert column_stats["feature_1"] == ("double", 2, 0, 0, 2, 2.5, 0.0, 2.5, 2.5)
    assert column_stats["feature_10"] == ("double", 2, 2, 0, 0, None, None, None, None)
    assert column_stats["label"] == ("int", 2, 0, 0, *[None] * 5)
    assert list(read_report(f"{tmp_path}/out", "class_balance").fraction) == [0.5, 0.5]


def test_profile_files_handles_user_with_10_000_lines_per_file(spark, tmp_path):
    lines = {
        "s.json": '{"user_id":"u","feature_1":2.5}',
        "s.custom": "user_id=ufeature_9=9feature_10=nan",
        "s.tsv": "u\t1",
    }
    for name, line in lines.items():
        (tmp_path / name).write_text(f"{line}\n" * 10_000)
    profile = (
        files.profile_files(spark, str(tmp_path)).toPandas().set_index("column_name")
    )
    assert set(profile.n_rows) == {10**12} == {profile.n_nan["feature_10"]}
    assert profile["mean"]["feature_1"] == 2.5


def test_unlabeled_users_are_scored_by_best_model(spark, folder, usable, tmp_path):
    cli.main(["predict", folder, str(tmp_path)])
    predictions = spark.read.parquet(f"{tmp_path}/predictions").toPandas()
    json_df, marker_df, label_df = (
        pq.read_table(f"{tmp_path}/loaded/{file_type}/part=accepted")
        .to_pandas()[["user_id"]]
        .dropna()
        for file_type in ("json", "marker", "label")
    )
    joined_ids = json_df.merge(marker_df).user_id
    assert sorted(predictions.user_id) == sorted(
        joined_ids[~joined_ids.isin(label_df.user_id)]
    )
    metrics = read_report(tmp_path, "metrics").set_index("model")
    assert (
        set(predictions.model)
        == {metrics.auc.idxmax()}
        == set(metrics.index[metrics.is_best])
    )
    assert (predictions.probability.notna() == (predictions.status == "ok")).all()
    scored_df = predictions[predictions.status == "ok"]
    baseline_probs = brute_force.sigmoid(
        brute_force.fit_logistic_newton(usable)(scored_df)
    )
    assert np.corrcoef(scored_df.probability, baseline_probs)[0, 1] >= 0.7


def test_validate_files_finds_first_malformed_line_per_file(spark, folder, usual_dir):
    results_df = files.validate_files(spark, folder)
    basename_df = results_df.withColumn(
        "file_name", F.substring_index("file_name", "/", -1)
    )
    assert_matches_sql(basename_df, usual_dir, FILE_VALIDATION_RESULTS)


def test_classify_files_accounts_for_every_line_and_row(
    spark, folder, usable, usual_dir, tmp_path, capsys
):
    cli.main(["classify", folder, str(tmp_path), "--fit-on", "all"])
    assert "logistic" in capsys.readouterr().out
    assert_plausible_metrics(
        read_report(tmp_path, "metrics"), usable, ["logistic", "tree", "forest"]
    )
    n_merged_rows = read_report(tmp_path, "merge_audit").joined_rows.iloc[-1]
    split_sizes = read_report(tmp_path, "split_sizes").set_index("side").n
    assert split_sizes["quarantine"] == n_merged_rows - len(usable)
    assert read_report(tmp_path, "class_balance").n.sum() == n_merged_rows
    assert set(read_report(tmp_path, "column_profile").n_rows) == {n_merged_rows}
    quarantine_df = spark.read.parquet(f"{tmp_path}/loaded/*/part=quarantine")
    malformed_sql = f"SELECT line_text, reason FROM ({MALFORMED_LINES})"
    assert_matches_sql(
        quarantine_df.select("line_text", "reason"), usual_dir, malformed_sql
    )


def test_tune_files_saves_best_grid_search_model(
    spark, folder, usable, usual_dir, tmp_path
):
    metrics = files.tune_files(spark, folder, str(tmp_path)).toPandas()
    assert_plausible_metrics(
        metrics, usable, ["logistic", "tree", "forest", "boosted", "tuned"]
    )
    grid = read_report(tmp_path, "grid_search")
    params = ["max_depth", "max_bins", "n_rounds"]
    best_row = grid.loc[grid.mean_auc.idxmax()]
    tuned = metrics.dropna().set_index("model")
    assert len(grid) == 12 and list(tuned.index) == ["tuned"]
    assert list(tuned.loc["tuned", [*params, "cv_auc"]]) == list(
        best_row[[*params, "mean_auc"]]
    )
    assert (
        read_report(tmp_path, "encoded_schema").set_index("position").dtype[1]
        == "vector"
    )
    cli.main(["score", usual_dir, f"{tmp_path}/model", f"{tmp_path}/scores"])
    assert (
        spark.read.parquet(f"{tmp_path}/scores").where("probability > 0.5").count() > 0
    )


def test_workflow_runs_on_loaded_sources(spark, usual_dir, tmp_path):
    metrics = workflow.classify_loaded_users(spark, usual_dir, str(tmp_path)).toPandas()
    valid_df = query(usual_dir, f"FROM ({TYPED_SAMPLES}) WHERE {IS_VALID}").df()
    assert_plausible_metrics(metrics, valid_df, ["logistic", "tree", "forest"])
    balance = spark.read.parquet(f"{tmp_path}/reports/class_balance")
    assert_matches_sql(balance, usual_dir, CLASS_BALANCE)


def test_workflow_accepts_custom_columns_and_models(spark):
    ids = spark.range(400)
    roles = ColumnRoles("id", "churned", ("plan", "age"), categorical=("plan",))
    sources = {
        "plans": ids.selectExpr(
            "id", "if(id < 100, 'free', 'paid') AS plan", "string(id) AS age"
        ),
        "outcomes": ids.selectExpr("id", "id < 100 AS churned"),
    }
    reports = workflow.run_workflow(
        sources, roles, {"stump": partial(fit_tree, max_depth=1)}, "all"
    )
    assert_rows(
        reports["metrics"].select("model", "n_usable", "auc"), [("stump", 400, 1.0)]
    )


def test_cli_runs_table_jobs(spark, odd_dir, tmp_path):
    cli.main(["run", "class_balance", odd_dir, f"{tmp_path}/a"])
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/a/result"), odd_dir, CLASS_BALANCE
    )
    cli.main(["run", "validate_model_rows", odd_dir, f"{tmp_path}/b"])
    assert (tmp_path / "b/validate_model_rows/part=quarantine").is_dir()


def test_cli_trains_model_and_scores_batch_and_stream(spark, odd_dir, tmp_path):
    model_path = f"{tmp_path}/model"
    requests = odd_tables.rows()["new_samples"]
    odd_tables.write_rows(tmp_path / "inbox/first/new_samples", "new_samples", requests)
    cli.main(["train", odd_dir, model_path, "--classifier", "tree"])
    cli.main(["score", odd_dir, model_path, f"{tmp_path}/scores"])
    stream_args = [
        "stream",
        "score_arriving_samples",
        f"{tmp_path}/inbox",
        f"{tmp_path}/job",
    ]
    with pytest.raises(SystemExit):
        cli.main(stream_args)
    cli.main([*stream_args, "--model", model_path, "--state-partitions", "2"])
    assert_rows(
        *(spark.read.parquet(f"{tmp_path}/{path}") for path in ("job/table", "scores"))
    )
