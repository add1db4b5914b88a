"""Test job output paths, table writes and upserts."""

from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tabwright.runtime import cached, is_cached, literal_frame, run_together
from tabwright.sources.batch_table import UpsertTable, obsolete_folders
from tabwright.sources.storage import new_temp_path, shared_root, write_table
from tests.compare import assert_rows


def make_fake_session(master, conf):
    """Return a SparkSession stub with only the attributes needed to resolve output paths."""
    sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=sc, conf=conf)


def test_temp_paths_are_unique_and_under_configured_shared_root():
    session = make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    first = new_temp_path(session, "job")
    second = new_temp_path(session, "job")
    assert first != second and first.startswith("hdfs:///shared/job-")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_root_requires_checkpoint_dir_outside_local_mode(master):
    assert shared_root(make_fake_session("local[2]", {})).startswith("file:")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(make_fake_session(master, {}))


def test_write_table_does_not_overwrite_existing_data(spark, tmp_path):
    stored_df = write_table(spark.range(3), f"{tmp_path}/table")
    with pytest.raises(AnalysisException, match="already exists"):
        write_table(spark.range(1), f"{tmp_path}/table")
    assert stored_df.count() == 3


def test_compacting_upserts_into_snapshots_preserves_data(spark, tmp_path):
    def get_max_per_key(df):
        return df.groupBy("k").agg(F.max("v").alias("v"))

    def make_batch(*rows):
        return literal_frame(spark, rows, "k int, v int")

    table = UpsertTable(
        spark, str(tmp_path), make_batch().schema, get_max_per_key, max_changes=2
    )
    expected = {}
    assert_rows(table.read(), [])
    for batch_id in range(5):
        rows = [(0, batch_id), (1, -batch_id), (batch_id, 1), (batch_id, 2)]
        table.upsert(str(batch_id), make_batch(*rows))
        for key, value in rows:
            expected[key] = max(value, expected.get(key, value))
        assert_rows(table.read(), list(expected.items()))
    assert (
        len(table.finished_batches()) == 5
        and len(obsolete_folders(spark, table.path)) == 3
    )


def test_only_outermost_cached_block_unpersists(spark):
    df = spark.range(17)
    with cached(df):
        with cached(df):
            assert is_cached(df)
        assert is_cached(df)
    assert not is_cached(df)


def test_concurrent_steps_preserve_result_order_and_propagate_job_group_and_errors(
    spark,
):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        steps = [spark.range(3).count, lambda: sc.getLocalProperty("spark.jobGroup.id")]
        assert run_together(spark, steps) == [3, "nightly"]
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    with pytest.raises(ZeroDivisionError):
        run_together(spark, [lambda: 1 / 0])


def test_write_table_preserves_column_names_with_dots_and_backticks(spark, tmp_path):
    df = spark.range(1).selectExpr("id AS day", "1 AS `meta.url`", "2 AS `a ``b```")
    stored_df = write_table(df, f"{tmp_path}/table", ["day"])
    assert (
        stored_df.columns == ["day", "meta.url", "a `b`"]
        and stored_df.collect() == df.collect()
    )
