"""Test streaming deduplication: SQL parity, restart recovery and hash collisions."""

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tabwright.llm import jobs
from tabwright.llm.exact_dedup import deduplicate_stream, sha256
from tabwright.llm.jobs_sql import EXACT_DUPLICATE_GROUPS
from tabwright.streaming.sinks import Target
from tests.compare import assert_matches_sql, assert_rows
from tests.llm.samples import make_documents, generate_text

LONG_TEXT = generate_text(1, 200_000)
DELIVERIES = [
    [(5, "Été"), (1, "copy"), (2, None), (7, LONG_TEXT), (None, "alone")],
    [(9, "COPY"), (3, "été"), (None, ""), (8, f"{LONG_TEXT}.")],
    [(4, "ÉTé"), (9, "COPY"), (6, LONG_TEXT), (None, "alone")],
]
EXPECTED_GROUPS = [
    *[(5, 5, 2, True), (4, 5, 2, False), (3, 3, 1, True)],
    *[(1, 9, 3, False), (9, 9, 3, False), (9, 9, 3, True)],
    *[
        (2, 2, 2, True),
        (None, 2, 2, False),
        (None, None, 2, True),
        (None, None, 2, False),
    ],
    *[(7, 7, 2, True), (6, 7, 2, False), (8, 8, 1, True)],
]


def colliding(text):
    return F.length(text) % 2


@pytest.mark.parametrize("digest", [sha256, colliding])
def test_groups_duplicates_across_batches_crashes_and_hash_collisions(
    spark, tmp_path, digest
):
    source = f"{tmp_path}/in box"
    target = Target(f"{tmp_path}/job", state_partitions=2)
    for batch_id, rows in enumerate(DELIVERIES):
        make_documents(spark, rows).coalesce(1).write.mode("append").parquet(source)
        if batch_id == 2:
            # A file copied in with an old modification time must still be ingested.
            os.utime(max(Path(source).glob("part-*"), key=os.path.getmtime), (1e9, 1e9))
        groups = deduplicate_stream(spark, source, target, digest=digest).run()
        if batch_id == 1:
            for commit_file in (tmp_path / "job/checkpoint/commits").glob("*1*"):
                commit_file.unlink()
    assert_rows(groups.drop("digest", "locator"), EXPECTED_GROUPS)


def test_state_store_uses_rocksdb_and_excludes_text(spark, tmp_path):
    make_documents(spark, DELIVERIES[0]).write.parquet(f"{tmp_path}/in")
    query = deduplicate_stream(
        spark, f"{tmp_path}/in", Target(f"{tmp_path}/job")
    ).start()
    query.awaitTermination()
    (state,) = query.recentProgress[0].stateOperators
    assert state.numRowsUpdated == 5 and "rocksdbPutCount" in state.customMetrics
    state_files = (
        path
        for path in (tmp_path / "job/checkpoint/state").rglob("*")
        if path.is_file()
    )
    assert sum(path.stat().st_size for path in state_files) < len(LONG_TEXT) / 10


def test_job_matches_reference_sql(spark, usual_dir):
    sql = f"CREATE VIEW documents AS FROM '{usual_dir}/documents.parquet'; {EXACT_DUPLICATE_GROUPS}"
    assert_matches_sql(jobs.group_exact_copies(spark, usual_dir), usual_dir, sql)
