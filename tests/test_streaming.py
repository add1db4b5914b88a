"""Test incremental loads, restarts and crash recovery for streaming jobs and the user table."""

import os
from datetime import date, datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tabwright.operators import incremental
from tabwright.operators.confusion import get_valid_predictions, precision_recall_f1
from tabwright.operators.profiling import profile_columns
from tabwright.plans import user_table
from tabwright.plans.intake_sql import MALFORMED_LINES
from tabwright.plans.samples_sql import DATED_SAMPLES
from tabwright.plans.scoring import score_requests, train_and_save
from tabwright.runtime import run_together
from tabwright.schema import JSON_RECORD_SCHEMA, SOURCE_TABLES, USER_ROLES
from tabwright.sources import batch_table
from tabwright.sources.inbox import Inbox
from tabwright.sources.json_lines import parse_json
from tabwright.sources.tables import read_table
from tabwright.streaming import ingest, monitors
from tabwright.streaming.scoring import score_arriving_samples
from tabwright.streaming.sinks import Target
from tests import odd_tables
from tests.compare import assert_matches_sql, assert_rows
from tests.session import plan_of, count_input_rows

MONDAY = datetime(2025, 3, 3, 23, 59)
TUESDAY = datetime(2025, 3, 4)


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, f"{tmp_path}/inbox", files_per_batch=1)


@pytest.fixture
def target(tmp_path):
    return Target(f"{tmp_path}/job", state_partitions=2)


@pytest.fixture
def deliver(tmp_path):
    def write_delivery(delivery, **tables):
        for table, rows in tables.items():
            odd_tables.write_rows(tmp_path / "inbox" / delivery / table, table, rows)

    return write_delivery


@pytest.fixture
def run_with_a_crash(inbox, target, deliver, tmp_path):
    """Process two deliveries, delete the second checkpoint commit, then restart with a third."""

    def run(job, deliveries):
        deliver("a", **deliveries[0])
        deliver("b", **deliveries[1])
        job(inbox, target).run()
        commits = list((tmp_path / "job/checkpoint/commits").glob("*1*"))
        assert commits
        for commit in commits:
            commit.unlink()
        deliver("c", **deliveries[2])
        return job(inbox, target).run()

    return run


def split_into_three_deliveries(*tables):
    rows = odd_tables.rows()
    return [{table: rows[table][offset::3] for table in tables} for offset in range(3)]


def make_label_rows(*rows):
    return [dict(zip(("user_id", "label", "loaded_at"), row)) for row in rows]


LABEL_DELIVERIES = [
    {
        "user_labels": make_label_rows(
            ("late", "1", TUESDAY), ("tie", "0", MONDAY), (None, "1", MONDAY)
        )
    },
    {
        "user_labels": make_label_rows(
            ("fixed", "1", MONDAY), ("tie", "1.0", MONDAY), ("bad", "2", MONDAY)
        )
    },
    {
        "user_labels": make_label_rows(
            ("late", "0", MONDAY), ("fixed", "0", TUESDAY), ("tie", "?", TUESDAY)
        )
    },
]


def test_json_lines_are_parsed_or_quarantined(spark, odd_dir, run_with_a_crash, target):
    ingested_df = run_with_a_crash(
        ingest.ingest_json_features, split_into_three_deliveries("json_lines")
    )
    parsed_df = parse_json(read_table(spark, odd_dir, "json_lines"), JSON_RECORD_SCHEMA)
    assert_rows(
        ingested_df,
        parsed_df.filter("reason IS NULL").select("file_name", "line_no", "record.*"),
    )
    malformed_sql = (
        f"SELECT * EXCLUDE (source) FROM ({MALFORMED_LINES}) WHERE source = 'json'"
    )
    assert_matches_sql(ingest.read_quarantine(spark, target), odd_dir, malformed_sql)


def test_merge_emits_each_joined_row_exactly_once(odd_dir, run_with_a_crash):
    first, second, third = split_into_three_deliveries(*SOURCE_TABLES.values())
    third["user_labels"] += first.pop("user_labels") + second.pop("user_labels")
    merged_df = run_with_a_crash(ingest.merge_arriving_sources, [first, third, second])
    assert_matches_sql(merged_df, odd_dir, DATED_SAMPLES)


@pytest.mark.parametrize("first", range(3))
def test_merge_resumes_regardless_of_source_arrival_order(
    odd_dir, inbox, target, deliver, first
):
    tables = list(SOURCE_TABLES.values())
    rows = odd_tables.rows()
    for table in tables[first:] + tables[:first]:
        deliver(table, **{table: rows[table]})
        merged_df = ingest.merge_arriving_sources(inbox, target).run()
    assert_matches_sql(merged_df, odd_dir, DATED_SAMPLES)


def test_merge_scans_history_once_per_batch_and_bounds_folder_count(
    spark, odd_dir, inbox, target, deliver, tmp_path, monkeypatch
):
    scans, rows = [], odd_tables.rows()

    def prefilter_spy(history_df, keys_df, key, original=incremental.prefilter):
        scans.append({path.split("/")[-2] for path in history_df.inputFiles()})
        return original(history_df, keys_df, key)

    monkeypatch.setattr(incremental, "prefilter", prefilter_spy)
    for batch_id in range(30):
        deliver(
            f"{batch_id:02}",
            **{name: rows[name][batch_id::30] for name in SOURCE_TABLES.values()},
        )
        if batch_id == ingest.MAX_ARRIVAL_FOLDERS:
            # Delete the checkpoint commit of the batch that compacted the history to force a replay.
            ingest.merge_arriving_sources(inbox, target).run()
            for commit in (tmp_path / "job/checkpoint/commits").glob(f"*{batch_id}*"):
                commit.unlink()
    assert_matches_sql(
        ingest.merge_arriving_sources(inbox, target).run(), odd_dir, DATED_SAMPLES
    )
    assert len(scans) == len(SOURCE_TABLES) * 31
    assert max(map(len, scans)) < ingest.MAX_ARRIVAL_FOLDERS


def make_user_rows(*user_ids):
    return [{"user_id": user_id, "loaded_at": MONDAY} for user_id in user_ids]


def make_rows_for_all_sources(*user_ids):
    return dict.fromkeys(SOURCE_TABLES.values(), make_user_rows(*user_ids))


def test_batch_is_not_rescanned_to_count_rows_or_filter_empty_history(
    spark, inbox, target, deliver
):
    def merge_and_count_reads(delivery, **tables):
        deliver(delivery, **tables)
        query = ingest.merge_arriving_sources(inbox, target).start()
        query.awaitTermination()
        return count_input_rows(spark, str(query.runId))

    # The first 300 rows are read three times: for the write, hot key detection and the join.
    assert (
        merge_and_count_reads(
            "a", **make_rows_for_all_sources(*(f"a{n}" for n in range(100)))
        )
        == 3 * 300
    )
    # The next 30 are each also read to build two prefilters, and the history is scanned once.
    assert (
        merge_and_count_reads(
            "b", **make_rows_for_all_sources(*(f"b{n}" for n in range(10)))
        )
        == 5 * 30 + 300
    )


def test_large_batch_prefilters_scan_only_their_key_hash_range(
    inbox, target, deliver, monkeypatch
):
    plans, user_ids = [], [f"u{n}" for n in range(20)]

    def prefilter_spy(history_df, keys_df, key, original=incremental.prefilter):
        plans.append(plan_of(keys_df))
        return original(history_df, keys_df, key)

    deliver(
        "a",
        base_features=make_user_rows(*user_ids),
        extra_features=make_user_rows(*user_ids),
    )
    ingest.merge_arriving_sources(inbox, target).run()
    monkeypatch.setattr(incremental, "FILTER_WORDS", 2)
    monkeypatch.setattr(incremental, "prefilter", prefilter_spy)
    monkeypatch.setattr(
        incremental, "run_together", partial(run_together, parallelism=1)
    )
    deliver("b", user_labels=make_user_rows(*user_ids))
    assert_rows(
        ingest.merge_arriving_sources(inbox, target).run().select("user_id"),
        zip(user_ids),
    )
    assert [plan.count("FileScan") for plan in plans] == [1] * 4
    assert all(f"LessThanOrEqual({incremental.KEY_HASH}," in plan for plan in plans)


def test_merge_handles_null_keys_duplicates_and_empty_batches(inbox, target, deliver):
    deliveries = [
        make_rows_for_all_sources(),
        make_rows_for_all_sources(None, None),
        {
            "base_features": make_user_rows("u", "u", ""),
            "user_labels": make_user_rows(None),
        },
        {
            "extra_features": make_user_rows("u", "", None),
            "user_labels": make_user_rows("u", ""),
        },
        make_rows_for_all_sources(),
        {"user_labels": make_user_rows("u", "u", "unmatched")},
    ]
    for index, tables in enumerate(deliveries):
        deliver(str(index), **tables)
        merged_df = ingest.merge_arriving_sources(inbox, target).run()
    assert_rows(merged_df.select("user_id"), zip(["u"] * 6 + [""]))


def test_restart_merges_stored_but_unmerged_batch(inbox, target, deliver, monkeypatch):
    def fail_merge(*args):
        raise OSError("interrupted")

    deliver("a", **make_rows_for_all_sources("u"))
    ingest.merge_arriving_sources(inbox, target).run()
    deliver("b", user_labels=make_user_rows("u", "u", None))
    with monkeypatch.context() as patch:
        patch.setattr(ingest, "merge_increment", fail_merge)
        with pytest.raises(StreamingQueryException, match="interrupted"):
            ingest.merge_arriving_sources(inbox, target).run()
    assert_rows(
        ingest.merge_arriving_sources(inbox, target).run().select("user_id"), zip("uuu")
    )


def test_oversized_json_objects_are_ingested(inbox, target, deliver):
    lines = enumerate(odd_tables.OVERSIZED_JSON_LINES, 1)
    deliver(
        "a",
        json_lines=[{"file_name": "f", "line_no": n, "line_text": t} for n, t in lines],
    )
    ingested_df = ingest.ingest_json_features(inbox, target).run()
    assert_rows(
        ingested_df.select("user_id"), [("u",)] * len(odd_tables.OVERSIZED_JSON_LINES)
    )


def test_upsert_keeps_latest_valid_label_regardless_of_arrival_order(run_with_a_crash):
    monday, tuesday = MONDAY.date(), TUESDAY.date()
    expected = [("late", 1, tuesday), ("fixed", 0, tuesday), ("tie", 1, monday)]
    assert_rows(run_with_a_crash(ingest.upsert_labels, LABEL_DELIVERIES), expected)


def test_late_labels_are_counted_by_event_date(run_with_a_crash):
    monday_rows = [
        (date(2025, 3, 3), label, n, n / 6) for label, n in ((0, 2), (1, 3), (2, 1))
    ]
    tuesday_rows = [(date(2025, 3, 4), label, 1, 1 / 3) for label in (0, 1, None)]
    assert_rows(
        run_with_a_crash(monitors.watch_class_balance, LABEL_DELIVERIES),
        monday_rows + tuesday_rows,
    )


def test_daily_profile_deduplicates_requests(spark, odd_dir, run_with_a_crash):
    requests_df = read_table(spark, odd_dir, "new_samples").distinct()
    dated_df = requests_df.select(
        F.to_date("observed_at").alias("day"), *USER_ROLES.numeric
    )
    profile_df = run_with_a_crash(
        monitors.watch_feature_profile, split_into_three_deliveries("new_samples")
    )
    assert_rows(
        profile_df, profile_columns(dated_df, USER_ROLES.numeric, ["day"]).drop("dtype")
    )


def test_streaming_daily_metrics_match_batch(spark, odd_dir, run_with_a_crash):
    scores_df = get_valid_predictions(
        read_table(spark, odd_dir, "past_scores"), "probability", "label"
    )
    dated_df = scores_df.withColumn("day", F.to_date("scored_at"))
    metrics_df = run_with_a_crash(
        monitors.watch_daily_metrics, split_into_three_deliveries("past_scores")
    )
    assert_rows(
        metrics_df,
        precision_recall_f1(dated_df, "prediction", "label", ["model_name", "day"]),
    )


def test_streaming_scores_match_batch(spark, odd_dir, run_with_a_crash, tmp_path):
    model_path = f"{tmp_path}/model"
    train_and_save(spark, odd_dir, "logistic", model_path)
    job = partial(score_arriving_samples, model_path=model_path)
    batch_scores_df = score_requests(
        read_table(spark, odd_dir, "new_samples"), model_path
    )
    assert_rows(
        run_with_a_crash(job, split_into_three_deliveries("new_samples")),
        batch_scores_df,
    )


@pytest.mark.parametrize(
    "job",
    [ingest.merge_arriving_sources, ingest.upsert_labels, monitors.watch_class_balance],
)
def test_empty_inbox_returns_empty_table_and_preserves_spark_conf(
    spark, inbox, target, job
):
    original_conf = spark.conf.getAll
    assert job(inbox, target).run().count() == 0
    assert spark.conf.getAll == original_conf


def test_reads_old_files_and_skips_incomplete_deliveries(
    inbox, target, deliver, tmp_path
):
    deliver("new", user_labels=make_label_rows(("new", "1", MONDAY)))
    ingest.upsert_labels(inbox, target).run()
    deliver("_unfinished", user_labels=make_label_rows(("unfinished", "1", MONDAY)))
    deliver("old", user_labels=make_label_rows(("old", "1", MONDAY)))
    os.utime(tmp_path / "inbox/old/user_labels/part-0.parquet", (1e9, 1e9))
    assert_rows(
        ingest.upsert_labels(inbox, target).run().select("user_id"), zip(["new", "old"])
    )


def test_running_stream_updates_table_after_each_delivery(inbox, deliver, tmp_path):
    (tmp_path / "inbox").mkdir()
    stream = ingest.upsert_labels(
        inbox, Target(f"{tmp_path}/job", every="100 milliseconds")
    )
    query = stream.start()
    try:
        for delivery, row in {
            "a": ("u", "1", MONDAY),
            "b": ("u", "0", TUESDAY),
        }.items():
            deliver(f"_{delivery}", user_labels=make_label_rows(row))
            (tmp_path / f"inbox/_{delivery}").rename(tmp_path / "inbox" / delivery)
            query.processAllAvailable()
            assert_rows(stream.read(), [("u", int(row[1]), row[2].date())])
    finally:
        query.stop()


def fail_at_second_commit(monkeypatch):
    def create_marker_or_fail(spark, path, original=batch_table.create_marker):
        if "/000000000001." in path:
            raise OSError("interrupted")
        original(spark, path)

    monkeypatch.setattr(batch_table, "create_marker", create_marker_or_fail)


def test_uncommitted_batch_is_not_visible_to_readers(
    inbox, target, deliver, monkeypatch
):
    deliver("a", user_labels=make_label_rows(("u", "1", MONDAY)))
    deliver("b", user_labels=make_label_rows(("u", "1", MONDAY)))
    with monkeypatch.context() as patch:
        fail_at_second_commit(patch)
        stream = monitors.watch_class_balance(inbox, target)
        with pytest.raises(StreamingQueryException, match="interrupted"):
            stream.run()
    assert stream.read().first().n == 1
    assert monitors.watch_class_balance(inbox, target).run().first().n == 2


def test_user_table_requires_all_sources_and_keeps_latest_records(
    inbox, deliver, tmp_path
):
    def refresh_users():
        users_df = user_table.refresh_users(inbox, f"{tmp_path}/users")
        return users_df.select("label", "feature_1", "feature_9", "updated_day")

    def make_rows(loaded_at, **values):
        return [{"user_id": "u", "loaded_at": loaded_at, **values}]

    deliver(
        "2",
        base_features=make_rows(MONDAY, feature_1=1.0),
        user_labels=make_rows(MONDAY, label="1"),
    )
    assert_rows(refresh_users(), [])
    deliver(
        "3",
        extra_features=make_rows(MONDAY, feature_9="10")
        + make_rows(MONDAY, feature_9="9"),
    )
    assert_rows(refresh_users(), [(1, 1.0, 9.0, MONDAY.date())])
    deliver(
        "1",
        base_features=make_rows(TUESDAY),
        user_labels=make_rows(datetime(2025, 3, 1), label="0"),
    )
    assert_rows(refresh_users(), [(1, None, 9.0, TUESDAY.date())])


def test_refresh_resumes_from_first_uncommitted_delivery(
    inbox, deliver, tmp_path, monkeypatch
):
    for name, tables in zip(
        ("day 1.a", "day 2", "day 3"),
        split_into_three_deliveries(*SOURCE_TABLES.values()),
    ):
        deliver(name, **tables)
    expected = user_table.refresh_users(inbox, f"{tmp_path}/undisturbed").collect()
    with monkeypatch.context() as patch, pytest.raises(OSError, match="interrupted"):
        fail_at_second_commit(patch)
        user_table.refresh_users(inbox, f"{tmp_path}/users")
    table = user_table.user_table(inbox, f"{tmp_path}/users")
    assert table.finished_batches() == {"day 1.a"}
    assert_rows(user_table.refresh_users(inbox, table.path), expected)
    assert len(list((tmp_path / "users/commits").glob("0*"))) == 3
    user_table.apply_delivery(table, inbox, "day 1.a")
    assert_rows(user_table.read_current_users(table), expected)
