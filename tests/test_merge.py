"""Tests for joins, join audits and profiling of joins too large to materialize."""

import pytest
from pyspark.sql import functions as F

from tabwright.operators import incremental, merge, merged_profile
from tabwright.operators.keys import audit_merge
from tabwright.operators.merge import HotKey, find_hot_keys, join_on_key, merge_sources
from tabwright.runtime import literal_frame, with_settings
from tabwright.schema import KEY
from tabwright.sources.tables import read_sources
from tests.compare import assert_rows
from tests.odd_tables import SIGNED_OUT_USER
from tests.session import NO_BROADCASTS, plan_of


def make_skewed_frame(spark, n_rows, column, value=None):
    """Build a DataFrame where a third of the rows have key 0 and all other keys are unique."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    value = F.col("id") if value is None else value
    return spark.range(n_rows, numPartitions=32).select(
        key.alias("k"), value.alias(column)
    )


def test_join_drops_null_and_unmatched_keys_and_fans_out_duplicates(spark):
    left = literal_frame(
        spark, [("a", 1), ("a", 2), ("b", 3), (None, 4)], "k string, x int"
    )
    right = literal_frame(
        spark, [(5, "a"), (6, "a"), (7, "B"), (8, None)], "y int, k string"
    )
    joined_df = join_on_key(left, right, "k")
    assert joined_df.columns == ["k", "x", "y"]
    assert_rows(joined_df, [("a", x, y) for x in (1, 2) for y in (5, 6)])


def test_join_rejects_mismatched_key_types_and_overlapping_columns(spark):
    df = spark.range(1).select(F.col("id").alias("k"), F.lit(1).alias("x"))
    with pytest.raises(ValueError, match="type of k"):
        join_on_key(df, df.select(df.k.cast("string")), "k")
    with pytest.raises(ValueError, match=r"\['x'\]"):
        join_on_key(df, df, "k")


@pytest.mark.parametrize("scattered_in", ["base", "extra", "labels"])
def test_salting_does_not_change_join_result(spark, odd_dir, scattered_in):
    sources = read_sources(spark, odd_dir)
    hot_keys = [HotKey(SIGNED_OUT_USER, scattered_in, 7), HotKey("", "extra", 2)]
    hot_keys += [HotKey("u1", "base", 3), HotKey("absent", "labels", 5)]
    assert_rows(merge_sources(sources, KEY, hot_keys), merge_sources(sources, KEY, []))


def test_hot_key_is_attributed_to_source_with_highest_key_count(spark):
    sources = {
        "small": make_skewed_frame(spark, 300, "x"),
        "large": make_skewed_frame(spark, 90_000, "y"),
    }
    ((value, source, n_salts),) = find_hot_keys(sources, "k")
    assert (value, source) == (0, "large") and n_salts >= 8


def test_hot_key_caused_only_by_join_fanout_is_detected(spark):
    sources = {name: make_skewed_frame(spark, 6_000, name) for name in "xy"}
    assert [hot_key.value for hot_key in find_hot_keys(sources, "k")] == [0]
    assert merge_sources(sources, "k").count() == 2_000**2 + 4_000


def test_low_frequency_keys_with_high_fanout_are_all_salted(spark):
    df = spark.range(4000).select((F.col("id") % 20).alias("k"), "id")
    hot_keys = find_hot_keys({name: df.toDF("k", name) for name in "xyz"}, "k")
    assert sorted(hot_key.value for hot_key in hot_keys if hot_key.salts >= 8) == list(
        range(20)
    )


def test_thousands_of_hot_keys_are_all_salted(spark):
    df = spark.range(160_000).select((F.col("id") % 2000).alias("k"), "id")
    sources = {name: df.toDF("k", name) for name in "xy"}
    hot_keys = find_hot_keys(sources, "k")
    assert sum(hot_key.salts > 1 for hot_key in hot_keys) == 2000
    assert merge_sources(sources, "k", hot_keys).count() == 2000 * 80**2


def test_unlabeled_hot_key_is_dropped_before_join(spark):
    sources = {name: make_skewed_frame(spark, 900_000, name) for name in "xy"}
    sources["labels"] = spark.range(1, 900_000).toDF("k")
    assert [
        (hot_key.value, hot_key.salts) for hot_key in find_hot_keys(sources, "k")
    ] == [(0, 0)]
    assert merge_sources(sources, "k").count() == 600_000


def test_keys_beyond_max_hot_keys_are_still_joined(spark, monkeypatch):
    monkeypatch.setattr(merge, "MAX_HOT_KEYS", 2)
    left = spark.range(60_000).select((F.col("id") % 5).alias("k"), "id")
    sources = {"left": left, "right": spark.range(5).toDF("k")}
    assert len(find_hot_keys(sources, "k")) == 2
    assert merge_sources(sources, "k").distinct().count() == 60_000


@pytest.mark.parametrize("copies", [False, True])
def test_hot_key_is_distributed_across_partitions(spark, copies):
    sources = {
        "base": make_skewed_frame(spark, 120_000, "x", F.lit(1) if copies else None),
        "extra": spark.range(120_000).select(
            F.col("id").alias("k"), F.lit(2).alias("y")
        ),
        "labels": spark.range(120_000).select(
            F.col("id").alias("k"), F.lit(3).alias("z")
        ),
    }
    with with_settings(spark, NO_BROADCASTS):
        merged = merge_sources(sources, "k")
        assert plan_of(merged).count("Exchange") == len(sources)
        sizes = [
            row["count"]
            for row in merged.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(sizes) == 120_000 and max(sizes) < 0.22 * sum(sizes)


def test_salting_is_deterministic_when_task_retry_reorders_rows(spark):
    skewed_df = make_skewed_frame(spark, 3000, "x")
    lookup_df = spark.range(1).toDF("k")

    def get_partition_ids(df):
        merged = merge_sources(
            {"rows": df, "partner": lookup_df}, "k", [HotKey(0, "rows", 16)]
        )
        return merged.select("x", F.spark_partition_id())

    with with_settings(spark, NO_BROADCASTS):
        reordered_df = get_partition_ids(skewed_df.sortWithinPartitions(F.desc("x")))
        assert "DESC" in plan_of(reordered_df)
        assert_rows(reordered_df, get_partition_ids(skewed_df))


@pytest.mark.parametrize("words", [1, 1 << 10])
def test_prefilter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words
):
    monkeypatch.setattr(incremental, "FILTER_WORDS", words)
    filtered_df = incremental.prefilter(spark.range(100_000), spark.range(5000), "id")
    assert filtered_df.filter("id < 5000").count() == 5000
    assert words == 1 or filtered_df.count() < 6500


def test_false_positives_stay_low_when_batch_exceeds_single_filter_capacity(
    spark, monkeypatch
):
    monkeypatch.setattr(incremental, "FILTER_WORDS", 256)
    filtered_df = incremental.prefilter_history(
        spark.range(100_000), spark.range(5000), "id"
    )
    assert (
        filtered_df.filter("id < 5000").count() == 5000 and filtered_df.count() < 6500
    )


def test_incremental_merge_matches_full_merge(spark, odd_dir):
    sources = read_sources(spark, odd_dir)
    halves = {name: df.randomSplit([1.0, 1.0], seed=1) for name, df in sources.items()}
    history, batch = (
        {name: parts[i] for name, parts in halves.items()} for i in (0, 1)
    )
    actual = merge_sources(history, KEY).union(
        incremental.merge_increment(history, batch, KEY)
    )
    assert_rows(actual, merge_sources(sources, KEY))


def test_audit_detects_unmatched_key_masked_by_duplicate(spark):
    left, right = (
        literal_frame(spark, list(zip(keys)), "k string") for keys in ("ab", "aa")
    )
    audit = audit_merge({"left": left, "right": right}, "k").first()
    assert audit.row_count_preserved and not audit.keys_match
    assert (audit.left_only_keys, audit.right_only_keys, audit.duplicate_keys) == (
        1,
        0,
        1,
    )


def test_trillion_row_join_is_audited_and_profiled_without_materializing(spark):
    sources = {
        "base": make_skewed_frame(spark, 30_000, "x", (F.col("id") % 2).cast("double")),
        "extra": make_skewed_frame(spark, 30_000, "y", F.when(F.col("id") > 0, 5.0)),
        "labels": make_skewed_frame(spark, 30_000, "label", F.col("id") % 2),
    }
    total = 10_000**3 + 20_000
    assert audit_merge(sources, "k").collect()[-1].joined_rows == total
    balance = merged_profile.merged_class_balance(sources, "k", "label")
    assert_rows(balance, [(0, total // 2, 0.5), (1, total // 2, 0.5)])
    missing_counts = merged_profile.merged_missing_counts(sources, "k")
    assert_rows(missing_counts.filter("n_null > 0"), [("y", 0, 10_000**2)])
    x, y = (
        merged_profile.describe_merged(sources, "k", ["x", "y"])
        .orderBy("column_name")
        .collect()
    )
    assert x[1:] == (total, total, pytest.approx(0.5), pytest.approx(0.5), 0, 1)
    assert y[1:] == (total - 10_000**2, total - 10_000**2, 5, 0, 5, 5)
    quantiles = merged_profile.merged_quantiles(sources, "k", ["x"], [49, 51])
    assert_rows(quantiles, [("x", 49, total, 0.0), ("x", 51, total, 1.0)])
