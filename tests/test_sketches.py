"""Test sketch estimates against exact results."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabwright.operators import sketches
from tabwright.plans import merging, profiles
from tabwright.plans.samples_sql import TYPED_SAMPLES
from tabwright.schema import SOURCE_TABLES, USER_ROLES
from tests.compare import query


def ids_by_source(data_dir):
    return {
        source: query(data_dir, f"SELECT user_id FROM {table}").df().user_id.dropna()
        for source, table in SOURCE_TABLES.items()
    }


def test_cardinality_error_is_within_five_percent(spark, data_dir):
    estimates = profiles.approx_column_cardinality(spark, data_dir).collect()
    assert len(estimates) == 9
    for name, n_values, n_distinct in estimates:
        sql = f"SELECT count({name}), count(DISTINCT {name}) FROM base_features"
        exact_values, exact_distinct = query(data_dir, sql).fetchone()
        assert (n_values, n_distinct) == (
            exact_values,
            pytest.approx(exact_distinct, rel=0.05),
        )


def test_overlap_error_is_within_two_percent_of_union_size(spark, data_dir):
    users = {source: set(ids) for source, ids in ids_by_source(data_dir).items()}
    estimates = merging.approx_key_overlap(spark, data_dir).collect()
    assert [row[:2] for row in estimates] == list(combinations(users, 2))
    for left, right, *counts in estimates:
        exact = [len(users[left]), len(users[right]), len(users[left] & users[right])]
        assert counts == pytest.approx(
            exact, abs=0.02 * len(users[left] | users[right])
        )


def test_hot_users_include_all_frequent_keys_and_no_rare_keys(spark, data_dir):
    hot_users = merging.approx_hot_users(spark, data_dir).toPandas()
    for source, ids in ids_by_source(data_dir).items():
        counts = ids.value_counts()
        estimates = hot_users[hot_users.source == source]
        assert set(counts[counts >= 0.01 * len(ids)].index) <= set(estimates.user_id)
        for row in estimates.itertuples():
            assert row.source_rows == len(ids) and counts[row.user_id] >= 0.005 * len(
                ids
            )
            assert abs(row.n_rows - counts[row.user_id]) <= 0.005 * len(ids)


def test_feature_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    merged_df = query(data_dir, TYPED_SAMPLES).df()
    estimates = profiles.approx_feature_quantiles(spark, data_dir).collect()
    assert (
        len({row[:2] for row in estimates})
        == len(estimates)
        == 5 * len(USER_ROLES.numeric)
    )
    for name, percent, n_finite, value in estimates:
        values = merged_df[name].to_numpy(float, na_value=np.nan)
        values = values[np.isfinite(values)]
        assert n_finite == len(values) and (value is None) == (n_finite == 0)
        if n_finite:
            min_rank = (values < value).sum() + 1
            max_rank = (values <= value).sum()
            tol = 1 + 0.001 * n_finite
            assert (
                min_rank <= max_rank
                and min_rank - tol <= n_finite * percent / 100 <= max_rank + tol
            )


def test_saturated_sketches_stay_accurate_when_merged_across_task_groups(
    spark, monkeypatch
):
    monkeypatch.setattr(sketches, "TASKS_PER_LANE", 2)
    key = F.when(F.col("id") % 80 == 0, -1).otherwise(F.col("id")).alias("k")
    dfs = {
        "a": spark.range(0, 1_000_000, numPartitions=8).select(key),
        "b": spark.range(600_000, 1_600_000, numPartitions=8).select(key),
    }
    cardinality = sketches.approx_cardinality(dfs["a"], ["k"]).first()
    assert cardinality[1:] == (1_000_000, pytest.approx(987_501, rel=0.03))
    overlap = sketches.approx_overlap(dfs, "k").first()
    assert overlap[2:] == pytest.approx((987_501, 987_501, 395_001), rel=0.02)
    frequent_keys = sorted(sketches.approx_frequent_keys(dfs, "k").collect())
    assert frequent_keys == [
        (name, -1, 1_000_000, pytest.approx(12_500, abs=500)) for name in "ab"
    ]
    edges = (
        sketches.bin_edges(spark.range(1_000_000, numPartitions=7), "id", [], 3)
        .first()
        .edges
    )
    assert edges == pytest.approx([250_000, 500_000, 750_000], abs=600)
    weighted_df = spark.range(1_000_000, numPartitions=8).withColumn(
        "w", F.expr("if(id < 5e5, 3, 1)")
    )
    median = sketches.weighted_quantiles(weighted_df, ["id"], "w", [50]).first()
    assert median[2:] == (2_000_000, pytest.approx(1_000_000 / 3, abs=500))
