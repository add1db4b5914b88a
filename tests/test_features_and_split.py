"""Tests for feature encoding, train/test splitting and fold assignment."""

import math

import pytest
from pyspark.sql import functions as F

from tabwright.operators import features, split
from tabwright.operators.serving import encode_with_status
from tabwright.runtime import literal_frame, with_settings
from tests.compare import assert_rows
from tests.session import NO_BROADCASTS, plan_of


def make_frame(spark, *rows):
    return literal_frame(spark, rows, "kind string, x double")


def collect_vectors(df, column="features"):
    return [
        None if row[column] is None else row[column].toArray().tolist()
        for row in df.collect()
    ]


@pytest.fixture(scope="module")
def known(spark):
    return make_frame(spark, ("B", 1.0), ("C", 2.0), ("B", 3.0), ("", 4.0))


def test_categories_are_indexed_by_frequency_then_code_point(spark):
    df = make_frame(
        spark, ("😀", 0.0), ("Ａ", 0.0), ("z", 0.0), ("z", 0.0), (None, 0.0)
    )
    indexed_df = features.index_categories(df, ["kind"], "keep")
    assert [row.kind_index for row in indexed_df.collect()] == [2, 1, 0, 0, 3]
    with pytest.raises(Exception, match="null or unknown"):
        features.index_categories(df, ["kind"]).collect()


def test_large_vocabulary_is_ranked_across_partitions(spark):
    df = spark.range(30_000).select((F.col("id") % 20_000).cast("string").alias("kind"))
    counts = [(str(n), 2 if n < 10_000 else 1) for n in range(20_000)]
    counts.sort(key=lambda item: (-item[1], item[0]))
    with with_settings(spark, NO_BROADCASTS):
        ranked_df = features.rank_categories(df, "kind")
        assert_rows(ranked_df, [(*item, index) for index, item in enumerate(counts)])


def test_high_cardinality_column_is_encoded_from_saved_table(spark, tmp_path):
    kind = F.format_string("%06d", "id").alias("kind")
    df = spark.range(150_000).select(kind, F.lit(2.0).alias("x"))
    new_df = make_frame(spark, ("123456", 5.0), ("149999", 5.0), ("150000", 5.0))
    with with_settings(spark, NO_BROADCASTS):
        one_hot = (
            features.one_hot_encode(df, ["kind"]).filter("kind = '123456'").first()
        )
        features.fit_features(df, ["kind"], ["x"], "keep").save(f"{tmp_path}/saved")
        encoded_df = encode_with_status(
            features.Encoding.load(f"{tmp_path}/saved"), new_df
        )
        assert "Broadcast" not in plan_of(encoded_df)
        seen, last, unseen = sorted(
            encoded_df.select("kind", "status", "features").collect()
        )
    assert (one_hot.kind_one_hot.size, list(one_hot.kind_one_hot.indices)) == (
        149_999,
        [123_456],
    )
    assert list(seen.features.indices) == [123_456, 149_999]
    assert list(last.features.indices) == [149_999]
    assert (unseen.status, unseen.features) == ("unseen", None)


def test_one_hot_drops_last_category_by_default(spark, known):
    drop_last_df = features.one_hot_encode(known, ["kind"])
    assert collect_vectors(drop_last_df, "kind_one_hot") == [
        [1, 0],
        [0, 0],
        [1, 0],
        [0, 1],
    ]
    keep_last_df = features.one_hot_encode(known, ["kind"], drop_last=False)
    assert collect_vectors(keep_last_df, "kind_one_hot")[1] == [0, 0, 1]
    one_category_df = features.one_hot_encode(
        make_frame(spark, ("A", 0.0), (None, 0.0)), ["kind"]
    )
    assert collect_vectors(one_category_df, "kind_one_hot") == [[], None]


def test_one_hot_features_precede_numeric_features(known):
    df = known.withColumn("size", F.col("x").cast("int") % 2).withColumn(
        "same", F.lit("s")
    )
    encoding = features.fit_features(df, ["kind", "size", "same"], ["x"])
    terms = encoding.terms(known.sparkSession)
    assert_rows(terms, enumerate(["kind=B", "kind=", "size=0", "x"]))
    assert collect_vectors(encoding.transform(df))[:2] == [[1, 0, 0, 1], [0, 0, 1, 2]]
    assert collect_vectors(features.assemble_features(df, ["size", "x"]))[0] == [1, 1]


@pytest.mark.parametrize("row", [("D", 1.0), (None, 1.0), ("B", None), ("B", math.nan)])
def test_strict_encoding_raises_on_unseen_or_missing_values(spark, known, row):
    with pytest.raises(Exception, match="handle_invalid|handleInvalid"):
        features.fit_features(known, ["kind"], ["x"]).transform(
            make_frame(spark, row)
        ).collect()


@pytest.mark.parametrize("n_known, vector", [(0, None), (1, [5]), (4, [1, 0, 5])])
def test_saved_encoding_validates_and_encodes_new_rows(
    spark, known, tmp_path, n_known, vector
):
    features.fit_features(known.limit(n_known), ["kind"], ["x"], "keep").save(
        f"{tmp_path}/saved"
    )
    new_df = make_frame(spark, ("B", 5.0), ("b", 5.0), ("b", math.inf), (None, 5.0))
    encoded_df = encode_with_status(features.Encoding.load(f"{tmp_path}/saved"), new_df)
    statuses = ["ok" if n_known else "unseen", "unseen", "invalid", "invalid"]
    assert [row.status for row in encoded_df.collect()] == statuses
    assert collect_vectors(encoded_df) == [vector, None, None, None]


@pytest.mark.parametrize("key", [None, "id"])
def test_splits_are_disjoint_complete_and_deterministic(spark, key):
    train, test = split.split_train_test(spark.range(10_000), key=key)
    assert_rows(train.union(test), spark.range(10_000))
    assert abs(train.count() - 8000) < 200
    assert_rows(train, split.split_train_test(spark.range(10_000), key=key)[0])
    assert train.exceptAll(
        split.split_train_test(spark.range(10_000), seed=8, key=key)[0]
    ).count()


def test_duplicate_rows_are_assigned_to_splits_independently(spark):
    train, _ = split.split_train_test(spark.range(10_000).select(F.lit(1).alias("x")))
    assert abs(train.count() - 8000) < 200


def test_split_is_deterministic_when_task_retry_reorders_rows(spark):
    ascending_df = spark.range(0, 1000, numPartitions=1)
    descending_df = spark.range(999, -1, -1, numPartitions=1)
    assert_rows(split.assign_splits(ascending_df), split.assign_splits(descending_df))


def test_unkeyed_split_is_independent_of_partitioning(spark):
    df = spark.range(9000).select((F.col("id") % 4000).alias("x"))
    assignments = []
    for n_partitions in (4, 16):
        with with_settings(spark, {"spark.sql.shuffle.partitions": n_partitions}):
            assignments.append(
                split.assign_splits(df.repartition(n_partitions)).collect()
            )
    assert_rows(*assignments)


def test_duplicate_indexing_is_distributed_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(split, "COPIES_PER_TASK", 100)
    indexed_df = split.add_duplicate_index(
        spark.range(10_050).select(F.lit("same").alias("x"))
    )
    assert_rows(indexed_df, [("same", index) for index in range(10_050)])
    partition_sizes = indexed_df.groupBy(F.spark_partition_id()).count()
    assert max(row["count"] for row in partition_sizes.collect()) < 3000


def test_keyed_split_is_independent_of_partitioning_and_other_rows(spark):
    subset_df = split.assign_splits(spark.range(500), key="id")
    full_df = split.assign_splits(spark.range(5000).repartition(7), key="id")
    assert_rows(subset_df, full_df.filter("id < 500"))


@pytest.mark.parametrize("key", [None, "id"])
def test_training_folds_are_evenly_sized(spark, key):
    train, _ = split.split_train_test(spark.range(12_500), key=key)
    sizes = dict(split.assign_folds(train, key=key).groupBy("fold").count().collect())
    assert sorted(sizes) == [0, 1, 2, 3, 4] and all(
        abs(n - 2000) < 200 for n in sizes.values()
    )


def test_invalid_weights_and_fold_counts_are_rejected(spark):
    with pytest.raises(ValueError, match="weights"):
        split.split_train_test(spark.range(1), (1, -1))
    with pytest.raises(ValueError, match="two folds"):
        split.assign_folds(spark.range(1), 1)
