"""Jobs that encode samples as model input."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.operators import features
from tabwright.operators.columns import select_model_columns
from tabwright.operators.features import FEATURES, Encoding, as_array
from tabwright.operators.incremental import deduplicate_by_key
from tabwright.operators.serving import encode_with_status
from tabwright.operators.split import TRAIN, assign_splits
from tabwright.operators.validation import (
    list_validation_errors,
    quarantine_invalid_rows,
)
from tabwright.plans.reports import profile_reports, publish
from tabwright.plans.samples import merge_typed, read_valid_samples
from tabwright.runtime import run_together, union_all
from tabwright.schema import KEY, LABEL, USER_ROLES
from tabwright.sources.storage import new_temp_path, write_table
from tabwright.sources.tables import read_sources, read_table


def validate_model_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write valid and rejected samples separately, and list every validation error."""
    samples = read_table(spark, data_dir, "labelled_samples")
    validated = quarantine_invalid_rows(
        samples, USER_ROLES, output or new_temp_path(spark, "samples")
    )
    return list_validation_errors(validated.quarantine, "sample_id", USER_ROLES)


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the categorical feature's vocabulary, with each value's row count and index."""
    return features.rank_categories(
        read_table(spark, data_dir, "base_features"), "feature_2"
    )


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's category index and one-hot vector, with the last category dropped."""
    samples = read_table(spark, data_dir, "labelled_samples")
    return features.one_hot_encode(samples, ["feature_2"]).select(
        "sample_id",
        "feature_2",
        F.col("feature_2_index").cast("int").alias("category_index"),
        as_array("feature_2_one_hot").alias("one_hot"),
    )


def prepare_model_input(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge and profile the loaded sources, and build a feature vector for every valid row.

    The merged data is written once to ``<output>/samples``, with invalid rows quarantined. Both
    the reports in ``<output>/reports`` and the encoding are computed from that table.
    """
    output = output or new_temp_path(spark, "model-input")
    merged = merge_typed(read_sources(spark, data_dir))
    validated = quarantine_invalid_rows(merged, USER_ROLES, f"{output}/samples")
    _, encoding = run_together(
        spark,
        [
            lambda: publish(profile_reports(validated.all_rows, USER_ROLES), output),
            lambda: features.fit_features(
                validated.accepted, USER_ROLES.categorical, USER_ROLES.numeric
            ),
        ],
    )
    encoded = encoding.transform(validated.accepted).withColumn(
        FEATURES, vector_to_array(FEATURES)
    )
    return select_model_columns(encoded, LABEL, USER_ROLES.features, KEY, FEATURES)


def assemble_train_test_sets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write ``side=train`` and ``side=test`` vectors, fitting the encoding on train rows only."""
    samples = assign_splits(read_valid_samples(spark, data_dir), key=KEY)
    train = samples.filter(samples.side == TRAIN)
    encoding = features.fit_features(
        train, USER_ROLES.categorical, USER_ROLES.numeric, "keep"
    )
    vectors = encoding.transform(samples).select(
        "sample_id", "side", LABEL, vector_to_array(FEATURES).alias(FEATURES)
    )
    return write_table(
        vectors, output or new_temp_path(spark, "train-test-sets"), ["side"]
    )


def encode_new_samples(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save the encoding, then reload it and apply it to each request that it can encode."""
    path = output or new_temp_path(spark, "encoding")
    samples = read_valid_samples(spark, data_dir)
    features.fit_features(
        samples, USER_ROLES.categorical, USER_ROLES.numeric, "keep"
    ).save(path)
    requests = deduplicate_by_key(
        read_table(spark, data_dir, "new_samples"), "request_id"
    )
    encoded = encode_with_status(Encoding.load(path), requests)
    return encoded.select("request_id", "status", as_array(FEATURES).alias(FEATURES))


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the request volume and first-seen date of categories absent from the training data."""
    samples = read_table(spark, data_dir, "new_samples")
    requests = samples.select("request_id", "feature_2", "received_at").distinct()
    known = read_valid_samples(spark, data_dir).select(
        "feature_2", F.lit(True).alias("known")
    )
    by_category = union_all([requests, known]).groupBy(
        F.col("feature_2").alias("category")
    )
    category_stats = by_category.agg(
        F.count("request_id").alias("n_requests"),
        F.to_date(F.min("received_at")).alias("first_day"),
        F.bool_and(F.isnotnull("feature_2") & F.isnull("known")).alias("unseen"),
    )
    fraction = (F.col("n_requests") / requests.agg(F.count("*")).scalar()).alias(
        "fraction"
    )
    return category_stats.filter("unseen").select(
        "category", "n_requests", fraction, "first_day"
    )
