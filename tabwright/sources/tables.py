"""Readers for the stored Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from tabwright.schema import SOURCE_TABLES, TABLES


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def read_loaded_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read base features, extra features and labels in merge order, including ``loaded_at``."""
    return {
        source: read_table(spark, data_dir, table)
        for source, table in SOURCE_TABLES.items()
    }


def read_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the three sources without ``loaded_at``, so they share only the join key."""
    sources = read_loaded_sources(spark, data_dir)
    return {source: df.drop("loaded_at") for source, df in sources.items()}
