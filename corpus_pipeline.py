"""Corpus pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the tables described in
`tabwright.llm.jobs`. The first four stages filter ``docs`` and preserve all of its columns,
regardless of their names. Every stage treats null text as empty and returns no rows for empty
input.
"""

from pyspark.sql import DataFrame, SparkSession

from tabwright.llm.decontamination import drop_contaminated
from tabwright.llm.exact_dedup import drop_exact_duplicates
from tabwright.llm.jobs import summarize_packing_layout, read_table, training_labels
from tabwright.llm.simhash import drop_near_duplicates
from tabwright.llm.toxicity import drop_toxic
from tabwright.sources.storage import new_temp_path, write_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows at or above the per-language toxicity threshold learned from the stored labels.

    The decision depends only on text and language, so duplicate rows are all kept or all dropped.
    """
    return drop_toxic(
        docs, read_table(spark, sf_dir, "documents"), training_labels(spark, sf_dir)
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep one row with the largest id per group."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest id per SimHash cluster (linked at Hamming distance <= 3)."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a benchmark item, allowing up to 25% of its words to differ."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence of at most 2048 tokens."""
    return summarize_packing_layout(docs)


PIPELINE_STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output in shared storage."""
    staging_dir = new_temp_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{staging_dir}/{name}")
    return docs
