"""Streaming jobs that ingest incoming rows into sample tables."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tabwright.functions.numbers import is_binary
from tabwright.operators.incremental import KEY_HASH, merge_increment
from tabwright.operators.keys import Sources
from tabwright.plans.samples import (
    cast_sources_with_load_day,
    cast_source,
    with_ready_day,
)
from tabwright.runtime import union_all
from tabwright.schema import JSON_RECORD_SCHEMA, KEY, LABEL, SOURCE_TABLES
from tabwright.sources.batch_table import BatchTable
from tabwright.sources.inbox import Inbox
from tabwright.sources.json_lines import parse_json
from tabwright.sources.lines import FILE, LINE, skip_blank, flatten_for_storage
from tabwright.sources.storage import PART, REASON, Sifted, with_quarantine_partition
from tabwright.streaming.sinks import StreamingJob, Target

MAX_ARRIVAL_FOLDERS = 16


def ingest_json_features(inbox: Inbox, target: Target) -> StreamingJob:
    """Parse incoming ``json_lines`` and append their records to a typed table.

    Malformed lines go to the table's quarantine partition, so one commit covers both outputs and
    they stay consistent after a failure. Use `read_quarantine` to read the malformed lines.
    """
    parsed_df = parse_json(skip_blank(inbox.stream("json_lines")), JSON_RECORD_SCHEMA)
    start, read = target.append(
        with_quarantine_partition(flatten_for_storage(parsed_df)), PART
    )
    return StreamingJob(start, lambda: Sifted.of(read()).accepted.drop(LINE))


def read_quarantine(spark: SparkSession, target: Target) -> DataFrame:
    """Read the lines rejected by `ingest_json_features`, with file name, line number and reason."""
    schema = (
        f"{FILE} string, line_no bigint, {LINE} string, {REASON} string, {PART} string"
    )
    return Sifted.of(spark.read.schema(schema).parquet(target.table)).quarantine


def merge_arriving_sources(inbox: Inbox, target: Target) -> StreamingJob:
    """Append each merged sample as soon as its base features, extra features and label arrive.

    Labels arrive days late and a duplicate row must still join with all its matches, so rows can
    never be evicted. Stream-stream join state would grow to the size of all sources and send a hot
    key to a single task. Incoming rows are stored in the Parquet table ``<folder>/arrivals``
    instead, and each batch is joined with the matching subset. The table is sorted by source and
    key hash to enable data skipping, and is compacted at `MAX_ARRIVAL_FOLDERS` directories.
    """
    spark = inbox.spark
    streams = cast_sources_with_load_day(
        {source: inbox.stream(table) for source, table in SOURCE_TABLES.items()}
    )
    incoming_df = union_all(
        df.withColumn("source", F.lit(name)) for name, df in streams.items()
    )
    incoming_df, sort_cols = incoming_df.withColumn(KEY_HASH, F.xxhash64(KEY)), [
        "source",
        KEY_HASH,
    ]
    arrivals = BatchTable(spark, f"{target.folder}/arrivals", incoming_df.schema)
    samples = BatchTable(spark, target.table, with_ready_day(incoming_df).schema)

    def split_by_source(df: DataFrame, *extra_cols: str) -> Sources:
        return {
            name: df.filter(df.source == name).select(*stream.columns, *extra_cols)
            for name, stream in streams.items()
        }

    def compact_arrivals() -> DataFrame:
        # The last two range keys spread a hot key's rows, even exact duplicates, over partitions.
        df = arrivals.read().withColumn("_split", F.spark_partition_id())
        partitioned_df = df.repartitionByRange(
            *sort_cols, F.xxhash64(*incoming_df.columns), "_split"
        )
        return partitioned_df.drop("_split").sortWithinPartitions(*sort_cols)

    def append_arrivals(batch_id: str, df: DataFrame) -> dict[str, int]:
        """Append a batch to the arrivals table and return the non-null key count per source."""
        if arrivals.n_folders() >= MAX_ARRIVAL_FOLDERS:
            arrivals.replace(f"before-{batch_id}", compact_arrivals())
        observation = Observation()
        counts = (
            F.count(F.when(df.source == name, df[KEY])).alias(name) for name in streams
        )
        arrivals.append(
            batch_id, df.observe(observation, *counts).sortWithinPartitions(*sort_cols)
        )
        return observation.get

    def merge_batch(batch_id: str, df: DataFrame) -> None:
        # A replayed batch must read its own rows separately, so only new batches run compaction.
        n_new = (
            None
            if batch_id in arrivals.finished_batches()
            else append_arrivals(batch_id, df)
        )
        previous, new = (
            split_by_source(part, KEY_HASH) for part in arrivals.split_at(batch_id)
        )
        merged_df = merge_increment(previous, new, KEY, n_new)
        samples.append(batch_id, with_ready_day(merged_df))

    return StreamingJob(target.for_each_batch(incoming_df, merge_batch), samples.read)


def _latest_labels(labels: DataFrame) -> DataFrame:
    latest_df = labels.groupBy(KEY).agg(
        F.max(F.struct("loaded_at", LABEL)).alias("latest")
    )
    return latest_df.select(KEY, "latest.*")


def upsert_labels(inbox: Inbox, target: Target) -> StreamingJob:
    """Upsert each user's most recently loaded binary label and its load date; ties resolve to 1."""
    labels = cast_source(inbox.stream("user_labels")).filter(
        F.isnotnull(KEY) & is_binary(F.col(LABEL))
    )
    start, read = target.upsert(labels, _latest_labels)
    labelled_day = F.to_date("loaded_at").alias("labelled_day")
    return StreamingJob(start, lambda: read().select(KEY, LABEL, labelled_day))
