"""Exact deduplication as a stateful stream, using only DataFrame operations.

Keyed state in RocksDB, which never expires, maps each digest to its original: the id and locator
(file path and row index) of the first document with that digest. Text is not stored in state. When
a later document matches a digest, both texts are fetched by locator and compared in full, so a hash
collision never produces a false duplicate. Results are appended to a ledger table, from which the
duplicate groups are built.
"""

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabwright.llm.joins import side_table, salted_join
from tabwright.llm.normalize import ascii_lower
from tabwright.sources.batch_table import BatchTable
from tabwright.sources.storage import hadoop_path, new_temp_path, pinned
from tabwright.streaming.sinks import StreamingJob, Target


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _build_locator(df: DataFrame) -> Column:
    metadata = df.metadataColumn("_metadata")
    locator = F.struct(
        metadata["file_path"].alias("file"), metadata["row_index"].alias("row")
    )
    return locator.alias("locator")


def _text_or_empty(col_name: str) -> Column:
    return F.coalesce(col_name, F.lit(""))


def _resolve_stream_path(spark: SparkSession, source: str) -> str:
    """Convert a single-file path to a glob, since file streams accept only directories or globs."""
    file_system, path = hadoop_path(spark, source)
    return re.sub(r"[^/]+$", r"{\g<0>}", source) if file_system.isFile(path) else source


def _union_arrivals_with_state(new_rows: DataFrame) -> DataFrame:
    """Union each micro-batch's new rows with the ``original`` of every digest in that batch."""
    # Both union branches reuse this shuffle, so the texts are read and hashed only once.
    repartitioned = new_rows.repartition("locator")
    # This is the batch timestamp, which is stable on replay, so an original never changes.
    occurrence = F.struct(F.current_timestamp().alias("seen_at"), "locator", "id")
    by_digest = repartitioned.withColumn("sighting", occurrence).groupBy("digest")
    originals = by_digest.agg(F.min("sighting").alias("original"))
    return repartitioned.unionByName(originals, allowMissingColumns=True)


def _fetch_texts(texts: DataFrame, locators: DataFrame) -> DataFrame:
    """Fetch the texts at ``locators``, pruning files that contain none of them."""
    lookup = side_table(locators)
    files = [row.file for row in lookup.select("locator.file").distinct().collect()]
    matched = texts.filter(F.col("locator.file").isin(files)).join(
        lookup, "locator", "left_semi"
    )
    return pinned(matched, "hit-texts")


def _check_hash_collisions(entries: DataFrame, texts: DataFrame) -> DataFrame:
    """Add ``own_text``, which is null unless a text differs from its digest's original."""
    candidates = entries.select("locator", F.col("original.locator").alias("origin"))
    candidates = candidates.filter("locator != origin")
    locators = candidates.select(
        F.explode(F.array("locator", "origin")).alias("locator")
    ).distinct()
    fetched = _fetch_texts(texts, locators)
    originals = fetched.toDF("origin", "original_text")
    pairs = salted_join(
        candidates.join(fetched, "locator"), originals, ["origin"], by=["locator"]
    )
    text = F.col("text")
    original = F.col("original_text")
    collisions = pairs.filter(
        (text != original) & (ascii_lower(text) != ascii_lower(original))
    )
    collision_texts = collisions.select("locator", ascii_lower(text).alias("own_text"))
    return entries.join(collision_texts, "locator", "left")


def _build_duplicate_groups(ledger: DataFrame, key: str) -> DataFrame:
    # Struct equality treats null fields as equal, which makes this a null-safe join key.
    members = ledger.withColumn("group", F.struct("original.locator", "own_text"))
    canonical = F.max(F.struct("id", "locator"))
    size = F.count("*")
    groups = members.groupBy("group").agg(
        canonical.alias("keeper"), size.alias("group_size")
    )
    return salted_join(members, groups, ["group"], by=["locator"]).select(
        F.col("id").alias(key),
        F.col("keeper.id").alias("keep_id"),
        "group_size",
        (F.col("locator") == F.col("keeper.locator")).alias("kept"),
        "digest",
        "locator",
    )


def deduplicate_stream(
    spark: SparkSession,
    source: str,
    target: Target,
    key: str = "doc_id",
    text: str = "text",
    schema: StructType | None = None,
    digest: Callable[[Column], Column] = sha256,
    files_per_batch: int | None = None,
) -> StreamingJob:
    """Build a streaming job that deduplicates the Parquet file or directory ``source``.

    The output has one row per input row seen so far: ``key``, keep_id, group_size, kept, digest and
    locator. Texts are compared bytewise after ASCII lowercasing; null is treated as empty. Exactly
    one row per group is kept: the one with the largest key (nulls sort first), with ties going to
    the last row in file order. Other columns are ignored, and empty input produces empty output.

    Source files must be immutable. Rerunning with the same ``target`` reads only new files.
    ``schema`` is required only while the directory is empty.
    """
    schema = schema or spark.read.parquet(source).schema
    # By default Spark skips a file that is a week older than the newest one it has seen.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(_resolve_stream_path(spark, source))
    digest_col = digest(ascii_lower(_text_or_empty(text))).alias("digest")
    updates = _union_arrivals_with_state(
        stream.select(digest_col, _build_locator(stream), F.col(key).alias("id"))
    )
    ledger_schema = StructType(list(updates.schema)).add("own_text", "string")
    ledger = BatchTable(spark, target.table, ledger_schema)

    def process_batch(batch_id: str, batch_df: DataFrame) -> None:
        # Writing the batch triggers the state update, so it must also run on replay.
        batch_df.write.parquet(staging_dir := new_temp_path(spark, "sightings"))
        if batch_id in ledger.finished_batches():
            return
        staged = spark.read.schema(updates.schema).parquet(staging_dir)
        new_rows = staged.filter("locator IS NOT NULL").drop("original")
        originals = staged.filter("locator IS NULL").select("digest", "original")
        entries = pinned(
            salted_join(new_rows, originals, ["digest"], by=["locator"]), "entries"
        )
        corpus = spark.read.schema(schema).parquet(source)
        texts = corpus.select(
            _build_locator(corpus), _text_or_empty(text).alias("text")
        )
        ledger.append(batch_id, _check_hash_collisions(entries, texts))

    start_query = target.for_each_batch(updates, process_batch, "update")
    return StreamingJob(
        start_query, lambda: _build_duplicate_groups(ledger.read(), key)
    )


def drop_exact_duplicates(
    documents: DataFrame, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return the rows that `deduplicate_stream` keeps, with all their columns.

    Locators rely on file metadata, so the input is first staged in the shared directory.
    """
    spark = documents.sparkSession
    temp_dir = new_temp_path(spark, "exact-dedup")
    documents.write.parquet(source := f"{temp_dir}/documents")
    groups = deduplicate_stream(
        spark, source, Target(temp_dir), key, text, documents.schema
    ).run()
    staged = spark.read.schema(documents.schema).parquet(source)
    rows = staged.select(_build_locator(staged), F.struct("*").alias("document"))
    duplicates = side_table(groups.filter("NOT kept").select("locator"))
    return rows.join(duplicates, "locator", "left_anti").select("document.*")
