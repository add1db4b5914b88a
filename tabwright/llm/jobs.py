"""Jobs that apply the operators to stored tables. Each job is a function of ``(spark, data_dir)``.

A data directory contains ``documents`` (doc_id, text, lang), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html), each as ``<table>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.llm.decontamination import find_contamination
from tabwright.llm.exact_dedup import deduplicate_stream
from tabwright.llm.html_extraction import fit_weights, main_text
from tabwright.llm.joins import salted_join
from tabwright.llm.packing import chunk_documents, pack_chunks
from tabwright.llm.secret_scan import PLAIN_SECRET_TYPES, find_secret_spans
from tabwright.llm.simhash import find_near_duplicate_groups
from tabwright.llm.token_counts import apply_edits, build_trees
from tabwright.llm.toxicity import ToxicitySettings, classify_toxicity
from tabwright.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    parse_host_and_path,
    classify_urls,
)
from tabwright.llm.vocabulary import resolve_tokenizer_path
from tabwright.sources.storage import new_temp_path, pinned
from tabwright.streaming.sinks import Target

PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
REDACTED = "[REDACTED]"
URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Flag a deterministic 25% holdout set, whose labels are used only to evaluate the classifier."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~held_out())


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the credentials in every document.

    ``spans`` lists every match as kind:start:end. ``base_sha256`` is a digest of that list,
    restricted to secret types without a checksum, and can be used to compare two scans.
    """
    documents = read_table(spark, data_dir, "documents")
    scanned = documents.select("doc_id", find_secret_spans("text").alias("spans"))
    plain_names = [kind.name for kind in PLAIN_SECRET_TYPES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return scanned.select(
        "doc_id",
        *(
            F.size(filter_spans(name)).cast("bigint").alias(f"n_{name}")
            for name in plain_names
        ),
        F.sha2(format_spans(filter_spans(*plain_names)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every page's main text, using weights fitted on pages that declare an article."""
    pages = read_table(spark, data_dir, "pages")
    texts = pages.select(
        "page_id", "url", main_text("html", fit_weights(pages)).alias("text")
    )
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page's URL using `URL_RULES`, falling back to its path template.

    A page whose path ends in the id of a labelled document inherits that document's label: it is
    bad if the document is toxic or low quality. All other pages are treated as unlabelled.
    """
    _, path = parse_host_and_path(F.col("url"))
    doc_id = F.regexp_extract(path, r"/([0-9]++)(?:\.html|/)?$", 1).try_cast("bigint")
    pages = read_table(spark, data_dir, "pages").select(
        "page_id", "url", doc_id.alias("doc_id")
    )
    is_bad = F.bool_or((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("is_bad")
    labels = read_table(spark, data_dir, "labels").groupBy("doc_id").agg(is_bad)
    return classify_urls(
        salted_join(pages, labels, ["doc_id"], by=["page_id"], how="left"), URL_RULES
    )


def summarize_packing_layout(documents: DataFrame) -> DataFrame:
    """Return each chunk's sequence and offset, replacing its token ids with their checksum."""
    chunks = chunk_documents(documents, resolve_tokenizer_path(PACKING_TOKENIZER))
    return pack_chunks(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into as few 2048-token sequences as the heuristic can find."""
    return summarize_packing_layout(read_table(spark, data_dir, "documents"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity.

    ``predicted`` uses the default threshold, while ``rejected`` uses the per-language threshold.
    """
    settings = ToxicitySettings()
    documents = read_table(spark, data_dir, "documents")
    return classify_toxicity(
        documents, training_labels(spark, data_dir), settings
    ).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= settings.default_threshold).cast("int").alias("predicted"),
        "threshold",
        "rejected",
    )


def group_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every document to the one that is kept from its group of exact duplicates."""
    target = Target(new_temp_path(spark, "exact-dedup"))
    groups = deduplicate_stream(spark, f"{data_dir}/documents.parquet", target).run()
    text_sha256 = F.lower(F.hex("digest")).alias("text_sha256")
    return groups.select("doc_id", "keep_id", "group_size", "kept", text_sha256)


def count_redacted_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every document's tokens before and after replacing its secrets with `REDACTED`.

    ``reencoded_chars`` is the number of characters that were re-encoded for the second count.
    """
    tokenizer = resolve_tokenizer_path(COUNTING_TOKENIZER)
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    trees = pinned(build_trees(documents, tokenizer), "token-trees")
    edits = F.transform(
        find_secret_spans("text"), lambda s: s.withField("replacement", F.lit(REDACTED))
    )
    # Drop rows via explode: with a row filter, predicate pushdown would run the secret scan twice.
    non_empty_edits = F.explode(
        F.filter(F.array(edits), lambda doc_edits: F.size(doc_edits) > 0)
    )
    with_secrets = documents.withColumn("edits", non_empty_edits)
    redacted = apply_edits(pinned(with_secrets, "redactions"), trees, tokenizer).select(
        "doc_id",
        F.col("old_version").alias("version"),
        F.col("n_tokens").alias("n_tokens_redacted"),
        "n_edits",
        "reencoded_chars",
    )
    joined = trees.join(redacted.distinct(), ["doc_id", "version"], "left")
    return joined.fillna({"n_edits": 0, "reencoded_chars": 0}).select(
        "doc_id",
        "n_tokens",
        "n_edits",
        F.coalesce("n_tokens_redacted", "n_tokens").alias("n_tokens_redacted"),
        "reencoded_chars",
    )


def group_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document's SimHash fingerprint and the smallest id among its near duplicates."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def flag_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains benchmark items, and report the closest match."""
    tables = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    closest_match = F.get("matches", 0)
    return find_contamination(*tables).select(
        "doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.size("matches").cast("bigint").alias("n_items"),
        closest_match["item_id"].alias("closest_item"),
        closest_match["distance"].alias("word_edits"),
    )
