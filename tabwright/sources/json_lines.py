"""Parsing and schema inference for JSON Lines (one object per line)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from tabwright.functions import json_text
from tabwright.sources.lines import (
    LINE,
    RECORD,
    OnMalformed,
    read_lines,
    extract_records,
    skip_blank,
)
from tabwright.sources.storage import REASON, pinned

MAX_COLUMNS = 200
MAX_COLUMN_NAME = 255
OTHER_FIELDS = "other_fields"


def _to_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def _with_record(lines: DataFrame, record: Column) -> DataFrame:
    parsed_df = lines.withColumn(RECORD, record)
    return parsed_df.withColumn(REASON, F.when(F.isnull(RECORD), "not_object"))


def parse_json(lines: DataFrame, schema: StructType | str) -> DataFrame:
    """Parse the top-level fields in ``schema``; the only rejection reason is ``not_object``.

    Undeclared fields are ignored and duplicate keys take the last value. A type mismatch affects
    only that field and never rejects the line. Quoted numbers are accepted as doubles.
    """
    return _with_record(
        lines, json_text.parse_json_record(F.col(LINE), _to_struct_type(schema))
    )


def infer_fields(lines: DataFrame) -> DataFrame:
    """Scan all JSON objects in ``lines`` and return one row per top-level field.

    ``dtype`` is the type shared by all non-null values: double for mixed numeric types and string
    for any other mix. ``n_values`` counts the objects with a value and ``n_missing`` those where
    the field is null or absent. Only counts per field and type are shuffled.
    """
    # Append a null sentinel entry to each object to count the objects in the same pass.
    entries = F.array_append(json_text.parse_json_entries(F.col(LINE)), F.lit(None))
    entries_df = lines.select(F.inline(entries))
    token_type = json_text.infer_token_type(F.col("value")).alias("kind")
    counts_df = pinned(entries_df.groupBy("key", token_type).count(), "json-fields")
    n_objects = counts_df.filter("key IS NULL").agg(F.sum("count")).scalar()
    fields = counts_df.filter("key IS NOT NULL").groupBy("key")
    fields = fields.agg(
        F.array_join(F.sort_array(F.collect_set("kind")), " ").alias("kinds"),
        F.sum(F.when(F.isnotnull("kind"), F.col("count")).otherwise(0)).alias(
            "n_values"
        ),
    )
    token_types = F.col("kinds")
    dtype = (
        F.when(
            token_types.isin("bigint", "double", "boolean", "array", "struct"),
            token_types,
        )
        .when(token_types == "bigint double", "double")
        .otherwise("string")
    )
    return fields.select(
        json_text.token_to_text(F.col("key")).alias("field_name"),
        dtype.alias("dtype"),
        "n_values",
        (n_objects - F.col("n_values")).alias("n_missing"),
    )


def infer_schema(lines: DataFrame) -> tuple[StructType, bool]:
    """Return a schema of the most frequent fields, sorted by name, and whether any were omitted.

    Nested values remain JSON strings. Spark column names are case-insensitive, so of names that
    differ only by case, the most frequent one is selected.
    """
    fields_df = infer_fields(lines)
    lower_name = F.lower("field_name")
    eligible_df = fields_df.filter(
        (F.length("field_name") <= MAX_COLUMN_NAME) & (lower_name != OTHER_FIELDS)
    )
    deduped_df = eligible_df.groupBy(lower_name).agg(
        F.max(F.struct("n_values", "field_name", "dtype"))
    )
    top_df = (
        deduped_df.toDF("folded", "field").orderBy(F.desc("field")).limit(MAX_COLUMNS)
    )
    dtypes = sorted((row.field.field_name, row.field.dtype) for row in top_df.collect())
    scalar_types = {
        name: DataType.fromDDL(name) for name in ("bigint", "double", "boolean")
    }
    columns = [
        StructField(name, scalar_types.get(dtype, StringType()))
        for name, dtype in dtypes
    ]
    return StructType(columns), fields_df.count() > len(columns)


def read_json(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    on_malformed: OnMalformed = "fail",
) -> DataFrame:
    """Read JSON Lines files. If ``schema`` is omitted, infer it in an extra pass over all lines.

    Inference preserves every field: any that `infer_schema` omits are stored as strings in the
    `OTHER_FIELDS` map column.
    """
    lines = skip_blank(read_lines(spark, path))
    schema, has_extras = (
        infer_schema(lines) if schema is None else (_to_struct_type(schema), False)
    )
    if has_extras:
        record = json_text.parse_json_record_with_extras(
            F.col(LINE), schema, OTHER_FIELDS
        )
        return extract_records(_with_record(lines, record), on_malformed)
    return extract_records(parse_json(lines, schema), on_malformed)
