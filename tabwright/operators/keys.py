"""Join key diagnostics across multiple sources, computed without running the join.

All results derive from a table of row counts per key and source. Building it takes one shuffle, and
map-side aggregation reduces even a key with a third of all rows to one row per task beforehand.
"""

import math
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.runtime import literal_frame, union_all

Sources = Mapping[str, DataFrame]


def rows_in(source: str) -> Column:
    """Return the row count column for ``source`` in the output of `count_rows_by_key`."""
    return F.col(f"n_{source}")


def merged_row_count(sources: Iterable[str]) -> Column:
    """Return the inner join row count of ``sources`` for a non-null key in `count_rows_by_key`."""
    return math.prod(map(rows_in, sources), start=F.lit(1).cast("bigint"))


def count_rows_by_key(
    frames: Sources,
    key: str,
    count_conditions: Mapping[str, Mapping[str, Column]] | None = None,
) -> DataFrame:
    """Return one row per key, including null, with each source's row count as ``n_<source>``.

    ``count_conditions`` adds, per source, named counts of the key's rows that match a condition.
    """
    flagged_dfs = []
    for source, df in frames.items():
        flags = {f"n_{source}": F.lit(True), **(count_conditions or {}).get(source, {})}
        flagged_dfs.append(
            df.select(key, *(flag.alias(name) for name, flag in flags.items()))
        )
    union_df = union_all(flagged_dfs)
    return union_df.groupBy(key).agg(
        *(F.count_if(name).alias(name) for name in union_df.columns[1:])
    )


def find_unmatched_keys(frames: Sources, key: str) -> DataFrame:
    """Return the non-null keys missing from at least one source, with per-source row counts."""
    min_count = F.array_min(F.array(*map(rows_in, frames)))
    return count_rows_by_key(frames, key).filter(
        F.col(key).isNotNull() & (min_count == 0)
    )


def find_duplicate_keys(frames: Sources, key: str) -> DataFrame:
    """Return the non-null keys duplicated in at least one source, with their merged row counts."""
    max_count = F.array_max(F.array(*map(rows_in, frames)))
    duplicates_df = count_rows_by_key(frames, key).filter(
        F.col(key).isNotNull() & (max_count > 1)
    )
    return duplicates_df.withColumn("merged_rows", merged_row_count(frames))


def _joined_row_count(sources: list[str], key: str) -> Column:
    """Return a key's row count after joining ``sources``; the first join drops null keys."""
    if len(sources) == 1:
        return rows_in(sources[0])
    return F.when(F.col(key).isNotNull(), merged_row_count(sources)).otherwise(0)


def _joined_dtypes(frames: Sources, sources: list[str], key: str) -> dict[str, str]:
    dtypes = {
        name: dtype for source in sources for name, dtype in frames[source].dtypes
    }
    return dtypes if len(sources) == 1 else {key: dtypes[key], **dtypes}


def _sum_or_zero(column: Column) -> Column:
    return F.zeroifnull(F.sum(column))


def audit_merge(frames: Sources, key: str) -> DataFrame:
    """Return one row per join step with its input and output sizes and join key quality checks.

    ``row_count_preserved`` means the result has as many rows as the first source. It does not prove
    both sides have the same keys, as duplicates can offset dropped rows; ``keys_match`` does.
    """
    sources = list(frames)
    has_key = F.col(key).isNotNull()
    base_rows = _sum_or_zero(rows_in(sources[0]))
    steps = []
    for step in range(1, len(sources)):
        n_left = _joined_row_count(sources[:step], key)
        n_right = rows_in(sources[step])
        joined_sources = sources[: step + 1]
        joined_rows = _sum_or_zero(_joined_row_count(joined_sources, key))
        left_only = F.count_if(has_key & (n_left > 0) & (n_right == 0))
        right_only = F.count_if(has_key & (n_left == 0) & (n_right > 0))
        metrics = {
            "step": F.lit(step),
            "base_rows": base_rows,
            "left_rows": _sum_or_zero(n_left),
            "right_rows": _sum_or_zero(n_right),
            "joined_rows": joined_rows,
            "joined_cols": F.lit(len(_joined_dtypes(frames, joined_sources, key))),
            "row_count_preserved": joined_rows == base_rows,
            "left_only_keys": left_only,
            "right_only_keys": right_only,
            "duplicate_keys": F.count_if(has_key & ((n_left > 1) | (n_right > 1))),
            "null_key_rows": _sum_or_zero(F.when(~has_key, n_left + n_right)),
            "keys_match": left_only + right_only == 0,
        }
        steps.append(F.struct(*(value.alias(name) for name, value in metrics.items())))
    return (
        count_rows_by_key(frames, key)
        .agg(F.array(*steps).alias("steps"))
        .select(F.inline("steps"))
    )


def stage_report(
    frames: Sources, key: str, stages: Mapping[str, list[str]]
) -> DataFrame:
    """Return each stage's shape and column types. ``stages`` maps names to the sources joined."""
    schema_rows, count_entries = [], []
    for stage, sources in stages.items():
        dtypes = _joined_dtypes(frames, sources, key)
        for position, (name, dtype) in enumerate(dtypes.items(), start=1):
            schema_rows.append((stage, name, position, dtype, len(dtypes)))
        count_entries += [F.lit(stage), _sum_or_zero(_joined_row_count(sources, key))]
    counts_df = count_rows_by_key(frames, key)
    n_rows = counts_df.agg(F.create_map(*count_entries)).scalar()[F.col("stage")]
    ddl = "stage string, column_name string, position int, dtype string, n_cols int"
    return literal_frame(counts_df.sparkSession, schema_rows, ddl).select(
        "stage", "column_name", "position", "dtype", n_rows.alias("n_rows"), "n_cols"
    )
