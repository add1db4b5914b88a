"""Consecutive row numbers without a global window."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabwright.sources.storage import pinned


def add_row_numbers(
    df: DataFrame, output_col: str, block: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Number each group's rows from 1 in physical order; ``block`` orders contiguous row blocks.

    Rows get sequential IDs within their partition and are materialized, so a later change in the
    cluster cannot alter the partitioning. Each block is then offset by the preceding blocks' sizes.
    """
    indexed_df = df.withColumns(
        {"_block": block, "_serial": F.monotonically_increasing_id()}
    )
    indexed_df = pinned(indexed_df, "numbering")
    blocks_df = indexed_df.groupBy(*by, "_block").agg(
        F.count("*").alias("size"), F.max("_serial").alias("last_serial")
    )
    # This window processes only one row per block.
    cumulative_size = F.sum("size").over(Window.partitionBy(*by).orderBy("_block"))
    offsets_df = blocks_df.select(
        *by, "_block", (cumulative_size - blocks_df.last_serial).alias("_shift")
    )
    row_number = F.col("_serial") + F.col("_shift")
    return indexed_df.join(offsets_df, [*by, "_block"]).select(
        *df.columns, row_number.alias(output_col)
    )
