"""Apply Python functions to text in Spark tasks, using Arrow batches and bounded memory."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from tabwright.shipping import ship_package

BATCH_BYTES = 4 << 20
_ROW_BYTES = 128


def encode_utf8(text: Column | str) -> Column:
    """Cast a text column to binary, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def decode_utf8(data: bytes) -> str:
    """Decode UTF-8, replacing invalid bytes with U+FFFD since stored strings may be malformed."""
    return data.decode("utf-8", "replace")


def apply_value_udf(func: Callable, column: Column, return_type: str) -> Column:
    """Apply ``func`` to one value at a time in an Arrow UDF. Only ``column`` is sent to Python."""
    ship_package()
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    @F.arrow_udf(data_type)
    def apply_to_batch(values: pa.Array) -> pa.Array:
        return pa.array([func(item.as_py()) for item in values], arrow_type)

    return apply_to_batch(column)


def apply_text_udf(
    func: Callable[[str], object], text: Column | str, return_type: str
) -> Column:
    """Apply ``func`` to each full text, treating null as empty."""
    return apply_value_udf(
        lambda data: func(decode_utf8(data)), encode_utf8(text), return_type
    )


def _iter_batches(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    batch, n_bytes = [], 0
    for row in rows:
        batch.append(row)
        n_bytes += _ROW_BYTES + sum(
            len(value) for value in row if isinstance(value, bytes | str)
        )
        if n_bytes >= BATCH_BYTES:
            yield batch
            batch, n_bytes = [], 0
    if batch:
        yield batch


def map_rows(
    df: DataFrame,
    transform: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema_ddl: str,
) -> DataFrame:
    """Stream each partition's rows through ``transform``, which may yield any number of rows."""
    ship_package()
    schema = DataType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def transform_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        arrow_rows = (row for batch in batches for row in zip(*batch.columns))
        rows = (tuple(scalar.as_py() for scalar in row) for row in arrow_rows)
        for output_rows in _iter_batches(transform(rows)):
            yield pa.record_batch(
                list(map(list, zip(*output_rows))), schema=arrow_schema
            )

    return df.mapInArrow(transform_partition, schema)
