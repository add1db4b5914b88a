"""Sample data and helpers for the corpus operator tests. All text is synthetic."""

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabwright.runtime import literal_frame

# Column names the operators also use, added to test inputs to expose name collisions.
COLLIDING_COLUMNS = (
    """_metadata _salt count digest document edits fingerprint id key kept leader leads
    length locator matches member number original rank rejected score share threshold tree
    version""".split()
)


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    syllables = "an en in or ka lu mi no pe ré sü ta vo".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(name) for name in COLLIDING_COLUMNS if name not in df.columns}
    )


def make_documents(spark, rows) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` rows, with null ``lang`` and `COLLIDING_COLUMNS`."""
    schema = "doc_id long, text string, lang string"
    return with_colliding_columns(
        literal_frame(spark, [(*row, None) for row in rows], schema)
    )


def largest_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)
