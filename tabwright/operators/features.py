"""Encode categorical and numeric columns as a single feature vector.

The vector holds one one-hot block per categorical column, followed by the unscaled numeric columns.
Each block orders categories by descending frequency and drops the last. Vocabularies are DataFrames
of any size, and category indices are looked up with a join.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise
from typing import Literal, NamedTuple

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwright.operators.validation import has_valid_features
from tabwright.runtime import literal_frame, union_all
from tabwright.sources.storage import pinned

FEATURES = "features"

HandleInvalid = Literal["error", "keep"]

_VOCABULARY_SCHEMA = "category string, n bigint, category_index int"
_LAYOUT_SCHEMA = "categorical array<string>, sizes array<bigint>, numeric array<string>, invalid string"
# `monotonically_increasing_id` stores the partition ID above this many low-order bits.
_SERIAL_BITS = 33


class Vocabulary(NamedTuple):
    """A materialized table of ``category``, ``n`` and ``category_index``, with its row count."""

    table: DataFrame
    size: int


def fit_vocabulary(df: DataFrame, column: str) -> Vocabulary:
    """Index a column's distinct non-null values from 0 by descending frequency, then code point."""
    categories = df.select(F.col(column).cast("string").alias("category")).dropna()
    counts = categories.groupBy("category").agg(F.count("*").alias("n"))
    ordered = counts.orderBy(F.desc("n"), "category")
    materialized = pinned(
        ordered.withColumn("serial", F.monotonically_increasing_id()), "vocabulary"
    )
    partition_id = F.shiftright("serial", _SERIAL_BITS).cast("int")
    sizes = dict(materialized.groupBy(partition_id).count().collect())
    offsets = [0, *accumulate(sizes.get(i, 0) for i in range(max(sizes, default=0)))]
    index = (F.lit(offsets)[partition_id] + F.col("serial") % (1 << _SERIAL_BITS)).cast(
        "int"
    )
    table = materialized.select("category", "n", index.alias("category_index"))
    return Vocabulary(table, sum(sizes.values()))


def rank_categories(df: DataFrame, column: str) -> DataFrame:
    """Return the vocabulary table built by `fit_vocabulary`."""
    return fit_vocabulary(df, column).table


def _with_index(
    df: DataFrame, name: str, vocabulary: Vocabulary, handle_invalid: HandleInvalid
) -> DataFrame:
    """Add ``<name>_index`` by joining to the vocabulary.

    Spark broadcasts a small vocabulary; for a large one, it splits partitions skewed by frequent
    categories.
    """
    lookup = vocabulary.table.select("category", "category_index").toDF(
        "_category", "_index"
    )
    joined = df.join(lookup, F.col(name).cast("string") == F.col("_category"), "left")
    error = F.raise_error(
        f"{name} is null or unknown; handle_invalid='keep' would allow that."
    )
    fallback = F.lit(vocabulary.size) if handle_invalid == "keep" else error
    return joined.withColumn(f"{name}_index", F.coalesce("_index", fallback)).drop(
        *lookup.columns
    )


def _with_one_hot(df: DataFrame, name: str, n_slots: int) -> DataFrame:
    """Encode ``<name>_index`` as ``<name>_one_hot``; an out-of-range index gives a zero vector."""
    if n_slots < 1:
        return assemble_features(df, [], f"{name}_one_hot")
    # Supplying the cardinality as column metadata lets the encoder fit without scanning the data.
    metadata = {"ml_attr": {"type": "nominal", "num_vals": n_slots + 1}}
    capped = df.select(
        "*", F.least(f"{name}_index", F.lit(n_slots)).alias("_slot", metadata=metadata)
    )
    encoder = OneHotEncoder(
        inputCol="_slot", outputCol=f"{name}_one_hot", dropLast=True
    )
    return encoder.fit(capped).transform(capped).drop("_slot")


def index_categories(
    df: DataFrame, columns: Sequence[str], handle_invalid: HandleInvalid = "error"
) -> DataFrame:
    """Add ``<column>_index``, starting at 0 for the most frequent category.

    Nulls raise an error by default. With ``keep``, they get the index after the last category.
    """
    return fit_features(df, columns, [], handle_invalid).index(df)


def one_hot_encode(
    df: DataFrame, columns: Sequence[str], drop_last: bool = True
) -> DataFrame:
    """Add ``<column>_index`` and the vector ``<column>_one_hot``; both are null for null input."""
    encoding = fit_features(df, columns, [], "keep")
    encoded = encoding.index(df)
    for name, vocabulary in encoding.vocabularies.items():
        encoded = _with_one_hot(encoded, name, vocabulary.size - drop_last)
    output_cols = [
        F.when(F.isnotnull(name), F.col(output)).alias(output)
        for name in columns
        for output in (f"{name}_index", f"{name}_one_hot")
    ]
    return encoded.select(*df.columns, *output_cols)


def assemble_features(
    df: DataFrame,
    columns: Sequence[str],
    output: str = FEATURES,
    handle_invalid: HandleInvalid = "error",
) -> DataFrame:
    """Concatenate numeric and vector columns into the vector ``output``.

    Null and NaN values raise an error by default. With ``keep``, they become NaN.
    """
    assembler = VectorAssembler(inputCols=list(columns), outputCol=output)
    return assembler.setHandleInvalid(handle_invalid).transform(df)


def as_array(vector: str) -> Column:
    """Convert a vector column to an array of doubles, preserving nulls."""
    return F.when(F.isnotnull(vector), vector_to_array(F.col(vector)))


@dataclass(frozen=True)
class Encoding:
    """A fitted feature encoding, as returned by `fit_features`."""

    vocabularies: Mapping[str, Vocabulary]
    numeric: Sequence[str]
    handle_invalid: HandleInvalid

    def index(self, df: DataFrame) -> DataFrame:
        """Add ``<column>_index`` for each categorical column."""
        for name, vocabulary in self.vocabularies.items():
            df = _with_index(df, name, vocabulary, self.handle_invalid)
        return df

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the index columns and the ``features`` vector to a batch or streaming DataFrame."""
        df, one_hot_cols = self.index(df), []
        for name in self.vocabularies:
            if slots := self.slots[name]:
                df = _with_one_hot(df, name, len(slots))
                one_hot_cols.append(f"{name}_one_hot")
        input_cols = [*one_hot_cols, *self.numeric]
        return assemble_features(df, input_cols, FEATURES, self.handle_invalid).drop(
            *one_hot_cols
        )

    @property
    def slots(self) -> dict[str, range]:
        """The range of feature vector indices for each input column."""
        widths = {
            name: max(vocab.size - 1, 0) for name, vocab in self.vocabularies.items()
        }
        widths |= dict.fromkeys(self.numeric, 1)
        bounds = pairwise(accumulate(widths.values(), initial=0))
        return {name: range(*span) for name, span in zip(widths, bounds)}

    def terms(self, spark: SparkSession) -> DataFrame:
        """Map each ``slot`` to its ``term``: a numeric column name or ``<column>=<category>``."""
        numeric_terms = [(self.slots[name].start, name) for name in self.numeric]
        categorical_terms = [
            table.filter(F.col("category_index") < size - 1).select(
                (F.col("category_index") + self.slots[name].start).alias("slot"),
                F.concat(F.lit(f"{name}="), "category").alias("term"),
            )
            for name, (table, size) in self.vocabularies.items()
        ]
        return union_all(
            [
                *categorical_terms,
                literal_frame(spark, numeric_terms, "slot int, term string"),
            ]
        )

    def status(self) -> Column:
        """Return the validation status of each row encoded with ``keep``.

        The status is ``invalid`` for a missing value, else ``unseen`` for a category that the
        encoding was not fitted on, else ``ok``.
        """
        status = F.when(
            ~has_valid_features(list(self.vocabularies), self.numeric), "invalid"
        )
        for name, vocabulary in self.vocabularies.items():
            status = status.when(F.col(f"{name}_index") == vocabulary.size, "unseen")
        return status.otherwise("ok")

    def save(self, path: str) -> None:
        """Write the vocabularies and layout as Parquet tables under the new directory ``path``."""
        for i, vocabulary in enumerate(self.vocabularies.values()):
            vocabulary.table.write.parquet(f"{path}/vocabulary-{i}")
        sizes = [vocabulary.size for vocabulary in self.vocabularies.values()]
        layout = list(self.vocabularies), sizes, list(self.numeric), self.handle_invalid
        literal_frame(SparkSession.active(), [layout], _LAYOUT_SCHEMA).write.parquet(
            f"{path}/layout"
        )

    @classmethod
    def load(cls, path: str) -> "Encoding":
        spark = SparkSession.active()
        layout = spark.read.schema(_LAYOUT_SCHEMA).parquet(f"{path}/layout").first()
        vocabularies = {}
        for i, (name, size) in enumerate(zip(layout.categorical, layout.sizes)):
            table = spark.read.schema(_VOCABULARY_SCHEMA).parquet(
                f"{path}/vocabulary-{i}"
            )
            vocabularies[name] = Vocabulary(table, size)
        return cls(vocabularies, layout.numeric, layout.invalid)


def fit_features(
    df: DataFrame,
    categorical: Sequence[str],
    numeric: Sequence[str],
    handle_invalid: HandleInvalid = "error",
) -> Encoding:
    """Fit an encoding on ``df`` that produces the ``features`` vector.

    By default, the encoding raises on an unknown category or a missing numeric value. With
    ``keep``, an unknown category is encoded as all zeros, like the dropped last category, and a
    missing numeric value becomes NaN.
    """
    vocabularies = {name: fit_vocabulary(df, name) for name in categorical}
    return Encoding(vocabularies, tuple(numeric), handle_invalid)
