"""The landing directory for incoming data deliveries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tabwright.schema import TABLES
from tabwright.sources.storage import list_names


@dataclass(frozen=True)
class Inbox:
    """Parquet files laid out as ``<path>/<delivery>/<table>/``.

    A delivery must appear atomically: move it in whole, or write it with a ``_`` prefix and then
    rename it. It may omit tables. ``files_per_batch`` limits the size of streaming micro-batches.
    """

    spark: SparkSession
    path: str
    files_per_batch: int = 1_000

    def deliveries(self) -> list[str]:
        return list_names(self.spark, self.path)

    def read(self, table: str, *deliveries: str) -> DataFrame:
        """Read ``table`` from the given deliveries, skipping those that do not contain it."""
        folders = (f"{self.path}/{delivery}" for delivery in deliveries)
        matching = (
            folder for folder in folders if table in list_names(self.spark, folder)
        )
        return self.spark.read.schema(TABLES[table]).parquet(
            *(f"{folder}/{table}" for folder in matching)
        )

    def stream(self, table: str) -> DataFrame:
        """Stream ``table`` from all existing and future deliveries using its declared schema."""
        # By default Spark skips a file that is a week older than the newest one it has seen.
        reader = self.spark.readStream.options(
            maxFilesPerTrigger=self.files_per_batch, maxFileAge="36500d"
        )
        return reader.schema(TABLES[table]).parquet(f"{self.path}/[^._]*/{table}")
