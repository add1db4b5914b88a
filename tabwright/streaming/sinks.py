"""Streaming sinks with exactly-once semantics across restarts."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tabwright.runtime import with_settings
from tabwright.sources.batch_table import BatchTable, UpsertTable

# Per-request state outgrows the heap, so use RocksDB unless the session configures a provider.
# Row count tracking is disabled because it costs a lookup on every write. File preallocation is
# disabled because it takes megabytes of disk per state store, even for a nearly empty one.
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_CONF = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": False,
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": False,
}

Transform = Callable[[DataFrame], DataFrame]
QueryStarter = Callable[[], StreamingQuery]


class StreamingJob(NamedTuple):
    """An unstarted streaming job and a reader for its output table.

    ``read`` returns the table as of the last committed batch. It works from any application,
    whether or not the stream is running.
    """

    start: QueryStarter
    read: Callable[[], DataFrame]

    def run(self) -> DataFrame:
        """Start or resume the stream, wait for it to terminate, and return its output table."""
        self.start().awaitTermination()
        return self.read()


@dataclass(frozen=True)
class Target:
    """A stream's ``table`` and ``checkpoint`` location, trigger and state settings.

    Restarting a job with the same folder resumes it. By default it stops after processing all
    available data; ``every="1 minute"`` keeps it running. ``state_partitions`` is fixed on the
    first start and, unless the job needs fewer, defaults to the session's shuffle partitions.
    """

    folder: str
    every: str | None = None
    state_partitions: int | None = None

    @property
    def table(self) -> str:
        return f"{self.folder}/table"

    def append(self, df: DataFrame, *partition_by: str) -> StreamingJob:
        """Append to a Parquet table whose commit log hides the files of uncommitted batches."""
        spark = df.sparkSession
        writer = df.writeStream.format("parquet").option("path", self.table)
        start = partial(self._start, spark, writer.partitionBy(*partition_by))
        return StreamingJob(
            start, lambda: spark.read.schema(df.schema).parquet(self.table)
        )

    def keep_current(
        self, agg_df: DataFrame, transform: Transform = lambda df: df
    ) -> StreamingJob:
        """After each batch, replace the table with ``transform`` applied to a running aggregate."""
        table = BatchTable(agg_df.sparkSession, self.table, transform(agg_df).schema)

        def write_snapshot(batch_id: str, df: DataFrame) -> None:
            table.replace(batch_id, transform(df))

        return StreamingJob(
            self.for_each_batch(agg_df, write_snapshot, "complete"), table.read
        )

    def upsert(self, changes: DataFrame, resolve: Transform) -> StreamingJob:
        """Upsert each batch into an `UpsertTable`."""
        table = UpsertTable(
            changes.sparkSession, self.table, resolve(changes).schema, resolve
        )
        return StreamingJob(self.for_each_batch(changes, table.upsert), table.read)

    def for_each_batch(
        self,
        stream: DataFrame,
        write_batch: Callable[[str, DataFrame], None],
        mode: str = "append",
    ) -> QueryStarter:
        """Call ``write_batch`` with each batch's ID and rows, replaying both after a failure."""
        writer = stream.writeStream.foreachBatch(
            lambda df, batch_id: write_batch(str(batch_id), df)
        )
        return partial(self._start, stream.sparkSession, writer.outputMode(mode))

    def _start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        """Start the query under temporary session settings, which it copies at startup."""
        settings = (
            {}
            if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None)
            else dict(_ROCKSDB_STATE_CONF)
        )
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = self.state_partitions
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        with with_settings(spark, settings):
            return writer.trigger(**trigger).start(
                checkpointLocation=f"{self.folder}/checkpoint"
            )
