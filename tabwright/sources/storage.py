"""Directory and table utilities for the cluster's shared file system.

These functions never overwrite: writing to an existing path raises an error.
"""

import tempfile
import uuid
from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REASON = "reason"
PART = "part"
ACCEPTED = "accepted"
QUARANTINE = "quarantine"


@cache
def _local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a per-process temporary directory that is removed on exit."""
    return tempfile.TemporaryDirectory(prefix="tabwright-", ignore_cleanup_errors=True)


def shared_root(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return f"file:{_local_temp_dir().name}"


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared root."""
    return f"{shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def enable_checkpoints(spark: SparkSession) -> None:
    """Default the checkpoint directory to the shared root so MLlib can truncate long lineages."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_root(spark))


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        jvm_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        jvm_path,
    )


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted non-hidden names in a directory, or an empty list if it does not exist."""
    file_system, jvm_path = hadoop_path(spark, directory)
    if not file_system.exists(jvm_path):
        return []
    # Concatenate the paths in the JVM to fetch them in one Py4J call instead of several per path.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.listStatus(jvm_path)
    )
    joined_paths = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
    names = (path.rpartition("/")[2] for path in joined_paths.split("\0") if path)
    return sorted(name for name in names if not name.startswith((".", "_")))


def create_marker(spark: SparkSession, path: str) -> None:
    """Atomically create an empty marker file."""
    file_system, jvm_path = hadoop_path(spark, path)
    file_system.create(jvm_path, False).close()


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as Parquet and read it back, so the result survives executor loss."""
    df.write.partitionBy(*partition_by).parquet(path)
    quoted_columns = (f"`{name.replace('`', '``')}`" for name in df.columns)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*quoted_columns)


def pinned(df: DataFrame, prefix: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize ``df`` in a new shared directory so it can be reused without recomputation."""
    return write_table(df, new_temp_path(df.sparkSession, prefix), partition_by)


class Sifted(NamedTuple):
    """A validation result: accepted rows, and quarantined rows with their rejection reason."""

    accepted: DataFrame
    quarantine: DataFrame

    @property
    def all_rows(self) -> DataFrame:
        return self.accepted.unionByName(self.quarantine.drop(REASON))

    @classmethod
    def of(cls, df: DataFrame) -> "Sifted":
        """Split ``df`` on the partition column added by `with_quarantine_partition`."""
        accepted_df = df.filter(F.col(PART) == ACCEPTED).drop(PART, REASON)
        return cls(accepted_df, df.filter(F.col(PART) == QUARANTINE).drop(PART))


def with_quarantine_partition(df: DataFrame) -> DataFrame:
    """Add the ``part`` column: ``quarantine`` for rows with a ``reason``, else ``accepted``."""
    return df.withColumn(
        PART, F.when(F.col(REASON).isNull(), ACCEPTED).otherwise(QUARANTINE)
    )


def write_with_quarantine(df: DataFrame, path: str) -> Sifted:
    """Write the partitions ``part=accepted`` and ``part=quarantine`` to ``path`` in one pass."""
    return Sifted.of(write_table(with_quarantine_partition(df), path, [PART]))
