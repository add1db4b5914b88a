"""Distribute this package to executors so their Python workers can import it."""

import io
import zipfile
from collections.abc import Iterator
from functools import cache
from importlib.resources import files
from importlib.resources.abc import Traversable

from pyspark.sql import SparkSession

from tabwright.sources.storage import hadoop_path, new_temp_path


def _iter_module_files(
    directory: Traversable, path: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_module_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()


@cache
def _ship(application: str) -> None:
    spark = SparkSession.active()
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, source in _iter_module_files(files(__package__), __package__):
            archive.writestr(name, source)
    path = f"{new_temp_path(spark, __package__)}.zip"
    file_system, jvm_path = hadoop_path(spark, path)
    stream = file_system.create(jvm_path, False)
    try:
        stream.write(buffer.getvalue())
    finally:
        stream.close()
    spark.sparkContext.addPyFile(file_system.makeQualified(jvm_path).toUri().toString())


def ship_package() -> None:
    """Distribute the package to current and future executors, once per application."""
    _ship(SparkSession.active().sparkContext.applicationId)
