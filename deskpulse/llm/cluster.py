"""Cluster utilities for distributing the library to executors and cleaning up scratch storage."""

import io
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import Context
from functools import cache, partial
from importlib import resources
from importlib.resources.abc import Traversable
from zipfile import ZipFile

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from deskpulse.sources import files
from deskpulse.sources.scratch import new_folder, short_lived, store

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_contexts_with_library: set[SparkContext] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable by Python workers, even if it is only installed on the submitting machine."""
    if spark.sparkContext in _contexts_with_library:
        return
    # Executors added later also fetch this file, so use a fresh context to exempt it from workspace cleanup.
    path = f"{Context().run(new_folder, spark, 'code')}/deskpulse-workers.zip"
    files.write_bytes(spark, path, _zip_library())
    spark.sparkContext.addPyFile(path)
    _contexts_with_library.add(spark.sparkContext)


@cache
def _zip_library() -> bytes:
    def add_python_files(folder: Traversable, archive_path: str) -> None:
        for entry in folder.iterdir():
            if entry.is_dir():
                add_python_files(entry, f"{archive_path}/{entry.name}")
            elif entry.name.endswith(".py"):
                archive.writestr(f"{archive_path}/{entry.name}", entry.read_bytes())

    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        add_python_files(resources.files("deskpulse"), "deskpulse")
    return buffer.getvalue()


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Run a block of queries and clean up their intermediate files, keeping only the result.

    Shuffle files are deleted after each query, and scratch tables when the block exits. Yields a
    function that writes a single result table, which remains available after the block.
    """
    store_result = partial(store, folder=new_folder(spark, "result"))
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with short_lived(spark):
            yield store_result
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
