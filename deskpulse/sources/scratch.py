"""Intermediate tables in the cluster's shared checkpoint directory.

Materializing a table truncates lineage, survives executor loss, and gives the optimizer an accurate size
for join planning. All tables are stored in one folder that this process creates and deletes on exit.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from deskpulse.sources import files

_temp_folders: ContextVar[list[str] | None] = ContextVar(
    "short_lived_folders", default=None
)


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


@cache
def _run_folder(spark: SparkSession, shared_folder: str) -> str:
    folder = f"{shared_folder.rstrip('/')}/deskpulse-{uuid4().hex}"
    file_system, hadoop_path = files.locate(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return folder


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that is cleaned up when the application or enclosing ``short_lived`` block exits."""
    folder = f"{_run_folder(spark, _shared_folder(spark))}/{prefix}-{uuid4().hex}"
    if (tracked_folders := _temp_folders.get()) is not None:
        tracked_folders.append(folder)
    return folder


def materialize(
    rows: DataFrame, spark: SparkSession | None = None, **options: str
) -> DataFrame:
    """Eagerly write ``rows`` to a scratch table and read it back in ``spark`` (default: their own session)."""
    spark = spark or rows.sparkSession
    return store(rows, new_folder(spark, "table"), spark, **options)


def store(
    rows: DataFrame, folder: str, spark: SparkSession | None = None, **options: str
) -> DataFrame:
    """Write ``rows`` with the given Parquet ``options`` and read them back. ``folder`` must not exist yet."""
    rows.write.options(**options).parquet(folder)
    return (spark or rows.sparkSession).read.schema(rows.schema).parquet(folder)


def iterate(
    state_df: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    is_done: Callable[[DataFrame], bool],
) -> DataFrame:
    """Apply ``step`` until its materialized result satisfies ``is_done``. Only the latest iteration stays on disk."""
    spark = state_df.sparkSession
    previous_folder = None
    while True:
        folder = new_folder(spark, "pass")
        with short_lived(spark):
            state_df = store(step(state_df), folder)
        if previous_folder:
            _remove(spark, previous_folder)
        if is_done(state_df):
            return state_df
        previous_folder = folder


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created inside the block on exit, so long-running streams do not leak storage."""
    tracked_folders: list[str] = []
    token = _temp_folders.set(tracked_folders)
    try:
        yield
    finally:
        _temp_folders.reset(token)
        for folder in tracked_folders:
            _remove(spark, folder)


def _remove(spark: SparkSession, scratch_folder: str) -> None:
    file_system, hadoop_path = files.locate(spark, scratch_folder)
    file_system.delete(hadoop_path, True)
