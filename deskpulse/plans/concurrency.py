"""Concurrent submission of independent Spark jobs."""

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from deskpulse.sources.warehouse import Warehouse


def run_concurrently[T](
    spark: SparkSession,
    jobs: Mapping[str, Callable[..., T]],
    dependencies: Mapping[str, Sequence[str]] | None = None,
) -> dict[str, T]:
    """Run jobs concurrently so that straggler tasks do not leave the cluster idle; return results by name.

    A job with ``dependencies`` waits for those upstream jobs, which must precede it in ``jobs``, and is called
    with their results. If a job fails, its exception is raised after all jobs have finished.
    """
    futures: dict[str, Future[T]] = {}

    def run_job(name: str) -> T:
        return jobs[name](
            *(
                futures[upstream].result()
                for upstream in (dependencies or {}).get(name, ())
            )
        )

    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        for name in jobs:
            futures[name] = pool.submit(
                copy_context().run, inheritable_thread_target(spark)(run_job), name
            )
    return {name: future.result() for name, future in futures.items()}


def write_concurrently(
    warehouse: Warehouse, tables: Mapping[str, DataFrame], layer: str | None = None
) -> dict[str, DataFrame]:
    """Write independent tables concurrently and return the stored tables by name."""
    write_jobs = {
        name: partial(warehouse.write, name, df, layer) for name, df in tables.items()
    }
    return run_concurrently(warehouse.spark, write_jobs)
