"""Submit independent Spark jobs concurrently so that small jobs are not blocked by others."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def submit[T](
    pool: ThreadPoolExecutor, spark: SparkSession, func: Callable[[], T]
) -> Future[T]:
    """Submit `func` to `pool`, inheriting the caller's context, job group and scheduler pool."""
    return pool.submit(copy_context().run, inheritable_thread_target(spark)(func))


def run_concurrently[T](spark: SparkSession, *funcs: Callable[[], T]) -> list[T]:
    """Run `funcs` concurrently and return their results in argument order.

    If any fail, the first exception in that order is raised after all have finished.
    """
    with ThreadPoolExecutor(len(funcs)) as pool:
        futures = [submit(pool, spark, func) for func in funcs]
    return [future.result() for future in futures]
