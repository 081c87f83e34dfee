"""Helpers that increase parallelism when a single job or small file would leave cores idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 10,
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool and return the results in input order.

    The threads inherit the caller's job group and tags, so cancelling the caller cancels them.
    After a failure, pending items are cancelled.
    """
    pool = ThreadPoolExecutor(max_workers)
    try:
        # Wrap the function per item so each call gets its own copy of the inherited properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def ensure_min_partitions(df: DataFrame, key: str) -> DataFrame:
    """Repartition by a unique key if the DataFrame has fewer partitions than there are cores.

    Use before transformations that cost far more per row than the scan. Inputs with enough
    partitions are returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )
