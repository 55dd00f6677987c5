"""Run independent Spark jobs concurrently."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Sequence[Item],
    max_workers: int | None = None,
) -> list[Result]:
    """Apply `func` to each item in threads inheriting the caller's job group and scheduler pool."""
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers or max(len(items), 1)) as pool:
        futures = [pool.submit(inherit_properties(func), item) for item in items]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
