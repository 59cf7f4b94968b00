"""Run independent Spark actions concurrently so that small jobs do not leave the cluster idle."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8


def _submit(
    pool: ThreadPoolExecutor, spark: SparkSession, action: Callable, *args: Any
) -> Future:
    return pool.submit(
        copy_context().run, inheritable_thread_target(spark)(action), *args
    )


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to all items concurrently. Errors propagate only after all actions finish."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [_submit(pool, spark, action, item) for item in items]
    return [future.result() for future in futures]


def run_with_dependencies(
    spark: SparkSession,
    action: Callable[[Item], None],
    dependencies: Mapping[Item, Iterable[Item]],
) -> None:
    """Apply ``action`` to each item after its dependencies succeed. Items must be in topological order."""

    def run_when_ready(item: Item, upstream_futures: list[Future]) -> None:
        for future in upstream_futures:
            future.result()
        action(item)

    futures: dict[Item, Future] = {}
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        for item, upstream in dependencies.items():
            futures[item] = _submit(
                pool, spark, run_when_ready, item, [futures[dep] for dep in upstream]
            )
    for future in futures.values():
        future.result()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the actions concurrently and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)
