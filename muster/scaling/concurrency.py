"""Run independent Spark jobs concurrently so that small jobs do not leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Key = TypeVar("Key")
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession, keys: Iterable[Key], func: Callable[[Key], Result]
) -> dict[Key, Result]:
    """Call ``func`` on a few keys, one thread each. On failure, raise after all calls finish."""
    keys = list(keys)
    with ThreadPoolExecutor(max_workers=len(keys)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), key) for key in keys
        ]
        return {key: future.result() for key, future in zip(keys, futures)}


def run_concurrently(spark: SparkSession, *funcs: Callable[[], Result]) -> list[Result]:
    """Run a few callables with :func:`map_concurrently` and return their results."""
    return list(map_concurrently(spark, funcs, lambda func: func()).values())


def run_once(func: Callable[[], Result]) -> Callable[[], Result]:
    """Memoize ``func`` across threads: the first caller runs it and others wait for the result."""
    lock, cached_func = Lock(), cache(func)

    def wrapper() -> Result:
        with lock:
            return cached_func()

    return wrapper
