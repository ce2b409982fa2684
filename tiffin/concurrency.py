"""Submit independent Spark jobs concurrently so that small jobs do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run the steps concurrently and return their results in input order.

    All steps finish before any exception is raised, so no writes are still in progress when the
    caller handles the error.
    """
    steps = list(steps)
    if len(steps) <= 1:
        return [step() for step in steps]
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def shared(func: Callable[..., Result]) -> Callable[..., Result]:
    """Memoize ``func`` so that concurrent calls with the same arguments compute the result once."""
    cached_func, locks = cache(func), {}

    def wrapper(*args: Hashable) -> Result:
        with locks.setdefault(args, Lock()):
            return cached_func(*args)

    return wrapper
