"""Run independent Spark actions concurrently so straggler tasks don't leave executors idle."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 4


def run_in_parallel(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run all actions to completion and return their results in argument order.

    If any fail, the first exception in argument order is raised. Actions inherit the caller's job
    group, so cancelling the caller also cancels them.
    """
    make_inheritable = inheritable_thread_target(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, make_inheritable(action))
            for action in actions
        ]
    return [future.result() for future in futures]
