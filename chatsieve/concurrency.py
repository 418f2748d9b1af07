"""Runs independent Spark actions concurrently."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(*actions: Callable[[], Any]) -> list[Any]:
    """Run the actions in a thread pool and return their results in order.

    Overlapping their small stages improves cluster utilization. Actions inherit the caller's job group
    and scratch step. If one fails, its exception is raised after all of them have finished.
    """
    thread_targets = [
        inheritable_thread_target(SparkSession.active())(action) for action in actions
    ]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
    return [future.result() for future in futures]
