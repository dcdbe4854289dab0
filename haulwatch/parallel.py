"""Run independent job steps concurrently."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_in_parallel(spark: SparkSession, *steps: Callable) -> list:
    """Run the steps concurrently and return their results in order.

    This keeps cores busy while a step waits on straggler tasks. The steps inherit the caller's
    job group, so they are cancelled along with it.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
