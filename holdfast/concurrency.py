"""Run independent Spark actions concurrently to improve cluster utilization."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import FIRST_COMPLETED, Future, ThreadPoolExecutor, wait
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 12


def run_with_capacity_limit(
    spark: SparkSession,
    actions: Sequence[tuple[int, Callable[[], Any]]],
    capacity: int,
    size_of: Callable[[Any], int] | None = None,
) -> list[Any]:
    """Run (size, action) pairs concurrently under the caller's job group and return their results in order.

    The total size of running actions is limited to `capacity`; an action that exceeds it runs alone. The largest
    action that fits is submitted first, and no new actions are submitted after a failure.

    For actions of similar size, pass `size_of` to measure each result. The largest size observed so far then replaces
    the initial estimates.
    """
    sizes, max_observed_size = [size for size, _ in actions], 0
    pending = sorted(range(len(actions)), key=lambda index: -sizes[index])
    running: dict[Future, int] = {}
    results = [None] * len(actions)
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        while pending or running:
            free_capacity = capacity - sum(sizes[index] for index in running.values())
            eligible = [
                index
                for index in pending
                if sizes[index] <= free_capacity or not running
            ]
            if eligible and len(running) < MAX_CONCURRENT_ACTIONS:
                pending.remove(eligible[0])
                running[
                    pool.submit(
                        inheritable_thread_target(spark)(actions[eligible[0]][1])
                    )
                ] = eligible[0]
            else:
                for future in wait(running, return_when=FIRST_COMPLETED).done:
                    results[running.pop(future)] = future.result()
                    if size_of and pending:
                        max_observed_size = max(
                            max_observed_size, size_of(future.result())
                        )
                        sizes = [max_observed_size] * len(actions)
    return results


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run actions concurrently without a size limit and return their results in order."""
    return run_with_capacity_limit(spark, [(0, action) for action in actions], 0)
