"""Helpers for running independent Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

_run_sequentially = ContextVar("in_turn", default=False)


@contextmanager
def one_at_a_time() -> Iterator[None]:
    """Make :func:`run_concurrently` run its actions sequentially, for the calling thread only.

    This limits driver load: every running query holds plans, broadcasts and threads there.
    """
    token = _run_sequentially.set(True)
    try:
        yield
    finally:
        _run_sequentially.reset(token)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]], at_once: int = 8
) -> list[Result]:
    """Run ``actions`` in a thread pool, so that small jobs can use otherwise idle cores.

    Results are returned in input order. An exception is raised only after all started actions have
    finished, so no writes are still in progress when the caller sees it.
    """
    if _run_sequentially.get():
        return [action() for action in actions]
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
