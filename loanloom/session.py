"""Helpers for creating a Spark session and running independent actions concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session in the UTC time zone. Master, memory and partition counts are left to the deployment."""
    defaults = {
        "spark.app.name": "loanloom",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    return SparkSession.builder.config(map=defaults | (settings or {})).getOrCreate()


def concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to the items concurrently, so that one Spark job's straggler tasks don't leave the cluster idle.

    Jobs inherit the caller's job group, and results are returned in input order.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
