"""Run independent job steps concurrently and log the outcome of each stage."""

import logging
import time
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from freightmart.functions.literals import quote
from freightmart.sources.catalogue import table
from freightmart.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def run_concurrently[T](
    spark: SparkSession, steps: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent steps concurrently, so small ones do not leave the cluster idle.

    Returns results in submission order. A failure is raised only after all steps have finished.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]


class StageLog:
    """Collects each stage's status and timing, and appends them to ``stage_log`` when the job completes or fails."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._entries: list[str] = []

    def __enter__(self) -> "StageLog":
        return self

    def __exit__(self, *_) -> None:
        if self._entries:
            entries = self._warehouse.spark.sql(f"VALUES {', '.join(self._entries)}")
            self._warehouse.append(
                "stage_log", entries.toDF(*table("stage_log").columns).coalesce(1)
            )

    def run(self, stage: str, step: Callable[[], None]) -> None:
        start_time = time.time()
        status = "FAILED"
        detail = "NULL"
        try:
            step()
            status = "OK"
        except Exception as exc:
            detail = quote(type(exc).__name__)
            raise
        finally:
            duration_ms = round((time.time() - start_time) * 1000)
            logger.info("stage %s: %s after %d ms", stage, status, duration_ms)
            started_at = f"timestamp_millis({round(start_time * 1000)})"
            self._entries.append(
                f"({started_at}, {quote(stage)}, {quote(status)}, {detail}, {duration_ms})"
            )
