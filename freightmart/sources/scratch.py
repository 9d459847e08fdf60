"""Working storage for intermediate results, in the shared folder that ``spark.checkpoint.dir`` names.

Only a local session may leave that unset. It then takes ``FREIGHTMART_SCRATCH_DIR``, or else its own SQL warehouse.
"""

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from freightmart.sources.files import TemporaryFolder

_scope: ContextVar[TemporaryFolder | None] = ContextVar("scratch_scope", default=None)


def create_scratch_folder(spark: SparkSession) -> str:
    """Return a new scratch path accessible to all executors. It is deleted with its scope, or else on application exit."""
    scope = _scope.get()
    return scope.new_child() if scope else _create_temp_folder(spark).path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch data created inside the block on exit, so long-running jobs do not accumulate it."""
    folder = _create_temp_folder(spark)
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def materialise(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back, in the same session unless ``spark`` is given.

    This truncates the lineage. The result survives executor loss, supports column pruning and has a known size.
    """
    spark = spark or rows.sparkSession
    return _materialise_to_parquet(rows, create_scratch_folder(spark), spark)


def keep_only_result(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a DataFrame transformation to materialise its result and delete its intermediate scratch data."""

    @wraps(step)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        folder = create_scratch_folder(rows.sparkSession)
        with scratch_scope(rows.sparkSession):
            return _materialise_to_parquet(
                step(rows, *args, **kwargs), folder, rows.sparkSession
            )

    return wrapper


def _materialise_to_parquet(
    rows: DataFrame, folder: str, spark: SparkSession
) -> DataFrame:
    rows.write.parquet(f"{folder}/rows")
    return spark.read.schema(rows.schema).parquet(f"{folder}/rows")


def _create_temp_folder(spark: SparkSession) -> TemporaryFolder:
    folder = TemporaryFolder(spark, _get_scratch_root(spark))
    folder.remove_at_exit()
    return folder


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return os.environ.get("FREIGHTMART_SCRATCH_DIR") or spark.conf.get(
        "spark.sql.warehouse.dir"
    )
