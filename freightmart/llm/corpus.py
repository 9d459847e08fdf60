"""Shared DataFrame helpers that keep corpus handling consistent across operators."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freightmart.llm.texts import Texts

TEXT_EXPR = "make_valid_utf8(coalesce(text, ''))"

# Composite key that distinguishes rows with duplicate or null ids. Null-safe: structs with null fields compare equal.
ROW_KEY = "named_struct('doc_id', doc_id, 'text_hash', xxhash64(text))"

BATCH_BYTES = 6 * 1024**2
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of the id string, modulo ``num_folds``, equals ``fold``. Null ids match no fold."""
    return F.expr(f"crc32(CAST(doc_id AS STRING)) % {num_folds} <=> {fold}")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name based on ``name`` that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Compute a struct once per row and add its fields as columns."""
    temp_name = unique_column_name(df, "fields")
    df = df.withColumn(temp_name, struct_col)
    return df.withColumns(
        {
            field: F.col(temp_name)[field]
            for field in df.schema[temp_name].dataType.names
        }
    ).drop(temp_name)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless the session already sets a byte limit.

    Spark's default of 10,000 rows suits narrow rows. With full documents, the JVM and Python buffers would use hundreds
    of megabytes per core. Plans are evaluated lazily, so the setting is left in place on the session.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, BATCH_BYTES)


def apply_text_udf(
    func: Callable[[Texts], pa.Array],
    return_type: str,
    chunk_bytes: int,
    text_expr: str = TEXT_EXPR,
) -> Column:
    """Apply the vectorised ``func`` as an Arrow UDF, in chunks of about ``chunk_bytes``. Texts are never split."""

    def process_batch(column: pa.Array) -> pa.Array:
        result = pa.concat_arrays(
            [func(chunk) for chunk in Texts.of(column).chunks(chunk_bytes)]
        )
        # Workers are reused across tasks and would otherwise retain both pools' peak memory through all later stages.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()
        return result

    limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(process_batch, return_type)(F.expr(text_expr))
