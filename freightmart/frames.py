"""General DataFrame helpers shared across the library."""

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Measured on compressed Parquet, so the in-memory hash table is about ten times larger.
BROADCAST_LIMIT_BYTES = 16 * 1024**2
HOT_KEYS = 10_000

# Spark gives a scan task at least this many bytes, so a smaller table leaves cores idle.
_LEAST_SPLIT_BYTES = 4 * 1024**2
_WORTH_A_TASK_BYTES = 256 * 1024


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def aggregate(
    df: DataFrame, keys: Sequence[str], agg_exprs: Mapping[str, str]
) -> DataFrame:
    """Group by ``keys`` and compute a column for each named SQL aggregate in ``agg_exprs``."""
    return df.groupBy(*map(F.expr, keys)).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in agg_exprs.items())
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate for ``df``: based on file sizes for a table, and very large if unknown."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcast(lookup_df: DataFrame) -> bool:
    """Return whether ``join_lookup`` would broadcast ``lookup_df``, avoiding a shuffle of the other side."""
    return estimate_size_bytes(lookup_df) <= BROADCAST_LIMIT_BYTES


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large DataFrame to a lookup table that has one or a few rows per key.

    The lookup is broadcast only if it is known to be small, so pass a stored or materialised table. Otherwise both
    sides are shuffled, and adaptive query execution splits the skewed partitions.
    """
    if is_broadcast(lookup_df):
        lookup_df = F.broadcast(lookup_df)
    return df.join(lookup_df, list(join_keys), how)


def join_dimension(
    df: DataFrame, dim_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left-join a small, manually maintained dimension table, such as the feed registry.

    The dimension is first aggregated to one row per key. This stops duplicate keys from duplicating movements, and
    lets the optimiser eliminate the join from queries that use none of its columns.
    """
    agg_exprs = {
        name: f"max({name})" for name in dim_df.columns if name not in join_keys
    }
    if estimate_size_bytes(dim_df) > BROADCAST_LIMIT_BYTES:
        return df.join(aggregate(dim_df, join_keys, agg_exprs), list(join_keys), "left")
    return df.join(
        F.broadcast(aggregate(dim_df.coalesce(1), join_keys, agg_exprs)),
        list(join_keys),
        "left",
    )


def join_skewed_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    weight: str,
    how: Literal["inner", "left"] = "inner",
    can_match: str = "true",
) -> DataFrame:
    """Skew-join a materialised lookup with one row per key, whose ``weight`` column holds each key's row count.

    If the lookup is too large to broadcast, only its hot keys are broadcast, and their rows are joined without a
    shuffle. Only the rows of the remaining keys are shuffled, and none of those keys exceeds ``1 / HOT_KEYS`` of the
    total weight. ``df`` is then scanned twice, so it should be materialised as well.

    A key missing from the lookup has no weight but may still be hot. Pass a ``can_match`` predicate that such rows
    fail to exclude them from the shuffle too.
    """
    if estimate_size_bytes(lookup_df) <= BROADCAST_LIMIT_BYTES:
        return join_lookup(df, lookup_df.drop(weight), join_keys, how)
    hot_df = F.broadcast(
        lookup_df.orderBy(F.desc(weight), *join_keys)
        .limit(HOT_KEYS)
        .withColumn(weight, F.lit(True))
    )
    skip_shuffle = hot_df[weight].isNotNull() | F.expr(f"({can_match}) IS NOT TRUE")
    broadcast_joined_df = (
        df.join(hot_df, list(join_keys), how).filter(skip_shuffle).drop(hot_df[weight])
    )
    non_skewed_df = df.filter(can_match).join(hot_df, list(join_keys), "left_anti")
    return broadcast_joined_df.unionByName(
        non_skewed_df.join(lookup_df.drop(weight), list(join_keys), how)
    )


def join_skewed_matches(
    df: DataFrame, matches: DataFrame, join_keys: Sequence[str], weight: str
) -> DataFrame:
    """Run an inner ``join_skewed_lookup`` on a materialised table with a few rows per key, keeping ``weight``."""
    if estimate_size_bytes(matches) <= BROADCAST_LIMIT_BYTES:
        return join_lookup(df, matches, join_keys)
    cols = ", ".join(name for name in matches.columns if name not in join_keys)
    lookup = aggregate(
        matches,
        join_keys,
        {"key_rows": f"max({weight})", "matches": f"collect_list(struct({cols}))"},
    )
    return join_skewed_lookup(df, lookup, join_keys, "key_rows").selectExpr(
        "* EXCEPT (matches)", "inline(matches)"
    )


def repartition_if_small(raw_df: DataFrame, size: int | None = None) -> DataFrame:
    """Repartition a raw table that is too small to use every core. Larger tables are returned without a shuffle.

    Payloads compress about tenfold and parsing them is the most expensive step, so a few megabytes take seconds. Pass
    ``size`` in bytes when the plan has no size estimate, as for a stream.
    """
    num_cores = raw_df.sparkSession.sparkContext.defaultParallelism
    size = estimate_size_bytes(raw_df) if size is None else size
    if not 2 * _WORTH_A_TASK_BYTES <= size < num_cores * _LEAST_SPLIT_BYTES / 2:
        return raw_df
    return raw_df.repartition(
        min(num_cores, math.ceil(size / _WORTH_A_TASK_BYTES)), "source_file", "row_idx"
    )
