"""Distributed order statistics for skewed data.

A window function sorts each group in a single task, and ``percentile`` holds all of a group's values in memory. These
operators avoid that by first splitting each group into order-preserving logarithmic buckets (the ``band`` column).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from freightmart.frames import aggregate, join_lookup, union_all
from freightmart.functions.decimals import exact_sum, log_bucket
from freightmart.sources.scratch import materialise

# Powers of two, so buckets nest: each one splits into at most 1,024 buckets at the next resolution.
_RESOLUTIONS = (2**8, 2**18, 2**28, 2**38)
MAX_SORTABLE_VALUES = 200_000


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    weight: str = "1",
    sortable_values: int = MAX_SORTABLE_VALUES,
) -> DataFrame:
    """Compute ``row_count`` and the ``median`` of ``value`` per group, using the lower median for even counts.

    ``df`` is scanned once to count each distinct value. A row counts ``weight`` times, and nulls are not allowed.
    Groups with at most ``sortable_values`` distinct values, such as a fixed-price lane, are sorted directly. In larger
    groups, the values on each side of the median's bucket are collapsed into one row, which preserves the median.
    """
    counts = materialise(
        aggregate(df, [*keys, f"{value} AS value"], {"weight": f"sum({weight})"})
    )
    sortable_counts = []
    for resolution in _RESOLUTIONS:
        skewed_keys = materialise(
            counts.groupBy(*keys).count().filter(f"count > {sortable_values}")
        )
        if skewed_keys.isEmpty():
            break
        sortable_counts.append(join_lookup(counts, skewed_keys, keys, "left_anti"))
        counts = materialise(
            _compact_value_counts(
                join_lookup(counts, skewed_keys, keys, "left_semi"), keys, resolution
            )
        )
    return _median_from_counts(union_all([*sortable_counts, counts]), keys)


def _compact_value_counts(
    counts: DataFrame, keys: Sequence[str], resolution: int
) -> DataFrame:
    bucketed = counts.selectExpr("*", f"{log_bucket('value', resolution)} AS band")
    bucket_counts = aggregate(
        bucketed, [*keys, "band"], {"weight": "sum(weight)"}
    ).withColumnRenamed("band", "value")
    median_buckets = materialise(
        _median_from_counts(bucket_counts, keys).selectExpr(
            *keys, "median AS middle_band"
        )
    )
    group_keys = [
        *keys,
        "signum(band - middle_band) AS side",
        "if(band = middle_band, value, NULL) AS inside",
    ]
    compacted = aggregate(
        join_lookup(bucketed, median_buckets, keys),
        group_keys,
        {"value": "min(value)", "weight": "sum(weight)"},
    )
    return compacted.select(*keys, "value", "weight")


def _median_from_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    partition = f"PARTITION BY {', '.join(keys)}"
    cumulative_counts = counts.selectExpr(
        "*",
        f"sum(weight) OVER ({partition} ORDER BY value) AS so_far",
        f"sum(weight) OVER ({partition}) AS row_count",
    )
    median_rows = cumulative_counts.filter(
        "(row_count + 1) div 2 BETWEEN so_far - weight + 1 AND so_far"
    )
    return median_rows.selectExpr(*keys, "row_count", "value AS median")


def rank_by_value(
    df: DataFrame, key: str, value: str, ties: Sequence[str]
) -> DataFrame:
    """Add each row's ``rank`` in its group by descending ``value``, the ``running_total`` and the ``group_total``.

    Rows are ranked within their bucket, then offset by the row counts and totals of the preceding buckets.
    Neither ``key`` nor ``value`` may be null.
    """
    bucketed = materialise(
        df.selectExpr("*", f"{log_bucket(value, _RESOLUTIONS[0])} AS band")
    )
    bucket_totals = aggregate(
        bucketed,
        [key, "band"],
        {"band_rows": "count(1)", "band_total": f"sum({value})"},
    )
    offset_window = f"OVER (PARTITION BY {key} ORDER BY band DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    offsets = bucket_totals.selectExpr(
        key,
        "band",
        f"coalesce(sum(band_rows) {offset_window}, 0) AS rows_before",
        f"coalesce(sum(band_total) {offset_window}, 0) AS total_before",
        f"sum(band_total) OVER (PARTITION BY {key}) AS group_total",
    )
    rank_window = f"OVER (PARTITION BY {key}, band ORDER BY {value} DESC, {', '.join(ties)} ROWS UNBOUNDED PRECEDING)"
    return join_lookup(bucketed, offsets, [key, "band"]).selectExpr(
        *df.columns,
        f"rows_before + row_number() {rank_window} AS rank",
        f"{exact_sum('total_before', f'sum({value}) {rank_window}')} AS running_total",
        "group_total",
    )
