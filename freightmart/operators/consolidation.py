"""Estimate the savings from consolidating part loads on the same lane and day."""

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from freightmart.frames import aggregate, join_skewed_lookup
from freightmart.operators import packing
from freightmart.operators.measures import IN_SCOPE, IS_PRICED, aggregate_totals
from freightmart.operators.normalise import BOTH_ENDS_KNOWN
from freightmart.sources.scratch import keep_only_result, materialise

# Serialise the packing module with each task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(packing)

PART_LOAD_PCT = 60
_POOL_KEY = ["feed", "lane", "movement_date", "capacity_tonnes"]
_POOL_MEASURES = ["loads", "total_tonnes", "total_cost_gbp"]


@keep_only_result
def consolidate(movements: DataFrame) -> DataFrame:
    """Estimate the vehicles needed and the pro rata cost saving for each pool of two or more part loads.

    Pools are keyed by feed, lane, day and vehicle capacity. Most fit one vehicle or have two loads, so they skip bin
    packing. First-fit decreasing is sequential, so each remaining pool is processed in a single task, as compact
    arrays of distinct weights.
    """
    part_loads = movements.filter(
        f"{IN_SCOPE} AND {IS_PRICED} AND capacity_tonnes > 0 AND utilisation_pct < {PART_LOAD_PCT} AND {BOTH_ENDS_KNOWN}"
    )
    histograms = materialise(
        aggregate_totals(part_loads, _POOL_MEASURES, [*_POOL_KEY, "tonnes"])
    )
    trivial_vehicle_count = "CASE WHEN total_tonnes <= capacity_tonnes THEN 1L WHEN loads = 2 THEN 2L END AS obvious"
    pools = aggregate(
        histograms, _POOL_KEY, {name: f"sum({name})" for name in _POOL_MEASURES}
    ).filter("loads > 1")
    pools = materialise(
        pools.selectExpr(
            "*", trivial_vehicle_count, "monotonically_increasing_id() AS pool_id"
        )
    )
    pools_to_pack = pools.filter("obvious IS NULL").selectExpr(
        *_POOL_KEY, "pool_id", "loads AS pool_loads"
    )
    packed = _pack_histograms(
        join_skewed_lookup(histograms, pools_to_pack, _POOL_KEY, weight="pool_loads")
    )
    with_counts = pools.join(packed, "pool_id", "left").selectExpr(
        "*", "coalesce(obvious, packed) AS vehicles_needed"
    )
    saving = "double(total_cost_gbp) * (loads - vehicles_needed) / loads AS saving_gbp"
    return with_counts.selectExpr(
        *_POOL_KEY, *_POOL_MEASURES, "vehicles_needed", saving
    )


def _pack_histograms(histograms: DataFrame) -> DataFrame:
    def pack_partition(batches):
        def to_unscaled_ints(decimals):
            raw = decimals.view(pa.binary(16)).to_pylist()
            return (int.from_bytes(value, "little") for value in raw)

        entries = (
            entry
            for pool_ids, capacities, weights, counts in (
                batch.columns for batch in batches
            )
            for entry in zip(
                pool_ids.to_pylist(),
                to_unscaled_ints(capacities),
                to_unscaled_ints(weights),
                counts.to_pylist(),
            )
        )
        pool_ids, vehicle_counts = packing.pack_pools(entries)
        yield pa.record_batch(
            {
                "pool_id": pa.array(pool_ids, pa.int64()),
                "packed": pa.array(vehicle_counts, pa.int64()),
            }
        )

    decimal_casts = (
        f"cast({name} AS decimal(38,9)) AS {name}"
        for name in ("capacity_tonnes", "tonnes")
    )
    sorted_df = (
        histograms.selectExpr("pool_id", *decimal_casts, "loads")
        .repartition("pool_id")
        .sortWithinPartitions("pool_id", "tonnes")
    )
    return sorted_df.mapInArrow(pack_partition, "pool_id bigint, packed bigint")
