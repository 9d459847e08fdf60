"""Look up, edit and publish vehicle capacity assumptions.

No feed reports vehicle capacity, so all utilisation metrics depend on ``dim_capacity``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from freightmart.feeds import Feed
from freightmart.frames import aggregate, join_dimension, union_all
from freightmart.functions.decimals import decimal_multiply, decimal_divide
from freightmart.functions.literals import is_in
from freightmart.functions.text import upper_code
from freightmart.operators.measures import slice_measures
from freightmart.sources.catalogue import PERCENTAGE

IS_FALLBACK = "equipment_key = '__DEFAULT__'"


def with_listed_capacities(df: DataFrame, dim_capacity: DataFrame) -> DataFrame:
    """Add ``own_capacity`` for the row's equipment type and ``default_capacity``, its feed's fallback."""
    by_equipment = dim_capacity.selectExpr(
        "feed", "equipment_key AS equipment_type", "capacity_tonnes AS own_capacity"
    )
    defaults = dim_capacity.filter(IS_FALLBACK).selectExpr(
        "feed", "capacity_tonnes AS default_capacity"
    )
    return join_dimension(
        join_dimension(df, by_equipment, ["feed", "equipment_type"]), defaults, ["feed"]
    )


def with_capacity(
    df: DataFrame, feeds: Sequence[Feed], dim_capacity: DataFrame
) -> DataFrame:
    """Add ``capacity_tonnes`` and ``utilisation_pct``.

    For feeds that report a vehicle count, such as rail wagons, capacity is that count times the per-vehicle capacity.
    Other movements are treated as a single vehicle, with the feed's default capacity as a fallback.
    """
    capacity = "coalesce(own_capacity, default_capacity)"
    if multi_vehicle_feeds := [
        feed.name for feed in feeds if "vehicles" in feed.columns
    ]:
        capacity = f"if({is_in('feed', multi_vehicle_feeds)}, {decimal_multiply('vehicles', 'own_capacity', 9)}, {capacity})"
    joined = with_listed_capacities(df, dim_capacity)
    resolved = joined.selectExpr(
        "* EXCEPT (own_capacity, default_capacity)", f"{capacity} AS capacity_tonnes"
    )
    utilisation = decimal_divide("tonnes", "capacity_tonnes")
    return resolved.selectExpr(
        "*", f"cast(round({utilisation}, 3) * 100 AS {PERCENTAGE}) AS utilisation_pct"
    )


def validate_edits(fleet_spec: DataFrame, dim_feed: DataFrame) -> DataFrame:
    """Add ``equipment_key`` and a rejection ``reason`` (null if valid) to each manual edit."""
    joined = join_dimension(
        fleet_spec,
        dim_feed.selectExpr("feed_id AS feed", "true AS registered"),
        ["feed"],
    )
    keyed = joined.selectExpr("*", f"{upper_code('equipment_type')} AS equipment_key")
    return keyed.selectExpr(
        "* EXCEPT (registered)",
        """CASE WHEN registered IS NULL THEN 'UNKNOWN_FEED'
                WHEN coalesce(equipment_key, '') = '' THEN 'NO_EQUIPMENT_TYPE'
                WHEN (capacity_tonnes > 0) IS NOT TRUE THEN 'CAPACITY_NOT_POSITIVE' END AS reason""",
    )


def get_latest_capacity_edits(validated_edits: DataFrame) -> DataFrame:
    """Return the latest valid edit per feed and equipment type, in the ``dim_capacity`` schema."""
    latest = aggregate(
        validated_edits.filter("reason IS NULL"),
        ["feed", "equipment_key"],
        {"edit": "max_by(struct(capacity_tonnes, basis), edit_id)"},
    )
    return latest.selectExpr("feed", "equipment_key", "edit.*")


def compare_utilisation(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare utilisation of the same in-scope movements under old and new capacities, per feed and equipment type."""
    keys = ["feed", "equipment_type"]
    measures = ["avg_utilisation_pct", "loads_over_100pct"]
    sides = {"old": old, "new": new}
    combined = union_all(
        slice_measures(movements, ["loads", *measures], keys).selectExpr(
            "*", f"'{side}' AS side"
        )
        for side, movements in sides.items()
    )
    pivot_aggs = {
        f"{side}_{name}": f"max({name}) FILTER (WHERE side = '{side}')"
        for name in measures
        for side in sides
    }
    return aggregate(combined, keys, {"loads": "max(loads)", **pivot_aggs})


def assumptions(dim_feed: DataFrame, dim_capacity: DataFrame) -> DataFrame:
    """List all inputs that do not come from a source file: capacities and provider labels."""
    capacities = dim_capacity.selectExpr(
        "'capacity' AS assumption_type",
        "*",
        "'Editable in dim_capacity; replace with the fleet spec' AS note",
    )
    providers = dim_feed.withColumnsRenamed(
        {
            "feed_id": "feed",
            "mode": "equipment_key",
            "provider": "basis",
            "provider_note": "note",
        }
    ).selectExpr("'provider' AS assumption_type", "*")
    return capacities.unionByName(providers, allowMissingColumns=True)
