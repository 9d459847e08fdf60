"""Backhaul matching: pair loads in opposite directions so one vehicle can carry both and avoid empty returns."""

from pyspark.sql import DataFrame

from freightmart.frames import aggregate
from freightmart.functions.binding import let
from freightmart.functions.decimals import ratio
from freightmart.operators.measures import IN_SCOPE
from freightmart.operators.normalise import BOTH_ENDS_KNOWN

MAX_WAIT_DAYS = 2

_CORRIDOR_KEY = ["feed", "place_a", "place_b"]
_DIRECTIONS = ("a_to_b", "b_to_a")


def round_trips(movements: DataFrame, wait_days: int = MAX_WAIT_DAYS) -> DataFrame:
    """Count the maximum pairs of opposite loads at most ``wait_days`` apart, per feed and two-way corridor.

    Each load is matched at most once, and each pair saves two empty runs of the mean reported distance. Carrier and
    equipment compatibility is ignored, so this is an upper bound. Matching uses daily counts rather than individual
    loads, so memory per corridor is bounded by the number of days, regardless of volume.
    """
    if wait_days < 0:
        raise ValueError("wait_days must not be negative")
    loads = movements.filter(
        f"{IN_SCOPE} AND {BOTH_ENDS_KNOWN} AND origin <> destination"
    )
    endpoints = [
        "least(origin, destination) AS place_a",
        "greatest(origin, destination) AS place_b",
    ]
    daily_aggs = {
        "a_to_b": "count_if(origin < destination)",
        "b_to_a": "count_if(origin > destination)",
        "miles": "sum(distance_miles) FILTER (WHERE distance_miles > 0)",
        "loads_with_miles": "count_if(distance_miles > 0)",
    }
    daily_totals = aggregate(
        loads, ["feed", *endpoints, "unix_date(movement_date) AS day"], daily_aggs
    )
    window_prefix = f"PARTITION BY {', '.join(_CORRIDOR_KEY)} ORDER BY day RANGE BETWEEN UNBOUNDED PRECEDING AND"
    running_totals = (
        f"sum({direction}) OVER ({window_prefix} {frame_end}) AS {state}_{direction}"
        for direction in _DIRECTIONS
        for state, frame_end in (
            ("arrived", "CURRENT ROW"),
            ("expired", f"{wait_days + 1} PRECEDING"),
        )
    )
    with_queues = daily_totals.selectExpr(
        "*", f"struct(day, {', '.join(running_totals)}) AS queues"
    )
    corridor_aggs = {
        **{f"loads_{direction}": f"sum({direction})" for direction in _DIRECTIONS},
        "round_trips": _max_backhaul_pairs("sort_array(collect_list(queues))"),
        "mean_miles": ratio("sum(miles)", "sum(loads_with_miles)"),
    }
    corridors = aggregate(with_queues, _CORRIDOR_KEY, corridor_aggs).filter(
        "loads_a_to_b > 0 AND loads_b_to_a > 0"
    )
    return corridors.selectExpr(
        "*", "2 * round_trips * mean_miles AS empty_miles_avoided"
    )


def _max_backhaul_pairs(daily_queues: str) -> str:
    """Build SQL that counts pairs by daily FIFO matching, which is optimal as all loads have the same wait limit."""
    initial_state = "named_struct('pairs', 0L, 'a_to_b', 0L, 'b_to_a', 0L)"
    merge_expr = let(
        "named_struct('pairs', done.pairs + paired, 'a_to_b', gone_a_to_b + paired, 'b_to_a', gone_b_to_a + paired)",
        **{
            f"gone_{direction}": f"greatest(done.{direction}, today.expired_{direction})"
            for direction in _DIRECTIONS
        },
        paired="least(today.arrived_a_to_b - gone_a_to_b, today.arrived_b_to_a - gone_b_to_a)",
    )
    return f"aggregate({daily_queues}, {initial_state}, (done, today) -> {merge_expr}).pairs"
