"""Check round-trip counts against a maximum bipartite matching of individual loads."""

import random
from datetime import date, timedelta

import pytest

from freightmart.operators.backhaul import round_trips
from freightmart.queries import savings
from tests.compare import sorted_rows

MOVEMENT_SCHEMA = "origin string, destination string, movement_date date, distance_miles int, include_flag boolean"


def movements(spark, loads):
    rows = [
        (origin, destination, date(2025, 6, 1) + timedelta(day), *rest)
        for origin, destination, day, *rest in loads
    ]
    return spark.createDataFrame(rows, MOVEMENT_SCHEMA).selectExpr(
        "*", "'road_uk' AS feed"
    )


def maximum_matching(
    outbound_days: list[int], return_days: list[int], wait_days: int
) -> int:
    matches = {}

    def try_augment(outbound_idx: int, visited: set[int]) -> bool:
        for return_idx, day in enumerate(return_days):
            if (
                abs(day - outbound_days[outbound_idx]) <= wait_days
                and return_idx not in visited
            ):
                visited.add(return_idx)
                if return_idx not in matches or try_augment(
                    matches[return_idx], visited
                ):
                    matches[return_idx] = outbound_idx
                    return True
        return False

    return sum(
        try_augment(outbound_idx, set()) for outbound_idx in range(len(outbound_days))
    )


@pytest.mark.parametrize("wait_days", [0, 2])
def test_round_trip_count_equals_maximum_matching_size(spark, wait_days):
    rng = random.Random(wait_days)
    loads = []
    expected = []
    for town in (f"Town {i:02}" for i in range(60)):
        outbound_days, return_days = (
            rng.choices(range(25), k=rng.randint(1, 20)) for _ in range(2)
        )
        loads += [("Mill", town, day, 50, True) for day in outbound_days]
        loads += [(town, "Mill", day, 50, True) for day in return_days]
        expected.append(
            (
                town,
                len(outbound_days),
                len(return_days),
                maximum_matching(outbound_days, return_days, wait_days),
            )
        )
    result_df = round_trips(movements(spark, loads), wait_days)
    assert (
        sorted_rows(result_df, "place_b", "loads_a_to_b", "loads_b_to_a", "round_trips")
        == expected
    )


def test_counts_only_in_scope_loads_between_distinct_known_locations(spark):
    included = [
        ("A", "B", 0, 100, True),
        ("B", "A", 2, 120, True),
        ("B", "A", 9, None, True),
        ("A", "B", 5, -1, True),
    ]
    excluded = [
        ("A", "B", 9, 1, False),
        ("A", "A", 0, 1, True),
        ("A", "C", 0, 1, True),
        (None, "A", 0, 1, True),
    ]
    excluded += [("A", "?", 0, 1, True), ("?", "A", 0, 1, True)]
    assert sorted_rows(round_trips(movements(spark, included + excluded))) == [
        ("road_uk", "A", "B", 2, 2, 1, 110, 220)
    ]


def test_report_on_sample_and_empty_tables(spark, data_root, tables):
    matches = savings.backhaul_matches(spark, str(data_root / "sf0.01")).collect()
    assert matches and all(
        row.round_trips <= min(row.loads_a_to_b, row.loads_b_to_a) for row in matches
    )
    assert savings.backhaul_matches(spark, tables()).isEmpty()
