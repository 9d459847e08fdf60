"""Test consolidation and lane chains against reference implementations, and the leg cost model on holdout months."""

import json
import math
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal
from statistics import median

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from freightmart.operators.packing import pack_pools, vehicles_needed
from freightmart.plans.model import CostModel
from freightmart.queries import marts, savings
from tests.awkward import write_awkward_folder
from tests.builders import make_uk_leg_payload, make_raw_rows, write_folder
from tests.compare import sorted_rows


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def folder(request, data_root, tmp_path_factory) -> str:
    if request.param == "sample":
        return str(data_root / "sf0.01")
    return (write_awkward_folder if request.param == "awkward" else write_folder)(
        tmp_path_factory.mktemp("input")
    )


@pytest.fixture(scope="module")
def priced_trips(spark, folder) -> list:
    return [
        row
        for row in CostModel(spark, folder).movements().collect()
        if row.include_flag
        and row.has_tonnes
        and row.has_cost
        and not {row.origin, row.destination} & {None, "", "?"}
    ]


def first_fit_decreasing(weights: list, capacity) -> int:
    vehicles = []
    for weight in sorted(weights, reverse=True):
        first_fit_index = next(
            (index for index, load in enumerate(vehicles) if load + weight <= capacity),
            None,
        )
        if first_fit_index is None:
            vehicles.append(weight)
        else:
            vehicles[first_fit_index] += weight
    return len(vehicles)


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 12), max_size=15),
    st.integers(60, 100),
)
def test_histogram_packing_matches_first_fit_decreasing(histogram, capacity):
    weights = sorted(histogram)
    expected = first_fit_decreasing(list(Counter(histogram).elements()), capacity)
    assert (
        vehicles_needed(capacity, weights, [histogram[weight] for weight in weights])
        == expected
    )


def test_packing_scales_to_large_load_counts():
    assert vehicles_needed(
        10, [3, 4], [2 * 10**12, 10**12]
    ) == 10**12 // 2 + math.ceil(2 * 10**12 / 3)


def test_packs_one_million_distinct_weights_exactly():
    """Each weight pairs with exactly one other weight to fill a vehicle to capacity."""
    half_capacity, pair_count = 12 * 10**9, 500_000
    weights = (
        half_capacity + offset
        for offset in range(-pair_count, pair_count + 1)
        if offset
    )
    pools = [(8, 10**30, 10**29, 25)], (
        (9, 2 * half_capacity, weight, 1) for weight in weights
    )
    assert list(zip(*pack_pools(entry for pool in pools for entry in pool))) == [
        (8, 3),
        (9, pair_count),
    ]


def test_load_consolidation_matches_first_fit_decreasing(spark, folder, priced_trips):
    pools = defaultdict(list)
    for row in priced_trips:
        if row.feed != "rail" and row.has_capacity and row.utilisation_pct < 60:
            pools[row.feed, row.lane, row.movement_date, row.capacity_tonnes].append(
                row
            )
    result = {
        row[:4]: row[4:] for row in savings.load_consolidation(spark, folder).collect()
    }
    assert result.keys() == {key for key, rows in pools.items() if len(rows) > 1}
    for key, metrics in result.items():
        weights = [row.tonnes for row in pools[key]]
        cost = float(sum(row.cost_gbp for row in pools[key]))
        vehicle_count = first_fit_decreasing(weights, pools[key][0].capacity_tonnes)
        saving = pytest.approx(cost * (1 - vehicle_count / len(weights)))
        assert metrics == (
            len(weights),
            float(sum(weights)),
            cost,
            vehicle_count,
            saving,
        )


def test_cheapest_lane_chains_match_dijkstra(spark, folder, priced_trips):
    trips = defaultdict(list)
    for row in priced_trips:
        if row.origin != row.destination:
            trips[row.origin, row.destination].append(row)
    unrounded_prices = {
        edge: sum(row.cost_gbp for row in rows) / sum(row.tonnes for row in rows)
        for edge, rows in trips.items()
    }
    prices = {
        edge: price.quantize(Decimal("0.01"), ROUND_HALF_UP)
        for edge, price in unrounded_prices.items()
    }
    outbound_counts = Counter(row.origin for rows in trips.values() for row in rows)
    start = min(
        outbound_counts, key=lambda node: (-outbound_counts[node], node), default=None
    )
    visited, frontier = {}, {start: (0, 0)}
    while frontier:
        node = min(frontier, key=frontier.get)
        cost, legs = visited[node] = frontier.pop(node)
        for (origin, end), price in prices.items():
            if origin == node and end not in visited:
                frontier[end] = min(
                    frontier.get(end, (math.inf, 0)), (cost + price, legs + 1)
                )
    direct_prices = {
        end: float(price) for (origin, end), price in prices.items() if origin == start
    }
    expected = [
        (start, end, float(cost), legs, direct_prices.get(end))
        for end, (cost, legs) in visited.items()
        if legs
    ]
    assert sorted_rows(savings.cheapest_lane_chains(spark, folder)) == sorted(expected)


def test_prefers_cheaper_chain_to_direct_lane_despite_zero_cost_cycles(spark, tables):
    def make_leg(origin: int, end: int, cost: str) -> dict:
        return make_uk_leg_payload(
            loading_city=f"P{origin:02}",
            delivery_city=f"P{end:02}",
            order_weight_t="1",
            purchase_cost=cost,
        )

    legs = [
        *(make_leg(n, n + 1, "1") for n in range(12)),
        make_leg(0, 12, "50"),
        make_leg(0, 2, "2"),
    ]
    legs += [
        make_leg(5, 20, "0.001"),
        make_leg(20, 5, "0.001"),
        make_leg(12, 0, "0.001"),
        make_leg(30, 0, "1"),
    ]
    chains_df = savings.cheapest_lane_chains(
        spark, tables(raw_road_uk=make_raw_rows("road_uk", "a", legs))
    )
    actual = {row.destination: row[2:] for row in chains_df.collect()}
    assert (actual["P12"], actual["P02"], actual["P20"], len(actual)) == (
        (12, 11, 50),
        (2, 1, 2),
        (5, 5, None),
        13,
    )


def test_expected_cost_outperforms_median_baseline_without_target_leakage(
    spark, data_root, tables
):
    folder = data_root / "sf0.01"
    valid_leg_filter = "movement_date IS NOT NULL AND include_flag AND cost_gbp > 0 AND tonnes > 0 AND distance_miles > 0"
    legs = marts.uk_leg_movements(spark, str(folder)).filter(valid_leg_filter).collect()
    holdout_start = sorted({row.movement_date.replace(day=1) for row in legs})[-2]
    holdout_keys = {
        (row.source_file, row.row_idx)
        for row in legs
        if row.movement_date >= holdout_start
    }
    baseline_cost = median(
        row.cost_gbp for row in legs if row.movement_date < holdout_start
    )

    predictions_df = savings.expected_leg_cost(spark, str(folder))
    rows = predictions_df.collect()
    assert {(row.source_file, row.row_idx) for row in rows} == holdout_keys
    assert len(rows) == sum(row.movement_date >= holdout_start for row in legs)
    median_abs_error = median(abs(row.cost_gbp - row.expected_cost_gbp) for row in rows)
    assert median_abs_error <= 0.4 * median(
        abs(row.cost_gbp - baseline_cost) for row in rows
    )

    raw_rows = pq.read_table(folder / "raw_road_uk.parquet").to_pylist()
    for row in raw_rows:
        if (row["source_file"], row["row_idx"]) in holdout_keys:
            row["payload_json"] = json.dumps(
                {**json.loads(row["payload_json"]), "purchase_cost": "99999"}
            )
    rerun_df = savings.expected_leg_cost(
        spark, tables(raw_road_uk=[tuple(row.values()) for row in raw_rows])
    )
    assert sorted_rows(rerun_df.drop("cost_gbp")) == sorted_rows(
        predictions_df.drop("cost_gbp")
    )


def test_expected_cost_with_little_or_no_history(spark, tables):
    def write_legs(*months_and_miles: tuple[int, str]) -> str:
        rows = [
            make_uk_leg_payload(
                delivery_date_start=f"2025-{month}-1", order_distance=miles
            )
            for month, miles in months_and_miles
        ]
        return tables(raw_road_uk=make_raw_rows("road_uk", "a", rows))

    assert savings.expected_leg_cost(spark, write_legs()).count() == 0
    assert (
        savings.expected_leg_cost(spark, write_legs((5, "10"), (9, "10"))).count() == 0
    )
    for history in ([(1, "10")], [(1, "10"), (2, "10.000000001")]):
        predictions_df = savings.expected_leg_cost(
            spark, write_legs(*history, (5, "1e18"), (9, "1e-9"))
        )
        assert sorted_rows(predictions_df, "expected_cost_gbp") == [(400,), (400,)]
