"""Test medians, percentiles and ranks against sort-based Python reference implementations."""

import math
import random
from collections import defaultdict
from decimal import Decimal
from fractions import Fraction
from itertools import accumulate
from operator import attrgetter

import pytest
from pyspark.sql import functions as F

from freightmart import frames
from freightmart.operators.ranking import exact_median, rank_by_value
from freightmart.plans.model import CostModel
from freightmart.queries import finance, leakage, utilisation
from freightmart.sources.scratch import materialise
from tests.awkward import write_awkward_folder
from tests.compare import sorted_rows


@pytest.fixture(scope="module", params=["sample", "awkward"])
def folder(request, data_root, tmp_path_factory) -> str:
    if request.param == "sample":
        return str(data_root / "sf0.01")
    return write_awkward_folder(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="module")
def movements(spark, folder) -> list:
    return CostModel(spark, folder).movements().collect()


def group_and_sort_values(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return {key: sorted(values) for key, values in groups.items()}


def get_values_near_percentile(sorted_values: list, percentile: int) -> list:
    """Return the values ranked within one percentage point of the given percentile."""
    low, high = (
        math.ceil(Fraction(percentile + offset, 100) * len(sorted_values))
        for offset in (-1, 1)
    )
    return sorted_values[low - 1 : high]


@pytest.mark.parametrize("sortable_values", [1, 50, 1_000_000])
@pytest.mark.parametrize("broadcast_limit", [frames.BROADCAST_LIMIT_BYTES, -1])
def test_exact_median_at_any_bucketing_depth(
    spark, monkeypatch, sortable_values, broadcast_limit
):
    monkeypatch.setattr(frames, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    rng = random.Random(3)
    groups = {
        "one": [5],
        "even": [1, 2, 3, 4],
        "one price": [7] * 300,
        "billionths apart": [20 * 10**9 + rng.randrange(400) for _ in range(1000)],
        "wide": [
            rng.choice([-1, 0, 1, 1]) * int(10 ** rng.uniform(0, 27))
            for _ in range(999)
        ],
        "beyond doubles": [10**27 + offset for offset in range(100)],
    }
    pairs = [
        (name, Decimal(f"{value}e-9"))
        for name, values in groups.items()
        for value in values
    ]
    df = materialise(spark.createDataFrame(pairs, "name string, amount decimal(37,9)"))
    expected = [
        (name, len(values), values[(len(values) - 1) // 2])
        for name, values in group_and_sort_values(pairs).items()
    ]
    assert sorted_rows(
        exact_median(df, ["name"], "amount", sortable_values=sortable_values)
    ) == sorted(expected)


def test_exact_median_scans_input_once(spark, monkeypatch, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(frames, "BROADCAST_LIMIT_BYTES", -1)
    rows_read = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def price_udf(row_id):
        rows_read.add(1)
        return 7 if row_id % 2 else row_id

    prices_df = spark.range(4000).select(
        F.expr("if(id % 2 = 1, 'fixed', 'varied') AS lane"),
        price_udf("id").alias("price"),
    )
    medians_df = exact_median(prices_df, ["lane"], "price", sortable_values=100)
    assert sorted_rows(medians_df) == [("fixed", 2000, 7), ("varied", 2000, 1998)]
    assert rows_read.value == 4000


def test_ranks_and_running_totals(spark):
    rng = random.Random(4)
    values = [
        Decimal(rng.randint(-9, 9) * 7 ** rng.randrange(16)).scaleb(-9)
        for _ in range(900)
    ]
    rows = [(rng.choice("ab"), n, value) for n, value in enumerate(values)]
    expected = []
    for group, members in group_and_sort_values(
        (group, (-value, n)) for group, n, value in rows
    ).items():
        running_totals = list(accumulate(-negated for negated, _ in members))
        expected += [
            (group, n, -neg, rank, running_totals[rank - 1], running_totals[-1])
            for rank, (neg, n) in enumerate(members, 1)
        ]
    ranked_df = rank_by_value(
        spark.createDataFrame(rows, "g string, n int, v decimal(38,9)"),
        "g",
        "v",
        ties=["n"],
    )
    assert sorted_rows(ranked_df) == sorted(expected)


def test_approximate_lane_medians_and_cost_spikes(spark, folder, movements):
    priced_rows = [
        row for row in movements if row.include_flag and row.has_tonnes and row.has_cost
    ]
    prices = group_and_sort_values(
        (row.lane, row.cost_per_tonne) for row in priced_rows
    )
    allowed_medians = {
        lane: {float(value): value for value in get_values_near_percentile(values, 50)}
        for lane, values in prices.items()
    }
    medians = leakage.lane_median_approx(spark, folder).collect()
    assert {row.lane: row.loads for row in medians} == {
        lane: len(values) for lane, values in prices.items()
    }
    assert all(row.median_cpt in allowed_medians[row.lane] for row in medians)

    spikes = leakage.cost_spikes_approx(spark, folder).collect()
    baselines = {lane: max(values.values()) for lane, values in allowed_medians.items()}
    baselines |= {row.lane: allowed_medians[row.lane][row.baseline] for row in spikes}
    expected = [
        row
        for row in priced_rows
        if 0 < Decimal("1.5") * baselines[row.lane] <= row.cost_per_tonne
    ]
    get_row_key = attrgetter("feed", "source_file", "ingested_at", "row_idx")
    assert sorted(map(get_row_key, spikes)) == sorted(map(get_row_key, expected)) != []


def test_cost_per_tonne_percentiles(spark, folder, movements):
    prices = group_and_sort_values(
        (row.mode, row.cost_per_tonne)
        for row in movements
        if row.cost_per_tonne is not None
    )
    result = finance.cost_per_tonne_distribution(spark, folder).collect()
    assert [row.mode for row in result] == sorted(prices, key=lambda mode: mode or "")
    for mode, *stats in result:
        allowed_values = (
            get_values_near_percentile(prices[mode], 50),
            get_values_near_percentile(prices[mode], 90),
            prices[mode][-1:],
        )
        for stat, values in zip(stats, allowed_values):
            assert stat in {
                float(value.quantize(Decimal("0.01"), "ROUND_HALF_UP"))
                for value in values
            }


def test_observed_capacity(spark, folder, movements):
    loaded_rows = [row for row in movements if row.feed != "rail" and row.has_tonnes]
    weights = group_and_sort_values(
        ((row.feed, row.equipment_type), float(row.tonnes)) for row in loaded_rows
    )
    assumed_capacities = {
        (row.feed, row.equipment_type): row.capacity_tonnes for row in loaded_rows
    }
    result = {
        row[:2]: row[2:]
        for row in utilisation.capacity_from_loads(spark, folder).collect()
    }
    assert result.keys() == weights.keys()
    for key, (load_count, capacity, observed_capacity) in result.items():
        assert (load_count, capacity) == (len(weights[key]), assumed_capacities[key])
        assert observed_capacity in get_values_near_percentile(weights[key], 95)
