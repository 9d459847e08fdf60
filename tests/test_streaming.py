"""Test that streaming results are independent of batch boundaries, arrival order, interruptions and restarts."""

import random
import time
from pathlib import Path

import pytest
from freightmart.plans.landing import apply_loads
from freightmart.queries import streams
from freightmart.sources.folder import TableFolder
from freightmart.streaming import shipments
from tests.awkward import write_awkward_folder
from tests.builders import (
    DIM_CAPACITY,
    DIM_FEED,
    charge,
    deliver,
    make_uk_leg_payload,
    make_raw_rows,
)
from tests.compare import rows_of, run_duckdb_sql, sorted_rows
from tests.stops import stopped_after_writing


@pytest.fixture(scope="module")
def awkward(spark, tmp_path_factory) -> TableFolder:
    return TableFolder(spark, write_awkward_folder(tmp_path_factory.mktemp("awkward")))


@pytest.fixture
def inbox(tmp_path) -> Path:
    return tmp_path / "inbox"


def split_into_random_batches(
    source: TableFolder, table_name: str
) -> list[list[tuple]]:
    rows = rows_of(source.read(table_name))
    random.Random(5).shuffle(rows)
    return [rows[start::3] for start in range(3)]


def test_spikes_are_corrected_by_late_charges_and_newer_loads(spark, inbox, tmp_path):
    history = {
        "raw_rail": [],
        "raw_road_uk": make_raw_rows("road_uk", "old", [make_uk_leg_payload()]),
        "raw_road_eu": make_raw_rows("road_eu", "old", [charge()]),
    }
    for table_name, rows in {
        **history,
        "dim_feed": DIM_FEED,
        "dim_capacity": DIM_CAPACITY,
    }.items():
        deliver(inbox, table_name, rows)
    high_charge, rebate = make_raw_rows(
        "road_eu",
        "a",
        [charge(revenue_amount_gbp="2000"), charge(revenue_amount_gbp="-900")],
    )

    def run_stream() -> list[tuple]:
        alerts_df = streams.stream_lane_spikes(
            spark, str(inbox), str(tmp_path / "alerts")
        )
        return sorted_rows(alerts_df, "feed", "cost_gbp", "baseline", "impact_score")

    deliver(
        inbox,
        "raw_reloads",
        [
            high_charge,
            *make_raw_rows(
                "road_uk", "b", [make_uk_leg_payload(purchase_cost="800")] * 2, hours=2
            ),
        ],
    )
    assert run_stream() == [
        ("road_eu", 2000, 50, 4000),
        *[("road_uk", 800, 20, 1600)] * 2,
    ]
    newer_rows, older_rows = (
        make_raw_rows("road_uk", "b", [make_uk_leg_payload(purchase_cost=cost)], hours)
        for cost, hours in (("600", 3), ("999", 1))
    )
    deliver(inbox, "raw_reloads", [rebate, *newer_rows, *older_rows])
    with stopped_after_writing("streamed_loads"):
        run_stream()
    assert run_stream() == [("road_uk", 600, 20, 900)]


def test_stream_file_drops_returns_no_rows_for_empty_input(spark, tables):
    assert streams.stream_file_drops(spark, tables()).count() == 0
