"""Test batch job output, idempotency and recovery after a failure."""

import shutil
from decimal import Decimal

import pytest

from freightmart.feeds import RAIL
from freightmart.operators import anomalies
from freightmart.plans import landing
from freightmart.plans.analysis import run_sql
from freightmart.queries.landing import file_drop_to_marts
from freightmart.sources.folder import TableFolder
from tests.builders import (
    charge,
    make_landing_event,
    make_uk_leg_payload,
    make_raw_rows,
    make_rail_payload,
    make_landing_file,
    write_folder,
)
from tests.compare import sorted_rows
from tests.stops import collect_marts, stopped_after_writing

UNCHANGED_ROWS = make_raw_rows(
    "road_uk",
    "kept",
    [
        make_uk_leg_payload(),
        make_uk_leg_payload(purchase_cost="700"),
        make_uk_leg_payload(order_weight_t="0"),
    ],
)
MISTYPED_LEG = make_uk_leg_payload(delivery_date_start="2052-06-02", purchase_cost="-1")
RAW_BEFORE_RELOAD = {
    "raw_rail": make_raw_rows(
        "rail", "a", [make_rail_payload(), make_rail_payload(date_delivered="soon")]
    ),
    "raw_road_uk": UNCHANGED_ROWS
    + make_raw_rows("road_uk", "re-sent", [make_uk_leg_payload(), MISTYPED_LEG], 9),
    "raw_road_eu": make_raw_rows(
        "road_eu", "re-sent", [charge(), charge(charge_type="Toll")]
    ),
}
LATEST_LOADS = {
    "raw_rail": make_raw_rows(
        "rail", "late", [make_rail_payload(date_delivered="2025-01-05")], 2
    ),
    "raw_road_uk": make_raw_rows(
        "road_uk",
        "re-sent",
        [make_uk_leg_payload(purchase_cost="710", carrier_name="New")],
        2,
    ),
    "raw_road_eu": make_raw_rows("road_eu", "re-sent", [{"yard": "wrong sheet"}], 2),
}
RELOADS = [
    *(row for rows in LATEST_LOADS.values() for row in rows),
    *make_raw_rows("road_uk", "re-sent", [make_uk_leg_payload()] * 4, 1),
    *make_raw_rows("barge", "unknown", [make_uk_leg_payload()]),
]
RAW_AFTER_RELOAD = {
    **LATEST_LOADS,
    "raw_rail": RAW_BEFORE_RELOAD["raw_rail"] + LATEST_LOADS["raw_rail"],
    "raw_road_uk": UNCHANGED_ROWS + LATEST_LOADS["raw_road_uk"],
}


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory) -> TableFolder:
    capacity_updates = [
        (1, "road_uk", "__default__", Decimal(40), "plate"),
        (2, "barge", "Hopper", Decimal(9), None),
    ]
    folder = write_folder(
        tmp_path_factory.mktemp("before"),
        **RAW_BEFORE_RELOAD,
        raw_reloads=RELOADS,
        fleet_spec=capacity_updates,
    )
    return TableFolder(spark, folder)


@pytest.fixture(scope="module")
def marts_before(spark, source) -> dict:
    return collect_marts(spark, source.root)


@pytest.fixture(scope="module")
def marts_after(spark, tmp_path_factory) -> dict:
    return collect_marts(
        spark, write_folder(tmp_path_factory.mktemp("after"), **RAW_AFTER_RELOAD)
    )


def test_pipeline_rerun_recovers_from_partial_failure(spark, tables, tmp_path):
    folder = tables(
        **RAW_BEFORE_RELOAD,
        landing_events=[
            make_landing_event(1, "landing/road_uk/re-sent.xlsx"),
            make_landing_event(2, "landing/rail/a.xlsx"),
            make_landing_event(3, "a.xlsx"),
        ],
        landing_files=[
            make_landing_file(
                1, [make_uk_leg_payload(purchase_cost="-3"), {"comments": "no date"}]
            ),
            (2, None, b"unreadable"),
        ],
    )
    output_path = str(tmp_path / "output")
    with stopped_after_writing("shipments"):
        file_drop_to_marts(spark, folder, output_path)
    assert sorted_rows(file_drop_to_marts(spark, folder, output_path)) == [
        ("rail", 2, 1, 6000, 3000, -3000, 0, 0),
        ("road_eu", 2, 1, 2000, 2000, 0, 0, 0),
        ("road_uk", 5, 4, 1497, 1497, 0, 4, 2),
    ]


def test_cleared_feed_reingests_same_files(spark, tables, warehouse):
    events = [
        make_landing_event(1, "landing/rail/a.xlsx"),
        make_landing_event(2, "landing/road_uk/a.xlsx"),
    ]
    landing_tables = TableFolder(
        spark,
        tables(
            landing_events=events,
            landing_files=[
                make_landing_file(1, [make_rail_payload()]),
                make_landing_file(2, [make_uk_leg_payload()]),
            ],
        ),
    )
    landing.land_drops(
        warehouse,
        landing_tables.read("landing_events"),
        landing_tables.read("landing_files"),
    )
    ingested_rows = sorted_rows(warehouse.all_raw_rows())
    landing.clear_feed(warehouse, RAIL)
    assert sorted_rows(warehouse.all_raw_rows()) == ingested_rows[1:]
    landing.land_drops(
        warehouse,
        landing_tables.read("landing_events"),
        landing_tables.read("landing_files"),
    )
    assert sorted_rows(warehouse.all_raw_rows()) == ingested_rows
