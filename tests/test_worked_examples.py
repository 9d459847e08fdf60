"""Test reports on small synthetic billing datasets against hand-calculated results."""

import json

import pytest

from freightmart import frames
from freightmart.feeds import FEEDS, SEA
from freightmart.queries import audit, finance, landing, leakage, savings, utilisation
from tests.builders import (
    RawXmlCell,
    charge,
    make_landing_event,
    make_uk_leg_payload,
    make_raw_rows,
    make_rail_payload,
    workbook,
    write_folder,
)
from tests.compare import sorted_rows

HEADERS = {
    "rail": "Date Delivered|Origin|Destination|Commodity|Wagons (received)|Tonnage - TOPS|Total excl. cancellation"
    "|Haulage revenue £|Fuel Surcharge|Cancellation Revenue",
    "road_uk": "Delivery date (start)|Loading City|Delivery City|Equipment type|Carrier name|Ordering Party|REGION"
    "|Order weight [t]|Purchase cost £|Order distance|Small-coil test?",
    "road_eu": "Actual Del. Date/Time|Actual Col. Date/Time|Month|Code|Collection town|Delivery town|Gross weight|Miles"
    "|Collection Country Code|Delivery Country Code|Equipment Type|Charter / haulier name|Customer name|Charge type"
    "|Revenue amount (GBP)",
    "sea": "Discharge date|Load port|Discharge port|Load country|Discharge country|Cargo|Vessel class|Shipping line"
    "|Cargo (tonnes)|Total cost, GBP",
}
COST_SPIKE_LEG = make_uk_leg_payload(
    carrier_name="Bee", order_weight_t="5", purchase_cost="300", equipment_type="Flat"
)
CHARGES_WITH_REBATE = [
    charge(),
    charge(charge_type="Rebate", revenue_amount_gbp="-1200"),
]


@pytest.fixture(scope="module")
def leaky(tmp_path_factory) -> str:
    """Write two full loads at GBP 20 per tonne, a quarter load at GBP 60 per tonne, and a net-credit shipment."""
    legs = [
        *[make_uk_leg_payload(carrier_name="Abe", equipment_type="Flat")] * 2,
        COST_SPIKE_LEG,
    ]
    folder = tmp_path_factory.mktemp("leaky")
    return write_folder(
        folder,
        raw_road_uk=make_raw_rows("road_uk", "a", legs),
        raw_road_eu=make_raw_rows("road_eu", "a", CHARGES_WITH_REBATE),
    )


@pytest.mark.parametrize("broadcast_limit", [frames.BROADCAST_LIMIT_BYTES, -1])
def test_normalised_headers_match_feed_payload_keys(
    spark, tables, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(frames, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    monkeypatch.setattr(frames, "HOT_KEYS", 2)
    workbooks = {
        name: workbook({"Data": [headers.split("|"), ["x"]]})
        for name, headers in HEADERS.items()
    }
    folder = tables(
        landing_events=[
            make_landing_event(event_id, f"landing/rail/{name}.xlsx")
            for event_id, name in enumerate(workbooks, 1)
        ],
        landing_files=[
            (upload_id, None, content)
            for upload_id, content in enumerate(workbooks.values(), 1)
        ],
    )
    keys_by_file = {
        row.source_file: set(json.loads(row.payload_json))
        for row in landing.ingest_workbooks(spark, folder).collect()
    }
    assert keys_by_file == {
        f"landing/rail/{feed.name}.xlsx": set(feed.payload_keys)
        for feed in (*FEEDS, SEA)
    }


def test_date_serial_below_one_is_parsed_as_time_of_day(spark, tables):
    cells = [RawXmlCell(f's="2"><v>{days}</v>') for days in (0, 0.40625, 45810.5, 3e6)]
    content = workbook({"Data": [["a"], cells]})
    folder = tables(
        landing_events=[make_landing_event(1, "landing/rail/a.xlsx")],
        landing_files=[(1, None, content)],
    )
    texts = sorted_rows(landing.scan_workbook_cells(spark, folder), "cell_text")
    assert texts == [("00:00:00",), ("09:45:00",), ("2025-06-02 12:00:00",)]


def test_anomalies_include_all_source_rows(spark, leaky):
    columns = (
        "rule_id",
        "row_idx",
        "movement_row_idx",
        "impact_score",
        "line_cost_gbp",
        "payload_json",
    )
    assert sorted_rows(leakage.anomaly_source_rows(spark, leaky), *columns) == [
        ("R1_COST_PER_TONNE_SPIKE", 3, 3, 900, 300, json.dumps(COST_SPIKE_LEG)),
        (
            "R3_CREDIT_OR_CANCELLATION",
            1,
            1,
            200,
            1000,
            json.dumps(CHARGES_WITH_REBATE[0]),
        ),
        (
            "R3_CREDIT_OR_CANCELLATION",
            2,
            1,
            200,
            -1200,
            json.dumps(CHARGES_WITH_REBATE[1]),
        ),
        ("R4_UNDER_UTILISED", 3, 3, 412.5, 300, json.dumps(COST_SPIKE_LEG)),
    ]


def test_exposure_counts_load_with_two_anomalies_once(spark, leaky):
    expected = [("road_eu", None, 1, 1, 200, 0), ("road_uk", "Bee", 1, 2, 300, 200)]
    assert sorted_rows(leakage.leakage_by_carrier(spark, leaky)) == expected


def test_dashboard_subtotal_averages_are_weighted_by_load_count(spark, leaky):
    subtotals_df = utilisation.supply_chain_dashboard(spark, leaky).filter(
        "grain IN ('feed', 'total')"
    )
    assert sorted_rows(subtotals_df.drop("financial_period", "equipment_type")) == [
        ("feed", "road_eu", 1, 80, 0, 0, -40),
        ("feed", "road_uk", 3, 75, 1, 0, 225),
        ("total", None, 4, 76.25, 1, 0, 185),
    ]


def test_aggregated_lines_count_as_gap_but_only_dropped_rows_alert(spark, tables):
    undated = make_uk_leg_payload(delivery_date_start="soon")
    legs = make_raw_rows(
        "road_uk", "a", [make_uk_leg_payload()] * 99 + [undated]
    ) + make_raw_rows("road_uk", "b", [undated])
    gaps_df = audit.file_gap_alerts(
        spark,
        tables(
            raw_road_uk=legs,
            raw_road_eu=make_raw_rows("road_eu", "c", CHARGES_WITH_REBATE),
        ),
    )
    assert [row[2:] for row in sorted_rows(gaps_df)] == [
        (2, 1, 1, 0, -200, -200, False),
        (100, 99, 1, 1, 40_000, 39_600, False),
        (1, 0, 1, 1, 400, None, True),
    ]


def test_rail_component_check_detects_one_penny_mismatch(spark, tables):
    components = {
        "haulage_revenue": "2900",
        "fuel_surcharge": "100",
        "cancellation_revenue": "-50",
        "other_revenue": "n/a",
    }
    bills = [
        make_rail_payload(total="2950", **components),
        make_rail_payload(total="2950.01", **components),
        make_rail_payload(**components),
        make_rail_payload(total="3000"),
    ]
    gaps_df = audit.rail_component_check(
        spark, tables(raw_rail=make_raw_rows("rail", "a", bills))
    )
    assert sorted_rows(gaps_df, "row_idx", "components_gap", "cancellation_gap") == [
        (2, 0.01, 0.01),
        (4, 3000, 0),
    ]


def test_shipment_conflicts_are_case_sensitive_only_for_countries(spark, tables):
    lines = [
        charge(charter_haulier_name="abe", customer_name="Mill"),
        charge(
            charter_haulier_name="ABE", customer_name="", collection_country_code="de"
        ),
        charge(),
    ]
    conflicts_df = audit.eu_shipment_conflicts(
        spark, tables(raw_road_eu=make_raw_rows("road_eu", "a", lines))
    )
    assert [row[2:] for row in sorted_rows(conflicts_df)] == [
        (1, "customer", 2, "", "Mill"),
        (1, "origin_country", 2, "DE", "de"),
    ]


def test_order_tonnage_is_counted_once_in_month_of_last_leg(spark, tables):
    order_legs = [
        make_uk_leg_payload(order_number="7", delivery_date_start="2025-05-31"),
        make_uk_leg_payload(order_number="7"),
    ]
    folder = tables(
        raw_road_uk=make_raw_rows(
            "road_uk",
            "a",
            [
                *order_legs,
                make_uk_leg_payload(order_number=""),
                make_uk_leg_payload(order_number=""),
            ],
        )
    )
    assert sorted_rows(finance.uk_order_tonnage(spark, folder)) == [
        ("2025-06", 3, 4, 80, 60, 1600, 20, 1600 / 60)
    ]


def test_rate_card_fits_linear_regression_of_cost_on_distance(spark, tables):
    def make_bills(carrier: str) -> list[dict]:
        costs = (
            (miles, 50 + 2 * miles + residual)
            for miles in range(10, 160, 10)
            for residual in (-3, 3)
        )
        return [
            make_uk_leg_payload(
                carrier_name=carrier, order_distance=str(miles), purchase_cost=str(cost)
            )
            for miles, cost in costs
        ]

    folder = tables(
        raw_road_uk=make_raw_rows(
            "road_uk", "a", make_bills("Abe") + make_bills("Few")[1:]
        )
    )
    (rate_card,) = savings.carrier_rate_cards(spark, folder).collect()
    assert rate_card[:3] == ("road_uk", "Abe", 30) and rate_card[3:] == pytest.approx(
        (50, 2, 3)
    )


def test_best_price_excludes_low_volume_carriers(spark, tables):
    costs_by_carrier = {
        "Abe": [400, 400, 1000],
        "Bee": [200, 300, 500, 900],
        "Cee": [300] * 3,
        "Rare": [100, 100],
    }
    legs = [
        make_uk_leg_payload(carrier_name=name, purchase_cost=str(cost))
        for name, costs in costs_by_carrier.items()
        for cost in costs
    ]
    savings_df = savings.carrier_switch_savings(
        spark, tables(raw_road_uk=make_raw_rows("road_uk", "a", legs))
    )
    assert [row[2:] for row in sorted_rows(savings_df)] == [
        ("Abe", 3, 1800, 20, "Bee", 15, 450),
        ("Bee", 4, 1900, 15, "Bee", 15, 0),
        ("Cee", 3, 900, 15, "Bee", 15, 0),
    ]


def test_late_billing_accrual_applies_historical_growth_to_recent_months(spark, tables):
    """July's billed total grew by 50% and then 25% in successive months; August's has grown by 50% so far."""
    billed_costs = {
        (7, 7): 400,
        (7, 8): 200,
        (7, 9): 150,
        (8, 8): 800,
        (8, 9): 400,
        (9, 9): 1600,
    }
    legs = [
        row
        for (movement_month, billing_month), cost in billed_costs.items()
        for row in make_raw_rows(
            "road_uk",
            f"{movement_month}-{billing_month}",
            [
                make_uk_leg_payload(
                    delivery_date_start=f"2025-{movement_month}-1",
                    purchase_cost=str(cost),
                )
            ],
            24 * 31 * (billing_month - 7),
        )
    ]
    assert [
        row[1:]
        for row in sorted_rows(
            finance.late_billing_accrual(spark, tables(raw_road_uk=legs))
        )
    ] == [
        ("2025-07", "2025-09", 2, 750, 750, 0),
        ("2025-08", "2025-09", 1, 1200, 1500, 300),
        ("2025-09", "2025-09", 0, 1600, 3000, 1400),
    ]
