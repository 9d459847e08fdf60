"""Test the business rules on hand-written rows against manually calculated values."""

from datetime import date

import pytest

from freightmart.operators.measures import slice_measures
from freightmart.plans.model import CostModel
from freightmart.queries import audit, finance, leakage, marts, raw_feeds
from tests.builders import charge, make_uk_leg_payload, make_raw_rows, make_rail_payload
from tests.compare import sorted_rows


def test_aggregates_charge_lines_into_shipments(spark, tables):
    invalid_timestamps = {"actual_del_date_time": "45812", "actual_col_date_time": None}
    lines = [
        charge(charter_haulier_name="ZED", miles="700"),
        charge(code="K2", gross_weight=None, actual_del_date_time=""),
        charge(
            delivery_town=" WORKS",
            gross_weight="2E1",
            charter_haulier_name="abe",
            charge_type="Toll",
            miles="710",
        ),
        charge(charge_type="Inland Fuel Surcharge", revenue_amount_gbp="-40.5"),
        charge(
            code="K2",
            gross_weight="0",
            actual_del_date_time=None,
            revenue_amount_gbp="n/a",
        ),
        charge(code="K3", month="2025-04-01", **invalid_timestamps),
        charge(code="K3", month="2025-05-01", **invalid_timestamps),
        charge(code="K4", month="2025-05-01", **invalid_timestamps),
        charge(code="K4", month="Period 2", **invalid_timestamps),
    ]
    folder = tables(
        raw_road_eu=make_raw_rows("road_eu", "a", lines)
        + make_raw_rows("road_eu", "b", [charge()], first_row=10)
    )
    columns = (
        "row_idx",
        "movement_date",
        "carrier",
        "tonnes",
        "cost_gbp",
        "freight_gbp",
        "fuel_gbp",
        "distance_miles",
    )
    assert sorted_rows(marts.eu_shipments(spark, folder), *columns) == [
        (1, date(2025, 6, 2), "Abe", 20, 1959.5, 1000, -40.5, 710),
        (2, date(2025, 5, 30), None, 0, 1000, 1000, 0, None),
        (6, date(2025, 5, 1), None, 20, 2000, 2000, 0, None),
        (8, None, None, 20, 2000, 2000, 0, None),
        (10, date(2025, 6, 2), None, 20, 1000, 1000, 0, None),
    ]
    quarantined_df = audit.quarantine_undated_rows(spark, folder)
    assert sorted_rows(quarantined_df, "row_idx", "reason") == [
        (8, "BAD_DATE"),
        (9, "BAD_DATE"),
    ]
    reconciliation_df = audit.reconciliation_proof(spark, folder)
    assert sorted_rows(reconciliation_df, "raw_rows", "movements", "cost_delta") == [
        (10, 4, -2000)
    ]


def test_shipment_total_can_exceed_single_cell_precision(spark, tables):
    folder = tables(
        raw_road_eu=make_raw_rows(
            "road_eu", "a", [charge(revenue_amount_gbp="9e18")] * 20
        )
    )
    assert sorted_rows(
        finance.cost_per_load(spark, folder), "total_cost_gbp", "cost_per_tonne"
    ) == [(1.8e20, 9e18)]


def test_separator_in_key_does_not_merge_shipments(spark, tables):
    lines = [
        charge(code="A|1|B", actual_col_date_time="C"),
        charge(code="A", actual_col_date_time="B|1|C"),
    ]
    assert (
        marts.eu_shipments(
            spark, tables(raw_road_eu=make_raw_rows("road_eu", "a", lines))
        ).count()
        == 2
    )


def test_derives_capacity_lane_and_trip_type(spark, tables):
    folder = tables(
        raw_rail=make_raw_rows(
            "rail",
            "a",
            [make_rail_payload(), make_rail_payload(wagons_received=None, origin=None)],
        ),
        raw_road_uk=make_raw_rows(
            "road_uk",
            "a",
            [
                make_uk_leg_payload(equipment_type=" flat "),
                make_uk_leg_payload(equipment_type="Van", order_weight_t="5"),
            ],
        ),
        raw_road_eu=make_raw_rows(
            "road_eu", "a", [charge(), charge(code="K2", delivery_country_code=None)]
        ),
    )
    columns = ("feed", "row_idx", "carrier", "lane", "is_international", "trip_type")
    assert sorted_rows(
        marts.normalise_shipments(spark, folder),
        *columns,
        "capacity_tonnes",
        "utilisation_pct"
    ) == [
        ("rail", 1, "Rail Co", "Works → Yard", False, "Domestic", 750, 80),
        ("rail", 2, "Rail Co", "? → Yard", False, "Domestic", None, None),
        ("road_eu", 1, None, "Hafen → Works", True, "Cross-border", 25, 80),
        ("road_eu", 2, None, "Hafen → Works", None, "Domestic", 25, 80),
        ("road_uk", 1, None, "Works → Town", False, "Domestic", 20, 100),
        ("road_uk", 2, None, "Works → Town", False, "Domestic", 29, 17.2),
    ]


def test_anomaly_rules_and_dq_flags_at_boundary_values(spark, tables):
    other_lane = {"delivery_city": "Far"}
    legs = [
        *(
            make_uk_leg_payload(purchase_cost=cost)
            for cost in ("20", "40", "59.99", "60")
        ),
        make_uk_leg_payload(order_weight_t="0"),
        make_uk_leg_payload(order_weight_t=None),
        make_uk_leg_payload(purchase_cost="-5"),
        make_uk_leg_payload(order_weight_t="5", purchase_cost="100", **other_lane),
        make_uk_leg_payload(order_weight_t="11.6", purchase_cost="232", **other_lane),
        make_uk_leg_payload(order_weight_t="30", purchase_cost=None, **other_lane),
        make_uk_leg_payload(order_weight_t="30", small_coil_test=None),
        make_uk_leg_payload(order_weight_t="-1", purchase_cost="0"),
    ]
    folder = tables(
        raw_road_uk=make_raw_rows("road_uk", "a", legs),
        raw_rail=make_raw_rows(
            "rail",
            "a",
            [
                make_rail_payload(cancellation_revenue="-1"),
                make_rail_payload(wagons_received="0"),
            ],
            first_row=20,
        ),
    )
    anomalies_df = leakage.detect_anomalies(spark, folder).selectExpr(
        "*", "left(rule_id, 2) AS rule"
    )
    assert sorted_rows(
        anomalies_df, "row_idx", "rule", "baseline", "deviation", "impact_score"
    ) == [
        (4, "R1", 2, 0.5, 90),
        (5, "R2", None, None, 400),
        (5, "R4", 40, -1, 800),
        (7, "R3", None, None, 5),
        (8, "R4", 40, -0.57, 157),
        (10, "R5", 100, 0.034, 0),
        (20, "R3", None, None, 3000),
    ]
    assert sorted_rows(audit.dq_flags(spark, folder), "row_idx", "flag_reason") == [
        (5, "MISSING_TONNAGE"),
        (7, "MISSING_COST"),
        (10, "MISSING_COST"),
        (11, "UTILISATION_OVER_100"),
        (12, "NO_COST_NO_TONNAGE"),
        (21, "NO_CAPACITY_LOOKUP"),
    ]


def test_file_loaded_twice_is_double_counted_under_same_movement_id(spark, tables):
    duplicate_rows = make_raw_rows(
        "road_uk", "a", [make_uk_leg_payload(), make_uk_leg_payload()]
    ) + make_raw_rows("road_uk", "a", [make_uk_leg_payload()], hours=1)
    folder = tables(
        raw_road_uk=duplicate_rows
        + make_raw_rows("road_uk", "b", [make_uk_leg_payload()], hours=2)
    )
    id_counts_df = marts.uk_leg_movements(spark, folder).groupBy("movement_id").count()
    assert sorted_rows(id_counts_df, "count") == [(1,), (1,), (2,)]
    duplicate_kinds = sorted_rows(audit.double_counted_rows(spark, folder), "kind")
    assert duplicate_kinds == [
        ("LOADED_TWICE",),
        ("OTHER_FILE",),
        ("REPEATED_IN_FILE",),
    ]


def test_slices_measures_by_name_dimension_and_filter(spark, tables):
    legs = [
        make_uk_leg_payload(),
        make_uk_leg_payload(purchase_cost=None),
        make_uk_leg_payload(small_coil_test="Exclude", region="North"),
    ]
    movements_df = CostModel(
        spark, tables(raw_road_uk=make_raw_rows("road_uk", "a", legs))
    ).movements()
    measures_df = slice_measures(
        movements_df, ["cost_per_load", "avg_cost_per_load", "cost_per_tonne"]
    )
    assert sorted_rows(measures_df) == [(200, 400, 10)]
    assert sorted_rows(
        slice_measures(movements_df, ["loads"], ["region"], "has_cost")
    ) == [(None, 1), ("North", 1)]
    with pytest.raises(ValueError, match="profit"):
        slice_measures(movements_df, ["profit"])


def test_cost_bridge_reconciles_monthly_totals(spark, tables):
    july = {"delivery_date_start": "2025-07-01"}
    legs = [
        make_uk_leg_payload(),
        make_uk_leg_payload(delivery_city="Stopped", purchase_cost="70"),
        make_uk_leg_payload(order_weight_t="25", purchase_cost="550", **july),
        make_uk_leg_payload(delivery_city="Started", purchase_cost="100", **july),
        make_uk_leg_payload(delivery_date_start="2025-09-01"),
    ]
    bridge_df = finance.monthly_cost_bridge(
        spark, tables(raw_road_uk=make_raw_rows("road_uk", "a", legs))
    )
    assert sorted_rows(bridge_df) == [
        ("2025-07", "road_uk", 470, 50, 100, 30, 650),
        ("2025-08", "road_uk", 650, 0, 0, -650, 0),
        ("2025-09", "road_uk", 0, 0, 0, 400, 400),
    ]


def test_renamed_column_is_reported_as_schema_drift(spark, tables):
    payloads_by_file = {
        "a": {"x": "1", "y": None},
        "b": {"y": "1", "x": "1"},
        "c": {"x": "1", "y_new": "1"},
    }
    folder = tables(
        raw_rail=[
            row
            for name, payload in payloads_by_file.items()
            for row in make_raw_rows("rail", name, [payload])
        ]
    )
    drift = sorted_rows(
        raw_feeds.column_drift(spark, folder), "source_file", "field_key", "change"
    )
    assert drift == [
        ("landing/rail/c.xlsx", "y", "DROPPED"),
        ("landing/rail/c.xlsx", "y_new", "ADDED"),
    ]
