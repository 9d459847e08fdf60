"""Synthetic input tables in which nearly every row is an edge case."""

import random
from decimal import Decimal
from pathlib import Path

from tests.builders import make_landing_event, make_raw_rows, write_folder

_NUMBERS = [
    *(
        "8",
        "10",
        "11.6",
        "12",
        "17.4",
        "20",
        "20.0",
        "2E1",
        "29",
        "30",
        "300",
        "450",
        "1234.56",
        "0.003",
        "7.",
    ),
    *(
        "+12",
        " 15.5 ",
        ".5",
        "9.6000000000001",
        "0.0000000005",
        "0",
        "-0",
        "-5",
        "-310.255",
    ),
    *("", "n/a", "NaN", "1,204.50", "£310", "١٢", "1e19", None),
]
_DATES = [
    *(
        "2025-06-02 07:30:00",
        "2025-06-02",
        "2025-6-2",
        "2025-07-31T23:30:00-01:00",
        "2025-08-01T00:30:00+05:45",
    ),
    *(
        "2025-05-09 10:00:00.123456789",
        "2025-04-30T10:00:00Z",
        "2024-02-29",
        "2025-06-02",
        "2025-07-15",
    ),
    *(
        "2025-06-31",
        "2025-09",
        "45812",
        "09:45:00",
        "14/07/2025",
        "2025-06-02 07:30",
        "",
        None,
    ),
]
_NAMES = [
    "Works",
    "WORKS ",
    " works\t",
    "st-o'vark (uk)",
    "Élan",
    "Élan",
    "Yard",
    "a → b",
    "?",
    "",
    " ",
    None,
]
_VALUES_BY_KIND = {
    "number": _NUMBERS,
    "date": _DATES,
    "name": _NAMES,
    "few names": ["Works", "works ", "Yard", "", None],
    "few dates": ["2025-06-02 07:30:00", "2025-07-01", "TBC", "", None],
    "few numbers": ["20", "20.00", "5", "0", None],
    "country": ["GB", "GB", "DE", "gb", "", None],
    "equipment": [
        "Flat",
        " flat ",
        "Tipper",
        "Unsized",
        "Zero",
        "__default__",
        "",
        None,
    ],
    "scope": ["Include", "Include", "Include", " include ", "Exclude", "", None],
    "charge": [
        "Freight",
        "Freight",
        "FREIGHT",
        "Inland Fuel Surcharge",
        "fuel surcharge",
        "Toll",
        None,
    ],
    "code": ["A", "A", "B", "", None],
}
_FIELDS_BY_FEED = {
    "rail": {
        "date": "date_delivered",
        "name": "origin destination route commodity",
        "number": "wagons_received tonnage_tops total_excl_cancellation haulage_revenue handling_revenue"
        " other_revenue fuel_surcharge cancellation_revenue total",
    },
    "road_uk": {
        "date": "delivery_date_start",
        "few names": "loading_city delivery_city carrier_name",
        "name": "ordering_party region",
        "number": "order_weight_t order_distance purchase_cost sales_cost",
        "equipment": "equipment_type",
        "scope": "small_coil_test",
        "code": "order_number",
    },
    "road_eu": {
        "few dates": "actual_col_date_time actual_del_date_time",
        "date": "month",
        "few names": "delivery_town",
        "name": "customer_name charter_haulier_name collection_town",
        "few numbers": "gross_weight",
        "number": "miles revenue_amount_gbp",
        "country": "collection_country_code delivery_country_code",
        "equipment": "equipment_type",
        "charge": "charge_type",
        "code": "code",
    },
    "sea": {
        "date": "discharge_date",
        "name": "load_port discharge_port shipping_line cargo",
        "number": "cargo_tonnes total_cost_gbp",
        "country": "load_country discharge_country",
        "equipment": "vessel_class",
    },
}
# Synthetic payloads that are deliberately malformed.
_INVALID_PAYLOADS = [
    "",
    "null",
    "[]",
    "not json",
    '[{"origin": "A"}]',
    '{"origin": "B", "route',
    '{"origin": "C"} and more',
]
_EDGE_CASE_PAYLOADS = ["{}", ' {\n"origin" :"D", "Origin": "E", "": null}\r\n']


def write_awkward_folder(folder: Path, seed: int = 7) -> str:
    rng = random.Random(seed)

    def make_payload(feed: str) -> dict:
        fields = [
            (key, kind)
            for kind, names in _FIELDS_BY_FEED[feed].items()
            for key in names.split()
        ]
        return {
            key: rng.choice(_VALUES_BY_KIND[kind])
            for key, kind in fields
            if rng.random() < 0.97
        }

    def make_payloads(feed: str, count: int) -> list:
        return [make_payload(feed) for _ in range(count)]

    def make_raw_table(feed: str) -> list[tuple]:
        duplicate_payloads = make_payloads(feed, 25)
        mislabelled_rows = [
            ("other", *row[1:])
            for row in make_raw_rows(feed, "mislabelled", make_payloads(feed, 10))
        ]
        return [
            *make_raw_rows(
                feed,
                "year P&L=100% #1 (final) ",
                [*make_payloads(feed, 700), *_INVALID_PAYLOADS, *_EDGE_CASE_PAYLOADS],
            ),
            *make_raw_rows(
                feed, "raced", duplicate_payloads + duplicate_payloads[:3], hours=23.9
            ),
            *make_raw_rows(feed, "raced", duplicate_payloads, hours=24.1),
            *make_raw_rows(feed, "Raced", duplicate_payloads[:10], hours=500),
            *make_raw_rows(feed, "stock", [{"yard": "A", "stock_t": "4"}] * 2),
            *mislabelled_rows,
        ]

    reloads = [
        row
        for feed in _FIELDS_BY_FEED
        for name, count, hours in [
            ("raced", 30, 50),
            ("raced", 5, 60),
            ("Raced", 4, 1),
            ("new", 40, 70),
        ]
        for row in make_raw_rows(feed, name, make_payloads(feed, count), hours)
    ] + make_raw_rows("RAIL", "shouted", make_payloads("rail", 3))
    rng.shuffle(reloads)
    paths = [
        f"landing/rail/{name}"
        for name in ("a.xlsx", ".xlsx", "a.xlsx\n", "x/a.xlsx", "a.XLSX", "axlsx")
    ]
    paths += [
        "landing//a.xlsx",
        "/landing/rail/a.xlsx",
        "landing/Rail/a.xlsx",
        "landing/",
        "",
    ]
    return write_folder(
        folder,
        **{f"raw_{feed}": make_raw_table(feed) for feed in _FIELDS_BY_FEED},
        raw_reloads=reloads,
        landing_events=[
            make_landing_event(event_id, path) for event_id, path in enumerate(paths, 1)
        ]
        * 2,
        dim_feed=[
            ("rail", "Rail", " rail co", None),
            ("road_uk", None, None, "?"),
            ("sea", "Old", "Old", None),
        ],
        dim_capacity=[
            ("rail", "WAGON", Decimal("1.333333333"), None),
            ("rail", "__DEFAULT__", Decimal(99), "never used"),
            ("road_uk", "FLAT", Decimal(20), "guess"),
            ("road_uk", "UNSIZED", None, "unknown"),
            ("road_uk", "ZERO", Decimal(0), "typo"),
            ("road_uk", "__DEFAULT__", Decimal(29), "guess"),
            ("road_eu", "FLAT", Decimal("24.5"), "guess"),
            ("road_eu", "ZERO", Decimal(-1), "typo"),
            ("sea", "FLAT", Decimal(500), "guess"),
        ],
        fleet_spec=[
            (1, "road_uk", "flat", Decimal(10), "first"),
            (4, "road_uk", " Flat", Decimal(12), None),
            (5, "road_uk", "Flat", Decimal(0), "later but invalid"),
            (2, "road_eu", "__default__", Decimal(26), "added"),
            (3, "rail", "wagon", Decimal(2), "plate"),
            (6, None, "Tipper", Decimal(9), None),
            (7, "road_uk", " ", Decimal(9), None),
            (8, "road_uk", "Unsized", Decimal(15), "filled in"),
        ],
    )
