"""Feed definitions that map each provider's spreadsheet layout to the shared movement schema.

A feed is configuration only. To add one, declare a ``Feed``, give it a row in ``dim_feed`` and pass it along with the
others; no operator hard-codes a feed name.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from freightmart.functions.cells import number
from freightmart.functions.literals import quote
from freightmart.functions.payload import cell
from freightmart.functions.text import (
    clean_name,
    title_case,
    trimmed,
    unchanged,
    upper_code,
)


class Field:
    """A column expression built by calling ``parser`` with the text of each of the payload ``keys``."""

    def __init__(self, parser: Callable[..., str], *keys: str):
        self.keys = keys
        self.sql = parser(*map(cell, keys))


@dataclass(frozen=True, eq=False)
class Feed:
    """One provider's spreadsheet layout.

    Attributes:
        name: The feed's id in ``dim_feed`` and its folder under ``landing/``.
        date_keys: Candidate payload keys for the movement date, in priority order.
        columns: The movement columns that the feed supplies (see ``operators.normalise.FEED_COLUMNS``).
        required_keys: Required payload keys. A file missing any of them is quarantined.
        sheet: The worksheet to read. Falls back to the workbook's first sheet if it is missing.
        shipment_key: Grouping key for charge-line feeds. Lines of one file with the same key form one movement.
        provider_is_carrier: Whether the provider operates every trip itself, so the rows have no carrier field.
    """

    name: str
    date_keys: tuple[str, ...]
    columns: Mapping[str, Field]
    required_keys: tuple[str, ...]
    sheet: str = "Data"
    shipment_key: tuple[Field, ...] = ()
    provider_is_carrier: bool = False

    @property
    def raw_table(self) -> str:
        return f"raw_{self.name}"

    @property
    def payload_keys(self) -> tuple[str, ...]:
        fields = (*self.columns.values(), *self.shipment_key)
        return (*self.date_keys, *(key for field in fields for key in field.keys))


def text_or_empty(text: str) -> str:
    """Normalise a text key component so that null and the empty string compare equal."""
    return f"coalesce({text}, '')"


def number_or_zero(text: str) -> str:
    """Normalise a numeric key component to whole billionths, which format identically under any session settings."""
    return f"string(cast(coalesce({number(text)}, 0) * 1000000000 AS decimal(28,0)))"


def _charge_amount_field(pattern: str) -> Field:
    return Field(
        lambda charge_type, amount: f"if({charge_type} LIKE {quote(pattern)}, {number(amount)}, 0)",
        "charge_type",
        "revenue_amount_gbp",
    )


RAIL = Feed(
    name="rail",
    sheet="FY26",
    date_keys=("date_delivered",),
    required_keys=("date_delivered", "tonnage_tops", "total_excl_cancellation"),
    provider_is_carrier=True,
    columns={
        "origin": Field(clean_name, "origin"),
        "destination": Field(clean_name, "destination"),
        "commodity": Field(clean_name, "commodity"),
        "equipment_type": Field(lambda: quote("WAGON")),
        "vehicles": Field(number, "wagons_received"),
        "tonnes": Field(number, "tonnage_tops"),
        "cost_gbp": Field(number, "total_excl_cancellation"),
        "freight_gbp": Field(number, "haulage_revenue"),
        "fuel_gbp": Field(number, "fuel_surcharge"),
        "cancellation_gbp": Field(number, "cancellation_revenue"),
    },
)

# The files also contain sales_cost, which is the amount rebilled for the leg, not its cost.
ROAD_UK = Feed(
    name="road_uk",
    date_keys=("delivery_date_start",),
    required_keys=("delivery_date_start", "order_weight_t", "purchase_cost"),
    columns={
        "origin": Field(clean_name, "loading_city"),
        "destination": Field(clean_name, "delivery_city"),
        "equipment_type": Field(upper_code, "equipment_type"),
        "carrier": Field(clean_name, "carrier_name"),
        "customer": Field(clean_name, "ordering_party"),
        "region": Field(trimmed, "region"),
        "tonnes": Field(number, "order_weight_t"),
        "cost_gbp": Field(number, "purchase_cost"),
        "freight_gbp": Field(number, "purchase_cost"),
        "distance_miles": Field(number, "order_distance"),
        "include_flag": Field(
            lambda flag: f"{upper_code(flag)} = 'INCLUDE'", "small_coil_test"
        ),
    },
)

# The files have no shipment id; "code" is the customer's code.
ROAD_EU = Feed(
    name="road_eu",
    date_keys=("actual_del_date_time", "actual_col_date_time", "month"),
    required_keys=("actual_del_date_time", "charge_type", "revenue_amount_gbp"),
    shipment_key=(
        Field(text_or_empty, "code"),
        Field(text_or_empty, "actual_col_date_time"),
        Field(text_or_empty, "actual_del_date_time"),
        Field(lambda town: text_or_empty(clean_name(town)), "delivery_town"),
        Field(number_or_zero, "gross_weight"),
    ),
    columns={
        "origin": Field(clean_name, "collection_town"),
        "destination": Field(clean_name, "delivery_town"),
        "origin_country": Field(unchanged, "collection_country_code"),
        "dest_country": Field(unchanged, "delivery_country_code"),
        "equipment_type": Field(upper_code, "equipment_type"),
        "carrier": Field(title_case, "charter_haulier_name"),
        "customer": Field(title_case, "customer_name"),
        "tonnes": Field(number, "gross_weight"),
        "cost_gbp": Field(number, "revenue_amount_gbp"),
        "freight_gbp": _charge_amount_field("Freight"),
        "fuel_gbp": _charge_amount_field("%Fuel Surcharge%"),
        "distance_miles": Field(number, "miles"),
    },
)

SEA = Feed(
    name="sea",
    date_keys=("discharge_date",),
    required_keys=("discharge_date", "cargo_tonnes", "total_cost_gbp"),
    columns={
        "origin": Field(clean_name, "load_port"),
        "destination": Field(clean_name, "discharge_port"),
        "origin_country": Field(unchanged, "load_country"),
        "dest_country": Field(unchanged, "discharge_country"),
        "commodity": Field(clean_name, "cargo"),
        "equipment_type": Field(upper_code, "vessel_class"),
        "carrier": Field(clean_name, "shipping_line"),
        "tonnes": Field(number, "cargo_tonnes"),
        "cost_gbp": Field(number, "total_cost_gbp"),
    },
)

# Feeds enabled by default. SEA is only used when passed in explicitly.
FEEDS = (RAIL, ROAD_UK, ROAD_EU)
ROAD_FEEDS = (ROAD_UK, ROAD_EU)
