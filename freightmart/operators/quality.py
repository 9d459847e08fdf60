"""Audit layer: control totals, source reconciliation and data quality flags for movements."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from freightmart.feeds import Feed, Field
from freightmart.frames import aggregate, union_all
from freightmart.functions.decimals import AMOUNT_TYPE, exact_difference, ratio
from freightmart.functions.literals import quote
from freightmart.operators.measures import ADDITIVE_MEASURES
from freightmart.operators.normalise import LINEAGE_COLUMNS, read_fields
from freightmart.sources.catalogue import MARTS

CONTROL_TOTALS = {
    "raw_rows": "count(1)",
    "source_cost_gbp": "sum(cost_gbp)",
    "source_tonnes": "sum(tonnes)",
}
_COMPUTED_TOTALS = {
    "movements": ADDITIVE_MEASURES["loads"],
    "computed_cost_gbp": ADDITIVE_MEASURES["total_cost_gbp"],
    "computed_tonnes": ADDITIVE_MEASURES["total_tonnes"],
}
COST_DIFFERENCE = exact_difference("computed_cost_gbp", "source_cost_gbp")

# In order of precedence. A negative cost needs no separate reason because it makes has_cost false.
FLAG_REASONS = {
    "NO_COST_NO_TONNAGE": "has_cost IS FALSE AND has_tonnes IS FALSE",
    "MISSING_TONNAGE": "has_tonnes IS FALSE",
    "MISSING_COST": "has_cost IS FALSE",
    "NO_CAPACITY_LOOKUP": "has_capacity IS FALSE",
    "UTILISATION_OVER_100": "utilisation_pct > 100",
}

AUDIT_INPUT_COLUMNS = (
    *(column for column in MARTS["dq_flags"].columns if column != "flag_reason"),
    *("has_cost", "has_tonnes", "has_capacity"),
)

_NULL_AMOUNT_FIELD = Field(lambda: f"cast(NULL AS {AMOUNT_TYPE})")


def extract_source_amounts(raw_tables: Mapping[Feed, DataFrame]) -> DataFrame:
    """Extract the source cost and weight from each raw row, before any normalisation.

    Charge lines repeat their shipment's weight, so their weight is set to null to avoid double counting.
    """

    def extract_feed_amounts(feed: Feed, raw: DataFrame) -> DataFrame:
        weight_field = (
            _NULL_AMOUNT_FIELD if feed.shipment_key else feed.columns["tonnes"]
        )
        passthrough_exprs = [
            f"{quote(feed.name)} AS feed",
            *LINEAGE_COLUMNS,
            "payload_json",
        ]
        return read_fields(
            raw,
            {"cost_gbp": feed.columns["cost_gbp"], "tonnes": weight_field},
            passthrough_exprs,
        )

    return union_all(
        extract_feed_amounts(feed, raw) for feed, raw in raw_tables.items()
    )


def file_controls(
    raw_tables: Mapping[Feed, DataFrame], movements: DataFrame
) -> DataFrame:
    """Join each source file's control totals to its movement totals, including out-of-scope movements."""
    keys = ["feed", "source_file"]
    source_totals = aggregate(extract_source_amounts(raw_tables), keys, CONTROL_TOTALS)
    return source_totals.join(
        aggregate(movements, keys, _COMPUTED_TOTALS), keys, "left"
    ).fillna(0, ["movements"])


def reconciliation(controls: DataFrame) -> DataFrame:
    """Roll up ``file_controls`` for each feed with movements and add the delta between computed and source cost."""
    feed_totals = aggregate(
        controls,
        ["feed"],
        {name: f"sum({name})" for name in (*CONTROL_TOTALS, *_COMPUTED_TOTALS)},
    )
    return feed_totals.filter("movements > 0").selectExpr(
        "*",
        f"round({COST_DIFFERENCE}, 2) AS cost_delta",
        f"{ratio(COST_DIFFERENCE, 'source_cost_gbp')} AS cost_delta_pct",
        "current_timestamp() AS computed_at",
    )


def flag_movements(movements: DataFrame) -> DataFrame:
    """Return movements that fail a data quality rule, regardless of scope, with the first matching ``flag_reason``."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {quote(reason)}"
        for reason, condition in FLAG_REASONS.items()
    )
    return movements.selectExpr("*", f"CASE {when_clauses} END AS flag_reason").filter(
        "flag_reason IS NOT NULL"
    )
