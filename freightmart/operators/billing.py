"""Checks for billing errors that pass reconciliation because they originate in the source files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from freightmart.feeds import ROAD_UK, Feed, Field
from freightmart.frames import aggregate, join_skewed_lookup, union_all
from freightmart.functions.cells import number, utc_day
from freightmart.functions.decimals import ratio
from freightmart.functions.literals import quote
from freightmart.functions.text import unchanged
from freightmart.operators.anomalies import apply_rules_with_medians
from freightmart.operators.normalise import (
    LINEAGE_COLUMNS,
    PERIOD_EXPR,
    read_fields,
    shipments,
    parse_raw_lines,
)
from freightmart.operators.quality import extract_source_amounts
from freightmart.sources.scratch import materialise

RAIL_COMPONENTS = (
    "haulage_revenue",
    "handling_revenue",
    "other_revenue",
    "fuel_surcharge",
    "cancellation_revenue",
)
SHIPMENT_ATTRIBUTES = (
    "origin",
    "origin_country",
    "dest_country",
    "equipment_type",
    "carrier",
    "customer",
)


def find_rail_component_mismatches(raw_rail: DataFrame) -> DataFrame:
    """Find rail bills whose total differs from the sum of their components, or from cost plus cancellation."""
    fields = {
        **{
            key: Field(lambda text: f"coalesce({number(text)}, 0)", key)
            for key in RAIL_COMPONENTS
        },
        **{key: Field(number, key) for key in ("total", "total_excl_cancellation")},
    }
    # inline blocks predicate pushdown through the projection, which would parse every number again.
    differences = read_fields(raw_rail, fields, LINEAGE_COLUMNS).selectExpr(
        *LINEAGE_COLUMNS,
        f"inline(array(struct(total - {' - '.join(RAIL_COMPONENTS)} AS components_gap,"
        " total - cancellation_revenue - total_excl_cancellation AS cancellation_gap)))",
    )
    return differences.filter("components_gap <> 0 OR cancellation_gap <> 0")


def find_duplicate_rows(raw_tables: Mapping[Feed, DataFrame]) -> DataFrame:
    """Find costed raw rows that duplicate an earlier payload in their feed, with the original row and the ``kind``.

    Payloads are compared by SHA-256. Nearly all are unique, so only an eight-byte fingerprint of each is shuffled to
    find candidate duplicates. Originals are then identified with an aggregate and a join rather than a window, so
    that a very large duplicate group does not end up in a single task.
    """
    costed = extract_source_amounts(raw_tables).filter("cost_gbp IS NOT NULL")
    hashed = materialise(
        costed.selectExpr(
            "feed",
            *LINEAGE_COLUMNS,
            "cost_gbp",
            "unhex(sha2(payload_json, 256)) AS digest",
        )
    )
    fingerprinted = hashed.selectExpr("*", "xxhash64(digest) AS fingerprint")
    duplicate_keys = materialise(
        aggregate(fingerprinted, ["fingerprint"], {"members": "count(1)"}).filter(
            "members > 1"
        )
    )
    candidates = materialise(
        join_skewed_lookup(
            fingerprinted, duplicate_keys, ["fingerprint"], weight="members"
        )
    )
    aggs = {
        "members": "count(1)",
        "original": "min(struct(ingested_at, source_file, row_idx))",
    }
    originals = materialise(aggregate(candidates, ["digest", "feed"], aggs))
    with_original = join_skewed_lookup(
        candidates, originals, ["digest", "feed"], weight="members"
    )
    return with_original.filter(
        "struct(ingested_at, source_file, row_idx) <> original"
    ).selectExpr(
        "feed",
        *LINEAGE_COLUMNS,
        "cost_gbp",
        "original.source_file AS original_file",
        "original.row_idx AS original_row_idx",
        """CASE WHEN source_file <> original.source_file THEN 'OTHER_FILE'
                WHEN row_idx <> original.row_idx THEN 'REPEATED_IN_FILE'
                ELSE 'LOADED_TWICE' END AS kind""",
    )


def find_shipment_conflicts(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per shipment and attribute whose charge lines conflict, along with the retained value."""
    attributes = [name for name in SHIPMENT_ATTRIBUTES if name in feed.columns]
    shipment_key = ["movement_id", "source_file"]
    # Nearly all shipments have a single variant, so only the rest are exploded into one row per attribute.
    variants = materialise(
        aggregate(
            parse_raw_lines(raw, feed),
            [*shipment_key, *attributes],
            {"first_line": "min(struct(ingested_at, row_idx))"},
        )
    )
    variant_counts = aggregate(
        variants,
        shipment_key,
        {"variants": "count(1)", "first_line": "min(first_line)"},
    )
    multi_variant = materialise(variant_counts.filter("variants > 1"))
    conflicts = join_skewed_lookup(
        variants.drop("first_line"), multi_variant, shipment_key, weight="variants"
    )
    map_entries = ", ".join(f"{quote(name)}, {name}" for name in attributes)
    unpivoted = conflicts.selectExpr(
        "source_file",
        "first_line.*",
        f"explode(map({map_entries})) AS (attribute, value)",
    )
    value_stats = aggregate(
        unpivoted.distinct(),
        [*LINEAGE_COLUMNS, "attribute"],
        {
            "distinct_values": "count(value)",
            "kept_value": "min(value)",
            "greatest_value": "max(value)",
        },
    )
    return value_stats.filter("distinct_values > 1")


def compare_leg_and_order_costs(raw_road_uk: DataFrame) -> DataFrame:
    """Compare monthly domestic road cost per tonne by leg and by order, where each order's weight counts once."""
    fields = {
        "order_number": Field(unchanged, "order_number"),
        "movement_date": Field(utc_day, *ROAD_UK.date_keys),
        **{name: ROAD_UK.columns[name] for name in ("tonnes", "cost_gbp")},
    }
    legs = read_fields(raw_road_uk, fields, LINEAGE_COLUMNS).filter(
        "movement_date IS NOT NULL"
    )
    fallback_key = "if(order_number <> '', NULL, concat_ws('|', unix_micros(ingested_at), row_idx, source_file))"
    orders = aggregate(
        legs,
        ["order_number", f"{fallback_key} AS lone_leg"],
        {
            "movement_date": "max(movement_date)",
            "legs": "count(1)",
            "leg_tonnes": "sum(tonnes)",
            "order_tonnes": "max(tonnes)",
            "total_cost_gbp": "sum(cost_gbp)",
        },
    )
    sums = {
        name: f"sum({name})"
        for name in ("legs", "leg_tonnes", "order_tonnes", "total_cost_gbp")
    }
    return aggregate(
        orders,
        [f"{PERIOD_EXPR} AS financial_period"],
        {"order_count": "count(1)", **sums},
    ).selectExpr(
        "*",
        f"{ratio('total_cost_gbp', 'leg_tonnes')} AS leg_cost_per_tonne",
        f"{ratio('total_cost_gbp', 'order_tonnes')} AS order_cost_per_tonne",
    )


def trace_findings_to_source(
    raw_tables: Mapping[Feed, DataFrame],
    dim_feed: DataFrame,
    dim_capacity: DataFrame,
    medians: DataFrame,
) -> DataFrame:
    """Compute findings against the stored lane ``medians`` and pair each with all raw rows of its movement.

    Trains and legs are evaluated on their raw rows, which retain the payload, so no join back is needed. Only charge
    lines are joined to their shipment's findings, and the lines of the largest shipments are not shuffled.
    """

    def trace_feed(feed: Feed, raw: DataFrame) -> DataFrame:
        movements = shipments(
            {feed: raw}, dim_feed, dim_capacity, keep=["charge_lines", "payload_json"]
        )
        findings = apply_rules_with_medians(movements, medians).selectExpr(
            "*", "row_idx AS movement_row_idx"
        )
        if feed.shipment_key:
            aggs = {
                "findings": "collect_list(struct(rule_id, impact_score, movement_row_idx))"
            }
            flagged = materialise(
                aggregate(findings, ["movement_id", "charge_lines"], aggs)
            )
            lines = join_skewed_lookup(
                parse_raw_lines(raw, feed),
                flagged,
                ["movement_id"],
                weight="charge_lines",
            )
            findings = lines.selectExpr("*", "inline(findings)")
        return findings.selectExpr(
            *(
                "rule_id",
                "feed",
                *LINEAGE_COLUMNS,
                "movement_id",
                "movement_row_idx",
                "impact_score",
            ),
            *("cost_gbp AS line_cost_gbp", "payload_json"),
        )

    return union_all(trace_feed(feed, raw) for feed, raw in raw_tables.items())
