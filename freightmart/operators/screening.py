"""Detect raw rows and whole files that normalisation would silently drop."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from freightmart.feeds import Feed, Field, text_or_empty
from freightmart.frames import aggregate, join_skewed_lookup, union_all
from freightmart.functions.cells import utc_day
from freightmart.functions.literals import quote
from freightmart.functions.payload import payload_map
from freightmart.operators.normalise import (
    LINEAGE_COLUMNS,
    build_feed_movements,
    read_fields,
    parse_raw_lines,
    unify,
)
from freightmart.sources.scratch import materialise

GAP_ALERT_PCT = 1


def undated_rows(raw_tables: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return the raw rows dropped because their date is missing (NO_DATE) or invalid (BAD_DATE)."""
    reason = "if(array_join(date_texts, '') = '', 'NO_DATE', 'BAD_DATE') AS reason"
    return union_all(
        _get_undated_lines(raw, feed).selectExpr(
            "feed", *LINEAGE_COLUMNS, reason, "cost_gbp", "payload_json"
        )
        for feed, raw in raw_tables.items()
    )


def _get_undated_lines(raw: DataFrame, feed: Feed) -> DataFrame:
    # Date fields shared by all lines of a movement resolve nearly every row without grouping. Only the remaining rows
    # are grouped, to check whether another line of the same shipment supplies a fallback date.
    key_exprs = {part.sql for part in feed.shipment_key}
    shared_date_keys = [
        key
        for key in feed.date_keys
        if not key_exprs or Field(text_or_empty, key).sql in key_exprs
    ]
    candidates = raw
    if shared_date_keys:
        day = Field(
            lambda *texts: f"coalesce({', '.join(map(utc_day, texts))})",
            *shared_date_keys,
        )
        candidates = read_fields(
            raw, {"shared_day": day}, [*LINEAGE_COLUMNS, "payload_json"]
        ).filter("shared_day IS NULL")
    if len(shared_date_keys) == len(feed.date_keys):
        return parse_raw_lines(candidates, feed)
    candidates = materialise(candidates)
    undated = (
        build_feed_movements(candidates, feed)
        .filter("movement_date IS NULL")
        .select("movement_id", "charge_lines")
    )
    return join_skewed_lookup(
        parse_raw_lines(candidates, feed),
        materialise(undated),
        ["movement_id"],
        weight="charge_lines",
    )


def file_verdicts(raw_tables: Mapping[Feed, DataFrame]) -> DataFrame:
    """List the required keys absent from every row of each file, and mark the file QUARANTINED if there are any."""

    def validate_files(feed: Feed, raw: DataFrame) -> DataFrame:
        row_keys = raw.selectExpr(
            "source_file", f"explode(array(map_keys({payload_map()}))) AS present"
        )
        missing = ", ".join(
            f"if(count_if(array_contains(present, {key})) = 0, {key}, NULL)"
            for key in map(quote, sorted(feed.required_keys))
        )
        files = aggregate(
            row_keys,
            ["source_file"],
            {"raw_rows": "count(1)", "missing": f"concat_ws(',', {missing})"},
        )
        return files.selectExpr(
            f"{quote(feed.name)} AS feed",
            "source_file",
            "raw_rows",
            "nullif(missing, '') AS missing_keys",
            "if(missing = '', 'ACCEPTED', 'QUARANTINED') AS status",
        )

    return union_all(validate_files(feed, raw) for feed, raw in raw_tables.items())


def compute_file_gaps(
    raw_tables: Mapping[Feed, DataFrame], alert_pct: float = GAP_ALERT_PCT
) -> DataFrame:
    """Reconcile each file's row count and cost with its movements.

    ``alert`` is set if more than ``alert_pct`` percent of rows are dropped. Charge lines aggregated into a shipment
    increase ``row_gap`` but do not count as dropped.
    """
    has_date = "movement_date IS NOT NULL"
    files = aggregate(
        unify(raw_tables),
        ["feed", "source_file"],
        {
            "raw_rows": "sum(charge_lines)",
            "movements": f"count_if({has_date})",
            "row_gap": f"sum(charge_lines) - count_if({has_date})",
            "dropped_rows": f"sum(if({has_date}, 0, charge_lines))",
            "source_cost_gbp": "sum(cost_gbp)",
            "computed_cost_gbp": f"sum(cost_gbp) FILTER (WHERE {has_date})",
        },
    )
    return files.selectExpr(
        "*", f"dropped_rows * 100 > raw_rows * {alert_pct} AS alert"
    )
