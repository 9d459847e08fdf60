"""Audit fuel surcharges against each feed's baseline share of freight cost."""

from pyspark.sql import DataFrame

from freightmart.frames import aggregate, join_lookup
from freightmart.functions.decimals import ratio
from freightmart.operators.measures import IN_SCOPE
from freightmart.sources.scratch import keep_only_result, materialise

TOLERANCE_PCT = 25


@keep_only_result
def audit_fuel(movements: DataFrame, tolerance_pct: float = TOLERANCE_PCT) -> DataFrame:
    """Per feed, month and carrier, the fuel surcharge as a share of freight, beside the feed's share over all months.

    Only loads with a positive freight and surcharge count, so all-in rates do not pull the usual share down. A row is
    out of line if its surcharge is more than ``tolerance_pct`` above or below what the usual share would give.
    """
    surcharged = movements.filter(f"{IN_SCOPE} AND freight_gbp > 0 AND fuel_gbp > 0")
    aggregations = {
        "loads": "count(1)",
        "freight_gbp": "sum(freight_gbp)",
        "fuel_gbp": "sum(fuel_gbp)",
    }
    totals = materialise(
        aggregate(surcharged, ["feed", "financial_period", "carrier"], aggregations)
    )
    baselines = materialise(
        aggregate(
            totals,
            ["feed"],
            {"usual_share": ratio("sum(fuel_gbp)", "sum(freight_gbp)")},
        )
    )
    fuel_share = ratio("fuel_gbp", "freight_gbp")
    return join_lookup(totals, baselines, ["feed"]).selectExpr(
        *totals.columns,
        f"100 * {fuel_share} AS fuel_share_pct",
        "100 * usual_share AS usual_share_pct",
        "double(freight_gbp) * usual_share AS usual_fuel_gbp",
        f"100 * abs({fuel_share} - usual_share) > {tolerance_pct}D * usual_share AS is_out_of_line",
    )
