"""Estimate the savings from switching to the cheapest carrier on each lane."""

from pyspark.sql import DataFrame

from freightmart.frames import aggregate, join_lookup
from freightmart.functions.decimals import exact_difference, ratio
from freightmart.operators.measures import IN_SCOPE, IS_PRICED, aggregate_totals
from freightmart.operators.normalise import BOTH_ENDS_KNOWN
from freightmart.operators.ranking import exact_median
from freightmart.sources.scratch import keep_only_result, materialise

MIN_REGULAR_LOADS = 3

_LANE_KEY = ["feed", "lane"]
_LANE_CARRIER_KEY = [*_LANE_KEY, "carrier"]


@keep_only_result
def switch_savings(
    movements: DataFrame, min_loads: int = MIN_REGULAR_LOADS
) -> DataFrame:
    """Compare each regular carrier's median cost per tonne with the lane's lowest and estimate the saving.

    A carrier is regular if it has at least ``min_loads`` priced loads on a feed's lane. Only lanes with two or more
    regular carriers are returned, and ties for cheapest are broken by carrier name. Movements are scanned once and
    pre-aggregated by distinct price.
    """
    priced = movements.filter(
        f"{IN_SCOPE} AND {IS_PRICED} AND {BOTH_ENDS_KNOWN} AND carrier NOT IN ('', '?')"
    )
    price_totals = materialise(
        aggregate_totals(
            priced, ["loads", "total_cost_gbp"], [*_LANE_CARRIER_KEY, "cost_per_tonne"]
        )
    )
    medians = exact_median(
        price_totals, _LANE_CARRIER_KEY, "cost_per_tonne", weight="loads"
    ).toDF(*_LANE_CARRIER_KEY, "loads", "median_cpt")
    costs = aggregate(
        price_totals, _LANE_CARRIER_KEY, {"total_cost_gbp": "sum(total_cost_gbp)"}
    )
    regular_carriers = materialise(
        medians.filter(f"loads >= {min_loads}").join(costs, _LANE_CARRIER_KEY)
    )
    lane_stats = aggregate(
        regular_carriers,
        _LANE_KEY,
        {"carriers": "count(1)", "best": "min(struct(median_cpt, carrier))"},
    )
    saving_ratio = ratio(
        exact_difference("median_cpt", "best.median_cpt"), "median_cpt"
    )
    return join_lookup(
        regular_carriers, materialise(lane_stats.filter("carriers > 1")), _LANE_KEY
    ).selectExpr(
        *(*_LANE_CARRIER_KEY, "loads", "total_cost_gbp", "median_cpt"),
        *("best.carrier AS best_carrier", "best.median_cpt AS best_cpt"),
        f"if(median_cpt = best.median_cpt, 0D, double(total_cost_gbp) * {saving_ratio}) AS saving_gbp",
    )
