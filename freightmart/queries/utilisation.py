"""Supply Chain vehicle utilisation queries. All utilisation metrics are based on assumed capacities."""

from pyspark.sql import DataFrame, SparkSession

from freightmart.feeds import ROAD_FEEDS
from freightmart.frames import aggregate
from freightmart.functions.decimals import ratio
from freightmart.operators.measures import (
    SKETCH_ACCURACY,
    roll_up_totals,
    rounded_measure_expr,
    slice_measures,
    slice_with_subtotals,
    aggregate_totals,
    slice_with_grand_total,
)
from freightmart.plans.model import CostModel
from freightmart.queries.results import query

_MIN_LOADS = 50


@query
def utilisation_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feed's loads by utilisation band: under 40%, 40-60% and 60-100%."""
    bands = ["loads_under_40pct", "loads_40_to_60pct", "loads_60_to_100pct"]
    feed_totals = aggregate_totals(
        CostModel(spark, data_dir).in_scope(), [*bands, "avg_utilisation_pct"], ["feed"]
    )
    return feed_totals.selectExpr(
        "feed", *bands, rounded_measure_expr("avg_utilisation_pct", 1)
    ).orderBy("feed")


@query
def emptiest_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bottom 10 carriers by unweighted mean monthly utilisation, among those with at least 50 loads."""
    # Cast to decimal first so that floating-point error does not affect how ties are rounded.
    monthly_avg_expr = "round(cast(avg(avg_utilisation_pct) AS decimal(14,11)), 1)"
    carrier_monthly = CostModel(spark, data_dir).mart("carrier_monthly")
    carriers = aggregate(
        carrier_monthly,
        ["carrier"],
        {"loads": "sum(loads)", "avg_utilisation_pct": monthly_avg_expr},
    )
    return (
        carriers.filter(f"loads >= {_MIN_LOADS}")
        .orderBy("avg_utilisation_pct", "carrier")
        .limit(10)
    )


@query
def monthly_under_utilised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the loads under 60% utilisation per month and feed."""
    keys = ["financial_period", "feed"]
    monthly_totals = roll_up_totals(
        CostModel(spark, data_dir).mart("kpi_monthly"),
        ["loads", "loads_under_60pct_util"],
        keys,
    )
    return monthly_totals.withColumnRenamed(
        "loads_under_60pct_util", "loads_under_60pct"
    ).orderBy(*keys)


@query
def utilisation_by_equipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average load utilisation by equipment type."""
    movements = CostModel(spark, data_dir).movements()
    return slice_measures(
        movements,
        ["loads", "measured_loads", "avg_utilisation_pct"],
        ["equipment_type"],
    )


@query
def under_utilised_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate paid loads under 60% utilisation by feed and lane, including the cost of their unused capacity."""
    return slice_measures(
        CostModel(spark, data_dir).in_scope(),
        ["loads", "total_cost_gbp", "avg_utilisation_pct", "empty_space_cost_gbp"],
        ["feed", "lane"],
        where="has_cost AND utilisation_in_range AND utilisation_pct < 60",
    )


@query
def under_utilisation_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """For loads with in-range utilisation, return its mean and the shares below 60% and 40%, per feed and overall."""
    in_range_df = CostModel(spark, data_dir).in_scope().filter("utilisation_in_range")
    base_measures = ["measured_loads", "avg_utilisation_pct"]
    return slice_with_grand_total(
        in_range_df,
        [*base_measures, "loads_under_60pct_util", "loads_under_40pct"],
        "feed",
    ).selectExpr(
        "feed",
        *base_measures,
        f"{ratio('100 * loads_under_60pct_util', 'measured_loads')} AS pct_under_60",
        f"{ratio('100 * loads_under_40pct', 'measured_loads')} AS pct_under_40",
    )


@query
def supply_chain_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the utilisation measures by period, feed and equipment type, with all subtotals and the grand total."""
    measures = [
        "loads",
        "avg_utilisation_pct",
        "loads_under_60pct_util",
        "loads_over_100pct",
        "empty_space_cost_gbp",
    ]
    movements = CostModel(spark, data_dir).movements()
    return slice_with_subtotals(
        movements, measures, ["financial_period", "feed", "equipment_type"]
    )


@query
def capacity_from_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each road equipment type's assumed capacity with its observed capacity (95th percentile of tonnes)."""
    return aggregate(
        CostModel(spark, data_dir).movements_of(ROAD_FEEDS).filter("has_tonnes"),
        ["feed", "equipment_type"],
        {
            "loads": "count(1)",
            "assumed_capacity_tonnes": "max(capacity_tonnes)",
            "observed_capacity_tonnes": f"percentile_approx(tonnes, 0.95, {SKETCH_ACCURACY})",
        },
    )
