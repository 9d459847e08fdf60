"""Month-over-month cost variance, split into price, volume and network effects."""

from pyspark.sql import DataFrame

from freightmart.frames import aggregate
from freightmart.functions.decimals import (
    exact_difference,
    decimal_multiply,
    decimal_divide,
)


def cost_bridge(lane_monthly: DataFrame) -> DataFrame:
    """Split each feed's cost change from the previous calendar month into three additive effects.

    For a lane with positive tonnage in both months, the volume effect is its change in tonnes at the previous month's
    cost per tonne, and the remainder is the price effect. The change on all other lanes is the network effect. Each
    row is exploded into its own month and the next, so one aggregation compares the two months without a self-join.

    Months in which a feed starts, stops or resumes are included. Only the first month of the dataset is omitted.
    """
    next_period = (
        "date_format(add_months(to_date(financial_period || '-01'), 1), 'yyyy-MM')"
    )
    exploded = lane_monthly.selectExpr(
        *("feed", "lane", "loads", "total_tonnes", "total_cost_gbp"),
        f"explode(map('current', financial_period, 'previous', {next_period})) AS (role, financial_period)",
    )
    measure_columns = {
        "loads": "loads",
        "tonnes": "total_tonnes",
        "cost_gbp": "total_cost_gbp",
    }
    lane_totals = aggregate(
        exploded,
        ["financial_period", "feed", "lane"],
        {
            f"{role}_{name}": f"coalesce(sum({column}) FILTER (WHERE role = '{role}'), 0)"
            for role in ("previous", "current")
            for name, column in measure_columns.items()
        },
    )
    lane_changes = lane_totals.selectExpr(
        "*",
        "previous_tonnes > 0 AND current_tonnes > 0 AS continued",
        f"{exact_difference('current_cost_gbp', 'previous_cost_gbp')} AS cost_change",
        f"{exact_difference('current_tonnes', 'previous_tonnes')} AS tonnes_change",
        f"{decimal_divide('previous_cost_gbp', 'previous_tonnes')} AS previous_price",
    )
    volume_effect = decimal_multiply("tonnes_change", "previous_price", 2)
    monthly = aggregate(
        lane_changes,
        ["financial_period", "feed"],
        {
            "previous_cost_gbp": "sum(previous_cost_gbp)",
            "price_effect_gbp": f"sum(if(continued, {exact_difference('cost_change', volume_effect)}, 0))",
            "volume_effect_gbp": f"sum(if(continued, {volume_effect}, 0))",
            "network_effect_gbp": "sum(if(continued, 0, cost_change))",
            "total_cost_gbp": "sum(current_cost_gbp)",
        },
    )
    min_period, max_period = (
        f"{agg}(financial_period) OVER ()" for agg in ("min", "max")
    )
    flagged = monthly.selectExpr(
        "*",
        f"{min_period} < financial_period AND financial_period < {max_period} AS is_inside",
    )
    return flagged.filter("is_inside").drop("is_inside")
