"""Chain-ladder estimates of unbilled monthly cost, assuming recent months follow the historical billing lag."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freightmart.frames import aggregate
from freightmart.functions.cells import timestamp_to_utc_date
from freightmart.functions.decimals import exact_sum, ratio
from freightmart.functions.literals import quote
from freightmart.sources.scratch import materialise


def estimate_accruals(movements: DataFrame) -> DataFrame:
    """Return the age, cost billed to date, expected ultimate cost and accrual for each feed and month.

    A movement's billing month is its ingestion month. Development factor k is the ratio of cumulative billed cost at
    lag k + 1 to that at lag k, over the months old enough to have both; it is 1 unless both sums are positive. Expected
    cost is billed cost times all factors from the month's age onwards. Movements are scanned once and aggregated by
    financial period and billing month.
    """
    billing_month = (
        f"date_format({timestamp_to_utc_date('ingested_at')}, 'yyyy-MM') AS billed_in"
    )
    totals = materialise(
        aggregate(
            movements,
            ["feed", "financial_period", billing_month],
            {"cost": "coalesce(sum(cost_gbp), 0)"},
        )
    )
    as_of = quote(totals.selectExpr("coalesce(max(billed_in), '0001-01')").first()[0])
    triangle = totals.selectExpr(
        "*",
        f"{_months_until('billed_in')} AS lag",
        f"{_months_until(as_of)} AS age_months",
    )
    monthly = aggregate(
        triangle,
        ["feed", "financial_period", "age_months"],
        {"billed_cost_gbp": "sum(cost)"},
    )
    return monthly.join(
        _cumulative_development_factors(triangle), ["feed", "age_months"]
    ).selectExpr(
        *(
            "feed",
            "financial_period",
            f"{as_of} AS as_of_period",
            "age_months",
            "billed_cost_gbp",
        ),
        "double(billed_cost_gbp) * growth AS expected_cost_gbp",
        "double(billed_cost_gbp) * growth - double(billed_cost_gbp) AS accrual_gbp",
    )


def _cumulative_development_factors(triangle: DataFrame) -> DataFrame:
    """Compute, per feed and age, the product of the development factors from that age onwards.

    A cost contributes to the denominator of every factor from its lag up to, but excluding, its month's age, so the
    denominators can be computed as a running total.
    """
    events = "stack(3, lag, cost, NULL, age_months, -cost, NULL, lag - 1, NULL, cost) AS (step, entering, arriving)"
    sums = {name: f"coalesce(sum({name}), 0)" for name in ("entering", "arriving")}
    steps = aggregate(triangle.selectExpr("feed", events), ["feed", "step"], sums)
    with_base = steps.selectExpr(
        "*", "sum(entering) OVER (PARTITION BY feed ORDER BY step) AS base"
    )
    developed_cost = exact_sum("base", "arriving")
    factor = F.expr(
        f"if(base > 0 AND {developed_cost} > 0, {ratio(developed_cost, 'base')}, 1D)"
    )
    window = Window.partitionBy("feed").orderBy(F.desc("step"))
    return with_base.select(
        "feed",
        F.col("step").alias("age_months"),
        F.product(factor).over(window).alias("growth"),
    )


def _months_until(period: str) -> str:
    def to_month_index(expr: str) -> str:
        return f"(12 * bigint(left({expr}, 4)) + bigint(right({expr}, 2)))"

    return (
        f"greatest({to_month_index(period)} - {to_month_index('financial_period')}, 0)"
    )
