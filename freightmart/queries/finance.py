"""Finance queries: freight cost per load and per tonne, and spend breakdowns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freightmart.feeds import RAIL, ROAD_EU, ROAD_UK
from freightmart.frames import aggregate, union_all
from freightmart.functions.decimals import ratio
from freightmart.operators import accruals, billing, measures, questions, variance
from freightmart.operators.measures import (
    roll_up_totals,
    rounded_measure_expr,
    aggregate_totals,
)
from freightmart.operators.ranking import rank_by_value
from freightmart.plans.analysis import Desk
from freightmart.plans.model import CostModel
from freightmart.queries.results import query, top

_COST_MEASURES = (
    "loads",
    "total_tonnes",
    "total_cost_gbp",
    "cost_per_tonne",
    "cost_per_load",
)
_MIN_TONNES = 500

STANDING_QUESTIONS = (
    "How much did we spend last month on rail, UK road and EU road?",
    "Top 10 lanes by cost per tonne",
    "What is the average utilisation for each equipment type?",
    "On which lanes do we pay the most for loads below 60% full?",
    "Compare the cost per tonne of EU road with rail for coil",
)
# Maps each question template to the column whose most frequent value fills its placeholder, if it has one.
EVERYDAY_QUESTIONS = {
    "What did we spend in 2025?": None,
    "What is the total road cost?": None,
    "What did we spend with {}?": "carrier",
    "What did we spend on {}?": "lane",
    "Which months had the highest cost?": None,
    "Show the top 10 anomalies": None,
}


@query
def cost_per_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cost per load and cost per tonne by mode and trip type."""
    keys = ["mode", "trip_type"]
    totals = aggregate_totals(
        CostModel(spark, data_dir).in_scope(),
        ["loads", "cost_per_tonne", "avg_cost_per_load"],
        keys,
    )
    measure_exprs = [
        rounded_measure_expr("total_cost_gbp", 0),
        rounded_measure_expr("cost_per_tonne", 2),
        rounded_measure_expr("avg_cost_per_load", 2),
    ]
    return totals.selectExpr(*keys, "loads", *measure_exprs).orderBy(
        F.desc("total_cost_gbp"), *keys
    )


@query
def cost_per_tonne_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median, approximate 90th percentile and exact maximum cost per tonne by mode."""
    priced_shipments = (
        CostModel(spark, data_dir)
        .mart("shipments")
        .filter("cost_per_tonne IS NOT NULL")
    )
    quantiles_expr = f"percentile_approx(cost_per_tonne, array(0.5, 0.9), {measures.SKETCH_ACCURACY})"
    distribution = aggregate(
        priced_shipments,
        ["mode"],
        {"quantiles": quantiles_expr, "dearest": "max(cost_per_tonne)"},
    )
    stat_exprs = {"median": "quantiles[0]", "p90": "quantiles[1]", "max": "dearest"}
    rounded_exprs = (
        f"round({expr}, 2) AS {name}_cost_per_tonne"
        for name, expr in stat_exprs.items()
    )
    return distribution.selectExpr("mode", *rounded_exprs).orderBy("mode")


@query
def dearest_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten lanes by cost per tonne, among those above the minimum tonnage."""
    keys = ["lane", "mode"]
    lane_totals = roll_up_totals(
        CostModel(spark, data_dir).mart("lane_monthly"), _COST_MEASURES, keys
    )
    high_volume_lanes = lane_totals.filter(f"total_tonnes > {_MIN_TONNES}")
    lane_measures = high_volume_lanes.selectExpr(
        *keys,
        "loads",
        rounded_measure_expr("total_tonnes", 0),
        rounded_measure_expr("cost_per_tonne", 2),
    )
    return top(lane_measures, 10, "cost_per_tonne", *keys)


@query
def top_lane_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top fifteen lanes by spend, whether domestic or cross-border."""
    keys = ["trip_type", "lane"]
    lane_totals = roll_up_totals(
        CostModel(spark, data_dir).mart("lane_monthly"), _COST_MEASURES, keys
    )
    return top(
        lane_totals.selectExpr(
            *keys, "loads", rounded_measure_expr("total_cost_gbp", 0, "spend_gbp")
        ),
        15,
        "spend_gbp",
        *keys,
    )


@query
def top_carrier_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten carrier-provider pairs by spend, with their cost per tonne."""
    keys = ["carrier", "provider"]
    carrier_totals = roll_up_totals(
        CostModel(spark, data_dir).mart("carrier_monthly"), _COST_MEASURES, keys
    )
    measure_exprs = [
        "loads",
        rounded_measure_expr("total_cost_gbp", 0, "spend_gbp"),
        rounded_measure_expr("cost_per_tonne", 2),
    ]
    return top(carrier_totals.selectExpr(*keys, *measure_exprs), 10, "spend_gbp", *keys)


@query
def monthly_cost_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total cost and cost per tonne by month and mode."""
    keys = ["financial_period", "mode"]
    monthly_totals = roll_up_totals(
        CostModel(spark, data_dir).mart("kpi_monthly"), ["cost_per_tonne"], keys
    )
    return monthly_totals.selectExpr(
        *keys,
        rounded_measure_expr("total_cost_gbp", 0),
        rounded_measure_expr("cost_per_tonne", 2),
    ).orderBy(*keys)


@query
def monthly_cost_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each feed's month-on-month cost change to price, volume, and new or discontinued lanes."""
    return variance.cost_bridge(CostModel(spark, data_dir).mart("lane_monthly"))


@query
def measures_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the headline measures for every value of every business dimension in one pass over the movements."""
    return measures.slice_by_each_dimension(
        CostModel(spark, data_dir).movements(), (*_COST_MEASURES, "avg_utilisation_pct")
    )


@query
def finance_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard cost measures by period, mode and trip type, with all subtotals and the grand total."""
    movements = CostModel(spark, data_dir).movements()
    return measures.slice_with_subtotals(
        movements, _COST_MEASURES, ["financial_period", "mode", "trip_type"]
    )


@query
def feed_headline_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return headline totals per feed and overall, ignoring reporting scope so they match the reconciliation."""
    measure_names = [
        "loads",
        "total_cost_gbp",
        "total_tonnes",
        "cost_per_tonne",
        "cost_per_load",
    ]
    feed_totals = measures.slice_with_grand_total(
        CostModel(spark, data_dir).movements(), measure_names, "feed"
    )
    return feed_totals.withColumnRenamed("loads", "movements")


@query
def last_month_cost_by_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's cost for the latest month with any in-scope movement."""
    monthly_kpis = CostModel(spark, data_dir).mart("kpi_monthly")
    monthly_totals = roll_up_totals(
        monthly_kpis, ["loads", "total_cost_gbp"], ["financial_period", "feed"]
    )
    # Each month has only one row per feed. Collecting them into an array avoids a second pass to find the latest month.
    feeds_by_month = aggregate(
        monthly_totals,
        ["financial_period"],
        {"feeds": "collect_list(struct(feed, loads, total_cost_gbp))"},
    )
    return top(feeds_by_month, 1, "financial_period").selectExpr(
        "financial_period", "inline(feeds)"
    )


@query
def eu_vs_rail_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-border road's cost per tonne against that of rail and of rail coil, per month and overall."""
    segment_filters = {
        "eu": "feed = 'road_eu'",
        "rail": "feed = 'rail'",
        "rail_coil": "feed = 'rail' AND commodity = 'Coil'",
    }
    base_measures = measures.RATIO_MEASURES["cost_per_tonne"]
    agg_exprs = {
        f"{segment}_{measure}": f"{measures.ADDITIVE_MEASURES[measure]} FILTER (WHERE {condition})"
        for segment, condition in segment_filters.items()
        for measure in base_measures
    }
    movements = CostModel(spark, data_dir).movements_of([RAIL, ROAD_EU])
    unit_costs = measures.aggregate_with_grand_total(
        movements, "financial_period", agg_exprs
    ).selectExpr(
        "financial_period",
        *(
            f"{ratio(*(f'{segment}_{measure}' for measure in base_measures))} AS {segment}_cost_per_tonne"
            for segment in segment_filters
        ),
    )
    return unit_costs.selectExpr(
        "*",
        f"{ratio('eu_cost_per_tonne', 'rail_cost_per_tonne')} AS eu_to_rail",
        f"{ratio('eu_cost_per_tonne', 'rail_coil_cost_per_tonne')} AS eu_to_rail_coil",
    )


@query
def carrier_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each feed's carriers by spend, with their individual and cumulative shares of the feed total."""
    carrier_totals = aggregate_totals(
        CostModel(spark, data_dir).movements(), ["total_cost_gbp"], ["feed", "carrier"]
    )
    spend = carrier_totals.selectExpr(
        "feed", "carrier", "coalesce(total_cost_gbp, 0) AS spend_gbp"
    )
    return rank_by_value(spend, "feed", "spend_gbp", ties=["carrier"]).selectExpr(
        *spend.columns,
        "rank AS spend_rank",
        f"100 * {ratio('spend_gbp', 'group_total')} AS share_pct",
        f"100 * {ratio('running_total', 'group_total')} AS cumulative_share_pct",
    )


@query
def carrier_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct counts of carriers, lanes and customers per feed, per mode and overall."""
    columns_by_alias = {"carriers": "carrier", "lanes": "lane", "customers": "customer"}
    return measures.count_distinct_by_dimension(
        CostModel(spark, data_dir).movements(), columns_by_alias, ["feed", "mode"]
    )


@query
def uk_order_tonnage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly domestic road cost per tonne, corrected by counting each multi-leg order's weight once."""
    return billing.compare_leg_and_order_costs(
        CostModel(spark, data_dir).folder.raw(ROAD_UK)
    )


@query
def answer_english_question(
    spark: SparkSession,
    data_dir: str,
    question_texts: Sequence[str] = STANDING_QUESTIONS,
) -> DataFrame:
    """Answer natural-language cost questions from the governed measures, returning one row per measure value."""
    answers = Desk(CostModel(spark, data_dir)).ask(question_texts)
    return union_all(
        questions.unpivot_answer(answer, question) for question, answer in answers
    )


@query
def answer_everyday_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer ``EVERYDAY_QUESTIONS`` using the most frequent carrier and lane, numbering each answer's rows in order."""
    answerer = Desk(CostModel(spark, data_dir))
    questions_by_number = {}
    for number, (template, dimension) in enumerate(EVERYDAY_QUESTIONS.items(), 1):
        if not dimension:
            questions_by_number[number] = template, None
            continue
        load_counts = aggregate_totals(
            answerer.movements.filter(f"{dimension} <> ''"), ["loads"], [dimension]
        )
        if most_frequent := top(load_counts, 1, "loads", dimension).first():
            questions_by_number[number] = (
                template.format(most_frequent[dimension]),
                most_frequent[dimension],
            )
    answers = answerer.ask([text for text, _ in questions_by_number.values()])
    return union_all(
        answer.select(
            F.lit(number).cast("bigint").alias("question_no"),
            F.row_number()
            .over(Window.orderBy(*question.order, F.lit(0)))
            .cast("bigint")
            .alias("answer_no"),
            (
                F.col(question.dimensions[0])
                if question.dimensions
                else F.lit(label).cast("string")
            ).alias("label"),
            F.col(question.measures[0]).cast("double").alias("amount_gbp"),
        )
        for (number, (_, label)), (question, answer) in zip(
            questions_by_number.items(), answers
        )
    )


@query
def late_billing_accrual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each month's unbilled cost from each feed's historical billing lag."""
    return accruals.estimate_accruals(CostModel(spark, data_dir).movements())
