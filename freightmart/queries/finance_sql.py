"""DuckDB reference SQL used by the tests to verify the ``finance`` queries."""

from freightmart.queries.leakage_sql import ANOMALY_DIGEST
from freightmart.queries.model_sql import (
    IN_SCOPE_MOVEMENTS,
    MOVEMENTS,
    build_division_sql,
    build_measures_sql,
    build_lines_sql,
    raw_rows,
)

_ROUNDED_SPEND_GBP = "round(spend)::DOUBLE"
_COST_PER_TONNE = (
    f"{build_division_sql('spend', 'weight', 2)}::DOUBLE AS cost_per_tonne"
)
_COST_MEASURES = "loads, total_tonnes, total_cost_gbp, cost_per_tonne, cost_per_load"
_DIMENSIONS = "feed, mode, provider, trip_type, carrier, lane, commodity, customer, region, equipment_type"

COST_PER_LOAD = f"""
    SELECT mode, trip_type, loads, {_ROUNDED_SPEND_GBP} AS total_cost_gbp, {_COST_PER_TONNE},
        {build_division_sql("spend", "bills", 2)}::DOUBLE AS avg_cost_per_load
    FROM ({build_measures_sql(IN_SCOPE_MOVEMENTS, "mode, trip_type")}) ORDER BY 4 DESC, 1 NULLS FIRST, 2"""

DEAREST_LANES = f"""
    SELECT lane, mode, loads, round(weight)::DOUBLE AS total_tonnes, {_COST_PER_TONNE}
    FROM ({build_measures_sql(IN_SCOPE_MOVEMENTS, "lane, mode")}) WHERE weight > 500 ORDER BY 5 DESC, 1, 2 NULLS FIRST LIMIT 10"""

TOP_LANE_SPEND = f"""
    SELECT trip_type, lane, loads, {_ROUNDED_SPEND_GBP} AS spend_gbp
    FROM ({build_measures_sql(IN_SCOPE_MOVEMENTS, "trip_type, lane")}) ORDER BY 4 DESC, 1, 2 LIMIT 15"""

TOP_CARRIER_SPEND = f"""
    SELECT carrier, provider, loads, {_ROUNDED_SPEND_GBP} AS spend_gbp, {_COST_PER_TONNE}
    FROM ({build_measures_sql(IN_SCOPE_MOVEMENTS, "carrier, provider")}) ORDER BY 4 DESC, 1 NULLS FIRST, 2 NULLS FIRST LIMIT 10"""

MONTHLY_COST_TREND = f"""
    SELECT financial_period, mode, {_ROUNDED_SPEND_GBP} AS total_cost_gbp, {_COST_PER_TONNE}
    FROM ({build_measures_sql(IN_SCOPE_MOVEMENTS, "financial_period, mode")}) ORDER BY 1, 2 NULLS FIRST"""

MONTHLY_COST_BRIDGE = f"""
    WITH lane AS (
        SELECT feed, lane, date_trunc('month', movement_date) AS month, coalesce(sum(cost_gbp), 0) AS paid,
            sum(tonnes) AS carried
        {IN_SCOPE_MOVEMENTS} GROUP BY ALL
    ), earlier AS (
        SELECT * REPLACE (month + INTERVAL 1 MONTH AS month), {build_division_sql("paid", "carried", 9)} AS price FROM lane
    ), pair AS (
        SELECT feed, month, earlier.paid AS was, lane.paid AS now,
            if(earlier.carried > 0 AND lane.carried > 0, round((lane.carried - earlier.carried) * price, 2), NULL)
                AS volume
        FROM lane FULL JOIN earlier USING (feed, lane, month)
    )
    SELECT strftime(month, '%Y-%m') AS financial_period, feed, coalesce(sum(was), 0)::DOUBLE AS previous_cost_gbp,
        coalesce(sum(now - was - volume), 0)::DOUBLE AS price_effect_gbp,
        coalesce(sum(volume), 0)::DOUBLE AS volume_effect_gbp,
        sum(if(volume ISNULL, coalesce(now, 0) - coalesce(was, 0), 0))::DOUBLE AS network_effect_gbp,
        coalesce(sum(now), 0)::DOUBLE AS total_cost_gbp
    FROM pair WHERE month > (SELECT min(month) FROM lane) AND month <= (SELECT max(month) FROM lane) GROUP BY ALL"""

_BY_DIMENSION = f"FROM ({IN_SCOPE_MOVEMENTS}) UNPIVOT INCLUDE NULLS (dimension_value FOR dimension IN ({_DIMENSIONS}))"
MEASURES_BY_DIMENSION = f"""
    SELECT dimension, dimension_value, {_COST_MEASURES}, avg_utilisation_pct
    FROM ({build_measures_sql(_BY_DIMENSION, "dimension, dimension_value")})"""

_DASHBOARD_KEYS = "financial_period, mode, trip_type"
FINANCE_DASHBOARD = f"""
    SELECT ['financial_period,mode,trip_type', 'financial_period,mode', 'financial_period,trip_type',
        'financial_period', 'mode,trip_type', 'mode', 'trip_type', 'total'][left_out + 1] AS grain, {_DASHBOARD_KEYS}, {_COST_MEASURES}
    FROM ({build_measures_sql(IN_SCOPE_MOVEMENTS, f"grouping({_DASHBOARD_KEYS}) AS left_out, {_DASHBOARD_KEYS}", f"CUBE ({_DASHBOARD_KEYS})")}) WHERE loads > 0"""

FEED_HEADLINE_TOTALS = f"""
    SELECT coalesce(feed, 'ALL') AS feed, loads AS movements, total_cost_gbp, total_tonnes, cost_per_tonne,
        cost_per_load
    FROM ({build_measures_sql(MOVEMENTS, "feed", "ROLLUP (feed)")})"""

LAST_MONTH_COST_BY_FEED = f"""
    SELECT financial_period, feed, loads, total_cost_gbp FROM ({build_measures_sql(IN_SCOPE_MOVEMENTS, "financial_period, feed")})
    QUALIFY financial_period = max(financial_period) OVER ()"""


def _build_cost_per_tonne_sql(condition: str) -> str:
    return f"(sum(cost_gbp) FILTER ({condition}))::DOUBLE / nullif(sum(tonnes) FILTER ({condition}), 0)::DOUBLE"


EU_VS_RAIL_COST = f"""
    SELECT coalesce(month, 'ALL') AS financial_period, {_build_cost_per_tonne_sql("feed = 'road_eu'")} AS eu_cost_per_tonne,
        {_build_cost_per_tonne_sql("feed = 'rail'")} AS rail_cost_per_tonne,
        {_build_cost_per_tonne_sql("commodity = 'Coil'")} AS rail_coil_cost_per_tonne,
        eu_cost_per_tonne / nullif(rail_cost_per_tonne, 0) AS eu_to_rail,
        eu_cost_per_tonne / nullif(rail_coil_cost_per_tonne, 0) AS eu_to_rail_coil
    FROM (SELECT *, financial_period AS month FROM ({MOVEMENTS})) WHERE feed <> 'road_uk' GROUP BY ROLLUP (month)"""

CARRIER_CONCENTRATION = f"""
    SELECT feed, carrier, paid::DOUBLE AS spend_gbp, row_number() OVER dearest_first AS spend_rank,
        100 * (paid::DOUBLE / nullif(sum(paid) OVER (PARTITION BY feed), 0)::DOUBLE) AS share_pct,
        100 * ((sum(paid) OVER dearest_first)::DOUBLE / nullif(sum(paid) OVER (PARTITION BY feed), 0)::DOUBLE)
            AS cumulative_share_pct
    FROM (SELECT feed, carrier, coalesce(sum(cost_gbp), 0) AS paid FROM ({MOVEMENTS}) GROUP BY ALL)
    WINDOW dearest_first AS (PARTITION BY feed ORDER BY paid DESC, carrier NULLS FIRST)"""

CARRIER_CARDINALITY = f"""
    SELECT ['feed', 'mode', 'all'][grouping(feed, mode)] AS dimension, coalesce(feed, mode) AS dimension_value,
        count(DISTINCT carrier) AS carriers, count(DISTINCT lane) AS lanes, count(DISTINCT customer) AS customers
    FROM ({MOVEMENTS}) GROUP BY GROUPING SETS (feed, mode, ())"""

UK_ORDER_TONNAGE = f"""
    WITH leg AS (
        SELECT *, if(code <> '', 0, row_number() OVER ()) AS alone
        FROM ({build_lines_sql(raw_rows("road_uk"))}) WHERE own_day NOTNULL
    ), ordered AS (
        SELECT *, strftime(max(own_day) OVER (PARTITION BY code, alone), '%Y-%m') AS financial_period,
            row_number() OVER (PARTITION BY code, alone ORDER BY tonnes DESC) = 1 AS heaviest
        FROM leg
    )
    SELECT financial_period, count(*) FILTER (heaviest) AS order_count, count(*) AS legs,
        sum(tonnes)::DOUBLE AS leg_tonnes, (sum(tonnes) FILTER (heaviest))::DOUBLE AS order_tonnes,
        sum(cost_gbp)::DOUBLE AS total_cost_gbp, total_cost_gbp / nullif(leg_tonnes, 0) AS leg_cost_per_tonne,
        total_cost_gbp / nullif(order_tonnes, 0) AS order_cost_per_tonne
    FROM ordered GROUP BY financial_period"""

ANSWER_EVERYDAY_QUESTIONS = f"""
    WITH scoped AS MATERIALIZED ({IN_SCOPE_MOVEMENTS}), answer (question_no, label, amount) AS (
        SELECT 1, NULL, sum(cost_gbp) FROM scoped WHERE year(movement_date) = 2025
        UNION ALL SELECT 2, NULL, sum(cost_gbp) FROM scoped WHERE mode = 'Road'
        UNION ALL (
            SELECT 3, carrier, sum(cost_gbp) FROM scoped WHERE carrier <> ''
            GROUP BY carrier ORDER BY count(*) DESC, carrier LIMIT 1)
        UNION ALL (SELECT 4, lane, sum(cost_gbp) FROM scoped GROUP BY lane ORDER BY count(*) DESC, lane LIMIT 1)
        UNION ALL SELECT 5, financial_period, sum(cost_gbp) FROM scoped GROUP BY financial_period
        UNION ALL SELECT 6, rule_id, impact_score FROM ({ANOMALY_DIGEST})
    )
    SELECT question_no::BIGINT AS question_no,
        row_number() OVER (PARTITION BY question_no ORDER BY amount DESC NULLS LAST, label) AS answer_no,
        label, amount::DOUBLE AS amount_gbp
    FROM answer"""

LATE_BILLING_ACCRUAL = f"""
    WITH bill AS MATERIALIZED (
        SELECT feed, financial_period, coalesce(cost_gbp, 0) AS cost, max(ingested_at) OVER () AS as_of,
            date_trunc('month', movement_date) AS moved_in,
            greatest(date_diff('month', moved_in, date_trunc('month', ingested_at)), 0) AS lag,
            greatest(date_diff('month', moved_in, date_trunc('month', as_of)), 0) AS age_months
        FROM ({MOVEMENTS})
    ), step AS (
        SELECT feed, k, sum(cost) FILTER (lag <= k) AS before, sum(cost) FILTER (lag <= k + 1) AS grown,
            if(before > 0 AND grown > 0, grown::DOUBLE / before::DOUBLE, 1) AS factor
        FROM bill JOIN (SELECT DISTINCT feed, lag - 1 AS k FROM bill WHERE lag > 0) USING (feed)
        WHERE age_months > k GROUP BY feed, k
    ), billed AS (
        SELECT feed, financial_period, strftime(as_of, '%Y-%m') AS as_of_period, age_months,
            sum(cost)::DOUBLE AS billed_cost_gbp
        FROM bill GROUP BY ALL
    )
    SELECT billed.*, billed_cost_gbp * coalesce(product(factor ORDER BY k DESC), 1) AS expected_cost_gbp,
        expected_cost_gbp - billed_cost_gbp AS accrual_gbp
    FROM billed LEFT JOIN step ON step.feed = billed.feed AND k >= age_months
    GROUP BY billed.feed, financial_period, as_of_period, age_months, billed_cost_gbp"""
