"""DuckDB reference SQL for testing the ``savings`` queries."""

from freightmart.queries.model_sql import ROAD_MOVEMENTS

CARRIER_RATE_CARDS = f"""
    WITH bill AS (
        SELECT feed, carrier, cost_gbp::DOUBLE AS cost, distance_miles::DOUBLE AS miles
        {ROAD_MOVEMENTS} AND include_flag AND carrier NOTNULL AND has_cost AND distance_miles > 0
    ), card AS (
        SELECT feed, carrier, count(*) AS loads, regr_intercept(cost, miles) AS fixed_charge_gbp,
            regr_slope(cost, miles) AS rate_per_mile_gbp
        FROM bill GROUP BY ALL HAVING loads >= 30 AND count(DISTINCT miles) > 1
    )
    SELECT card.*, sqrt(mean((cost - fixed_charge_gbp - rate_per_mile_gbp * miles) ** 2)) AS rmse_gbp
    FROM card JOIN bill USING (feed, carrier) GROUP BY ALL"""

CARRIER_SWITCH_SAVINGS = f"""
    WITH regular AS (
        SELECT feed, lane, carrier, count(*) AS loads, sum(cost_gbp)::DOUBLE AS total_cost_gbp,
            list(cost_per_tonne ORDER BY cost_per_tonne)[(loads + 1) // 2] AS price
        {ROAD_MOVEMENTS} AND include_flag AND tonnes > 0 AND cost_gbp > 0
            AND origin NOT IN ('', '?') AND destination NOT IN ('', '?') AND carrier NOT IN ('', '?')
        GROUP BY feed, lane, carrier HAVING loads >= 3
    )
    SELECT * EXCLUDE (price), price::DOUBLE AS median_cpt, first(carrier) OVER cheapest AS best_carrier,
        (first(price) OVER cheapest)::DOUBLE AS best_cpt,
        if(price = 0, 0, total_cost_gbp * (price - first(price) OVER cheapest) / price) AS saving_gbp
    FROM regular WINDOW cheapest AS (PARTITION BY feed, lane ORDER BY price, carrier)
    QUALIFY count(*) OVER (PARTITION BY feed, lane) > 1"""
