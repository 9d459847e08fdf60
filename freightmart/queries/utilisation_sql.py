"""DuckDB reference SQL for testing the ``utilisation`` queries."""

from freightmart.queries.marts_sql import CARRIER_MONTHLY
from freightmart.queries.model_sql import (
    IN_SCOPE_MOVEMENTS,
    build_division_sql,
    build_measures_sql,
)

UTILISATION_BANDS = f"""
    SELECT feed, loads_under_40pct, loads_under_60pct_util - loads_under_40pct AS loads_40_to_60pct,
        loads_up_to_100pct - loads_under_60pct_util AS loads_60_to_100pct,
        {build_division_sql("points", "measured_loads", 1)}::DOUBLE AS avg_utilisation_pct
    FROM ({build_measures_sql(IN_SCOPE_MOVEMENTS, "feed")}) ORDER BY feed"""

EMPTIEST_CARRIERS = f"""
    SELECT * FROM (
        SELECT carrier, sum(loads)::BIGINT AS loads,
            round(mean(avg_utilisation_pct)::DECIMAL(18, 10), 1)::DOUBLE AS avg_utilisation_pct
        FROM ({CARRIER_MONTHLY}) GROUP BY ALL
    ) WHERE loads >= 50 ORDER BY 3 NULLS FIRST, 1 NULLS FIRST LIMIT 10"""

MONTHLY_UNDER_UTILISED = f"""
    SELECT financial_period, feed, loads, loads_under_60pct_util AS loads_under_60pct
    FROM ({build_measures_sql(IN_SCOPE_MOVEMENTS, "financial_period, feed")}) ORDER BY 1, 2"""

UTILISATION_BY_EQUIPMENT = f"""
    SELECT equipment_type, loads, measured_loads, avg_utilisation_pct FROM ({build_measures_sql(IN_SCOPE_MOVEMENTS, "equipment_type")})"""

UNDER_UTILISED_LANES = f"""
    SELECT feed, lane, count(*) AS loads, sum(cost_gbp)::DOUBLE AS total_cost_gbp,
        sum(utilisation_pct)::DOUBLE / loads AS avg_utilisation_pct,
        sum(cost_gbp * (100 - utilisation_pct) * 0.01)::DOUBLE AS empty_space_cost_gbp
    {IN_SCOPE_MOVEMENTS} AND cost_gbp > 0 AND utilisation_pct >= 0 AND utilisation_pct < 60 GROUP BY feed, lane"""

UNDER_UTILISATION_SHARE = f"""
    SELECT coalesce(feed, 'ALL') AS feed, measured_loads, avg_utilisation_pct,
        100 * loads_under_60pct_util / nullif(loads, 0) AS pct_under_60,
        100 * loads_under_40pct / nullif(loads, 0) AS pct_under_40
    FROM ({build_measures_sql(f"{IN_SCOPE_MOVEMENTS} AND utilisation_in_range", "feed", "ROLLUP (feed)")})"""

SUPPLY_CHAIN_DASHBOARD = f"""
    SELECT ['financial_period,feed,equipment_type', 'financial_period,feed', 'financial_period,equipment_type',
            'financial_period', 'feed,equipment_type', 'feed', 'equipment_type', 'total'
        ][grouping(financial_period, feed, equipment_type) + 1] AS grain, financial_period, feed, equipment_type,
        count(*) AS loads, mean(utilisation_pct) FILTER (utilisation_in_range) AS avg_utilisation_pct,
        count(*) FILTER (utilisation_pct < 60) AS loads_under_60pct_util,
        count(*) FILTER (utilisation_pct > 100) AS loads_over_100pct,
        (sum(cost_gbp * (100 - utilisation_pct) * 0.01) FILTER (utilisation_in_range))::DOUBLE AS empty_space_cost_gbp
    {IN_SCOPE_MOVEMENTS} GROUP BY CUBE (financial_period, feed, equipment_type) HAVING loads > 0"""
