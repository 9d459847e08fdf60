"""DuckDB reference SQL for testing the ``streams`` queries: the expected output once all input is processed."""

from freightmart.queries.leakage_sql import UNSTAMPED_ANOMALIES, findings, lane_medians
from freightmart.queries.marts_sql import (
    EU_SHIPMENTS_WITH_LINE_COUNTS,
    build_kpi_monthly_sql,
)
from freightmart.queries.model_sql import (
    LINES,
    MOVEMENTS,
    ROW_KEY_COLUMNS,
    cast_to_doubles,
    movements,
)
from freightmart.queries.reloads_sql import NEWEST_LOADS, RELOADED_MOVEMENTS

STREAM_RELOADS_TO_KPI = build_kpi_monthly_sql(RELOADED_MOVEMENTS)

STREAM_EU_SHIPMENTS = EU_SHIPMENTS_WITH_LINE_COUNTS

STREAM_LEAKAGE_ALERTS = f"""
    SELECT rule_id, {ROW_KEY_COLUMNS}, movement_date, lane, carrier, tonnes, cost_gbp, utilisation_pct, impact_score
    FROM ({UNSTAMPED_ANOMALIES}) WHERE feed <> 'road_eu' AND rule_id NOT LIKE 'R1%'"""

STREAM_CONTROL_TOTALS = f"""
    SELECT feed, ingested_at::DATE AS ingest_date, count(*) AS raw_rows, sum(cost_gbp)::DOUBLE AS source_cost_gbp,
        (sum(tonnes) FILTER (feed <> 'road_eu'))::DOUBLE AS source_tonnes, max(ingested_at) AS last_ingested_at
    FROM ({LINES}) GROUP BY ALL"""

STREAM_LANE_SPIKES = cast_to_doubles(
    f"""SELECT {ROW_KEY_COLUMNS}, movement_date, lane, carrier, tonnes, cost_gbp, cost_per_tonne, baseline, loads AS baseline_loads,
            deviation, impact_score
        FROM ({findings(movements(NEWEST_LOADS), MOVEMENTS)}) JOIN ({lane_medians(MOVEMENTS)}) USING (lane)
        WHERE rule_id = 'R1_COST_PER_TONNE_SPIKE'""",
    "tonnes cost_gbp cost_per_tonne baseline deviation impact_score",
)
