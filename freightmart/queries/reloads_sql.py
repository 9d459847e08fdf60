"""DuckDB reference SQL used to test the queries in ``reloads``."""

from freightmart.queries.audit_sql import build_reconciliation_sql
from freightmart.queries.leakage_sql import findings
from freightmart.queries.marts_sql import build_lane_monthly_sql
from freightmart.queries.model_sql import (
    INGESTED_AT,
    MOVEMENTS,
    RAW_ROWS,
    ROW_KEY_COLUMNS,
    cast_to_doubles,
    cells,
    build_measures_sql,
    build_lines_sql,
    movements,
    raw_rows,
)

NEWEST_LOADS = f"""
    SELECT feed, source_file, {INGESTED_AT}, row_idx, payload_json
    FROM raw_reloads WHERE feed IN ('rail', 'road_uk', 'road_eu')
    QUALIFY rank() OVER (PARTITION BY feed, source_file ORDER BY raw_reloads.ingested_at DESC) = 1"""

REPLACE_RAW_BY_FILE = f"""
    SELECT * FROM ({RAW_ROWS}) ANTI JOIN raw_reloads USING (feed, source_file) UNION ALL {NEWEST_LOADS}"""

RELOADED_MOVEMENTS = movements(REPLACE_RAW_BY_FILE)

_AFTER_RAIL_RESET = f"{raw_rows('road_uk', 'road_eu')} UNION ALL FROM ({NEWEST_LOADS}) WHERE feed = 'rail'"
RESET_FEED_AND_RELOAD = cast_to_doubles(
    f"SELECT * EXCLUDE (gap, source_tonnes, computed_tonnes) FROM ({build_reconciliation_sql(_AFTER_RAIL_RESET)})",
    "source_cost_gbp computed_cost_gbp cost_delta",
)

REFRESH_CHANGED_FILES = build_lane_monthly_sql(RELOADED_MOVEMENTS)

RELOAD_RESTATEMENT = f"""
    SELECT feed, financial_period, coalesce(was.loads, 0) AS old_loads, coalesce(now.loads, 0) AS new_loads,
        coalesce(was.total_cost_gbp, 0) AS old_cost_gbp, coalesce(now.total_cost_gbp, 0) AS new_cost_gbp,
        (coalesce(now.spend, 0) - coalesce(was.spend, 0))::DOUBLE AS cost_change_gbp
    FROM ({build_measures_sql(MOVEMENTS, "feed, financial_period")}) AS was
    FULL JOIN ({build_measures_sql(RELOADED_MOVEMENTS, "feed, financial_period")}) AS now USING (feed, financial_period)"""


def _build_ranked_duplicates_sql(raw_sql: str) -> str:
    content_sql = f"""
        SELECT {ROW_KEY_COLUMNS}, list([field_key, text] ORDER BY field_key) AS filled
        FROM ({cells(raw_sql)}) WHERE text NOTNULL GROUP BY ALL"""
    return f"""
        SELECT {ROW_KEY_COLUMNS}, cost_gbp, payload_json, coalesce(filled, []) AS content,
            row_number() OVER (PARTITION BY feed, source_file, content ORDER BY ingested_at, row_idx) AS place
        FROM ({build_lines_sql(raw_sql)}) LEFT JOIN ({content_sql}) USING ({ROW_KEY_COLUMNS})"""


RELOAD_ROW_CHANGES = f"""
    WITH was AS ({_build_ranked_duplicates_sql(f"FROM ({RAW_ROWS}) SEMI JOIN raw_reloads USING (feed, source_file)")}),
        now AS ({_build_ranked_duplicates_sql(NEWEST_LOADS)})
    SELECT feed, source_file, 'WITHDRAWN' AS change_type, ingested_at, row_idx, -cost_gbp::DOUBLE AS cost_change_gbp,
        payload_json
    FROM was ANTI JOIN now USING (feed, source_file, content, place)
    UNION ALL SELECT feed, source_file, 'ADDED', ingested_at, row_idx, cost_gbp::DOUBLE, payload_json
    FROM now ANTI JOIN was USING (feed, source_file, content, place)"""

TRACK_LEAKAGE_CHANGES = f"""
    SELECT rule_id, {ROW_KEY_COLUMNS},
        CASE WHEN was.lane ISNULL THEN 'OPENED' WHEN now.lane ISNULL THEN 'CLEARED' ELSE 'RESCORED' END AS change_type,
        coalesce(now.lane, was.lane) AS lane, reloaded IS TRUE AS file_reloaded,
        was.baseline::DOUBLE AS old_baseline, now.baseline::DOUBLE AS new_baseline,
        was.impact_score::DOUBLE AS old_impact_score, now.impact_score::DOUBLE AS new_impact_score
    FROM ({findings(MOVEMENTS)}) AS was FULL JOIN ({findings(RELOADED_MOVEMENTS)}) AS now USING (rule_id, {ROW_KEY_COLUMNS})
    LEFT JOIN (SELECT DISTINCT feed, source_file, true AS reloaded FROM raw_reloads) USING (feed, source_file)
    WHERE was.impact_score IS DISTINCT FROM now.impact_score"""
