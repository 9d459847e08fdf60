"""DuckDB reference SQL used to test the queries in ``marts``."""

from freightmart.queries.audit_sql import build_dq_flags_sql
from freightmart.queries.leakage_sql import findings
from freightmart.queries.model_sql import (
    IN_SCOPE_MOVEMENTS,
    MOVEMENTS,
    cast_to_doubles,
    build_measures_sql,
    raw_rows,
    build_trips_sql,
)

_TRIP_COLUMNS = (
    "source_file, ingested_at, row_idx, movement_id, movement_date, origin, destination"
)


def build_lane_monthly_sql(movements_sql: str) -> str:
    group_keys = "financial_period, feed, mode, provider, trip_type, lane, origin, destination, is_international"
    return f"""
        SELECT {group_keys}, loads, total_tonnes, total_cost_gbp, cost_per_tonne, avg_cost_per_load, avg_utilisation_pct
        FROM ({build_measures_sql(f"FROM ({movements_sql}) WHERE include_flag", group_keys)})"""


def build_kpi_monthly_sql(movements_sql: str) -> str:
    group_keys = "financial_period, feed, mode, provider, trip_type"
    return f"""
        SELECT {group_keys}, loads, total_tonnes, total_cost_gbp, cost_per_tonne, cost_per_load, avg_utilisation_pct,
            loads_under_60pct_util
        FROM ({build_measures_sql(f"FROM ({movements_sql}) WHERE include_flag", group_keys)})"""


RAIL_MOVEMENTS = cast_to_doubles(
    f"""SELECT {_TRIP_COLUMNS}, commodity, equipment_type, carrier, tonnes, cost_gbp, freight_gbp, fuel_gbp, cancellation_gbp,
            capacity_tonnes
        FROM ({build_trips_sql(raw_rows("rail"))})""",
    "tonnes cost_gbp freight_gbp fuel_gbp cancellation_gbp capacity_tonnes",
)

UK_LEG_MOVEMENTS = cast_to_doubles(
    f"""SELECT {_TRIP_COLUMNS}, equipment_type, carrier, customer, region, tonnes, cost_gbp, freight_gbp, distance_miles,
            include_flag
        FROM ({build_trips_sql(raw_rows("road_uk"))})""",
    "tonnes cost_gbp freight_gbp distance_miles",
)

EU_SHIPMENTS_WITH_LINE_COUNTS = cast_to_doubles(
    f"""SELECT {_TRIP_COLUMNS}, origin_country, dest_country, equipment_type, carrier, customer, tonnes, cost_gbp, freight_gbp,
            fuel_gbp, distance_miles, charge_lines
        FROM ({build_trips_sql(raw_rows("road_eu"))})""",
    "tonnes cost_gbp freight_gbp fuel_gbp distance_miles",
)

EU_SHIPMENTS = f"SELECT * EXCLUDE (charge_lines) FROM ({EU_SHIPMENTS_WITH_LINE_COUNTS})"

BUILD_MOVEMENTS = cast_to_doubles(
    MOVEMENTS,
    "tonnes cost_gbp freight_gbp fuel_gbp cancellation_gbp distance_miles cost_per_tonne capacity_tonnes"
    " utilisation_pct",
)

NORMALISE_SHIPMENTS = f"""
    SELECT * EXCLUDE (has_tonnes, has_cost, has_capacity, utilisation_in_range) FROM ({BUILD_MOVEMENTS})"""

LANE_MONTHLY = build_lane_monthly_sql(MOVEMENTS)

_CARRIER_MONTHLY_KEYS = "financial_period, feed, mode, provider, carrier"
CARRIER_MONTHLY = f"""
    SELECT {_CARRIER_MONTHLY_KEYS}, loads, total_tonnes, total_cost_gbp, cost_per_tonne, avg_utilisation_pct
    FROM ({build_measures_sql(IN_SCOPE_MOVEMENTS, _CARRIER_MONTHLY_KEYS)})"""

KPI_MONTHLY = build_kpi_monthly_sql(MOVEMENTS)

REBUILD_MARTS = f"""
    WITH fact AS MATERIALIZED ({MOVEMENTS}), scoped AS (FROM fact WHERE include_flag)
    SELECT table_name, feed, count(*) AS row_count, sum(cost)::DOUBLE AS cost_gbp FROM (
        SELECT unnest(['shipments', 'movements']) AS table_name, feed, cost_gbp AS cost FROM fact
        UNION ALL SELECT 'lane_monthly', feed, sum(cost_gbp) FROM scoped
            GROUP BY feed, financial_period, origin, destination, is_international
        UNION ALL SELECT 'carrier_monthly', feed, sum(cost_gbp) FROM scoped GROUP BY feed, financial_period, carrier
        UNION ALL SELECT 'kpi_monthly', feed, sum(cost_gbp) FROM scoped GROUP BY feed, financial_period, trip_type
        UNION ALL SELECT 'anomalies', feed, cost_gbp FROM ({findings("FROM fact")})
        UNION ALL SELECT 'reconciliation', feed, sum(cost_gbp) FROM fact GROUP BY feed
        UNION ALL SELECT 'dq_flags', feed, cost_gbp FROM ({build_dq_flags_sql("FROM fact")})
        UNION ALL SELECT 'assumptions', feed, NULL FROM dim_capacity
        UNION ALL SELECT 'assumptions', feed_id, NULL FROM dim_feed
    ) GROUP BY ALL"""

PUBLISH_MARTS_FOR_SQL = f"""
    WITH fact AS MATERIALIZED ({MOVEMENTS}), entry AS (
        SELECT feed, lane, movement_date, tonnes, cost_gbp FROM fact WHERE include_flag
        UNION ALL BY NAME SELECT feed, lane, movement_date, rule_id, impact_score FROM ({findings("FROM fact")})
    )
    SELECT feed, lane, count(*) FILTER (rule_id ISNULL) AS loads, sum(tonnes)::DOUBLE AS total_tonnes,
        sum(cost_gbp)::DOUBLE AS total_cost_gbp, count(rule_id) AS findings, sum(impact_score)::DOUBLE AS total_impact
    FROM entry WHERE movement_date BETWEEN '2025-10-15' AND '2026-01-14' GROUP BY feed, lane"""
