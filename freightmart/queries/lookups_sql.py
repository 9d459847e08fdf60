"""DuckDB reference SQL used to test the queries in ``lookups``."""

from freightmart.queries.marts_sql import build_kpi_monthly_sql
from freightmart.queries.model_sql import (
    ROAD_MOVEMENTS,
    IN_SCOPE_MOVEMENTS,
    MOVEMENTS,
    RAW_ROWS,
    cast_to_doubles,
    build_measures_sql,
    movements,
    raw_rows,
)

_CAPACITIES = cast_to_doubles("FROM dim_capacity", "capacity_tonnes")

SEED_FEED_REGISTRY = "SELECT * FROM dim_feed ORDER BY mode NULLS FIRST, feed_id"

SEED_CAPACITY_ASSUMPTIONS = f"{_CAPACITIES} ORDER BY 1, 3 DESC, 2"

ASSUMPTIONS_REGISTER = f"""
    SELECT 'capacity' AS assumption_type, *, 'Editable in dim_capacity; replace with the fleet spec' AS note
    FROM ({_CAPACITIES})
    UNION ALL SELECT 'provider', feed_id, mode, NULL, provider, provider_note FROM dim_feed
    ORDER BY 1, 2, 3"""

PROVIDERS_BY_MODE = """
    SELECT mode, count(*) AS feeds, listagg(provider, ', ' ORDER BY provider) AS providers
    FROM dim_feed GROUP BY ALL ORDER BY 1 NULLS FIRST"""

CAPACITY_RANGE_BY_FEED = f"""
    SELECT feed, len(sizes) AS equipment_types, list_min(sizes) AS min_capacity_t, list_max(sizes) AS max_capacity_t
    FROM (
        SELECT feed, list(capacity_tonnes) AS sizes FROM ({_CAPACITIES}) WHERE equipment_key <> '__DEFAULT__' GROUP BY 1
    ) ORDER BY 1"""

ASSUMPTION_INFLUENCE = f"""
    SELECT feed, equipment_key, capacity_tonnes, coalesce(loads, 0) AS loads_using_assumption
    FROM ({_CAPACITIES}) NATURAL LEFT JOIN (
        SELECT feed, equipment_type AS equipment_key, count(*) AS loads FROM ({MOVEMENTS}) GROUP BY ALL
    ) ORDER BY 4 DESC, 1, 2 LIMIT 15"""

CAPACITY_FALLBACKS = f"""
    SELECT feed, equipment_type, loads, total_cost_gbp, (
        SELECT capacity_tonnes::DOUBLE FROM dim_capacity WHERE feed = used.feed AND equipment_key = '__DEFAULT__'
    ) AS default_capacity_tonnes, loads_over_100pct
    FROM ({build_measures_sql(ROAD_MOVEMENTS, "feed, equipment_type")}) AS used
    WHERE NOT EXISTS (
        FROM dim_capacity WHERE feed = used.feed AND equipment_key = used.equipment_type AND capacity_tonnes NOTNULL
    )"""

_FLEET_SPEC_CAPACITIES = r"""
    SELECT * FROM (
        SELECT feed, equipment_key, capacity_tonnes, NULL AS edit_id FROM dim_capacity
        UNION ALL
        SELECT feed, upper(regexp_replace(equipment_type, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')) AS typed,
            capacity_tonnes, edit_id
        FROM fleet_spec WHERE feed IN (SELECT feed_id FROM dim_feed) AND typed <> '' AND capacity_tonnes > 0
    ) QUALIFY row_number() OVER (PARTITION BY feed, equipment_key ORDER BY edit_id DESC NULLS LAST) = 1"""
_FLEET_SPEC_MOVEMENTS = f"FROM ({movements(RAW_ROWS, capacities=_FLEET_SPEC_CAPACITIES)}) WHERE include_flag"

APPLY_FLEET_SPEC = f"""
    SELECT was.feed, was.equipment_type, was.loads,
        was.avg_utilisation_pct AS old_avg_utilisation_pct, now.avg_utilisation_pct AS new_avg_utilisation_pct,
        was.loads_over_100pct AS old_loads_over_100pct, now.loads_over_100pct AS new_loads_over_100pct
    FROM ({build_measures_sql(IN_SCOPE_MOVEMENTS, "feed, equipment_type")}) AS was
    JOIN ({build_measures_sql(_FLEET_SPEC_MOVEMENTS, "feed, equipment_type")}) AS now
        ON was.feed = now.feed AND was.equipment_type IS NOT DISTINCT FROM now.equipment_type"""

ONBOARD_SEA_FEED = build_kpi_monthly_sql(
    movements(
        raw_rows("rail", "road_uk", "road_eu", "sea"),
        registry="FROM dim_feed WHERE feed_id <> 'sea' UNION ALL SELECT 'sea', 'Sea', 'Sea Desk', NULL",
    )
)
