"""DuckDB reference SQL used to test the queries in ``raw_feeds``."""

from freightmart.queries.model_sql import (
    RAW_ROWS,
    ROW_KEY_COLUMNS,
    cells,
    build_division_sql,
    build_lines_sql,
    raw_rows,
)


def _build_lines_with_fields_sql(
    feed: str, value_expr: str = "text", **keys: str
) -> str:
    field_exprs = ", ".join(
        f"max({value_expr}) FILTER (field_key = '{key}') AS {name}"
        for name, key in keys.items()
    )
    return f"""
        SELECT {", ".join(keys)}, tonnes, cost_gbp, cancellation_gbp AS cancelled
        FROM (SELECT {ROW_KEY_COLUMNS}, tonnes, cost_gbp, cancellation_gbp FROM ({build_lines_sql(raw_rows(feed))}))
        LEFT JOIN (SELECT {ROW_KEY_COLUMNS}, {field_exprs} FROM ({cells(raw_rows(feed))}) GROUP BY {ROW_KEY_COLUMNS}) USING ({ROW_KEY_COLUMNS})"""


def _build_top_charges_sql(**keys: str) -> str:
    return f"""
        SELECT {", ".join(keys)}, count(*) AS charge_lines, round(sum(cost_gbp))::DOUBLE AS total_gbp
        FROM ({_build_lines_with_fields_sql("road_eu", **keys)}) GROUP BY ALL
        ORDER BY total_gbp DESC, {", ".join(f"{name} NULLS FIRST" for name in keys)} LIMIT 15"""


PAYLOAD_FIELD_PROFILE = f"""
    SELECT feed, field_key, count(*) AS rows_present, count(*) - count(text) AS null_values, count(number) AS numbers,
        sum(number)::DOUBLE AS number_sum, count(day) AS dates, min(day) AS first_date, max(day) AS last_date
    FROM ({cells(RAW_ROWS)}) GROUP BY ALL"""

COLUMN_DRIFT = f"""
    WITH has AS (SELECT DISTINCT feed, source_file, field_key FROM ({cells(RAW_ROWS)})),
    files AS (SELECT DISTINCT feed, source_file FROM ({RAW_ROWS})),
    should_have AS (
        FROM files JOIN (
            SELECT feed, field_key FROM has GROUP BY feed, field_key
            HAVING count(*) > (SELECT count(*) / 2 FROM files WHERE files.feed = has.feed)
        ) USING (feed)
    )
    SELECT *, 'ADDED' AS change FROM (FROM has EXCEPT FROM should_have)
    UNION ALL SELECT *, 'DROPPED' FROM (FROM should_have EXCEPT FROM has)"""

NAME_SPELLINGS = f"""
    SELECT kind, text AS spelling, clean AS clean_name, count(*) AS mentions,
        count(*) OVER (PARTITION BY kind, clean) AS variants
    FROM ({cells(RAW_ROWS)}) JOIN (VALUES
        ('rail', 'origin', 'place'), ('rail', 'destination', 'place'),
        ('road_uk', 'loading_city', 'place'), ('road_uk', 'delivery_city', 'place'),
        ('road_eu', 'collection_town', 'place'), ('road_eu', 'delivery_town', 'place'),
        ('road_uk', 'carrier_name', 'carrier'), ('road_eu', 'charter_haulier_name', 'carrier')
    ) AS named (feed, field_key, kind) USING (feed, field_key)
    WHERE text NOTNULL GROUP BY kind, text, clean"""

RAIL_COMMODITY_SPLIT = f"""
    SELECT commodity, count(*) AS movements, round(sum(tonnes))::DOUBLE AS total_tonnes
    FROM ({_build_lines_with_fields_sql("rail", "titled", commodity="commodity")}) GROUP BY ALL ORDER BY 3 DESC, 1 NULLS FIRST"""

RAIL_CANCELLATION_ROUTES = f"""
    SELECT route, count(*) AS movements, round(sum(cancelled), 2)::DOUBLE AS cancellation_gbp
    FROM ({_build_lines_with_fields_sql("rail", route="route")}) WHERE cancelled <> 0
    GROUP BY route ORDER BY abs(sum(cancelled)) DESC, route NULLS FIRST LIMIT 15"""

UK_TOP_CARRIERS = f"""
    SELECT carrier, count(*) AS legs, round(sum(cost_gbp))::DOUBLE AS spend_gbp
    FROM ({_build_lines_with_fields_sql("road_uk", carrier="carrier_name")}) GROUP BY ALL ORDER BY 2 DESC, 1 NULLS FIRST LIMIT 10"""

UK_SCOPE_SHARE = f"""
    SELECT mark AS small_coil_test, legs, {build_division_sql("100 * legs", "all_legs", 1)}::DOUBLE AS pct_of_legs
    FROM (
        SELECT mark, count(*) AS legs, (SELECT count(*) FROM raw_road_uk) AS all_legs
        FROM ({_build_lines_with_fields_sql("road_uk", mark="small_coil_test")}) GROUP BY mark
    ) ORDER BY 2 DESC, 1 NULLS FIRST"""

EU_CHARGE_TYPES = _build_top_charges_sql(charge_type="charge_type")

EU_TRADE_LANES = _build_top_charges_sql(
    from_country="collection_country_code", to_country="delivery_country_code"
)
