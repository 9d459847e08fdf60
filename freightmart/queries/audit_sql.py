"""DuckDB reference SQL used by the tests to verify the ``audit`` queries."""

from freightmart.queries.model_sql import (
    LINES,
    MOVEMENTS,
    RAW_ROWS,
    ROW_KEY_COLUMNS,
    cast_to_doubles,
    cells,
    build_division_sql,
    build_measures_sql,
    build_lines_sql,
    movements,
    raw_rows,
)


def build_reconciliation_sql(raw_sql: str) -> str:
    """Build SQL for the exact raw row totals and movement totals of each feed that has movements."""
    return f"""
        SELECT feed, files, raw_rows, loads AS movements, billed AS source_cost_gbp, spend AS computed_cost_gbp,
            spend - billed AS gap, round(gap, 2) AS cost_delta, source_tonnes, weight AS computed_tonnes
        FROM ({build_measures_sql(movements(raw_sql), "feed")}) JOIN (
            SELECT feed, count(DISTINCT source_file) AS files, count(*) AS raw_rows, sum(cost_gbp) AS billed,
                sum(tonnes) FILTER (feed <> 'road_eu') AS source_tonnes
            FROM ({build_lines_sql(raw_sql)}) GROUP BY feed
        ) USING (feed)"""


def build_dq_flags_sql(movements_sql: str) -> str:
    return f"""
        SELECT feed, mode, provider, movement_id, source_file, ingested_at, row_idx, movement_date, lane, tonnes,
            cost_gbp, utilisation_pct, coalesce(
                if(tonnes <= 0, if(has_cost, 'MISSING_TONNAGE', 'NO_COST_NO_TONNAGE'), NULL),
                if(has_cost, NULL, 'MISSING_COST'),
                if(capacity_tonnes <= 0, 'NO_CAPACITY_LOOKUP', NULL),
                if(utilisation_pct > 100, 'UTILISATION_OVER_100', NULL)
            ) AS flag_reason
        FROM ({movements_sql}) WHERE flag_reason NOTNULL"""


_RECONCILIATION_TOTALS = build_reconciliation_sql(RAW_ROWS)

# Excludes computed_at, which changes on every run.
UNSTAMPED_RECONCILIATION = cast_to_doubles(
    f"""SELECT feed, raw_rows, movements, source_cost_gbp, computed_cost_gbp, cost_delta,
            gap::DOUBLE / nullif(source_cost_gbp, 0)::DOUBLE AS cost_delta_pct, source_tonnes, computed_tonnes
        FROM ({_RECONCILIATION_TOTALS})""",
    "source_cost_gbp computed_cost_gbp cost_delta source_tonnes computed_tonnes",
)

RECONCILIATION_PROOF = f"""
    SELECT feed, raw_rows, movements, round(COLUMNS('_cost_gbp'))::DOUBLE, cost_delta::DOUBLE AS cost_delta,
        {build_division_sql("100 * gap", "tied.source_cost_gbp", 3)}::DOUBLE AS cost_delta_pct
    FROM ({_RECONCILIATION_TOTALS}) AS tied ORDER BY feed"""

RECONCILED_TOTAL = f"""
    SELECT round(sum(cost_gbp))::DOUBLE AS total_cost_gbp, nullif(count(*), 0) AS total_movements FROM ({MOVEMENTS})"""

FEED_COMPLETENESS = f"""
    SELECT feed, count(*) AS shipments, count(*) FILTER (tonnes <= 0) AS missing_tonnage,
        shipments - count(*) FILTER (cost_gbp > 0) AS missing_or_zero_cost
    FROM ({MOVEMENTS}) GROUP BY 1 ORDER BY 1"""

DQ_FLAGS = cast_to_doubles(
    build_dq_flags_sql(MOVEMENTS), "tonnes cost_gbp utilisation_pct"
)

DQ_BY_REASON = f"SELECT flag_reason, count(*) AS flagged_rows FROM ({DQ_FLAGS}) GROUP BY ALL ORDER BY 2 DESC, 1"

DQ_BY_FEED_REASON = f"""
    SELECT feed, flag_reason, count(*) AS flagged_rows FROM ({DQ_FLAGS}) GROUP BY ALL ORDER BY 1, 3 DESC, 2"""

QUARANTINE_UNDATED_ROWS = f"""
    SELECT {ROW_KEY_COLUMNS}, if(concat(date_text, collection_text, month_text) = '', 'NO_DATE', 'BAD_DATE') AS reason,
        cost_gbp::DOUBLE AS cost_gbp, payload_json
    FROM ({LINES}) ANTI JOIN ({MOVEMENTS}) USING (movement_id)"""

QUARANTINE_WRONG_COLUMN_FILES = f"""
    WITH files AS (
        SELECT feed, source_file, count(*) AS raw_rows, CASE feed
            WHEN 'rail' THEN ['date_delivered', 'tonnage_tops', 'total_excl_cancellation']
            WHEN 'road_uk' THEN ['delivery_date_start', 'order_weight_t', 'purchase_cost']
            ELSE ['actual_del_date_time', 'charge_type', 'revenue_amount_gbp'] END AS required
        FROM ({RAW_ROWS}) GROUP BY feed, source_file
    ), lacking AS (
        SELECT feed, source_file, string_agg(field_key, ',' ORDER BY field_key) AS missing_keys
        FROM (SELECT *, unnest(required) AS field_key FROM files)
            ANTI JOIN ({cells(RAW_ROWS)}) USING (feed, source_file, field_key)
        GROUP BY ALL
    )
    SELECT feed, source_file, raw_rows, missing_keys, if(missing_keys ISNULL, 'ACCEPTED', 'QUARANTINED') AS status
    FROM files LEFT JOIN lacking USING (feed, source_file)"""

FILE_GAP_ALERTS = f"""
    SELECT feed, source_file, raw_rows, coalesce(loads, 0) AS movements, raw_rows - movements AS row_gap,
        coalesce(dropped, 0) AS dropped_rows, source_cost_gbp, total_cost_gbp AS computed_cost_gbp,
        dropped_rows > 0.01 * raw_rows AS alert
    FROM (
        SELECT feed, source_file, count(*) AS raw_rows, sum(cost_gbp)::DOUBLE AS source_cost_gbp
        FROM ({LINES}) GROUP BY ALL
    )
    LEFT JOIN ({build_measures_sql(MOVEMENTS, "feed, source_file")}) USING (feed, source_file)
    LEFT JOIN (
        SELECT feed, source_file, count(*) AS dropped FROM ({QUARANTINE_UNDATED_ROWS}) GROUP BY ALL
    ) USING (feed, source_file)"""

RAIL_COMPONENT_CHECK = f"""
    SELECT source_file, ingested_at, row_idx, (total - parts)::DOUBLE AS components_gap,
        (total - cancelled - cost)::DOUBLE AS cancellation_gap
    FROM (
        SELECT {ROW_KEY_COLUMNS}, sum(number) FILTER (field_key = 'total') AS total,
            sum(number) FILTER (field_key = 'total_excl_cancellation') AS cost,
            coalesce(sum(number) FILTER (field_key = 'cancellation_revenue'), 0) AS cancelled,
            cancelled + coalesce(sum(number) FILTER (
                field_key IN ('haulage_revenue', 'handling_revenue', 'other_revenue', 'fuel_surcharge')), 0) AS parts
        FROM ({cells(raw_rows("rail"))}) GROUP BY {ROW_KEY_COLUMNS}
    ) WHERE total <> parts OR total - cancelled <> cost"""

EU_SHIPMENT_CONFLICTS = f"""
    WITH line AS (
        SELECT movement_id, source_file, origin, origin_country, dest_country, equipment_type, carrier, customer,
            first(ingested_at) OVER shipment AS first_at, first(row_idx) OVER shipment AS first_idx
        FROM ({build_lines_sql(raw_rows("road_eu"))})
        WINDOW shipment AS (PARTITION BY movement_id ORDER BY ingested_at, row_idx)
    )
    SELECT source_file, first_at AS ingested_at, first_idx AS row_idx, attribute,
        count(DISTINCT value) AS distinct_values, min(value) AS kept_value, max(value) AS greatest_value
    FROM line UNPIVOT (value FOR attribute IN (origin, origin_country, dest_country, equipment_type, carrier, customer))
    GROUP BY ALL HAVING distinct_values > 1"""

DOUBLE_COUNTED_ROWS = f"""
    SELECT {ROW_KEY_COLUMNS}, cost_gbp::DOUBLE AS cost_gbp, first(source_file) OVER copies AS original_file,
        first(row_idx) OVER copies AS original_row_idx,
        if(original_file = source_file, if(original_row_idx = row_idx, 'LOADED_TWICE', 'REPEATED_IN_FILE'),
            'OTHER_FILE') AS kind
    FROM ({LINES}) AS line WHERE line.cost_gbp NOTNULL
    WINDOW copies AS (PARTITION BY feed, payload_json ORDER BY ingested_at, source_file, row_idx)
    QUALIFY row_number() OVER copies > 1"""
