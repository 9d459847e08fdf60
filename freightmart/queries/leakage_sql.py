"""DuckDB reference SQL used by the tests to verify the ``leakage`` queries."""

from freightmart.queries.model_sql import (
    IN_SCOPE_MOVEMENTS,
    LINES,
    MOVEMENTS,
    ROW_KEY_COLUMNS,
    cast_to_doubles,
    build_division_sql,
)


def lane_medians(movements_sql: str) -> str:
    return f"""
        SELECT lane, count(*) AS loads, list(cost_per_tonne ORDER BY cost_per_tonne)[(loads + 1) // 2] AS median_cpt
        FROM ({movements_sql}) WHERE include_flag AND has_tonnes AND has_cost GROUP BY lane"""


# Each rule is a tuple of (id, label, condition, metric, baseline).
_RULES = (
    (
        "R1_COST_PER_TONNE_SPIKE",
        "Cost per tonne ≥ 50% above lane median",
        "tonnes > 0 AND cost_gbp > 0 AND median_cpt > 0 AND cost_per_tonne >= 1.5 * median_cpt::DECIMAL(28, 9)",
        "cost_per_tonne",
        "median_cpt",
    ),
    (
        "R2_COST_NO_TONNAGE",
        "Cost charged against zero / null tonnage",
        "cost_gbp > 0 AND tonnes <= 0",
        "NULL",
        "NULL",
    ),
    (
        "R3_CREDIT_OR_CANCELLATION",
        "Negative / credit cost (cancellation or rebate)",
        "cost_gbp < 0 OR cancellation_gbp < 0",
        "NULL",
        "NULL",
    ),
    (
        "R4_UNDER_UTILISED",
        "Load below 40% capacity utilisation",
        "cost_gbp > 0 AND utilisation_pct >= 0 AND utilisation_pct < 40",
        "utilisation_pct",
        "40",
    ),
    (
        "R5_UTILISATION_OVER_100",
        "Utilisation > 100% — capacity assumption or data error",
        "utilisation_pct > 100",
        "utilisation_pct",
        "100",
    ),
)


def findings(movements_sql: str, history_sql: str = "FROM movement") -> str:
    """Build SQL for anomaly findings, using lane medians from ``history_sql`` (by default, the same movements)."""
    rule_matches_sql = " UNION ALL ".join(
        f"""SELECT *, '{rule_id}' AS rule_id, '{label}' AS rule_label, ({metric})::DECIMAL(28, 9) AS tested,
            ({baseline})::DECIMAL(28, 9) AS baseline FROM judged WHERE {condition}"""
        for rule_id, label, condition, metric, baseline in _RULES
    )
    return f"""
        WITH movement AS MATERIALIZED ({movements_sql}), judged AS MATERIALIZED (
            FROM movement LEFT JOIN ({lane_medians(history_sql)}) USING (lane) WHERE include_flag
        ), measured AS ({rule_matches_sql})
        SELECT rule_id, rule_label,
            feed, mode, provider, movement_id, source_file, ingested_at, row_idx, movement_date, financial_period,
            trip_type, lane, origin, destination, commodity, equipment_type, carrier, customer, tonnes, cost_gbp,
            cost_per_tonne, capacity_tonnes, utilisation_pct, baseline,
            {build_division_sql("tested - baseline", "baseline", 9)} AS deviation,
            coalesce(round(abs(cost_gbp)::DECIMAL(19, 9) * coalesce(abs(deviation) + 1, 1)::DECIMAL(28, 9), 2), 0)
                AS impact_score
        FROM measured"""


_FINDINGS = findings(MOVEMENTS)

# Excludes computed_at, which changes on every run.
UNSTAMPED_ANOMALIES = cast_to_doubles(
    _FINDINGS,
    "tonnes cost_gbp cost_per_tonne capacity_tonnes utilisation_pct baseline deviation impact_score",
)

ANOMALY_DIGEST = f"""
    SELECT rule_id, feed, carrier, lane, round(cost_gbp, 2)::DOUBLE AS cost_gbp,
        utilisation_pct::DOUBLE AS utilisation_pct, round(impact_score)::DOUBLE AS impact_score
    FROM ({_FINDINGS}) ORDER BY 7 DESC, rule_id, {ROW_KEY_COLUMNS} LIMIT 10"""

ANOMALY_EXPOSURE = f"""
    SELECT rule_id, rule_label, count(*) AS anomalies, round(sum(abs(cost_gbp)))::DOUBLE AS exposure_gbp
    FROM ({_FINDINGS}) GROUP BY ALL ORDER BY 4 DESC, 1"""

LEAKAGE_BY_CARRIER = f"""
    SELECT feed, carrier, count(*) FILTER (is_first) AS flagged_loads, count(*) AS findings,
        coalesce(sum(abs(cost_gbp)) FILTER (is_first), 0)::DOUBLE AS exposure_gbp,
        sum(if(rule_id LIKE 'R1%', cost_gbp - round(tonnes * baseline, 9), 0))::DOUBLE AS overcharge_gbp
    FROM (SELECT *, row_number() OVER (PARTITION BY {ROW_KEY_COLUMNS}) = 1 AS is_first FROM ({_FINDINGS})) GROUP BY ALL"""

ANOMALY_SOURCE_ROWS = f"""
    SELECT rule_id, line.feed, line.source_file, line.ingested_at, line.row_idx, movement_id,
        finding.row_idx AS movement_row_idx, impact_score::DOUBLE AS impact_score,
        line.cost_gbp::DOUBLE AS line_cost_gbp, payload_json
    FROM ({_FINDINGS}) AS finding JOIN ({LINES}) AS line USING (movement_id)
    WHERE line.feed = 'road_eu' OR line.ingested_at = finding.ingested_at"""

LANE_MEDIAN_COST = cast_to_doubles(lane_medians(MOVEMENTS), "median_cpt")

FUEL_SURCHARGE_AUDIT = f"""
    WITH bill AS (
        SELECT feed, financial_period, carrier, count(*) AS loads, sum(freight_gbp) AS freight, sum(fuel_gbp) AS fuel
        {IN_SCOPE_MOVEMENTS} AND freight_gbp > 0 AND fuel_gbp > 0 GROUP BY ALL
    )
    SELECT feed, financial_period, carrier, loads, freight::DOUBLE AS freight_gbp, fuel::DOUBLE AS fuel_gbp,
        100 * fuel_gbp / freight_gbp AS fuel_share_pct,
        100 * (sum(fuel) OVER own_feed)::DOUBLE / (sum(freight) OVER own_feed)::DOUBLE AS usual_share_pct,
        freight_gbp * usual_share_pct / 100 AS usual_fuel_gbp,
        abs(fuel_gbp - usual_fuel_gbp) > 0.25 * usual_fuel_gbp AS is_out_of_line
    FROM bill WINDOW own_feed AS (PARTITION BY feed)"""
