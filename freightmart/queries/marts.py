"""Queries for the normalised feeds, the movements fact table and its monthly rollups."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from freightmart.feeds import RAIL, ROAD_EU, ROAD_UK
from freightmart.operators.capacity import with_capacity
from freightmart.operators.normalise import (
    get_feed_columns,
    build_feed_movements,
    with_provider,
)
from freightmart.plans import rebuild
from freightmart.plans.analysis import run_sql
from freightmart.plans.model import CostModel
from freightmart.queries.results import query
from freightmart.session import clone_session
from freightmart.sources.folder import TableFolder
from freightmart.sources.warehouse import Warehouse

LANE_REVIEW = """
    WITH moved AS (
        SELECT feed, lane, count(*) AS loads, sum(tonnes) AS total_tonnes, sum(cost_gbp) AS total_cost_gbp
        FROM movements WHERE include_flag AND movement_date BETWEEN :first_day AND :last_day GROUP BY feed, lane
    ), found AS (
        SELECT feed, lane, count(*) AS findings, sum(impact_score) AS total_impact
        FROM anomalies WHERE movement_date BETWEEN :first_day AND :last_day GROUP BY feed, lane
    )
    SELECT feed, lane, loads, total_tonnes, total_cost_gbp, coalesce(findings, 0) AS findings, total_impact
    FROM moved LEFT JOIN found USING (feed, lane)"""


@query
def rail_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one normalised rail movement per train with its total wagon capacity, including undated rows."""
    source = TableFolder(spark, data_dir)
    trains_df = with_provider(
        build_feed_movements(source.raw(RAIL), RAIL), [RAIL], source.read("dim_feed")
    )
    enriched_df = with_capacity(trains_df, [RAIL], source.read("dim_capacity"))
    return enriched_df.selectExpr(*get_feed_columns(RAIL), "capacity_tonnes").drop(
        "vehicles"
    )


@query
def uk_leg_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one normalised domestic road movement per leg with its reporting-scope flag, including undated rows."""
    return build_feed_movements(
        TableFolder(spark, data_dir).raw(ROAD_UK), ROAD_UK
    ).selectExpr(*get_feed_columns(ROAD_UK))


@query
def eu_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cross-border charge lines into shipments, dated by delivery, falling back to collection, then month."""
    return build_feed_movements(
        TableFolder(spark, data_dir).raw(ROAD_EU), ROAD_EU
    ).selectExpr(*get_feed_columns(ROAD_EU))


@query
def normalise_shipments(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write and return the dated movements of all feeds in a common schema."""
    source = TableFolder(spark, data_dir)
    warehouse = Warehouse.for_source(source, warehouse_dir)
    rebuild.normalise_stage(source, warehouse)
    return warehouse.read("shipments")


@query
def build_movements(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the fact table and its three monthly rollups, and return the fact table."""
    source = TableFolder(spark, data_dir)
    warehouse = Warehouse.for_source(source, warehouse_dir)
    rebuild.write_movements(source, warehouse)
    return warehouse.read("movements")


@query
def lane_monthly(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write and return the monthly loads, tonnes, cost and utilisation per lane."""
    return CostModel(spark, data_dir).store("lane_monthly", warehouse_dir)


@query
def carrier_monthly(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write and return the monthly loads, tonnes, cost and utilisation per carrier."""
    return CostModel(spark, data_dir).store("carrier_monthly", warehouse_dir)


@query
def kpi_monthly(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write and return the monthly KPIs per feed and trip type."""
    return CostModel(spark, data_dir).store("kpi_monthly", warehouse_dir)


@query
def rebuild_marts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild all nine marts in ``warehouse_dir`` (default: scratch space) and return row counts and cost per feed."""
    source = TableFolder(spark, data_dir)
    warehouse = Warehouse.for_source(source, warehouse_dir)
    rebuild.rebuild(source, warehouse)
    return rebuild.table_totals(warehouse)


@query
def publish_marts_for_sql(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    first_day: date = date(2025, 10, 15),
    last_day: date = date(2026, 1, 14),
) -> DataFrame:
    """Write all nine marts and run ``LANE_REVIEW`` on them in a separate session given only the warehouse path."""
    source = TableFolder(spark, data_dir)
    warehouse = Warehouse.for_source(source, warehouse_dir)
    rebuild.rebuild(source, warehouse)
    return run_sql(
        TableFolder(clone_session(spark), warehouse.root),
        LANE_REVIEW,
        first_day=first_day,
        last_day=last_day,
    )
