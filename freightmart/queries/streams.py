"""Queries that run a streaming job until all available input is processed, then return its output table.

Rerunning a job with the same ``warehouse_dir`` resumes it where it stopped.
"""

from pyspark.sql import DataFrame, SparkSession

from freightmart.feeds import ROAD_EU
from freightmart.operators.normalise import get_feed_columns
from freightmart.plans.lookups import working_copy
from freightmart.plans.rebuild import write_movements
from freightmart.plans.refresh import bring_up_to_date
from freightmart.queries.results import query
from freightmart.sources.folder import TableFolder
from freightmart.sources.warehouse import Warehouse
from freightmart.streaming import drops, monitors, reloads, shipments, spikes
from freightmart.streaming.running import has_started


@query
def stream_file_drops(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest each workbook as its event arrives, refresh the marts and return a summary per ingested file."""
    source = TableFolder(spark, data_dir)
    warehouse = Warehouse.for_source(source, warehouse_dir)
    if not has_started(warehouse, "drops"):
        working_copy(source, warehouse.root, raw_tables=False)
    drops.watch_drops(source, warehouse).awaitTermination()
    if not warehouse.exists("ingest_log"):
        bring_up_to_date(warehouse)
    return drops.landed_files(warehouse)


@query
def stream_reloads_to_kpi(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update the monthly KPIs as re-sent and late-arriving files stream in."""
    source = TableFolder(spark, data_dir)
    warehouse = Warehouse.for_source(source, warehouse_dir)
    if not has_started(warehouse, "reloads"):
        write_movements(source, working_copy(source, warehouse.root), ["kpi_monthly"])
    reloads.watch_reloads(source, warehouse).awaitTermination()
    return warehouse.read("kpi_monthly")


@query
def stream_eu_shipments(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build cross-border shipments from streamed charge lines, updating them when late charges arrive."""
    source = TableFolder(spark, data_dir)
    warehouse = Warehouse.for_source(source, warehouse_dir)
    shipments.watch_charge_lines(source, warehouse).awaitTermination()
    return shipments.live_shipments(warehouse, ROAD_EU).selectExpr(
        *get_feed_columns(ROAD_EU), "charge_lines"
    )


@query
def stream_leakage_alerts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Emit leakage alerts as each train or leg is ingested, for the rules that need no lane history."""
    source = TableFolder(spark, data_dir)
    warehouse = Warehouse.for_source(source, warehouse_dir)
    monitors.watch_leakage(source, warehouse).awaitTermination()
    return warehouse.read("live_alerts")


@query
def stream_control_totals(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update the source control totals per feed and ingest date as raw rows arrive."""
    source = TableFolder(spark, data_dir)
    warehouse = Warehouse.for_source(source, warehouse_dir)
    monitors.watch_control_totals(source, warehouse).awaitTermination()
    return warehouse.read("live_controls")


@query
def stream_lane_spikes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Detect cost-per-tonne spikes in later loads as their rows arrive, using the stored lane medians as baselines."""
    source = TableFolder(spark, data_dir)
    warehouse = Warehouse.for_source(source, warehouse_dir)
    spikes.watch_spikes(source, warehouse).awaitTermination()
    return warehouse.read("live_spikes")
