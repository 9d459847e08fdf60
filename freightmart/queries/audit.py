"""Audit queries: reconciliation against the source files and data quality checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightmart.feeds import RAIL, ROAD_EU
from freightmart.frames import aggregate
from freightmart.functions.decimals import rounded_ratio
from freightmart.operators import billing, quality, screening
from freightmart.plans import quarantine
from freightmart.plans.model import CostModel
from freightmart.plans.rebuild import write_audit_tables
from freightmart.queries.results import query
from freightmart.sources.folder import TableFolder
from freightmart.sources.warehouse import Warehouse


@query
def reconcile_to_source(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the audit tables and return each feed's computed totals alongside control totals from the raw rows."""
    model = CostModel(spark, data_dir)
    warehouse = Warehouse.for_source(model.folder, warehouse_dir)
    movements = model.for_many_passes(
        model.movements().selectExpr(*quality.AUDIT_INPUT_COLUMNS)
    )
    write_audit_tables(model.folder, warehouse, movements)
    return warehouse.read("reconciliation")


@query
def reconciliation_proof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reconciliation report: totals in whole pounds, and their difference in pounds and as a percentage."""
    rounded_cost_exprs = (
        f"round({name}) AS {name}" for name in ("source_cost_gbp", "computed_cost_gbp")
    )
    delta_pct_expr = f"100 * {rounded_ratio(quality.COST_DIFFERENCE, 'source_cost_gbp', 5)} AS cost_delta_pct"
    feed_totals = CostModel(spark, data_dir).mart("reconciliation")
    return feed_totals.selectExpr(
        "feed",
        "raw_rows",
        "movements",
        *rounded_cost_exprs,
        "cost_delta",
        delta_pct_expr,
    ).orderBy("feed")


@query
def reconciled_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reconciled spend and movement count across all feeds."""
    agg_exprs = {
        "total_cost_gbp": "round(sum(computed_cost_gbp))",
        "total_movements": "sum(movements)",
    }
    return aggregate(CostModel(spark, data_dir).mart("reconciliation"), [], agg_exprs)


@query
def feed_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feed's movements that lack a positive weight or cost, before any scope filter.

    A null cost counts as missing, but a null weight does not.
    """
    agg_exprs = {
        "shipments": "count(1)",
        "missing_tonnage": "count_if(has_tonnes IS FALSE)",
        "missing_or_zero_cost": "count_if(has_cost IS FALSE)",
    }
    return aggregate(
        CostModel(spark, data_dir).movements(), ["feed"], agg_exprs
    ).orderBy("feed")


@query
def dq_flags(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write and return the movements that fail a data quality check, each with the first matching reason."""
    return CostModel(spark, data_dir).store("dq_flags", warehouse_dir)


@query
def dq_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flagged movements by data quality reason."""
    return _count_flags(CostModel(spark, data_dir))


@query
def dq_by_feed_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flagged movements by feed and data quality reason."""
    return _count_flags(CostModel(spark, data_dir), "feed")


@query
def quarantine_undated_rows(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write and return the raw rows that normalisation drops for a missing or invalid date, with the reason."""
    source = TableFolder(spark, data_dir)
    warehouse = Warehouse.for_source(source, warehouse_dir)
    quarantine.quarantine_undated(source, warehouse)
    return warehouse.read("undated_rows")


@query
def quarantine_wrong_column_files(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine files missing a payload key their feed requires, and return every file's validation status."""
    source = TableFolder(spark, data_dir)
    warehouse = Warehouse.for_source(source, warehouse_dir)
    quarantine.screen_files(source, warehouse)
    return warehouse.read("file_verdicts")


@query
def file_gap_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each source file, flagging those where over 1% of rows map to no movement."""
    return screening.compute_file_gaps(TableFolder(spark, data_dir).raw_tables())


@query
def rail_component_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rail bills whose cost components do not sum to their totals."""
    return billing.find_rail_component_mismatches(
        TableFolder(spark, data_dir).raw(RAIL)
    )


@query
def eu_shipment_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cross-border shipments whose charge lines conflict on an attribute that keeps only one value."""
    return billing.find_shipment_conflicts(
        TableFolder(spark, data_dir).raw(ROAD_EU), ROAD_EU
    )


@query
def double_counted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate cost rows: repeated within a file, loaded twice or re-sent under another file name."""
    return billing.find_duplicate_rows(TableFolder(spark, data_dir).raw_tables())


def _count_flags(model: CostModel, *group_keys: str) -> DataFrame:
    counts = aggregate(
        model.mart("dq_flags"),
        [*group_keys, "flag_reason"],
        {"flagged_rows": "count(1)"},
    )
    return counts.orderBy(*group_keys, F.desc("flagged_rows"), "flag_reason")
