"""Queries that apply re-sent and late-arriving files and report the resulting changes."""

from pyspark.sql import DataFrame, SparkSession

from freightmart.feeds import RAIL, Feed
from freightmart.frames import aggregate
from freightmart.operators import loads
from freightmart.plans.landing import apply_loads, reset_feed
from freightmart.plans.lookups import working_copy
from freightmart.plans.rebuild import write_movements
from freightmart.plans.refresh import refresh
from freightmart.queries.results import query
from freightmart.sources.folder import TableFolder
from freightmart.sources.scratch import materialise


@query
def replace_raw_by_file(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite each reloaded file's rows with its latest load and return all raw rows."""
    source = TableFolder(spark, data_dir)
    warehouse = working_copy(source, warehouse_dir, lookups=False)
    apply_loads(warehouse, source.read("raw_reloads"))
    return warehouse.all_raw_rows()


@query
def reset_feed_and_reload(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    feed: Feed = RAIL,
) -> DataFrame:
    """Truncate ``feed``, reload it from its latest loads, and return the reconciliation for all feeds."""
    source = TableFolder(spark, data_dir)
    warehouse = working_copy(source, warehouse_dir)
    reset_feed(warehouse, feed, source.read("raw_reloads"))
    file_counts_df = aggregate(
        warehouse.read("file_controls"), ["feed"], {"files": "count(1)"}
    )
    return file_counts_df.join(warehouse.read("reconciliation"), "feed").selectExpr(
        "feed",
        "files",
        "raw_rows",
        "movements",
        "source_cost_gbp",
        "computed_cost_gbp",
        "cost_delta",
    )


@query
def refresh_changed_files(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply the reloads and return the lane rollup, refreshed incrementally by normalising only the changed files."""
    source = TableFolder(spark, data_dir)
    warehouse = working_copy(source, warehouse_dir)
    write_movements(source, warehouse, ["lane_monthly"])
    apply_loads(warehouse, source.read("raw_reloads"))
    refresh(warehouse)
    return warehouse.read("lane_monthly")


@query
def reload_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feed's monthly load count and cost before and after the reloads."""
    source = TableFolder(spark, data_dir)
    reloads_df = source.read("raw_reloads")
    return loads.restatement(
        source.raw_tables(),
        reloads_df,
        materialise(loads.newest_loads(reloads_df, source.feeds)),
    )


@query
def reload_row_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit trail of the rows each reload adds or withdraws, with their cost impact."""
    source = TableFolder(spark, data_dir)
    reloads_df = source.read("raw_reloads")
    return loads.row_changes(
        source.raw_tables(),
        reloads_df,
        materialise(loads.newest_loads(reloads_df, source.feeds)),
    )


@query
def track_leakage_changes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the findings opened, cleared or rescored by the reloads.

    Reloads can shift lane medians, so findings in other files may also change.
    """
    source = TableFolder(spark, data_dir)
    warehouse = working_copy(source, warehouse_dir)
    write_movements(source, warehouse, rollups=(), with_anomalies=True)
    apply_loads(warehouse, source.read("raw_reloads"))
    refresh(warehouse)
    return warehouse.read("finding_changes")
