"""Ingest uploaded workbooks and loads into the raw tables. A re-sent file replaces its earlier rows."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from freightmart.feeds import Feed
from freightmart.functions.literals import quote
from freightmart.operators import loads, sheets
from freightmart.plans.freshness import mark_rebuild_required
from freightmart.plans.rebuild import rebuild
from freightmart.plans.stages import StageLog, run_concurrently
from freightmart.sources.catalogue import LANDING_HISTORY_TABLES
from freightmart.sources.drop_folder import read_drop_folder
from freightmart.sources.scratch import materialise, scratch_scope
from freightmart.sources.warehouse import Warehouse


def replace_files(warehouse: Warehouse, rows: DataFrame, files: DataFrame) -> None:
    """Replace the raw rows of ``files``, a materialised DataFrame of feed and source_file, with ``rows``."""
    _upsert_raw(warehouse, rows, files, keys=files.select(*loads.FILE))


def extend_files(warehouse: Warehouse, rows: DataFrame, files: DataFrame) -> None:
    """Upsert additional ``rows`` from the same loads already stored for ``files``, without creating duplicates."""
    _upsert_raw(warehouse, rows, files, keys=rows.select(*loads.FILE, "row_idx"))


def land_drops(warehouse: Warehouse, events: DataFrame, uploads: DataFrame) -> None:
    """Ingest the workbooks referenced by ``events`` and record each event's outcome in ``ingest_log``.

    An upload is skipped if this batch or the log has a later non-empty one for the same object, so events may arrive
    out of order. The log is written last, so an event logged as OK is complete and is not reprocessed.
    """
    processed = warehouse.read("ingest_log").filter("status = 'OK'")
    with scratch_scope(warehouse.spark):
        drops = sheets.read_drops(
            events.join(processed, "event_id", "left_anti"), uploads, warehouse.feeds
        )
        pending_files = sheets.files_to_land(
            drops, sheets.newest_with_rows(drops.outcomes, processed)
        )
        files, layouts = run_concurrently(
            warehouse.spark,
            [
                partial(materialise, pending_files),
                partial(materialise, sheets.payload_layouts(drops)),
            ],
        )
        replace_files(warehouse, sheets.raw_rows(drops, files, layouts), files)
        upsert_ingest_log(warehouse, drops)


def upsert_ingest_log(warehouse: Warehouse, drops: sheets.Drops) -> None:
    warehouse.upsert("ingest_log", drops.outcomes, drops.outcomes.select("event_id"))


def ingest_folder(warehouse: Warehouse, drop_folder: str) -> None:
    """Ingest the files under ``drop_folder`` that were added or overwritten since the last run."""
    events, uploads = read_drop_folder(warehouse.spark, drop_folder)
    with scratch_scope(warehouse.spark):
        new_events = materialise(
            events.join(warehouse.read("ingest_log"), "event_id", "left_anti")
        )
        if not new_events.isEmpty():
            land_drops(warehouse, new_events, uploads)


def apply_loads(warehouse: Warehouse, incoming_loads: DataFrame) -> None:
    """Replace each file with its latest load. Loads for unknown feeds go to ``rejected_loads`` instead."""

    def apply_latest_loads() -> None:
        latest_loads = materialise(loads.newest_loads(incoming_loads, warehouse.feeds))
        replace_files(
            warehouse, loads.rows_of_loads(incoming_loads, latest_loads), latest_loads
        )

    with scratch_scope(warehouse.spark):
        run_concurrently(
            warehouse.spark,
            [
                apply_latest_loads,
                partial(report_unknown_feeds, warehouse, incoming_loads),
            ],
        )


def report_unknown_feeds(warehouse: Warehouse, incoming_loads: DataFrame) -> None:
    rejected = loads.rejected_loads(incoming_loads, warehouse.feeds)
    warehouse.upsert("rejected_loads", rejected, rejected.select(*loads.LOAD))


def ingest_and_rebuild_marts(
    warehouse: Warehouse, events: DataFrame, uploads: DataFrame
) -> None:
    """Run the full pipeline: upsert the uploads into the raw tables, then rebuild every mart."""
    with StageLog(warehouse) as log:
        log.run("ingest", partial(land_drops, warehouse, events, uploads))
    rebuild(warehouse, warehouse)


def clear_feed(warehouse: Warehouse, feed: Feed) -> None:
    """Truncate a feed's raw table and delete its ingestion history, so the same uploads can be ingested again."""
    mark_rebuild_required(warehouse)
    for name in filter(warehouse.exists, LANDING_HISTORY_TABLES):
        warehouse.delete_rows(name, build_feed_names_df(warehouse, [feed]))
    warehouse.clear(feed.raw_table)
    notify_feeds_replaced(warehouse, [feed])


def reset_feed(warehouse: Warehouse, feed: Feed, incoming_loads: DataFrame) -> None:
    """Fully reload one feed: clear its raw rows, ingest its latest loads and rebuild every mart."""
    clear_feed(warehouse, feed)
    with scratch_scope(warehouse.spark):
        latest_loads = materialise(loads.newest_loads(incoming_loads, [feed]))
        warehouse.append(
            feed.raw_table, loads.rows_of_loads(incoming_loads, latest_loads)
        )
    notify_feeds_replaced(warehouse, [feed])
    rebuild(warehouse, warehouse)


def notify_feeds_replaced(warehouse: Warehouse, feeds: Sequence[Feed]) -> None:
    """Notify downstream streaming consumers that these feeds' raw tables were fully replaced."""
    warehouse.append(
        "changed_files",
        build_feed_names_df(warehouse, feeds).selectExpr("feed", "NULL AS source_file"),
    )


def build_feed_names_df(warehouse: Warehouse, feeds: Sequence[Feed]) -> DataFrame:
    return warehouse.spark.sql(
        f"SELECT explode(array({', '.join(quote(feed.name) for feed in feeds)})) AS feed"
    )


def _upsert_raw(
    warehouse: Warehouse, rows: DataFrame, files: DataFrame, keys: DataFrame
) -> None:
    # Mark the files stale first, so the next refresh covers them even if this job is interrupted.
    warehouse.append("stale_files", files)
    feed_rows = loads.by_feed(rows, warehouse.feeds)
    feed_keys = loads.by_feed(keys, warehouse.feeds)
    upserts = (
        partial(
            warehouse.upsert,
            feed.raw_table,
            feed_rows[feed],
            feed_keys[feed].drop("feed"),
        )
        for feed in warehouse.feeds
    )
    run_concurrently(warehouse.spark, upserts)
    warehouse.append("changed_files", files)
