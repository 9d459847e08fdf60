"""Keep the raw tables and marts up to date as re-sent and late-arriving files stream in row by row."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from freightmart.operators.loads import FILE, newest_loads, rows_of_loads
from freightmart.plans.freshness import current_stages
from freightmart.plans.landing import extend_files, replace_files, report_unknown_feeds
from freightmart.plans.rebuild import rebuild
from freightmart.plans.refresh import refresh
from freightmart.plans.stages import run_concurrently
from freightmart.sources.folder import TableFolder
from freightmart.sources.scratch import materialise
from freightmart.sources.warehouse import Warehouse
from freightmart.streaming.running import CATCH_UP, Pace, for_each_batch, start


def watch_reloads(
    source: TableFolder, warehouse: Warehouse, pace: Pace = CATCH_UP
) -> StreamingQuery:
    """Merge the ``raw_reloads`` stream into the warehouse and refresh its existing marts after each batch."""
    if "unify" not in current_stages(warehouse):
        rebuild(warehouse, warehouse)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        reloads_df = materialise(batch_df, warehouse.spark)
        steps = (merge_load_rows, report_unknown_feeds)
        run_concurrently(
            warehouse.spark, (partial(step, warehouse, reloads_df) for step in steps)
        )
        refresh(warehouse)

    stream_df = source.stream("raw_reloads", pace.files_per_batch)
    return start(for_each_batch(stream_df, process_batch), warehouse, "reloads", pace)


def merge_load_rows(warehouse: Warehouse, batch_df: DataFrame) -> None:
    """Merge a batch that may contain partial loads into the raw tables.

    ``streamed_loads`` tracks the load stored for each file. A newer load replaces the file, additional rows from
    the same load are appended, and an older load is ignored.
    """
    stored_loads_df = warehouse.read("streamed_loads").withColumnRenamed(
        "ingested_at", "stored_at"
    )
    joined_df = newest_loads(batch_df, warehouse.feeds).join(
        stored_loads_df, FILE, "left"
    )
    current_loads_df = materialise(
        joined_df.filter("stored_at IS NULL OR stored_at <= ingested_at")
    )
    for write_files, condition in (
        (replace_files, "NOT stored_at <=> ingested_at"),
        (extend_files, "stored_at = ingested_at"),
    ):
        files_df = current_loads_df.filter(condition)
        if not files_df.isEmpty():
            write_files(warehouse, rows_of_loads(batch_df, files_df), files_df)
    warehouse.upsert("streamed_loads", current_loads_df, current_loads_df.select(*FILE))
