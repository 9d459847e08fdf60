"""Stream file-level changes from a warehouse, where a re-sent file replaces its earlier rows in the raw tables.

Streaming the raw tables directly would treat every rewritten row as new. Instead, these jobs stream
``changed_files``, an append-only change log written during landing, and replace the previous results for each listed
file with recomputed ones.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from freightmart.feeds import Feed
from freightmart.plans.landing import build_feed_names_df
from freightmart.sources.folder import TableFolder
from freightmart.sources.scratch import materialise
from freightmart.sources.warehouse import Warehouse
from freightmart.streaming.running import Pace, for_each_batch, start

# Receives the current raw rows of the files or feeds to refresh, and the upsert keys that identify them.
RefreshCallback = Callable[[Mapping[Feed, DataFrame], DataFrame], None]


def stream_file_changes(
    source: TableFolder,
    feeds: Sequence[Feed],
    refresh: RefreshCallback,
    warehouse: Warehouse,
    name: str,
    pace: Pace,
) -> StreamingQuery:
    """Call ``refresh`` for all ``feeds`` on the first batch, then incrementally for files that change in ``source``."""
    source_warehouse = Warehouse(source.spark, source.root, source.feeds)
    source_warehouse.create("changed_files")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        files_df = materialise(batch_df.distinct(), warehouse.spark)
        for feed in feeds:
            source_warehouse.await_rewrite(feed.raw_table)
        if batch_id and files_df.filter("source_file IS NULL").isEmpty():
            refresh(
                source_warehouse.raw_rows_of(files_df, feeds),
                files_df.join(build_feed_names_df(warehouse, feeds), "feed"),
            )
        else:
            refresh(
                {feed: source_warehouse.raw(feed) for feed in feeds},
                build_feed_names_df(warehouse, feeds),
            )

    return start(
        for_each_batch(
            source_warehouse.stream("changed_files", pace.files_per_batch),
            process_batch,
        ),
        warehouse,
        name,
        pace,
    )
