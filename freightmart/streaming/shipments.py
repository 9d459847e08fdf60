"""Incrementally aggregate streaming charge lines into shipments.

Charges can arrive arbitrarily late, so a state store would have to retain every shipment indefinitely. The target table
holds the state instead: an aggregated shipment has the same schema as a line, so it can be re-aggregated with new lines.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from freightmart.feeds import ROAD_EU, Feed
from freightmart.functions.literals import quote
from freightmart.operators.normalise import (
    build_feed_movements,
    aggregate_charge_lines,
    to_common_schema,
    parse_raw_lines,
)
from freightmart.sources.folder import TableFolder
from freightmart.sources.scratch import materialise
from freightmart.sources.warehouse import Warehouse
from freightmart.streaming.changes import stream_file_changes
from freightmart.streaming.running import (
    CATCH_UP,
    Pace,
    for_each_batch,
    raw_stream,
    start,
)

_SHIPMENT_KEYS = ["source_file", "movement_id"]


def watch_charge_lines(
    source: TableFolder,
    warehouse: Warehouse,
    pace: Pace = CATCH_UP,
    feed: Feed = ROAD_EU,
) -> StreamingQuery:
    """Stream the feed's charge lines and upsert the affected shipments into ``live_shipments``.

    If the source is a warehouse, the shipments of a re-sent file replace those of its earlier version.
    """

    def refresh_shipments(
        raw_tables: Mapping[Feed, DataFrame], keys: DataFrame
    ) -> None:
        shipments_df = build_feed_movements(raw_tables[feed], feed).selectExpr(
            "*", "NULL AS batch_id"
        )
        warehouse.upsert("live_shipments", shipments_df, keys)

    if source.is_warehouse():
        return stream_file_changes(
            source, [feed], refresh_shipments, warehouse, f"shipments_{feed.name}", pace
        )
    lines_df = parse_raw_lines(raw_stream(source, feed, pace), feed)
    writer = for_each_batch(
        lines_df,
        lambda batch_df, batch_id: merge_lines(warehouse, feed, batch_df, batch_id),
    )
    return start(writer, warehouse, f"shipments_{feed.name}", pace)


def merge_lines(
    warehouse: Warehouse, feed: Feed, lines_df: DataFrame, batch_id: int
) -> None:
    """Merge a batch of parsed charge lines into the stored shipments.

    Each shipment records the last batch ID applied to it, so a replayed batch skips shipments it has already updated.
    """

    def aggregate_shipments(df: DataFrame) -> DataFrame:
        aggregated_df = to_common_schema(aggregate_charge_lines(df, feed), feed).drop(
            "payload_json"
        )
        return materialise(
            aggregated_df.selectExpr("*", f"{batch_id}L AS batch_id"), warehouse.spark
        )

    shipments_df = aggregate_shipments(lines_df)
    if warehouse.exists("live_shipments"):
        existing_df = materialise(
            warehouse.read_matching(
                "live_shipments", shipments_df.select(*_SHIPMENT_KEYS)
            )
        )
        unapplied_df = shipments_df.join(
            existing_df.filter(f"batch_id >= {batch_id}"), _SHIPMENT_KEYS, "left_anti"
        )
        shipments_df = aggregate_shipments(existing_df.unionByName(unapplied_df))
    warehouse.upsert(
        "live_shipments",
        shipments_df,
        shipments_df.select(*_SHIPMENT_KEYS),
        at_once=True,
    )


def live_shipments(warehouse: Warehouse, feed: Feed) -> DataFrame:
    return warehouse.read("live_shipments").filter(f"feed = {quote(feed.name)}")
