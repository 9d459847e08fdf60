"""Streaming monitors for raw data: row-level leakage alerts and running control totals.

The source is either a folder of append-only raw tables, where every row counts, or a warehouse, where a re-sent file
supersedes its earlier version.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from freightmart.feeds import Feed
from freightmart.frames import aggregate
from freightmart.functions.cells import timestamp_to_utc_date
from freightmart.operators.anomalies import ROW_RULES, apply_rules
from freightmart.operators.normalise import shipments
from freightmart.operators.quality import CONTROL_TOTALS, extract_source_amounts
from freightmart.session import clone_session
from freightmart.sources.catalogue import table
from freightmart.sources.folder import TableFolder
from freightmart.sources.warehouse import Warehouse
from freightmart.streaming.changes import stream_file_changes
from freightmart.streaming.running import CATCH_UP, Pace, raw_stream, start

# The state holds only one row per feed and day, and each state partition writes a checkpoint file per batch.
_STATE_PARTITIONS = 2


def watch_leakage(
    source: TableFolder, warehouse: Warehouse, pace: Pace = CATCH_UP
) -> StreamingQuery:
    """Write alerts that need no lane history to ``live_alerts``, each exactly once.

    Charge-line feeds are excluded because one line is not a complete movement. Restart the query when lookups change.
    """
    feeds = [feed for feed in source.feeds if not feed.shipment_key]

    def build_alerts(raw_tables: Mapping[Feed, DataFrame]) -> DataFrame:
        shipments_df = shipments(
            raw_tables, source.read("dim_feed"), source.read("dim_capacity")
        )
        return apply_rules(shipments_df, ROW_RULES).selectExpr(
            *table("live_alerts").columns
        )

    def refresh_alerts(raw_tables: Mapping[Feed, DataFrame], keys: DataFrame) -> None:
        warehouse.upsert("live_alerts", build_alerts(raw_tables), keys)

    if source.is_warehouse():
        return stream_file_changes(
            source, feeds, refresh_alerts, warehouse, "alerts", pace
        )
    alerts_df = build_alerts({feed: raw_stream(source, feed, pace) for feed in feeds})
    return start(
        warehouse.stream_into("live_alerts", alerts_df), warehouse, "alerts", pace
    )


def watch_control_totals(
    source: TableFolder, warehouse: Warehouse, pace: Pace = CATCH_UP
) -> StreamingQuery:
    """Maintain control totals per feed and UTC ingest date in ``live_controls``."""

    def refresh_totals(raw_tables: Mapping[Feed, DataFrame], keys: DataFrame) -> None:
        warehouse.upsert(
            "live_file_controls",
            _aggregate_daily_totals(raw_tables, "source_file"),
            keys,
        )
        agg_exprs = {
            **{name: f"sum({name})" for name in CONTROL_TOTALS},
            "last_ingested_at": "max(last_ingested_at)",
        }
        warehouse.replace(
            "live_controls",
            aggregate(
                warehouse.read("live_file_controls"), ["feed", "ingest_date"], agg_exprs
            ),
        )

    if source.is_warehouse():
        return stream_file_changes(
            source, source.feeds, refresh_totals, warehouse, "controls", pace
        )
    stream_session = clone_session(
        source.spark, {"spark.sql.shuffle.partitions": str(_STATE_PARTITIONS)}
    )
    source = TableFolder(stream_session, source.root, source.feeds)
    running_totals_df = _aggregate_daily_totals(
        {feed: raw_stream(source, feed, pace) for feed in source.feeds}
    )
    writer = running_totals_df.writeStream.outputMode("complete")
    return start(
        writer.foreachBatch(lambda df, _: warehouse.replace("live_controls", df)),
        warehouse,
        "controls",
        pace,
    )


def _aggregate_daily_totals(
    raw_tables: Mapping[Feed, DataFrame], *extra_keys: str
) -> DataFrame:
    keys = [
        "feed",
        f"{timestamp_to_utc_date('ingested_at')} AS ingest_date",
        *extra_keys,
    ]
    return aggregate(
        extract_source_amounts(raw_tables),
        keys,
        {**CONTROL_TOTALS, "last_ingested_at": "max(ingested_at)"},
    )
