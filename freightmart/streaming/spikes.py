"""Detect cost spikes in streaming reloads against a static baseline of lane medians."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from freightmart.operators import anomalies
from freightmart.operators.loads import FILE
from freightmart.operators.normalise import shipments
from freightmart.plans.model import CostModel
from freightmart.sources.folder import TableFolder
from freightmart.sources.scratch import materialise, scratch_scope
from freightmart.sources.warehouse import Warehouse
from freightmart.streaming.reloads import merge_load_rows
from freightmart.streaming.running import CATCH_UP, Pace, for_each_batch, start


def watch_spikes(
    source: TableFolder, warehouse: Warehouse, pace: Pace = CATCH_UP
) -> StreamingQuery:
    """Maintain ``live_spikes`` with the cost spikes from each file's latest load in the ``raw_reloads`` stream.

    The first run saves the source's lane medians as ``spike_baselines``. Loads are merged into the warehouse's raw
    tables and every file in a batch is re-evaluated, so a newer load or a late charge can retract an alert.
    """
    if not warehouse.is_built("spike_baselines"):
        with scratch_scope(warehouse.spark):
            history_df = CostModel(source.spark, source.root, source.feeds).movements()
            warehouse.replace("spike_baselines", anomalies.lane_medians(history_df))

    def process_batch(batch_df: DataFrame, _: int) -> None:
        reloads_df = materialise(batch_df, warehouse.spark)
        merge_load_rows(warehouse, reloads_df)
        files_df = materialise(
            warehouse.read_matching(
                "streamed_loads", reloads_df.select(*FILE).distinct()
            ).select(*FILE)
        )
        shipments_df = shipments(
            warehouse.raw_rows_of(files_df),
            source.read("dim_feed"),
            source.read("dim_capacity"),
        )
        baselines_df = warehouse.read("spike_baselines").selectExpr(
            "*", "loads AS baseline_loads"
        )
        spikes_df = anomalies.apply_rules_with_medians(
            shipments_df, baselines_df, [anomalies.COST_SPIKE_RULE]
        )
        warehouse.upsert("live_spikes", materialise(spikes_df), files_df)

    return start(
        for_each_batch(
            source.stream("raw_reloads", pace.files_per_batch), process_batch
        ),
        warehouse,
        "spikes",
        pace,
    )
