"""Procurement savings queries: load consolidation, rerouting and carrier rate negotiation."""

from pyspark.sql import DataFrame, SparkSession

from freightmart.feeds import ROAD_FEEDS, ROAD_UK
from freightmart.operators import backhaul, consolidation, negotiation, network, pricing
from freightmart.operators.normalise import build_feed_movements
from freightmart.plans.model import CostModel
from freightmart.queries.results import query
from freightmart.sources.folder import TableFolder
from freightmart.sources.scratch import materialise


@query
def load_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vehicle and cost savings from consolidating partial road loads on the same lane and day."""
    return consolidation.consolidate(
        CostModel(spark, data_dir).movements_of(ROAD_FEEDS)
    )


@query
def backhaul_matches(
    spark: SparkSession, data_dir: str, wait_days: int = backhaul.MAX_WAIT_DAYS
) -> DataFrame:
    """Match road loads in opposite directions into round trips and report the empty miles saved."""
    return backhaul.round_trips(
        CostModel(spark, data_dir).movements_of(ROAD_FEEDS), wait_days
    )


@query
def cheapest_lane_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cheapest path over existing lanes from the busiest origin to each destination, with the direct price."""
    edges = materialise(
        network.build_priced_edges(CostModel(spark, data_dir).movements())
    )
    return network.cheapest_chains(edges, network.find_busiest_origin(edges))


@query
def carrier_switch_savings(
    spark: SparkSession,
    data_dir: str,
    regular_loads: int = negotiation.MIN_REGULAR_LOADS,
) -> DataFrame:
    """Return the savings from switching each road carrier's loads to the cheapest regular carrier on the same lane."""
    return negotiation.switch_savings(
        CostModel(spark, data_dir).movements_of(ROAD_FEEDS), regular_loads
    )


@query
def carrier_rate_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each road carrier's fixed charge and rate per mile from its billed costs."""
    return pricing.fit_rate_cards(CostModel(spark, data_dir).movements_of(ROAD_FEEDS))


@query
def expected_leg_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the cost of each domestic road leg in the latest two months, training on the earlier months."""
    legs = materialise(
        pricing.filter_complete_legs(
            build_feed_movements(TableFolder(spark, data_dir).raw(ROAD_UK), ROAD_UK)
        )
    )
    train_df, holdout_df = pricing.split_holdout_months(legs)
    return pricing.predict_costs(train_df, holdout_df)
