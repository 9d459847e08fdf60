"""Queries that seed and update the feed registry and capacity assumptions, and report on their usage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightmart.feeds import FEEDS, RAIL, ROAD_FEEDS, SEA
from freightmart.frames import aggregate
from freightmart.operators.capacity import (
    IS_FALLBACK,
    compare_utilisation,
    with_capacity,
    with_listed_capacities,
)
from freightmart.operators.measures import aggregate_totals
from freightmart.operators.normalise import QUALITY_FLAGS, with_quality_flags
from freightmart.plans import lookups
from freightmart.plans.model import CostModel, derive_assumptions
from freightmart.plans.rebuild import write_movements
from freightmart.queries.results import query, top
from freightmart.sources.folder import TableFolder
from freightmart.sources.warehouse import Warehouse


@query
def seed_feed_registry(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Initialise a warehouse with its raw tables and feed registry, and return the stored registry."""
    source = TableFolder(spark, data_dir)
    warehouse = Warehouse.for_source(source, warehouse_dir)
    lookups.seed_feeds(warehouse, source.read("dim_feed"))
    return warehouse.read("dim_feed").orderBy("mode", "feed_id")


@query
def seed_capacity_assumptions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Seed the capacity assumptions and return them ordered by feed and descending capacity."""
    source = TableFolder(spark, data_dir)
    warehouse = Warehouse.for_source(source, warehouse_dir)
    lookups.seed_capacities(warehouse, source.read("dim_capacity"))
    return warehouse.read("dim_capacity").orderBy(
        "feed", F.desc("capacity_tonnes"), "equipment_key"
    )


@query
def assumptions_register(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write and return the assumptions table, which lists every model input that is not read from a source file."""
    source = TableFolder(spark, data_dir)
    warehouse = Warehouse.for_source(source, warehouse_dir)
    warehouse.replace("assumptions", derive_assumptions(source))
    return warehouse.read("assumptions").orderBy(
        "assumption_type", "feed", "equipment_key"
    )


@query
def providers_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed count and provider list for each transport mode."""
    aggs = {
        "feeds": "count(1)",
        "providers": "listagg(provider, ', ') WITHIN GROUP (ORDER BY provider)",
    }
    return aggregate(
        TableFolder(spark, data_dir).read("dim_feed"), ["mode"], aggs
    ).orderBy("mode")


@query
def capacity_range_by_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum assumed capacity per feed, excluding the fallback capacity."""
    capacities_df = (
        TableFolder(spark, data_dir).read("dim_capacity").filter(f"NOT {IS_FALLBACK}")
    )
    range_aggs = {
        f"{func}_capacity_t": f"{func}(capacity_tonnes)" for func in ("min", "max")
    }
    return aggregate(
        capacities_df, ["feed"], {"equipment_types": "count(1)", **range_aggs}
    ).orderBy("feed")


@query
def assumption_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 capacity assumptions by number of loads with a matching equipment type."""
    model = CostModel(spark, data_dir)
    usage_df = aggregate_totals(
        model.movements(), ["loads"], ["feed", "equipment_type AS equipment_key"]
    )
    join_keys = ["feed", "equipment_key"]
    joined_df = (
        model.mart("assumptions")
        .filter("assumption_type = 'capacity'")
        .join(usage_df, join_keys, "left")
    )
    counts_df = joined_df.selectExpr(
        *join_keys, "capacity_tonnes", "coalesce(loads, 0) AS loads_using_assumption"
    )
    return top(counts_df, 15, "loads_using_assumption", *join_keys)


@query
def capacity_fallbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loads and spend for road equipment types that fall back to the feed's default capacity."""
    model = CostModel(spark, data_dir)
    measures = ["loads", "total_cost_gbp", "loads_over_100pct"]
    usage_df = aggregate_totals(
        model.movements_of(ROAD_FEEDS), measures, ["feed", "equipment_type"]
    )
    unmatched_df = with_listed_capacities(
        usage_df, model.folder.read("dim_capacity")
    ).filter("own_capacity IS NULL")
    return unmatched_df.selectExpr(
        *("feed", "equipment_type", "loads", "total_cost_gbp"),
        *("default_capacity AS default_capacity_tonnes", "loads_over_100pct"),
    )


@query
def apply_fleet_spec(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Override assumed capacities with the fleet spec, rebuild, and compare utilisation before and after."""
    source = TableFolder(spark, data_dir)
    warehouse = lookups.working_copy(source, warehouse_dir, raw_tables=False)
    lookups.apply_fleet_edits(warehouse, source.read("fleet_spec"))
    write_movements(source, warehouse, rollups=(), lookups=warehouse)
    warehouse.replace("assumptions", derive_assumptions(warehouse))
    new_df = warehouse.read("movements")
    # Road capacity can be recomputed from stored movements. Rail needs wagon counts, which only the raw rows have.
    road_df = new_df.filter(f"feed <> '{RAIL.name}'").drop(
        "capacity_tonnes", "utilisation_pct", *QUALITY_FLAGS
    )
    old_road_df = with_quality_flags(
        with_capacity(road_df, ROAD_FEEDS, source.read("dim_capacity"))
    )
    return compare_utilisation(
        CostModel(spark, data_dir).movements_of([RAIL]).unionByName(old_road_df), new_df
    )


@query
def onboard_sea_feed(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Onboard the sea feed using only a registry row and its field mapping, and return the monthly KPIs."""
    source = TableFolder(spark, data_dir, (*FEEDS, SEA))
    warehouse = lookups.working_copy(source, warehouse_dir, raw_tables=False)
    lookups.register_feed(warehouse, SEA, mode="Sea", provider="Sea Desk")
    write_movements(source, warehouse, ["kpi_monthly"], lookups=warehouse)
    return warehouse.read("kpi_monthly")
