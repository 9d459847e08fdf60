"""Profiling queries for the raw feeds. They count every raw row and group by values as spelled in the source files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightmart.feeds import RAIL, ROAD_EU, ROAD_UK, Field
from freightmart.frames import aggregate
from freightmart.functions.decimals import rounded_ratio
from freightmart.functions.text import title_case, unchanged
from freightmart.operators import profiling
from freightmart.operators.normalise import read_fields
from freightmart.queries.results import query, top
from freightmart.sources.folder import TableFolder


@query
def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each feed's payload keys are present, null, or parseable as a number or date."""
    return profiling.profile_fields(TableFolder(spark, data_dir).raw_tables())


@query
def column_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns each file adds or drops relative to its feed's baseline schema."""
    return profiling.detect_schema_drift(TableFolder(spark, data_dir).raw_tables())


@query
def name_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spelling variants of places and carriers with their normalised names."""
    return profiling.profile_name_variants(TableFolder(spark, data_dir).raw_tables())


@query
def rail_commodity_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rail movement counts and tonnage per commodity, ordered by descending tonnage."""
    group_fields = {"commodity": Field(title_case, "commodity")}
    totals_df = _count_and_sum(
        TableFolder(spark, data_dir).raw(RAIL), group_fields, RAIL.columns["tonnes"]
    )
    result_df = totals_df.selectExpr(
        "commodity", "raw_rows AS movements", "round(total) AS total_tonnes"
    )
    return result_df.orderBy(F.desc("total_tonnes"), "commodity")


@query
def rail_cancellation_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 rail routes with the largest net cancellation charge or credit."""
    raw_df = TableFolder(spark, data_dir).raw(RAIL)
    routes_df = _count_and_sum(
        raw_df,
        _build_passthrough_fields(route="route"),
        RAIL.columns["cancellation_gbp"],
        where="amount <> 0",
    )
    top_routes_df = top(routes_df, 15, "abs(total)", "route")
    return top_routes_df.selectExpr(
        "route", "raw_rows AS movements", "round(total, 2) AS cancellation_gbp"
    )


@query
def uk_top_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 domestic road carriers by leg count."""
    raw_df = TableFolder(spark, data_dir).raw(ROAD_UK)
    carriers_df = _count_and_sum(
        raw_df,
        _build_passthrough_fields(carrier="carrier_name"),
        ROAD_UK.columns["cost_gbp"],
    )
    return top(
        carriers_df.selectExpr(
            "carrier", "raw_rows AS legs", "round(total) AS spend_gbp"
        ),
        10,
        "legs",
        "carrier",
    )


@query
def uk_scope_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of domestic road legs for each raw value of the reporting-scope flag."""
    flags_df = read_fields(
        TableFolder(spark, data_dir).raw(ROAD_UK),
        _build_passthrough_fields(small_coil_test="small_coil_test"),
    )
    counts_df = aggregate(flags_df, ["small_coil_test"], {"legs": "count(1)"})
    with_total_df = counts_df.withColumn(
        "all_legs", counts_df.selectExpr("sum(legs)").scalar()
    )
    pct_expr = f"{rounded_ratio('100 * legs', 'all_legs', 1)} AS pct_of_legs"
    return with_total_df.selectExpr("small_coil_test", "legs", pct_expr).orderBy(
        F.desc("legs"), "small_coil_test"
    )


@query
def eu_charge_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 cross-border road charge types by total cost."""
    return _get_top_charges(
        TableFolder(spark, data_dir),
        _build_passthrough_fields(charge_type="charge_type"),
    )


@query
def eu_trade_lanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 origin-destination country pairs by total cost."""
    group_fields = _build_passthrough_fields(
        from_country="collection_country_code", to_country="delivery_country_code"
    )
    return _get_top_charges(TableFolder(spark, data_dir), group_fields)


def _build_passthrough_fields(**payload_keys: str) -> dict[str, Field]:
    return {name: Field(unchanged, key) for name, key in payload_keys.items()}


def _count_and_sum(
    raw_df: DataFrame,
    group_fields: Mapping[str, Field],
    amount_field: Field,
    where: str = "true",
) -> DataFrame:
    parsed_df = read_fields(raw_df, {**group_fields, "amount": amount_field}).filter(
        where
    )
    return aggregate(
        parsed_df, list(group_fields), {"raw_rows": "count(1)", "total": "sum(amount)"}
    )


def _get_top_charges(
    source: TableFolder, group_fields: Mapping[str, Field]
) -> DataFrame:
    charges_df = _count_and_sum(
        source.raw(ROAD_EU), group_fields, ROAD_EU.columns["cost_gbp"]
    )
    result_df = charges_df.selectExpr(
        *group_fields, "raw_rows AS charge_lines", "round(total) AS total_gbp"
    )
    return top(result_df, 15, "total_gbp", *group_fields)
