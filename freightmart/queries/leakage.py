"""Cost leakage queries: anomaly findings, their baselines and the supporting source rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightmart.frames import aggregate
from freightmart.operators import anomalies, billing, surcharges
from freightmart.operators.measures import IS_PRICED
from freightmart.operators.normalise import LINEAGE_COLUMNS
from freightmart.plans.model import CostModel
from freightmart.queries.results import query
from freightmart.sources.scratch import materialise


@query
def detect_anomalies(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write and return one row per in-scope movement and matching leakage rule, scored by financial impact."""
    return CostModel(spark, data_dir).store("anomalies", warehouse_dir)


@query
def anomaly_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten findings by impact score."""
    return anomalies.digest(
        CostModel(spark, data_dir).anomalies(*anomalies.DIGEST_INPUT_COLUMNS), 10
    )


@query
def anomaly_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rule's finding count and the total absolute cost of the movements it flags."""
    exposure_by_rule = aggregate(
        CostModel(spark, data_dir).anomalies("rule_id", "rule_label", "cost_gbp"),
        ["rule_id", "rule_label"],
        {"anomalies": "count(1)", "exposure_gbp": "round(sum(abs(cost_gbp)))"},
    )
    return exposure_by_rule.orderBy(F.desc("exposure_gbp"), "rule_id")


@query
def leakage_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise findings by feed and carrier: flagged loads, their cost and the overcharge from cost spikes."""
    keys = ["feed", "carrier"]
    findings = CostModel(spark, data_dir).anomalies(
        *keys, *LINEAGE_COLUMNS, "rule_id", "tonnes", "cost_gbp", "baseline"
    )
    return anomalies.aggregate_exposure(findings, keys)


@query
def fuel_surcharge_audit(
    spark: SparkSession, data_dir: str, tolerance_pct: float = surcharges.TOLERANCE_PCT
) -> DataFrame:
    """Each carrier's monthly fuel surcharge as a share of freight, marked where it departs from the feed's share."""
    return surcharges.audit_fuel(CostModel(spark, data_dir).movements(), tolerance_pct)


@query
def anomaly_source_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each finding to its source spreadsheet rows, as evidence for billing disputes."""
    model = CostModel(spark, data_dir)
    source = model.folder
    lookups = source.read("dim_feed"), source.read("dim_capacity")
    return billing.trace_findings_to_source(
        source.raw_tables(), *lookups, model.lane_medians()
    )


@query
def lane_median_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lane's exact median cost per tonne, the baseline for cost spikes."""
    return CostModel(spark, data_dir).lane_medians()


@query
def lane_median_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each lane's median cost per tonne in a single pass using a quantile sketch."""
    return anomalies.approximate_lane_medians(
        anomalies.select_lane_prices(CostModel(spark, data_dir).movements())
    )


@query
def cost_spikes_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loads whose cost per tonne is at least 50% above their lane's approximate median."""
    model = CostModel(spark, data_dir)
    priced_movements = model.for_many_passes(
        model.in_scope()
        .filter(IS_PRICED)
        .selectExpr("feed", *LINEAGE_COLUMNS, *anomalies.SPIKE_INPUT_COLUMNS)
    )
    medians = materialise(anomalies.approximate_lane_medians(priced_movements))
    spikes = anomalies.apply_rules_with_medians(
        priced_movements, medians, [anomalies.COST_SPIKE_RULE]
    )
    return spikes.selectExpr(
        "feed",
        *LINEAGE_COLUMNS,
        "lane",
        "cost_gbp",
        "cost_per_tonne",
        "baseline",
        "deviation",
        "impact_score"
    )
