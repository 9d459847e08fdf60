"""Rule-based cost leakage detection for in-scope movements, with findings scored by financial impact."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightmart.frames import aggregate, join_lookup, join_skewed_lookup
from freightmart.functions.decimals import (
    QUOTIENT_TYPE,
    exact_difference,
    exact_sum,
    decimal_multiply,
    decimal_divide,
)
from freightmart.functions.literals import quote
from freightmart.operators.measures import IN_SCOPE, IS_PRICED, SKETCH_ACCURACY
from freightmart.operators.normalise import LINEAGE_COLUMNS
from freightmart.operators.ranking import exact_median


@dataclass(frozen=True)
class Rule:
    """A predicate on a movement. If ``baseline`` is set, findings report how far ``tested`` deviates from it."""

    rule_id: str
    label: str
    condition: str
    tested: str = "NULL"
    baseline: str = "NULL"


_EXCESS_COST_PER_TONNE = exact_difference("cost_per_tonne", "median_cpt")

# Compare twice the excess with the median, because 1.5 times the median would need a tenth decimal place.
COST_SPIKE_RULE = Rule(
    "R1_COST_PER_TONNE_SPIKE",
    "Cost per tonne ≥ 50% above lane median",
    f"{IS_PRICED} AND median_cpt > 0 AND {exact_sum(_EXCESS_COST_PER_TONNE, _EXCESS_COST_PER_TONNE)} >= median_cpt",
    tested="cost_per_tonne",
    baseline="median_cpt",
)

# Row-level rules that need no lane history.
ROW_RULES = (
    Rule(
        "R2_COST_NO_TONNAGE",
        "Cost charged against zero / null tonnage",
        "cost_gbp > 0 AND tonnes <= 0",
    ),
    Rule(
        "R3_CREDIT_OR_CANCELLATION",
        "Negative / credit cost (cancellation or rebate)",
        "least(cost_gbp, cancellation_gbp) < 0",
    ),
    Rule(
        "R4_UNDER_UTILISED",
        "Load below 40% capacity utilisation",
        "cost_gbp > 0 AND utilisation_pct >= 0 AND utilisation_pct < 40",
        tested="utilisation_pct",
        baseline="40",
    ),
    Rule(
        "R5_UTILISATION_OVER_100",
        "Utilisation > 100% — capacity assumption or data error",
        "utilisation_pct > 100",
        tested="utilisation_pct",
        baseline="100",
    ),
)

RULES = (COST_SPIKE_RULE, *ROW_RULES)
SPIKE_INPUT_COLUMNS = ("include_flag", "lane", "tonnes", "cost_gbp", "cost_per_tonne")
RULE_INPUT_COLUMNS = (*SPIKE_INPUT_COLUMNS, "cancellation_gbp", "utilisation_pct")
FINDING_KEY = ("rule_id", "feed", *LINEAGE_COLUMNS)
DIGEST_INPUT_COLUMNS = (
    *FINDING_KEY,
    "carrier",
    "lane",
    "cost_gbp",
    "utilisation_pct",
    "impact_score",
)


def select_lane_prices(movements: DataFrame) -> DataFrame:
    """Select the lane and cost per tonne of the priced, in-scope movements used for lane medians."""
    return movements.filter(f"{IN_SCOPE} AND {IS_PRICED}").selectExpr(
        "lane", "cost_per_tonne"
    )


def lane_medians(movements: DataFrame) -> DataFrame:
    """Compute the exact per-lane median of ``select_lane_prices`` in one pass over the movements."""
    return exact_median(select_lane_prices(movements), ["lane"], "cost_per_tonne").toDF(
        "lane", "loads", "median_cpt"
    )


def approximate_lane_medians(prices: DataFrame) -> DataFrame:
    """Estimate per-lane medians of ``select_lane_prices`` with a one-pass sketch. Each is an observed lane price."""
    median = f"percentile_approx(cost_per_tonne, 0.5, {SKETCH_ACCURACY})"
    return aggregate(prices, ["lane"], {"loads": "count(1)", "median_cpt": median})


def apply_rules(movements: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per in-scope movement and matching rule, in one pass without a shuffle. Supports streaming."""
    finding_exprs = ", ".join(
        f"CASE WHEN {rule.condition} THEN struct({quote(rule.rule_id)} AS rule_id, {quote(rule.label)} AS rule_label,"
        f" try_cast({rule.tested} AS {QUOTIENT_TYPE}) AS tested, cast({rule.baseline} AS {QUOTIENT_TYPE}) AS baseline) END"
        for rule in rules
    )
    evaluated = movements.filter(IN_SCOPE).selectExpr(
        "*", f"explode(array({finding_exprs})) AS finding"
    )
    matched = evaluated.filter("finding IS NOT NULL").selectExpr(
        "* EXCEPT (finding)", "finding.*"
    )
    with_deviation = matched.selectExpr(
        "* EXCEPT (tested)",
        f"{decimal_divide(exact_difference('tested', 'baseline'), 'baseline')} AS deviation",
    )
    impact_score = decimal_multiply(
        "coalesce(abs(cost_gbp), 0)", "(coalesce(abs(deviation), 0) + 1)", 2
    )
    return with_deviation.selectExpr("*", f"{impact_score} AS impact_score")


def apply_rules_with_medians(
    movements: DataFrame, medians: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Join each lane's ``median_cpt`` from the stored ``medians``, then run ``apply_rules``."""
    with_baseline = join_skewed_lookup(
        movements, medians, ["lane"], weight="loads", how="left"
    )
    return apply_rules(with_baseline, rules).drop("median_cpt")


def aggregate_exposure(findings: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Aggregate finding counts and financial exposure by ``dimensions``, counting each movement once per group.

    ``overcharge_gbp`` is the amount by which cost spikes exceed the lane's median price for the same weight.
    """
    overcharge = exact_difference("cost_gbp", decimal_multiply("tonnes", "baseline", 9))
    movements = aggregate(
        findings,
        list(dict.fromkeys([*dimensions, "feed", *LINEAGE_COLUMNS])),
        {
            "findings": "count(1)",
            "exposure_gbp": "max(abs(cost_gbp))",
            "overcharge_gbp": f"sum({overcharge}) FILTER (WHERE rule_id = {quote(COST_SPIKE_RULE.rule_id)})",
        },
    )
    sums = {
        name: f"coalesce(sum({name}), 0)"
        for name in ("findings", "exposure_gbp", "overcharge_gbp")
    }
    return aggregate(movements, dimensions, {"flagged_loads": "count(1)", **sums})


def detect_anomalies(
    movements: DataFrame, medians: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Return all findings in ``movements``, which must include ``RULE_INPUT_COLUMNS``. Other columns pass through."""
    return apply_rules_with_medians(movements, medians, rules).selectExpr(
        "*", "current_timestamp() AS computed_at"
    )


def digest(findings: DataFrame, limit: int | None) -> DataFrame:
    """Return the top ``limit`` findings (all if None), in descending order of impact score rounded to whole pounds."""
    ranked = findings.orderBy(F.round("impact_score").desc(), *FINDING_KEY)
    return (ranked if limit is None else ranked.limit(limit)).selectExpr(
        *("rule_id", "feed", "carrier", "lane", "round(cost_gbp, 2) AS cost_gbp"),
        *("utilisation_pct", "round(impact_score) AS impact_score"),
    )


def diff_findings(
    old: DataFrame, new: DataFrame, reloaded_files: DataFrame
) -> DataFrame:
    """Return one row per OPENED, CLEARED or RESCORED finding, with its old and new baseline and score."""

    def pack_values(findings: DataFrame, alias: str) -> DataFrame:
        return findings.selectExpr(
            *FINDING_KEY, f"struct(lane, baseline, impact_score) AS {alias}"
        )

    joined = pack_values(old, "old").join(
        pack_values(new, "new"), list(FINDING_KEY), "full"
    )
    changed = joined.filter(
        "old IS NULL OR new IS NULL OR NOT old.impact_score <=> new.impact_score"
    )
    flagged = join_lookup(
        changed,
        reloaded_files.selectExpr("*", "true AS reloaded"),
        reloaded_files.columns,
        "left",
    )
    return flagged.selectExpr(
        *FINDING_KEY,
        "CASE WHEN old IS NULL THEN 'OPENED' WHEN new IS NULL THEN 'CLEARED' ELSE 'RESCORED' END AS change_type",
        "coalesce(new.lane, old.lane) AS lane",
        "reloaded IS TRUE AS file_reloaded",
        *(
            f"{side}.{field} AS {side}_{field}"
            for field in ("baseline", "impact_score")
            for side in ("old", "new")
        ),
    )
