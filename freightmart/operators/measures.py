"""Governed measures: each metric is defined once and can be grouped by any movement column.

A measure is either additive or the ratio of two additive measures. Subtotals are therefore rolled up from
finer-grained totals, never computed by averaging averages.
"""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightmart.frames import aggregate
from freightmart.functions.decimals import decimal_multiply, ratio, rounded_ratio
from freightmart.functions.literals import quote

IN_SCOPE = "include_flag"
IS_PRICED = "tonnes > 0 AND cost_gbp > 0"
# At this accuracy, a percentile sketch has a rank error of at most 0.1% of the group's row count.
SKETCH_ACCURACY = 1000

DIMENSIONS = (
    "feed",
    "mode",
    "provider",
    "trip_type",
    "carrier",
    "lane",
    "commodity",
    "customer",
    "region",
    "equipment_type",
)

_EMPTY_SHARE = "(100 - utilisation_pct) * 0.01"

# A multi-leg road order repeats its weight on every leg, so total_tonnes counts tonnes moved, not tonnes ordered.
ADDITIVE_MEASURES = {
    "loads": "count(1)",
    "total_tonnes": "sum(tonnes)",
    "total_cost_gbp": "sum(cost_gbp)",
    "costed_loads": "count(cost_gbp)",
    "measured_loads": "count_if(utilisation_in_range)",
    "utilisation_points": "sum(utilisation_pct) FILTER (WHERE utilisation_in_range)",
    "loads_under_40pct": "count_if(utilisation_pct < 40)",
    "loads_40_to_60pct": "count_if(utilisation_pct >= 40 AND utilisation_pct < 60)",
    "loads_60_to_100pct": "count_if(utilisation_pct BETWEEN 60 AND 100)",
    "loads_under_60pct_util": "count_if(utilisation_pct < 60)",
    "loads_over_100pct": "count_if(utilisation_pct > 100)",
    "empty_space_cost_gbp": f"sum({decimal_multiply('cost_gbp', _EMPTY_SHARE, 12)}) FILTER (WHERE utilisation_in_range)",
}

# cost_per_load divides by all loads; avg_cost_per_load only by loads with a non-null cost.
RATIO_MEASURES = {
    "cost_per_tonne": ("total_cost_gbp", "total_tonnes"),
    "cost_per_load": ("total_cost_gbp", "loads"),
    "avg_cost_per_load": ("total_cost_gbp", "costed_loads"),
    "avg_utilisation_pct": ("utilisation_points", "measured_loads"),
}


def is_measure(name: str) -> bool:
    return name in ADDITIVE_MEASURES or name in RATIO_MEASURES


def rounded_measure_expr(measure: str, scale: int, alias: str | None = None) -> str:
    """Build a select expression that computes the measure from its total columns, with exact rounding."""
    expr = (
        rounded_ratio(*RATIO_MEASURES[measure], scale)
        if measure in RATIO_MEASURES
        else f"round({measure}, {scale})"
    )
    return f"{expr} AS {alias or measure}"


def aggregate_totals(
    movements: DataFrame, measures: Sequence[str], dimensions: Sequence[str]
) -> DataFrame:
    """Compute the additive totals required by ``measures``, grouped by ``dimensions``."""
    return aggregate(movements, dimensions, _base_aggregates(measures))


def roll_up_totals(
    totals: DataFrame, measures: Sequence[str], dimensions: Sequence[str]
) -> DataFrame:
    """Like ``aggregate_totals``, but roll up totals that are pre-aggregated at a finer grain."""
    return aggregate(totals, dimensions, _rollup_aggregates(measures))


def slice_measures(
    movements: DataFrame,
    measures: Sequence[str],
    dimensions: Sequence[str] = (),
    where: str = IN_SCOPE,
) -> DataFrame:
    """Compute ``measures`` grouped by ``dimensions`` for the movements matching ``where``."""
    return aggregate_totals(movements.filter(where), measures, dimensions).selectExpr(
        *dimensions, *map(_unrounded_measure_expr, measures)
    )


def slice_totals(
    totals: DataFrame, measures: Sequence[str], dimensions: Sequence[str]
) -> DataFrame:
    """Like ``slice_measures``, but use totals that are pre-aggregated at a finer grain."""
    return roll_up_totals(totals, measures, dimensions).selectExpr(
        *dimensions, *map(_unrounded_measure_expr, measures)
    )


def slice_by_each_dimension(
    movements: DataFrame,
    measures: Sequence[str],
    dimensions: Sequence[str] = DIMENSIONS,
    where: str = IN_SCOPE,
) -> DataFrame:
    """Compute ``measures`` for each string dimension separately, in one pass and one shuffle."""
    totals = _aggregate_grouping_sets(
        movements.filter(where),
        [[name] for name in dimensions],
        _base_aggregates(measures),
    )
    value_expr = f"coalesce({', '.join(dimensions)}) AS dimension_value"
    return totals.selectExpr(
        "grain AS dimension", value_expr, *map(_unrounded_measure_expr, measures)
    )


def slice_with_subtotals(
    movements: DataFrame,
    measures: Sequence[str],
    dimensions: Sequence[str],
    where: str = IN_SCOPE,
) -> DataFrame:
    """Compute ``measures`` over the cube of ``dimensions``; ``grain`` identifies each row's grouping set.

    Movements are aggregated once at the finest grain, so only those totals are expanded across the grouping sets.
    """
    base_totals = aggregate_totals(movements.filter(where), measures, dimensions)
    grouping_sets = [
        subset
        for size in range(len(dimensions), -1, -1)
        for subset in combinations(dimensions, size)
    ]
    subtotals = _aggregate_grouping_sets(
        base_totals, grouping_sets, _rollup_aggregates(measures)
    )
    return subtotals.selectExpr(
        "if(grain = '', 'total', grain) AS grain",
        *dimensions,
        *map(_unrounded_measure_expr, measures),
    )


def aggregate_with_grand_total(
    df: DataFrame, key: str, agg_exprs: Mapping[str, str]
) -> DataFrame:
    """Compute additive aggregates by ``key``, plus an ``ALL`` grand total row that is present even for empty input."""
    group_totals = aggregate(df, [key], agg_exprs).selectExpr(
        f"explode(array({key}, 'ALL')) AS {key}", *agg_exprs
    )
    empty_total = aggregate(df.limit(0), [], agg_exprs).selectExpr(
        f"'ALL' AS {key}", *agg_exprs
    )
    return aggregate(
        group_totals.union(empty_total),
        [key],
        {name: f"sum({name})" for name in agg_exprs},
    )


def slice_with_grand_total(
    movements: DataFrame, measures: Sequence[str], dimension: str
) -> DataFrame:
    """Compute ``measures`` grouped by one dimension, plus an ``ALL`` grand total row."""
    totals = aggregate_with_grand_total(
        movements, dimension, _base_aggregates(measures)
    )
    return totals.selectExpr(dimension, *map(_unrounded_measure_expr, measures))


def count_distinct_by_dimension(
    movements: DataFrame, columns_by_alias: Mapping[str, str], dimensions: Sequence[str]
) -> DataFrame:
    """Compute exact distinct counts of the given columns, per dimension value and overall (``all``).

    Distinct counts are not additive, so the movements are first deduplicated map-side and only the distinct rows
    are exploded across dimensions.
    """
    value_structs = ", ".join(
        f"struct({quote(name)} AS name, {column} AS value)"
        for name, column in columns_by_alias.items()
    )
    distinct_values = movements.selectExpr(
        *dimensions, f"inline(array({value_structs}))"
    ).distinct()
    overall_struct = "struct('all' AS dimension, string(NULL) AS dimension_value)"
    dimension_structs = ", ".join(
        f"struct({quote(name)} AS dimension, {name} AS dimension_value)"
        for name in dimensions
    )
    exploded = distinct_values.selectExpr(
        f"inline(array({dimension_structs}, {overall_struct}))", "name", "value"
    ).distinct()
    overall_placeholder = movements.sparkSession.sql(
        f"SELECT inline(array({overall_struct})), NULL, NULL"
    )
    count_exprs = {
        name: f"count(value) FILTER (WHERE name = {quote(name)})"
        for name in columns_by_alias
    }
    return aggregate(
        exploded.union(overall_placeholder),
        ["dimension", "dimension_value"],
        count_exprs,
    )


def _base_aggregates(measures: Sequence[str]) -> dict[str, str]:
    """Map each additive total required by ``measures`` to its aggregate expression over movements."""
    unknown = [name for name in measures if not is_measure(name)]
    if unknown:
        raise ValueError(
            f"Unknown measures {unknown}; choose from {[*ADDITIVE_MEASURES, *RATIO_MEASURES]}"
        )
    return {
        total: ADDITIVE_MEASURES[total]
        for name in measures
        for total in RATIO_MEASURES.get(name, (name,))
    }


def _rollup_aggregates(measures: Sequence[str]) -> dict[str, str]:
    return {total: f"sum({total})" for total in _base_aggregates(measures)}


def _unrounded_measure_expr(measure: str) -> str:
    return (
        f"{ratio(*RATIO_MEASURES[measure])} AS {measure}"
        if measure in RATIO_MEASURES
        else measure
    )


def _aggregate_grouping_sets(
    df: DataFrame, grouping_sets: Sequence[Sequence[str]], agg_exprs: Mapping[str, str]
) -> DataFrame:
    """Aggregate over several grouping sets at once; ``grain`` holds each row's comma-separated dimension names."""
    dimensions = list(dict.fromkeys(name for grain in grouping_sets for name in grain))
    grain_exprs = ", ".join(
        f"if(grouping({name}) = 0, {quote(name)}, NULL)" for name in dimensions
    )
    return df.groupingSets([list(grain) for grain in grouping_sets], *dimensions).agg(
        F.expr(f"concat_ws(',', {grain_exprs}) AS grain"),
        *(F.expr(f"{sql} AS {name}") for name, sql in agg_exprs.items()),
    )
