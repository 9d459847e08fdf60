"""Pricing models fitted on historical bills: implied carrier rate cards and expected cost per leg."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from freightmart.frames import aggregate, join_skewed_lookup
from freightmart.operators.measures import IN_SCOPE, IS_PRICED
from freightmart.operators.normalise import LINEAGE_COLUMNS
from freightmart.sources.scratch import materialise

MIN_RATE_CARD_LOADS = 30
HELD_OUT_MONTHS = 2

_BILL_COLUMNS = (*LINEAGE_COLUMNS, "movement_date", "cost_gbp")
# Grouping keys for the price factors. Each factor is fitted in order, on the residuals of the previous ones.
_FACTOR_GROUPS = (
    ("distance_band", "weight_band"),
    ("carrier",),
    ("origin", "destination"),
)
# Pseudo-count of zero-residual legs added to each group, which shrinks rare groups towards a factor of 1.
_PRIOR_LEGS = 3
# Clip residuals to this magnitude (natural log scale) to limit the influence of a mistyped bill.
_RESIDUAL_CAP = 0.5


def fit_rate_cards(
    movements: DataFrame, min_loads: int = MIN_RATE_CARD_LOADS
) -> DataFrame:
    """Fit a least-squares regression of cost on distance per feed and carrier, and report its RMSE."""
    billed = movements.filter(
        f"{IN_SCOPE} AND carrier IS NOT NULL AND cost_gbp > 0 AND distance_miles > 0"
    )
    moments = aggregate(
        billed.selectExpr(
            "feed",
            "carrier",
            "double(cost_gbp) AS cost",
            "double(distance_miles) AS miles",
        ),
        ["feed", "carrier"],
        {
            "loads": "count(1)",
            "distances_vary": "min(miles) < max(miles)",
            "mean_cost": "avg(cost)",
            "mean_miles": "avg(miles)",
            "cost_variance": "var_pop(cost)",
            "covariance": "covar_pop(cost, miles)",
            "slope": "try_divide(covar_pop(cost, miles), var_pop(miles))",
        },
    )
    return moments.filter(f"loads >= {min_loads} AND distances_vary").selectExpr(
        "feed",
        "carrier",
        "loads",
        "mean_cost - slope * mean_miles AS fixed_charge_gbp",
        "slope AS rate_per_mile_gbp",
        "sqrt(greatest(cost_variance - slope * covariance, 0)) AS rmse_gbp",
    )


def filter_complete_legs(movements: DataFrame) -> DataFrame:
    """Return the in-scope movements that have a date and a positive cost, weight and distance."""
    legs = movements.filter(
        f"movement_date IS NOT NULL AND {IN_SCOPE} AND {IS_PRICED} AND distance_miles > 0"
    )
    return legs.selectExpr(
        *_BILL_COLUMNS, "distance_miles", "tonnes", "carrier", "origin", "destination"
    )


def split_holdout_months(
    legs: DataFrame, months: int = HELD_OUT_MONTHS
) -> tuple[DataFrame, DataFrame]:
    """Split legs into training and holdout sets, holding out the latest ``months`` calendar months with data."""
    distinct_months = legs.selectExpr(
        "unix_date(trunc(movement_date, 'month')) AS first_day"
    ).distinct()
    latest_months = distinct_months.orderBy("first_day", ascending=False).take(months)
    is_holdout = (
        f"unix_date(movement_date) >= {latest_months[-1].first_day}"
        if latest_months
        else "true"
    )
    return legs.filter(f"NOT {is_holdout}"), legs.filter(is_holdout)


@dataclass(frozen=True)
class LegCostModel:
    """Power-law model of cost on distance, with multiplicative factors for leg size, carrier and lane.

    Factors are stored as lookup tables rather than a coefficient list, so the model scales to any number of carriers
    and lanes. Unseen categories get a factor of 1.
    """

    intercept: float
    slope: float
    cheapest: float
    dearest: float
    factors: tuple[DataFrame, ...]

    @classmethod
    def fit(cls, legs: DataFrame) -> "LegCostModel | None":
        """Fit on materialised ``filter_complete_legs`` output, with one aggregation per factor; return None if empty."""
        baseline = _add_features(legs).selectExpr(
            "coalesce(regr_intercept(ln(cost_gbp), log_miles), avg(ln(cost_gbp)))",
            "coalesce(regr_slope(ln(cost_gbp), log_miles), 0)",
            "double(min(cost_gbp))",
            "double(max(cost_gbp))",
        )
        intercept, slope, min_cost, max_cost = baseline.first()
        if intercept is None:
            return None
        residual = f"greatest(-{_RESIDUAL_CAP}D, least({_RESIDUAL_CAP}D, ln(cost_gbp) - log_cost))"
        model = cls(intercept, slope, min_cost, max_cost, ())
        for group_keys in _FACTOR_GROUPS:
            agg_exprs = {
                "legs": "count(1)",
                "log_factor": f"sum({residual}) / (count(1) + {_PRIOR_LEGS})",
            }
            factor = materialise(
                aggregate(model._with_log_cost(legs), group_keys, agg_exprs)
            )
            model = cls(intercept, slope, min_cost, max_cost, (*model.factors, factor))
        return model

    def predict(self, legs: DataFrame) -> DataFrame:
        """Return each leg's bill with ``expected_cost_gbp``, rounded to the penny and clipped to the training range."""
        prediction_expr = f"greatest({self.cheapest!r}D, least({self.dearest!r}D, round(exp(log_cost), 2)))"
        return self._with_log_cost(legs).selectExpr(
            *_BILL_COLUMNS, f"{prediction_expr} AS expected_cost_gbp"
        )

    def _with_log_cost(self, legs: DataFrame) -> DataFrame:
        df = _add_features(legs).selectExpr(
            "*", f"{self.intercept!r}D + {self.slope!r}D * log_miles AS log_cost"
        )
        for factor, join_keys in zip(self.factors, _FACTOR_GROUPS):
            df = join_skewed_lookup(
                df, factor, join_keys, weight="legs", how="left"
            ).selectExpr(
                "* EXCEPT (log_cost, log_factor)",
                "log_cost + coalesce(log_factor, 0) AS log_cost",
            )
        return df


def predict_costs(history: DataFrame, legs: DataFrame) -> DataFrame:
    """Predict each leg's cost with a model fitted only on ``history``; return no rows if ``history`` is empty."""
    model = LegCostModel.fit(history)
    if model is None:
        return legs.limit(0).selectExpr(
            *_BILL_COLUMNS, "double(NULL) AS expected_cost_gbp"
        )
    return model.predict(legs)


def _add_features(legs: DataFrame) -> DataFrame:
    return legs.selectExpr(
        "*",
        "ln(distance_miles) AS log_miles",
        "floor(2 * ln(distance_miles)) AS distance_band",
        "floor(4 * ln(tonnes)) AS weight_band",
    )
