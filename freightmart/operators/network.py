"""Model lanes as a directed graph and find the cheapest multi-leg path from a site to every reachable place."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightmart.frames import aggregate, join_lookup
from freightmart.functions.decimals import rounded_ratio
from freightmart.operators.measures import (
    IN_SCOPE,
    IS_PRICED,
    RATIO_MEASURES,
    aggregate_totals,
)
from freightmart.operators.normalise import BOTH_ENDS_KNOWN
from freightmart.sources.scratch import keep_only_result, materialise

_PRICE_TYPE = "decimal(36,2)"


def build_priced_edges(movements: DataFrame) -> DataFrame:
    """Build one directed edge per origin-destination pair, with its ``loads`` and ``price`` per tonne."""
    eligible = movements.filter(
        f"{IN_SCOPE} AND {IS_PRICED} AND {BOTH_ENDS_KNOWN} AND origin <> destination"
    )
    edge_totals = aggregate_totals(
        eligible, ["loads", "cost_per_tonne"], ["origin", "destination"]
    )
    price_expr = rounded_ratio(*RATIO_MEASURES["cost_per_tonne"], 2)
    return edge_totals.selectExpr(
        "origin",
        "destination",
        "loads",
        f"cast({price_expr} AS {_PRICE_TYPE}) AS price",
    )


def find_busiest_origin(edges: DataFrame) -> DataFrame:
    """Return the single ``start_place`` with the most outbound loads."""
    origins = aggregate(edges, ["origin AS start_place"], {"loads": "sum(loads)"})
    return origins.orderBy(F.desc("loads"), "start_place").limit(1).drop("loads")


@keep_only_result
def cheapest_chains(edges: DataFrame, source_nodes: DataFrame) -> DataFrame:
    """Find the cheapest path from each ``start_place`` to every other reachable place, preferring fewer ``legs`` on ties.

    Runs Bellman-Ford over materialised ``edges``. Each iteration extends only the paths improved by the previous one
    and is written to shared storage, which truncates the query plan and limits recomputation after an executor loss
    to one iteration. Prices are non-negative, so the loop always converges.
    """
    initial_exprs = [
        "start_place AS place",
        f"cast(0 AS {_PRICE_TYPE}) AS cost",
        "0L AS legs",
        "true AS is_new",
    ]
    best_paths = materialise(source_nodes.selectExpr("start_place", *initial_exprs))
    outgoing_edges = edges.selectExpr("origin AS place", "destination", "price")
    while not (frontier := best_paths.filter("is_new")).isEmpty():
        candidates = join_lookup(outgoing_edges, frontier, ["place"]).selectExpr(
            "start_place",
            "destination",
            f"cast(cost + price AS {_PRICE_TYPE})",
            "legs + 1",
            "true",
        )
        known_paths = best_paths.selectExpr("* EXCEPT (is_new)", "false AS is_new")
        # false sorts first, so a candidate that ties with the known path does not count as an improvement.
        min_paths = aggregate(
            known_paths.union(candidates),
            ["start_place", "place"],
            {"chain": "min(struct(cost, legs, is_new))"},
        )
        best_paths = materialise(
            min_paths.selectExpr("start_place", "place", "chain.*")
        )
    paths = best_paths.filter("legs > 0").selectExpr(
        "start_place", "place AS destination", "cost AS chain_cost_per_tonne", "legs"
    )
    direct_costs = edges.selectExpr(
        "origin AS start_place", "destination", "price AS direct_cost_per_tonne"
    )
    return paths.join(direct_costs, ["start_place", "destination"], "left")
