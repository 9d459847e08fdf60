"""Distributed connected components using hooking and shortcutting (Liu and Tarjan, 2019)."""

from pyspark.sql import DataFrame

from freightmart.frames import aggregate, join_skewed_lookup
from freightmart.sources.scratch import materialise


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``(vertex, root)`` for every vertex connected to a smaller one by the ``(child, parent)`` edges.

    Each iteration redirects a vertex's lowest edge to its grandparent, and every other edge to the lowest neighbours of
    its endpoints. The edge count never grows, no task loads a whole component, and a path of n vertices converges in
    about log n iterations. A root accumulates all edges of its component, so skew-aware joins are used to avoid
    shuffling the edges of high-degree vertices.
    """
    edges_df = _materialise_edges(
        edges_df.selectExpr("child AS one", "parent AS other", "true AS has_moved")
    )
    while not edges_df.filter("has_moved").isEmpty():
        vertices_df = _summarise_vertices(edges_df)
        joined_df = join_skewed_lookup(
            edges_df, vertices_df.toDF("child", "lowest", "degree"), ["child"], "degree"
        )
        joined_df = join_skewed_lookup(
            joined_df,
            vertices_df.toDF("parent", "grandparent", "degree"),
            ["parent"],
            "degree",
        )
        edges_df = _materialise_edges(
            joined_df.selectExpr(
                "if(parent = lowest, child, lowest) AS one",
                "coalesce(grandparent, parent) AS other",
                "parent != lowest OR grandparent IS NOT NULL AS has_moved",
            )
        )
    return edges_df.selectExpr("child AS vertex", "parent AS root")


def _summarise_vertices(edges_df: DataFrame) -> DataFrame:
    """Return each vertex with its lowest parent (null if it has none) and its degree."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, child, parent, parent, NULL) AS (vertex, parent)"
    )
    return materialise(
        aggregate(
            endpoints_df, ["vertex"], {"lowest": "min(parent)", "degree": "count(*)"}
        )
    )


def _materialise_edges(edges_df: DataFrame) -> DataFrame:
    endpoint_exprs = ("greatest(one, other) AS child", "least(one, other) AS parent")
    oriented_df = edges_df.filter("one != other").selectExpr(
        *endpoint_exprs, "has_moved"
    )
    return materialise(
        aggregate(oriented_df, ["child", "parent"], {"has_moved": "max(has_moved)"})
    )
