"""Distributed connected components, computed without collecting the graph to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.llm.hubs import find_hot_keys, salted_join
from barloom.llm.tables import save_step


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``node`` and ``root`` for every non-root node of a two-column edge list.

    A component's root is its smallest id, and edges point from larger to smaller ids. Each
    iteration redirects a node's minimum edge to its grandparent (pointer jumping) and moves its
    other edges to the parents of both endpoints, until the graph is a star forest. Tree depth
    halves each time, so few iterations are needed. Minima are aggregated before each shuffle, and
    adjacency lists are never materialized.
    """
    edges = save_step(_orient_edges(edge_list.toDF("node", "parent")).distinct())
    while not _is_star_forest(edges):
        hot_keys = find_hot_keys(edges, *edges.columns)
        min_parents = save_step(
            edges.groupBy("node").agg(F.min("parent").alias("lowest"))
        )
        joined = salted_join(edges, min_parents, ["node"], hot_keys, ["parent"])
        grandparents = min_parents.toDF("parent", "above")
        joined = salted_join(
            joined, grandparents, ["parent"], hot_keys, ["node"], "left"
        )
        is_min_parent = F.col("parent") == F.col("lowest")
        next_edges = joined.select(
            F.when(is_min_parent, F.col("node"))
            .otherwise(F.col("lowest"))
            .alias("node"),
            F.coalesce("above", "parent").alias("parent"),
        )
        edges = save_step(_orient_edges(next_edges).distinct())
    return edges.toDF("node", "root")


def relabel(
    df: DataFrame, column: str, roots: DataFrame, hot_keys: DataFrame | None = None
) -> DataFrame:
    """Replace the ids in ``column`` with their roots, leaving unmatched ids unchanged."""
    joined = salted_join(
        df, roots.toDF(column, "label"), [column], hot_keys, df.columns, "left"
    )
    return joined.withColumn(column, F.coalesce("label", column)).select(*df.columns)


def compose_roots(first_roots: DataFrame, second_roots: DataFrame) -> DataFrame:
    """Compose two ``node`` to ``root`` mappings, where ``second_roots`` merges the roots of
    ``first_roots``."""
    first_roots = first_roots.toDF("node", "root")
    return relabel(
        first_roots, "root", second_roots, find_hot_keys(first_roots, "root")
    ).union(second_roots)


def _orient_edges(edges: DataFrame) -> DataFrame:
    columns = ("node", "parent")
    return (
        edges.filter("node != parent")
        .select(F.greatest(*columns), F.least(*columns))
        .toDF(*columns)
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("n")
    )
    return degrees.filter("is_child = 1 AND n > 1").count() == 0
