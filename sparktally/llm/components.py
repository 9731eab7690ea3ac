"""Connected components of a graph that is held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktally.llm.shared import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for each node of ``edges`` (a, b); a component is its smallest node.

    In each round every node takes the name of its smallest neighbour's smallest
    neighbour, and the edges are renamed alike. Edges within one name go, so the
    graph shrinks until none is left. Renaming keeps what is connected connected.
    """
    edges = saved(edges.select("a", "b").where("a <> b").distinct(), "edges")
    names = None
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = saved(both.groupBy("a").agg(F.least("a", F.min("b")).alias("to")), "nearest")
        further = nearest.select(F.col("a").alias("to"), F.col("to").alias("then"))
        renamed = saved(nearest.join(further, "to").select("a", F.col("then").alias("to")), "renamed")
        if names is None:
            names = renamed.select(F.col("a").alias("node"), F.col("to").alias("component"))
        else:
            step = renamed.select(F.col("a").alias("component"), "to")
            names = names.join(step, "component", "left").select("node", F.coalesce("to", "component").alias("component"))
            names = saved(names, "names")
        ends = edges.join(renamed, "a").select(F.col("to").alias("x"), "b")
        ends = ends.join(renamed.select(F.col("a").alias("b"), F.col("to").alias("y")), "b")
        ends = ends.where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
        edges = saved(ends.distinct(), "edges")
    if names is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return names
