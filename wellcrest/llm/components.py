"""Connected components of links held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellcrest.functions.frames import materialise


def _least(edges: DataFrame) -> DataFrame:
    """Edges (u, v) with the least node ``m`` among u and its neighbours."""
    return edges.join(edges.groupBy("u").agg(F.min("v").alias("m")), "u").withColumn("m", F.least("u", "m"))


def components(links: DataFrame) -> DataFrame:
    """Every linked node with the least node of its component: (node, component).

    ``links`` has columns a and b. Each step first ties all larger neighbours of
    a node to its least neighbour, then all smaller ones, so long chains shrink
    to stars in a number of steps that grows with the logarithm of their length.
    """
    edges = materialise(
        links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links"
    )
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _least(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = _least(large)
        step = materialise(
            small.select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(small.select("u", F.col("m").alias("v"))).where("u <> v").distinct(),
            "links",
        )
        # Stars stay as they are: every node but the centres has one edge, to a centre.
        settled = step.join(edges, ["u", "v"], "left_anti").isEmpty() and edges.join(step, ["u", "v"], "left_anti").isEmpty()
        edges = step
        if settled:
            centres = edges.select(F.col("v").alias("node")).distinct().withColumn("component", F.col("node"))
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(centres)
