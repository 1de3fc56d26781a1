"""Connected components of a large graph, as repeated joins over its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparsemat.llm.texts import written


def _lowest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("low"))


def _hang_on_lowest(edges: DataFrame, every_neighbour: bool) -> DataFrame:
    """One contraction step over edges (a, b) with a > b.

    With ``every_neighbour``, each node's larger neighbours are linked to the
    smallest node around it; otherwise its smaller neighbours and itself are.
    """
    if every_neighbour:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = _lowest_neighbours(both).select("a", F.least("a", "low").alias("low"))
        linked = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        low = _lowest_neighbours(edges)
        others = edges.join(low, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        linked = others.unionByName(low.select("a", F.col("low").alias("b")))
    return linked.where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node but the roots.

    ``edges`` has two columns of the same type. Each pass at least halves the
    distance to the root, is written to shared storage, and never brings a
    component into one task; passes end when no edge changes.
    """
    a, b = edges.columns
    edges = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a != b").distinct()
    edges, before = written(edges, "edges"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        edges = written(_hang_on_lowest(_hang_on_lowest(edges, True), False), "edges")
