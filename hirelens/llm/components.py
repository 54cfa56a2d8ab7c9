"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.llm.storage import materialise


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the edges (``a``, ``b``), both bigint.

    Alternates two steps until every node has a single edge, to the smallest node of its
    component: every node hands its larger neighbours, then its smaller ones, to the smallest node
    it knows. Edges that are like that from the start need no step. Neighbours are
    reduced to their minimum before the shuffle, so a node with very many edges
    is never gathered in one task.
    """
    def relink(e: DataFrame, larger: bool) -> DataFrame:
        least = e.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("m", "u"))
        kept = e.where("v > u" if larger else "v < u")
        joined = kept.join(least, "u").select(F.col("v").alias("x"), F.col("m").alias("y"))
        if not larger:
            joined = joined.unionByName(least.where("m < u").select(F.col("u").alias("x"), F.col("m").alias("y")))
        return joined.where("x <> y").distinct()

    current = materialise(edges.where("a <> b").select(F.greatest("a", "b").alias("x"), F.least("a", "b").alias("y"))
                          .distinct(), "edges")
    while True:
        ends = current.select(F.col("x").alias("u"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
            current.select(F.col("y").alias("u"), F.lit(0).alias("up"), F.lit(1).alias("down")))
        between = ends.groupBy("u").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up > 0 AND up + down > 1")
        if not between.count():
            return current.select(F.col("x").alias("node"), F.col("y").alias("component")).unionByName(
                current.select(F.col("y").alias("node"), F.col("y").alias("component"))).distinct()
        both = current.select(F.col("x").alias("u"), F.col("y").alias("v")).unionByName(
            current.select(F.col("y").alias("u"), F.col("x").alias("v")))
        large = relink(both, larger=True)
        small = relink(large.select(F.greatest("x", "y").alias("u"), F.least("x", "y").alias("v")), larger=False)
        current = materialise(small, "edges")
