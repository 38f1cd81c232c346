"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from hirelake.llm.shared import saved_compactly


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node among it and its neighbours."""
    both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them; edges run from larger to smaller."""
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionAll(least.select("u", F.col("m").alias("v"))).where("u <> v").distinct()


def components(edges: DataFrame) -> DataFrame:
    """For edges (a, b): every node with the smallest node of its component, as (node, root).

    The two star steps repeat until only stars are left, about log(n) times on long chains and once or
    twice on groups. Each aggregation combines before its shuffle, and the joins are plain
    equi-joins whose hot keys adaptive execution splits. Nodes without an edge are left out.
    """
    a, b = edges.columns
    now = edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    while True:
        now = saved_compactly(_small_star(_large_star(now)))
        ends = now.select(F.col("u").alias("node"), F.lit(1).alias("links"), F.lit(0).alias("held")).unionAll(now.select("v", F.lit(0), F.lit(1)))
        if ends.groupBy("node").agg(F.sum("links").alias("links"), F.max("held").alias("held")).where("links + held > 1").isEmpty():
            break  # every node is either a root or linked to one root alone
    roots = now.select("v").distinct().select(F.col("v").alias("node"), F.col("v").alias("root"))
    return now.select(F.col("u").alias("node"), F.col("v").alias("root")).unionAll(roots)
