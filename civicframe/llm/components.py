"""Connected components of a large graph by distributed union-find."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicframe.llm.staging import saved


def _settled(edges: DataFrame) -> bool:
    """Whether every node hangs on one other node that itself hangs on none."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("u").alias("id"), F.lit(1).alias("up")),
                                          F.struct(F.col("v").alias("id"), F.lit(0).alias("up")))).alias("e")).select("e.*")
    return ends.groupBy("id").agg(F.sum("up").alias("up"), F.min("up").alias("low")).where("up > 1 or (up = 1 and low = 0)").isEmpty()


def connected(links: DataFrame, folder: str) -> DataFrame:
    """Give each linked id the smallest id that it can reach.

    ``links`` has two long columns.  Each pass joins every node's larger
    neighbours to the smallest node it knows, and then its smaller neighbours
    too, which halves the depth of the trees.  Passes end when all trees
    have depth one.  Each pass is a written table under ``folder``, so a lost
    executor costs one pass at most.  Returns ``id`` and ``component`` for
    every linked id but the roots themselves.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = saved(links.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), f"{folder}/links")
    turn = 0
    while not _settled(edges):
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u")
                 .select(F.explode(F.array(F.struct("v", "m"), F.struct(F.col("u").alias("v"), "m"))).alias("e"))
                 .select(F.col("e.v").alias("u"), F.col("e.m").alias("v")).where("u != v").distinct())
        edges = saved(small, f"{folder}/pass{turn}")
        turn += 1
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
