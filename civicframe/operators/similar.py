"""Names that differ by a few typing errors, found without comparing every pair."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deletions(c: Column, most: int) -> Column:
    """Hashes of every text that is left when up to ``most`` characters of ``c`` are taken out.

    Two texts within ``most`` insertions, deletions and replacements of each other have at least one of these in common.
    The number grows with the length to the power ``most``: about 500 for 30 characters and two errors.
    """

    def without(text: Column, start: Column, left: int) -> Column:
        # later deletions stand at or behind earlier ones, so that every choice of characters comes once
        places = F.when(F.length(text) >= start, F.sequence(start, F.length(text))).otherwise(F.array().cast("array<int>"))
        each = F.transform(places, lambda k: F.struct(k.alias("at"), F.concat(F.substring(text, F.lit(1), k - 1), F.substring(text, k + 1, F.length(text))).alias("text")))
        found = F.transform(each, lambda x: x["text"])
        return found if left == 1 else F.concat(found, F.flatten(F.transform(each, lambda x: without(x["text"], x["at"], left - 1))))

    variants = F.concat(F.array(c), without(c, F.lit(1), most)) if most else F.array(c)
    return F.array_distinct(F.transform(variants, lambda v: F.xxhash64(v)))


def nearest_names(names: DataFrame, known: DataFrame, by: str, name: str, most: int = 2) -> DataFrame:
    """For each distinct name, the known names of the same ``by`` at the smallest edit distance, if that is at most ``most``.

    Returns ``by``, ``name``, ``known_name`` and ``distance``.  Equal names are
    joined directly.  Only names without an equal go through the index of
    deletions, and only pairs with a deletion in common are compared.  That
    index has hundreds of rows for each name, so it is always shuffled: Spark
    judges it by the size of the names and would send it whole to every task.
    """
    left, right = (df.select(by, name).where(f"{name} is not null").distinct() for df in (names, known))
    equal = left.join(right, [by, name]).select(by, name, F.col(name).alias("known_name"), F.lit(0).alias("distance"))
    if not most:
        return equal
    index = lambda df, text: df.select(by, F.col(name).alias(text), F.explode(deletions(F.col(name), most)).alias("_part"))
    pairs = index(left.join(right, [by, name], "left_anti"), "_name").join(index(right, "known_name").hint("merge"), [by, "_part"]).select(by, "_name", "known_name").distinct()
    close = pairs.withColumn("distance", F.levenshtein("_name", "known_name", most)).where("distance >= 0")
    nearest = close.groupBy(by, "_name").agg(F.min("distance").alias("_nearest"))
    close = close.join(nearest, [by, "_name"]).where("distance = _nearest").select(by, F.col("_name").alias(name), "known_name", "distance")
    return equal.unionByName(close)
