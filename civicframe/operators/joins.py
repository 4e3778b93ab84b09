"""Joins used by the profiles.

Every join is an equi-join on one to three keys.  Lookup tables that are
fixed by definition (codebooks, locale and grade-span lookups) are broadcast;
tables that grow with the data are left to Spark, whose size statistics and
adaptive execution pick a broadcast only when the side is measured small and
fall back to a sort-merge join otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _cond(left: DataFrame, right: DataFrame, on: Sequence[str], null_safe: bool):
    conds = []
    for k in on:
        conds.append(left[k].eqNullSafe(right[k]) if null_safe else left[k] == right[k])
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def lookup(df: DataFrame, dim: DataFrame, on: Sequence[str], fixed: bool = False,
           null_safe: bool = False) -> DataFrame:
    """Left join adding the columns of ``dim``; ``fixed`` marks a bounded lookup
    table that may be broadcast."""
    on = list(on)
    right = F.broadcast(dim) if fixed else dim
    if not null_safe:
        return df.join(right, on=on, how="left")
    joined = df.join(right, _cond(df, right, on, True), "left")
    return joined.select(*[df[c] for c in df.columns], *[right[c] for c in dim.columns if c not in on])


def conform_to_roster(df: DataFrame, roster: DataFrame, on: Sequence[str]) -> DataFrame:
    """Keep exactly the roster's entities: drop unknown ones, add null rows for
    absent ones (a right join, not a semi-join)."""
    return roster.join(df, on=list(on), how="left")


def merge_metrics(frames: Sequence[DataFrame], on: Sequence[str], roster: DataFrame | None = None) -> DataFrame:
    """Full outer merge of metric tables that are unique on ``on``, in one shuffle.

    Instead of a chain of full joins (each one reshuffling), the tables are
    stacked by name and collapsed with one ``groupBy(on)``; every column comes
    from exactly one table, so taking its non-null value per key is the merge.
    With a ``roster`` the result is kept to the roster's keys (rows absent
    from every metric get nulls), still in the same shuffle.
    """
    on = list(on)
    cols: list[str] = []
    sources = ([roster] if roster is not None else []) + list(frames)
    for f in sources:
        for c in f.columns:
            if c not in on and c not in cols:
                cols.append(c)
    parts = [f.withColumn("_in_roster", F.lit(0)) for f in frames]
    if roster is not None:
        parts.append(roster.withColumn("_in_roster", F.lit(1)))
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    merged = stacked.groupBy(*on).agg(
        F.max("_in_roster").alias("_in_roster"), *[F.max(c).alias(c) for c in cols]
    )
    if roster is not None:
        merged = merged.filter(F.col("_in_roster") == 1)
    return merged.select(*on, *cols)


def merge_metrics_by_joins(frames: Sequence[DataFrame], on: Sequence[str]) -> DataFrame:
    """Chain of full outer joins (duplicate keys multiply); the general form."""
    out = frames[0]
    for f in frames[1:]:
        out = out.join(f, on=list(on), how="full")
    return out


def chain_lookup(df: DataFrame, hops: Sequence[tuple[DataFrame, Sequence[str], bool]]) -> DataFrame:
    """Resolve an attribute in several left-join hops (name -> locale -> urbanicity)."""
    out = df
    for dim, on, fixed in hops:
        out = lookup(out, dim, on, fixed=fixed)
    return out


def rekey(df: DataFrame, crosswalk: DataFrame, source: str, target: str) -> DataFrame:
    """Move rows to another key through a crosswalk; rows without a target are dropped."""
    xw = crosswalk.select(F.col(source), F.col(target)).filter(F.col(target).isNotNull())
    return df.join(xw, on=source, how="inner")


def attach_by_name(roster: DataFrame, records: DataFrame, name_left: str, name_right: str,
                   extra_keys: Sequence[str] = (), require_match: bool = False) -> DataFrame:
    """Attach records to roster rows whose normalised names agree.

    Names match after tidying white space and case-folding; ``require_match``
    drops roster rows without a record, otherwise they keep one null row.
    """
    from civicframe.functions import normalize_name

    left = roster.withColumn("_name_key", normalize_name(F.col(name_left)))
    right = records.withColumn("_name_key", normalize_name(F.col(name_right))).drop(name_right)
    out = left.join(right, on=["_name_key", *extra_keys], how="inner" if require_match else "left")
    return out.drop("_name_key")
