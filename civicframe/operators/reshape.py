"""Stacking, wide/long reshaping and splitting rows."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stack_tables(frames: Sequence[DataFrame]) -> DataFrame:
    """Union by column name keeping duplicates; missing columns become null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def to_long(df: DataFrame, ids: Sequence[str], cols: Sequence[str], key: str = "item",
            value: str = "value", cast: str | None = None, strip_prefix: str | None = None) -> DataFrame:
    """Wide to long, keeping null cells.  Values are cast to one type first."""
    src = df
    if cast is not None:
        src = src.withColumns({c: F.col(c).cast(cast) for c in cols})
    out = src.unpivot(list(ids), list(cols), key, value)
    if strip_prefix:
        out = out.withColumn(key, F.regexp_replace(F.col(key), "^" + strip_prefix, ""))
    return out


def to_wide(df: DataFrame, ids: Sequence[str], key: str, levels: Sequence, values: Sequence[str],
            prefix: str = "", fill=None, name_first: bool = True) -> DataFrame:
    """Long to wide for one or several value columns, with the levels passed in.

    Column names are ``<prefix><value>_<level>`` (or ``<prefix><level>`` for one
    value column).  Cells are expected unique; ``fill`` replaces absent cells.
    """
    aggs = []
    for lvl in levels:
        for v in values:
            if len(values) == 1:
                name = f"{prefix}{lvl}"
            else:
                name = f"{prefix}{v}_{lvl}" if name_first else f"{prefix}{lvl}_{v}"
            cell = F.max(F.when(F.col(key) == F.lit(lvl), F.col(v)))
            if fill is not None:
                cell = F.coalesce(cell, F.lit(fill))
            aggs.append(cell.alias(name))
    return df.groupBy(*ids).agg(*aggs)


def to_wide_compound(df: DataFrame, ids: Sequence[str], keys: Sequence[str], levels: Sequence[Sequence],
                     value: str, prefix: str = "", sep: str = "_") -> DataFrame:
    """Spread several keys (measure x subject x band) into composed column names.

    Rows with a null key are dropped; ``levels`` lists the level tuples to emit.
    """
    keyed = df.dropna(subset=list(keys))
    aggs = []
    for lv in levels:
        cond = None
        for k, v in zip(keys, lv):
            c = F.col(k) == F.lit(v)
            cond = c if cond is None else cond & c
        name = prefix + sep.join(str(v) for v in lv)
        aggs.append(F.max(F.when(cond, F.col(value))).alias(name))
    return keyed.groupBy(*ids).agg(*aggs)


def split_rows(df: DataFrame, c: str, sep: str, name: str | None = None, position: str | None = None) -> DataFrame:
    """One row per piece between literal separators, kept untrimmed; a null stays one row."""
    name = name or c
    parts = F.split(F.col(c), re.escape(sep))
    if position is None:
        return df.withColumn(name, F.explode_outer(parts))
    others = [x for x in df.columns if x != c]
    return df.select(*others, F.posexplode_outer(parts).alias("_pos", name)).withColumn(
        position, (F.col("_pos") + 1).cast("int")
    ).drop("_pos")
