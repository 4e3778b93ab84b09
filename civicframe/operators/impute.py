"""Filling suppressed counts on wide rows (one column per part).

All of these are single projections: no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicframe.functions import ratio, row_null_count, row_sum


def impute_residual(df: DataFrame, parts: Sequence[str], total: str) -> DataFrame:
    """Each missing part gets ``(total - known parts) / number missing``.

    Unrounded and unclamped, so a part can come out fractional or negative.
    A missing total leaves the parts missing.
    """
    known = row_sum(parts, "skip")
    missing = row_null_count(parts)
    share = F.try_divide((F.col(total) - known).cast("double"), missing.cast("double"))
    return df.withColumns({p: F.coalesce(F.col(p).cast("double"), share) for p in parts})


def composition_shares(df: DataFrame, parts: Sequence[str], total: str, merge: Mapping[str, Sequence[str]] | None = None,
                       digits: int = 2, prefix: str = "pct_") -> DataFrame:
    """Share of each category in the total; ``merge`` adds categories before dividing."""
    groups = dict(merge or {})
    merged = {c for cs in groups.values() for c in cs}
    for p in parts:
        if p not in merged:
            groups.setdefault(p, [p])
    return df.withColumns(
        {f"{prefix}{name}": ratio(row_sum(cols, "strict"), F.col(total), digits) for name, cols in groups.items()}
    )


def subgroup_rate(df: DataFrame, parts: Sequence[str], den: str, fill: float = 3, digits: int = 2,
                  name: str = "rate") -> DataFrame:
    """Fill suppressed numerator parts with a constant, add them and divide by ``den``.

    The denominator is not filled: a missing total gives a missing rate.
    """
    num = row_sum([F.coalesce(F.col(p), F.lit(fill)) for p in parts], "strict")
    return df.withColumn(name, ratio(num, F.col(den), digits))
