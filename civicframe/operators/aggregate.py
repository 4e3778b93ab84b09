"""Aggregations with explicit null policies.

Two policies sit side by side in district roll-ups: a *strict* sum is null as
soon as one input is missing (one blank child nulls its parent), a *skipping*
sum treats missing as zero.  The policy is always a required argument.
All aggregates here are partial-aggregation friendly, so a hot group is
combined map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicframe.functions import ratio, ten_thousandths
from civicframe.functions._util import as_col


def strict_sum(c) -> Column:
    """Sum that is null when any input row is null (or there are no rows)."""
    x = as_col(c)
    return F.when(F.count(x) == F.count(F.lit(1)), F.sum(x))


def skip_sum(c) -> Column:
    """Sum that skips nulls; an all-missing group sums to 0."""
    return F.coalesce(F.sum(as_col(c)), F.lit(0))


def sum_with(c, nulls: str) -> Column:
    if nulls == "strict":
        return strict_sum(c)
    if nulls == "skip":
        return skip_sum(c)
    raise ValueError("nulls must be 'strict' or 'skip'")


def group_sum(df: DataFrame, by: Sequence[str], cols: Sequence[str], nulls: str) -> DataFrame:
    """Sum many columns per group (or overall with ``by=[]``)."""
    aggs = [sum_with(c, nulls).alias(c) for c in cols]
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def group_count(df: DataFrame, by: Sequence[str], name: str = "n") -> DataFrame:
    """Rows per group."""
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias(name))


def group_mean(df: DataFrame, by: Sequence[str], cols: Sequence[str], digits: int | None = None) -> DataFrame:
    """Unweighted mean that skips nulls; null when all are missing.

    With ``digits`` it is rounded half to even, exactly for values of up to four places.
    """
    aggs = []
    for c in cols:
        if digits is None:
            mean = F.avg(as_col(c))
        else:
            mean = ratio(F.sum(ten_thousandths(c)), F.count(as_col(c)) * 10000, digits)
        aggs.append(mean.alias(c))
    return df.groupBy(*by).agg(*aggs)


def strict_median(c) -> Column:
    """Exact median (mean of the two middle values), null if any input is null."""
    x = as_col(c)
    return F.when(F.count(x) == F.count(F.lit(1)), F.median(x))


def group_median(df: DataFrame, by: Sequence[str], c: str) -> DataFrame:
    return df.groupBy(*by).agg(strict_median(c).alias(c))


def count_distinct_with_null(c) -> Column:
    """Distinct values, counting null as one more value when present."""
    x = as_col(c)
    return F.count_distinct(x) + F.max(x.isNull().cast("int"))


def count_distinct(df: DataFrame, by: Sequence[str], c: str, where: Column | None = None,
                   name: str = "n") -> DataFrame:
    """Exact distinct count per group, optionally of the rows meeting ``where``."""
    x = as_col(c) if where is None else F.when(where, as_col(c))
    return df.groupBy(*by).agg(F.count_distinct(x).alias(name))


def distinct_rows(df: DataFrame) -> DataFrame:
    return df.distinct()


def describe_column(c, digits: int = 2) -> list[Column]:
    """n, mean, sample sd, median, min, max and range of a numeric column.

    The mean divides the exact sum, so whole-number inputs round exactly.
    """
    x = as_col(c)
    n = F.count(x)
    return [
        n.alias("n"),
        ratio(F.sum(x), n, digits).alias("mean"),
        F.bround(F.stddev_samp(x), digits).alias("sd"),
        F.bround(F.median(x), digits).alias("median"),
        F.min(x).alias("min"),
        F.max(x).alias("max"),
        (F.max(x) - F.min(x)).alias("range"),
    ]


def describe(df: DataFrame, c: str, by: Sequence[str] = (), digits: int = 2) -> DataFrame:
    aggs = describe_column(c, digits)
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def ratio_of_sums(df: DataFrame, by: Sequence[str], num: str, den: str, nulls: str,
                  digits: int = 2, name: str = "ratio") -> DataFrame:
    """Pool numerator and denominator per group, then divide."""
    return (
        df.groupBy(*by)
        .agg(sum_with(num, nulls).alias(num), sum_with(den, nulls).alias(den))
        .withColumn(name, ratio(F.col(num), F.col(den), digits))
    )


def weighted_mean(df: DataFrame, by: Sequence[str], c: str, weight: str, name: str = "weighted_mean") -> DataFrame:
    """Sum(w * x) / sum(w) with strict nulls."""
    wx = as_col(weight) * as_col(c)
    return df.groupBy(*by).agg(
        F.try_divide(strict_sum(wx), strict_sum(weight)).alias(name)
    )


def majority_value(df: DataFrame, by: Sequence[str], c: str, name: str | None = None,
                   votes: str = "n_votes") -> DataFrame:
    """Most common non-null value per group; a tie goes to the smallest value.

    Votes are counted per (group, value) first, which combines map-side, and
    the winner is the minimum of ``(-votes, value)``.
    """
    name = name or c
    counted = df.groupBy(*by, c).agg(F.count(F.lit(1)).alias("_votes"))
    best = F.min(F.when(F.col(c).isNotNull(), F.struct((-F.col("_votes")).alias("v"), F.col(c).alias("x"))))
    return (
        counted.groupBy(*by)
        .agg(F.sum("_votes").alias("n_rows"), best.alias("_best"))
        .select(
            *by,
            "n_rows",
            F.col("_best.x").alias(name),
            F.coalesce(-F.col("_best.v"), F.lit(0)).cast("long").alias(votes),
        )
    )
