"""Row-wise arithmetic across columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicframe.functions._util import as_col


def row_sum(cols: Sequence, nulls: str) -> Column:
    """Sum across columns.

    ``nulls="strict"``: null if any input is null.  ``nulls="skip"``: missing
    cells count as 0, so an all-missing row sums to 0.
    """
    if nulls not in ("strict", "skip"):
        raise ValueError("nulls must be 'strict' or 'skip'")
    parts = [as_col(c) for c in cols]
    if nulls == "skip":
        parts = [F.coalesce(p, F.lit(0)) for p in parts]
    out = parts[0]
    for p in parts[1:]:
        out = out + p
    return out


def row_null_count(cols: Sequence) -> Column:
    """Number of missing cells in the row."""
    out = F.lit(0)
    for c in cols:
        out = out + as_col(c).isNull().cast("int")
    return out


def row_max(cols: Sequence) -> Column:
    """Largest non-null value across columns."""
    return F.greatest(*[as_col(c) for c in cols])
