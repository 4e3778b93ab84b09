"""Lenient number parsing and exact half-to-even rounding.

Published reports write numbers as text with thousands commas, percent and
dollar signs, suppression stars and junk tokens.  Spark's ANSI ``cast`` throws
on such text and ``try_cast`` accepts ``NaN``, ``Inf`` and ``1d``, so every
parser here first checks a plain decimal pattern and only then casts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicframe.functions._util import as_col

# A plain decimal number: optional sign, digits with an optional fraction.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# A plain whole number.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def parse_number(c, strip: str = r"[,%$]", pattern: str = NUMBER_PATTERN) -> Column:
    """Strip ``strip`` characters, trim and cast to double; anything else is null.

    ``'$12,345.67'`` gives 12345.67, ``'29.90%'`` gives 29.9, ``'*'``, ``'N/A'``,
    ``'NaN'``, ``'Inf'`` and blanks give null.
    """
    s = F.trim(F.regexp_replace(as_col(c), strip, ""))
    return F.when(s.rlike(pattern), s.try_cast("double"))


def parse_count(c, separator: str = ",") -> Column:
    """Parse a whole count such as ``'1,346'`` to long; suppression marks give null.

    ``separator`` is removed as literal text, not as a pattern: counts are
    parsed for every cell of every report line, and a plain replace costs
    about half of a regular-expression replace there.
    """
    s = F.trim(F.replace(as_col(c), F.lit(separator), F.lit("")))
    return F.when(s.rlike(INTEGER_PATTERN), s.try_cast("long"))


def parse_code(c) -> Column:
    """Turn an exported code such as ``'="0010011"'`` into 10011; ``'=""'`` is null."""
    s = F.regexp_replace(as_col(c), r'[="\s]', "")
    return F.when(s.rlike(r"^[0-9]+$"), s.try_cast("long"))


def parse_censored(c, low: float = 5.0, high: float = 91.0, strip: str = r"[,%$]") -> Column:
    """Decode a censored percent: ``'<10.00%'`` or ``'< 10 %'`` is ``low``,
    ``'> 90 %'`` is ``high``; other values go through :func:`parse_number`."""
    s = F.trim(as_col(c))
    return (
        F.when(s.startswith("<"), F.lit(float(low)))
        .when(s.startswith(">"), F.lit(float(high)))
        .otherwise(parse_number(s, strip))
    )


def parse_grade(c) -> Column:
    """Ordinal of a grade label: PK is -1, K, KG or kindergarten is 0, else its number."""
    s = F.upper(F.trim(as_col(c)))
    digits = F.regexp_extract(s, r"([0-9]+)", 1)
    return (
        F.when(s.isin("PK", "P", "PRE-K", "PREK", "PRE-KINDERGARTEN"), F.lit(-1))
        .when(s.isin("K", "KG", "KINDERGARTEN"), F.lit(0))
        .when(digits != "", digits.try_cast("int"))
    )


def range_midpoint(c) -> Column:
    """Estimate a count published as a range ``'a - b'`` by its half-even rounded midpoint."""
    s = as_col(c)
    pattern = r"^\s*([0-9]+)\s*-\s*([0-9]+)\s*$"
    a = F.regexp_extract(s, pattern, 1)
    b = F.regexp_extract(s, pattern, 2)
    return F.when(
        s.rlike(pattern), F.rint((a.try_cast("double") + b.try_cast("double")) / 2.0)
    )


def round_half_even(c, digits: int = 2) -> Column:
    """Round half to even on the value's shortest decimal form (Spark ``bround``)."""
    return F.bround(as_col(c).cast("double"), digits)


def ratio(num, den, digits: int = 2) -> Column:
    """``num / den`` rounded half to even to ``digits``; null when ``den`` is 0 or null.

    The quotient is scaled before rounding (``rint(num * 10^d / den) / 10^d``),
    which is exact half-to-even for whole-number inputs, where rounding the
    binary quotient would turn decimal ties such as 23/40 the wrong way.
    """
    n = as_col(num).cast("double")
    d = as_col(den).cast("double")
    scale = float(10**digits)
    return F.when(d != 0, F.rint(F.try_divide(n * scale, d)) / scale)


def ten_thousandths(c) -> Column:
    """A decimal value of up to four places as a whole number of ten-thousandths."""
    return F.rint(as_col(c).cast("double") * 10000.0)


def relative_change(new, old, digits: int = 2) -> Column:
    """``(new - old) / old`` rounded half to even; null on a zero or missing base.

    Both values are taken in ten-thousandths, so that decimal ties such as
    17.68 to 11.05 (exactly -0.375) are ties here too.
    """
    n = ten_thousandths(new)
    o = ten_thousandths(old)
    return ratio(n - o, o, digits)
