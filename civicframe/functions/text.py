"""Text clean-up: names, labels, identifiers and geography strings."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from civicframe.functions._util import as_col


def tidy_text(c) -> Column:
    """Collapse every run of white space (line breaks too) to one space and trim."""
    return F.trim(F.regexp_replace(as_col(c), r"\s+", " "))


def normalize_name(c) -> Column:
    """Matching form of a name: tidied and case-folded."""
    return F.lower(tidy_text(c))


def _accents() -> tuple[str, str]:
    """Accented characters beside their plain ones, then the marks that accents are written with, which have none."""
    found = [(c, unicodedata.normalize("NFD", c)) for c in map(chr, range(0x80, 0x2000))]
    letters = {c: d[0] for c, d in found if len(d) > 1 and all(map(unicodedata.combining, d[1:]))}
    marks = [c for c in map(chr, range(0x300, 0x370))]
    return "".join([*letters, *marks]), "".join(letters.values())


_ACCENTED, _PLAIN = _accents()


def plain_name(c, words: Mapping[str, str] | None = None) -> Column:
    """A name without what varies when it is typed: case, accents, punctuation and spacing.

    ``words`` spells out abbreviations.  A name without letters or digits is null.
    """
    letters = F.translate(F.lower(as_col(c)), _ACCENTED, _PLAIN)
    text = F.trim(F.regexp_replace(letters, r"[^\p{L}\p{Nd}]+", " "))
    if words:
        spelt = F.create_map(*[F.lit(x) for pair in words.items() for x in pair])
        text = F.array_join(F.transform(F.split(text, " "), lambda w: F.coalesce(F.try_element_at(spelt, w), w)), " ")
    return F.nullif(text, F.lit(""))


def concat_label(parts: Sequence, sep: str = " ", skip_nulls: bool = True) -> Column:
    """Join Columns and literal values into a label; without ``skip_nulls`` a null is ``NA``."""
    cols = []
    for p in parts:
        c = p if isinstance(p, Column) else F.lit(p)
        c = c.cast("string")
        cols.append(c if skip_nulls else F.coalesce(c, F.lit("NA")))
    return F.concat_ws(sep, *cols)


def split_columns(c, sep: str, names: Sequence[str]) -> list[Column]:
    """Split a string at a literal separator into fixed positional columns; missing pieces are null."""
    parts = F.split(as_col(c), re.escape(sep))
    return [F.get(parts, i).alias(n) for i, n in enumerate(names)]


def split_geography(c) -> tuple[Column, Column]:
    """Split ``'Name, ST'``: state is the last two characters, name the trimmed rest
    without its final comma."""
    s = F.rtrim(as_col(c))
    state = F.substring(s, -2, 2)
    rest = F.trim(F.regexp_replace(F.trim(s.substr(F.lit(1), F.length(s) - 2)), r",$", ""))
    return rest, state


# Identifier rules for report headers: lower-case, '#' and '%' spelled out as
# words, other runs of non-alphanumerics become '_', 'x' for an empty name or
# in front of a leading digit.
_WORDS = (("#", " number "), ("%", " percent "))


def snake_name(name: str | None) -> str:
    """Snake-case identifier for a header text (driver-side form of the rule)."""
    s = (name or "").lower()
    for sym, word in _WORDS:
        s = s.replace(sym, word)
    s = re.sub(r"[^a-z0-9]+", "_", s).strip("_")
    if s == "":
        return "x"
    if s[0].isdigit():
        s = "x" + s
    return s


def snake_name_column(c) -> Column:
    """Spark-side form of :func:`snake_name`, for header cells held as data."""
    s = F.lower(F.coalesce(as_col(c), F.lit("")))
    for sym, word in _WORDS:
        s = F.replace(s, F.lit(sym), F.lit(word))
    s = F.regexp_replace(F.regexp_replace(s, r"[^a-z0-9]+", "_"), r"^_+|_+$", "")
    return (
        F.when(s == "", F.lit("x"))
        .when(s.rlike(r"^[0-9]"), F.concat(F.lit("x"), s))
        .otherwise(s)
    )


def unique_names(names: Sequence[str]) -> list[str]:
    """Give repeated names ``_2``, ``_3`` ... counting left to right."""
    seen: dict[str, int] = {}
    out = []
    for n in names:
        seen[n] = seen.get(n, 0) + 1
        out.append(n if seen[n] == 1 else f"{n}_{seen[n]}")
    return out
