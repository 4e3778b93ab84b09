"""Document fingerprints that show what differs between two versions.

A text is cut into paragraphs, and each distinct paragraph is a 64-bit digest.  An
invertible Bloom lookup table holds the digests of a version: every digest
goes into one cell of each of three rows, and a cell keeps a count and the XOR of its
digests and of their checks.  Subtracting the cells of two versions leaves only the paragraphs in which
they differ.  A cell with one digest left gives it away, which frees others, until all are
known.  Where some stay hidden, the two are compared again with larger tables.

A long text has many small tables, each for the digests of one hash range, so
the work grows with the length of the text.  Everything happens within a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Paragraphs end at line breaks, and long ones at the ends of their sentences.
PARAGRAPH_END = r"\n|(?<=[.!?])\s+"
ROWS = 3
#: Digests of both versions that one table holds on average.
TABLE_DIGESTS = 6
#: Cells in a row of a table: the first size that gives all differences away is used.
SIZES = (4, 16, 64, 512)
#: Times that a table gives away its single digests before it counts as too small.
CYCLES = 12


def paragraphs(text: Column) -> Column:
    """Digests of the distinct paragraphs of a text; a null or blank text has none."""
    parts = F.filter(F.split(F.coalesce(text, F.lit("")), PARAGRAPH_END), lambda p: p != "")
    return F.array_distinct(F.transform(parts, lambda p: F.xxhash64(p)))


def fingerprint(text: Column, digests: Column) -> Column:
    """Number and sum of a text's paragraph digests, and a digest of the whole, as one string.

    Equal texts have equal fingerprints.
    """
    total = F.aggregate(digests, F.lit(0).cast("long"), lambda x, d: x.bitwiseXOR(d))
    return F.concat_ws("-", F.size(digests).cast("string"), F.lower(F.hex(total)), F.lower(F.hex(F.xxhash64(F.coalesce(text, F.lit(""))))))


def _check(digest: Column) -> Column:
    return F.xxhash64(digest, F.lit(77))


def _cell(n: Column, digest: Column, check: Column) -> Column:
    return F.struct(n.alias("n"), digest.alias("digest"), check.alias("check"))


def _minus(a: Column, b: Column) -> Column:
    return _cell(a.n - b.n, a.digest.bitwiseXOR(b.digest), a.check.bitwiseXOR(b.check))


def _entry(n: Column, digest: Column, size: int) -> Column:
    """A digest that is in a table ``n`` times, with its places there."""
    places = [(F.pmod(F.xxhash64(digest, F.lit(row)), F.lit(size)) + row * size).cast("int") for row in range(ROWS)]
    return F.struct(n.alias("n"), digest.alias("digest"), _check(digest).alias("check"), F.array(*places).alias("places"))


def _without(cells: Column, entries: Column) -> Column:
    """Take digests out of the cells of a table."""
    return F.transform(cells, lambda cell, place: F.aggregate(F.filter(entries, lambda e: F.array_contains(e.places, place)), cell, _minus))


def _table(digests: Column, size: int) -> Column:
    """The cells of a version."""
    zero = F.lit(0).cast("long")
    empty = F.array_repeat(_cell(zero, zero, zero), ROWS * size)
    once = F.lit(-1).cast("long")  # taken out minus one time
    return _let(F.transform(digests, lambda d: _entry(once, d, size)), lambda entries: _without(empty, entries))


def _let(value: Column, then) -> Column:
    """``then(value)``, with the value computed once."""
    return F.transform(F.array(value), then)[0]


def _peeled(cells: Column, size: int) -> Column:
    """How many digests the cells give away, or null if some stay hidden."""

    def cycle(state: Column, _: Column) -> Column:
        single = F.filter(state.cells, lambda c: (F.abs(c.n) == 1) & (c.check == _check(c.digest)))
        found = F.transform(F.array_distinct(single), lambda c: _entry(c.n, c.digest, size))
        return _let(found, lambda f: F.when(F.size(f) == 0, state).otherwise(
            F.struct(_without(state.cells, f).alias("cells"), (state.found + F.size(f)).alias("found"))))

    hidden = lambda c: (c.n != 0) | (c.digest != 0) | (c.check != 0)
    return F.aggregate(F.sequence(F.lit(1), F.lit(CYCLES)), F.struct(cells.alias("cells"), F.lit(0).alias("found")), cycle,
                       lambda state: F.when(~F.exists(state.cells, hidden), state.found))


def _different(pair: Column) -> Column:
    """How many digests only one of two versions has; what the largest table still hides is compared directly."""
    tries = [_peeled(F.zip_with(_table(pair.a, size), _table(pair.b, size), _minus), size) for size in SIZES]
    return F.coalesce(*tries, F.size(F.array_except(pair.a, pair.b)) + F.size(F.array_except(pair.b, pair.a)))


def _dealt(pair: Column, parts: Column, shift: int) -> Column:
    """Deal the digests of two versions into parts by some of their bits."""
    own = lambda part: lambda d: F.pmod(F.shiftright(d, shift), parts) == part
    return F.transform(F.sequence(F.lit(0).cast("long"), parts - 1), lambda part: F.struct(F.filter(pair.a, own(part)).alias("a"), F.filter(pair.b, own(part)).alias("b")))


def likeness(a: Column, b: Column) -> Column:
    """The share of paragraphs that two versions have in common, from their digests; 1 if both have none."""

    def share(pair: Column) -> Column:
        both = F.size(pair.a) + F.size(pair.b)
        # Digests are dealt out twice, so that a text of n paragraphs costs n * sqrt(n) simple comparisons.
        parts = F.greatest(F.lit(1), F.ceil(F.sqrt(both / TABLE_DIGESTS))).cast("long")
        pairs = _let(parts, lambda parts: F.flatten(F.transform(_dealt(pair, parts, 0), lambda part: _dealt(part, parts, 32))))
        different = F.aggregate(pairs, F.lit(0), lambda n, part: n + _different(part))
        return F.when(both == 0, F.lit(1.0)).otherwise(_let(different, lambda n: (both - n) / (both + n)))

    return _let(F.struct(a.alias("a"), b.alias("b")), share)


def compared_versions(docs: DataFrame, text: str, others: list[str]) -> DataFrame:
    """Fingerprint a text and compare it with other texts of its row.

    Returns ``docs`` without the texts, plus ``fingerprint_<column>`` for each text and
    ``near_<column>`` for each of ``others``: the share of paragraphs that the two have in common, 1 for two
    texts without paragraphs.  Null texts count as empty, and repeated rows stay.
    """
    texts = [text, *others]
    rest = [c for c in docs.columns if c not in texts]
    read = docs.select(F.struct(*rest).alias("rest"), F.struct(*texts).alias("texts"), F.struct(*(paragraphs(F.col(c)).alias(c) for c in texts)).alias("digests"))
    return read.select("rest.*", *(fingerprint(F.col("texts")[c], F.col("digests")[c]).alias(f"fingerprint_{c}") for c in texts),
                       *(likeness(F.col("digests")[text], F.col("digests")[c]).alias(f"near_{c}") for c in others))
