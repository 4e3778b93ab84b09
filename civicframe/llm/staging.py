"""Intermediate tables and a fixed-size filter that joins can use."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A filter holds this many bitmaps of 4 KB (32,768 bits) each, 4 MB in all, however many keys it was built from.
FILTER_BITMAPS = 1024
_BITS = 32768


def saved(df: DataFrame, path: str) -> DataFrame:
    """Write a table and read it back, so that later steps don't depend on how it was made."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _slot(key: Column) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(11)), F.lit(FILTER_BITMAPS * _BITS))


def likely_in(df: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """Add ``_likely``: false only for rows whose ``key`` is surely not in the one column of ``keys``.

    The keys are hashed into bitmaps of a fixed total size, which every task
    receives.  An exact join can then leave out the rows marked false before
    it moves anything.  With very many keys the filter marks most rows true,
    which costs time and changes no result.
    """
    within = lambda slot: slot.bitwiseAND(F.lit(_BITS - 1))
    slot = _slot(F.col(keys.columns[0]))
    bits = keys.groupBy(F.shiftright(slot, 15).alias("_bitmap")).agg(F.bitmap_construct_agg(within(slot)).alias("_bits"))
    # Four bytes become one number here, once for each bitmap, so that a row's bit is found without working on bytes.
    words = F.transform(F.sequence(F.lit(0), F.lit(_BITS // 32 - 1)), lambda k: F.conv(F.hex(F.substring("_bits", 4 * k + 1, F.lit(4))), 16, 10).cast("long"))
    slot = _slot(F.col(key))
    place = within(slot).cast("int")
    # The first byte of a number is its highest one; within a byte, the first bit is the lowest one.
    word, bit = F.get("_words", F.shiftright(place, 5)), place.bitwiseXOR(F.lit(24)).bitwiseAND(F.lit(31))
    hit = F.call_function("getbit", word, bit) == 1
    return (df.withColumn("_bitmap", F.shiftright(slot, 15))
            .join(F.broadcast(bits.select("_bitmap", words.alias("_words"))), "_bitmap", "left")
            .withColumn("_likely", F.coalesce(hit, F.lit(False))).drop("_bitmap", "_words"))
