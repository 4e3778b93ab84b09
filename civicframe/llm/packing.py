"""Best-fit packing of documents into training sequences, with conflicts.

Documents go, longest first, into the fullest sequence that has room for them
and no conflict.  A sequence never holds two near duplicates, nor two
documents of one source lane.  A source has one lane, so that its documents all stay apart,
unless it has more documents than there are sequences.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicframe.llm.near_documents import near_duplicates
from civicframe.llm.pieces import encoder, piece_model
from civicframe.llm.staging import saved
from civicframe.llm.textarrays import hash_spans, lower, mix, slices, words
from civicframe.sources.tables import read_table, work_dir

#: Tokens that a training sequence holds.
CAPACITY = 4096
#: Documents are dealt by hash into blocks of about this size, and each block is packed by one task.
BLOCK_DOCUMENTS = 8192
#: A source with more documents than sequences has this many times the lanes that it needs at least, as exactly full lanes leave sequences half empty.
SPARE_LANES = 2


def measured(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id``, ``source``, ``n_tokens`` of the whole text and ``cluster``, equal for texts with the same words in any case."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(model)
        for batch in batches:
            for row, data, bounds in slices(batch.column(2)):
                n = len(bounds) - 1
                data = lower(data)
                starts, ends, firsts = words(data, bounds)
                place = np.arange(len(starts)) - np.repeat(firsts[:-1], np.diff(firsts))
                total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hash_spans(data, starts, ends) ^ mix(place.astype(np.uint64), 21)))])
                cluster = (total[firsts[1:]] - total[firsts[:-1]]).view(np.int64)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, n), batch.column(1).slice(row, n), pa.array(own.count(batch.column(2).slice(row, n)), pa.int64()), pa.array(cluster)],
                                                 ["doc_id", "source", "n_tokens", "cluster"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, source string, n_tokens long, cluster long")


def best_fit(sizes: list[int], conflicts: list[tuple[int, ...]], capacity: int) -> list[int]:
    """The bin of each item, for items in falling order of size.

    Bins are ordered by the room they have left, and each has a bitmap of the
    conflict keys that it holds.  The search starts at the tightest bin with
    enough room and goes on to the next until one has none of the item's keys.
    """
    times = Counter(k for keys in conflicts for k in keys)
    bits = {k: 1 << i for i, k in enumerate(k for k, n in times.items() if n > 1)}
    room: list[tuple[int, int]] = []
    held: list[int] = []
    out = []
    for size, keys in zip(sizes, conflicts):
        mine = 0
        for k in keys:
            mine |= bits.get(k, 0)
        at = bisect_left(room, (size, -1))
        while at < len(room) and held[room[at][1]] & mine:
            at += 1
        if at < len(room):
            left, chosen = room.pop(at)
        else:
            left, chosen = capacity, len(held)
            held.append(0)
        held[chosen] |= mine
        if left > size:
            insort(room, (left - size, chosen))
        out.append(chosen)
    return out


def packed(docs: DataFrame, model: str, capacity: int = CAPACITY, groups: DataFrame | None = None) -> DataFrame:
    """Where each part of each document goes.

    Returns ``doc_id``, ``part`` (from 0), ``start`` and ``n_tokens`` of the part in
    its document's tokens, and ``sequence``.  A document longer than a sequence
    fills whole sequences and its rest is packed like any other document.  A null or empty
    text has one row with a null ``sequence``.  A null source is a source of its own.
    Repeated rows are packed each.  ``groups`` has the ``component_id`` of each ``doc_id`` where near duplicates
    are known; without it they are found here.  Rows without a group are kept apart from exact copies.
    """
    folder = work_dir(docs.sparkSession, "packing")
    lengths = saved(measured(docs, model), f"{folder}/lengths")
    groups = near_duplicates(docs) if groups is None else groups
    groups = groups.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("component_id").cast("long").alias("component_id"))
    rest = F.col("n_tokens") % capacity
    n, tokens = lengths.agg(F.count("*"), F.coalesce(F.sum(rest), F.lit(0))).first()
    blocks, sequences = max(1, -(-n // BLOCK_DOCUMENTS)), max(1, -(-tokens // capacity))
    size = F.count_if(rest > 0)
    sources = lengths.groupBy("source").agg(F.when(size <= sequences, 1).otherwise(F.ceil(size * SPARE_LANES / sequences)).alias("lanes")).withColumnRenamed("source", "_source")
    lane = F.xxhash64("source", F.pmod(F.xxhash64("doc_id", F.lit(2)), F.col("lanes")))
    dealt = (lengths.join(groups, "doc_id", "left").withColumn("cluster", F.coalesce("component_id", "cluster")).join(sources, F.equal_null("source", "_source"))
             .select(F.pmod(F.xxhash64("doc_id", F.lit(6)), F.lit(blocks)).alias("block"), "doc_id", "n_tokens", "cluster", lane.alias("lane"), rest.alias("rest")))
    schema = "doc_id long, part long, start long, n_tokens long, sequence long"

    def pack(block: int, rows: list[tuple]) -> pa.RecordBatch:
        bins = best_fit([r[4] for r in rows if r[4]], [(r[2], r[3]) for r in rows if r[4]], capacity)
        own, full, out = iter(bins), max(bins, default=-1) + 1, []
        for doc_id, total, _, _, rest in rows:
            for part in range(total // capacity):
                out.append((doc_id, part, part * capacity, capacity, (block << 32) + full))
                full += 1
            if rest or not total:
                out.append((doc_id, total // capacity, total - rest, rest, (block << 32) + next(own) if rest else None))
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], ["doc_id", "part", "start", "n_tokens", "sequence"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, rows = None, []
        for batch in batches:
            for own, *row in zip(*(c.to_pylist() for c in batch.columns)):
                if own != block and rows:
                    yield pack(block, rows)
                    rows = []
                block = own
                rows.append(tuple(row))
        if rows:
            yield pack(block, rows)

    return dealt.repartition(blocks, "block").sortWithinPartitions("block", F.desc("rest"), "doc_id", "cluster").mapInArrow(run, schema)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table packed into training sequences."""
    return packed(read_table(spark, root, "documents"), piece_model())
