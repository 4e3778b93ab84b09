"""The trie of conversation beginnings: which turns conversations share, and what storing them once would save.

A node stands for a sequence of first turns.  Its name is a digest of the name of the
sequence one turn shorter and of the last turn, so equal beginnings have equal names.

Conversations are cut at half of the greatest depth.  Equal upper halves merge into one
trie, and below each cut hangs a forest of lower halves.  All of these pieces are cut in
half again in the same step, until single turns are left, so the number of steps grows
with the logarithm of the longest conversation.  Then the totals of every forest are
grafted onto the path above its cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicframe.llm.staging import saved
from civicframe.sources.tables import work_dir

#: Ids are joined to text in stretches of so many numbers, so that a task never holds all conversations with the same turns.
STRETCH = 4096

_ROOT = b""


def _named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn the digests of a conversation's turns into the names of its beginnings."""
    for batch in batches:
        paths = []
        for turns in batch.column(1).to_pylist():
            name, path = _ROOT, []
            for turn in turns or ():
                name = blake2b(name + turn["digest"], digest_size=16).digest()
                path.append({"name": name, "size": turn["size"]})
            paths.append(path)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(paths, pa.list_(pa.struct([("name", pa.binary()), ("size", pa.int64())])))], ["conv_id", "path"])


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Per conversation, the name and text length of each of its beginnings, shortest first."""
    text = lambda c: F.coalesce(F.col(c), F.lit(""))
    digest = F.unhex(F.sha2(F.concat(F.length(text("role")).cast("string"), F.lit(":"), text("role"), text("text")), 256))
    each = turns.select("conv_id", F.struct("turn", digest.alias("digest"), F.length(text("text")).cast("long").alias("size")).alias("of"))
    if conversations is not None:
        each = each.unionByName(conversations.select("conv_id").withColumn("of", F.lit(None)), allowMissingColumns=True)
    ordered = each.groupBy("conv_id").agg(F.sort_array(F.collect_list("of")).alias("turns"))  # collect_list leaves nulls out
    kind = turns.schema["conv_id"].dataType.simpleString()
    return ordered.mapInArrow(_named, f"conv_id {kind}, path array<struct<name: binary, size: long>>")


def _digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash the id texts of each name as they come, in order; only one hash is held at a time."""
    last, state = None, None
    for batch in batches:
        names, digests = [], []
        for name, ids in zip(*(c.to_pylist() for c in batch.columns)):
            if name == last:
                state.update(b"," + ids.encode())
                continue
            if state:
                names.append(last), digests.append(state.hexdigest())
            last, state = name, sha256(ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.binary()), pa.array(digests, pa.string())], ["end", "ends_sha256"])
    if state:
        yield pa.RecordBatch.from_arrays([pa.array([last], pa.binary()), pa.array([state.hexdigest()])], ["end", "ends_sha256"])


def _end(path: str = "path") -> Column:
    return F.coalesce(F.try_element_at(path, F.lit(-1))["name"], F.lit(_ROOT))


def _cut_in_half(pieces: DataFrame, half: int) -> DataFrame:
    """Cut pieces of more than ``half`` turns, and merge the equal ones. ``cut`` marks the ends of upper halves."""
    keep = lambda **new: F.struct(*(new.get(c, F.col(c)).alias(c) for c in pieces.columns))
    at = F.element_at("path", half)["name"]
    upper = keep(path=F.slice("path", 1, half), ends_sha256=F.lit(None).cast("string"), cut=F.lit(True), inner=F.lit(True))
    lower = keep(path=F.slice("path", half + 1, half), parent=at, depth=F.col("depth") + half, above=F.array_append("above", at), cut=F.lit(False))
    parts = F.when(F.size("path") > half, F.array(upper, lower)).otherwise(F.array(keep(cut=F.lit(False))))
    return _merged(pieces.select(F.inline(parts)))


def _merged(pieces: DataFrame) -> DataFrame:
    """One piece for each end; pieces with the same end hold the same turns."""
    same = [F.first(c).alias(c) for c in ("parent", "depth", "above", "path")]
    return pieces.groupBy(_end().alias("end")).agg(
        *same, F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.max("ends_sha256").alias("ends_sha256"), F.max("cut").alias("cut"), F.max("inner").alias("inner")).drop("end")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of ``turns`` (``conv_id, turn, role, text``), one row per node.

    A node is known by ``depth``, its number of turns, and ``conv_id``, the smallest conversation that begins with them;
    ``parent_conv_id`` is that of the node above.  ``n_convs`` conversations begin with the node's turns, ``n_children``
    nodes hang from it, and ``n_leaves`` of the nodes in its subtree have no child.  ``saved_tokens`` is the text, in
    characters, that needn't be stored again in its subtree when shared turns are stored once.  ``ends_sha256`` digests
    the ids of the conversations that end here.

    Turns go by number, null first, and those of equal number by their digest.  Null roles and texts count as empty, and repeated rows
    as turns of their own.  ``conversations`` (``conv_id``) may add conversations without turns, which begin and end at the root.
    Without any conversation the result is empty.  Other columns are ignored.  A task holds a digest, not the text, of each turn of a conversation.
    """
    folder = work_dir(turns.sparkSession, "trie")
    paths = saved(conversation_paths(turns, conversations), f"{folder}/paths")
    ids = (paths.groupBy(_end().alias("end"), F.floor(F.col("conv_id") / STRETCH).alias("stretch"))
           .agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))
    ends = ids.repartition("end").sortWithinPartitions("end", "stretch").select("end", "ids").mapInArrow(_digested, "end binary, ends_sha256 string")
    whole = paths.groupBy(_end().alias("end")).agg(F.first("path").alias("path"), F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).join(ends, "end", "left")
    pieces = saved(whole.select(F.lit(_ROOT).alias("parent"), F.lit(1).alias("depth"), F.array(F.lit(_ROOT)).alias("above"), "path", "conv_id", "n_convs", "ends_sha256",
                                F.lit(False).alias("cut"), F.lit(False).alias("inner")), f"{folder}/whole")
    members, smallest, longest = pieces.agg(F.sum("n_convs"), F.min("conv_id"), F.max(F.size("path"))).first()
    top = pieces.where(F.size("path") == 0)
    pieces = pieces.where(F.size("path") > 0)

    cuts = []
    half = 1 << max((longest or 1) - 1, 0).bit_length() >> 1
    while half:
        pieces = saved(_cut_in_half(pieces, half), f"{folder}/half{half}")
        cuts.append(pieces.where("cut").select(_end().alias("name"), F.transform("path", lambda t: t["name"]).alias("onto")))
        half //= 2

    nodes = pieces.select(F.col("path")[0]["name"].alias("name"), "parent", "conv_id", "depth", "n_convs", "ends_sha256", "above",
                          (~F.col("inner")).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("path")[0]["size"]).alias("saved_tokens"))
    below = nodes.select(F.explode("above").alias("name"), "n_leaves", "saved_tokens").groupBy("name").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    root_path = turns.sparkSession.range(1).select(F.lit(_ROOT).alias("name"), F.array(F.lit(_ROOT)).alias("onto"))
    grafts = reduce(DataFrame.unionByName, [root_path, *cuts]).join(below, "name").select(F.explode("onto").alias("name"), "n_leaves", "saved_tokens")
    children = nodes.select(F.col("parent").alias("name"), F.lit(1).alias("n_children"))
    root = turns.sparkSession.range(1 if members else 0).select(
        F.lit(_ROOT).alias("name"), F.lit(smallest).alias("conv_id"), F.lit(0).alias("depth"), F.lit(members).alias("n_convs"))
    parts = [nodes.drop("above"), root, top.select(F.lit(_ROOT).alias("name"), "ends_sha256"), grafts, children]
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).alias(c)
    trie = (reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).groupBy("name")
            .agg(*(F.max(c).alias(c) for c in ("parent", "conv_id", "depth", "n_convs", "ends_sha256")), *map(total, ("n_children", "n_leaves", "saved_tokens")))
            .where("conv_id is not null"))
    trie = saved(trie, f"{folder}/nodes")
    above = trie.select(F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return trie.join(above, "parent", "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children",
        F.greatest("n_leaves", F.lit(1)).alias("n_leaves"), "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
