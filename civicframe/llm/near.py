"""Groups of near-equal texts: sketches, banding, exact verification, union-find.

The steps are the same for whole documents and for single lines; they differ
in what a shingle is.

1. Each text becomes a set of shingle hashes and a similarity sketch
   (``sketching``), and runs of sketch coordinates become band keys.
2. Texts with a common key are candidates.  Each bucket of candidates first
   compares all its members with one of them, its hub.  So a bucket of n copies
   costs n comparisons and not n**2.
3. Comparisons are exact, on the full shingle sets.  They are dealt out by hub
   and a salt, so one hub with very many members spreads over many tasks.
4. Union-find joins the linked texts.  Buckets whose members are still in more
   than one component are looked at by shingle: each text puts its rarest
   shingles first, and two near texts always have one of these leading shingles
   in common.  Edited copies of one text lead with what is their own, so that
   those too far apart to be near don't meet at all.
5. Texts with a common leading shingle are first compared with the one among
   them that has the fewest rarer shingles, mostly the text that the others were
   made from.  Pairs that are in different components even then are all compared.
6. Two bits of each sketch coordinate travel with the ids, and pairs that they
   show to be far apart are left out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicframe.llm.components import connected
from civicframe.llm.sketching import bands, sketch
from civicframe.llm.staging import likely_in, saved
from civicframe.llm.textarrays import char_shingles, mix, slices, word_shingles

#: Members of one hub are compared in up to this many tasks.
HUB_SALTS = 64
#: Shingles are counted by hash in so many slots, one byte each.
COUNT_SLOTS = 1 << 22
#: Pairs are left out when their sketches differ by so many standard deviations more than those of a pair that is just near.
FAR_DEVIATIONS = 4


@dataclass(frozen=True)
class Likeness:
    """What counts as near: Jaccard similarity of ``percent`` or more over shingles of ``size`` words or characters.

    ``bands`` keys of ``rows`` coordinates each find the candidates.  A pair of
    similarity s is missed with a chance of (1 - s**rows)**bands.
    """

    size: int = 5
    characters: bool = False
    percent: int = 80
    bands: int = 24
    rows: int = 5

    @property
    def carried(self) -> list[str]:
        """Columns that travel with a candidate, for ``perhaps``."""
        return ["n_shingles", *self.marks]

    @property
    def marks(self) -> list[str]:
        """Names of the columns with two bits of each sketch coordinate, 32 coordinates each."""
        return [f"m{k}" for k in range(-(-self.bands * self.rows // 32))]

    def perhaps(self, a: str, b: str) -> Column:
        """False for pairs whose set sizes are too different, or whose sketch bits differ far more often than those of near texts do."""
        differ = (1 - self.percent / 100) * 3 / 4
        size = self.bands * self.rows
        most = size * differ + FAR_DEVIATIONS * math.sqrt(size * differ * (1 - differ))
        odd = F.lit(0)
        for m in self.marks:
            x = F.col(f"{a}.{m}").bitwiseXOR(F.col(f"{b}.{m}"))
            odd += F.bit_count(x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(0x5555555555555555)))
        fewer, more = F.least(f"{a}.n_shingles", f"{b}.n_shingles"), F.greatest(f"{a}.n_shingles", f"{b}.n_shingles")
        return (100 * fewer >= self.percent * more) & (odd <= most)

    def shingles(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (char_shingles if self.characters else word_shingles)(data, bounds, self.size)


def _marks(sketches: np.ndarray) -> list[pa.Array]:
    two = sketches & np.uint64(3)
    two = np.pad(two, ((0, 0), (0, -two.shape[1] % 32))).reshape(len(two), -1, 32)
    packed = np.bitwise_or.reduce(two << (2 * np.arange(32, dtype=np.uint64)), axis=2).view(np.int64)
    return [pa.array(packed[:, k]) for k in range(packed.shape[1])]


def sketched(items: DataFrame, like: Likeness) -> DataFrame:
    """Per item: ``n_shingles``, a 128-bit digest of its shingle set, sketch bits, and its band keys (none for an empty set)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, once = np.unique(batch.column(0).to_numpy(), return_index=True)
            if len(once) < len(batch):
                batch = batch.take(pa.array(np.sort(once)))
            for row, data, bounds in slices(batch.column(1)):
                hashes, firsts = like.shingles(data, bounds)
                n = np.diff(firsts)
                sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes, s))]) for s in (101, 102)]
                digests = [(s[firsts[1:]] - s[firsts[:-1]]).view(np.int64) for s in sums]
                sketches = sketch(hashes, firsts, like.bands * like.rows)
                keys = bands(sketches, like.rows)
                ends = np.concatenate([[0], np.cumsum(np.where(n > 0, like.bands, 0))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(n)), pa.array(n), *map(pa.array, digests), *_marks(sketches),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(keys[n > 0].reshape(-1)))],
                    ["id", "n_shingles", "digest1", "digest2", *like.marks, "keys"])

    return items.select("id", "text").mapInArrow(
        run, f"id long, n_shingles long, digest1 long, digest2 long, {' long, '.join(like.marks)} long, keys array<long>")


def _beside_hubs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The text of each ``id`` in ``pairs`` (with their other columns), sorted to follow the text of its ``hub`` within a task."""
    dealt = pairs.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(HUB_SALTS)))
    members = dealt.join(texts, "id").withColumn("member", F.lit(True))
    hubs = (dealt.select("hub", "salt").distinct().join(texts.withColumnRenamed("id", "hub"), "hub")
            .withColumn("id", F.col("hub")).withColumn("member", F.lit(False)))
    return (members.unionByName(hubs, allowMissingColumns=True).repartition("hub", "salt").sortWithinPartitions("hub", "salt", "member", "id")
            .select("hub", "member", "text", *(c for c in pairs.columns if c != "hub")))


def verified(pairs: DataFrame, texts: DataFrame, like: Likeness) -> DataFrame:
    """The pairs (``hub``, ``id``) whose shingle sets are near, compared in full."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hub_set = np.zeros(0, np.uint64)
        for batch in batches:
            member = batch.column(1).to_pylist()
            for row, data, bounds in slices(batch.column(2)):
                hashes, firsts = like.shingles(data, bounds)
                near = []
                for k in range(len(firsts) - 1):
                    own = hashes[firsts[k] : firsts[k + 1]]
                    if not member[row + k]:
                        hub_set = own.copy()
                    elif len(own) and len(hub_set):
                        at = np.minimum(np.searchsorted(hub_set, own), len(hub_set) - 1)
                        both = int((hub_set[at] == own).sum())
                        if 100 * both >= like.percent * (len(own) + len(hub_set) - both):
                            near.append(row + k)
                yield batch.select(["hub", "id"]).take(pa.array(near, pa.int64()))

    return _beside_hubs(pairs.select("hub", "id"), texts).mapInArrow(run, "hub long, id long")


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (mix(hashes, 5) % np.uint64(COUNT_SLOTS)).astype(np.int64)


def shingle_levels(texts: DataFrame, like: Likeness) -> np.ndarray:
    """How common the shingles of each slot are: 0 for a slot with one shingle of one text, else more the more texts have them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNT_SLOTS, np.int64)
        for batch in batches:
            for _, data, bounds in slices(batch.column(0)):
                np.add.at(counts, _slots(like.shingles(data, bounds)[0]), 1)
        slot = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(slot.astype(np.int32)), pa.array(counts[slot])], ["slot", "n"])

    counted = (texts.select("text").mapInArrow(run, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).where("n > 1")
               .select("slot", F.least(F.lit(127), F.floor(4 * F.log2("n"))).cast("byte").alias("level")).toArrow())
    levels = np.zeros(COUNT_SLOTS, np.int8)
    levels[counted["slot"].to_numpy()] = counted["level"].to_numpy()
    return levels


def leading_shingles(texts: DataFrame, levels: np.ndarray, like: Likeness) -> DataFrame:
    """The shingles of which two near texts have one in common: ``id``, ``component``, ``n`` shingles in all, ``place`` and ``shingle``.

    Each text's shingles are ordered from rare to common.  Near texts have so
    much in common that the first shingle they share stands early in both.
    Shingles that no other text has take their places but are not returned.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in slices(batch.column(1)):
                hashes, firsts = like.shingles(data, bounds)
                n = np.diff(firsts)
                owner = np.repeat(np.arange(len(n)), n)
                level = levels[_slots(hashes)]
                order = np.lexsort((hashes, level, owner))
                place = np.arange(len(hashes)) - firsts[owner]
                lead = (100 * place <= (100 - like.percent) * n[owner]) & (level[order] > 0)
                own = owner[lead]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row + own)), batch.column(2).take(pa.array(row + own)), pa.array(n[own]), pa.array(place[lead]), pa.array(hashes[order][lead].view(np.int64))],
                    ["id", "component", "n", "place", "shingle"])

    return texts.select("id", "text", "component").mapInArrow(run, "id long, component long, n long, place long, shingle long")


def leads_between(leads: DataFrame) -> DataFrame:
    """The rows of those leading shingles that texts of more than one component have."""
    of_shingle = Window.partitionBy("shingle")
    return (leads.withColumns({"_low": F.min("component").over(of_shingle), "_high": F.max("component").over(of_shingle)})
            .where("_low < _high").drop("_low", "_high"))


def pairs_with_centres(leads: DataFrame, like: Likeness) -> DataFrame:
    """Pairs (``id``, ``other``) of each text and the one that has the fewest rarer shingles than a leading one they share.

    ``leads`` has the ``component`` of each text.
    """
    centre = F.min_by(F.struct("id", "component", "n"), F.struct(F.col("place") / F.col("n"), "id"))
    centres = leads.groupBy("shingle").agg(centre.alias("c"), F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("shingle", "c")
    return (leads.join(centres, "shingle").where((F.col("component") != F.col("c.component")) & (100 * F.least("n", "c.n") >= like.percent * F.greatest("n", "c.n")))
            .select("id", F.col("c.id").alias("other")))


def pairs_with_common_lead(leads: DataFrame, like: Likeness) -> DataFrame:
    """Pairs (``id``, ``other``) of different components that ``leading_shingles`` can't tell apart.

    Only texts outside a shingle's most frequent component look for partners, so
    that many copies of one text are not set against each other.
    """
    main = (leads.groupBy("shingle", "component").agg(F.count("*").alias("n")).groupBy("shingle")
            .agg(F.max_by("component", F.struct("n", "component")).alias("main"), F.count("*").alias("components")).where("components > 1").select("shingle", "main"))
    a, b = leads.join(main, "shingle").where("component != main").alias("a"), leads.alias("b")
    # Near texts share at least percent / (100 + percent) of their summed sizes, all of it from the first common shingle on.
    shared = like.percent * (F.col("a.n") + F.col("b.n"))
    room = [(100 + like.percent) * (F.col(f"{t}.n") - F.col(f"{t}.place")) >= shared for t in "ab"]
    return (a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.component") != F.col("b.component")) & room[0] & room[1])
            .select("a.id", F.col("b.id").alias("other")))


def near_groups(items: DataFrame, like: Likeness, folder: str) -> DataFrame:
    """Group near-equal texts: ``id``, ``n_shingles`` and ``component`` of every text, as ``near_members`` finds them."""
    items = items.where("id is not null")
    found = saved(sketched(items, like), f"{folder}/sketches")
    return (found.select("id", "n_shingles").distinct().join(near_members(items, found, like, folder), "id", "left")
            .select("id", "n_shingles", F.coalesce("component", "id").alias("component")))


def near_members(items: DataFrame, found: DataFrame, like: Likeness, folder: str) -> DataFrame:
    """The texts that are near another one: ``id`` and ``component``, the smallest id that can be reached over near texts.

    ``items`` has a long ``id``, never null, and a ``text``; ``found`` is a written table of their sketches.
    Rows with the same id must have the same text and count as one.  The smallest
    id of a group has no row, and neither has a null or empty text, which stays alone.
    Tables in between are written under ``folder``.
    """
    digest = ["digest1", "digest2", "n_shingles"]
    same = saved(found.where("n_shingles > 0").groupBy(digest).agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), f"{folder}/same")
    marked = likely_in(found, "digest1", same.select("digest1"))
    copies = saved(marked.where("_likely").select("id", *digest).join(same, digest).where("id != first").select("id", "first").distinct(), f"{folder}/copies")

    firsts = saved(marked.where("_likely").groupBy(digest).agg(F.min("id").alias("id"), *(F.first(c).alias(c) for c in [*like.marks, "keys"])), f"{folder}/firsts")
    one = firsts.unionByName(marked.where("not _likely").drop("_likely"))
    shared = saved(one.select(F.explode("keys").alias("key")).groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"), f"{folder}/shared")
    keyed = likely_in(one.select("id", *like.carried, F.explode("keys").alias("key")), "key", shared)
    buckets = saved(keyed.where("_likely").drop("_likely").join(shared, "key"), f"{folder}/buckets")
    wanted = buckets.select("id").distinct()
    texts = saved(likely_in(items.select("id", "text"), "id", wanted).where("_likely").drop("_likely").join(wanted, "id", "left_semi").dropDuplicates(["id"]), f"{folder}/texts")

    labels = copies.select("id", F.col("first").alias("component")).limit(0)
    tested = leads = None
    for turn, partners in enumerate([None, pairs_with_centres, pairs_with_common_lead]):
        if partners is None:
            hubs = buckets.groupBy("key").agg(F.min_by(F.struct("id", *like.carried), "id").alias("hub"))
            pairs = (buckets.alias("a").join(hubs.alias("h"), "key").where((F.col("a.id") != F.col("h.hub.id")) & like.perhaps("a", "h.hub"))
                     .select("a.id", F.col("h.hub.id").alias("other")))
        else:
            if leads is None:
                placed = buckets.select("key", "id").join(labels, "id", "left").select("key", "id", F.coalesce("component", "id").alias("component"))
                divided = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n")).where("low < high and n > 2")
                open_ids = saved(placed.join(divided, "key", "left_semi").select("id", "component").distinct(), f"{folder}/open")
                crowd = saved(likely_in(texts, "id", open_ids.select("id")).where("_likely").drop("_likely").join(open_ids, "id"), f"{folder}/crowd")
                leads = saved(leads_between(leading_shingles(crowd, shingle_levels(crowd, like), like)), f"{folder}/leads")
                texts = crowd.drop("component")
                pairs = partners(leads, like)
            else:
                moved = crowd.select("id").join(labels, "id").withColumnRenamed("component", "now")
                pairs = partners(leads.join(moved, "id", "left").withColumn("component", F.coalesce("now", "id")).drop("now"), like)
        pairs = pairs.select(F.least("id", "other").alias("hub"), F.greatest("id", "other").alias("id")).distinct()
        pairs = saved(pairs if tested is None else pairs.join(tested, ["hub", "id"], "left_anti"), f"{folder}/pairs{turn}")
        tested = pairs if tested is None else tested.unionByName(pairs)
        links = saved(verified(pairs, texts, like), f"{folder}/near{turn}")
        if not links.isEmpty():
            labels = connected(links.unionByName(labels.select(F.col("component").alias("hub"), "id")), f"{folder}/union{turn}")

    first = copies.join(labels.withColumnRenamed("id", "first"), "first", "left").select("id", F.coalesce("component", "first").alias("component"))
    return labels.unionByName(first)
