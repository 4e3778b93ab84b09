"""How the word use of each source departs from its language and from the language's other sources.

Word counts of a source become scaled frequencies ``p`` in whole numbers, and two
frequencies differ by ``(p - q)^2 / (p + q)``.  All arithmetic is exact.

The words that tell a source apart are found without ranking all words.  A word
can't be among the first k if k others beat it in every respect: more frequent in
the source, rarer in the language, and earlier in the alphabet.  Each task keeps
the words that fewer than k others beat (the skyband), the kept words of all tasks
are merged in the same way, and only what is left is ranked.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicframe.llm.staging import saved
from civicframe.llm.textarrays import hash_spans, lower, mix, slices, words
from civicframe.sources.tables import read_table, work_dir

#: A word counts if at least so many documents of its language hold it.
LEAST_DOCUMENTS = 10
#: So many words of each source are reported.
TOP_TERMS = 10
#: A task passes its counts on when it has gathered so many.
GATHERED = 400_000
#: The sources of a language are copied so many times, to spread the words of one language over tasks.
COPIES = 32

#: Words are runs of letters; every character beyond ASCII counts as a letter. Only A to Z are made lower case.
_APART = np.array([not (chr(b).isalpha() and b < 128 or b >= 128) for b in range(256)])


def _distinct_terms(data: np.ndarray, bounds: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    """The distinct words of each group of texts: a text of the group, the word, its occurrences and its texts."""
    starts, ends, firsts = words(data, bounds, _APART)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(firsts))
    key = hash_spans(data, starts, ends) ^ mix(group[text], 3)
    order = np.argsort(key, kind="stable")
    key, text = key[order], text[order]
    new = np.append(True, key[1:] != key[:-1])[: len(key)]
    first = np.flatnonzero(new)
    n_docs = np.add.reduceat(new | np.append(True, text[1:] != text[:-1])[: len(key)], first, dtype=np.int64) if len(first) else first
    starts, ends = starts[order[first]], ends[order[first]]
    cuts = np.append(0, np.cumsum(ends - starts))
    letters = data[np.arange(cuts[-1]) + np.repeat(starts - cuts[:-1], ends - starts)]
    terms = pa.Array.from_buffers(pa.string(), len(first), [None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(letters)])
    return text[first], terms, np.diff(np.append(first, len(key))), n_docs


def _counts(batch: pa.RecordBatch, text: np.ndarray, term: pa.Array, n: np.ndarray, n_docs: np.ndarray) -> pa.Table:
    lang, source = (batch.column(k).take(pa.array(text)) for k in (0, 1))
    return pa.table({"lang": lang, "source": source, "term": term, "n": pa.array(n, pa.int64()), "n_docs": pa.array(n_docs, pa.int64())})


def _merged(held: list[pa.Table]) -> pa.Table:
    total = pa.concat_tables(held).group_by(["lang", "source", "term"], use_threads=False).aggregate([("n", "sum"), ("n_docs", "sum")])
    return total.select(["lang", "source", "term", "n_sum", "n_docs_sum"]).rename_columns(["lang", "source", "term", "n", "n_docs"])


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences ``n`` and documents ``n_docs`` of each ``term`` by ``lang`` and ``source``.

    Null text, language and source count as empty.  Every pair of language and source also has a row with a null
    term and zero counts, so that sources without any word are not lost.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for batch in batches:
            lang, source = (batch.column(k).dictionary_encode() for k in (0, 1))
            group = lang.indices.to_numpy().astype(np.uint64) * np.uint64(len(source.dictionary)) + source.indices.to_numpy().astype(np.uint64)
            first = np.unique(group, return_index=True)[1]
            held.append(_counts(batch, first, pa.nulls(len(first), pa.string()), 0 * first, 0 * first))
            for row, data, bounds in slices(batch.column(2)):
                text, *found = _distinct_terms(lower(data), bounds, group[row : row + len(bounds) - 1])
                held.append(_counts(batch, row + text, *found))
                if sum(map(len, held)) >= GATHERED:
                    held = [_merged(held)]
                    if len(held[0]) >= GATHERED / 2:
                        yield from held.pop().to_batches()
        if held:
            yield from _merged(held).to_batches()

    blank = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    parts = docs.select(blank("lang"), blank("source"), blank("text")).mapInArrow(counted, "lang string, source string, term string, n long, n_docs long")
    return parts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))


def frequency(n: Column, total: Column, kinds: Column) -> Column:
    """Scaled frequency of a word with ``n`` of ``total`` occurrences, when ``kinds`` words are counted."""
    wide = lambda c: c.cast("decimal(20,0)")
    return F.lit(1) + F.call_function("div", wide(n + 2) * F.lit(1_000_000_000), wide(total + 2 * kinds))


def departure(p: Column, q: Column) -> Column:
    """How far two scaled frequencies are apart, rounded down."""
    return F.call_function("div", (p - q) * (p - q), p + q)


def skyband(points: list[tuple], k: int) -> list[tuple]:
    """The points ``(more, less, name, ...)`` that fewer than ``k`` others beat: by as much or more, by as little or less, and by an earlier name.

    Points are taken best first, so that whatever beats a point has been seen.  Only kept points have to be
    compared, because the first k points that beat another are themselves kept.
    """
    kept: list[tuple] = []
    levels: list[tuple] = []  # (less, names in order), by ascending less
    for point in sorted(points, key=lambda p: (-p[0], p[1], p[2])):
        less, name = point[1], point[2]
        beaten, at = 0, 0
        while at < len(levels) and levels[at][0] <= less and beaten < k:
            beaten += bisect_left(levels[at][1], name)
            at += 1
        if beaten < k:
            place = bisect_left(levels, less, key=lambda level: level[0])
            if place == len(levels) or levels[place][0] != less:
                levels.insert(place, (less, []))
            insort(levels[place][1], name)
            kept.append(point)
    return kept


def _skybands(k: int):
    """A task function that keeps the skyband of each language and source; it prunes whenever a group has grown much."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, most, schema = defaultdict(list), defaultdict(lambda: 20_000), None
        for batch in batches:
            schema = batch.schema
            for lang, source, term, n, n_lang in zip(*(c.to_pylist() for c in batch.columns)):
                group = held[lang, source]
                group.append((n, n_lang, term.encode()))
                if len(group) >= most[lang, source]:
                    held[lang, source] = skyband(group, k)
                    most[lang, source] = max(20_000, 2 * len(held[lang, source]))
        rows = [(*group, term.decode(), n, n_lang) for group, points in held.items() for n, n_lang, term in skyband(points, k)]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return run


def telling_terms(terms: DataFrame, k: int = TOP_TERMS) -> DataFrame:
    """The ``k`` words of each source that are most over-used against the language, by ``value`` and then by name.

    ``terms`` has ``lang, source, term, n, n_lang`` and the totals ``total``, ``total_lang`` and ``kinds``.
    """
    p, q = frequency(F.col("n"), F.col("total"), F.col("kinds")), frequency(F.col("n_lang"), F.col("total_lang"), F.col("kinds"))
    over = terms.where((F.col("n") > 0) & (p > q))
    columns, kinds = ["lang", "source", "term", "n", "n_lang"], "lang string, source string, term string, n long, n_lang long"
    band = over.select(columns).mapInArrow(_skybands(k), kinds).repartition("lang", "source").mapInArrow(_skybands(k), kinds)
    totals = terms.groupBy("lang", "source").agg(*(F.first(c).alias(c) for c in ("total", "total_lang", "kinds")))
    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (band.join(totals, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), departure(p, q).alias("value"))
            .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k))


def _pair_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up, over the words of a task, how far every two sources of a language are apart."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = np.array(batch.column(0).to_pylist(), object)
        for lang in set(langs):
            of = batch.column(1).filter(pa.array(langs == lang))
            p = of.flatten().to_numpy(zero_copy_only=False).reshape(len(of), -1)
            total = sums.setdefault(lang, np.zeros((p.shape[1], p.shape[1]), np.int64))
            for k in range(p.shape[1]):
                total[k] += ((p - p[:, k : k + 1]) ** 2 // (p + p[:, k : k + 1])).sum(axis=0)
    rows = [(lang, k, row.tolist()) for lang, total in sums.items() for k, row in enumerate(total)]
    if rows:
        lang, place, apart = zip(*rows)
        yield pa.RecordBatch.from_arrays([pa.array(lang, pa.string()), pa.array(place, pa.int32()), pa.array(apart, pa.list_(pa.int64()))], ["lang", "place", "apart"])


def source_divergence(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, k: int = TOP_TERMS) -> DataFrame:
    """Compare the sources of each language: ``lang, source, part, item, value, rank``.

    Part ``pair`` has a row for every other source of the language, the most different first.  Part ``term`` has the
    ``k`` words that a source over-uses most against its language.  Words found in fewer than ``least_documents``
    documents of a language are left out.  Ties go by the item's UTF-8 bytes.  Repeated rows count as documents of
    their own, an empty table gives an empty result, and other columns are ignored.
    """
    folder = work_dir(docs.sparkSession, "divergence")
    counts = saved(term_counts(docs), f"{folder}/counts")
    by_term = (counts.where("term is not null").groupBy("lang", "term")
               .agg(F.sum("n").alias("n_lang"), F.sum("n_docs").alias("n_docs"), F.map_from_entries(F.collect_list(F.struct("source", "n"))).alias("by_source"))
               .where(F.col("n_docs") >= least_documents).drop("n_docs"))
    kept = saved(by_term, f"{folder}/terms")

    # one row for each language, with an entry for each of its sources, as the result has for each pair of them
    used = kept.select("lang", F.explode("by_source").alias("source", "n")).groupBy("lang", "source").agg(F.sum("n").alias("total"))
    everyone = counts.where("term is null").select("lang", "source").join(used, ["lang", "source"], "left")
    sources = everyone.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("source", F.coalesce("total", F.lit(0)).alias("total")))).alias("sources"))
    sizes = kept.groupBy("lang").agg(F.count("*").alias("kinds"), F.sum("n_lang").alias("total_lang"))
    langs = saved(sources.join(sizes, "lang", "left"), f"{folder}/languages")
    copies = langs.where("kinds is not null").withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(COPIES - 1))))
    terms = kept.withColumn("copy", F.pmod(F.xxhash64("term"), F.lit(COPIES)).cast("int")).join(copies, ["lang", "copy"])

    count = lambda s: F.coalesce(F.try_element_at("by_source", s["source"]), F.lit(0))
    sums = (terms.select("lang", F.transform("sources", lambda s: frequency(count(s), s["total"], F.col("kinds")).cast("long")).alias("p"))
            .mapInArrow(_pair_sums, "lang string, place int, apart array<long>")
            .select("lang", "place", F.posexplode("apart").alias("other", "value")).groupBy("lang", "place", "other").agg(F.sum("value").alias("value")))
    pairs = (langs.select("lang", "sources", F.posexplode("sources").alias("place", "of")).select("lang", "place", F.col("of.source").alias("source"), F.posexplode("sources").alias("other", "to"))
             .where("place != other").join(sums, ["lang", "place", "other"], "left")
             .select("lang", "source", F.col("to.source").alias("item"), F.coalesce("value", F.lit(0)).alias("value"))
             .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))))

    each = terms.select("lang", "term", "n_lang", "kinds", "total_lang", F.explode(F.filter("sources", lambda s: count(s) > 0)).alias("of"), "by_source").select(
        "lang", F.col("of.source").alias("source"), "term", F.element_at("by_source", F.col("of.source")).alias("n"), "n_lang", F.col("of.total").alias("total"), "total_lang", "kinds")
    top = telling_terms(each, k)
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("part", F.lit("pair")).select(columns).unionByName(top.withColumn("part", F.lit("term")).select(columns))


def document_divergence(spark: SparkSession, root: str) -> DataFrame:
    """Divergence between the sources of all documents."""
    return source_divergence(read_table(spark, root, "documents"))
