"""Language identification: known words first, then shorter and shorter character n-grams.

A word that the training texts hold counts with its log frequency in each
language.  An unseen word is scored by its character n-grams instead: by the
longest size of which the model knows any.

Which language fits best says nothing about whether it fits.  That is judged by
the mean log frequency of a text's three-letter runs, which doesn't grow with the length of the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicframe.llm.textarrays import hash_spans, lower, slices, words
from civicframe.sources.tables import read_table

#: The model is fitted on about so many documents of each language, chosen by a hash of their id.
SAMPLE_PER_LANGUAGE = 4000
#: Most frequent words, and most frequent n-grams of each size, that the model keeps of each language.
WORDS_PER_LANGUAGE = 20_000
GRAMS_PER_LANGUAGE = 10_000
GRAM_SIZES = (5, 4, 3, 2, 1)
#: Size of the runs that show whether a text is in its best language at all.
RUN = 3
#: Count given to what a language has not shown.
UNSEEN = 0.1

#: Words are runs of letters; every character beyond ASCII counts as a letter here.
_APART = np.array([not (chr(b).isalpha() and b < 128 or b >= 128) for b in range(256)])
_WORD = r"[A-Za-z\x{80}-\x{10FFFF}]+"


@dataclass(frozen=True)
class LanguageModel:
    """Log frequencies by word or n-gram hash; ``tables`` holds one pair of keys and scores for words and each n-gram size.

    ``scale`` has three log frequencies of runs for each language: of an unseen run, the mean in its letters drawn at random, and the mean in its texts.
    """

    languages: tuple[str, ...]
    tables: tuple[tuple[np.ndarray, np.ndarray], ...]
    scale: np.ndarray

    @staticmethod
    def _look_up(table: tuple[np.ndarray, np.ndarray], hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys, scores = table
        if not len(keys):
            return np.zeros(len(hashes), bool), np.zeros((len(hashes), scores.shape[1]))
        at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
        return keys[at] == hashes, scores[at]

    def score(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Summed log frequency of each text in each language."""
        data = lower(data)
        starts, ends, firsts = words(data, bounds, _APART)
        known, value = self._look_up(self.tables[0], hash_spans(data, starts, ends))
        value[~known] = 0
        left = np.flatnonzero(~known)
        chars = np.concatenate([np.flatnonzero((data & 0xC0) != 0x80), [len(data)]])
        for size, table in zip(GRAM_SIZES, self.tables[1:]):
            if not len(left):
                break
            first, last = np.searchsorted(chars, starts[left]), np.searchsorted(chars, ends[left])
            count = np.maximum(last - first - size + 1, 0)
            cuts = np.concatenate([[0], np.cumsum(count)])
            at = np.arange(cuts[-1]) + np.repeat(first - cuts[:-1], count)
            found, part = self._look_up(table, hash_spans(data, chars[at], chars[at + size]))
            word = np.repeat(np.arange(len(left)), count)[found]
            times = np.bincount(word, minlength=len(left))
            for k in range(value.shape[1]):
                value[left, k] += np.bincount(word, part[found, k], len(left)) / np.maximum(times, 1)
            left = left[times == 0]
        total = np.concatenate([np.zeros((1, value.shape[1])), np.cumsum(value, axis=0)])
        return total[firsts[1:]] - total[firsts[:-1]]

    def fit(self, data: np.ndarray, bounds: np.ndarray, language: np.ndarray) -> np.ndarray:
        """How well each text fits the language with the given index: about 1 for its usual texts, about 0 for its letters in random order.

        Words shorter than a run count only if they are unknown, as an unseen run, because many languages share the known ones.
        """
        data = lower(data)
        starts, ends, firsts = words(data, bounds, _APART)
        chars = np.concatenate([np.flatnonzero((data & 0xC0) != 0x80), [len(data)]])
        first, last = np.searchsorted(chars, starts), np.searchsorted(chars, ends)
        text = np.repeat(np.arange(len(bounds) - 1), np.diff(firsts))
        count = np.maximum(last - first - RUN + 1, 0)
        cuts = np.concatenate([[0], np.cumsum(count)])
        at = np.arange(cuts[-1]) + np.repeat(first - cuts[:-1], count)
        found, value = self._look_up(self.tables[1 + GRAM_SIZES.index(RUN)], hash_spans(data, chars[at], chars[at + RUN]))
        of = np.repeat(text, count)
        unseen, mixed, usual = self.scale[language].T
        value = np.where(found, value[np.arange(len(of)), language[of]], unseen[of])
        short = np.flatnonzero(count == 0)
        strange = np.bincount(text[short[~self._look_up(self.tables[0], hash_spans(data, starts[short], ends[short]))[0]]], minlength=len(language))
        runs = np.bincount(of, minlength=len(language)) + strange
        mean = (np.bincount(of, value, len(language)) + strange * unseen) / np.maximum(runs, 1)
        return np.where(runs > 0, (mean - mixed) / np.maximum(usual - mixed, 1e-9), 1.0)


def _table(rows: list, languages: tuple[str, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the tokens and their log frequency in each language."""
    tokens = sorted({r["token"] for r in rows})
    place = {t: k for k, t in enumerate(tokens)}
    counts = np.full((len(tokens), len(languages)), UNSEEN)
    totals = np.ones(len(languages))
    for r in rows:
        k = languages.index(r["lang"])
        counts[place[r["token"]], k] += r["n"]
        totals[k] = r["total"] + 1
    raw = [t.encode() for t in tokens]
    ends = np.cumsum([0, *map(len, raw)])
    hashes = hash_spans(lower(np.frombuffer(b"".join(raw), np.uint8)), ends[:-1], ends[1:])
    order = np.argsort(hashes)
    return hashes[order], np.log(counts / totals)[order]


def _scale(rows: list, languages: tuple[str, ...]) -> np.ndarray:
    """``LanguageModel.scale`` from the counts of letters and runs."""
    out = []
    for language in languages:
        letters, runs = ({r["token"]: r["n"] / r["total"] for r in rows if r["lang"] == language and r["size"] == n} for n in (1, RUN))
        total = max((r["total"] for r in rows if r["lang"] == language and r["size"] == RUN), default=0)
        unseen = float(np.log(UNSEEN / (total + 1)))
        above = {run: np.log(share) - unseen for run, share in runs.items()}
        mixed = sum(gain * np.prod([letters.get(c, 0.0) for c in run]) for run, gain in above.items())
        out.append((unseen, unseen + mixed, unseen + sum(gain * runs[run] for run, gain in above.items())))
    return np.array(out).reshape(-1, 3)


def fit_languages(docs: DataFrame, sample: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit the model on the texts of ``docs`` with a non-null ``lang``.

    The driver receives only the most frequent words and n-grams of each
    language, at most ``WORDS_PER_LANGUAGE + 5 * GRAMS_PER_LANGUAGE`` counts.
    """
    labelled = docs.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("size"))
    drawn = F.pmod(F.xxhash64("doc_id", F.lit(8)), F.lit(1_000_000)) * F.col("size") < F.lit(sample * 1_000_000)
    taken = labelled.join(F.broadcast(sizes), "lang").where(drawn)  # one row for each language of the model
    ascii_lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    token = taken.select("lang", F.explode(F.regexp_extract_all(ascii_lower, F.lit(_WORD), F.lit(0))).alias("token"))
    counted = token.groupBy("lang", "token").agg(F.count("*").alias("n")).withColumn("size", F.lit(0))
    parts = (counted.select("lang", "n", F.length("token").alias("long"), "token", F.explode(F.array(*map(F.lit, GRAM_SIZES))).alias("size")).where("long >= size")
             .select("lang", "n", "size", F.explode(F.transform(F.sequence(F.lit(1), F.col("long") - F.col("size") + 1), lambda k: F.substring(F.col("token"), k, F.col("size")))).alias("token"))
             .groupBy("lang", "token", "size").agg(F.sum("n").alias("n")))
    both = counted.select("lang", "token", "size", "n").unionByName(parts.select("lang", "token", "size", "n"))
    of = Window.partitionBy("lang", "size")
    most = F.when(F.col("size") == 0, WORDS_PER_LANGUAGE).otherwise(GRAMS_PER_LANGUAGE)
    totals = both.groupBy("lang", "size").agg(F.sum("n").alias("total"))
    rows = (both.withColumn("rank", F.row_number().over(of.orderBy(F.desc("n"), "token"))).where(F.col("rank") <= most)
            .join(totals, ["lang", "size"]).select("lang", "size", "token", "n", "total").collect())
    languages = tuple(sorted({r["lang"] for r in rows}))
    return LanguageModel(languages, tuple(_table([r for r in rows if r["size"] == n], languages) for n in (0, *GRAM_SIZES)), _scale(rows, languages))


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``lang_pred``, ``score`` and ``fit``, from the text alone.

    ``score`` is the share of the best language among all, from 0 to 1; it is near 1 for any long text.
    ``fit`` tells whether the text is in that language: about 1 for its usual texts, about 0 for its letters in random
    order, whatever the length.  A null text, one without a letter, or a model without languages gives ``und`` with score and fit 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in slices(batch.column(2)):
                total = model.score(data, bounds)
                best = total.argmax(axis=1)
                share = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(row, len(best)) for c in batch.columns[:2]), pa.array(np.array(model.languages, object)[best], pa.string()), pa.array(share),
                     pa.array(model.fit(data, bounds, best))],
                    ["doc_id", "letters", "lang_pred", "score", "fit"])

    texts = docs.select("doc_id", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters"), "text")
    if not model.languages:
        return docs.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(0.0).alias("fit"))
    found = texts.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, letters boolean, lang_pred string, score double, fit double")
    return found.select("doc_id", F.when(F.col("letters"), F.col("lang_pred")).otherwise("und").alias("lang_pred"), *(F.when(F.col("letters"), F.col(c)).otherwise(0.0).alias(c) for c in ("score", "fit")))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of fitting, to measure accuracy: a quarter of all ids."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def documents_in_known_language(docs: DataFrame, least: float = 0.5, least_fit: float = 0.5) -> DataFrame:
    """``docs`` without texts in no recognised language, and without those whose best language has a share below ``least``.

    Texts that fit their best language less than ``least_fit`` are in a language that no document is labelled with, or in none.
    Rows without a ``doc_id`` stay.
    """
    found = predict_languages(docs, fit_languages(docs))
    return docs.join(found.where((F.col("lang_pred") == "und") | (F.col("score") < least) | (F.col("fit") < least_fit)).select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; the model is fitted on those that are not held out."""
    docs = read_table(spark, root, "documents")
    model = fit_languages(docs.where(~held_out(F.col("doc_id"))))
    return predict_languages(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
