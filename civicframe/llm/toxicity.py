"""Toxicity scores learnt from confirmed toxic examples and unlabelled text.

Nobody has to confirm that a text is harmless: the classifier sees texts that
were found to be toxic and a sample of all texts, some of which are toxic too.
The share of toxic texts (the class prior) corrects the risk for those.  The
estimated risk on harmless texts can't be negative, so as soon as it turns
negative, training takes back the step that fitted the sample too closely.

A text is described by the words it holds and by how they begin.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicframe.llm.staging import saved
from civicframe.llm.textarrays import hash_spans, lower, slices, words
from civicframe.sources.tables import read_table, work_dir

#: The classifier is fitted on about so many confirmed toxic texts and so many unlabelled ones, drawn by a hash of their id.
CONFIRMED = 3000
UNLABELLED = 12_000
#: Word beginnings of these many bytes count beside the whole words.
BEGINNINGS = (4, 5, 6, 7, 8, 9)
#: A sign is a word or beginning in at least so many confirmed texts. Of all texts with it, at least this share is estimated to be toxic.
LEAST_TEXTS = 4
LEAST_SHARE = 0.5
#: Its surplus in confirmed texts is at least so many standard deviations of a chance count, since a corpus has very many rare words.
LEAST_SURPLUS = 4.0
#: Signs of less weight are dropped, or a long text would gather many of them.
LEAST_WEIGHT = 0.5
#: Scores from here on count as toxic.
THRESHOLD = 0.7

#: Words are runs of letters; every character beyond ASCII counts as a letter here.
_APART = np.array([not (chr(b).isalpha() and b < 128 or b >= 128) for b in range(256)])


@dataclass(frozen=True)
class ToxicityModel:
    """Hashes of the signs in ascending order, the weight of each, and the score of a text without any, before it is squashed."""

    signs: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Chance that each text is toxic."""
        text, sign = signs_of(data, bounds, self.signs)
        return _squash(self.bias + np.bincount(text, self.weights[sign], len(bounds) - 1))


def _squash(x: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-x))


def _beginnings(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of all words, then of all beginnings of each size, with the index of their text."""
    data = lower(data)
    starts, ends, firsts = words(data, bounds, _APART)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(firsts))
    yield text, hash_spans(data, starts, ends)
    for size in BEGINNINGS:
        longer = ends - starts > size
        yield text[longer], hash_spans(data, starts[longer], starts[longer] + size)


def signs_of(data: np.ndarray, bounds: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs of text and known sign, as two arrays of indices."""
    found = []
    for text, hashes in _beginnings(data, bounds):
        if len(known) and len(hashes):
            at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            hit = known[at] == hashes
            found.append(text[hit] * len(known) + at[hit])
    pairs = np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)
    return pairs // max(len(known), 1), pairs % max(len(known), 1)


def fit_weights(text: np.ndarray, sign: np.ndarray, confirmed: np.ndarray, n_signs: int, prior: float,
                steps: int = 400, rate: float = 0.05, decay: float = 3e-5) -> tuple[np.ndarray, float]:
    """Weights and bias of least non-negative risk.

    ``text`` and ``sign`` are the pairs found, ``confirmed`` tells for each text whether it is a
    confirmed example or an unlabelled one, and ``prior`` is the share of toxic texts among the unlabelled.
    """
    weights = np.zeros(n_signs + 1)
    weights[-1] = np.log(prior / (1 - prior))
    share = np.where(confirmed, prior / max(confirmed.sum(), 1), 1 / max((~confirmed).sum(), 1))
    mean, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        raw = weights[-1] + np.bincount(text, weights[sign], len(confirmed))
        toxic = _squash(raw)
        as_harmless = np.logaddexp(0, raw) * share
        if as_harmless[~confirmed].sum() >= as_harmless[confirmed].sum():
            slope = np.where(confirmed, -share, toxic * share)
        else:  # the risk on harmless texts has turned negative: go back up
            slope = np.where(confirmed, toxic * share, -toxic * share)
        grad = np.append(np.bincount(sign, slope[text], n_signs), slope.sum())
        grad[:-1] += decay * weights[:-1]
        mean, spread = 0.9 * mean + 0.1 * grad, 0.999 * spread + 0.001 * grad**2
        weights = weights - rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
    return weights[:-1], float(weights[-1])


def _drawn(size: int, of: int) -> Column:
    return F.pmod(F.xxhash64("doc_id", F.lit(21)), F.lit(1_000_000)) * of < size * 1_000_000


def fit_toxicity(docs: DataFrame, labels: DataFrame, prior: float | None = None, confirmed: int = CONFIRMED, unlabelled: int = UNLABELLED) -> ToxicityModel:
    """Fit the classifier on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``).

    Only rows with ``toxic`` = 1 are examples.  ``prior`` is the share of toxic texts; without it, the share among
    the labelled rows is taken.  The driver receives the signs found in the sample, whose size ``confirmed`` and
    ``unlabelled`` bound, however many documents there are.  Without a confirmed example every text scores 0.
    """
    labels = labels.where("doc_id is not null and toxic is not null")
    n_toxic, n_labelled = labels.agg(F.count_if(F.col("toxic") == 1), F.count("*")).first()
    nothing = ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -np.inf)
    if not n_toxic:
        return nothing
    share = prior if prior is not None else min(n_toxic / n_labelled, 0.5)
    examples = labels.where("toxic = 1").where(_drawn(confirmed, n_toxic)).select("doc_id").distinct().withColumn("confirmed", F.lit(True))
    texts = (docs.select("doc_id", "text").join(F.broadcast(examples), "doc_id", "left")
             .select("text", F.coalesce("confirmed", F.lit(False)).alias("confirmed"), F.coalesce(_drawn(unlabelled, docs.count()), F.lit(False)).alias("drawn")))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in slices(batch.column(0)):
                parts = list(_beginnings(data, bounds))
                text, sign = (np.concatenate([p[k] for p in parts]) for k in (0, 1))
                order = np.lexsort((sign, text))
                text, sign = text[order], sign[order]
                new = np.ones(len(text), bool)
                new[1:] = (text[1:] != text[:-1]) | (sign[1:] != sign[:-1])
                cuts = np.searchsorted(text[new], np.arange(len(bounds)))
                found = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(sign[new].view(np.int64)))
                yield pa.RecordBatch.from_arrays([*(c.slice(row, len(bounds) - 1) for c in batch.columns[1:]), found], ["confirmed", "drawn", "signs"])

    sample = saved(texts.where("confirmed or drawn").mapInArrow(hashed, "confirmed boolean, drawn boolean, signs array<long>"), f"{work_dir(docs.sparkSession, 'toxicity')}/sample")
    n_confirmed, n_drawn = sample.agg(F.count_if(F.col("confirmed")), F.count_if(F.col("drawn"))).first()
    if not n_confirmed:
        return nothing
    counted = sample.select("confirmed", "drawn", F.explode("signs").alias("sign")).groupBy("sign").agg(F.count_if(F.col("confirmed")).alias("toxic"), F.count_if(F.col("drawn")).alias("any"))
    by_chance = (F.col("any") + 1) * n_confirmed / (n_drawn + 1)
    chosen = counted.where((F.col("toxic") >= LEAST_TEXTS) & (F.col("toxic") * share >= LEAST_SHARE * by_chance) & (F.col("toxic") - by_chance >= LEAST_SURPLUS * F.sqrt(by_chance))).select("sign")
    known = np.sort(chosen.toPandas()["sign"].to_numpy(np.int64).view(np.uint64))

    def narrowed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.flatnonzero(np.isin(known, np.array(s, np.int64).view(np.uint64))).tolist() for s in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(found, pa.list_(pa.int32()))], ["confirmed", "drawn", "signs"])

    rows = sample.mapInArrow(narrowed, "confirmed boolean, drawn boolean, signs array<int>").toPandas()
    found = [*rows.loc[rows["confirmed"], "signs"], *rows.loc[rows["drawn"], "signs"]]  # an example can be among the unlabelled too
    confirmed_text = np.arange(len(found)) < n_confirmed
    text = np.repeat(np.arange(len(found)), [len(x) for x in found])
    sign = np.concatenate([np.zeros(0, np.int64), *found]).astype(np.int64)
    weights, bias = fit_weights(text, sign, confirmed_text, len(known), share)
    strong = weights >= LEAST_WEIGHT
    left = strong[sign]
    weights, bias = fit_weights(text[left], (np.cumsum(strong) - 1)[sign[left]], confirmed_text, int(strong.sum()), share)
    return ToxicityModel(known[strong], weights, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``score`` from 0 to 1 and ``predicted`` (1 from ``threshold`` on), from the text alone.

    A null or empty text gets the score of a text without any sign.  Repeated rows stay, other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in slices(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(bounds) - 1), pa.array(model.score(data, bounds))], ["doc_id", "score"])

    scored = docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of fitting, to measure accuracy: a third of all ids."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; the classifier is fitted on those that are not held out."""
    docs, labels = (read_table(spark, root, t) for t in ("documents", "labels"))
    known = ~held_out(F.col("doc_id"))
    model = fit_toxicity(docs.where(known), labels.where(known))
    return score_toxicity(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
