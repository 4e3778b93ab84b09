"""Quality rules: base limits, then robust outliers among documents of one language and source.

Each document has a vector of transformed statistics.  For every group of
documents of one language and source, the minimum-covariance-determinant
method estimates the centre and spread of the tightest three quarters.  A
document far from its group's centre in Mahalanobis distance is rejected.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicframe.llm.staging import saved
from civicframe.llm.textarrays import distinct, hash_spans, mix, slices, windows, words
from civicframe.sources.tables import read_table, work_dir

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Smaller groups are pooled by language, and pools that are still smaller all together.
MIN_GROUP = 100
#: Share of a group that the tightest subset holds.
SUBSET = 0.75
#: Concentration steps; each one lowers the determinant or keeps it.
STEPS = 4
#: Chance that a document of a normally distributed group is rejected.
TAIL = 1e-6
#: The statistics, with the least spread that each is taken to have.
FEATURES = {"word_length": 0.1, "symbols": 0.1, "repeated_lines": 0.3, "repeated_words": 0.1}

_SYMBOL = np.zeros(256, np.int64)
_SYMBOL[list(b"#*$%&|<>")] = 1
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]


def _counted(data: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    def per_text(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(values)])
        return total[firsts[1:]] - total[firsts[:-1]]

    starts, ends, firsts = words(data, bounds)
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])

    breaks = np.flatnonzero(data == 10)
    line_starts = np.sort(np.concatenate([bounds[:-1], breaks + 1]))
    line_ends = np.sort(np.concatenate([bounds[1:], breaks]))
    full = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[full], line_ends[full]
    line_firsts = np.searchsorted(line_starts, bounds)
    lines = hash_spans(data, line_starts, line_ends)
    n_lines = np.diff(line_firsts)

    runs, run_firsts = windows(hash_spans(data, starts, ends), firsts, 3)
    texts = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(run_firsts))
    _, place, times = np.unique(mix(runs ^ mix(texts, 5)), return_inverse=True, return_counts=True)
    at = np.arange(len(runs)) + np.repeat(firsts[:-1] - run_firsts[:-1], np.diff(run_firsts))
    at = at[times[place] > 1]
    repeated = np.zeros(len(starts) + 3, np.int64)
    for k in range(3):
        repeated[at + k] = 1
    return [np.diff(firsts), per_text(chars[ends] - chars[starts], firsts), per_text(_SYMBOL[data], bounds),
            n_lines - np.diff(distinct(lines, line_firsts)[1]), per_text(repeated[: len(starts)], firsts), n_lines]


def text_counts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``source`` and the counts of each whole text; a null text has no words.

    ``word_chars`` are the characters in words, ``n_symbols`` those of ``#*$%&|<>``,
    ``n_lines`` the lines with a word and ``n_dup_lines`` those equal to an earlier
    one, ``n_repeat_words`` the words in runs of three that occur again in the text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in slices(batch.column(3)):
                counts = _counted(data, bounds)
                yield pa.RecordBatch.from_arrays([*(c.slice(row, len(bounds) - 1) for c in batch.columns[:3]), *(pa.array(c, pa.int64()) for c in counts)],
                                                 ["doc_id", "lang", "source", *_COUNTS])

    text = [F.col(c).cast("string").alias(c) for c in ("lang", "source", "text")]
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), *text).mapInArrow(run, f"doc_id long, lang string, source string, {' long, '.join(_COUNTS)} long")


def _features() -> list[Column]:
    def share(part: str, whole: str) -> Column:
        return F.asin(F.sqrt(F.least(F.lit(1.0), F.col(part) / F.greatest(F.col(whole), F.lit(1)))))

    return [F.log(F.col("word_chars") / F.greatest("n_words", F.lit(1)) + F.lit(1)).alias("word_length"), share("n_symbols", "n_words").alias("symbols"),
            share("n_dup_lines", "n_lines").alias("repeated_lines"), share("n_repeat_words", "n_words").alias("repeated_words")]


_PAIRS = [(a, b) for i, a in enumerate(FEATURES) for b in list(FEATURES)[i:]]
_MODEL = ["group", *(f"at_{a}" for a in FEATURES), *(f"w_{a}_{b}" for a, b in _PAIRS)]


def _distance() -> Column:
    """Squared Mahalanobis distance from the group's centre."""
    away = {a: F.col(a) - F.col(f"at_{a}") for a in FEATURES}
    return sum((F.col(f"w_{a}_{b}") * away[a] * away[b] * (1 if a == b else 2) for a, b in _PAIRS), F.lit(0.0))


def _solve(moments: DataFrame) -> DataFrame:
    """Centre and inverse covariance of each group, from its sums; one small matrix per row."""
    names = list(FEATURES)
    floors = np.diag([v * v for v in FEATURES.values()])

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for row in frame.to_dict("records"):
                centre = np.array([row[f"s_{a}"] for a in names]) / row["n"]
                square = np.zeros((len(names), len(names)))
                for a, b in _PAIRS:
                    i, j = names.index(a), names.index(b)
                    square[i, j] = square[j, i] = row[f"s_{a}_{b}"] / row["n"]
                weights = np.linalg.inv(square - np.outer(centre, centre) + floors)
                rows.append([row["group"], *centre, *(weights[names.index(a), names.index(b)] for a, b in _PAIRS)])
            yield pd.DataFrame(rows, columns=_MODEL)

    return moments.mapInPandas(run, f"group string, {' double, '.join(_MODEL[1:])} double")


def _chi_square(q: float) -> float:
    """Quantile ``q`` of the chi-square distribution with four degrees of freedom."""
    low, high = 0.0, 1000.0
    for _ in range(80):
        x = (low + high) / 2
        low, high = (x, high) if 1 - math.exp(-x / 2) * (1 + x / 2) < q else (low, x)
    return low


def covariance_models(stats: DataFrame, folder: str) -> DataFrame:
    """Per ``group``: centre and inverse covariance of its tightest subset, scaled to its median distance.

    Starts from medians and quartiles.  Each step keeps the documents nearest to
    the last centre and estimates anew from them.  Steps are aggregations over
    all documents; only sums per group are brought together.
    """
    quarters = stats.groupBy("group").agg(*(F.percentile_approx(a, [0.25, 0.5, 0.75]).alias(a) for a in FEATURES))
    model = quarters.select("group", *(F.col(a)[1].alias(f"at_{a}") for a in FEATURES),
                            *((1 / (F.pow((F.col(a)[2] - F.col(a)[0]) / 1.349, F.lit(2)) + v * v)).alias(f"w_{a}_{a}") for a, v in FEATURES.items()),
                            *(F.lit(0.0).alias(f"w_{a}_{b}") for a, b in _PAIRS if a != b))
    model = saved(model.select(_MODEL), f"{folder}/start")
    for step in range(STEPS):
        placed = stats.join(model, "group").select("group", *FEATURES, _distance().alias("distance"))
        reach = placed.groupBy("group").agg(F.percentile_approx("distance", SUBSET).alias("reach"))
        near = placed.join(reach, "group").where("distance <= reach")
        moments = near.groupBy("group").agg(F.count("*").alias("n"), *(F.sum(a).alias(f"s_{a}") for a in FEATURES),
                                            *(F.sum(F.col(a) * F.col(b)).alias(f"s_{a}_{b}") for a, b in _PAIRS))
        model = saved(_solve(moments), f"{folder}/step{step}")
    middle = stats.join(model, "group").groupBy("group").agg(F.greatest(F.percentile_approx(_distance(), 0.5) / _chi_square(0.5), F.lit(1.0)).alias("scale"))
    return saved(model.join(middle, "group"), f"{folder}/model")


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, its counts, ``base_failed``, ``kept`` and its squared ``distance``.

    A text with fewer than 50 words, or with more than half its words in
    repeated runs of three, fails the base rules.  The others are kept unless they are
    outliers of their group.  A null language or source is a value of its own.
    Documents that fail the base rules have no distance.  Repeated rows get a
    row each.
    """
    folder = work_dir(docs.sparkSession, "quality")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    counts = saved(text_counts(docs).withColumn("base_failed", failed), f"{folder}/counts")
    parts = [F.coalesce(c, F.lit("\0")).alias(c) for c in ("lang", "source")]
    passed = counts.where("not base_failed").select(*parts, *_features())
    sizes = passed.groupBy("lang", "source").count()
    small = F.when(F.col("count") < MIN_GROUP, F.col("count"))
    by_lang = sizes.groupBy("lang").agg(F.sum(small).alias("pool"))
    group = (F.when(F.col("count") >= MIN_GROUP, F.concat_ws("\n", "lang", "source")).when(F.col("pool") >= MIN_GROUP, F.col("lang")).otherwise(""))
    groups = saved(sizes.join(by_lang, "lang").select("lang", "source", group.alias("group")), f"{folder}/groups")
    model = covariance_models(passed.join(groups, ["lang", "source"]), folder)
    model = groups.join(model, "group").drop("group").withColumnsRenamed({"lang": "_lang", "source": "_source"})
    judged = (counts.select("*", *_features())
              .join(model, (F.coalesce("lang", F.lit("\0")) == F.col("_lang")) & (F.coalesce("source", F.lit("\0")) == F.col("_source")), "left"))
    distance = F.when(~F.col("base_failed"), _distance() / F.col("scale"))
    return (judged.withColumn("distance", distance)
            .select("doc_id", *_COUNTS[:5], "base_failed", (~F.col("base_failed") & F.coalesce(F.col("distance") <= _chi_square(1 - TAIL), F.lit(True))).alias("kept"), "distance"))


def documents_of_quality(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that the quality rules reject. Rows without a ``doc_id`` stay."""
    rejected = quality_verdicts(docs).where("not kept").select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts and verdict of every row of the ``documents`` table."""
    return quality_verdicts(read_table(spark, root, "documents"))
