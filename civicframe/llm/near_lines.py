"""Near-duplicate lines: keep one line of each group of near-equal lines in a corpus."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from civicframe.llm.near import Likeness, near_members, sketched
from civicframe.llm.staging import likely_in, saved
from civicframe.sources.tables import read_table, work_dir

#: Lines are near when 80% of their eight-character shingles agree. A line of up to eight characters is one shingle, so only equal ones match.
LINE_LIKENESS = Likeness(size=8, characters=True, bands=12)
#: Lines that are part of a text's form and always stay: blank ones, a few brackets or other signs, and list marks such as "12.", "1.2", "(a)" or "iv)".
FORM = r"^(?:[^\p{L}\p{N}]{0,19}|[^\p{L}\p{N}]{0,3}(?:\d{1,3}(?:\.\d{1,2}){0,3}|[A-Za-z]|[ivxIVX]{1,5})[^\p{L}\p{N}]{0,3})$"


def repeated_lines(docs: DataFrame, like: Likeness = LINE_LIKENESS) -> DataFrame:
    """The lines to leave out: ``doc_id`` and ``line_no`` (from 0).

    Lines are what stands between line feeds.  A group holds all lines that can
    be reached over near-equal ones.  Its first line stays, by ``doc_id`` and
    then by position; every other one is returned.  Lines that match ``FORM`` are not compared.  Rows with a null
    ``doc_id`` or text have no lines here.
    """
    folder = work_dir(docs.sparkSession, "near_lines")
    lines = (docs.where("doc_id is not null").select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "text"))
             .where(~F.col("text").rlike(FORM)).withColumn("id", F.xxhash64("text")))
    texts = lines.select("id", "text")
    groups = near_members(texts, saved(sketched(texts, like), f"{folder}/sketches"), like, folder)
    placed = saved(lines.select("doc_id", "line_no", "id").join(groups, "id", "left")
                   .select("doc_id", "line_no", F.coalesce("component", "id").alias("component")), f"{folder}/lines")
    first = (placed.groupBy("component").agg(F.min(F.struct("doc_id", "line_no")).alias("first"), F.count("*").alias("n"))
             .where("n > 1").select("component", "first"))
    return placed.join(first, "component").where(F.struct("doc_id", "line_no") != F.col("first")).select("doc_id", "line_no")


@F.pandas_udf(StringType())
def _without(texts: pd.Series, drops: pd.Series) -> pd.Series:
    out = []
    for text, drop in zip(texts, drops):
        gone = set(drop)
        out.append("\n".join(line for k, line in enumerate(text.split("\n")) if k not in gone))
    return pd.Series(out, dtype=object)


def without_repeated_lines(docs: DataFrame, like: Likeness = LINE_LIKENESS) -> DataFrame:
    """``docs`` with repeated lines cut from ``text``, plus ``lines_removed``.

    Every row stays, with an empty text if all its lines repeat others.  Null
    texts stay null.  If ``docs`` has a column ``n_chars``, it is set to the new
    length where lines were cut.
    """
    drops = (repeated_lines(docs, like).distinct().groupBy("doc_id").agg(F.collect_list("line_no").alias("_drops")))
    drops = saved(drops, f"{work_dir(docs.sparkSession, 'line_drops')}/drops")
    marked = likely_in(docs, "doc_id", drops.select("doc_id"))
    touched = marked.where("_likely").join(drops, "doc_id", "left")
    new = F.when(F.col("_drops").isNull(), F.col("text")).otherwise(_without(F.coalesce("text", F.lit("")), F.coalesce("_drops", F.array().cast("array<int>"))))
    touched = touched.withColumn("text", new).withColumn("lines_removed", F.coalesce(F.size("_drops"), F.lit(0)))
    if "n_chars" in docs.columns:
        touched = touched.withColumn("n_chars", F.when(F.col("_drops").isNull(), F.col("n_chars")).otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType))
    columns = [*docs.columns, "lines_removed"]
    return touched.select(columns).unionByName(marked.where("not _likely").withColumn("lines_removed", F.lit(0)).select(columns))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table with one line left of each group of near-equal lines."""
    return without_repeated_lines(read_table(spark, root, "documents"))
