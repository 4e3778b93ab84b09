"""Near-duplicate documents: one group id per document, one document kept per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicframe.llm.near import Likeness, near_groups
from civicframe.sources.tables import read_table, work_dir


def near_duplicates(docs: DataFrame, like: Likeness = Likeness()) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when the Jaccard similarity of their word-shingle
    sets is at least ``like.percent`` percent.  ``component_id`` is the smallest
    ``doc_id`` that links can reach, and only that document is ``kept``.  A text
    with fewer words than a shingle is one shingle.  A null text or one without
    words has none, is linked with nothing and kept.  Rows with equal ``doc_id`` count
    as one document with one of their texts; rows without a ``doc_id`` are not
    compared and have no row here.  Other columns of ``docs`` are ignored.
    """
    items = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    groups = near_groups(items, like, work_dir(docs.sparkSession, "near_documents"))
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"),
                         F.equal_null("id", "component").alias("kept"))


def one_of_each_group(docs: DataFrame, like: Likeness = Likeness()) -> DataFrame:
    """``docs`` without the documents that are near duplicates of one with a smaller ``doc_id``."""
    repeats = near_duplicates(docs, like).where("not kept").select("doc_id")
    return docs.join(repeats, "doc_id", "left_anti").select(docs.columns)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table over shingles of four words."""
    return near_duplicates(read_table(spark, root, "documents"), Likeness(size=4))
