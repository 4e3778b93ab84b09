"""Prepare the documents table for training: filter, deduplicate, pack.

Each stage takes the documents that the stage before it left, and its result
is written as Parquet and read again before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicframe.llm.languages import documents_in_known_language
from civicframe.llm.near_documents import one_of_each_group
from civicframe.llm.near_lines import without_repeated_lines
from civicframe.llm.packing import packed
from civicframe.llm.pieces import piece_model
from civicframe.llm.quality import documents_of_quality
from civicframe.llm.staging import saved
from civicframe.sources.tables import read_table, work_dir


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and outlying documents."""
    return documents_of_quality(docs)


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no recognisable language."""
    return documents_in_known_language(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that nearly repeat a line elsewhere in the corpus."""
    return without_repeated_lines(docs).drop("lines_removed")


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return one_of_each_group(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign the remaining documents to training sequences. Each is the only one left of its near duplicates."""
    return packed(docs, piece_model(), groups=docs.select("doc_id", F.col("doc_id").alias("component_id")).distinct())


STAGES = [
    ("quality rules", quality_rules),
    ("language ID", language_id),
    ("line dedup", line_dedup),
    ("MinHash near-dedup", near_dedup),
    ("best-fit packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the packed sequences."""
    docs = read_table(spark, sf_dir, "documents")
    folder = work_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        docs = saved(stage(spark, docs, sf_dir), f"{folder}/stage{k}")
    return docs
