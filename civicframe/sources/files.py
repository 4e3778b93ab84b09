"""CSV and delimited readers, and the CSV sink. Reports of any shape are read by :mod:`civicframe.sources.records`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def scan_csv(spark: SparkSession, paths, schema: T.StructType | str | None = None) -> DataFrame:
    """Read CSV files with a header; ``NA`` is missing, quotes escape quotes.

    Without a schema every column is read as a string, so nothing is guessed
    from the data; cast explicitly afterwards.
    """
    reader = (
        spark.read.option("header", True)
        .option("nullValue", "NA")
        .option("escape", '"')
        .option("encoding", "UTF-8")
    )
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(paths)


def scan_delimited(spark: SparkSession, paths, sep: str = "|", schema=None) -> DataFrame:
    """Read delimiter-separated extracts (one file per state) as one DataFrame."""
    reader = spark.read.option("header", True).option("sep", sep).option("escape", '"')
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(paths)


def sink_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite ``path`` with a CSV folder: header, ``NA`` for missing, no row numbers.

    ``single_file`` gathers the rows into one part file; use it only for
    small published tables.
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("nullValue", "NA")
        .option("emptyValue", "")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv_result(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read back a folder written by :func:`sink_csv` with a known schema."""
    return (
        spark.read.option("header", True)
        .option("nullValue", "NA")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .schema(schema)
        .csv(path)
    )


def string_schema(names: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])
