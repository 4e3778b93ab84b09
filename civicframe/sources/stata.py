"""Statistical-package survey files (``.dta``) read as plain numeric codes.

Value labels are not applied: answers stay the numeric codes the rest of the
library works with.  ``binaryFile`` loads the files and ``mapInPandas``
decodes each one on an executor with ``pandas.read_stata``, some rows at a time; the output
schema is fixed by the caller, so every file lands in one table.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from civicframe.sources._ship import ship_modules

#: Rows of a file that are decoded at once.
CHUNK_ROWS = 10_000


def _convert(frame: pd.DataFrame, schema: T.StructType) -> pd.DataFrame:
    out = {}
    for f in schema.fields:
        if f.name == "_file":
            continue
        s = frame[f.name] if f.name in frame.columns else pd.Series([None] * len(frame))
        if isinstance(f.dataType, (T.IntegerType, T.LongType, T.ShortType)):
            s = pd.to_numeric(s, errors="coerce").astype("Int64")
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            s = pd.to_numeric(s, errors="coerce")
        elif isinstance(f.dataType, T.TimestampType):
            s = pd.to_datetime(s, errors="coerce", utc=True)
        else:
            s = s.astype("object").where(s.notna(), None)
            s = s.map(lambda x: None if x is None or x == "" else str(x))
        out[f.name] = s.reset_index(drop=True)
    return pd.DataFrame(out)


def scan_stata(spark: SparkSession, paths, schema: T.StructType, glob: str = "*.dta",
               chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Read every ``.dta`` file under ``paths`` into ``schema`` plus ``_file``.

    A task holds the bytes of its files, but only ``chunk_rows`` decoded rows at a time.
    """
    out_schema = T.StructType(list(schema.fields) + [T.StructField("_file", T.StringType())])

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                with pd.read_stata(io.BytesIO(content), convert_categoricals=False, convert_missing=False,
                                   preserve_dtypes=True, chunksize=chunk_rows) as frames:
                    for frame in frames:
                        conv = _convert(frame, schema)
                        conv["_file"] = path
                        yield conv

    ship_modules("civicframe.sources.stata")
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(paths)
    return files.select("path", "content").mapInPandas(decode, out_schema)
