"""Table access and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _checkpoint_dir(spark: SparkSession) -> str | None:
    d = spark.conf.get("spark.checkpoint.dir", None)
    if d:
        return d
    try:
        d = spark.sparkContext.getCheckpointDir()
    except Exception:
        d = None
    return d or None


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job's tables, under the session's checkpoint folder.

    On a cluster the folder named by ``spark.checkpoint.dir`` is shared by all
    executors, so tables written there survive the loss of any of them.  Only
    a local-mode session without that setting gets a private folder of its own
    (and the setting is filled in for the rest of the session).
    """
    base = _checkpoint_dir(spark)
    if not base:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by the cluster"
            )
        base = tempfile.mkdtemp(prefix="civicframe-")
        spark.conf.set("spark.checkpoint.dir", base)
        spark.sparkContext.setCheckpointDir(base)
    path = f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", ""), exist_ok=True)
    return path
