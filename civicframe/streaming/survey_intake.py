"""Survey intake as a Structured Streaming job.

Submissions are read as a stream with a fixed schema.  Every micro-batch
drops exact repeats, reduces itself to the best row per respondent and
merges that into the standing responses table: the new version of the table
is the keyed maximum over the previous version and the batch.  Because the
merge is a maximum under a total order, a row's effect does not depend on
when it arrives: late submissions (received weeks after later ones) still
take part by the same rules, and replaying a batch changes nothing.

Each batch writes version ``epoch_id`` of the table and commits it last
(see :mod:`civicframe.streaming.versioned`); the stream's checkpoint replays
an unfinished epoch after a restart, so rows are neither lost nor repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from civicframe.plans.survey import SKIPPED, item_columns, item_text
from civicframe.sources.tables import work_dir
from civicframe.streaming import versioned

TABLE = "responses"


def response_schema(items: list[str]) -> T.StructType:
    fields = [
        T.StructField("respondent_id", T.LongType()),
        T.StructField("district_code", T.LongType()),
        T.StructField("state", T.StringType()),
        T.StructField("submitted_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
    return T.StructType(fields + [T.StructField(c, T.IntegerType()) for c in items])


DEFAULT_ITEMS = (
    [f"q3_{i}" for i in range(1, 10)]
    + [f"q8_{i}" for i in range(1, 10)]
    + [f"q9_{i}" for i in range(1, 7)]
    + [f"q10_{i}" for i in range(1, 9)]
)


def best_rows(rows: DataFrame) -> DataFrame:
    """Best raw row per respondent: latest submitted_at, then received_at, then
    the item values as text in column order.  Items keep their raw codes."""
    items = item_columns(rows)
    key = F.struct(
        F.col("submitted_at").alias("s"),
        F.col("received_at").alias("r"),
        item_text(items).alias("t"),
        F.col("district_code").alias("district_code"),
        F.col("state").alias("state"),
        *[F.col(c).alias(c) for c in items],
    )
    reduced = rows.groupBy("respondent_id").agg(F.max(key).alias("_b"))
    return reduced.select(
        "respondent_id",
        F.col("_b.district_code").alias("district_code"),
        F.col("_b.state").alias("state"),
        F.col("_b.s").alias("submitted_at"),
        F.col("_b.r").alias("received_at"),
        *[F.col(f"_b.{c}").alias(c) for c in items],
    )


def published(table: DataFrame) -> DataFrame:
    """The responses table as published: skipped answers (-99) become null."""
    items = item_columns(table)
    return table.select(
        "respondent_id", "district_code", "state", "submitted_at",
        *[F.when(F.col(c) != SKIPPED, F.col(c)).alias(c) for c in items],
    )


def merge_batch(spark: SparkSession, batch: DataFrame, epoch_id: int, table_root: str) -> None:
    """Upsert one micro-batch into the standing table (idempotent per epoch)."""
    fresh = best_rows(batch.dropDuplicates())
    prev = [v for v in versioned.committed_versions(spark, table_root) if v < epoch_id]
    if prev:
        merged = best_rows(versioned.read_version(spark, table_root, prev[-1], TABLE).unionByName(fresh))
    else:
        merged = fresh
    versioned.write_version(spark, table_root, epoch_id, {TABLE: merged})


def start_intake(spark: SparkSession, source: str, table_root: str, checkpoint: str,
                 items: list[str] | None = None, available_now: bool = True,
                 max_files_per_trigger: int | None = None, file_pattern: str | None = None) -> StreamingQuery:
    """Start the intake stream from ``source``: a folder in which Parquet files
    land (only names matching ``file_pattern``, when given), or a path pattern."""
    reader = spark.readStream.schema(response_schema(list(items or DEFAULT_ITEMS)))
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)
    writer = stream.writeStream.foreachBatch(
        lambda df, epoch: merge_batch(spark, df, epoch, table_root)
    ).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_responses(spark: SparkSession, table_root: str) -> DataFrame:
    v = versioned.latest_version(spark, table_root)
    if v is None:
        raise FileNotFoundError(f"no committed responses under {table_root}")
    return published(versioned.read_version(spark, table_root, v, TABLE))


def survey_intake(spark: SparkSession, root: str) -> DataFrame:
    """Run the intake stream over all submissions and return the current responses."""
    base = work_dir(spark, "survey_intake")
    # A stream takes a single file only by a pattern; this one fits the table as a file and as a folder.
    q = start_intake(
        spark, f"{root.rstrip('/')}/survey_responses.parque[t]", f"{base}/table", f"{base}/checkpoint"
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return read_responses(spark, f"{base}/table")
