"""District enrollments as late and re-sent report files change them.

Reports are delivered again when a state corrects them, and deliveries don't
arrive in the order in which they were made.  Of each file the delivery with
the latest time counts, whenever it is read, and stands for the whole file.

The standing tables only grow: every micro-batch writes a part of its own.

- ``lines``: what was delivered, as it came
- ``loads``: which deliveries a batch held
- ``totals``: per delivery and district, the enrollment and the lines without one
- ``current``: per district, kind and year, the sums over the deliveries that count

A batch works out ``current`` anew for the kinds and years that it touches, and
readers take each kind and year from the last batch that did.  A batch that is
run again after a stop writes the same part again, so nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from civicframe.plans.reports import _cells, _total, report_data_lines, report_kind, report_year
from civicframe.sources.tables import read_table, work_dir

KEY = ["district_code", "kind", "year_start"]
#: The batch that holds the first deliveries.
FIRST = -1

_VERSION = "file_name string, delivered_at timestamp"
SCHEMAS = {
    "lines": f"{_VERSION}, line_no long, cells array<string>, batch long",
    "loads": f"{_VERSION}, kind string, year_start int, batch long",
    "totals": f"{_VERSION}, district_code long, kind string, year_start int, n_lines long, enrollment long, n_missing long, batch long",
    "current": "district_code long, kind string, year_start int, n_lines long, enrollment long, n_missing long, batch long",
}


def _read(spark: SparkSession, root: str, table: str, until: int | None = None) -> DataFrame:
    """The parts of a standing table, up to the batch ``until``."""
    found = spark.read.schema(SCHEMAS[table]).parquet(f"{root}/{table}")
    return found if until is None else found.where(F.col("batch") <= until)


def _write(df: DataFrame, root: str, table: str, batch: int) -> None:
    df.write.mode("overwrite").parquet(f"{root}/{table}/batch={batch}")


def delivery_totals(lines: DataFrame) -> DataFrame:
    """Clean every delivery by itself and add up its districts."""
    # the cleaner works file by file, so each delivery goes by a name of its own
    name = F.concat(F.coalesce(F.unix_micros("delivered_at").cast("string"), F.lit("")), F.lit("/"), "file_name")
    data = report_data_lines(lines.select(name.alias("file_name"), "line_no", "cells"))
    file_name = F.regexp_extract("file_name", "(?s)^[^/]*/(.*)$", 1)
    each = data.select(
        file_name.alias("file_name"), F.timestamp_micros(F.substring_index("file_name", "/", 1).try_cast("long")).alias("delivered_at"),
        "district_code", report_kind(file_name).alias("kind"), report_year(file_name).alias("year_start"), _total(_cells(data)).alias("total"))
    return each.groupBy("file_name", "delivered_at", *KEY).agg(
        F.count("*").alias("n_lines"), F.coalesce(F.sum("total"), F.lit(0)).cast("long").alias("enrollment"), F.count_if(F.col("total").isNull()).alias("n_missing"))


def _sums(totals: DataFrame) -> DataFrame:
    return totals.groupBy(*KEY).agg(*(F.sum(c).alias(c) for c in ("n_lines", "enrollment", "n_missing")))


def _newest(loads: DataFrame, by: list[str], *order: str) -> DataFrame:
    """One row per ``by``, with the columns in ``order`` of its latest load."""
    return loads.groupBy(*by).agg(F.max(F.struct(*order)).alias("_latest")).select(*by, "_latest.*")


def load_deliveries(lines: DataFrame, batch: int, root: str) -> None:
    """Take in the deliveries of one micro-batch (``file_name, delivered_at, line_no, cells``).

    A delivery that comes in several batches is put together again from the lines kept so far.
    """
    spark = lines.sparkSession
    _write(lines.select("file_name", "delivered_at", "line_no", "cells"), root, "lines", batch)
    arrived = _read(spark, root, "lines").where(F.col("batch") == batch)
    loads = arrived.select("file_name", "delivered_at").distinct().select("*", report_kind(F.col("file_name")).alias("kind"), report_year(F.col("file_name")).alias("year_start"))
    _write(loads, root, "loads", batch)
    loads = _read(spark, root, "loads", batch)
    new, old = loads.where(F.col("batch") == batch), loads.where(F.col("batch") < batch)
    same = lambda a, b: F.equal_null(a["file_name"], b["file_name"]) & F.equal_null(a["delivered_at"], b["delivered_at"])
    begun = new.join(old, same(new, old), "left_semi")
    if not begun.isEmpty():
        kept = _read(spark, root, "lines", batch - 1)
        arrived = arrived.unionByName(kept.join(begun, same(kept, begun), "left_semi"))
    _write(delivery_totals(arrived), root, "totals", batch)  # the cleaner drops lines that came twice

    slices = new.select(F.col("kind").alias("_kind"), F.col("year_start").alias("_year")).distinct()
    of_slices = lambda df: df.join(slices, F.equal_null("kind", "_kind") & F.equal_null("year_start", "_year"), "left_semi")
    counts = _newest(of_slices(loads), ["file_name"], "delivered_at", "batch")
    totals = of_slices(_read(spark, root, "totals", batch))
    valid = totals.join(counts, same(totals, counts) & (totals["batch"] == counts["batch"]), "left_semi")
    _write(_sums(valid), root, "current", batch)


def start_restatements(spark: SparkSession, source: str, root: str, checkpoint: str, available_now: bool = True,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the standing tables under ``root`` up to date as deliveries land in ``source`` as Parquet files."""
    reader = spark.readStream.schema(f"{_VERSION}, line_no long, cells array<string>")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.parquet(source).writeStream.foreachBatch(lambda df, batch: load_deliveries(df, batch, root)).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def restated(spark: SparkSession, root: str) -> DataFrame:
    """First and current enrollment of every district, kind and year, and whether deliveries changed it.

    ``n_missing`` lines have no total and add nothing to ``enrollment``. A district without lines has 0 of both.
    """
    slices = _newest(_read(spark, root, "loads"), ["kind", "year_start"], "batch").select(F.col("kind").alias("_kind"), F.col("year_start").alias("_year"), F.col("batch").alias("_batch"))
    sums = _read(spark, root, "current")
    now = sums.join(slices, F.equal_null("kind", "_kind") & F.equal_null("year_start", "_year") & (F.col("batch") == F.col("_batch")), "left_semi").withColumn("side", F.lit("now"))
    first = sums.where(F.col("batch") == FIRST).withColumn("side", F.lit("first"))
    total = lambda c, side: F.coalesce(F.sum(F.when(F.col("side") == side, F.col(c))), F.lit(0))
    both = first.unionByName(now).groupBy(*KEY).agg(
        *(total(c, side).alias(c + name) for side, name in (("first", "_first"), ("now", "")) for c in ("enrollment", "n_missing", "n_lines")))
    changed = (F.col("enrollment") != F.col("enrollment_first")) | (F.col("n_missing") != F.col("n_missing_first"))
    status = F.when(F.col("n_lines_first") == 0, "new").when(F.col("n_lines") == 0, "withdrawn").when(changed, "revised").otherwise("unchanged")
    return both.select(*KEY, "enrollment_first", "n_missing_first", "enrollment", "n_missing", status.alias("status"))


def report_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Load the published reports, stream all later deliveries over them and show what they add or change."""
    base = work_dir(spark, "report_restatements")
    load_deliveries(read_table(spark, root, "report_lines").withColumn("delivered_at", F.lit(None).cast("timestamp")), FIRST, f"{base}/tables")
    # a stream takes a single file only by a pattern; this one fits the table as a file and as a folder
    query = start_restatements(spark, f"{root.rstrip('/')}/report_deliveries.parque[t]", f"{base}/tables", f"{base}/checkpoint")
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return restated(spark, f"{base}/tables")
