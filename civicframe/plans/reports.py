"""Cleaning exported enrollment reports.

Reports arrive as lines of CSV cells (``report_lines``: file, 1-based line
number, ragged cell array).  Each file has title lines, a header found by its
content (first cell ``District``), data lines with the district written only
on its first school, repeated headers, a state total and footnotes.

The central step, :func:`report_data_lines`, keeps one row per data line with
its district filled down, the header's categories and the raw, parsed and
suppression-flag arrays of the count cells.  Everything after it is narrow
array arithmetic plus one partial aggregation per metric.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicframe.functions import (
    normalize_name,
    parse_code,
    parse_count,
    ratio,
    snake_name_column,
    tidy_text,
)
from civicframe.operators.aggregate import strict_sum
from civicframe.sources.tables import read_table, work_dir

# Lines per fill-down bucket: a file larger than this is spread over several
# tasks, each of which also gets the earlier lines that it needs (see carried_lines).
DEFAULT_BUCKET_LINES = 1 << 17
# Lines that one task cleans, on average.  Their number says how many tasks there
# are, as lines take up to a hundred times their compressed size in memory.
TASK_LINES = 1 << 15
# Tasks for a small table.
LEAST_TASKS = 4

# Race report categories and the share columns built from them.
RACE_SHARES = [
    ("pct_aian", ["American Indian or Alaska Native"]),
    ("pct_aapi", ["Asian", "Native Hawaiian or Other Pacific Islander"]),
    ("pct_black", ["Black or African American"]),
    ("pct_hispanic", ["Hispanic/Latino of any race"]),
    ("pct_multiracial", ["Two or More Races"]),
    ("pct_white", ["White"]),
]
RACE_CATEGORIES = [
    "American Indian or Alaska Native",
    "Asian",
    "Black or African American",
    "Hispanic/Latino of any race",
    "Native Hawaiian or Other Pacific Islander",
    "Two or More Races",
    "White",
]
# Grade report categories and their output columns.
GRADE_COLUMNS = [("Pre-Kindergarten", "pre_k"), ("Kindergarten", "k")] + [
    (f"Grade {g}", f"grade_{g}") for g in range(1, 13)
]
# Suppressed counts stand for 1 to 5; their midpoint fills rates.
SUPPRESSION_MIDPOINT = 3
TOTAL = "total"


def _first_cell_key(cells: Column) -> Column:
    return F.lower(tidy_text(F.get(cells, 0)))


def report_headers_frame(lines: DataFrame) -> DataFrame:
    """Each file's header line: ``file_name, header_line, header`` (cell array).

    The header is the first line whose first cell, tidied and case-folded, is
    ``district``; the minimum is a partial aggregate, so a huge file costs one
    row per map task before the shuffle.
    """
    return (
        lines.filter(_first_cell_key(F.col("cells")) == "district")
        .groupBy("file_name")
        .agg(F.min(F.struct("line_no", "cells")).alias("_h"))
        .select("file_name", F.col("_h.line_no").alias("header_line"), F.col("_h.cells").alias("header"))
    )


def _is_header(cells: Column) -> Column:
    return F.coalesce(_first_cell_key(cells) == "district", F.lit(False))


def _may_be_data(cells: Column) -> Column:
    """A School cell, and a first cell of neither a header nor a state total."""
    first = F.coalesce(_first_cell_key(cells), F.lit(""))  # a blank cell may arrive as null
    return (F.coalesce(tidy_text(F.get(cells, 2)), F.lit("")) != "") & (first != "district") & ~first.startswith("state total")


def _district_name(cells: Column) -> Column:
    return F.when(tidy_text(F.get(cells, 0)) != "", tidy_text(F.get(cells, 0)))


def carried_lines(lines: DataFrame, bucket_lines: int) -> DataFrame:
    """The earlier lines that each ``_bucket`` of a file needs, with that bucket.

    These are the file's header, the last data line, and the last ones with a
    district name and code.  They are found by line number alone, so that only
    a few numbers for each bucket leave the tasks that read the lines.
    """
    cells, line = F.col("cells"), F.col("line_no")
    data = _may_be_data(cells)
    facts = lines.groupBy("file_name", "_bucket", F.size("cells").alias("_width")).agg(
        F.min(F.when(_is_header(cells), line)).alias("_header_line"),
        F.max(F.when(data, line)).alias("_last"),
        F.max(F.when(data & _district_name(cells).isNotNull(), line)).alias("_last_name"),
        F.max(F.when(data & parse_code(F.get(cells, 1)).isNotNull(), line)).alias("_last_code"),
    )
    header = F.min(F.when(F.col("_header_line").isNotNull(), F.struct("_header_line", "_width"))).over(Window.partitionBy("file_name"))
    earlier = Window.partitionBy("file_name").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    wide = facts.withColumn("_header", header).where("_width = _header._width")  # other widths hold no data lines
    needed = F.array(F.col("_header._header_line"), *(F.max(c).over(earlier) for c in ("_last", "_last_name", "_last_code")))
    wide = wide.withColumn("_needed", needed)
    wanted = wide.select("file_name", "_bucket", "_header._header_line", F.explode(F.array_distinct("_needed")).alias("line_no")).where(
        (F.col("line_no") >= F.col("_header_line")) & (F.col("line_no") < F.col("_bucket") * F.lit(bucket_lines)))
    # at most four line numbers for each bucket
    return lines.drop("_bucket").join(F.broadcast(wanted.drop("_header_line")), ["file_name", "line_no"])


def report_data_lines(lines: DataFrame, bucket_lines: int = DEFAULT_BUCKET_LINES) -> DataFrame:
    """Kept data lines of every report file, district filled down.

    A data line follows its file's header, has as many cells as the header, a
    non-blank School cell, and a first cell that is neither ``District`` (a
    repeated header) nor ``State Total``.  A line equal in all cells to the
    previous data line of its file is dropped (this also removes copies of a
    line).  District name and code come from the nearest earlier data line
    that has them.

    Lines are bucketed by line number within a file, so one enormous file is
    worked on by many tasks.  The lines are shuffled once, as they are: what a
    bucket needs from earlier ones is put in front of it as lines, and the
    header's categories are added to the data lines at the end.
    """
    cells = F.col("cells")
    bucket = F.coalesce(F.floor(F.col("line_no") / F.lit(bucket_lines)), F.lit(0))
    lines = lines.select("file_name", "line_no", "cells", bucket.alias("_bucket")).where("file_name is not null")
    whole = lines.withColumn("_carried", F.lit(False)).unionByName(carried_lines(lines, bucket_lines).withColumn("_carried", F.lit(True)))
    whole = whole.repartition(max(LEAST_TASKS, -(-lines.count() // TASK_LINES)), "file_name", "_bucket")
    w = Window.partitionBy("file_name", "_bucket").orderBy("line_no")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    header = F.first(F.when(_is_header(cells), F.struct("line_no", F.size("cells").alias("width"))), ignorenulls=True).over(upto)
    after = F.col("line_no") > F.col("_header.line_no")
    data = whole.withColumn("_header", header).where(
        (_is_header(cells) & (F.col("line_no") == F.col("_header.line_no")))
        | (after & (F.size("cells") == F.col("_header.width")) & _may_be_data(cells))
    ).drop("_header").withColumn("_is_header", _is_header(cells))
    # Tidied once for each header, not for each data line.
    categories = F.transform(F.slice("cells", 5, F.size("cells") - 4), lambda h: F.regexp_replace(h, r"^\s+|\s+$", ""))
    of_data = lambda c: F.last(F.when(~F.col("_is_header"), c), ignorenulls=True).over(upto)
    filled = data.withColumns(
        {
            "_prev": F.lag("cells").over(w),
            "_name": of_data(_district_name(cells)),
            "_code": of_data(parse_code(F.get(cells, 1))),
            "categories": F.first(F.when(F.col("_is_header"), categories), ignorenulls=True).over(upto),
        }
    )
    kept = filled.where(~F.col("_carried") & ~F.col("_is_header") & (cells != F.col("_prev")))  # the first one follows the header
    values = F.slice(cells, 5, F.size(cells) - 4)
    return kept.select(
        "file_name",
        "line_no",
        report_kind(F.col("file_name")).alias("kind"),
        report_year(F.col("file_name")).alias("year_start"),
        F.col("_code").alias("district_code"),
        F.col("_name").alias("district_name"),
        F.when(tidy_text(F.get(cells, 3)) != "", tidy_text(F.get(cells, 3))).alias("school_code"),
        tidy_text(F.get(cells, 2)).alias("school_name"),
        "categories",
        F.transform(values, lambda v: parse_count(v)).alias("counts"),
        F.transform(values, lambda v: F.coalesce(F.trim(v) == "*", F.lit(False))).alias("suppressed"),
        F.transform(values, lambda v: F.coalesce(F.trim(v), F.lit("")) == "").alias("blank"),
    )


def report_kind(file_name: Column) -> Column:
    """Report kind: the file name's first ``_`` piece (``race_ct_2021_000001.csv`` is ``race``)."""
    return F.substring_index(file_name, "_", 1)


def report_year(file_name: Column) -> Column:
    """School year start: the file name's third ``_`` piece, null when not a number."""
    return F.get(F.split(file_name, "_"), 2).try_cast("int")


def _cells(df_lines: DataFrame) -> Column:
    return F.arrays_zip(
        F.col("categories").alias("category"),
        F.col("counts").alias("count"),
        F.col("suppressed").alias("suppressed"),
        F.col("blank").alias("blank"),
    )


def _parts(zipped: Column) -> Column:
    return F.filter(zipped, lambda x: F.lower(x["category"]) != TOTAL)


def _total(zipped: Column) -> Column:
    return F.get(F.filter(zipped, lambda x: F.lower(x["category"]) == TOTAL), 0)["count"]


def report_ingest_frame(data_lines: DataFrame) -> DataFrame:
    """Long form: one row per kept data line and count column, Total included."""
    exploded = data_lines.select(
        "file_name", "line_no", "kind", "year_start", "district_code", "district_name",
        "school_code", "school_name", F.inline(_cells(data_lines)),
    )
    return exploded.select(
        "file_name", "line_no", "kind", "year_start", "district_code", "district_name",
        "school_code", "school_name", "category", "count", "suppressed",
    )


def _with_parts(data_lines: DataFrame) -> DataFrame:
    """Stage a line's part cells (every count column but Total) and its total.

    The parts array is its own column so the several sums and counts over it
    below read it once per line instead of re-zipping and re-filtering the
    cells for each of them.
    """
    z = _cells(data_lines)
    return data_lines.select("*", _parts(z).alias("_parts"), _total(z).alias("total"))


def _balance_columns() -> list[Column]:
    parts = F.col("_parts")
    zero = F.lit(0).cast("long")
    return [
        F.aggregate(parts, zero, lambda acc, x: acc + F.coalesce(x["count"], zero)).alias("known_sum"),
        F.size(F.filter(parts, lambda x: x["suppressed"])).cast("int").alias("n_suppressed"),
        F.size(F.filter(parts, lambda x: x["count"].isNull())).cast("int").alias("n_missing"),
    ]


def line_balance(data_lines: DataFrame) -> DataFrame:
    """Per data line: known sum of the parts, suppressed and missing parts, total."""
    return _with_parts(data_lines).select("*", *_balance_columns()).drop("_parts")


def imputed_parts(data_lines: DataFrame) -> DataFrame:
    """Per data line, the parts with suppressed or blank cells imputed.

    Each missing part gets ``(total - known parts) / missing parts``, unrounded
    and unclamped; with a missing total the parts stay null.  Adds ``parts``
    (array of ``category, count, imputed``) and ``total``.
    """
    bal = _with_parts(data_lines).select("*", *_balance_columns())
    share = F.col("total").cast("double") - F.col("known_sum").cast("double")
    fill = F.when(F.col("n_missing") > 0, share / F.col("n_missing").cast("double"))
    parts = F.transform(
        F.col("_parts"),
        lambda x: F.struct(
            x["category"].alias("category"),
            F.coalesce(x["count"].cast("double"), fill).alias("count"),
            x["count"].isNull().alias("imputed"),
        ),
    )
    return bal.withColumn("parts", parts).drop("_parts")


def impute_suppressed_counts_frame(data_lines: DataFrame) -> DataFrame:
    imp = imputed_parts(data_lines)
    return imp.select(
        "file_name", "line_no", "kind", "year_start", "district_code", "school_code",
        F.inline("parts"),
    ).select("file_name", "line_no", "kind", "year_start", "district_code", "school_code",
             "category", "count", "imputed")


def part_value(parts: Column, category: str) -> Column:
    """The (imputed) count of one category in a ``parts`` array."""
    return F.get(F.filter(parts, lambda x: x["category"] == category), 0)["count"]


def raw_value(data_lines_zip: Column, category: str) -> Column:
    return F.get(F.filter(data_lines_zip, lambda x: x["category"] == category), 0)


def total_check_frame(data_lines: DataFrame) -> DataFrame:
    """Do the shown parts and the suppression rule agree with the published total?

    A suppressed part stands for 1 to 5, so a line is ``ok`` when
    ``n_suppressed <= total - known_sum <= 5 * n_suppressed``.
    """
    bal = line_balance(data_lines)
    residual = F.col("total") - F.col("known_sum")
    status = (
        F.when(F.col("total").isNull(), F.lit("unchecked"))
        .when((residual >= F.col("n_suppressed")) & (residual <= 5 * F.col("n_suppressed")), F.lit("ok"))
        .otherwise(F.lit("mismatch"))
    )
    return bal.select(
        "file_name", "line_no", "district_code", "school_code", "known_sum", "n_suppressed",
        "total", residual.alias("residual"), status.alias("status"),
    )


def race_shares_by_district(data_lines: DataFrame) -> DataFrame:
    """Strict per-district sums of imputed race counts and totals per school year."""
    imp = imputed_parts(data_lines.filter(F.col("kind") == "race"))
    sums = [strict_sum(part_value(F.col("parts"), c)).alias(c) for c in RACE_CATEGORIES]
    return imp.groupBy("district_code", "year_start").agg(strict_sum("total").alias("total"), *sums)


def race_share_columns(total: Column) -> list[Column]:
    out = []
    for name, cats in RACE_SHARES:
        num = None
        for c in cats:
            num = F.col(f"`{c}`") if num is None else num + F.col(f"`{c}`")
        out.append(ratio(num, total, 2).alias(name))
    return out


def district_race_shares_frame(data_lines: DataFrame) -> DataFrame:
    sums = race_shares_by_district(data_lines)
    return sums.select(
        "district_code", "year_start", F.col("total").cast("long").alias("total"),
        *race_share_columns(F.col("total")),
    )


def _rate_by_district(data_lines: DataFrame, kind: str, numerators: list[str], num_name: str,
                      den_name: str, rate_name: str) -> DataFrame:
    """Suppressed or blank numerator cells count as the suppression midpoint;
    the total is not filled and its sum is strict."""
    lines = data_lines.filter(F.col("kind") == kind)
    z = _cells(lines)
    num = None
    for c in numerators:
        v = F.coalesce(raw_value(z, c)["count"], F.lit(SUPPRESSION_MIDPOINT).cast("long"))
        num = v if num is None else num + v
    per_line = lines.select("district_code", "year_start", num.alias("_num"), _total(z).alias("_total"))
    return (
        per_line.groupBy("district_code", "year_start")
        .agg(F.sum("_num").cast("long").alias(num_name), strict_sum("_total").cast("long").alias(den_name))
        .withColumn(rate_name, ratio(F.col(num_name), F.col(den_name), 2))
    )


def district_lunch_rate_frame(data_lines: DataFrame) -> DataFrame:
    return _rate_by_district(data_lines, "lunch", ["Free", "Reduced"], "low_income", "enrollment", "pct_low_income")


def district_el_rate_frame(data_lines: DataFrame) -> DataFrame:
    return _rate_by_district(data_lines, "learners", ["English Learner"], "el", "enrollment", "pct_el")


def grade_band(min_grade: Column, max_grade: Column) -> Column:
    """Named grade band, first rule that holds; otherwise ``Unknown``."""
    lo, hi = min_grade, max_grade
    return (
        F.when((lo < 5) & (hi == 6), "K-6")
        .when((lo < 5) & (hi == 8), "K-8")
        .when((lo < 5) & (hi == 12), "K-12")
        .when((lo == 6) & (hi == 8), "6-8")
        .when((lo == 7) & (hi == 12), "7-12")
        .when((lo == 9) & (hi == 12), "9-12")
        .otherwise("Unknown")
    )


def _grade_number(category: Column) -> Column:
    c = F.lower(category)
    n = F.regexp_extract(c, r"^grade\s+([0-9]+)$", 1)
    return F.when(c == "kindergarten", F.lit(0)).when(n != "", n.try_cast("int"))


def grades_served_frame(data_lines: DataFrame) -> DataFrame:
    """Lowest and highest grade with a count above 0 on some line of the district."""
    lines = data_lines.filter(F.col("kind") == "grades")
    present = F.transform(
        F.filter(_cells(lines), lambda x: x["count"] > 0),
        lambda x: _grade_number(x["category"]),
    )
    present = F.filter(present, lambda g: g.isNotNull())
    per_line = lines.select(
        "district_code", "year_start", F.array_min(present).alias("_lo"), F.array_max(present).alias("_hi")
    )
    agg = per_line.groupBy("district_code", "year_start").agg(
        F.min("_lo").cast("int").alias("min_grade"), F.max("_hi").cast("int").alias("max_grade")
    )
    return agg.withColumn("grades_served", grade_band(F.col("min_grade"), F.col("max_grade")))


def district_grade_counts_frame(data_lines: DataFrame) -> DataFrame:
    imp = imputed_parts(data_lines.filter(F.col("kind") == "grades"))
    return imp.groupBy("district_code", "year_start").agg(
        *[strict_sum(part_value(F.col("parts"), cat)).alias(col) for cat, col in GRADE_COLUMNS]
    )


def report_headers_names(lines: DataFrame) -> DataFrame:
    """Header cells of each file with snake-case column names, repeats numbered."""
    h = report_headers_frame(lines.select("file_name", "line_no", "cells"))
    cells = h.select("file_name", F.posexplode("header").alias("_pos", "header"))
    named = cells.withColumn("_base", snake_name_column(F.col("header")))
    w = Window.partitionBy("file_name", "_base").orderBy("_pos")
    rn = F.row_number().over(w)
    return named.select(
        "file_name",
        (F.col("_pos") + 1).cast("int").alias("position"),
        "header",
        F.when(rn == 1, F.col("_base")).otherwise(F.concat_ws("_", F.col("_base"), rn.cast("string"))).alias("column_name"),
    )


def roster_mismatch_frame(data_lines: DataFrame, districts: DataFrame) -> DataFrame:
    """Report (code, name) pairs whose name disagrees with the roster, or whose
    code the roster lacks."""
    pairs = data_lines.groupBy("district_code", "district_name").agg(
        F.count(F.lit(1)).alias("n_lines")  # a cleaned line occurs once
    )
    roster = districts.select(
        F.col("district_code"), F.col("district_name").alias("roster_name"), F.lit(True).alias("_known")
    )
    j = pairs.join(roster, on="district_code", how="left")
    issue = (
        F.when(F.col("_known").isNull(), F.lit("missing"))
        .when(normalize_name(F.col("district_name")).eqNullSafe(normalize_name(F.col("roster_name"))), F.lit(None))
        .otherwise(F.lit("renamed"))
    )
    return (
        j.withColumn("issue", issue)
        .filter(F.col("issue").isNotNull())
        .select(
            "district_code", F.col("district_name").alias("report_name"), "roster_name", "issue",
            F.col("n_lines").cast("long").alias("n_lines"),
        )
    )


def directory_reconcile_frame(data_lines: DataFrame, schools: DataFrame, year_start: int) -> DataFrame:
    """Compare reported school totals of one race report year with the directory."""
    z = _cells(data_lines)
    lines = data_lines.filter((F.col("kind") == "race") & (F.col("year_start") == year_start)).select(
        "file_name", "line_no", "district_code", "school_code", _total(z).alias("reported")
    )
    directory = schools.select(
        F.col("school_id").cast("string").alias("school_code"), F.col("school_id"), F.col("enrollment")
    )
    j = lines.join(directory, on="school_code", how="left")
    diff = F.col("reported") - F.col("enrollment")
    flagged = F.coalesce(
        F.col("reported").isNull() | (F.abs(diff) > F.lit(0.1) * F.col("enrollment")), F.lit(True)
    )
    return j.select(
        "file_name", "line_no", "district_code", "school_code", "school_id", "reported",
        "enrollment", diff.alias("diff"), flagged.alias("flagged"),
    )


# ---------------------------------------------------------------------------
# Jobs over a folder of tables.


def report_lines_of(lines: DataFrame, kind: str | None = None) -> DataFrame:
    """Report lines, optionally of one report kind only.

    The kind is the file name's first ``_`` piece, so the filter is a name
    prefix that reaches the Parquet scan (row groups of other kinds are
    skipped) and whole files are kept or dropped together.
    """
    if kind is None:
        return lines
    return lines.filter(F.col("file_name").startswith(f"{kind}_"))


def staged_data_lines(spark: SparkSession, lines: DataFrame, kinds: tuple[str, ...],
                      out: str) -> dict[str, DataFrame]:
    """Clean the report files of several kinds in one pass and return each kind.

    A job that needs several kinds cleans them together: the lines are
    scanned, filled down and checked once, written to ``out`` partitioned by
    kind, and each kind is read back with partition pruning.  Cleaning works
    file by file, so the rows are the same as cleaning each kind on its own.
    """
    wanted = None
    for k in kinds:
        c = F.col("file_name").startswith(f"{k}_")
        wanted = c if wanted is None else wanted | c
    cleaned = report_data_lines(lines.filter(wanted))
    cleaned.write.mode("overwrite").partitionBy("kind").parquet(out)
    back = spark.read.schema(cleaned.schema).parquet(out).select(*cleaned.columns)
    return {k: back.filter(F.col("kind") == k) for k in kinds}


def _data_lines(spark: SparkSession, root: str, kind: str | None = None) -> DataFrame:
    return report_data_lines(report_lines_of(read_table(spark, root, "report_lines"), kind))


def report_files_ingested(lines: DataFrame, folder: str) -> DataFrame:
    """Clean report files as the file readers return them (``file_name, line_no, cells``) into typed long rows.

    The parsed lines are written to ``folder`` first, because cleaning reads
    them more than once.  Null cells count as blank.
    """
    cells = F.transform("cells", lambda c: F.coalesce(c, F.lit("")))
    lines.select("file_name", "line_no", cells.alias("cells")).write.parquet(f"{folder}/lines")
    return report_ingest_frame(report_data_lines(lines.sparkSession.read.parquet(f"{folder}/lines")))


def report_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Typed long report rows, written partitioned by kind and year and read back."""
    out = work_dir(spark, "report_ingest")
    report_ingest_frame(_data_lines(spark, root)).write.mode("overwrite").partitionBy(
        "kind", "year_start"
    ).parquet(out)
    cols = ["file_name", "line_no", "kind", "year_start", "district_code", "district_name",
            "school_code", "school_name", "category", "count", "suppressed"]
    return spark.read.parquet(out).select(*cols)


def report_headers(spark: SparkSession, root: str) -> DataFrame:
    return report_headers_names(read_table(spark, root, "report_lines"))


def report_total_check(spark: SparkSession, root: str) -> DataFrame:
    """Check every data line and write the mismatches to a quarantine table."""
    out = work_dir(spark, "report_total_check")
    total_check_frame(_data_lines(spark, root)).write.mode("overwrite").parquet(f"{out}/checked")
    checked = spark.read.parquet(f"{out}/checked")
    checked.filter(F.col("status") == "mismatch").write.mode("overwrite").parquet(f"{out}/quarantine")
    return checked


def impute_suppressed_counts(spark: SparkSession, root: str) -> DataFrame:
    return impute_suppressed_counts_frame(_data_lines(spark, root))


def district_race_shares(spark: SparkSession, root: str) -> DataFrame:
    return district_race_shares_frame(_data_lines(spark, root, "race"))


def district_lunch_rate(spark: SparkSession, root: str) -> DataFrame:
    return district_lunch_rate_frame(_data_lines(spark, root, "lunch"))


def district_el_rate(spark: SparkSession, root: str) -> DataFrame:
    return district_el_rate_frame(_data_lines(spark, root, "learners"))


def grades_served(spark: SparkSession, root: str) -> DataFrame:
    return grades_served_frame(_data_lines(spark, root, "grades"))


def district_grade_counts(spark: SparkSession, root: str) -> DataFrame:
    return district_grade_counts_frame(_data_lines(spark, root, "grades"))


def report_roster_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return roster_mismatch_frame(_data_lines(spark, root), read_table(spark, root, "districts"))


def report_directory_reconcile(spark: SparkSession, root: str, year_start: int = 2023) -> DataFrame:
    return directory_reconcile_frame(_data_lines(spark, root, "race"), read_table(spark, root, "schools"), year_start)


def parent_race_shares_frame(data_lines: DataFrame, districts: DataFrame) -> DataFrame:
    """District strict sums moved to their administrative unit and summed strictly again."""
    sums = race_shares_by_district(data_lines)
    parents = districts.select("district_code", "parent_unit").filter(F.col("parent_unit").isNotNull())
    moved = sums.join(parents, on="district_code", how="inner")
    agg = moved.groupBy("parent_unit", "year_start").agg(
        strict_sum("total").alias("total"), *[strict_sum(F.col(f"`{c}`")).alias(c) for c in RACE_CATEGORIES]
    )
    return agg.select(
        "parent_unit", "year_start", F.col("total").cast("long").alias("total"),
        *race_share_columns(F.col("total")),
    )


def parent_race_shares(spark: SparkSession, root: str) -> DataFrame:
    return parent_race_shares_frame(_data_lines(spark, root, "race"), read_table(spark, root, "districts"))
