"""District metrics from the school directory, and their roll-up to administrative units.

School-level aggregates are computed per district first (partial aggregation
combines a district holding a tenth of all schools map-side), and only the
per-district rows meet the roster.  Roll-ups to the administrative unit start
from those per-district rows, with strict sums where one missing district
must null its unit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicframe.functions import parse_count, ratio, relative_change
from civicframe.operators.aggregate import describe_column, strict_sum
from civicframe.plans.reports import grade_band
from civicframe.sources.tables import read_table

GRADE_FLAGS = ["g_k"] + [f"g_{g}" for g in range(1, 13)]
HIGH_SCHOOL_FLAGS = ["g_9", "g_10", "g_11", "g_12"]


def _roster(districts: DataFrame) -> DataFrame:
    return districts.select("district_code").distinct()


def _parents(districts: DataFrame) -> DataFrame:
    return districts.select("district_code", "parent_unit").filter(F.col("parent_unit").isNotNull())


def school_count_frame(districts: DataFrame, schools: DataFrame) -> DataFrame:
    per = schools.groupBy("district_code").agg(
        F.count_distinct("school_id").alias("n_schools"), F.sum("enrollment").alias("enrollment")
    )
    return _roster(districts).join(per, on="district_code", how="left").select(
        "district_code",
        F.coalesce("n_schools", F.lit(0)).cast("long").alias("n_schools"),
        F.coalesce("enrollment", F.lit(0)).cast("long").alias("enrollment"),
    )


def span_grades(grade_spans: DataFrame) -> DataFrame:
    """Per published span: lowest and highest grade (K = 0) and the high-school flag."""
    present = F.array(*[F.when(F.col(f) == 1, F.lit(i)) for i, f in enumerate(GRADE_FLAGS)])
    present = F.filter(present, lambda g: g.isNotNull())
    high = F.greatest(*[F.col(f) == 1 for f in HIGH_SCHOOL_FLAGS])
    return grade_spans.select(
        "grade_span",
        F.array_min(present).cast("int").alias("span_min"),
        F.array_max(present).cast("int").alias("span_max"),
        high.alias("span_high"),
    )


def _schools_with_span(schools: DataFrame, grade_spans: DataFrame) -> DataFrame:
    # The span lookup is a fixed dimension (a few dozen spellings): broadcast.
    spans = F.broadcast(span_grades(grade_spans))
    keyed = schools.withColumn("grade_span", F.trim(F.col("grade_span")))
    return keyed.join(spans, on="grade_span", how="left")


def high_school_count_frame(districts: DataFrame, schools: DataFrame, grade_spans: DataFrame) -> DataFrame:
    s = _schools_with_span(schools, grade_spans)
    per = s.groupBy("district_code").agg(
        F.count_distinct(F.when(F.col("span_high"), F.col("school_id"))).alias("n_high_schools")
    )
    return _roster(districts).join(per, on="district_code", how="left").select(
        "district_code", F.coalesce("n_high_schools", F.lit(0)).cast("long").alias("n_high_schools")
    )


def district_grade_span_frame(districts: DataFrame, schools: DataFrame, grade_spans: DataFrame) -> DataFrame:
    s = _schools_with_span(schools, grade_spans)
    per = s.groupBy("district_code").agg(
        F.min("span_min").alias("min_grade"), F.max("span_max").alias("max_grade")
    )
    j = _roster(districts).join(per, on="district_code", how="left")
    return j.select(
        "district_code",
        F.col("min_grade").cast("int").alias("min_grade"),
        F.col("max_grade").cast("int").alias("max_grade"),
        grade_band(F.col("min_grade"), F.col("max_grade")).alias("grades_served"),
    )


def enrollment_change_frame(districts: DataFrame, schools: DataFrame) -> DataFrame:
    """Current and prior enrollment; the prior sum is strict (a ``*``, blank or
    junk prior nulls the district)."""
    prior = parse_count(F.col("enrollment_prior"))
    per = schools.groupBy("district_code").agg(
        F.sum("enrollment").alias("enrollment"), strict_sum(prior).alias("enrollment_prior")
    )
    j = _roster(districts).join(per, on="district_code", how="left")
    return j.select(
        "district_code",
        F.col("enrollment_prior").cast("long").alias("enrollment_prior"),
        F.col("enrollment").cast("long").alias("enrollment"),
        relative_change(F.col("enrollment"), F.col("enrollment_prior")).alias("change"),
    )


def parent_enrollment_change_frame(districts: DataFrame, schools: DataFrame) -> DataFrame:
    per = enrollment_change_frame(districts, schools).join(_parents(districts), on="district_code", how="inner")
    agg = per.groupBy("parent_unit").agg(
        F.count(F.lit(1)).alias("n_districts"),
        strict_sum("enrollment_prior").cast("long").alias("enrollment_prior"),
        strict_sum("enrollment").cast("long").alias("enrollment"),
    )
    return agg.withColumn("change", relative_change(F.col("enrollment"), F.col("enrollment_prior")))


def el_rollup_frame(schools: DataFrame) -> DataFrame:
    """English learners per district from school rows; negative codes are missing."""
    el = F.when(F.col("el_enrollment") >= 0, F.col("el_enrollment"))
    agg = schools.groupBy("district_code").agg(
        F.count_distinct("school_id").alias("n_schools"),
        F.coalesce(F.sum(el), F.lit(0)).alias("el"),
        F.sum("enrollment").alias("enrollment"),
        F.count_if(el.isNull()).alias("n_missing_el"),
    )
    return agg.select(
        "district_code",
        F.col("n_schools").cast("long").alias("n_schools"),
        F.col("el").cast("long").alias("el"),
        F.col("enrollment").cast("long").alias("enrollment"),
        F.col("n_missing_el").cast("long").alias("n_missing_el"),
        ratio(F.col("el"), F.col("enrollment"), 2).alias("pct_el"),
    )


def parent_el_rate_frame(districts: DataFrame, schools: DataFrame) -> DataFrame:
    per = el_rollup_frame(schools).withColumn(
        "el", F.when(F.col("n_missing_el") == 0, F.col("el"))
    ).join(_parents(districts), on="district_code", how="inner")
    agg = per.groupBy("parent_unit").agg(
        F.count(F.lit(1)).alias("n_districts"),
        strict_sum("el").cast("long").alias("el"),
        strict_sum("enrollment").cast("long").alias("enrollment"),
    )
    return agg.withColumn("pct_el", ratio(F.col("el"), F.col("enrollment"), 2))


def _share_of_schools(df: DataFrame, by: str, flagged: Column) -> DataFrame:
    agg = df.groupBy(by).agg(
        F.count_distinct("school_id").alias("n_schools"),
        F.count_distinct(F.when(flagged, F.col("school_id"))).alias("n_flagged"),
    )
    return agg.select(
        by,
        F.col("n_schools").cast("long").alias("n_schools"),
        F.col("n_flagged").cast("long").alias("n_flagged"),
        ratio(F.col("n_flagged"), F.col("n_schools"), 2).alias("share"),
    )


def turnaround_share_frame(schools: DataFrame) -> DataFrame:
    """Share of a district's schools under any improvement status."""
    flagged = F.coalesce(F.trim(F.col("support_type")) != "", F.lit(False))
    return _share_of_schools(schools, "district_code", flagged)


def parent_turnaround_share_frame(districts: DataFrame, schools: DataFrame) -> DataFrame:
    """Share of a unit's schools under Turnaround status.

    School ids are unique in the directory, so each school belongs to one
    district and per-district distinct counts add up to the unit's.  Counting
    per district first means the join to the units moves one row per
    district, not every school of a large district.
    """
    flagged = F.coalesce(F.lower(F.trim(F.col("support_type"))) == "turnaround", F.lit(False))
    per = _share_of_schools(schools, "district_code", flagged)
    moved = per.join(_parents(districts), on="district_code", how="inner")
    agg = moved.groupBy("parent_unit").agg(
        F.sum("n_schools").alias("n_schools"), F.sum("n_flagged").alias("n_flagged")
    )
    return agg.select(
        "parent_unit",
        F.col("n_schools").cast("long").alias("n_schools"),
        F.col("n_flagged").cast("long").alias("n_flagged"),
        ratio(F.col("n_flagged"), F.col("n_schools"), 2).alias("share"),
    )


def parent_school_count_frame(districts: DataFrame, schools: DataFrame, grade_spans: DataFrame) -> DataFrame:
    # School and high-school counts per roster district from one aggregation
    # over the directory (the unused metrics of that aggregation are pruned).
    counts = district_school_metrics(districts, schools, grade_spans).select(
        "district_code", "n_schools", "n_high_schools"
    )
    per = counts.join(_parents(districts), on="district_code", how="inner")
    return per.groupBy("parent_unit").agg(
        F.count(F.lit(1)).alias("n_districts"),
        F.sum("n_schools").cast("long").alias("n_schools"),
        F.sum("n_high_schools").cast("long").alias("n_high_schools"),
    )


def enrollment_describe_by_state_frame(districts: DataFrame, schools: DataFrame) -> DataFrame:
    s = schools.join(districts.select("district_code", "state"), on="district_code", how="inner")
    stats = s.groupBy("state").agg(*describe_column(F.col("enrollment"), 2))
    return stats.select(
        "state",
        F.col("n").cast("long").alias("n"),
        "mean", "sd", "median",
        F.col("min").cast("long").alias("min"),
        F.col("max").cast("long").alias("max"),
        F.col("range").cast("long").alias("range"),
    )


def district_school_metrics(districts: DataFrame, schools: DataFrame, grade_spans: DataFrame) -> DataFrame:
    """All directory-based district metrics in one aggregation over the schools.

    The same values as ``school_count``, ``high_school_count``,
    ``district_grade_span``, ``enrollment_change``, ``el_rollup_with_missing``
    and ``turnaround_share``, from one scan of the directory and one shuffle
    of per-district partial aggregates, joined to the roster once.
    """
    s = _schools_with_span(schools, grade_spans)
    el = F.when(F.col("el_enrollment") >= 0, F.col("el_enrollment"))
    flagged = F.coalesce(F.trim(F.col("support_type")) != "", F.lit(False))
    per = s.groupBy("district_code").agg(
        F.count_distinct("school_id").alias("_n"),
        F.count_distinct(F.when(F.col("span_high"), F.col("school_id"))).alias("_high"),
        F.count_distinct(F.when(flagged, F.col("school_id"))).alias("_flagged"),
        F.sum("enrollment").alias("_enrollment"),
        strict_sum(parse_count(F.col("enrollment_prior"))).alias("_prior"),
        F.min("span_min").alias("_lo"),
        F.max("span_max").alias("_hi"),
        F.coalesce(F.sum(el), F.lit(0)).alias("_el"),
    )
    j = _roster(districts).join(per, on="district_code", how="left")
    return j.select(
        "district_code",
        F.coalesce("_n", F.lit(0)).cast("long").alias("n_schools"),
        F.coalesce("_high", F.lit(0)).cast("long").alias("n_high_schools"),
        grade_band(F.col("_lo"), F.col("_hi")).alias("grades_served"),
        F.col("_enrollment").cast("long").alias("enrollment"),
        relative_change(F.col("_enrollment"), F.col("_prior")).alias("change"),
        ratio(F.col("_el"), F.col("_enrollment"), 2).alias("pct_el"),
        F.when(F.col("_n").isNotNull(), ratio(F.col("_flagged"), F.col("_n"), 2)).alias("turnaround_share"),
    )


# ---------------------------------------------------------------------------
# Jobs over a folder of tables.


def _t(spark, root, *names):
    return [read_table(spark, root, n) for n in names]


def school_count(spark: SparkSession, root: str) -> DataFrame:
    return school_count_frame(*_t(spark, root, "districts", "schools"))


def high_school_count(spark: SparkSession, root: str) -> DataFrame:
    return high_school_count_frame(*_t(spark, root, "districts", "schools", "grade_spans"))


def district_grade_span(spark: SparkSession, root: str) -> DataFrame:
    return district_grade_span_frame(*_t(spark, root, "districts", "schools", "grade_spans"))


def enrollment_change(spark: SparkSession, root: str) -> DataFrame:
    return enrollment_change_frame(*_t(spark, root, "districts", "schools"))


def parent_enrollment_change(spark: SparkSession, root: str) -> DataFrame:
    return parent_enrollment_change_frame(*_t(spark, root, "districts", "schools"))


def el_rollup_with_missing(spark: SparkSession, root: str) -> DataFrame:
    return el_rollup_frame(read_table(spark, root, "schools"))


def parent_el_rate(spark: SparkSession, root: str) -> DataFrame:
    return parent_el_rate_frame(*_t(spark, root, "districts", "schools"))


def turnaround_share(spark: SparkSession, root: str) -> DataFrame:
    return turnaround_share_frame(read_table(spark, root, "schools"))


def parent_turnaround_share(spark: SparkSession, root: str) -> DataFrame:
    return parent_turnaround_share_frame(*_t(spark, root, "districts", "schools"))


def parent_school_count(spark: SparkSession, root: str) -> DataFrame:
    return parent_school_count_frame(*_t(spark, root, "districts", "schools", "grade_spans"))


def enrollment_describe_by_state(spark: SparkSession, root: str) -> DataFrame:
    return enrollment_describe_by_state_frame(*_t(spark, root, "districts", "schools"))
