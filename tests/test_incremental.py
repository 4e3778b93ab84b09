"""Incremental loads: rerunnable, order-free, restart-safe."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from civicframe.plans import survey
from civicframe.plans.reports import report_data_lines
from civicframe.sources.tables import read_table
from civicframe.streaming import report_restatements, survey_intake
from oracle import rows


def test_survey_intake_stream_equals_batch_and_survives_restart(spark, root_small, tmp_folder):
    raw = read_table(spark, root_small, "survey_responses")
    landing = f"{tmp_folder}/landing"
    # Submissions land as several files, newest first, so later files hold
    # rows that are older than rows already merged.
    ordered = raw.withColumn("_part", F.pmod(F.hash("respondent_id", "received_at"), F.lit(4)))
    for p in range(4):
        ordered.filter(F.col("_part") == p).drop("_part").write.mode("overwrite").parquet(f"{landing}/part={p}")
    table, ckpt = f"{tmp_folder}/table", f"{tmp_folder}/ckpt"
    src = f"{landing}/*"
    q = survey_intake.start_intake(spark, src, table, ckpt, max_files_per_trigger=1)
    q.awaitTermination()
    first = survey_intake.read_responses(spark, table).toPandas()
    q = survey_intake.start_intake(spark, src, table, ckpt, max_files_per_trigger=1)
    q.awaitTermination()
    again = survey_intake.read_responses(spark, table).toPandas()
    batch = survey.current_responses(raw).toPandas()
    assert rows(first, 6) == rows(batch, 6)
    assert rows(again, 6) == rows(batch, 6)
    assert len(os.listdir(f"{table}/_commits")) >= 2


REPORT = [["Enrollment"], ["2021-22"], [""], ["District", "District Code", "School", "School Code", "White", "Total"],
          ["North", '="101"', "A", "1", "5", "5"], [None, None, "B", "2", "7", "7"]]


def report_lines(spark, name, first=1, last=len(REPORT)):
    rows = [(name, k, cells) for k, cells in enumerate(REPORT, 1) if first <= k <= last]
    return spark.createDataFrame(rows, "file_name string, line_no long, cells array<string>")


def test_blank_cells_read_as_null_keep_their_line(spark):
    out = report_data_lines(report_lines(spark, "race_ct_2021_1.csv")).orderBy("line_no").collect()
    assert [(r.district_code, r.district_name, r.school_name) for r in out] == [(101, "North", "A"), (101, "North", "B")]


def test_survey_intake_reads_a_table_of_several_files(spark, root_small, tmp_folder):
    raw = read_table(spark, root_small, "survey_responses")
    raw.repartition(3).write.parquet(f"{tmp_folder}/survey_responses.parquet")
    several = survey_intake.survey_intake(spark, tmp_folder).toPandas()
    assert len(several) > 0 and rows(several, 6) == rows(survey_intake.survey_intake(spark, root_small).toPandas(), 6)


def test_restatements_ignore_order_repeats_and_restarts(spark, root_small, tmp_folder):
    kind = F.substring_index("file_name", "_", 1)
    published = read_table(spark, root_small, "report_lines").where(kind.isin("race", "learners")).withColumn("delivered_at", F.lit(None).cast("timestamp"))
    later = read_table(spark, root_small, "report_deliveries").where(kind.isin("race", "learners")).cache()
    versions = [tuple(r) for r in later.select("file_name", "delivered_at").distinct().orderBy("delivered_at", "file_name").collect()]
    assert len({v[0] for v in versions}) < len(versions)  # some file comes more than once

    def table(name, loads):
        root, landing = f"{tmp_folder}/{name}", f"{tmp_folder}/landing-{name}"
        report_restatements.load_deliveries(published, report_restatements.FIRST, root)
        for part in loads:  # each load is a run of the stream from where the last one stopped
            part.coalesce(1).write.mode("append").parquet(landing)
            query = report_restatements.start_restatements(spark, landing, root, f"{tmp_folder}/checkpoint-{name}")
            query.awaitTermination()
            assert query.exception() is None
        return root, report_restatements.restated(spark, root)

    of = lambda *chosen: later.where(F.struct("file_name", "delivered_at").isin([F.struct(F.lit(f), F.lit(t)) for f, t in chosen]))
    _, expected = table("one", [later])
    expected = expected.toPandas()
    half = later["line_no"] % 2 == 0  # a delivery may even come in parts
    root, mixed = table("mixed", [of(*versions[1::2]), of(*versions[::2][::-1]).where(half), of(*versions[::2]).where(~half).unionByName(of(versions[1]))])
    assert rows(mixed.toPandas(), 6) == rows(expected, 6)
    assert {"new", "revised", "unchanged"} <= set(expected["status"])

    report_restatements.load_deliveries(of(*versions[::2]).where(half), 1, root)  # a batch that is run again after a stop
    assert rows(report_restatements.restated(spark, root).toPandas(), 6) == rows(expected, 6)
    later.unpersist()


def test_an_empty_redelivery_withdraws_a_report(spark, tmp_folder):
    # Made-up report for the test.
    lines = [(1, ["District", "District Code", "School", "School Code", "Asian", "Total"]), (2, ["Harbor", '="7"', "Quarry", "70", "3", "1,004"]), (3, ["", "", "Mill", "71", "*", "*"])]
    schema = "file_name string, line_no long, cells array<string>, delivered_at timestamp"
    name = "race_ct_2021_1.csv"
    report_restatements.load_deliveries(spark.createDataFrame([(name, n, c, None) for n, c in lines], schema), report_restatements.FIRST, tmp_folder)
    row, = report_restatements.restated(spark, tmp_folder).collect()
    assert tuple(row) == (7, "race", 2021, 1004, 1, 1004, 1, "unchanged")
    report_restatements.load_deliveries(spark.createDataFrame([(name, 1, ["withdrawn"], datetime(2024, 1, 2))], schema), 0, tmp_folder)
    row, = report_restatements.restated(spark, tmp_folder).collect()
    assert tuple(row) == (7, "race", 2021, 1004, 1, 0, 0, "withdrawn")
