"""Report sections write the same tables as the standalone jobs."""

from __future__ import annotations

import pytest
from civicframe.plans import reports, survey
from civicframe.sources.files import read_csv_result


@pytest.mark.parametrize("report, tables", [("goals_report", survey.GOAL_TABLES), ("likert_report", survey.LIKERT_TABLES)])
def test_report_tables_equal_standalone_jobs(spark, root_small, report, tables):
    index = {r["table"]: (r["n_rows"], r["path"]) for r in getattr(survey, report)(spark, root_small).collect()}
    assert set(index) == set(tables)
    for name in tables:
        alone = getattr(survey, name)(spark, root_small)
        written = read_csv_result(spark, index[name][1], alone.schema)
        assert index[name][0] == alone.count()
        assert written.exceptAll(alone).count() == 0 and alone.exceptAll(written).count() == 0, name


def test_more_lines_are_cleaned_by_more_tasks(spark, monkeypatch):
    # Reports made up for this test: a header and 19 schools in each of ten files.
    rows = [(f"grades_ct_2021_{f}.csv", n + 1, [f"D{n}" if n % 5 == 1 else "", str(f) if n % 5 == 1 else "", f"School {n}", str(n), str(n * f), "*"] if n else
             ["District", "Code", "School", "School Code", "Grade 1", "Total"]) for f in range(10) for n in range(20)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, cells array<string>")
    whole = reports.report_data_lines(lines)
    monkeypatch.setattr(reports, "TASK_LINES", 10)
    spread = reports.report_data_lines(lines, bucket_lines=8)
    assert whole.rdd.getNumPartitions() == reports.LEAST_TASKS and spread.rdd.getNumPartitions() == 20
    assert whole.count() == 190 and spread.exceptAll(whole).isEmpty() and whole.exceptAll(spread).isEmpty()
