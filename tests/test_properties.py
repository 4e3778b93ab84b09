"""Laws the jobs must keep, checked on the small tables and on rows built here."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from civicframe.operators.joins import merge_metrics, merge_metrics_by_joins
from civicframe.plans import reports, survey
from civicframe.sources.tables import read_table
from oracle import rows


def test_report_lines_do_not_depend_on_bucket_size_or_partitioning(spark, root_small):
    lines = read_table(spark, root_small, "report_lines")
    base = reports.report_ingest_frame(reports.report_data_lines(lines))
    small_buckets = reports.report_ingest_frame(reports.report_data_lines(lines.repartition(7), bucket_lines=16))
    assert base.count() > 0
    assert base.exceptAll(small_buckets).count() == 0
    assert small_buckets.exceptAll(base).count() == 0


def test_imputed_parts_add_up_to_the_total(spark, root_small):
    lines = reports.report_data_lines(read_table(spark, root_small, "report_lines"))
    imp = reports.imputed_parts(lines).filter((F.col("n_missing") > 0) & F.col("total").isNotNull())
    sums = imp.select("total", F.aggregate("parts", F.lit(0.0), lambda a, x: a + x["count"]).alias("s"))
    bad = sums.filter(F.abs(F.col("s") - F.col("total")) > 1e-6).count()
    assert imp.count() > 0 and bad == 0


def _survey(spark, root):
    cur = survey.current_responses(read_table(spark, root, "survey_responses"))
    book = survey.Codebook.from_frame(read_table(spark, root, "survey_items"))
    return cur, book


def test_cooccurrence_is_symmetric_with_frequency_on_the_diagonal(spark, root_small):
    cur, book = _survey(spark, root_small)
    co = {(r["item_a"], r["item_b"]): r["n"] for r in survey.goal_cooccurrence_frame(cur, book).collect()}
    freq = {r["item"]: r["n"] for r in survey.goal_frequency_frame(cur, book).collect()}
    assert len(co) == 81
    assert all(co[(a, b)] == co[(b, a)] for a, b in co)
    assert all(co[(a, a)] == freq[a] for a in freq)


def test_combinations_cover_everyone_who_chose_a_goal(spark, root_small):
    cur, book = _survey(spark, root_small)
    total = sum(r["n"] for r in survey.goal_combinations_frame(cur, book).collect())
    goals = [g.item for g in book.block("goals")]
    chose = cur.filter(F.greatest(*[F.coalesce(F.col(g) == 1, F.lit(False)) for g in goals])).count()
    assert total == chose


def test_ranks_are_permutations(spark, root_small):
    cur, book = _survey(spark, root_small)
    ranked = survey.likert_ranking_frame(cur, book).collect()
    assert sorted(r["rank_overall"] for r in ranked) == list(range(1, len(ranked) + 1))
    by_block = {}
    for r in ranked:
        by_block.setdefault(r["block"], []).append(r["rank_in_block"])
    assert all(sorted(v) == list(range(1, len(v) + 1)) for v in by_block.values())


def test_single_shuffle_merge_equals_full_joins_on_unique_keys(spark):
    a = spark.createDataFrame([(1, "x"), (2, None), (3, "z")], "k long, a string")
    b = spark.createDataFrame([(2, 20.0), (4, 40.0)], "k long, b double")
    c = spark.createDataFrame([(1, True), (4, None)], "k long, c boolean")
    merged = merge_metrics([a, b, c], ["k"])
    joined = merge_metrics_by_joins([a, b, c], ["k"]).select(*merged.columns)
    assert rows(merged.toPandas(), 6) == rows(joined.toPandas(), 6)
    roster = spark.createDataFrame([(1, "one"), (5, "five")], "k long, name string")
    kept = merge_metrics([a, b, c], ["k"], roster=roster).orderBy("k").collect()
    assert [(r["k"], r["name"], r["a"]) for r in kept] == [(1, "one", "x"), (5, "five", None)]


def test_current_responses_prefer_latest_submission_then_receipt(spark):
    # Made-up submissions for the test: respondent 1 resubmits, respondent 2
    # has two rows with equal times that differ in one item.
    items = ", ".join(f"q3_{i} int" for i in range(1, 3))
    schema = f"respondent_id long, district_code long, state string, submitted_at timestamp, received_at timestamp, {items}"
    import datetime as dt

    t = dt.datetime(2024, 9, 1)
    data = [
        (1, 10, "CT", t, t, 1, 0),
        (1, 10, "CT", t + dt.timedelta(days=2), t + dt.timedelta(days=40), 0, -99),
        (1, 10, "CT", t + dt.timedelta(days=1), t + dt.timedelta(days=1), 1, 1),
        (2, None, "NH", t, t, 1, None),
        (2, None, "NH", t, t, 1, 0),
        (2, None, "NH", t, t, 1, 0),
    ]
    cur = survey.current_responses(spark.createDataFrame(data, schema)).orderBy("respondent_id").collect()
    assert [(r["respondent_id"], r["q3_1"], r["q3_2"]) for r in cur] == [(1, 0, None), (2, 1, None)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_staged_kinds_equal_cleaning_each_kind_alone(spark, tmp_folder, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    if not os.path.isdir(root):
        pytest.skip("no such table folder")
    raw = read_table(spark, root, "report_lines")
    kinds = ("race", "lunch", "learners")
    staged = reports.staged_data_lines(spark, raw, kinds, f"{tmp_folder}/lines")
    for k in kinds:
        alone = reports.report_data_lines(reports.report_lines_of(raw, k))
        assert staged[k].columns == alone.columns
        assert staged[k].exceptAll(alone).count() == 0
        assert alone.exceptAll(staged[k]).count() == 0


def test_report_lines_are_shuffled_once(spark, root_small, capsys):
    reports.report_data_lines(read_table(spark, root_small, "report_lines")).explain()
    plan = capsys.readouterr().out
    shuffled = [line for line in plan.splitlines() if "Exchange hashpartitioning(file_name#" in line]
    # the lines themselves, and two shuffles of line numbers: per bucket and width, then per file
    assert len(shuffled) == 3 and "SortMergeJoin" not in plan
