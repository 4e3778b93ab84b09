"""DataFrame building blocks on small rows built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from civicframe.functions import split_columns
from civicframe.operators.aggregate import (
    count_distinct_with_null, describe, group_median, group_sum, majority_value, ratio_of_sums, weighted_mean,
)
from civicframe.operators.impute import composition_shares, impute_residual, subgroup_rate
from civicframe.operators.reshape import split_rows, to_long, to_wide, to_wide_compound
from civicframe.plans.survey import Codebook


def test_impute_residual_shares_what_the_total_leaves(spark):
    df = spark.createDataFrame([(None, None, 570, 474, 14, 22, 0, 1090), (None, 3, None, 1, 1, 1, 1, None)],
                               "a int, b int, c int, d int, e int, f int, g int, total int")
    out = impute_residual(df, list("abcdefg"), "total").collect()
    assert (out[0]["a"], out[0]["b"]) == (5.0, 5.0)
    assert out[1]["a"] is None and out[1]["b"] == 3.0


def test_subgroup_and_composition_rates(spark):
    df = spark.createDataFrame([(None, 351, 1, 2, 3)], "part int, total int, x int, y int, z int")
    assert subgroup_rate(df, ["part"], "total").first()["rate"] == 0.01
    shares = composition_shares(df.withColumn("t", F.lit(6)), ["x", "y", "z"], "t", merge={"xy": ["x", "y"]}).first()
    assert (shares["pct_xy"], shares["pct_z"]) == (0.5, 0.5)


def test_null_policies_in_group_sums(spark):
    df = spark.createDataFrame([("a", 1), ("a", None), ("b", None)], "g string, v int")
    strict = {r["g"]: r["v"] for r in group_sum(df, ["g"], ["v"], "strict").collect()}
    skip = {r["g"]: r["v"] for r in group_sum(df, ["g"], ["v"], "skip").collect()}
    assert strict == {"a": None, "b": None} and skip == {"a": 1, "b": 0}
    med = {r["g"]: r["v"] for r in group_median(spark.createDataFrame([("a", 1), ("a", 4), ("b", None), ("b", 2)], "g string, v int"), ["g"], "v").collect()}
    assert med == {"a": 2.5, "b": None}


def test_distinct_with_null_mode_and_weights(spark):
    df = spark.createDataFrame([("p", "Rural", 2.0, 1.0), ("p", "Urban", 4.0, 3.0), ("p", None, None, None), ("q", None, 1.0, 1.0)],
                               "g string, u string, w double, x double")
    assert df.groupBy("g").agg(count_distinct_with_null("u").alias("n")).orderBy("g").collect()[0]["n"] == 3
    votes = {r["g"]: (r["u"], r["n_votes"]) for r in majority_value(df, ["g"], "u").collect()}
    assert votes == {"p": ("Rural", 1), "q": (None, 0)}
    wm = {r["g"]: r["weighted_mean"] for r in weighted_mean(df, ["g"], "x", "w").collect()}
    assert wm["p"] is None and wm["q"] == 1.0
    pooled = ratio_of_sums(df.filter("x is not null"), ["g"], "x", "w", "strict").orderBy("g").collect()
    assert pooled[0]["ratio"] == 0.67


def test_describe_matches_published_example(spark):
    counts = [4, 10, 50, 62, 54, 45, 20, 54, 8]
    values = [(k + 1,) for k, n in enumerate(counts) for _ in range(n)]
    d = describe(spark.createDataFrame(values, "k int"), "k").first()
    assert (d["n"], d["mean"], d["sd"], d["median"]) == (307, 5.23, 1.93, 5.0)


def test_reshaping_round_trip(spark):
    df = spark.createDataFrame([(1, 5, None), (2, 3, 4)], "id int, q1 int, q2 int")
    long = to_long(df, ["id"], ["q1", "q2"], strip_prefix="q")
    assert long.count() == 4
    wide = to_wide(long, ["id"], "item", ["1", "2"], ["value"], prefix="q").orderBy("id").collect()
    assert [(r["q1"], r["q2"]) for r in wide] == [(5, None), (3, 4)]
    comp = to_wide_compound(
        spark.createDataFrame([(1, "pct", "math", 0.5), (1, None, "ela", 0.1)], "id int, m string, s string, v double"),
        ["id"], ["m", "s"], [("pct", "math"), ("pct", "ela")], "v",
    ).first()
    assert (comp["pct_math"], comp["pct_ela"]) == (0.5, None)


def test_split_rows_keeps_pieces_and_nulls(spark):
    df = spark.createDataFrame([(1, "A/ B//C"), (2, None)], "id int, names string")
    got = split_rows(df, "names", "/", name="name", position="n").orderBy("id", "n").collect()
    assert [(r["id"], r["n"], r["name"]) for r in got] == [(1, 1, "A"), (1, 2, " B"), (1, 3, ""), (1, 4, "C"), (2, None, None)]


def test_separators_are_literal(spark):
    df = spark.createDataFrame([("a|b.c",), (None,)], "v string")
    assert [r["v"] for r in split_rows(df, "v", "|").collect()] == ["a", "b.c", None]
    assert tuple(df.select(*split_columns("v", ".", ["x", "y", "z"])).first()) == ("a|b", "c", None)
