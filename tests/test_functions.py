"""Column functions on small rows built here, odd values included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from civicframe.functions import relative_change
from civicframe.operators.aggregate import group_mean
from civicframe.functions import (
    normalize_name,
    parse_censored,
    parse_code,
    parse_count,
    parse_grade,
    parse_number,
    range_midpoint,
    ratio,
    relative_change,
    row_null_count,
    row_sum,
    snake_name,
    snake_name_column,
    split_geography,
)
from civicframe.functions.text import unique_names


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("raw, expected", [('="0010011"', 10011), ('=""', None), ("12", 12), (None, None), ("x1", None)])
def test_parse_code(spark, raw, expected):
    assert one(spark, parse_code, raw) == expected


@pytest.mark.parametrize(
    "raw, expected",
    [("1,346", 1346), ("*", None), ("", None), (" 12 ", 12), ("1.5", None), ("NaN", None), (None, None), ("1d", None)],
)
def test_parse_count(spark, raw, expected):
    assert one(spark, parse_count, raw) == expected


@pytest.mark.parametrize(
    "raw, expected",
    [("$12,345.67", 12345.67), ("29.90%", 29.9), ("NaN", None), ("Inf", None), ("#DIV/0!", None), ("N/A", None), ("-3", -3.0)],
)
def test_parse_number(spark, raw, expected):
    assert one(spark, parse_number, raw) == expected


@pytest.mark.parametrize("raw, expected", [("<10.00%", 5.0), ("< 10 %", 5.0), ("> 90 %", 91.0), ("*N", None), ("* n < 11", None), ("63.5%", 63.5)])
def test_parse_censored(spark, raw, expected):
    assert one(spark, parse_censored, raw) == expected


@pytest.mark.parametrize("raw, expected", [("PK", -1), ("K", 0), ("KG", 0), ("kindergarten", 0), ("03", 3), ("12", 12), (None, None)])
def test_parse_grade(spark, raw, expected):
    assert one(spark, parse_grade, raw) == expected


@pytest.mark.parametrize("raw, expected", [("10 - 15", 12.0), ("15 - 20", 18.0), ("12", None), ("<10", None)])
def test_range_midpoint_rounds_half_to_even(spark, raw, expected):
    assert one(spark, range_midpoint, raw) == expected


def test_ratio_is_exact_half_even_for_whole_numbers(spark):
    # 23/40 = 0.575 exactly: half to even gives 0.58; 1/8 = 0.125 gives 0.12.
    rows = [(23, 40), (1, 8), (3, 8), (5, 0), (None, 4), (222, 307)]
    df = spark.createDataFrame(rows, "n long, d long").select(ratio(F.col("n"), F.col("d"), 2).alias("r"))
    assert [r["r"] for r in df.collect()] == [0.58, 0.12, 0.38, None, None, 0.72]


def test_ratio_matches_decimal_half_even_exhaustively(spark):
    from decimal import ROUND_HALF_EVEN, Decimal

    rows = [(n, d) for d in range(1, 81) for n in range(0, d + 1)]
    df = spark.createDataFrame(rows, "n long, d long").select("n", "d", ratio(F.col("n"), F.col("d"), 2).alias("r"))
    for r in df.collect():
        exact = (Decimal(r["n"]) / Decimal(r["d"])).quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN)
        assert r["r"] == float(exact), (r["n"], r["d"])


def test_relative_change_null_on_zero_base(spark):
    df = spark.createDataFrame([(1223, 0), (2770, 2959), (None, 5)], "new long, old long")
    out = [r["c"] for r in df.select(relative_change(F.col("new"), F.col("old")).alias("c")).collect()]
    assert out == [None, -0.06, None]


def test_row_sum_policies_and_null_count(spark):
    df = spark.createDataFrame([(1, None, 3), (None, None, None)], "a int, b int, c int")
    got = df.select(
        row_sum(["a", "b", "c"], "strict").alias("s"), row_sum(["a", "b", "c"], "skip").alias("k"),
        row_null_count(["a", "b", "c"]).alias("n"),
    ).collect()
    assert [(r["s"], r["k"], r["n"]) for r in got] == [(None, 4, 1), (None, 0, 3)]
    with pytest.raises(ValueError):
        row_sum(["a"], "sometimes")


def test_names_are_tidied_and_case_folded(spark):
    assert one(spark, normalize_name, "  Harbor\nCity   SCHOOL District ") == "harbor city school district"


def test_geography_split(spark):
    df = spark.createDataFrame([("Harbor City School District, CT",), ("Odd, Name, RI ",)], "g string")
    name, state = split_geography(F.col("g"))
    got = [(r["n"], r["s"]) for r in df.select(name.alias("n"), state.alias("s")).collect()]
    assert got == [("Harbor City School District", "CT"), ("Odd, Name", "RI")]


@pytest.mark.parametrize(
    "header, expected",
    [("District #", "district_number"), ("Total %", "total_percent"), ("2024-25", "x2024_25"), ("District Code", "district_code"),
     ("Hispanic/Latino of any race", "hispanic_latino_of_any_race"), ("Grade 1", "grade_1"), ("", "x"), ("  ", "x"), ("Ünïcode", "n_code")],
)
def test_snake_names_agree_on_driver_and_in_spark(spark, header, expected):
    assert snake_name(header) == expected
    assert one(spark, snake_name_column, header) == expected


def test_unique_names_number_repeats_left_to_right():
    assert unique_names(["x", "a", "x", "x"]) == ["x", "a", "x_2", "x_3"]


def test_decimal_ties_round_to_even(spark):
    df = spark.createDataFrame([(17.68, 11.05, 0.94), (100.0, 102.5, 0.95)], "old double, new double, share double")
    assert [r[0] for r in df.select(relative_change("new", "old")).collect()] == [-0.38, 0.02]
    assert group_mean(df, [], ["share"], digits=2).first()[0] == 0.94
