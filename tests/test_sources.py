"""Readers and writers make exact round trips through fresh folders."""

from __future__ import annotations

import csv
import gzip
import random
import re

import pandas as pd
import pytest
from pyspark.sql.types import StructType
from civicframe.plans.districts import language_lines_frame
from civicframe.sources.files import read_csv_result, sink_csv
from civicframe.sources.stata import scan_stata
from civicframe.sources.tables import read_table
from civicframe.streaming.survey_intake import DEFAULT_ITEMS, response_schema
from oracle import rows


def test_csv_sink_round_trip_keeps_nulls_and_spaces(spark, root_small, tmp_folder):
    districts = read_table(spark, root_small, "districts")
    out = f"{tmp_folder}/districts"
    sink_csv(districts, out)
    sink_csv(districts, out)
    back = read_csv_result(spark, out, districts.schema)
    assert rows(back.toPandas(), 6) == rows(districts.toPandas(), 6)
    text = "".join(open(f"{out}/{n}").read() for n in __import__("os").listdir(out) if n.endswith(".csv"))
    assert "NA" in text


def test_stata_reader_round_trip(spark, root_small, tmp_folder):
    raw = read_table(spark, root_small, "survey_responses").orderBy("respondent_id", "received_at").limit(50).toPandas()
    frame = raw.copy()
    for c in ("submitted_at", "received_at"):
        frame[c] = pd.to_datetime(frame[c], utc=True).dt.tz_localize(None).dt.floor("ms")
    for c in frame.columns:
        if c not in ("state", "submitted_at", "received_at"):
            frame[c] = pd.to_numeric(frame[c]).astype("float64")
    frame.to_stata(f"{tmp_folder}/part.dta", write_index=False, convert_dates={"submitted_at": "tc", "received_at": "tc"})
    back = scan_stata(spark, tmp_folder, response_schema(DEFAULT_ITEMS)).drop("_file").toPandas()
    expected = raw.copy()
    for c in ("submitted_at", "received_at"):
        expected[c] = pd.to_datetime(expected[c]).dt.tz_localize(None).dt.floor("ms")
        back[c] = pd.to_datetime(back[c]).dt.tz_localize(None)
    assert rows(back, 6) == rows(expected[back.columns], 6)


def test_each_damaged_extract_line_has_a_reason(spark):
    # Made-up extract lines for the test.
    lines = ["1|Harbor, CT|5", "GeoId|Geography|Total_Est|Spanish_Pct", "2|Harbor City, CT|1200|12.5\r", " ", "3|Quarry, NH|-888888888|", "4|Mill, VT|1,200|3", "5|Mill, VT|7", "6|Mill, VT|7|(X)", "geoid|Total_Est|Geography", "7|30|Birch, ME"]
    frame = spark.createDataFrame([("p", "f.txt", n, line) for n, line in enumerate(lines, 1)], "path string, file_name string, line_no long, line string")
    fields = spark.createDataFrame([("geography", "geography"), ("totalest", "total_pop"), ("spanishpct", "pct_spanish"), ("geoid", None)], "field string, label string")
    got = language_lines_frame(frame, fields).orderBy("line_no").collect()
    assert [(r.line_no, r.status, r.district, r.state, r.total_pop, r.pct_spanish) for r in got] == [
        (1, "no header", None, None, None, None), (3, "ok", "Harbor City", "CT", 1200, 12.5), (5, "ok", "Quarry", "NH", None, None), (6, "number", None, None, None, None),
        (7, "fields", None, None, None, None), (8, "number", None, None, None, None), (10, "ok", "Birch", "ME", 30, None)]
    assert got[1].line == "2|Harbor City, CT|1200|12.5\r"


def test_stata_files_are_decoded_some_rows_at_a_time(spark, tmp_folder):
    pd.DataFrame({"respondent_id": [float(k) for k in range(10)], "state": ["CT"] * 10}).to_stata(f"{tmp_folder}/part.dta", write_index=False)
    schema = StructType().add("respondent_id", "long").add("state", "string").add("part", "integer")
    found = scan_stata(spark, tmp_folder, schema, chunk_rows=3)
    assert sorted((r.respondent_id, r.state, r.part) for r in found.collect()) == [(k, "CT", None) for k in range(10)]
