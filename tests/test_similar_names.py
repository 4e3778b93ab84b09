"""Names within a few typing errors of each other."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from civicframe.functions import plain_name
from civicframe.operators.similar import nearest_names


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_nearest_names_equal_brute_force(spark):
    rng = random.Random(8)
    made = lambda: "".join(rng.choice("abé") for _ in range(rng.randint(0, 7)))
    left, right = ([(rng.choice("xy"), made()) for _ in range(150)] + [("x", None)] for _ in range(2))
    frames = [spark.createDataFrame(rows, "state string, name string") for rows in (left, right)]
    for most in (0, 1, 2, 3):
        expected = set()
        for state, name in {r for r in left if r[1] is not None}:
            near = {(distance(name, other), other) for of, other in right if of == state and other is not None}
            least = min(near)[0]
            expected |= {(state, name, other, d) for d, other in near if d == least <= most}
        found = [tuple(r) for r in nearest_names(*frames, by="state", name="name", most=most).collect()]
        assert len(found) == len(set(found)) and set(found) == expected


def test_plain_names(spark):
    typed = ["  Saint-André's  Reg. SCH Dist", "SAINT ANDRE S regional school district", "Saint-André's reg-sch-dist", "№ — !", "", None, "Sd", "Øster 12"]
    words = {"reg": "regional", "sch": "school", "dist": "district", "sd": "school district"}
    frame = spark.createDataFrame([(k, t) for k, t in enumerate(typed)], "k int, name string")
    got = [r[0] for r in frame.orderBy("k").select(plain_name("name", words)).collect()]
    assert got == ["saint andre s regional school district"] * 3 + [None] * 3 + ["school district", "øster 12"]
    assert frame.where("k = 6").select(plain_name(F.col("name"))).first()[0] == "sd"


def test_the_index_of_deletions_is_not_sent_whole_to_every_task(spark, capsys):
    names, known = (spark.createDataFrame([("x", n)], "state string, name string") for n in ("north", "nroth"))
    nearest_names(names, known, by="state", name="name").explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join [" in line and "_part#" in line]
    assert joins and not any("Broadcast" in line for line in joins)
