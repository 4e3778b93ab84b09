"""Near-duplicate documents and lines against brute force."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from civicframe.llm.near import Likeness, near_groups
from civicframe.llm.near_documents import near_duplicates, one_of_each_group
from civicframe.llm.near_lines import without_repeated_lines
from civicframe.llm.sketching import sketch
from civicframe.llm.staging import likely_in
from civicframe.llm.textarrays import char_shingles, slices, word_shingles

DOCS = "doc_id long, text string, lang string, source string, n_chars long, key string, component string"


def shingle_set(text, size):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    return {tuple(words[k : k + size]) for k in range(len(words) - size + 1)} or ({tuple(words)} if words else set())


def brute_force(rows, size=4, percent=80):
    sets = {i: shingle_set(t, size) for i, t in rows}
    parent = {i: i for i in sets}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = top(a), top(b)
                parent[max(x, y)] = min(x, y)
    return {i: (len(s), top(i)) for i, s in sets.items()}


def frame(spark, rows):
    return spark.createDataFrame([(i, t, None, None, None if t is None else len(t), "x", "y") for i, t in rows], DOCS)


def test_groups_match_brute_force(spark):
    rng = random.Random(4)
    words = [f"w{k}" for k in range(400)]
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "one two"), (5, "ONE  two"), (6, "one two three")]
    for group in range(12):
        text = [rng.choice(words) for _ in range(120)]
        for copy in range(6):  # each copy is edited further, so that chains of near copies arise
            rows.append((10 + group * 10 + copy, " ".join(text)))
            if copy % 2:
                text[rng.randrange(120)] = "edited"
                text[rng.randrange(120)] = "again"
    rng.shuffle(rows)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(frame(spark, rows), Likeness(size=4)).collect()}
    assert got == brute_force(rows)
    kept = one_of_each_group(frame(spark, rows), Likeness(size=4))
    assert kept.columns == frame(spark, []).columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, (_, c) in brute_force(rows).items() if i == c)


def test_no_documents(spark):
    assert near_duplicates(frame(spark, [])).count() == 0
    assert without_repeated_lines(frame(spark, [])).count() == 0


def test_lines_keep_the_first_of_each_group(spark):
    line = "the council approved the new school budget on monday evening"
    rows = [(2, f"a short line\n{line}!\nsomething else entirely was written in this place"), (1, f"{line}\n\nshort\nshort"), (3, line), (4, None), (5, ""), (6, f"{line}\r")]
    out = {r.doc_id: r for r in without_repeated_lines(frame(spark, rows)).collect()}
    assert out[1].text == f"{line}\n\nshort" and out[1].lines_removed == 1
    assert out[2].text == "a short line\nsomething else entirely was written in this place"
    assert out[2].n_chars == len(out[2].text)
    assert (out[3].text, out[4].text, out[5].text, out[6].text) == ("", None, "", "")


def test_short_lines_with_a_word_are_compared(spark):
    form = "\n\n{\n}\n1.\n(a)\niv)\n- \n1.2"
    rows = [(1, f"Read more\n学校は休みです。\nOk{form}"), (2, f"Read more\n学校は休みです。\nnew\nOk{form}"), (3, "Read less\nRead more\r")]
    out = {r.doc_id: r for r in without_repeated_lines(frame(spark, rows)).collect()}
    assert (out[1].text, out[2].text, out[3].text) == (rows[0][1], f"new{form}", "Read less\nRead more\r")


def test_sketches_fill_every_coordinate_and_estimate_similarity():
    rng = np.random.default_rng(1)
    common = rng.integers(0, 1 << 63, 800, dtype=np.uint64)
    a, b = (np.concatenate([common, rng.integers(0, 1 << 63, 100, dtype=np.uint64)]) for _ in range(2))
    for n in (1, 3, 50, 900):
        rows = sketch(np.concatenate([a[:n], b[:n]]), np.array([0, n, 2 * n, 2 * n]), 120)
        assert (rows[:2] != np.uint64((1 << 64) - 1)).all() and (rows[2] == np.uint64((1 << 64) - 1)).all()
    assert abs((rows[0] == rows[1]).mean() - 0.8) < 0.15


@pytest.mark.parametrize("size", [1, 3, 5])
def test_shingle_counts_of_odd_texts(size):
    texts = ["", None, " ", "a", "é x  y\tz\x0b q Q", "a b c d a b c d", "  z", "漢字 ☃ 😀"]
    (_, data, bounds), = slices(pa.array(["before", *texts]).slice(1))
    assert np.diff(word_shingles(data, bounds, size)[1]).tolist() == [len(shingle_set(t, size)) for t in texts]
    chars = [{t[k : k + size].lower() for k in range(len(t) - size + 1)} or ({t} if t else set()) for t in (t or "" for t in texts)]
    assert np.diff(char_shingles(data, bounds, size)[1]).tolist() == [len(c) for c in chars]


def test_many_texts_with_a_common_passage(spark):
    """Most pairs share a passage and are not near; the few near pairs among them must still be found."""
    rng = random.Random(9)
    passage = " ".join(f"p{k}" for k in range(80))
    rows = []
    for i in range(150):
        own = [f"x{rng.randrange(10**6)}" for _ in range(rng.randrange(14, 30))]
        rows.append((i, f"{passage} {' '.join(own)}"))
        if i % 10 == 0:
            own[-rng.randrange(1, 9) :] = ["changed"]
            rows.append((1000 - i, f"{passage} {' '.join(own)}"))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(frame(spark, rows), Likeness(size=4)).collect()}
    want = brute_force(rows)
    assert got == want
    assert 20 < len({c for _, c in want.values()}) < len(rows)


def edited_copies(n):
    """One text and copies of it that have more or fewer words changed, made up for the test."""
    rng = random.Random(3)
    text = [f"p{k}" for k in range(200)]
    rows = [(n, " ".join(text))]
    for i in range(n):
        own = list(text)
        for at in rng.sample(range(200), rng.randrange(1, 13)):
            own[at] = f"x{rng.randrange(10**9)}"
        rows.append((i, " ".join(own)))
    return rows


def test_edited_copies_of_one_text_are_not_all_compared(spark, tmp_path):
    rows = edited_copies(400)
    items = frame(spark, rows).select(F.col("doc_id").alias("id"), "text")
    got = {r.id: (r.n_shingles, r.component) for r in near_groups(items, Likeness(size=4), str(tmp_path)).collect()}
    assert got == brute_force(rows)
    assert sum(spark.read.parquet(str(p)).count() for p in tmp_path.glob("pairs*")) < 10 * len(rows)


def test_shingles_within_one_group_are_not_kept(spark, tmp_path):
    """Only shingles that texts of different groups have can still link them."""
    items = frame(spark, edited_copies(100)).select(F.col("doc_id").alias("id"), "text")
    near_groups(items, Likeness(size=4), str(tmp_path)).collect()
    leads = spark.read.parquet(str(tmp_path / "leads"))
    assert leads.count() > 0
    assert leads.groupBy("shingle").agg(F.count_distinct("component").alias("n")).where("n < 2").count() == 0


def test_filter_marks_every_key_it_was_built_from(spark):
    keys = spark.range(0, 300000, 3).withColumnRenamed("id", "key")
    marked = likely_in(spark.range(300000), "id", keys).groupBy((F.col("id") % 3 == 0).alias("known")).agg(F.sum(F.col("_likely").cast("int")).alias("n"))
    found = {r.known: r.n for r in marked.collect()}
    assert found[True] == 100000 and found[False] < 2000
