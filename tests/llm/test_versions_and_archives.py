"""Fingerprints of versions, and WARC archives written and read back."""

from __future__ import annotations

import hashlib

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from civicframe.llm.fingerprints import compared_versions
from civicframe.llm.warc import read_archives, read_records, write_archives


def share(a, b):
    a, b = ({p for p in (t or "").split("\n") if p} for t in (a, b))
    return len(a & b) / len(a | b) if a | b else 1.0


def test_likeness_equals_the_share_of_common_paragraphs(spark):
    lines = [f"paragraph number {k}" for k in range(900)]
    pairs = [("\n".join(lines), "\n".join(lines)), ("\n".join(lines), "\n".join(lines[:450] + [x + " new" for x in lines[450:]])), ("\n".join(lines[:40]), "\n".join(lines[400:])),
             ("a\nb\nc", "c\nb\nd"), ("a", ""), ("", None), (None, "x"), ("a\na\na", "a"), ("one", "other")]
    docs = spark.createDataFrame([(k, a, b, "x", 1) for k, (a, b) in enumerate(pairs)], "doc_id long, text string, later string, id string, size int")
    out = {r.doc_id: r for r in compared_versions(docs, "text", ["later"]).collect()}
    for k, (a, b) in enumerate(pairs):
        assert out[k].near_later == pytest.approx(share(a, b)), k
        assert (out[k].fingerprint_text == out[k].fingerprint_later) == ((a or "") == (b or ""))
    assert compared_versions(docs.limit(0), "text", ["later"]).count() == 0


def test_archives_round_trip(spark, tmp_folder):
    big, other = b"<p>page</p>" * 200, b"\x00\r\n\r\nWARC/1.1 " * 40000
    rows = [(1, "http://a/ b", big), (2, None, big), (3, "http://c", b"small"), (4, "http://d", b"small"), (5, "http://e", None), (6, "http://f", other), (7, "http://g", big)]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, payload binary, digest string").repartition(3)
    out = {int(r.record_id.rsplit(":")[-1]): r for r in read_archives(spark.createDataFrame(write_archives(pages, tmp_folder).toPandas())).collect()}
    assert len(out) == len(rows) and all(r.valid for r in out.values())
    for i, _, payload in rows:
        payload = payload or b""
        assert (out[i].payload_bytes, out[i].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        if i in (1, 2):
            assert (out[i].record_type, out[i].refers_to, out[i].payload) == ("revisit", "urn:page:7", None)
        else:
            assert (out[i].record_type, out[i].refers_to, bytes(out[i].payload)) == ("response", None, payload)
    assert write_archives(pages.limit(0), tmp_folder).count() == 0


def test_repeated_pages_get_one_record_each_and_archives_are_read_apart(spark, tmp_folder):
    big = b"<p>page</p>" * 200
    pages = spark.createDataFrame([(1, "a", big), (1, "a", big), (7, "b", big), (7, "c", b"other" * 300)], "page_id long, url string, payload binary").repartition(4)
    archives = spark.createDataFrame(write_archives(pages, tmp_folder).toPandas())
    found = sorted((r.record_id.rsplit(":")[-1], r.record_type, r.refers_to or "") for r in read_archives(archives).collect())
    assert found == [("1", "revisit", "urn:page:7")] * 2 + [("7", "response", "")] * 2
    many = archives.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(12))))
    assert read_archives(many).select(F.spark_partition_id()).distinct().count() > 1


def test_damaged_archives_are_reported(spark, tmp_folder):
    pages = spark.createDataFrame([(1, "http://a", b"x" * 5000)], "page_id long, url string, payload binary")
    path, = (r.archive for r in write_archives(pages, tmp_folder).collect())
    with open(path, "rb") as archive:
        whole = archive.read()
    assert len(list(read_records(pa.BufferReader(whole + whole)))) == 2
    with pytest.raises(ValueError, match="ends inside"):
        list(read_records(pa.BufferReader(whole[:-20])))
