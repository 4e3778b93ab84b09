"""WARC archives: write web pages, and read archives record by record.

Every record is a gzip member of its own.  The reader goes through an archive
from start to end, decompresses it piece by piece and takes each record's
length from its header, so it holds one record in memory at a time.  Files are reached through
``pyarrow.fs``, which knows local and shared folders, HDFS and object stores by their URI.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicframe.llm.staging import saved
from civicframe.sources.tables import read_table, work_dir

#: Bytes read from an archive at a time.
READ_BYTES = 1 << 18
#: An archive is closed and a new one begun when it has reached this size.
ARCHIVE_BYTES = 256 << 20
#: Smaller payloads are always stored, since a reference would hardly save anything.
MIN_REVISIT_BYTES = 1000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD = ("archive string, record_offset long, record_id string, record_type string, target_uri string, refers_to string, "
          "payload_digest string, payload_bytes long, payload binary, valid boolean")


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


def _record(record_id: str, kind: str, uri: str, refers_to: str | None, digest: str, length: int, payload: bytes, date: str) -> bytes:
    """One record as a gzip member: WARC header, HTTP header and, for a response, the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode()
    block = http + (payload if kind == "response" else b"")
    head = [("WARC-Type", kind), ("WARC-Record-ID", f"<urn:page:{record_id}>"), ("WARC-Date", date), ("WARC-Target-URI", "".join(uri.split())),
            ("WARC-Payload-Digest", f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}"),
            ("WARC-Block-Digest", f"sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}")]
    if kind == "revisit":
        head += [("WARC-Profile", PROFILE), ("WARC-Refers-To", f"<urn:page:{refers_to}>")]
    head += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("WARC/1.1\r\n".encode() + "".join(f"{k}: {v}\r\n" for k, v in head).encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``payload``) as archives under ``folder``; returns their paths.

    Of pages with equal payloads of 1,000 bytes or more, the one with the largest id is stored
    and the others refer to it.  A null payload counts as empty, a null url as none.  Every row gets a record, repeated rows too.  Each task writes files of its own, and only files of tasks that
    succeeded are in the result, so a task that is run again leaves no double records.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select(F.col("page_id").cast("string").alias("id"), F.col("page_id"), F.coalesce("url", F.lit("")).alias("url"), F.coalesce("payload", F.lit(b"")).alias("payload"))
    pages = pages.withColumn("digest", F.sha1("payload")).withColumn("length", F.length("payload"))
    shared = (pages.where(F.col("length") >= MIN_REVISIT_BYTES).groupBy("digest", "length").agg(F.max("page_id").alias("first"), F.count("*").alias("n"))
              .where("n > 1").select("digest", "length", F.col("first").cast("string").alias("first")))
    repeats = pages.select("page_id", "digest", "length").join(shared, ["digest", "length"]).where("cast(page_id as string) != first").distinct()
    known = pages.join(repeats, ["page_id", "digest", "length"], "left").select("id", "url", "first", "digest", "length", F.when(F.col("first").isNull(), F.col("payload")).alias("payload"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, base = _opened(folder)
        system.create_dir(base, recursive=True)
        task, out, number, paths = TaskContext.get(), None, 0, []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                record_id, url, first, digest, length, payload = row
                if out is None:
                    name = f"pages-{task.partitionId():06d}-{task.taskAttemptId()}-{number:04d}.warc.gz"
                    out, number = system.open_output_stream(f"{base}/{name}", compression=None), number + 1
                    paths.append(f"{folder}/{name}")
                out.write(_record(record_id, "revisit" if first else "response", url, first, digest, length, payload or b"", date))
                if out.tell() >= ARCHIVE_BYTES:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string())], ["archive"])

    return known.mapInArrow(run, "archive string")


def read_records(stream: pa.NativeFile) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, header and block of every record of an archive, in order."""
    rest, offset, at = b"", 0, 0
    while rest or (rest := stream.read(READ_BYTES)):
        member, text, header, need, body = zlib.decompressobj(31), bytearray(), None, None, 0
        at = offset
        while not member.eof:
            if not rest and not (rest := stream.read(READ_BYTES)):
                raise ValueError(f"the archive ends inside the record at byte {at}")
            offset += len(rest)
            text += member.decompress(rest)
            rest = member.unused_data
            offset -= len(rest)
            if header is None and (body := text.find(b"\r\n\r\n") + 4) > 3:
                first, *lines = text[:body].decode("utf-8", "replace").split("\r\n")
                if not first.startswith("WARC/"):
                    raise ValueError(f"no WARC record at byte {at}")
                header = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines if line)}
                need = int(header["content-length"])
        if header is None or len(text) < body + need:
            raise ValueError(f"the record at byte {at} is shorter than its header says")
        yield at, header, bytes(text[body : body + need])


def _digest(value: str) -> str:
    """Lower-case hex of a header's SHA-1 digest."""
    value = value.rpartition(":")[2]
    return value.lower() if len(value) == 40 else base64.b32decode(value.upper()).hex()


def _parsed(archive: str, at: int, header: dict[str, str], block: bytes) -> tuple:
    kind = header.get("warc-type", "")
    payload, length = block, len(block)
    if header.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        sizes = [int(line.split(b":")[1]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
        length = sizes[0] if sizes else len(payload)
    own = hashlib.sha1(payload).hexdigest()
    digest = _digest(header["warc-payload-digest"]) if "warc-payload-digest" in header else own
    valid = (kind == "revisit" or digest == own) and ("warc-block-digest" not in header or _digest(header["warc-block-digest"]) == hashlib.sha1(block).hexdigest())
    name = lambda k: header[k].strip("<>") if k in header else None
    return archive, at, name("warc-record-id"), kind, header.get("warc-target-uri"), name("warc-refers-to"), digest, length, None if kind == "revisit" else payload, valid


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of the archives whose paths are in the column ``archive``.

    ``payload_digest`` is a hex SHA-1.  ``payload_bytes`` is the length of the full payload, also for a revisit, whose
    ``payload`` is null.  ``valid`` is false where a digest in the header does not fit the content.  A damaged frame raises an error.
    ``archives`` must be a written table, as it is read twice.
    """
    names = [f.split()[0] for f in RECORD.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = [pa.string(), pa.int64(), *[pa.string()] * 5, pa.int64(), pa.binary(), pa.bool_()]
        give = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
        for batch in batches:
            for archive in batch.column(0).to_pylist():
                system, path = _opened(archive)
                rows, held = [], 0
                with system.open_input_stream(path, compression=None) as stream:
                    for record in read_records(stream):
                        rows.append(_parsed(archive, *record))
                        held += len(record[2])
                        if held > 1 << 22 or len(rows) >= 4096:
                            yield give(rows)
                            rows, held = [], 0
                if rows:
                    yield give(rows)

    paths = archives.select("archive")
    return paths.repartition(max(1, paths.count())).mapInArrow(run, RECORD)  # with a count of its own, or Spark merges the few paths into one task


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive the ``pages`` table and return the index of what the archives hold, read back from them."""
    folder = work_dir(spark, "archives")
    pages = read_table(spark, root, "pages").select("page_id", "url", F.col("html").cast("binary").alias("payload"))
    records = read_archives(saved(write_archives(pages, f"{folder}/warc"), f"{folder}/written"))
    number = lambda c: F.regexp_extract(c, r"(-?\d+)$", 1).cast("long")
    return records.select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          F.when(F.col("refers_to").isNotNull(), number("refers_to")).alias("refers_to"), "valid", "archive", "record_offset")
