"""Writing pages to WARC archives, and reading archives with segmented records.

A large record is written in segments: a first one and ``continuation`` records
that name it as their origin.  The reader groups segments by origin, puts them
in order, checks the total length and only then decodes the HTTP body, which
comes in chunks.  A page whose payload another one already has is a ``revisit``
without a body.

Spark writes and reads the files, so they may lie in any store it knows.
"""

from __future__ import annotations

import datetime as dt
import gzip
import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import corpus
from tidemark.operators.dims import checked_broadcast
from tidemark.sources.store import shared_dir

LEAST_REVISIT_BYTES = 100
# Characters of a record's block before it continues in another record.
SEGMENT_CHARS = 16_384
CHUNK_CHARS = 4_096
# Bounds the size of a file, as no record is longer than a segment.
RECORDS_PER_FILE = 4_000
_END = "\r\n\r\n"
_RECORD = ("record_id string, kind string, origin string, segment int, total_length long, refers_to string, "
           "digest string, block binary")


def _record(headers: list[tuple[str, object]], block: str) -> str:
    lines = [f"{name}: {value}" for name, value in headers if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block.encode())}", "", block])


def page_records(record_id: str, url: str, payload: str, digest: str, refers_to: str | None, date: str) -> list[str]:
    """The records of one page, without the blank lines that end them."""
    url = "".join(c if c > " " else f"%{ord(c):02X}" for c in url or "urn:unknown")
    common = [("WARC-Record-ID", record_id), ("WARC-Date", date), ("WARC-Target-URI", url),
              ("WARC-Payload-Digest", f"sha256:{digest}"), ("Content-Type", "application/http;msgtype=response")]
    head = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if refers_to:
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        return [_record([("WARC-Type", "revisit"), *common, ("WARC-Refers-To", refers_to), ("WARC-Profile", profile)],
                        head + "\r\n")]
    chunks = [payload[i:i + CHUNK_CHARS] for i in range(0, len(payload), CHUNK_CHARS)]
    body = "".join(f"{len(c.encode()):x}\r\n{c}\r\n" for c in chunks)
    block = f"{head}Transfer-Encoding: chunked\r\n\r\n{body}0\r\n\r\n"
    if len(block) <= SEGMENT_CHARS:
        return [_record([("WARC-Type", "response"), *common], block)]
    parts = [block[i:i + SEGMENT_CHARS] for i in range(0, len(block), SEGMENT_CHARS)]
    records = [_record([("WARC-Type", "response"), *common, ("WARC-Segment-Number", 1)], parts[0])]
    for number, part in enumerate(parts[1:], 2):
        total = len(block.encode()) if number == len(parts) else None
        records.append(_record([
            ("WARC-Type", "continuation"), ("WARC-Record-ID", f"{record_id[:-1]}:{number}>"), ("WARC-Date", date),
            ("WARC-Target-URI", url), ("WARC-Segment-Origin-ID", record_id), ("WARC-Segment-Number", number),
            ("WARC-Segment-Total-Length", total)], part))
    return records


def _record_id(page_id: Column, digest: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("none")), F.lit(":"), digest, F.lit(">"))


def write_archives(pages: DataFrame, path: str) -> None:
    """Write a record for every row of ``pages`` (``page_id``, ``url``, ``html``) to a new folder.

    A NULL ``html`` is an empty payload.  Of equal payloads of 100 bytes or more,
    the page with the smallest id is written whole and the others refer to it.
    """
    html = corpus.whole_text(F.col("html"))
    pages = pages.select("page_id", "url", html.alias("html"), F.sha2(html, 256).alias("digest"))
    shared = (pages.where(F.octet_length("html") >= LEAST_REVISIT_BYTES).groupBy(F.col("digest").alias("same"))
              .agg(F.min("page_id").alias("first"), F.max("page_id").alias("last")).where("first < last"))
    pages = pages.join(checked_broadcast(corpus.kept(shared)), F.col("digest") == F.col("same"), "left")
    refers = F.when(F.col("page_id").isNull() | (F.col("page_id") != F.col("first")),
                    _record_id(F.col("first"), F.col("digest")))
    refers = F.when(F.col("first").isNotNull(), refers)
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def records(*columns: pa.Array) -> pa.Array:
        return pa.array([page_records(*row, date) for row in zip(*(c.to_pylist() for c in columns))],
                        pa.list_(pa.string()))

    def batches(parts: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for columns in parts:
            yield records(*columns)

    batches.__annotations__ = {"parts": Iterator[tuple[pa.Array, ...]], "return": Iterator[pa.Array]}
    built = F.arrow_udf(batches, "array<string>")(_record_id(F.col("page_id"), F.col("digest")), "url", "html", "digest",
                                                  refers)
    (pages.select(F.explode(built).alias("value")).write.option("lineSep", _END).option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def parse_records(data: bytes) -> Iterator[dict]:
    """The records of an archive; a record's length comes from its header, never from its content."""
    at = 0
    while (at := data.find(b"WARC/1.", at)) >= 0:
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode().split("\r\n")[1:]
        headers = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        at = end + 4 + int(headers["content-length"])
        segment, total = headers.get("warc-segment-number"), headers.get("warc-segment-total-length")
        yield {"record_id": headers["warc-record-id"], "kind": headers["warc-type"],
               "origin": headers.get("warc-segment-origin-id", headers["warc-record-id"]),
               "segment": segment and int(segment), "total_length": total and int(total),
               "refers_to": headers.get("warc-refers-to"),
               "digest": headers.get("warc-payload-digest", "").partition(":")[2] or None, "block": data[end + 4:at]}


def http_payload(block: bytes) -> bytes | None:
    """The body of an HTTP response, without chunked framing; None if the framing is broken."""
    head, _, body = block.partition(b"\r\n\r\n")
    if b"transfer-encoding: chunked" not in head.lower():
        return body
    parts, at = [], 0
    while True:
        line = body.find(b"\r\n", at)
        if line < 0:
            return None
        try:
            size = int(body[at:line].partition(b";")[0], 16)
        except ValueError:
            return None
        if size == 0:
            return b"".join(parts)
        parts.append(body[line + 2:line + 2 + size])
        at = line + 4 + size
        if body[at - 2:at] != b"\r\n":
            return None


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Whole responses and revisits of the archives in a folder, with their ``payload``.

    ``payload`` is NULL for revisits, and for responses that lack a segment,
    have another length than announced, or are not framed properly.
    """
    schema = pa.schema([(n, {"string": pa.string(), "int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}[t])
                        for n, t in (f.split() for f in _RECORD.split(", "))])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                data = content.as_py()
                data = gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data
                rows = list(parse_records(data))
                for i in range(0, len(rows), 1_000):
                    yield pa.RecordBatch.from_pylist(rows[i:i + 1_000], schema)

    def payloads(blocks: pa.Array) -> pa.Array:
        return pa.array([http_payload(b.as_py()) if b.is_valid else None for b in blocks], pa.binary())

    def joined(groups: pa.Array) -> pa.Array:
        out = []
        for group in groups:
            # Equal segments of repeated pages are one.
            parts = {s["segment"]: s for s in group.as_py()}
            ordered = [parts[i] for i in sorted(parts)]
            block = b"".join(s["block"] for s in ordered)
            whole = list(sorted(parts)) == list(range(1, len(parts) + 1)) and ordered[-1]["total_length"] == len(block)
            out.append(block if whole else None)
        return pa.array(out, pa.binary())

    for f in (payloads, joined):
        f.__annotations__ = dict.fromkeys(f.__annotations__, pa.Array)
    found = spark.read.format("binaryFile").load(path).select("content").mapInArrow(records, _RECORD)
    payload = F.arrow_udf(payloads, "binary")
    single = found.where("segment is null").select(
        "record_id", "kind", "refers_to", "digest",
        F.when(F.col("kind") == "response", payload("block")).alias("payload"))
    segmented = (found.where("segment is not null").groupBy("origin")
                 .agg(F.collect_list(F.struct("segment", "total_length", "block")).alias("parts"),
                      F.max("digest").alias("digest"), F.sum((F.col("segment") == 1).cast("int")).alias("copies")))
    segmented = segmented.select(F.col("origin").alias("record_id"), F.lit("response").alias("kind"),
                                 F.lit(None).cast("string").alias("refers_to"), "digest",
                                 payload(F.arrow_udf(joined, "binary")("parts")).alias("payload"), "copies")
    segmented = segmented.withColumn("copy", F.explode(F.sequence(F.lit(1), F.greatest("copies", F.lit(1)))))
    return single.union(segmented.drop("copies", "copy"))


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to archives, read those back, and describe what each page's record holds.

    One row per page: ``page_id``, ``payload_bytes`` and ``payload_digest`` (SHA-256)
    of the full payload, ``record_type`` (``response`` or ``revisit``), and
    ``refers_to``, the page that a revisit refers to.
    """
    path = os.path.join(shared_dir(spark), "tidemark-archives", uuid.uuid4().hex)
    write_archives(corpus.read(spark, folder, "pages"), path)
    rows = corpus.kept(read_archives(spark, path).select(
        "record_id", "kind", F.col("refers_to").alias("refers"), F.octet_length("payload").cast("long").alias("bytes"),
        F.sha2("payload", 256).alias("sha")))
    page = F.split(F.regexp_extract("record_id", "^<urn:page:(.*)>$", 1), ":")[0]
    wanted = rows.where("refers is not null").select(F.col("refers").alias("wanted")).distinct()
    targets = (rows.join(wanted, F.col("record_id") == F.col("wanted"), "left_semi").groupBy(
        F.col("record_id").alias("target")).agg(F.max("bytes").alias("target_bytes"), F.max("sha").alias("target_sha")))
    rows = rows.join(checked_broadcast(targets), F.col("refers") == F.col("target"), "left")
    first = F.split(F.regexp_extract("refers", "^<urn:page:(.*)>$", 1), ":")[0]
    return rows.select(page.try_cast("long").alias("page_id"), F.coalesce("target_bytes", "bytes").alias("payload_bytes"),
                       F.coalesce("target_sha", "sha").alias("payload_digest"), F.col("kind").alias("record_type"),
                       first.try_cast("long").alias("refers_to"))
