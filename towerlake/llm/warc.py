"""Web archives: writing pages as WARC records and putting records together again.

A page becomes a response record, or a revisit record if a page with the same
payload is stored elsewhere.  Payloads travel in chunked transfer framing, and
records longer than ``SEGMENT`` bytes continue in further records.  Reading
groups the continuation records by the record they continue, orders them by
segment number, verifies the total length and undoes the framing.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from towerlake.llm.corpus import read_table, small_batches
from towerlake.session import run_folder

SEGMENT = 32 * 1024
"""Longest block of one record."""
CHUNK = 8 * 1024
RECORDS_PER_FILE = 2000
"""With ``SEGMENT`` this bounds a file, which one task reads at a time."""
SHORTEST_REVISIT = 1000
"""Pages with smaller payloads are always stored in full."""
VERSION = b"WARC/1.1"
ID = "<urn:page:%d>"
GZIP = b"\x1f\x8b"
"""How a compressed archive begins; plain ones are read as well."""


def chunked(payload: bytes, size: int = CHUNK) -> bytes:
    """The payload in chunked transfer framing."""
    parts = [payload[i:i + size] for i in range(0, len(payload), size)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload of a body in chunked framing; extensions and trailers are dropped."""
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        at = end + 2
        if body[at + size:at + size + 2] != b"\r\n":
            raise ValueError("a chunk is not as long as it says")
        parts.append(body[at:at + size])
        at += size + 2


def _record(fields: dict[str, str | int], block: bytes) -> bytes:
    lines = [VERSION, *(f"{k}: {v}".encode() for k, v in fields.items()),
             b"Content-Length: %d" % len(block)]
    return b"\r\n".join(lines) + b"\r\n\r\n" + block


def _records(page_id: int, url: str | None, payload: bytes, refers_to: int | None
             ) -> Iterator[bytes]:
    """The records of one page, without the two line ends that close each."""
    fields: dict[str, str | int] = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": ID % page_id, "Content-Type": "application/http;msgtype=response",
        "WARC-Payload-Digest": "sha1:" + hashlib.sha1(payload).hexdigest()}
    if url:
        fields["WARC-Target-URI"] = quote(url, safe=":/?#[]@!$&'()*+,;=%", errors="replace")
    if refers_to is not None:
        yield _record(fields | {"WARC-Refers-To": ID % refers_to},
                      b"HTTP/1.1 200 OK\r\nContent-Length: %d\r\n\r\n" % len(payload))
        return
    block = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    if len(block) <= SEGMENT:
        yield _record(fields, block)
        return
    for number, start in enumerate(range(0, len(block), SEGMENT), 1):
        part = {"WARC-Segment-Number": number}
        if number > 1:
            part |= {"WARC-Type": "continuation", "WARC-Segment-Origin-ID": ID % page_id,
                     "WARC-Record-ID": f"<urn:page:{page_id}:{number}>"}
        if start + SEGMENT >= len(block):
            part["WARC-Segment-Total-Length"] = len(block)
        yield _record((fields if number == 1 else {}) | part, block[start:start + SEGMENT])


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write a record for each page (``page_id``, ``url``, ``html``) under ``folder``.

    Of equal payloads of at least ``SHORTEST_REVISIT`` bytes, the page with the
    largest id is stored and the others refer to it.  A null html is an empty
    payload.  ``page_id`` names a page; rows without it are left out.
    """
    pages = pages.where("page_id is not null")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url",
                        F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    digests = (rows.where(F.octet_length("payload") >= SHORTEST_REVISIT)
               .select("page_id", F.sha1("payload").alias("digest")))
    stored = (digests.groupBy("digest")
              .agg(F.max("page_id").alias("refers_to"), F.count("*").alias("count"))
              .where("count > 1"))
    revisits = (digests.join(stored, "digest").where("page_id != refers_to")
                .select("page_id", "refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 64):
            found = [record for row in zip(*(batch[c].to_pylist() for c in (
                "page_id", "url", "payload", "refers_to"))) for record in _records(*row)]
            yield pa.record_batch([pa.array(found, pa.binary())], names=["record"])

    # Each row is a record; the writer adds the two line ends that close it.
    (rows.join(revisits, "page_id", "left").select("page_id", "url", "payload", "refers_to")
     .mapInArrow(run, "record binary").select(F.col("record").cast("string").alias("value"))
     .write.option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", RECORDS_PER_FILE)
     .option("compression", "gzip").text(folder))


def split_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record of a file."""
    at = 0
    while (at := content.find(b"WARC/", at)) >= 0:
        end = content.index(b"\r\n\r\n", at)
        lines = content[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
        start, at = end + 4, end + 4 + int(fields["content-length"])
        yield fields, content[start:at]


def _payload(block: bytes) -> tuple[bytes, int | None]:
    """What an HTTP response carries, and the length its header states."""
    head, _, body = block.partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in
              (x.partition(b":") for x in head.split(b"\r\n")[1:])}
    stated = fields.get(b"content-length")
    if fields.get(b"transfer-encoding", b"").lower() == b"chunked":
        body = unchunked(body)
    return body, None if stated is None else int(stated)


FIELDS = ("record_id string, record_type string, refers_to string, digest string, "
          "segment int, total long, block binary")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per response or revisit, with the whole payload put together.

    Columns: ``record_id``, ``record_type``, ``refers_to``, ``payload_digest``,
    ``payload_bytes`` and ``payload`` (null for a revisit).  A record whose
    segments do not add up to the stated total fails the job.  Only records in
    several segments are shuffled; each file must fit into a task's memory.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            rows = []
            content = batch["content"][0].as_py()
            if content.startswith(GZIP):
                content = gzip.decompress(content)
            for f, block in split_records(content):
                if f.get("warc-type") in {"response", "revisit", "continuation"}:
                    number, total = (f.get(f"warc-segment-{x}") for x in ("number", "total-length"))
                    rows.append((f.get("warc-segment-origin-id", f["warc-record-id"]),
                                 f["warc-type"], f.get("warc-refers-to"),
                                 f.get("warc-payload-digest", "").removeprefix("sha1:"),
                                 number and int(number), total and int(total), block))
            yield pa.record_batch([pa.array([r[i] for r in rows], kind)
                                   for i, kind in enumerate(kinds)], names=names)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 64):
            rows = [_payload(b) for b in batch["block"].to_pylist()]
            whole = [t == "response" for t in batch["record_type"].to_pylist()]
            yield pa.record_batch(
                [*(batch[c] for c in names[:4]),
                 pa.array([len(p) if w or n is None else n for (p, n), w in zip(rows, whole)],
                          pa.int64()),
                 pa.array([p if w else None for (p, _), w in zip(rows, whole)], pa.binary())],
                names=[*names[:3], "payload_digest", "payload_bytes", "payload"])

    names = [f.split()[0] for f in FIELDS.split(", ")]
    kinds = [{"string": pa.string(), "int": pa.int32(), "long": pa.int64(),
              "binary": pa.binary()}[f.split()[1]] for f in FIELDS.split(", ")]
    records = (spark.read.format("binaryFile").load(folder).select("content")
               .mapInArrow(parse, FIELDS))
    first = F.col("record_type") != "continuation"
    parts = F.sort_array(F.collect_list(F.struct("segment", "block")))
    joined = (records.where("segment is not null").groupBy("record_id")
              .agg(F.max(F.when(first, F.col("record_type"))).alias("record_type"),
                   F.max("refers_to").alias("refers_to"), F.max("digest").alias("digest"),
                   F.max("total").alias("total"), parts.alias("parts"))
              .withColumn("block", F.aggregate("parts.block", F.lit(b"").cast("binary"),
                                               lambda a, x: F.concat(a, x)))
              .withColumn("block", F.when(
                  (F.octet_length("block") == F.col("total")) & F.col("record_type").isNotNull(),
                  F.col("block")).otherwise(F.raise_error(F.concat(
                      F.lit("segments are missing from record "), "record_id")))))
    return (records.where("segment is null").select(*names[:4], "block")
            .unionByName(joined.select(*names[:4], "block"))
            .mapInArrow(decode, "record_id string, record_type string, refers_to string, "
                        "payload_digest string, payload_bytes long, payload binary"))


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Write all pages to archives, read these back, and describe each page's record."""
    folder = run_folder(spark, "warc")
    write_archives(read_table(spark, tables, "pages"), folder)

    def number(name: str) -> Column:
        return F.regexp_extract(name, r"^<urn:page:(-?\d+)>$", 1).cast("long")

    return read_archives(spark, folder).select(
        number("record_id").alias("page_id"), "payload_bytes",
        F.when(F.col("payload").isNotNull(), F.sha1("payload")).otherwise(
            F.col("payload_digest")).alias("payload_digest"),
        "record_type", number("refers_to").alias("refers_to"))
