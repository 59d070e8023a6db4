"""Web archives: WARC files of pages, and a two-level capture index to find them by URL."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auctionlake.operators.joins import small

RECORDS_PER_FILE = 2000
BLOCK_LINES = 3000
CHUNK = 1 << 16
EMPTY_MEMBER = zlib.compressobj(6, zlib.DEFLATED, 31).flush()
CAPTURE = "url_key string, page_id long, record_type string, refers_to long, payload_digest string, payload_bytes long, file string, offset long, length long"
CAPTURE_FIELDS = [field.split()[0] for field in CAPTURE.split(", ")]


class Record(NamedTuple):
    """A record read back: its headers by lower-case name, HTTP headers and payload."""

    headers: dict[str, str]
    http: dict[str, str]
    payload: bytes


def url_key(url: str | None) -> str:
    """Sort key of a URL: the host's labels reversed, then port, path and query.

    Scheme, ``www.``, fragment and letter case of the host make no difference. A URL that
    can't be taken apart is its own key; null gives an empty key.
    """
    try:
        parts = urlsplit((url or "").strip())
        host, port = (parts.hostname or "").removeprefix("www."), parts.port
    except ValueError:
        return quote(url or "", safe="/:?=&%,()")
    if not host:
        return quote(url or "", safe="/:?=&%,()")
    named = ",".join(reversed(host.split("."))) + (f":{port}" if port else "")
    return quote(f"{named}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else ""), safe="/:?=&%,()")


def _head(first: str, fields: dict[str, object]) -> bytes:
    lines = (f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return f"{first}\r\n{''.join(lines)}\r\n".encode()


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'none' if page_id is None else page_id}>"


def write_record(page_id: int | None, url: str | None, payload: bytes, digest: str, original: int | None, date: str) -> bytes:
    """A gzip member with one record: a response, or a revisit of page ``original``."""
    http = _head("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    revisit = original is not None
    block = http if revisit else http + payload
    head = _head("WARC/1.1", {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe="/:?#[]@!$&'()*+,;=%~") if url else None,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": _record_id(original) if revisit else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    })
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head + block + b"\r\n\r\n") + packer.flush()


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(": ") for line in head.decode().split("\r\n")[1:])
    return {name.lower(): value for name, _, value in pairs}


def parse_record(data: bytes) -> Record:
    """A record from its unpacked bytes."""
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = _fields(head)
    http, _, payload = rest[: int(headers["content-length"])].partition(b"\r\n\r\n")
    return Record(headers, _fields(http), payload)


def read_records(data: bytes) -> Iterator[tuple[int, int, Record]]:
    """(offset, length, record) of every member of an archive file, one at a time."""
    at, view = 0, memoryview(data)
    while at < len(data):
        unpack, parts, end = zlib.decompressobj(31), [], at
        while not unpack.eof and end < len(data):
            parts.append(unpack.decompress(view[end : end + CHUNK]))
            end = min(end + CHUNK, len(data))
        end -= len(unpack.unused_data)
        if not unpack.eof:
            raise ValueError(f"the archive breaks off in the record at byte {at}")
        if whole := b"".join(parts):
            yield at, end - at, parse_record(whole)
        at = end


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write a record for each row of ``pages`` (page_id, url, html) as .gz files in ``folder``.

    The payload is the html in UTF-8; null counts as empty. Of equal payloads of at least
    ``min_revisit_bytes`` the one with the largest page_id is stored and the others refer to
    it. Only digests are grouped; pages are not shuffled unless very many payloads repeat.
    Repeats of the stored row itself are stored too. Other columns are ignored.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    pages = pages.withColumn("digest", F.unhex(F.sha1("payload")))
    shared = pages.where(F.length("payload") >= min_revisit_bytes).groupBy("digest")
    shared = shared.agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n")
    marked = pages.join(small(shared), "digest", "left").withColumn(
        "original",
        F.when((F.length("payload") >= min_revisit_bytes) & ~F.col("page_id").eqNullSafe(F.col("original")), F.col("original")),
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = []
            for row in zip(*(batch.column(i).to_pylist() for i in range(5)), strict=True):
                page_id, url, payload, digest, original = row
                member = write_record(page_id, url, payload, base64.b32encode(digest).decode(), original, date)
                # The text writer ends each row with a zero byte, and so does a gzip member of
                # under 16 MB: that byte is left to the writer.
                records.append((member if member[-1] == 0 else member + EMPTY_MEMBER)[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])

    packed = marked.select("page_id", "url", "payload", "digest", "original").mapInArrow(pack, "record binary")
    packed.select(F.col("record").cast("string").alias("value")).write.option("lineSep", "\0").option(
        "maxRecordsPerFile", RECORDS_PER_FILE
    ).text(folder)


def read_captures(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record in the archives of ``folder``, with where it lies.

    The digest and size of a response are taken from its payload, and a payload that does
    not have the digest on its record is an error; a revisit states those of the original.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, content in chain.from_iterable(zip(*(c.to_pylist() for c in b.columns), strict=True) for b in batches):
            rows = []
            for offset, length, (headers, http, payload) in read_records(content):
                digest, size = headers["warc-payload-digest"].removeprefix("sha1:"), int(http["content-length"])
                response = headers["warc-type"] == "response"
                if response and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                    raise ValueError(f"the payload at byte {offset} of {path} does not match its digest")
                ids = [re.sub("[^0-9-]", "", headers.get(name, "")) for name in ("warc-record-id", "warc-refers-to")]
                page_id, refers_to = (int(i) if i else None for i in ids)
                rows.append((url_key(headers.get("warc-target-uri")), page_id, headers["warc-type"], refers_to, digest,
                             len(payload) if response else size, path, offset, length))
            yield pa.RecordBatch.from_pylist([dict(zip(CAPTURE_FIELDS, r, strict=True)) for r in rows], schema)

    schema = pa.schema([(f.split()[0], pa.int64() if f.endswith("long") else pa.string()) for f in CAPTURE.split(", ")])
    files = spark.read.format("binaryFile").load(folder)
    return files.select("path", "content").mapInArrow(scan, CAPTURE)


def write_index(captures: DataFrame, folder: str) -> None:
    """Write captures by URL key in compressed blocks, and a sparse directory of the blocks.

    Keys are sorted over all partitions, a frequent one over several. ``folder/blocks`` holds
    about 3000 lines a block; ``folder/directory`` the first key of each block, one row for
    each partition.
    """
    order = ["url_key", "page_id", "file", "offset"]
    placed = captures.repartitionByRange(*order).sortWithinPartitions(*order)
    lines = placed.select(F.spark_partition_id().alias("part"), "url_key", F.to_csv(F.struct(*CAPTURE_FIELDS), {"sep": "\t"}).alias("line"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, str, str]] = []
        number = 0
        for batch in chain(batches, [None]):
            if batch is not None:
                held += zip(*(column.to_pylist() for column in batch.columns), strict=True)
            while len(held) >= BLOCK_LINES or batch is None and held:
                now, held = held[:BLOCK_LINES], held[BLOCK_LINES:]
                block = zlib.compress("\n".join(line for _, _, line in now).encode())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([now[0][0]], pa.int32()), pa.array([number], pa.int32()), pa.array([now[0][1]]), pa.array([block])],
                    ["part", "number", "first_key", "block"],
                )
                number += 1

    lines.mapInArrow(pack, "part int, number int, first_key string, block binary").write.parquet(f"{folder}/blocks")
    blocks = captures.sparkSession.read.parquet(f"{folder}/blocks")
    blocks.groupBy("part").agg(
        F.min("first_key").alias("first_key"), F.sort_array(F.collect_list("first_key")).alias("keys")
    ).write.parquet(f"{folder}/directory")


def indexed_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Every capture in the index of ``folder``."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in chain.from_iterable(batch.column(0).to_pylist() for batch in batches):
            yield pa.RecordBatch.from_arrays([pa.array(zlib.decompress(block).decode().split("\n"))], ["line"])

    lines = spark.read.parquet(f"{folder}/blocks").select("block").mapInArrow(unpack, "line string")
    return lines.select(F.from_csv("line", CAPTURE, {"sep": "\t"}).alias("c")).select("c.*")


def find_pages(spark: SparkSession, folder: str, url: str) -> list[tuple[int | None, bytes]]:
    """(page_id, payload) of every capture of a URL, by page_id.

    The directory is searched by halving for the blocks that may hold the key; only those
    are read, and of the archives only the bytes of the records found. A revisit gives the
    payload of the page that it refers to.
    """
    key, found = url_key(url), []
    parts = sorted((r["first_key"], r["part"]) for r in spark.read.parquet(f"{folder}/directory").select("part", "first_key").collect())
    starts = [first for first, _ in parts]
    for _, part in parts[max(0, bisect_left(starts, key) - 1) : bisect_right(starts, key)]:
        keys = spark.read.parquet(f"{folder}/directory").where(F.col("part") == part).first()["keys"]
        first, last = max(0, bisect_left(keys, key) - 1), bisect_right(keys, key)
        blocks = spark.read.parquet(f"{folder}/blocks").where((F.col("part") == part) & F.col("number").between(first, last - 1))
        for row in blocks.collect():
            lines = zlib.decompress(row["block"]).decode().split("\n")
            at = bisect_left(lines, key + "\t")
            while at < len(lines) and lines[at].startswith(key + "\t"):
                found.append(dict(zip(CAPTURE_FIELDS, lines[at].split("\t"), strict=True)))
                at += 1
    pages = []
    for capture in found:
        if capture["record_type"] == "revisit":
            stored = indexed_captures(spark, folder).where((F.col("page_id") == int(capture["refers_to"])) & (F.col("record_type") == "response")).first().asDict()
        else:
            stored = capture
        record = parse_record(zlib.decompress(read_range(spark, stored["file"], int(stored["offset"]), int(stored["length"])), 31))
        pages.append((int(capture["page_id"]) if capture["page_id"] else None, record.payload))
    return sorted(pages, key=lambda p: (p[0] is not None, p[0]))


def read_range(spark: SparkSession, path: str, offset: int, length: int) -> bytes:
    """``length`` bytes of a file from ``offset``, from any storage that Spark can read."""
    jvm = spark.sparkContext._jvm
    place = jvm.org.apache.hadoop.fs.Path(path)
    stream = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(place)
    try:
        stream.seek(offset)
        return bytes(jvm.org.apache.commons.io.IOUtils.toByteArray(stream, length))
    finally:
        stream.close()
