"""Web archives of dictionary-compressed records.

Pages are written as WARC records, each in a Zstandard frame of its own, so
that single records can be read.  Short frames compress badly alone; every file
therefore trains a dictionary on its first records and carries it in a leading
skippable frame, as readers of ``.warc.zst`` files expect it.

Spark's text sink writes the files, which makes them appear only when their
task has succeeded, and in any store that Spark can write.  It puts a separator
after every row; here that is an empty skippable frame, which readers pass over.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard as zstd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taskweave.session import materialize

#: Payloads from this size on are stored once.
MIN_REVISIT = 1000
#: Size of a dictionary, and bytes of records that it is trained on.
DICTIONARY_BYTES, TRAINING_BYTES = 32 << 10, 2 << 20
LEVEL = 3

#: Skippable frames: magic numbers of the separator and of the dictionary.
EMPTY_FRAME = struct.pack("<II", 0x184D2A50, 0)
DICTIONARY_MAGIC = 0x184D2A5D
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _header(value: object) -> str:
    """A header value without line breaks or other control characters."""
    return "".join(c if c.isprintable() else "%%%02X" % ord(c) for c in str(value or ""))


def _record(page_id: object, url: str, payload: bytes | None, size: int, digest: str,
            refers_to: object, date: str) -> bytes:
    """One WARC record; a revisit has the response's headers but no payload."""
    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    fields = {
        "WARC-Type": "response" if payload is not None else "revisit", "WARC-Record-ID": name(page_id),
        "WARC-Date": date, "WARC-Target-URI": _header(url),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()}
    if payload is None:
        fields |= {"WARC-Refers-To": name(refers_to), "WARC-Profile": REVISIT_PROFILE}
    block = http + (payload or b"")
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def _train(records: list[bytes]) -> zstd.ZstdCompressionDict | None:
    """A dictionary for records like these; None if they are too few for one."""
    try:
        return zstd.train_dictionary(DICTIONARY_BYTES, records, k=512, d=8)
    except zstd.ZstdError:
        return None


def _archive(date: str):
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i].as_py() for c in batch.schema.names}
                payload = (row["html"] or "").encode()
                revisit = row["response_id"] is not None and row["response_id"] != row["page_id"]
                yield _record(row["page_id"], row["url"], None if revisit else payload, len(payload),
                              row["digest"], row["response_id"], date)

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        source, first, size = records(batches), [], 0
        for record in source:
            first.append(record)
            size += len(record)
            if size >= TRAINING_BYTES:
                break
        dictionary = _train(first)
        if dictionary:
            content = dictionary.as_bytes()
            yield struct.pack("<II", DICTIONARY_MAGIC, len(content)) + content
        packer = zstd.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_checksum=True)
        for part in (first, source):
            for record in part:
                yield packer.compress(record)

    def archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in frames(batches):
            yield pa.RecordBatch.from_pydict({"frame": pa.array([frame], pa.binary())})

    return archive


def write_archives(pages: DataFrame, path: str, date: dt.datetime) -> None:
    """Write a record for every row of ``pages`` (page_id, url, html) to new
    archive files under ``path``.

    Of the pages with equal html of ``MIN_REVISIT`` bytes or more, the one with
    the largest page_id holds the payload and the others revisit it; if several
    rows have that page_id, each holds the payload.  NULL html is empty.
    ``date`` (UTC) is given to all records.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"))
    repeated = materialize(
        pages.where(F.octet_length("html") >= MIN_REVISIT).groupBy("digest")
        .agg(F.max("page_id").alias("response_id"), F.count("*").alias("n")).where("n > 1").drop("n"))
    frames = pages.join(repeated, "digest", "left").select(
        "page_id", "url", "html", "digest", "response_id").mapInArrow(
        _archive(date.strftime("%Y-%m-%dT%H:%M:%SZ")), "frame binary")
    frames.select(F.col("frame").cast("string")).write.option("lineSep", EMPTY_FRAME.decode("ascii")).option(
        "maxRecordsPerFile", 0).text(path)


def unpack(content: bytes) -> Iterator[bytes]:
    """The records of an archive file."""
    view, at, dictionary = memoryview(content), 0, None
    while at < len(view):
        magic, size = struct.unpack_from("<II", view, at)
        if magic >> 4 == 0x184D2A5:
            if magic == DICTIONARY_MAGIC:
                dictionary = zstd.ZstdCompressionDict(view[at + 8:at + 8 + size])
            at += 8 + size
            continue
        frame, out = zstd.ZstdDecompressor(dict_data=dictionary).decompressobj(), []
        while not frame.eof:
            part = view[at:at + (64 << 10)]
            if not len(part):
                raise ValueError("the archive ends inside a record")
            out.append(frame.decompress(part))
            at += len(part)
        at -= len(frame.unused_data)
        yield b"".join(out)


def _parse(record: bytes) -> dict:
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    response = fields["WARC-Type"] == "response"
    told = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    if response and hashlib.sha1(payload).hexdigest() != told:
        raise ValueError(f"damaged payload in {fields['WARC-Record-ID']}")
    size = dict(x.split(": ", 1) for x in http.decode().split("\r\n")[1:])["Content-Length"]
    return {"record_id": fields["WARC-Record-ID"], "record_type": fields["WARC-Type"],
            "url": fields["WARC-Target-URI"], "payload_bytes": int(size), "payload_digest": told,
            "refers_to": fields.get("WARC-Refers-To"), "payload": payload if response else None}


def read_archives(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """The records of all archive files under ``path``: record_id, record_type
    (response or revisit), url, payload_bytes, payload_digest (hex), refers_to
    (record_id of a revisit's response) and, unless turned off, payload.  The
    payload of every response is checked against its digest."""
    kinds = {"record_id": "string", "record_type": "string", "url": "string", "payload_bytes": "long",
             "payload_digest": "string", "refers_to": "string"} | ({"payload": "binary"} if payload else {})
    types = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows = []
                for record in unpack(content.as_buffer()):
                    rows.append(_parse(record))
                    if payload or len(rows) == 1000:
                        yield pa.RecordBatch.from_pydict({c: pa.array([r[c] for r in rows], types[k]) for c, k in kinds.items()})
                        rows = []
                if rows:
                    yield pa.RecordBatch.from_pydict({c: pa.array([r[c] for r in rows], types[k]) for c, k in kinds.items()})

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(
        read, ", ".join(f"{c} {k}" for c, k in kinds.items()))


def page_of(record_id: Column) -> Column:
    """The page_id in a record id of ``write_archives``; NULL if it has none."""
    return F.nullif(F.regexp_extract(record_id, "^<urn:page:(.*)>$", 1), F.lit(""))
