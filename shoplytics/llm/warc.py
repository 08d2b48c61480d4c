"""Web archives (WARC 1.1, one gzip member per record): a writer and a splittable reader.

Pages with the same payload are stored once; the others become revisit records
that refer to the first. Each task writes a file of its own and reports it, and
only reported files are read, so a task that runs twice leaves no double records.

The reader cuts files into byte ranges. A task scans its range for the magic
bytes of gzip, takes a position for the start of a record if a WARC header can
be decompressed there, and owns the records that start in its range.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.llm.tables import new_folder, save, text_or_empty

MAGIC = b"\x1f\x8b\x08"
FILES = "path string, bytes long"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"
READ_AT_ONCE = 1 << 20


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One gzip member; a revisit keeps the HTTP header, with the payload's length, but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Target-URI": " ".join((url or "").split()),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
    }
    if refers_to is not None:
        head |= {
            "WARC-Refers-To": f"<urn:page:{refers_to}>",
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        }
    head |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    pack = zlib.compressobj(6, wbits=31)
    return pack.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n") + pack.flush()


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write `pages` (page_id, url, html) as archives in `folder`; returns the files (path, bytes).

    Of pages with equal payloads of at least `least_bytes` bytes, the smallest
    page_id becomes the response and the others revisit it. Null html counts as
    empty. Rows without page_id, and rows that repeat the smallest, are responses.
    """
    rows = pages.select(F.col("page_id").cast("long"), "url", text_or_empty(F.col("html")).alias("html"))
    rows = rows.withColumn("digest", F.sha1(F.col("html").cast("binary")))
    digests = save(rows.filter(F.octet_length("html") >= least_bytes).select("page_id", "digest"), "page-digests")
    first = save(digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1").drop("n"), "first-pages")
    # Payloads are dealt by page id and digest, so one with many copies isn't gathered in one task.
    revisits = save(digests.join(first, "digest").filter("page_id > refers_to").select("page_id", "digest", "refers_to").distinct(), "revisits")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, size, out = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            if out is None:
                store, place = fs.FileSystem.from_uri(path)
                store.create_dir(place.rpartition("/")[0])
                out = store.open_output_stream(place, compression=None)
            for row in batch.to_pylist():
                size += out.write(record(row["page_id"], row["url"], row["html"].encode(), row["refers_to"]))
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([size])], ["path", "bytes"])

    return save(rows.join(revisits, ["page_id", "digest"], "left").mapInArrow(write, FILES), "archives")


def header_at(data: bytes, at: int) -> bool:
    """Whether a gzip member with a WARC record starts here."""
    try:
        return zlib.decompressobj(31).decompress(data[at : at + 512], 8).startswith(b"WARC/1.")
    except zlib.error:
        return False


def parse(plain: bytes) -> tuple:
    """A record's row, from its decompressed bytes."""
    head, _, block = plain.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda name: int(fields[name][10:-1]) if fields.get(name, "<urn:page:>") != "<urn:page:>" else None
    size = next(int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))
    digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
    if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"payload of {fields['WARC-Record-ID']} doesn't match its digest")
    return page("WARC-Record-ID"), fields["WARC-Target-URI"], kind, page("WARC-Refers-To"), digest, size, payload


def records_in(path: str, start: int, end: int) -> Iterator[tuple]:
    """The records that start in a byte range of an archive, however far the last one reaches."""
    store, place = fs.FileSystem.from_uri(path)
    with store.open_input_file(place) as file:
        size, at = file.size(), start
        data = file.read_at(min(size, end + 512) - start, start)
        while (at := data.find(MAGIC, at - start) + start) >= start and at < end:
            if not header_at(data, at - start):
                at += 1
                continue
            member, plain, read = zlib.decompressobj(31), [], at
            while not member.eof:
                part = data[read - start : read - start + READ_AT_ONCE] or file.read_at(READ_AT_ONCE, read)
                if not part:
                    raise EOFError(f"{path} ends within the record at {at}")
                plain.append(member.decompress(part))
                read += len(part)
            yield parse(b"".join(plain))
            at = read - len(member.unused_data)


def read_archives(files: DataFrame, split_bytes: int = 8 << 20) -> DataFrame:
    """All records of archives (path, bytes), read in ranges of `split_bytes`; see RECORDS."""
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("bytes") - 1, F.lit(0)), F.lit(split_bytes).cast("long")))
    ranges = files.select("path", starts.alias("start"), "bytes")
    # With a number, the planner leaves the partitions alone; it would merge them, as paths are few bytes.
    ranges = ranges.repartition(max(1, ranges.count()))
    names = [c.split()[0] for c in RECORDS.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
        for batch in batches:
            for row in batch.to_pylist():
                rows, held = [], 0
                for found in records_in(row["path"], row["start"], min(row["bytes"], row["start"] + split_bytes)):
                    rows.append(found)
                    held += len(found[-1])
                    if held > READ_AT_ONCE:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds, strict=True)], names)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds, strict=True)], names)

    return ranges.mapInArrow(read, RECORDS)


def archive_round_trip(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Write all pages as archives in the shared work folder and read the records back, without payloads."""
    return read_archives(write_archives(pages, new_folder(spark, "warc"))).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
