"""Write web pages to WARC files with an index, and read records back by byte range.

Each task writes one archive of separately compressed records and returns an index row
per record: file, offset, length, URL and payload digest. A file's name holds a random
part, so what a failed or repeated task leaves behind is in no index. Readers sort the
wanted records by place and fetch neighbours with one read.

Files are reached through Arrow's file systems: local or mounted paths, HDFS, S3 and GCS.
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

from ledgerlens.session import work_folder
from ledgerlens.sources.tables import read_table

#: Payloads from this size on are stored once.
SHARED_BYTES = 1000
#: One read goes on over gaps of up to GAP bytes and ends after READ bytes.
GAP, READ = 64 << 10, 8 << 20
SPLIT = 4 << 20
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "file string, offset bigint, length bigint, url string, digest string, page_id bigint"
RECORD = "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, payload_digest string, payload binary"


def with_responses(pages: DataFrame) -> DataFrame:
    """page_id, url, payload, digest and refers_to: the page that holds an equal payload.

    Of equal payloads of at least SHARED_BYTES, the page with the largest id keeps its own.
    Rows that repeat this id all keep it.
    """
    rows = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumns({"digest": F.sha1("payload"), "size": F.octet_length("payload")})
    keepers = (
        pages.select("page_id", F.encode("html", "UTF-8").alias("payload")).where(F.octet_length("payload") >= SHARED_BYTES)
        .groupBy(F.sha1("payload").alias("digest"))
        .agg(F.max("page_id").alias("high"), F.count("*").alias("n"))
        .where("n > 1 and high is not null").drop("n")
    )
    other = F.col("high").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("high"))
    return rows.join(keepers, "digest", "left").select(
        "page_id", "url", F.when(~other, F.col("payload")).alias("payload"), "digest", "size", F.when(other, F.col("high")).alias("refers_to")
    )


def record(page_id, url, payload, digest, size, refers_to, date: str) -> bytes:
    """One WARC record; a payload of None makes it a revisit of refers_to."""
    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if payload is None else 'response'}",
        f"WARC-Record-ID: {name(page_id)}",
        f"WARC-Date: {date}",
        # A line break would end the field.
        f"WARC-Target-URI: {(url or '').replace(chr(13), '%0D').replace(chr(10), '%0A')}",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        f"Payload-Length: {size}",
        "Content-Type: application/http; msgtype=response",
    ]
    if payload is None:
        head += [f"WARC-Profile: {REVISIT}", f"WARC-Refers-To: {name(refers_to)}"]
    block = HTTP + (payload or b"")
    return "\r\n".join([*head, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def parse(data: bytes) -> dict:
    """The fields of one record as a row of RECORD; digest and size come from the payload if it is there."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    page = lambda name: int(fields[name][10:-1]) if len(fields.get(name, "")) > 11 else None
    payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2] if fields["WARC-Type"] == "response" else None
    stored = base64.b32decode(fields["WARC-Payload-Digest"][5:]).hex()
    digest = stored if payload is None else hashlib.sha1(payload).hexdigest()
    if digest != stored:
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged: its payload has another digest")
    return {
        "page_id": page("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
        "refers_to": page("WARC-Refers-To"), "payload_bytes": int(fields["Payload-Length"]) if payload is None else len(payload),
        "payload_digest": digest, "payload": payload,
    }


def write_archives(pages: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write pages (page_id, url, html) below folder and return the index, stored there too."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, at, path = None, 0, f"{folder}/archives/{uuid.uuid4().hex}.warc.gz"
        try:
            for batch in batches:
                rows = []
                for row in batch.to_pylist():
                    if out is None:
                        system, place = fs.FileSystem.from_uri(path)
                        system.create_dir(place.rpartition("/")[0], recursive=True)
                        out = system.open_output_stream(place, compression=None)
                    pack = zlib.compressobj(1, wbits=31)
                    data = pack.compress(record(**row, date=date)) + pack.flush()
                    out.write(data)
                    rows.append((path, at, len(data), row["url"], row["digest"], row["page_id"]))
                    at += len(data)
                yield _batch(INDEX, rows)
        finally:
            if out is not None:
                out.close()

    with_responses(pages).mapInArrow(run, INDEX).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.parquet(f"{folder}/index")


def _batch(ddl: str, rows: list) -> pa.RecordBatch:
    types = {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}
    fields = [field.split() for field in ddl.split(", ")]
    columns = list(zip(*rows, strict=True)) or [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, types[t]) for c, (_, t) in zip(columns, fields, strict=True)], [n for n, _ in fields])


def read_records(index: DataFrame) -> DataFrame:
    """The records that the index rows name, with their payloads (null for revisits)."""
    # The index is small next to what it points to, so tasks are counted by the bytes to read.
    tasks = 1 + (index.agg(F.sum("length")).first()[0] or 0) // SPLIT
    part = F.floor(F.col("offset") / SPLIT).alias("part")
    wanted = index.select("file", part, "offset", "length").repartition(tasks, "file", "part").sortWithinPartitions("file", "offset")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, source = None, None
        for batch in batches:
            for file, ranges in _reads(zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length")), strict=True)):
                if file != opened:
                    system, place = fs.FileSystem.from_uri(file)
                    opened, source = file, system.open_input_file(place)
                first = ranges[0][0]
                data = source.read_at(ranges[-1][0] + ranges[-1][1] - first, first)
                found = [parse(zlib.decompress(data[a - first : a - first + n], wbits=31)) for a, n in ranges]
                yield _batch(RECORD, [tuple(x.values()) for x in found])

    return wanted.mapInArrow(run, RECORD)


def _reads(rows: Iterator[tuple[str, int, int]]) -> Iterator[tuple[str, list[tuple[int, int]]]]:
    """Sorted records put together so that each list can be fetched by one read."""
    held, ranges = None, []
    for file, offset, length in rows:
        if ranges and (file != held or offset - sum(ranges[-1]) > GAP or offset + length - ranges[0][0] > READ):
            yield held, ranges
            ranges = []
        held = file
        ranges.append((offset, length))
    if ranges:
        yield held, ranges


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What the archives hold of each page: payload size and digest, and what a revisit refers to."""
    index = write_archives(read_table(spark, folder, "pages"), work_folder(spark, "web-archives"))
    return read_records(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
