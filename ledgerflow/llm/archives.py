"""Write web pages to WARC archives and read them back.

The same pages always give the same files, whatever the cluster: page ids and
payload sizes alone cut the pages, in page order, into shards. One task writes a
shard as one gzip member per record and begins a new file once the compressed
size is reached. Record headers, lengths and digests are made anew from the
pages. A payload that several pages share is written once, as the ``response`` of
the page with the largest id; the others are ``revisit`` records that refer to it.

Tasks write under temporary names, so a repeated or lost task leaves no half
file in the archive. When all are done, the files of the attempts that counted get
their final names, and the manifest is written last: a folder without one is not
complete. Readers follow the manifest.

Null html is an empty payload, a null url leaves out the target's address. Rows
without ``page_id`` come first and never hold a payload that a numbered page has.
Repeated rows of a page get a record each, of the same type. No pages give no
files and an empty manifest. Other columns are ignored. Folders may be local
or on any store that Arrow's file systems open (HDFS, S3, GCS).
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from bisect import bisect_right
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.staging import read_documents, running_totals, stored
from ledgerflow.session import new_work_path

SHARD_BYTES = 1 << 27
ROLL_BYTES = 1 << 26
WRITTEN_AT = "1970-01-01T00:00:00Z"
READ_BYTES = 1 << 24

FILES = "name string, attempt string, records long, bytes long"
RECORDS = """page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long,
  payload binary"""


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^file:/+", "/", path))


def _record(kind: str, headers: list[tuple[str, str]], block: bytes) -> bytes:
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Date: {WRITTEN_AT}", *(f"{name}: {value}" for name, value in headers)]
    lines += [f"WARC-Block-Digest: sha1:{_digest(block)}", f"Content-Length: {len(block)}"]
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", mtime=0)


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _name(page_id: int | None, digest: str) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}:{digest}>"


def page_record(page_id: int | None, url: str | None, html: str | None, refers_to: int | None = None) -> bytes:
    """A page's compressed record: a response, or a revisit of the page ``refers_to`` with the same payload."""
    payload = (html or "").encode()
    digest = _digest(payload)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = [
        ("WARC-Record-ID", _name(page_id, digest)),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("Content-Type", "application/http; msgtype=response"),
    ]
    if url is not None:
        headers.append(("WARC-Target-URI", quote(url, safe="".join(map(chr, range(0x21, 0x7F))))))
    if refers_to is None:
        return _record("response", headers, http + payload)
    headers += [
        ("WARC-Refers-To", _name(refers_to, digest)),
        ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
    ]
    return _record("revisit", headers, http)


class _ShardWriter:
    """Writes records to numbered files of a shard under temporary names."""

    def __init__(self, folder: str, roll_bytes: int):
        self.store, self.root = _open(folder)
        self.roll_bytes, self.attempt = roll_bytes, uuid.uuid4().hex
        self.shard, self.number, self.stream = None, 0, None

    def add(self, shard: int, record: bytes) -> Iterator[tuple]:
        if self.stream and (shard != self.shard or self.bytes >= self.roll_bytes):
            yield self.close()
        if not self.stream:
            self.number = self.number + 1 if shard == self.shard else 0
            self.shard, self.records, self.bytes = shard, 0, 0
            self.name = f"pages-{shard:07d}-{self.number:04d}.warc.gz"
            self.stream = self.store.open_output_stream(f"{self.root}/{self.name}.{self.attempt}", compression=None)
            about = _record("warcinfo", [("WARC-Record-ID", f"<urn:file:{self.name}>"), ("Content-Type", "application/warc-fields")], b"format: WARC File Format 1.1\r\n")
            self.bytes += self.stream.write(about)
        self.bytes += self.stream.write(record)
        self.records += 1

    def close(self) -> tuple:
        self.stream.close()
        self.stream = None
        return self.name, self.attempt, self.records, self.bytes


def _file_rows(rows: list[tuple]) -> pa.RecordBatch:
    names, attempts, records, sizes = zip(*rows, strict=True) if rows else ((), (), (), ())
    arrays = [pa.array(names, pa.string()), pa.array(attempts, pa.string()), pa.array(records, pa.int64()), pa.array(sizes, pa.int64())]
    return pa.RecordBatch.from_arrays(arrays, ["name", "attempt", "records", "bytes"])


def write_archives(
    pages: DataFrame, folder: str, shard_bytes: int = SHARD_BYTES, roll_bytes: int = ROLL_BYTES, revisit_from: int = 0
) -> DataFrame:
    """Write ``pages`` (``page_id, url, html``) to the new ``folder``; returns its manifest.

    ``shard_bytes`` of payload make a shard; a file of more than ``roll_bytes``
    compressed is followed by another. Equal payloads of fewer than
    ``revisit_from`` bytes are written each time.
    """
    store, root = _open(folder)
    if store.get_file_info(root).type != fs.FileType.NotFound:
        raise FileExistsError(folder)
    store.create_dir(root)

    html = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    page_id = F.col("page_id").cast("long").alias("page_id")
    facts = stored(pages.select(page_id, F.sha1(html).alias("digest"), F.octet_length(html).cast("long").alias("size")), "payloads")
    shared = facts.where(F.col("size") >= revisit_from).groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("pages"))
    others = F.col("page_id").isNull() | (F.col("page_id") < F.col("refers_to"))
    revisits = facts.join(shared.where("pages > 1 and refers_to is not null"), "digest").where(others)

    order = F.col("page_id").asc_nulls_first()
    placed = running_totals(facts.select("page_id", "size"), [order], "size", "page-order")
    firsts = placed.groupBy(F.floor(F.col("before") / shard_bytes).alias("shard")).agg(F.min("page_id").alias("first"))
    starts = sorted(row["first"] for row in firsts.where("shard > 0 and first is not null").collect())

    @F.pandas_udf("long")
    def shard(ids: pd.Series) -> pd.Series:
        return ids.map(lambda page: 0 if pd.isna(page) else bisect_right(starts, page))

    payloads = pages.select(page_id, F.sha1(html).alias("digest"), F.lit(None).cast("long").alias("refers_to"), F.lit(1).alias("is_page"), "url", "html")
    notes = revisits.select("page_id", "digest", "refers_to", F.lit(0).alias("is_page"), F.lit(None).cast("string").alias("url"), F.lit(None).cast("string").alias("html"))
    dealt = payloads.unionByName(notes).withColumn("shard", shard("page_id")).repartition(len(starts) + 1, "shard")
    # Where a page is a revisit, a note that says so comes right before it.
    ordered = dealt.sortWithinPartitions("shard", order, "digest", "is_page", "url")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, note = _ShardWriter(folder, roll_bytes), None
        for batch in batches:
            closed = []
            for start in range(0, len(batch), 100):
                for row in batch.slice(start, 100).to_pylist():
                    if not row["is_page"]:
                        note = row
                        continue
                    known = note and (note["page_id"], note["digest"]) == (row["page_id"], row["digest"])
                    record = page_record(row["page_id"], row["url"], row["html"], note["refers_to"] if known else None)
                    closed.extend(writer.add(row["shard"], record))
            yield _file_rows(closed)
        if writer.stream:
            yield _file_rows([writer.close()])

    written = stored(ordered.mapInArrow(write, FILES), "archive-files")

    def publish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(folder)
        for batch in batches:
            for row in batch.to_pylist():
                held = f"{root}/{row['name']}.{row['attempt']}"
                if store.get_file_info(held).type == fs.FileType.File:  # a repeated task finds it renamed
                    store.move(held, f"{root}/{row['name']}")
            yield batch

    manifest = written.mapInArrow(publish, FILES).drop("attempt")
    manifest.write.parquet(f"{folder}/manifest")
    return read_manifest(pages.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The archive's files: ``name, records, bytes``."""
    return spark.read.schema("name string, records long, bytes long").parquet(f"{folder}/manifest")


def _header(stream) -> dict[str, str]:
    """Header lines up to the empty one, by name in lower case."""
    fields = {}
    while line := stream.readline().strip():
        name, _, value = line.decode().partition(":")
        fields[name.lower()] = value.strip()
    return fields


def records_of(stream) -> Iterator[dict]:
    """Page records of an uncompressed WARC stream. A payload that does not fit its digest raises an error."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        fields = _header(stream)
        if fields["warc-type"] not in ("response", "revisit"):
            stream.read(int(fields["content-length"]) + 4)
            continue
        http = stream.readline()
        length = int(_header(stream)["content-length"])
        digest = fields["warc-payload-digest"].removeprefix("sha1:")
        payload = None
        if fields["warc-type"] == "response":
            payload = stream.read(length)
            if not http.startswith(b"HTTP/") or _digest(payload) != digest:
                raise ValueError(f"damaged record {fields['warc-record-id']}")
        stream.read(4)
        ids = [fields.get(name, "").split(":")[2:3] for name in ("warc-record-id", "warc-refers-to")]
        yield {
            "page_id": int(ids[0][0]) if ids[0][0] else None,
            "url": fields.get("warc-target-uri"),
            "record_type": fields["warc-type"],
            "payload_bytes": length,
            "payload_digest": digest,
            "refers_to": int(ids[1][0]) if ids[1] else None,
            "payload": payload,
        }


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """One row per page record; every payload is checked against its digest. Without ``payloads``, that column is null."""
    files = read_manifest(spark, folder)
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
    names = ["page_id", "url", "record_type", "payload_bytes", "payload_digest", "refers_to", "payload"]
    schema = pa.schema(list(zip(names, kinds, strict=True)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(folder)
        for batch in batches:
            for name in batch.column("name").to_pylist():
                rows, size = [], 0
                with store.open_input_stream(f"{root}/{name}", compression=None) as raw, gzip.open(raw) as stream:
                    for record in records_of(stream):
                        size += len(record["payload"] or b"") + 100
                        rows.append(record if payloads else {**record, "payload": None})
                        if size > READ_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema=schema)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    tasks = max(files.count(), 1)
    return files.select("name").repartitionByRange(tasks, "name").mapInArrow(read, RECORDS)


def archived_pages_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages in a new folder, then report each page's record as read back."""
    folder = new_work_path(spark, "archives")
    write_archives(read_documents(spark, tables_dir, "pages"), folder)
    records = read_archives(spark, folder, payloads=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
