"""Web archives: write pages as WARC files in a fixed order, and read them back.

The same pages give the same files, byte for byte. Records are ordered by page
id and cut into shards of about equal size; each task writes one shard as a row
of files, and begins a new one when the current one has its size on disk.
Files are written under temporary names. Only when every task has ended are the
files of the attempts that counted renamed and listed in a manifest, which
readers go by, so a lost executor or a second attempt leaves no trace.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import quote, unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedwright.llm.storage import open_folder
from feedwright.session import new_run_dir, ship_package

MANIFEST = "manifest.jsonl"
FILE = "name string, written string, records bigint, bytes bigint"
RECORD = ("page_id string, url string, record_type string, refers_to string, payload_digest string, "
          "payload_bytes bigint, payload binary")
_SAME = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _urn(page_id: str | None) -> str:
    return f"<urn:page:{quote(page_id or '', safe='')}>"


def record_bytes(page_id: str | None, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One record. With ``refers_to`` it has the page's HTTP headers but not its payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to is not None else 'response'}",
            f"WARC-Record-ID: {_urn(page_id)}", f"WARC-Date: {date}",
            "WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")]
    if refers_to is not None:
        head += [f"WARC-Refers-To: {_urn(refers_to)}", f"WARC-Profile: {_SAME}"]
    else:
        block += payload
    head += [f"WARC-Payload-Digest: sha1:{digest}",
             f"WARC-Block-Digest: sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _member(record: bytes) -> bytes:
    """The record as a gzip member of its own, without a time stamp."""
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(record) + packer.flush()


def shard_bounds(pages: DataFrame, page_id: str, payload: str, shard_bytes: int, sample: int = 100_000) -> np.ndarray:
    """Page ids at which shards begin, from exact quantiles of a sample that depends on the ids alone."""
    size = pages.agg(F.count("*").alias("n"), F.sum(F.octet_length(payload)).alias("bytes")).first()
    shards = int((size["bytes"] or 0) // shard_bytes) + 1
    if shards == 1:
        return np.empty(0, np.int64)
    every = max(1, size["n"] // max(sample, 10 * shards))
    ids = pages.filter(F.pmod(F.xxhash64(page_id), F.lit(every)) == 0)
    cuts = ids.agg(F.percentile(page_id, [i / shards for i in range(1, shards)]).alias("at")).first()["at"]
    return np.unique(np.floor(np.array(cuts or [], float)).astype(np.int64))


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", payload: str = "html",
                   min_bytes: int = 0, shard_bytes: int = 64 << 20, file_bytes: int = 16 << 20,
                   date: str = "1970-01-01T00:00:00Z") -> str:
    """Write a record per page into ``folder``, which must not hold archives yet, and return the folder.

    Of pages with equal payloads of ``min_bytes`` or more, the one with the
    smallest id is written in full and the others refer to it. Pages that share
    that smallest id are all written in full. Null payloads are empty, null
    URLs too; pages without an id come first and are never referred to unless
    no page with the payload has an id. ``page_id`` holds whole numbers. Other
    columns are ignored. Without pages there is a manifest but no file.

    Payloads are exchanged once, to their shards. Which pages repeat others is
    found from ids and digests alone, and travels to the shards as notes that
    sort just before the pages they are about.
    """
    spark = pages.sparkSession
    ship_package(spark)
    system, path = open_folder(folder)
    temporary = f"{path}/_temporary-{uuid.uuid4().hex}"
    system.create_dir(temporary)

    rows = pages.select(F.col(page_id).cast("bigint").alias("id"), F.col(url).alias("url"),
                        F.coalesce(F.encode(F.col(payload), "UTF-8"), F.lit(b"")).alias("payload"))
    bounds = shard_bounds(rows, "id", "payload", shard_bytes)
    rows = rows.withColumn("sha1", F.unhex(F.sha1("payload")))
    long = rows.filter(F.octet_length("payload") >= min_bytes).select("id", "sha1")
    first = long.groupBy("sha1").agg(F.min("id").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    notes = long.join(first, "sha1").filter(F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("id")))

    @F.arrow_udf(T.IntegerType())
    def shard(ids: pa.Array) -> pa.Array:
        at = np.searchsorted(bounds, ids.fill_null(-(1 << 63)).to_numpy(), "right")
        return pa.array(at, pa.int32())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, _ = open_folder(folder)
        out, files, note = None, [], {}
        for batch in batches:
            for r in batch.to_pylist():
                if r["payload"] is None:
                    note = r
                    continue
                if out is None:
                    name = f"pages-{r['shard']:06d}-{len(files):05d}.warc.gz"
                    files.append({"name": name, "written": f"{temporary}/{name}.{uuid.uuid4().hex}", "records": 0, "bytes": 0})
                    out = own.open_output_stream(files[-1]["written"])
                again = note and (note["id"], note["sha1"]) == (r["id"], r["sha1"])
                text = lambda x: None if x is None else str(x)
                data = _member(record_bytes(text(r["id"]), r["url"], r["payload"], text(note["first"]) if again else None, date))
                out.write(data)
                files[-1]["records"] += 1
                files[-1]["bytes"] += len(data)
                if files[-1]["bytes"] >= file_bytes:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        yield pa.RecordBatch.from_pylist(files, pa.schema([
            ("name", pa.string()), ("written", pa.string()), ("records", pa.int64()), ("bytes", pa.int64())]))

    ordered = (rows.unionByName(notes, allowMissingColumns=True).withColumn("shard", shard("id"))
                   .repartitionById(len(bounds) + 1, F.col("shard"))
                   .sortWithinPartitions("id", "sha1", F.col("payload").isNotNull(), "url"))
    files = sorted(ordered.mapInArrow(write, FILE).collect(), key=lambda f: f["name"])  # one row per file
    with ThreadPoolExecutor(16) as pool:
        list(pool.map(lambda f: system.move(f["written"], f"{path}/{f['name']}"), files))
    with system.open_output_stream(f"{temporary}/{MANIFEST}") as out:
        for f in files:
            out.write(json.dumps({k: f[k] for k in ("name", "records", "bytes")}).encode() + b"\n")
    system.move(f"{temporary}/{MANIFEST}", f"{path}/{MANIFEST}")
    system.delete_dir(temporary)
    return folder


def parse_records(stream: gzip.GzipFile) -> Iterator[dict]:
    """The records of one archive. Raises ValueError where a payload doesn't match its digest."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a record: {line[:40]!r}")
        head = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(": ")
            head[name] = value
        http, _, body = stream.read(int(head["Content-Length"])).partition(b"\r\n\r\n")
        stream.read(4)
        full = head["WARC-Type"] == "response"
        digest = head["WARC-Payload-Digest"].removeprefix("sha1:")
        if full and base64.b32encode(hashlib.sha1(body).digest()).decode() != digest:
            raise ValueError(f"damaged payload of {head['WARC-Record-ID']}")
        page = lambda urn: unquote(urn[len("<urn:page:"):-1]) or None
        yield {"page_id": page(head["WARC-Record-ID"]), "url": head["WARC-Target-URI"], "record_type": head["WARC-Type"],
               "refers_to": None if full else page(head["WARC-Refers-To"]), "payload_digest": digest,
               "payload_bytes": int(re.search(rb"(?i)content-length: (\d+)", http)[1]), "payload": body if full else None}


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Every record of the files that the folder's manifest lists, one task per file."""
    ship_package(spark)
    _, path = open_folder(folder)
    fields = ["page_id", "url", "record_type", "refers_to", "payload_digest"]
    schema = pa.schema([(f, pa.string()) for f in fields] + [("payload_bytes", pa.int64()), ("payload", pa.binary())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = open_folder(folder)
        for name in (n for b in batches for n in b["name"].to_pylist()):
            with system.open_input_stream(f"{path}/{name}", compression=None) as raw:
                rows, size = [], 0
                for record in parse_records(gzip.GzipFile(fileobj=raw)):
                    size += len(record["payload"] or b"")
                    rows.append(record if payloads else record | {"payload": None})
                    if size > 8 << 20 or len(rows) >= 5000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.schema("name string, records bigint, bytes bigint").json(f"{folder}/{MANIFEST}")
    return files.select("name").repartition(max(1, files.count())).mapInArrow(read, RECORD)


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Archive all pages, read the archives back, and return what they hold of each page."""
    folder = write_archives(spark.read.parquet(f"{base}/pages.parquet"), new_run_dir(spark, "archives"))
    return read_archives(spark, folder, payloads=False).select(
        F.col("page_id").cast("bigint").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("bigint").alias("refers_to"))
