"""Web pages as WARC archives with a two-level capture index.

Archives hold one gzip member per record. A payload that occurs more than once is stored once; its
other captures are revisit records that refer to it. The index sorts captures by reversed-host URL
key into compressed blocks; each index file ends with a sparse directory of its blocks. A lookup
searches the list of files, then a file's directory, reads the one or few blocks in question and
from the archives only the byte ranges of the records found.

Files are written by tasks straight to shared storage under fresh names. Only files that a finished
task reports are used, so lost executors and repeated tasks leave no trace in a result.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from checkpost.operators.joins import join_lookup
from checkpost.session import new_table_path
from checkpost.sources import scan_table

REVISIT_BYTES = 1000
ARCHIVE_BYTES = 1 << 28
BLOCK_CAPTURES = 1000
DATE = "1970-01-01T00:00:00Z"  # pages carry no capture time

_CAPTURE = pa.schema([("key", pa.string()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])
_CAPTURE_DDL = "key string, file string, offset long, length long"
_RECORD = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                     ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
_RECORD_DDL = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
               "payload_digest string, payload binary")


def url_key(url: Column) -> Column:
    """Sort key of a URL: host labels from the last to the first, then path and query; NULL as empty."""
    url = F.coalesce(url, F.lit(""))
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    rest = F.regexp_replace(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*", "")
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest)


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One record; with ``refers_to`` a revisit, which keeps the HTTP header but not the payload."""
    kind = "response" if refers_to is None else "revisit"
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + (payload if refers_to is None else b"")
    head = [
        "WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {DATE}",
        "WARC-Payload-Digest: sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}",
    ]
    if url is not None:
        head.append("WARC-Target-URI: " + quote(url, safe=":/?#[]@!$&'()*+,;=%~"))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """The fields of one record; size and digest are those of the full payload, also for revisits."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(digits[0]) if (digits := re.findall(r"[-0-9]+", fields.get(name, ""))) else None
    response = fields["WARC-Type"] == "response"
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
    if response and hashlib.sha1(payload).digest() != digest:
        raise ValueError(f"damaged payload of {fields['WARC-Record-ID']}")
    return {
        "page_id": number("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
        "refers_to": number("WARC-Refers-To"), "payload_digest": digest.hex(), "payload": payload if response else None,
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
    }


def _write_archives(folder: str, archive_bytes: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = FileSystem.from_uri(folder)
        out, name = None, ""
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                if out is None:
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                payload = (row["html"] or "").encode()
                member = gzip.compress(warc_record(row["page_id"], row["url"], payload, row["refers_to"]), 3, mtime=0)
                rows.append({"key": row["key"], "file": name, "offset": out.tell(), "length": len(member)})
                out.write(member)
                if out.tell() >= archive_bytes:
                    out.close()
                    out = None
            yield pa.RecordBatch.from_pylist(rows, _CAPTURE)
        if out is not None:
            out.close()

    return write


def _write_index(folder: str, block_captures: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = FileSystem.from_uri(folder)
        name, out, block, directory = f"{uuid.uuid4().hex}.cdx", None, [], []

        def flush():
            packed = zlib.compress(json.dumps(block).encode(), 3)
            directory.append([block[0][0], out.tell(), len(packed)])
            out.write(packed)
            block.clear()

        for batch in batches:
            for row in batch.to_pylist():
                out = out or store.open_output_stream(f"{root}/{name}", compression=None)
                block.append([row["key"], row["file"], row["offset"], row["length"]])
                if len(block) >= block_captures:
                    flush()
        if out is not None:
            if block:
                flush()
            packed = zlib.compress(json.dumps(directory).encode())
            out.write(packed + len(packed).to_bytes(8, "big"))
            out.close()
            yield pa.RecordBatch.from_pylist([{"first_key": directory[0][0], "file": name}])

    return write


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES, block_captures: int = BLOCK_CAPTURES) -> None:
    """Write ``pages`` (page_id, url, html; others are ignored) and their capture index below ``folder``.

    Of equal payloads of at least REVISIT_BYTES the page with the largest id holds the payload. A NULL
    html is an empty payload. Repeated rows give a record each.
    """
    spark = pages.sparkSession
    store, root = FileSystem.from_uri(folder)
    for part in ("archives", "index"):
        store.create_dir(f"{root}/{part}", recursive=True)
    digest = F.when(F.octet_length("html") >= REVISIT_BYTES, F.sha1("html"))
    pages = pages.select("page_id", "url", "html", digest.alias("digest"))
    repeated = pages.filter("digest is not null").groupBy("digest").agg(F.max("page_id").alias("holder"), F.count("*").alias("n"))
    repeated.filter("n > 1 and holder is not null").drop("n").write.parquet(f"{folder}/repeated")
    typed = join_lookup(pages, spark.read.parquet(f"{folder}/repeated"), "digest")
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("holder")), F.col("holder"))
    records = typed.select("page_id", "url", "html", url_key(F.col("url")).alias("key"), refers.alias("refers_to"))
    captures = records.mapInArrow(_write_archives(f"{folder}/archives", archive_bytes), _CAPTURE_DDL)
    captures.write.parquet(f"{folder}/captures")
    ordered = spark.read.schema(_CAPTURE_DDL).parquet(f"{folder}/captures").repartitionByRange("key", "file", "offset")
    shards = ordered.sortWithinPartitions("key", "file", "offset").mapInArrow(
        _write_index(f"{folder}/index", block_captures), "first_key string, file string")
    shards.write.parquet(f"{folder}/shards")


def look_up(urls: DataFrame, folder: str, url: str = "url") -> DataFrame:
    """Captures (key, file, offset, length) of the distinct URLs of a table, through the index.

    URLs are sent to the index files that may hold them; a task keeps one file's directory and one
    block at a time. URLs that were never captured have no rows.
    """
    spark = urls.sparkSession
    rows = spark.read.schema("first_key string, file string").parquet(f"{folder}/shards").collect()  # one per index file
    shards = sorted((row.first_key, row.file) for row in rows)
    firsts = [first for first, _ in shards]

    @F.arrow_udf("array<int>")
    def route(keys: pa.Array) -> pa.Array:
        # a key's captures may begin in the file before the first one that starts with it
        return pa.array([list(range(max(bisect_left(firsts, key) - 1, 0), bisect_right(firsts, key))) for key in keys.to_pylist()],
                        pa.list_(pa.int32()))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = FileSystem.from_uri(f"{folder}/index")
        shard = held = file = None
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                if row["shard"] != shard:
                    shard, held = row["shard"], None
                    file = store.open_input_file(f"{root}/{shards[shard][1]}")
                    size = file.size()
                    length = int.from_bytes(file.read_at(8, size - 8), "big")
                    directory = json.loads(zlib.decompress(file.read_at(length, size - 8 - length)))
                    starts = [first for first, _, _ in directory]
                for number in range(max(bisect_left(starts, row["key"]) - 1, 0), bisect_right(starts, row["key"])):
                    if number != held:
                        held, (_, offset, length) = number, directory[number]
                        block = json.loads(zlib.decompress(file.read_at(length, offset)))
                    at = bisect_left(block, [row["key"]])
                    while at < len(block) and block[at][0] == row["key"]:
                        found.append(dict(zip(_CAPTURE.names, block[at], strict=True)))
                        at += 1
            yield pa.RecordBatch.from_pylist(found, _CAPTURE)

    keys = urls.select(url_key(F.col(url)).alias("key")).distinct()
    routed = keys.withColumn("shard", F.explode(route("key")))
    return routed.repartition("shard").sortWithinPartitions("shard", "key").mapInArrow(find, _CAPTURE_DDL)


def read_records(captures: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """The records of captures, each archive read in order by one task; ``payloads`` returns their bytes too."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = FileSystem.from_uri(f"{folder}/archives")
        name = file = None
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                if row["file"] != name:
                    name = row["file"]
                    file = store.open_input_file(f"{root}/{name}")
                record = parse_record(gzip.decompress(file.read_at(row["length"], row["offset"])))
                found.append(record if payloads else record | {"payload": None})
            yield pa.RecordBatch.from_pylist(found, _RECORD)

    return captures.repartition("file").sortWithinPartitions("file", "offset").mapInArrow(read, _RECORD_DDL)


def web_archive_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, look each URL up in the capture index and describe the records read back."""
    pages = scan_table(spark, tables_dir, "pages")
    folder = new_table_path(spark, "web_archive")
    write_archives(pages, folder)
    records = read_records(look_up(pages, folder), folder, payloads=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
