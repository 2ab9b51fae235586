"""Web archives in WARC files with a two-level index of their captures.

Pages are written as WARC/1.1 records, each a gzip member of its own. Captures are sorted by their URL with the host reversed, so
a site's pages lie together, and packed into compressed blocks. Each index file ends with the first key of each of its
blocks. A lookup searches the files' first keys, then a file's block directory, then the block, and reads only the bytes
of the record that it wants.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import math
import re
import uuid
import zlib
from bisect import bisect_right
from collections import OrderedDict
from collections.abc import Iterator
from urllib.parse import urlsplit

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenflow.llm.memory import tidy
from lumenflow.session import run_dir
from lumenflow.sources.tables import table_path

MIN_REVISIT_BYTES = 1000
BLOCK_CAPTURES = 1000
FILE_BYTES = 256 << 20
CACHED_BLOCKS = 64
#: Compressed records that one task reads back; of a small archive, as little as 1 MB, so that all cores have work.
READ_BYTES, LEAST_READ_BYTES = 64 << 20, 1 << 20
CAPTURE_SCHEMA = "key string, page_id long, file string, offset long, length long"
INDEX_SCHEMA = "key string, page_id long, file string, size long, record_bytes long"
RECORD_SCHEMA = ("page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
                 "url string, payload binary")
_UNSAFE = re.compile(r"[\x00-\x20\x7f]")


def open_store(folder: str) -> tuple[FileSystem, str]:
    """The file system of a folder and the folder's path in it. Spark's names for S3, s3a and s3n, count as s3."""
    return FileSystem.from_uri(re.sub("^s3[an]://", "s3://", folder))


def url_key(url: str | None) -> str:
    """Sort key of a URL: host parts from the last to the first, then port, path and query. What isn't a URL with a host
    keeps its text."""
    url = _UNSAFE.sub(lambda m: f"%{ord(m[0]):02X}", url or "")
    try:
        parts = urlsplit(url)
        host, port = parts.hostname, parts.port
    except ValueError:
        return url
    if not host:
        return url
    return (",".join(reversed(host.split("."))) + (f":{port}" if port else "") + ")" + (parts.path or "/")
            + (f"?{parts.query}" if parts.query else ""))


def warc_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record: a response with its payload, or a revisit that names the response with the same payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to is not None else http + payload
    head = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:x-page:{page_id}>",
            "WARC-Date": date, "WARC-Target-URI": _UNSAFE.sub(lambda m: f"%{ord(m[0]):02X}", url or ""),
            "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http; msgtype=response",
            "Content-Length": len(body)}
    if refers_to is not None:
        head |= {"WARC-Refers-To": f"<urn:x-page:{refers_to}>",
                 "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + body + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """Fields of one record. A response's length and digest are taken from its payload, a revisit's from its headers."""
    head, rest = data.split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, payload = rest[:int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    number = lambda name: int(fields[name].rsplit(":", 1)[1].rstrip(">")) if name in fields else None
    revisit = fields["WARC-Type"] == "revisit"
    length = int(re.search(rb"Content-Length: (\d+)", http)[1]) if revisit else len(payload)
    digest = base64.b32decode(fields["WARC-Payload-Digest"].split(":")[1]).hex() if revisit else hashlib.sha1(payload).hexdigest()
    return {"page_id": number("WARC-Record-ID"), "payload_bytes": length, "payload_digest": digest,
            "record_type": fields["WARC-Type"], "refers_to": number("WARC-Refers-To"), "url": fields["WARC-Target-URI"],
            "payload": None if revisit else payload}


def _with_revisits(pages: DataFrame) -> DataFrame:
    """Pages with ``refers_to``, the largest page_id with the same payload, where that is another page."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    digests = pages.select("page_id", F.sha2(payload, 256).alias("digest"), F.octet_length(payload).alias("size")).where(
        F.col("size") >= MIN_REVISIT_BYTES)
    last = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = digests.join(last, "digest").where("page_id < refers_to").select("page_id", "refers_to").distinct()
    # As text, since pandas would turn a number column with gaps into floats, which don't hold every id.
    return pages.join(revisits.withColumn("refers_to", F.col("refers_to").cast("string")), "page_id", "left")


def write_archive(pages: DataFrame, folder: str, date: str = "2026-01-01T00:00:00Z") -> list[dict]:
    """Write (page_id, url, html) pages to WARC files and their index under ``folder``, which every executor reaches.

    Returns the index: the first key of each index file, in order. An attempt that fails leaves files that no index names.
    """

    @tidy
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = open_store(folder)
        store.create_dir(root, recursive=True)
        name, out, at = None, None, 0
        for batch in batches:
            rows = []
            for page_id, url, html, refers_to in batch[["page_id", "url", "html", "refers_to"]].itertuples(index=False):
                if out is None or at > FILE_BYTES:
                    if out is not None:
                        out.close()
                    name, at = f"{root}/{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(name, compression=None)
                record = warc_record(page_id, url, (html or "").encode("utf-8", "replace"),
                                     int(refers_to) if refers_to else None, date)
                member = gzip.compress(record, 6, mtime=0)
                out.write(member)
                rows.append((url_key(url), page_id, name, at, len(member)))
                at += len(member)
            yield pd.DataFrame(rows, columns=["key", "page_id", "file", "offset", "length"])
        if out is not None:
            out.close()

    @tidy
    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = open_store(folder)
        out, at, directory, waiting, record_bytes = None, 0, [], [], 0

        def flush() -> None:
            nonlocal at, waiting
            block = zlib.compress("\n".join(map(json.dumps, waiting)).encode())
            out.write(block)
            directory.append((*waiting[0][:2], at, len(block)))
            at, waiting = at + len(block), []

        for batch in batches:
            if out is None and len(batch):
                name = f"{root}/{uuid.uuid4().hex}.index"
                out = store.open_output_stream(name, compression=None)
            for row in batch.itertuples(index=False, name=None):
                waiting.append(row)
                record_bytes += row[-1]
                if len(waiting) == BLOCK_CAPTURES:
                    flush()
        if out is not None:
            if waiting:
                flush()
            tail = zlib.compress(json.dumps(directory).encode())
            out.write(tail + len(tail).to_bytes(8, "big"))
            out.close()
            yield pd.DataFrame([(*directory[0][:2], name, at + len(tail) + 8, record_bytes)],
                               columns=["key", "page_id", "file", "size", "record_bytes"])

    pages = _with_revisits(pages.where("page_id IS NOT NULL").select(F.col("page_id").cast("long"), "url", "html"))
    captures = f"{folder}/captures"
    pages.mapInPandas(write, CAPTURE_SCHEMA).write.parquet(captures)
    stored = pages.sparkSession.read.parquet(captures)
    found = stored.orderBy("key", "page_id").mapInPandas(index, INDEX_SCHEMA)
    return [row.asDict() for row in found.orderBy("key", "page_id").collect()]


class ArchiveReader:
    """Finds records through the index, keeping the blocks that it used last."""

    def __init__(self, folder: str, index: list[dict]):
        self.store, _ = open_store(folder)
        self.index = index
        self.firsts = [(part["key"], part["page_id"]) for part in index]
        self.files, self.directories, self.blocks = OrderedDict(), OrderedDict(), OrderedDict()

    def _kept(self, kept: OrderedDict, key, make):
        if key not in kept:
            if len(kept) >= CACHED_BLOCKS:
                kept.popitem(last=False)
            kept[key] = make()
        kept.move_to_end(key)
        return kept[key]

    def _read(self, file: str, offset: int, length: int) -> bytes:
        return self._kept(self.files, file, lambda: self.store.open_input_file(file)).read_at(length, offset)

    def _directory(self, part: dict) -> list[list]:
        length = int.from_bytes(self._read(part["file"], part["size"] - 8, 8), "big")
        return json.loads(zlib.decompress(self._read(part["file"], part["size"] - 8 - length, length)))

    def find(self, key: str, page_id: int) -> dict | None:
        """The record of a page, None if the archive lacks it."""
        wanted = (key, page_id)
        part = bisect_right(self.firsts, wanted) - 1
        if part < 0:
            return None
        directory = self._kept(self.directories, part, lambda: self._directory(self.index[part]))
        block = bisect_right(directory, wanted, key=lambda entry: (entry[0], entry[1])) - 1
        if block < 0:
            return None
        offset, length = directory[block][2:]
        captures = self._kept(self.blocks, (part, block), lambda: [
            json.loads(line) for line in zlib.decompress(self._read(self.index[part]["file"], offset, length)).split(b"\n")])
        place = bisect_right(captures, wanted, key=lambda entry: (entry[0], entry[1])) - 1
        if place < 0 or tuple(captures[place][:2]) != wanted:
            return None
        return parse_record(gzip.decompress(self._read(*captures[place][2:])))


def read_archive(wanted: DataFrame, folder: str, index: list[dict]) -> DataFrame:
    """The records of (page_id, url) rows: page_id, payload_bytes, payload_digest, record_type, refers_to, url, payload.

    Rows are sorted by key first, so each task reads neighbouring blocks once. Pages that the archive lacks give no row.
    """

    def add_key(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"key": batch["url"].map(url_key), "page_id": batch["page_id"]})

    @tidy
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = ArchiveReader(folder, index)
        columns = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = batch.iloc[at:at + 500]
                found = [record for key, page_id in zip(rows["key"], rows["page_id"], strict=True)
                         if (record := reader.find(key, int(page_id)))]
                yield pd.DataFrame(found, columns=columns).assign(refers_to=pd.array([x["refers_to"] for x in found], "Int64"))

    keys = wanted.where("page_id IS NOT NULL").select(F.col("page_id").cast("long"), "url").mapInPandas(
        add_key, "key string, page_id long")
    stored = sum(part["record_bytes"] for part in index)
    tasks = max(1, math.ceil(stored / READ_BYTES),
                min(wanted.sparkSession.sparkContext.defaultParallelism, math.ceil(stored / LEAST_READ_BYTES)))
    return keys.repartitionByRange(tasks, "key", "page_id").sortWithinPartitions("key", "page_id").mapInPandas(read, RECORD_SCHEMA)


def documents_web_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the whole pages table to an archive and describe every record as it is read back.

    A missing page text is an empty payload, a missing URL an empty one; pages without an id can't be archived. Payloads that
    repeat are stored once, with the largest page_id.
    """
    pages = spark.read.parquet(table_path(data_dir, "pages"))
    folder = run_dir(spark, "web-archive")
    index = write_archive(pages, folder)
    return read_archive(pages, folder, index).drop("url", "payload")
