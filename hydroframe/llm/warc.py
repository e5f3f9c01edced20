"""WARC archives of web pages with a two-level capture index.

Every page becomes a record in a gzip-per-record archive; a page whose payload
is already held by another becomes a revisit record that points there.  The
index has one line per capture, sorted by the URL with its host reversed, so a
site's captures stand together.  Lines are compressed in blocks; each index
file ends with a sparse directory of its blocks' first keys.  A lookup searches
the list of index files, then one directory, then one block, each by binary
search, and reads just the record's bytes.

Tasks write and read through pyarrow's file systems below the session's shared
folder.  Each attempt of a task writes a file of its own name, and only files
of finished tasks are referred to, so lost executors do no harm.
"""

from __future__ import annotations

import base64
import bisect
import functools
import hashlib
import json
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydroframe.llm.common import read_stored, saved
from hydroframe.llm.url_filter import url_host
from hydroframe.sources.sinks import job_output_dir

BLOCK_LINES = 1000
CAPTURES_PER_TASK = 10_000
MIN_REVISIT_BYTES = 0
GZIP = 31
NO_PAGE = "none"


def url_key(url: Column) -> Column:
    """The URL with its host's labels reversed and comma-joined, for sorting; empty for NULL."""
    host = url_host(url)
    rest = F.regexp_replace(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*", "")
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest)


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder given as a path or URI."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/*", "/", uri))


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_record(page_id: object, url: str | None, payload: bytes, refers_to: object) -> bytes:
    """One compressed record: a response, or a revisit of the page ``refers_to`` if that is not None."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    target = re.sub(r"[\r\n]", lambda m: f"%{ord(m[0]):02X}", url or "")
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Target-URI: {target}",
             "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Record-ID: <urn:page:{NO_PAGE if page_id is None else page_id}>",
             f"WARC-Payload-Digest: sha1:{payload_digest(payload)}", "Content-Type: application/http;msgtype=response",
             f"Content-Length: {len(block)}"]
    if revisit:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: <urn:page:{refers_to}>"]
    squeeze = zlib.compressobj(4, zlib.DEFLATED, GZIP)
    return squeeze.compress("\r\n".join(lines).encode("utf-8", "surrogatepass") + b"\r\n\r\n" + block + b"\r\n\r\n") + squeeze.flush()


def read_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of one compressed record."""
    head, _, rest = zlib.decompress(data, GZIP).partition(b"\r\n\r\n")
    headers = [dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])]
    http, _, payload = rest[:int(headers[0]["Content-Length"])].partition(b"\r\n\r\n")
    headers.append(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:]))
    return headers[0], headers[1], payload


def with_first_copies(pages: DataFrame, min_bytes: int) -> DataFrame:
    """page_id, url, payload, and refers_to: the least page_id with the same payload, NULL for that page itself.

    Only digests are grouped, so a payload that many pages share is not gathered anywhere.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    slim = rows.where(F.octet_length("payload") >= min_bytes).select("page_id", "digest")
    first = slim.groupBy("digest").agg(F.min("page_id").alias("first"))
    revisits = (slim.join(first, "digest").where(F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first")))
                .select(F.struct("page_id", "digest").alias("key"), F.col("first").alias("refers_to")).distinct())
    return (rows.join(revisits, F.struct(rows["page_id"], rows["digest"]) == revisits["key"], "left")
            .select("page_id", "url", "payload", "refers_to"))


def write_archives(pages: DataFrame, folder: str, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html) under ``folder``; returns the captures.

    A capture is key, page_id, file, start and size.  Payloads are UTF-8; NULL
    html is an empty payload.  Pages with equal payloads of at least
    ``min_bytes`` are stored once, under the smallest page_id.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = open_folder(folder)
        name, out, at = f"{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            if out is None:
                store.create_dir(path)
                out = store.open_output_stream(f"{path}/{name}", compression=None)
            sizes = []
            for row in batch.itertuples(index=False):
                record = write_record(row.page_id, row.url, row.payload, row.refers_to)
                out.write(record)
                sizes.append(len(record))
            starts = pd.Series(sizes, dtype="int64").cumsum() - sizes + at
            at += sum(sizes)
            yield pd.DataFrame({"key": batch["key"], "page_id": batch["page_id"], "file": name, "start": starts, "size": sizes})
        if out is not None:
            out.close()

    records = with_first_copies(pages, min_bytes).select(
        url_key(F.col("url")).alias("key"), F.col("page_id").cast("string").alias("page_id"), "url", "payload",
        F.col("refers_to").cast("string").alias("refers_to"))
    return saved(records.mapInPandas(write, "key string, page_id string, file string, start long, size long"))


@dataclass(frozen=True)
class IndexFile:
    """An index file: its first key, and where its block directory stands."""

    first: tuple[str, str]
    name: str
    start: int
    size: int


def _line_key(line: list) -> tuple[str, str]:
    return line[0], line[1]


def write_index(captures: DataFrame, folder: str) -> list[IndexFile]:
    """Write the sorted two-level index of ``captures`` under ``folder``; returns its files in order.

    The list has one short entry per index file, that is per sorting task.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = open_folder(folder)
        name, out, at, directory, lines = f"{uuid.uuid4().hex}.cdx", None, 0, [], []

        def flush() -> None:
            nonlocal at, lines
            block = zlib.compress(json.dumps(lines).encode())
            directory.append([*_line_key(lines[0]), at, len(block)])
            out.write(block)
            at, lines = at + len(block), []

        for batch in batches:
            for row in batch.itertuples(index=False):
                if out is None:
                    store.create_dir(path)
                    out = store.open_output_stream(f"{path}/{name}", compression=None)
                lines.append([row.key, row.page_id, row.file, row.start, row.size])
                if len(lines) == BLOCK_LINES:
                    flush()
        if out is not None:
            if lines:
                flush()
            block = zlib.compress(json.dumps(directory).encode())
            out.write(block)
            out.close()
            yield pd.DataFrame([(*_line_key(directory[0]), name, at, len(block))], columns=["key", "page_id", "name", "start", "size"])

    ordered = (captures.withColumn("page_id", F.coalesce("page_id", F.lit(NO_PAGE)))
               .repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id"))
    files = ordered.mapInPandas(write, "key string, page_id string, name string, start long, size long").collect()
    return sorted((IndexFile((f["key"], f["page_id"]), f["name"], f["start"], f["size"]) for f in files),
                  key=lambda f: (f.first[0].encode("utf-8", "surrogatepass"), f.first[1]))


class ArchiveReader:
    """Finds and reads records by key and page through the index."""

    def __init__(self, archives: str, index: str, files: list[IndexFile]):
        self.places = {"archive": open_folder(archives), "index": open_folder(index)}
        self.files, self.firsts = files, [self._order(f.first) for f in files]
        self.handle = functools.lru_cache(maxsize=128)(self._open)
        self.lines = functools.lru_cache(maxsize=8)(self._lines)

    @staticmethod
    def _order(key: tuple[str, str] | list) -> tuple[bytes, str]:
        """Keys in the order in which Spark sorts them."""
        return key[0].encode("utf-8", "surrogatepass"), key[1]

    def _open(self, kind: str, name: str):
        store, path = self.places[kind]
        return store.open_input_file(f"{path}/{name}")

    def _lines(self, name: str, start: int, size: int) -> tuple[list, list]:
        lines = json.loads(zlib.decompress(self.handle("index", name).read_at(size, start)))
        return lines, [self._order(line) for line in lines]

    def find(self, key: str, page_id: str) -> Iterator[list]:
        """The index lines of all captures of a page; one index file holds them, in neighbouring blocks."""
        wanted = self._order((key, page_id))
        at = bisect.bisect_right(self.firsts, wanted) - 1
        if at < 0:
            return
        file = self.files[at]
        directory, firsts = self.lines(file.name, file.start, file.size)
        for block in directory[max(bisect.bisect_left(firsts, wanted) - 1, 0):bisect.bisect_right(firsts, wanted)]:
            lines, keys = self.lines(file.name, block[2], block[3])
            yield from lines[bisect.bisect_left(keys, wanted):bisect.bisect_right(keys, wanted)]

    def read(self, key: str, page_id: str) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
        """The records of all captures of a page, one at a time."""
        for line in self.find(key, page_id):
            yield read_record(self.handle("archive", line[2]).read_at(line[4], line[3]))


def read_captures(wanted: DataFrame, archives: str, index: str, files: list[IndexFile]) -> DataFrame:
    """What the archives hold for each row of ``wanted`` (page_id and url).

    Columns: page_id, payload_bytes, payload_digest, record_type, refers_to.
    Rows are sorted by key first, so a task reads each index block about once.
    A capture that is not there gives no row.  Rows that share page_id and URL
    stand together and read one such record each, so none is lost.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        reader = ArchiveReader(archives, index, files)
        page, records = None, iter(())
        for batch in batches:
            rows = []
            for row in batch.itertuples(index=False):
                if (row.key, row.page_id) != page:
                    page, records = (row.key, row.page_id), reader.read(row.key, row.page_id)
                if record := next(records, None):
                    warc, http, payload = record
                    response = warc["WARC-Type"] == "response"
                    rows.append((row.page_id, len(payload) if response else int(http["Content-Length"]),
                                 payload_digest(payload) if response else warc["WARC-Payload-Digest"].removeprefix("sha1:"),
                                 warc["WARC-Type"], warc.get("WARC-Refers-To", "").removeprefix("<urn:page:").rstrip(">") or None))
            yield pd.DataFrame(rows, columns=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    keyed = wanted.select(url_key(F.col("url")).alias("key"), F.coalesce(F.col("page_id").cast("string"), F.lit(NO_PAGE)).alias("page_id"))
    tasks = max(1, -(-keyed.count() // CAPTURES_PER_TASK))
    found = keyed.repartitionByRange(tasks, "key", "page_id").sortWithinPartitions("key", "page_id").mapInPandas(
        read, "page_id string, payload_bytes long, payload_digest string, record_type string, refers_to string")
    return found.withColumn("page_id", F.expr("try_cast(page_id as long)")).withColumn("refers_to", F.col("refers_to").cast("long"))


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, then read each record back through the index."""
    pages = read_stored(spark, tables_dir, "pages").select("page_id", "url", "html")
    folder = job_output_dir(spark, "page_archives")
    archives, index = f"{folder}/archives", f"{folder}/index"
    return read_captures(pages, archives, index, write_index(write_archives(pages, archives), index))
