"""Write pages to WARC files and find them again through a two-level index.

Each task writes its records as separate gzip members, so a record can be read
by its offset alone. The captures' keys, with the host reversed so that a site's
pages lie together, are sorted over all tasks. Each task then writes its range
as compressed blocks, followed by a sparse directory with the first key of each
block. A lookup finds the range, the block and the line by binary search and
reads just that block and that record.
"""

from __future__ import annotations

import base64
import bisect
import gzip
import hashlib
import itertools
import json
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotframe.llm.files import locate, new_file
from ballotframe.sources.tables import read_table, run_dir

#: Captures of an index block, bytes after which a task begins a new archive, and files a task keeps open.
BLOCK_CAPTURES, ARCHIVE_BYTES, OPEN_FILES = 1000, 1_000_000_000, 32
#: Captures of an index file, and compressed bytes of records that one task reads back, at most on average.
FILE_CAPTURES, READ_BYTES = 1_000_000, 128_000_000
#: Stands for a null ``page_id`` in the index, whose keys must be comparable.
NO_PAGE = -(1 << 63)
END = b"\r\n\r\n"


def url_key(url: Column) -> Column:
    """The host's parts in reverse order, then the path: ``http://a.example.org/x`` gives ``org,example,a)/x``.

    Scheme, user and fragment are left out. A null URL has the empty key.
    """
    rest = F.regexp_replace(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?|#.*$", "")
    host = F.lower(F.regexp_extract(rest, r"^[^/?:]*", 0))
    port = F.regexp_extract(rest, r"^[^/?:]*(:[^/?]*)", 1)
    path = F.regexp_replace(rest, r"^[^/?]*", "")
    return F.when(F.coalesce(url, F.lit("")) == "", "").otherwise(
        F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), port, F.lit(")"), path)
    )


def _urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _urn(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": "".join(c if c > " " else f"%{ord(c):02X}" for c in url or "about:blank"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(body),
    }
    if refers_to is not None:
        fields["WARC-Refers-To"] = _urn(refers_to)
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + body + END


def parse_record(record: bytes) -> dict:
    """A record's ``page_id``, type, payload (null for a revisit) and what its headers say of the payload."""
    head, body = record.split(END, 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, payload = body[: int(fields["Content-Length"])].split(END, 1)
    size = next(int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.startswith(b"Content-Length"))
    digest, revisit = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"] == "revisit"
    if not revisit and (len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"damaged payload in {fields['WARC-Record-ID']}")
    page = lambda name: fields[name].removeprefix("<urn:page:").removesuffix(">")
    number = lambda name: int(page(name)) if page(name) else None
    return {
        "page_id": number("WARC-Record-ID"), "record_type": fields["WARC-Type"], "payload_bytes": size,
        "payload_digest": digest, "refers_to": number("WARC-Refers-To") if revisit else None,
        "payload": None if revisit else payload,
    }


def with_revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """Adds ``refers_to``: the largest ``page_id`` with an equal payload, null for that page itself.

    Payloads of fewer than ``least_bytes`` are always stored. Only digests are
    grouped; a page's text moves once, by its own id. A page without an id is
    stored in full.
    """
    payload = F.coalesce("html", F.lit(""))
    summed = pages.withColumn("digest", F.sha2(payload, 256))
    sums = summed.where((F.octet_length(payload) >= least_bytes) & F.col("page_id").isNotNull()).select("page_id", "digest")
    last = sums.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = sums.join(last, "digest").where("page_id <> refers_to").select("page_id", "digest", "refers_to").distinct()
    return summed.join(revisits, ["page_id", "digest"], "left").drop("digest")


_CAPTURES = "url_key string, page_id long, archive string, offset long, length long"


def write_archives(pages: DataFrame, folder: str, date: str) -> DataFrame:
    """Write ``page_id``, ``url``, ``html`` and ``refers_to`` as records under ``folder``; a row says where each lies."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        row = next(rows, None)
        while row:
            with new_file(folder, ".warc.gz") as (name, out):
                found = []
                while row and out.tell() < ARCHIVE_BYTES:
                    key, page_id, url, html, refers_to = row
                    record = gzip.compress(_record(page_id, url, (html or "").encode(), refers_to, date), 6, mtime=0)
                    found.append((key, NO_PAGE if page_id is None else page_id, name, out.tell(), len(record)))
                    out.write(record)
                    row = next(rows, None)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c) for c in zip(*found)], names=["url_key", "page_id", "archive", "offset", "length"]
            )

    return pages.select(url_key(F.col("url")).alias("url_key"), "page_id", "url", "html", "refers_to").mapInArrow(write, _CAPTURES)


def _tasks(spark: SparkSession, size: int, most: int) -> int:
    """Tasks for work of a size: enough for every core, and for none to get more than ``most`` on average."""
    return max(spark.sparkContext.defaultParallelism, 1 + size // most)


IndexFile = tuple[str, int, str, int]


def write_index(captures: DataFrame, folder: str) -> list[IndexFile]:
    """Write the sorted captures as index files.

    Returns of each file the first key, its page, the name, and the bytes of all records it lists.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        block = [row for _, row in zip(range(BLOCK_CAPTURES), rows)]
        if not block:
            return
        first, directory, size = block[0], [], 0
        with new_file(folder, ".index") as (name, out):
            while block:
                data = zlib.compress(json.dumps(block).encode())
                directory.append((*block[0][:2], out.tell(), len(data)))
                size += sum(capture[-1] for capture in block)
                out.write(data)
                block = [row for _, row in zip(range(BLOCK_CAPTURES), rows)]
            data = zlib.compress(json.dumps(directory).encode())
            out.write(data + len(data).to_bytes(8, "little"))
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*first[:2], name, size)], names=["url_key", "page_id", "name", "size"])

    files = _tasks(captures.sparkSession, captures.count(), FILE_CAPTURES)
    ordered = captures.repartitionByRange(files, "url_key", "page_id").sortWithinPartitions("url_key", "page_id")
    return sorted(map(tuple, ordered.mapInArrow(write, "url_key string, page_id long, name string, size long").collect()))


class _Files:
    """Range reads from the files of a folder, of which the last few stay open."""

    def __init__(self, folder: str) -> None:
        self.system, self.path = locate(folder)
        self.open: dict[str, pa.NativeFile] = {}

    def file(self, name: str) -> pa.NativeFile:
        if name not in self.open:
            if len(self.open) >= OPEN_FILES:
                self.open.pop(next(iter(self.open))).close()
            self.open[name] = self.system.open_input_file(f"{self.path}/{name}")
        return self.open[name]

    def read(self, name: str, offset: int, length: int) -> bytes:
        return self.file(name).read_at(length, offset)


class CaptureIndex:
    """Looks captures up; it keeps the directory and the block it used last."""

    def __init__(self, folder: str, files: list[IndexFile]) -> None:
        self.ranges, self.files = files, _Files(folder)
        self.directory: tuple[str, list] = ("", [])
        self.block: tuple[tuple, list] = ((), [])

    def _directory(self, name: str) -> list:
        if self.directory[0] != name:
            size = self.files.file(name).size()
            length = int.from_bytes(self.files.read(name, size - 8, 8), "little")
            self.directory = name, json.loads(zlib.decompress(self.files.read(name, size - 8 - length, length)))
        return self.directory[1]

    def _block(self, name: str, offset: int, length: int) -> list:
        if self.block[0] != (name, offset):
            self.block = (name, offset), json.loads(zlib.decompress(self.files.read(name, offset, length)))
        return self.block[1]

    def find(self, key: str, page_id: int) -> Iterator[tuple[str, int, int]]:
        """The archive, offset and length of each record of a page; repeated rows have several."""
        wanted = [key, page_id]
        # All captures of a page are in one file, as files are cut between keys.
        place = bisect.bisect_right(self.ranges, tuple(wanted), key=lambda r: r[:2]) - 1
        if place < 0:
            return
        name = self.ranges[place][2]
        directory = self._directory(name)
        first = max(bisect.bisect_left(directory, wanted, key=lambda d: d[:2]) - 1, 0)
        for *begin, offset, length in directory[first:]:
            if begin > wanted:
                return
            block = self._block(name, offset, length)
            at = bisect.bisect_left(block, wanted, key=lambda c: c[:2])
            while at < len(block) and block[at][:2] == wanted:
                yield tuple(block[at][2:])
                at += 1


_RECORDS = (
    "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
)


def read_captures(wanted: DataFrame, folder: str, index: list[IndexFile]) -> DataFrame:
    """The records of the captures in ``wanted`` (``url``, ``page_id``); one without a record gives no row.

    Repeated requests count once, and a page stored several times gives each of
    its records. Requests are sorted like the index, so each task reads the few
    blocks of its own range once.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        captures, archives = CaptureIndex(folder, index), _Files(folder)
        pages = (page for batch in batches for page in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
        places = (place for page in pages for place in captures.find(*page))
        while rows := [parse_record(gzip.decompress(archives.read(*p))) for p in itertools.islice(places, 500)]:
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    schema = pa.schema({
        "page_id": pa.int64(), "payload_bytes": pa.int64(), "payload_digest": pa.string(),
        "record_type": pa.string(), "refers_to": pa.int64(), "payload": pa.binary(),
    })
    page_id = F.coalesce("page_id", F.lit(NO_PAGE)).alias("page_id")
    keys = wanted.select(url_key(F.col("url")).alias("url_key"), page_id).distinct()
    tasks = _tasks(wanted.sparkSession, sum(size for *_, size in index), READ_BYTES)
    ordered = keys.repartitionByRange(tasks, "url_key", "page_id").sortWithinPartitions("url_key", "page_id")
    return ordered.mapInArrow(read, _RECORDS)


def archive(pages: DataFrame, least_bytes: int = 0) -> tuple[str, list[IndexFile]]:
    """Write pages to archives with an index: the folder of both and the index's files.

    Null HTML is an empty payload, a null URL the empty key. Other columns than
    ``page_id``, ``url`` and ``html`` are not stored. Each row gives one record,
    repeated rows too; a lookup finds all records of a page. A page without an
    id is stored under its URL alone.
    """
    spark, folder = pages.sparkSession, run_dir(pages.sparkSession, "archive")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    records = with_revisits(pages.select("page_id", "url", "html"), least_bytes)
    write_archives(records, folder, date).write.parquet(f"{folder}/captures")
    return folder, write_index(spark.read.parquet(f"{folder}/captures"), folder)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to archives and read each back through the index."""
    pages = read_table(spark, data_dir, "pages")
    folder, index = archive(pages)
    return read_captures(pages, folder, index).drop("payload")
