"""Keeps web pages in WARC files and finds them again by their addresses.

An archive is a folder in any store that pyarrow reaches (local or mounted disks, HDFS, S3, GCS):

* ``warc``: gzipped WARC files, each record a gzip member of its own;
* ``captures``: one line for each record (address key, capture), sorted by key and cut into
  compressed blocks. A key has the host's labels in reverse, so that a site's pages lie together;
* ``directory``: a Parquet table with the first key and the place of each block.

To find an address, the directory is searched for its block, that block alone is read and searched,
and the record's bytes are read from its WARC file. Files of tasks that were run again are left over
but stand in no directory.

A page whose payload another page has already is stored as a revisit, without its payload. The page with
the smallest page_id holds it; rows with that same id hold it again. A null page counts as an empty one. A page
with a null url has no address and the key ''. Rows with a null page_id hold their payload unless a page with
an id does. Further columns are not read.
"""

from __future__ import annotations

import base64
import bisect
import gzip
import hashlib
import json
import re
import uuid
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from intakeflow.llm.selection import stored
from intakeflow.session import checkpoint_root

#: Lines of a block of captures.
BLOCK_LINES = 1000
#: A WARC or capture file is closed once it has so many bytes.
FILE_BYTES = 1 << 30
#: Compressed bytes of records that one task reads back, about.
TASK_BYTES = 1 << 23
#: Bytes of payload that are handed on at once.
BATCH_BYTES = 1 << 23
CAPTURE = "key string, page_id long, file string, offset long, length long"
DIRECTORY = "part long, first_key string, file string, offset long, length long, n long, record_bytes long"
RECORD = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def address_key(url: str | None) -> str:
    """The host's labels in reverse, then port, path and query: http://www.a.org:8080/x?y is org,a,www:8080)/x?y."""
    rest = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*://", "", (url or "").split("#")[0])
    host, slash, path = re.fullmatch(r"([^/?]*)(/?)(.*)", rest, re.S).groups()
    name, colon, port = host.rpartition("@")[2].lower().partition(":")
    key = ",".join(reversed(name.split("."))) + (colon + port if port not in ("", "80", "443") else "")
    return key + ")/" + path if url else ""


def _safe(value: str) -> str:
    """A header value in one line: control characters and spaces at its ends as %XX."""
    return re.sub(r"[\x00-\x1f\x7f]|^ | $", lambda m: f"%{ord(m[0]):02X}", value)


def _record_id(page_id: int | None) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}')}>"


def _member(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, at: str) -> bytes:
    """One WARC record as a gzip member; with ``refers_to``, a revisit of that page."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    head = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": _record_id(page_id), "WARC-Date": at}
    if url is not None:
        head["WARC-Target-URI"] = _safe(url)
    if refers_to is None:
        block += payload
    else:
        head |= {"WARC-Profile": REVISIT, "WARC-Refers-To": _record_id(refers_to), "X-Refers-To-Page": str(refers_to)}
    if page_id is not None:
        head["X-Page"] = str(page_id)
    head |= {"WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return gzip.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def _headers(data: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in data.decode().split("\r\n")[1:])


def parse_record(member: bytes) -> dict:
    """The record of a gzip member, with the columns of RECORD; a revisit has no payload."""
    head, rest = gzip.decompress(member).split(b"\r\n\r\n", 1)
    head = _headers(head)
    http, payload = rest[: int(head["Content-Length"])].split(b"\r\n\r\n", 1)
    revisit = head["WARC-Type"] == "revisit"
    return {
        "page_id": int(head["X-Page"]) if "X-Page" in head else None,
        "url": head.get("WARC-Target-URI"),
        "record_type": head["WARC-Type"],
        "refers_to": int(head["X-Refers-To-Page"]) if revisit else None,
        "payload_digest": head["WARC-Payload-Digest"].partition(":")[2] if revisit else base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "payload_bytes": int(_headers(http)["Content-Length"]) if revisit else len(payload),
        "payload": None if revisit else payload,
    }


def _store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and its path there."""
    if path.startswith(("/", "file:")):
        return fs.LocalFileSystem(), re.sub("^file:/*", "/", path)
    return fs.FileSystem.from_uri(path)


class _Files:
    """Appends byte strings to new files of a folder and says where each went."""

    def __init__(self, folder: str, ending: str):
        self.store, self.folder = _store(folder)
        self.ending, self.out = ending, None

    def add(self, data: bytes) -> tuple[str, int, int]:
        if self.out is None:
            self.store.create_dir(self.folder)
            self.name = f"{uuid.uuid4().hex}{self.ending}"
            self.out = self.store.open_output_stream(f"{self.folder}/{self.name}", compression=None)
        start = self.out.tell()
        self.out.write(data)
        if start + len(data) >= FILE_BYTES:
            self.close()
        return self.name, start, len(data)

    def close(self) -> None:
        if self.out is not None:
            self.out.close()
            self.out = None


def _rows(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    names = [column.split() for column in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kinds[kind]) for k, (_, kind) in enumerate(names)], [name for name, _ in names])


def write_archive(pages: DataFrame, path: str, at: str, revisit_from: int = 0) -> None:
    """Writes pages (page_id, url, html) to a new archive at ``path``, as captured at the time ``at`` (2026-01-31T00:00:00Z).

    Payloads are the pages in UTF-8. Equal ones of at least ``revisit_from`` bytes are stored once.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select(F.col("page_id").cast("long"), "url", html.alias("html"), F.sha2(html, 256).alias("sum"))
    # Only what several pages share is looked up; a stored side lets Spark split a payload with very many pages.
    shared = pages.filter(F.octet_length("html") >= revisit_from).groupBy("sum").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    pages = pages.join(stored(shared.filter("n > 1").select("sum", "first")), "sum", "left")
    pages = pages.select("page_id", "url", "html", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to"))

    def write(batches):
        files = _Files(f"{path}/warc", ".warc.gz")
        for batch in batches:
            found = []
            for page in range(len(batch)):
                page_id, url, text, refers_to = (column[page].as_py() for column in batch.columns)
                found.append((address_key(url), page_id, *files.add(_member(page_id, url, text.encode(), refers_to, at))))
            yield _rows(found, CAPTURE)
        files.close()

    def block(batches):
        files, part, lines = _Files(f"{path}/captures", ".gz"), TaskContext.get().partitionId(), []

        def close():
            place = files.add(gzip.compress("\n".join(json.dumps(line, ensure_ascii=False) for line in lines).encode(), 6, mtime=0))
            return _rows([(part, lines[0][0], *place, len(lines), sum(line[-1] for line in lines))], DIRECTORY)

        for batch in batches:
            for row in batch.to_pylist():
                lines.append(list(row.values()))
                if len(lines) == BLOCK_LINES:
                    yield close()
                    lines = []
        if lines:
            yield close()
        files.close()

    captures = stored(pages.mapInArrow(write, CAPTURE))
    order = ["key", "page_id", "file", "offset"]
    captures.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(block, DIRECTORY).write.parquet(f"{path}/directory")


def _read(store: fs.FileSystem, path: str, offset: int, length: int) -> bytes:
    with store.open_input_file(path) as file:
        return file.read_at(length, offset)


def _block(path: str, place: dict) -> list[list]:
    """The lines of one block of captures."""
    store, folder = _store(f"{path}/captures")
    return [json.loads(line) for line in gzip.decompress(_read(store, f"{folder}/{place['file']}", place["offset"], place["length"])).decode().split("\n")]


def captures(spark: SparkSession, path: str) -> DataFrame:
    """All captures of an archive, read block by block: key, page_id, and the record's file, offset and length."""

    def read(batches):
        for batch in batches:
            for place in batch.to_pylist():
                yield _rows(_block(path, place), CAPTURE)

    directory = spark.read.parquet(f"{path}/directory")
    return directory.repartition(max(1, min(directory.count() // 4, 10_000))).mapInArrow(read, CAPTURE)


def _within(firsts: list[str], key: str) -> range:
    """Which of some sorted stretches, each known by its first key, can hold a key."""
    return range(max(bisect.bisect_left(firsts, key) - 1, 0), bisect.bisect_right(firsts, key))


def find_captures(spark: SparkSession, path: str, addresses: DataFrame) -> DataFrame:
    """The captures of the addresses in column ``url``, found by binary search.

    The directory is searched in the parts in which it was written. Only their first keys, one for each task
    that wrote captures, are known to all tasks.
    """
    directory = spark.read.parquet(f"{path}/directory")
    starts = sorted((r["first"], r["part"]) for r in directory.groupBy("part").agg(F.min("first_key").alias("first")).collect())
    firsts, parts = [first for first, _ in starts], [part for _, part in starts]

    def deal(batches):
        for batch in batches:
            keys = {address_key(url) for url in batch.column(0).to_pylist() if url}
            yield _rows([(parts[k], key) for key in keys for k in _within(firsts, key)], "part long, key string")

    def search(wanted: pa.Table, places: pa.Table) -> pa.Table:
        places, blocks, found = sorted(places.to_pylist(), key=lambda p: (p["first_key"], p["file"], p["offset"])), {}, []
        starts = [p["first_key"] for p in places]
        for key in sorted(wanted.column("key").to_pylist()):
            within = _within(starts, key)
            blocks = {k: blocks.get(k) or _block(path, places[k]) for k in within}
            for lines in blocks.values():
                at = bisect.bisect_left(lines, key, key=lambda line: line[0])
                found += lines[at : bisect.bisect_right(lines, key, key=lambda line: line[0])]
        return pa.Table.from_batches([_rows(found, CAPTURE)])

    wanted = addresses.select("url").mapInArrow(deal, "part long, key string").distinct()
    return wanted.groupBy("part").cogroup(directory.groupBy("part")).applyInArrow(search, CAPTURE)


def read_records(found: DataFrame, path: str, tasks: int) -> DataFrame:
    """The records of some captures of an archive, with the columns of RECORD, read in the order in which they are stored."""

    def read(batches):
        (store, folder), name, file, rows, size = _store(f"{path}/warc"), None, None, [], 0
        for batch in batches:
            for place in batch.to_pylist():
                if place["file"] != name:
                    if file:
                        file.close()
                    name, file = place["file"], store.open_input_file(f"{folder}/{place['file']}")
                record = parse_record(file.read_at(place["length"], place["offset"]))
                rows.append(tuple(record.values()))
                size += len(record["payload"] or b"") + 500
                if size > BATCH_BYTES:
                    yield _rows(rows, RECORD)
                    rows, size = [], 0
        if file:
            file.close()
        yield _rows(rows, RECORD)

    return found.repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset").mapInArrow(read, RECORD)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """All records of an archive, with the columns of RECORD."""
    size = spark.read.parquet(f"{path}/directory").agg(F.sum("record_bytes")).first()[0] or 0
    return read_records(captures(spark, path), path, 1 + size // TASK_BYTES)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archives all pages, each different one once, and describes the records as read back from the archive."""
    path = f"{checkpoint_root(spark)}/archive-{uuid.uuid4().hex}"
    write_archive(spark.read.parquet(f"{root}/pages.parquet"), path, datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"))
    return read_archive(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
