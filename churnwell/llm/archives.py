"""Web archives (WARC) with a two-level capture index.

Records lie in ``*.warc.gz`` files, one gzip member each, so any record can be read
by its byte range.  The index lists captures by reversed-host URL key in compressed
blocks; each index file ends with a sparse directory of its blocks, and a small table
names the first key of every index file.  A search halves its way through that table
and one directory, reads one block, and then the record's range.
"""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwell.llm.tables import read, written
from churnwell.session import work_dir

BLOCK_ROWS = 3_000
LEVEL = 4
CAPTURE = "url_key string, page_id long, file string, offset long, length long"


def url_key(url: str) -> Column:
    """Sort key of a URL: its host's labels from the last to the first, then the rest; empty for a null."""
    text = F.coalesce(F.col(url), F.lit(""))
    host = F.lower(F.regexp_extract(text, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#]*)", 1))
    rest = F.regexp_replace(text, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*", "")
    return F.concat(F.array_join(F.reverse(F.split(host, "[.]")), ","), F.lit(")"), rest)


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """File system and plain path of a folder given as a path or URI."""
    return fs.FileSystem.from_uri(path.replace("file:/", "file:///", 1) if path.startswith("file:/")
                                  and not path.startswith("file://") else path)


def record(page_id: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One gzip member with a response record, or a revisit record without the payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{page_id}>", "WARC-Target-URI: " + "".join((url or "").split()),
            f"WARC-Payload-Digest: sha1:{digest}", f"X-Payload-Length: {len(payload)}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
        payload = b""
    head += [f"Content-Length: {len(payload)}", "", ""]
    packer = zlib.compressobj(LEVEL, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + payload + b"\r\n\r\n") + packer.flush()


def parse(member: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and payload of a record; a damaged payload is an error."""
    head, _, rest = zlib.decompress(member, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    payload = rest[:int(fields["Content-Length"])]
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"payload of {fields['WARC-Record-ID']} doesn't match its digest")
    return fields, payload


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Write a record for every row (page_id, url, html) under ``path`` and return its place (CAPTURE).

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with the smallest id
    is stored in full and the others refer to it.  A null html is an empty payload.  Rows with
    a null id are left out; ids must be unique.
    """
    rows = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html")).where(
        "page_id is not null")
    sums = rows.where(F.octet_length("html") >= min_revisit_bytes).select("page_id", F.sha1("html").alias("sum"))
    firsts = sums.groupBy("sum").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = sums.join(firsts, "sum").where("page_id <> refers_to").select("page_id", "refers_to")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = open_store(path)
        store.create_dir(folder, recursive=True)
        name, at, out = f"{uuid.uuid4().hex}.warc.gz", 0, None  # a repeated task writes a file of its own
        for batch in batches:
            out, places = out or store.open_output_stream(f"{folder}/{name}", compression=None), []
            for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns[1:])):
                data = record(page_id, url, html.encode(), refers_to)
                out.write(data)
                places.append((at, len(data)))
                at += len(data)
            offsets, lengths = zip(*places) if places else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([name] * len(batch), pa.string()),
                 pa.array(offsets, pa.int64()), pa.array(lengths, pa.int64())],
                ["url_key", "page_id", "file", "offset", "length"])
        if out:
            out.close()

    full = rows.join(revisits, "page_id", "left").select(url_key("url").alias("url_key"), "page_id", "url", "html",
                                                         "refers_to")
    return written(full.mapInArrow(write, CAPTURE), "captures")


def build_index(captures: DataFrame, path: str, block_rows: int = BLOCK_ROWS) -> list[tuple]:
    """Write the capture index under ``path``; returns (first key, first page, file, directory's offset and
    length) of each index file, in order of keys."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = open_store(path)
        store.create_dir(folder, recursive=True)
        name, at, directory, held, out = f"{uuid.uuid4().hex}.cdx", 0, [], [], None

        def flush(rows: list) -> None:
            nonlocal at
            data = zlib.compress(json.dumps(rows).encode())
            out.write(data)
            directory.append((*rows[0][:2], at, len(data)))
            at += len(data)

        for batch in batches:
            out = out or store.open_output_stream(f"{folder}/{name}", compression=None)
            held += zip(*(c.to_pylist() for c in batch.columns))
            while len(held) >= block_rows:
                flush(held[:block_rows])
                del held[:block_rows]
        if held:
            flush(held)
        if directory:
            data = zlib.compress(json.dumps(directory).encode())
            out.write(data)
            yield pa.RecordBatch.from_pylist([{"url_key": directory[0][0], "page_id": directory[0][1], "file": name,
                                               "offset": at, "length": len(data)}])
        if out:
            out.close()

    ordered = captures.repartitionByRange("url_key", "page_id").sortWithinPartitions("url_key", "page_id")
    return sorted(map(tuple, ordered.mapInArrow(write, CAPTURE).collect()))  # one row for each index file


def look_up(wanted: DataFrame, path: str, files: list[tuple]) -> DataFrame:
    """Captures (CAPTURE) of the wanted (url_key, page_id); a null page_id asks for all captures of the URL."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = open_store(path)
        last = {}  # the last range read, of directories and of blocks; sorted requests use it again

        def load(kind: str, name: str, offset: int, length: int) -> list:
            if last.get(kind, [None])[0] != (name, offset):
                with store.open_input_file(f"{folder}/{name}") as file:
                    data = file.read_at(length, offset)
                last[kind] = ((name, offset), [tuple(row) for row in json.loads(zlib.decompress(data))])
            return last[kind][1]

        def reaching(parts: list, key: str, first: int, end: int) -> list:
            """Of sorted parts known by their first rows, those that may hold the key's pages first to end - 1."""
            return parts[max(0, bisect_left(parts, (key, first + 1)) - 1):bisect_left(parts, (key, end))]

        def captures(key: str, first: int, end: int) -> Iterator[tuple]:
            for _, _, name, *place in reaching(files, key, first, end):
                for _, _, *block in reaching(load("directory", name, *place), key, first, end):
                    rows = load("block", name, *block)
                    yield from rows[bisect_left(rows, (key, first)):bisect_left(rows, (key, end))]

        for batch in batches:
            found = []
            for key, page_id in zip(*(c.to_pylist() for c in batch.columns)):
                found += captures(key, *((-(1 << 63), 1 << 63) if page_id is None else (page_id, page_id + 1)))
            columns = zip(*found) if found else [()] * 5
            types = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             ["url_key", "page_id", "file", "offset", "length"])

    return wanted.select("url_key", "page_id").repartitionByRange("url_key", "page_id").sortWithinPartitions(
        "url_key", "page_id").mapInArrow(search, CAPTURE)


def read_records(captures: DataFrame, path: str) -> DataFrame:
    """The records at the given places: page_id, url, payload, payload_bytes, payload_digest, record_type, refers_to."""
    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = open_store(path)
        name, file = None, None
        for batch in batches:
            out = []
            for page_id, this, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
                if this != name:
                    name, file = this, store.open_input_file(f"{folder}/{this}")
                fields, payload = parse(file.read_at(length, offset))
                origin = fields.get("WARC-Refers-To")
                out.append((page_id, fields.get("WARC-Target-URI"), payload, int(fields["X-Payload-Length"]),
                            fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"],
                            origin and int(origin.strip("<>").rpartition(":")[2])))
            types = [pa.int64(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.string(), pa.int64()]
            names = ["page_id", "url", "payload", "payload_bytes", "payload_digest", "record_type", "refers_to"]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out) if out else [()] * len(types), types)], names)

    return captures.select("page_id", "file", "offset", "length").repartition("file").sortWithinPartitions(
        "file", "offset").mapInArrow(fetch, "page_id long, url string, payload binary, payload_bytes long, "
                                            "payload_digest string, record_type string, refers_to long")


def archive_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, index the archives, find every capture through the index and read it back."""
    pages, path = read(spark, data_dir, "pages"), work_dir(spark, "archives")
    files = build_index(write_archives(pages, path), path)
    wanted = pages.select(url_key("url").alias("url_key"), F.col("page_id").cast("long")).where("page_id is not null")
    return read_records(look_up(wanted, path, files), path).drop("url", "payload")
