"""Web archives (WARC) of pages, with a two-level capture index.

Tasks write compressed WARC files to the shared folder, one gzip member per
record, so a record can be read alone by its offset.  A page whose payload
equals another's becomes a revisit record without the payload.

The index maps an address to its record.  Keys put the host in reverse, so
that a site's pages sort together.  Sorted by key, index lines are packed into
compressed blocks; each index file ends with a directory that has the first
key of every block.  A lookup picks the file, then the block, then the line by
binary search, and reads three byte ranges: directory, block and record.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from bisect import bisect_right
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import lru_cache
from io import BytesIO
from urllib.parse import urlsplit

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlytics.llm.sizes import broadcast_if_small
from postlytics.session import new_run_folder
from postlytics.sources.sinks import write_table

REVISIT_BYTES = 1000
BLOCK_LINES = 3000
COMPRESSION = 6
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def _read(path: str, offset: int, length: int) -> bytes:
    system, name = _open(path)
    with system.open_input_file(name) as file:
        return file.read_at(length, offset)


class _Writer:
    """A new file of gzip members; knows where each one starts."""

    def __init__(self, folder: str, suffix: str):
        self.path = f"{folder}/{uuid.uuid4().hex}{suffix}"
        system, name = _open(self.path)
        system.create_dir(name.rpartition("/")[0], recursive=True)
        self.file, self.offset = system.open_output_stream(name, compression=None), 0

    def add(self, data: bytes) -> tuple[int, int]:
        member = gzip.compress(data, COMPRESSION, mtime=0)
        self.file.write(member)
        start, self.offset = self.offset, self.offset + len(member)
        return start, len(member)


def address_key(url: str | None, page_id: int) -> str:
    """``com,example,www)/path?query`` and the page id: unique, and sorted by site."""
    url = re.sub(r"\s", "", url or "")
    try:
        parts = urlsplit(url)
        host, port = parts.hostname or "", parts.port
    except ValueError:
        return f"){url} {page_id:020d}"
    rest = (parts.path or "/") + (f"?{parts.query}" if parts.query else "")
    return f"{','.join(reversed(host.split('.')))}{f':{port}' if port else ''}){rest} {page_id:020d}"


def _record(kind: str, page_id: int, url: str, payload: bytes, date: str, original: tuple[int, str] | None) -> bytes:
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = head if original else head + payload
    fields = {
        "WARC-Type": kind, "WARC-Record-ID": f"<urn:page:{page_id}>", "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"\s", "", url or "") or f"urn:page:{page_id}",
        "WARC-Payload-Digest": "sha1:" + hashlib.sha1(payload).hexdigest(),
        "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block)),
    }
    if original:
        fields |= {
            "WARC-Refers-To": f"<urn:page:{original[0]}>", "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To-Target-URI": re.sub(r"\s", "", original[1] or "") or f"urn:page:{original[0]}",
        }
    lines = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def read_records(file) -> Iterator[tuple[dict[str, str], bytes]]:
    """``(headers, payload)`` of each record in an open, decompressed archive."""
    while line := file.readline():
        if not line.strip():
            continue
        fields = {}
        while (line := file.readline()).strip():
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        yield fields, file.read(int(fields["content-length"])).partition(b"\r\n\r\n")[2]


def _page(value: str) -> int:
    return int(value.strip("<>").rpartition(":")[2])


def _address(value: str) -> str:
    return "" if value.startswith("urn:page:") else value


def write_archives(pages: DataFrame, folder: str, revisit_bytes: int = REVISIT_BYTES, date: str | None = None) -> DataFrame:
    """Write a record per page; returns ``(key, page_id, file, offset, length)`` per record.

    Of pages with equal payloads of at least ``revisit_bytes``, the one with
    the largest id keeps the payload and the others revisit it.  Only files
    named in the result count: a task that runs twice leaves a spare file
    that nothing refers to.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce(pages["html"], F.lit(""))
    rows = pages.select(pages["page_id"].cast("long").alias("page_id"), pages["url"].cast("string").alias("url"), html.alias("html"), F.sha1(html.cast("binary")).alias("digest"))
    large = rows.where(F.octet_length("html") >= revisit_bytes)
    twins = large.groupBy("digest").agg(F.max(F.struct("page_id", "url")).alias("original"), F.count("*").alias("n")).where("n > 1")
    twins = write_table(twins.select("digest", "original.page_id", "original.url").toDF("digest", "original_id", "original_url"), f"{folder}/twins")
    marked = rows.join(broadcast_if_small(twins), "digest", "left").drop("digest")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out = None
        for batch in batches:
            out = out or _Writer(f"{folder}/archives", ".warc.gz")
            found = []
            for row in batch.itertuples(index=False):
                original = None if pd.isna(row.original_id) or row.original_id == row.page_id else (int(row.original_id), row.original_url)
                data = _record("revisit" if original else "response", row.page_id, row.url, row.html.encode(), date, original)
                found.append((address_key(row.url, row.page_id), row.page_id, out.path, *out.add(data)))
            yield pd.DataFrame(found, columns=["key", "page_id", "file", "offset", "length"])
        if out:
            out.file.close()

    return write_table(marked.mapInPandas(write, "key string, page_id long, file string, offset long, length long"), f"{folder}/captures")


def write_index(captures: DataFrame, folder: str) -> list[tuple[str, str, int, int]]:
    """Write the index; returns ``(first key, file, directory offset, length)`` per file.

    The list has one entry per index file, sorted by key: a few thousand at most.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out, lines, directory = _Writer(f"{folder}/index", ".cdx.gz"), [], []

        def pack() -> None:
            directory.append("\t".join(map(str, (lines[0].partition("\t")[0], *out.add("\n".join(lines).encode())))))
            lines.clear()

        for batch in batches:
            for row in batch.itertuples(index=False):
                lines.append(f"{row.key}\t{row.file}\t{row.offset}\t{row.length}")
                if len(lines) == BLOCK_LINES:
                    pack()
        if lines:
            pack()
        if directory:
            yield pd.DataFrame([(directory[0].partition("\t")[0], out.path, *out.add("\n".join(directory).encode()))], columns=["key", "file", "offset", "length"])
        out.file.close()

    ordered = captures.select("key", "file", "offset", "length").repartitionByRange("key").sortWithinPartitions("key")
    parts = write_table(ordered.mapInPandas(write, "key string, file string, offset long, length long"), f"{folder}/index-files")
    return sorted(tuple(r) for r in parts.collect())


@lru_cache(maxsize=64)
def _lines(file: str, offset: int, length: int) -> tuple[list[str], list[list[str]]]:
    rows = [x.split("\t") for x in gzip.decompress(_read(file, offset, length)).decode().split("\n")]
    return [r[0] for r in rows], rows


def find_record(index: list[tuple[str, str, int, int]], url: str | None, page_id: int) -> tuple[dict[str, str], bytes] | None:
    """The record of one page, by binary search and range reads; None if absent."""
    key = address_key(url, page_id)
    at = bisect_right(index, key, key=lambda x: x[0]) - 1
    if at < 0:
        return None
    _, *place = index[at]
    for _ in range(2):  # directory, then block
        keys, rows = _lines(*place)
        at = bisect_right(keys, key) - 1
        if at < 0:
            return None
        file = place[0] if len(rows[at]) == 3 else rows[at][1]
        place = [file, *map(int, rows[at][-2:])]
    if keys[at] != key:
        return None
    return next(read_records(BytesIO(gzip.decompress(_read(*place)))))


def read_archives(captures: DataFrame, index: list[tuple[str, str, int, int]]) -> DataFrame:
    """``(page_id, payload_bytes, payload_digest, record_type, refers_to)`` per record.

    Archives are read from start to end; a revisit's payload is that of the
    record it refers to, found through the index.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        @lru_cache(maxsize=256)
        def measured(url: str, page_id: int) -> tuple[int, str]:
            payload = find_record(index, url, page_id)[1]
            return len(payload), hashlib.sha1(payload).hexdigest()

        for batch in batches:
            for path in batch["file"]:
                system, name = _open(path)
                found = []
                with system.open_input_stream(name, compression=None) as raw, gzip.GzipFile(fileobj=raw) as file:
                    for fields, payload in read_records(file):
                        kind, refers = fields["warc-type"], None
                        size = (len(payload), hashlib.sha1(payload).hexdigest())
                        if kind == "revisit":
                            refers = _page(fields["warc-refers-to"])
                            size = measured(_address(fields["warc-refers-to-target-uri"]), refers)
                        found.append((_page(fields["warc-record-id"]), *size, kind, refers))
                out = pd.DataFrame(found, columns=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])
                yield out.astype({"refers_to": "Int64"})

    files = captures.select("file").distinct()
    files = files.repartition(max(1, files.count()))  # a file or so for each task
    return files.mapInPandas(read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archive_pages(pages: DataFrame, revisit_bytes: int = REVISIT_BYTES) -> DataFrame:
    """Archive ``pages(page_id, url, html)``, index the archives and read them back.

    A null page is an empty payload, a null address an empty one.  Repeated
    rows are repeated records.  No pages give no rows.
    """
    folder = new_run_folder(pages.sparkSession, "warc")
    captures = write_archives(pages, folder, revisit_bytes)
    return read_archives(captures, write_index(captures, folder))
