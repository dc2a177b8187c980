"""Web archives packed in ZIP files: write pages as WARC records, read single records back.

A package holds ``archive/data.warc.gz``, every record compressed on its
own, and ``indexes/index.cdxj``, one line per record with its place. Both
are stored without further compression, so a reader that knows the ZIP
directory can fetch any record by one range read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm.storage import saved
from dockflow.session import new_run_dir

PACKAGE_BYTES = 64_000_000
RECORDS_PER_READ = 500
READ_BYTES = 8_000_000
"""Bytes of packages for each task that reads records."""
MEMBER, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"


def warc_record(page: int | None, url: str | None, payload: bytes, refers_to: int | None, captured: str) -> bytes:
    """One compressed record: a response, or a revisit if ``refers_to`` names the page that holds the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    name = f"urn:page:{'' if page is None else page}"
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{name}>",
        "WARC-Date": captured,
        "WARC-Target-URI": quote(url, safe="/:?#[]@!$&'()*+,;=%~") if url else name,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
        payload = b""
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(http) + len(payload))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return gzip.compress(head.encode() + http + payload + b"\r\n\r\n", 1, mtime=0)


def parse_record(data: bytes) -> dict:
    """Fields of one compressed record: ids, type, target, payload with its size and hex SHA-1 digest."""
    head, _, block = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    stated = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    sizes = [int(line[15:]) for line in http.decode().split("\r\n") if line.startswith("Content-Length:")]
    page = lambda name: int(n) if (n := fields.get(name, "").strip("<>").rpartition(":")[2]) else None
    if fields["WARC-Type"] == "response" and hashlib.sha1(payload).hexdigest() != stated:
        raise ValueError(f"{fields['WARC-Record-ID']}: the payload doesn't match its digest")
    return {
        "page_id": page("WARC-Record-ID"), "record_type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To"), "url": fields["WARC-Target-URI"],
        "payload_bytes": sizes[0], "payload_digest": stated, "payload": payload if fields["WARC-Type"] == "response" else None,
    }


def zip_members(file, size: int) -> dict[str, tuple[int, int]]:
    """Where each stored member's data begins in a ZIP file, and its length.

    Reads the central directory only, by way of the ZIP64 records where
    there are any. Compressed members can't be range-read and are left out.
    """

    def read(at: int, length: int) -> bytes:
        file.seek(at)
        return file.read(length)

    tail_at = max(0, size - 65557)
    tail = read(tail_at, size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: it has no end of central directory")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    if end >= 20 and tail[end - 20 : end - 16] == b"PK\x06\x07":
        record = read(struct.unpack_from("<Q", tail, end - 12)[0], 56)
        count, length, start = struct.unpack_from("<QQQ", record, 32)
    directory, at, members = read(start, length), 0, {}
    for _ in range(count):
        method, packed, whole, names, extras, comments, offset = struct.unpack_from("<10xH8xIIHHH8xI", directory, at)
        name = directory[at + 46 : at + 46 + names].decode()
        extra = directory[at + 46 + names : at + 46 + names + extras]
        while len(extra) >= 4:
            kind, room = struct.unpack_from("<HH", extra)
            if kind == 1:
                # Only the values that don't fit their 32 bits are here, in this order.
                wide = iter(struct.unpack_from(f"<{room // 8}Q", extra, 4))
                whole = next(wide) if whole == 0xFFFFFFFF else whole
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                offset = next(wide) if offset == 0xFFFFFFFF else offset
            extra = extra[4 + room :]
        if method == 0:
            names_there, extras_there = struct.unpack("<HH", read(offset + 26, 4))
            members[name] = (offset + 30 + names_there + extras_there, packed)
        at += 46 + names + extras + comments
    return members


def write_packages(pages: DataFrame, folder: str, captured: str) -> DataFrame:
    """Write ``pages`` (page_id, url, payload, refers_to) as packages; returns their paths and sizes.

    A package counts only once it is listed in the result, so what a lost or
    repeated task leaves behind is never read.
    """

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, root = pyarrow.fs.FileSystem.from_uri(folder)
        records = (r for f in frames for r in f.itertuples(index=False))
        row = next(records, None)
        while row is not None:
            path, index, at = f"{root}/{uuid.uuid4().hex}.wacz", io.StringIO(), 0
            with files.open_output_stream(path) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
                with package.open(MEMBER, "w", force_zip64=True) as member:
                    while row is not None and at < PACKAGE_BYTES:
                        page, refers_to = (None if pd.isna(v) else int(v) for v in (row.page_id, row.refers_to))
                        record = warc_record(page, row.url, bytes(row.payload or b""), refers_to, captured)
                        member.write(record)
                        index.write(f"urn:page:{page} {captured} {json.dumps({'offset': at, 'length': len(record)})}\n")
                        at += len(record)
                        row = next(records, None)
                package.writestr(INDEX, index.getvalue())
            yield pd.DataFrame({"path": [path], "size": [files.get_file_info(path).size]})

    pyarrow_files, root = pyarrow.fs.FileSystem.from_uri(folder)
    pyarrow_files.create_dir(root, recursive=True)
    return saved(pages.mapInPandas(write, "path string, size long"), "packages")


def read_packages(packages: DataFrame, folder: str) -> DataFrame:
    """All records of ``packages`` (path, size), fetched by their places in the indexes."""

    def places(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, _ = pyarrow.fs.FileSystem.from_uri(folder)
        for path, size in (r for f in frames for r in f.itertuples(index=False)):
            with files.open_input_file(path) as package:
                members = zip_members(package, size)
                begins, length = members[INDEX]
                package.seek(begins)
                lines = package.read(length).decode().splitlines()
            found = pd.DataFrame([json.loads(line.split(" ", 2)[2]) for line in lines], columns=["offset", "length"])
            found["offset"] += members[MEMBER][0]
            yield found.assign(path=path, block=found.index // RECORDS_PER_READ)

    def records(frame: pd.DataFrame) -> pd.DataFrame:
        files, _ = pyarrow.fs.FileSystem.from_uri(folder)
        with files.open_input_file(frame["path"].iloc[0]) as package:
            found = []
            for offset, length in zip(frame["offset"], frame["length"], strict=True):
                package.seek(offset)
                found.append(parse_record(package.read(length)))
        return pd.DataFrame(found).astype({"page_id": "Int64", "refers_to": "Int64"})

    # The index is small, but what it points to is not: reads are dealt out by the packages' bytes.
    readers = 1 + (packages.agg(F.sum("size")).first()[0] or 0) // READ_BYTES
    index = packages.mapInPandas(places, "offset long, length long, path string, block long").repartition(readers, "path", "block")
    return index.groupBy("path", "block").applyInPandas(
        records, "page_id long, record_type string, refers_to long, url string, payload_bytes long, payload_digest string, payload binary"
    )


def with_revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """Add ``refers_to``: of pages with equal payloads of at least ``least_bytes``, the largest other page_id that holds it."""
    large = pages.where(F.octet_length("payload") >= least_bytes).select("page_id", F.sha1("payload").alias("digest"))
    holders = large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = large.join(holders, "digest").where("page_id < refers_to").select("page_id", "refers_to").distinct()
    return pages.join(revisits, "page_id", "left")


def archive_pages(spark: SparkSession, pages: DataFrame, least_bytes: int = 1000, captured: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Pack ``pages`` (page_id, url, html) into archives in the shared work folder and read every record back.

    A payload is the page's HTML in UTF-8, empty for null. Equal payloads of
    at least ``least_bytes`` are kept once, by the largest page_id; the other
    records are revisits that refer to it and have no payload of their own.
    Repeated rows make one record each. A null url becomes the record's name.
    """
    folder = new_run_dir(spark, "archives")
    folder = folder if ":" in folder else f"file://{folder}"
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = with_revisits(pages.select("page_id", "url", payload.alias("payload")), least_bytes)
    return read_packages(write_packages(rows, folder, captured), folder)
