"""Web archives in ZIP packages: WARC records in a stored member, found by an index and read by range.

A package holds `archive/data.warc.gz`, one gzip member for each record, and `indexes/index.cdxj`, a line of
JSON for each record with its offset and length. Both are stored without ZIP compression, so a record lies
in the file as it is: the reader parses the central directory (ZIP64 too), reads the index, and fetches
records by byte range without unpacking anything.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import struct
import sys
import uuid
import zipfile
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
import pyarrow.fs as pafs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cordillera.llm.shared import written
from cordillera.session import scratch_path
from cordillera.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
PACKAGE_BYTES = 256 << 20
RANGE_BYTES = 4 << 20
LEAST_REVISIT = 100
ZIP_END, ZIP64_LOCATOR, ZIP64_END, ZIP_ENTRY = b"PK\x05\x06", b"PK\x06\x07", b"PK\x06\x06", b"PK\x01\x02"
FULL32 = 0xFFFFFFFF


class Member(NamedTuple):
    name: str
    stored: bool
    offset: int  # of its data in the file
    size: int


def _open(path: str) -> tuple[pafs.FileSystem, str]:
    """File system and path within it, for local, HDFS and object-store folders."""
    return pafs.FileSystem.from_uri(path.replace("s3a://", "s3://")) if "://" in path or path.startswith("file:") else (
        pafs.LocalFileSystem(), path)


def read_range(file, start: int, size: int) -> bytes:
    file.seek(start)
    return file.read(size)


def members(file, size: int) -> dict[str, Member]:
    """The members of a ZIP file of `size` bytes, from its central directory."""
    tail_at = max(0, size - 65_557)
    tail = read_range(file, tail_at, size - tail_at)
    end = tail.rfind(ZIP_END)
    if end < 0:
        raise ValueError("not a ZIP file: it has no end record")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    if FULL32 in (length, start) or count == 0xFFFF:
        at = end - 20
        if at >= 0 and tail[at:at + 4] == ZIP64_LOCATOR:
            wide = read_range(file, struct.unpack_from("<Q", tail, at + 8)[0], 56)
            if wide[:4] != ZIP64_END:
                raise ValueError("broken ZIP64 end record")
            count, length, start = struct.unpack_from("<QQQ", wide, 32)
    found, at, directory = {}, 0, read_range(file, start, length)
    while directory[at:at + 4] == ZIP_ENTRY:
        flags, method = struct.unpack_from("<HH", directory, at + 8)
        packed, full, n_name, n_extra, n_note = struct.unpack_from("<IIHHH", directory, at + 20)
        header = struct.unpack_from("<I", directory, at + 42)[0]
        name = directory[at + 46:at + 46 + n_name].decode("utf-8" if flags & 0x800 else "cp437")
        extra, e = directory[at + 46 + n_name:at + 46 + n_name + n_extra], 0
        while e + 4 <= len(extra):
            kind, n = struct.unpack_from("<HH", extra, e)
            if kind == 1:  # ZIP64 sizes: only those that don't fit 32 bits, in this order
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, e + 4))
                full = next(wide) if full == FULL32 else full
                packed = next(wide) if packed == FULL32 else packed
                header = next(wide) if header == FULL32 else header
            e += 4 + n
        own_name, own_extra = struct.unpack("<HH", read_range(file, header + 26, 4))
        found[name] = Member(name, method == 0, header + 30 + own_name + own_extra, packed)
        at += 46 + n_name + n_extra + n_note
    return found


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """A response with its payload, or a revisit with the response's headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    target = "" if url is None else url.replace("\r", "%0D").replace("\n", "%0A")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Target-URI: {target}",
            f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple:
    """(page_id, url, payload, payload_bytes, digest, type, refers_to); a revisit's payload is None."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = int(http.rpartition(b"Content-Length: ")[2])
    number = [int(v) if (v := fields.get(k, "").removeprefix("<urn:page:").removesuffix(">")) else None
              for k in ("WARC-Record-ID", "WARC-Refers-To")]
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    if fields["WARC-Type"] == "revisit":
        return number[0], fields["WARC-Target-URI"], None, length, digest, "revisit", number[1]
    if len(payload) != length or hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"record {number[0]}: its payload does not match its headers")
    return number[0], fields["WARC-Target-URI"], payload, length, digest, "response", None


def _package_writer(folder: str):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, inner = _open(folder)
        rows = (row for batch in batches for row in zip(*[batch[c] for c in ("page_id", "url", "html", "digest", "refers_to")]))
        row = next(rows, None)
        while row is not None:
            name, index, at = f"pages-{uuid.uuid4().hex}.wacz", [], 0
            with fs.open_output_stream(f"{inner}/{name}") as sink, zipfile.ZipFile(sink, "w", zipfile.ZIP_STORED) as package:
                with package.open(DATA, "w", force_zip64=True) as data:
                    while row is not None and at < PACKAGE_BYTES:
                        page, url, html, digest, refers_to = row
                        page, refers_to = [None if pd.isna(x) else int(x) for x in (page, refers_to)]
                        packed = gzip.compress(record(page, url, html.encode("utf-8"), digest, refers_to), 6, mtime=0)
                        data.write(packed)
                        index.append(json.dumps({"page": page, "offset": at, "length": len(packed)}))
                        at += len(packed)
                        row = next(rows, None)
                package.writestr(INDEX, "\n".join(index))
            yield pd.DataFrame({"package": [f"{folder}/{name}"], "records": [len(index)]})
    return write


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a WARC record for each row of `pages` (page_id, url, html) into packages under `folder`.

    Of rows with equal payloads of at least 100 bytes, those with the smallest page_id are responses and the
    others revisit them; smaller payloads are always responses. NULL html is an empty payload; rows without a
    page_id get records without an id. Returns the written manifest (package, records): packages of failed
    attempts are not in it.
    """
    fs, inner = _open(folder)
    fs.create_dir(inner, recursive=True)
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha2(F.col("html").cast("binary"), 256))
    long = rows.filter(F.octet_length("html") >= LEAST_REVISIT).select("page_id", "digest")
    first = long.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    again = written(long.join(first, "digest").filter("NOT page_id <=> first").select(
        F.col("page_id").alias("_page"), F.col("digest").alias("_digest"), F.col("first").alias("refers_to")).distinct(), "revisits")
    marked = rows.join(again, F.col("page_id").eqNullSafe(F.col("_page")) & (F.col("digest") == F.col("_digest")), "left")
    return written(marked.select("page_id", "url", "html", "digest", "refers_to").mapInPandas(
        _package_writer(folder), "package string, records bigint"), "packages")


def _ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Stretches of neighbouring records of about RANGE_BYTES, with the length of each record."""
    for packages in batches:
        for path in packages["package"]:
            fs, inner = _open(path)
            with fs.open_input_file(inner) as file:
                found = members(file, file.size())
                for name in (DATA, INDEX):
                    if name not in found or not found[name].stored:
                        raise ValueError(f"{path}: {name} is missing or compressed")
                data, out = found[DATA].offset, []
                start, lengths = None, []
                for line in read_range(file, found[INDEX].offset, found[INDEX].size).splitlines():
                    entry = json.loads(line)
                    start = data + entry["offset"] if start is None else start
                    lengths.append(entry["length"])
                    if sum(lengths[-1:]) + data + entry["offset"] - start >= RANGE_BYTES:
                        out.append((path, start, lengths))
                        start, lengths = None, []
                out += [(path, start, lengths)] if lengths else []
                yield pd.DataFrame(out, columns=["package", "start", "lengths"])


def _records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for ranges in batches:
        for path, start, lengths in zip(ranges["package"], ranges["start"], ranges["lengths"]):
            fs, inner = _open(path)
            with fs.open_input_file(inner) as file:
                data, at, rows = read_range(file, int(start), int(sum(lengths))), 0, []
            for n in lengths:
                rows.append(parse_record(gzip.decompress(data[at:at + n])))
                at += n
            out = pd.DataFrame(rows, columns=["page_id", "url", "payload", "payload_bytes", "payload_digest", "record_type", "refers_to"])
            yield out.astype({"page_id": "Int64", "refers_to": "Int64"})


def read_archives(packages: DataFrame) -> DataFrame:
    """Every record of the packages named in column `package`: page_id, url, payload (NULL for a revisit),
    payload_bytes and payload_digest (both of the full payload), record_type and refers_to."""
    ranges = packages.select("package").mapInPandas(_ranges, "package string, start bigint, lengths array<bigint>")
    return ranges.repartition("package", "start").mapInPandas(
        _records, "page_id bigint, url string, payload binary, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint")


def archived_pages_at(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the whole `pages` table and read the archives back; the payloads themselves are left out."""
    return read_archives(write_archives(read_table(spark, folder, "pages"), scratch_path(spark, "archives"))).drop("payload", "url")
