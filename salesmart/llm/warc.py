"""WARC records in ZIP packages, written and read in place.

A package holds stored (uncompressed) members: ``archive/data.warc.gz`` with one gzip
member per record, and ``indexes/index.cdxj`` with a line for each record.  The reader
parses the central directory, ZIP64 included, finds where members start, and fetches
single records by byte range.  Nothing is extracted, and any file system that pyarrow
opens by its URI will do.
"""

from __future__ import annotations

import base64
import gzip
import json
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.skew import join_per_key
from salesmart.session import ensure_checkpoint_dir

MIN_REVISIT_BYTES = 1000
RECORDS_PER_READ = 500
READ_BYTES_PER_TASK = 128 << 20
DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_STORED = 0
_FULL_16, _FULL_32 = 0xFFFF, 0xFFFFFFFF


@dataclass
class Member:
    """A member of a ZIP file: ``size`` bytes from ``start`` on."""

    name: str
    start: int
    size: int
    method: int


def read_range(source, start: int, size: int) -> bytes:
    source.seek(start)
    data = source.read(size)
    if len(data) != size:
        raise ValueError(f"the file ends before byte {start + size}")
    return data


def members(source, size: int) -> list[Member]:
    """Members of the ZIP file ``source`` of ``size`` bytes, from its central directory."""
    tail_start = max(0, size - 22 - _FULL_16)
    tail = read_range(source, tail_start, size - tail_start)
    at = tail.rfind(b"PK\x05\x06")
    if at < 0:
        raise ValueError("no central directory: not a ZIP file")
    count, length, offset = struct.unpack_from("<HII", tail, at + 10)
    if _FULL_16 == count or _FULL_32 in (length, offset):
        signature, _, end64 = struct.unpack("<4sIQ", read_range(source, tail_start + at - 20, 16))
        if signature != b"PK\x06\x07":
            raise ValueError("the ZIP64 locator is missing")
        count, length, offset = struct.unpack_from("<QQQ", read_range(source, end64, 56), 32)
    directory, at, found = read_range(source, offset, length), 0, []
    for _ in range(count):
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, full, name_length, extra_length, comment_length = struct.unpack_from("<IIHHH", directory, at + 20)
        start, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + name_length].decode("utf-8", "replace")
        extra = directory[at + 46 + name_length:at + 46 + name_length + extra_length]
        packed, start = _zip64(extra, full, packed, start)
        local = read_range(source, start + 26, 4)
        found.append(Member(name, start + 30 + sum(struct.unpack("<HH", local)), packed, method))
        at += 46 + name_length + extra_length + comment_length
    return found


def _zip64(extra: bytes, full: int, packed: int, start: int) -> tuple[int, int]:
    """Size and offset, taken from the ZIP64 field where the plain fields are full."""
    at = 0
    while at + 4 <= len(extra):
        kind, length = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            values = iter(struct.unpack_from(f"<{length // 8}Q", extra, at + 4))
            if full == _FULL_32:
                next(values)
            packed = next(values) if packed == _FULL_32 else packed
            start = next(values) if start == _FULL_32 else start
        at += 4 + length
    return packed, start


def write_record(row, date: str) -> bytes:
    """One record as a gzip member.  The HTTP header keeps the payload's length in revisits too."""
    revisit = row.record_type == "revisit"
    payload = b"" if revisit else row.payload
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row.payload_bytes}\r\n\r\n".encode()
    fields = {
        "WARC-Type": row.record_type, "WARC-Record-ID": f"<urn:page:{row.page_id}>", "WARC-Date": date,
        "WARC-Target-URI": quote(row.url, safe="!#$%&'()*+,/:;=?@[]~") if row.url else None,
        "WARC-Payload-Digest": f"sha1:{row.payload_digest}", "WARC-Profile": _REVISIT if revisit else None,
        "WARC-Refers-To": f"<urn:page:{row.refers_to}>" if revisit else None,
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(http) + len(payload),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    return gzip.compress(b"".join([head.encode(), http, payload, b"\r\n\r\n"]), 1, mtime=0)


def parse_record(data: bytes) -> tuple[dict[str, str], bytes, bytes]:
    """Named fields, HTTP header and payload of a record, plain or gzipped."""
    data = zlib.decompress(data, 31) if data[:2] == b"\x1f\x8b" else data
    head, _, rest = data.partition(b"\r\n\r\n")
    lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
    block = rest[:int(fields["content-length"])]
    if "application/http" not in fields.get("content-type", ""):
        return fields, b"", block
    http, _, payload = block.partition(b"\r\n\r\n")
    return fields, http, payload


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write every page as a record and return the packages' paths, one per task.

    ``pages`` has ``page_id``, ``url`` and ``html``; null html is an empty payload.  Of
    records with equal payloads of at least 1,000 bytes, the one with the largest
    ``page_id`` is the response and the others revisit it; pages without an id are
    always responses.  Repeated rows give repeated records.  A task writes under a name of its own, so a repeated task does no
    harm, and only the packages of tasks that succeeded are returned.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumns({
        "payload_digest": F.sha1("payload"), "payload_bytes": F.octet_length("payload").cast("long")})
    keyed = pages.select("page_id", F.sha2(payload, 256).alias("content"), F.octet_length(payload).alias("size")).where(f"size >= {MIN_REVISIT_BYTES} and page_id is not null")
    groups = keyed.groupBy("content").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    revisits = join_per_key(keyed, groups, ["content"], "page_id").where("page_id < refers_to").select(F.col("page_id").alias("_id"), F.col("content").alias("_content"), "refers_to").distinct()
    same = (F.col("page_id") == F.col("_id")) & (F.sha2("payload", 256) == F.col("_content"))  # an id may occur with other content too
    typed = rows.join(revisits, same, "left").drop("_id", "_content").withColumn(
        "record_type", F.when(F.col("refers_to").isNull(), "response").otherwise("revisit"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, base = fs.FileSystem.from_uri(folder)
        system.create_dir(base, recursive=True)
        name, lines, offset = f"{uuid.uuid4().hex}.wacz", [], 0
        with system.open_output_stream(f"{base}/{name}") as target, zipfile.ZipFile(target, "w", zipfile.ZIP_STORED) as package:
            with package.open(DATA, "w", force_zip64=True) as data:
                for batch in batches:
                    batch["refers_to"] = batch["refers_to"].astype("Int64")
                    batch["page_id"] = batch["page_id"].astype("Int64")
                    for row in batch.itertuples(index=False):
                        record = write_record(row, date)
                        data.write(record)
                        place = {"url": row.url, "digest": row.payload_digest, "offset": offset, "length": len(record), "filename": DATA}
                        lines.append(f"{row.url or '-'} {re.sub('[^0-9]', '', date)} {json.dumps(place)}".replace("\n", " ") + "\n")
                        offset += len(record)
            package.writestr(INDEX, "".join(lines))
        if lines:
            yield pd.DataFrame({"path": [f"{folder.rstrip('/')}/{name}"]})

    return typed.mapInPandas(write, "path string").checkpoint()


def record_places(source, path: str) -> list[tuple[int, int]]:
    """Start and length of every record that the indexes of a package list.

    Gzipped indexes count only where there is no plain one, as they repeat it.  An index
    names archives with or without their folder.
    """
    found = {m.name: m for m in members(source, source.size())}
    indexes = [m for m in found.values() if re.search(r"^indexes/.*\.cdxj?$", m.name)]
    indexes = indexes or [m for m in found.values() if re.search(r"^indexes/.*\.cdxj?\.gz$", m.name)]
    if not indexes:
        raise ValueError(f"{path}: no index")
    places = []
    for index in indexes:
        if index.method != _STORED:
            raise ValueError(f"{path}: {index.name} is compressed")
        data = read_range(source, index.start, index.size)
        for line in (gzip.decompress(data) if index.name.endswith(".gz") else data).decode().splitlines():
            if "{" not in line:
                continue
            entry = json.loads(line[line.index("{"):])
            archive = found.get(entry["filename"]) or found.get(f"archive/{entry['filename']}")
            if archive is None or archive.method != _STORED:
                raise ValueError(f"{path}: {entry['filename']} is {'missing' if archive is None else 'compressed'}")
            places.append((archive.start + int(entry["offset"]), int(entry["length"])))
    return places


def read_archives(packages: DataFrame) -> DataFrame:
    """All indexed records of the packages in the column ``path``.

    Returns ``record_id``, ``record_type``, ``url``, ``refers_to``, ``payload_digest``
    (SHA-1 in hex), ``payload_bytes`` and ``payload``.  For revisits, digest and length
    are those of the payload they stand for, as the record states them; for others they
    are taken from the payload itself, which must match the stated digest.  A package
    without an index is an error.
    """
    def locate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                system, name = fs.FileSystem.from_uri(path)
                with system.open_input_file(name) as source:
                    places = record_places(source, path)
                for k in range(0, len(places), RECORDS_PER_READ):
                    starts, lengths = zip(*places[k:k + RECORDS_PER_READ], strict=True)
                    yield pd.DataFrame({"path": [path], "starts": [list(starts)], "lengths": [list(lengths)]})

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for work in batch.itertuples(index=False):
                system, name = fs.FileSystem.from_uri(work.path)
                with system.open_input_file(name) as source:
                    yield pd.DataFrame([_row(*parse_record(read_range(source, int(s), int(n)))) for s, n in zip(work.starts, work.lengths, strict=True)])

    spark = packages.sparkSession
    ensure_checkpoint_dir(spark)
    ranges = packages.mapInPandas(locate, "path string, starts array<long>, lengths array<long>").checkpoint()
    # A stated number of tasks: the lists of places are tiny, and Spark would merge them into one.
    to_read = ranges.agg(F.sum(F.expr("aggregate(lengths, 0L, (total, size) -> total + size)"))).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, -(-to_read // READ_BYTES_PER_TASK))
    records = ranges.repartition(tasks, F.col("path"), F.col("starts")[0]).mapInPandas(
        fetch, "record_id string, record_type string, url string, refers_to string, stated string, stated_bytes long, payload binary")
    revisit, digest = F.col("record_type") == "revisit", F.sha1("payload")
    checked = F.when(revisit | F.col("stated").isNull(), F.coalesce("stated", digest)).when(digest == F.col("stated"), digest).otherwise(
        F.raise_error(F.concat(F.lit("the payload does not match its digest: "), "record_id")))
    return records.select("record_id", "record_type", "url", "refers_to", checked.alias("payload_digest"),
                          F.when(revisit, F.col("stated_bytes")).otherwise(F.octet_length("payload")).cast("long").alias("payload_bytes"), "payload")


def _row(fields: dict[str, str], http: bytes, payload: bytes) -> dict:
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    if digest and len(digest) == 32:
        digest = base64.b32decode(digest.upper()).hex()
    length = re.search(rb"(?im)^content-length:\s*(\d+)", http)
    return {"record_id": fields.get("warc-record-id"), "record_type": fields.get("warc-type"), "url": fields.get("warc-target-uri"),
            "refers_to": fields.get("warc-refers-to"), "stated": digest, "stated_bytes": int(length[1]) if length else None, "payload": payload}
