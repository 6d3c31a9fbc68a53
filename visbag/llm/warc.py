"""Web archives packed in ZIP files: writing, and reading without unpacking.

A package holds WARC files and their index as stored (uncompressed) members, so
any record is a byte range of the package. The reader finds the members in the
ZIP directory at the end of the file, takes record positions from the index and
reads only those ranges, in parallel.
"""

from __future__ import annotations

import datetime
import hashlib
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visbag.session import ship_package
from visbag.sources.stored import saved

DATA, INDEX = "archive/data.warc", "indexes/index.cdxj"
RANGE = 8 << 20  # bytes of one package that are read in one go
ID = "urn:page:"


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    return fs.FileSystem.from_uri(path)


def zip_members(file: BinaryIO, size: int) -> dict[str, tuple[int, int]]:
    """``name -> (offset, length)`` of the stored members of a ZIP file, from
    its central directory, with ZIP64 sizes where they are used."""

    def read(at: int, n: int) -> bytes:
        file.seek(at)
        return file.read(n)

    start = max(size - 65_557, 0)
    tail = read(start, size - start)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: it has no end of central directory")
    count, length, offset = struct.unpack("<10xHII", tail[end : end + 20])
    if end >= 20 and tail[end - 20 : end - 16] == b"PK\x06\x07":
        (at,) = struct.unpack("<8xQ4x", tail[end - 20 : end])
        count, length, offset = struct.unpack("<32xQQQ", read(at, 56))
    directory, at, members = read(offset, length), 0, {}
    for _ in range(count):
        method, packed, plain, n, extra, comment, header = struct.unpack("<10xH8xIIHHH8xI", directory[at : at + 46])
        name = directory[at + 46 : at + 46 + n].decode("utf-8", "replace")
        more, i = directory[at + 46 + n : at + 46 + n + extra], 0
        while i + 4 <= len(more):
            kind, width = struct.unpack("<HH", more[i : i + 4])
            if kind == 1:  # sizes and offset that don't fit 32 bits, in this order
                wide = iter(struct.unpack(f"<{width // 8}Q", more[i + 4 : i + 4 + width // 8 * 8]))
                plain = next(wide) if plain == 0xFFFFFFFF else plain
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header = next(wide) if header == 0xFFFFFFFF else header
            i += 4 + width
        if method == 0:
            n_local, extra_local = struct.unpack("<26xHH", read(header, 30))
            members[name] = (header + 30 + n_local + extra_local, packed)
        at += 46 + n + extra + comment
    return members


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, size: int, refers_to: int | None, date: str) -> bytes:
    """One WARC record, made at ``date``. A revisit has the HTTP headers of the full payload but
    not the payload itself."""
    kind = "response" if refers_to is None else "revisit"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Date: {date}", f"WARC-Record-ID: <{ID}{'' if page_id is None else page_id}>", f"WARC-Payload-Digest: sha1:{digest}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <{ID}{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """The fields and the payload of one record. Digest and size of a payload
    are those of its bytes; if the record names others, it is damaged."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = next(int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response" and (digest, size) != (hashlib.sha1(payload).hexdigest(), len(payload)):
        raise ValueError(f"the payload of record {fields['WARC-Record-ID']} is not what was archived")
    number = lambda name: int(v) if (v := fields.get(name, "").strip("<>").removeprefix(ID)) else None
    return {
        "page_id": number("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
        "refers_to": number("WARC-Refers-To"), "payload_digest": digest,
        "payload_bytes": size, "payload": payload,
    }


def with_revisits(pages: DataFrame, least: int = 1000) -> DataFrame:
    """``pages`` (``page_id``, ``url``, ``html``) with ``digest``, ``size`` and
    ``refers_to``: of equal payloads of at least ``least`` bytes, the page with
    the largest id keeps the payload and the others refer to it."""
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("digest"), F.octet_length(html).cast("long").alias("size"))
    kept = rows.where(F.col("size") >= least).groupBy("digest").agg(F.max("page_id").alias("kept"), F.count("*").alias("n")).where("n > 1")
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("kept")), F.col("kept"))
    return rows.join(kept, "digest", "left").withColumn("refers_to", refers).drop("kept", "n")


def write_packages(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (from ``with_revisits``) as one package per task and
return ``(path, records, bytes)``.

    Every attempt writes a file of its own, and only the files of attempts that
    succeeded are returned, so a repeated task does no harm.
    """
    ship_package(pages.sparkSession)
    date = datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, at = open_store(folder)
        store.create_dir(at, recursive=True)
        name, index = f"{uuid.uuid4().hex}.wacz", []
        with store.open_output_stream(f"{at}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
            with package.open(DATA, "w", force_zip64=True) as data:
                offset = 0
                for batch in batches:
                    for row in batch.to_pylist():
                        block = record(row["page_id"], row["url"], row["html"].encode(), row["digest"], row["size"], row["refers_to"], date)
                        index.append(json.dumps({"url": row["url"], "offset": offset, "length": len(block)}))
                        offset += len(block)
                        data.write(block)
            package.writestr(INDEX, "\n".join(index))
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([len(index)], pa.int64()), pa.array([offset], pa.int64())], names=["path", "records", "bytes"])

    rows = pages.select("page_id", "url", "html", "digest", "size", "refers_to")
    return saved(rows.mapInArrow(run, "path string, records long, bytes long"), "packages")


def read_packages(packages: DataFrame) -> DataFrame:
    """Every record of ``packages`` (``path``, ``bytes``): ``page_id``, ``url``,
    ``record_type``, ``refers_to``, ``payload_digest``, ``payload_bytes`` (of
    the full payload) and ``payload`` (empty for revisits). Many tasks read a
    package together. A damaged record is an error."""
    ship_package(packages.sparkSession)
    least = packages.sparkSession.sparkContext.defaultParallelism
    tasks = max(least, (packages.agg(F.sum("bytes")).first()[0] or 0) // (4 * RANGE))

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, at = open_store(path)
                with store.open_input_file(at) as file:
                    members = zip_members(file, file.size())
                    base, (start, length) = members[DATA][0], members[INDEX]
                    file.seek(start)
                    lines = [json.loads(x) for x in file.read(length).splitlines()]
                columns = [pa.array([path] * len(lines), pa.string()), pa.array([base + x["offset"] for x in lines], pa.int64()), pa.array([x["length"] for x in lines], pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["path", "at", "length"])

    schema = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"
    arrow = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, file = None, None
        for batch in batches:
            found, held = [], 0
            for row in batch.to_pylist():
                if row["path"] != path:
                    path = row["path"]
                    store, at = open_store(path)
                    file = store.open_input_file(at)
                file.seek(row["at"])
                found.append(parse_record(file.read(row["length"])))
                held += row["length"]
                if held > RANGE:
                    yield pa.RecordBatch.from_pylist(found, arrow)
                    found, held = [], 0
            yield pa.RecordBatch.from_pylist(found, arrow)

    index = packages.select("path").repartition(least).mapInArrow(locate, "path string, at long, length long")
    ranges = index.repartition(tasks, "path", F.floor(F.col("at") / RANGE)).sortWithinPartitions("path", "at")
    return ranges.mapInArrow(fetch, schema)


def archive_pages(spark: SparkSession, pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` to packages in ``folder`` and read all records back.

    A null payload counts as empty, a null url is left out, and an empty table
    gives no records. Columns other than these three are not archived.
    """
    return read_packages(write_packages(with_revisits(pages), folder))
