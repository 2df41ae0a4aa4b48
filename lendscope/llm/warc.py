"""WARC archives: writing with revisit records, and reading that salvages damaged files.

The reader checks each record: the compressed member's own checksum, the version line, the length and
the block digest. After a failed check it searches for the next compressed member or version line that starts
a valid record, goes on from there, and reports the bytes in between as a quarantined gap.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.common import finish_file, new_folder, open_store, slices, stored

MEMBER = b"\x1f\x8b\x08"
VERSION = b"WARC/1."
BLOCK = 1 << 20
ARCHIVE_BYTES = 256 << 20
PAGE_URN = "urn:page:"

RECORDS = """path string, offset long, length long, problem string, record_type string, record_id string, refers_to string,
 uri string, payload_bytes long, payload_digest string, payload binary"""


def base32_sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_bytes(kind: str, record_id: str, uri: str, date: str, size: int, digest: str, payload: bytes | None,
                 refers_to: str | None = None) -> bytes:
    """One compressed record; a revisit has the HTTP headers of the full payload but no payload."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode() + (payload or b"")
    head = [f"WARC-Type: {kind}", f"WARC-Record-ID: <{record_id}>", f"WARC-Date: {date}", f"WARC-Target-URI: {uri}",
            "Content-Type: application/http; msgtype=response", f"WARC-Payload-Digest: sha1:{digest}",
            f"WARC-Block-Digest: sha1:{base32_sha1(block)}", f"Content-Length: {len(block)}"]
    if refers_to:
        head += [f"WARC-Refers-To: <{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    packer = zlib.compressobj(6, wbits=31)
    text = ("WARC/1.1\r\n" + "\r\n".join(head) + "\r\n\r\n").encode()
    return packer.compress(text) + packer.compress(block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", uri: str = "url", payload: str = "html",
                   date: str = "1970-01-01T00:00:00Z", min_revisit_bytes: int = 0) -> DataFrame:
    """Write one record for each row, and return the paths of the archives.

    Of rows with equal payloads of at least ``min_revisit_bytes``, the ones with the smallest key are responses and
    the others revisits of it; smaller payloads are all responses. A null payload counts as empty. Rows without a
    key come last among equals and are written with an empty record id. White space and control characters in a URI are
    percent-encoded. Other columns are ignored; an empty table gives no archive.
    """
    rows = pages.select(F.col(key).cast("long").alias("key"), F.col(uri).cast("string").alias("uri"),
                        F.encode(F.coalesce(F.col(payload), F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumn("digest", F.unhex(F.sha1("payload")))
    holders = rows.groupBy("digest").agg(F.min("key").alias("holder"), F.count("*").alias("copies")).where("copies > 1")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        store.create_dir(root, recursive=True)
        part, attempt, number, out, name, size = TaskContext.get().partitionId(), uuid.uuid4().hex, 0, None, "", 0
        for batch in batches:
            for piece in slices(batch, "payload"):
                for row in piece.to_pylist():
                    if out is None:
                        name, size = f"{part:06d}-{number:04d}.warc.gz", 0
                        out, number = store.open_output_stream(f"{root}/{name}.{attempt}", compression=None), number + 1
                    own, holder, body = row["key"], row["holder"], row["payload"]
                    revisit = holder is not None and own != holder and len(body) >= min_revisit_bytes
                    target = "".join(c if c > " " and c != "\x7f" else f"%{ord(c):02X}" for c in row["uri"] or "")
                    data = record_bytes("revisit" if revisit else "response", f"{PAGE_URN}{'' if own is None else own}", target,
                                        date, len(body), base64.b32encode(row["digest"]).decode(), None if revisit else body,
                                        f"{PAGE_URN}{holder}" if revisit else None)
                    size += out.write(data) or len(data)
                    if size >= ARCHIVE_BYTES:
                        out.close()
                        finish_file(store, f"{root}/{name}.{attempt}", f"{root}/{name}")
                        out = None
                        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"]})
        if out is not None:
            out.close()
            finish_file(store, f"{root}/{name}.{attempt}", f"{root}/{name}")
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"]})

    return (rows.join(holders.drop("copies"), "digest", "left").select("key", "uri", "payload", "digest", "holder")
            .mapInArrow(write, "path string"))


class ArchiveFile:
    """Reads anywhere in a file, a block at a time."""

    def __init__(self, path: str):
        store, name = open_store(path)
        self.file = store.open_input_file(name)
        self.size = self.file.size()
        self.start, self.block = 0, b""

    def read(self, at: int) -> bytes:
        """Some bytes from ``at`` on; none at the end of the file."""
        if not self.start <= at < self.start + len(self.block):
            self.start, self.block = at, self.file.read_at(min(BLOCK, self.size - at), at) if at < self.size else b""
        return self.block[at - self.start:]

    def take(self, at: int, count: int) -> bytes:
        return self.file.read_at(count, at) if not self.start <= at <= at + count <= self.start + len(self.block) else self.block[at - self.start:at - self.start + count]

    def find(self, at: int, *marks: bytes) -> int:
        """Where one of ``marks`` is next, or the end of the file."""
        overlap = max(map(len, marks)) - 1
        while at < self.size:
            data = self.take(at, min(BLOCK, self.size - at))
            if found := [i for mark in marks if (i := data.find(mark)) >= 0]:
                return at + min(found)
            at += max(1, len(data) - overlap)
        return self.size


def parse_headers(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}


def checked_record(headers: dict[str, str], block: bytes, tail: bytes) -> dict:
    """The record's columns; ValueError if a check fails."""
    if tail[:4] != b"\r\n\r\n":
        raise ValueError("the record doesn't end where its length says")
    digest = headers.get("warc-block-digest", "")
    if digest.startswith("sha1:") and digest[5:] != base32_sha1(block):
        raise ValueError("the block digest doesn't match")
    payload, size = block, len(block)
    if headers.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        size = int(parse_headers(http).get("content-length", len(payload)))
    urn = lambda name: headers[name].strip("<>") if name in headers else None
    return {"record_type": headers.get("warc-type"), "record_id": urn("warc-record-id"), "refers_to": urn("warc-refers-to"),
            "uri": headers.get("warc-target-uri"), "payload_bytes": size, "payload": payload,
            "payload_digest": headers.get("warc-payload-digest", "sha1:" + base32_sha1(payload)).removeprefix("sha1:")}


def read_member(file: ArchiveFile, at: int) -> tuple[dict, int]:
    """The record in the compressed member at ``at``, and where the member ends."""
    unpacker, parts, here = zlib.decompressobj(31), [], at
    while not unpacker.eof:
        data = file.read(here)
        if not data:
            raise ValueError("the member is cut off")
        parts.append(unpacker.decompress(data))
        here += len(data) - len(unpacker.unused_data)
        if len(parts) == 1 and len(parts[0]) >= len(VERSION) and not parts[0].startswith(VERSION):
            raise ValueError("the member holds no record")
    head, found, rest = b"".join(parts).partition(b"\r\n\r\n")
    if not found or not head.startswith(VERSION):
        raise ValueError("the member holds no record")
    headers = parse_headers(head)
    size = int(headers.get("content-length", "-1"))
    if size < 0 or len(rest) != size + 4:
        raise ValueError("the length doesn't match")
    return checked_record(headers, rest[:size], rest[size:]), here


def read_plain(file: ArchiveFile, at: int) -> tuple[dict, int]:
    """The uncompressed record at ``at``, and where it ends."""
    if file.take(at, len(VERSION)) != VERSION:
        raise ValueError("neither a compressed member nor a version line")
    end = file.find(at, b"\r\n\r\n")
    if end >= file.size:
        raise ValueError("the headers don't end")
    headers = parse_headers(file.take(at, end - at))
    size = int(headers.get("content-length", "-1"))
    if size < 0 or end + size + 8 > file.size:
        raise ValueError("the length doesn't match")
    return checked_record(headers, file.take(end + 4, size), file.take(end + 4 + size, 4)), end + size + 8


def salvage(path: str) -> Iterator[dict]:
    """The records of an archive in order, and a row with ``problem`` for each gap that holds none."""
    file = ArchiveFile(path)
    at, gap, problem = 0, None, ""
    while at < file.size:
        try:
            record, end = (read_member if file.take(at, len(MEMBER)) == MEMBER else read_plain)(file, at)
        except (ValueError, zlib.error) as e:
            if gap is None:
                gap, problem = at, str(e)
            at = file.find(at + 1, MEMBER, VERSION)
            continue
        if gap is not None:
            yield {"path": path, "offset": gap, "length": at - gap, "problem": problem}
            gap = None
        yield record | {"path": path, "offset": at, "length": end - at}
        at = end
    if gap is not None:
        yield {"path": path, "offset": gap, "length": file.size - gap, "problem": problem}


def read_archives(paths: DataFrame) -> DataFrame:
    """Records and gaps of the archives named in the column ``path``, an archive at a time in each task.

    ``problem`` is null for records. For gaps it says which check failed first, and only path, offset and length
    are set besides. An empty archive has no rows. The payload of a revisit is empty; payload_bytes and
    payload_digest are those of the full payload.
    """
    names = [x.split()[0] for x in RECORDS.split(",")]
    kinds = {"offset": pa.int64(), "length": pa.int64(), "payload_bytes": pa.int64(), "payload": pa.binary()}
    schema = pa.schema([(n, kinds.get(n, pa.string())) for n in names])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows, held = [], 0
                for row in salvage(path):
                    rows.append(row)
                    held += len(row.get("payload") or b"") + 200
                    if held > 8_000_000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    return paths.select("path").mapInArrow(read, RECORDS)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page as a WARC record and read the archives back; gaps in them are listed in a table beside the archives."""
    out = new_folder(spark, "warc")
    written = write_archives(spark.read.parquet(f"{folder}/pages.parquet"), f"{out}/archives")
    written.write.parquet(f"{out}/paths")
    # A path is a few bytes for a whole archive, so the number of tasks follows the archives.
    paths = spark.read.schema("path string").parquet(f"{out}/paths")
    records = stored(read_archives(paths.repartition(max(1, paths.count()), "path")).drop("payload"), "archive-records")
    records.where("problem is not null").write.parquet(f"{out}/gaps")
    page = lambda urn: F.substring(urn, len(PAGE_URN) + 1, 20).try_cast("long")
    return records.where("problem is null").select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))
