"""Web archives: write pages as WARC records, normalise archives, read records by offset.

Archives written as one gzip stream must be inflated from the start to reach
any record. The normaliser inflates such a stream once, writes every record
as a gzip member of its own and lists the members' offsets beside the
archive, so that later readers can fetch single records.
"""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
import zlib
from collections.abc import Iterator
from typing import Any, BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.tables import PAGES, stored
from shoplens.sources.storage import run_folder
from shoplens.sources.tables import read_table

CHUNK_BYTES = 1 << 20
GZIP = 31  # zlib's window setting for gzip headers
COMPRESSION = 4

# A new archive is begun once the current one holds this much, compressed.
ARCHIVE_BYTES = 256 << 20

# Stands for the id of a page without one.
UNNUMBERED = "none"

DIGEST_HEADER = "WARC-Payload-Digest"
RECORD_COLUMNS = "record_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def sha1_base32(payload: bytes) -> str:
    """The payload digest as archives write it: upper-case base32 of SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def page_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record of a page: a response, or a revisit that names an earlier response.

    A revisit keeps the HTTP headers, which give the payload's length, and
    leaves out the payload.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    address = (url or "").replace("\r", "%0D").replace("\n", "%0A")
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{UNNUMBERED if page_id is None else page_id}>",
        f"WARC-Target-URI: {address}",
        f"{DIGEST_HEADER}: sha1:{sha1_base32(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        lines[3:3] = [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: <urn:page:{refers_to}>",
        ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def headers(head: bytes) -> dict[str, str]:
    """Header fields of a WARC record or HTTP message, by lower-case name."""
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def inflate(source: BinaryIO) -> Iterator[bytes]:
    """The content of a gzip file, of one member or many, in bounded pieces."""
    member = zlib.decompressobj(GZIP)
    while chunk := source.read(CHUNK_BYTES):
        while chunk:
            yield member.decompress(chunk, CHUNK_BYTES)
            while member.unconsumed_tail:
                yield member.decompress(member.unconsumed_tail, CHUNK_BYTES)
            chunk = member.unused_data
            if member.eof:
                member = zlib.decompressobj(GZIP)
    yield member.flush()


def records(pieces: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and whole bytes of each WARC record. Memory is bounded by the largest record."""
    held = bytearray()

    def fill(size: int) -> bool:
        while len(held) < size:
            piece = next(pieces, None)
            if piece is None:
                return False
            held.extend(piece)
        return True

    while fill(1):
        searched = 0
        while (end := held.find(b"\r\n\r\n", searched)) < 0:
            searched = max(0, len(held) - 3)
            if not fill(len(held) + 1):
                raise ValueError("the archive ends inside a record's headers")
        fields = headers(bytes(held[:end]))
        size = end + 4 + int(fields["content-length"]) + 4
        if not fill(size):
            raise ValueError("the archive ends inside a record")
        yield fields, bytes(held[:size])
        del held[:size]


def _new_file(folder: str) -> str:
    """A file name no other task attempt uses; only finished attempts report theirs."""
    return f"{folder}/{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


def _one_per_task(archives: DataFrame) -> DataFrame:
    """Deal archives to tasks one by one: the rows are tiny, the files they name are not."""
    return archives.repartition(max(1, archives.count()))


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write pages as WARC archives, each one gzip stream; return the archives' ``path`` and ``records``.

    ``pages`` has ``page_id``, ``url``, ``html`` and ``refers_to``. The files
    go straight from the tasks to ``folder``, which all tasks must reach.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        row = next(rows, None)
        while row is not None:
            path, count, written = _new_file(folder), 0, 0
            system, name = _open(path)
            system.create_dir(name.rpartition("/")[0], recursive=True)
            packer = zlib.compressobj(COMPRESSION, zlib.DEFLATED, GZIP)
            with system.open_output_stream(name, compression=None) as out:
                while row is not None and written < archive_bytes:
                    record = page_record(row["page_id"], row["url"], (row["html"] or "").encode(), row["refers_to"])
                    written += out.write(packer.compress(record))
                    count += 1
                    row = next(rows, None)
                out.write(packer.flush())
            yield pa.RecordBatch.from_pylist([{"path": path, "records": count}])

    return stored(pages.select("page_id", "url", "html", "refers_to").mapInArrow(write, "path string, records long"), "warc")


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite archives with one gzip member per record and an offset index beside each.

    The index is a text file ``<archive>.idx`` with one JSON object per
    record: offset, length, record id, type and address. Returns ``path``,
    ``index`` and ``records`` of the new archives.
    """

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for old in batch["path"].to_pylist():
                path, offset, count = _new_file(folder), 0, 0
                system, name = _open(path)
                system.create_dir(name.rpartition("/")[0], recursive=True)
                source_system, source = _open(old)
                with (
                    source_system.open_input_stream(source, compression=None) as packed,
                    system.open_output_stream(name, compression=None) as out,
                    system.open_output_stream(f"{name}.idx", compression=None) as index,
                ):
                    for fields, record in records(inflate(packed)):
                        packer = zlib.compressobj(COMPRESSION, zlib.DEFLATED, GZIP)
                        member = packer.compress(record) + packer.flush()
                        entry = {
                            "offset": offset,
                            "length": len(member),
                            "id": fields["warc-record-id"],
                            "type": fields["warc-type"],
                            "uri": fields.get("warc-target-uri", ""),
                        }
                        index.write(json.dumps(entry).encode() + b"\n")
                        out.write(member)
                        offset += len(member)
                        count += 1
                yield pa.RecordBatch.from_pylist([{"path": path, "index": f"{path}.idx", "records": count}])

    return stored(_one_per_task(archives).mapInArrow(rewrite, "path string, index string, records long"), "warc")


def _page_number(urn: str) -> int | None:
    number = urn.rpartition(":")[2].rstrip(">")
    return None if number == UNNUMBERED else int(number)


def read_page(member: bytes) -> dict[str, Any]:
    """What one record says of its page; a response's digest is computed from its payload."""
    head, _, rest = zlib.decompress(member, GZIP).partition(b"\r\n\r\n")
    fields = headers(head)
    http, _, payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
    revisit = fields["warc-type"] == "revisit"
    return {
        "record_id": _page_number(fields["warc-record-id"]),
        "payload_bytes": int(headers(http)["content-length"]) if revisit else len(payload),
        "payload_digest": fields[DIGEST_HEADER.lower()].removeprefix("sha1:") if revisit else sha1_base32(payload),
        "record_type": fields["warc-type"],
        "refers_to": _page_number(fields["warc-refers-to"]) if revisit else None,
    }


def read_archives(archives: DataFrame) -> DataFrame:
    """One row per record of normalised archives, each fetched at the offset its index gives."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            [("record_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
             ("record_type", pa.string()), ("refers_to", pa.int64())]
        )
        for batch in batches:
            for path, index in zip(batch["path"].to_pylist(), batch["index"].to_pylist(), strict=True):
                system, name = _open(path)
                with system.open_input_file(name) as archive, system.open_input_stream(_open(index)[1], compression=None) as entries:
                    rows, rest = [], b""
                    while chunk := entries.read(CHUNK_BYTES):
                        *lines, rest = (rest + chunk).split(b"\n")
                        for entry in map(json.loads, lines):
                            archive.seek(entry["offset"])
                            rows.append(read_page(archive.read(entry["length"])))
                        if rows:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows = []

    return _one_per_task(archives).mapInArrow(read, RECORD_COLUMNS)


def with_revisits(pages: DataFrame, min_revisit_bytes: int = 0) -> DataFrame:
    """Add ``refers_to``: the smallest page id with the same payload, NULL for that page itself.

    Payloads are compared by SHA-1, as archives do. Those under
    ``min_revisit_bytes`` bytes always stay responses. Only ids and digests
    are grouped, with copies combined before the shuffle.
    """
    html = F.coalesce("html", F.lit(""))
    keyed = pages.select("page_id", "url", "html", F.unhex(F.sha1(html)).alias("digest"))
    digests = keyed.where(F.octet_length(html) >= min_revisit_bytes).select(F.col("page_id").alias("copy_id"), "digest")
    first = digests.groupBy("digest").agg(F.min("copy_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1")
    # Repeated rows are listed once, or the join would repeat them again.
    copies = digests.join(first, "digest").where("copy_id > refers_to").groupBy("copy_id", F.col("digest").alias("copied"))
    copies = copies.agg(F.min("refers_to").alias("refers_to"))
    same = (F.col("page_id") == F.col("copy_id")) & (F.col("digest") == F.col("copied"))
    return keyed.join(copies, same, "left").select("page_id", "url", "html", "refers_to")


def archive_pages(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Archive pages under ``folder``, normalise the archives and return what they hold.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are
    ignored, a NULL or empty html is an empty payload and a NULL url an
    empty address. Every row becomes one record: a page without an id is
    always a response with a NULL ``record_id``, and rows that share the
    smallest id of their payload are all responses.
    Returns one row per record: ``record_id``, ``payload_bytes``,
    ``payload_digest``, ``record_type`` and ``refers_to``.
    """
    written = write_archives(with_revisits(pages, min_revisit_bytes), f"{folder}/written")
    return read_archives(normalise_archives(written, f"{folder}/normal"))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as its record in a normalised web archive under the shared folder says."""
    pages = read_table(spark, data_dir, PAGES)
    return archive_pages(pages, run_folder(spark, "warc")).withColumnRenamed("record_id", "page_id")
