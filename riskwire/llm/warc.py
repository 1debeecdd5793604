"""Write web pages as WARC records and read archives back.

An archive is a sequence of gzip members with one record each. Spark tables
hold archives as rows with a binary ``content``, which is also what
``spark.read.format("binaryFile")`` makes of ``.warc.gz`` files, so the reader
takes both, from any storage that Spark reaches.

The reader goes through an archive once: it inflates a member piece by piece,
takes the record's header, frames the block by its ``Content-Length`` and checks
its digest, and starts the next record where the member ended.
"""

from __future__ import annotations

import hashlib
import posixpath
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import read_table, run_dir

PIECE = 1 << 16
ARCHIVE_BYTES = 8 << 20
LEAST_REVISIT_BYTES = 100
PAGE_URN = "urn:x-page:"


@dataclass
class Record:
    header: dict[str, str]
    block: bytes

    @property
    def intact(self) -> bool:
        """Whether the block has the digest that the header gives, if it gives one."""
        return self.header.get("warc-block-digest", self.digest) == self.digest

    @property
    def digest(self) -> str:
        return "sha256:" + hashlib.sha256(self.block).hexdigest()


def pack_record(header: dict[str, str], block: bytes) -> bytes:
    """One record as a gzip member."""
    record = Record(header, block)
    fields = {**header, "WARC-Block-Digest": record.digest, "Content-Length": str(len(block))}
    # Line breaks and other control characters would end a header field.
    lines = [f"{k}: {re.sub(r'[\x00-\x1f\x7f]', lambda m: f'%{ord(m[0]):02X}', v)}\r\n" for k, v in fields.items()]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("".join(["WARC/1.1\r\n", *lines, "\r\n"]).encode() + block + b"\r\n\r\n") + packer.flush()


def read_header(text: bytes) -> dict[str, str]:
    """Fields of a header block by lower-case name."""
    lines = text.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines if line)}


def read_records(content: bytes) -> Iterator[Record]:
    """Records of an archive in order; ValueError where it is broken or cut off."""
    view, at = memoryview(content), 0
    while at < len(view):
        inflater, data, header, end = zlib.decompressobj(31), bytearray(), None, None
        start = at
        while not inflater.eof:
            if at >= len(view):
                raise ValueError(f"the record at byte {start} is cut off")
            try:
                data += inflater.decompress(view[at:at + PIECE])
            except zlib.error as e:
                raise ValueError(f"the record at byte {start} is not a gzip member") from e
            at += PIECE
            if header is None and (split := data.find(b"\r\n\r\n")) >= 0:
                header = read_header(data[:split])
                end = split + 4 + int(header.get("content-length", "-1"))
                begin = split + 4
        at = min(at, len(view)) - len(inflater.unused_data)
        if header is None or end < begin or data[end:] != b"\r\n\r\n" or not data.startswith(b"WARC/"):
            raise ValueError(f"the record at byte {start} is not framed by its length")
        yield Record(header, bytes(data[begin:end]))


def _pack_page(page: dict, date: str) -> bytes:
    payload = page["payload"]
    header = {"WARC-Type": "response", "WARC-Record-ID": f"<{PAGE_URN}{'' if page['page_id'] is None else page['page_id']}>", "WARC-Date": date,
              "WARC-Target-URI": page["url"] or "", "WARC-Payload-Digest": "sha256:" + page["digest"],
              "Content-Type": "application/http; msgtype=response"}
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if page["refers_to"] is None:
        return pack_record(header, block + payload)
    header |= {"WARC-Type": "revisit", "WARC-Refers-To": f"<{PAGE_URN}{page['refers_to']}>",
               "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    return pack_record(header, block)


def build_archives(pages: DataFrame, date: str = "1970-01-01T00:00:00Z", least_bytes: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """Archives (``content``) with a record per row of ``page_id``, ``url``, ``html``.

    Of pages with one payload of at least ``least_bytes``, the one with the smallest
    ``page_id`` is a response and the others are revisits that refer to it. A null
    page has an empty payload. Rows without ``page_id`` are responses.
    """
    pages = pages.select("page_id", F.col("url").cast("string").alias("url"),
                         F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"))
    pages = pages.withColumn("digest", F.sha2("payload", 256))
    first = (pages.where(F.octet_length("payload") >= least_bytes).groupBy("digest")
             .agg(F.min("page_id").alias("first"), F.count("page_id").alias("pages")).where("pages > 1").drop("pages"))
    pages = pages.join(first, "digest", "left").withColumn("refers_to", F.when(F.col("page_id") > F.col("first"), F.col("first"))).drop("first")

    def pack(batches):
        archive = bytearray()
        for batch in batches:
            for k in range(batch.num_rows):
                archive += _pack_page({c: batch.column(c)[k].as_py() for c in batch.schema.names}, date)
                if len(archive) >= ARCHIVE_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array([bytes(archive)])], ["content"])
                    archive = bytearray()
        if archive:
            yield pa.RecordBatch.from_arrays([pa.array([bytes(archive)])], ["content"])

    return pages.mapInArrow(pack, "content binary")


def read_archives(archives: DataFrame) -> DataFrame:
    """One row per record of the archives in the binary column ``content``.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, also of a
    revisit, whose ``payload`` is null. ``intact`` is false if the block does not have
    its digest. A broken archive stops the job with the place of the damage.
    """
    names = ["record_id", "uri", "record_type", "payload_bytes", "payload_digest", "refers_to", "payload", "intact"]
    kinds = [pa.string()] * 3 + [pa.int64(), pa.string(), pa.string(), pa.binary(), pa.bool_()]

    def rows(content):
        for record in read_records(content):
            h = record.header
            top, _, payload = record.block.partition(b"\r\n\r\n")
            plain = h.get("warc-type") == "response"
            size = len(payload) if plain else int(read_header(top).get("content-length", len(payload)))
            digest = hashlib.sha256(payload).hexdigest() if plain else h.get("warc-payload-digest", "").removeprefix("sha256:")
            good = record.intact and h.get("warc-payload-digest", "sha256:" + digest) == "sha256:" + digest
            yield (h.get("warc-record-id", "").strip("<>"), h.get("warc-target-uri"), h.get("warc-type"), size, digest,
                   h["warc-refers-to"].strip("<>") if "warc-refers-to" in h else None, payload if plain else None, good)

    def read(batches):
        for batch in batches:
            for content in batch.column("content"):
                found, held = [], 0
                for row in rows(content.as_py() or b""):
                    found.append(row)
                    held += len(row[6] or b"")
                    if held > ARCHIVE_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found, strict=True), kinds, strict=True)], names)
                        found, held = [], 0
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found, strict=True), kinds, strict=True)], names)

    return archives.select("content").mapInArrow(read, "record_id string, uri string, record_type string, payload_bytes long, "
                                                 "payload_digest string, refers_to string, payload binary, intact boolean")


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages in the shared folder and list the records read back."""
    path = posixpath.join(run_dir(spark, "page-archives"), "archives")
    build_archives(read_table(spark, tables_dir, "pages")).write.parquet(path)
    page = (lambda c: F.expr(f"cast(nullif(substring({c}, {len(PAGE_URN) + 1}), '') as long)"))
    return read_archives(spark.read.parquet(path)).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"), "intact")
