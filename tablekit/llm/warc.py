"""Write web pages as WARC archives and read them back.

An archive is a series of gzip members with one record each. A page whose
payload occurs again elsewhere is stored once, as a response; the others are
revisit records that refer to it. The reader goes through an archive from start
to end, decompresses it piece by piece, takes each record's length from its
header and checks the payload against its digest.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.checkpoints import checkpointed, new_path
from tablekit.operators.custom import ship_library
from tablekit.operators.sizing import broadcast_if_small
from tablekit.sources.tables import load_table

PAGE_URN = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DEFAULT_DATE = "1970-01-01T00:00:00Z"
GZIP = 31
COMPRESSION = 4
# Records are written in chunks of about so many compressed bytes, and an archive is closed after so many chunks.
CHUNK_BYTES = 4 << 20
CHUNKS_PER_ARCHIVE = 32
PIECE_BYTES = 1 << 16
BATCH_BYTES = 8 << 20


def digest_of(payload: bytes) -> str:
    """SHA-1 in base32, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page: str, url: str, payload: bytes, original: str | None, date: str) -> bytes:
    """One record; a revisit of the page ``original`` keeps the HTTP header and leaves out the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if original is not None else http + payload
    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": f"<{PAGE_URN}{page}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe="%/:=&?~#+!$,;'@()*[]") or "about:blank",
        "WARC-Payload-Digest": f"sha1:{digest_of(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if original is not None:
        fields |= {"WARC-Refers-To": f"<{PAGE_URN}{original}>", "WARC-Profile": REVISIT_PROFILE}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def member(data: bytes) -> bytes:
    """A gzip member that ends with a zero byte.

    The last byte is the highest of the length, so it is zero below 16 MB. A
    longer record is followed by an empty member, which readers skip.
    """
    packer = zlib.compressobj(COMPRESSION, zlib.DEFLATED, GZIP)
    packed = packer.compress(data) + packer.flush()
    return packed if packed.endswith(b"\0") else packed + zlib.compressobj(wbits=GZIP).flush()


def write_archives(
    pages: DataFrame,
    path: str,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
    min_revisit_bytes: int = 0,
    date: str = DEFAULT_DATE,
) -> None:
    """Write one record per row to archives in the new folder ``path``.

    Of pages with equal payloads of ``min_revisit_bytes`` or more, the one with
    the largest key is the response. A null payload is empty, a null url is
    written as about:blank, and rows that repeat the key and payload of a
    response are responses too. An empty table gives an archive without records.
    Readers load an archive whole, so its size is bounded: it has at most
    ``CHUNKS_PER_ARCHIVE`` chunks, each at most one record above ``CHUNK_BYTES``.
    """
    ship_library()
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    source = pages.select(F.col(key).alias("page"), F.coalesce(F.col(url), F.lit("")).alias("url"), payload.alias("payload"))
    marked = source.filter(F.octet_length("payload") >= min_revisit_bytes).select("page", F.sha1("payload").alias("digest"))
    marked = checkpointed(marked)
    shared = marked.groupBy("digest").agg(F.max("page").alias("original"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    revisits = marked.join(shared, "digest").filter(~F.col("page").eqNullSafe(F.col("original")))
    revisits = checkpointed(revisits.select(F.col("page").alias("_page"), F.col("digest").alias("_digest"), "original").distinct())
    same = F.col("page").eqNullSafe(F.col("_page")) & (F.sha1("payload") == F.col("_digest"))
    rows = source.join(broadcast_if_small(revisits), same, "left").select(
        F.coalesce(F.col("page").cast("string"), F.lit("")).alias("page"), "url", "payload", F.col("original").cast("string").alias("original")
    )

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # The writer below ends every line with the zero byte that is left out of each chunk.
        chunk = bytearray()
        for batch in batches:
            for p, u, d, o in zip(batch["page"], batch["url"], batch["payload"], batch["original"], strict=True):
                chunk += member(record(p, u, d, None if pd.isna(o) else o, date))
                if len(chunk) >= CHUNK_BYTES:
                    yield pd.DataFrame({"packed": [bytes(chunk[:-1])]})
                    chunk.clear()
        if chunk:
            yield pd.DataFrame({"packed": [bytes(chunk[:-1])]})

    # Spark's text writer stores the bytes of a string as they are, on any file system, and commits whole files.
    lines = rows.mapInPandas(pack, "packed binary").select(F.col("packed").cast("string").alias("value"))
    lines.write.option("lineSep", "\0").option("maxRecordsPerFile", CHUNKS_PER_ARCHIVE).text(path)


class ArchiveReader:
    """Go through the records of an archive, decompressing only as far as needed."""

    def __init__(self, archive: bytes):
        self.archive = memoryview(archive)
        self.at = 0
        self.unpacker = zlib.decompressobj(GZIP)
        self.ready = bytearray()

    def more(self) -> bool:
        """Decompress one more piece; False at the end of the archive."""
        if self.unpacker.eof:
            self.at -= len(self.unpacker.unused_data)
            self.unpacker = zlib.decompressobj(GZIP)
        if self.at >= len(self.archive):
            return False
        piece = self.archive[self.at : self.at + PIECE_BYTES]
        self.at += len(piece)
        self.ready += self.unpacker.decompress(piece)
        return True

    def take(self, size: int) -> bytes:
        while len(self.ready) < size:
            if not self.more():
                raise ValueError("the archive ends inside a record")
        taken = bytes(self.ready[:size])
        del self.ready[:size]
        return taken

    def head(self) -> dict[str, str] | None:
        """The fields of the next record's header; None at the end."""
        while (end := self.ready.find(b"\r\n\r\n")) < 0:
            if not self.more():
                if self.ready:
                    raise ValueError("the archive ends inside a header")
                return None
        version, *lines = self.take(end + 4)[:-4].decode().split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError("a record does not start with its version")
        return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}

    def records(self) -> Iterator[tuple[dict[str, str], bytes]]:
        while (fields := self.head()) is not None:
            block = self.take(int(fields["content-length"]))
            if self.take(4) != b"\r\n\r\n":
                raise ValueError("a record is longer than its header says")
            yield fields, block


def page_of(fields: dict[str, str], name: str) -> str | None:
    return fields[name].strip("<>").removeprefix(PAGE_URN) or None if name in fields else None


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record: page_id string, url, payload, payload_bytes, payload_digest, record_type, refers_to string.

    Payloads that differ from their digest or length stop the job. A revisit has no payload, but the length and
    digest of the one it refers to.
    """
    ship_library()
    names = ["page_id", "url", "payload", "payload_bytes", "payload_digest", "record_type", "refers_to"]

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive in batch["content"]:
                rows, size = [], 0
                for fields, block in ArchiveReader(archive).records():
                    http, _, payload = block.partition(b"\r\n\r\n")
                    length = int(http.lower().rpartition(b"content-length:")[2])
                    digest = fields["warc-payload-digest"].removeprefix("sha1:")
                    kind = fields["warc-type"]
                    if kind == "response" and (len(payload) != length or digest_of(payload) != digest):
                        raise ValueError(f"the payload of {fields['warc-record-id']} is damaged")
                    rows.append(
                        (page_of(fields, "warc-record-id"), fields["warc-target-uri"], payload if kind == "response" else None,
                         length, digest, kind, page_of(fields, "warc-refers-to"))
                    )
                    size += len(block)
                    if size > BATCH_BYTES:
                        yield pd.DataFrame(rows, columns=names)
                        rows, size = [], 0
                yield pd.DataFrame(rows, columns=names)

    files = spark.read.format("binaryFile").load(path).select("content")
    schema = "page_id string, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to string"
    return files.mapInPandas(unpack, schema)


def page_archive_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages in the shared folder and return what the archives say about each."""
    path = new_path(spark, "archives")
    pages = load_table(spark, tables_dir, "pages")
    write_archives(pages, path)
    kind = pages.schema["page_id"].dataType
    return read_archives(spark, path).select(
        F.col("page_id").cast(kind), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind)
    )
