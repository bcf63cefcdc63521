"""WARC archives: writing pages as records and reading the archives back.

Every record is one gzip member. Archives are written and read through Spark's
own sources, so they can lie in any store that Spark reaches, and a lost task is
simply repeated.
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

# Spark's text writer puts a separator after each row. An empty gzip member is
# one that every gzip reader skips.
EMPTY_MEMBER = bytes.fromhex("1f8b08000000000000ff03000000000000000000")
RECORD_NAME = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ_BYTES = 1 << 16
RECORD_SCHEMA = (
    "page_id long, record_type string, refers_to long, target_uri string, payload_bytes long, "
    "payload_digest string, payload binary"
)


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int, url: str | None, payload: bytes, original: int | None) -> bytes:
    """A response record, or a revisit of the page ``original``, as one gzip member.

    A revisit keeps the headers of the response, with the length of the payload
    that it leaves out.
    """
    headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = headers.encode() + (payload if original is None else b"")
    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": f"<{RECORD_NAME}{page_id}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": quote(url or "about:blank", safe=":/?#[]@!$&'()*+,;=%~"),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if original is not None:
        fields |= {"WARC-Refers-To": f"<{RECORD_NAME}{original}>", "WARC-Profile": REVISIT_PROFILE}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(wbits=31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def with_originals(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``payload`` and ``original``: the page that a revisit refers to, null for responses.

    Of pages with equal payloads the one with the largest id is the response.
    """
    rows = pages.select("page_id", "url", F.coalesce(F.encode("html", "utf-8"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("sha", F.sha1("payload"))
    latest = rows.groupBy("sha").agg(F.max("page_id").alias("latest"), F.count("*").alias("n")).where("n > 1")
    joined = rows.join(latest, "sha", "left")
    return joined.select("page_id", "url", "payload", F.expr("if(latest > page_id, latest, null)").alias("original"))


def write_archives(pages: DataFrame, folder: str, records_per_file: int = 2_000) -> None:
    """Write a record for every page to gzip archives in a new folder.

    A null page counts as an empty payload. Archives hold at most
    ``records_per_file`` records, since a reader takes one archive at a time.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            originals = (None if pd.isna(o) else int(o) for o in batch["original"])
            rows = zip(batch["page_id"], batch["url"], batch["payload"], originals)
            yield pd.DataFrame({"member": [record(*row) for row in rows]})

    source = with_originals(pages).withColumn("original", F.col("original").cast("string"))
    members = source.mapInPandas(pack, "member binary").select(F.col("member").cast("string").alias("value"))
    writer = members.write.option("lineSep", EMPTY_MEMBER.decode("latin-1")).option("encoding", "ISO-8859-1")
    writer.option("maxRecordsPerFile", records_per_file).text(folder)


def members(archive: bytes) -> Iterator[bytes]:
    """The content of each gzip member, inflated piece by piece."""
    view = memoryview(archive)
    at = 0
    while at < len(view):
        inflate = zlib.decompressobj(wbits=31)
        parts = []
        while not inflate.eof:
            piece = view[at : at + READ_BYTES]
            if not len(piece):
                raise ValueError("the archive ends within a record")
            parts.append(inflate.decompress(piece))
            at += len(piece) - len(inflate.unused_data)
        if content := b"".join(parts):
            yield content


def parse_record(content: bytes) -> dict:
    """Fields and payload of a record; raises ``ValueError`` where lengths or digests don't hold."""
    head, _, rest = content.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8").split("\r\n")
    fields = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    size = int(fields["content-length"])
    block = rest[:size]
    if not version.startswith("WARC/") or len(block) != size or rest[size:] != b"\r\n\r\n":
        raise ValueError("a record's length doesn't match its content")
    if fields["warc-block-digest"] != f"sha1:{digest(block)}":
        raise ValueError("a record's digest doesn't match its content")
    http, _, payload = block.partition(b"\r\n\r\n")
    length = next(int(h.split(b":")[1]) for h in http.split(b"\r\n") if h.lower().startswith(b"content-length:"))
    stated = fields["warc-payload-digest"].removeprefix("sha1:")
    if fields["warc-type"] == "response" and (len(payload) != length or digest(payload) != stated):
        raise ValueError("a payload doesn't match its digest")
    page = lambda name: int(fields[name].strip("<>").removeprefix(RECORD_NAME)) if name in fields else None
    return {
        "page_id": page("warc-record-id"),
        "record_type": fields["warc-type"],
        "refers_to": page("warc-refers-to"),
        "target_uri": fields["warc-target-uri"],
        "payload_bytes": length,
        "payload_digest": stated,
        "payload": payload if fields["warc-type"] == "response" else None,
    }


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """A row per record of the archives in a folder, with verified digests; a revisit has no payload."""
    names = RECORD_SCHEMA.replace(",", "").split()[::2]

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive in batch["content"]:
                rows, held = [], 0
                for content in members(archive):
                    rows.append(parse_record(content))
                    held += len(content)
                    if held > 1 << 23:
                        yield _frame(rows, names)
                        rows, held = [], 0
                if rows:
                    yield _frame(rows, names)

    archives = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    return archives.select("content").mapInPandas(unpack, RECORD_SCHEMA)


def _frame(rows: list[dict], names: list[str]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})
