"""Write web captures as WARC files and assemble captures from WARC records.

A capture is three records: the request, the response (or a revisit of an earlier
response with the same payload) and metadata. Request and metadata name the capture through
WARC-Concurrent-To.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FILE_BYTES = 256 * 2**20  # Unpacked payload that a file holds on average.
ROWS_BYTES = 64 * 2**20  # Payload that a reader holds at a time.
DATE = "2024-01-01T00:00:00Z"
FIELDS = ("record_id string, record_type string, concurrent_to string, refers_to string, target_uri string, "
          "payload_digest string, payload_bytes bigint, page_id bigint, payload string")


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1, as WARC-Payload-Digest carries it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(*parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts))}>"


def _record(kind: str, record_id: str, content_type: str, block: bytes, **headers: str | None) -> bytes:
    lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: {record_id}", f"WARC-Date: {DATE}"]
    lines += [f"WARC-{name.replace('_', '-')}: {value}" for name, value in headers.items() if value is not None]
    lines += [f"Content-Type: {content_type}", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + b"\r\n\r\n"


def _captures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for page, url, text, first in zip(batch["page_id"], batch["url"], batch["html"], batch["first_page"]):
            page, first = (None if pd.isna(x) else int(x) for x in (page, first))
            payload = (text or "").encode("utf-8", "replace")
            digest = payload_digest(payload)
            uri = None if url is None else "".join(c if c > " " else "%%%02X" % ord(c) for c in url)
            capture = _record_id(page, digest)
            head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
            same = first is None or first == page
            out.append(
                _record("request", _record_id("request", page, digest), "application/http; msgtype=request",
                        b"GET / HTTP/1.1\r\n\r\n", Concurrent_To=capture, Target_URI=uri)
                + _record("response" if same else "revisit", capture, "application/http; msgtype=response",
                          head.encode() + (payload if same else b""), Target_URI=uri, Payload_Digest=f"sha1:{digest}",
                          Refers_To=None if same else _record_id(first, digest))
                + _record("metadata", _record_id("metadata", page, digest), "application/warc-fields",
                          b"" if page is None else f"page-id: {page}\r\n".encode(), Concurrent_To=capture)[:-2])
        yield pd.DataFrame({"value": out})


def write_warc(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> None:
    """Write one capture per row of ``pages`` (page_id, url, html) to WARC files in ``folder``.

    The payload is the page in UTF-8; NULL is empty. Of equal payloads of ``min_revisit_bytes`` or more
    the smallest page_id is the response, and the others revisit it without storing the payload again.
    Files are cut after as many captures as fill ``FILE_BYTES`` with pages of mean size.
    """
    pages = pages.select("page_id", "url", "html", F.sha1(F.coalesce("html", F.lit("")).cast("binary")).alias("sha1"))
    size = F.octet_length(F.coalesce("html", F.lit("")))
    first = (pages.where(size >= min_revisit_bytes).groupBy("sha1")
             .agg(F.min("page_id").alias("first_page"), F.count("*").alias("n")).where("n > 1"))
    mean = pages.agg(F.avg(size)).first()[0] or 1
    (pages.join(first, "sha1", "left").select("page_id", "url", "html", "first_page")
     .mapInPandas(_captures, "value binary").select(F.col("value").cast("string").alias("value"))
     .write.option("lineSep", "\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", int(max(1, FILE_BYTES // max(1, mean)))).text(folder))


def _records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of a packed file, unpacked one at a time."""
    with gzip.open(io.BytesIO(content)) as stream:
        while version := stream.readline():
            if not version.strip():
                continue
            headers = {}
            while line := stream.readline().rstrip(b"\r\n"):
                name, value = line.decode().split(": ", 1)
                headers[name] = value
            size = int(headers["Content-Length"])
            block = stream.read(size)
            if len(block) < size:
                raise ValueError(f"file ends inside {headers['WARC-Record-ID']}")
            yield headers, block


def _parse(keep_payload: bool):
    columns = [f.split()[0] for f in FIELDS.split(", ")]

    def frame(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=columns).astype({"payload_bytes": "Int64", "page_id": "Int64"})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows, held = [], 0
                for h, block in _records(content):
                    kind, page, digest, n, payload = h["WARC-Type"], None, h.get("WARC-Payload-Digest"), None, None
                    if kind == "response":
                        body = block[block.index(b"\r\n\r\n") + 4:]
                        n, payload = len(body), body.decode() if keep_payload else None
                        if f"sha1:{payload_digest(body)}" != digest:
                            raise ValueError(f"damaged payload in {h['WARC-Record-ID']}")
                    if kind == "metadata" and block:
                        page = int(block.split(b": ")[1])
                    rows.append((h["WARC-Record-ID"], kind, h.get("WARC-Concurrent-To"), h.get("WARC-Refers-To"),
                                 h.get("WARC-Target-URI"), digest and digest[5:], n, page, payload))
                    held += 1000 + len(payload or "")
                    if held > ROWS_BYTES:
                        yield frame(rows)
                        rows, held = [], 0
                yield frame(rows)
    return run


def read_captures(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """One nested row per capture in the WARC files of ``folder``.

    Columns: page_id and the structs request, response and metadata. ``response`` holds the record's type, digest,
    size and payload; a revisit has the size of the response that it refers to, whose
    page_id is ``refers_to``. A capture that lacks a record has NULL there; captures written
    twice are one row. Payloads are checked against their digests.
    """
    files = spark.read.format("binaryFile").load(folder).select("content")
    records = files.mapInPandas(_parse(payloads), FIELDS)
    record = F.struct("record_id", "record_type", "target_uri", "payload_digest", "payload_bytes", "refers_to", "payload")
    part = lambda *kinds: F.first(F.when(F.col("record_type").isin(*kinds), record), ignorenulls=True)
    captures = (records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id")).agg(
        F.max("page_id").alias("page_id"), part("request").alias("request"),
        part("response", "revisit").alias("response"), part("metadata").alias("metadata")))
    original = captures.where("response.record_type = 'response'").select(
        F.col("capture_id").alias("original"), F.col("page_id").alias("original_page"),
        F.col("response.payload_bytes").alias("original_bytes"))
    # A capture that revisits nothing looks itself up: missing keys would all meet in one task.
    refers_to = F.col("response.refers_to")
    response = F.col("response").withField("payload_bytes", F.coalesce("response.payload_bytes", "original_bytes"))
    return (captures.join(original, F.coalesce(refers_to, "capture_id") == F.col("original"), "left")
            .select("page_id", "capture_id", "request", response.alias("response"), "metadata",
                    F.when(refers_to.isNotNull(), F.col("original_page")).alias("refers_to")))
