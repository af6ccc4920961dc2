"""WARC archives: one gzip member per record, written from a table of pages and read back record by record.

Archives are ordinary ``.warc.gz`` streams. Spark's text writer places them in
any storage that Spark reaches; it ends each row with a separator, which here is
the zero byte that every gzip member of less than 16 MB ends with (a longer one
is followed by an empty member, which readers skip).

Null pages count as empty payloads and null addresses are left out of the
record. Pages with equal payloads of at least ``min_revisit_bytes`` become one
response (that with the smallest page_id; rows repeating it are responses too)
and revisits of it, which carry the HTTP header but no payload. Pages without a
page_id are always responses. An empty table gives an empty archive.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblog_analytics.llm.frames import small_side, stored
from weblog_analytics.sources.tables import read_table
from weblog_analytics.workspace import run_dir

MIN_REVISIT_BYTES = 100
RECORDS_PER_FILE, FILE_BYTES = 20_000, 1 << 30
CHUNK = 1 << 16
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
READ_SCHEMA = "page_id long, uri string, record_type string, refers_to long, payload_bytes long, payload_digest string"


def _member(data: bytes, level: int = 3) -> bytes:
    packer = zlib.compressobj(level, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def record(page_id: int | None, uri: str | None, payload: bytes, refers_to: int | None, written: str) -> bytes:
    """One WARC record of an HTTP response, or of a revisit when ``refers_to`` is given."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {written}"]
    if uri is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20]", lambda c: f"%{ord(c[0]):02X}", uri))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {_SAME_PAYLOAD}"]
    head += [f"WARC-Payload-Digest: sha256:{hashlib.sha256(payload).hexdigest()}",
             f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}",
             "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode("utf-8", "surrogatepass") + b"\r\n\r\n" + block + b"\r\n\r\n"


def members(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """The contents of a stream's gzip members, unpacked chunk by chunk; empty members are skipped."""
    unpacker, held = zlib.decompressobj(31), bytearray()
    started = False
    for chunk in chunks:
        while chunk:
            started = True
            held += unpacker.decompress(chunk)
            chunk = unpacker.unused_data
            if unpacker.eof:
                if held:
                    yield bytes(held)
                unpacker, held, started = zlib.decompressobj(31), bytearray(), False
    if started:
        raise ValueError("the archive ends inside a gzip member")


def _fields(lines: bytes) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (
        x.partition(":") for x in lines.decode("utf-8", "surrogatepass").split("\r\n")[1:])}


def parse_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """The WARC fields, HTTP fields and payload of a record, its length and digests checked."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = _fields(head)
    length = int(fields["content-length"])
    block = rest[:length]
    if not head.startswith(b"WARC/1.") or len(block) != length or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"record {fields.get('warc-record-id')} is not framed by its content length")
    http, _, payload = block.partition(b"\r\n\r\n")
    checks = [("warc-block-digest", block)] + [("warc-payload-digest", payload)] * (fields["warc-type"] == "response")
    for name, content in checks:
        if fields[name] != f"sha256:{hashlib.sha256(content).hexdigest()}":
            raise ValueError(f"record {fields.get('warc-record-id')} does not match its {name}")
    return fields, _fields(http), payload


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Writes a record per row of ``pages`` (``page_id``, ``url``, ``html``) to archives under ``path``."""
    written = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select("page_id", "url", F.coalesce(F.col("html"), F.lit("")).alias("html"))
    size, digest = F.octet_length("html"), F.sha2("html", 256)
    sizes = stored(
        rows.groupBy(digest.alias("digest")).agg(
            F.min("page_id").alias("response_id"), F.count("*").alias("rows"), F.max(size).alias("bytes")),
        "payload-digests")
    shared = stored(sizes.where((F.col("rows") > 1) & (F.col("bytes") >= min_revisit_bytes)).select("digest", "response_id"),
                    "shared-payloads")
    longest = sizes.agg(F.max("bytes")).first()[0] or 0

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for page_id, url, html, response_id in zip(*(batch[c] for c in ("page_id", "url", "html", "response_id"))):
                own, first = (None if pd.isna(x) else int(x) for x in (page_id, response_id))
                revisit = first if own is not None and first is not None and own != first else None
                data = record(own, url, html.encode("utf-8", "surrogatepass"), revisit, written)
                packed = _member(data) + (_member(b"") if len(data) >= 1 << 24 else b"")
                out.append(packed[:-1])
            yield pd.DataFrame({"member": out})

    # Nullable ids pass through pandas as strings, which keeps every digit.
    joined = rows.join(small_side(shared), digest == F.col("digest"), "left").select(
        F.col("page_id").cast("string"), "url", "html", F.col("response_id").cast("string"))
    (joined.mapInPandas(records, "member binary").select(F.col("member").cast("string"))
     .write.option("lineSep", "\0").option("maxRecordsPerFile", max(1, min(RECORDS_PER_FILE, FILE_BYTES // (longest + 1024))))
     .text(path))


def read_archives(spark: SparkSession, path: str, payloads: bool = False) -> DataFrame:
    """The records of all archives under ``path``; ``payloads`` adds the payload's bytes (null for revisits)."""

    def page(urn: str | None) -> int | None:
        number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for member in members(content[i:i + CHUNK] for i in range(0, len(content), CHUNK)):
                    fields, http, payload = parse_record(member)
                    kind = fields["warc-type"]
                    rows.append((page(fields["warc-record-id"]), fields.get("warc-target-uri"), kind,
                                 page(fields.get("warc-refers-to")), int(http["content-length"]),
                                 fields["warc-payload-digest"].removeprefix("sha256:"),
                                 *([payload if kind == "response" else None] if payloads else [])))
                    if payloads and len(rows) >= 256:
                        yield _frame(rows, payloads)
                        rows = []
                if rows:
                    yield _frame(rows, payloads)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    return files.mapInPandas(records, READ_SCHEMA + (", payload binary" if payloads else ""))


def _frame(rows: list[tuple], payloads: bool) -> pd.DataFrame:
    names = ["page_id", "uri", "record_type", "refers_to", "payload_bytes", "payload_digest"] + ["payload"] * payloads
    return pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all pages to WARC archives and returns the records read back from them."""
    path = run_dir(spark, "warc")
    write_archives(read_table(spark, data_dir, "pages"), path)
    return read_archives(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "uri")
