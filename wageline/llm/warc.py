"""Web archives: pages written as WARC records, and a reader that survives damage.

Pages with an equal payload are stored once; the others refer to it. The reader
checks every record. Where one fails, it looks for the next place from which a
whole record, or a whole compressed member, can be read, goes on there and
reports the bytes between as a gap.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wageline.session import run_dir
from wageline.sources.tables import read_table

#: Shorter payloads are always stored in full.
MIN_SHARED_BYTES = 100
#: Records of one archive file, and bytes from which a page has a file of its own. The reader
#: holds one file at a time, so their product bounds its memory, unless a single page is longer.
FILE_RECORDS, LONG_PAGE = 500, 1 << 18
#: Compressed bytes that are unpacked, and payload bytes that are handed on, at once.
BLOCK_BYTES, STEP_BYTES = 1 << 16, 8 << 20

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_MEMBER = b"\x1f\x8b\x08"


def write_archives(pages: DataFrame, path: str) -> None:
    """Writes one record per row of page_id, url and html, as UTF-8, to WARC files under ``path``.

    Of equal payloads of at least ``MIN_SHARED_BYTES``, the one with the least
    page_id is a response and the others are revisits of it; a repeated row
    repeats its response. Null html is an empty payload.
    """
    spark = pages.sparkSession
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("payload"),
                        F.sha2(payload.cast("binary"), 256).alias("digest"),
                        F.octet_length(payload).cast("long").alias("n_bytes"))
    shared = run_dir(spark, "warc_shared")
    (rows.where(F.col("n_bytes") >= MIN_SHARED_BYTES).groupBy("digest")
     .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n"), F.max("n_bytes").alias("bytes"))
     .where((F.col("n") > 1) | (F.col("bytes") >= LONG_PAGE))
     .select("digest", "first_id", "bytes").write.parquet(shared))
    # Read from files, so that Spark knows the size and broadcasts only a small list.
    known = spark.read.parquet(shared)
    stored = rows.join(known.select("digest", "first_id"), "digest", "left")
    revisit = F.col("first_id").isNotNull() & ~F.col("first_id").eqNullSafe(F.col("page_id"))

    def line(name: str, *value) -> F.Column:
        return F.concat(F.lit(f"{name}: "), *value, F.lit("\r\n"))

    urn = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("none")), F.lit(">"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
                    line("Content-Length", F.col("n_bytes")), F.lit("\r\n"))
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("payload")))
    address = F.regexp_replace("url", r"[\r\n]+", " ")
    record = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", urn("page_id")),
        line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.when(F.col("url").isNotNull(), line("WARC-Target-URI", address)).otherwise(""),
        line("WARC-Payload-Digest", F.lit("sha256:"), F.col("digest")),
        F.when(revisit, F.concat(line("WARC-Refers-To", urn("first_id")), line("WARC-Profile", F.lit(_PROFILE))))
        .otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        line("Content-Length", F.octet_length(block)), F.lit("\r\n"), block)
    is_long = F.col("n_bytes") >= LONG_PAGE
    parts = [(~is_long, FILE_RECORDS)] + [(is_long, 1)] * (not known.where(F.col("bytes") >= LONG_PAGE).isEmpty())
    for part, records in parts:
        # Each record ends with two line ends, which the writer adds.
        stored.where(part).select(record.alias("value")).write.mode("append").option("lineSep", "\r\n\r\n") \
            .option("maxRecordsPerFile", records).text(path)


@dataclass
class Record:
    """A record of an archive, or a gap: bytes that belong to no readable record."""

    offset: int
    length: int
    kind: str
    fields: dict[str, str] = field(default_factory=dict)
    payload: bytes = b""


def _fields(head: bytes) -> dict[str, str]:
    """Header lines by lower-case name; a line that starts with white space goes on with the last."""
    out, last = {}, ""
    for text in head.decode("utf-8", "replace").split("\r\n"):
        if text[:1] in (" ", "\t") and last:
            out[last] += " " + text.strip()
        elif ":" in text:
            last, value = text.split(":", 1)
            last = last.strip().lower()
            out[last] = value.strip()
    return out


def _record(data: bytes, at: int) -> Record | None:
    """The record at ``at`` if it is whole and its payload fits its digest."""
    start = _VERSION.match(data, at)
    head_end = data.find(b"\r\n\r\n", at) if start else -1
    if head_end < 0:
        return None
    fields = _fields(data[start.end():head_end])
    if not fields.get("content-length", "").isdigit():
        return None
    end = head_end + 4 + int(fields["content-length"])
    if data[end:end + 4] != b"\r\n\r\n":
        return None
    block = data[head_end + 4:end]
    http, found, payload = block.partition(b"\r\n\r\n")
    if not fields.get("content-type", "").startswith("application/http") or not found:
        http, payload = b"", block
    kind = fields.get("warc-type", "")
    digest = fields.get("warc-payload-digest", "")
    if kind == "response" and digest.startswith("sha256:") \
            and hashlib.sha256(payload).hexdigest() != digest[7:].lower():
        return None
    fields |= {f"http-{k}": v for k, v in _fields(http).items()}
    return Record(at, end + 4 - at, kind, fields, payload)


def _member(data: bytes, at: int) -> tuple[bytes, int] | None:
    """The content of the compressed member at ``at`` and its end, if it is whole."""
    stream, parts = zlib.decompressobj(31), []
    try:
        while at < len(data) and not stream.eof:
            parts.append(stream.decompress(data[at:at + BLOCK_BYTES]))
            at = min(at + BLOCK_BYTES, len(data))
    except zlib.error:
        return None
    return (b"".join(parts), at - len(stream.unused_data)) if stream.eof else None


def read_records(data: bytes) -> Iterator[Record]:
    """All records of an archive, plain or compressed by record, with gaps where it is damaged."""
    at = lost = 0
    while at < len(data):
        if data.startswith(_MEMBER, at):
            member = _member(data, at)
            found = list(read_records(member[0])) if member else []
            end = member[1] if member else at
            found = [Record(at, end - at, r.kind, r.fields, r.payload) for r in found]
        else:
            record = _record(data, at)
            found, end = ([record], at + record.length) if record else ([], at)
        if end > at:
            if lost < at:
                yield Record(lost, at - lost, "gap")
            yield from found
            at = lost = end
            continue
        version, member_at = _VERSION.search(data, at + 1), data.find(_MEMBER, at + 1)
        places = [p for p in (version.start() if version else -1, member_at) if p > at]
        at = min(places, default=len(data))
    if lost < len(data):
        yield Record(lost, len(data) - lost, "gap")


def _steps(records: Iterable[Record]) -> Iterator[list[Record]]:
    """The records in lists of about ``STEP_BYTES``."""
    step, held = [], 0
    for record in records:
        step.append(record)
        held += len(record.payload)
        if held >= STEP_BYTES:
            yield step
            step, held = [], 0
    yield step


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record or gap of the archives under ``path``.

    Columns: file, offset and length (of the record, or of its compressed
    member), kind (``gap`` for quarantined bytes), fields (header values by
    lower-case name, those of an HTTP header with ``http-`` before) and payload.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            files_ = zip(batch.column("path").to_pylist(), batch.column("content"))
            for name, records in ((name, step) for name, data in files_ for step in _steps(read_records(data.as_py()))):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(records), pa.string()),
                     pa.array([r.offset for r in records], pa.int64()),
                     pa.array([r.length for r in records], pa.int64()),
                     pa.array([r.kind for r in records], pa.string()),
                     pa.array([list(r.fields.items()) for r in records], pa.map_(pa.string(), pa.string())),
                     pa.array([r.payload for r in records], pa.binary())],
                    names=["file", "offset", "length", "kind", "fields", "payload"])

    return files.mapInArrow(run, "file string, offset long, length long, kind string, "
                                 "fields map<string,string>, payload binary")


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """What the archives under ``path`` hold of each page, revisited payloads by their digest and size.

    A page without an id has null; repeated pages have a row each.
    """
    field_ = lambda name: F.col("fields")[name]
    page = lambda name: F.regexp_extract(field_(name), r"^<urn:page:(-?\d+)>$", 1)
    number = lambda name: F.when(page(name) != "", page(name).cast("long"))
    revisit = F.col("kind") == "revisit"
    return read_archives(spark, path).where(F.col("kind").isin("response", "revisit")).select(
        number("warc-record-id").alias("page_id"),
        F.when(revisit, field_("http-content-length").cast("long")).otherwise(F.octet_length("payload"))
        .cast("long").alias("payload_bytes"),
        F.when(revisit, F.replace(field_("warc-payload-digest"), F.lit("sha256:"), F.lit("")))
        .otherwise(F.sha2("payload", 256)).alias("payload_digest"),
        F.col("kind").alias("record_type"),
        F.when(revisit, number("warc-refers-to")).alias("refers_to"))


def warc_query(spark: SparkSession, folder: str) -> DataFrame:
    """Writes every page to WARC files and reads them back."""
    path = run_dir(spark, "warc")
    write_archives(read_table(spark, folder, "pages"), path)
    return archived_pages(spark, path)
