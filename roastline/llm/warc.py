"""Web archives: written so that equal payloads are stored once, read so that damage costs only what it hits.

Archives are plain WARC files written by Spark itself. The reader checks every record;
where a check fails it looks for the next version line or compressed member from which
a whole record can be read, and reports the bytes between as a gap with the reason.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roastline.functions.storage import checkpoint_dir
from roastline.llm.columns import map_arrow, text_bytes, written

#: Records in a file at most.
FILE_RECORDS = 10_000
#: Shares into which the rows of one payload are dealt.
SHARES = 32
#: Payload bytes that the reader hands on at a time.
READ_BYTES = 4 << 20

#: Bytes that are unpacked at a time where a member is damaged.
UNPACK_BYTES = 1 << 14

_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_GZIP = b"\x1f\x8b\x08"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_SCHEMA = "file string, start long, end long, reason string, type string, record_id string, uri string, refers_to string, digest string, payload_bytes long, payload binary"


def base32_sha1(data: Column) -> Column:
    """Upper-case base32 SHA-1, from five hexadecimal digits to four characters at a time."""
    sha = F.sha1(data)
    groups = [F.lpad(F.conv(F.substring(sha, 1 + 5 * k, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """``id`` and ``first`` of rows whose payload also belongs to a smaller id; of rows that share an id, one counts."""
    small = pages.filter(F.length("payload") >= min_bytes).select("id", "digest")
    first = small.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("rows")).filter("rows > 1")
    dealt = first.select("digest", "first", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))).alias("share"))
    return small.withColumn("share", F.pmod(F.xxhash64("id"), F.lit(SHARES)).cast("int")).join(dealt, ["digest", "share"]).filter("id != first").select("id", "first").distinct()


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> None:
    """Write one record per row to WARC files in a new folder.

    Of records with equal payloads of at least ``min_bytes``, that with the smallest id is
    a response and the others refer to it. A null payload is empty; a null address is left
    out; a row without an id is always a response. An empty table gives no records.
    """
    payload = text_bytes(html_column)
    rows = pages.select(F.col(id_column).cast("long").alias("id"), F.col(url_column).cast("string").alias("url"), payload.alias("payload"), base32_sha1(payload).alias("digest"))
    # Written first, so that Spark knows its size and moves the pages only if it is large.
    rows = rows.join(written(revisits(rows, min_bytes)), "id", "left")
    name = lambda c: F.concat(F.lit("<urn:page:"), c.cast("string"), F.lit(">"))
    line = lambda key, value: F.coalesce(F.concat(F.lit(f"{key}: "), value, F.lit("\r\n")), F.lit(""))
    again = F.col("first").isNotNull()
    body = F.when(again, F.lit(b"")).otherwise(F.col("payload"))
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(again, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.coalesce(name(F.col("id")), F.concat(F.lit("<urn:uuid:"), F.uuid(), F.lit(">")))),
        line("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7f]+", "%20")),
        line("WARC-Refers-To", name(F.col("first"))),
        line("WARC-Profile", F.when(again, F.lit(_PROFILE))),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        line("WARC-Payload-Length", F.length("payload").cast("string")),
        line("Content-Type", F.lit("text/html; charset=utf-8")),
        line("Content-Length", F.length(body).cast("string")),
        F.lit("\r\n"),
    )
    record = F.concat(head.cast("binary"), body, F.lit(b"\r\n"))
    rows.select(record.cast("string")).write.option("lineSep", "\r\n").option("maxRecordsPerFile", FILE_RECORDS).text(folder)


def _record(data: bytes, at: int) -> tuple[int, dict[str, str], bytes]:
    """End, headers and payload of the record at a place; ValueError if a check fails."""
    version = _VERSION.match(data, at)
    if not version:
        raise ValueError("no version line")
    end = data.find(b"\r\n\r\n", at)
    if end < 0:
        raise ValueError("headers do not end")
    pairs = (line.partition(":") for line in data[version.end() : end].decode("utf-8", "replace").split("\r\n"))
    headers = {key.strip().lower(): value.strip() for key, _, value in pairs}
    length = headers.get("content-length", "")
    if not re.fullmatch("[0-9]{1,18}", length):
        raise ValueError("no length")
    body = data[end + 4 : end + 4 + int(length)]
    stop = end + 4 + int(length)
    if data[stop : stop + 4] != b"\r\n\r\n":
        raise ValueError("record does not end where its length says")
    digest = headers.get("warc-payload-digest", "")
    if headers.get("warc-type") == "response" and digest.startswith("sha1:") and digest[5:] != base64.b32encode(hashlib.sha1(body).digest()).decode():
        raise ValueError("payload does not match its digest")
    return stop + 4, headers, body


def _member(data: bytes, at: int) -> tuple[int | None, bytes, str | None]:
    """End and content of the compressed member at a place, and what is wrong with it.

    A damaged member gives what can be unpacked up to the damage, and one that is cut off
    all that is there; the end of neither is known.
    """
    unpack, view = zlib.decompressobj(31), memoryview(data)[at:]
    try:
        content = unpack.decompress(view)
        return (len(data) - len(unpack.unused_data), content, None) if unpack.eof else (None, content, "member does not end")
    except zlib.error:
        pass
    unpack, parts, step = zlib.decompressobj(31), [], UNPACK_BYTES
    before = unpack.copy()
    while view and not unpack.eof:
        try:
            parts.append(unpack.decompress(view[:step]))
            view, before = view[step:], unpack.copy() if step > 1 else before
        except zlib.error:
            if step == 1:
                break
            unpack, step = before, 1
    return None, b"".join(parts), "damaged member"


def _next_place(data: bytes, at: int) -> int:
    """Where the next record or member may start, or the end of the data."""
    version = _VERSION.search(data, at)
    return min((x for x in (version.start() if version else -1, data.find(_GZIP, at)) if x >= 0), default=len(data))


def salvage(data: bytes, packed: bool = True) -> Iterator[tuple[int, int, str | None, dict[str, str], bytes]]:
    """Records of an archive in order, and the gaps between them, as start, end, reason, headers, payload.

    ``reason`` tells why a gap could not be read and is None for records. The good records
    of a compressed member come out even if others in it or its end are damaged; the whole
    member is then also a gap. Unless ``packed``, no compressed members are looked for.
    """
    at, bad, why = 0, None, ""
    while at < len(data):
        fault = None
        if packed and data.startswith(_GZIP, at):
            end, content, fault = _member(data, at)
            inside = list(salvage(content, packed=False))
            found = [(headers, body) for _, _, reason, headers, body in inside if reason is None]
            fault = fault or next((reason for _, _, reason, _, _ in inside if reason), None)
            end = _next_place(data, at + 1) if end is None else end
        else:
            try:
                end, headers, body = _record(data, at)
                found = [(headers, body)]
            except ValueError as error:
                found, fault = [], str(error)
        if not found and fault:
            if bad is None:
                bad, why = at, fault
            at = _next_place(data, at + 1)
            continue
        if bad is not None:
            yield bad, at, why, {}, b""
            bad = None
        for headers, body in found:
            yield at, end, None, headers, body
        if fault:
            yield at, end, fault, {}, b""
        at = end
    if bad is not None:
        yield bad, len(data), why, {}, b""


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([(n, {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[t]) for n, t in (x.split() for x in _SCHEMA.split(", "))])
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content")):
            rows, held = [], 0
            for start, end, reason, headers, body in salvage(content.as_py()):
                length = headers.get("warc-payload-length", "")
                rows.append({
                    "file": path.as_py(), "start": start, "end": end, "reason": reason, "type": headers.get("warc-type"), "record_id": headers.get("warc-record-id"),
                    "uri": headers.get("warc-target-uri"), "refers_to": headers.get("warc-refers-to"), "digest": headers.get("warc-payload-digest", "").removeprefix("sha1:") or None,
                    "payload_bytes": int(length) if length.isdecimal() else len(body), "payload": body,
                })
                held += len(body)
                if held > READ_BYTES or len(rows) >= 5000:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the archives in a folder, plain or compressed by record, and the gaps between them.

    ``reason`` is null for records; for gaps it says what failed, and ``start`` and ``end``
    are the quarantined bytes of ``file``. ``payload_bytes`` of a revisit is that of the
    payload it refers to.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "[!_.]*").load(folder).filter("length > 0")
    return map_arrow(files.select("path", "content"), _read, _SCHEMA)


def archive_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every page is stored in the archives written for the whole table."""
    folder = os.path.join(checkpoint_dir(spark), f"archives-{uuid.uuid4().hex}")
    write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), folder)
    page = lambda c: F.nullif(F.regexp_extract(c, "^<urn:page:(-?[0-9]+)>$", 1), F.lit("")).cast("long")
    return read_archives(spark, folder).filter("reason IS NULL").select(
        page("record_id").alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"), F.col("type").alias("record_type"), page("refers_to").alias("refers_to")
    )
