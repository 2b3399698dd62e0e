"""Web archives: a WARC writer with revisit records and a reader that salvages damaged files."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.functions.grouping import broadcast_if_small
from driftline.llm.common import work_table

HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
NEXT = re.compile(rb"WARC/1\.[01]\r\n|\x1f\x8b\x08")
RECORD_ID = "urn:page:"
FILE_BYTES = 256 << 20  # about the most payload bytes in one file
FILE_RECORDS = 20_000
FLUSH_BYTES = 8 << 20
INFLATE_BYTES = 1 << 16
ROWS = ("path string, offset long, length long, gap string, type string, record_id string, uri string, "
        "refers_to string, payload_bytes long, payload_digest string, payload binary")


def base32_sha1(data: Column) -> Column:
    """Upper-case base32 of the SHA-1: five hex digits are four digits of base 32, spelt with other letters."""
    digest = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digest, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0, date: str = "2025-01-01T00:00:00Z") -> None:
    """Write one record per row of (page_id, url, html) to WARC/1.1 files under ``path``.

    Of pages with equal payloads of at least ``min_bytes``, the one with the smallest page_id is a response record and
    the others are revisits that refer to it and carry no payload.  Spark's text writer makes the files, on any file
    system and safe against lost tasks: a record's text plus the line separator is the record as the format wants it.
    Pages are written by size, large ones in files of fewer records, so no file has much more than FILE_BYTES.

    A null html is an empty payload; a null url gives no target; repeated rows with the smallest page_id are each a
    response, and so are rows without a page_id unless an equal page has one.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        html.alias("html")).withColumn("digest", base32_sha1(F.col("html").cast("binary")))
    groups = (rows.where(F.octet_length("html") >= min_bytes).groupBy("digest")
              .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").select("digest", "first"))
    rows = rows.join(broadcast_if_small(work_table(groups, "payloads"), 8 << 20), "digest", "left")
    revisit = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("page_id"))
    block = F.concat(F.lit(HTTP), F.when(revisit, "").otherwise(F.col("html")))
    ident = lambda c: F.concat(F.lit(f"<{RECORD_ID}"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    header = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), ident("page_id")), F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]", "%0A")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), ident("first"))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.concat(F.lit("WARC-Payload-Length: "), F.octet_length("html").cast("string")),
        F.concat(F.lit("WARC-Block-Digest: sha1:"), base32_sha1(F.col("block").cast("binary"))),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length("block").cast("string")))
    # Pages of size class k have up to 8**k times the bytes that FILE_RECORDS of them can have in a file.
    size = F.greatest(F.lit(0), F.ceil(F.log(8.0, F.octet_length("html") * F.lit(FILE_RECORDS / FILE_BYTES)))).cast("int")
    size = F.when(F.octet_length("html") > 0, size).otherwise(0)
    records = rows.withColumn("block", block).select(F.concat(header, F.lit("\r\n\r\n"), "block").alias("value"), size.alias("size"))
    sizes = pages.select(html.alias("html")).select(size.alias("size")).distinct().collect()
    for k in sorted({0, *(r.size for r in sizes)}):
        (records.where(F.col("size") == k).select("value").write.option("lineSep", "\r\n\r\n")
         .option("maxRecordsPerFile", max(1, FILE_RECORDS >> 3 * k)).text(f"{path}/size={k}"))


def _sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record(data: bytes, at: int) -> tuple[int, dict[str, str], bytes] | str:
    """End, headers and block of the record at ``at``, or what is wrong with it."""
    if not NEXT.match(data, at) or data[at:at + 4] != b"WARC":
        return "no version line"
    head = data.find(b"\r\n\r\n", at)
    if head < 0:
        return "header without end"
    fields = {}
    for line in data[at:head].split(b"\r\n")[1:]:
        name, _, value = line.partition(b":")
        fields[name.strip().lower().decode("latin-1")] = value.strip().decode("utf-8", "replace")
    if not fields.get("content-length", "").isdigit():
        return "no content length"
    start, end = head + 4, head + 4 + int(fields["content-length"])
    if data[end:end + 4] != b"\r\n\r\n":
        return "wrong content length"
    block, digest = data[start:end], fields.get("warc-block-digest", "")
    if digest.lower().startswith("sha1:") and digest[5:].upper() != _sha1(block):
        return "wrong block digest"
    return end + 4, fields, block


def _inflate(data: bytes, at: int) -> tuple[bytes, int, str | None]:
    """Content and end of the gzip member at ``at``; of a damaged one what can be read, and what is wrong with it."""
    member, parts, view = zlib.decompressobj(31), [], memoryview(data)
    while at < len(data) and not member.eof:
        before, piece = member.copy(), view[at:at + INFLATE_BYTES]
        try:
            parts.append(member.decompress(piece))
        except zlib.error:
            try:
                for i in range(len(piece)):
                    parts.append(before.decompress(piece[i:i + 1]))
            except zlib.error:
                return b"".join(parts), at + i, "damaged gzip member"
        at += len(piece)
    return b"".join(parts), at - len(member.unused_data), None if member.eof else "gzip member without end"


def salvage(data: bytes, packed: bool = True) -> Iterator[tuple[int, int, str | None, dict[str, str], bytes]]:
    """(offset, length, gap, headers, block) of all sound records of an archive file and of the gaps between them.

    Records stand plain or, when ``packed``, in gzip members.  When a length, digest or checksum fails, the search goes
    on at the next version line or gzip member that reads well; the bytes passed over are one gap, with the first reason.

    All that a gzip member holds has the member's offset and length.  A damaged member is a gap, after the records that
    still could be read from it; where its checksum fails, those are only records whose own digest is right.
    """
    at, gap, reason = 0, None, None
    while at < len(data):
        if packed and data[at:at + 3] == b"\x1f\x8b\x08":
            content, end, wrong = _inflate(data, at)
            inside = [(why, fields, block) for _, _, why, fields, block in salvage(content, False)]
            if wrong:
                inside = [x for x in inside if not x[0] and (
                    wrong != "damaged gzip member" or x[1].get("warc-block-digest", "").lower().startswith("sha1:"))]
            elif all(why for why, *_ in inside):
                wrong, inside = inside[0][0] if inside else "no version line", []
        else:
            found = _record(data, at)
            wrong, inside = (found, []) if isinstance(found, str) else (None, [(None, *found[1:])])
            end = at if wrong else found[0]
        if inside and gap is not None:
            yield gap, at - gap, reason, {}, b""
            gap = None
        for why, fields, block in inside:
            yield at, end - at, why, fields, block
        if wrong:
            if gap is None:
                gap, reason = at, wrong
            match = NEXT.search(data, at + 1)
            at = match.start() if match else len(data)
        else:
            at = end
    if gap is not None:
        yield gap, len(data) - gap, reason, {}, b""


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record of the archives under ``path`` and per quarantined gap (``gap`` tells why).

    Payloads are response bodies without their HTTP header; their size and digest are measured where the record has
    the payload and taken from its header in revisits.  ``payloads=False`` leaves the bodies out.  Spark splits the
    work by file, so a file has to fit into a task's memory, unpacked; ``write_archives`` sees to that.  An empty file gives no rows.
    """
    def scan(batches):
        rows, size = [], 0
        for batch in batches:
            for name, data in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
                for offset, length, gap, fields, block in salvage(data or b""):
                    kind = fields.get("warc-type")
                    body = block.partition(b"\r\n\r\n")[2] if "application/http" in fields.get("content-type", "") else block
                    if kind == "revisit":
                        n, digest = fields.get("warc-payload-length"), fields.get("warc-payload-digest", "")[5:]
                    else:
                        n, digest = len(body), _sha1(body)
                    plain = lambda k: fields[k].strip("<>") if k in fields else None
                    rows.append((name, offset, length, gap, kind, plain("warc-record-id"), fields.get("warc-target-uri"),
                                 plain("warc-refers-to"), None if gap or n is None else int(n), None if gap else digest,
                                 body if payloads and not gap else None))
                    size += 500 + len(body) * payloads
                    if size > FLUSH_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    names = [c.split()[0] for c in ROWS.split(", ")]
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    types = [kinds[c.split()[1]] for c in ROWS.split(", ")]
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(scan, ROWS)


def page_of(record: str) -> Column:
    """The page_id in a record's id as ``write_archives`` makes it."""
    return F.nullif(F.regexp_extract(record, f"^{RECORD_ID}(-?[0-9]*)$", 1), F.lit("")).cast("long")
