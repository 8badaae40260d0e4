"""Web archives (WARC): writing pages, and putting segmented records together again.

Pages are written as response records with a chunked HTTP body. A page whose
payload equals that of an earlier one is written as a revisit record without a
body. Blocks above a size limit are segmented: the first segment keeps the
record's type, the others are continuation records that name it as origin.

Reading groups the segments by origin, orders them by segment number, checks
the stated total length and decodes the chunked framing. Archives are plain
text files to Spark, since headers are ASCII and pages are UTF-8: the two line
breaks that end a WARC record are the line separator.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tallyspark.llm.storage import shared_path, stored

SEGMENT_BYTES = 64 * 1024
CHUNK_BYTES = 8 * 1024
#: Payload bytes of one archive, about.
ARCHIVE_BYTES = 128 * 1024 * 1024
REVISIT_BYTES = 100

_BREAK = "\r\n"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"

_SEGMENT = T.StructType(
    [
        T.StructField("origin", T.StringType()),
        T.StructField("segment", T.LongType()),
        T.StructField("type", T.StringType()),
        T.StructField("uri", T.StringType()),
        T.StructField("refers_to", T.StringType()),
        T.StructField("total_length", T.LongType()),
        T.StructField("block", T.BinaryType()),
    ]
)
_RECORD = T.StructType(
    [
        T.StructField("record_id", T.StringType()),
        T.StructField("record_type", T.StringType()),
        T.StructField("uri", T.StringType()),
        T.StructField("refers_to", T.StringType()),
        T.StructField("payload", T.BinaryType()),
        T.StructField("complete", T.BooleanType()),
    ]
)


def _cut(text: str, most: int) -> Iterator[str]:
    """``text`` in pieces of ``most`` UTF-8 bytes at most, never inside a character."""
    data, at = text.encode(), 0
    while at < len(data):
        end = min(at + most, len(data))
        while end < len(data) and data[end] & 0xC0 == 0x80:
            end -= 1
        yield data[at:end].decode()
        at = end


def chunked(body: str, chunk_bytes: int = CHUNK_BYTES) -> str:
    """``body`` in HTTP's chunked transfer framing."""
    return "".join(f"{len(c.encode()):x}{_BREAK}{c}{_BREAK}" for c in _cut(body, chunk_bytes)) + f"0{_BREAK}{_BREAK}"


def dechunked(body: bytes) -> bytes | None:
    """The content of a chunked body; None if the framing is broken or cut short."""
    out, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0:
        size = re.match(rb"\s*([0-9a-fA-F]+)\s*(;|$)", body[at:end])
        if not size:
            return None
        n, at = int(size[1], 16), end + 2
        if n == 0:
            return b"".join(out)
        if body[at + n : at + n + 2] != b"\r\n":
            return None
        out.append(body[at : at + n])
        at += n + 2
    return None


def _records(page: dict, segment_bytes: int) -> Iterator[str]:
    """The WARC records of one page, without the two line breaks that end each."""
    revisit = page["response_id"] is not None
    block = _HTTP_HEAD if revisit else _HTTP_HEAD + chunked(page["payload"])
    parts = list(_cut(block, segment_bytes))
    uri = re.sub(r"[\x00-\x20\x7f]", lambda m: quote(m[0]), page["uri"] or "")
    for number, part in enumerate(parts, 1):
        first = number == 1
        head = {
            "WARC-Type": ("revisit" if revisit else "response") if first else "continuation",
            "WARC-Record-ID": page["record_id"] if first else f"{page['record_id'][:-1]}:{number}>",
            "WARC-Date": "1970-01-01T00:00:00Z",
            "WARC-Target-URI": uri,
            "WARC-Payload-Digest": f"sha256:{page['digest']}",
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": str(len(part.encode())),
        }
        if revisit:
            head["WARC-Refers-To"] = page["response_id"]
            head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        if len(parts) > 1:
            head["WARC-Segment-Number"] = str(number)
            if not first:
                head["WARC-Segment-Origin-ID"] = page["record_id"]
            if number == len(parts):
                head["WARC-Segment-Total-Length"] = str(len(block.encode()))
        yield f"WARC/1.1{_BREAK}" + "".join(f"{k}: {v}{_BREAK}" for k, v in head.items()) + _BREAK + part


def parse_archive(data: bytes) -> Iterator[dict]:
    """The records of an archive as segments; an unsegmented record is its own only segment.

    Compressed archives are unpacked on the way, one record at a time.
    """
    stream = gzip.open(io.BytesIO(data)) if data[:2] == b"\x1f\x8b" else io.BytesIO(data)
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        head = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode(errors="replace").partition(":")
            head[name.strip().lower()] = value.strip()
        total = head.get("warc-segment-total-length")
        yield {
            "origin": head.get("warc-segment-origin-id") or head.get("warc-record-id"),
            "segment": int(head.get("warc-segment-number") or 0),
            "type": head.get("warc-type"),
            "uri": head.get("warc-target-uri"),
            "refers_to": head.get("warc-refers-to"),
            "total_length": int(total) if total else None,
            "block": stream.read(int(head.get("content-length") or 0)),
        }


def assemble(segments: list[dict]) -> dict:
    """One record from its segments, which are ordered here; incomplete ones have no payload."""
    unique = {s["segment"]: s for s in segments}
    ordered = [unique[n] for n in sorted(unique)]
    first, block = ordered[0], b"".join(s["block"] for s in ordered)
    total = next((s["total_length"] for s in ordered if s["total_length"] is not None), None)
    whole = [s["segment"] or 1 for s in ordered] == list(range(1, len(ordered) + 1))
    whole = whole and (total == len(block) if total is not None or len(ordered) > 1 else True)
    head, _, body = block.partition(b"\r\n\r\n")
    payload = body
    if re.search(rb"(?im)^transfer-encoding:\s*chunked\s*$", head) and first["type"] != "revisit":
        payload = dechunked(body)
    complete = whole and payload is not None
    return {
        "record_id": first["origin"],
        "record_type": first["type"],
        "uri": first["uri"],
        "refers_to": first["refers_to"],
        "payload": payload if complete else None,
        "complete": complete,
    }


def record_id(page_id: F.Column, own: F.Column) -> F.Column:
    """The WARC record id of a page: its own id, if it has one, and what tells its record from others of that id."""
    named = F.concat(F.lit("<urn:page:"), F.url_encode(page_id.cast("string")), F.lit(":"), own, F.lit(">"))
    return F.coalesce(named, F.concat(F.lit("<urn:row:"), own, F.lit(">")))


def page_id_of(record: F.Column) -> F.Column:
    """The page id within a record id, as text; null for a page without one."""
    pattern = "^<urn:page:([^:>]*):[0-9a-f]+>$"
    return F.when(record.rlike(pattern), F.url_decode(F.regexp_extract(record, pattern, 1)))


def write_archives(
    pages: DataFrame,
    path: str,
    id_col: str = "page_id",
    uri_col: str = "url",
    payload_col: str = "html",
    revisit_bytes: int = REVISIT_BYTES,
    segment_bytes: int = SEGMENT_BYTES,
) -> None:
    """Write a record per page to compressed archives below ``path``, a new folder.

    Among pages with equal payloads of at least ``revisit_bytes`` bytes that
    with the smallest id is a response and the others revisit it. A null
    payload is empty. Every row has a record of its own, also if page ids repeat
    or are null.
    """
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    own = pages.select(F.col(id_col).alias("id"), F.col(uri_col).cast("string").alias("uri"), payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    # Without the payloads: how many rows have an id and a payload in common.
    alike = stored(
        own.groupBy("digest", F.octet_length("payload").alias("bytes"), F.struct(F.col("id").isNull().alias("unnamed"), "id").alias("page")).agg(F.count(F.lit(1)).alias("rows")),
        "page-digests",
    )
    total = alike.agg(F.sum(F.col("bytes") * F.col("rows")).alias("bytes"), F.sum("rows").alias("rows")).first()
    firsts = stored(
        alike.filter(F.col("bytes") >= revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page").alias("first"), F.min_by("rows", "page").alias("firsts"), F.sum("rows").alias("rows"))
        .filter("rows > 1")
        .select("digest", F.col("first.id").alias("first_id"), "firsts"),
        "repeated-pages",
    )
    is_first = F.col("firsts").isNotNull() & F.col("id").eqNullSafe(F.col("first_id"))
    joined = own.join(firsts, "digest", "left").withColumn("response", is_first)
    # Rows that share both id and payload are told apart by a number; elsewhere nothing is moved for it.
    tied = F.col("response") & (F.col("firsts") > 1)
    one = F.row_number().over(Window.partitionBy("digest").orderBy("uri")) == 1
    decided = joined.filter(~tied).unionByName(joined.filter(tied).withColumn("response", one))
    revisits = F.col("firsts").isNotNull() & ~F.col("response")
    described = decided.select(
        record_id(F.col("id"), F.when(F.col("response"), F.col("digest")).otherwise(F.monotonically_increasing_id().cast("string"))).alias("record_id"),
        F.when(revisits, record_id(F.col("first_id"), F.col("digest"))).alias("response_id"),
        "uri",
        "digest",
        F.when(~revisits, F.col("payload")).alias("payload"),
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256).to_pylist()
                yield pa.RecordBatch.from_pydict({"value": [r for page in rows for r in _records(page, segment_bytes)]})

    (
        described.mapInArrow(write, "value string")
        .write.option("lineSep", _BREAK * 2)
        .option("compression", "gzip")
        .option("maxRecordsPerFile", max(1, ARCHIVE_BYTES * (total.rows or 0) // max(total.bytes or 0, 1)))
        .text(path)
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives below ``path``, put together from their segments.

    Columns: record_id, record_type, uri, refers_to, payload (the decoded HTTP
    body) and complete. A record that lacks a segment, whose length differs
    from the stated total, or whose framing is broken is returned without a
    payload and ``complete`` false. Only the segments of records that have
    several are moved between tasks. A task holds one compressed archive.
    """
    arrow_segment, arrow_record = to_arrow_schema(_SEGMENT), to_arrow_schema(_RECORD)

    def parsed(batches: Iterator[pa.RecordBatch], segmented: bool, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column("content"):
                held, size = [], 0
                for segment in parse_archive(data.as_py()):
                    if (segment["segment"] > 0) != segmented:
                        continue
                    held.append(segment if segmented else assemble([segment]))
                    size += len(segment["block"])
                    if size > 4_000_000:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, schema)

    def join_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256).to_pylist()
                yield pa.RecordBatch.from_pylist([assemble(r["segments"]) for r in rows], arrow_record)

    files = spark.read.format("binaryFile").load(path).select("content")
    single = files.mapInArrow(lambda batches: parsed(batches, False, arrow_record), _RECORD)
    segments = files.mapInArrow(lambda batches: parsed(batches, True, arrow_segment), _SEGMENT)
    grouped = segments.groupBy("origin").agg(F.collect_list(F.struct(*_SEGMENT.names)).alias("segments"))
    return single.unionByName(grouped.select("segments").mapInArrow(join_segments, _RECORD))


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Archive ``pages``, read the archives back, and describe each page's record.

    Columns: page_id, payload_bytes, payload_digest (hex SHA-256), record_type
    and refers_to (the page that a revisit repeats). A revisit's size and
    digest are those of the response that it refers to.
    """
    path = shared_path(pages.sparkSession, "archives")
    write_archives(pages, path)
    records = stored(
        read_archives(pages.sparkSession, path).select(
            "record_id", "record_type", "refers_to", F.octet_length("payload").cast("long").alias("bytes"), F.sha2("payload", 256).alias("digest")
        ),
        "archive-records",
    )
    responses = records.filter("record_type = 'response'").select(F.col("record_id").alias("refers_to"), F.struct("bytes", "digest").alias("response"))
    revisit = F.col("record_type") == "revisit"
    kind = pages.schema["page_id"].dataType
    return records.join(responses, "refers_to", "left").select(
        page_id_of(F.col("record_id")).cast(kind).alias("page_id"),
        F.when(revisit, F.col("response.bytes")).otherwise(F.col("bytes")).alias("payload_bytes"),
        F.when(revisit, F.col("response.digest")).otherwise(F.col("digest")).alias("payload_digest"),
        "record_type",
        page_id_of(F.col("refers_to")).cast(kind).alias("refers_to"),
    )
