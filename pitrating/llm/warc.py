"""Web archives: write pages as WARC records and put segmented records together again.

Writing: every page becomes an HTTP response in chunked transfer framing. A
response longer than one segment is cut into a first record and continuation
records. A page whose payload an earlier page already has becomes a revisit
record without a payload. Spark's text writer stores the archives, so any file
system that Spark can write to will do.

Reading: whole records are decoded where they are read. Only the records of
cut responses are shuffled, grouped by the id of their first record.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitrating.llm.shared import join_measured

SEGMENT_BYTES = 64 * 1024
CHUNK_BYTES = 16 * 1024
# Records of an archive file: with SEGMENT_BYTES this bounds the size of a file.
FILE_RECORDS = 4_000
RECORD_END = "\r\n\r\n"

PAGE_SCHEMA = (
    "page_id bigint, url string, payload binary, payload_bytes bigint, payload_digest string, "
    "record_type string, refers_to bigint"
)
SEGMENT_SCHEMA = "origin string, segment int, total_length bigint, head binary, block binary"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def to_chunks(body: bytes, size: int = CHUNK_BYTES) -> bytes:
    """``body`` in HTTP chunked transfer framing."""
    parts = [b"%x\r\n%b\r\n" % (len(part := body[i : i + size]), part) for i in range(0, len(body), size)]
    return b"".join(parts) + b"0\r\n\r\n"


def from_chunks(framed: bytes) -> bytes:
    """The body of a message in chunked transfer framing; a ValueError if it is cut short."""
    parts, at = [], 0
    while True:
        end = framed.index(b"\r\n", at)
        size = int(framed[at:end].split(b";")[0], 16)
        at = end + 2
        if not size:
            return b"".join(parts)
        if framed[at + size : at + size + 2] != b"\r\n":
            raise ValueError("a chunk is shorter than its stated size")
        parts.append(framed[at : at + size])
        at += size + 2


def _header(fields: dict[str, object]) -> bytes:
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items() if value is not None)]
    return "\r\n".join(lines).encode() + b"\r\n\r\n"


def _name(page_id: object, digest: str, part: str = "") -> str:
    """A record id. The digest keeps pages apart that share an id."""
    return f"<urn:page:{'' if pd.isna(page_id) else int(page_id)}:{digest}{part}>"


def page_records(page_id: object, url: str | None, body: bytes, first: object, segment: int) -> Iterator[bytes]:
    """The records of one page, without the empty lines that end a record."""
    digest = payload_digest(body)
    own = _name(page_id, digest)
    known = {
        "WARC-Target-URI": re.sub(r"\s", "%20", url) if url is not None else None,
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http;msgtype=response",
    }
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
    if not pd.isna(first):
        fields = {"WARC-Type": "revisit", "WARC-Record-ID": own, "WARC-Refers-To": _name(first, digest)}
        fields |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
        fields |= {"X-Payload-Length": len(body)}
        yield _header(fields | known | {"Content-Length": len(http)}) + http
        return
    block = http + to_chunks(body)
    cuts = range(0, len(block), segment)
    for number, at in enumerate(cuts, 1):
        part = block[at : at + segment]
        if number == 1:
            fields = {"WARC-Type": "response", "WARC-Record-ID": own} | known
            fields |= {"WARC-Segment-Number": 1} if len(cuts) > 1 else {}
        else:
            fields = {"WARC-Type": "continuation", "WARC-Record-ID": _name(page_id, digest, f":{number}")}
            fields |= {"WARC-Segment-Origin-ID": own, "WARC-Segment-Number": number}
            fields |= {"WARC-Segment-Total-Length": len(block)} if number == len(cuts) else {}
        yield _header(fields | {"Content-Length": len(part)}) + part


def write_archives(pages: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write ``pages`` (page_id, url, html) as archives under the new folder ``path``.

    Of the pages with equal payloads, the one with the smallest page_id is the
    response and the others are revisits of it. A null html is an empty payload.
    Rows that repeat both the id and the payload of the response are responses
    too. A page without an id revisits the page with one.
    """
    pages = pages.select("page_id", "url", F.encode(F.coalesce("html", F.lit("")), "utf-8").alias("body"))
    pages = pages.withColumn("sha", F.sha1("body"))
    repeated = pages.groupBy("sha").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
    pages = join_measured(pages, repeated.filter("n > 1").select("sha", "first"), ["sha"], "left")
    pages = pages.withColumn("first", F.expr("if(page_id <=> first, null, first)"))

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                rows = batch.iloc[start : start + 256]
                columns = zip(rows["page_id"], rows["url"], rows["body"], rows["first"], strict=True)
                yield pd.DataFrame({"record": [r for page in columns for r in page_records(*page, segment_bytes)]})

    # Ids travel as text: a column of numbers with nulls would become floating point in pandas.
    narrow = pages.select(F.col("page_id").cast("string"), "url", "body", F.col("first").cast("string"))
    text = narrow.mapInPandas(records, "record binary").select(F.col("record").cast("string"))
    # The writer ends every row with the line separator, which here is the end of a record.
    text.write.option("lineSep", RECORD_END).option("maxRecordsPerFile", FILE_RECORDS).text(path)


def archive_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record of an uncompressed archive."""
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        lines = content[at:end].decode().split("\r\n")
        fields = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}
        length = int(fields["content-length"])
        if not lines[0].startswith("WARC/") or end + 4 + length > len(content):
            raise ValueError(f"no whole record at byte {at}")
        yield fields, content[end + 4 : end + 4 + length]
        at = end + 8 + length


def _page_id(name: str | None) -> int | None:
    digits = name.split(":")[2] if name else ""
    return int(digits) if digits else None


def _page(head: dict[str, str], block: bytes) -> tuple:
    """A row of PAGE_SCHEMA from the header of a response or revisit and its whole block."""
    digest, revisit = head["warc-payload-digest"].removeprefix("sha1:"), head["warc-type"] == "revisit"
    http, _, body = block.partition(b"\r\n\r\n")
    body = b"" if revisit else from_chunks(body) if b"transfer-encoding: chunked" in http.lower() else body
    if not revisit and payload_digest(body) != digest:
        raise ValueError(f"the payload of {head['warc-record-id']} does not match its digest")
    size = int(head["x-payload-length"]) if revisit else len(body)
    ids = _page_id(head["warc-record-id"]), _page_id(head.get("warc-refers-to"))
    return ids[0], head.get("warc-target-uri"), None if revisit else body, size, digest, head["warc-type"], ids[1]


def _frame(rows: list[tuple], schema: str) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=[field.split()[0] for field in schema.split(", ")], dtype=object)
    return frame.astype({name: "Int64" for name in ("page_id", "refers_to", "total_length") if name in frame})


def join_segments(rows: pd.DataFrame) -> pd.DataFrame:
    """The page of one cut response: segments in order, total length verified, framing decoded.

    A response that the archives hold several times gives a row for each time.
    """
    times = int((rows["segment"] == 1).sum())
    rows = rows.drop_duplicates("segment").sort_values("segment")
    block, total = b"".join(rows["block"]), rows["total_length"].iloc[-1]
    if list(rows["segment"]) != list(range(1, len(rows) + 1)) or pd.isna(total) or len(block) != total:
        raise ValueError(f"segments of {rows['origin'].iloc[0]} are missing: {len(block)} bytes of {total}")
    head = next(archive_records(rows["head"].iloc[0]))[0]
    return _frame([_page(head, block)] * times, PAGE_SCHEMA)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row for each response or revisit of the archives in ``path``, with its payload.

    Missing segments, wrong lengths and digests that do not match raise an error.
    """
    files = spark.read.format("binaryFile").load(path).select("content")

    def whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for content in (c for batch in batches for c in batch["content"]):
            found = (r for r in archive_records(content) if "warc-segment-number" not in r[0])
            yield _frame([_page(*record) for record in found], PAGE_SCHEMA)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for content in (c for batch in batches for c in batch["content"]):
            rows = []
            for head, block in archive_records(content):
                if number := int(head.get("warc-segment-number", 0)):
                    origin = head.get("warc-segment-origin-id", head["warc-record-id"])
                    first = _header(head | {"Content-Length": 0}) if number == 1 else None
                    total = head.get("warc-segment-total-length")
                    rows.append((origin, number, int(total) if total else None, first, block))
            yield _frame(rows, SEGMENT_SCHEMA)

    segments = files.mapInPandas(cut, SEGMENT_SCHEMA).groupBy("origin").applyInPandas(join_segments, PAGE_SCHEMA)
    return files.mapInPandas(whole, PAGE_SCHEMA).unionByName(segments)
