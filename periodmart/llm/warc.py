"""Web archives: pages written as WARC files, and read back as whole captures.

Each capture is a transaction of three records: the request, the response (or a revisit,
where another capture has the same payload) and metadata. The request and metadata name the
response they are concurrent to; reading joins them on that into one nested row.

Files are plain WARC/1.1 in gzip, written through Spark's text writer, so they can go to
any storage that Spark writes to.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from periodmart.llm.batches import stream_batches
from periodmart.llm.numbering import number_rows

CRLF = "\r\n"
RECORD_END = CRLF * 2
MIN_REVISIT_BYTES = 1000
HEADER_LINE = re.compile(rb"([^:\r\n]+):[ \t]*([^\r\n]*)")
RECORD = ("record_id string, type string, concurrent_to string, refers_to string, uri string, "
          "fields map<string,string>, payload_bytes long, payload_digest string, payload binary")


def record(kind: str | Column, record_id: Column, block: Column, content_type: str, *headers: Column) -> Column:
    """One WARC record; null headers are left out. The writer adds the blank lines that end it."""
    kind = F.lit(kind) if isinstance(kind, str) else kind
    return F.concat_ws(
        CRLF, F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), kind),
        F.concat(F.lit("WARC-Record-ID: "), record_id), *headers,
        F.lit(f"Content-Type: {content_type}"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")), F.lit(""), block)


def header(name: str, value: Column) -> Column:
    """A header line; null for a null value. Line ends in the value become spaces."""
    return F.concat(F.lit(f"{name}: "), F.regexp_replace(value, r"[\r\n]+", " "))


def write_warc(pages: DataFrame, path: str, fetched_at: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) to WARC files in the new folder ``path``.

    Of pages with equal payloads of at least 1000 bytes, the one with the largest
    ``page_id`` is a response and the others revisit it. A null ``html`` is an empty payload
    and a null ``url`` an empty target. Record ids hold the ``page_id`` and a number of the
    row, so rows that share a ``page_id`` or have none are captures of their own. Other
    columns are ignored.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    rows = number_rows(pages.select(
        "page_id", F.coalesce(F.col("url"), F.lit("")).alias("url"), payload.alias("payload"),
        F.sha1(payload.cast("binary")).alias("digest")), "number")
    # One row for each payload that occurs again; a hot payload is counted where it lies first.
    repeated = (rows.where(F.octet_length("payload") >= MIN_REVISIT_BYTES).groupBy("digest")
                .agg(F.max(F.struct("page_id", "number")).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    page_id = F.col("page_id").cast("string")
    urn = lambda kind, key, number: F.concat(
        F.lit(f"<urn:page:{kind}:"), F.coalesce(key.cast("string"), F.lit("")), F.lit(":"), number.cast("string"), F.lit(">"))
    number = F.col("number")
    response, target = urn("response", page_id, number), header("WARC-Target-URI", F.col("url"))
    date = F.lit(f"WARC-Date: {fetched_at}")
    revisit = F.col("first").isNotNull() & (F.col("first.number") != number)
    http = F.concat(F.lit(CRLF.join(["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", "Content-Length: "])),
                    F.octet_length("payload").cast("string"), F.lit(RECORD_END))
    profile = F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    answer = record(
        F.when(revisit, "revisit").otherwise("response"), response,
        F.concat(http, F.when(revisit, "").otherwise(F.col("payload"))), "application/http; msgtype=response",
        date, target, F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(revisit, profile), F.when(revisit, header("WARC-Refers-To", urn("response", F.col("first.page_id"), F.col("first.number")))))
    host = F.regexp_extract("url", r"://([^/?#\r\n]*)", 1)
    target_path = F.regexp_replace(F.regexp_extract("url", r"://[^/?#]*([^#]*)", 1), r"[\r\n ]+", "%20")
    request = record(
        "request", urn("request", page_id, number),
        F.concat(F.lit("GET "), F.when(target_path.startswith("/"), target_path)
                 .otherwise(F.concat(F.lit("/"), target_path)), F.lit(f" HTTP/1.1{CRLF}Host: "), host, F.lit(RECORD_END)),
        "application/http; msgtype=request", date, target, header("WARC-Concurrent-To", response))
    metadata = record(
        "metadata", urn("metadata", page_id, number), F.concat(F.lit("page-id: "), F.coalesce(page_id, F.lit("")), F.lit(CRLF)),
        "application/warc-fields", date, target, header("WARC-Concurrent-To", response))
    (rows.join(repeated, "digest", "left")
     .select(F.concat_ws(RECORD_END, request, answer, metadata).alias("value"))
     .write.option("lineSep", RECORD_END).option("compression", "gzip").text(path))


def header_fields(block: bytes) -> dict[str, str]:
    """Header lines by lower-case name."""
    return {k.decode("latin-1").lower(): v.decode("utf-8", "replace") for k, v in HEADER_LINE.findall(block)}


def parse_warc(data: bytes) -> Iterator[dict[str, object]]:
    """The records of one uncompressed archive, found by their stated lengths."""
    at = 0
    while (start := data.find(b"WARC/", at)) >= 0:
        end = data.index(b"\r\n\r\n", start)
        head = header_fields(data[start:end])
        block = data[end + 4:end + 4 + int(head["content-length"])]
        at = end + 4 + len(block)
        is_http = head.get("content-type", "").startswith("application/http")
        top, _, payload = block.partition(b"\r\n\r\n") if is_http else (block, b"", b"")
        fields, kind = header_fields(top), head["warc-type"]
        whole = kind != "revisit"
        yield {
            "record_id": head["warc-record-id"], "type": kind, "concurrent_to": head.get("warc-concurrent-to"),
            "refers_to": head.get("warc-refers-to"), "uri": head.get("warc-target-uri"), "fields": list(fields.items()),
            "payload_bytes": len(payload) if whole else int(fields.get("content-length", 0)),
            "payload_digest": hashlib.sha1(payload).hexdigest() if whole
            else head.get("warc-payload-digest", "").removeprefix("sha1:"),
            "payload": payload}


def read_records(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every record of the gzip WARC files in ``path``.

    A revisit has no payload of its own; its size and digest are those stated. The digest
    of any other record is worked out anew. Without ``payloads`` they are read but not
    returned. A file is read whole by one task.
    """
    import gzip

    def parse(batches: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        for batch in batches:
            while batch["content"]:
                rows: list[dict[str, object]] = []
                for found in parse_warc(gzip.decompress(batch["content"].pop())):
                    rows.append(found if payloads else found | {"payload": None})
                    if len(rows) == 1000:
                        yield {name: [row[name] for row in rows] for name in found}
                        rows = []
                if rows:
                    yield {name: [row[name] for row in rows] for name in rows[0]}

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return stream_batches(files.select("content"), parse, RECORD)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row for each capture: ``capture_id``, ``request``, ``response`` and ``metadata``.

    Requests and metadata belong to the record that they are concurrent to. ``response`` may
    be a revisit. A part that the archive lacks is null; of repeated parts one is kept.
    """
    parts = records.withColumn("capture_id", F.coalesce("concurrent_to", "record_id"))
    whole = F.struct(*records.columns)
    part = lambda *kinds: F.first(F.when(F.col("type").isin(*kinds), whole), ignorenulls=True)
    return parts.groupBy("capture_id").agg(
        part("request").alias("request"), part("response", "revisit").alias("response"),
        part("metadata").alias("metadata"))
