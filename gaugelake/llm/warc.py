"""Build WARC 1.1 records from pages, extract their header fields, and read and write WARC files.

A records DataFrame has the binary columns ``header`` and ``payload``. The header holds every byte
before the payload, including HTTP headers, so concatenating the two gives the full record.
"""

import gzip
import io
import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugelake.llm.arrays import Batches
from gaugelake.llm.expressions import evaluate_once, to_utf8_bytes
from gaugelake.llm.tables import materialise_lookup

# Values defined by the WARC 1.1 standard.
_LINE_END = "\r\n"
_BLANK_LINE = "\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# The base-32 alphabets used by Spark's conv() and by RFC 4648, respectively.
_BASE32HEX_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

_BATCH_BYTES = 8 * 2**20


def build_page_records(
    pages: DataFrame,
    min_revisit_bytes: int = 0,
    captured_at: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Build one WARC record per ``page_id, url, html`` row, storing the id in ``Page-ID``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id
    becomes a response record, and the others become revisit records that reference it and have no
    payload.

    Null html becomes an empty payload, and a null url is written as ``about:blank``. Null ids sort
    last and omit ``Page-ID``. Duplicate rows produce identical records. Payload size is unlimited
    and other columns are ignored. Empty input returns an empty DataFrame.
    """
    uri = F.regexp_replace(
        F.coalesce("url", F.lit("about:blank")), r"[\x00-\x20\x7F]", "%20"
    )
    page = F.struct(F.isnull("page_id").alias("is_last"), "page_id", uri.alias("uri"))
    captures = pages.select(page.alias("page"), to_utf8_bytes("html").alias("payload"))
    captures = captures.withColumn("digest", F.sha2("payload", 256))
    captures_by_digest = captures.filter(
        F.length("payload") >= min_revisit_bytes
    ).groupBy("digest")
    canonical_pages = captures_by_digest.agg(
        F.min("page").alias("first"), F.count("*").alias("captures")
    )
    captures = captures.join(
        materialise_lookup(canonical_pages.filter(F.col("captures") > 1)),
        "digest",
        "left",
    )

    is_revisit = F.col("first") != F.col("page")
    payload = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    http_header = _format_header_block(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": F.lit("text/html; charset=utf-8"),
            "Content-Length": F.length("payload"),
        },
    )
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page"),
        "WARC-Date": F.lit(captured_at),
        "WARC-Target-URI": F.col("page.uri"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), base32_sha1(F.col("payload"))),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id("first")),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("first.uri")),
        "WARC-Refers-To-Date": F.when(is_revisit, captured_at),
        "Page-ID": F.col("page.page_id"),
        "Refers-To-Page-ID": F.when(is_revisit, F.col("first.page_id")),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_header).cast("long") + F.length(payload),
    }
    header = F.concat(_format_header_block("WARC/1.1", fields), http_header).cast(
        "binary"
    )
    return captures.select(header.alias("header"), payload.alias("payload"))


def field(name: str) -> Column:
    """Extract a WARC field from ``header`` by case-insensitive name, or null if it is missing."""
    warc_header = F.substring_index(F.col("header").cast("string"), _BLANK_LINE, 1)
    value = F.regexp_extract(
        warc_header, rf"(?i)\n{re.escape(name)}:[ \t]*([^\r\n]*)", 1
    )
    return F.nullif(F.rtrim(value), F.lit(""))


def base32_sha1(content: Column) -> Column:
    """Return the SHA-1 digest in uppercase Base32, the format used in WARC files."""

    def hex_to_base32(hex_digest: Column) -> Column:
        parts = (
            F.conv(F.substring(hex_digest, start, 10), 16, 32)
            for start in (1, 11, 21, 31)
        )
        digits = F.concat(*(F.lpad(part, 8, "0") for part in parts))
        return F.translate(digits, _BASE32HEX_DIGITS, _BASE32_DIGITS)

    return evaluate_once(F.sha1(content), hex_to_base32)


def write_warc_files(
    records: DataFrame, path: str, records_per_file: int = 10_000
) -> None:
    """Write records as gzipped WARC files to a new directory."""
    serialized_records = records.select(F.concat("header", "payload").cast("string"))
    writer = serialized_records.write.option("maxRecordsPerFile", records_per_file)
    writer.text(path, compression="gzip", lineSep=_BLANK_LINE)


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read records from plain or gzipped WARC files. A corrupt file raises an error with its path.

    Each task holds one raw file in memory at a time and decompresses it record by record.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(_parse_warc_files, "header binary, payload binary")


def _format_header_block(first_line: str, fields: dict[str, Column]) -> Column:
    """Format header lines followed by a blank line, omitting fields with null values."""
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    return F.concat(
        F.concat_ws(_LINE_END, F.lit(first_line), *lines), F.lit(_BLANK_LINE)
    )


def _record_id(page_column: str) -> Column:
    """Derive a deterministic UUID from the page and payload, so task retries give the same id."""
    hex_digest = F.md5(F.concat(F.to_json(page_column), "digest"))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(hex_digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _parse_warc_files(batches: Batches) -> Batches:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
            if stream.peek(2).startswith(b"\x1f\x8b"):
                stream = gzip.GzipFile(fileobj=stream)
            try:
                yield from _records_to_batches(_parse_records(stream))
            except (EOFError, OSError, ValueError) as exc:
                raise ValueError(f"{path} is not a whole WARC file: {exc}") from exc


def _records_to_batches(records: Iterator[tuple[bytes, bytes]]) -> Batches:
    buffer, buffered_bytes = [], 0
    for header, payload in records:
        buffer.append({"header": header, "payload": payload})
        buffered_bytes += len(header) + len(payload)
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer)


def _parse_records(stream: BinaryIO) -> Iterator[tuple[bytes, bytes]]:
    blank_line = _BLANK_LINE.encode()
    while header := stream.readline():
        if not header.startswith(b"WARC/"):
            raise ValueError("a record does not start with a version")
        while not header.endswith(blank_line) and (line := stream.readline()):
            header += line
        length_match = re.search(rb"(?i)\nContent-Length:\s*(\d+)", header)
        if not length_match:
            raise ValueError("a record states no length")
        block = stream.read(int(length_match[1]))
        if stream.read(len(blank_line)) != blank_line:
            raise ValueError("a record does not end where it should")
        is_http = re.search(rb"(?i)\nContent-Type:\s*application/http", header)
        payload_offset = (
            block.find(blank_line) + len(blank_line)
            if is_http and blank_line in block
            else 0
        )
        yield header + block[:payload_offset], block[payload_offset:]
