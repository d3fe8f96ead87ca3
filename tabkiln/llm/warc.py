"""Reader for WARC (ISO 28500) web archive records and the HTTP messages they contain."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tabkiln.functions import sql
from tabkiln.llm.frames import BATCH_BYTES, limit_batch_bytes

# Maps output columns to the WARC header fields they are read from.
FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "profile": "warc-profile",
    "refers_to": "warc-refers-to",
    "truncated": "warc-truncated",
}
HTTP_COLUMNS = (
    "status int, headers array<struct<name: string, value: string>>, payload binary"
)

ROW_BYTES = 1024
GZIP_MAGIC = b"\x1f\x8b"
STATUS_LINE = re.compile(rb"HTTP/[\d.]+ +(\d{3})\b[^\n]*")
END_OF_HEADERS = re.compile(rb"\n\r?\n")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the .warc and .warc.gz files under a path. Each file is loaded whole by one task and must be under 2 GB."""
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    return parse_warc(reader.load(path))


def parse_warc(archives: DataFrame, content_col: str = "content") -> DataFrame:
    """Parse a binary column into one row per record. Each value holds any number of whole records, plain or gzipped.

    Response and revisit records include the HTTP `status` and `headers`; `payload` is the rest of the block as stored.
    Missing fields and unparseable dates are null. Null and empty values produce no rows. A corrupt value produces the
    records before the corruption, followed by a row with only `error` set. Other input columns are dropped.
    """
    limit_batch_bytes(archives.sparkSession)
    schema = StructType.fromDDL(
        f"{', '.join(f'{name} string' for name in FIELDS)}, {HTTP_COLUMNS}, error string"
    )
    arrow_schema = to_arrow_schema(schema)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for content in (
            value for batch in batches for value in batch.column(0).drop_null()
        ):
            for record in _parse_records(content.as_py()):
                rows.append(record)
                buffered_bytes += ROW_BYTES + len(record.get("payload", b""))
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    records_df = archives.select(sql.col(content_col).cast("binary")).mapInArrow(
        parse_batches, schema
    )
    return records_df.withColumn("date", col("date").try_cast("timestamp"))


def _parse_records(content: bytes) -> Iterator[dict]:
    stream = io.BytesIO(content)
    if content.startswith(GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        for line in stream:
            if line.startswith(b"WARC/"):
                yield _parse_record(stream)
            elif line.strip():
                raise ValueError("a record does not start with WARC/")
    except (ValueError, OverflowError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        yield {"error": str(error)}


def _parse_record(stream: BinaryIO) -> dict:
    header_lines = []
    while (line := stream.readline()).strip():
        header_lines.append(line)
    fields = {
        name.lower(): value
        for name, value in _parse_headers(
            b"".join(header_lines).decode(errors="replace")
        )
    }
    if not (length := fields.get("content-length", "")).isdecimal():
        raise ValueError("a record has no valid Content-Length")
    if len(block := stream.read(int(length))) < int(length):
        raise ValueError("a record is cut off")

    record = {column: fields.get(field) for column, field in FIELDS.items()}
    if record["record_type"] in ("response", "revisit") and (
        status_match := STATUS_LINE.match(block)
    ):
        blank_line = END_OF_HEADERS.search(block, status_match.end())
        body_start = blank_line.end() if blank_line else len(block)
        headers = _parse_headers(
            block[status_match.end() : body_start].decode("latin-1")
        )
        return record | {
            "status": int(status_match[1]),
            "headers": headers,
            "payload": block[body_start:],
        }
    return record | {"payload": block}


def _parse_headers(text: str) -> list[tuple[str, str]]:
    """Parse `name: value` headers in order. A line that starts with whitespace continues the previous header."""
    headers = []
    for line in text.split("\n"):
        if line.startswith((" ", "\t")) and headers:
            headers[-1] = headers[-1][0], f"{headers[-1][1]} {line.strip()}".strip()
        elif ":" in line:
            name, value = line.split(":", 1)
            headers.append((name.strip(), value.strip()))
    return headers
