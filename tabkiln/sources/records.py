"""Stream the records in a JSON or Parquet file split as serialized JSON, without loading whole files into memory."""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator
from typing import Any, BinaryIO

import pyarrow.parquet as pq

from tabkiln.sources import ranges

ARRAY_START_PATTERN = re.compile(rb"(?:\xef\xbb\xbf)?\s*\[")
STRING_OR_PUNCTUATION = re.compile(rb'"(?:[^"\\]++|\\.)*+"?|[][{},]', re.DOTALL)


def json_records(path: str, start: int, end: int) -> Iterator[bytes]:
    """Yield the non-blank lines that start in the split. For a top-level array, the first split yields all elements."""
    with ranges.open_at(path) as stream:
        if array_start := ARRAY_START_PATTERN.match(stream.peek()):
            stream.read(array_start.end())
            if start == 0:
                yield from filter(None, map(bytes.strip, _iter_array_elements(stream)))
            return
    for offset, line in ranges.read_lines_from(path, start):
        if offset >= end:
            return
        if line.strip():
            yield line.rstrip(b"\r\n")


def _iter_array_elements(stream: BinaryIO) -> Iterator[bytes]:
    """Yield an array's top-level elements, then any trailing lines. The stream must be past the opening bracket."""
    buffer = b""
    while chunk := stream.read(max(ranges.BUFFER_BYTES, len(buffer))):
        buffer = buffer + chunk
        element_start = 0
        depth = 0
        for token in STRING_OR_PUNCTUATION.finditer(buffer):
            depth += (token[0] in b"[{") - (token[0] in b"]}")
            if depth < 0 or (depth == 0 and token[0] == b","):
                yield buffer[element_start : token.start()]
                element_start = token.end()
            if depth < 0:
                yield from (buffer[element_start:] + stream.readline()).split(b"\n")
                yield from stream
                return
        buffer = buffer[element_start:]
    yield buffer


def parquet_records(path: str, start: int, end: int) -> Iterator[bytes]:
    """Yield JSON-encoded rows from the row groups whose data starts in the split."""
    arrow_fs, fs_path = ranges.resolve_arrow_path(path)
    with pq.ParquetFile(fs_path, filesystem=arrow_fs) as file:
        offsets = (
            file.metadata.row_group(group).column(0).data_page_offset
            for group in range(file.num_row_groups)
        )
        row_groups = [
            group for group, offset in enumerate(offsets) if start <= offset < end
        ]
        for batch in file.iter_batches(4096, row_groups, use_threads=False):
            for row in batch.to_pylist():
                yield json.dumps(
                    {name: _normalize_number(value) for name, value in row.items()},
                    default=str,
                ).encode()


def _normalize_number(value: Any) -> Any:
    """Convert NaN to None and integral floats to int, since some tools store nullable integer columns as floats."""
    if not isinstance(value, float):
        return value
    return None if math.isnan(value) else int(value) if value.is_integer() else value
