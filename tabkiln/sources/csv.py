"""Parallel CSV reader that supports multiline fields and returns the same rows regardless of how files are split.

Spark's reader can split a file across tasks or allow newlines in quoted fields, but not both. This reader makes a
first pass to compute each split's ending quote state for both possible starting states (outside and inside quotes).
Chaining those transitions gives the actual starting state of every split. Each task then reads the records that start
in its split, so no record text is shuffled.
"""

from __future__ import annotations

import csv
import io
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    format_string,
    from_csv,
    inline,
    length,
    make_valid_utf8,
    raise_error,
    regexp_replace,
    size,
    substr,
    substring_index,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from tabkiln.functions import fields, sql
from tabkiln.runtime import materialize
from tabkiln.sources import ranges

# Standard CSV: quotes are escaped by doubling, and backslashes, NULs and surrounding whitespace are preserved.
DIALECT = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Matches any complete fields followed by an unclosed quoted field. Only a leading quote starts a quoted field.
UNCLOSED_QUOTE_PATTERN = re.compile(
    rb'(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+'
)
MAX_RECORD_BYTES = 2**27

RAW_RECORD_SCHEMA = "path string, reason string, text binary"
RAW_RECORD_COL = "_raw_record"
OTHER_HEADER = "another header"
OPEN_QUOTE = "a quote is never closed"
TOO_MANY_FIELDS = "too many fields"


def _ends_inside_quotes(line: bytes, quoted: bool) -> bool:
    if b'"' not in line:
        return quoted
    return UNCLOSED_QUOTE_PATTERN.fullmatch(b'"' + line if quoted else line) is not None


def _iter_records(
    path: str, start: int, end: int, quoted: bool
) -> Iterator[tuple[int, str | None, bytes]]:
    """Yield (offset, error reason, text) for each record that starts in the split, skipping empty lines."""
    record_lines, record_start = [], 0
    for offset, line in ranges.read_lines_from(path, start):
        if offset >= end and not record_lines:
            return
        if not quoted:
            record_start, record_lines = offset, [line]
        elif record_lines and offset - record_start < MAX_RECORD_BYTES:
            record_lines.append(line)
        if not (quoted := _ends_inside_quotes(line, quoted)) and record_lines:
            if offset - record_start >= MAX_RECORD_BYTES:
                yield record_start, OPEN_QUOTE, record_lines[0]
            elif text := b"".join(record_lines).removesuffix(b"\n").removesuffix(b"\r"):
                yield record_start, None, text
            record_lines = []
    if record_lines:
        yield record_start, OPEN_QUOTE, record_lines[0]


def _read_header(path: str) -> tuple[int, bytes, list[str]]:
    """Return the header's offset, text and column names. As in Spark, empty and duplicate names get an index suffix."""
    offset, _, text = next(_iter_records(path, 0, 2**63, False), (0, None, b""))
    names = next(csv.reader(io.StringIO(text.decode(errors="replace"), newline="")), [])
    counts = Counter(map(str.lower, names))
    column_names = [
        name if name and counts[name.lower()] == 1 else f"{name or '_c'}{i}"
        for i, name in enumerate(names)
    ]
    return offset, text, column_names


def iter_data_records(
    names: Sequence[str], path: str, start: int, end: int, quoted: bool
) -> Iterator[tuple]:
    """Yield a split's data records as `RAW_RECORD_SCHEMA` rows, or a single error row per file on header mismatch."""
    header_offset, header, actual_names = _read_header(path)
    if actual_names == list(names):
        for offset, reason, text in _iter_records(path, start, end, quoted):
            if offset != header_offset:
                yield path, reason, text
    elif actual_names and start == 0:
        yield path, OTHER_HEADER, header


def splits_with_quote_state(
    files_df: DataFrame, num_tasks: int, any_split: bool
) -> DataFrame:
    """Return each split's `path`, `start` and `end`, and whether its first line starts inside quotes (`quoted`)."""
    splits_df = ranges.split_into_ranges(files_df)
    if not any_split:
        return splits_df.selectExpr("path", "start", "end", "FALSE AS quoted")

    def compute_transitions(
        path: str, start: int, end: int, is_last: bool
    ) -> Iterator[tuple]:
        from_unquoted, from_quoted = False, True
        for offset, line in () if is_last else ranges.read_lines_from(path, start):
            if offset >= end:
                break
            converged = from_unquoted == from_quoted
            from_unquoted = _ends_inside_quotes(line, from_unquoted)
            from_quoted = (
                from_unquoted if converged else _ends_inside_quotes(line, from_quoted)
            )
        yield path, start, end, [from_unquoted, from_quoted]

    def resolve_states(file_splits: pa.Table) -> pa.Table:
        ordered = file_splits.sort_by("start")
        states = accumulate(
            ordered["outcomes"].to_pylist()[:-1],
            lambda state, transition: transition[state],
            initial=False,
        )
        return ordered.drop_columns("outcomes").append_column("quoted", [list(states)])

    split_schema = "path string, start bigint, end bigint"
    transitions_df = ranges.flat_map(
        splits_df.repartition(num_tasks),
        compute_transitions,
        f"{split_schema}, outcomes array<boolean>",
    )
    return materialize(
        transitions_df.groupBy("path").applyInArrow(
            resolve_states, f"{split_schema}, quoted boolean"
        )
    )


def _parse_record(text: Column, schema: StructType, options: dict[str, str]) -> Column:
    """Parse a record, quoting a first field that starts with U+FEFF, which Spark strips from a task's first record."""
    first_field = substring_index(text, ",", 1)
    quoted_text = format_string(
        '"%s"%s',
        regexp_replace(first_field, '"', '""'),
        substr(text, length(first_field) + 1),
    )
    return from_csv(
        when(text.startswith("\ufeff"), quoted_text).otherwise(text),
        schema.toDDL(),
        DIALECT | options,
    )


def parse_string_fields(text: Column, names: Sequence[str]) -> Column:
    """Parse a record into named string fields, null if missing. `RAW_RECORD_COL` is set on a field count mismatch."""
    schema = StructType(
        [StructField(name, StringType()) for name in [*names, RAW_RECORD_COL]]
    )
    return _parse_record(text, schema, {"columnNameOfCorruptRecord": RAW_RECORD_COL})


def has_too_many_fields(parsed: Column, num_columns: int) -> Column:
    return parsed[RAW_RECORD_COL].isNotNull() & (
        size(fields.split_record(parsed[RAW_RECORD_COL])) > num_columns
    )


def _read_raw_records(files_df: DataFrame, names: Sequence[str]) -> DataFrame:
    num_tasks, any_split = ranges.plan_tasks(files_df)
    splits_df = splits_with_quote_state(files_df, num_tasks, any_split).repartition(
        num_tasks
    )
    records_df = ranges.flat_map(
        splits_df, lambda **split: iter_data_records(names, **split), RAW_RECORD_SCHEMA
    )
    return records_df.withColumn("text", make_valid_utf8(col("text").cast("string")))


def _raise_if_malformed(value: Column) -> Column:
    error_message = format_string(
        "Cannot read %s: %s in %.200s", "path", "reason", "text"
    )
    return when(col("reason").isNull(), value).otherwise(raise_error(error_message))


def scan_csv(spark: SparkSession, path: str) -> DataFrame:
    """Return each record's `path`, raw `text`, parsed `row` (a struct of strings) and, if malformed, a `reason`."""
    files_df = ranges.list_table_files(spark, path)
    first_path = files_df.filter("size > 0").agg(F.min("path")).first()[0]
    if not (names := first_path and _read_header(first_path)[2]):
        raise ValueError(f"There is no CSV header in {path}")
    records_df = _read_raw_records(files_df, names).withColumn(
        "row", parse_string_fields(col("text"), names)
    )
    reason = coalesce(
        "reason", when(has_too_many_fields(col("row"), len(names)), TOO_MANY_FIELDS)
    )
    return records_df.withColumns(
        {"reason": reason, "row": col("row").dropFields(RAW_RECORD_COL)}
    )


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read CSV with a header. Without a schema, null tokens are recognised and types inferred from all rows.

    The job fails on a header mismatch, a record with too many fields or an unclosed quote.
    """
    if schema is None:
        return with_inferred_types(read_csv_text(spark, path))
    if not any(isinstance(field.dataType, StringType) for field in schema):
        return spark.read.options(**DIALECT).csv(
            path, schema, header=True, enforceSchema=False, mode="FAILFAST"
        )
    row = _parse_record(_raise_if_malformed(col("text")), schema, {"mode": "FAILFAST"})
    return _read_raw_records(ranges.list_table_files(spark, path), schema.names).select(
        inline(array(row))
    )


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV with a header, keeping every field as its original string."""
    return scan_csv(spark, path).select(inline(array(_raise_if_malformed(col("row")))))


def with_inferred_types(df: DataFrame) -> DataFrame:
    """Cast each string column to an integer, floating-point or boolean type if all of its values are compatible."""
    cells_df = df.selectExpr(
        f"posexplode({sql.array(map(sql.ident, df.columns), 'STRING')}) AS (position, raw)"
    )
    value = fields.null_if_missing(col("raw"))
    is_boolean = bool_and(value.isin(*fields.BOOLEAN_TOKENS))
    column_type = when(is_boolean, "boolean").otherwise(
        fields.infer_type_name(F.max(fields.looseness(value)))
    )
    inferred_types = dict(cells_df.groupBy("position").agg(column_type).collect())
    null_tokens = ", ".join(map(sql.literal, fields.NULL_TOKENS))
    return df.selectExpr(
        *(
            f"CAST(IF({name} IN ({null_tokens}), NULL, {name}) AS {inferred_types.get(position, 'double')}) AS {name}"
            for position, name in enumerate(map(sql.ident, df.columns))
        )
    )
