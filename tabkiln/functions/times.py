"""Timestamp parsing, epoch conversion and calendar features. Timezone-naive values ignore the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, when
from pyspark.sql.types import DataType, TimestampType

# Supported formats: yyyy-MM-dd, optionally followed by a space or T and HH:mm:ss, and MM/dd/yyyy.
ISO_TIME = r"\A(?!0000)\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"
MONTH_FIRST_DATE = r"\A(\d\d)/(\d\d)/(\d{4})\z"

# Calendar features as SQL templates. Weekdays range from 0 (Monday) to 6 (Sunday).
CALENDAR_PARTS = {
    "year": "year({})",
    "month": "month({})",
    "day": "dayofmonth({})",
    "dayofweek": "weekday({})",
    "hour": "hour({})",
    "quarter": "quarter({})",
    "is_weekend": "CAST(weekday({}) >= 5 AS INT)",
}

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_time(text: Column) -> Column:
    """Parse a string as `timestamp_ntz`, returning null unless the whole string is a valid date or timestamp."""
    iso_text = regexp_replace(text, MONTH_FIRST_DATE, "$3-$1-$2")
    return when(iso_text.rlike(ISO_TIME), iso_text.try_cast("timestamp_ntz"))


def to_micros(time_expr: str, data_type: DataType) -> str:
    """Build SQL that converts a date or timestamp to microseconds since the Unix epoch."""
    if isinstance(data_type, TimestampType):
        return f"unix_micros({time_expr})"
    return f"CAST(CAST(CAST({time_expr} AS TIMESTAMP_NTZ) - {EPOCH} AS DECIMAL(18, 6)) * 1000000 AS BIGINT)"


def from_micros(micros: int, data_type: DataType) -> str:
    """Build SQL that converts microseconds since the Unix epoch to a date or timestamp."""
    if isinstance(data_type, TimestampType):
        return f"timestamp_micros({micros}L)"
    return (
        f"CAST({EPOCH} + INTERVAL {micros} MICROSECONDS AS {data_type.simpleString()})"
    )
