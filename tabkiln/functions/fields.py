"""Column expressions for CSV field parsing and type inference."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    substr,
    when,
)

# Common representations of null and boolean values in CSV files.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "nan", "null", "NULL", "None")
BOOLEAN_TOKENS = ("true", "True", "TRUE", "false", "False", "FALSE")

INTEGER = r"\A[+-]?\d+\z"
DECIMAL = r"\A[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d+)?\z"
FIELD_AFTER_COMMA = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'


def split_record(record: Column) -> Column:
    """Split a comma-separated record into fields, preserving any enclosing double quotes."""
    return regexp_extract_all(concat(lit(","), record), lit(FIELD_AFTER_COMMA), 1)


def unquote(field: Column) -> Column:
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unquoted).otherwise(field)


def null_if_missing(field: Column) -> Column:
    return when(~field.isin(*NULL_TOKENS), field)


def looseness(field: Column) -> Column:
    """Return the type-widening rank: 0 for 64-bit integers, 1 for other numbers, 2 for other text, null for null."""
    is_bigint = field.rlike(INTEGER) & field.try_cast("bigint").isNotNull()
    return when(is_bigint, 0).when(field.rlike(DECIMAL), 1).when(field.isNotNull(), 2)


def infer_type_name(max_type_rank: Column) -> Column:
    """Map a column's maximum type-widening rank to a type name. All-null columns default to 'double'."""
    return lit(["bigint", "double", "string"])[coalesce(max_type_rank, lit(1))]
