"""The four kinds of stored type that the library tells apart."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

KINDS = {
    "number": (NumericType,),
    "boolean": (BooleanType,),
    "string": (StringType,),
    "timestamp": (TimestampNTZType, TimestampType, DateType),
}


def get_column_kinds(df: DataFrame) -> dict[str, str]:
    """The kind of every column. Arrays, maps, structs and the like are 'other' and pass through all steps."""
    return {
        field.name: next(
            (
                kind
                for kind, types in KINDS.items()
                if isinstance(field.dataType, types)
            ),
            "other",
        )
        for field in df.schema
    }


def columns_of_kind(
    df: DataFrame, *wanted: str, excluding: Collection[str | None] = ()
) -> list[str]:
    """Names of the columns of the wanted kinds, in table order."""
    return [
        name
        for name, kind in get_column_kinds(df).items()
        if kind in wanted and name not in excluding
    ]


def feature_columns(
    df: DataFrame, label: str | None, id_cols: Collection[str] = ()
) -> list[str]:
    """The columns a model may learn from: numbers and booleans, never the label or an id."""
    return columns_of_kind(df, "number", "boolean", excluding=[label, *id_cols])
