"""Helpers for building SQL expressions over arbitrarily named columns.

Steps that process hundreds of columns build expressions as SQL strings, because parsing an expression
takes one JVM call, whereas chaining `Column` operators takes several calls per operator.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from numbers import Integral

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def ident(name: str) -> str:
    """Quote a column name as a SQL identifier, treating spaces, dots and backticks literally."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    return F.col(ident(name))


def literal(value: str | float | bool | None) -> str:
    """Format a SQL literal. Strings are hex-encoded so escaping and variable substitution cannot alter them."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return f"CAST(X'{value.encode().hex()}' AS STRING)"
    if isinstance(value, bool):
        return str(value).upper()
    if isinstance(value, Integral):
        return f"({value}L)"
    return (
        f"({float(value)!r}D)" if math.isfinite(value) else f"CAST('{value}' AS DOUBLE)"
    )


def array(items: Iterable[str], element_type: str = "DOUBLE") -> str:
    return f"CAST(array({', '.join(items)}) AS ARRAY<{element_type}>)"


def literal_at(
    values: Iterable[str | float | None], index: str, element_type: str = "DOUBLE"
) -> str:
    """Build SQL that looks up the 0-based `index` in an array of literals."""
    return f"{array(map(literal, values), element_type)}[{index}]"


def total(terms: Sequence[str]) -> str:
    """Build SQL that sums the terms as a balanced tree, keeping the expression depth logarithmic."""
    if len(terms) <= 1:
        return terms[0] if terms else "0"
    middle = len(terms) // 2
    return f"({total(terms[:middle])} + {total(terms[middle:])})"


def wide(value: str) -> str:
    """Wrap a double expression in a no-op that disables whole-stage codegen for an arithmetic-heavy projection.

    Whole-stage codegen fuses a stage into one JVM method. Methods over 8,000 bytes are not JIT-compiled and run
    several times slower. A higher-order function excludes its projection from the fused method, so Spark
    compiles it as several small methods instead.
    """
    return f"({value}) * aggregate(array(1D), 1D, (one, also_one) -> one)"


def number(name: str) -> str:
    """Build SQL that casts a numeric or boolean column to double, replacing NaN with null."""
    return f"nanvl(CAST({ident(name)} AS DOUBLE), NULL)"


def filled(name: str, fill: float | None) -> str:
    """Build SQL that casts a numeric column to double, replacing null and NaN with `fill`."""
    return f"nanvl(coalesce(CAST({ident(name)} AS DOUBLE), {literal(fill)}), {literal(fill)})"


def null_if_nan(df: DataFrame, name: str) -> str:
    """Build SQL that replaces NaN with null, preserving the column's type."""
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return f"IF(isnan({ident(name)}), NULL, {ident(name)})"
    return ident(name)


def text(df: DataFrame, name: str) -> str:
    """Build SQL that casts a column of any atomic type to string, replacing NaN with null."""
    return f"CAST({null_if_nan(df, name)} AS STRING)"


def with_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns in a single projection."""
    return (
        df.withColumns({name: F.expr(expr) for name, expr in expressions.items()})
        if expressions
        else df
    )


def select(df: DataFrame, names: Iterable[str]) -> DataFrame:
    return df.selectExpr(*map(ident, names))


def nan_to_null(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        *(f"{null_if_nan(df, name)} AS {ident(name)}" for name in df.columns)
    )
