"""Column type conversions: timestamp parsing, numeric downcasting and label binarization."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import count
from pyspark.sql.types import DoubleType, IntegralType

from tabkiln.functions import sql
from tabkiln.functions.kinds import feature_columns
from tabkiln.functions.times import parse_time
from tabkiln.operators.base import TransformerStep, EstimatorStep
from tabkiln.primitives.summaries import class_index, distinct_classes

INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}


@dataclass
class TimeParser(EstimatorStep):
    """Converts a string column to timestamps only if all of its non-null values can be parsed."""

    columns: Sequence[str]

    def _fit(self, df: DataFrame) -> TimeParserModel:
        if not self.columns:
            return TimeParserModel([])
        cols = map(sql.col, self.columns)
        parseable = df.agg(
            *(count(parse_time(col)) == count(col) for col in cols)
        ).first()
        return TimeParserModel(
            [
                name
                for name, is_parseable in zip(self.columns, parseable)
                if is_parseable
            ]
        )


@dataclass
class TimeParserModel(TransformerStep):
    """Parses string columns as timestamps without a time zone. Unparseable values become null."""

    columns: Sequence[str]

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {name: parse_time(sql.col(name)) for name in self.columns}
        )

    def effects(self) -> dict[str, str]:
        return dict.fromkeys(self.columns, "parse_time")


@dataclass
class TypeDowncaster(EstimatorStep):
    """Downcasts integer columns to the smallest type that fits their range, and doubles to floats.

    Run this step last: it loses precision, and larger integers in a later batch can overflow.
    """

    columns: Sequence[str]

    def _fit(self, df: DataFrame) -> TypeDowncasterModel:
        source_types = {name: df.schema[name].dataType for name in self.columns}
        integer_cols = [
            name
            for name, data_type in source_types.items()
            if isinstance(data_type, IntegralType)
        ]
        min_max_exprs = [
            f"array(min({name}), max({name}))" for name in map(sql.ident, integer_cols)
        ]
        ranges = (
            dict(zip(integer_cols, df.selectExpr(*min_max_exprs).first()))
            if integer_cols
            else {}
        )
        target_types = {}
        for name, data_type in source_types.items():
            if name in ranges:
                target_types[name] = (
                    _smallest_integer_type(*ranges[name]) or data_type.simpleString()
                )
            elif isinstance(data_type, DoubleType):
                target_types[name] = "float"
        return TypeDowncasterModel(target_types, ranges)


def _smallest_integer_type(low: int | None, high: int | None) -> str | None:
    if low is None:
        return None
    return next(
        name
        for name, bits in INTEGER_BITS.items()
        if -(2 ** (bits - 1)) <= low and high < 2 ** (bits - 1)
    )


@dataclass
class ColumnCaster(TransformerStep):
    """Casts columns to the given types, skipping any that are not in the DataFrame."""

    types: dict[str, str]

    def _transform(self, df: DataFrame) -> DataFrame:
        cols_to_cast = [
            name
            for name, data_type in df.dtypes
            if self.types.get(name, data_type) != data_type
        ]
        return sql.with_columns(
            df,
            {
                name: f"CAST({sql.ident(name)} AS {self.types[name]})"
                for name in cols_to_cast
            },
        )


@dataclass
class TypeDowncasterModel(ColumnCaster):
    """A `ColumnCaster` that also stores the fitted min and max of each integer column."""

    ranges: dict[str, list[int | None]]


@dataclass
class LabelBinarizer(EstimatorStep):
    """Encodes a two-class label as 0 and 1, mapping the larger value to 1. Other labels are left unchanged."""

    label: str

    def _fit(self, df: DataFrame) -> LabelBinarizerModel:
        classes = distinct_classes(df, self.label, limit=2)
        return LabelBinarizerModel(
            self.label, classes if classes and len(classes) == 2 else None
        )


@dataclass
class LabelBinarizerModel(TransformerStep):
    """Fitted label binarizer. `classes` holds the values encoded as 0 and 1, or None if the label is not binary."""

    label: str
    classes: list[str] | None

    def _transform(self, df: DataFrame) -> DataFrame:
        if self.classes is None or self.label not in df.columns:
            return df
        return sql.with_columns(
            df, {self.label: class_index(df, self.label, self.classes)}
        )

    def effects(self) -> dict[str, str]:
        return {self.label: "binarize"} if self.classes else {}


def drop_unlabelled(df: DataFrame, label: str) -> DataFrame:
    # The plain IS NOT NULL check is logically redundant, but it enables predicate pushdown to the file scan.
    return df.filter(
        f"{sql.ident(label)} IS NOT NULL AND {sql.null_if_nan(df, label)} IS NOT NULL"
    )


@dataclass
class LabelledTable:
    """Labelled rows, the classes encoded as 0 and 1 (None if not binary), and the feature column names."""

    rows: DataFrame
    classes: list[str] | None
    features: list[str]


def prepare_label(
    df: DataFrame, label: str, id_cols: Sequence[str] = ()
) -> LabelledTable:
    labelled = drop_unlabelled(df, label)
    binarizer = LabelBinarizer(label).fit(labelled)
    return LabelledTable(
        binarizer.transform(labelled),
        binarizer.classes,
        feature_columns(df, label, id_cols),
    )
