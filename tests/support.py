"""Test helpers for running queries and comparing their results."""

from dataclasses import dataclass
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def column(df: DataFrame, name: str, order: str = "id") -> list:
    return [row[name] for row in df.orderBy(order).collect()]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@dataclass
class Tables:
    spark: SparkSession
    folder: Path

    def read(self, name: str, index: str | None = None) -> pd.DataFrame:
        pdf = pd.read_parquet(self.folder / f"{name}.parquet")
        return pdf.set_index(index).sort_index() if index else pdf

    def run(
        self, query, index: str | list[str] | None = None, **kwargs
    ) -> pd.DataFrame:
        kwargs = {
            name: str(value) if isinstance(value, Path) else value
            for name, value in kwargs.items()
        }
        result = to_pandas(query(self.spark, str(self.folder), **kwargs))
        return (
            result.set_index(index, verify_integrity=True).sort_index()
            if index
            else result
        )

    def sql(self, statement: str) -> pd.DataFrame:
        with duckdb.connect() as conn:
            for path in self.folder.glob("*.parquet"):
                conn.execute(
                    f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')"
                )
            return conn.sql(statement).to_arrow_table().to_pandas()


def _normalize_for_comparison(pdf: pd.DataFrame) -> pd.DataFrame:
    """Flatten arrays into columns, cast numbers to float and sort rows, with rounding-prone columns as the last keys."""
    columns = {}
    for name, values in pdf.reset_index(drop=True).items():
        if any(isinstance(value, (list, np.ndarray)) for value in values):
            elements = pd.DataFrame(
                [[] if value is None else list(value) for value in values], dtype=float
            )
            columns |= {f"{name}[{i}]": element for i, element in elements.items()}
        elif pd.api.types.is_numeric_dtype(values) or values.isna().all():
            columns[name] = pd.Series(
                [np.nan if pd.isna(value) else value for value in values], dtype=float
            )
        else:
            columns[name] = pd.Series(
                ["" if pd.isna(value) else repr(value) for value in values],
                dtype=object,
            )
    flat = pd.DataFrame(columns)
    fractional_cols = [
        name
        for name, values in flat.items()
        if values.dtype == float and (values.round(4) % 1).any()
    ]
    sorted_index = (
        flat.round(4)
        .sort_values([*flat.columns.drop(fractional_cols), *fractional_cols])
        .index
    )
    return flat.loc[sorted_index].reset_index(drop=True)


def assert_same_rows(
    actual: pd.DataFrame,
    expected: pd.DataFrame,
    atol: float = 1e-9,
    rtol: float = 1e-10,
) -> None:
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    for (name, actual_col), (_, expected_col) in zip(
        _normalize_for_comparison(actual).items(),
        _normalize_for_comparison(expected).items(),
        strict=True,
    ):
        if actual_col.dtype == float and expected_col.dtype == float:
            np.testing.assert_allclose(
                actual_col, expected_col, rtol, atol, err_msg=name
            )
        else:
            assert actual_col.tolist() == expected_col.tolist(), name


def assert_close(actual, expected, atol: float = 1e-9) -> None:
    np.testing.assert_allclose(
        np.asarray(actual, float), np.asarray(expected, float), rtol=1e-10, atol=atol
    )


def assert_fair_holdout(is_test: pd.Series) -> None:
    assert abs(is_test.mean() - 0.2) <= 2 / np.sqrt(len(is_test))
