import csv
import io
import re
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

from tabkiln.queries import charting, profiling, shaping
from tabkiln.queries.tables import (
    ACCOUNTS,
    ACCOUNT_LABEL_COL,
    NOTES,
    PAYMENT_NUMERIC_COLS,
    PAYMENTS,
    SAMPLES,
    UPLOADS,
)
from tests import brute_force
from tests.support import assert_close, assert_same_rows


def get_column_types(tables, name):
    schema = pq.read_schema(tables.folder / f"{name}.parquet")
    base_types = {
        field.name: re.match("[a-z]+", str(field.type))[0] for field in schema
    }
    return {
        column: {"int": "number", "double": "number"}.get(dtype, dtype)
        for column, dtype in base_types.items()
    }


def test_dataset_overview_counts_and_previews(odd, tmp_path):
    result = odd.run(profiling.dataset_overview, "table_name", output_dir=tmp_path)
    for name, label in {
        ACCOUNTS: ACCOUNT_LABEL_COL,
        PAYMENTS: "is_fraud",
        SAMPLES: "target",
    }.items():
        table, row, dtypes = (
            odd.read(name),
            result.loc[name],
            list(get_column_types(odd, name).values()),
        )
        dtype_counts = [
            dtypes.count(dtype) for dtype in ("number", "bool", "string", "timestamp")
        ]
        assert_close(
            row.iloc[:-1],
            [
                *table.shape,
                *dtype_counts,
                table.isna().sum().sum(),
                table[label].mean(),
            ],
        )
        preview = pd.read_parquet(tmp_path / name)
        assert (
            list(row.first_ids)
            == sorted(table.iloc[:, 0])[:5]
            == sorted(preview.iloc[:, 0])
        )


def test_approx_column_profile_is_within_error_bounds(odd):
    result = odd.run(profiling.approx_column_profile, "column_name")
    for name, series in odd.read(PAYMENTS).items():
        values, row = series.dropna(), result.loc[name]
        assert row.n_values == len(values)
        assert abs(row.approx_distinct - values.nunique()) <= max(
            2, 0.05 * values.nunique()
        )
        for quantile, estimate in zip((0.25, 0.5, 0.75), row[["q1", "median", "q3"]]):
            if name not in PAYMENT_NUMERIC_COLS:
                assert np.isnan(estimate)
                continue
            assert (values < estimate).sum() <= (quantile + 0.01) * len(values) + 1
            assert (values <= estimate).sum() >= (quantile - 0.01) * len(values) - 1


def expected_role(name, dtype, series):
    values = series.dropna()
    if re.search("target|label|class|y_", name):
        return "target"
    if re.search("id|key|index", name):
        return "id"
    if dtype in ("number", "bool"):
        return "binary" if set(values) <= {0, 1} else "numeric"
    if dtype == "timestamp" or all(map(brute_force.read_time, values)):
        return "datetime"
    return (
        "categorical"
        if values.str.len().max() <= 100 and values.nunique() < 0.05 * len(series)
        else "text"
    )


def test_infers_roles_from_name_type_and_values(odd):
    expected = {
        (table, name): expected_role(name, get_column_types(odd, table)[name], series)
        for table in (ACCOUNTS, PAYMENTS, NOTES)
        for name, series in odd.read(table).items()
    }
    assert (
        odd.run(profiling.infer_roles, ["table_name", "column_name"]).role.to_dict()
        == expected
    )


def test_infers_roles_by_cardinality(odd):
    result = odd.run(profiling.infer_roles_by_count, ["table_name", "column_name"])
    for table in (ACCOUNTS, PAYMENTS, NOTES):
        for name, series in odd.read(table).items():
            n_distinct = series.nunique()
            role = {
                "number": "categorical" if n_distinct <= 10 else "numeric",
                "string": "categorical" if n_distinct <= 20 else "text",
                "bool": "boolean",
                "timestamp": "datetime",
            }[get_column_types(odd, table)[name]]
            assert list(result.loc[table, name]) == [
                n_distinct,
                n_distinct / len(series),
                role,
            ]


def test_kendall_tau_matches_brute_force(odd):
    result = odd.run(profiling.corr_kendall, ["column_a", "column_b"])
    payments = odd.read(PAYMENTS)
    assert len(result) == 15
    for pair in combinations(PAYMENT_NUMERIC_COLS, 2):
        complete_rows = payments[list(pair)].dropna().to_numpy(float)
        assert_close(
            result.loc[pair],
            [len(complete_rows), brute_force.kendall_tau(*complete_rows.T)],
        )


def test_csv_schema_is_inferred_from_all_records(odd):
    uploads = odd.read(UPLOADS).sort_values("record_no")
    expected = []
    for file_name, texts in (
        uploads[uploads.file_name.str.lower().str.endswith(".csv")]
        .groupby("file_name")
        .raw_text
    ):
        header, *records = (
            next(csv.reader(io.StringIO(text, newline=""))) for text in texts
        )
        records = [
            record + [""] * len(header)
            for record in records
            if len(record) <= len(header)
        ]
        for col_index, name in enumerate(header):
            null_markers = ("", "NA", "N/A", "NaN", "nan", "null", "NULL", "None")
            values = [
                record[col_index]
                for record in records
                if record[col_index] not in null_markers
            ]
            is_integer = values and all(
                re.fullmatch(r"[+-]?\d+", value) for value in values
            )
            is_numeric = all(
                re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", value)
                for value in values
            )
            dtype = "bigint" if is_integer else "double" if is_numeric else "string"
            expected.append(
                (
                    file_name,
                    name,
                    col_index,
                    dtype,
                    len(values),
                    len(records) - len(values),
                )
            )
    result = odd.run(shaping.infer_csv_schema)
    assert_same_rows(result, pd.DataFrame(expected, columns=result.columns))


def test_downcasting_preserves_integer_values(odd, tmp_path):
    result = odd.run(
        shaping.downcast_types, ["table_name", "column_name"], output_dir=tmp_path
    )
    narrow_types = result.narrow_type[PAYMENTS][
        ["installments", "merchant_id", "account_id", "txn_id", "amount"]
    ]
    assert list(narrow_types) == ["tinyint", "smallint", "int", "bigint", "float"]
    for name in (ACCOUNTS, PAYMENTS):
        integer_stats = result.loc[name].query("narrow_type != 'float'")
        original = odd.read(name)[integer_stats.index]
        assert_close(
            integer_stats[["min_value", "max_value"]].T,
            [original.min(), original.max()],
        )
        assert_same_rows(
            pd.read_parquet(tmp_path / name)[integer_stats.index], original
        )


def test_only_fully_parseable_timestamp_columns_are_converted(small, tmp_path):
    small.run(shaping.parse_timestamps, output_dir=tmp_path)
    saved_df = pd.read_parquet(tmp_path / NOTES).set_index("note_id").sort_index()
    assert pd.api.types.is_datetime64_dtype(saved_df.opened)
    assert saved_df[["resolved", "branch_code"]].equals(
        small.read(NOTES, "note_id")[["resolved", "branch_code"]]
    )


def test_ids_and_label_are_not_listed_as_features(small):
    target = shaping.prepare_target(small.spark, str(small.folder)).schema["target"]
    assert target.metadata == {"features": ["numeric1", "numeric2"]}


def test_all_chart_tables_are_written(small, tmp_path):
    small.run(charting.chart_tables, output_dir=tmp_path)
    saved_tables = {path.name: pd.read_parquet(path) for path in tmp_path.iterdir()}
    assert set(saved_tables) == {
        *("histograms", "density_curves", "correlations", "box_statistics"),
        *("pair_grid", "scatter_points", "projection", "time_series"),
    }
    assert all(len(table) for table in saved_tables.values())
    assert list(saved_tables["projection"]) == [
        "txn_id",
        "is_fraud",
        "pc1",
        "pc2",
        "pc3",
    ]
    assert set(saved_tables["time_series"].feature) == set(PAYMENT_NUMERIC_COLS)


def test_scatter_sample_is_uniform_and_deterministic(large):
    result = large.run(charting.scatter_sample)
    axes = ["limit_bal", "age", "bill_amt1"]
    eligible = large.read(ACCOUNTS).dropna(subset=axes)[result.columns]
    assert result.account_id.nunique() == 1000
    assert_same_rows(result, eligible[eligible.account_id.isin(result.account_id)])
    assert_same_rows(result, large.run(charting.scatter_sample))
    for name in ["account_id", *axes]:
        sample_cdf, population_cdf = (
            np.sort(t[name]).searchsorted(eligible[name], "right") / len(t)
            for t in (result, eligible)
        )
        assert np.abs(sample_cdf - population_cdf).max() < 0.08


def test_response_surface_matches_least_squares_cubic_fit(odd):
    result = odd.run(charting.response_surface, ["i", "j"])
    x, y, z = (
        odd.read(ACCOUNTS)[["limit_bal", "bill_amt1", "pay_amt1"]].dropna().to_numpy().T
    )

    def build_design_matrix(xs, ys):
        return np.column_stack(
            [(xs / 1e5) ** a * (ys / 1e5) ** b for a in range(4) for b in range(4 - a)]
        )

    assert_close(result.x, np.repeat(np.linspace(x.min(), x.max(), 50), 50))
    assert_close(result.y, np.tile(np.linspace(y.min(), y.max(), 50), 50))
    expected = (
        build_design_matrix(result.x, result.y)
        @ np.linalg.lstsq(build_design_matrix(x, y), z)[0]
    )
    assert_close(result.z, expected, atol=1e-8 * np.abs(expected).max())
