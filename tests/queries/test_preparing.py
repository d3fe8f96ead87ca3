from itertools import combinations

import numpy as np
import pandas as pd

from tabkiln.queries import preparing
from tabkiln.queries.tables import (
    INCOMING,
    NOTE_NUMERIC_COLS,
    NOTES,
    PAYMENT_CATEGORICAL_COLS,
    PAYMENT_FLAG_COLS,
    PAYMENT_MEASURES,
    PAYMENT_NUMERIC_COLS,
    PAYMENTS,
    load,
)
from tabkiln.sources.store import load_model
from tests import brute_force
from tests.support import assert_close, assert_same_rows, to_pandas


def sort_by_txn_id(df):
    return df.sort_values("txn_id", ignore_index=True)


def impute_mode(values, training=None):
    return values.where(
        values.notna(),
        brute_force.most_frequent_value(values if training is None else training),
    )


def test_cleaning_fits_scaling_and_encoding_on_inliers_only(odd, tmp_path):
    result = sort_by_txn_id(odd.run(preparing.clean_table, output_dir=tmp_path))
    payments = sort_by_txn_id(odd.read(PAYMENTS))
    numeric_df = brute_force.impute_mean(payments[PAYMENT_NUMERIC_COLS])
    is_inlier = result.kept
    reference_scores = brute_force.isolation_scores(numeric_df.to_numpy())
    assert 0.09 <= 1 - is_inlier.mean() <= 0.11
    assert (
        reference_scores[~is_inlier] >= np.quantile(reference_scores, 0.8)
    ).mean() >= 0.8

    expected = brute_force.standardize(numeric_df[is_inlier])
    for name in PAYMENT_CATEGORICAL_COLS:
        expected[name] = impute_mode(payments[name])[is_inlier].rank(method="dense") - 1
    low_variance_cols = expected.columns[expected.var(ddof=0) <= 0.01]
    expected[low_variance_cols] = np.nan
    assert_close(result[expected.columns], expected.reindex(result.index))
    assert_close(result[["txn_id", "is_fraud"]], payments[["txn_id", "is_fraud"]])

    saved_df = pd.read_parquet(tmp_path / "rows")
    assert_same_rows(
        saved_df, result[is_inlier].drop(columns=["kept", *low_variance_cols])
    )
    recleaned_df = load_model(odd.spark, str(tmp_path / "state")).clean(
        load(odd.spark, str(odd.folder), PAYMENTS)
    )
    assert_same_rows(to_pandas(recleaned_df.select(*saved_df.columns)), saved_df)


def test_processing_transforms_raw_columns_to_principal_components(odd, tmp_path):
    result = sort_by_txn_id(odd.run(preparing.process_table, output_dir=tmp_path))
    payments = sort_by_txn_id(odd.read(PAYMENTS))
    numeric_df = brute_force.impute_mean(payments[PAYMENT_NUMERIC_COLS])
    q1, median, q3 = (numeric_df.quantile(quantile) for quantile in (0.25, 0.5, 0.75))
    iqr_margin = 1.5 * (q3 - q1) + 1e-9
    feature_blocks = [
        numeric_df.where(
            (numeric_df >= q1 - iqr_margin) & (numeric_df <= q3 + iqr_margin),
            median,
            axis=1,
        )
    ]
    feature_blocks += [impute_mode(payments[name]) for name in PAYMENT_FLAG_COLS]
    feature_blocks.append(
        brute_force.calendar_features(
            payments.txn_time.fillna(payments.txn_time.median())
        )
    )
    for values in (impute_mode(payments[name]) for name in PAYMENT_CATEGORICAL_COLS):
        feature_blocks.append(
            pd.get_dummies(values)
            if values.nunique() <= 10
            else values.rank(method="dense") - 1
        )
    features = pd.concat(feature_blocks, axis=1).astype(float)
    features = features.loc[:, features.var(ddof=0) > 0.01]
    scaled = (features - features.median()) / (
        features.quantile(0.75) - features.quantile(0.25)
    ).replace(0, 1)

    assert_close(result[["pc1", "pc2", "pc3"]], brute_force.pca_scores(scaled, 3), 1e-5)
    assert_close(result.is_fraud, payments.is_fraud)
    assert result.pc1.dtype == np.float32
    lineage = pd.read_csv(
        next((tmp_path / "lineage").glob("*.csv")), index_col="column_name"
    ).transformation
    assert list(lineage[["memo", "feed_version", "pc1"]]) == [
        "clean_text",
        "drop",
        "principal_component",
    ]


def test_new_batch_is_preprocessed_with_training_statistics(odd):
    training = odd.read(PAYMENTS)
    expected = odd.read(INCOMING)
    imputed = brute_force.impute_mean(training[PAYMENT_MEASURES])

    def replace_outliers(df):
        return df.mask(
            (df - imputed.mean()).abs() > 3 * imputed.std(ddof=0),
            imputed.mean(),
            axis=1,
        )

    incoming = replace_outliers(
        brute_force.impute_mean(expected[PAYMENT_MEASURES], imputed)
    )
    expected[PAYMENT_MEASURES] = brute_force.standardize(
        incoming, replace_outliers(imputed)
    )
    for name in PAYMENT_CATEGORICAL_COLS:
        levels = sorted(training[name].dropna().unique())
        expected[f"{name}_code"] = [
            (
                [value == level for level in levels]
                if len(levels) <= 10
                else [levels.index(value) if value in levels else -1]
            )
            for value in impute_mode(expected[name], training[name])
        ]
    result = odd.run(preparing.preprocess_later_batch)
    assert_same_rows(result, expected[result.columns])


def test_new_batch_is_scored_by_reloaded_model(odd, tmp_path):
    result = sort_by_txn_id(odd.run(preparing.predict_later_batch, output_dir=tmp_path))
    training = odd.read(PAYMENTS).dropna(subset="is_fraud")
    numeric_cols = [*PAYMENT_MEASURES, "card_present"]

    def build_design_matrix(df):
        channels = [
            df.channel == channel for channel in training.channel.dropna().unique()
        ]
        return np.column_stack(
            [
                brute_force.standardize(df[numeric_cols], training[numeric_cols]),
                *channels,
            ]
        )

    incoming = build_design_matrix(sort_by_txn_id(odd.read(INCOMING)))
    expected = brute_force.logistic_probabilities(
        build_design_matrix(training), training.is_fraud, incoming
    )
    assert_close(result.probability, expected, 1e-8)
    assert_close(result.prediction, result.probability > 0.5)
    assert_same_rows(pd.read_parquet(tmp_path / "predictions"), result)


def test_generates_features_and_saves_reusable_model(odd, tmp_path):
    result = odd.run(preparing.generate_features, "note_id", output_dir=tmp_path)
    points = brute_force.impute_mean(
        odd.read(NOTES, "note_id")[NOTE_NUMERIC_COLS]
    ).to_numpy()
    (a, b), distances = points.T, np.stack(result.cluster_distances)
    assert_close(result.iloc[:, :5].T, [a, b, a * a, a * b, b * b])
    assert np.stack(result.text_emb).shape[1] == 384
    assert set(result.cluster_label) == set(range(5)) and list(
        result.cluster_label
    ) == list(distances.argmin(axis=1))
    centroids = np.array(brute_force.cluster_means(points, result.cluster_label))
    assert ((points - centroids[result.cluster_label]) ** 2).sum() > 0.99 * (
        distances.min(axis=1) ** 2
    ).sum()

    batch_df = load(odd.spark, str(odd.folder), NOTES).limit(7)
    transformed = to_pandas(
        load_model(odd.spark, str(tmp_path)).transform(batch_df)
    ).set_index("note_id")
    assert_close(
        transformed.filter(like="cluster_distance"),
        np.stack(result.cluster_distances[transformed.index]),
    )


def test_principal_components_of_engineered_features(odd):
    notes = odd.read(NOTES, "note_id")
    a, b = brute_force.impute_mean(notes[NOTE_NUMERIC_COLS]).to_numpy().T
    monomials = [a, b, a * a, a * b, b * b]
    date_parts = brute_force.impute_mean(
        brute_force.calendar_features(
            pd.to_datetime(notes.opened.map(brute_force.read_time))
        )
    )
    features = pd.DataFrame(
        np.column_stack(
            [*monomials, *(x * y for x, y in combinations(monomials, 2)), date_parts]
        )
    )
    assert_close(
        odd.run(preparing.engineer_features, "note_id"),
        brute_force.pca_scores(features, 3),
        1e-7,
    )


def test_feature_set_comparison_summarizes_original_and_engineered_tables(
    odd, tmp_path
):
    result = odd.run(
        preparing.compare_feature_sets, ["origin", "kind"], output_dir=tmp_path
    )
    notes = odd.read(NOTES, "note_id")
    derived_cols = ["numeric1^2", "numeric1 numeric2", "numeric2^2", "cluster_label"]
    derived_cols += [
        *(f"cluster_distance_{i}" for i in range(5)),
        *(f"text_emb_{i}" for i in range(384)),
    ]
    col_groups = [
        sorted(derived_cols),
        [],
        sorted(notes.select_dtypes("number")),
        sorted(notes.select_dtypes(object)),
    ]
    assert list(map(list, result.column_names)) == col_groups and list(
        result.n_columns
    ) == list(map(len, col_groups))
    assert list(result.missing_cells) == [
        0,
        0,
        *(notes[cols].isna().sum().sum() for cols in col_groups[2:]),
    ]
    assert (
        set(result.n_rows)
        == {len(notes)}
        == {len(pd.read_parquet(tmp_path / "scatter"))}
    )
    assert list(pd.read_parquet(tmp_path / "previews" / "engineered").note_id) == list(
        notes.index[:5]
    )
    statistics = (
        pd.read_parquet(tmp_path / "statistics" / "original")
        .set_index("column_name")
        .loc[col_groups[2]]
    )
    assert_close(statistics, notes[col_groups[2]].describe().T)
