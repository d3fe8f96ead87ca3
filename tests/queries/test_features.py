from collections import Counter

import numpy as np
import pandas as pd

from tabkiln.queries import charting, features, selection
from tabkiln.queries.tables import (
    ACCOUNT_FEATURES,
    ACCOUNTS,
    NOTES,
    PAYMENTS,
    SAMPLE_FEATURES,
    SAMPLES,
)
from tests import brute_force
from tests.support import assert_close


def labelled(tables):
    samples = tables.read(SAMPLES).dropna(subset="target")
    return brute_force.standardize(samples[SAMPLE_FEATURES]), samples.target


def test_text_embeddings_approximate_word_count_cosine_similarity(odd):
    vectors = np.stack(odd.run(features.text_embeddings, "note_id").embedding)
    counts = [
        Counter(text.lower().split())
        for text in odd.read(NOTES, "note_id").text.fillna("")
    ]
    has_words = np.array([bool(count) for count in counts])
    assert vectors.shape[1] == 384
    assert_close(np.linalg.norm(vectors, axis=1), has_words, atol=1e-5)

    count_vectors = pd.DataFrame(counts).fillna(0).to_numpy(np.float32)[has_words]
    count_vectors /= np.linalg.norm(count_vectors, axis=1, keepdims=True)
    pairs = np.triu_indices(len(count_vectors), 1)
    cosines = (count_vectors @ count_vectors.T)[pairs]
    errors = np.abs((vectors[has_words] @ vectors[has_words].T)[pairs] - cosines)
    assert errors.mean() < 0.06 and errors[cosines >= 0.3].mean() < 0.06


def test_kmeans_converges_with_cost_close_to_reference(odd):
    result = odd.run(features.cluster_features, "sample_id")
    points = brute_force.impute_mean(
        odd.read(SAMPLES, "sample_id")[SAMPLE_FEATURES]
    ).to_numpy()
    distances = result.filter(like="distance").to_numpy()
    assert set(result.cluster) == {0, 1, 2} and list(result.cluster) == list(
        distances.argmin(axis=1)
    )
    cost = (distances.min(axis=1) ** 2).sum()
    centroids = np.array(brute_force.cluster_means(points, result.cluster))
    assert (
        0.99 * cost
        < ((points - centroids[result.cluster]) ** 2).sum()
        <= cost * (1 + 1e-9)
    )
    assert cost <= 1.1 * brute_force.best_kmeans_cost(points, 3)


def test_cluster_projection(odd):
    result = odd.run(charting.cluster_projection, "account_id")
    accounts = odd.read(ACCOUNTS, "account_id")[ACCOUNT_FEATURES]
    assert_close(
        result[["pc1", "pc2"]],
        brute_force.pca_scores(brute_force.standardize(accounts), 2),
        1e-7,
    )
    points = brute_force.impute_mean(accounts).to_numpy()
    nearest = brute_force.distances_to(
        points, brute_force.cluster_means(points, result.cluster_label)
    ).argmin(axis=1)
    assert (
        set(result.cluster_label) == set(range(5))
        and (nearest == result.cluster_label).mean() > 0.98
    )


def test_principal_components(odd):
    result = odd.run(selection.reduce_pca, "sample_id")
    samples = odd.read(SAMPLES, "sample_id")
    scores = brute_force.pca_scores(
        brute_force.impute_mean(samples[SAMPLE_FEATURES]), 3
    )
    assert_close(result, np.column_stack([scores, samples.target]), 1e-7)


def test_pca_projection_uses_standardized_features(odd):
    accounts = odd.read(ACCOUNTS, "account_id")[ACCOUNT_FEATURES]
    scores = brute_force.pca_scores(brute_force.standardize(accounts), 3)
    assert_close(
        odd.run(charting.pca_projection, "account_id").filter(like="pc"), scores, 1e-7
    )


def test_explained_variance(odd):
    variances = (
        np.linalg.svd(
            brute_force.standardize(odd.read(ACCOUNTS)[ACCOUNT_FEATURES]),
            compute_uv=False,
        )
        ** 2
    )
    ratios = variances / variances.sum()
    assert_close(
        odd.run(selection.explained_variance, "component").T, [ratios, ratios.cumsum()]
    )


def test_low_variance_columns_are_dropped_from_output_table(small, tmp_path):
    selected = (
        small.run(selection.select_variance, output_dir=tmp_path).query("kept").feature
    )
    assert list(pd.read_parquet(tmp_path / PAYMENTS)) == [
        "txn_id",
        "account_id",
        "merchant_id",
        *selected,
        "is_fraud",
    ]


def test_correlation_filter_keeps_first_of_correlated_features(odd):
    result = odd.run(selection.select_correlation, "feature")
    corr_matrix = odd.read(ACCOUNTS)[ACCOUNT_FEATURES].corr()
    selected = []
    for name in ACCOUNT_FEATURES:
        correlated_feature = next(
            (other for other in selected if abs(corr_matrix[name][other]) > 0.9), None
        )
        assert (result.kept[name], result.dropped_for[name]) == (
            correlated_feature is None,
            correlated_feature,
        )
        assert_close(
            result.correlation[name], corr_matrix[name].get(correlated_feature, np.nan)
        )
        selected += [] if correlated_feature else [name]
    assert len(selected) < len(ACCOUNT_FEATURES)


def test_recursive_elimination_drops_least_important_feature_each_round(odd):
    result, (x, y) = odd.run(selection.select_recursive, "feature"), labelled(odd)
    for round_number in range(1, 11):
        least_important = x.columns[
            np.abs(brute_force.logistic_weights(x, y)[:-1]).argmin()
        ]
        assert result.removed_in_round[least_important] == round_number
        x = x.drop(columns=least_important)
    assert set(result.query("kept").index) == set(x.columns)


def test_lasso_weights_are_optimal(odd):
    result = odd.run(selection.select_lasso, "feature").loc[SAMPLE_FEATURES]
    assert_close(
        result.weight, brute_force.lasso_weights(*labelled(odd), penalty=0.01), 1e-4
    )
    assert result.kept.equals(result.weight.abs() > 1e-5)
