"""Queries for feature selection and dimensionality reduction with PCA."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabkiln.operators.pca import PrincipalComponents
from tabkiln.operators.select import (
    CorrelationSelector,
    LassoSelector,
    MutualInfoSelector,
    RecursiveSelector,
    VarianceSelector,
)
from tabkiln.queries.tables import (
    ACCOUNT_FEATURES,
    ACCOUNTS,
    PAYMENT_FLAG_COLS,
    PAYMENT_NUMERIC_COLS,
    PAYMENTS,
    SAMPLE_FEATURES,
    SAMPLES,
    load_labelled_samples,
    load,
    unpivot_sql,
)
from tabkiln.runtime import new_checkpoint_path
from tabkiln.sources.files import write_table


def select_variance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report which numeric and boolean features pass the variance threshold and write payments without the rest."""
    features = [*PAYMENT_NUMERIC_COLS, *PAYMENT_FLAG_COLS]
    payments = load(spark, data_dir, PAYMENTS).select(
        "txn_id", "account_id", "merchant_id", *features, "is_fraud"
    )
    selector = VarianceSelector(features).fit(payments)
    write_table(
        selector.transform(payments),
        f"{output_dir or new_checkpoint_path(spark, 'selected')}/{PAYMENTS}",
    )
    return selector.report(spark)


VARIANCE_SELECTION_SQL = f"""
SELECT feature, var_pop(v) AS variance, coalesce(var_pop(v) > 0.01, false) AS kept
FROM {unpivot_sql(PAYMENTS, [*PAYMENT_NUMERIC_COLS, *PAYMENT_FLAG_COLS])} GROUP BY feature
"""


def select_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which account features are redundant and the earlier feature each is highly correlated with."""
    selector = CorrelationSelector(ACCOUNT_FEATURES).fit(
        load(spark, data_dir, ACCOUNTS)
    )
    return selector.report(spark).select(
        "feature", "kept", "dropped_for", "correlation"
    )


def select_mutual_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the sample features by mutual information with the target and select the top 10."""
    return (
        MutualInfoSelector(SAMPLE_FEATURES, "target", keep=10)
        .fit(load(spark, data_dir, SAMPLES))
        .report(spark)
    )


MUTUAL_INFO_SELECTION_SQL = f"""
WITH cells AS (SELECT feature, v, target FROM {unpivot_sql(SAMPLES, SAMPLE_FEATURES)}),
binned AS (
    SELECT feature, target,
           10 * (rank() OVER (PARTITION BY feature ORDER BY v) - 1) // count(*) OVER (PARTITION BY feature) AS bin
    FROM cells WHERE v IS NOT NULL AND NOT isnan(target)
), joint AS (
    SELECT feature, bin, target, count(*) / sum(count(*)) OVER (PARTITION BY feature) AS p
    FROM binned GROUP BY feature, bin, target
), terms AS (
    SELECT feature,
           p * ln(p / sum(p) OVER (PARTITION BY feature, bin) / sum(p) OVER (PARTITION BY feature, target)) AS term
    FROM joint
), scores AS (
    SELECT feature, coalesce(sum(term), 0) AS mutual_info
    FROM (SELECT DISTINCT feature FROM cells) LEFT JOIN terms USING (feature) GROUP BY feature
)
SELECT *, row_number() OVER (ORDER BY round(mutual_info, 13) DESC, feature[9:]::INT)::INT AS feature_rank,
       feature_rank <= 10 AS kept
FROM scores
"""


def select_recursive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 10 sample features by recursive feature elimination (RFE)."""
    selector = RecursiveSelector(SAMPLE_FEATURES, "target", keep=10).fit(
        load_labelled_samples(spark, data_dir)
    )
    return selector.report(spark).select("feature", "kept", "removed_in_round")


def select_lasso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the Lasso (L1-regularised) coefficient of each sample feature."""
    return (
        LassoSelector(SAMPLE_FEATURES, "target")
        .fit(load_labelled_samples(spark, data_dir))
        .report(spark)
    )


def reduce_pca(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the samples onto their first three principal components."""
    samples = load(spark, data_dir, SAMPLES)
    reduced = PrincipalComponents(SAMPLE_FEATURES).fit(samples).transform(samples)
    return reduced.selectExpr(
        "sample_id", "pc1", "pc2", "pc3", "nanvl(target, NULL) AS target"
    )


def explained_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the variance explained by each principal component of the standardised account features."""
    pca_model = PrincipalComponents(ACCOUNT_FEATURES, standardize=True).fit(
        load(spark, data_dir, ACCOUNTS)
    )
    return pca_model.explained_variance(spark)
