"""Feature engineering jobs."""

from __future__ import annotations

from itertools import combinations, combinations_with_replacement

from pyspark.sql import DataFrame, SparkSession

from tabkiln.operators.cluster import Clusterer
from tabkiln.operators.derive import (
    CalendarFeatures,
    TextCleaner,
    GroupStatistics,
    InteractionFeatures,
    PolynomialFeatures,
    RowStatistics,
)
from tabkiln.operators.embed import EmbedText
from tabkiln.queries.tables import (
    NOTES,
    PAYMENT_MEASURES,
    PAYMENTS,
    SAMPLE_FEATURES,
    SAMPLES,
    render_per_column,
    load,
    column_or_null,
    unpivot_sql,
    nan_as_null_table,
)
from tabkiln.runtime import ensure_parallelism

MERCHANT_MEASURES = ["amount", "balance", "distance_km"]


def datetime_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract calendar features from each payment's timestamp."""
    timestamps_df = load(spark, data_dir, PAYMENTS).select("txn_id", "txn_time")
    return CalendarFeatures(["txn_time"], drop_source=True).transform(timestamps_df)


CALENDAR_PARTS_SQL = """
SELECT txn_id, year(txn_time)::INT AS txn_time_year, month(txn_time)::INT AS txn_time_month,
       day(txn_time)::INT AS txn_time_day, (isodow(txn_time) - 1)::INT AS txn_time_dayofweek,
       hour(txn_time)::INT AS txn_time_hour, quarter(txn_time)::INT AS txn_time_quarter,
       IF(isodow(txn_time) >= 6, 1, 0) AS txn_time_is_weekend
FROM card_transactions
"""


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each note's text and remove URLs and punctuation."""
    notes = ensure_parallelism(load(spark, data_dir, NOTES))
    return (
        TextCleaner(["text"])
        .transform(notes)
        .selectExpr("note_id", "text AS text_clean")
    )


CLEAN_TEXT_SQL = r"""
SELECT note_id,
       lower(coalesce(text, ''))
           .regexp_replace('http[^\t-\r\x1c-\x1f\x{85}\p{Z}]+', '', 'g')
           .regexp_replace('[^\p{L}\p{N}_\t-\r\x1c-\x1f\x{85}\p{Z}]', '', 'g')
           .regexp_replace('[\t-\r\x1c-\x1f\x{85}\p{Z}]+', ' ', 'g')
           .trim(' ') AS text_clean
FROM case_notes
"""


def polynomial_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each sample into an array of polynomial terms up to degree 2, with their `names` in column metadata."""
    polynomial = PolynomialFeatures(
        SAMPLE_FEATURES, degree=2, min_degree=0, array_col="terms"
    )
    expanded_df = polynomial.transform(
        ensure_parallelism(load(spark, data_dir, SAMPLES))
    ).select("sample_id", "terms")
    return expanded_df.withMetadata("terms", {"names": polynomial.term_names()})


_PRODUCTS = [f"{a} * {b}" for a, b in combinations_with_replacement(SAMPLE_FEATURES, 2)]

POLYNOMIAL_FEATURES_SQL = f"""
SELECT sample_id, [1, {", ".join([*SAMPLE_FEATURES, *_PRODUCTS])}] AS terms FROM {nan_as_null_table(SAMPLES, SAMPLE_FEATURES)}
"""


def interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pairwise products of each payment's measures."""
    interactions = InteractionFeatures(PAYMENT_MEASURES)
    return interactions.transform(load(spark, data_dir, PAYMENTS)).select(
        "txn_id", *interactions.output_columns()
    )


INTERACTIONS_SQL = f"""
SELECT txn_id, {", ".join(f"{a} * {b} AS {a}_{b}_interaction" for a, b in combinations(PAYMENT_MEASURES, 2))}
FROM {nan_as_null_table(PAYMENTS, PAYMENT_MEASURES)}
"""


def group_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each payment with aggregate statistics for its merchant."""
    payments = load(spark, data_dir, PAYMENTS)
    merchant_stats = GroupStatistics("merchant_id", MERCHANT_MEASURES).fit(payments)
    return merchant_stats.transform(payments.select("txn_id", "merchant_id"))


_GROUP_STATISTICS = (
    "avg({c}) AS merchant_id_{c}_mean, stddev_samp({c}) AS merchant_id_{c}_std, min({c}) AS merchant_id_{c}_min, "
    "max({c}) AS merchant_id_{c}_max, count({c}) AS merchant_id_{c}_count"
)

MERCHANT_STATISTICS_SQL = f"""
SELECT * FROM (SELECT txn_id, merchant_id FROM {PAYMENTS})
LEFT JOIN (
    SELECT merchant_id, {render_per_column(_GROUP_STATISTICS, MERCHANT_MEASURES)}
    FROM {nan_as_null_table(PAYMENTS, MERCHANT_MEASURES)} GROUP BY merchant_id
) USING (merchant_id)
"""


def row_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row-wise count, mean, standard deviation, min and max of each sample's features."""
    samples = load(spark, data_dir, SAMPLES).select("sample_id", *SAMPLE_FEATURES)
    return RowStatistics(SAMPLE_FEATURES).transform(samples).drop(*SAMPLE_FEATURES)


ROW_STATISTICS_SQL = f"""
SELECT sample_id, count(v)::INT AS n_values, avg(v) AS row_mean, stddev_samp(v) AS row_std,
       min(v) AS row_min, max(v) AS row_max
FROM {unpivot_sql(SAMPLES, SAMPLE_FEATURES)} GROUP BY sample_id
"""


def text_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each note as a 384-dimensional vector that captures lexical similarity."""
    notes = ensure_parallelism(load(spark, data_dir, NOTES))
    return (
        EmbedText(["text"])
        .transform(notes)
        .selectExpr("note_id", "text_emb AS embedding")
    )


def cluster_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each sample to one of three clusters and compute its distance to every centroid.

    If fewer than three clusters can be formed, the distances to the missing centroids are null.
    """
    samples = load(spark, data_dir, SAMPLES)
    distance_cols = [f"distance_to_cluster_{i}" for i in range(3)]
    cluster_model = Clusterer(
        SAMPLE_FEATURES, len(distance_cols), "cluster", "distance_to_cluster_"
    ).fit(samples)
    clustered_df = cluster_model.transform(samples)
    return clustered_df.selectExpr(
        "sample_id",
        "cluster",
        *(column_or_null(clustered_df, name) for name in distance_cols),
    )
