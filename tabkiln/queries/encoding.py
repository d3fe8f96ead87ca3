"""Categorical encoding and feature scaling jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabkiln.operators.encode import (
    FrequencyEncoder,
    OneHotEncoder,
    OrdinalEncoder,
    TargetEncoder,
)
from tabkiln.operators.scale import SCALING_METHODS, Scaler
from tabkiln.queries.tables import (
    INCOMING,
    PAYMENT_CATEGORICAL_COLS,
    PAYMENT_NUMERIC_COLS,
    PAYMENTS,
    render_per_column,
    load,
    unpivot_sql,
)
from tabkiln.runtime import map_concurrently


def encode_onehot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the channel and category of incoming payments, using the vocabulary of historical payments."""
    encoder = OneHotEncoder(PAYMENT_CATEGORICAL_COLS, as_array=True).fit(
        load(spark, data_dir, PAYMENTS)
    )
    encoded_df = encoder.transform(load(spark, data_dir, INCOMING))
    return encoded_df.selectExpr(
        "txn_id", "channel AS channel_onehot", "category AS category_onehot"
    )


_VOCABULARY = "(SELECT list({c} ORDER BY {c} NULLS LAST) FROM (SELECT DISTINCT {c} FROM card_transactions)) AS {c}_values"

ONE_HOT_SQL = f"""
SELECT txn_id, {render_per_column("[(v IS NOT DISTINCT FROM {c})::INT FOR v IN {c}_values] AS {c}_onehot", PAYMENT_CATEGORICAL_COLS)}
FROM (SELECT *, {render_per_column(_VOCABULARY, PAYMENT_CATEGORICAL_COLS)} FROM {INCOMING})
"""


def encode_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal-encode each payment's category and terminal as the value's 0-based dense rank in its column."""
    payments = load(spark, data_dir, PAYMENTS)
    encoded_df = (
        OrdinalEncoder(["category", "terminal"]).fit(payments).transform(payments)
    )
    return encoded_df.selectExpr(
        "txn_id", "category AS category_code", "terminal AS terminal_code"
    )


ORDINAL_ENCODING_SQL = """
SELECT txn_id, dense_rank() OVER (ORDER BY coalesce(category, 'MISSING')) - 1 AS category_code,
       dense_rank() OVER (ORDER BY coalesce(terminal, 'MISSING')) - 1 AS terminal_code
FROM card_transactions
"""


def encode_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each incoming payment's merchant, category and terminal by relative frequency in historical payments."""
    encoder = FrequencyEncoder(["merchant_id", "category", "terminal"]).fit(
        load(spark, data_dir, PAYMENTS)
    )
    return encoder.transform(load(spark, data_dir, INCOMING)).selectExpr(
        "txn_id",
        "merchant_id AS merchant_share",
        "category AS category_share",
        "terminal AS terminal_share",
    )


_FREQUENCY_JOIN = (
    "LEFT JOIN (SELECT {c}, count(*) / sum(count(*)) OVER () AS of_{c} FROM card_transactions "
    "WHERE {c} IS NOT NULL GROUP BY {c}) USING ({c})"
)

FREQUENCY_ENCODING_SQL = f"""
SELECT txn_id, coalesce(of_merchant_id, 0) AS merchant_share, coalesce(of_category, 0) AS category_share,
       coalesce(of_terminal, 0) AS terminal_share
FROM {INCOMING} {render_per_column(_FREQUENCY_JOIN, ["merchant_id", "category", "terminal"], " ")}
"""


def encode_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode merchant and category as leave-one-out fraud rates, excluding all rows with the same `txn_id`."""
    payments = load(spark, data_dir, PAYMENTS)
    encoded_df = (
        TargetEncoder(["merchant_id", "category"], "is_fraud")
        .fit(payments)
        .leave_own_out(payments, "txn_id")
    )
    return encoded_df.selectExpr(
        "txn_id", "merchant_id AS merchant_rate", "category AS category_rate"
    )


_LEAVE_ONE_OUT_RATE = (
    "(sum(is_fraud) OVER ({0}) - coalesce(sum(is_fraud) OVER own, 0)) "
    "/ nullif(count(is_fraud) OVER ({0}) - count(is_fraud) OVER own, 0)"
)

TARGET_ENCODING_SQL = f"""
SELECT txn_id, coalesce(IF(merchant_id IS NULL, NULL, by_merchant), overall) AS merchant_rate,
       coalesce(IF(category IS NULL, NULL, by_category), overall) AS category_rate
FROM (
    SELECT *, {_LEAVE_ONE_OUT_RATE.format("PARTITION BY merchant_id")} AS by_merchant,
           {_LEAVE_ONE_OUT_RATE.format("PARTITION BY category")} AS by_category, {_LEAVE_ONE_OUT_RATE.format("")} AS overall
    FROM {PAYMENTS} WINDOW own AS (PARTITION BY txn_id)
)
"""


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit standard, min-max and robust scalers on historical payments and apply them to incoming payments.

    Returns one row per payment and numeric column.
    """
    payments = load(spark, data_dir, PAYMENTS)
    scalers = map_concurrently(
        lambda method: Scaler(PAYMENT_NUMERIC_COLS, method).fit(payments),
        SCALING_METHODS,
    )
    stack_args = ", ".join(
        f"'{name}', " + ", ".join(scaler.scaled(name) for scaler in scalers)
        for name in PAYMENT_NUMERIC_COLS
    )
    stack_expr = f"stack({len(PAYMENT_NUMERIC_COLS)}, {stack_args}) AS (feature, {', '.join(SCALING_METHODS)})"
    return load(spark, data_dir, INCOMING).selectExpr("txn_id", stack_expr)


SCALED_FEATURES_SQL = f"""
SELECT txn_id, feature, (v - mean) / IF(std = 0, 1, std) AS standard, (v - lo) / IF(hi = lo, 1, hi - lo) AS minmax,
       (v - q[2]) / IF(q[3] = q[1], 1, q[3] - q[1]) AS robust
FROM {unpivot_sql(INCOMING, PAYMENT_NUMERIC_COLS)}
LEFT JOIN (
    SELECT feature, avg(v) AS mean, stddev_pop(v) AS std, min(v) AS lo, max(v) AS hi,
           quantile_cont(v, [0.25, 0.5, 0.75]) AS q
    FROM {unpivot_sql(PAYMENTS, PAYMENT_NUMERIC_COLS)} GROUP BY feature
) USING (feature)
"""
