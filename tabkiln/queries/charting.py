"""Jobs that compute the data for exploratory charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabkiln.operators import charts
from tabkiln.operators.cluster import Clusterer
from tabkiln.operators.pca import PrincipalComponents
from tabkiln.plans.chart_set import write_chart_tables
from tabkiln.primitives.summaries import summarise
from tabkiln.queries.tables import (
    ACCOUNT_FEATURES,
    ACCOUNTS,
    ACCOUNT_LABEL_COL,
    PAYMENT_NUMERIC_COLS,
    PAYMENTS,
    SAMPLE_FEATURES,
    SAMPLES,
    render_per_column,
    load,
    unpivot_sql,
    nan_as_null_table,
)
from tabkiln.runtime import map_concurrently, new_checkpoint_path

# DuckDB expression that assigns a value `v` to one of 30 equal-width bins between `lo` and `hi`.
EQUAL_WIDTH_BIN_SQL = (
    "IF(hi = lo, 0, least(29, floor(30 * (v - lo) / (hi - lo) + 1e-9)))::INT"
)


def chart_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all exploratory chart tables for the payments and return the histograms."""
    payments = load(spark, data_dir, PAYMENTS)
    output_path = output_dir or new_checkpoint_path(spark, "charts")
    return write_chart_tables(
        payments, PAYMENT_NUMERIC_COLS, "txn_id", output_path, "is_fraud", "txn_time"
    )["histograms"]


HISTOGRAMS_SQL = f"""
WITH cells AS (SELECT feature, v FROM {unpivot_sql(PAYMENTS, PAYMENT_NUMERIC_COLS)} WHERE v IS NOT NULL),
bounds AS (SELECT feature, min(v) AS lo, max(v) AS hi FROM cells GROUP BY feature),
counts AS (SELECT feature, {EQUAL_WIDTH_BIN_SQL} AS bin, count(*) AS n FROM cells JOIN bounds USING (feature) GROUP BY ALL)
SELECT feature, bin, lo + bin * (hi - lo) / 30 AS lower_edge, lo + (bin + 1) * (hi - lo) / 30 AS upper_edge,
       coalesce(n, 0) AS n
FROM (SELECT *, unnest(range(IF(hi = lo, 1, 30)))::INT AS bin FROM bounds) LEFT JOIN counts USING (feature, bin)
"""


def density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate for each feature in the samples table."""
    samples = load(spark, data_dir, SAMPLES)
    return charts.density_curves(samples, summarise(samples, SAMPLE_FEATURES))


DENSITY_CURVES_SQL = f"""
WITH cells AS (SELECT feature, v FROM {unpivot_sql(SAMPLES, SAMPLE_FEATURES)} WHERE v IS NOT NULL),
shapes AS (
    SELECT feature, stddev_samp(v) * pow(count(*), -0.2) AS h, min(v) AS lo, max(v) AS hi
    FROM cells GROUP BY feature HAVING lo < hi
), grid AS (
    SELECT feature, h, point_no, lo - 3 * h + point_no * (hi - lo + 6 * h) / 199 AS x
    FROM (SELECT *, unnest(range(200))::INT AS point_no FROM shapes)
)
SELECT feature, point_no, x, avg(exp(-0.5 * pow((x - v) / h, 2)) / h) / sqrt(2 * pi()) AS density
FROM grid JOIN cells USING (feature) GROUP BY ALL
"""


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each account feature, grouped by whether the account defaulted."""
    return charts.box_statistics(
        load(spark, data_dir, ACCOUNTS), ACCOUNT_FEATURES, ACCOUNT_LABEL_COL
    )


BOX_STATISTICS_SQL = f"""
WITH cells AS (
    SELECT feature, {ACCOUNT_LABEL_COL} AS label, v,
           quantile_cont(v, [0.25, 0.5, 0.75]) OVER (PARTITION BY feature, {ACCOUNT_LABEL_COL}) AS q,
           v BETWEEN q[1] - 1.5 * (q[3] - q[1]) AND q[3] + 1.5 * (q[3] - q[1]) AS inside
    FROM {unpivot_sql(ACCOUNTS, ACCOUNT_FEATURES)} WHERE v IS NOT NULL AND {ACCOUNT_LABEL_COL} IS NOT NULL
)
SELECT feature, label, count(*) AS n, q[1] AS q1, q[2] AS median, q[3] AS q3, min(v) FILTER (inside) AS whisker_low,
       max(v) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS n_outliers
FROM cells GROUP BY ALL
"""


def missing_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute missing value counts and rates per payment column across 100 equal-width `txn_id` buckets."""
    return charts.missing_map(load(spark, data_dir, PAYMENTS), "txn_id")


MISSING_MAP_SQL = f"""
WITH gaps AS (
    SELECT (100 * (txn_id::HUGEINT - min(txn_id) OVER ())
            // (max(txn_id::HUGEINT) OVER () - min(txn_id) OVER () + 1))::INT AS bucket,
           COLUMNS(* EXCLUDE (txn_id)) IS NULL
    FROM {nan_as_null_table(PAYMENTS, PAYMENT_NUMERIC_COLS)}
)
SELECT bucket, column_name, count(*) AS n_rows, count(*) FILTER (gap) AS n_missing, avg(gap::INT) AS missing_rate
FROM (UNPIVOT gaps ON COLUMNS(* EXCLUDE (bucket)) INTO NAME column_name VALUE gap) GROUP BY ALL
"""


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic uniform sample of 1,000 accounts for a 3D scatter plot."""
    accounts = load(spark, data_dir, ACCOUNTS)
    return charts.scatter_points(
        accounts, "account_id", ["limit_bal", "age", "bill_amt1"], ACCOUNT_LABEL_COL
    )


def pair_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and fraud rates on a 30x30 grid for each pair of numeric payment columns."""
    payments = load(spark, data_dir, PAYMENTS)
    return charts.pair_grid(
        payments, summarise(payments, PAYMENT_NUMERIC_COLS), "is_fraud"
    )


PAIR_GRID_SQL = f"""
WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM {PAYMENTS}),
cells AS (
    SELECT row_no, is_fraud, feature, v,
           min(v) OVER (PARTITION BY feature) AS lo, max(v) OVER (PARTITION BY feature) AS hi
    FROM {unpivot_sql("numbered", PAYMENT_NUMERIC_COLS)} WHERE v IS NOT NULL
), binned AS (SELECT *, {EQUAL_WIDTH_BIN_SQL} AS bin, list_position({PAYMENT_NUMERIC_COLS}, feature) AS place FROM cells)
SELECT a.feature AS column_a, b.feature AS column_b, a.bin AS bin_a, b.bin AS bin_b, count(*) AS n,
       avg(a.is_fraud) AS label_mean
FROM binned a JOIN binned b ON a.row_no = b.row_no AND a.place < b.place GROUP BY ALL
"""


def time_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payment amounts by day and fraud label, using -1 for unlabelled payments."""
    return charts.daily_series(
        load(spark, data_dir, PAYMENTS), "txn_time", ["amount"], "is_fraud"
    ).selectExpr(
        "day AS txn_day",
        "coalesce(is_fraud, -1) AS label",
        "n_rows",
        "mean_value AS mean_amount",
        "min_value AS min_amount",
        "max_value AS max_amount",
    )


DAILY_AMOUNTS_SQL = f"""
SELECT txn_time::DATE AS txn_day, coalesce(is_fraud, -1) AS label, count(*) AS n_rows, avg(amount) AS mean_amount,
       min(amount) AS min_amount, max(amount) AS max_amount
FROM {nan_as_null_table(PAYMENTS, ["amount"])} WHERE txn_time IS NOT NULL GROUP BY ALL
"""


def time_series_points(
    spark: SparkSession, data_dir: str, interval: str | None = None
) -> DataFrame:
    """Return a time series per fraud label, with one point per timestamped payment or aggregated by `interval`."""
    payments = load(spark, data_dir, PAYMENTS).selectExpr(
        "*", "coalesce(is_fraud, -1) AS label"
    )
    if interval:
        return charts.interval_series(
            payments, "txn_time", PAYMENT_NUMERIC_COLS, interval, "label"
        )
    return charts.series_points(
        payments, "txn_time", "txn_id", PAYMENT_NUMERIC_COLS, "label"
    )


TIME_SERIES_POINTS_SQL = f"""
SELECT coalesce(is_fraud, -1) AS label,
       row_number() OVER (PARTITION BY label ORDER BY txn_time, txn_id) - 1 AS point_no,
       txn_time, txn_id, {render_per_column("IF(isnan({c}::DOUBLE), NULL, {c}) AS {c}", PAYMENT_NUMERIC_COLS)}
FROM {PAYMENTS} WHERE txn_time IS NOT NULL
"""


def response_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a cubic response surface of the latest repayment against the credit limit and the latest bill."""
    return charts.response_surface(
        load(spark, data_dir, ACCOUNTS), "limit_bal", "bill_amt1", "pay_amt1"
    )


def cluster_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each account onto two principal components and assign it to one of five clusters."""
    accounts = load(spark, data_dir, ACCOUNTS)
    estimators = [
        Clusterer(ACCOUNT_FEATURES),
        PrincipalComponents(ACCOUNT_FEATURES, components=2, standardize=True),
    ]
    cluster_model, pca_model = map_concurrently(
        lambda estimator: estimator.fit(accounts), estimators
    )
    return pca_model.transform(cluster_model.transform(accounts)).select(
        "account_id", "pc1", "pc2", "cluster_label"
    )


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the standardised account features onto the top three principal components, keeping the ID and label."""
    accounts = load(spark, data_dir, ACCOUNTS)
    return charts.projected_points(
        accounts,
        summarise(accounts, ACCOUNT_FEATURES),
        ["account_id", ACCOUNT_LABEL_COL],
    )
