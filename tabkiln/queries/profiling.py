"""Data profiling jobs: table sizes, column profiles, role inference and correlations."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tabkiln.functions.kinds import columns_of_kind, get_column_kinds
from tabkiln.operators import correlation, profile, roles
from tabkiln.primitives.batches import local_table
from tabkiln.primitives.summaries import cardinalities
from tabkiln.queries.tables import (
    ACCOUNT_FEATURES,
    ACCOUNTS,
    ACCOUNT_LABEL_COL,
    NOTES,
    PAYMENT_NUMERIC_COLS,
    PAYMENTS,
    SAMPLES,
    render_per_column,
    load,
    nan_as_null,
    unpivot_sql,
)
from tabkiln.runtime import (
    run_concurrently,
    map_concurrently,
    new_checkpoint_path,
    ensure_parallelism,
)
from tabkiln.sources.files import store_table


def dataset_overview(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return summary metrics for the three labelled tables and write the first five rows of each as a preview."""
    output_path = output_dir or new_checkpoint_path(spark, "previews")
    label_col_by_table = {
        ACCOUNTS: ACCOUNT_LABEL_COL,
        PAYMENTS: "is_fraud",
        SAMPLES: "target",
    }

    def build_overview(table_name: str) -> DataFrame:
        df = load(spark, data_dir, table_name)
        preview_df = store_table(
            profile.preview(df, df.columns[:1]), f"{output_path}/{table_name}"
        )
        first_ids = lit(sorted(row[0] for row in preview_df.collect())).cast(
            "array<bigint>"
        )
        return profile.overview(df, label_col_by_table[table_name]).select(
            lit(table_name).alias("table_name"), "*", first_ids.alias("first_ids")
        )

    return reduce(DataFrame.union, map_concurrently(build_overview, label_col_by_table))


def summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an exact profile of every column in the payments table."""
    return profile.column_profile(load(spark, data_dir, PAYMENTS))


_STRING_COLS = ["channel", "category", "terminal", "memo"]
_OTHER_COLUMN_TYPES = {
    "txn_time": "timestamp",
    "received_at": "timestamp",
    "recurring": "boolean",
}

SUMMARY_REPORT_SQL = f"""
SELECT feature AS column_name, 'number' AS kind, count(v) AS n_values, count(*) - count(v) AS n_missing,
       count(DISTINCT v) AS n_distinct, avg(v) AS mean, stddev_samp(centred) AS std, min(v) AS min_value,
       quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3, max(v) AS max_value
FROM (
    SELECT feature, v, v - min(v) OVER (PARTITION BY feature) AS centred
    FROM {unpivot_sql(PAYMENTS, ["txn_id", "account_id", "merchant_id", *PAYMENT_NUMERIC_COLS, "card_present", "is_fraud"])}
)
GROUP BY feature
""" + "".join(
    f"""UNION ALL SELECT '{name}', '{kind}', count({name}), count(*) - count({name}), count(DISTINCT {name}),
        NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM {PAYMENTS}
    """
    for name, kind in (
        _OTHER_COLUMN_TYPES | dict.fromkeys(_STRING_COLS, "string")
    ).items()
)


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts and quartiles for the payments in a single scan."""
    return profile.sketched_profile(
        load(spark, data_dir, PAYMENTS), PAYMENT_NUMERIC_COLS
    )


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for every string column in the payments table."""
    payments = load(spark, data_dir, PAYMENTS)
    return profile.value_counts(payments, columns_of_kind(payments, "string"))


VALUE_COUNTS_SQL = render_per_column(
    "SELECT '{c}' AS column_name, {c} AS column_value, count(*) AS n FROM card_transactions "
    "WHERE {c} IS NOT NULL GROUP BY {c}",
    _STRING_COLS,
    " UNION ALL ",
)


def infer_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the role of each column in the accounts, payments and notes tables from its name, type and values."""
    table_names = [ACCOUNTS, PAYMENTS, NOTES]
    inferred_roles = map_concurrently(
        lambda name: roles.infer_roles(load(spark, data_dir, name)), table_names
    )
    rows = [
        (name, *entry)
        for name, table_roles in zip(table_names, inferred_roles)
        for entry in table_roles.items()
    ]
    return local_table(
        spark, rows, "table_name string, column_name string, role string"
    )


def infer_roles_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct count and cardinality-based role of each account, payment and note column."""

    def profile_table(table_name: str) -> list[tuple]:
        df = load(spark, data_dir, table_name)
        n_rows, counts = run_concurrently(
            df.count, lambda: cardinalities(df, df.columns)
        )
        distinct_counts = [
            (column, kind, counts[column].distinct)
            for column, kind in get_column_kinds(df).items()
        ]
        return [
            (
                table_name,
                c,
                n,
                n / n_rows if n_rows else None,
                roles.role_by_cardinality(kind, n),
            )
            for c, kind, n in distinct_counts
        ]

    rows = [
        row
        for table_profile in map_concurrently(
            profile_table, [ACCOUNTS, PAYMENTS, NOTES]
        )
        for row in table_profile
    ]
    schema = "table_name string, column_name string, n_distinct bigint, distinct_ratio double, role string"
    return local_table(spark, rows, schema)


def corr_pearson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation matrix of the account features and label."""
    return correlation.pearson(
        load(spark, data_dir, ACCOUNTS), [*ACCOUNT_FEATURES, ACCOUNT_LABEL_COL]
    )


PEARSON_SQL = f"""
WITH cells AS (SELECT account_id, feature, v FROM {unpivot_sql(ACCOUNTS, [*ACCOUNT_FEATURES, ACCOUNT_LABEL_COL])})
SELECT a.feature AS column_a, b.feature AS column_b, count(a.v + b.v) AS n,
       {nan_as_null("corr(a.v, b.v)")} AS correlation
FROM cells a JOIN cells b USING (account_id) GROUP BY ALL
"""


def corr_spearman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Spearman rank correlations, which are robust to long tails, between the numeric payment columns."""
    return correlation.spearman(load(spark, data_dir, PAYMENTS), PAYMENT_NUMERIC_COLS)


_NUMERIC_PAIRS_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS column_a, '{b}' AS column_b, {a}::DOUBLE AS x, {b}::DOUBLE AS y FROM {PAYMENTS}"
    for a, b in combinations(PAYMENT_NUMERIC_COLS, 2)
)

SPEARMAN_SQL = f"""
WITH ranked AS (
    SELECT column_a, column_b,
           rank() OVER (pair ORDER BY x) + count(*) OVER (pair ORDER BY x) AS rank_x,
           rank() OVER (pair ORDER BY y) + count(*) OVER (pair ORDER BY y) AS rank_y
    FROM ({_NUMERIC_PAIRS_SQL}) WHERE NOT isnan(x) AND NOT isnan(y)
    WINDOW pair AS (PARTITION BY column_a, column_b)
)
SELECT column_a, column_b, count(rank_x) AS n, {nan_as_null("corr(rank_x, rank_y)")} AS correlation
FROM (SELECT DISTINCT column_a, column_b FROM ({_NUMERIC_PAIRS_SQL})) LEFT JOIN ranked USING (column_a, column_b)
GROUP BY ALL
"""


def corr_kendall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact Kendall rank correlation for each pair of numeric payment columns."""
    return correlation.kendall(
        ensure_parallelism(load(spark, data_dir, PAYMENTS)), PAYMENT_NUMERIC_COLS
    )
