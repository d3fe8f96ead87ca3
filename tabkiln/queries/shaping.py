"""Queries for type conversion, file formats and table reshaping."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tabkiln.functions.kinds import columns_of_kind, feature_columns
from tabkiln.functions.times import parse_time
from tabkiln.operators import tables as layout
from tabkiln.operators.convert import TimeParser, TypeDowncaster, prepare_label
from tabkiln.operators.derive import SquaredFeatures
from tabkiln.primitives.batches import local_table
from tabkiln.queries.tables import (
    ACCOUNTS,
    BILL_COLS,
    ACCOUNT_LABEL_COL,
    INCOMING,
    NOTES,
    PAYMENTS,
    REPAYMENT_COLS,
    UPLOADS,
    render_per_column,
    load,
    nan_as_null_table,
)
from tabkiln.runtime import map_concurrently, new_checkpoint_path
from tabkiln.sources.files import export_table, store_tables, write_table
from tabkiln.sources.uploads import infer_csv_columns


def export_formats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the incoming payments to CSV, JSON and Parquet and read them back."""
    return export_table(
        load(spark, data_dir, INCOMING),
        output_dir or new_checkpoint_path(spark, "export"),
    )


_CSV_STRINGS = render_per_column(
    "IF(file_format = 'csv', nullif({c}, ''), {c}) AS {c}",
    ["channel", "category", "terminal", "memo"],
)

EXPORTED_ROWS_SQL = f"""
SELECT * REPLACE ({_CSV_STRINGS})
FROM (
    SELECT unnest(['csv', 'json', 'parquet']) AS file_format, *
    FROM {nan_as_null_table(INCOMING, ["amount", "balance", "distance_km", "fee_rate"])}
)
"""


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each uploaded CSV file from all of its records."""
    return infer_csv_columns(
        load(spark, data_dir, UPLOADS).where(col("file_name").rlike(r"(?i)\.csv\z"))
    )


def separate_and_reattach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the accounts and a derived column as separate tables, then join the stored tables on `account_id`."""
    accounts = load(spark, data_dir, ACCOUNTS)
    enriched = SquaredFeatures(
        feature_columns(accounts, ACCOUNT_LABEL_COL, ["account_id"])[:1]
    ).transform(accounts)
    original, derived = layout.separate_columns(
        enriched, accounts.columns, ["account_id"]
    )
    stored = store_tables(
        {"original": original, "derived": derived},
        output_dir or new_checkpoint_path(spark, "separated"),
    )
    return layout.attach_columns(stored["original"], stored["derived"], ["account_id"])


REATTACHED_ACCOUNTS_SQL = f"""
SELECT *, limit_bal * limit_bal AS limit_bal_squared FROM {nan_as_null_table(ACCOUNTS, ["limit_bal", *BILL_COLS, *REPAYMENT_COLS])}
"""


def parse_timestamps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse each manually entered timestamp in the notes and report whether its entire column was converted.

    Also writes the notes with the fully parseable columns converted to timestamps.
    """
    notes = load(spark, data_dir, NOTES)
    candidate_cols = ["opened", "resolved", "branch_code"]
    parser = TimeParser(candidate_cols).fit(notes)
    write_table(
        parser.transform(notes),
        f"{output_dir or new_checkpoint_path(spark, 'parsed')}/{NOTES}",
    )
    return notes.unpivot("note_id", candidate_cols, "column_name", "typed").select(
        "note_id",
        "column_name",
        parse_time(col("typed")).alias("parsed"),
        col("column_name").isin(parser.columns).alias("column_converted"),
    )


PARSED_TIMES_SQL = r"""
WITH cells AS (
    SELECT note_id, unnest(['opened', 'resolved', 'branch_code']) AS column_name,
           unnest([opened, resolved, branch_code]) AS typed
    FROM case_notes
), readings AS (
    SELECT *, CASE WHEN regexp_full_match(typed, '\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d)?|\d\d/\d\d/\d{4}') THEN
        try_strptime(typed, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%d', '%m/%d/%Y']) END AS parsed
    FROM cells
)
SELECT note_id, column_name, parsed,
       bool_and(typed IS NULL OR parsed IS NOT NULL) OVER (PARTITION BY column_name) AS column_converted
FROM readings
"""


def downcast_types(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the narrowest type for each numeric account and payment column, and write both downcast tables."""
    output_path = output_dir or new_checkpoint_path(spark, "narrowed")

    def downcast_table(table_name: str) -> list[tuple]:
        df = load(spark, data_dir, table_name)
        downcaster = TypeDowncaster(columns_of_kind(df, "number")).fit(df)
        write_table(downcaster.transform(df), f"{output_path}/{table_name}")
        return [
            (table_name, c, *downcaster.ranges.get(c, (None, None)), dtype)
            for c, dtype in downcaster.types.items()
        ]

    rows = [
        row
        for table_rows in map_concurrently(downcast_table, [ACCOUNTS, PAYMENTS])
        for row in table_rows
    ]
    schema = "table_name string, column_name string, min_value bigint, max_value bigint, narrow_type string"
    return local_table(spark, rows, schema)


def prepare_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled notes with the outcome encoded as a 0/1 `target`, or null if the outcome is not binary.

    The `features` key in the target column's metadata lists the columns available for training.
    """
    notes = load(spark, data_dir, NOTES).withColumn("target", col("outcome"))
    prepared = prepare_label(notes, "target", ["note_id", "account_id"])
    target = col("target") if prepared.classes else lit(None).cast("int")
    return prepared.rows.select(
        "note_id",
        "outcome",
        target.alias("target", metadata={"features": prepared.features}),
    )


BINARY_TARGET_SQL = """
SELECT note_id, outcome,
       (outcome = (SELECT IF(count(DISTINCT outcome) = 2, max(outcome), NULL) FROM case_notes))::INT AS target
FROM case_notes WHERE outcome IS NOT NULL
"""


def _monthly_statements(accounts: pd.DataFrame) -> pd.DataFrame:
    credit_limit = accounts["limit_bal"].where(accounts["limit_bal"] != 0)
    monthly_dfs = (
        accounts[["account_id"]].assign(
            month_no=month,
            bill=accounts[bill_col],
            paid=accounts[paid_col],
            utilisation=accounts[bill_col] / credit_limit,
        )
        for month, (bill_col, paid_col) in enumerate(
            zip(BILL_COLS, REPAYMENT_COLS), start=1
        )
    )
    return pd.concat(monthly_dfs).dropna(subset="bill")


def map_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot accounts to one row per account and billed month by applying a pandas function to each batch."""
    accounts = load(spark, data_dir, ACCOUNTS).select(
        "account_id", "limit_bal", *BILL_COLS, *REPAYMENT_COLS
    )
    schema = (
        "account_id bigint, month_no int, bill double, paid double, utilisation double"
    )
    return layout.map_batches(accounts, _monthly_statements, schema)


MONTHLY_STATEMENTS_SQL = f"""
SELECT account_id, month_no, bill, paid, bill / nullif(limit_bal, 0) AS utilisation
FROM (
    SELECT account_id, limit_bal, unnest([1, 2, 3, 4, 5, 6]) AS month_no,
           unnest([{", ".join(BILL_COLS)}]) AS bill, unnest([{", ".join(REPAYMENT_COLS)}]) AS paid
    FROM {nan_as_null_table(ACCOUNTS, ["limit_bal", *BILL_COLS, *REPAYMENT_COLS])}
)
WHERE bill IS NOT NULL
"""
