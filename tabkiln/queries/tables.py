"""Table names, column groups and loaders for the card issuer dataset."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tabkiln.models.ensembles import ModelSet
from tabkiln.models.scorers import Scorer
from tabkiln.models.training import STANDARD_CLASSIFIERS
from tabkiln.sources.model_tables import models_from_tables

ACCOUNTS = "card_accounts"
PAYMENTS = "card_transactions"
INCOMING = "incoming_transactions"
SAMPLES = "feature_samples"
NOTES = "case_notes"
UPLOADS = "upload_records"
SCORES = "score_log"
REASONS = "reason_log"

ACCOUNT_LABEL_COL = "default_payment_next_month"
BILL_COLS = [f"bill_amt{month}" for month in range(1, 7)]
REPAYMENT_COLS = [f"pay_amt{month}" for month in range(1, 7)]
STATUS_COLS = ["pay_0", *(f"pay_{month}" for month in range(2, 7))]
ACCOUNT_FEATURES = [
    "limit_bal",
    "age",
    "education",
    "marriage",
    *STATUS_COLS,
    *BILL_COLS,
    *REPAYMENT_COLS,
]
ACCOUNT_SETTINGS = {
    "id_column": "account_id",
    "target_column": ACCOUNT_LABEL_COL,
    "roles": dict.fromkeys(ACCOUNT_FEATURES, "numeric"),
}

PAYMENT_MEASURES = ["amount", "balance", "distance_km", "installments"]
PAYMENT_NUMERIC_COLS = [*PAYMENT_MEASURES, "fee_rate", "feed_version"]
PAYMENT_FLAG_COLS = ["card_present", "recurring"]
PAYMENT_CATEGORICAL_COLS = ["channel", "category"]

SAMPLE_FEATURES = [f"feature_{i}" for i in range(20)]
NOTE_NUMERIC_COLS = ["numeric1", "numeric2"]

# Short output aliases for the probability columns of the three standard classifiers.
PROBABILITY_NAMES = {
    "p_random_forest": "p_forest",
    "p_gradient_boosting": "p_boosting",
    "p_logistic_regression": "p_logistic",
}


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def load_labelled_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, SAMPLES).filter("target IN (0D, 1D)")


def saved_models(
    spark: SparkSession,
    data_dir: str,
    model_names: Sequence[str] = STANDARD_CLASSIFIERS,
) -> ModelSet:
    """Load classifiers pretrained on the sample features from the model tables."""
    model_metadata = load(spark, data_dir, "saved_models")
    trees = load(spark, data_dir, "saved_trees")
    return models_from_tables(model_metadata, trees, SAMPLE_FEATURES, model_names)


def load_saved_model(spark: SparkSession, data_dir: str, model_name: str) -> Scorer:
    return saved_models(spark, data_dir, [model_name]).models[model_name]


def column_or_null(df: DataFrame, name: str, data_type: str = "DOUBLE") -> str:
    """Build SQL that casts a column, using NULL if fitting omitted it, to keep the output schema stable."""
    return f"CAST({name if name in df.columns else 'NULL'} AS {data_type}) AS {name}"


def render_per_column(
    template: str, columns: Iterable[str], separator: str = ", "
) -> str:
    """Render a SQL template for each column, substituting its name for `{c}`, and join the results."""
    return separator.join(template.format(c=name) for name in columns)


def nan_as_null(expr: str) -> str:
    return f"IF(isnan({expr}::DOUBLE), NULL, {expr}::DOUBLE)"


def nan_as_null_table(table: str, columns: Iterable[str]) -> str:
    """Build a DuckDB subquery that casts the given columns to double and replaces NaN with null."""
    replacements = ", ".join(f"{nan_as_null(name)} AS {name}" for name in columns)
    return f"(SELECT * REPLACE ({replacements}) FROM {table})"


def unpivot_sql(table: str, columns: Iterable[str]) -> str:
    """Build a DuckDB subquery that unpivots the given columns into `feature` (name) and `v` (value)."""
    selects = (
        f"SELECT *, '{name}' AS feature, {nan_as_null(name)} AS v FROM {table}"
        for name in columns
    )
    return f"({' UNION ALL '.join(selects)})"
