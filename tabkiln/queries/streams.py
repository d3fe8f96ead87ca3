"""Streaming jobs that process all available input and then stop. Rerun with the same `output_dir` to resume."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession

from tabkiln.models.logged_scores import build_outcome_lookup
from tabkiln.operators.derive import CalendarFeatures
from tabkiln.operators.encode import FrequencyEncoder
from tabkiln.operators.impute import Imputer
from tabkiln.operators.scale import Scaler
from tabkiln.queries.scoring import SAVED_MODEL_PROBABILITIES_SQL
from tabkiln.queries.tables import (
    ACCOUNTS,
    ACCOUNT_LABEL_COL,
    INCOMING,
    PAYMENTS,
    SAMPLE_FEATURES,
    SAMPLES,
    SCORES,
    render_per_column,
    load,
    load_saved_model,
    nan_as_null_table,
)
from tabkiln.runtime import new_checkpoint_path
from tabkiln.sources.store import has_model, load_model, save_model
from tabkiln.streaming import jobs
from tabkiln.streaming.streams import (
    Destination,
    append_to_table,
    deduplicate_stream,
    read_stream,
)
from tabkiln.streaming.upsert import Upsert

# Read schema for each streaming source, limited to the columns the jobs need.
STREAM_SCHEMAS = {
    INCOMING: "txn_id bigint, txn_time timestamp_ntz, amount double, balance double, channel string, terminal string",
    SAMPLES: f"sample_id bigint, {render_per_column('{c} double', SAMPLE_FEATURES)}",
    SCORES: "score_id bigint, account_id bigint, model_name string, probability double, scored_at timestamp_ntz",
}


def _read_table_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    # Spark can only stream a single file through a glob path. This glob matches either a file or a directory.
    return read_stream(spark, f"{data_dir}/{table}[.]parquet", STREAM_SCHEMAS[table])


def _read_stream_result(upsert: Upsert) -> DataFrame:
    upsert.start().awaitTermination()
    return upsert.read()


def stream_preprocess(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate and preprocess incoming payments, fitting and saving the pipeline on the first run."""
    output_path = output_dir or new_checkpoint_path(spark, "stream-preprocess")
    model_path = f"{output_path}/preprocessing"
    numeric_cols = ["amount", "balance"]
    if not has_model(spark, model_path):
        calendar = CalendarFeatures(["txn_time"], ["hour", "dayofweek"], prefixed=False)
        pipeline = Pipeline(
            stages=[
                Imputer(mean=numeric_cols),
                Scaler(numeric_cols),
                calendar,
                FrequencyEncoder(["terminal"]),
            ]
        )
        save_model(pipeline.fit(load(spark, data_dir, PAYMENTS)), model_path)

    payments = deduplicate_stream(
        _read_table_stream(spark, data_dir, INCOMING).drop("channel"), "txn_id"
    )
    preprocessed = load_model(spark, model_path).transform(payments)
    features_df = preprocessed.selectExpr(
        "txn_id",
        *(f"{name} AS {name}_scaled" for name in numeric_cols),
        "hour",
        "dayofweek",
        "terminal AS terminal_share",
    )
    destination = Destination.under(output_path)
    append_to_table(features_df, destination).awaitTermination()
    return destination.read(spark, features_df.schema)


_STANDARDISED = """(coalesce({c}, (SELECT avg({c}) FROM training)) - (SELECT avg({c}) FROM training))
    / (SELECT coalesce(nullif(sqrt(var_pop({c}) * count({c}) / count(*)), 0), 1) FROM training) AS {c}_scaled"""

PREPROCESSED_STREAM_SQL = f"""
WITH training AS {nan_as_null_table(PAYMENTS, ["amount", "balance"])},
shares AS (
    SELECT terminal, count(*) / sum(count(*)) OVER () AS share
    FROM training WHERE terminal IS NOT NULL GROUP BY terminal
)
SELECT txn_id, {render_per_column(_STANDARDISED, ["amount", "balance"])}, hour(txn_time)::INT AS hour,
       (isodow(txn_time) - 1)::INT AS dayofweek, coalesce(share, 0) AS terminal_share
FROM (SELECT DISTINCT * FROM {nan_as_null_table(INCOMING, ["amount", "balance"])}) LEFT JOIN shares USING (terminal)
"""


def stream_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each incoming sample with the saved gradient boosting model."""
    scored = load_saved_model(spark, data_dir, "gradient_boosting").transform(
        _read_table_stream(spark, data_dir, SAMPLES)
    )
    predictions = scored.select("sample_id", "probability", "prediction")
    destination = Destination.under(
        output_dir or new_checkpoint_path(spark, "stream-score")
    )
    append_to_table(predictions, destination).awaitTermination()
    return destination.read(spark, predictions.schema)


BOOSTED_PREDICTIONS_SQL = f"""
SELECT sample_id, probability, (probability > 0.5)::INT AS prediction
FROM {SAVED_MODEL_PROBABILITIES_SQL} WHERE model_name = 'gradient_boosting'
"""


def stream_time_series(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate daily payment counts and amounts per channel by event time, including late-arriving payments."""
    payments = _read_table_stream(spark, data_dir, INCOMING).fillna(
        {"channel": "missing"}
    )
    destination = Destination.under(
        output_dir or new_checkpoint_path(spark, "stream-series")
    )
    series = _read_stream_result(
        jobs.upsert_daily_series(
            payments, "txn_id", "txn_time", "amount", ["channel"], destination
        )
    )
    series = series.select(
        "day", "channel", "n_rows", "mean_value", "min_value", "max_value"
    )
    return series.toDF(
        "txn_day", "channel", "n_payments", "mean_amount", "min_amount", "max_amount"
    )


DAILY_CHANNEL_AMOUNTS_SQL = f"""
SELECT txn_time::DATE AS txn_day, coalesce(channel, 'missing') AS channel, count(*) AS n_payments,
       avg(amount) AS mean_amount, min(amount) AS min_amount, max(amount) AS max_amount
FROM (SELECT DISTINCT * FROM {nan_as_null_table(INCOMING, ["amount"])}) WHERE txn_time IS NOT NULL GROUP BY 1, 2
"""


def stream_confusion_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each deployed model's confusion matrix from the score log."""
    outcomes = build_outcome_lookup(
        load(spark, data_dir, ACCOUNTS), "account_id", ACCOUNT_LABEL_COL
    )
    destination = Destination.under(
        output_dir or new_checkpoint_path(spark, "stream-confusion")
    )
    scores = _read_table_stream(spark, data_dir, SCORES)
    return _read_stream_result(
        jobs.upsert_confusion_matrices(scores, "account_id", outcomes, destination)
    )


def stream_soft_vote(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert a soft-voting prediction per account from each model's latest score, regardless of arrival order."""
    destination = Destination.under(
        output_dir or new_checkpoint_path(spark, "stream-vote")
    )
    upsert = jobs.upsert_soft_votes(
        _read_table_stream(spark, data_dir, SCORES), "account_id", destination
    )
    return _read_stream_result(upsert).drop("latest_scores")


SOFT_VOTES_SQL = """
SELECT account_id, count(*)::INT AS n_models, avg(latest) AS probability,
       (avg(latest) - 0.5 > 1e-12)::INT AS prediction, max(scored_at) AS last_scored_at
FROM (
    SELECT account_id, probability AS latest, scored_at FROM score_log WHERE NOT isnan(probability)
    QUALIFY row_number() OVER (PARTITION BY account_id, model_name ORDER BY scored_at DESC, score_id DESC) = 1
)
GROUP BY account_id
"""
