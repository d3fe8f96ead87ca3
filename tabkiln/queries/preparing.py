"""Jobs that fit end-to-end data preparation pipelines and apply them to new batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabkiln.functions import sql
from tabkiln.models.ensembles import ModelSet, Predictor
from tabkiln.models.training import LOGISTIC_REGRESSION, ModelTrainer, ModelSpec
from tabkiln.operators.base import PipelineBuilder, lineage
from tabkiln.operators.encode import OneHotEncoder
from tabkiln.operators.impute import Imputer
from tabkiln.operators.pca import component_names
from tabkiln.operators.scale import Scaler
from tabkiln.operators.tables import separate_columns
from tabkiln.plans.clean import Cleaner, QuickPreparer
from tabkiln.plans.config import Config
from tabkiln.plans.feature_sets import store_and_compare_feature_sets
from tabkiln.plans.features import FeatureEngineer, FeatureGenerator
from tabkiln.plans.process import Preprocessor
from tabkiln.primitives.batches import local_table
from tabkiln.queries.repairing import MEDIAN_TIME
from tabkiln.queries.tables import (
    INCOMING,
    NOTE_NUMERIC_COLS,
    NOTES,
    PAYMENT_CATEGORICAL_COLS,
    PAYMENT_FLAG_COLS,
    PAYMENT_MEASURES,
    PAYMENT_NUMERIC_COLS,
    PAYMENTS,
    render_per_column,
    load,
    column_or_null,
    nan_as_null_table,
)
from tabkiln.runtime import run_concurrently, new_checkpoint_path, ensure_parallelism
from tabkiln.sources.files import store_table, write_table
from tabkiln.sources.store import load_model, save_model

PAYMENT_DATA_SETTINGS = {"id_column": "txn_id", "target_column": "is_fraud"}
PAYMENT_STRING_COLS = [*PAYMENT_CATEGORICAL_COLS, "terminal", "memo"]

CLEANING_CONFIG = Config({"data": PAYMENT_DATA_SETTINGS})

PAYMENT_ROLES = {
    "txn_time": "datetime",
    **dict.fromkeys(PAYMENT_NUMERIC_COLS, "numeric"),
    **dict.fromkeys(PAYMENT_FLAG_COLS, "binary"),
    **dict.fromkeys(PAYMENT_CATEGORICAL_COLS, "categorical"),
    "memo": "text",
}

PREPROCESSING_CONFIG = Config(
    {
        "data": PAYMENT_DATA_SETTINGS | {"roles": PAYMENT_ROLES},
        "preprocessing": {
            "outlier_detection": {"method": "iqr"},
            "scaling_method": "robust",
        },
    }
)

BATCH_PREPROCESSING_CONFIG = Config(
    {
        "data": PAYMENT_DATA_SETTINGS | {"roles": PAYMENT_ROLES},
        "preprocessing": {
            "outlier_detection": {"method": "z-score"},
            "allow_unseen": True,
            "feature_selection": False,
            "scaling_method": "standard",
            "scale_encoded": False,
            "dimensionality_reduction": False,
            "narrow_types": False,
        },
    }
)

FEATURE_ENGINEERING_CONFIG = Config(
    {"data": {"time_column": "opened"}, "feature_engineering": {"time_features": True}}
)


def quick_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing payment values and expand the timestamp into calendar features.

    Numeric columns are filled with their mean and string columns with a placeholder.
    """
    columns = [
        "txn_id",
        *PAYMENT_NUMERIC_COLS,
        "card_present",
        *PAYMENT_STRING_COLS,
        "txn_time",
        "is_fraud",
    ]
    payments = load(spark, data_dir, PAYMENTS).select(columns)
    prepared_df = (
        QuickPreparer(untouched=["txn_id", "is_fraud"])
        .fit(payments)
        .transform(payments)
    )
    return prepared_df.select(*prepared_df.drop("is_fraud").columns, "is_fraud")


QUICK_PREPARE_SQL = f"""
SELECT txn_id, {render_per_column("coalesce({c}, avg({c}) OVER ()) AS {c}", [*PAYMENT_NUMERIC_COLS, "card_present"])},
       {render_per_column("coalesce({c}, 'missing') AS {c}", PAYMENT_STRING_COLS)},
       year(paid)::INT AS txn_time_year, month(paid)::INT AS txn_time_month, day(paid)::INT AS txn_time_day,
       (isodow(paid) - 1)::INT AS txn_time_dayofweek, is_fraud
FROM (SELECT *, coalesce(txn_time, {MEDIAN_TIME}) AS paid FROM {nan_as_null_table(PAYMENTS, PAYMENT_NUMERIC_COLS)})
"""


def clean_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: Config = CLEANING_CONFIG,
) -> DataFrame:
    """Clean the payments and return all rows, with nulls for dropped columns and for the features of dropped rows.

    Also writes the retained rows and the fitted model.
    """
    output_path = output_dir or new_checkpoint_path(spark, "cleaned")
    column_types = dict.fromkeys(PAYMENT_NUMERIC_COLS, "DOUBLE") | dict.fromkeys(
        PAYMENT_CATEGORICAL_COLS, "INT"
    )
    payments = load(spark, data_dir, PAYMENTS).select(
        "txn_id", "is_fraud", *column_types
    )
    cleaner, flagged_df = Cleaner.from_config(config).fit_and_mark(payments)
    run_concurrently(
        lambda: write_table(
            flagged_df.filter("kept").drop("kept"), f"{output_path}/rows"
        ),
        lambda: save_model(cleaner, f"{output_path}/state"),
    )
    output_types = column_types | {
        name: "DOUBLE" for name in cleaner.features if name not in column_types
    }
    masked_df = sql.with_columns(
        flagged_df, {name: f"IF(kept, {name}, NULL)" for name in cleaner.features}
    )
    return masked_df.selectExpr(
        "txn_id",
        "is_fraud",
        "kept",
        *(column_or_null(masked_df, *column) for column in output_types.items()),
    )


def process_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: Config = PREPROCESSING_CONFIG,
) -> DataFrame:
    """Preprocess the raw payments, by default into three principal components, and write the column lineage."""
    payments = load(spark, data_dir, PAYMENTS).select(
        "txn_id", "is_fraud", *PAYMENT_ROLES
    )
    preprocessor = Preprocessor.from_config(config).fit(payments)
    lineage_df = local_table(
        spark,
        lineage(preprocessor).items(),
        "column_name string, transformation string",
    )
    write_table(
        lineage_df.coalesce(1),
        f"{output_dir or new_checkpoint_path(spark, 'processed')}/lineage",
        "csv",
    )
    processed_df = sql.select(
        preprocessor.transform(payments), ["txn_id", "is_fraud", *preprocessor.features]
    )
    missing_components = component_names(preprocessor.settings.components or 0)[
        len(preprocessor.features) :
    ]
    return processed_df.selectExpr(
        "*",
        *(column_or_null(processed_df, name, "FLOAT") for name in missing_components),
    )


def preprocess_later_batch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a preprocessor on historical payments, save and reload it, then apply it to incoming payments."""
    model_path = output_dir or new_checkpoint_path(spark, "preprocessing")
    columns = ["txn_id", *PAYMENT_MEASURES, *PAYMENT_CATEGORICAL_COLS]
    save_model(
        Preprocessor.from_config(BATCH_PREPROCESSING_CONFIG).fit(
            load(spark, data_dir, PAYMENTS).select(columns)
        ),
        model_path,
    )

    preprocessor = load_model(spark, model_path)
    encoded_exprs = []
    for name in PAYMENT_CATEGORICAL_COLS:
        encoded_cols = preprocessor.encoded_columns(name)
        encoded_exprs.append(
            f"IF({bool(encoded_cols)}, {sql.array(map(sql.ident, encoded_cols), 'INT')}, NULL) AS {name}_code"
        )
    incoming = load(spark, data_dir, INCOMING).select(columns)
    return preprocessor.transform(incoming).selectExpr(
        "txn_id", *PAYMENT_MEASURES, *encoded_exprs
    )


def predict_later_batch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return fraud predictions for the incoming payments.

    The model is trained on historical payments, saved with its preprocessing pipeline and reloaded for scoring.
    """
    output_path = output_dir or new_checkpoint_path(spark, "predictions")
    numeric_cols = [*PAYMENT_MEASURES, "card_present"]
    pipeline = PipelineBuilder(
        load(spark, data_dir, PAYMENTS).filter("is_fraud IS NOT NULL")
    )
    pipeline.add(Imputer(mean=numeric_cols, fallback=0.0))
    pipeline.add(Scaler(numeric_cols))
    channel_cols = pipeline.add(OneHotEncoder(["channel"])).value_indicators("channel")
    model = ModelTrainer(
        ModelSpec(LOGISTIC_REGRESSION), [*numeric_cols, *channel_cols], "is_fraud"
    ).fit(pipeline.data)
    save_model(
        Predictor(
            pipeline.model,
            ModelSet({LOGISTIC_REGRESSION: model}, best=LOGISTIC_REGRESSION),
        ),
        f"{output_path}/model",
    )

    predictions_df = load_model(spark, f"{output_path}/model").predict(
        load(spark, data_dir, INCOMING), LOGISTIC_REGRESSION
    )
    return store_table(
        predictions_df.select("txn_id", "probability", "prediction"),
        f"{output_path}/predictions",
    )


def generate_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Generate text embeddings, degree-2 polynomial terms and cluster features for the notes.

    The fitted generator is saved for reuse on later batches.
    """
    notes = load(spark, data_dir, NOTES)
    generator = FeatureGenerator(NOTE_NUMERIC_COLS, ["text"]).fit(notes)
    save_model(generator, output_dir or new_checkpoint_path(spark, "generator"))
    features_df = generator.transform(ensure_parallelism(notes))
    distance_cols = [
        name for name in features_df.columns if name.startswith("cluster_distance_")
    ]
    return features_df.selectExpr(
        "note_id",
        *NOTE_NUMERIC_COLS,
        "`numeric1^2` AS numeric1_sq",
        "`numeric1 numeric2` AS numeric1_numeric2",
        "`numeric2^2` AS numeric2_sq",
        "text_emb",
        "cluster_label",
        f"{sql.array(distance_cols)} AS cluster_distances",
    )


def compare_feature_sets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the original and engineered feature sets for the notes, and compare their numeric and text columns."""
    notes = load(spark, data_dir, NOTES)
    output_path = output_dir or new_checkpoint_path(spark, "feature-sets")
    features_df = (
        FeatureGenerator(NOTE_NUMERIC_COLS, ["text"], vectors_as_columns=True)
        .fit(notes)
        .transform(ensure_parallelism(notes))
    )
    _, engineered_df = separate_columns(features_df, notes.columns, ["note_id"])
    return store_and_compare_feature_sets(
        notes, engineered_df, "note_id", NOTE_NUMERIC_COLS, output_path
    )


def engineer_features(
    spark: SparkSession, data_dir: str, config: Config = FEATURE_ENGINEERING_CONFIG
) -> DataFrame:
    """Derive polynomial, interaction and time features for the notes, by default reduced to three PCA components.

    Zero-variance components are null.
    """
    notes = load(spark, data_dir, NOTES).select("note_id", *NOTE_NUMERIC_COLS, "opened")
    engineer = FeatureEngineer.from_config(config, NOTE_NUMERIC_COLS)
    features_df = engineer.fit(notes).transform(notes)
    if not engineer.components:
        return features_df
    component_cols = component_names(engineer.components)
    return features_df.selectExpr(
        "note_id", *(column_or_null(features_df, name) for name in component_cols)
    )
