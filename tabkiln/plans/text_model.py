"""Binary classifier that combines free text with a few numeric features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, expr, lit

from tabkiln.functions import sql
from tabkiln.functions.text import clean_text
from tabkiln.models.scorers import MLLIB_COLUMNS, predicted_class
from tabkiln.operators.base import TransformerStep, EstimatorStep
from tabkiln.operators.convert import drop_unlabelled
from tabkiln.operators.embed import HashedWords, TextEncoder, embedding
from tabkiln.operators.impute import Imputer
from tabkiln.operators.scale import Scaler
from tabkiln.runtime import cached, repartition_for_width


@dataclass
class TextFeatureAssembler(TransformerStep):
    """Assembles the cleaned text's embedding and numeric features into one MLlib vector, with no per-dimension columns."""

    text: str
    numbers: Sequence[str]
    encoder: TextEncoder

    def _transform(self, df: DataFrame) -> DataFrame:
        text_embedding = embedding(clean_text(sql.col(self.text)), self.encoder).cast(
            "array<double>"
        )
        vector = array_to_vector(
            concat(text_embedding, expr(sql.array(map(sql.ident, self.numbers))))
        )
        return df.withColumn(MLLIB_COLUMNS["featuresCol"], vector)


@dataclass
class TextClassifierTrainer(EstimatorStep):
    """Fits a logistic regression on the text embedding and standardised numeric features.

    `C` is the inverse regularisation strength.
    """

    text: str
    numbers: Sequence[str]
    label: str
    encoder: TextEncoder = field(default_factory=HashedWords)
    C: float = 3.0

    def _fit(self, df: DataFrame) -> TextClassifier:
        labelled_df = drop_unlabelled(df, self.label)
        numeric_steps = [Imputer(mean=self.numbers, fallback=0.0), Scaler(self.numbers)]
        feature_pipeline = Pipeline(
            stages=[
                *numeric_steps,
                TextFeatureAssembler(self.text, self.numbers, self.encoder),
            ]
        ).fit(labelled_df)
        label = sql.col(self.label).alias(
            MLLIB_COLUMNS["labelCol"], metadata={"ml_attr": {"type": "binary"}}
        )
        repartitioned_df = repartition_for_width(
            labelled_df, self.encoder.dimensions + len(self.numbers)
        )
        with cached(
            feature_pipeline.transform(repartitioned_df).select(
                MLLIB_COLUMNS["featuresCol"], label
            )
        ) as train_df:
            if not (num_rows := train_df.count()):
                return TextClassifier(feature_pipeline, None)
            estimator = LogisticRegression(
                regParam=1 / (self.C * num_rows), standardization=False, **MLLIB_COLUMNS
            )
            return TextClassifier(feature_pipeline, estimator.fit(train_df))


@dataclass
class TextClassifier(TransformerStep):
    """Appends `probability` and `prediction`. If the training set was empty, `model` is None and the probability is 0.5."""

    features: PipelineModel
    model: LogisticRegressionModel | None

    def _transform(self, df: DataFrame) -> DataFrame:
        probability = lit(0.5)
        if self.model:
            df = self.model.transform(self.features.transform(df))
            probability = vector_to_array(col(MLLIB_COLUMNS["probabilityCol"]))[1]
        scored_df = df.withColumn("probability", probability).drop(
            *MLLIB_COLUMNS.values()
        )
        return scored_df.withColumn("prediction", predicted_class("probability"))
