"""Preprocessing pipeline that turns a raw mixed-type table into model-ready features based on column roles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from tabkiln.functions.kinds import columns_of_kind
from tabkiln.functions.numeric import EDGE_TOLERANCE
from tabkiln.operators.base import (
    PipelineBuilder,
    TransformerStep,
    EstimatorStep,
    validate_choice,
    lineage,
)
from tabkiln.operators.convert import LabelBinarizer, TimeParserModel, TypeDowncaster
from tabkiln.operators.derive import CalendarFeatures, TextCleaner
from tabkiln.operators.encode import (
    OneHotEncoderModel,
    OrdinalEncoderModel,
    TargetEncoderModel,
    create_encoder,
)
from tabkiln.operators.impute import Imputer
from tabkiln.operators.impute_neighbours import NeighbourImputer
from tabkiln.operators.isolation import FLAG_COL, SCORE_COL, AnomalyReplacer
from tabkiln.operators.outliers import IqrOutlierReplacer, ZScoreOutlierReplacer
from tabkiln.operators.pca import PrincipalComponents
from tabkiln.operators.roles import columns_with_roles, infer_roles
from tabkiln.operators.scale import Scaler
from tabkiln.operators.select import VARIANCE_THRESHOLD, VarianceSelector
from tabkiln.plans.clean import NEIGHBOUR_FILLS, component_count, variance_threshold
from tabkiln.plans.config import Config
from tabkiln.primitives.summaries import summarise
from tabkiln.runtime import DEFAULT_SEED


@dataclass
class Preprocessor(EstimatorStep):
    """Estimator that fits the full preprocessing pipeline.

    The stages are imputation, outlier replacement, calendar feature extraction, text cleaning, categorical encoding,
    feature selection, scaling, PCA and type downcasting. Setting an option to None disables its stage.

    Columns missing from `roles` have their role inferred, or pass through if `detect_roles` is False. ID and target
    columns are never used as features, and a binary target is encoded as 0/1.
    """

    roles: Mapping[str, str] = field(default_factory=dict)
    detect_roles: bool = True
    roles_by_name: bool = True
    id_col: str | None = None
    fill: str | None = "mean"
    outliers: str | None = "isolation_forest"
    contamination: float = 0.05
    calendar_parts: bool = True
    clean_text: bool = True
    encoding: str | None = "auto"
    allow_unseen: bool = False
    min_variance: float | None = VARIANCE_THRESHOLD
    scaling: str | None = "robust"
    scale_encoded: bool = True
    components: int | None = 3
    narrow_types: bool = True
    seed: int = DEFAULT_SEED

    @classmethod
    def from_config(cls, config: Config) -> Preprocessor:
        section = Config(config.get("preprocessing", {}))
        scaling = section.choice("scaling", "scaling_method", "auto")
        return cls(
            roles=config.roles,
            detect_roles=section.enabled("auto_detect_types"),
            id_col=config.id_col,
            fill=section.choice(
                "handle_missing_values", "missing_value_strategy", cls.fill
            ),
            outliers=section.choice(
                "handle_outliers", "outlier_detection.method", cls.outliers
            ),
            contamination=section.get(
                "outlier_detection.replaced_share", cls.contamination
            ),
            calendar_parts=section.enabled("datetime_features"),
            clean_text=section.enabled("text_cleaning"),
            encoding=section.choice(
                "categorical_encoding", "categorical_encoding", cls.encoding
            ),
            allow_unseen=section.enabled("allow_unseen", False),
            min_variance=variance_threshold(config),
            scaling=cls.scaling if scaling == "auto" else scaling,
            scale_encoded=section.enabled("scale_encoded"),
            components=component_count(config),
            narrow_types=section.enabled("narrow_types"),
            seed=config.seed,
        )

    def _fit(self, df: DataFrame) -> PreprocessorModel:
        return self.fit_and_process(df)[0]

    def fit_and_process(self, df: DataFrame) -> tuple[PreprocessorModel, DataFrame]:
        """Return the fitted model and transformed training data. Target encoding excludes each row's own label."""
        explicit_roles = (
            self.roles
            if self.detect_roles
            else dict.fromkeys(df.columns, "other") | dict(self.roles)
        )
        roles = infer_roles(df, explicit_roles, self.roles_by_name)
        builder = PipelineBuilder(df)
        for target_col in columns_with_roles(roles, "target"):
            builder.add(LabelBinarizer(target_col))
        self._repair(builder, roles)
        self._make_numeric(builder, roles)
        feature_cols = self._condense(builder, roles)
        if self.narrow_types:
            builder.add(TypeDowncaster(feature_cols))
        return PreprocessorModel(self, roles, feature_cols, builder.model), builder.data

    def _repair(self, builder: PipelineBuilder, roles: Mapping[str, str]) -> None:
        """Parse datetime strings, impute missing values and replace outliers."""
        numeric_cols = columns_with_roles(roles, "numeric")
        builder.add(
            TimeParserModel(
                [
                    name
                    for name in columns_of_kind(builder.data, "string")
                    if roles[name] == "datetime"
                ]
            )
        )
        if self.fill in NEIGHBOUR_FILLS:
            if self.id_col is None:
                raise ValueError("Filling from neighbours needs an id column")
            builder.add(
                Imputer.by_role(
                    {name: role for name, role in roles.items() if role != "numeric"}
                )
            )
            if numeric_cols:
                builder.add(
                    NeighbourImputer(
                        numeric_cols,
                        self.id_col,
                        exact=self.fill == "knn",
                        seed=self.seed,
                    )
                )
                builder.store()
        elif self.fill:
            builder.add(Imputer.by_role(roles, self.fill))
        if self.outliers and numeric_cols:
            self._replace_outliers(builder, numeric_cols)

    def _replace_outliers(
        self, builder: PipelineBuilder, numeric_cols: Sequence[str]
    ) -> None:
        univariate_replacers = {
            "z-score": ZScoreOutlierReplacer(numeric_cols),
            "iqr": IqrOutlierReplacer(numeric_cols, slack=EDGE_TOLERANCE),
        }
        validate_choice(
            "outlier method", self.outliers, (*univariate_replacers, "isolation_forest")
        )
        if self.outliers in univariate_replacers:
            builder.add(univariate_replacers[self.outliers])
        else:
            replacer, replaced_df = AnomalyReplacer(
                numeric_cols, self.contamination, self.seed
            ).fit_and_replace(builder.data)
            builder.add_applied(replacer, replaced_df.drop(SCORE_COL, FLAG_COL))

    def _make_numeric(self, builder: PipelineBuilder, roles: Mapping[str, str]) -> None:
        if self.calendar_parts:
            builder.add(CalendarFeatures(columns_with_roles(roles, "datetime")))
        if self.clean_text:
            builder.add(TextCleaner(columns_with_roles(roles, "text")))
        if self.encoding and (
            categorical_cols := columns_with_roles(roles, "categorical")
        ):
            label_col = next(iter(columns_with_roles(roles, "target")), None)
            encoder = create_encoder(
                self.encoding, categorical_cols, label_col, self.allow_unseen
            ).fit(builder.data)
            if isinstance(encoder, TargetEncoderModel):
                builder.add_applied(
                    encoder, encoder.leave_own_out(builder.data, self.id_col)
                )
            else:
                builder.add(encoder)

    def _condense(
        self, builder: PipelineBuilder, roles: Mapping[str, str]
    ) -> list[str]:
        """Apply feature selection, scaling and PCA, and return the final feature column names."""
        feature_cols = columns_of_kind(
            builder.data,
            "number",
            "boolean",
            excluding=columns_with_roles(roles, "id", "target", "other"),
        )
        summaries = summarise(builder.data, feature_cols)
        if self.min_variance is not None:
            feature_cols = builder.add(
                VarianceSelector(feature_cols, self.min_variance).fit_summarised(
                    summaries
                )
            ).kept
        if self.scaling:
            cols_to_scale = [
                name
                for name in feature_cols
                if self.scale_encoded or roles.get(name) == "numeric"
            ]
            scaler = builder.add(
                Scaler(cols_to_scale, self.scaling).fit_summarised(
                    builder.data, summaries
                )
            )
            summaries = {
                name: scaler.summary_after(name, summary)
                for name, summary in summaries.items()
            }
        if self.components and feature_cols:
            pca_model = PrincipalComponents(
                feature_cols, self.components
            ).fit_summarised(builder.data, summaries)
            feature_cols = builder.add(pca_model).output_columns()
        return feature_cols


@dataclass
class PreprocessorModel(TransformerStep):
    """Fitted preprocessing pipeline with its settings, column roles and output feature names."""

    settings: Preprocessor
    roles: dict[str, str]
    features: list[str]
    steps: PipelineModel

    def _transform(self, df: DataFrame) -> DataFrame:
        return self.steps.transform(df)

    def allowing_unseen(self) -> PreprocessorModel:
        """Return a copy of this model that accepts categories not seen during training."""
        stages = [
            (
                replace(step, allow_unseen=True)
                if isinstance(step, OrdinalEncoderModel)
                else step
            )
            for step in self.steps.stages
        ]
        return replace(self, steps=PipelineModel(stages))

    def encoded_columns(self, column: str) -> list[str]:
        """Return a categorical column's indicator columns if it is one-hot encoded, otherwise the column itself."""
        for step in self.steps.stages:
            if isinstance(step, OneHotEncoderModel) and column in step.names:
                return step.value_indicators(column)
        return [column]

    def effects(self) -> dict[str, str]:
        return lineage(self.steps)
