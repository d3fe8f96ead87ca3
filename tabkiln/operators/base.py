"""Base classes for estimator and transformer pipeline steps.

Steps are dataclasses that implement Spark ML's `Estimator` or `Transformer`, so they can be combined with MLlib stages
in a `Pipeline`. All data-dependent state is learned in `fit`, so the output of `transform` for a row does not
depend on the other rows in its batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.util import (
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame

from tabkiln.runtime import materialize
from tabkiln.sources.store import load_model, save_model


class _StepWriter(MLWriter):
    def __init__(self, step: _PersistenceMixin):
        super().__init__()
        self.step = step

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.step, path, self.sparkSession)
        save_model(self.step, f"{path}/state")


class _StepReader(MLReader):
    def load(self, path: str) -> _PersistenceMixin:
        return load_model(self.sparkSession, f"{path}/state")


class _PersistenceMixin(MLWritable, MLReadable):
    """Adds Spark ML persistence so that a step works with `Pipeline.save` and `PipelineModel.save`."""

    def write(self) -> MLWriter:
        return _StepWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StepReader()


@dataclass
class EstimatorStep(Estimator, _PersistenceMixin):
    """A pipeline step that is fitted on a DataFrame. Subclasses implement `_fit`."""

    def __post_init__(self) -> None:
        Estimator.__init__(self)


@dataclass
class TransformerStep(Transformer, _PersistenceMixin):
    """A pipeline step that transforms a DataFrame. Subclasses implement `_transform`."""

    def __post_init__(self) -> None:
        Transformer.__init__(self)

    def effects(self) -> dict[str, str]:
        """Describe the transformation applied to each column that this step writes or drops."""
        return {}


def lineage(model: Transformer) -> dict[str, str]:
    """Return the last transformation that a fitted step or pipeline applies to each column."""
    if isinstance(model, PipelineModel):
        return {
            name: effect
            for stage in model.stages
            for name, effect in lineage(stage).items()
        }
    return model.effects() if isinstance(model, TransformerStep) else {}


class PipelineBuilder:
    """Fits a pipeline incrementally, so each step can be chosen based on the output of earlier steps.

    `data` is the training DataFrame with all steps added so far applied.
    """

    def __init__(self, data: DataFrame):
        self.data = data
        self.stages: list[Transformer] = []

    def add(self, step: Estimator | Transformer) -> Transformer:
        transformer = step.fit(self.data) if isinstance(step, Estimator) else step
        self.stages += (
            transformer.stages
            if isinstance(transformer, PipelineModel)
            else [transformer]
        )
        self.data = transformer.transform(self.data)
        return transformer

    def add_applied(self, transformer: Transformer, output_df: DataFrame) -> None:
        """Add a step whose output for `data` has already been computed."""
        self.stages.append(transformer)
        self.data = output_df

    def store(self) -> None:
        """Materialize `data` so that later fits do not recompute expensive steps."""
        self.data = materialize(self.data)

    @property
    def model(self) -> PipelineModel:
        return PipelineModel(list(self.stages))


def validate_choice(setting: str, value: object, choices: tuple) -> None:
    if value not in choices:
        raise ValueError(
            f"Unknown {setting} {value!r}; choose one of {', '.join(map(str, choices))}"
        )
