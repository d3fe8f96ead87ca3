"""Save and load fitted models.

A model is saved as a directory. Its `manifest` is a single JSON document with all parameters and statistics. State
that grows with the data, such as a large vocabulary, is stored alongside it as Parquet, and MLlib models use
their native format. Nothing is pickled. The manifest is written last, so an interrupted save cannot be loaded.
"""

from __future__ import annotations

import dataclasses
import importlib
import json
from typing import Any

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.util import MLReadable, MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabkiln.primitives.batches import local_table
from tabkiln.runtime import map_concurrently
from tabkiln.sources import filesystem

FORMAT_VERSION = 1
PACKAGE_PREFIX = __name__.partition(".")[0] + "."


def save_model(model: Any, model_dir: str) -> None:
    """Save a fitted step, a `PipelineModel` or a nested structure of them. `model_dir` must not contain a model."""
    spark = SparkSession.active()
    parts: list[DataFrame | MLWritable] = []
    manifest = json.dumps({"version": FORMAT_VERSION, "model": _encode(model, parts)})

    def write_part(index: int) -> None:
        part = parts[index]
        path = f"{model_dir}/part_{index}"
        if isinstance(part, DataFrame):
            part.write.parquet(path)
        else:
            part.save(path)

    map_concurrently(write_part, range(len(parts)))
    local_table(spark, [(manifest,)], "value string").write.text(
        f"{model_dir}/manifest"
    )


def has_model(spark: SparkSession, model_dir: str) -> bool:
    return filesystem.exists(spark, f"{model_dir}/manifest/part-*")


def load_model(spark: SparkSession, model_dir: str) -> Any:
    """Load a model written by `save_model`. The training data is not needed."""
    if not has_model(spark, model_dir):
        raise FileNotFoundError(f"No saved model in {model_dir}")
    manifest = json.loads(spark.read.text(f"{model_dir}/manifest").first().value)
    if manifest["version"] != FORMAT_VERSION:
        raise ValueError(
            f"Cannot read version {manifest['version']} of the model format"
        )
    return _decode(manifest["model"], spark, model_dir)


def import_class(class_path: str, base: type = object) -> type:
    """Import a class by its dotted path and check that it is a subclass of `base`."""
    module_name, _, class_name = class_path.rpartition(".")
    cls = (
        getattr(importlib.import_module(module_name), class_name, None)
        if module_name
        else None
    )
    if not (isinstance(cls, type) and issubclass(cls, base)):
        raise ValueError(f"{class_path!r} does not name a subclass of {base.__name__}")
    return cls


def _encode(value: Any, parts: list) -> Any:
    """Make a value JSON-serializable. DataFrames and MLlib models are appended to `parts` and referenced by index."""
    class_path = f"{type(value).__module__}.{type(value).__name__}"
    if dataclasses.is_dataclass(value):
        fields = {
            field.name: getattr(value, field.name)
            for field in dataclasses.fields(value)
            if field.init
        }
        return {"class": class_path, "fields": _encode(fields, parts)}
    if isinstance(value, dict):
        return {"mapping": {key: _encode(item, parts) for key, item in value.items()}}
    if isinstance(value, (list, tuple)):
        return [_encode(item, parts) for item in value]
    if isinstance(value, np.ndarray):
        return {
            "array": value.ravel().tolist(),
            "shape": value.shape,
            "dtype": value.dtype.name,
        }
    if isinstance(value, PipelineModel):
        return {"stages": _encode(value.stages, parts)}
    if isinstance(value, DataFrame):
        parts.append(value)
        return {"part": len(parts) - 1, "schema": value.schema.jsonValue()}
    if isinstance(value, MLWritable):
        parts.append(value)
        return {"part": len(parts) - 1, "class": class_path}
    if isinstance(value, np.generic):
        return value.item()
    if value is None or isinstance(value, (str, int, float)):
        return value
    raise TypeError(f"A {class_path} cannot be saved as part of a model")


def _decode(value: Any, spark: SparkSession, model_dir: str) -> Any:
    match value:
        case {"class": class_path, "fields": fields}:
            if not class_path.startswith(PACKAGE_PREFIX):
                raise ValueError(f"A saved model may not refer to {class_path}")
            return import_class(class_path)(**_decode(fields, spark, model_dir))
        case {"mapping": items}:
            return {key: _decode(item, spark, model_dir) for key, item in items.items()}
        case list():
            return [_decode(item, spark, model_dir) for item in value]
        case {"array": items, "shape": shape, "dtype": dtype}:
            return np.array(items, dtype=dtype).reshape(shape)
        case {"stages": stages}:
            return PipelineModel(_decode(stages, spark, model_dir))
        case {"part": index, "schema": schema}:
            return spark.read.schema(StructType.fromJson(schema)).parquet(
                f"{model_dir}/part_{index}"
            )
        case {"part": index, "class": class_path}:
            return import_class(class_path, MLReadable).load(
                f"{model_dir}/part_{index}"
            )
        case _:
            return value
