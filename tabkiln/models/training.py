"""Model specifications, training data preparation, and single- and multi-model training."""

from __future__ import annotations

import math
from collections import ChainMap
from collections.abc import Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, field, replace
from itertools import compress
from operator import not_
from threading import Lock
from typing import Any, NamedTuple

from pyspark.ml import Estimator
from pyspark.ml.classification import (
    Classifier,
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tabkiln.functions import sql
from tabkiln.models import boosting, logistic, random_forest
from tabkiln.models.scorers import (
    MLLIB_COLUMNS,
    LinearScorer,
    MllibScorer,
    Scorer,
    TreeScorer,
)
from tabkiln.operators.base import EstimatorStep, validate_choice
from tabkiln.operators.convert import drop_unlabelled
from tabkiln.primitives.sampling import shuffle_rows
from tabkiln.primitives.summaries import Summary, summarise
from tabkiln.runtime import (
    MAX_CONCURRENT_JOBS,
    DEFAULT_SEED,
    run_concurrently,
    map_concurrently,
    get_checkpoint_dir,
)
from tabkiln.sources.store import import_class

LOGISTIC_REGRESSION = "logistic_regression"
STANDARD_CLASSIFIERS = ("random_forest", "gradient_boosting", LOGISTIC_REGRESSION)

# Built-in models and their default hyperparameters.
CATALOG = {
    "random_forest": (
        RandomForestClassifier,
        {"numTrees": 100, "maxDepth": 10, "featureSubsetStrategy": "sqrt"},
    ),
    "gradient_boosting": (
        GBTClassifier,
        {"maxIter": 100, "maxDepth": 3, "stepSize": 0.1},
    ),
    LOGISTIC_REGRESSION: (
        LogisticRegression,
        {"maxIter": 500, "tol": 1e-12, "standardization": False},
    ),
    "forest_regressor": (RandomForestRegressor, {"numTrees": 30, "maxDepth": 8}),
    # MLlib fits twice the residual, so the effective learning rate is 0.1. The first tree always has weight 1.
    "boosted_regressor": (
        GBTRegressor,
        {"maxIter": 100, "maxDepth": 3, "stepSize": 0.05},
    ),
}

LABEL = MLLIB_COLUMNS["labelCol"]
VECTOR = MLLIB_COLUMNS["featuresCol"]
ALL_ROWS = "1"

# Cache budget shared by all concurrent fits.
CACHE_BYTES_PER_CORE = 2**30

# A forest that can reach this many leaves exceeds the CPU cache, which slows MLlib's root-to-leaf traversals.
LARGE_FOREST_LEAVES = 2**14

# Large forests avoid those traversals by caching each row's node IDs between passes. At depth 10, the node ID cache
# needs no checkpointing.
LARGE_FOREST_SETTINGS = {"cacheNodeIds": True, "checkpointInterval": 20}

# Minimum row count at which block-based boosting outweighs the startup cost of its hundreds of Python tasks.
LARGE_BOOSTING_ROWS = 100_000

# Minimum row count for block-based training of a large forest.
LARGE_FOREST_ROWS = 100_000


@dataclass(frozen=True)
class ModelSpec:
    """A model specification: a catalog name, or a custom name with the class path of a Spark ML `estimator`.

    `settings` holds the estimator's parameters. The built-in logistic regression also accepts `C`, the inverse L2
    regularisation strength (the weight of the summed log loss relative to half the squared coefficient norm), and
    `standardize`, which applies the penalty on the standardised feature scale.
    """

    name: str
    settings: dict[str, Any] = field(default_factory=dict)
    estimator: str | None = None

    @classmethod
    def parse(cls, entry: str | Mapping[str, Any]) -> ModelSpec:
        """Parse a config entry: a model name, or a mapping with `name`, `type` (a class path) and `params`."""
        if isinstance(entry, str):
            return cls(entry)
        name = entry.get("name") or entry["type"].rpartition(".")[2]
        return cls(name, dict(entry.get("params", {})), entry.get("type"))

    def with_settings(self, settings: Mapping[str, Any]) -> ModelSpec:
        return replace(self, settings={**self.settings, **settings})

    @property
    def is_logistic(self) -> bool:
        return self.estimator is None and self.name == LOGISTIC_REGRESSION


@dataclass(frozen=True)
class TrainingSet:
    """Labelled rows, with each feature's imputation value (its mean) and standard deviation after imputation."""

    rows: DataFrame
    features: list[str]
    fills: list[float]
    deviations: list[float]
    labels: Summary

    @classmethod
    def of(
        cls, df: DataFrame, features: Sequence[str], label: str | None = None
    ) -> TrainingSet:
        labelled_df = sql.with_columns(
            df, {LABEL: sql.number(label) if label else "0D"}
        ).dropna(subset=LABEL)
        *feature_stats, label_stats = summarise(
            labelled_df, [*features, LABEL]
        ).values()
        stddevs = [
            math.sqrt(s.variance * s.count / label_stats.count) if s.count else 0.0
            for s in feature_stats
        ]
        return cls(
            labelled_df,
            list(features),
            [stats.mean or 0.0 for stats in feature_stats],
            stddevs,
            label_stats,
        )

    def vectors(
        self, scales: Sequence[float] | None = None, classes: int | None = None
    ) -> DataFrame:
        """Return MLlib feature vectors and labels, with metadata that avoids scans for the feature and class counts."""
        exprs = [
            sql.filled(name, fill_value)
            for name, fill_value in zip(self.features, self.fills)
        ]
        if scales is not None:
            exprs = [
                f"{expr} / {sql.literal(scale)}" for expr, scale in zip(exprs, scales)
            ]
        label_metadata = (
            {"ml_attr": {"type": "nominal", "num_vals": classes}} if classes else {}
        )
        return self.rows.select(
            array_to_vector(F.expr(sql.array(exprs))).alias(
                VECTOR, metadata={"ml_attr": {"num_attrs": len(exprs)}}
            ),
            col(LABEL).alias(LABEL, metadata=label_metadata),
        )

    def arrays(self) -> DataFrame:
        """Return the imputed features as a `vector` array column, along with the `label`."""
        vector_expr = sql.array(map(sql.filled, self.features, self.fills))
        return self.rows.selectExpr(f"{vector_expr} AS vector", f"{LABEL} AS label")


def train(
    spec: ModelSpec, data: TrainingSet, seed: int = DEFAULT_SEED, classes: int = 2
) -> Scorer:
    """Fit a single model. Classifier labels must be integers from 0 to `classes` - 1.

    For multiclass models, the score is the predicted class. Training uses MLlib, except that on large datasets,
    gradient-boosted classifiers and large binary forests use the block-based implementations.
    """
    settings = dict(spec.settings)
    scales = None
    if spec.is_logistic:
        settings.setdefault(
            "regParam", 1 / (settings.pop("C", 1.0) * max(data.labels.count, 1))
        )
        if settings.pop("standardize", False):
            scales = [stddev or 1.0 for stddev in data.deviations]
    estimator = _build_estimator(spec, settings, seed)
    is_classifier = isinstance(estimator, Classifier)

    if (
        is_classifier
        and data.labels.count
        and not 0 <= data.labels.low <= data.labels.high < classes
    ):
        raise ValueError(f"{spec.name} needs labels from 0 to {classes - 1}")
    if not (data.labels.variance and any(data.deviations)):
        return _fit_constant_model(data, is_classifier and classes == 2)
    if classes == 2 and _can_use_block_boosting(spec, estimator, data):
        return _fit_block_boosting(estimator, data)
    if classes == 2 and _can_use_block_forest(spec, estimator, data):
        return _fit_block_forest(estimator, data)
    # Boosting checkpoints to truncate its growing lineage, but only if the SparkContext has a checkpoint directory.
    get_checkpoint_dir(data.rows.sparkSession)
    model = estimator.fit(data.vectors(scales, classes if is_classifier else None))
    if spec.is_logistic:
        weights = model.coefficients.toArray() / (scales or 1.0)
        return LinearScorer(
            data.features, data.fills, weights.tolist(), model.intercept
        )
    as_arrays = _is_large_forest(spec) and classes == 2
    return MllibScorer(
        data.features,
        data.fills,
        model,
        as_arrays,
        classifies=is_classifier and classes == 2,
    )


def _resolve_settings(spec: ModelSpec) -> dict[str, Any]:
    defaults = (
        {} if spec.estimator or spec.name not in CATALOG else CATALOG[spec.name][1]
    )
    return defaults | spec.settings


def _is_large_forest(spec: ModelSpec) -> bool:
    num_trees, max_depth = map(_resolve_settings(spec).get, ("numTrees", "maxDepth"))
    if spec.estimator or not (
        isinstance(num_trees, int) and isinstance(max_depth, int)
    ):
        return False
    return num_trees * 2**max_depth >= LARGE_FOREST_LEAVES


def _can_use_block_boosting(
    spec: ModelSpec, estimator: Estimator, data: TrainingSet
) -> bool:
    """Check for the built-in GBT classifier on a large dataset. Unsupported or invalid inputs fall back to MLlib."""
    has_basic_settings = spec.settings.keys() <= {
        "maxIter",
        "maxDepth",
        "stepSize",
        "seed",
    }
    if spec.estimator or not (
        isinstance(estimator, GBTClassifier) and has_basic_settings
    ):
        return False
    is_valid = 0 < estimator.getStepSize() <= 1 and all(map(math.isfinite, data.fills))
    is_large = data.labels.count >= LARGE_BOOSTING_ROWS
    return (
        is_valid
        and is_large
        and boosting.supports(
            estimator.getMaxIter(), estimator.getMaxDepth(), len(data.features)
        )
    )


def _fit_block_boosting(estimator: GBTClassifier, data: TrainingSet) -> TreeScorer:
    settings = (
        estimator.getMaxIter(),
        estimator.getMaxDepth(),
        estimator.getStepSize(),
        estimator.getSeed(),
    )
    forest = boosting.boost(
        data.arrays(), data.labels.count, len(data.features), *settings
    )
    return TreeScorer(data.features, data.fills, forest, logistic=True)


def _can_use_block_forest(
    spec: ModelSpec, estimator: Estimator, data: TrainingSet
) -> bool:
    """Check for a large forest classifier on a large dataset. Unsupported or invalid inputs fall back to MLlib."""
    has_basic_settings = spec.settings.keys() <= {"numTrees", "maxDepth", "seed"}
    if not (
        _is_large_forest(spec)
        and isinstance(estimator, RandomForestClassifier)
        and has_basic_settings
    ):
        return False
    is_supported = random_forest.supports(
        estimator.getNumTrees(), estimator.getMaxDepth(), len(data.features)
    )
    return (
        is_supported
        and data.labels.count >= LARGE_FOREST_ROWS
        and all(map(math.isfinite, data.fills))
    )


def _fit_block_forest(
    estimator: RandomForestClassifier, data: TrainingSet
) -> TreeScorer:
    settings = estimator.getNumTrees(), estimator.getMaxDepth(), estimator.getSeed()
    forest = random_forest.fit_forest(
        data.arrays(), data.labels.count, len(data.features), *settings
    )
    return TreeScorer(data.features, data.fills, forest)


def _build_estimator(
    spec: ModelSpec, settings: Mapping[str, Any], seed: int
) -> Estimator:
    if spec.estimator:
        estimator_class = import_class(spec.estimator, Estimator)
        defaults = {}
    else:
        validate_choice("model", spec.name, tuple(CATALOG))
        estimator_class, defaults = CATALOG[spec.name]
    if _is_large_forest(spec):
        defaults = defaults | LARGE_FOREST_SETTINGS
    estimator = estimator_class(**{**defaults, **settings})
    for name, value in (MLLIB_COLUMNS | {"seed": settings.get("seed", seed)}).items():
        if estimator.hasParam(name):
            estimator.set(estimator.getParam(name), value)
    return estimator


def _fit_constant_model(data: TrainingSet, classifies: bool) -> LinearScorer:
    """Fit an intercept-only model, used when the label or all features are constant."""
    mean = data.labels.mean or 0.0
    intercept = logistic.log_odds(mean, 1 - mean) if classifies else mean
    return LinearScorer(
        data.features,
        data.fills,
        [0.0] * len(data.features),
        intercept,
        classifies=classifies,
    )


class FitRequest(NamedTuple):
    """A model spec and its training sample, given as a SQL predicate or per-row repeat count expression."""

    spec: ModelSpec
    sample: str = ALL_ROWS


FitResult = Scorer | Exception
ShuffledCopies = dict[tuple[str, ...], dict[str, TrainingSet]]


def try_train_many(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    requests: Sequence[FitRequest],
    seed: int = DEFAULT_SEED,
    copies: ShuffledCopies | None = None,
) -> list[FitResult]:
    """Train models on samples of the labelled rows, returning a fitted model or an exception for each request.

    Missing feature values are imputed with the sample mean. Basic logistic regressions are batched to share scans,
    and all other models are fitted concurrently from one shuffled copy of the data. To reuse that copy across calls
    that differ only in `requests`, pass the same, initially empty, `copies` dict.
    """
    within_feature_limit = len(features) <= logistic.MAX_FEATURES
    batch_mask = [
        within_feature_limit
        and spec.is_logistic
        and spec.settings.keys() <= {"C", "standardize"}
        for spec, _ in requests
    ]
    labelled_df, copies = drop_unlabelled(df, label), {} if copies is None else copies
    batch_results, individual_results = run_concurrently(
        lambda: _fit_logistic_batch(
            labelled_df, features, label, list(compress(requests, batch_mask))
        ),
        lambda: _fit_individually(
            labelled_df,
            features,
            label,
            list(compress(requests, map(not_, batch_mask))),
            seed,
            copies,
        ),
    )
    return [
        (batch_results if in_batch else individual_results).pop(0)
        for in_batch in batch_mask
    ]


def train_many(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    requests: Sequence[FitRequest],
    seed: int = DEFAULT_SEED,
    copies: ShuffledCopies | None = None,
) -> list[Scorer]:
    """Train models with `try_train_many`, raising the first error if any fit fails."""
    results = try_train_many(df, features, label, requests, seed, copies)
    for result in results:
        if isinstance(result, Exception):
            raise result
    return results


def _fit_logistic_batch(
    df: DataFrame, features: Sequence[str], label: str, requests: Sequence[FitRequest]
) -> list[FitResult]:
    if not requests:
        return []
    samples = list(dict.fromkeys(request.sample for request in requests))
    try:
        with logistic.logistic_batch(df, features, label, samples) as batch:
            regressions = [
                batch.regression(samples.index(sample), **spec.settings)
                for spec, sample in requests
            ]
            batch.solve(regressions)
    except (ValueError, TypeError, ArithmeticError) as error:
        return [error] * len(requests)
    return list(map(batch.scorer, regressions))


def _build_training_sets(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    samples: Sequence[str],
    seed: int,
) -> dict[str, TrainingSet]:
    count_cols = {sample: f"_count{i}" for i, sample in enumerate(samples)}
    counts_df = sql.with_columns(
        df, {count_col: sample for sample, count_col in count_cols.items()}
    )
    shuffled_df = shuffle_rows(
        counts_df, [label, *features, *count_cols.values()], seed
    )

    def build_training_set(sample: str) -> TrainingSet:
        repeat_expr = (
            f"explode(array_repeat(0, CAST({count_cols[sample]} AS INT))) AS _repeat"
        )
        return TrainingSet.of(
            (
                shuffled_df
                if sample == ALL_ROWS
                else shuffled_df.selectExpr("*", repeat_expr)
            ),
            features,
            label,
        )

    return dict(zip(count_cols, map_concurrently(build_training_set, count_cols)))


def _fit_individually(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    requests: Sequence[FitRequest],
    seed: int,
    copies: ShuffledCopies,
) -> list[FitResult]:
    if not requests:
        return []
    samples = tuple(dict.fromkeys(request.sample for request in requests))
    if samples not in copies:
        copies[samples] = _build_training_sets(df, features, label, samples, seed)
    training_sets = copies[samples]

    def try_fit(request: FitRequest) -> FitResult:
        data = training_sets[request.sample]
        try:
            with (
                nullcontext()
                if _max_concurrent_fits(request.spec, data)
                else oversized_fit_lock
            ):
                return train(request.spec, data, seed)
        except Exception as error:
            return error

    def try_fit_group(deepest_index: int) -> dict[int, FitResult]:
        model = try_fit(requests[deepest_index])
        other_indices = [
            i
            for i, source_index in enumerate(source_indices)
            if source_index == deepest_index != i
        ]
        if not isinstance(model, MllibScorer | TreeScorer):
            return {deepest_index: model} | {
                i: try_fit(requests[i]) for i in other_indices
            }
        forests = {
            i: model.kernel().forest.cut(requests[i].spec.settings["maxDepth"])
            for i in other_indices
        }
        return {deepest_index: model} | {
            i: TreeScorer(model.features, model.fills, forest)
            for i, forest in forests.items()
        }

    source_indices = [
        _find_deepest_compatible_forest(i, requests, len(features))
        for i in range(len(requests))
    ]
    # Allow at least two concurrent fits so one can run while the other waits. Fits that exceed the cache budget on
    # their own take the lock, so only one of them runs at a time.
    oversized_fit_lock = Lock()
    parallelism = min(
        max(
            min(
                _max_concurrent_fits(r.spec, training_sets[r.sample]) for r in requests
            ),
            2,
        ),
        MAX_CONCURRENT_JOBS,
    )
    results = ChainMap(
        *map_concurrently(try_fit_group, sorted(set(source_indices)), parallelism)
    )
    return [results[i] for i in range(len(requests))]


def _find_deepest_compatible_forest(
    number: int, requests: Sequence[FitRequest], width: int
) -> int:
    """Return the index of the deepest forest that can be truncated to match `requests[number]`, else `number`."""

    def clear_depth(request: FitRequest) -> FitRequest:
        return FitRequest(
            request.spec.with_settings({"maxDepth": None}), request.sample
        )

    if not _is_single_pass_forest(requests[number].spec, width):
        return number
    matching_indices = [
        i
        for i, request in enumerate(requests)
        if clear_depth(request) == clear_depth(requests[number])
    ]
    depths = {
        i: requests[i].spec.settings.get("maxDepth")
        for i in [number, *matching_indices]
    }
    return max(
        (i for i, depth in depths.items() if isinstance(depth, int)), key=depths.get
    )


def _is_single_pass_forest(spec: ModelSpec, width: int) -> bool:
    """Check for a forest with an explicit depth whose widest level fits in MLlib's memory budget for one pass.

    Such a forest draws random numbers in the same order as the upper levels of a deeper forest.
    """
    settings = {
        "maxBins": 32,
        "maxMemoryInMB": 256,
        **CATALOG["random_forest"][1],
        "maxDepth": None,
        **spec.settings,
    }
    sizes = [
        settings[name] for name in ("numTrees", "maxDepth", "maxBins", "maxMemoryInMB")
    ]
    if (
        spec.estimator
        or spec.name != "random_forest"
        or not all(isinstance(size, int) and size > 0 for size in sizes)
    ):
        return False
    num_trees, max_depth, max_bins, max_memory_mb = sizes
    return 8 * num_trees * 2**max_depth * width * max_bins <= max_memory_mb * 2**20


def _max_concurrent_fits(spec: ModelSpec, data: TrainingSet) -> int:
    """Estimate how many fits of this model can run concurrently within the cache budget.

    MLlib caches a copy of the rows for each fit, plus each row's sample count per tree for forests. Large forests
    also cache each row's node ID per tree for the last three passes.
    """
    num_trees = _resolve_settings(spec).get("numTrees")
    bytes_per_tree = 16 if _is_large_forest(spec) else 4
    bytes_per_row = (
        200
        + 8 * len(data.features)
        + bytes_per_tree * (num_trees if isinstance(num_trees, int) else 1)
    )
    cache_budget = (
        CACHE_BYTES_PER_CORE * data.rows.sparkSession.sparkContext.defaultParallelism
    )
    return cache_budget // max(data.labels.count * bytes_per_row, 1)


@dataclass
class ModelTrainer(EstimatorStep):
    """Trains a single model on the labelled rows, using mean imputation for missing feature values."""

    spec: ModelSpec
    features: Sequence[str]
    label: str
    seed: int = DEFAULT_SEED

    def _fit(self, df: DataFrame) -> Scorer:
        return self.fit_on_samples(df, [ALL_ROWS])[0]

    def fit_on_samples(self, df: DataFrame, samples: Sequence[str]) -> list[Scorer]:
        """Fit one model per sample, where each sample is a SQL predicate or per-row repeat count expression."""
        return train_many(
            df,
            self.features,
            self.label,
            [FitRequest(self.spec, sample) for sample in samples],
            self.seed,
        )
