"""Schemas of the config settings that the commands support, for validation with `Config.check`."""

from __future__ import annotations

from typing import Any

from tabkiln.operators.impute import NUMERIC_STRATEGIES
from tabkiln.operators.scale import SCALING_METHODS
from tabkiln.plans.clean import NEIGHBOUR_FILLS

TOGGLE_SCHEMA = {"enabled": (True, False, "none")}


def _unconstrained_keys(*keys: str) -> dict[str, Any]:
    return dict.fromkeys(keys)


_DATA_SCHEMA = _unconstrained_keys(
    "input_path", "target_column", "id_column", "test_size", "random_state"
)

WORKFLOW_SCHEMA = {
    "general": _unconstrained_keys("random_seed"),
    "data": _DATA_SCHEMA | _unconstrained_keys("roles") | {"stratify": TOGGLE_SCHEMA},
    "preprocessing": {
        **dict.fromkeys(
            [
                "auto_detect_types",
                "handle_missing_values",
                "handle_outliers",
                "datetime_features",
            ],
            TOGGLE_SCHEMA,
        ),
        **dict.fromkeys(
            [
                "text_cleaning",
                "allow_unseen",
                "scaling",
                "scale_encoded",
                "narrow_types",
            ],
            TOGGLE_SCHEMA,
        ),
        "missing_value_strategy": (*NUMERIC_STRATEGIES, *NEIGHBOUR_FILLS, "none"),
        "outlier_detection": {"method": ("isolation_forest", "z-score", "iqr", "none")}
        | _unconstrained_keys("contamination", "replaced_share"),
        "categorical_encoding": (
            "auto",
            "onehot",
            "label",
            "frequency",
            "target",
            "none",
            False,
        ),
        "feature_selection": TOGGLE_SCHEMA
        | {"method": ("variance_threshold", "none")}
        | _unconstrained_keys("threshold"),
        "scaling_method": ("auto", *SCALING_METHODS, "none"),
        "dimensionality_reduction": TOGGLE_SCHEMA
        | {"method": ("pca", "none")}
        | _unconstrained_keys("n_components", "while_cleaning"),
    },
    "feature_engineering": {
        **TOGGLE_SCHEMA,
        "text_embeddings": TOGGLE_SCHEMA
        | _unconstrained_keys("dimensions", "model_folder"),
        "polynomial_features": TOGGLE_SCHEMA | _unconstrained_keys("degree"),
        "clustering_features": TOGGLE_SCHEMA | _unconstrained_keys("n_clusters"),
        "feature_selection_method": (
            "variance",
            "correlation",
            "mutual_info",
            "recursive",
            "lasso",
        ),
        "max_features": None,
    },
    "model": {
        "models_to_try": None,
        "ensemble": TOGGLE_SCHEMA,
        "hyperparameter_tuning": TOGGLE_SCHEMA | _unconstrained_keys("cv", "grids"),
    },
    "explainability": TOGGLE_SCHEMA
    | {"shap_values": TOGGLE_SCHEMA, "partial_dependence": TOGGLE_SCHEMA},
    "visualization": TOGGLE_SCHEMA,
    "output": {
        "results_dir": None,
        "save_models": TOGGLE_SCHEMA,
        "save_predictions": TOGGLE_SCHEMA,
    },
}

EVALUATION_SCHEMA = {
    "general": _unconstrained_keys("random_seed"),
    "data": _DATA_SCHEMA | _unconstrained_keys("validation_size"),
    "model": {
        "models_to_try": None,
        "cross_validation": TOGGLE_SCHEMA | _unconstrained_keys("folds"),
    },
    "output": _unconstrained_keys("results_dir"),
}
