"""Nested configuration lookup and validation. See `examples/workflow.yaml` for the supported keys."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from tabkiln.runtime import DEFAULT_SEED


@dataclass(frozen=True)
class Config:
    settings: Mapping[str, Any] = field(default_factory=dict)

    def get(self, path: str, default: Any = None) -> Any:
        """Return the value at a dotted path such as 'data.test_size'."""
        value = self.settings
        for key in path.split("."):
            value = value.get(key) if isinstance(value, Mapping) else None
        return default if value is None else value

    def require(self, path: str) -> Any:
        if self.get(path) is None:
            raise ValueError(f"The configuration does not set {path}")
        return self.get(path)

    def enabled(self, path: str, default: bool = True) -> bool:
        """Read a flag, which may be a boolean, 'none', or a section that is enabled unless it sets `enabled: false`."""
        value = self.get(path, default)
        return (
            value.get("enabled", True) if isinstance(value, Mapping) else value
        ) not in (False, "none")

    def choice(self, flag_path: str, method_path: str, default: str) -> str | None:
        """Return a stage's configured method, or None if the stage is disabled by its flag or the method is 'none'."""
        method = self.get(method_path, default)
        return method if self.enabled(flag_path) and method != "none" else None

    def check(self, schema: Mapping[str, Any], prefix: str = "") -> None:
        """Validate against `schema`, which maps each key to a nested schema, allowed values, or None for any value."""
        for key, value in self.settings.items():
            if key not in schema:
                raise ValueError(
                    f"Unknown setting {prefix}{key}; choose from {', '.join(schema)}"
                )
            if isinstance(schema[key], Mapping) and isinstance(value, Mapping):
                Config(value).check(schema[key], f"{prefix}{key}.")
            elif value is not None and schema[key] is not None:
                choices = (
                    schema[key]
                    if isinstance(schema[key], tuple)
                    else schema[key].get("enabled", ())
                )
                if value not in choices:
                    expected = (
                        f"one of {', '.join(map(str, choices))}"
                        if choices
                        else "a section"
                    )
                    raise ValueError(
                        f"The setting {prefix}{key} must be {expected}, not {value!r}"
                    )

    @property
    def label(self) -> str | None:
        return self.get("data.target_column")

    @property
    def id_col(self) -> str | None:
        return self.get("data.id_column")

    @property
    def seed(self) -> int:
        return self.get(
            "data.random_state", self.get("general.random_seed", DEFAULT_SEED)
        )

    @property
    def roles(self) -> dict[str, str]:
        """The explicitly configured column roles, including the id and target columns."""
        id_and_target = {self.id_col: "id", self.label: "target"}
        return {
            **self.get("data.roles", {}),
            **{name: role for name, role in id_and_target.items() if name},
        }

    def with_data(self, **overrides: Any) -> Config:
        return Config({**self.settings, "data": {**self.get("data", {}), **overrides}})
