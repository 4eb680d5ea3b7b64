"""Demand model spec: target, features, time-based split and regressor."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from pathlib import Path
from typing import Any

from kerbside.config.documents import (
    DEFAULT_CONFIG_DIR,
    build_spec,
    read_config_file,
    require,
)

REGRESSORS = ("random_forest",)

# Alternative setting names accepted in config files.
_SETTING_ALIASES = {"numerical_features": "numeric_features", "model": "regressor"}


@dataclass(frozen=True)
class ModelSpec:
    """Configuration of a demand model.

    Hours before ``validation_from`` form the train split, and hours from ``test_from`` onward the
    test split. ``parameters`` are passed to the Spark ML regressor unchanged.
    """

    name: str
    target: str
    numeric_features: tuple[str, ...]
    categorical_features: tuple[str, ...]
    validation_from: datetime
    test_from: datetime
    regressor: str = "random_forest"
    parameters: Mapping[str, Any] = field(default_factory=dict)

    def __post_init__(self) -> None:
        for field_name in ("validation_from", "test_from"):
            object.__setattr__(
                self, field_name, datetime.fromisoformat(str(getattr(self, field_name)))
            )
        require(
            self.regressor in REGRESSORS,
            f"{self.name}: unknown regressor {self.regressor!r}",
        )
        require(self.features, f"{self.name}: no features")
        require(
            self.target not in self.features,
            f"{self.name}: the target is also a feature",
        )
        require(
            self.validation_from <= self.test_from,
            f"{self.name}: test precedes validation",
        )

    @property
    def features(self) -> tuple[str, ...]:
        return (*self.numeric_features, *self.categorical_features)


def load_model_spec(path: str | Path | None = None) -> ModelSpec:
    """Load the default model spec, applying any overrides from the file at ``path``."""
    settings = read_config_file(DEFAULT_CONFIG_DIR / "demand_model.toml")
    if path is not None:
        settings |= {
            _SETTING_ALIASES.get(key, key): value
            for key, value in read_config_file(path).items()
        }
    return build_spec(ModelSpec, settings)


def load_default_candidates() -> dict[str, ModelSpec]:
    """Load the default model specs, one without and one with lagged demand features."""
    history_spec = load_model_spec(
        DEFAULT_CONFIG_DIR / "demand_model_with_history.toml"
    )
    return {"base": load_model_spec(), "history": history_spec}
