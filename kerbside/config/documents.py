"""Helpers for reading and validating configuration files."""

import json
import tomllib
from pathlib import Path
from typing import Any, TypeVar

DEFAULT_CONFIG_DIR = Path(__file__).parent
CONFIG_SUFFIXES = (".toml", ".json", ".yaml", ".yml")

T = TypeVar("T")


class ConfigError(ValueError):
    """Invalid configuration. Raised before any data is read."""


def read_config_file(path: str | Path) -> dict[str, Any]:
    """Parse a TOML, JSON or YAML file. YAML requires the optional PyYAML package."""
    path = Path(path)
    if path.suffix not in CONFIG_SUFFIXES:
        raise ConfigError(
            f"{path}: expected a file ending in one of {', '.join(CONFIG_SUFFIXES)}"
        )
    text = path.read_text(encoding="utf-8")
    if path.suffix == ".toml":
        return tomllib.loads(text)
    if path.suffix == ".json":
        return json.loads(text)
    try:
        import yaml
    except ImportError as error:
        raise ConfigError(f"{path}: reading YAML needs PyYAML") from error
    return yaml.safe_load(text)


def require(condition: object, message: str) -> None:
    if not condition:
        raise ConfigError(message)


def build_spec(spec_class: type[T], settings: dict[str, Any]) -> T:
    """Build a spec from parsed settings, raising ``ConfigError`` on unknown or missing keys."""
    kwargs = {k: tuple(v) if isinstance(v, list) else v for k, v in settings.items()}
    try:
        return spec_class(**kwargs)
    except TypeError as error:
        name = settings.get("name", spec_class.__name__)
        raise ConfigError(f"bad settings for {name}: {error}") from error
