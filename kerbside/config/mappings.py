"""Alternative dataset config format, designed for YAML, that uses mappings instead of lists.

::

    datasets:
      meters:
        format: csv
        input_path: raw/meters
        columns:
          Meter ID: {target: meter_id, type: int}
          level: {type: double, optional: true}
        primary_key: [meter_id]
        quality_rules:
          numeric_ranges: {level: {min: 0}}

Rules are unnamed in this format, so the reject reason is ``missing_<column>``, ``<column>_range``
or ``unknown_<column>``. Table paths are absolute or relative to the lake root.
"""

from collections.abc import Iterator, Mapping
from typing import Any

from kerbside.config.documents import require

# Supported keys in a dataset entry.
_READER_OPTIONS = ("header", "delimiter")
_PATH_KEY_TO_LAYER = {
    "bronze_path": "bronze",
    "silver_path": "silver",
    "metadata_path": "run_log",
}
_PASSTHROUGH_SETTINGS = (
    "format",
    "input_path",
    "schema_version",
    "columns",
    "primary_key",
    "generate_primary_key",
    "update_existing",
    "timestamp_columns",
    "quality_rules",
    "reference_rules",
    "partition_source_timestamp",
    "partition_columns",
)
_NOT_NULL_RULES = ("not_null", "required_timestamps")
_REFERENCE_RULE_KEYS = ("column", "reference_path", "reference_column")


def to_dataset_settings(name: str, entry: Mapping[str, Any]) -> dict[str, Any]:
    """Convert one ``datasets`` entry to the settings expected by ``parse_dataset_spec``."""
    unknown_keys = sorted(
        entry.keys() - {*_PASSTHROUGH_SETTINGS, *_READER_OPTIONS, *_PATH_KEY_TO_LAYER}
    )
    require(not unknown_keys, f"{name}: unknown settings: {', '.join(unknown_keys)}")

    columns = [
        _convert_column(source, config or {})
        for source, config in _get_setting_items(entry, "columns")
    ]
    timestamps = [
        _convert_timestamp(target, config)
        for target, config in _get_setting_items(entry, "timestamp_columns")
    ]
    key_columns = [
        column.removeprefix("_") for column in entry.get("primary_key") or ()
    ]
    has_generated_key = entry.get("generate_primary_key") and set(key_columns) - {
        c["name"] for c in columns
    }
    return {
        "name": name,
        "format": entry.get("format", ""),
        "folder": entry.get("input_path", ""),
        "locations": {
            layer: entry[path_key]
            for path_key, layer in _PATH_KEY_TO_LAYER.items()
            if path_key in entry
        },
        "options": {
            option: entry[option] for option in _READER_OPTIONS if option in entry
        },
        "schema_version": entry.get("schema_version", 1),
        "columns": columns,
        "timestamps": timestamps,
        "rules": list(_convert_rules(entry)),
        "key": key_columns,
        "generated_key": "joined" if has_generated_key else "",
        "on_match": "update" if entry.get("update_existing", True) else "keep",
        "event_time": entry.get(
            "partition_source_timestamp", timestamps[0]["name"] if timestamps else ""
        ),
        "partition_by": entry.get("partition_columns") or [],
    }


def _get_setting_items(settings: Mapping[str, Any], name: str) -> list[tuple[str, Any]]:
    return list((settings.get(name) or {}).items())


def _convert_column(source: str, config: Mapping[str, Any]) -> dict[str, Any]:
    settings = dict(config)
    return {"source": source, "name": settings.pop("target", source), **settings}


def _convert_timestamp(name: str, config: Mapping[str, Any]) -> dict[str, Any]:
    key_aliases = {"source_columns": "columns", "format": "pattern"}
    return {
        "name": name,
        **{key_aliases.get(key, key): value for key, value in config.items()},
    }


def _convert_rules(entry: Mapping[str, Any]) -> Iterator[dict[str, Any]]:
    quality_rules = entry.get("quality_rules") or {}
    unknown_rules = sorted(quality_rules.keys() - {*_NOT_NULL_RULES, "numeric_ranges"})
    require(not unknown_rules, f"unknown quality rules: {', '.join(unknown_rules)}")
    not_null_columns = [
        column for rule in _NOT_NULL_RULES for column in quality_rules.get(rule) or ()
    ]
    for column in dict.fromkeys(not_null_columns):
        yield {"name": f"missing_{column}", "check": "not_null", "column": column}
    for column, bounds in _get_setting_items(quality_rules, "numeric_ranges"):
        yield {"name": f"{column}_range", "check": "range", "column": column, **bounds}
    for reference_rule in entry.get("reference_rules") or ():
        require(
            reference_rule.keys() == set(_REFERENCE_RULE_KEYS),
            f"a reference rule has {_REFERENCE_RULE_KEYS}",
        )
        yield {
            "name": f"unknown_{reference_rule['column']}",
            "check": "known",
            "column": reference_rule["column"],
            "location": reference_rule["reference_path"],
            "dataset_column": reference_rule["reference_column"],
        }
