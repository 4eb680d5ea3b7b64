"""Tests that dataset and model specs are validated on construction, before any data is read."""

from dataclasses import replace

import pytest

from kerbside.config.documents import ConfigError
from kerbside.config.feeds import TRIPS, ZONES
from kerbside.config.model import load_model_spec
from kerbside.config.spec import (
    Rule,
    parse_dataset_spec,
    load_datasets,
    sort_by_dependencies,
)
from kerbside.sources.discovery import get_landing_folder
from tests.samples import SPECS

METERS_CONFIG = {
    "name": "meters",
    "format": "CSV",
    "key": ["meter"],
    "columns": [
        {"name": "meter", "type": "int"},
        {"name": "seen", "type": "timestamp_ntz"},
    ],
}

MAPPINGS_YAML = """
datasets:
  readings:
    format: parquet
    input_path: raw/readings
    silver_path: storage/silver/readings
    columns:
      Meter ID: {target: meter, type: long}
      seen: {type: timestamp}
      level: {type: double, optional: true}
    primary_key: [_row_id]
    generate_primary_key: true
    update_existing: false
    timestamp_columns: {}
    quality_rules:
      required_timestamps: [seen]
      numeric_ranges: {level: {min: 0, max: 9}}
    reference_rules:
      - {column: meter, reference_path: storage/silver/meters, reference_column: meter}
    partition_source_timestamp: seen
    partition_columns: [year, month]
  meters:
    format: csv
    delimiter: ";"
    silver_path: storage/silver/meters
    metadata_path: storage/runs
    columns: {meter: {type: int}, day: {type: date}, time: }
    primary_key: [meter]
    timestamp_columns:
      installed: {mode: concat, source_columns: [day, time], format: "yyyy-MM-dd HH:mm"}
"""


@pytest.mark.parametrize(
    ("changes", "message"),
    [
        ({"format": "xml"}, "unknown format"),
        ({"colour": "red"}, "colour"),
        ({"columns": []}, "no columns"),
        ({"columns": [{"name": "Meter ID"}]}, "snake case"),
        ({"columns": [{"name": "meter", "type": "money"}]}, "unknown type"),
        ({"columns": [{"name": "meter"}, {"name": "meter"}]}, "repeated"),
        ({"columns": [{"name": "meter"}, {"name": "batch_no"}]}, "reserved"),
        ({"key": ["serial"]}, "undeclared key"),
        ({"key": ["a", "b"], "generated_key": "joined"}, "exactly one column"),
        ({"on_match": "delete"}, "on_match"),
        (
            {"timestamps": [{"name": "at", "mode": "epoch", "columns": ["meter"]}]},
            "timestamp mode",
        ),
        (
            {
                "timestamps": [
                    {"name": "at", "mode": "components", "columns": ["meter"]}
                ]
            },
            "hour",
        ),
        ({"rules": [{"name": "r", "check": "range", "column": "meter"}]}, "incomplete"),
        (
            {"rules": [{"name": "r", "check": "not_null", "column": "level"}]},
            "undeclared",
        ),
        ({"event_time": "meter"}, "no declared time"),
        ({"event_time": "seen", "partition_by": ["year", "month"]}, "not_null"),
        ({"partition_by": ["year"]}, "partition column"),
        ({"locations": {"gold": "elsewhere"}}, "no location"),
        (
            {"format": "parquet", "columns": [{"name": "meter", "optional": True}]},
            "need a type",
        ),
    ],
)
def test_rejects_invalid_dataset_spec(changes, message):
    parse_dataset_spec(METERS_CONFIG)
    with pytest.raises(ConfigError, match=message):
        parse_dataset_spec(METERS_CONFIG | changes)


@pytest.mark.parametrize("names", [(TRIPS, ZONES), (ZONES, TRIPS)])
def test_referenced_datasets_load_first(names):
    assert [spec.name for spec in sort_by_dependencies(map(SPECS.get, names))] == [
        ZONES,
        TRIPS,
    ]


def test_rejects_circular_dataset_dependencies():
    circular_rule = Rule(
        "unused", "known", "location_id", dataset=TRIPS, dataset_column="pu_location_id"
    )
    with pytest.raises(ConfigError, match="depend on each other"):
        sort_by_dependencies(
            [SPECS[TRIPS], replace(SPECS[ZONES], rules=(circular_rule,))]
        )


def test_loads_datasets_from_yaml_mappings(tmp_path):
    (tmp_path / "feeds.yaml").write_text(MAPPINGS_YAML)
    meters, readings = load_datasets(tmp_path).values()
    assert meters.types == {"meter": "int", "day": "date", "time": "string"}
    assert (meters.event_time, meters.options) == ("installed", {"delimiter": ";"})
    assert list(readings.silver_types) == [
        "row_id",
        "meter",
        "seen",
        "level",
        "year",
        "month",
    ]
    assert [r.name for r in readings.rules] == [
        "missing_seen",
        "level_range",
        "unknown_meter",
    ]
    assert (readings.on_match, readings.depends_on) == ("keep", {"meters"})
    assert get_landing_folder(readings, "/site") == "/site/raw/readings"
    assert meters.locations == {
        "silver": "storage/silver/meters",
        "run_log": "storage/runs",
    }


def test_mappings_support_custom_partition_columns_and_external_references(tmp_path):
    external_ref_yaml = MAPPINGS_YAML.replace(
        "reference_path: storage/silver", "reference_path: /registry"
    )
    (tmp_path / "feeds.yaml").write_text(
        external_ref_yaml.replace("[year, month]", "[meter, year]")
    )
    readings = load_datasets(tmp_path)["readings"]
    assert (readings.partition_by, readings.derived_partitions) == (
        ("meter", "year"),
        ["year"],
    )
    assert (readings.rules[-1].location, readings.depends_on) == (
        "/registry/meters",
        set(),
    )


@pytest.mark.parametrize(
    ("old", "new"),
    [
        ("[year, month]", "[level]"),
        ("primary_key:", "primary:"),
        ("numeric_ranges", "ranges"),
        ("reference_column", "nullable: true, reference_column"),
        ("silver/readings", "silver/meters"),
    ],
)
def test_rejects_invalid_mappings(tmp_path, old, new):
    (tmp_path / "feeds.yaml").write_text(MAPPINGS_YAML.replace(old, new))
    with pytest.raises(ConfigError):
        load_datasets(tmp_path)


@pytest.mark.parametrize("folder", ["/feeds/zones", "hdfs://cluster/feeds/zones"])
def test_absolute_feed_folder_overrides_landing_root(folder):
    assert get_landing_folder(replace(SPECS[ZONES], folder=folder), "/site") == folder


def test_model_file_overrides_only_specified_settings(tmp_path):
    path = tmp_path / "model.yaml"
    path.write_text("numerical_features: [temp]\nmodel: random_forest\n")
    assert load_model_spec(path) == replace(
        load_model_spec(), numeric_features=("temp",)
    )


@pytest.mark.parametrize(
    "changes",
    [
        {"regressor": "guess"},
        {"numeric_features": ("taxi_demand",)},
        {"test_from": "2020-01-01"},
    ],
)
def test_rejects_invalid_model_spec(changes):
    with pytest.raises(ConfigError):
        replace(load_model_spec(), **changes)
