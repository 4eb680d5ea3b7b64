"""Dataset specs: source files, schema, primary key, validation rules and table layout.

All jobs are driven by these specs, so adding a feed takes a new config file and no new code.
Specs are validated on construction.
"""

import re
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from graphlib import CycleError, TopologicalSorter
from pathlib import Path
from typing import Any

from kerbside.config.documents import (
    DEFAULT_CONFIG_DIR,
    CONFIG_SUFFIXES,
    ConfigError,
    build_spec,
    read_config_file,
    require,
)
from kerbside.config.mappings import to_dataset_settings
from kerbside.functions.keys import ENCODINGS
from kerbside.functions.sql import quoted

DEFAULT_DATASETS_DIR = DEFAULT_CONFIG_DIR / "datasets"
FORMATS = ("csv", "parquet")

# Lineage columns, which files may contain in addition to their declared columns. Among rows with
# the same key, the latest sorts highest by INGESTION_ORDER_COLUMNS: batch, then file, then line.
INGESTION_ORDER_COLUMNS = ("batch_no", "file_no", "line_id")
LINEAGE_COLUMNS = dict.fromkeys(INGESTION_ORDER_COLUMNS, "bigint") | {
    "source_file": "string"
}

# Partition columns that can be derived from a row's event time.
CALENDAR_COLUMNS = ("year", "month", "day")
MONTH_COLUMNS = CALENDAR_COLUMNS[:2]

# Layers whose storage location a dataset can override.
RELOCATABLE_LAYERS = ("bronze", "rejected", "silver", "run_log")

# Columns added by validation, and the reject reasons that apply without a configured rule.
IS_VALID_COLUMN = "_passes"
VALIDATION_COLUMNS = ("unreadable_columns", "reject_reasons")
BUILT_IN_RULES = ("bad_type", "null_key")

_SNAKE_CASE = re.compile(r"[a-z][a-z0-9_]*")
_SUPPORTED_TYPE_PATTERN = re.compile(
    r"string|binary|boolean|(tiny|small|big)?int|float|double|date|timestamp_[nl]tz"
    r"|decimal\(\d+,\d+\)|interval [a-z ]+|(array|map|struct)<.+>"
)
# Spark type aliases. A plain timestamp means local wall-clock time, like all timestamps in the lake.
_TYPE_ALIASES = {
    "byte": "tinyint",
    "short": "smallint",
    "integer": "int",
    "long": "bigint",
    "real": "float",
    "decimal": "decimal(10,0)",
    "timestamp": "timestamp_ntz",
}


def _require_snake_case(name: str) -> None:
    require(_SNAKE_CASE.fullmatch(name), f"the name {name!r} is not in snake case")


def _require_unique(label: str, names: Iterable[str]) -> None:
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    require(not duplicates, f"{label} repeated or reserved: {', '.join(duplicates)}")


@dataclass(frozen=True)
class ColumnSpec:
    """A column named ``source`` in the files (default: ``name``) and ``name`` in the tables.

    If ``type`` is omitted, the column keeps its source type, which is string for CSV.
    """

    name: str
    type: str = ""
    source: str = ""
    optional: bool = False

    def __post_init__(self) -> None:
        _require_snake_case(self.name)
        normalized_type = (
            self.type if "<" in self.type else self.type.lower().replace(", ", ",")
        )
        object.__setattr__(
            self, "type", _TYPE_ALIASES.get(normalized_type, normalized_type)
        )
        is_supported = not self.type or _SUPPORTED_TYPE_PATTERN.fullmatch(self.type)
        require(is_supported, f"{self.name}: unknown type {self.type!r}")
        object.__setattr__(self, "source", self.source or self.name)


@dataclass(frozen=True)
class TimestampSpec:
    """A timestamp column derived from other columns.

    Mode ``components`` takes year, month, day and hour. Mode ``concat`` concatenates the columns
    with spaces and parses the result using ``pattern``.
    """

    name: str
    mode: str
    columns: tuple[str, ...]
    pattern: str = ""

    def __post_init__(self) -> None:
        _require_snake_case(self.name)
        if self.mode == "components":
            require(
                len(self.columns) == 4, f"{self.name}: needs year, month, day and hour"
            )
        elif self.mode == "concat":
            require(
                self.columns and self.pattern,
                f"{self.name}: needs columns and a pattern",
            )
        else:
            raise ConfigError(f"{self.name}: unknown timestamp mode {self.mode!r}")


@dataclass(frozen=True)
class Rule:
    """A validation rule. Its name is used as the reject reason for rows that fail it.

    ``not_null``: ``column`` is not null.
    ``range``: ``column`` is null, or lies between ``min`` and ``max``, both inclusive.
    ``known``: ``column`` is null, or exists in ``dataset_column`` of the Silver ``dataset``, or of
    the table or Parquet files at ``location`` (absolute or relative to the lake root).
    ``expression``: the SQL ``expression`` evaluates to true or null.
    """

    name: str
    check: str
    column: str = ""
    min: float | None = None
    max: float | None = None
    dataset: str = ""
    location: str = ""
    dataset_column: str = ""
    expression: str = ""

    def __post_init__(self) -> None:
        _require_snake_case(self.name)
        bounds = [bound for bound in (self.min, self.max) if bound is not None]
        has_required_fields = {
            "not_null": self.column,
            "range": self.column
            and bounds
            and all(isinstance(b, int | float) for b in bounds),
            "known": self.column and self.consults and self.dataset_column,
            "expression": self.expression,
        }
        require(
            self.check in has_required_fields,
            f"{self.name}: unknown check {self.check!r}",
        )
        require(
            has_required_fields[self.check],
            f"{self.name}: incomplete {self.check} rule",
        )
        require(bounds == sorted(bounds), f"{self.name}: min is above max")
        require(
            not (self.dataset and self.location),
            f"{self.name}: dataset or location, not both",
        )

    @property
    def consults(self) -> str:
        """The dataset name or location of the rule's reference table, if any."""
        return self.dataset or self.location


@dataclass(frozen=True)
class DatasetSpec:
    """Configuration of one feed of raw files and its target Silver table.

    ``key`` lists the primary key columns. With ``generated_key`` (``joined`` or ``json``) it names
    a single surrogate key column, a hash of all values. ``on_match`` controls whether an incoming
    row with an existing key will ``update`` the stored row or ``keep`` it. ``event_time`` is the
    column that determines which months a batch affects. Without it, any change triggers a full
    rebuild of downstream tables. Silver is partitioned by the ``partition_by`` columns, where
    ``year``, ``month`` and ``day`` come from the event time. Time-zone-aware source timestamps are
    converted to local time in ``time_zone``.

    ``folder`` is the input folder, absolute or relative to the landing area. ``locations`` can
    override the paths, absolute or relative to the lake root, of ``bronze``, ``rejected``,
    ``silver`` and ``run_log``; only the run log can be shared between datasets. ``options`` are
    passed to Spark's file reader, and ``reload_rewritten`` reloads files that were overwritten
    after ingestion. The files of a ``gzipped`` CSV feed end in ``.csv.gz``.
    """

    name: str
    format: str
    columns: tuple[ColumnSpec, ...]
    key: tuple[str, ...] = ()
    generated_key: str = ""
    on_match: str = "update"
    timestamps: tuple[TimestampSpec, ...] = ()
    rules: tuple[Rule, ...] = ()
    event_time: str = ""
    partition_by: tuple[str, ...] = ()
    time_zone: str = "UTC"
    schema_version: int = 1
    folder: str = ""
    locations: Mapping[str, str] = field(default_factory=dict)
    options: Mapping[str, Any] = field(default_factory=dict)
    reload_rewritten: bool = False
    gzipped: bool = False

    def __post_init__(self) -> None:
        _require_snake_case(self.name)
        object.__setattr__(self, "format", self.format.lower())
        object.__setattr__(self, "folder", self.folder or self.name)
        if self.generated_key and self.on_match == "update":
            # Rows with the same generated key are identical, so there is nothing to update.
            object.__setattr__(self, "on_match", "keep")
        try:
            require(self.format in FORMATS, f"unknown format {self.format!r}")
            require(
                self.format == "csv" or not self.gzipped,
                "only CSV files can be gzipped",
            )
            self._check_names()
            self._check_key()
            self._check_layout()
        except ConfigError as error:
            raise ConfigError(f"{self.name}: {error}") from None

    def _check_names(self) -> None:
        require(self.columns, "no columns")
        column_names = [column.name for column in (*self.columns, *self.timestamps)]
        reserved_names = [
            *LINEAGE_COLUMNS,
            *VALIDATION_COLUMNS,
            *(self.key if self.generated_key else ()),
        ]
        _require_unique("column names", [*column_names, *reserved_names])
        _require_unique(
            "source names", [*(c.source for c in self.columns), *LINEAGE_COLUMNS]
        )
        _require_unique(
            "rule names", [*(rule.name for rule in self.rules), *BUILT_IN_RULES]
        )
        undeclared_columns = {
            name for ts in self.timestamps for name in ts.columns
        } - set(self.types)
        undeclared_columns |= {rule.column for rule in self.rules if rule.column} - set(
            column_names
        )
        require(
            not undeclared_columns,
            f"undeclared columns: {', '.join(sorted(undeclared_columns))}",
        )

    def _check_key(self) -> None:
        require(
            self.on_match in ("update", "keep"), f"unknown on_match {self.on_match!r}"
        )
        _require_unique("key columns", self.key)
        if self.generated_key:
            require(
                self.generated_key in ENCODINGS,
                f"unknown key encoding {self.generated_key!r}",
            )
            require(len(self.key) == 1, "a generated key has exactly one column")
            _require_snake_case(self.key[0])
        else:
            undeclared_keys = [
                name for name in self.key if name not in self._typed_columns
            ]
            require(
                not undeclared_keys,
                f"undeclared key columns: {', '.join(undeclared_keys)}",
            )

    def _check_layout(self) -> None:
        untyped_columns = {
            c.name for c in self.columns if not c.type and self.format == "parquet"
        }
        if self.event_time and self.event_time not in untyped_columns:
            is_temporal = self._typed_columns.get(self.event_time) in (
                "timestamp_ntz",
                "date",
            )
            require(
                is_temporal,
                f"event_time {self.event_time!r} is no declared time or date",
            )
        untyped_optional = sorted(
            c.name for c in self.columns if c.optional and c.name in untyped_columns
        )
        require(
            not untyped_optional,
            f"columns that files may lack need a type: {', '.join(untyped_optional)}",
        )
        unknown_layers = sorted(self.locations.keys() - set(RELOCATABLE_LAYERS))
        require(
            not unknown_layers,
            f"no location can be declared for: {', '.join(unknown_layers)}",
        )

        _require_unique("partition columns", self.partition_by)
        for name in self.partition_by:
            is_derived = self.event_time and name in CALENDAR_COLUMNS
            data_type = self._typed_columns.get(name, "int" if is_derived else "")
            is_partitionable = data_type in (
                "string",
                "date",
                "boolean",
            ) or data_type.endswith("int")
            require(
                is_partitionable,
                f"partition column {name!r} is no text, date, flag or whole number",
            )
        if self.partition_by[:2] == MONTH_COLUMNS:
            require(
                self._always_dated,
                "month partitions need an event_time that is in the key or has a not_null rule",
            )
            declared_month_columns = [
                name for name in MONTH_COLUMNS if name in self._typed_columns
            ]
            require(
                not declared_month_columns
                or self._event_time_sources[:2] == MONTH_COLUMNS,
                "the year and month of the partitions must be those of the event_time",
            )

    @property
    def extension(self) -> str:
        """The file extension of the feed's source files."""
        return ".csv.gz" if self.gzipped else f".{self.format}"

    @property
    def types(self) -> dict[str, str]:
        """The declared columns in order, mapped to their types; untyped columns map to string."""
        return {column.name: column.type or "string" for column in self.columns}

    @property
    def _typed_columns(self) -> dict[str, str]:
        return self.types | {ts.name: "timestamp_ntz" for ts in self.timestamps}

    @property
    def _event_time_sources(self) -> tuple[str, ...]:
        timestamp_sources = {ts.name: ts.columns for ts in self.timestamps}
        return timestamp_sources.get(self.event_time, (self.event_time,))

    @property
    def silver_types(self) -> dict[str, str]:
        """The Silver table schema exposed to readers, as a mapping of column name to type."""
        generated_key_types = {self.key[0]: "string"} if self.generated_key else {}
        return (
            generated_key_types
            | self._typed_columns
            | dict.fromkeys(self.derived_partitions, "int")
        )

    @property
    def derived_partitions(self) -> list[str]:
        """The partition columns that are parts of the event time rather than declared columns."""
        return [name for name in self.partition_by if name not in self._typed_columns]

    @property
    def _always_dated(self) -> bool:
        """Whether every valid row has a non-null event time."""
        not_null_columns = {
            rule.column for rule in self.rules if rule.check == "not_null"
        }
        return self.event_time in not_null_columns.union(self.key)

    @property
    def event_time_sql(self) -> str:
        """The SQL expression for the event time after casting; null if the dataset has none."""
        return quoted(self.event_time) if self.event_time else "date(NULL)"

    @property
    def key_fixes_time(self) -> bool:
        """Whether the key determines the event time, so that a merge can prune by event time."""
        key_columns = set(self.types if self.generated_key else self.key)
        return self._always_dated and (
            self.event_time in key_columns or key_columns >= {*self._event_time_sources}
        )

    @property
    def key_fixes_partition(self) -> bool:
        """Whether the key determines the partition and month, so an update cannot move a row."""
        declared_partitions = set(self.partition_by).difference(self.derived_partitions)
        return declared_partitions <= set(self.key) and (
            self.key_fixes_time or not self.event_time
        )

    @property
    def depends_on(self) -> set[str]:
        """The datasets whose Silver tables are referenced by the validation rules."""
        return {rule.dataset for rule in self.rules if rule.dataset}

    def typed_like(self, dtypes: Iterable[tuple[str, str]]) -> "DatasetSpec":
        """Return a copy of the spec in which untyped columns take their types from ``dtypes``."""
        source_types = {
            name: "timestamp_ltz" if t == "timestamp" else t for name, t in dtypes
        }
        columns = (
            replace(c, type=c.type or source_types.get(c.name, ""))
            for c in self.columns
        )
        return replace(self, columns=tuple(columns))

    def with_optional(self, *names: str) -> "DatasetSpec":
        """Return a copy with the given columns marked optional, for files that predate them."""
        columns = (
            replace(c, optional=c.optional or c.name in names) for c in self.columns
        )
        return replace(self, columns=tuple(columns))


def parse_dataset_spec(settings: Mapping[str, Any]) -> DatasetSpec:
    """Build a dataset spec from the parsed contents of its config file."""
    spec_classes = {"columns": ColumnSpec, "timestamps": TimestampSpec, "rules": Rule}
    nested_specs = {
        name: [build_spec(spec_class, entry) for entry in settings.get(name, ())]
        for name, spec_class in spec_classes.items()
    }
    return build_spec(DatasetSpec, {**settings, **nested_specs})


def load_datasets(folder: str | Path = DEFAULT_DATASETS_DIR) -> dict[str, DatasetSpec]:
    """Load all dataset specs in a folder, keyed by name and in dependency order."""
    paths = sorted(
        path for path in Path(folder).iterdir() if path.suffix in CONFIG_SUFFIXES
    )
    specs = [
        parse_dataset_spec(settings)
        for path in paths
        for settings in _read_dataset_settings(path)
    ]
    return {
        spec.name: spec for spec in sort_by_dependencies(_resolve_references(specs))
    }


def _resolve_references(specs: list[DatasetSpec]) -> list[DatasetSpec]:
    """Resolve Silver table paths in rules to dataset names, so those datasets are loaded first."""
    table_paths = [
        path for s in specs for layer, path in s.locations.items() if layer != "run_log"
    ]
    _require_unique("table locations", table_paths)
    dataset_by_path = {f"silver/{spec.name}": spec.name for spec in specs}
    dataset_by_path |= {
        spec.locations["silver"]: spec.name
        for spec in specs
        if "silver" in spec.locations
    }

    def resolve_rule(rule: Rule) -> Rule:
        dataset_name = dataset_by_path.get(rule.location)
        return (
            replace(rule, dataset=dataset_name, location="") if dataset_name else rule
        )

    return [replace(spec, rules=tuple(map(resolve_rule, spec.rules))) for spec in specs]


def _read_dataset_settings(path: Path) -> list[dict[str, Any]]:
    """Read the settings of one dataset, or of several in ``kerbside.config.mappings`` format."""
    config = read_config_file(path)
    if "datasets" in config:
        return [
            to_dataset_settings(name, entry)
            for name, entry in config["datasets"].items()
        ]
    return [config]


def load_rules(path: str | Path) -> tuple[Rule, ...]:
    """Load the ``rules`` section of a config file."""
    return tuple(
        build_spec(Rule, entry) for entry in read_config_file(path).get("rules", ())
    )


def sort_by_dependencies(specs: Iterable[DatasetSpec]) -> list[DatasetSpec]:
    """Sort datasets topologically, so that each comes after those its rules reference."""
    specs = list(specs)
    _require_unique("dataset names", (spec.name for spec in specs))
    specs_by_name = {spec.name: spec for spec in specs}
    graph = {spec.name: spec.depends_on & specs_by_name.keys() for spec in specs}
    try:
        return [specs_by_name[name] for name in TopologicalSorter(graph).static_order()]
    except CycleError as error:
        raise ConfigError(
            f"datasets depend on each other: {' > '.join(error.args[1])}"
        ) from None
