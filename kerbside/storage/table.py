"""Versioned Parquet tables with atomic commits.

Overwriting Parquet in place deletes the old files first, so a failed job loses the table and a
reader may see partial data. Instead, each write is staged in a new folder with Spark's standard
writer, then committed by publishing a small manifest listing the folders that make up the table::

    <table>/data/write=<id>/year=2024/month=6/part-*.parquet
    <table>/_versions/3.json

Files are never modified or deleted. The manifest also records which months each version changed,
so that downstream tables can refresh incrementally.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kerbside.config.spec import MONTH_COLUMNS
from kerbside.frames import observe_metrics, union_with_type_widening
from kerbside.functions.clock import Month
from kerbside.functions.sql import quoted, to_ddl_schema
from kerbside.storage import files
from kerbside.storage.versions import VersionLog

# A partition's column values, as strings.
Partition = tuple[str | None, ...]

# This many appends of similar size are compacted into one, unless they are already large.
APPENDS_PER_FOLD = 16
_MAX_ROWS_TO_COMPACT = 50_000_000

# The folder name that Spark uses for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# As fast to write as Spark's default, and 40% smaller for trip data with its hex keys.
# Version 2 pages delta-encode sorted timestamps and store strings separately from their lengths.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.writer.version": "PARQUET_2_0",
}

# Clustering keys are hashed into this many shuffle partitions, so two large keys rarely share a task.
_CLUSTER_SLOTS = 199


def cluster_by_columns(rows: DataFrame, *columns: str) -> DataFrame:
    """Rebalance by the given columns to write few, large files. Spark splits skewed partitions."""
    return rows.hint("rebalance", _CLUSTER_SLOTS, *columns)


def cluster_by_month(rows: DataFrame) -> DataFrame:
    return cluster_by_columns(rows, *MONTH_COLUMNS)


class MissingTableError(LookupError):
    """Raised when a required table has never been written."""


def _parse_partition_path(folder: str) -> Partition:
    values = (segment.partition("=")[2] for segment in folder.split("/"))
    return tuple(
        None if value == _NULL_PARTITION else unquote(value) for value in values
    )


def _partition_to_month(partition: Partition) -> Month:
    return Month(*map(int, partition[:2]))


@dataclass(frozen=True)
class _Write:
    """Metadata for one write's output folder. ``parts`` lists its active partition folders."""

    folder: str
    version: int
    schema: str
    rows: int
    parts: Sequence[str]
    is_whole: bool = True
    tag: str | None = None

    @property
    def folders(self) -> list[str]:
        return (
            [self.folder]
            if self.is_whole
            else [f"{self.folder}/{p}" for p in self.parts]
        )

    @property
    def partitions(self) -> set[Partition]:
        return set(map(_parse_partition_path, self.parts))

    @property
    def size_class(self) -> int:
        return int(math.log(max(self.rows, 1), APPENDS_PER_FOLD))

    def restricted(self, predicate: Callable[[Partition], bool]) -> "_Write":
        parts = [part for part in self.parts if predicate(_parse_partition_path(part))]
        return replace(
            self, parts=parts, is_whole=self.is_whole and parts == self.parts
        )


@dataclass(frozen=True)
class _State:
    """The table state stored in a version's manifest.

    ``changed`` maps each month to the last version that changed it. ``rebuilt`` is the last version
    that may have changed any month, and ``replaced`` is the last one that was not append-only.
    """

    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    writes: Sequence[_Write] = ()
    changed: Mapping[Month, int] = field(default_factory=dict)
    rebuilt: int = 0
    replaced: int = 0
    notes: Mapping[str, Any] = field(default_factory=dict)

    def to_document(self) -> dict[str, Any]:
        schemas = list(dict.fromkeys(write.schema for write in self.writes))
        return vars(self) | {
            "schemas": schemas,
            "writes": [
                asdict(w) | {"schema": schemas.index(w.schema)} for w in self.writes
            ],
            "changed": sorted(self.changed.items()),
        }

    @classmethod
    def from_document(cls, manifest: dict[str, Any]) -> "_State":
        schemas = manifest.pop("schemas")
        writes = [
            _Write(**w | {"schema": schemas[w["schema"]]}) for w in manifest["writes"]
        ]
        changed = {Month(*month): version for month, version in manifest["changed"]}
        return cls(**manifest | {"writes": writes, "changed": changed})


class Table:
    """A handle on one table version: the latest when opened, advancing with each of its own commits.

    A new table is partitioned by the ``partition_by`` columns, or by year and month if ``monthly``,
    and its files are sorted by ``sort_by``. An existing table keeps its partitioning and sort order.

    Writers may attach metadata to a version as ``notes``, such as the input versions it was built
    from. Notes are committed atomically with the data and persist until overwritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        monthly: bool = False,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        version: int | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self._versions = VersionLog(spark, path)
        self.version = self._versions.latest() if version is None else version
        self._state = _State(MONTH_COLUMNS if monthly else partition_by, sort_by)
        if self.exists:
            self._state = _State.from_document(self._versions.read(self.version))
        self.partition_by = tuple(self._state.partition_by)

    def at(self, version: int) -> "Table":
        """Open the table as of an earlier version (time travel)."""
        return Table(
            self.spark, self.path, partition_by=self.partition_by, version=version
        )

    @property
    def monthly(self) -> bool:
        """Whether the leading partition columns are year and month."""
        return self.partition_by[:2] == MONTH_COLUMNS

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def notes(self) -> Mapping[str, Any]:
        return self._state.notes

    @property
    def columns(self) -> list[str]:
        """The column names across all stored schemas, in order of first appearance."""
        schemas = dict.fromkeys(write.schema for write in self._state.writes)
        return list(
            dict.fromkeys(
                name for ddl in schemas for name in StructType.fromDDL(ddl).names
            )
        )

    @property
    def months(self) -> set[Month]:
        """The months that contain data, if the table is partitioned by month."""
        return self._months_in(self._state.writes) or set()

    def changed_since(self, version: int) -> set[Month] | None:
        """Return the months changed after ``version``, or None if any row may have changed."""
        if self._state.rebuilt > version:
            return None
        return {
            month
            for month, last_changed in self._state.changed.items()
            if last_changed > version
        }

    def only_grew_since(self, version: int) -> bool:
        """Return whether later versions were append-only, so ``written_since`` covers all changes."""
        return self._state.replaced <= version

    def read(self, months: Collection[Month] | None = None) -> DataFrame:
        """Read all rows, or only the given months. Other months are pruned before file listing."""
        if months is None:
            return self._scan(self._state.writes)
        self._require_monthly()
        return self.read_partitions(
            lambda partition: _partition_to_month(partition) in months
        )

    def read_partitions(self, predicate: Callable[[Partition], bool]) -> DataFrame:
        return self._scan(write.restricted(predicate) for write in self._state.writes)

    def written_since(self, version: int) -> DataFrame:
        """Read the rows written after ``version``."""
        return self._scan(
            write for write in self._state.writes if write.version > version
        )

    def count(self) -> int:
        return self.read().count() if self.exists else 0

    def append(
        self,
        rows: DataFrame | Iterable[DataFrame],
        *,
        tag: str | None = None,
        notes: Mapping | None = None,
    ) -> int:
        """Append rows, which may add new columns, and return the row count.

        Multiple DataFrames are written sequentially and committed atomically. Rows from a recent
        append with the same ``tag`` are replaced, which makes retries idempotent.
        """
        dfs = [rows] if isinstance(rows, DataFrame) else rows
        new_writes = [self._stage(df, tag) for df in dfs]
        row_count = sum(write.rows for write in new_writes)
        retained_writes = [
            write for write in self._state.writes if tag is None or write.tag != tag
        ]
        columns = {
            name
            for write in new_writes
            for name in StructType.fromDDL(write.schema).names
        }
        if len(retained_writes) < len(self._state.writes):
            self._publish([*retained_writes, *new_writes], None, notes)
        elif row_count or notes or not columns <= set(self.columns):
            retained_writes, compacted_version = self._folded(retained_writes, tag)
            replaced = max(self._state.replaced, compacted_version)
            self._publish(
                [*retained_writes, *new_writes],
                self._months_in(new_writes),
                notes,
                replaced,
            )
        return row_count

    def overwrite(
        self,
        rows: DataFrame,
        *,
        changed: Iterable[Month] | None = None,
        notes: Mapping | None = None,
    ) -> int:
        """Overwrite all rows and return the row count. ``changed`` may list the months that differ."""
        write = self._stage(rows)
        self._publish([write], changed, notes)
        return write.rows

    def replace_months(
        self, rows: DataFrame, months: Iterable[Month], *, notes: Mapping | None = None
    ) -> int:
        """Overwrite all partitions of the given months. See ``replace_partitions``."""
        self._require_monthly()
        months = set(months)
        return self.replace_partitions(
            rows,
            lambda partition: _partition_to_month(partition) in months,
            changed=months,
            notes=notes,
        )

    def replace_partitions(
        self,
        rows: DataFrame,
        replaced: Callable[[Partition], bool],
        *,
        changed: Iterable[Month] | None = None,
        notes: Mapping | None = None,
    ) -> int:
        """Overwrite the partitions matching the ``replaced`` predicate and return the row count.

        A matching partition with no new rows is dropped. Rows in other partitions raise ValueError.
        """
        write = self._stage(rows)
        out_of_scope, *retained_writes = (
            w.restricted(lambda partition: not replaced(partition))
            for w in (write, *self._state.writes)
        )
        if out_of_scope.parts:
            raise ValueError(
                f"rows outside the partitions to replace: {', '.join(out_of_scope.parts)}"
            )
        self._publish([*(w for w in retained_writes if w.parts), write], changed, notes)
        return write.rows

    def unused_folders(self) -> list[str]:
        """List the data folders this version does not reference: replaced data and uncommitted writes.

        They are never deleted here. Deleting them is safe only while no job is using the table.
        """
        depth = len(self.partition_by) + 1
        referenced = {write.folder for write in self._state.writes}
        referenced |= {
            f"{write.folder}/{part}"
            for write in self._state.writes
            for part in write.parts
        }
        all_paths = files.list_partition_folders(
            self.spark, files.join(self.path, "data"), depth
        )
        return [
            path
            for path in all_paths
            if "/".join(path.split("/")[-depth:]) not in referenced
        ]

    def _require_monthly(self) -> None:
        if not self.monthly:
            raise ValueError(f"{self.path} is not partitioned by month")

    def _months_in(self, writes: Iterable[_Write]) -> set[Month] | None:
        partitions = (partition for write in writes for partition in write.partitions)
        return set(map(_partition_to_month, partitions)) if self.monthly else None

    def _stage(self, rows: DataFrame, tag: str | None = None) -> _Write:
        """Write rows to a new folder that stays invisible to readers until it is committed."""
        version = self.version + 1
        depth = len(self.partition_by)
        folder = f"write=v{version}-{uuid4().hex[:12]}"
        path = files.join(self.path, "data", folder)
        observed_df, get_metrics = observe_metrics(rows, rows="count(*)")
        if self._state.sort_by:
            observed_df = observed_df.sortWithinPartitions(
                *self.partition_by, *self._state.sort_by
            )
        delta_encoding_options = {
            f"parquet.enable.dictionary#{c}": False for c in self._state.sort_by
        }
        writer = observed_df.write.options(**_PARQUET_OPTIONS, **delta_encoding_options)
        writer.parquet(path, partitionBy=self.partition_by)
        partition_paths = (
            files.list_partition_folders(self.spark, path, depth) if depth else []
        )
        parts = ["/".join(p.split("/")[-depth:]) for p in partition_paths]
        write = _Write(
            folder,
            version,
            to_ddl_schema(rows.dtypes),
            get_metrics()["rows"],
            parts,
            tag=tag,
        )
        if self.monthly and any(
            None in partition[:2] for partition in write.partitions
        ):
            raise ValueError(f"{self.path} takes no rows without a year and month")
        return write

    def _folded(
        self, writes: list[_Write], next_tag: str | None
    ) -> tuple[list[_Write], int]:
        """Compact small writes. Return the resulting writes and the highest version compacted, or 0.

        Compaction is size-tiered, so each row is rewritten only a few times. A tagged write is
        skipped until a load with a different tag shows that it will not be retried.
        """
        candidates = [
            w
            for w in writes
            if w.rows < _MAX_ROWS_TO_COMPACT and (next_tag or not w.tag)
        ]
        tier_counts = Counter(write.size_class for write in candidates)
        to_compact = [
            write
            for write in candidates
            if tier_counts[write.size_class] >= APPENDS_PER_FOLD
        ]
        if not to_compact:
            return writes, 0
        max_version = max(write.version for write in to_compact)
        compacted = self._stage(
            cluster_by_columns(self._scan(to_compact), *self.partition_by)
        )
        return [
            *(w for w in writes if w not in to_compact),
            replace(compacted, version=max_version),
        ], max_version

    def _publish(
        self,
        writes: list[_Write],
        changed: Iterable[Month] | None,
        notes: Mapping | None,
        replaced: int | None = None,
    ) -> None:
        version = self.version + 1
        state = replace(
            self._state,
            writes=writes,
            changed={**self._state.changed, **dict.fromkeys(changed or (), version)},
            rebuilt=version if changed is None else self._state.rebuilt,
            replaced=version if replaced is None else replaced,
            notes={**self.notes, **(notes or {})},
        )
        self._versions.publish(version, state.to_document())
        self.version, self._state = version, state

    def _scan(self, writes: Iterable[_Write]) -> DataFrame:
        """Union one Parquet scan per distinct schema. Columns missing from older rows are null."""
        if not self.exists:
            raise MissingTableError(f"no table at {self.path}")
        data_path = files.join(self.path, "data")
        paths_by_schema = defaultdict(
            list, {write.schema: [] for write in self._state.writes}
        )
        for write in writes:
            paths_by_schema[write.schema] += [
                files.escape_glob(files.join(data_path, f)) for f in write.folders
            ]
        scans = [
            self.spark.read.schema(f"{schema}, `write` string")
            .option("basePath", data_path)
            .parquet(*folders)
            .selectExpr(*map(quoted, StructType.fromDDL(schema).names))
            for schema, folders in paths_by_schema.items()
        ]
        return union_with_type_widening(scans)
