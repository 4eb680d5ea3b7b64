"""Data lake layout: maps each layer and table name to its storage location."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from kerbside.config.documents import ConfigError
from kerbside.storage import files
from kerbside.storage.scratch import create_scratch_folder
from kerbside.storage.table import MissingTableError, Table

LAYERS = (
    "ledger",
    "uploads",
    "bronze",
    "rejected",
    "silver",
    "gold",
    "products",
    "reports",
)
GOLD_NAME = "integrated_taxi_trips"

# If a table has a custom location, this file in its default folder holds the path.
_LOCATION_POINTER = "_location"


@dataclass(frozen=True)
class Lake:
    """All persisted state of one deployment. Each accessor opens the latest version of its table."""

    spark: SparkSession
    root: str

    def path(self, *names: str) -> str:
        return files.join(self.root, *names)

    def location(self, layer: str, name: str) -> str:
        """Return a table's custom location if it has one, otherwise its default under the root."""
        pointer_path = self.path(layer, name, _LOCATION_POINTER)
        has_custom_location = files.exists(self.spark, pointer_path)
        path = (
            files.read_text(self.spark, pointer_path)
            if has_custom_location
            else f"{layer}/{name}"
        )
        return files.resolve_path(path, self.root)

    def place(self, layer: str, name: str, path: str) -> None:
        """Set a table's location, absolute or relative to the root. Existing data is never moved."""
        current_path = self.location(layer, name)
        if current_path == files.resolve_path(path, self.root):
            return
        if files.exists(self.spark, self.path(layer, name)):
            raise ConfigError(
                f"{layer} of {name} already lies at {current_path}, not at {path}"
            )
        files.write_text_atomic(
            self.spark, self.path(layer, name, _LOCATION_POINTER), path
        )

    def names(self, layer: str) -> list[str]:
        folders = files.glob_paths(self.spark, self.path(layer), "*")
        return [folder.rpartition("/")[2] for folder in folders]

    def table(self, layer: str, name: str, **table_options) -> Table:
        """Open a table in a layer. ``table_options`` are passed to ``Table`` to configure a new one."""
        return Table(self.spark, self.location(layer, name), **table_options)

    def read_at(self, path: str) -> DataFrame:
        """Read a lake table or plain Parquet from a path, absolute or relative to the root."""
        layer, _, name = path.partition("/")
        path = (
            self.location(layer, name)
            if layer in LAYERS
            else files.resolve_path(path, self.root)
        )
        if not files.exists(self.spark, path):
            raise MissingTableError(f"no table at {path}")
        if files.exists(self.spark, files.join(path, "data")):
            return Table(self.spark, path).read()
        return self.spark.read.parquet(files.escape_glob(path))

    def tables(self, layer: str) -> dict[str, Table]:
        """Return the existing tables in a layer, keyed by name."""
        tables = {name: self.table(layer, name) for name in self.names(layer)}
        return {name: table for name, table in tables.items() if table.exists}

    def bronze(self, dataset: str) -> Table:
        """Open the table of raw rows as ingested, with the declared column names."""
        return self.table("bronze", dataset)

    def rejected(self, dataset: str) -> Table:
        """Open the table of rows that failed validation, with their rejection reasons."""
        return self.table("rejected", dataset)

    def silver(self, dataset: str, **table_options) -> Table:
        """Open the table of cleaned, typed rows, deduplicated by key."""
        return self.table("silver", dataset, **table_options)

    def ledger(self, dataset: str) -> Table:
        """Open the table that tracks fully ingested files."""
        return self.table("ledger", dataset)

    def gold(self) -> Table:
        """Open the table of trips enriched with zones, hourly weather and air quality."""
        return self.table("gold", GOLD_NAME, monthly=True)

    def city_air(self) -> Table:
        """Open the table of citywide mean air quality per hour."""
        return self.table("gold", "hourly_city_air", monthly=True)

    def product(self, name: str, *, monthly: bool = False) -> Table:
        """Open a data product: an aggregate table kept up to date for consumers."""
        return self.table("products", name, monthly=monthly)

    def report(self, name: str) -> Table:
        """Open the table holding a report's most recently published rows."""
        return self.table("reports", name)


def create_scratch_lake(spark: SparkSession) -> Lake:
    """Create an empty lake in scratch space that lasts until the application exits."""
    return Lake(spark, create_scratch_folder(spark))
