"""Replay an archive through the production jobs into an isolated lake, optionally in stages."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from kerbside.archive.tables import Archive, repartition_small_csv
from kerbside.config.feeds import FEEDS, ZONES
from kerbside.config.spec import DatasetSpec, load_datasets
from kerbside.frames import run_in_parallel, without_write_sort
from kerbside.operators.merge import MergeResult
from kerbside.plans.gold import refresh_gold
from kerbside.plans.ingest import backfill, ingest
from kerbside.plans.run import for_each_dataset, run_load
from kerbside.sources.discovery import get_landing_folder
from kerbside.sources.raw_files import get_reader_options
from kerbside.storage import files
from kerbside.storage.lake import Lake
from kerbside.storage.run_log import LoadCounters
from kerbside.storage.scratch import create_scratch_folder

# Default cutoff: batches up to and including this one are historical, and later ones are new.
LAST_HISTORICAL_BATCH = 3

# Consecutive lines of a file kept in one partition when a small table is repartitioned for restore.
_LINES_PER_PART = 50_000

# Maps each dataset to replay to a SQL predicate that selects its archived rows.
BatchSelection = Mapping[str, str]


def select_all_batches(*names: str) -> BatchSelection:
    """Select all batches of the named datasets (all four by default)."""
    return dict.fromkeys(names or FEEDS, "true")


def select_historical_batches(
    *names: str, through: int = LAST_HISTORICAL_BATCH
) -> BatchSelection:
    """Select batches up to and including ``through``. Zones are master data, so select them all."""
    return {
        n: "true" if n == ZONES else f"batch_no <= {through}" for n in names or FEEDS
    }


def select_remaining_batches(
    *names: str, after: int = LAST_HISTORICAL_BATCH
) -> BatchSelection:
    """Select the batches that ``select_historical_batches`` excludes."""
    return {name: f"batch_no > {after}" for name in names or FEEDS if name != ZONES}


def unpacked(spec: DatasetSpec) -> DatasetSpec:
    """Return the spec for reading restored files, whose CSV fields may contain line breaks."""
    if spec.format != "csv":
        return spec
    return replace(spec, options={**spec.options, "multiLine": True, "lineSep": "\n"})


def restore_to_landing(df: DataFrame, spec: DatasetSpec, landing: str) -> None:
    """Write archived rows back to a landing area, unchanged, in the feed's file format.

    Each source file becomes a directory in which every task writes its own part file, so a very
    large file is never written or read by a single task. A table with no ``source_file`` column is
    written as is.
    """
    codec = "zstd" if spec.format == "parquet" else "gzip" if spec.gzipped else "none"
    if "source_file" not in df.columns:
        df.write.save(
            get_landing_folder(spec, landing), spec.format, "append", compression=codec
        )
        return
    with_file_id_df = df.selectExpr("*", "xxhash64(batch_no, source_file) AS file")
    whitespace_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    repartitioned_df = repartition_small_csv(
        with_file_id_df, spec, by=f"(file, line_id DIV {_LINES_PER_PART})"
    )
    writer = without_write_sort(repartitioned_df).write.option("compression", codec)
    writer = writer.options(**get_reader_options(unpacked(spec)), **whitespace_options)
    writer.save(
        get_landing_folder(spec, landing), spec.format, "append", partitionBy="file"
    )


class ReplayEnvironment:
    """An initially empty landing area and lake in scratch space, loaded from an archive.

    CSV files are gzipped because plain text can be dozens of times larger than the archived data.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        specs: Mapping[str, DatasetSpec] | None = None,
    ) -> None:
        self.archive = Archive(spark, folder)
        self.specs = {
            name: replace(unpacked(spec), gzipped=spec.format == "csv")
            for name, spec in (specs or load_datasets()).items()
        }
        root = create_scratch_folder(spark)
        self.landing = files.join(root, "landing")
        self.lake = Lake(spark, files.join(root, "lake"))

    def deliver(self, selection: BatchSelection) -> None:
        """Write the selected rows to the landing area as raw files."""

        def restore_dataset(spec: DatasetSpec) -> None:
            restore_to_landing(
                self.archive.as_delivered(spec).filter(selection[spec.name]),
                spec,
                self.landing,
            )

        run_in_parallel(
            self.lake.spark, restore_dataset, map(self.specs.get, selection)
        )

    def ingest(self, *names: str) -> dict[str, LoadCounters]:
        """Ingest new files for the named datasets."""

        def ingest_dataset(spec: DatasetSpec) -> LoadCounters:
            return ingest(self.lake, spec, self.landing)

        return for_each_dataset(self.lake, map(self.specs.get, names), ingest_dataset)

    def run_load(self) -> dict[str, LoadCounters]:
        """Run the main load job."""
        return run_load(self.lake, self.landing, self.specs.values())

    def backfill(
        self, selection: BatchSelection, known: Mapping[str, DataFrame] | None = None
    ) -> dict[str, MergeResult]:
        """Merge the selected rows directly into Silver, using the archive in place of Bronze."""

        def backfill_dataset(spec: DatasetSpec) -> MergeResult:
            raw_df = self.archive.raw_rows(spec).filter(selection[spec.name])
            return backfill(self.lake, spec, repartition_small_csv(raw_df, spec), known)

        return for_each_dataset(
            self.lake, map(self.specs.get, selection), backfill_dataset
        )


def build_gold_lake(spark: SparkSession, folder: str) -> Lake:
    """Build a scratch lake with the Silver and Gold tables for an entire archive."""
    replay = ReplayEnvironment(spark, folder)
    replay.backfill(select_all_batches())
    refresh_gold(replay.lake)
    return replay.lake
