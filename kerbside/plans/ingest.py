"""Ingest a dataset's new raw files through Bronze into Silver.

A load is safe to retry after a failure at any step. Files are recorded in the ledger last, so a
retry discovers them again. The retry writes Bronze and the rejected table with the same tag, which
replaces the output of the failed attempt, and the merge into Silver is idempotent.
"""

import logging
import time
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from kerbside.config.spec import LINEAGE_COLUMNS, IS_VALID_COLUMN, DatasetSpec
from kerbside.frames import (
    aggregate,
    cached,
    observe_metrics,
    create_local_df,
    with_missing_columns,
)
from kerbside.functions.clock import time_literal
from kerbside.functions.sql import literal, to_ddl_schema
from kerbside.operators.merge import (
    Extent,
    MergeResult,
    prepare_full_write,
    last_batch,
    merge,
)
from kerbside.operators.validation import check, filter_rejected_rows, filter_valid_rows
from kerbside.sources.discovery import (
    FILE_KEY,
    UNREADABLE_REASON_EXPR,
    audit_files,
    filter_data_files,
    list_files,
    find_new_files,
)
from kerbside.sources.raw_files import FILES_PER_SCAN, RawFiles
from kerbside.storage import files, run_log
from kerbside.storage.lake import Lake
from kerbside.storage.run_log import LoadCounters
from kerbside.storage.table import Table

logger = logging.getLogger(__name__)

LEDGER_SCHEMA = "dataset_name string, file_path string, processed_at timestamp_ntz"


@dataclass
class RunMetrics:
    """Status, counters and message for the run log. Each step records its counts on completion."""

    status: str = run_log.NO_NEW_FILES
    counters: LoadCounters = LoadCounters()
    message: str | None = None

    def count(self, **counts: int) -> None:
        self.counters = replace(self.counters, **counts)


@dataclass(frozen=True)
class Ticket:
    """A load's batch assignment, numbered after all batches in the preceding Silver version.

    It is committed with the merged rows, so a retry reuses the same assignment.
    """

    tag: str
    batch_no: int
    silver_version: int

    @classmethod
    def draw(cls, silver: Table, tag: str) -> "Ticket":
        last_ticket = silver.notes.get("ticket")
        is_retry = last_ticket and last_ticket["tag"] == tag
        return (
            cls(**last_ticket)
            if is_retry
            else cls(tag, last_batch(silver) + 1, silver.version)
        )

    def stamp(self, rows: DataFrame) -> DataFrame:
        """Fill null ``batch_no`` values with this load's batch number."""
        return rows.fillna({"batch_no": self.batch_no})

    def redeem(
        self,
        silver: Table,
        valid_df: DataFrame,
        spec: DatasetSpec,
        extent: Extent | None = None,
    ) -> MergeResult:
        notes = {"ticket": asdict(self)}
        if not spec.key and not self.silver_version:
            # Without a merge key, the initial load must overwrite to be idempotent.
            return MergeResult(
                inserted=silver.overwrite(
                    prepare_full_write(valid_df, spec), notes=notes
                )
            )
        return merge(silver, valid_df, spec, extent, notes)


def ingest(
    lake: Lake, spec: DatasetSpec, landing: str, files_per_scan: int = FILES_PER_SCAN
) -> LoadCounters:
    """Load a dataset's files that are not yet in its ledger, and log the run even if it fails.

    All pending files form a single load, and their schemas are validated before anything is
    written. Unreadable files remain pending and are reported in the run's message.
    """
    with logged_run(lake, spec) as run:
        ledger = lake.ledger(spec.name)
        pending_df = _find_pending_files(
            list_files(lake.spark, spec, landing), ledger, spec
        )
        run.message = _describe_unreadable_files(pending_df)
        raw_files = RawFiles(
            lake.spark,
            pending_df.filter(f"{UNREADABLE_REASON_EXPR} IS NULL"),
            spec,
            files_per_scan,
        )
        load_files(lake, spec, raw_files, f"load-{ledger.version + 1}", run)
    return run.counters


def load_files(
    lake: Lake, spec: DatasetSpec, raw_files: RawFiles, tag: str, run: RunMetrics
) -> None:
    """Run ``load`` on the given files, if any, then record them in the ledger."""
    if raw_files:
        entries_df = raw_files.listing.selectExpr(
            f"{literal(spec.name)} AS dataset_name",
            "file_path",
            f"{time_literal(run_log.utc_now())} AS processed_at",
        )
        load(lake, spec, raw_files.scans(), tag, run)
        lake.ledger(spec.name).append(entries_df, tag=tag)


def _find_pending_files(
    listing_df: DataFrame, ledger: Table, spec: DatasetSpec
) -> DataFrame:
    if not ledger.exists:
        return filter_data_files(listing_df)
    if not spec.reload_rewritten:
        return find_new_files(listing_df, ledger.read())
    last_loaded_df = aggregate(ledger.read(), FILE_KEY, loaded_at="max(processed_at)")
    joined_df = filter_data_files(listing_df).join(last_loaded_df, FILE_KEY, "left")
    return joined_df.filter("(modified_at <= loaded_at) IS NOT TRUE")


def _describe_unreadable_files(listing_df: DataFrame) -> str | None:
    unreadable_df = listing_df.selectExpr(
        "file_path", f"{UNREADABLE_REASON_EXPR} AS obstacle"
    ).dropna()
    reason_counts = aggregate(
        unreadable_df, ["obstacle"], n="count(*)", example="min(file_path)"
    ).collect()
    messages = (
        f"{n} {reason} file(s) not loaded, such as {path}"
        for reason, n, path in sorted(reason_counts)
    )
    return "; ".join(messages) or None


def audit_landing(lake: Lake, spec: DatasetSpec, landing: str) -> DataFrame:
    """Return a dataset's files with their status: new, loaded, rewritten or missing."""
    ledger = lake.ledger(spec.name)
    entries_df = (
        ledger.read()
        if ledger.exists
        else create_local_df(lake.spark, [], LEDGER_SCHEMA)
    )
    return audit_files(list_files(lake.spark, spec, landing), entries_df)


def read_landing_files(
    spark: SparkSession, spec: DatasetSpec, landing: str
) -> DataFrame:
    """Read the raw rows of all files in a dataset's landing folder, whether loaded or not."""
    listing_df = filter_data_files(list_files(spark, spec, landing))
    if unreadable_message := _describe_unreadable_files(listing_df):
        logger.warning("%s: %s", spec.name, unreadable_message)
    if raw_files := RawFiles(
        spark, listing_df.filter(f"{UNREADABLE_REASON_EXPR} IS NULL"), spec
    ):
        return raw_files.read()
    raise FileNotFoundError(f"no {spec.format} files of {spec.name} below {landing}")


def load(
    lake: Lake, spec: DatasetSpec, scans: Iterable[DataFrame], tag: str, run: RunMetrics
) -> Extent:
    """Append raw rows to Bronze, quarantine the invalid ones and merge the rest into Silver.

    ``tag`` identifies the load; a retry must use the same one. The source is read once: later
    steps read the rows back from Bronze, so all layers see exactly the same input. Records the
    row counts in ``run`` and returns the extent of the valid rows.
    """
    reference_tables = load_reference_tables(lake, spec)
    bronze = lake.bronze(spec.name)
    silver = get_silver_table(lake, spec)
    bronze_version = bronze.version
    ticket = Ticket.draw(silver, tag)
    processed_count = bronze.append(map(ticket.stamp, scans), tag=tag)
    run.count(processed=processed_count)

    raw_df = align_to_declared_columns(bronze.written_since(bronze_version), spec)
    spec = spec.typed_like(raw_df.dtypes)
    checked_df = check(raw_df, spec, reference_tables)
    observed_df, get_metrics = observe_metrics(
        checked_df, **Extent.aggregates(spec, IS_VALID_COLUMN)
    )
    rejected_count = lake.rejected(spec.name).append(
        filter_rejected_rows(observed_df), tag=tag
    )
    run.count(rejected=rejected_count)

    extent = Extent.from_aggregates(get_metrics())
    merge_result = ticket.redeem(silver, filter_valid_rows(checked_df), spec, extent)
    duplicate_count = (
        processed_count - rejected_count - merge_result.inserted - merge_result.updated
    )
    run.count(inserted=merge_result.inserted, duplicates=duplicate_count)
    run.status = run_log.SUCCESS
    return extent


def backfill(
    lake: Lake,
    spec: DatasetSpec,
    rows: DataFrame,
    known: Mapping[str, DataFrame] | None = None,
) -> MergeResult:
    """Validate raw rows that already have batch numbers and merge the valid ones into Silver.

    Bronze is skipped because the raw rows are retained elsewhere. ``known`` holds the reference
    tables for the validation rules and defaults to the stored ones.
    """
    spec = spec.typed_like(rows.dtypes)
    valid_df = filter_valid_rows(
        check(rows, spec, known or load_reference_tables(lake, spec))
    )
    merge_result = merge(get_silver_table(lake, spec), valid_df, spec)
    logger.info(
        "%s: %d keys inserted, %d updated",
        spec.name,
        merge_result.inserted,
        merge_result.updated,
    )
    return merge_result


def merge_increment(
    lake: Lake, spec: DatasetSpec, rows: DataFrame, tag: str
) -> MergeResult:
    """Merge a micro-batch like ``backfill``, but assign a batch number and validate only once."""
    spec, silver = spec.typed_like(rows.dtypes), get_silver_table(lake, spec)
    ticket = Ticket.draw(silver, tag)
    with cached(
        filter_valid_rows(
            check(ticket.stamp(rows), spec, load_reference_tables(lake, spec))
        )
    ) as valid_df:
        return ticket.redeem(silver, valid_df, spec)


def load_reference_tables(lake: Lake, spec: DatasetSpec) -> dict[str, DataFrame]:
    """Read the tables referenced by a dataset's rules. Raise MissingTableError if one is missing."""
    locations = {rule.location for rule in spec.rules if rule.location}
    silver_dfs = {name: lake.silver(name).read() for name in spec.depends_on}
    return silver_dfs | {location: lake.read_at(location) for location in locations}


def get_silver_table(lake: Lake, spec: DatasetSpec) -> Table:
    """Return a dataset's Silver table with the location, partitioning and sort order of its spec."""
    _register_table_locations(lake, spec)
    sort_by = [spec.event_time] if spec.event_time else []
    return lake.silver(spec.name, partition_by=spec.partition_by, sort_by=sort_by)


def _register_table_locations(lake: Lake, spec: DatasetSpec) -> None:
    for layer, path in spec.locations.items():
        is_shared = layer == run_log.LAYER
        lake.place(layer, spec.name, files.join(path, spec.name) if is_shared else path)


def align_to_declared_columns(bronze: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Select the declared and lineage columns of Bronze rows, adding newly declared ones as null."""
    return with_missing_columns(bronze, spec.types).select(
        *spec.types, *LINEAGE_COLUMNS
    )


def read_silver(lake: Lake, spec: DatasetSpec) -> DataFrame:
    """Read a dataset's Silver rows without lineage columns. The result is empty before any load."""
    table = lake.silver(spec.name)
    if not table.exists:
        return create_local_df(lake.spark, [], to_ddl_schema(spec.silver_types.items()))
    return with_later_columns(table.read(), spec).select(*spec.silver_types)


def with_later_columns(rows: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Add null columns for those declared after these Silver rows were written."""
    return with_missing_columns(rows, spec.silver_types)


@contextmanager
def logged_run(
    lake: Lake, spec: DatasetSpec, tag: str | None = None
) -> Iterator[RunMetrics]:
    """Append a row to the run log when the block exits. Exceptions are logged and re-raised.

    Runs with the same ``tag`` are attempts at the same load, whose success is logged only once.
    """
    _register_table_locations(lake, spec)
    run, start = RunMetrics(), time.perf_counter()
    try:
        yield run
    except Exception as error:
        try:
            seconds = time.perf_counter() - start
            run_log.log_run(
                lake, spec, run_log.FAILED, run.counters, seconds, str(error)
            )
        except Exception:
            logger.exception("%s: the failed run could not be logged", spec.name)
        raise
    seconds = time.perf_counter() - start
    run_log.log_run(lake, spec, run.status, run.counters, seconds, run.message, tag)
    logger.info("%s: %s in %.1f s, %s", spec.name, run.status, seconds, run.counters)
    if run.message:
        logger.warning("%s: %s", spec.name, run.message)
