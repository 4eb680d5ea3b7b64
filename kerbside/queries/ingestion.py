"""Queries that ingest the archived files and report valid rows, rejected rows and load metrics."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from kerbside.analytics.audits import reject_reasons
from kerbside.archive.replay import ReplayEnvironment, select_all_batches
from kerbside.archive.tables import repartition_small_csv
from kerbside.archive.views import ArchiveViews
from kerbside.config.documents import DEFAULT_CONFIG_DIR
from kerbside.config.feeds import AIR_QUALITY, FEEDS, TRIPS, WEATHER, ZONES
from kerbside.config.spec import LINEAGE_COLUMNS, VALIDATION_COLUMNS, load_rules
from kerbside.frames import aggregate, run_in_parallel, union_with_label
from kerbside.operators import accounting, profiling
from kerbside.operators.dedup import aggregate_by_key, with_surrogate_key
from kerbside.operators.validation import clean_text, filter_rejected_rows, cast_columns
from kerbside.plans.ingest import read_silver
from kerbside.storage.lake import create_scratch_lake


def _ingest_dataset(spark: SparkSession, folder: str, name: str) -> DataFrame:
    replay = ReplayEnvironment(spark, folder)

    def prepare_dataset(dataset: str) -> None:
        replay.deliver(select_all_batches(dataset))
        if dataset != name:
            replay.ingest(dataset)

    # Ingest the reference datasets needed for validation while the target's files are staged.
    run_in_parallel(spark, prepare_dataset, (*replay.specs[name].depends_on, name))
    replay.ingest(name)
    return read_silver(replay.lake, replay.specs[name])


def ingest_taxi_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest zone files through Bronze and return Silver with the latest row per zone."""
    return _ingest_dataset(spark, folder, ZONES)


def ingest_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest weather files through Bronze and return Silver with the latest valid row per hour."""
    return _ingest_dataset(spark, folder, WEATHER).selectExpr(
        "observation_timestamp", "* EXCEPT (observation_timestamp)"
    )


def ingest_air_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest air quality files through Bronze and return Silver with all corrections applied."""
    return _ingest_dataset(spark, folder, AIR_QUALITY)


def ingest_taxi_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest zone and trip files through Bronze and return the valid, deduplicated Silver trips."""
    return _ingest_dataset(spark, folder, TRIPS)


def _quarantine_dataset(spark: SparkSession, folder: str, name: str) -> DataFrame:
    quarantine_table = create_scratch_lake(spark).rejected(name)
    quarantine_table.append(
        filter_rejected_rows(ArchiveViews(spark, folder).checked(name))
    )
    return quarantine_table.read()


def rejected_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid trips and return them with all rejection reasons."""
    excluded_columns = ("file_no", "line_id", "source_file", "unreadable_columns")
    return _quarantine_dataset(spark, folder, TRIPS).drop(*excluded_columns)


def rejected_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid weather rows and return them with the failing columns and rules."""
    output_columns = ("line_id", "observation_timestamp", "rhum", "prcp", "snwd")
    return _quarantine_dataset(spark, folder, WEATHER).select(
        *output_columns, *VALIDATION_COLUMNS
    )


def rejected_air_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid air quality rows and return them with the failing columns and rules."""
    output_columns = (
        "line_id",
        "site_num",
        "observation_timestamp",
        "sample_measurement",
    )
    return _quarantine_dataset(spark, folder, AIR_QUALITY).select(
        *output_columns, *VALIDATION_COLUMNS
    )


def reject_reason_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count rejected rows per dataset and rule to show what needs fixing upstream."""
    views = ArchiveViews(spark, folder)
    reasons = {
        name: reject_reasons(filter_rejected_rows(views.checked(name)))
        for name in FEEDS
    }
    return union_with_label(reasons, "dataset_name")


def batch_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Count each batch's raw rows by outcome: rejected, duplicate, new or already stored."""
    views = ArchiveViews(spark, folder)
    counts = {
        name: accounting.count_outcomes(views.checked(name), views.specs[name])
        for name in FEEDS
    }
    return union_with_label(counts, "dataset_name")


def text_cleaning_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile how cleaning and casting affect each raw weather and air quality column."""
    views = ArchiveViews(spark, folder)
    profiles = {
        spec.name: profiling.profile_cleaning(
            repartition_small_csv(views.raw(spec.name), spec), spec
        )
        for spec in map(views.specs.get, (WEATHER, AIR_QUALITY))
    }
    return union_with_label(profiles, "dataset_name")


def trip_record_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row count and batch range per surrogate key for all raw trips, valid or not."""
    views = ArchiveViews(spark, folder)
    spec = views.specs[TRIPS]
    return aggregate(
        with_surrogate_key(cast_columns(views.raw(TRIPS), spec), spec),
        spec.key,
        copies="count(*)",
        first_batch="min(batch_no)",
        last_batch="max(batch_no)",
    )


def configured_rule_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the raw trips per batch that the stricter candidate rules would reject."""
    views = ArchiveViews(spark, folder)
    trips_df = clean_text(views.raw(TRIPS), views.specs[TRIPS])
    rules = load_rules(DEFAULT_CONFIG_DIR / "strict_trip_rules.toml")
    reference_dfs = {
        rule.dataset: views.silver(rule.dataset) for rule in rules if rule.dataset
    }
    return profiling.count_rule_failures(trips_df, rules, reference_dfs)


def unknown_zone_references(spark: SparkSession, folder: str) -> DataFrame:
    """Return the location IDs in raw trips that are missing from the zone lookup."""
    views = ArchiveViews(spark, folder)
    unmatched_df = profiling.find_unknown_values(
        views.raw(TRIPS), views.specs[TRIPS], views.known(TRIPS)
    )
    return unmatched_df.withColumnsRenamed(
        {"value": "location_id", "row_count": "trip_rows"}
    )


def dedup_without_key(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate cleaned air quality rows on all data columns and count their occurrences."""
    views = ArchiveViews(spark, folder)
    keyless_spec = replace(views.specs[AIR_QUALITY], key=())
    cleaned_df = clean_text(views.raw(AIR_QUALITY).drop(*LINEAGE_COLUMNS), keyless_spec)
    return aggregate_by_key(cleaned_df, keyless_spec, copies="count(*)")
