"""Monitoring reports on the archived run log."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.analytics import monitoring
from kerbside.analytics.runs import run_monitoring
from kerbside.archive.tables import Archive
from kerbside.frames import union_with_label
from kerbside.storage.lake import create_scratch_lake


def _read_archived_run_log(spark: SparkSession, folder: str) -> DataFrame:
    return Archive(spark, folder).table("run_log")


def monitoring_report_run(spark: SparkSession, folder: str) -> DataFrame:
    """Write all six monitoring reports and return the row and dataset counts of each."""
    lake = create_scratch_lake(spark)
    run_monitoring(lake, _read_archived_run_log(spark, folder))
    count_exprs = ("count(*) AS row_count", "count(DISTINCT dataset_name) AS datasets")
    report_counts = {
        name: lake.report(name).read().selectExpr(*count_exprs)
        for name in monitoring.REPORTS
    }
    return union_with_label(report_counts, "report")


def monitor_validation_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Rank datasets by number of validation failures, highest first."""
    return monitoring.validation_failures(_read_archived_run_log(spark, folder))


def monitor_mean_run_time(spark: SparkSession, folder: str) -> DataFrame:
    """Rank datasets by the mean duration of their successful loads, slowest first."""
    return monitoring.mean_run_time(_read_archived_run_log(spark, folder))


def monitor_rejected_per_run(spark: SparkSession, folder: str) -> DataFrame:
    """Return the processed and rejected row counts for each run."""
    return monitoring.rejected_per_run(_read_archived_run_log(spark, folder))


def monitor_run_time_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return the run-over-run trend in load duration for each dataset."""
    return monitoring.run_time_trend(_read_archived_run_log(spark, folder))


def monitor_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the schema version, row counts, duration and status of each run."""
    return monitoring.run_summary(_read_archived_run_log(spark, folder))


def monitor_failed_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the failed runs with their error messages."""
    return monitoring.failed_runs(_read_archived_run_log(spark, folder))
