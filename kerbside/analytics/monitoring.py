"""Operational reports built from the run log."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from kerbside.frames import aggregate
from kerbside.functions.means import rounded_mean, mean_state
from kerbside.storage.run_log import FAILED, SUCCESS

_RUN_KEY = ("ingestion_timestamp", "dataset_name")


def validation_failures(log: DataFrame) -> DataFrame:
    """Return total validation failures per dataset across all runs, in descending order."""
    totals_df = aggregate(
        log, ["dataset_name"], total_validation_failures="sum(validation_failures)"
    )
    return totals_df.orderBy(desc("total_validation_failures"))


def mean_run_time(log: DataFrame) -> DataFrame:
    """Return the mean duration of successful runs per dataset, slowest first."""
    successful_runs_df = log.filter(f"status = '{SUCCESS}'")
    return (
        aggregate(
            successful_runs_df,
            ["dataset_name"],
            times=mean_state("execution_time_seconds"),
        )
        .selectExpr(
            "dataset_name", f"{rounded_mean('times')} AS avg_execution_time_seconds"
        )
        .orderBy(desc("avg_execution_time_seconds"))
    )


def rejected_per_run(log: DataFrame) -> DataFrame:
    """Return the processed and rejected row counts of each run, ordered by timestamp."""
    return log.select(*_RUN_KEY, "processed_records", "rejected_records").orderBy(
        *_RUN_KEY
    )


def run_time_trend(log: DataFrame) -> DataFrame:
    """Return the duration of each run, ordered by dataset and then timestamp."""
    return log.select(*_RUN_KEY, "execution_time_seconds").orderBy(*reversed(_RUN_KEY))


def run_summary(log: DataFrame) -> DataFrame:
    """Return each run's schema version, counters, duration and status, ordered by timestamp."""
    return log.selectExpr(
        *_RUN_KEY,
        "schema_version",
        "processed_records",
        "inserted_records",
        "duplicate_records",
        "rejected_records",
        "validation_failures",
        "round(execution_time_seconds, 2) AS execution_time_seconds",
        "status",
    ).orderBy(*_RUN_KEY)


def failed_runs(log: DataFrame) -> DataFrame:
    """Return failed runs with their error messages, ordered by timestamp."""
    return (
        log.filter(f"status = '{FAILED}'")
        .select(*_RUN_KEY, "error_message")
        .orderBy(*_RUN_KEY)
    )


def dataset_health(log: DataFrame) -> DataFrame:
    """Summarize runs, failures and run time per dataset. ``log`` may be a streaming DataFrame."""
    return aggregate(
        log,
        ["dataset_name"],
        runs="count(*)",
        failed_runs=f"count_if(status = '{FAILED}')",
        total_validation_failures="sum(validation_failures)",
        avg_execution_time_seconds=f"avg(if(status = '{SUCCESS}', execution_time_seconds, NULL))",
        last_run_at="max(ingestion_timestamp)",
    )


REPORTS = {
    "monitor_validation_failures": validation_failures,
    "monitor_mean_run_time": mean_run_time,
    "monitor_rejected_per_run": rejected_per_run,
    "monitor_run_time_trend": run_time_trend,
    "monitor_run_summary": run_summary,
    "monitor_failed_runs": failed_runs,
}
