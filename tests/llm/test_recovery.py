"""Tests that job results are unchanged when shuffle output is lost mid-run, as on executor loss."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import count
from threading import Event

from pyspark.sql import DataFrame, SparkSession

import corpus_pipeline
from kerbside.archive.tables import Archive
from kerbside.frames import run_in_parallel
from kerbside.llm import queries
from kerbside.llm.chat import format_conversations
from kerbside.llm.chat_audit import compute_conversation_digests
from tests.comparison import collect_sorted_rows


def formatted_digests(spark: SparkSession, folder: str) -> DataFrame:
    return compute_conversation_digests(
        format_conversations(Archive(spark, folder).table("conversations"))
    )


# The full pipeline, plus the five operators that are not pipeline stages.
JOBS = [
    corpus_pipeline.run,
    queries.nearest_neighbours,
    queries.repeated_passages,
    queries.stored_tokens,
    queries.license_report,
    formatted_digests,
]


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[None]:
    """Repeatedly unregister all shuffle output, backing off so every stage eventually completes."""
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = Event()

    def drop_shuffle_output() -> None:
        delays = count(0.3, 0.03)
        while not stop_event.wait(next(delays)):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    with ThreadPoolExecutor(1) as pool:
        pool.submit(drop_shuffle_output)
        try:
            yield
        finally:
            stop_event.set()


def count_retried_stages(spark: SparkSession) -> int:
    tracker = spark.sparkContext.statusTracker()
    jobs = filter(None, map(tracker.getJobInfo, tracker.getJobIdsForGroup()))
    stages = filter(
        None,
        (tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds),
    )
    return sum(stage.currentAttemptId > 0 for stage in stages)


def test_results_are_unchanged_after_shuffle_output_loss(spark, data_folder):
    def compute_checksum(job) -> list[tuple]:
        result_df = job(spark, str(data_folder / "sf0.001"))
        return collect_sorted_rows(result_df, "count(*)", "sum(hash(*))")

    baseline = run_in_parallel(spark, compute_checksum, JOBS)
    assert all(n_rows > 0 for [(n_rows, _)] in baseline)
    with losing_shuffle_output(spark):
        assert run_in_parallel(spark, compute_checksum, JOBS) == baseline
    assert count_retried_stages(spark) > 0
