"""Tests that archive rows are written to per-file landing directories without a sort."""

from pyspark.sql import DataFrameWriter

from kerbside.archive.replay import ReplayEnvironment, select_all_batches
from kerbside.config.feeds import TRIPS
from kerbside.plans.ingest import read_landing_files


def test_replay_delivers_all_trips_using_concurrent_writers(
    spark, data_folder, monkeypatch
):
    original_save = DataFrameWriter.save
    writer_limits = []

    def spy_save(writer, *args, **kwargs):
        writer_limits.append(
            int(writer._spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
        )
        original_save(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "save", spy_save)
    replay = ReplayEnvironment(spark, str(data_folder / "sf0.001"))
    replay.deliver(select_all_batches(TRIPS))
    landing_df = read_landing_files(spark, replay.specs[TRIPS], replay.landing)
    assert (
        min(writer_limits) > 1
        and landing_df.count() == replay.archive.table(TRIPS).count()
    )
