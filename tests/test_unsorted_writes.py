"""Tests that file-to-file writes skip the pre-write sort."""

from pyspark.sql import DataFrameWriter

from kerbside import frames
from kerbside.frames import without_write_sort
from kerbside.plans.gold import refresh_gold
from kerbside.storage.lake import GOLD_NAME
from tests.comparison import collect_sorted_rows
from tests.samples import populate_silver, trip

MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def test_gold_refresh_uses_concurrent_writers(lake, monkeypatch):
    populate_silver(
        lake, taxi_trips=[trip("2024-01-15 08:10"), trip("2024-02-15 08:10")]
    )
    original_parquet = DataFrameWriter.parquet
    writer_limits = []

    def spy_parquet(writer, path, **kwargs):
        if GOLD_NAME in path:
            writer_limits.append(
                int(writer._spark.conf.get(MAX_CONCURRENT_WRITERS_KEY))
            )
        original_parquet(writer, path, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    refresh_gold(lake)
    assert min(writer_limits) > 1 and collect_sorted_rows(
        lake.gold().read(), "month"
    ) == [(1,), (2,)]


def test_exceeding_open_file_limit_preserves_rows_and_session_state(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(frames, "MAX_OPEN_FILES", 3)
    df = spark.range(100, numPartitions=2).selectExpr("id", "id % 7 AS part")
    table = lake.silver("meters", partition_by=["part"])
    assert table.overwrite(without_write_sort(df)) == 100
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(df)
    assert spark.conf.get(MAX_CONCURRENT_WRITERS_KEY) == "0"
    assert not spark.catalog.listTables("global_temp", "rows_*")
