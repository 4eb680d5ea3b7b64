"""Tests that upserts copy unmatched existing rows without a shuffle, regardless of batch size."""

import pytest

from kerbside.config.feeds import AIR_QUALITY
from kerbside.operators import arranging, merge
from kerbside.storage.lake import Lake
from kerbside.storage.table import Table
from tests.comparison import collect_sorted_rows
from tests.samples import air, populate_silver

MEASUREMENT_TIMES = [
    f"2024-01-{day} {hour:02d}:00" for day in (15, 16, 17) for hour in range(10)
]
CORRECTED_ROWS = [
    air(time, sample_measurement="9", batch_no=2) for time in MEASUREMENT_TIMES[::10]
]


@pytest.fixture(autouse=True)
def everything_counts_as_large(monkeypatch):
    monkeypatch.setattr(merge, "MIN_SPARED_BYTES", 0)
    monkeypatch.setattr(merge, "MAX_BROADCAST_KEYS", 0)


def test_only_existing_rows_matching_incoming_keys_are_shuffled(lake, monkeypatch):
    populate_silver(lake, air_quality=[*map(air, MEASUREMENT_TIMES)])
    original_reduce = merge.reduced_for_writing
    shuffled_counts = []

    def spy_reduce(df, *args):
        shuffled_counts.append(df.filter("_stored").count())
        return original_reduce(df, *args)

    monkeypatch.setattr(merge, "reduced_for_writing", spy_reduce)
    populate_silver(
        lake, air_quality=[*CORRECTED_ROWS, air("2024-02-01 00:00", batch_no=2)]
    )
    assert shuffled_counts == [len(CORRECTED_ROWS)]
    actual = collect_sorted_rows(
        lake.silver(AIR_QUALITY).read(),
        "string(observation_timestamp)",
        "sample_measurement",
    )
    expected = [
        (f"{time}:00", 8.0 if n % 10 else 9.0)
        for n, time in enumerate(MEASUREMENT_TIMES)
    ]
    assert actual == [*expected, ("2024-02-01 00:00:00", 8.0)]


def test_copied_rows_are_sorted_in_small_partitions_regardless_of_split_size(
    lake, monkeypatch
):
    lake = Lake(lake.spark.newSession(), lake.root)
    lake.spark.conf.set("spark.sql.files.minPartitionNum", 1)
    lake.spark.conf.set("spark.sql.files.maxPartitionBytes", "1g")
    populate_silver(lake, air_quality=[*map(air, MEASUREMENT_TIMES)])
    original_replace_partitions = Table.replace_partitions
    rows_per_task = []

    def spy_replace_partitions(table, df, *args, **kwargs):
        result = original_replace_partitions(table, df, *args, **kwargs)
        copied_df = df.selectExpr("batch_no", "spark_partition_id() AS task").filter(
            "batch_no = 1"
        )
        rows_per_task.extend(
            collect_sorted_rows(copied_df.groupBy("task").count(), "count")
        )
        return result

    monkeypatch.setattr(arranging, "_SPAN_BYTES", 4096, raising=False)
    monkeypatch.setattr(Table, "replace_partitions", spy_replace_partitions)
    populate_silver(lake, air_quality=CORRECTED_ROWS)
    assert rows_per_task == 3 * [(9,)]
    assert lake.spark.conf.get("spark.sql.files.maxPartitionBytes") == "1g"
