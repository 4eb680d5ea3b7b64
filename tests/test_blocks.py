"""Tests that large loads are shuffled as compressed blocks with the same result as a row shuffle."""

import pytest
from pyspark.sql import DataFrame

from kerbside.config.feeds import AIR_QUALITY, TRIPS
from kerbside.operators import arranging, blocks
from kerbside.operators.blocks import repartition_in_blocks
from kerbside.operators.merge import prepare_full_write
from kerbside.operators.validation import cast_columns
from kerbside.storage.lake import Lake
from tests.comparison import get_query_plan, collect_sorted_rows
from tests.samples import SPECS, air, populate_silver, make_raw_df, trip

# Synthetic boundary values for each type, including a string that is not valid UTF-8.
EDGE_CASE_VALUES = {
    "`a.b c`": "0D, -0D, double('nan'), double('-inf'), 4.9E-324D",
    "single": "0F, -0F, float('nan'), 1.1F",
    "tiny": "-128Y, 127Y",
    "task": "9223372036854775807L, -1L",
    "money": "12345678901234567890123456.78BD, -0.01BD",
    "text": "'', ' é😀', string(X'FF00')",
    "bytes": "X'', X'00FF'",
    "flag": "true, false",
    "day": "DATE'0001-01-01', DATE'1582-10-10', DATE'9999-12-31'",
    "wall": "TIMESTAMP_NTZ'0001-01-01 00:00:00.000001', TIMESTAMP_NTZ'2024-03-10 02:30:00'",
    "instant": "timestamp_micros(1730611800000001), timestamp_micros(1730615400000001)",
}
VARYING_COLUMN_EXPRS = {
    TRIPS: {
        "pu_location_id": "abs(hash(id)) % 250L",
        "fare_amount": "abs(hash(-id)) % 900 / 10",
    },
    AIR_QUALITY: {
        "site_num": "string(id % 2000)",
        "sample_measurement": "abs(hash(id)) % 400 / 10",
    },
}


def measure_shuffle_bytes(df: DataFrame) -> list[int]:
    """Execute `df` and return the bytes written by each shuffle. Requires AQE to be disabled."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    node, sizes = execution.executedPlan(), []
    while not node.children().isEmpty():
        if node.nodeName() == "Exchange":
            sizes.append(node.metrics().apply("shuffleBytesWritten").value())
        node = node.children().head()
    return sizes


@pytest.fixture
def session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 500)
    return session


@pytest.mark.parametrize(("name", "sample"), [(TRIPS, trip), (AIR_QUALITY, air)])
def test_large_load_shuffles_once_with_less_than_half_the_bytes(
    session, monkeypatch, name, sample
):
    spec = SPECS[name]
    template_df = cast_columns(make_raw_df(session, spec, [sample()]), spec).drop(
        "unreadable_columns"
    )
    exprs = {
        **VARYING_COLUMN_EXPRS[name],
        spec.event_time: f"timestampadd(SECOND, id, {spec.event_time})",
    }
    replicated_df = session.range(40_000, numPartitions=2).crossJoin(
        template_df.hint("broadcast")
    )
    valid_df = replicated_df.selectExpr(
        *(f"{exprs.get(c, c)} AS {c}" for c in template_df.columns)
    )
    [row_shuffle_bytes] = measure_shuffle_bytes(prepare_full_write(valid_df, spec))
    monkeypatch.setattr(arranging, "MIN_ROWS_FOR_BLOCKS", 40_000)
    [block_shuffle_bytes] = measure_shuffle_bytes(prepare_full_write(valid_df, spec))
    assert block_shuffle_bytes < row_shuffle_bytes / 2


def test_packed_and_unpacked_rows_reach_target_partition_unchanged(
    session, monkeypatch
):
    monkeypatch.setattr(blocks, "_BUFFER_BYTES", 60_000)
    monkeypatch.setattr(blocks, "_MAX_BLOCK_ROWS", 200)
    value_exprs = (
        f"get(array({literals}), int(id % 7)) AS {name}"
        for name, literals in EDGE_CASE_VALUES.items()
    )
    target_expr = (
        "CASE WHEN id % 100 > 1 THEN int(id % 2) WHEN id % 100 = 1 THEN 2 END AS target"
    )
    df = session.range(5000, numPartitions=2).selectExpr(*value_exprs, target_expr)
    actual_df = repartition_in_blocks(df, 4, "target")
    expected_df = df.repartitionById(4, "target")
    assert actual_df.dtypes == df.dtypes and "MapInArrow" in get_query_plan(actual_df)
    compare_exprs = (
        "spark_partition_id()",
        "hex(string(struct(*)))",
        "unix_micros(instant)",
    )
    assert collect_sorted_rows(actual_df, *compare_exprs) == collect_sorted_rows(
        expected_df, *compare_exprs
    )
    assert repartition_in_blocks(df.filter("target > 2"), 4, "target").count() == 0


def test_small_partitions_avoid_block_footer_overhead(session):
    value_exprs = (f"xxhash64(id, {n}) AS value_{n}" for n in range(10))
    df = session.range(400, numPartitions=2).selectExpr(
        "int(id % 20) AS target", *value_exprs
    )
    [row_shuffle_bytes] = measure_shuffle_bytes(df.repartitionById(20, "target"))
    [unpacked_shuffle_bytes] = measure_shuffle_bytes(
        repartition_in_blocks(df, 20, "target")
    )
    assert unpacked_shuffle_bytes < 1.2 * row_shuffle_bytes


def test_unique_timestamps_and_ids_are_delta_encoded(session):
    df = session.range(40_000, numPartitions=2).selectExpr(
        "int(id % 2) AS target", "id", "timestamp_seconds(1700000000 + 7 * id) AS time"
    )
    [shuffle_bytes] = measure_shuffle_bytes(repartition_in_blocks(df, 2, "target"))
    assert shuffle_bytes < 40_000


def test_delta_encoding_is_lossless_with_overflow_and_nulls(session):
    value_expr = "if(id % 9 = 0, NULL, xxhash64(id)) AS `a.b`"
    df = session.range(1000, numPartitions=1).selectExpr("0 AS target", value_expr)
    assert collect_sorted_rows(
        repartition_in_blocks(df, 2, "target"), "`a.b`"
    ) == collect_sorted_rows(df, "`a.b`")


def test_unsupported_types_fall_back_to_row_shuffle(spark):
    df = spark.range(9).selectExpr(
        "int(id % 3) AS target", "make_ym_interval(int(id)) AS age"
    )
    actual_df = repartition_in_blocks(df, 3, "target")
    assert "Arrow" not in get_query_plan(actual_df)
    assert collect_sorted_rows(
        actual_df, "target", "string(age)"
    ) == collect_sorted_rows(df, "target", "string(age)")


def test_inserts_and_upserts_match_between_block_and_row_shuffle(
    spark, tmp_path, monkeypatch
):
    times = [f"2024-0{month}-15 {hour:02d}:00" for month in (1, 2) for hour in range(4)]
    monkeypatch.setattr(arranging, "MAX_SPAN_ROWS", 8)
    monkeypatch.setattr(blocks, "_MIN_BLOCK_ROWS", 2)

    def load_and_collect(min_rows: int) -> list[list[tuple]]:
        monkeypatch.setattr(arranging, "MIN_ROWS_FOR_BLOCKS", min_rows)
        lake = Lake(spark, str(tmp_path / str(min_rows)))
        for batch_no, batch_times in enumerate(
            (times[::2], 2 * times + 9 * times[:1]), start=1
        ):
            trips, readings = (
                [make_row(t, batch_no=batch_no) for t in batch_times]
                for make_row in (trip, air)
            )
            populate_silver(lake, taxi_trips=trips, air_quality=readings)
        return [
            collect_sorted_rows(lake.silver(name).read())
            for name in (TRIPS, AIR_QUALITY)
        ]

    block_results = load_and_collect(0)
    assert [*map(len, block_results)] == [8, 8] and block_results == load_and_collect(
        1000
    )
