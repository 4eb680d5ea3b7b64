"""Tests that table writes are atomic and modify only the targeted data."""

from pathlib import Path

import pytest
from pyarrow import parquet

from kerbside.frames import create_local_df
from kerbside.functions.clock import Month
from kerbside.storage import table as tables
from kerbside.storage.scratch import materialize, get_shared_folder
from kerbside.storage.table import MissingTableError, Table
from kerbside.storage.versions import ConcurrentWriteError, VersionLog
from tests.comparison import collect_sorted_rows

JANUARY, FEBRUARY, MARCH = (Month(2024, month) for month in (1, 2, 3))


@pytest.fixture
def rows(spark):
    """Return a factory that builds a DataFrame from (month, value) pairs."""
    schema = "year int, month int, value string"
    return lambda *pairs: create_local_df(
        spark, [(2024, *pair) for pair in pairs], schema
    )


@pytest.fixture
def table(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path / "a table"), monthly=True)
    table.append(rows((1, "a"), (2, "b"), (3, "c")))
    return table


def read_stored_rows(table: Table) -> list[tuple]:
    return collect_sorted_rows(Table(table.spark, table.path).read(), "month", "value")


def test_missing_table_has_zero_count_and_raises_on_read(lake):
    assert lake.gold().count() == 0
    with pytest.raises(MissingTableError):
        lake.gold().read()


def test_empty_table_preserves_columns(table, rows):
    assert table.overwrite(rows()) == 0
    assert (table.read().columns, read_stored_rows(table)) == (
        ["year", "month", "value"],
        [],
    )


def test_replace_months_overwrites_or_clears_only_target_partitions(table, rows):
    march_files = table.read([MARCH]).inputFiles()
    table.replace_months(rows((2, "new")), [JANUARY, FEBRUARY])
    assert read_stored_rows(table) == [(2, "new"), (3, "c")]
    assert table.read([MARCH]).inputFiles() == march_files
    assert (table.months, table.changed_since(1)) == (
        {FEBRUARY, MARCH},
        {JANUARY, FEBRUARY},
    )
    assert [Path(folder).name for folder in table.unused_folders()] == [
        "month=1",
        "month=2",
    ]


@pytest.mark.parametrize("month", [3, None])
def test_replace_months_raises_on_rows_outside_target_partitions(table, rows, month):
    rows_before = read_stored_rows(table)
    with pytest.raises(ValueError, match="month"):
        table.replace_months(rows((1, "new"), (month, "stray")), [JANUARY])
    assert read_stored_rows(table) == rows_before


def test_failed_write_leaves_table_unchanged(table):
    rows_before = read_stored_rows(table)
    failing_expr = "if(month = 3, raise_error('disk full'), value) AS value"
    with pytest.raises(Exception, match="disk full"):
        table.overwrite(table.read().selectExpr("year", "month", failing_expr))
    assert read_stored_rows(table) == rows_before


def test_reader_keeps_snapshot_when_table_is_overwritten_from_itself(table):
    snapshot_df = table.read()
    table.overwrite(snapshot_df.filter("month = 1"))
    assert (snapshot_df.count(), table.count(), table.at(1).count()) == (3, 1, 3)
    assert table.changed_since(1) is None


def test_append_with_same_tag_replaces_previous_attempt(table, rows):
    table.append(rows((1, "first try")), tag="load")
    assert table.only_grew_since(1)
    table.append(rows((1, "retry")), tag="load")
    assert collect_sorted_rows(table.written_since(1), "value") == [("retry",)]
    assert table.count() == 4 and not table.only_grew_since(2)


def test_append_evolves_schema_without_rewriting_files(spark, lake):
    bronze = lake.bronze("meters")
    bronze.append(create_local_df(spark, [(1, 5)], "level bigint, code int"))
    initial_files = set(bronze.read().inputFiles())
    bronze.append(
        create_local_df(
            spark, [("new", 2.5, "x")], "note string, level double, code string"
        )
    )
    assert collect_sorted_rows(bronze.read()) == [(1.0, "5", None), (2.5, "x", "new")]
    assert initial_files < set(bronze.read().inputFiles())


def test_empty_append_commits_only_if_it_adds_a_column(table, rows):
    table.append(rows())
    assert table.version == 1
    table.append(rows().selectExpr("*", "1 AS level"))
    assert table.columns == ["year", "month", "value", "level"]


def test_second_concurrent_writer_fails(spark, table, rows):
    concurrent_writer = Table(spark, table.path)
    table.overwrite(rows((1, "first")))
    with pytest.raises(ConcurrentWriteError):
        concurrent_writer.append(rows((1, "second")))
    assert read_stored_rows(table) == [(1, "first")]


def test_version_log_finds_latest_version_at_any_length(spark, tmp_path):
    version_log = VersionLog(spark, str(tmp_path))
    for version in range(18):
        assert version_log.latest() == version
        version_log.publish(version + 1, {})


def test_scratch_tables_are_written_to_shared_checkpoint_dir(spark):
    [file] = materialize(spark.range(1, numPartitions=1)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert (checkpoint_dir or get_shared_folder(spark)).removeprefix("file:") in file


def test_small_appends_are_compacted_without_affecting_change_tracking(
    table, rows, monkeypatch
):
    monkeypatch.setattr(tables, "APPENDS_PER_FOLD", 3)
    for n in range(12):
        previous_version = table.version
        table.append(rows((2, f"{n:02d}")), tag=f"load {n}")
        assert table.only_grew_since(previous_version) and table.changed_since(
            previous_version
        ) == {FEBRUARY}
    assert collect_sorted_rows(table.written_since(previous_version), "value") == [
        ("11",)
    ]
    assert len({Path(file).parent for file in table.read([FEBRUARY]).inputFiles()}) <= 5
    table.append(rows((2, "11")), tag="load 11")
    assert read_stored_rows(table) == [
        (1, "a"),
        *((2, f"{n:02d}") for n in range(12)),
        (2, "b"),
        (3, "c"),
    ]


def test_unpartitioned_table_is_compacted(lake, rows, monkeypatch):
    monkeypatch.setattr(tables, "APPENDS_PER_FOLD", 3)
    for n in range(4):
        lake.ledger("meters").append(rows((n, "a")))
    ledger_df = lake.ledger("meters").read()
    assert (
        ledger_df.count(),
        len({Path(file).parent for file in ledger_df.inputFiles()}),
    ) == (4, 2)


def test_sorted_column_uses_delta_encoding(spark, lake):
    table = lake.silver("meters", sort_by=["seen"])
    table.append(spark.range(3000, numPartitions=1).selectExpr("id DIV 3 AS seen"))
    [file] = Path(table.path).rglob("*.parquet")
    assert (
        "DELTA_BINARY_PACKED"
        in parquet.read_metadata(file).row_group(0).column(0).encodings
    )
    assert collect_sorted_rows(table.read()) == [(n // 3,) for n in range(3000)]
