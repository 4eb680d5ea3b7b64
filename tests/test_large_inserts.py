"""Tests that inserts compare surrogate keys exactly without shuffling existing rows' hashes."""

from dataclasses import replace

import pytest

from kerbside.config.feeds import TRIPS
from kerbside.operators import arranging
from kerbside.operators.dedup import with_surrogate_key
from kerbside.operators.merge import merge
from kerbside.operators.validation import cast_columns
from kerbside.storage.lake import Lake
from kerbside.storage.table import Table
from tests.comparison import collect_sorted_rows
from tests.samples import SPECS, make_raw_df, trip
from tests.test_blocks import measure_shuffle_bytes

SPEC = SPECS[TRIPS]
RETYPED_COLUMNS = tuple(
    replace(c, type="double") if c.type == "int" else c for c in SPEC.columns
)
PREVIOUS_SPECS = {
    "another order": replace(SPEC, columns=SPEC.columns[::-1]),
    "other types": replace(SPEC, columns=RETYPED_COLUMNS),
    "a column less": replace(SPEC, columns=SPEC.columns[:-1]),
}


def build_typed_trip_df(spark, spec):
    return cast_columns(make_raw_df(spark, spec, [trip()]), spec).drop(
        "unreadable_columns"
    )


def test_shuffle_bytes_per_existing_trip_are_under_half_the_hash_size(
    lake, monkeypatch
):
    session = lake.spark.newSession()
    row_count = 10_000
    shuffle_bytes = []
    session.conf.set("spark.sql.adaptive.enabled", False)
    table = Lake(session, lake.root).silver(TRIPS, monthly=True)
    trip_df = build_typed_trip_df(session, SPEC)
    fares_df = session.range(row_count, numPartitions=2).selectExpr(
        "id / 10 AS fare_amount"
    )
    merge(
        table, fares_df.crossJoin(trip_df.drop("fare_amount").hint("broadcast")), SPEC
    )
    original_append = Table.append

    def spy_append(table, df, **options) -> int:
        shuffle_bytes.extend(measure_shuffle_bytes(df))
        return original_append(table, df, **options)

    monkeypatch.setattr(arranging, "MIN_ROWS_FOR_BLOCKS", row_count)
    monkeypatch.setattr(Table, "append", spy_append)
    assert merge(table, trip_df, SPEC).inserted == 0
    assert 0 < sum(shuffle_bytes) < 16 * row_count


@pytest.mark.parametrize("earlier", PREVIOUS_SPECS.values(), ids=PREVIOUS_SPECS)
def test_surrogate_keys_from_previous_schema_are_compared_as_stored(
    spark, lake, earlier
):
    table, keys = lake.silver(TRIPS, monthly=True), []
    for spec in (earlier, SPEC):
        assert merge(table, build_typed_trip_df(spark, spec), spec).inserted == 1
        keys += collect_sorted_rows(
            with_surrogate_key(build_typed_trip_df(spark, spec), spec), "record_id"
        )
    assert merge(table, build_typed_trip_df(spark, earlier), earlier).inserted == 0
    assert collect_sorted_rows(table.read(), "record_id") == sorted(keys)
