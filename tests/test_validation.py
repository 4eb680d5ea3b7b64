"""Tests that validation annotates each row with every rule it violates."""

from dataclasses import replace

from kerbside.config.feeds import TRIPS, WEATHER, ZONES
from kerbside.config.spec import Rule
from kerbside.frames import create_local_df
from kerbside.operators.profiling import profile_cleaning, infer_types
from kerbside.operators.validation import check, filter_rejected_rows, filter_valid_rows
from tests.comparison import collect_sorted_rows
from tests.samples import SPECS, make_raw_df, trip, make_weather


def collect_validation_results(validated_df, *extra_columns: str) -> list:
    rows = collect_sorted_rows(
        validated_df, "line_id", "reject_reasons", *extra_columns
    )
    return [row[1:] if extra_columns else row[1] for row in rows]


def test_reject_reasons_and_unreadable_columns_follow_declared_order(spark):
    # Synthetic readings, deliberately corrupted.
    rows = [
        make_weather(rhum="100", prcp=" NA ", snwd="0"),
        make_weather(rhum="100.5", snwd="-1"),
        make_weather(coco="err", rhum="12,5"),
        make_weather(hour="x", prcp="-2"),
        make_weather(day="32"),
    ]
    validated_df = check(make_raw_df(spark, SPECS[WEATHER], rows), SPECS[WEATHER], {})
    assert collect_validation_results(validated_df, "unreadable_columns") == [
        ("", ""),
        ("rhum_range,snwd_range", ""),
        ("bad_type", "rhum,coco"),
        ("bad_type,null_key,bad_timestamp,prcp_range", "hour"),
        ("bad_timestamp", ""),
    ]


def test_null_and_duplicate_zone_ids_do_not_drop_or_duplicate_trips(spark):
    zones_df = create_local_df(spark, [(1,), (1,), (2,), (None,)], "location_id bigint")
    rows = [trip(), trip(pu_location_id=None), trip(pu_location_id=9, do_location_id=9)]
    validated_df = check(
        make_raw_df(spark, SPECS[TRIPS], rows), SPECS[TRIPS], {ZONES: zones_df}
    )
    assert collect_validation_results(validated_df) == [
        "",
        "",
        "unknown_pickup_zone,unknown_dropoff_zone",
    ]
    assert (
        filter_valid_rows(validated_df).count(),
        filter_rejected_rows(validated_df).count(),
    ) == (2, 1)


def test_integer_overflow_is_rejected_instead_of_wrapping(spark):
    spec = replace(SPECS[TRIPS], rules=(), partition_by=())
    validated_df = check(
        make_raw_df(spark, spec, [trip(passenger_count=2**32 + 1)]), spec, {}
    )
    assert collect_validation_results(validated_df, "passenger_count") == [
        ("bad_type", None)
    ]


def test_expression_rule_rejects_false_but_not_null(spark):
    rule = Rule("tip_above_fare", "expression", expression="tip_amount <= fare_amount")
    spec = replace(SPECS[TRIPS], rules=(rule,), partition_by=())
    rows = [trip(), trip(tip_amount=None), trip(tip_amount=99.0)]
    assert collect_validation_results(
        check(make_raw_df(spark, spec, rows), spec, {})
    ) == ["", "", "tip_above_fare"]


def test_profiling_empty_input_lists_every_column(spark):
    spec = SPECS[ZONES]
    empty_df = make_raw_df(spark, spec, [])
    column_names = sorted(spec.types)
    assert collect_sorted_rows(profile_cleaning(empty_df, spec)) == [
        (n, 0, 0, 0, 0, 0) for n in column_names
    ]
    assert collect_sorted_rows(infer_types(empty_df, column_names)) == [
        (n, "string", 0, 0, 0, 0, 0) for n in column_names
    ]
