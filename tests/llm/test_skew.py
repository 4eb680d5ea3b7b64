"""Tests that totals, joins and connected components stay correct and distributed under key skew."""

import random

from pyspark.sql.functions import col, collect_list, count, lit, sort_array

from kerbside.frames import create_local_df
from kerbside.llm.components import connected_components
from kerbside.llm.skew import salted_join, with_group_totals, with_running_totals
from tests.comparison import collect_sorted_rows


def skewed(spark):
    key_expr = "CASE WHEN id % 3 > 0 THEN 7 WHEN id % 10 > 0 THEN id % 13 END AS key"
    return spark.range(600, numPartitions=3).selectExpr("id", key_expr)


def get_hot_key_partitions(df) -> set[int]:
    return {
        partition_id
        for key, partition_id in collect_sorted_rows(df, "key", "spark_partition_id()")
        if key == 7
    }


def test_running_totals_match_window_function(many_tasks):
    df = skewed(many_tasks)
    totals_df = with_running_totals(df, ["id"], ["key"], before=col("id"), nth=lit(1))
    window = "OVER (PARTITION BY key ORDER BY id)"
    assert collect_sorted_rows(totals_df) == collect_sorted_rows(
        df, "*", f"sum(id) {window} - id", f"count(*) {window} - 1"
    )


def test_group_totals_are_correct_when_hot_key_spans_partitions(many_tasks):
    df = skewed(many_tasks)
    totals_df = with_group_totals(df, "key", "id", "n > 13", n=count("*"))
    expected_df = df.selectExpr("*", "count(key) OVER (PARTITION BY key) AS n").filter(
        "n > 13"
    )
    assert collect_sorted_rows(totals_df, "id", "n") == collect_sorted_rows(
        expected_df, "id", "n"
    )
    assert len(get_hot_key_partitions(totals_df)) == 5


def test_salted_join_matches_unsalted_join(many_tasks):
    df = skewed(many_tasks)
    lookup_df = many_tasks.range(9).selectExpr("id AS key", "-id AS name")
    joined_df = salted_join(df, lookup_df, "key", "id", "left")
    assert collect_sorted_rows(joined_df, "id", "name") == collect_sorted_rows(
        df.join(lookup_df, "key", "left"), "id", "name"
    )
    assert len(get_hot_key_partitions(joined_df)) == 5


def test_connected_components_resolves_chain_and_star_across_partitions(spark):
    edges = (
        [(n, n + 1) for n in range(-40, 40)]
        + [(100, n) for n in range(101, 160)]
        + [(7, 7)]
    )
    random.Random(1).shuffle(edges)
    components_df = connected_components(
        create_local_df(spark, [*edges, (200, 201)], "a long, b long"), 40
    )
    groups_df = components_df.groupBy("component").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    assert collect_sorted_rows(groups_df, "nodes") == [
        ([*range(-40, 41)],),
        ([*range(100, 160)],),
        ([200, 201],),
    ]
