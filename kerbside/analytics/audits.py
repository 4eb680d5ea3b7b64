"""Reconciliation checks across lake layers, and audits of the rows that loads drop or change."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from kerbside.config.feeds import TRIPS
from kerbside.config.spec import MONTH_COLUMNS, DatasetSpec
from kerbside.frames import (
    aggregate,
    run_in_parallel,
    create_local_df,
    union_all,
    union_with_label,
)
from kerbside.functions.sql import to_string_literals, quoted, to_ddl_schema
from kerbside.plans.enrichment import ZONE_COLUMNS
from kerbside.plans.products import DAILY_MOBILITY, PRODUCTS
from kerbside.storage.lake import GOLD_NAME, Lake
from kerbside.storage.table import Table


def count_table_rows(lake: Lake, datasets: Iterable[str]) -> DataFrame:
    """Return the row count of each table the main job writes, or 0 if it doesn't exist yet."""
    tables = {
        (layer, name): lake.table(layer, name)
        for name in datasets
        for layer in ("bronze", "rejected", "silver")
    }
    tables["gold", GOLD_NAME] = lake.gold()
    tables |= {("product", product.name): product.table(lake) for product in PRODUCTS}
    counts = run_in_parallel(lake.spark, Table.count, tables.values())
    rows = [
        (*table_key, count) for table_key, count in zip(tables, counts, strict=True)
    ]
    return create_local_df(
        lake.spark, rows, "layer string, table_name string, row_count bigint"
    )


def reconcile_datasets(lake: Lake, specs: Iterable[DatasetSpec]) -> DataFrame:
    """Break down each dataset's stored Bronze rows into rejected, duplicate and Silver counts."""

    def reconcile_dataset(spec: DatasetSpec) -> tuple:
        quarantine = lake.rejected(spec.name)
        fk_rule_names = to_string_literals(
            rule.name for rule in spec.rules if rule.consults
        )
        fk_violation = (
            f"arrays_overlap(split(reject_reasons, ','), array({fk_rule_names}))"
        )
        n_orphans = (
            quarantine.read().filter(fk_violation).count() if quarantine.exists else 0
        )
        tables = lake.bronze(spec.name), quarantine, lake.silver(spec.name)
        n_raw, n_rejected, n_silver = map(Table.count, tables)
        return (
            spec.name,
            n_raw,
            n_rejected,
            n_orphans,
            n_raw - n_rejected - n_silver,
            n_silver,
        )

    return create_local_df(
        lake.spark,
        run_in_parallel(lake.spark, reconcile_dataset, specs),
        "dataset_name string, bronze_rows bigint, rejected_rows bigint, "
        "unknown_references bigint, duplicate_records bigint, silver_rows bigint",
    )


def diff_partition_keys(
    before_df: DataFrame, after_df: DataFrame, spec: DatasetSpec
) -> DataFrame:
    """Count the keys inserted, moved in and moved out per partition between two Silver versions."""
    partition_expr = f"struct({', '.join(map(quoted, spec.partition_by))})"
    old_df = before_df.selectExpr(*spec.key, f"{partition_expr} AS old")
    new_df = after_df.selectExpr(*spec.key, f"{partition_expr} AS new")
    joined_df = new_df.join(old_df.hint("merge"), list(spec.key), "left")
    transitions_df = aggregate(joined_df, ["old", "new"], n="count(*)")
    exploded_df = transitions_df.selectExpr(
        "*", "explode(array_compact(array_distinct(array(old, new)))) AS place"
    )
    return aggregate(
        exploded_df,
        ["place"],
        rows_before="sum(if(old = place, n, 0))",
        inserted_rows="sum(if(old IS NULL, n, 0))",
        moved_in="sum(if(old <> place, n, 0))",
        moved_out="sum(if(new <> place, n, 0))",
        rows_after="sum(if(new = place, n, 0))",
    ).selectExpr("place.*", "* EXCEPT (place)")


def reconcile_trips(lake: Lake) -> DataFrame:
    """Count trips per pickup month in each layer, from Bronze to the daily product."""
    pickup_ts = "try_cast(tpep_pickup_datetime AS timestamp_ntz)"
    pickup_month_keys = [f"{part}({pickup_ts}) AS {part}" for part in MONTH_COLUMNS]
    gold_measures = {"gold_rows": "count(*)", "trips_with_weather": "count(temp)"}
    layers = [
        (lake.bronze(TRIPS), pickup_month_keys, {"bronze_rows": "count(*)"}),
        (lake.rejected(TRIPS), pickup_month_keys, {"rejected_rows": "count(*)"}),
        (lake.silver(TRIPS), MONTH_COLUMNS, {"silver_rows": "count(*)"}),
        (lake.gold(), MONTH_COLUMNS, gold_measures),
        (
            DAILY_MOBILITY.table(lake),
            MONTH_COLUMNS,
            {"daily_trips": "sum(total_trips)"},
        ),
    ]
    sum_exprs = {
        name: f"coalesce(sum({name}), 0)"
        for *_, measures in layers
        for name in measures
    }
    column_types = dict.fromkeys(MONTH_COLUMNS, "int") | dict.fromkeys(
        sum_exprs, "bigint"
    )
    count_dfs = [create_local_df(lake.spark, [], to_ddl_schema(column_types.items()))]
    count_dfs += [
        aggregate(t.read(), keys, **measures)
        for t, keys, measures in layers
        if t.exists
    ]
    return aggregate(union_all(count_dfs), MONTH_COLUMNS, **sum_exprs)


def reconcile_products(lake: Lake) -> DataFrame:
    """Count the rows, covered trips and excluded Gold trips for each stored ``product``."""
    measures = ("count(*) AS row_count", "coalesce(sum(total_trips), 0) AS total_trips")
    count_dfs = {
        product.name: product.table(lake).read().selectExpr(*measures)
        for product in PRODUCTS
    }
    excluded_trips_expr = f"{lake.gold().count()} - total_trips AS trips_left_out"
    return union_with_label(count_dfs, "product").selectExpr("*", excluded_trips_expr)


def reject_reasons(rejected_df: DataFrame) -> DataFrame:
    """Return the rejected row count and the first and last batch for each ``reason``.

    ``only_reason_rows`` counts the rows that fail only that rule.
    """
    # There are few distinct combinations of reasons, so aggregate before exploding them.
    combinations_df = aggregate(
        rejected_df, ["batch_no", "reject_reasons"], n="count(*)"
    )
    return aggregate(
        combinations_df.selectExpr(
            "*", "explode(split(reject_reasons, ',')) AS reason"
        ),
        ["reason"],
        rejected_rows="sum(n)",
        only_reason_rows="sum(if(reason = reject_reasons, n, 0))",
        first_batch="min(batch_no)",
        last_batch="max(batch_no)",
    )


def enrichment_coverage(gold_df: DataFrame) -> DataFrame:
    """Count the Gold trips per month with a null in each enrichment column."""
    columns_by_metric = {
        "no_pickup_zone": "pickup_zone",
        "no_dropoff_zone": "dropoff_zone",
        "no_temp": "temp",
        "no_coco": "coco",
        "no_air_measurement": "air_quality_measurement",
        "no_aqi": "air_quality_aqi",
    }
    null_counts = {
        name: f"count_if({column} IS NULL)"
        for name, column in columns_by_metric.items()
    }
    return aggregate(gold_df, MONTH_COLUMNS, trips="count(*)", **null_counts)


def count_relabeled_trips(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Count trips whose zone names differ between two Gold versions, by month and pickup location.

    Zone names depend only on the route, so both sides are aggregated by route before the join.
    """
    route_expr = "struct(pu_location_id, do_location_id) AS route"
    zone_names_expr = f"struct({', '.join(ZONE_COLUMNS)})"
    keys = ["pu_location_id", "do_location_id", *ZONE_COLUMNS]
    old_df = (
        before_df.select(keys)
        .distinct()
        .selectExpr(route_expr, f"{zone_names_expr} AS old_names")
    )
    new_df = aggregate(after_df, [*MONTH_COLUMNS, *keys], trips="count(*)").selectExpr(
        "*", route_expr
    )
    return aggregate(
        new_df.join(old_df, "route", "left"),
        [*MONTH_COLUMNS, "pu_location_id", "pickup_zone", "pickup_borough"],
        trips="sum(trips)",
        relabeled_trips=f"sum(if(old_names <> {zone_names_expr}, trips, 0))",
    )
