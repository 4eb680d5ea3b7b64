"""Queries that repair a lake by reprocessing the rows already stored in it."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from kerbside.analytics.audits import reconcile_trips
from kerbside.archive.replay import ReplayEnvironment, select_all_batches
from kerbside.config.documents import DEFAULT_CONFIG_DIR
from kerbside.config.feeds import TRIPS, ZONES
from kerbside.config.spec import load_rules
from kerbside.frames import aggregate
from kerbside.operators.dedup import with_surrogate_key
from kerbside.operators.screening import bloom_filter_rows
from kerbside.plans import repair
from kerbside.plans.run import refresh_derived


def rebuild_from_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Reprocess all trips with stricter rules and return monthly row counts before and after."""
    replay = ReplayEnvironment(spark, folder)
    replay.deliver(select_all_batches())
    replay.run_load()
    lake, spec = replay.lake, replay.specs[TRIPS]
    period_expr = "struct(year, month) AS period"
    before_df = reconcile_trips(lake).selectExpr(period_expr, "struct(*) AS before")
    strict_rules = load_rules(DEFAULT_CONFIG_DIR / "strict_trip_rules.toml")
    repair.rebuild_from_bronze(lake, replace(spec, rules=spec.rules + strict_rules))
    refresh_derived(lake)
    return before_df.join(
        reconcile_trips(lake).selectExpr(period_expr, "*"), "period"
    ).selectExpr(
        "year",
        "month",
        "bronze_rows",
        "before.rejected_rows AS rejected_before",
        "rejected_rows AS rejected_after",
        "before.silver_rows AS silver_before",
        "silver_rows AS silver_after",
        "gold_rows AS gold_after",
        "daily_trips AS daily_trips_after",
    )


def replay_rejected_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Reprocess trips rejected due to late-arriving zones and return the recovered Gold rows."""
    replay = ReplayEnvironment(spark, folder)
    lake, spec = replay.lake, replay.specs[TRIPS]
    replay.deliver(select_all_batches() | {ZONES: "batch_no <= 1"})
    replay.run_load()
    replay.deliver({ZONES: "batch_no > 1"})
    replay.ingest(ZONES)
    recovered_df = with_surrogate_key(repair.reprocess_rejected(lake, spec), spec)
    refresh_derived(lake)
    counts_df = aggregate(recovered_df, spec.key, released_rows="count(*)")
    gold_df = bloom_filter_rows(
        lake.gold().read(), recovered_df.select(*spec.key), recovered_df.count()
    )
    return gold_df.join(counts_df, "record_id").select(
        "record_id",
        "year",
        "month",
        "pickup_hour",
        "pu_location_id",
        "do_location_id",
        "pickup_zone",
        "dropoff_zone",
        "temp",
        "air_quality_measurement",
        "released_rows",
    )
