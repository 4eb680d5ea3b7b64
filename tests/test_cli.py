"""End-to-end tests that run the CLI commands in sequence against a small lake."""

from pathlib import Path

import pytest

from kerbside.analytics.runs import deliver, read_report
from kerbside.cli import main
from kerbside.config.feeds import AIR_QUALITY, TRIPS, WEATHER, ZONES
from kerbside.plans.products import ZONE_STATISTICS
from kerbside.storage.lake import Lake
from tests.comparison import collect_sorted_rows
from tests.samples import TWO_ZONES, LandingArea, air, trip, make_weather, make_zone


def land_first_batch(landing: LandingArea) -> None:
    landing.add(ZONES, "zones", TWO_ZONES)
    landing.add(WEATHER, "january", [make_weather()])
    landing.add(AIR_QUALITY, "january", [air()])
    times = [
        f"2024-01-{day} {hour:02d}:30" for day in range(10, 16) for hour in range(24)
    ]
    landing.add(TRIPS, "january", [*map(trip, times), trip(trip_distance=-1.0)])


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory):
    """Load a lake and return the CLI options that point to it and its landing area."""
    root = tmp_path_factory.mktemp("site")
    land_first_batch(LandingArea(root / "landing"))
    options = {"lake": f"--lake={root}/lake", "landing": f"--landing={root}/landing"}
    main(["load", *options.values()])
    return options


@pytest.fixture
def run(capsys):
    """Provide a function that runs a command and returns its stdout with spaces removed."""

    def run_command(*args: str) -> str:
        main(args)
        return capsys.readouterr().out.replace(" ", "")

    return run_command


def test_sql_can_query_all_layers(site, run):
    tables = ("integrated_taxi_trips", "bronze_taxi_trips", "taxi_zones", "run_log")
    statement = "SELECT " + ", ".join(
        f"(SELECT count(*) FROM {name})" for name in tables
    )
    assert "|144|145|2|4|" in run("sql", site["lake"], statement)


def test_reports_are_written_and_printed(site, run):
    assert "top_fare_days:6rows" in run("analytics", site["lake"])
    assert "|taxi_trips|1|" in run("monitor", site["lake"])


def test_tuning_variants_produce_different_query_plans(spark, site, run):
    run("tune", site["lake"], "--repeats=1")
    timings_df = (
        Lake(spark, site["lake"].removeprefix("--lake="))
        .report("tuning_comparison")
        .read()
    )
    plans = dict(collect_sorted_rows(timings_df, "variant", "plan"))
    for marker, variant_with, variant_without in [
        ("InMemoryTableScan", "static, cached", "adaptive, uncached"),
        ("AdaptiveSparkPlan", "adaptive, uncached", "static, uncached"),
        ("PartitionFilters: []", "full scan", "pruned"),
        ("SortMergeJoin", "sort-merge", "broadcast"),
        ("_salt", "sort-merge", "broadcast"),
    ]:
        assert marker in plans[variant_with] and marker not in plans[variant_without]
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


def test_audit_reconciles_trip_counts(site, run):
    output = run("audit", *site.values())
    assert "|2024|1|145|1|144|144|1|144|" in output
    assert "|negative_distance|1|1|" in output


def test_profile_checks_types_and_extra_rules_on_raw_files(site, run, tmp_path):
    rules_path = tmp_path / "rules.toml"
    rules_path.write_text(
        'rules = [{ name = "too_cold", check = "range", column = "temp", min = 5 }]'
    )
    output = run("profile", WEATHER, *site.values(), f"--rules={rules_path}")
    assert "|temp|double|" in output and "|too_cold|1|1|" in output


def test_trained_model_scores_request_file(spark, site, run, tmp_path):
    requests_path = tmp_path / "requests.csv"
    requests_path.write_text(
        "pickup_zone,pickup_borough,hour_of_day,day_of_week,month,temp,rhum,prcp,"
        "air_quality_measurement\nHarbor,North,8,2,7,warm,,0,8\nMoon,,8,2,7,20,50,0,8\n"
    )
    assert "|train|144|" in run("train", site["lake"])
    run("score", site["lake"], str(requests_path), f"--output={tmp_path}/answers")
    predictions = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/answers"), "samples", "prediction"
    )
    assert predictions == [(0, 1.0), (6, 1.0)]


def test_training_from_raw_files_does_not_require_lake(site, run):
    assert "|train|144|" in run("train-raw", site["landing"])


def test_query_runs_against_archive(spark, run, data_folder):
    output = run("query", "monitor_mean_run_time", f"--archive={data_folder}/sf0.001")
    assert "|taxi_trips|" in output


def test_monitor_load_and_audit_handle_empty_lake(lake, landing, run):
    location_args = f"--lake={lake.root}", f"--landing={landing.path}"
    assert run("monitor", location_args[0]).count(":0rows") == 6
    assert run("load", *location_args).count("processed=0") == 4
    assert "|gold|integrated_taxi_trips|0|" in run("audit", *location_args)


def test_release_and_rebuild_update_gold_and_leave_old_folders_unused(
    lake, landing, run
):
    location_args = f"--lake={lake.root}", f"--landing={landing.path}"
    land_first_batch(landing)
    landing.add(TRIPS, "early", [trip(pu_location_id=9)])
    run("load", *location_args)
    landing.add(ZONES, "late", [make_zone(9, "Opens late")])
    run("load", *location_args)
    assert "1rowsreleased" in run("release", TRIPS, location_args[0])
    assert "inserted=145" in run("rebuild", TRIPS, location_args[0])
    assert lake.gold().count() == 145
    unused = [
        Path(line.removeprefix("file:"))
        for line in run("unused", location_args[0]).split()
    ]
    in_use = {
        Path(uri.removeprefix("file://")).parent
        for uri in lake.gold().read().inputFiles()
    }
    assert unused and all(folder.is_dir() and folder not in in_use for folder in unused)


def test_streamed_trips_update_gold_and_data_products(lake, landing, run):
    land_first_batch(landing)
    location_args = f"--lake={lake.root}", f"--landing={landing.path}"
    for dataset in (ZONES, TRIPS):
        run("stream", dataset, *location_args)
    zone_stats_df = ZONE_STATISTICS.table(lake).read()
    assert collect_sorted_rows(zone_stats_df, "pickup_zone", "total_trips") == [
        ("Harbor", 144)
    ]
    run("load", *location_args, "--skip", ZONES, TRIPS)
    assert (
        lake.bronze(TRIPS).count(),
        lake.gold().read().filter("temp > 0").count(),
    ) == (145, 1)


def test_multi_file_report_preserves_row_order(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    lake = Lake(session, str(tmp_path))
    deliver(
        lake, {"countdown": lambda: session.range(999).orderBy("id", ascending=False)}
    )
    assert len(lake.report("countdown").read().inputFiles()) > 1
    assert [row.id for row in read_report(lake, "countdown").collect()] == [
        *range(999)
    ][::-1]
