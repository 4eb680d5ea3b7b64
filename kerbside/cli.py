"""Command-line interface with one subcommand per data lake job.

Jobs write their results to the lake. The console shows only the first rows of each result.
"""

import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from dataclasses import replace
from inspect import getdoc

from pyspark.sql import DataFrame, SparkSession

from kerbside.analytics import audits
from kerbside.analytics.adhoc import register_views
from kerbside.analytics.reports import REPORT_YEAR
from kerbside.analytics.runs import read_report, run_analytics, run_monitoring
from kerbside.analytics.tuning import benchmark_settings
from kerbside.config.feeds import FEEDS, TRIPS
from kerbside.config.model import load_model_spec, load_default_candidates
from kerbside.config.spec import DEFAULT_DATASETS_DIR, load_datasets, load_rules
from kerbside.demand.dataset import build_feature_table_from_raw
from kerbside.demand.scoring import read_requests, score_requests
from kerbside.demand.selection import select_model
from kerbside.demand.training import (
    load_model,
    read_feature_table,
    train,
    train_on_gold,
)
from kerbside.operators import profiling
from kerbside.operators.validation import check, filter_rejected_rows
from kerbside.plans.gold import extend_gold
from kerbside.plans.ingest import (
    audit_landing,
    load_reference_tables,
    read_landing_files,
)
from kerbside.plans.products import refresh_products
from kerbside.plans.repair import rebuild_from_bronze, reprocess_rejected
from kerbside.plans.run import refresh_derived, run_load
from kerbside.queries.catalogue import discover_queries
from kerbside.storage.lake import LAYERS, Lake
from kerbside.streaming.jobs import drain, ingest_stream
from kerbside.streaming.sources import raw_file_stream

MAX_DISPLAY_ROWS = 40

Command = Callable[[SparkSession, Namespace], None]

# Options shared by several subcommands.
_OPTIONS = {
    "--lake": {"required": True, "help": "root folder of the lake"},
    "--landing": {"required": True, "help": "folder in which the raw files arrive"},
    "--datasets": {
        "default": DEFAULT_DATASETS_DIR,
        "help": "folder of dataset declarations",
    },
    "--model": {
        "help": "file with settings that replace those of the shipped demand model"
    },
    "--year": {
        "type": int,
        "default": REPORT_YEAR,
        "help": "year of the one-year report",
    },
    "--output": {"help": "new folder for all rows of the result, as Parquet"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand in the active Spark session, or in a new one with the cluster defaults."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("kerbside").setLevel(logging.INFO)
    options.run(
        SparkSession.getActiveSession() or _create_session(options.command), options
    )


def _create_session(command: str) -> SparkSession:
    # Casting a very wide dataset would otherwise generate a method too large for the JVM to compile.
    builder = SparkSession.builder.config("spark.sql.codegen.hugeMethodLimit", 8000)
    return builder.appName(f"kerbside {command}").getOrCreate()


def _load(spark: SparkSession, options: Namespace) -> None:
    """Load all new raw files, then refresh Gold and the data products."""
    specs = [
        s
        for s in load_datasets(options.datasets).values()
        if s.name not in options.skip
    ]
    for name, counters in run_load(
        Lake(spark, options.lake), options.landing, specs
    ).items():
        print(f"{name}: {counters}")


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Ingest one dataset's files as a stream; new trips also update Gold and the data products."""
    spec = load_datasets(options.datasets)[options.dataset]
    stream_df = raw_file_stream(spark, spec, options.landing, options.max_files)
    downstream_steps = (extend_gold, refresh_products) if spec.name == TRIPS else ()
    writer = ingest_stream(
        stream_df, Lake(spark, options.lake), spec, *downstream_steps
    )
    if options.every:
        writer.trigger(processingTime=options.every).start().awaitTermination()
    else:
        drain(writer)


def _rebuild(spark: SparkSession, options: Namespace) -> None:
    """Reprocess a dataset's full history from Bronze using its current rules."""
    lake = Lake(spark, options.lake)
    spec = load_datasets(options.datasets)[options.dataset]
    print(f"{spec.name}: {rebuild_from_bronze(lake, spec)}")
    refresh_derived(lake)


def _release(spark: SparkSession, options: Namespace) -> None:
    """Revalidate a dataset's rejected rows and load those that now pass."""
    lake = Lake(spark, options.lake)
    spec = load_datasets(options.datasets)[options.dataset]
    print(f"{spec.name}: {reprocess_rejected(lake, spec).count()} rows released")
    refresh_derived(lake)


def _analytics(spark: SparkSession, options: Namespace) -> None:
    """Generate the ten standard reports on taxi demand, weather and air quality."""
    lake = Lake(spark, options.lake)
    _show_reports(lake, run_analytics(lake, options.year))


def _monitor(spark: SparkSession, options: Namespace) -> None:
    """Generate the six operational reports from the run log."""
    lake = Lake(spark, options.lake)
    _show_reports(lake, run_monitoring(lake))


def _audit(spark: SparkSession, options: Namespace) -> None:
    """Reconcile landing files and lake layers, and show why rows were rejected."""
    lake = Lake(spark, options.lake)
    specs = load_datasets(options.datasets)
    _show("stored rows", audits.count_table_rows(lake, specs))
    _show("trips per layer", audits.reconcile_trips(lake).orderBy("year", "month"))
    for name, table in lake.tables("rejected").items():
        _show(f"{name}: reasons for rejection", audits.reject_reasons(table.read()))
    for name, spec in specs.items():
        file_states_df = audit_landing(lake, spec, options.landing)
        _show(
            f"{name}: files to look at", file_states_df.filter("file_state <> 'loaded'")
        )


def _profile(spark: SparkSession, options: Namespace) -> None:
    """Dry-run cleaning, casting and validation on a dataset's raw files. Nothing is loaded."""
    spec = load_datasets(options.datasets)[options.dataset]
    raw_df = read_landing_files(spark, spec, options.landing)
    if spec.format == "csv":
        _show("values by declared type", profiling.profile_cleaning(raw_df, spec))
        _show("inferred types", profiling.infer_types(raw_df, list(spec.types)))
    if options.rules:
        spec = replace(spec, rules=spec.rules + load_rules(options.rules))
    validated_df = check(
        raw_df, spec, load_reference_tables(Lake(spark, options.lake), spec)
    )
    _show(
        "reasons for rejection",
        audits.reject_reasons(filter_rejected_rows(validated_df)),
    )


def _unused(spark: SparkSession, options: Namespace) -> None:
    """List data folders that no current table references. Delete them only when no job is running."""
    lake = Lake(spark, options.lake)
    for layer in LAYERS:
        for table in lake.tables(layer).values():
            for folder in table.unused_folders():
                print(folder)


def _tune(spark: SparkSession, options: Namespace) -> None:
    """Benchmark the reports with and without caching, adaptive execution, pruning and broadcasts."""
    lake = Lake(spark, options.lake)
    timings_df = benchmark_settings(lake, options.year, options.repeats)
    lake.report("tuning_comparison").overwrite(timings_df)
    _show(
        "tuning_comparison (the stored report also has the plans)",
        timings_df.drop("plan"),
    )


def _train(spark: SparkSession, options: Namespace) -> None:
    """Train the demand model on Gold, evaluate it and replace the saved model."""
    training = train_on_gold(Lake(spark, options.lake), load_model_spec(options.model))
    _show("errors", training.evaluate())
    _show("features", training.importances())


def _select(spark: SparkSession, options: Namespace) -> None:
    """Train candidate models on Gold and save the one that performs best on the validation split."""
    candidates = {
        path: load_model_spec(path) for path in options.models
    } or load_default_candidates()
    _show("errors", select_model(Lake(spark, options.lake), candidates))


def _train_raw(spark: SparkSession, options: Namespace) -> None:
    """Train and evaluate the demand model directly on raw files, as a baseline for the lake."""
    specs = load_datasets(options.datasets)
    raw_dfs = {
        name: read_landing_files(spark, specs[name], options.landing) for name in FEEDS
    }
    training = train(
        build_feature_table_from_raw(raw_dfs, specs), load_model_spec(options.model)
    )
    _show("errors", training.evaluate())


def _score(spark: SparkSession, options: Namespace) -> None:
    """Score forecast requests with the saved model and add each zone's historical demand."""
    lake = Lake(spark, options.lake)
    spec = load_model_spec(options.model)
    requests_df = read_requests(spark, options.requests, spec)
    forecasts_df = score_requests(
        load_model(lake, spec.name), requests_df, read_feature_table(lake)
    )
    _show_or_write("forecasts", forecasts_df, options.output)


def _sql(spark: SparkSession, options: Namespace) -> None:
    """Run a SQL statement against the lake's tables, which are registered as views by name."""
    register_views(Lake(spark, options.lake))
    _show_or_write("result", spark.sql(options.statement), options.output)


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query or exercise against an archive of past batches."""
    _show_or_write(
        options.name,
        discover_queries()[options.name](spark, options.archive),
        options.output,
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="kerbside", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Command, *shared_options: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in shared_options:
            subparser.add_argument(option, **_OPTIONS[option])
        return subparser

    path_options = ("--lake", "--landing", "--datasets")
    load_parser = add_command("load", _load, *path_options)
    load_parser.add_argument(
        "--skip", nargs="+", default=(), help="datasets that a stream loads"
    )
    stream_parser = add_command("stream", _stream, *path_options)
    stream_parser.add_argument("dataset")
    stream_parser.add_argument(
        "--every", help="keep running and look for files this often: '5 minutes'"
    )
    stream_parser.add_argument(
        "--max-files", type=int, help="most files to take in one increment"
    )
    add_command("rebuild", _rebuild, "--lake", "--datasets").add_argument("dataset")
    add_command("release", _release, "--lake", "--datasets").add_argument("dataset")
    add_command("analytics", _analytics, "--lake", "--year")
    add_command("monitor", _monitor, "--lake")
    add_command("audit", _audit, *path_options)
    profile_parser = add_command("profile", _profile, *path_options)
    profile_parser.add_argument("dataset")
    profile_parser.add_argument("--rules", help="file with further rules to try")
    add_command("unused", _unused, "--lake")
    tune_parser = add_command("tune", _tune, "--lake", "--year")
    tune_parser.add_argument(
        "--repeats", type=int, default=3, help="runs per variant; the best counts"
    )
    add_command("train", _train, "--lake", "--model")
    select_parser = add_command("select", _select, "--lake")
    select_parser.add_argument(
        "models", nargs="*", help="model files; by default the two shipped ones"
    )
    add_command("train-raw", _train_raw, "--landing", "--datasets", "--model")
    score_parser = add_command("score", _score, "--lake", "--model", "--output")
    score_parser.add_argument(
        "requests", help="a .csv or .json file, or Parquet, with the features"
    )
    add_command("sql", _sql, "--lake", "--output").add_argument("statement")
    query_parser = add_command("query", _query, "--output")
    query_parser.add_argument("name", choices=discover_queries(), metavar="NAME")
    query_parser.add_argument(
        "--archive", required=True, help="folder with one Parquet table per feed"
    )
    query_parser.formatter_class = RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{n}: {getdoc(q).splitlines()[0]}" for n, q in discover_queries().items()
    )
    return parser


def _show(title: str, df: DataFrame) -> None:
    print(title)
    df.show(MAX_DISPLAY_ROWS, truncate=False)


def _show_or_write(title: str, df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        _show(title, df)


def _show_reports(lake: Lake, report_stats_df: DataFrame) -> None:
    for name, row_count, seconds in report_stats_df.collect():
        _show(f"{name}: {row_count} rows in {seconds:.1f} s", read_report(lake, name))
