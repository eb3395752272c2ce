"""Command-line interface: ``python -m dockhop COMMAND --data FOLDER --out FOLDER [settings]``."""

import argparse
import json
import os
from collections.abc import Sequence
from dataclasses import astuple, replace
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from dockhop.functions.geo import DEFICIT, SURPLUS
from dockhop.network.values import bottleneck_values
from dockhop.plans import (
    areas,
    carryover,
    dispatch,
    history,
    loading,
    network,
    requests,
    single_window,
    solutions,
    without_ids,
)
from dockhop.plans.planning import Planning
from dockhop.queries.catalog import all_queries
from dockhop.runtime import materialize, session_builder
from dockhop.settings import SHOWCASE_WINDOW, Area, LoadRule, Schedule, Settings, Terms
from dockhop.sources import exports, mapped, programmes, tables
from dockhop.sources.database import Database
from dockhop.sources.loaded import LoadedSource
from dockhop.sources.solutions import DIALECTS
from dockhop.sources.store import Table
from dockhop.streaming import closing, status, targets, tours

# JDBC option -> environment variable that holds the database credential.
CREDENTIAL_ENV_VARS = {"user": "DOCKHOP_DB_USER", "password": "DOCKHOP_DB_PASSWORD"}

# Stream name -> (start function, required inputs, output table accessor).
_STREAMS = {
    "feed": (status.start_feed, ["messages"], status.feed_readings),
    "latest": (status.start_latest_status, ["readings"], status.latest_status),
    "alerts": (status.start_stockout_alerts, ["readings"], status.stockout_alerts),
    "targets": (targets.start_targets, ["planning", "readings"], targets.saved_targets),
    "history": (
        targets.start_planning,
        ["planning", "readings"],
        targets.saved_history,
    ),
    "balance": (
        targets.start_balance,
        ["planning", "readings", "trips"],
        targets.saved_balance,
    ),
    "offers": (tours.start_offers, ["planning", "trips"], tours.saved_offers),
    "shortlist": (tours.start_shortlist, ["planning", "trips"], tours.saved_shortlist),
}
_WINDOW_CLOSE_STREAMS = ("targets", "history", "balance")
_DEFAULTS = Settings()


def _parse_minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


def _add_io_args(parser: argparse.ArgumentParser, database: bool = True) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--data", help="folder that holds the input tables as NAME.parquet"
    )
    if database:
        env_vars = " and ".join(CREDENTIAL_ENV_VARS.values())
        source_group.add_argument(
            "--jdbc-url", help=f"database that holds them; log in with {env_vars}"
        )
        source_group.add_argument(
            "--imported", help="folder in which `import` saved them"
        )
        parser.add_argument(
            "--table",
            action="append",
            default=[],
            metavar="NAME=TABLE",
            help="what the database calls an input table",
        )
    parser.add_argument("--out", required=True, help="folder for the results")


def _add_layout_arg(parser: argparse.ArgumentParser, default: str) -> None:
    parser.add_argument(
        "--layout",
        choices=tables.LAYOUTS,
        default=default,
        help="which stations and readings",
    )


def _add_terms_args(parser: argparse.ArgumentParser) -> None:
    add, terms = parser.add_argument, _DEFAULTS.terms
    add("--price", type=float, default=terms.price, help="dollars per bike delivered")
    add("--capacity", type=int, default=terms.capacity, help="bikes per taxi")
    add("--vot", type=float, default=terms.vot, help="dollars of cost per extra mile")
    add(
        "--max-pair-miles",
        type=float,
        default=_DEFAULTS.max_pair_miles,
        help="pair radius",
    )
    add(
        "--max-detour-miles",
        type=float,
        default=_DEFAULTS.max_detour_miles,
        help="detour limit",
    )
    add(
        "--depth",
        type=int,
        default=_DEFAULTS.depth,
        help="tours shortlisted per station",
    )
    add("--max-gap", type=float, help="share of the best gain that a plan may give up")


def _add_settings_args(parser: argparse.ArgumentParser) -> None:
    _add_terms_args(parser)
    add = parser.add_argument
    bounds = ("MIN_LAT", "MAX_LAT", "MIN_LON", "MAX_LON")
    add(
        "--area",
        type=float,
        nargs=4,
        metavar=bounds,
        default=astuple(Area()),
        help="degrees",
    )
    add("--passengers", type=int, help="use only trips with exactly this many riders")
    add(
        "--exact-status",
        action="store_true",
        help="use only readings that are exactly Active",
    )
    add(
        "--loaded",
        metavar="FOLDER",
        help="plan from the tables that `load` saved there",
    )


def _add_schedule_args(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    schedule = _DEFAULTS.schedule
    add(
        "--first",
        type=datetime.fromisoformat,
        default=schedule.first,
        help="first window start",
    )
    add(
        "--stop",
        type=datetime.fromisoformat,
        default=schedule.stop,
        help="windows start before",
    )
    add(
        "--step",
        type=_parse_minutes,
        default=schedule.step,
        help="minutes between window starts",
    )
    add(
        "--length",
        type=_parse_minutes,
        default=schedule.length,
        help="minutes from start to end",
    )
    add("--gap-free", action="store_true", help="let each window run up to the next")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="dockhop", description="Move bikes with taxi trips."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler, database: bool = True
    ) -> argparse.ArgumentParser:
        formatter = argparse.ArgumentDefaultsHelpFormatter
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, formatter_class=formatter
        )
        subparser.set_defaults(run=handler)
        _add_io_args(subparser, database)
        return subparser

    def add_standalone_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=handler.__doc__)
        subparser.set_defaults(run=handler)
        subparser.add_argument("--out", required=True, help="folder for the results")
        return subparser

    def add_scheduled_command(
        name: str, handler, database: bool = True
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, handler, database)
        _add_layout_arg(subparser, "archive")
        _add_schedule_args(subparser)
        _add_settings_args(subparser)
        return subparser

    window_cmd = add_command("window", _window)
    parse_time = datetime.fromisoformat
    window_cmd.add_argument(
        "--start", type=parse_time, default=SHOWCASE_WINDOW.first, help="included"
    )
    window_cmd.add_argument(
        "--end", type=parse_time, default=SHOWCASE_WINDOW.last_instant, help="included"
    )
    window_cmd.add_argument("--wide", action="store_true", help="report every column")
    _add_layout_arg(window_cmd, "live")
    _add_settings_args(window_cmd)

    add_scheduled_command("history", _history)
    add_scheduled_command("publish", _publish)
    add_scheduled_command("models", _models).add_argument(
        "--beyond-gap",
        type=float,
        help="plan first; export only windows with a larger proven gap",
    )
    solutions_cmd = add_scheduled_command("solutions", _solutions)
    solutions_cmd.add_argument(
        "folder", help="holds a file per window, named or placed like its model"
    )
    solutions_cmd.add_argument(
        "--pattern", help="read only the files named so, such as '*.sol'"
    )
    solutions_cmd.add_argument(
        "--dialect", choices=DIALECTS, default="plain", help="the files' layout"
    )
    solutions_cmd.add_argument(
        "--complete",
        action="store_true",
        help="also plan each window, and keep the better plan",
    )
    add_scheduled_command("values", _values)
    add_scheduled_command("rides", _rides).add_argument(
        "path", help="Parquet, or what `load rides` saved"
    )
    add_scheduled_command("dispatch", _dispatch)
    add_scheduled_command("resume", _resume)
    add_scheduled_command("update", _update).add_argument(
        "--until", type=parse_time, help="rows received before"
    )
    add_scheduled_command("carryover", _carryover).add_argument(
        "--memory",
        type=int,
        default=carryover.LOOKBACK_WINDOWS,
        help="windows for which a move counts",
    )
    _add_layout_arg(add_command("requests", _requests), "live")

    network_cmd = add_standalone_command("network", _network)
    rules = [rule.value for rule in LoadRule]
    network_cmd.add_argument(
        "--targets", required=True, help="Parquet of each window's station targets"
    )
    network_cmd.add_argument(
        "--trips", required=True, help="Parquet of each window's trips"
    )
    network_cmd.add_argument(
        "--rule", choices=rules, help="plan under this load rule only"
    )
    _add_terms_args(network_cmd)

    arrange_cmd = add_standalone_command("arrange", _arrange)
    arrange_cmd.add_argument("path", help="the table that `load trips` saved")
    arrange_cmd.add_argument(
        "--requests", help="Parquet of areas whose daily supply to report"
    )
    add_standalone_command("recover", _recover)

    import_cmd = add_standalone_command("import", _import)
    import_cmd.add_argument(
        "mapping", type=Path, help='JSON: {TABLE: {"path": ..., "columns": {...}}}'
    )

    load_cmd = add_command("load", _load)
    load_cmd.add_argument("what", choices=("readings", "trips", "lines", "rides"))
    _add_layout_arg(load_cmd, "archive")

    stream_cmd = add_scheduled_command("stream", _stream, database=False)
    stream_cmd.add_argument("what", choices=_STREAMS)
    stream_cmd.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    add = stream_cmd.add_argument_group(", ".join(_WINDOW_CLOSE_STREAMS)).add_argument
    add(
        "--grace",
        type=_parse_minutes,
        default=closing.WATERMARK_DELAY,
        help="minutes that a window stays open",
    )
    add(
        "--only-closed",
        action="store_true",
        help="show a window only once it has closed",
    )

    query_cmd = add_command("query", _query, database=False)
    query_cmd.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="one of %(choices)s"
    )
    return parser


def _build_source(spark: SparkSession, args: argparse.Namespace) -> tables.Source:
    if args.data:
        return tables.ParquetFolder(spark, args.data)
    if args.imported:
        return mapped.ImportedSource(spark, args.imported)
    credentials = {
        key: os.environ[name]
        for key, name in CREDENTIAL_ENV_VARS.items()
        if name in os.environ
    }
    return Database(
        spark,
        args.jdbc_url,
        credentials,
        dict(item.split("=", 1) for item in args.table),
    )


def _build_schedule(args: argparse.Namespace) -> Schedule:
    if "start" in args:
        return Schedule.single(args.start, args.end)
    schedule = Schedule(args.first, args.stop, args.step, args.length)
    return schedule.gap_free() if args.gap_free else schedule


def _build_settings(args: argparse.Namespace) -> Settings:
    settings = Settings(
        terms=Terms(args.price, args.capacity, args.vot),
        max_pair_miles=args.max_pair_miles,
        max_detour_miles=args.max_detour_miles,
        depth=args.depth,
        max_gap=args.max_gap,
    )
    if "area" not in args:
        return settings
    return replace(
        settings,
        schedule=_build_schedule(args),
        area=Area(*args.area),
        passengers=args.passengers,
        exact_status=args.exact_status,
    )


def _build_planning(spark: SparkSession, args: argparse.Namespace) -> Planning:
    source = _build_source(spark, args)
    if args.loaded:
        source = LoadedSource(source, args.loaded, args.settings.schedule)
    return Planning(source, args.settings, args.layout)


def _window(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """plan one window with full loads; write its tours, pairs and KPIs"""
    return single_window.plan_window(
        _build_planning(spark, args), args.out, args.wide
    ).kpis


def _history(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """plan every window with variable loads; write one row of KPIs for each"""
    return history.plan_history(_build_planning(spark, args), args.out)


def _publish(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """like history, but also write the selected tours; show each window's optimality gap"""
    return history.publish_run(_build_planning(spark, args), args.out)["run"].read()


def _models(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """write each window's integer programme as an MPS file for an external solver"""
    planning = _build_planning(spark, args)
    if args.beyond_gap is not None:
        return solutions.export_for_external_solver(
            planning, args.out, args.beyond_gap
        ).read()
    return programmes.write_programmes(planning.tours(), args.out, args.settings).read()


def _solutions(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """validate an external solver's solutions to those programmes; write valid ones as a plan"""
    import_args = (
        _build_planning(spark, args),
        args.folder,
        args.out,
        args.pattern,
        args.dialect,
    )
    if args.complete:
        return solutions.complete_solutions(*import_args)["sources"].read()
    return solutions.import_solutions(*import_args)["verdicts"].read()


def _values(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """compute the dollar value of each window's trips and station targets"""
    planning = _build_planning(spark, args)
    shortlist_df = materialize(planning.tours(*SURPLUS, *DEFICIT))
    values_df = bottleneck_values(shortlist_df, planning.quotas, args.settings.terms)
    return exports.write_report(values_df, args.out, "values", args.settings)


def _rides(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """like publish, from trips without ids; tours are written with their trips' values"""
    return without_ids.plan_without_ids(
        _build_planning(spark, args), args.path, args.out
    )


def _network(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """plan a network of any size from its targets and trips, within a proven optimality gap"""
    input_dfs = spark.read.parquet(args.targets), spark.read.parquet(args.trips)
    rules = [LoadRule(args.rule)] if args.rule else list(LoadRule)
    plans = network.plan_network(*input_dfs, args.out, args.settings, rules)
    return plans[rules[-1]].filter("selected")


def _arrange(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """cluster the loaded trips by location so that reading a small area skips most of them"""
    table = areas.cluster_trips_by_area(Table(spark, args.path), args.out)
    if not args.requests:
        return table.zones()
    reports = areas.publish_area_reports(
        table, spark.read.parquet(args.requests), args.out
    )
    return reports["area_reads"].read()


def _recover(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """finish publishing the reports of a run that failed while committing them"""
    return spark.sql("SELECT ? AS recovered", [exports.recover(spark, args.out)])


def _dispatch(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """replay the history with each taxi deciding at its pickup, from the last window's targets"""
    moves_df = dispatch.replay_dispatch(_build_planning(spark, args))
    return exports.write_report(moves_df, args.out, "dispatch", args.settings)


def _resume(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """write the KPI history in batches, resuming where an earlier run stopped"""
    return history.resume_history(_build_planning(spark, args), args.out)


def _update(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """update a KPI history incrementally by planning only the windows with new rows"""
    return history.update_history(_build_planning(spark, args), args.out, args.until)


def _save_and_reload(df: DataFrame, path: str) -> DataFrame:
    table = Table(df.sparkSession, path)
    table.replace(df)
    return table.read()


def _carryover(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """plan the windows in sequence, so that bikes already moved reduce later targets"""
    moves_df = carryover.plan_with_carryover(_build_planning(spark, args), args.memory)
    return _save_and_reload(moves_df, f"{args.out}/carryover")


def _requests(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """plan every row of the table run_requests under its own settings"""
    source = _build_source(spark, args)
    return requests.plan_requests(
        source, source.table("run_requests"), args.out, args.layout
    )


def _import(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """import stations, readings and trips, mapping their columns to the standard schema"""
    mapping = json.loads(args.mapping.read_text(encoding="utf-8"))
    sources = {
        table: mapped.MappedSource(**config) for table, config in mapping.items()
    }
    return mapped.import_sources(spark, sources, args.out)


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """load valid raw rows into a table and quarantine the rest"""
    source = _build_source(spark, args)
    if args.what == "lines":
        result = loading.load_trip_lines(source.table("trip_lines"), args.out)
        return result.refused.groupBy("verdict").count()
    if args.what == "rides":
        return without_ids.load_rides(source.table("trip_lines"), args.out).read()
    if args.what == "trips":
        result = loading.load_trips(tables.read_trips(source), args.out)
    else:
        stations_df = tables.read_stations(source, args.layout)
        readings_df = tables.read_status(source, args.layout)
        result = loading.load_status(readings_df, stations_df, args.out, args.layout)
    return result.refused.groupBy("reason").count()


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """update a table as files arrive, resuming from the last checkpoint"""
    stream_source = tables.ParquetStream(spark, args.data)
    input_factories = {
        "planning": lambda: _build_planning(spark, args),
        "messages": lambda: stream_source.table("status_feed"),
        "readings": lambda: tables.read_status(stream_source, args.layout),
        "trips": lambda: tables.read_trips(stream_source),
    }
    start_query, input_names, get_output_table = _STREAMS[args.what]
    options = {"grace": args.grace, "only_closed": args.only_closed}
    options = options if args.what in _WINDOW_CLOSE_STREAMS else {}
    start_query(
        *(input_factories[name]() for name in input_names),
        args.out,
        args.every,
        **options,
    ).awaitTermination()
    return get_output_table(spark, args.out).read()


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """run a predefined query and save its result as Parquet"""
    return _save_and_reload(
        all_queries()[args.name](spark, args.data), f"{args.out}/{args.name}"
    )


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, show the first rows of its result, and print the output paths."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if "depth" in args:
        try:
            args.settings = _build_settings(args)
        except ValueError as error:
            parser.error(str(error))
    spark = spark or session_builder().getOrCreate()
    if args.run is not _recover:
        exports.recover(spark, args.out)
    args.run(spark, args).show(truncate=40)
    for name, folders in exports.get_current_folders(spark, args.out).items():
        suffix = f" and {len(folders) - 1} more folders" if len(folders) > 1 else ""
        print(f"{name}: {folders[0]}{suffix}")
