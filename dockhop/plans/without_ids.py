"""Plan from raw trip records, which have nine fields and no trip ID."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from dockhop.functions.clock import time_bucket
from dockhop.functions.expressions import timestamp_literal
from dockhop.functions.tours import WINDOW_KEY
from dockhop.operators.assignment import selected_tours
from dockhop.operators.skew import lookup_join, estimate_size_bytes
from dockhop.operators.trip_ids import number_by_window
from dockhop.plans.history import build_audited_run
from dockhop.plans.planning import Planning
from dockhop.runtime import materialize
from dockhop.settings import Schedule
from dockhop.sources.arranged import ClusteredTable
from dockhop.sources.deliveries import classify_trip_lines, parse_trip_lines
from dockhop.sources.exports import publish_csv
from dockhop.sources.store import Table
from dockhop.sources.tables import COMMON_COLUMN_NAMES, TRIP_FIELDS

_HOUR_COLUMN = "hours_since_year_1"
_MOVE_COLUMNS = ("surplus_id", "deficit_id", "detour", "bikes", "gain")


def load_rides(lines: DataFrame, output_dir: str) -> Table:
    """Parse the valid CSV lines and write their nine fields to the ``rides`` table in ``output_dir``.

    The table is partitioned by day and sorted by pickup time, so a window scans little beyond its
    own hours. Spark cannot push down filters on timestamps without a time zone, so the hour is also
    stored as an integer. Each load overwrites the table.
    """
    sort_exprs = ["pickup_datetime", "xxhash64(dropoff_datetime, spark_partition_id())"]
    table = ClusteredTable(
        lines.sparkSession, f"{output_dir}/rides", "pickup_datetime", "day", sort_exprs
    )
    valid_lines = classify_trip_lines(lines).filter("verdict = 'ok'")
    hour_expr = f"{time_bucket('pickup_datetime')} AS {_HOUR_COLUMN}"
    table.replace(
        materialize(parse_trip_lines(valid_lines).selectExpr(*TRIP_FIELDS, hour_expr))
    )
    return table


def read_rides(spark: SparkSession, path: str, schedule: Schedule) -> DataFrame:
    """Read the nine trip fields from plain Parquet, or from a saved table pruned to the schedule."""
    table = Table(spark, path)
    df = table.read(schedule.days) if table.exists else spark.read.parquet(path)
    if _HOUR_COLUMN in df.columns:
        first_hour, last_hour = (
            time_bucket(timestamp_literal(timestamp)) for timestamp in schedule.span
        )
        df = df.filter(
            f"{_HOUR_COLUMN} >= {first_hour} AND {_HOUR_COLUMN} <= {last_hour}"
        )
    cast_exprs = (
        f"cast({name} AS {dtype}) AS {COMMON_COLUMN_NAMES[name]}"
        for name, dtype in TRIP_FIELDS.items()
    )
    return df.selectExpr(*cast_exprs)


def plan_without_ids(planning: Planning, rides_path: str, output_dir: str) -> DataFrame:
    """Plan and audit every window with variable loads, reading trips from ``rides_path``.

    Eligible trips are numbered within each window by their nine fields, after all filters, so a
    window's result is the same whether it is planned alone or with others. Publishes ``history``,
    ``run`` and ``selected_tours``, which includes those fields to trace each tour to its trip.

    Returns every eligible trip with its ``trip_no`` and its tour, or 0 ``bikes`` if it has none.
    """
    settings = planning.settings
    rides = read_rides(planning.spark, rides_path, settings.schedule)
    planning = replace(
        planning, known_trips=number_by_window(planning.eligible(rides), "trip_id")
    )
    run = build_audited_run(planning)
    join_keys = [*WINDOW_KEY, "trip_id"]

    moves = selected_tours(run.plan, settings.terms).select(*join_keys, *_MOVE_COLUMNS)
    field_exprs = (f"{COMMON_COLUMN_NAMES[name]} AS {name}" for name in TRIP_FIELDS)
    trips = (
        lookup_join(
            planning.trips,
            moves,
            join_keys,
            estimate_size_bytes(moves),
            ["trip_id"],
            how="left",
        )
        .selectExpr(
            *WINDOW_KEY,
            "trip_id AS trip_no",
            *field_exprs,
            "orig_distance",
            *_MOVE_COLUMNS,
        )
        .fillna(0, ["bikes"])
    )
    tour_reports = {"selected_tours": trips.filter("surplus_id IS NOT NULL")}
    publish_csv(run.reports() | tour_reports, output_dir, settings)
    return trips
