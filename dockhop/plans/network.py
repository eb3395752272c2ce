"""Planning for an arbitrary network from its targets and trips, scaling to thousands of stations."""

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame

from dockhop.functions.expressions import to_aliased_columns
from dockhop.functions.geo import (
    DEFICIT,
    DROPOFF,
    PICKUP,
    STATION,
    SURPLUS,
    is_valid_position,
)
from dockhop.functions.tours import TOUR_KEY, WINDOW_KEY
from dockhop.network.search import assign_across_tasks
from dockhop.operators.assignment import selected_tours
from dockhop.operators.reports import run_record
from dockhop.operators.trips import HAS_VALID_ENDPOINTS, trip_distances
from dockhop.plans.planning import Planning
from dockhop.runtime import materialize, run_concurrently
from dockhop.settings import Area, LoadRule, Settings
from dockhop.sources.exports import publish_csv

_WINDOW_START_EXPR = "cast(window_start AS timestamp_ntz) AS window_start"


def _cast_input_columns(
    df: DataFrame, integer_columns: Sequence[str], coordinate_columns: Sequence[str]
) -> DataFrame:
    bigint_casts = (f"bigint({name}) AS {name}" for name in integer_columns)
    typed = df.selectExpr(
        _WINDOW_START_EXPR,
        *bigint_casts,
        *(f"double({name}) AS {name}" for name in coordinate_columns),
    )
    return typed.dropna(subset=[*WINDOW_KEY, integer_columns[0]])


def _require_unique(
    df: DataFrame, key: str, count_expr: str, error_detail: str
) -> None:
    counts = df.groupBy(*WINDOW_KEY, key).agg(*to_aliased_columns(times=count_expr))
    if (duplicate := counts.filter("times > 1").first()) is not None:
        raise ValueError(
            f"{key} {duplicate[key]} {error_detail} in the window of {duplicate.window_start}"
        )


def build_network_planning(
    targets: DataFrame, trips: DataFrame, settings: Settings
) -> Planning:
    """Build a ``Planning`` from the given targets and trips, over the stations' bounding box.

    ``targets`` must have ``window_start``, ``station_id``, ``lat``, ``lon``, ``surplus`` and
    ``deficit``. ``trips`` must have ``window_start``, ``trip_id``, and ``lat`` and ``lon`` prefixed
    with ``pickup_`` and ``dropoff_``. Rows without a window, an id or a valid position are dropped.
    Raises ``ValueError`` if a window has multiple targets for one station or a duplicate trip id.
    """
    stations = _cast_input_columns(
        targets, ["station_id", "surplus", "deficit"], STATION
    )
    stations = materialize(stations.filter(is_valid_position(STATION)).distinct())
    target_count_expr = "count_if(surplus > 0) + count_if(deficit > 0)"
    _require_unique(stations, "station_id", target_count_expr, "has several targets")
    valid_trips = _cast_input_columns(trips, ["trip_id"], [*PICKUP, *DROPOFF]).filter(
        HAS_VALID_ENDPOINTS
    )
    _require_unique(valid_trips, "trip_id", "count(*)", "is repeated")
    bbox_exprs = (
        f"nvl({agg}({name}), 0)" for name in STATION for agg in ("min", "max")
    )
    settings = replace(settings, area=Area(*stations.selectExpr(*bbox_exprs).first()))
    return Planning(
        None, settings, known_targets=stations, known_trips=trip_distances(valid_trips)
    )


def plan_network(
    targets: DataFrame,
    trips: DataFrame,
    folder: str,
    settings: Settings = Settings(),
    rules: Sequence[LoadRule] = tuple(LoadRule),
) -> dict[LoadRule, DataFrame]:
    """Plan every window of ``build_network_planning`` under each load rule, and return the plans.

    The terms, limits, depth and gap are taken from ``settings``. After each plan is audited, two CSV
    reports are published: ``selected_tours``, and ``run`` with each window's gain and a proven upper
    bound on the optimum. Both have a ``load_rule`` column that identifies the plan.
    """
    planning = build_network_planning(targets, trips, settings)
    terms = settings.terms
    tours = materialize(planning.tours(*SURPLUS, *DEFICIT))

    def build_audited_plan(rule: LoadRule) -> DataFrame:
        plan = assign_across_tasks(tours, terms, rule, max_gap=settings.max_gap)
        return planning.audited(plan.drop(*SURPLUS, *DEFICIT), rule)

    plans = dict(
        zip(rules, run_concurrently(planning.spark, build_audited_plan, rules))
    )

    def union_reports(build_report) -> DataFrame:
        rule_reports = (
            build_report(plans[rule]).selectExpr(f"'{rule.value}' AS load_rule", "*")
            for rule in rules
        )
        return reduce(DataFrame.union, rule_reports)

    move_columns = (*WINDOW_KEY, *TOUR_KEY, "bikes", "detour", "gain")
    reports = {
        "selected_tours": union_reports(
            lambda plan: selected_tours(plan, terms).select(*move_columns)
        ),
        "run": union_reports(lambda plan: run_record(plan, settings)),
    }
    publish_csv(reports, folder, planning.settings)
    return plans
