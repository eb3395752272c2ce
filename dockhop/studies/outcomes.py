"""Metrics for plan quality, station coverage and feasibility."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from dockhop.functions.clock import seconds_between, time_bucket
from dockhop.functions.expressions import columns, to_aliased_columns
from dockhop.functions.geo import DEFICIT, SURPLUS
from dockhop.functions.tours import TOUR_KEY, WINDOW_KEY, gain
from dockhop.operators.assignment import DECISION_INPUT_COLUMNS, with_gap
from dockhop.operators.readings import readings_as_of
from dockhop.operators.reports import aggregate_plan_totals
from dockhop.operators.skew import rank_rows
from dockhop.operators.stations import explode_by_station, station_roles
from dockhop.operators.windows import assign_windows
from dockhop.plans.planning import Planning
from dockhop.runtime import materialize
from dockhop.settings import LoadRule


def optimality_gaps(planning: Planning) -> DataFrame:
    """Compare the optimiser's gain with its upper bound for each window and load rule."""
    terms = planning.settings.terms
    tours = planning.search.by_window(materialize(planning.tours(*SURPLUS, *DEFICIT)))
    totals = to_aliased_columns(
        gain=f"sum(if(selected, {gain(terms)}, 0D))", upper_bound="max(upper_bound)"
    )
    fixed, variable = (
        planning.optimised(tours, rule, *WINDOW_KEY, *DECISION_INPUT_COLUMNS)
        .groupBy(*WINDOW_KEY, lit(rule.value).alias("load_rule"))
        .agg(*totals)
        for rule in LoadRule
    )
    return with_gap(fixed.union(variable))


def weekly_profile(planning: Planning) -> DataFrame:
    """Aggregate the quick plan's bikes and gain by hour of the week; ``weekday`` 1 is Monday.

    Each group has one row per week of history, so an exact median is cheap.
    """
    return (
        aggregate_plan_totals(planning.quick_plan())
        .groupBy(
            *to_aliased_columns(
                weekday="weekday(window_start) + 1", hour_of_day="hour(window_start)"
            )
        )
        .agg(
            *to_aliased_columns(
                windows="count(*)",
                mean_bikes="avg(delivered_bikes)",
                median_bikes="median(delivered_bikes)",
                max_bikes="max(delivered_bikes)",
                mean_gain=f"avg({gain(planning.settings.terms, 'delivered_bikes')})",
            )
        )
    )


def unmet_need(planning: Planning) -> DataFrame:
    """Report how much of each target the quick plan meets and which stage caused any shortfall."""
    planning = replace(planning, known_targets=materialize(planning.targets))
    join_keys = [*WINDOW_KEY, "station_id"]
    stops = explode_by_station(planning.quick_plan(), *WINDOW_KEY, "bikes")
    outcome_expr = """
        CASE WHEN partners IS NULL THEN 'no_partner'
             WHEN bikes IS NULL THEN 'no_tour'
             WHEN bikes = 0 THEN 'not_selected'
             WHEN bikes < target THEN 'partial'
             ELSE 'met' END"""
    return (
        station_roles(planning.targets)
        .join(planning.quotas.select(*join_keys, "partners"), join_keys, "left")
        .join(
            stops.groupBy(*join_keys).agg(*to_aliased_columns(bikes="sum(bikes)")),
            join_keys,
            "left",
        )
        .selectExpr(
            *join_keys,
            "role",
            "target",
            "nvl(bikes, 0L) AS moved",
            "target - nvl(bikes, 0L) AS unmet",
            f"{outcome_expr} AS outcome",
        )
    )


def bike_flows(moves: DataFrame) -> DataFrame:
    """Aggregate moves by directed route, add flow net of the reverse route, and rank by bikes."""
    undirected_window = "OVER (PARTITION BY sort_array(array(surplus_id, deficit_id)))"
    routes = (
        moves.groupBy("surplus_id", "deficit_id")
        .agg(
            *to_aliased_columns(
                tours="count(*)",
                windows="count(DISTINCT window_start)",
                bikes="sum(bikes)",
                mean_detour="avg(detour)",
            )
        )
        .withColumn("net_bikes", expr(f"2 * bikes - sum(bikes) {undirected_window}"))
    )
    return rank_rows(routes, (), ["-bikes", "surplus_id", "deficit_id"], "flow_rank")


def trip_funnel(planning: Planning) -> DataFrame:
    """Count the trips at each funnel stage, from raw record to selected, by pickup date."""
    schedule = planning.settings.schedule
    if schedule.length >= schedule.step:
        raise ValueError("a funnel needs windows that do not overlap")
    stages = ("trips", "in_window", "eligible", "with_tour", "shortlisted", "selected")

    def flag_stages(df: DataFrame, **conditions: str) -> DataFrame:
        flags = (f"{conditions.get(stage, 'false')} AS {stage}" for stage in stages)
        return df.selectExpr("date(pickup_at) AS pickup_date", *flags)

    trip_keys = (*WINDOW_KEY, "trip_id", "pickup_at")
    decisions = (
        planning.quick_plan("pickup_at")
        .groupBy(*trip_keys)
        .agg(*to_aliased_columns(chosen="any(selected)"))
    )
    return (
        flag_stages(planning.all_rides.filter("pickup_at IS NOT NULL"), trips="true")
        .union(
            flag_stages(
                assign_windows(planning.all_rides, "pickup_at", schedule),
                in_window="true",
            )
        )
        .union(flag_stages(planning.trips, eligible="true"))
        .union(
            flag_stages(
                planning.search.candidates().select(*trip_keys).distinct(),
                with_tour="true",
            )
        )
        .union(flag_stages(decisions, shortlisted="true", selected="chosen"))
        .groupBy("pickup_date")
        .agg(*to_aliased_columns(**{stage: f"count_if({stage})" for stage in stages}))
    )


def availability_check(moves: DataFrame, status: DataFrame) -> DataFrame:
    """Check that the latest readings as of each tour's ``pickup_at`` show enough bikes and docks.

    The ``verdict`` is ``short`` if either count is too low, else ``unknown`` if either is missing,
    else ``ok``.
    """
    tour_columns = (*WINDOW_KEY, *TOUR_KEY, "bikes AS load", "pickup_at AS moment")
    stops = explode_by_station(materialize(moves), *tour_columns)
    verdict_expr = """
        CASE WHEN least(bikes_seen, docks_seen) < bikes THEN 'short'
             WHEN bikes_seen IS NULL OR docks_seen IS NULL THEN 'unknown'
             ELSE 'ok' END"""
    return (
        stops.join(readings_as_of(stops, status), ["station_id", "moment"], "left")
        .groupBy(*WINDOW_KEY, *TOUR_KEY)
        .agg(
            *to_aliased_columns(
                bikes="max(load)",
                bikes_seen="max(bikes) FILTER (WHERE role = 'surplus')",
                docks_seen="max(docks) FILTER (WHERE role = 'deficit')",
            )
        )
        .withColumns(columns(verdict=verdict_expr))
    )


def stockout_relief(episodes: DataFrame, moves: DataFrame) -> DataFrame:
    """Count the tours that would have relieved each stock-out episode, with the wait for the first.

    A tour relieves an empty station that it delivers to, or a full one that it collects from, if
    its ``pickup_at`` falls within the episode. The range join is bucketed by hour to avoid
    matching against a station's entire history.
    """
    episodes = materialize(
        episodes.select("station_id", "started_at", "kind", "last_seen_at")
    )
    hour_buckets = f"explode(sequence({time_bucket('started_at')}, {time_bucket('last_seen_at')})) AS hour"
    stops = explode_by_station(moves, "pickup_at", "bikes").selectExpr(
        "*",
        "if(role = 'surplus', 'full', 'empty') AS kind",
        f"{time_bucket('pickup_at')} AS hour",
    )
    relief = (
        stops.join(
            episodes.selectExpr("*", hour_buckets), ["station_id", "kind", "hour"]
        )
        .filter("pickup_at >= started_at AND pickup_at <= last_seen_at")
        .groupBy("station_id", "started_at")
        .agg(
            *to_aliased_columns(
                tours="count(*)", bikes="sum(bikes)", first_relief_at="min(pickup_at)"
            )
        )
    )
    return (
        episodes.join(relief, ["station_id", "started_at"], "left")
        .fillna(0, ["tours", "bikes"])
        .withColumn(
            "wait_seconds", expr(seconds_between("started_at", "first_relief_at"))
        )
    )
