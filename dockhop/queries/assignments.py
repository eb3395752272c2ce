"""Queries for hourly assignment plans and their reports."""

from pyspark.sql import DataFrame, SparkSession

from dockhop.functions.geo import DEFICIT, SURPLUS
from dockhop.functions.tours import TOUR_KEY, WINDOW_KEY
from dockhop.network import parts, values
from dockhop.operators import assignment, reports
from dockhop.operators.reports import EARNINGS_INPUT_COLUMNS
from dockhop.queries.inputs import hourly_planning
from dockhop.queries.quality import stockout_episodes
from dockhop.runtime import new_scratch_path, materialize
from dockhop.settings import LoadRule
from dockhop.sources import exports, programmes, solutions
from dockhop.sources.store import Table
from dockhop.studies import outcomes

_WINDOW_TOUR_KEY = (*WINDOW_KEY, *TOUR_KEY)
_DECISION_COLUMNS = (*_WINDOW_TOUR_KEY, "detour", "selected", "bikes")
_MOVE_COLUMNS = (*_WINDOW_TOUR_KEY, "bikes", "detour", "gain")


def assign_fixed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the tours that maximise each hour's gain, with exactly four bikes per taxi."""
    return (
        hourly_planning(spark, data_dir)
        .best_plan(rule=LoadRule.FIXED)
        .select(*_DECISION_COLUMNS)
    )


def assign_variable_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the tours and loads that maximise each hour's gain, with up to four bikes per taxi."""
    return (
        hourly_planning(spark, data_dir)
        .best_plan(rule=LoadRule.VARIABLE)
        .select(*_DECISION_COLUMNS)
    )


def assign_greedy_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a deterministic greedy plan of full loads, shortest detours first."""
    return (
        hourly_planning(spark, data_dir)
        .quick_moves(rule=LoadRule.FIXED)
        .select(*_MOVE_COLUMNS)
    )


def assign_greedy_variable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the greedy plan with loads of one to four bikes, shortest detours first."""
    return (
        hourly_planning(spark, data_dir)
        .quick_moves(rule=LoadRule.VARIABLE)
        .select(*_MOVE_COLUMNS)
    )


def attach_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the greedy plan's decisions to a separate table and join them to all candidate tours."""
    planning = hourly_planning(spark, data_dir)
    decisions = Table(spark, new_scratch_path(spark, "decisions"))
    decisions.replace(planning.quick_moves().select(*_WINDOW_TOUR_KEY, "bikes"))
    plan = assignment.attach_decisions(planning.search.candidates(), decisions.read())
    return plan.select(*_DECISION_COLUMNS)


def plan_optimality_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an upper bound on the optimality gap of each hour's optimised plans."""
    return outcomes.optimality_gaps(hourly_planning(spark, data_dir))


def plan_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the greedy plan's usage of each trip and each station's quota."""
    planning = hourly_planning(spark, data_dir)
    return assignment.plan_usage(planning.quick_plan(), planning.quotas)


def tour_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every shortlisted tour with the greedy plan's decision and its earnings per mile."""
    planning = hourly_planning(spark, data_dir)
    economics = reports.tour_economics(
        planning.quick_plan(*EARNINGS_INPUT_COLUMNS), planning.settings.terms
    )
    return economics.select(
        *_WINDOW_TOUR_KEY, "selected", "bikes", *reports.PER_MILE_COLUMNS
    )


def write_tours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the greedy plan's narrow tour report for all hours as CSV and read it back."""
    planning = hourly_planning(spark, data_dir)
    report = reports.tour_report(
        planning.quick_plan(*EARNINGS_INPUT_COLUMNS), planning.settings.terms
    )
    return exports.write_report(
        report, new_scratch_path(spark, "tours"), "tours", planning.settings
    )


def window_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the greedy plan's tours, bikes, extra distance and earnings per mile for each hour."""
    planning = hourly_planning(spark, data_dir)
    return reports.window_kpis(
        planning.quick_plan(*EARNINGS_INPUT_COLUMNS), planning.settings.terms
    )


def single_passenger_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the greedy plan's coverage and KPIs using only single-passenger trips."""
    planning = hourly_planning(spark, data_dir).with_settings(passengers=1)
    plan = planning.quick_plan(*EARNINGS_INPUT_COLUMNS)
    return reports.window_summary(plan, planning.quotas, planning.settings.terms)


def kpi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the greedy plan's KPIs by day, by month and overall."""
    planning = hourly_planning(spark, data_dir)
    return reports.kpi_rollup(
        planning.quick_plan(*EARNINGS_INPUT_COLUMNS), planning.settings.terms
    )


def kpi_weekly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours of the week in which taxis move the most bikes."""
    return outcomes.weekly_profile(hourly_planning(spark, data_dir))


def unmet_need(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the greedy plan's coverage of hourly station targets and the reason for any shortfall."""
    return outcomes.unmet_need(hourly_planning(spark, data_dir))


def bike_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total planned bikes per station pair over the full history, busiest route first."""
    return outcomes.bike_flows(hourly_planning(spark, data_dir).quick_moves())


def trip_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips per day that reach each funnel stage, from raw record to carrying bikes."""
    return outcomes.trip_funnel(hourly_planning(spark, data_dir))


def tour_availability_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each planned tour's bikes and free docks were available at pickup time."""
    planning = hourly_planning(spark, data_dir)
    return outcomes.availability_check(
        planning.quick_moves("pickup_at"), planning.status
    )


def tour_map_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the planned tours as GeoJSON and read them back."""
    planning = hourly_planning(spark, data_dir)
    moves = planning.quick_moves(*exports.STOP_COLUMNS)
    return exports.write_map_features(
        moves, new_scratch_path(spark, "map"), planning.settings
    )


def stockout_relief(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which bike or dock stockouts the greedy plan would have relieved, and when."""
    moves = hourly_planning(spark, data_dir).quick_moves("pickup_at")
    return outcomes.stockout_relief(stockout_episodes(spark, data_dir), moves)


def export_assignment_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each hour's integer programme for an external solver and read its terms back."""
    planning = hourly_planning(spark, data_dir)
    output_dir = new_scratch_path(spark, "models")
    models = programmes.write_programmes(
        planning.tours(), output_dir, planning.settings
    )
    return programmes.read_programmes(models)


def export_solver_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the greedy plan as solver warm-start files and read back each variable's value."""
    planning = hourly_planning(spark, data_dir)
    output_dir = new_scratch_path(spark, "models")
    programmes.write_programmes(
        planning.quick_plan(), output_dir, planning.settings, with_starts=True
    )
    starts = solutions.read_solutions(spark, f"{output_dir}/starts", pattern="*")
    return starts.lines.selectExpr(
        *WINDOW_KEY, "name AS variable", "bigint(value) AS start_value"
    )


def bottleneck_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shadow prices of each hour's trips and station targets, which bound any plan's gain."""
    planning = hourly_planning(spark, data_dir)
    tours = materialize(planning.tours(*SURPLUS, *DEFICIT))
    return values.bottleneck_values(tours, planning.quotas, planning.settings.terms)


def independent_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profitable, non-dominated full-load tours with their connected component IDs."""
    planning = hourly_planning(spark, data_dir)
    terms = planning.settings.terms
    profitable = materialize(
        parts.filter_profitable_tours(planning.tours(), terms, terms.capacity)
    )
    non_dominated = parts.drop_dominated_tours(profitable, terms.capacity)
    return parts.with_component_ids(non_dominated).select(
        *_WINDOW_TOUR_KEY, "detour", "part"
    )
