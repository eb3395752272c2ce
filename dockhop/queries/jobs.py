"""End-to-end planning jobs."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dockhop.operators import reports
from dockhop.plans import (
    carryover,
    dispatch,
    history,
    requests,
    single_window,
    without_ids,
)
from dockhop.plans.planning import Planning
from dockhop.queries.inputs import hourly_planning, showcase_planning
from dockhop.runtime import new_scratch_path, materialize
from dockhop.sources.tables import ParquetFolder


def plan_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one window's tour report: the trips that should carry a full load and their earnings."""
    return single_window.plan_window(
        showcase_planning(spark, data_dir), new_scratch_path(spark, "window")
    ).tours


def plan_window_full_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the single-window tour report with all columns, for inspection and map rendering."""
    output_dir = new_scratch_path(spark, "window")
    return single_window.plan_window(
        showcase_planning(spark, data_dir), output_dir, wide=True
    ).tours


def plan_window_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the single-window plan's KPIs as one row."""
    planning = showcase_planning(spark, data_dir)
    return single_window.compute_plan_kpis(
        planning, single_window.plan_full_loads(planning)
    )


def export_window_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one window's station pairs with names, positions and targets as CSV and read them back."""
    return single_window.export_pairs(
        showcase_planning(spark, data_dir), new_scratch_path(spark, "window")
    )


def plan_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of KPIs for every hour with tours, planned with loads of up to four bikes."""
    return history.plan_history(
        hourly_planning(spark, data_dir), new_scratch_path(spark, "history")
    )


def publish_plan_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a run and return each hour's terms, gain and whether its plan is proven optimal."""
    return history.publish_run(
        hourly_planning(spark, data_dir), new_scratch_path(spark, "run")
    )["run"].read()


def _with_schedule_stop(planning: Planning, stop: datetime) -> Planning:
    return planning.with_settings(
        schedule=replace(planning.settings.schedule, stop=stop)
    )


def resume_plan_history(
    spark: SparkSession, data_dir: str, first_stop: datetime = datetime(2014, 6, 1)
) -> DataFrame:
    """Return the KPI history after a partial run, a resumed run that completes it, and a rerun."""
    planning = hourly_planning(spark, data_dir)
    output_dir = new_scratch_path(spark, "history")
    history.resume_history(_with_schedule_stop(planning, first_stop), output_dir)
    history.resume_history(planning, output_dir)
    return history.resume_history(planning, output_dir)


def append_summary(
    spark: SparkSession, data_dir: str, first_stop: datetime = datetime(2014, 6, 1)
) -> DataFrame:
    """Build the greedy plan's history up to ``first_stop``, then append an overlapping run."""

    def build_summary(planning: Planning) -> DataFrame:
        plan = planning.quick_plan(*reports.EARNINGS_INPUT_COLUMNS)
        return reports.window_summary(plan, planning.quotas, planning.settings.terms)

    planning = hourly_planning(spark, data_dir)
    existing_summary = materialize(
        build_summary(_with_schedule_stop(planning, first_stop))
    )
    return reports.append_summary(existing_summary, build_summary(planning))


def upsert_late_windows(
    spark: SparkSession, data_dir: str, first_cut: datetime = datetime(2014, 6, 14, 18)
) -> DataFrame:
    """Build a KPI history from rows received before ``first_cut``, then update it with later rows."""
    planning = hourly_planning(spark, data_dir)
    output_dir = new_scratch_path(spark, "history")
    history.update_history(planning, output_dir, until=first_cut)
    return history.update_history(planning, output_dir)


def plan_requested_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan every single-window request with its own settings and return the results."""
    source = ParquetFolder(spark, data_dir)
    output_dir = new_scratch_path(spark, "requests")
    return requests.plan_requests(source, source.table("run_requests"), output_dir)


def plan_with_carryover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the hours sequentially, deducting moved bikes from the next two hours' targets."""
    return carryover.plan_with_carryover(hourly_planning(spark, data_dir))


def replay_live_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate live dispatch, where each taxi decides at pickup using the previous hour's demand."""
    return dispatch.replay_dispatch(hourly_planning(spark, data_dir))


def plan_trips_without_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingested trips, numbered within each hour, with their assigned tour if any."""
    planning = hourly_planning(spark, data_dir)
    output_dir = new_scratch_path(spark, "rides")
    rides = without_ids.load_rides(planning.source.table("trip_lines"), output_dir)
    return without_ids.plan_without_ids(planning, rides.path, output_dir).selectExpr(
        *(
            "window_start",
            "trip_no",
            "pickup_datetime",
            "fare_amount AS fare",
            "orig_distance",
        ),
        *("surplus_id", "deficit_id", "detour", "bikes"),
    )
