"""The KPI history, one row per window: full runs, resumable backfills and late-data updates.

Windows are independent, so planning a window on its own produces the same row as a full run.
"""

from dataclasses import dataclass, replace
from datetime import datetime
from operator import call
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from dockhop.functions.expressions import timestamp_literal
from dockhop.functions.tours import TOUR_KEY, WINDOW_KEY
from dockhop.operators.assignment import check_gaps, check_limits, selected_tours
from dockhop.operators.reports import (
    EARNINGS_INPUT_COLUMNS,
    RUN_RECORD_COLUMNS,
    SUMMARY_COLUMNS,
    window_results,
)
from dockhop.plans.planning import Planning
from dockhop.runtime import materialize, run_concurrently
from dockhop.settings import MICROSECOND, LoadRule
from dockhop.sources.exports import Export, publish_csv
from dockhop.sources.store import CSV, Table
from dockhop.sources.tables import Source, has_arrival_times, narrowed

WINDOWS_PER_COMMIT = 31 * 24


class AuditedRun(NamedTuple):
    """An audited ``plan`` and its ``window_results``, both materialized."""

    plan: DataFrame
    windows: DataFrame

    def reports(self) -> dict[str, DataFrame]:
        """Return each window's KPIs as ``history``, and its terms, gain and optimality gap as ``run``."""
        return {
            "history": self.windows.select(*SUMMARY_COLUMNS),
            "run": self.windows.select(*RUN_RECORD_COLUMNS),
        }


def build_audited_run(planning: Planning, plan: DataFrame | None = None) -> AuditedRun:
    """Plan every window with variable loads, and validate the plan's limits and optimality gap.

    The plan is aggregated once, concurrently with the limit checks; the gap check and reports reuse
    that aggregate. If a ``plan`` over the same tours is given, with upper bounds, it is audited
    instead of the optimiser's.
    """
    plan = materialize(
        planning.best_plan(*EARNINGS_INPUT_COLUMNS) if plan is None else plan
    )

    def aggregate_and_check_gaps() -> DataFrame:
        windows = materialize(window_results(plan, planning.quotas, planning.settings))
        return check_gaps(windows, planning.allowed_gap(LoadRule.VARIABLE))

    return AuditedRun(
        *run_concurrently(
            planning.spark, call, [lambda: check_limits(plan), aggregate_and_check_gaps]
        )
    )


def checked_summary(planning: Planning) -> DataFrame:
    """Plan and audit every window with variable loads, and return one summary row per window."""
    return build_audited_run(planning).reports()["history"]


def publish_run(
    planning: Planning, folder: str, with_tours: bool = True
) -> dict[str, Export]:
    """Plan and audit every window with variable loads, and publish the run's ``reports`` as CSV.

    ``with_tours`` adds the ``selected_tours`` report. Windows without tours are omitted, and reports
    from earlier runs are removed from the folder. Returns the reports by name.
    """
    run = build_audited_run(planning)
    settings = planning.settings
    reports = run.reports()
    if with_tours:
        moves = selected_tours(run.plan, settings.terms)
        reports["selected_tours"] = moves.select(
            *WINDOW_KEY, *TOUR_KEY, "bikes", "detour", "gain"
        )
    return publish_csv(reports, folder, settings)


def plan_history(planning: Planning, folder: str) -> DataFrame:
    """Call ``publish_run`` without the tours, and read the KPI history back from the output files."""
    return publish_run(planning, folder, with_tours=False)["history"].read()


def resume_history(
    planning: Planning, folder: str, windows_per_commit: int = WINDOWS_PER_COMMIT
) -> DataFrame:
    """Append missing windows to the CSV ``history`` in the folder, and return the full history.

    Each batch of windows is committed together with a checkpoint, so an interruption loses at most
    one batch and no committed window, with or without tours, is planned twice. ``run_no`` identifies
    the run that wrote each row. Later runs may change the stop time but no other setting.
    """
    table = Table(planning.spark, f"{folder}/history", CSV)
    schedule = planning.settings.schedule
    unbounded_settings = replace(
        planning.settings, schedule=replace(schedule, stop=datetime.max)
    )
    table.require_settings(unbounded_settings)
    run_no = table.notes.get("run_no", 0) + 1
    start = datetime.fromisoformat(
        table.notes.get("next_start", schedule.first.isoformat())
    )
    while start < schedule.stop or not table.exists:
        stop = min(start + windows_per_commit * schedule.step, schedule.stop)
        batch_schedule = replace(schedule, first=start, stop=stop)
        summary = checked_summary(planning.with_settings(schedule=batch_schedule))
        start = batch_schedule.next_start
        table.append(
            summary.withColumn("run_no", lit(run_no)).hint("rebalance"),
            next_start=start.isoformat(),
            run_no=run_no,
            settings=repr(unbounded_settings),
        )
    return table.read()


@dataclass(frozen=True)
class _Received:
    """A source filtered to rows received from ``since`` (inclusive) to ``until`` (exclusive)."""

    source: Source
    since: datetime
    until: datetime

    @property
    def spark(self):
        return self.source.spark

    def narrowed(self, **spans) -> "_Received":
        return replace(self, source=narrowed(self.source, **spans))

    def table(self, name: str) -> DataFrame:
        df = narrowed(self.source, arrived=[(self.since, self.until)]).table(name)
        if "received_at" not in df.columns:
            return df
        return df.filter(
            f"received_at >= {timestamp_literal(self.since)} AND received_at < {timestamp_literal(self.until)}"
        )


def _get_arrival_cutoff(planning: Planning) -> datetime:
    arrival_times = planning.status.select("received_at").union(
        planning.all_rides.select("received_at")
    )
    (max_received_at,) = arrival_times.selectExpr("max(received_at)").first()
    return (max_received_at or datetime.min) + MICROSECOND


def _find_affected_windows(arrivals: Planning) -> DataFrame:
    station_windows = arrivals.readings.select(*WINDOW_KEY, "station_id").distinct()
    return (
        arrivals.located(station_windows)
        .select(*WINDOW_KEY)
        .union(arrivals.trips.select(*WINDOW_KEY))
    )


def _merge_arrivals(
    planning: Planning, table: Table, since: datetime, until: datetime
) -> None:
    arrivals = replace(planning, source=_Received(planning.source, since, until))
    snapshot = replace(planning, source=_Received(planning.source, datetime.min, until))
    revision = table.notes.get("revision", 0) + 1
    metadata = {
        "read_until": until.isoformat(),
        "revision": revision,
        "settings": repr(planning.settings),
    }
    if not table.exists:
        summary = checked_summary(snapshot).withColumn("change", lit("kept"))
        table.replace(summary.withColumn("revision", lit(revision)), **metadata)
        return
    affected = snapshot.restricted_to(_find_affected_windows(arrivals))
    existing_windows = table.read().selectExpr(*WINDOW_KEY, "'replaced' AS change")
    summary = (
        checked_summary(affected)
        .join(existing_windows, list(WINDOW_KEY), "left")
        .fillna("inserted", ["change"])
    )
    table.merge(
        summary.withColumn("revision", lit(revision)), affected.only_windows, **metadata
    )


def update_history(
    planning: Planning, folder: str, until: datetime | None = None
) -> DataFrame:
    """Incrementally update the CSV ``history`` with rows received before ``until`` (default: all).

    Only windows containing a new reading or trip are replanned, using all of their rows; a window
    left without tours is deleted. ``change`` records how the latest update affected each row:
    ``kept``, ``replaced`` or ``inserted``; rows from the initial load count as kept. If there is no
    new data, nothing is planned or written. Readings and trips must record their arrival time,
    because event time alone cannot distinguish a late row from one already processed.
    """
    if not (
        has_arrival_times(planning.status) and has_arrival_times(planning.all_rides)
    ):
        raise ValueError(
            "an update needs readings and trips with a recorded received_at"
        )
    table = Table(planning.spark, f"{folder}/history", CSV)
    table.require_settings(planning.settings)
    since = datetime.fromisoformat(
        table.notes.get("read_until", datetime.min.isoformat())
    )
    until = until or _get_arrival_cutoff(planning)
    if until > since:
        _merge_arrivals(planning, table, since, until)
    change_type = expr(f"if(revision = {table.notes['revision']}, change, 'kept')")
    return table.read().withColumn("change", change_type).drop("revision")
