"""Streaming jobs that maintain station targets, the KPI history, and the supply-demand balance.

All three keep state for open windows only, and a late row updates its window's aggregates without
a rescan; see ``closing``.
"""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dockhop.functions.expressions import to_aliased_columns
from dockhop.functions.tours import WINDOW_KEY
from dockhop.operators.stations import station_targets, with_targets
from dockhop.plans.history import checked_summary
from dockhop.plans.planning import Planning
from dockhop.runtime import materialize
from dockhop.sources.store import Table
from dockhop.streaming.closing import (
    WATERMARK_DELAY,
    ClosedWindows,
    compute_occupancy,
    aggregate_windows,
)
from dockhop.streaming.sink import write_stateful_batches


def saved_targets(spark: SparkSession, folder: str) -> Table:
    """Return the table of imbalanced stations per window."""
    schema = (
        "window_start timestamp_ntz, station_id bigint, surplus bigint, deficit bigint"
    )
    return Table(spark, f"{folder}/targets", schema=schema, day_of="window_start")


def saved_history(spark: SparkSession, folder: str) -> Table:
    """Return the KPI history table maintained by ``start_planning``."""
    schema = """window_start timestamp_ntz, trips bigint, surplus_stations bigint,
        deficit_stations bigint, tours bigint, selected_tours bigint, delivered_bikes bigint,
        mean_detour double, benchmark_per_mile double, operator_per_mile double,
        distance_ratio double"""
    return Table(spark, f"{folder}/live_history", schema=schema)


def saved_balance(spark: SparkSession, folder: str) -> Table:
    """Return the table of taxi supply and bike rebalancing demand per window."""
    schema = """window_start timestamp_ntz, trips bigint, total_surplus bigint,
        total_deficit bigint, movable_bikes bigint"""
    return Table(spark, f"{folder}/supply_and_need", schema=schema)


def _filter_windows_to_recompute(aggregates: DataFrame, only_closed: bool) -> DataFrame:
    """Filter a micro-batch's aggregates to the windows that must be recomputed."""
    return aggregates.filter("closed" if only_closed else "changed")


def start_targets(
    planning: Planning,
    status: DataFrame,
    folder: str,
    every: str | None = None,
    grace: timedelta = WATERMARK_DELAY,
    only_closed: bool = False,
) -> StreamingQuery:
    """Upsert station targets, deleting a station's row if late readings show it to be balanced.

    See ``start_planning`` for ``grace`` and ``only_closed``.
    """
    table = saved_targets(planning.spark, folder)
    table.require_settings(planning.settings)
    closed_windows = ClosedWindows(planning.spark, f"{table.path}_closed")

    def write_batch(aggregates: DataFrame, batch_id: int) -> None:
        closed_windows.take_over(aggregates, batch_id)
        windows = (
            _filter_windows_to_recompute(aggregates, only_closed)
            .select(*WINDOW_KEY)
            .distinct()
        )
        if not windows.isEmpty():
            occupancy = planning.located(closed_windows.occupancy(windows, aggregates))
            table.merge(
                station_targets(occupancy, planning.settings.tiers), scope=windows
            )

    aggregates = aggregate_windows(
        planning.usable_readings(status), planning.settings.schedule, grace
    )
    return write_stateful_batches(aggregates, write_batch, table, every)


def start_planning(
    planning: Planning,
    status: DataFrame,
    folder: str,
    every: str | None = None,
    grace: timedelta = WATERMARK_DELAY,
    only_closed: bool = False,
) -> StreamingQuery:
    """Plan each window that receives new readings, and upsert or delete its KPI history row.

    A window closes once readings from ``grace`` after its end have arrived, and only open windows
    hold state. With ``only_closed``, a window is not planned until it closes. In both modes, a late
    reading triggers replanning. Trips are re-read for every batch, but only for affected windows.
    """
    history_table = saved_history(planning.spark, folder)
    history_table.require_settings(planning.settings)
    closed_windows = ClosedWindows(planning.spark, f"{history_table.path}_closed")

    def write_batch(aggregates: DataFrame, batch_id: int) -> None:
        closed_windows.take_over(aggregates, batch_id)
        batch_planning = planning.restricted_to(
            planning.located(_filter_windows_to_recompute(aggregates, only_closed))
        )
        if batch_planning.only_spans:
            occupancy = planning.located(
                closed_windows.occupancy(batch_planning.only_windows, aggregates)
            )
            targets = station_targets(occupancy, planning.settings.tiers)
            summary = checked_summary(replace(batch_planning, known_targets=targets))
            history_table.merge(summary, scope=batch_planning.only_windows)

    aggregates = aggregate_windows(
        planning.usable_readings(status), planning.settings.schedule, grace
    )
    return write_stateful_batches(aggregates, write_batch, history_table, every)


def start_balance(
    planning: Planning,
    status: DataFrame,
    trips: DataFrame,
    folder: str,
    every: str | None = None,
    grace: timedelta = WATERMARK_DELAY,
    only_closed: bool = False,
) -> StreamingQuery:
    """Maintain the maximum number of movable bikes per window, given its targets and taxi trips.

    Trips and readings share one stateful aggregation. With a single query and checkpoint, it does
    not matter which input stream is ahead. See ``start_planning`` for ``grace`` and
    ``only_closed``.
    """
    balance_table = saved_balance(planning.spark, folder)
    settings = planning.settings
    balance_table.require_settings(settings)
    closed_windows = ClosedWindows(planning.spark, f"{balance_table.path}_closed")
    agg_exprs = to_aliased_columns(
        trips="sum(trips)",
        total_surplus="sum(surplus)",
        total_deficit="sum(deficit)",
        movable_bikes=f"least(sum(surplus), sum(deficit), {settings.terms.capacity} * sum(trips))",
    )

    def write_batch(aggregates: DataFrame, batch_id: int) -> None:
        closed_windows.take_over(aggregates, batch_id)
        windows = (
            _filter_windows_to_recompute(aggregates, only_closed)
            .select(*WINDOW_KEY)
            .distinct()
        )
        if not windows.isEmpty():
            totals = closed_windows.totals(windows, aggregates)
            demand_df = with_targets(
                planning.located(compute_occupancy(totals)), settings.tiers
            )
            supply_df = totals.filter("trips > 0").selectExpr(
                *WINDOW_KEY, "0L", "0L", "trips"
            )
            combined_df = demand_df.selectExpr(
                *WINDOW_KEY, "surplus", "deficit", "0L AS trips"
            ).union(supply_df)
            balance_table.merge(
                combined_df.groupBy(*WINDOW_KEY).agg(*agg_exprs), scope=windows
            )

    readings = planning.usable_readings(status)
    eligible_trips = planning.eligible(trips)
    aggregates = aggregate_windows(readings, settings.schedule, grace, eligible_trips)
    return write_stateful_batches(aggregates, write_batch, balance_table, every)
