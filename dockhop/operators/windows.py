"""Time range filters and assignment of rows to planning windows."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, to_date, window

from dockhop.functions.expressions import (
    timestamp_literal,
    interval_literal,
    to_aliased_columns,
)
from dockhop.settings import MICROSECOND, Schedule

Span = tuple[datetime, datetime]

_EPOCH = datetime(1970, 1, 1)
_MAX_SPANS = 64


def _format_duration(duration: timedelta) -> str:
    return f"{duration // MICROSECOND} microseconds"


def filter_time(
    df: DataFrame, time_col: str, start: datetime, end: datetime
) -> DataFrame:
    """Keep rows from ``start`` to ``end``, inclusive. The predicate is pushed down to the scan."""
    return filter_spans(df, time_col, [(start, end)])


def filter_spans(df: DataFrame, time_col: str, spans: Sequence[Span]) -> DataFrame:
    """Keep rows within any of the spans, inclusive. The predicate is pushed down to the scan."""
    predicates = (
        f"{time_col} >= {timestamp_literal(start)} AND {time_col} <= {timestamp_literal(end)}"
        for start, end in spans
    )
    return df.filter(" OR ".join(predicates))


def get_covering_spans(windows: DataFrame, schedule: Schedule) -> tuple[Span, ...]:
    """Return up to ``_MAX_SPANS`` sorted spans covering the windows, split at the largest gaps between days."""
    bounds = to_aliased_columns(first="min(window_start)", last="max(window_start)")
    days = sorted(windows.groupBy(to_date("window_start")).agg(*bounds).collect())
    gaps = sorted((days[i].first - days[i - 1].last, i) for i in range(1, len(days)))
    split_points = sorted(i for gap, i in gaps[1 - _MAX_SPANS :] if gap > schedule.step)
    day_ranges = zip([0, *split_points], [*split_points, len(days)]) if days else ()
    return tuple(
        (days[start].first, days[end - 1].last + schedule.length)
        for start, end in day_ranges
    )


def assign_windows(df: DataFrame, time_col: str, schedule: Schedule) -> DataFrame:
    """Add ``window_start``, emitting each row once per window that contains it. Supports streaming."""
    in_range = filter_time(df, time_col, schedule.first, schedule.last_instant)
    if schedule.count == 1:
        return in_range.withColumn(
            "window_start", expr(timestamp_literal(schedule.first))
        )

    # Spark windows are end-exclusive and cannot have gaps, so oversize them and filter afterwards.
    time_window = window(
        time_col,
        _format_duration(max(schedule.step, schedule.length + MICROSECOND)),
        _format_duration(schedule.step),
        _format_duration((schedule.first - _EPOCH) % schedule.step),
    )
    return in_range.withColumn("window_start", time_window["start"]).filter(
        f"window_start >= {timestamp_literal(schedule.first)} AND window_start < {timestamp_literal(schedule.stop)}"
        f" AND {time_col} <= window_start + {interval_literal(schedule.length)}"
    )


def build_window_calendar(spark: SparkSession, schedule: Schedule) -> DataFrame:
    """Return one ``window_start`` row for each window in the schedule."""
    start_expr = (
        f"{timestamp_literal(schedule.first)} + id * {interval_literal(schedule.step)}"
    )
    return spark.range(schedule.count).selectExpr(f"{start_expr} AS window_start")


def window_volumes(
    status: DataFrame, trips: DataFrame, schedule: Schedule
) -> DataFrame:
    """Count the raw readings and trips in each window, including empty windows."""

    def select_counts(df: DataFrame, readings: int, trips: int) -> DataFrame:
        return df.selectExpr(
            "window_start", f"{readings} AS readings", f"{trips} AS trips"
        )

    return (
        select_counts(
            assign_windows(status, "observed_at", schedule), readings=1, trips=0
        )
        .union(
            select_counts(
                assign_windows(trips, "pickup_at", schedule), readings=0, trips=1
            )
        )
        .union(
            select_counts(
                build_window_calendar(status.sparkSession, schedule),
                readings=0,
                trips=0,
            )
        )
        .groupBy("window_start")
        .agg(
            *to_aliased_columns(
                window_end=f"window_start + {interval_literal(schedule.length)}",
                readings="sum(readings)",
                trips="sum(trips)",
            )
        )
    )
