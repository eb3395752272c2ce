"""Deterministic surrogate keys and row numbers for trips that have no id.

Trips are numbered in the sort order of their recorded values, so duplicate rows remain distinct
trips. Numbering restarts in each hour or window. A run therefore numbers only the trips it plans,
and its ids match those of any other run, regardless of time range or data added to other hours.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from dockhop.functions.clock import time_bucket
from dockhop.functions.expressions import timestamp_literal
from dockhop.functions.geo import DROPOFF, PICKUP
from dockhop.functions.tours import WINDOW_KEY
from dockhop.operators.skew import rank_rows
from dockhop.operators.windows import Span, filter_spans

# A trip's recorded columns, in the order used by the source data.
TRIP_SORT_COLUMNS = (
    *("pickup_at", "dropoff_at", "passengers", "metered_miles", "fare"),
    *(PICKUP.lon, PICKUP.lat, DROPOFF.lon, DROPOFF.lat),
)
IDS_PER_HOUR = 10**11


def expand_to_whole_hours(start: datetime, end: datetime) -> Span:
    """Expand a time span to cover every hour it overlaps in full."""
    return (
        start.replace(minute=0, second=0, microsecond=0),
        end.replace(minute=59, second=59, microsecond=999_999),
    )


def with_trip_ids(trips: DataFrame, spans: Sequence[Span] = ()) -> DataFrame:
    """Prepend ``trip_id``: the pickup hour times ``IDS_PER_HOUR``, plus the row number in that hour.

    If ``spans`` is given, only the hours they overlap are read, numbered and returned. Hours are
    counted from year 1, and hour 0 holds trips without a valid pickup time. Skewed hours are sorted
    across multiple tasks.
    """
    if spans:
        trips = filter_spans(
            trips, "pickup_at", [expand_to_whole_hours(*span) for span in spans]
        )
    has_valid_time = f"pickup_at BETWEEN {timestamp_literal(datetime.min)} AND {timestamp_literal(datetime.max)}"
    by_hour = trips.withColumn(
        "hour", expr(f"if({has_valid_time}, {time_bucket('pickup_at')} + 1, 0)")
    )
    numbered = rank_rows(
        by_hour, ["hour"], [*TRIP_SORT_COLUMNS, "received_at"], "number"
    )
    number_expr = f"if(number < {IDS_PER_HOUR}, number, raise_error('an hour has run out of trip ids'))"
    return numbered.selectExpr(
        f"hour * {IDS_PER_HOUR} + {number_expr} AS trip_id", *trips.columns
    )


def number_by_window(eligible: DataFrame, name: str) -> DataFrame:
    """Number each window's eligible trips consecutively from 1; nulls sort first."""
    return rank_rows(eligible, WINDOW_KEY, TRIP_SORT_COLUMNS, name)
