"""Batch planning of single-window requests, each with its own window, area, terms and limits.

The request ID replaces the window in every key, and request settings are passed as columns. Grid
and time bucket sizes are chosen per request, so one request cannot make another costlier to plan.
"""

from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit

from dockhop.functions.clock import seconds_between, time_bucket
from dockhop.functions.expressions import is_finite, to_aliased_columns
from dockhop.functions.geo import STATION, in_area
from dockhop.functions.tours import TOUR_KEY, gain
from dockhop.network.search import assign_by_size
from dockhop.operators import assignment, stations
from dockhop.operators.grid import PerAreaGrid
from dockhop.operators.reports import aggregate_plan_totals
from dockhop.operators.shortlist import shortlist
from dockhop.operators.skew import lookup_join, estimate_size_bytes
from dockhop.operators.tours import TourSearch
from dockhop.operators.trips import filter_trips, trip_distances
from dockhop.operators.windows import filter_time
from dockhop.runtime import materialize
from dockhop.settings import LoadRule
from dockhop.sources.exports import write_report
from dockhop.sources.tables import Source, read_stations, read_status, read_trips

REQUEST_KEY = ("request_id",)

# Time bucket width is one hour multiplied by a power of this factor.
_BUCKET_FACTOR = 8
# A search truncates at the maximum depth of its requests. Up to this depth, that runs without Python.
_IS_SHALLOW = "shortlist_depth <= 1000"

_AMOUNT_COLUMNS = ("price", "vot", "max_pair_miles", "max_detour_miles")
IS_VALID_REQUEST = " AND ".join(
    [
        "start_time <= end_time AND min_lat <= max_lat AND min_lon <= max_lon",
        "capacity >= 1 AND shortlist_depth >= 1",
        *(f"{column} >= 0 AND {is_finite(column)}" for column in _AMOUNT_COLUMNS),
    ]
)


class _RequestExtent(NamedTuple):
    """Count, overall time range, time bucket ``levels`` and maximum depth of a set of requests."""

    requests: int
    start: datetime
    end: datetime
    levels: list[int]
    depth: int


def _compute_extent(requests: DataFrame) -> _RequestExtent:
    stats = requests.selectExpr(
        "count(*)",
        "min(start_time)",
        "max(end_time)",
        "collect_set(level)",
        "max(shortlist_depth)",
    ).first()
    return (
        _RequestExtent(*stats)
        if stats[0]
        else _RequestExtent(0, datetime.min, datetime.min, [0], 1)
    )


def _with_grid_and_bucket_level(requests: DataFrame) -> DataFrame:
    """Add each request's grid and the ``level`` of the widest time bucket that fits its window."""
    hours = f"greatest({seconds_between('start_time', 'end_time')} / 3600, 1)"
    with_level = requests.withColumn(
        "level", expr(f"int(log({_BUCKET_FACTOR}, {hours}))")
    )
    return materialize(
        PerAreaGrid().lay_out(with_level, "greatest(max_pair_miles, max_detour_miles)")
    )


def _range_join_requests(
    df: DataFrame, time_col: str, requests: DataFrame, extent: _RequestExtent
) -> DataFrame:
    """Join each row to every request whose window contains it, using time buckets as join keys."""

    def bucket_expr(timestamp_col: str) -> str:
        return (
            f"({time_bucket(timestamp_col)} DIV bigint(pow({_BUCKET_FACTOR}, level)))"
        )

    explode_buckets = f"explode(sequence({bucket_expr('start_time')}, {bucket_expr('end_time')})) AS bucket"
    request_buckets = requests.selectExpr("*", explode_buckets)
    bucketed = (
        filter_time(df, time_col, extent.start, extent.end)
        .withColumn("level", explode(lit(sorted(extent.levels))))
        .withColumn("bucket", expr(bucket_expr(time_col)))
    )
    size_bytes = estimate_size_bytes(
        request_buckets, (_BUCKET_FACTOR + 2) * extent.requests
    )
    matched = lookup_join(
        bucketed, request_buckets, ["level", "bucket"], size_bytes, [time_col]
    )
    return matched.filter(f"{time_col} >= start_time AND {time_col} <= end_time").drop(
        "level", "bucket"
    )


def _build_station_pairs(source: Source, layout: str, requests: DataFrame) -> DataFrame:
    active = stations.filter_active(read_status(source, layout))
    readings = _range_join_requests(
        active, "observed_at", requests, _compute_extent(requests)
    )
    occupancy = (
        stations.station_occupancy(readings, REQUEST_KEY)
        .join(read_stations(source, layout), "station_id")
        .join(requests, list(REQUEST_KEY))
        .filter(in_area(STATION, None))
    )
    targets = stations.station_targets(occupancy)
    return stations.station_pairs(targets, PerAreaGrid(), "max_pair_miles", REQUEST_KEY)


def _build_plans(
    source: Source, partner_lists: DataFrame, requests: DataFrame
) -> DataFrame:
    """Optimise a full-load plan per request. Very deep shortlists are searched separately."""

    def plan_batch(batch: DataFrame, extent: _RequestExtent) -> DataFrame:
        trips = read_trips(source, [(extent.start, extent.end)])
        trips = filter_trips(
            _range_join_requests(trips, "pickup_at", batch, extent), area=None
        )
        search = TourSearch(
            trip_distances(trips),
            partner_lists,
            PerAreaGrid(),
            "max_detour_miles",
            REQUEST_KEY,
        )
        tours = shortlist(search, extent.depth).filter("best_rank <= shortlist_depth")
        keep_columns = (
            *REQUEST_KEY,
            *assignment.DECISION_INPUT_COLUMNS,
            "price",
            "capacity",
            "vot",
        )
        return assign_by_size(search, tours, keep_columns, None, LoadRule.FIXED)

    shallow = requests.filter(_IS_SHALLOW)
    deep = requests.filter(f"NOT {_IS_SHALLOW}")
    plans = [plan_batch(shallow, _compute_extent(shallow))]
    if (extent := _compute_extent(deep)).requests:
        plans.append(plan_batch(deep, extent))
    return reduce(DataFrame.union, plans)


def plan_requests(
    source: Source, requests: DataFrame, output_dir: str, layout: str = "live"
) -> DataFrame:
    """Plan each valid request independently with full loads and write ``selected_tours``.

    Returns one row per request with a ``valid`` flag, the counts of pairs, shortlisted tours and
    selected tours, the delivered bikes and the gain. Invalid requests get zeros and do not affect
    the others.
    """
    validated = requests.withColumn("valid", expr(f"({IS_VALID_REQUEST}) IS TRUE"))
    valid_requests = _with_grid_and_bucket_level(
        validated.filter("valid").drop("valid")
    )
    partner_lists = materialize(
        stations.partner_lists(_build_station_pairs(source, layout, valid_requests))
    )
    plan = materialize(_build_plans(source, partner_lists, valid_requests))
    assignment.check_limits(plan, REQUEST_KEY, max_gap=LoadRule.FIXED.default_gap)

    moves = assignment.selected_tours(plan, None)
    moves = moves.select(*REQUEST_KEY, *TOUR_KEY, "bikes", "detour", "gain")
    write_report(moves, output_dir, "selected_tours")

    totals = aggregate_plan_totals(
        plan, REQUEST_KEY, gain=f"sum({gain(None)}) FILTER (WHERE selected)"
    )
    pair_counts = partner_lists.groupBy(*REQUEST_KEY).agg(
        *to_aliased_columns(pairs="sum(size(partners))")
    )
    return (
        validated.join(pair_counts, list(REQUEST_KEY), "left")
        .join(totals, list(REQUEST_KEY), "left")
        .select(
            *REQUEST_KEY,
            "valid",
            "pairs",
            "tours",
            "selected_tours",
            "delivered_bikes",
            "gain",
        )
        .fillna(0)
    )
