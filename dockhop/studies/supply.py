"""Taxi supply analysis: trip locations, distances and candidate tour volume."""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, to_date

from dockhop.functions.clock import month_of
from dockhop.functions.expressions import to_aliased_columns, double_literal
from dockhop.functions.geo import (
    DROPOFF,
    PICKUP,
    STATION,
    Point,
    grid_cell,
    miles_between,
)
from dockhop.functions.tours import WINDOW_KEY
from dockhop.operators.grid import Grid
from dockhop.operators.skew import exact_median, lookup_join, estimate_size_bytes
from dockhop.operators.stations import explode_by_station
from dockhop.operators.tours import TourSearch, in_hash_sample
from dockhop.runtime import materialize
from dockhop.settings import Area

_HOUR_OF_DAY_EXPR = "hour(window_start) AS hour_of_day"
# Maximum factor by which the sampling rate grows when a sample contains too few tours.
_RATE_STEP = 32


def station_taxi_supply(
    stations: DataFrame, trips: DataFrame, area: Area, radius_miles: float = 0.25
) -> DataFrame:
    """Count the pickups and dropoffs within ``radius_miles`` of each station, by hour of day."""
    grid = Grid.for_radius(area, radius_miles)
    endpoint = Point("end_lat", "end_lon")
    endpoints = trips.selectExpr(
        "*", _HOUR_OF_DAY_EXPR, "explode(array(true, false)) AS starts"
    ).selectExpr(
        "trip_id",
        "hour_of_day",
        "starts",
        *(
            f"if(starts, {pickup}, {dropoff}) AS {name}"
            for pickup, dropoff, name in zip(PICKUP, DROPOFF, endpoint)
        ),
    )
    cells = grid.around(stations.select("station_id", *STATION), STATION, radius_miles)
    candidates = lookup_join(
        grid.place(endpoints, endpoint),
        cells,
        ["cell"],
        estimate_size_bytes(cells),
        ["trip_id"],
    )
    matches = candidates.filter(
        f"{miles_between(STATION, endpoint)} <= {double_literal(radius_miles)}"
    )
    hour_spine = stations.selectExpr("station_id", "explode(sequence(0, 23))", "NULL")
    return (
        matches.select("station_id", "hour_of_day", "starts")
        .union(hour_spine)
        .groupBy("station_id", "hour_of_day")
        .agg(
            *to_aliased_columns(
                pickups="count_if(starts)", dropoffs="count_if(NOT starts)"
            )
        )
    )


def metered_distance_ratio(trips: DataFrame) -> DataFrame:
    """Compute the overall and exact median ratio of metered to straight-line miles, by hour of day.

    Excludes very short trips and metered distances that are missing, non-positive or over 100 miles.
    """
    valid_trips = trips.filter(
        "orig_distance >= 0.1D AND metered_miles > 0 AND metered_miles <= 100"
    )
    valid_trips = valid_trips.selectExpr(
        _HOUR_OF_DAY_EXPR, "metered_miles", "orig_distance"
    )
    totals = valid_trips.groupBy("hour_of_day").agg(
        *to_aliased_columns(
            trips="count(*)", overall_ratio="sum(metered_miles) / sum(orig_distance)"
        )
    )
    ratio_expr = "try_divide(metered_miles, orig_distance)"
    return totals.join(
        exact_median(valid_trips, "hour_of_day", ratio_expr, "median_ratio"),
        "hour_of_day",
    )


def frequent_corridors(trips: DataFrame, min_percent: float = 1.0) -> DataFrame:
    """Return the origin-destination grid cell pairs with at least ``min_percent`` of all trips.

    The area has a fixed number of cells, so partial aggregation before the shuffle makes exact
    counts as cheap as a sketch.
    """
    corridor_keys = to_aliased_columns(
        from_lat_cell=grid_cell(PICKUP.lat),
        from_lon_cell=grid_cell(PICKUP.lon),
        to_lat_cell=grid_cell(DROPOFF.lat),
        to_lon_cell=grid_cell(DROPOFF.lon),
    )
    counts = materialize(
        trips.groupBy(*corridor_keys).agg(*to_aliased_columns(approx_trips="count(*)"))
    )
    total = counts.select(F.sum("approx_trips")).scalar()
    return counts.filter(col("approx_trips") * 100 >= total * min_percent)


def detour_quantiles(tours: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th, 90th and 99th percentiles of the detour, by hour of day.

    Uses a mergeable quantile sketch with a relative rank error of at most 0.1%.
    """
    percentiles = (10, 50, 90, 99)
    fractions = ", ".join(
        double_literal(percentile / 100) for percentile in percentiles
    )
    return (
        tours.groupBy(expr(_HOUR_OF_DAY_EXPR))
        .agg(
            *to_aliased_columns(
                tours="count(*)",
                at=f"approx_percentile(detour, array({fractions}), 1000)",
            )
        )
        .selectExpr(
            "hour_of_day",
            "tours",
            *(f"at[{i}] AS p{p}" for i, p in enumerate(percentiles)),
        )
    )


def station_reach(tours: DataFrame) -> DataFrame:
    """Count tours and distinct trips (HyperLogLog) per station and role, by month and overall.

    Each trip has a single pickup month, so monthly distinct counts sum to the overall count.
    """
    month_expr = "trunc(date(window_start), 'month') AS month"
    monthly = (
        explode_by_station(tours.selectExpr("*", month_expr), "month", "trip_id")
        .groupBy("station_id", "role", "month")
        .agg(
            *to_aliased_columns(
                tours="count(*)", trips="approx_count_distinct(trip_id, 0.02)"
            )
        )
    )
    return (
        monthly.withColumn(
            "period", expr(f"explode(array({month_of('month')}, 'all'))")
        )
        .groupBy("station_id", "role", "period")
        .agg(
            *to_aliased_columns(
                tours="sum(tours)", approx_trips="sum(least(trips, tours))"
            )
        )
    )


def _estimate_daily_tours(
    search: TourSearch, windows: DataFrame, days: DataFrame
) -> DataFrame:
    """Add each day's tour ``estimate`` by sampling trips with probability ``rate * pairs``."""
    probabilities = windows.join(days, "plan_date").selectExpr(
        *WINDOW_KEY, "plan_date", "least(rate * pairs, 1D) AS chance"
    )
    size_bytes = estimate_size_bytes(probabilities, search.workload.windows)
    sample = lookup_join(
        search.trips, probabilities, WINDOW_KEY, size_bytes, ["trip_id"]
    )
    sample = search.spread(sample.filter(in_hash_sample("chance")))
    tour_counts = search.candidates(sample).groupBy(*probabilities.columns).count()
    # Sum as decimals so the total is deterministic regardless of row order.
    estimate_expr = "sum(cast(count / chance AS decimal(28, 6)))"
    totals = tour_counts.groupBy("plan_date").agg(
        *to_aliased_columns(estimate=estimate_expr)
    )
    return materialize(days.join(totals, "plan_date", "left").fillna(0, ["estimate"]))


def candidate_volume(
    search: TourSearch, rel_error: float = 0.1, failure_prob: float = 1e-9
) -> DataFrame:
    """Return each day's exact number of trip-pair ``combinations`` and its estimated tour count.

    The relative error exceeds ``rel_error`` with a probability of about ``failure_prob``,
    regardless of the number of trips or how few of them have tours. Trips are sampled by a hash of
    their id, with probability ``rate`` times their window's pair count. Each trip then contributes
    at most ``1 / rate`` to the estimate, so the Chernoff bound applies once ``rate * estimate`` is
    large enough. A day's rate increases until that threshold is met or all its trips are sampled.
    """
    threshold = (
        (1 + rel_error) * (2 + rel_error) * math.log(2 / failure_prob) / rel_error**2
    )
    windows = search.windows.filter("trips > 0 AND pairs > 0")
    windows = windows.withColumn("plan_date", to_date("window_start"))
    days = windows.groupBy("plan_date").agg(
        *to_aliased_columns(combinations="sum(trips * pairs)", fewest="min(pairs)")
    )
    days = days.withColumn(
        "rate", expr(f"{double_literal(_RATE_STEP * threshold)} / combinations")
    )
    has_converged = (
        f"rate * fewest >= 1 OR rate * estimate >= {double_literal(threshold)}"
    )
    next_rate = f"least({_RATE_STEP} * rate, try_divide({double_literal(2 * threshold)}, estimate))"
    results = []
    while not (results and days.isEmpty()):
        estimates = _estimate_daily_tours(search, windows, days)
        results.append(estimates.filter(has_converged))
        days = (
            estimates.filter(f"NOT ({has_converged})")
            .withColumn("rate", expr(next_rate))
            .drop("estimate")
        )
    approx_tours_expr = "least(bigint(round(estimate)), combinations) AS approx_tours"
    return reduce(DataFrame.union, results).selectExpr(
        "plan_date", "combinations", approx_tours_expr
    )
