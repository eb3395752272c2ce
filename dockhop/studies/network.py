"""Spatial and temporal analysis of imbalance in the station network."""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from dockhop.functions.clock import day_type
from dockhop.functions.expressions import (
    timestamp_literal,
    interval_literal,
    to_aliased_columns,
    double_literal,
)
from dockhop.functions.geo import MILES_PER_DEGREE, STATION, Point, miles_between
from dockhop.functions.graph import find_component_roots
from dockhop.functions.tours import WINDOW_KEY, to_fixed_point
from dockhop.operators.grid import Grid
from dockhop.operators.stations import Tiers, station_pairs, station_roles, with_targets
from dockhop.runtime import materialize
from dockhop.settings import TIERS, Area, Schedule

_PARTNER = Point("partner_lat", "partner_lon")
_NEIGHBOUR_COLUMNS = (
    "partner_rank",
    "role",
    "partner_id",
    "partner_target",
    "distance",
)


def _find_nearest_in_radius(
    query_stations: DataFrame, stations: DataFrame, grid: Grid, count: int
) -> DataFrame:
    partners = grid.place(stations, STATION).selectExpr(
        *WINDOW_KEY,
        "cell",
        "if(role = 'surplus', 'deficit', 'surplus') AS role",
        "station_id AS partner_id",
        "target AS partner_target",
        "lat AS partner_lat",
        "lon AS partner_lon",
    )
    distance_key = to_fixed_point("distance")
    rank_expr = f"row_number() OVER (PARTITION BY window_start, station_id ORDER BY {distance_key}, partner_id)"
    return (
        grid.around(query_stations, STATION, grid.cell_miles)
        .join(partners, [*WINDOW_KEY, "cell", "role"])
        .withColumn("distance", expr(miles_between(STATION, _PARTNER)))
        .filter(f"{distance_key} <= {to_fixed_point(double_literal(grid.cell_miles))}")
        .withColumn("partner_rank", expr(rank_expr))
        .filter(f"partner_rank <= {count}")
        .select(*WINDOW_KEY, "station_id", *_NEIGHBOUR_COLUMNS)
    )


def nearest_partners(
    targets: DataFrame, area: Area, count: int = 3, initial_radius: float = 1.0
) -> DataFrame:
    """Return each station's ``count`` nearest neighbours of the opposite role, at any distance.

    Most stations are resolved within ``initial_radius``. Only the rest are searched again, with
    the radius growing eightfold per iteration until it covers the area.
    """
    span_miles = (
        area.max_lat - area.min_lat + area.max_lon - area.min_lon
    ) * MILES_PER_DEGREE
    join_keys = [*WINDOW_KEY, "station_id"]
    stations = materialize(
        station_roles(targets).select(*join_keys, "role", "target", *STATION)
    )
    pending = stations
    results = []
    radius = initial_radius
    while radius < span_miles:
        neighbours = materialize(
            _find_nearest_in_radius(
                pending, stations, Grid.for_radius(area, radius), count
            )
        )
        resolved = neighbours.filter(f"partner_rank = {count}").select(*join_keys)
        results.append(neighbours.join(resolved, join_keys, "left_semi"))
        pending = pending.join(resolved, join_keys, "left_anti")
        radius *= 8
    results.append(
        _find_nearest_in_radius(pending, stations, Grid.for_radius(area, radius), count)
    )
    return reduce(DataFrame.unionByName, results)


def _label_zones(links: pa.Table) -> pa.Table:
    """Label each connected component in one window with its lowest station id."""
    endpoints = np.concatenate(
        [links["station_id"].to_numpy(), links["other_id"].to_numpy()]
    )
    station_ids, node_indices = np.unique(endpoints, return_inverse=True)
    src, dst = np.split(node_indices, 2)
    roots = find_component_roots(len(station_ids), src, dst)
    labelled = links.drop_columns("other_id").append_column(
        "zone_id", pa.array(station_ids[roots[src]])
    )
    return labelled.filter(src == dst)


def rebalancing_zones(
    targets: DataFrame, area: Area, hop_miles: float = 0.4
) -> DataFrame:
    """Group each window's stations into connected components of nearby surplus-deficit pairs.

    Each zone is identified by its lowest station id and reports its total surplus and deficit.
    A single task processes a window's edges, whose count depends on the size of the network
    rather than the number of readings.
    """
    stations = station_roles(targets).select(
        *WINDOW_KEY, "station_id", "surplus", "deficit", *STATION
    )
    stations = materialize(stations)
    pairs = station_pairs(stations, Grid.for_radius(area, hop_miles), hop_miles)
    links = stations.selectExpr(
        *WINDOW_KEY, "station_id", "surplus", "deficit", "station_id AS other_id"
    ).union(pairs.select(*WINDOW_KEY, "surplus_id", "surplus", "deficit", "deficit_id"))
    schema = (
        "window_start timestamp_ntz, station_id bigint, surplus bigint, deficit bigint"
    )
    zone_window = "OVER (PARTITION BY window_start, zone_id)"
    return (
        links.groupBy(*WINDOW_KEY)
        .applyInArrow(_label_zones, f"{schema}, zone_id bigint")
        .selectExpr(
            *WINDOW_KEY,
            "station_id",
            "zone_id",
            f"count(*) {zone_window} AS zone_stations",
            f"sum(surplus) {zone_window} AS zone_surplus",
            f"sum(deficit) {zone_window} AS zone_deficit",
        )
    )


def imbalance_spells(targets: DataFrame, schedule: Schedule) -> DataFrame:
    """Return the maximal runs of consecutive windows in which a station has the same role.

    The input has at most one row per station and window, regardless of the number of readings.
    """
    window_index = f"(window_start - {timestamp_literal(schedule.first)}) DIV {interval_literal(schedule.step)}"
    row_number = (
        "row_number() OVER (PARTITION BY station_id, role ORDER BY window_start)"
    )
    return (
        station_roles(targets)
        .withColumn("spell", expr(f"{window_index} - {row_number}"))
        .groupBy("station_id", "role", "spell")
        .agg(
            *to_aliased_columns(
                first_window="min(window_start)",
                last_window="max(window_start)",
                windows="count(*)",
                peak_target="max(target)",
            )
        )
        .select(
            "station_id",
            "first_window",
            "role",
            "last_window",
            "windows",
            "peak_target",
        )
    )


def imbalance_profile(occupancy: DataFrame, tiers: Tiers = TIERS) -> DataFrame:
    """Aggregate each station's surplus and deficit by day type (weekday or weekend) and hour."""
    time_keys = to_aliased_columns(
        day_type=day_type("window_start"), hour_of_day="hour(window_start)"
    )
    return (
        with_targets(occupancy, tiers)
        .groupBy("station_id", *time_keys)
        .agg(
            *to_aliased_columns(
                windows="count(*)",
                surplus_windows="count_if(surplus > 0)",
                deficit_windows="count_if(deficit > 0)",
                mean_net_target="avg(surplus - deficit)",
            )
        )
    )
