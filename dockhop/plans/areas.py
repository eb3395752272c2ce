"""Trips clustered by location, so that queries on one area can skip most of the data."""

from collections.abc import Callable, Mapping
from functools import reduce
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from dockhop.functions.expressions import to_aliased_columns, double_literal
from dockhop.functions.geo import DROPOFF, PICKUP, Point, z_order
from dockhop.operators.trips import stays_in_area, trip_distances
from dockhop.settings import Area
from dockhop.sources.arranged import ClusteredTable
from dockhop.sources.exports import Export, publish_csv
from dockhop.sources.loaded import SAVED_TABLE_NAMES
from dockhop.sources.store import Table

# Maximum number of areas whose predicates are combined into a single scan filter.
AREAS_PER_SCAN = 32

_BBOX_COLUMNS = ("min_lat", "max_lat", "min_lon", "max_lon")
# Clamp a bounding box to valid coordinates. NaN sorts above all numbers, so it is mapped to null.
_CLAMPED_BBOX_EXPRS = {
    name: f"if(isnan({name}), NULL, {clamp}({name}, {limit}D))"
    for name, clamp, limit in zip(
        _BBOX_COLUMNS, ("greatest", "least") * 2, (-90, 90, -180, 180)
    )
}


def open_clustered_trips(spark: SparkSession, folder: str) -> ClusteredTable:
    """Open the clustered trips table in a folder. Planning reads it like any loaded trips table."""
    cell_keys, position_keys = zip(z_order(PICKUP), z_order(DROPOFF))
    path = f"{folder}/{SAVED_TABLE_NAMES['taxi_trips']}"
    sort_keys = [*cell_keys, *position_keys, "trip_id"]
    return ClusteredTable(
        spark, path, "pickup_at", "pickup_date", sort_keys, (*PICKUP, *DROPOFF)
    )


def cluster_trips_by_area(source_table: Table, folder: str) -> ClusteredTable:
    """Rewrite all loaded trips, colocating those with nearby endpoints within each day.

    Trips are Z-ordered by pickup cell, then drop-off cell, then position within those cells, so the
    layout is independent of any particular area. The new table is committed only after it is
    verified to contain exactly the loaded trips, and it replaces the output of any earlier run.
    """
    table = open_clustered_trips(source_table.spark, folder)
    table.replace(source_table.read())
    return table


def _stats_overlap_predicate(area: Area) -> str:
    """Return a SQL predicate for row groups whose min/max stats allow a trip within the area."""
    bounds = [(area.min_lat, area.max_lat), (area.min_lon, area.max_lon)] * 2
    return " AND ".join(
        f"max_{name} >= {double_literal(low)} AND min_{name} <= {double_literal(high)}"
        for name, (low, high) in zip((*PICKUP, *DROPOFF), bounds)
    )


def _explode_by_area(
    df: DataFrame, areas: Mapping[int, Area], build_predicate: Callable[[Area], str]
) -> DataFrame:
    """Emit each row once per matching ``area``. The predicates are pushed down to the scan."""
    area_items = iter(areas.items())
    scans = [df.limit(0).selectExpr("*", "0L AS area")]
    while predicates := {
        area_id: build_predicate(area)
        for area_id, area in islice(area_items, AREAS_PER_SCAN)
    }:
        id_exprs = ", ".join(
            f"if({predicate}, {area_id}L, NULL)"
            for area_id, predicate in predicates.items()
        )
        matched = df.filter(" OR ".join(predicates.values()))
        scans.append(matched.selectExpr("*", f"explode(array({id_exprs})) AS area"))
    return reduce(DataFrame.union, scans).filter("area IS NOT NULL")


def aggregate_daily_supply(trips: DataFrame, areas: Mapping[int, Area]) -> DataFrame:
    """Aggregate count, miles and pickup time range of the trips within each ``area``, by pickup day."""
    aggregates = to_aliased_columns(
        trips="count(*)",
        direct_miles="sum(orig_distance)",
        first_pickup_at="min(pickup_at)",
        last_pickup_at="max(pickup_at)",
    )
    area_trips = _explode_by_area(trip_distances(trips), areas, stays_in_area)
    return area_trips.groupBy("area", "pickup_date").agg(*aggregates)


def estimate_scan_costs(table: ClusteredTable, areas: Mapping[int, Area]) -> DataFrame:
    """Count the row groups and rows a scan must read per ``area``, omitting areas that need none."""
    matched_groups = _explode_by_area(table.zones(), areas, _stats_overlap_predicate)
    return matched_groups.groupBy("area").agg(
        *to_aliased_columns(groups_read="count(*)", rows_read="sum(rows)")
    )


def publish_area_reports(
    table: ClusteredTable, requests: DataFrame, folder: str
) -> dict[str, Export]:
    """Publish each request's daily supply as ``area_supply`` and its scan cost as ``area_reads``.

    Only a request's four bounds are used, and they are inclusive. An area with a NaN or null bound,
    or with a minimum above its maximum, matches no trips. Identical areas are computed only once.
    """
    boxes = requests.dropna(subset=list(_BBOX_COLUMNS)).select(
        "request_id", *to_aliased_columns(**_CLAMPED_BBOX_EXPRS)
    )
    area_id_expr = (
        f"min(request_id) OVER (PARTITION BY {', '.join(_BBOX_COLUMNS)}) AS area"
    )
    boxes = boxes.filter("min_lat <= max_lat AND min_lon <= max_lon").selectExpr(
        "*", area_id_expr
    )
    # Areas are batched into scan filters, so Z-order them to let nearby areas share a scan.
    sort_keys = map(expr, z_order(Point("min_lat", "min_lon")))
    distinct_boxes = (
        boxes.filter("area = request_id")
        .select("area", *_BBOX_COLUMNS)
        .orderBy(*sort_keys)
    )
    areas = {
        area_id: Area(*bounds) for area_id, *bounds in distinct_boxes.toLocalIterator()
    }

    def join_request_ids(df: DataFrame) -> DataFrame:
        return boxes.select("area", "request_id").join(df, "area").drop("area")

    total_groups, total_rows = (
        table.zones().selectExpr("count(*)", "nvl(sum(rows), 0)").first()
    )
    scan_costs = requests.select("request_id").join(
        join_request_ids(estimate_scan_costs(table, areas)), "request_id", "left"
    )
    total_exprs = (f"{total_groups}L AS groups_stored", f"{total_rows}L AS rows_stored")
    reports = {
        "area_supply": join_request_ids(aggregate_daily_supply(table.read(), areas)),
        "area_reads": scan_costs.fillna(0).selectExpr(
            "*", *total_exprs, f"rows_read / {max(total_rows, 1)} AS share_read"
        ),
    }
    return publish_csv(reports, folder)
