"""Clustering of stations by occupancy profile and of pickups by location."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from dockhop.functions.expressions import columns, to_aliased_columns, double_literal
from dockhop.functions.geo import PICKUP, STATION, miles_between
from dockhop.models.kmeans import find_centres, nearest_centre_index, squared_distance
from dockhop.runtime import materialize
from dockhop.settings import Area

_HOUR_COLUMNS = tuple(f"hour_{hour}" for hour in range(24))


def _build_daily_profiles(occupancy_df: DataFrame) -> DataFrame:
    """Return each station's mean fill rate per hour, imputing missing hours with its mean."""
    hourly_df = (
        occupancy_df.filter("pct_bikes IS NOT NULL")
        .groupBy("station_id", *to_aliased_columns(hour="hour(window_start)"))
        .agg(*to_aliased_columns(fill="avg(least(greatest(pct_bikes, 0D), 1D))"))
    )
    stations_df = hourly_df.groupBy("station_id").agg(
        *to_aliased_columns(
            known="map_from_entries(collect_list(struct(hour, fill)))",
            usual="avg(fill)",
        )
    )
    hour_exprs = (
        f"round(nvl(known[{hour}], usual), 12) AS {name}"
        for hour, name in enumerate(_HOUR_COLUMNS)
    )
    return stations_df.selectExpr("station_id", *hour_exprs)


def cluster_stations(occupancy_df: DataFrame, k: int = 4) -> DataFrame:
    """Cluster stations by their daily occupancy ``profile``.

    Clusters are numbered in order of their smallest station id. ``distance`` is the Euclidean
    distance to the cluster mean.
    """
    profiles_df = materialize(_build_daily_profiles(occupancy_df))
    centres = find_centres(profiles_df, _HOUR_COLUMNS, k, cell_size=0.01)
    assigned_df = profiles_df.withColumn(
        "place", expr(nearest_centre_index(_HOUR_COLUMNS, centres))
    )
    mean_exprs = {f"mean_{hour}": f"avg({hour})" for hour in _HOUR_COLUMNS}
    # There are only k clusters, so the unpartitioned window and the broadcast are safe.
    clusters_df = (
        assigned_df.groupBy("place")
        .agg(*to_aliased_columns(**mean_exprs, first_station="min(station_id)"))
        .withColumn("cluster_id", expr("row_number() OVER (ORDER BY first_station)"))
    )
    return assigned_df.join(broadcast(clusters_df), "place").selectExpr(
        "station_id",
        f"array({', '.join(_HOUR_COLUMNS)}) AS profile",
        "cluster_id",
        f"sqrt({squared_distance(_HOUR_COLUMNS, list(mean_exprs))}) AS distance",
    )


def _find_hotspot_centres(
    trips_df: DataFrame, area: Area, k: int
) -> list[tuple[float, float]]:
    """Cluster pickups in a local planar projection, so that both axes have the same scale."""
    lon_scale = math.cos(math.radians(area.min_lat + area.max_lat) / 2)
    projected_df = trips_df.selectExpr(
        f"pickup_lat - {double_literal(area.min_lat)} AS north",
        f"(pickup_lon - {double_literal(area.min_lon)}) * {double_literal(lon_scale)} AS east",
    )
    extent = max(
        area.max_lat - area.min_lat, (area.max_lon - area.min_lon) * lon_scale, 1e-9
    )
    return sorted(
        (
            min(area.min_lat + north, area.max_lat),
            min(area.min_lon + east / lon_scale, area.max_lon),
        )
        for north, east in find_centres(
            materialize(projected_df), projected_df.columns, k, extent / 128
        )
    )


def find_pickup_hotspots(trips_df: DataFrame, area: Area, k: int = 20) -> DataFrame:
    """Return ``k`` pickup cluster centres with their pickup counts and mean squared distances.

    Centres are numbered from south to north. Pickups are assigned by chord distance, which ranks
    centres the same way as great-circle distance but needs no trigonometry per centre.
    """
    centres = _find_hotspot_centres(trips_df, area, k)
    cartesian_cols = columns(
        x="cos(radians(pickup_lat)) * cos(radians(pickup_lon))",
        y="cos(radians(pickup_lat)) * sin(radians(pickup_lon))",
        z="sin(radians(pickup_lat))",
    )
    centre_vectors = [
        (math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat))
        for lat, lon in (map(math.radians, centre) for centre in centres)
    ]

    def coordinate_expr(axis: int) -> str:
        values = ", ".join(double_literal(centre[axis]) for centre in centres)
        return f"double(get(array({values}), hotspot_id - 1))"

    mean_squared_miles = f"avg(pow({miles_between(PICKUP, STATION)}, 2))"
    return (
        trips_df.withColumns(cartesian_cols)
        .withColumn(
            "hotspot_id",
            expr(nearest_centre_index(list(cartesian_cols), centre_vectors)),
        )
        .withColumns(columns(lat=coordinate_expr(0), lon=coordinate_expr(1)))
        .groupBy("hotspot_id", *STATION)
        .agg(
            *to_aliased_columns(
                pickups="count(*)", mean_squared_miles=mean_squared_miles
            )
        )
    )
