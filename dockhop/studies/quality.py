"""Data quality checks for raw station readings and trips."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from dockhop.functions.clock import HOUR
from dockhop.functions.expressions import interval_literal, to_aliased_columns
from dockhop.operators.readings import HAS_VALID_COUNTS
from dockhop.operators.skew import lookup_join, estimate_size_bytes
from dockhop.operators.stations import is_active
from dockhop.operators.trips import HAS_VALID_ENDPOINTS, RIDE_COLUMNS, stays_in_area
from dockhop.runtime import materialize
from dockhop.settings import Area


def _build_count_exprs(**conditions: str) -> dict[str, str]:
    return {name: f"count_if({condition})" for name, condition in conditions.items()}


def trip_quality(trips: DataFrame, area: Area) -> DataFrame:
    """Count the trips failing each quality check, by date received. A trip may fail several."""
    quality_metrics = _build_count_exprs(
        no_pickup_time="pickup_at IS NULL",
        bad_position=f"NOT {HAS_VALID_ENDPOINTS}",
        outside_area=f"{HAS_VALID_ENDPOINTS} AND NOT {stays_in_area(area)}",
        zero_length=f"{HAS_VALID_ENDPOINTS} AND pickup_lat = dropoff_lat AND pickup_lon = dropoff_lon",
        bad_fare="fare IS NULL OR isnan(fare) OR fare <= 0",
        bad_duration="dropoff_at <= pickup_at",
    )
    by_day = trips.groupBy(*to_aliased_columns(received_date="date(received_at)"))
    return by_day.agg(*to_aliased_columns(trips="count(*)", **quality_metrics))


def status_quality(status: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute reading quality metrics for every station that appears in either table."""
    quality_metrics = _build_count_exprs(
        active=is_active(),
        loosely_active=f"{is_active()} AND NOT {is_active(exact=True)}",
        no_time="observed_at IS NULL",
        future_time="observed_at > received_at",
        late=f"received_at - observed_at > {interval_literal(HOUR)}",
        bad_counts=f"{HAS_VALID_COUNTS} IS NOT TRUE",
    )
    by_station = status.groupBy("station_id")
    # Aggregate separately so the shuffle by station and timestamp carries only two narrow columns.
    duplicates = by_station.agg(
        *to_aliased_columns(repeats="count(observed_at) - count(DISTINCT observed_at)")
    )
    stats = by_station.agg(
        *to_aliased_columns(readings="count(*)", **quality_metrics)
    ).join(duplicates, "station_id")
    listed_stations = stations.selectExpr("station_id", "true AS listed").distinct()
    return listed_stations.join(stats, "station_id", "full").fillna(0).fillna(False)


def find_duplicate_trips(trips: DataFrame) -> DataFrame:
    """Return one row per trip that matches another on all ride columns, with group statistics.

    Use this for deduplication: even very large groups stay distributed across tasks. A hash
    fingerprint first filters the table to candidate duplicates, and only those are compared in full.
    """
    hashed = trips.withColumn("fingerprint", xxhash64(*RIDE_COLUMNS))
    duplicate_hashes = materialize(
        hashed.groupBy("fingerprint").count().filter("count > 1").drop("count")
    )
    candidates = lookup_join(
        hashed,
        duplicate_hashes,
        ["fingerprint"],
        estimate_size_bytes(duplicate_hashes),
        ["trip_id"],
    )
    candidates = materialize(candidates)
    groups = materialize(
        candidates.groupBy(
            "fingerprint", *to_aliased_columns(**{f"same_{c}": c for c in RIDE_COLUMNS})
        )
        .agg(
            *to_aliased_columns(
                first_trip_id="min(trip_id)",
                copies="count(*)",
                first_received_at="min(received_at)",
                last_received_at="max(received_at)",
            )
        )
        .filter("copies > 1")
    )
    return (
        lookup_join(
            candidates,
            groups,
            ["fingerprint"],
            estimate_size_bytes(groups),
            ["trip_id"],
        )
        .filter(" AND ".join(f"{column} <=> same_{column}" for column in RIDE_COLUMNS))
        .select(
            "trip_id",
            "first_trip_id",
            "copies",
            "first_received_at",
            "last_received_at",
        )
    )


def group_duplicate_trips(trips: DataFrame) -> DataFrame:
    """Return one row per group of duplicate trips, with its ``trip_ids`` as an array.

    Only the ids are collected, but row size still grows with group size. Use
    ``find_duplicate_trips`` if a group may be too large for one row.
    """
    group_keys = ("first_trip_id", "copies", "first_received_at", "last_received_at")
    collect_ids = to_aliased_columns(trip_ids="sort_array(collect_list(trip_id))")
    groups = find_duplicate_trips(trips).groupBy(*group_keys).agg(*collect_ids)
    return groups.select(*group_keys[:2], "trip_ids", *group_keys[2:])
