"""Eligibility filters and distances for taxi trips."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from dockhop.functions.geo import (
    DROPOFF,
    PICKUP,
    in_area,
    is_valid_position,
    miles_between,
)
from dockhop.settings import Area

HAS_VALID_ENDPOINTS = f"({is_valid_position(PICKUP)} AND {is_valid_position(DROPOFF)})"

# Columns that describe the ride itself, excluding ingestion metadata.
RIDE_COLUMNS = (
    "pickup_at",
    "dropoff_at",
    "passengers",
    "metered_miles",
    "fare",
    *PICKUP,
    *DROPOFF,
)


def stays_in_area(area: Area | None) -> str:
    """Return a SQL predicate for trips that both start and end in the area."""
    return f"({in_area(PICKUP, area)} AND {in_area(DROPOFF, area)})"


def filter_trips(
    trips: DataFrame, area: Area | None, passengers: int | None = None
) -> DataFrame:
    """Keep trips with both endpoints in the area and, optionally, an exact passenger count."""
    area_trips = trips.filter(stays_in_area(area))
    return (
        area_trips
        if passengers is None
        else area_trips.filter(f"passengers = {int(passengers)}")
    )


def trip_distances(trips: DataFrame) -> DataFrame:
    """Add ``orig_distance``, the trip's straight-line miles. The metered distance is not used."""
    return trips.withColumn("orig_distance", expr(miles_between(PICKUP, DROPOFF)))
