"""SQL expressions for coordinates and great-circle distances."""

import math
from typing import NamedTuple

from dockhop.functions.expressions import is_finite, double_literal
from dockhop.settings import Area

# Spherical Earth radius used for all distances, in statute miles.
EARTH_RADIUS_MILES = 3958.747716
MILES_PER_DEGREE = math.radians(EARTH_RADIUS_MILES)

# Shifts and masks that spread the bits of a 15-bit integer to every fourth position. At that
# spacing the shifted bits never overlap, so each step is a plain multiplication.
_MORTON_SHIFT_MASKS = (
    (24, 0x000000FF000000FF),
    (12, 0x000F000F000F000F),
    (6, 0x0303030303030303),
    (3, 0x1111111111111111),
)


class Point(NamedTuple):
    """Names of the latitude and longitude columns of a position, in degrees."""

    lat: str
    lon: str


STATION = Point("lat", "lon")
PICKUP = Point("pickup_lat", "pickup_lon")
DROPOFF = Point("dropoff_lat", "dropoff_lon")
SURPLUS = Point("surplus_lat", "surplus_lon")
DEFICIT = Point("deficit_lat", "deficit_lon")


def miles_between(a: Point, b: Point) -> str:
    """Return SQL for the haversine distance, which is null if a coordinate is null or not finite."""
    haversine = (
        f"pow(sin(radians({b.lat} - {a.lat}) / 2), 2)"
        f" + cos(radians({a.lat})) * cos(radians({b.lat}))"
        f" * pow(sin(radians({b.lon} - {a.lon}) / 2), 2)"
    )
    miles = (
        f"{double_literal(2 * EARTH_RADIUS_MILES)} * asin(least(sqrt({haversine}), 1D))"
    )
    return f"if({is_finite(' + '.join(a + b))}, {miles}, NULL)"


def in_area(point: Point, area: Area | None) -> str:
    """Return a bounding-box predicate. If ``area`` is ``None``, use each row's bound columns."""
    bounds = ("min_lat", "max_lat", "min_lon", "max_lon")
    south, north, west, east = (
        double_literal(getattr(area, bound)) if area else bound for bound in bounds
    )
    return (
        f"({point.lat} >= {south} AND {point.lat} <= {north}"
        f" AND {point.lon} >= {west} AND {point.lon} <= {east})"
    )


def is_valid_position(point: Point) -> str:
    """Return a null-safe predicate rejecting missing, out-of-range and placeholder (0, 0) points."""
    return (
        f"coalesce(abs({point.lat}) <= 90 AND abs({point.lon}) <= 180"
        f" AND NOT ({point.lat} = 0 AND {point.lon} = 0), false)"
    )


def grid_cell(degrees: str) -> str:
    """Return SQL for a coordinate's 0.01-degree grid cell, rounding down: -73.991 maps to -7400."""
    return f"floor({degrees} * 100D)"


def z_order(point: Point) -> tuple[str, str]:
    """Return two Z-order sort keys that preserve locality by interleaving bits (Morton 1966).

    The first orders global grid cells of about a kilometre; the second orders points within a cell.
    """

    def spread_bits(bits: str) -> str:
        for shift, mask in _MORTON_SHIFT_MASKS:
            bits = f"({bits} * {1 + (1 << shift)} & {mask}L)"
        return bits

    lat, lon = (
        f"floor((least(greatest({degrees}, -180D), 179.9999999D) + 180) * {double_literal(2**30 / 360)})"
        for degrees in point
    )
    high_low_templates = ("shiftright({}, 15)", "({} & 32767)")
    return tuple(
        f"2 * {spread_bits(x.format(lat))} + {spread_bits(x.format(lon))}"
        for x in high_low_templates
    )
