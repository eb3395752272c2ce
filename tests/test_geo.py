"""Test distance calculations and that the spatial grid join never drops a match."""

import random

import pytest

from dockhop import Area
from dockhop.functions.geo import DROPOFF, PICKUP, STATION, miles_between
from dockhop.operators.grid import Grid, flat_miles
from tests.compare import rows

ENDPOINTS_SCHEMA = (
    "pickup_lat double, pickup_lon double, dropoff_lat double, dropoff_lon double"
)


def test_great_circle_miles(spark):
    expected = {
        (0.0, 0.0, 1.0, 0.0): 69.093182,
        (0.0, 179.5, 0.0, -179.5): 69.093182,
        (0.0, 0.0, 0.0, 180.0): 12436.772742,
        (40.702070, -74.008304, 40.768077, -73.972417): 4.932486,
        (40.7, -74.0, 40.7, -74.0): 0.0,
        (None, 0.0, 1.0, 0.0): None,
        (float("nan"), 0.0, 1.0, 0.0): None,
    }
    endpoints_df = spark.createDataFrame(list(expected), ENDPOINTS_SCHEMA)
    actual = endpoints_df.selectExpr(
        f"round({miles_between(PICKUP, DROPOFF)}, 6)"
    ).collect()
    assert [miles for (miles,) in actual] == list(expected.values())


@pytest.mark.parametrize(
    "area, lats, lons, extra_miles",
    [
        pytest.param(
            Area(40, 41, -75, -73), (40.4, 40.7), (-74.2, -73.8), 1.0, id="city"
        ),
        pytest.param(Area(60, 80, -20, 40), (60, 80), (-20, 40), 50.0, id="far north"),
        pytest.param(Area(88, 90, -180, 180), (89, 90), (-180, 180), 10.0, id="pole"),
        pytest.param(Area(-5, 5, -180, 180), (-2, 2), (177, 183), 30.0, id="date line"),
    ],
)
def test_grid_join_finds_every_station_along_route(
    spark, area, lats, lons, extra_miles
):
    rng = random.Random(1)

    def random_point() -> tuple:
        return rng.uniform(*lats), (rng.uniform(*lons) + 180) % 360 - 180

    routes_df = spark.createDataFrame(
        [(n, *random_point(), *random_point()) for n in range(150)],
        f"id int, {ENDPOINTS_SCHEMA}",
    )
    stations_df = spark.createDataFrame(
        [random_point() for _ in range(150)], "lat double, lon double"
    )
    max_miles_expr = f"{miles_between(PICKUP, DROPOFF)} + {extra_miles}"

    def within_detour_limit(distance_fn) -> str:
        return f"{distance_fn(PICKUP, STATION)} + {distance_fn(STATION, DROPOFF)} <= {max_miles_expr}"

    grid = Grid(area, extra_miles)
    candidates_df = grid.cover(routes_df, PICKUP, DROPOFF, max_miles_expr).join(
        grid.place(stations_df, STATION), "cell"
    )
    actual_df = candidates_df.filter(within_detour_limit(flat_miles)).filter(
        within_detour_limit(miles_between)
    )
    expected = rows(
        routes_df.join(stations_df).filter(within_detour_limit(miles_between)),
        "id",
        "lat",
    )
    assert rows(actual_df, "id", "lat") == expected
    assert 0 < len(expected) <= candidates_df.count() < 150 * 150
