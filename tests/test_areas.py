"""Test that clustering trips by area preserves rows and lets small-area queries skip most data."""

import random
from math import inf, nan

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr
from dockhop.functions.geo import PICKUP, z_order
from dockhop.operators.trips import filter_trips
from dockhop.plans import areas
from dockhop.sources.arranged import choose_row_group_size
from dockhop.sources.store import Table
from dockhop.sources.tables import ParquetFolder, read_trips
from tests.compare import run_reference_query
from tests.tables import at

NEIGHBOURHOOD = (40.75, 40.79, -73.95, -73.9)
BOUNDING_BOXES = [
    NEIGHBOURHOOD,
    NEIGHBOURHOOD,
    (-inf, inf, -999, 999),
    (40.8, 40.8, -73.8, -73.8),
    *((nan, 41, -75, -73), (40, nan, -75, -73), (41, 40, -75, -73), (95, 99, -75, -73)),
    *((40.7, 40.71 + n / 200, -74, -73.9) for n in range(areas.AREAS_PER_SCAN)),
]


def test_z_order_interleaves_coordinate_bits(spark):
    rng = random.Random(0)
    points = [
        (rng.uniform(-90, 90) / n, rng.uniform(-180, 180) / n) for n in [1, 9000] * 200
    ]

    def interleave_bits(point: tuple) -> list:
        return list(
            zip(*(f"{int((degrees + 180) * (2**30 / 360)):030b}" for degrees in point))
        )

    actual = (
        spark.createDataFrame(points, PICKUP)
        .orderBy(*map(expr, z_order(PICKUP)))
        .collect()
    )
    assert list(map(tuple, actual)) == sorted(points, key=interleave_bits)


def test_skewed_day_does_not_inflate_row_group_size():
    assert choose_row_group_size([256_000] * 100 + [12_000_000]) == 1000
    assert (choose_row_group_size([5]), choose_row_group_size([10**10])) == (
        128,
        500_000,
    )
