"""Boundary cases for station targets and the active-station filter."""

from dockhop.operators.stations import filter_active, station_occupancy, station_targets
from tests.compare import rows

# Each case is a list of (bikes, docks) readings and the expected (surplus, deficit), if any.
TARGET_CASES = [
    ([(50, 0)], (17, 0)),
    ([(18, 2)], (5, 0)),
    ([(15, 5)], (2, 0)),
    ([(1, 19)], (0, 6)),
    ([(4, 3)], (0, 0)),
    ([(30, 0), (5, 5)], (10, 0)),
    ([(16, None), (10, 10)], (4, 0)),
    ([(10, 10)], None),
    ([(19, 1), (1, 19)], None),
    ([(0, 0)], None),
    ([(1, -1)], None),
    ([(9, None), (None, 1)], None),
]


def compute_occupancy(spark, cases):
    readings = [(n, *counts) for n, series in enumerate(cases) for counts in series]
    df = spark.createDataFrame(readings, "station_id long, bikes long, docks long")
    return station_occupancy(df, keys=())


def test_targets_with_default_tiers(spark):
    targets = station_targets(
        compute_occupancy(spark, [series for series, _ in TARGET_CASES])
    )
    expected = [(n, *target) for n, (_, target) in enumerate(TARGET_CASES) if target]
    assert rows(targets, "station_id", "surplus", "deficit") == expected


def test_targets_with_custom_tiers(spark):
    occupancy = compute_occupancy(spark, [[(20, 0)], [(6, 14)], [(12, 8)]])
    targets = station_targets(occupancy, tiers=[(0.6, 50), (0.95, 100)])
    assert rows(targets, "station_id", "surplus", "deficit") == [(0, 20, 0), (1, 0, 7)]


def test_filter_active_matches_substring_unless_exact(spark):
    states = ["Active", "Not Active", "Inactive", "active", None]
    status = spark.createDataFrame([(state,) for state in states], "state string")
    assert rows(filter_active(status)) == [("Active",), ("Not Active",)]
    assert rows(filter_active(status, exact=True)) == [("Active",)]
