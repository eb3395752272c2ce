"""Check reports and analyses against hand-computed rows. All inputs are synthetic.

All points lie on one meridian, so each distance is the difference between two mile markers::

    mile      0.0   0.3   0.9   1.7   3.5
    station     7    17     3     5     4
    first       6    -5    -1     2     4     bike surplus (+) or deficit (-) in that window
    month end  -2     4
    June        6          -1
"""

from datetime import date, datetime, timedelta
from math import nan

import pytest

from dockhop.functions.geo import MILES_PER_DEGREE
from dockhop.operators.reports import append_summary
from dockhop.queries.catalog import all_queries
from tests import tables
from tests.compare import rows
from tests.tables import at, make_reading

FIRST = at(0, 1)
MONTH_END = datetime(2014, 5, 31, 23, 1)
JUNE = datetime(2014, 6, 5, 0, 1)
ALL_NULLS = (None, None, None)


def point_at_mile(mile: float) -> tuple:
    return 40.71 + mile / MILES_PER_DEGREE, -73.99


def make_trip(
    trip_id: int, pickup_time, start_mile: float, end_mile: float, fare=10.0
) -> tuple:
    return tables.trip(
        trip_id,
        pickup_time,
        point_at_mile(start_mile),
        point_at_mile(end_mile),
        fare,
        received=at(1000),
    )


STATIONS = [
    (n, None, *point_at_mile(mile))
    for n, mile in {7: 0, 17: 0.3, 3: 0.9, 5: 1.7, 4: 3.5}.items()
]


@pytest.fixture(scope="module")
def line_dir(tmp_path_factory) -> str:
    first_window_counts = {7: (19, 1), 17: (1, 15), 3: (8, 12), 5: (20, 10), 4: (16, 4)}
    midnight = datetime(2014, 6, 1)
    return tables.write(
        tmp_path_factory.mktemp("line"),
        stations=STATIONS,
        station_status=[
            *(
                make_reading(station, at(0, 10), *counts)
                for station, counts in first_window_counts.items()
            ),
            make_reading(7, at(0, 30), 3, 17, "Inactive"),
            make_reading(17, midnight, 16, 4),
            make_reading(7, midnight, 10, 20),
            make_reading(
                7,
                midnight,
                10,
                None,
                "Inactive",
                received=midnight + timedelta(hours=1),
            ),
            make_reading(7, JUNE, 19, 1),
            make_reading(3, JUNE, 8, 12),
        ],
        taxi_trips=[
            make_trip(7, at(0, 30), 0, 0.3, fare=6.0),
            make_trip(104, at(0, 30), 0.1, 0.7, fare=None),
            make_trip(-1, at(0, 30), 0.2, 0.2),
            make_trip(30, midnight, 0.3, 0.3, fare=-2.0),
            make_trip(60, JUNE, 0.1, 0.7),
            make_trip(200, at(0, 0, 30), 0, 0.3),
            make_trip(201, at(0, 30), 0, 9),
            make_trip(202, at(0, 30), 3, 3.1),
            make_trip(203, None, 0, 0.3),
        ],
        price_scenarios=[(1, 2, 4, 6), (2, 5, 1, 6), (3, 2, 0, 6), (4, nan, 4, 6)],
    )


EXPECTED = {
    "score_tours": [
        (FIRST, -1, 7, 17, 4.4, 4, 4.4),
        (FIRST, 7, 7, 17, 8, 4, 8),
        (FIRST, 104, 7, 3, 4.4, 1, -1.6),
        (FIRST, 104, 7, 17, 6.8, 4, 6.8),
        (MONTH_END, 30, 17, 7, 4.4, 2, 0.4),
        (JUNE, 60, 7, 3, 4.4, 1, -1.6),
    ],
    "attach_decisions": [
        (FIRST, -1, 7, 17, 0.6, False, 0),
        (FIRST, 7, 7, 17, 0, True, 4),
        (FIRST, 104, 7, 3, 0.6, False, 0),
        (FIRST, 104, 7, 17, 0.2, True, 1),
        (MONTH_END, 30, 17, 7, 0.6, True, 2),
        (JUNE, 60, 7, 3, 0.6, False, 0),
    ],
    "tour_economics": [
        (FIRST, -1, 7, 17, False, 0, *ALL_NULLS),
        (FIRST, 7, 7, 17, True, 4, 20, 14 / 0.3, 1),
        (FIRST, 104, 7, 3, False, 0, *ALL_NULLS),
        (FIRST, 104, 7, 17, True, 1, None, None, 0.8 / 0.6),
        (MONTH_END, 30, 17, 7, True, 2, None, 2 / 0.6, None),
        (JUNE, 60, 7, 3, False, 0, *ALL_NULLS),
    ],
    "kpi_rollup": [
        ("all", "all", 3, 3, 7, 0.8 / 3, 4 / 0.9, 18 / 1.7, 1.7 / 0.9),
        ("day", "2014-05-01", 1, 2, 5, 0.1, 6 / 0.9, 16 / 1.1, 1.1 / 0.9),
        ("day", "2014-05-31", 1, 1, 2, 0.6, None, 2 / 0.6, None),
        ("day", "2014-06-05", 1, 0, 0, None, *ALL_NULLS),
        ("month", "2014-05", 2, 3, 7, 0.8 / 3, 4 / 0.9, 18 / 1.7, 1.7 / 0.9),
        ("month", "2014-06", 1, 0, 0, None, *ALL_NULLS),
    ],
    "kpi_weekly_profile": [(4, 0, 2, 2.5, 2.5, 5, 4.4), (6, 23, 1, 2, 2, 2, 0.4)],
    "unmet_need": [
        (FIRST, 3, "deficit", 1, 0, 1, "not_selected"),
        (FIRST, 4, "surplus", 4, 0, 4, "no_partner"),
        (FIRST, 5, "surplus", 2, 0, 2, "no_tour"),
        (FIRST, 7, "surplus", 6, 5, 1, "partial"),
        (FIRST, 17, "deficit", 5, 5, 0, "met"),
        (MONTH_END, 7, "deficit", 2, 2, 0, "met"),
        (MONTH_END, 17, "surplus", 4, 2, 2, "partial"),
        (JUNE, 3, "deficit", 1, 0, 1, "not_selected"),
        (JUNE, 7, "surplus", 6, 0, 6, "not_selected"),
    ],
    "bike_flow_matrix": [(7, 17, 2, 1, 5, 0.1, 3, 1), (17, 7, 1, 1, 2, 0.6, -3, 2)],
    "trip_funnel": [
        (date(2014, 5, 1), 6, 5, 4, 3, 3, 2),
        (date(2014, 6, 1), 1, 1, 1, 1, 1, 1),
        (date(2014, 6, 5), 1, 1, 1, 1, 1, 0),
    ],
    "tour_availability_check": [
        (FIRST, 7, 7, 17, 4, 3, 15, "short"),
        (FIRST, 104, 7, 17, 1, 3, 15, "ok"),
        (MONTH_END, 30, 17, 7, 2, 16, None, "unknown"),
    ],
    "price_sweep": [
        (1, 3, 7, 0.8, 14, 9.2),
        (2, 5, 5, 2, 25, 13),
        (3, 0, 0, 0, 0, 0),
        (4, 0, 0, 0, 0, 0),
    ],
    "reach_sweep": [
        *((0.5, 0.25, 2, 2, 2, 2), (0.5, 0.5, 2, 2, 2, 2), (0.5, 1, 2, 4, 4, 4)),
        *((1, 0.25, 5, 2, 2, 2), (1, 0.5, 5, 2, 2, 2), (1, 1, 5, 6, 5, 7)),
        *((1.5, 0.25, 6, 2, 2, 2), (1.5, 0.5, 6, 2, 2, 2), (1.5, 1, 6, 6, 5, 7)),
    ],
    "shortlist_depth_sweep": [
        (1, 4, 1, 4, 8),
        *((n, 6, 1, 4, 8) for n in (5, 10, 25, 50, 100)),
    ],
    "participation_sweep": [
        (5, 2, 1, 4, 6.8),
        (10, 3, 2, 5, 8.8),
        (25, 3, 2, 5, 8.8),
        (50, 4, 3, 7, 9.2),
        (100, 6, 3, 7, 9.2),
    ],
}

EXPECTED_FIRST_WINDOW = {
    "tour_incidence": [
        ("deficit", 3, ["t104t_s7s_s3s"]),
        ("deficit", 17, ["t7t_s7s_s17s", "t104t_s7s_s17s", "t-1t_s7s_s17s"]),
        ("surplus", 5, []),
        (
            "surplus",
            7,
            ["t7t_s7s_s17s", "t104t_s7s_s17s", "t-1t_s7s_s17s", "t104t_s7s_s3s"],
        ),
        ("trip", -1, ["t-1t_s7s_s17s"]),
        ("trip", 7, ["t7t_s7s_s17s"]),
        ("trip", 104, ["t104t_s7s_s17s", "t104t_s7s_s3s"]),
    ],
    "nearest_partner_stations": [
        *(
            (3, 1, "deficit", 5, 2, 0.8),
            (3, 2, "deficit", 7, 6, 0.9),
            (3, 3, "deficit", 4, 4, 2.6),
        ),
        *((4, 1, "surplus", 3, 1, 2.6), (4, 2, "surplus", 17, 5, 3.2)),
        *((5, 1, "surplus", 3, 1, 0.8), (5, 2, "surplus", 17, 5, 1.4)),
        *((7, 1, "surplus", 17, 5, 0.3), (7, 2, "surplus", 3, 1, 0.9)),
        *((17, 1, "deficit", 7, 6, 0.3), (17, 2, "deficit", 5, 2, 1.4)),
        (17, 3, "deficit", 4, 4, 3.2),
    ],
    "rebalancing_zones": [
        (3, 3, 1, 0, 1),
        (4, 4, 1, 4, 0),
        (5, 5, 1, 2, 0),
        (7, 7, 2, 6, 5),
        (17, 7, 2, 6, 5),
    ],
}


def round_floats(records: list[tuple]) -> list[tuple]:
    return [
        tuple(round(x, 7) if isinstance(x, float) else x for x in row)
        for row in records
    ]


def result(spark, query_name: str, data_dir: str) -> list[tuple]:
    return round_floats(rows(all_queries()[query_name](spark, data_dir)))


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_expected_rows(spark, line_dir, name):
    assert result(spark, name, line_dir) == round_floats(EXPECTED[name])


@pytest.mark.parametrize("name", EXPECTED_FIRST_WINDOW)
def test_first_window_matches_expected_rows(spark, line_dir, name):
    actual = [row[1:] for row in result(spark, name, line_dir) if row[0] == FIRST]
    assert actual == EXPECTED_FIRST_WINDOW[name]


def test_episodes_split_only_when_gap_exceeds_one_hour(spark, tmp_path):
    just_past_threshold = at(25, 0, 1e-6)
    series = [
        *(
            (at(22), 0, 9),
            (at(23), 0, 9),
            (at(23, 30), 5, 4, "Inactive"),
            (at(24), 0, 9),
        ),
        *(
            (just_past_threshold, 0, 9),
            (at(25, 10), 9, 0),
            (at(25, 15), -1, 0),
            (at(25, 20), 9, 0),
        ),
        *((at(25, 30), 0, 0), (at(25, 40), 2, 7)),
    ]
    data_dir = tables.write(
        tmp_path, station_status=[make_reading(1, *row) for row in series]
    )
    assert result(spark, "status_gaps", data_dir) == [
        (1, at(24), just_past_threshold, 3600.000001)
    ]
    assert result(spark, "stockout_episodes", data_dir) == [
        (1, at(22), "empty", at(24), 3),
        (1, just_past_threshold, "empty", just_past_threshold, 1),
        (1, at(25, 10), "full", at(25, 20), 2),
    ]
    expected_flows = [
        (1, date(2014, 5, 1), 1, 0, 0, 0),
        (1, date(2014, 5, 2), 5, 11, 9, 2),
    ]
    assert result(spark, "station_net_flows", data_dir) == expected_flows


def test_imbalance_streak_spans_midnight_but_ends_on_role_change_or_gap(
    spark, tmp_path
):
    counts_by_hour = {22: (16, 4), 23: (19, 1), 24: (16, 4), 25: (4, 16), 27: (8, 12)}
    status = [
        make_reading(7, at(hour, 30), *counts)
        for hour, counts in counts_by_hour.items()
    ]
    data_dir = tables.write(tmp_path, stations=STATIONS, station_status=status)
    assert result(spark, "imbalance_spells", data_dir) == [
        (7, at(22, 1), "surplus", at(24, 1), 3, 6),
        (7, at(25, 1), "deficit", at(25, 1), 1, 4),
        (7, at(27, 1), "deficit", at(27, 1), 1, 1),
    ]


def test_relief_bounds_are_inclusive_and_dispatch_uses_previous_hour(spark, tmp_path):
    status = [make_reading(7, at(0, minute), 20, 0) for minute in (10, 20)]
    status += [make_reading(17, at(0, 20), 0, 15), make_reading(3, at(9), 0, 15)]
    trips = [make_trip(1, at(0, 20), 0, 0.3), make_trip(2, at(0, 20, 1e-6), 0, 0.3)]
    trips += [
        make_trip(5, at(1, 5), 0.2, 0.2),
        make_trip(3, at(1, 6), 0.2, 0.2),
        make_trip(4, at(1, 6), 0.1, 0.7),
    ]
    data_dir = tables.write(
        tmp_path, stations=STATIONS, station_status=status, taxi_trips=trips
    )
    assert result(spark, "stockout_relief", data_dir) == [
        (3, at(9), "empty", at(9), 0, 0, None, None),
        (7, at(0, 10), "full", at(0, 20), 1, 4, at(0, 20), 600),
        (17, at(0, 20), "empty", at(0, 20), 1, 4, at(0, 20), 0),
    ]
    expected_moves = [
        (4, at(1, 1), 7, 17, 1, 0.2, 0.8),
        (5, at(1, 1), 7, 17, 4, 0.6, 4.4),
    ]
    assert result(spark, "replay_live_dispatch", data_dir) == expected_moves


def test_append_summary_keeps_existing_row_on_conflict(spark):
    existing_df, new_df = (
        spark.createDataFrame(data, "window_start timestamp_ntz, tours long")
        for data in ([(FIRST, 1), (MONTH_END, 2)], [(MONTH_END, 20), (JUNE, 30)])
    )
    assert rows(append_summary(existing_df, new_df)) == [
        (FIRST, 1),
        (MONTH_END, 2),
        (JUNE, 30),
    ]
