"""Tests that a single sweep over nested participation shares matches a separate run per share."""

import random
from dataclasses import replace

import pytest

from dockhop.queries.inputs import hourly_planning
from dockhop.runtime import BROADCAST_BYTES
from dockhop.studies.sweeps import participation_sweep
from tests import tables
from tests.compare import rows
from tests.test_scale import (
    NO_BROADCAST_CONF,
    TINY_TASKS_CONF,
    create_configured_session,
)

SHARES = (0, 10, 40, 100)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    """Write one high-volume window with negative, duplicate and null trip IDs and many tied detours."""
    rng = random.Random(5)
    base_tables = tables.generate_edge_case_tables()

    def random_point() -> tuple:
        return rng.uniform(40.71, 40.75), rng.uniform(-74.005, -73.98)

    endpoints = [((40.721, -73.999), (40.739, -73.986))] * 150 + [
        (random_point(), random_point()) for _ in range(450)
    ]
    hot_trips = [
        tables.trip(-n, tables.at(0, 30), *pair)
        for n, pair in enumerate(endpoints, 1000)
    ]
    hot_trips += [
        *hot_trips[100:300],
        *((None, *trip[1:]) for trip in hot_trips[100:200]),
    ]
    base_trips = [
        row for row in base_tables["taxi_trips"] if row[1] and row[1] <= tables.at(2)
    ]
    return tables.write(
        tmp_path_factory.mktemp("busy"),
        **{**base_tables, "taxi_trips": hot_trips + base_trips},
    )


@pytest.fixture(scope="module")
def each_alone(spark, data_dir):
    def compute_expected_row(share: int, depth: int) -> tuple:
        planning = hourly_planning(spark, data_dir).with_settings(depth=depth)
        trips = planning.trips.filter(f"pmod(trip_id, 100) < {share}")
        moves = rows(
            replace(planning, known_trips=trips).quick_moves(), "bikes", "gain"
        )
        bikes, gain = (sum(move[i] for move in moves) for i in (0, 1))
        return share, trips.count(), len(moves), bikes, pytest.approx(gain)

    return {
        depth: [
            (0, 0, 0, 0, 0),
            *(compute_expected_row(share, depth) for share in SHARES[1:]),
        ]
        for depth in (2, 150)
    }


@pytest.mark.parametrize(
    "options, depth",
    [
        pytest.param({}, 150, id="all tours ranked"),
        pytest.param({}, 2, id="cut-offs from a pilot"),
        pytest.param(TINY_TASKS_CONF, 150, id="split windows"),
        pytest.param(
            TINY_TASKS_CONF | NO_BROADCAST_CONF,
            2,
            id="cut-offs, split windows and salted joins",
        ),
    ],
)
def test_sweep_matches_separate_run_per_share(
    spark, data_dir, each_alone, options, depth
):
    planning = hourly_planning(
        create_configured_session(spark, options), data_dir
    ).with_settings(depth=depth)
    assert rows(participation_sweep(planning, SHARES)) == each_alone[depth]


def test_sweep_supports_max_share_below_100_percent(spark, data_dir, each_alone):
    planning = hourly_planning(spark, data_dir).with_settings(depth=2)
    assert rows(participation_sweep(planning, (40, 10, 40))) == each_alone[2][1:3]


def test_sweep_scans_once_when_broadcast_limit_fits_one_set_of_lists(spark, worked_dir):
    broadcast_limit = hourly_planning(spark, worked_dir).search.workload.list_bytes + 1
    sweep_df = participation_sweep(
        hourly_planning(
            create_configured_session(spark, {BROADCAST_BYTES: broadcast_limit}),
            worked_dir,
        )
    )
    plan = sweep_df._jdf.queryExecution().executedPlan().toString()
    assert (plan.count("FileScan"), plan.count("FlatMapGroupsInArrow")) == (1, 1)
