"""Tests for schedules, window assignment and settings validation."""

from datetime import datetime, timedelta, timezone

import pytest

from dockhop import Area, Schedule, Settings, Terms
from dockhop.operators.windows import assign_windows
from tests.compare import rows
from tests.tables import at

SPRING_FORWARD = datetime(2014, 3, 9, 0, 1)
SCHEDULES = {
    "hourly": Schedule(stop=at(3)),
    "gap-free": Schedule(stop=at(3)).gap_free(),
    "overlapping": Schedule(stop=at(2), step=timedelta(minutes=15)),
    "touching": Schedule(stop=at(3), length=timedelta(hours=1)),
    "single": Schedule.single(at(0, 1), at(1, 46)),
    "one instant": Schedule.single(at(1), at(1)),
    "none": Schedule(stop=at(-5)),
    "daylight saving": Schedule(SPRING_FORWARD, SPRING_FORWARD + timedelta(hours=4)),
}


def test_default_schedule_window_count_and_end():
    assert Schedule().count == 2196
    assert Schedule().last_instant == datetime(2014, 7, 31, 12)


@pytest.mark.parametrize("name", SCHEDULES)
def test_assigns_timestamp_to_every_containing_window(spark, name):
    schedule = SCHEDULES[name]
    offsets = [timedelta(seconds=seconds) for seconds in (-1e-6, 0, 1e-6, 30)]
    timestamps = [
        schedule.first + timedelta(minutes=n) + offset
        for n in range(-70, 300)
        for offset in offsets
    ]
    window_starts = [schedule.first + n * schedule.step for n in range(schedule.count)]
    expected = [
        (t, s)
        for t in timestamps
        for s in window_starts
        if s <= t <= s + schedule.length
    ]
    df = spark.createDataFrame(
        [(time,) for time in [*timestamps, None]], "time timestamp_ntz"
    )
    assert rows(assign_windows(df, "time", schedule)) == sorted(expected)


@pytest.mark.parametrize(
    "build",
    [
        lambda: Schedule.single(at(2), at(1)),
        lambda: Schedule(step=timedelta(0)),
        lambda: Schedule(first=datetime(2014, 5, 1, tzinfo=timezone.utc)),
        lambda: Area(min_lat=41),
        lambda: Area(max_lon=float("nan")),
        lambda: Terms(capacity=0),
        lambda: Terms(price=float("inf")),
        lambda: Settings(terms=Terms(vot=-1)),
        lambda: Settings(depth=0),
        lambda: Settings(max_detour_miles=-1),
        lambda: Settings(max_gap=1),
    ],
)
def test_rejects_invalid_settings(build):
    with pytest.raises(ValueError):
        build()
