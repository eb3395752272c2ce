"""Tests that data skipping lets short and incremental runs scan fewer raw rows without losing any."""

from dataclasses import dataclass, replace
from datetime import datetime

import pytest
from pyspark.sql import DataFrame, SparkSession

from dockhop import Schedule
from dockhop.plans.history import _Received
from dockhop.queries.inputs import hourly_planning
from dockhop.sources.tables import ParquetFolder
from tests import tables
from tests.compare import assert_same_rows, count_scanned_rows
from tests.tables import at

HOURS, PER_HOUR = 12, 50
WINDOW = Schedule.single(at(3, 5), at(3, 40))


@dataclass(frozen=True)
class FullScanSource:
    """A source that does not support data-skipping hints."""

    spark: SparkSession
    path: str

    def table(self, name: str) -> DataFrame:
        return ParquetFolder(self.spark, self.path).table(name)


@pytest.fixture(scope="module")
def hourly_files(tmp_path_factory) -> str:
    """Write one readings file and one trips file per hour, with rows received at the end of the hour."""
    data_dir = tmp_path_factory.mktemp("raw")
    endpoints = ((40.718, -73.991), (40.732, -73.989))
    for hour in range(HOURS):
        timestamps, received_at = [
            at(hour, minute) for minute in range(1, PER_HOUR + 1)
        ], at(hour, 59)
        trips = [
            tables.trip(100 * hour + n, ts, *endpoints)
            for n, ts in enumerate(timestamps)
        ]
        tables.add_file(
            data_dir, "taxi_trips", [(*trip[:-1], received_at) for trip in trips]
        )
        tables.add_file(
            data_dir,
            "station_status",
            [(1, ts, 9, 1, "Active", received_at) for ts in timestamps],
        )
    return str(data_dir)


@pytest.mark.parametrize("stage", ["readings", "trips"])
def test_single_window_scans_only_its_hour(spark, hourly_files, stage):
    df = getattr(
        hourly_planning(spark, hourly_files).with_settings(schedule=WINDOW), stage
    )
    assert df.count() == 36 and count_scanned_rows(df) == PER_HOUR


@pytest.mark.parametrize("stage", ["readings", "trips"])
def test_incremental_update_scans_only_new_rows_and_affected_hours(
    spark, hourly_files, stage
):
    planning = hourly_planning(spark, hourly_files)
    new_df = getattr(
        replace(planning, source=_Received(planning.source, at(10), at(13))), stage
    )
    assert new_df.count() == count_scanned_rows(new_df) == 2 * PER_HOUR
    snapshot = replace(
        planning, source=_Received(planning.source, datetime.min, at(13))
    )
    assert (
        count_scanned_rows(getattr(snapshot.with_settings(schedule=WINDOW), stage))
        == PER_HOUR
    )


@pytest.mark.parametrize("stage", ["readings", "trips"])
@pytest.mark.parametrize("end", [at(1), at(2)])
def test_data_skipping_matches_full_scan_on_edge_case_tables(
    spark, odd_dir, stage, end
):
    planning = hourly_planning(spark, odd_dir).with_settings(
        schedule=Schedule.single(at(0, 1), end)
    )
    expected = getattr(replace(planning, source=FullScanSource(spark, odd_dir)), stage)
    assert not expected.isEmpty()
    assert_same_rows(getattr(planning, stage), expected)


def test_long_run_still_pushes_area_filter_down_to_parquet(spark, hourly_files):
    trips = hourly_planning(spark, hourly_files).trips
    assert count_scanned_rows(trips) == HOURS * PER_HOUR
    assert count_scanned_rows(trips.filter("pickup_lat > 40.75")) == 0
