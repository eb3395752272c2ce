"""Trips without IDs are numbered per hour, so a run only scans and numbers the hours it covers."""

import random
from dataclasses import replace

import pytest

from dockhop import Schedule, cli
from dockhop.operators import trip_ids
from dockhop.plans import without_ids
from dockhop.queries import jobs
from dockhop.queries.inputs import hourly_planning
from dockhop.sources.tables import TRIP_FIELDS, ParquetFolder, read_trips
from tests import tables
from tests.compare import (
    assert_same_rows,
    rows,
    count_scanned_rows,
    run_reference_query,
)
from tests.tables import at
from tests.test_exports import read_csv_rows

SECOND_HOUR = Schedule.single(at(1, 1), at(2))


def to_csv_lines(trips: list[tuple]) -> list[tuple]:
    def format_field(value) -> str:
        return (
            ""
            if value is None
            else str(value)[:19] if hasattr(value, "date") else str(value)
        )

    return [
        (n, "made-up.csv", ",".join(map(format_field, row[1:-1])))
        for n, row in enumerate(trips)
    ]


def make_busy_day_trips(hour: int) -> list[tuple]:
    endpoints = (40.718, -73.991), (40.732, -73.989)
    return [
        tables.trip(None, at(hour, 0, 9 * n), *endpoints, fare=n % 7)
        for n in range(400)
    ]


@pytest.fixture(scope="module")
def delivered_dir(tmp_path_factory) -> str:
    dataset = tables.generate_edge_case_tables()
    dataset["trip_lines"] = to_csv_lines(dataset.pop("taxi_trips"))
    return tables.write(tmp_path_factory.mktemp("delivered"), **dataset)


@pytest.fixture(scope="module")
def planned(spark, delivered_dir):
    return jobs.plan_trips_without_ids(spark, delivered_dir)


def test_trip_numbers_match_reference_sql_and_plan_matches_explicit_ids(
    spark, delivered_dir, planned, tmp_path
):
    reference = run_reference_query("numbered_delivered_trips", delivered_dir)
    trip_columns = ["window_start", "trip_no", "pickup_datetime", "fare_amount"]
    assert_same_rows(
        planned.select(planned.columns[:4]).toDF(*trip_columns),
        reference.select(trip_columns),
    )

    records = [list(row.values()) for row in reference.to_pylist()]
    trips = [(int(f"{x[0]:%m%d%H}") * 1000 + x[1], *x[2:], x[2]) for x in records]
    data_dir = tables.write(
        tmp_path, **tables.generate_edge_case_tables() | {"taxi_trips": trips}
    )
    tour_columns = [
        "window_start",
        "trip_no",
        "surplus_id",
        "deficit_id",
        "detour",
        "bikes",
    ]
    expected = (
        hourly_planning(spark, data_dir)
        .best_plan()
        .selectExpr("*", "trip_id % 1000 AS trip_no")
    )
    expected = expected.filter("selected").select(*tour_columns)
    assert_same_rows(planned.filter("bikes > 0").select(*tour_columns), expected)
    assert set(rows(planned.filter("bikes = 0"), *tour_columns[2:])) == {
        (None, None, None, 0)
    }


def test_window_plan_is_independent_of_trips_in_other_hours(spark, planned, tmp_path):
    dataset = tables.generate_edge_case_tables()
    trips = dataset["taxi_trips"] + make_busy_day_trips(0) + make_busy_day_trips(3)
    dataset["trip_lines"] = to_csv_lines(random.Random(0).sample(trips, len(trips)))
    data_dir = tables.write(tmp_path / "data", **dataset)
    out = tmp_path / "out"
    cli.main(["load", "rides", "--data", data_dir, "--out", str(out)], spark)
    planning = hourly_planning(spark, data_dir).with_settings(schedule=SECOND_HOUR)
    actual = without_ids.plan_without_ids(planning, f"{out}/rides", str(out))
    expected = planned.filter(f"window_start = TIMESTAMP_NTZ '{at(1, 1)}'").drop("fare")
    assert_same_rows(actual.select(*expected.columns), expected)
    selected_tours = read_csv_rows(out / "selected_tours")
    assert len(selected_tours) == expected.filter("bikes > 0").count() > 0 and set(
        TRIP_FIELDS
    ) < set(selected_tours[0])


def test_rides_command_accepts_plain_parquet_table(spark, worked_dir, tmp_path):
    trips = tables.make_worked_example()["taxi_trips"]
    tables.add_file(tmp_path, "taxi_trips", trips, without=["trip_id", "received_at"])
    path_args = ["--data", worked_dir, "--out", str(tmp_path)]
    cli.main(["rides", f"{tmp_path}/taxi_trips.parquet", *path_args], spark)
    selected_trips = {
        (row["trip_no"], row["fare_amount"])
        for row in read_csv_rows(tmp_path / "selected_tours")
    }
    assert selected_trips == {("2", "7.5"), ("3", "8.0"), ("4", "9.0")}


def test_window_scan_is_pruned_to_overlapping_hours(spark, tmp_path):
    lines = to_csv_lines(
        [trip for hour in range(48) for trip in make_busy_day_trips(hour)]
    )
    data_dir = tables.write(
        tmp_path, trip_lines=random.Random(0).sample(lines, len(lines))
    )
    planning = hourly_planning(spark, data_dir).with_settings(schedule=SECOND_HOUR)
    table = without_ids.load_rides(planning.source.table("trip_lines"), str(tmp_path))
    assert (
        table.read().columns[:-1] == list(TRIP_FIELDS)
        and table.read().count() == 48 * 400
    )
    eligible = planning.eligible(without_ids.read_rides(spark, table.path, SECOND_HOUR))
    assert eligible.count() == 394 and count_scanned_rows(eligible) <= 2 * 400 + 2 * 128


def test_trip_ids_are_generated_only_for_scheduled_hours(spark, tmp_path, monkeypatch):
    for hour in range(12):
        tables.add_file(
            tmp_path, "taxi_trips", make_busy_day_trips(hour), without=["trip_id"]
        )
    original_rank_rows = trip_ids.rank_rows
    scanned_row_counts = []

    def rank_rows_spy(df, *args):
        scanned_row_counts.append(count_scanned_rows(df))
        return original_rank_rows(df, *args)

    monkeypatch.setattr(trip_ids, "rank_rows", rank_rows_spy)
    full_planning = hourly_planning(spark, str(tmp_path))
    window_planning = full_planning.with_settings(schedule=SECOND_HOUR)
    window_trips = rows(window_planning.trips, "trip_id", "pickup_at", "fare")
    assert scanned_row_counts == [2 * 400]
    assert set(window_trips) < set(
        rows(full_planning.trips, "trip_id", "pickup_at", "fare")
    )
    tables.add_file(tmp_path, "taxi_trips", make_busy_day_trips(0), without=["trip_id"])
    assert (
        rows(replace(window_planning).trips, "trip_id", "pickup_at", "fare")
        == window_trips
    )
    all_ids = read_trips(ParquetFolder(spark, str(tmp_path))).select("trip_id")
    assert all_ids.distinct().count() == 13 * 400
