"""Test that target streams keep state only for open windows and still count late readings."""

import random
from datetime import timedelta
from pathlib import Path

import pytest

from dockhop.operators.stations import station_occupancy
from dockhop.queries import jobs
from dockhop.queries.inputs import hourly_planning
from dockhop.sources.store import Table
from dockhop.sources.tables import ParquetStream, read_status, read_trips
from dockhop.streaming import closing, sink, targets
from tests import tables
from tests.compare import assert_same_rows, rows, run_reference_query
from tests.tables import at, make_reading
from tests.test_scale import create_configured_session

FEW_PARTITIONS_CONF = {"spark.sql.shuffle.partitions": 2}


def test_state_stays_bounded_over_months_without_losing_readings(spark, tmp_path):
    spark = create_configured_session(spark, FEW_PARTITIONS_CONF)
    rng = random.Random(0)
    input_dir = tables.write(tmp_path / "inbox")

    def generate_readings(hours) -> list[tuple]:
        counts = [None, -1, 0, 7, 20, 2**31 - 1]
        times = (at(hour, rng.randint(1, 60)) for hour in hours for _ in range(6))
        return [
            make_reading(rng.randrange(3), time, *rng.choices(counts, k=2))
            for time in times
        ]

    planning = hourly_planning(spark, input_dir)
    closed_windows = closing.ClosedWindows(spark, f"{tmp_path}/closed")
    readings_stream = planning.usable_readings(
        read_status(ParquetStream(spark, input_dir))
    )
    aggregates_df = closing.aggregate_windows(
        readings_stream, planning.settings.schedule, grace=timedelta(hours=2)
    )
    state_row_counts = []
    for month in range(3):
        late_hours = rng.sample(range(720 * month), 50 * month)
        on_time_hours = range(720 * month, 720 * (month + 1))
        tables.add_file(
            input_dir,
            "station_status",
            generate_readings([*on_time_hours, *late_hours]),
        )
        query = sink.write_stateful_batches(
            aggregates_df, closed_windows.take_over, closed_windows.table, None
        )
        query.awaitTermination()
        state_row_counts.append(query.lastProgress.stateOperators[0].numRowsTotal)
    assert all(2 <= row_count <= 3 for row_count in state_row_counts)

    saved_df = closed_windows.table.read()
    windows_df = saved_df.select("window_start").distinct()
    assert windows_df.count() == 3 * 720 - state_row_counts[-1]
    actual_df = closed_windows.occupancy(
        windows_df, saved_df.selectExpr("*", "true AS closed")
    )
    expected_df = station_occupancy(planning.readings).join(windows_df, "window_start")
    assert_same_rows(actual_df, expected_df.select(*actual_df.columns))


def stream_readings(
    spark, data_dir: str, work_dir: Path, readings: list[tuple], **options
):
    tables.add_file(work_dir / "inbox", "station_status", readings)
    status_stream = read_status(ParquetStream(spark, f"{work_dir}/inbox"))
    planning = hourly_planning(spark, data_dir)
    targets.start_planning(
        planning, status_stream, str(work_dir), **options
    ).awaitTermination()
    return targets.saved_history(spark, str(work_dir)).read()


def test_only_closed_defers_planning_until_window_closes(spark, worked_dir, tmp_path):
    spark = create_configured_session(spark, FEW_PARTITIONS_CONF)

    def ingest_and_get_planned_windows(*readings: tuple) -> list[tuple]:
        history_df = stream_readings(
            spark, worked_dir, tmp_path, readings, only_closed=True
        )
        return rows(history_df, "window_start")

    on_time_readings = tables.make_worked_example()["station_status"]
    assert (
        ingest_and_get_planned_windows(
            *on_time_readings, make_reading(1, at(1, 14), 5, 5)
        )
        == []
    )
    assert ingest_and_get_planned_windows(make_reading(1, at(1, 16), 5, 5)) == [
        (at(0, 1),)
    ]
    assert (
        ingest_and_get_planned_windows(
            make_reading(1, at(0, 5), 1, 19), make_reading(2, at(0, 5), 4, 16)
        )
        == []
    )


def test_late_reading_is_counted_once_when_batch_is_replayed(
    spark, tmp_path, monkeypatch
):
    spark = create_configured_session(spark, FEW_PARTITIONS_CONF)
    input_tables = tables.make_worked_example()
    first_batch = [*input_tables["station_status"], make_reading(1, at(9, 30), 5, 5)]
    late_batch = [make_reading(1, at(0, 5), 19, 10)]
    data_dir = tables.write(
        tmp_path / "data", **input_tables | {"station_status": first_batch + late_batch}
    )
    initial_rows = rows(stream_readings(spark, data_dir, tmp_path, first_batch))

    def simulate_crash(*_args, **_kwargs):
        raise RuntimeError("power cut")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="power cut"):
        patch.setattr(targets, "checked_summary", simulate_crash)
        stream_readings(spark, data_dir, tmp_path, late_batch)
    recovered_df = stream_readings(spark, data_dir, tmp_path, [])
    aggregates_df = (
        Table(spark, f"{tmp_path}/live_history_closed").read().filter("station_id = 1")
    )
    assert (
        rows(aggregates_df, "sizes", "total_size") == [(2, 49)]
        and rows(recovered_df) != initial_rows
    )
    assert_same_rows(recovered_df, jobs.plan_history(spark, data_dir))
