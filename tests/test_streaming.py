"""Streaming results match batch results regardless of arrival order, batch size or restarts."""

import random
from pathlib import Path

import pytest

from dockhop import Terms
from dockhop.queries import jobs, streams
from dockhop.queries.inputs import hourly_planning
from dockhop.sources.store import Table
from dockhop.sources.tables import ParquetStream, read_status, read_trips
from dockhop.streaming import status, targets, tours
from tests import tables
from tests.compare import assert_same_rows, rows, run_reference_query
from tests.tables import PAYLOAD_VALIDATION_CASES, at, make_reading


class StreamHarness:
    """Write input files incrementally and run the streaming queries that read them."""

    def __init__(self, spark, folder, data_dir: str):
        self.inbox = tables.write(folder / "inbox")
        self.out = str(folder / "out")
        self.spark = spark
        planning = hourly_planning(spark, data_dir)
        source = ParquetStream(spark, self.inbox)
        readings = read_status(source)
        trips = read_trips(source)
        self.streams = {
            "feed": (
                status.start_feed,
                [source.table("status_feed")],
                status.feed_readings,
            ),
            "latest": (status.start_latest_status, [readings], status.latest_status),
            "alerts": (
                status.start_stockout_alerts,
                [readings],
                status.stockout_alerts,
            ),
            "targets": (
                targets.start_targets,
                [planning, readings],
                targets.saved_targets,
            ),
            "history": (
                targets.start_planning,
                [planning, readings],
                targets.saved_history,
            ),
            "balance": (
                targets.start_balance,
                [planning, readings, trips],
                targets.saved_balance,
            ),
            "offers": (tours.start_offers, [planning, trips], tours.saved_offers),
            "shortlist": (
                tours.start_shortlist,
                [planning, trips],
                tours.saved_shortlist,
            ),
        }

    def run(self, stream: str, **new_rows: list[tuple]):
        """Write the rows, run the stream from its checkpoint until idle, and read its sink table."""
        for name, records in new_rows.items():
            tables.add_file(self.inbox, name, records)
        start_query, inputs, get_sink_table = self.streams[stream]
        start_query(*inputs, self.out).awaitTermination()
        return get_sink_table(self.spark, self.out).read()


REFERENCE_QUERY_NAMES = {
    "feed": "ingest_status_feed",
    "latest": "stream_latest_status",
    "alerts": "stream_stockout_alerts",
    "targets": "stream_station_targets",
    "balance": "stream_supply_and_need",
    "offers": "stream_tour_offers",
    "shortlist": "stream_tour_shortlist",
}


def run_with_crash_replay(harness: StreamHarness, stream: str):
    """Stream the edge-case tables out of order in two batches, then replay the second batch."""
    dataset = tables.generate_edge_case_tables()
    first_batch = {}
    second_batch = {}
    for name, fraction in (
        ("station_status", 0.4),
        ("taxi_trips", 0.7),
        ("status_feed", 0.5),
    ):
        shuffled = random.Random(2).sample(dataset[name], len(dataset[name]))
        split_index = int(fraction * len(shuffled))
        first_batch[name], second_batch[name] = (
            shuffled[:split_index],
            shuffled[split_index:],
        )
    harness.run(stream, **first_batch)
    harness.run(stream, **second_batch)
    # Delete the checkpoint's commit file to simulate a crash right after the batch was written.
    commit_file = max(Path(harness.out).glob("*_checkpoint/commits/[1-9]"))
    commit_file.unlink()
    commit_file.with_name(f".{commit_file.name}.crc").unlink(missing_ok=True)
    result_df = harness.run(stream)
    assert commit_file.exists()
    return result_df


def test_streaming_history_matches_batch_history(spark, odd_dir, tmp_path):
    result_df = run_with_crash_replay(
        StreamHarness(spark, tmp_path, odd_dir), "history"
    )
    assert_same_rows(result_df, jobs.plan_history(spark, odd_dir))


def test_running_stream_keeps_latest_status_up_to_date(spark, tmp_path):
    input_dir = tables.write(tmp_path / "inbox")
    out = str(tmp_path / "out")
    query = status.start_latest_status(
        read_status(ParquetStream(spark, input_dir)), out, "0.2 seconds"
    )
    try:
        for minute, expected_bikes in ((20, 20), (10, 20), (30, 30)):
            tables.add_file(
                input_dir, "station_status", [make_reading(1, at(0, minute), minute, 0)]
            )
            query.processAllAvailable()
            assert rows(status.latest_status(spark, out).read(), "bikes") == [
                (expected_bikes,)
            ]
    finally:
        query.stop()


def test_deduplicates_redelivered_messages_in_sink_and_quarantine(
    spark, odd_dir, tmp_path
):
    harness = StreamHarness(spark, tmp_path, odd_dir)
    for _ in range(2):
        result_df = harness.run(
            "feed", status_feed=tables.generate_edge_case_tables()["status_feed"]
        )
    assert_same_rows(
        result_df.drop("received_at"),
        run_reference_query("ingest_status_feed", odd_dir),
    )
    rejected = rows(
        status.get_quarantine_table(spark, harness.out).read(), "message_id", "reason"
    )
    assert rejected == [
        (n, reason) for n, (_, reason) in enumerate(PAYLOAD_VALIDATION_CASES) if reason
    ]


def test_late_readings_can_remove_a_planned_window(spark, worked_dir, tmp_path):
    harness = StreamHarness(spark, tmp_path, worked_dir)
    on_time_readings = tables.make_worked_example()["station_status"]
    assert harness.run("history", station_status=on_time_readings).count() == 1
    balancing_readings = [
        make_reading(1, at(0, 5), 1, 19),
        make_reading(2, at(0, 5), 4, 16),
    ]
    assert harness.run("history", station_status=balancing_readings).count() == 0


def test_late_readings_merge_split_and_retract_alerts(spark, worked_dir, tmp_path):
    harness = StreamHarness(spark, tmp_path, worked_dir)

    def ingest_and_get_alerts(*minutes_and_bikes):
        late_readings = [
            make_reading(1, at(22, m), bikes, 9, received=at(40))
            for m, bikes in minutes_and_bikes
        ]
        return rows(
            harness.run("alerts", station_status=late_readings),
            "started_at",
            "alert_at",
        )

    assert ingest_and_get_alerts((59, 0), (88, 0), (200, 0), (230, 0)) == [
        (at(22, 200), at(22, 230))
    ]
    assert ingest_and_get_alerts((148, 0)) == [(at(22, 59), at(22, 148))]
    assert ingest_and_get_alerts((148, 5)) == [(at(22, 200), at(22, 230))]
    assert ingest_and_get_alerts((215, 5)) == []


def test_stream_defaults_received_at_and_rejects_other_missing_columns(spark, tmp_path):
    dataset = tables.make_worked_example()
    tables.add_file(
        tmp_path, "station_status", dataset["station_status"], without=["received_at"]
    )
    tables.add_file(
        tmp_path, "live_status", dataset["station_status"], without=["status"]
    )
    tables.add_file(tmp_path, "taxi_trips", dataset["taxi_trips"], without=["trip_id"])
    latest_df = streams.stream_latest_status(spark, str(tmp_path))
    assert rows(latest_df, "station_id", "received_at") == [
        (n, at(0, 30)) for n in (1, 2, 3, 4)
    ]
    with pytest.raises(ValueError, match="lacks the column.s. status"):
        read_status(ParquetStream(spark, str(tmp_path)), "live")
    with pytest.raises(ValueError, match="needs a trip_id"):
        read_trips(ParquetStream(spark, str(tmp_path)))


def test_stream_fails_when_later_file_lacks_trip_id(spark, worked_dir, tmp_path):
    harness = StreamHarness(spark, tmp_path, worked_dir)
    trips = tables.make_worked_example()["taxi_trips"]
    tables.add_file(harness.inbox, "taxi_trips", trips, without=["trip_id"])
    with pytest.raises(Exception, match="needs a trip_id"):
        harness.run("offers")


@pytest.mark.parametrize(
    "stream", ["targets", "history", "balance", "offers", "shortlist"]
)
def test_rejects_restart_with_different_settings(spark, worked_dir, tmp_path, stream):
    harness = StreamHarness(spark, tmp_path, worked_dir)
    harness.run(stream)
    start_query, (planning, *inputs), _ = harness.streams[stream]
    with pytest.raises(ValueError, match="settings"):
        start_query(planning.with_settings(terms=Terms(price=3)), *inputs, harness.out)


def test_feed_crash_between_table_writes_creates_no_duplicates(
    spark, odd_dir, tmp_path, monkeypatch
):
    harness = StreamHarness(spark, tmp_path, odd_dir)
    original_replace = Table.replace

    def fail_on_quarantine_write(table, *args, **kwargs):
        assert "quarantine" not in Path(table.path).name, "power cut"
        original_replace(table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(Exception, match="power cut"):
        patch.setattr(Table, "replace", fail_on_quarantine_write)
        harness.run(
            "feed", status_feed=tables.generate_edge_case_tables()["status_feed"]
        )
    result_df = harness.run("feed").drop("received_at")
    assert_same_rows(result_df, run_reference_query("ingest_status_feed", odd_dir))
