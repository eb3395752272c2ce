"""Test that sources, loads and merges never drop or duplicate rows and fail with clear errors."""

import uuid
from collections import Counter
from dataclasses import replace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from dockhop.operators.trip_ids import IDS_PER_HOUR
from dockhop.sources.deliveries import (
    classify_trip_lines,
    explode_readings,
    parse_messages,
)
from dockhop.sources.store import Table
from dockhop.sources.tables import ParquetFolder, read_stations, read_status, read_trips
from tests.compare import assert_same_rows, rows, run_reference_query
from tests.tables import (
    VALID_ENTRY,
    LINE_VALIDATION_CASES,
    PAYLOAD_VALIDATION_CASES,
    at,
    make_feed_message,
)

# Dummy test credentials; the embedded database does not authenticate.
DB_CREDENTIALS = {"user": "APP", "password": "made-up-secret"}


@pytest.fixture(scope="module")
def odd(spark, odd_dir):
    return ParquetFolder(spark, odd_dir)


def test_unknown_layout_and_missing_columns_raise_clear_errors(spark, odd, tmp_path):
    with pytest.raises(ValueError, match="unknown layout 'weekly'"):
        read_stations(odd, "weekly")
    pq.write_table(
        pa.table({"station_id": [1], "lat": [1.0]}), tmp_path / "stations.parquet"
    )
    with pytest.raises(
        ValueError, match="stations lacks the column.s. station_name, lon"
    ):
        read_stations(ParquetFolder(spark, str(tmp_path)))


def test_missing_trip_ids_and_arrival_times_are_generated(spark, odd, tmp_path):
    raw_df = odd.table("taxi_trips").drop("trip_id", "received_at")
    raw_df.write.parquet(str(tmp_path / "taxi_trips.parquet"))
    trips_df = ParquetFolder(spark, str(tmp_path)).table("taxi_trips")
    assert_same_rows(trips_df.select(*raw_df.columns), raw_df)
    ids = rows(read_trips(ParquetFolder(spark, str(tmp_path))), "trip_id")
    trips_per_hour = Counter(trip_id // IDS_PER_HOUR for (trip_id,) in ids)
    expected_ids = [
        (hour * IDS_PER_HOUR + n + 1,)
        for hour in trips_per_hour
        for n in range(trips_per_hour[hour])
    ]
    assert ids == expected_ids and len(expected_ids) == raw_df.count()
    assert trips_df.filter("NOT received_at <=> pickup_datetime").isEmpty()


def test_classifies_every_trip_line(odd):
    classified_lines = rows(
        classify_trip_lines(odd.table("trip_lines")), "line_id", "line_text", "verdict"
    )
    assert [row[1:] for row in classified_lines] == LINE_VALIDATION_CASES


def test_invalid_messages_get_rejection_reason(odd):
    parsed_df = parse_messages(odd.table("status_feed").distinct())
    assert [
        row[1:] for row in rows(parsed_df, "message_id", "payload", "reason")
    ] == PAYLOAD_VALIDATION_CASES


def test_malformed_value_nulls_only_its_own_field(odd):
    parsed_df = parse_messages(
        odd.table("status_feed").filter("message_id = 0").distinct()
    )
    assert rows(
        explode_readings(parsed_df), "entry_no", "station_id", "bikes", "docks", "state"
    ) == [
        (5, 7, None, 4, None),
        (6, 2**63 - 1, None, None, None),
        (7, 7, 3, 4, "Active"),
        (8, 7, 3, 4, "Active"),
    ]


def test_unknown_fields_are_ignored_below_nesting_limit(spark):
    extra_values = [
        '1, "x": 2',
        "9" * 1200,
        "1e999",
        *("[" * n + "]" * n for n in (990, 1500)),
    ]
    valid_payload = make_feed_message([{**VALID_ENTRY, "status": 'a "b" \\ é'}])
    payloads = [
        (n, at(), valid_payload.replace("{", f'{{"x": {extra}, '))
        for n, extra in enumerate(extra_values)
    ]
    schema = "message_id long, received_at timestamp_ntz, payload string"
    feed_df = spark.createDataFrame(payloads, schema)
    actual = rows(
        explode_readings(parse_messages(feed_df)), "message_id", "bikes", "state"
    )
    assert actual == [(n, 3, 'a "b" \\ é') for n in range(4)]
    assert rows(parse_messages(feed_df).filter("message_id = 4"), "reason") == [
        ("not_json",)
    ]


@pytest.fixture
def foreign_jvm_zone(spark):
    """Yield a callable that sets a non-UTC JVM time zone; restore the original on teardown."""
    timezone_class = spark._jvm.java.util.TimeZone
    original_timezone = timezone_class.getDefault()
    yield lambda: timezone_class.setDefault(timezone_class.getTimeZone("Asia/Kolkata"))
    timezone_class.setDefault(original_timezone)
