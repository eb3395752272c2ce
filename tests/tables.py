"""Small input tables for tests. All rows are synthetic, and some are intentionally malformed."""

import json
import random
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from dockhop.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

MIDNIGHT = datetime(2014, 5, 1)
STUDY_AREA = (40.702070, 40.768077, -74.008304, -73.972417)
CITY_AREA = (40.5, 41.2, -74.2, -73.4)


def at(hours: float = 0, minutes: float = 0, seconds: float = 0) -> datetime:
    """Return the timestamp at the given offset from the midnight before the first window."""
    return MIDNIGHT + timedelta(hours=hours, minutes=minutes, seconds=seconds)


def add_file(folder, table_name: str, rows: list[tuple], without=()) -> None:
    """Append the rows as a new Parquet file, atomically so a stream never reads a partial file."""
    schema = pa.schema(
        [(column, _ARROW_TYPES[dtype]) for column, dtype in SCHEMAS[table_name].items()]
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, schema).drop_columns(without)
    table_dir = Path(folder) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, table_dir / "_draft")
    (table_dir / "_draft").rename(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def write(folder, **tables: list[tuple]) -> str:
    """Write all input tables, leaving unspecified ones empty."""
    for name in SCHEMAS:
        add_file(folder, name, tables.get(name, []))
    return str(folder)


def make_reading(
    station_id, time, bikes, docks, status="Active", received=None
) -> tuple:
    return (station_id, time, bikes, docks, status, received or time)


def trip(
    trip_id, pickup_time, pickup, dropoff, fare=10.0, riders=1, miles=1.5, received=None
) -> tuple:
    """Build a row for a ten-minute trip between two (lat, lon) points."""
    dropoff_time = pickup_time and pickup_time + timedelta(minutes=10)
    return (
        trip_id,
        pickup_time,
        dropoff_time,
        riders,
        miles,
        fare,
        *pickup[::-1],
        *dropoff[::-1],
        received or dropoff_time,
    )


def make_worked_example(
    time: datetime = at(0, 30), first_id: int = 1
) -> dict[str, list[tuple]]:
    """Build four stations and four trips, few enough to enumerate every plan by hand."""
    locations = [(40.72, -73.99), (40.73, -74.0), (40.73, -73.99), (40.74, -73.995)]
    counts = [(19, 1), (16, 4), (1, 19), (4, 18)]
    rides = [
        ((40.718, -73.991), (40.732, -73.989), 8.0),
        ((40.719, -73.986), (40.731, -73.987), 7.5),
        ((40.728, -74.002), (40.742, -73.993), 9.0),
        ((40.765, -73.975), (40.760, -73.980), 5.0),
    ]
    return {
        "stations": [
            (n, f"Corner {n}", *location) for n, location in enumerate(locations, 1)
        ],
        "station_status": [
            make_reading(n, time, *count) for n, count in enumerate(counts, 1)
        ],
        "taxi_trips": [trip(n, time, *ride) for n, ride in enumerate(rides, first_id)],
    }


EDGE_CASE_NAMES = [
    None,
    "",
    " padded ",
    'a "quoted", name',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf\r",
]
EDGE_CASE_NAMES += [
    "#hash",
    "Café 广场 🚲",
    "null",
    '""',
    "\\N",
    '\ufeff\0"\0\t',
    "\r",
    "\u2028\x85",
]

_TIME_BLOCK_STARTS = [
    datetime(2014, 4, 30, 23),
    datetime(2014, 5, 31, 22),
    datetime(2014, 6, 14, 16),
    datetime(2014, 7, 31, 9),
    datetime(2014, 8, 27, 10),
]


def _generate_edge_case_time(
    rng: random.Random, block_starts: list[datetime]
) -> datetime:
    boundary_seconds = [0, 1e-6, 30, 60 - 1e-6, 60]
    seconds = (
        rng.choice(boundary_seconds)
        if rng.random() < 0.15
        else 300 * rng.randrange(12) + 240
    )
    return rng.choice(block_starts) + timedelta(hours=rng.randrange(4), seconds=seconds)


def _maybe_inject_edge_case(rng: random.Random, default, *edge_cases):
    return rng.choice(edge_cases) if rng.random() < 0.08 else default


def _generate_edge_case_readings(
    rng: random.Random, station_ids: list[int], block_starts: list[datetime]
) -> list[tuple]:
    rows = []
    for _ in range(350 * len(block_starts)):
        station_index = rng.choice(
            [0, rng.randrange(len(station_ids)), rng.randrange(len(station_ids))]
        )
        time = _generate_edge_case_time(rng, block_starts)
        low_count = rng.choice([0, 0, 0, 1, 3])
        counts = [low_count, 8 + 2 * station_index - low_count][
            :: 1 if (station_index + time.day) % 2 else -1
        ]
        counts = [
            _maybe_inject_edge_case(rng, count, None, -1, 0, 0, 40) for count in counts
        ]
        status = _maybe_inject_edge_case(
            rng, "Active", None, "", "Inactive", "Not Active", "active", " Active"
        )
        delay = timedelta(
            hours=_maybe_inject_edge_case(rng, 0, -1, 1, 1.01, 720, 720.01)
        )
        rows.append(
            (
                station_ids[station_index],
                _maybe_inject_edge_case(rng, time, None, time),
                *counts,
                status,
                time + delay,
            )
        )
    int32_max = 2**31 - 1
    rows.append(
        make_reading(
            station_ids[3],
            block_starts[-1] + timedelta(minutes=90),
            int32_max,
            int32_max - 1,
        )
    )
    rows.append(make_reading(station_ids[3], datetime(2014, 3, 9, 2, 30), 0, 9))
    return rows + rng.sample(rows, 30)


def _generate_edge_case_trips(
    rng: random.Random, station_locations: list[tuple]
) -> list[tuple]:
    def generate_endpoint() -> tuple:
        valid_point = (rng.uniform(40.715, 40.745), rng.uniform(-74.005, -73.98))
        edge_cases = [
            (0.0, 0.0),
            (None, -74.0),
            (nan, -74.0),
            (404.7, inf),
            STUDY_AREA[::2],
        ]
        return (
            rng.choice(station_locations)
            if rng.random() < 0.2
            else _maybe_inject_edge_case(rng, valid_point, *edge_cases)
        )

    rows = []
    for _ in range(450):
        time = _generate_edge_case_time(rng, _TIME_BLOCK_STARTS)
        pickup = generate_endpoint()
        row = trip(
            None,
            _maybe_inject_edge_case(rng, time, None, time),
            pickup,
            _maybe_inject_edge_case(rng, generate_endpoint(), pickup),
            fare=_maybe_inject_edge_case(
                rng, rng.randrange(5, 40) / 2, None, 0.0, -4.5, 999.0, nan
            ),
            riders=_maybe_inject_edge_case(rng, rng.choice([1, 1, 2]), None, 0),
            miles=_maybe_inject_edge_case(
                rng, rng.uniform(0.2, 3), None, 0.0, 8000.5, nan
            ),
            received=time + timedelta(hours=_maybe_inject_edge_case(rng, 0.25, 50)),
        )
        rows += [row[1:]] * _maybe_inject_edge_case(rng, 1, 2, 2, 3, 12)
    trip_ids = rng.sample(range(-500, 3000), len(rows) - 1) + [2**40]
    return [(trip_id, *row) for trip_id, row in zip(trip_ids, rows)]


VALID_LINE = (
    "2014-05-01 00:30:00,2014-05-01 00:40:00,1,1.5,8,-73.991,40.718,-73.989,40.732"
)
LINE_VALIDATION_CASES = [
    (VALID_LINE, "ok"),
    (VALID_LINE.replace(",", " , ") + "\r", "ok"),
    (VALID_LINE.replace("05-01 00:30", "03-09 02:30"), "ok"),
    ("," * 8, "ok"),
    (None, "blank"),
    (" \r ", "blank"),
    (" PICKUP_DateTime ,x", "header"),
    ("\t", "field_count"),
    (VALID_LINE + ",", "field_count"),
    (VALID_LINE[:30], "field_count"),
    (VALID_LINE + "\n", "bad_value"),
    *(
        (VALID_LINE.replace("2014-05-01 00:30:00", time), "bad_value")
        for time in (
            "2014-02-30 00:30:00",
            "2014-05-01T00:30:00",
            "2014-05-01 24:00:00",
            "1.5.14",
        )
    ),
    *(
        (VALID_LINE.replace(",1,", f",{n},"), "bad_value")
        for n in ("-1", "1.0", "1234567890", "١")
    ),
    *(
        (VALID_LINE.replace(",8,", f",{fare},"), "bad_value")
        for fare in ("$8", "8.", ".8", "+8", "8e0", "NaN", '"8"', "8 0")
    ),
]


def make_feed_message(entries, time="2014-08-25 10:00:00", **dump_options) -> str:
    return json.dumps({"stations": entries, "record_timestamp": time}, **dump_options)


VALID_ENTRY = {
    "station_id": 7,
    "available_bike_count": 3,
    "available_dock_count": 4,
    "status": "Active",
}
EDGE_CASE_ENTRIES = [
    None,
    [VALID_ENTRY],
    {**VALID_ENTRY, "station_id": "7"},
    {**VALID_ENTRY, "station_id": 7.0},
    {**VALID_ENTRY, "available_bike_count": "3", "status": 5, "extra": {"status": "x"}},
    {
        "station_id": 2**63 - 1,
        "available_bike_count": 2**63,
        "available_dock_count": True,
    },
    VALID_ENTRY,
    VALID_ENTRY,
    json.dumps(VALID_ENTRY),
]
PAYLOAD_VALIDATION_CASES = [
    (make_feed_message(EDGE_CASE_ENTRIES), None),
    (make_feed_message([VALID_ENTRY], "2014-03-09 02:30:00", indent=2) + "\n", None),
    (make_feed_message([]), None),
    (None, "not_json"),
    ("", "not_json"),
    ("<html></html>", "not_json"),
    (make_feed_message([VALID_ENTRY])[:-1], "not_json"),
    (make_feed_message([VALID_ENTRY]) + " and more", "not_json"),
    (
        make_feed_message([VALID_ENTRY]) + "," + make_feed_message([VALID_ENTRY]),
        "not_json",
    ),
    (make_feed_message([VALID_ENTRY]) + "]}", "not_json"),
    (make_feed_message([VALID_ENTRY]) + '], "x": [1', "not_json"),
    (make_feed_message([VALID_ENTRY]) + ', {"seal": true}]}', "not_json"),
    (make_feed_message([VALID_ENTRY]).replace("3,", "three,"), "not_json"),
    (f"[{make_feed_message([VALID_ENTRY])}]", "not_json"),
    (make_feed_message([VALID_ENTRY]).replace('"', "'"), "not_json"),
    ('{"error": "busy"}', "bad_time"),
    (make_feed_message([VALID_ENTRY], None), "bad_time"),
    (make_feed_message([VALID_ENTRY], "2014-08-32 10:00:00"), "bad_time"),
    (make_feed_message([VALID_ENTRY], "2014-08-25 10:00:00.5"), "bad_time"),
    (make_feed_message(VALID_ENTRY), "no_station_list"),
    (make_feed_message(json.dumps([VALID_ENTRY])), "no_station_list"),
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate all input tables with many ties, duplicates, nulls, NaNs and boundary values."""
    rng = random.Random(seed)
    locations = [
        (rng.uniform(40.72, 40.74), rng.uniform(-74.0, -73.985)) for _ in range(12)
    ]
    locations += [locations[0], locations[1], STUDY_AREA[::2], STUDY_AREA[1::2]]
    invalid_locations = [(None, None), (0.0, 0.0), (nan, -74.0), (40.7020699, -74.0)]
    ids = [7, 17, -3, 0, 2**35, *range(100, 115)]
    stations = [
        (n, name, *location)
        for n, name, location in zip(
            ids, 2 * EDGE_CASE_NAMES, locations + invalid_locations
        )
    ]
    station_updates = [
        (ids[0], "other", *locations[0]),
        (ids[4], None, *locations[5]),
        (999, "new", *locations[2]),
    ]
    archived_readings = _generate_edge_case_readings(
        rng, ids[:-1] + [555], _TIME_BLOCK_STARTS[:-1]
    )
    feed = [
        (n, at(30 * n), text) for n, (text, _) in enumerate(PAYLOAD_VALIDATION_CASES)
    ]
    pricing_params = [
        (2, 4, 6),
        (0.5, 1, 3),
        (3, 7, 0),
        (2, 0, 6),
        (nan, 4, 6),
        (2, 4, inf),
    ]
    areas = [
        STUDY_AREA,
        STUDY_AREA,
        (40.72, 40.74, -inf, -73.99),
        (40.7, nan, -75, -73),
    ]
    return {
        "stations": stations + stations[:3],
        "live_stations": 2 * station_updates + stations[1:4] + stations[5:-1],
        "station_status": archived_readings,
        "live_status": _generate_edge_case_readings(
            rng, ids + [999], _TIME_BLOCK_STARTS[-2:]
        )
        + archived_readings[::20],
        "taxi_trips": _generate_edge_case_trips(rng, locations),
        "trip_lines": [
            (n, "delivery.csv", text)
            for n, (text, _) in enumerate(LINE_VALIDATION_CASES)
        ],
        "status_feed": feed + feed[:5],
        "price_scenarios": [
            (n, *row) for n, row in enumerate([*pricing_params, (-1.0, 4, 6.0)])
        ],
        "run_requests": [
            (n, at(), at(1), *x, 2, 4, 6, 1, 1, 50) for n, x in enumerate(areas)
        ],
    }


def generate_city_tables(
    num_stations: int, num_trips: int, hour: int = 0, seed: int = 0
) -> dict[str, list[tuple]]:
    """Generate a square city with seven stations per square mile, all imbalanced in one hour."""
    rng = random.Random(seed)
    side_degrees = (num_stations / 7) ** 0.5 / 69

    def generate_location() -> tuple:
        return (
            40.7 + side_degrees * rng.random(),
            -74 + 1.32 * side_degrees * rng.random(),
        )

    def generate_endpoints() -> tuple:
        lat, lon = generate_location()
        return (lat, lon), (rng.gauss(lat, 0.017), rng.gauss(lon, 0.022))

    counts = (
        [rng.randint(3, 38), 0][:: rng.choice([1, -1])] for _ in range(num_stations)
    )
    ids = range(seed * 100_000, (seed + 1) * 100_000)
    return {
        "stations": [(n, None, *generate_location()) for n in ids[:num_stations]],
        "station_status": [
            make_reading(n, at(hour, 30), *station_counts)
            for n, station_counts in zip(ids, counts)
        ],
        "taxi_trips": [
            trip(n, at(hour, rng.randint(1, 59)), *generate_endpoints())
            for n in ids[:num_trips]
        ],
    }
