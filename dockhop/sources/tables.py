"""Input table schemas, and readers that normalize the tables for use by all jobs."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Protocol

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, raise_error

from dockhop.operators.trip_ids import expand_to_whole_hours, with_trip_ids
from dockhop.operators.windows import Span
from dockhop.sources.skipping import (
    is_brief,
    restrict_filter_pushdown,
    build_data_skipping_options,
)

_STATUS_COLUMNS = {
    "station_id": "bigint",
    "record_timestamp": "timestamp_ntz",
    "available_bike_count": "int",
    "available_dock_count": "int",
    "status": "string",
    "received_at": "timestamp_ntz",
}
TRIP_FIELDS = {
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "passenger_count": "int",
    "trip_distance": "double",
    "fare_amount": "double",
    "pickup_longitude": "double",
    "pickup_latitude": "double",
    "dropoff_longitude": "double",
    "dropoff_latitude": "double",
}
_TERMS_COLUMNS = {"price": "double", "capacity": "int", "vot": "double"}

SCHEMAS = {
    "stations": {
        "station_id": "bigint",
        "station_name": "string",
        "lat": "double",
        "lon": "double",
    },
    "live_stations": {
        "bike_station_id": "bigint",
        "label": "string",
        "latitude": "double",
        "longitude": "double",
    },
    "station_status": _STATUS_COLUMNS,
    "live_status": _STATUS_COLUMNS,
    "status_feed": {
        "message_id": "bigint",
        "received_at": "timestamp_ntz",
        "payload": "string",
    },
    "taxi_trips": {"trip_id": "bigint", **TRIP_FIELDS, "received_at": "timestamp_ntz"},
    "trip_lines": {"line_id": "bigint", "file_name": "string", "line_text": "string"},
    "price_scenarios": {"scenario_id": "bigint", **_TERMS_COLUMNS},
    "run_requests": {
        "request_id": "bigint",
        "start_time": "timestamp_ntz",
        "end_time": "timestamp_ntz",
        "min_lat": "double",
        "max_lat": "double",
        "min_lon": "double",
        "max_lon": "double",
        **_TERMS_COLUMNS,
        "max_pair_miles": "double",
        "max_detour_miles": "double",
        "shortlist_depth": "int",
    },
}

STATION_COLUMNS = ("station_id", "label", "lat", "lon")
# Maps source column names of readings and trips to the normalized names used in the library.
COMMON_COLUMN_NAMES = {
    "record_timestamp": "observed_at",
    "available_bike_count": "bikes",
    "available_dock_count": "docks",
    "status": "state",
    "pickup_datetime": "pickup_at",
    "dropoff_datetime": "dropoff_at",
    "passenger_count": "passengers",
    "trip_distance": "metered_miles",
    "fare_amount": "fare",
    "pickup_latitude": "pickup_lat",
    "pickup_longitude": "pickup_lon",
    "dropoff_latitude": "dropoff_lat",
    "dropoff_longitude": "dropoff_lon",
}

# The event-time column of each large table. Metadata columns are optional in these tables.
EVENT_TIME_COLUMNS = {
    "station_status": "record_timestamp",
    "live_status": "record_timestamp",
    "taxi_trips": "pickup_datetime",
}
_METADATA_COLUMNS = ("trip_id", "received_at")
_DEFAULTED_COLUMN_METADATA = {"supplied": True}
_MISSING_TRIP_IDS_MESSAGE = "a stream of taxi_trips needs a trip_id in every row"

# The (station table, status table) pair for each layout.
LAYOUTS = {
    "archive": ("stations", "station_status"),
    "live": ("live_stations", "live_status"),
}


class Source(Protocol):
    """A provider of the input tables."""

    spark: SparkSession

    def table(self, name: str) -> DataFrame:
        """Return the named table with the schema declared in ``SCHEMAS``."""


def narrowed(source: Source, **spans: Sequence[Span]) -> Source:
    """Push event-time (``happened``) or arrival-time (``arrived``) ranges down to the source.

    This is only a hint. A source that implements ``narrowed`` may skip rows outside the ranges.
    """
    return source.narrowed(**spans) if hasattr(source, "narrowed") else source


def resolve_stored_columns(name: str, stored_columns: list[str]) -> dict[str, str]:
    """Return the declared columns that are present in the stored table, with their types.

    Raises ``ValueError`` if a required column is missing, since it would silently read as null.
    """
    present = {column.lower() for column in stored_columns}
    optional = _METADATA_COLUMNS if name in EVENT_TIME_COLUMNS else ()
    missing = [
        column for column in SCHEMAS[name] if column not in (*present, *optional)
    ]
    if missing:
        raise ValueError(f"table {name} lacks the column(s) {', '.join(missing)}")
    return {
        column: dtype for column, dtype in SCHEMAS[name].items() if column in present
    }


def with_metadata_columns(name: str, df: DataFrame) -> DataFrame:
    """Add any missing ``received_at`` and ``trip_id`` columns, tagged as defaulted.

    ``received_at`` defaults to the event time. ``trip_id`` stays null until ``read_trips``, which
    knows which hours are needed, generates the ids.
    """
    if df.columns == list(SCHEMAS[name]):
        return df
    if "received_at" not in df.columns:
        df = df.select(
            "*",
            col(EVENT_TIME_COLUMNS[name]).alias(
                "received_at", metadata=_DEFAULTED_COLUMN_METADATA
            ),
        )
    if name == "taxi_trips" and "trip_id" not in df.columns:
        df = df.select(
            "*",
            expr("bigint(NULL)").alias("trip_id", metadata=_DEFAULTED_COLUMN_METADATA),
        )
    return df.select(*SCHEMAS[name])


def has_arrival_times(df: DataFrame) -> bool:
    """Return whether ``received_at`` was recorded, not defaulted by ``with_metadata_columns``."""
    return df.schema["received_at"].metadata != _DEFAULTED_COLUMN_METADATA


def _to_ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"{column} {dtype}" for column, dtype in columns.items())


@dataclass(frozen=True)
class ParquetFolder:
    """A batch source that reads each table from ``NAME.parquet``, either a file or a directory.

    Readings and trips outside the ``happened`` (event-time) or ``arrived`` (arrival-time) ranges,
    if given, may be skipped.
    """

    spark: SparkSession
    path: str
    happened: Sequence[Span] = ()
    arrived: Sequence[Span] = ()

    def narrowed(self, **spans: Sequence[Span]) -> "ParquetFolder":
        return replace(self, **spans)

    def table(self, name: str) -> DataFrame:
        location = f"{self.path}/{name}.parquet"
        stored_types = dict(self.spark.read.parquet(location).dtypes)
        reader = self.spark.read.schema(
            _to_ddl(resolve_stored_columns(name, list(stored_types)))
        )
        requested_spans = {
            EVENT_TIME_COLUMNS.get(name): self.happened,
            "received_at": self.arrived,
        }
        spans = {
            column: x
            for column, x in requested_spans.items()
            if x and stored_types.get(column) == "timestamp_ntz"
        }
        if spans:
            reader = reader.options(**build_data_skipping_options(self.spark, spans))
        df = reader.parquet(location)
        if any(map(is_brief, spans.values())):
            df = restrict_filter_pushdown(df, spans)
        return with_metadata_columns(name, df)


@dataclass(frozen=True)
class ParquetStream:
    """A streaming source that reads the tables of a ``ParquetFolder`` as new files arrive.

    A missing arrival time defaults to the event time. Trips must have ids, since a stream cannot
    generate ids that remain stable as later files arrive.
    """

    spark: SparkSession
    path: str
    files_per_batch: int = 1000

    def _check_files_so_far(self, name: str) -> None:
        try:
            stored_columns = self.spark.read.parquet(
                f"{self.path}/{name}.parquet"
            ).columns
        except AnalysisException as error:
            if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            return
        if "trip_id" in SCHEMAS[name].keys() - resolve_stored_columns(
            name, stored_columns
        ):
            raise ValueError(_MISSING_TRIP_IDS_MESSAGE)

    def table(self, name: str) -> DataFrame:
        self._check_files_so_far(name)
        # A file stream rejects a path to a single file, but a glob matches a file or a directory.
        pattern = f"{self.path}/{{{name}.parquet}}"
        reader = self.spark.readStream.option(
            "maxFilesPerTrigger", self.files_per_batch
        )
        df = reader.schema(_to_ddl(SCHEMAS[name])).parquet(pattern)
        if name in EVENT_TIME_COLUMNS:
            df = df.withColumn(
                "received_at", coalesce("received_at", EVENT_TIME_COLUMNS[name])
            )
        if "trip_id" in SCHEMAS[name]:
            df = df.withColumn(
                "trip_id", coalesce("trip_id", raise_error(_MISSING_TRIP_IDS_MESSAGE))
            )
        return df


def _get_layout_tables(layout: str) -> tuple[str, str]:
    if layout not in LAYOUTS:
        raise ValueError(
            f"unknown layout {layout!r}; choose one of {', '.join(LAYOUTS)}"
        )
    return LAYOUTS[layout]


def read_stations(source: Source, layout: str = "archive") -> DataFrame:
    """Read the stations as ``station_id, label, lat, lon``, dropping duplicate rows."""
    name = _get_layout_tables(layout)[0]
    select_exprs = [
        f"{column} AS {alias}" for column, alias in zip(SCHEMAS[name], STATION_COLUMNS)
    ]
    return source.table(name).selectExpr(*select_exprs).distinct()


def _read_normalized(source: Source, name: str, key_column: str) -> DataFrame:
    """Read a table with normalized column names, casting counts to bigint to avoid overflow."""
    select_exprs = (
        f"{f'bigint({column})' if SCHEMAS[name][column] == 'int' else column} AS {alias}"
        for column, alias in COMMON_COLUMN_NAMES.items()
        if column in SCHEMAS[name]
    )
    return source.table(name).selectExpr(key_column, *select_exprs, "received_at")


def read_status(source: Source, layout: str = "archive") -> DataFrame:
    """Read all status readings as ``station_id, observed_at, bikes, docks, state, received_at``."""
    return _read_normalized(source, _get_layout_tables(layout)[1], "station_id")


def read_trips_without_ids(source: Source) -> DataFrame:
    """Read taxi trips without ``trip_id``, avoiding the cost of generating unneeded ids."""
    return _read_normalized(source, "taxi_trips", "trip_id").drop("trip_id")


def read_trips(source: Source, spans: Sequence[Span] = ()) -> DataFrame:
    """Read taxi trips with their times, passengers, metered miles, fare and coordinates.

    If the table has no ids, ``with_trip_ids`` generates them. Pass ``spans`` when only pickups in
    those time ranges are needed: other hours may then be skipped, and get no generated ids.
    """
    spans = [expand_to_whole_hours(*span) for span in spans]
    trips = _read_normalized(narrowed(source, happened=spans), "taxi_trips", "trip_id")
    if trips.schema["trip_id"].metadata != _DEFAULTED_COLUMN_METADATA:
        return trips
    return with_trip_ids(trips.drop("trip_id"), spans)
