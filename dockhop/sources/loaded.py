"""A planning source backed by the validated tables that the load jobs write."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from dockhop.settings import Schedule
from dockhop.sources.store import Table
from dockhop.sources.tables import COMMON_COLUMN_NAMES, SCHEMAS, Source

SAVED_TABLE_NAMES = {
    "station_status": "readings",
    "live_status": "live_readings",
    "taxi_trips": "trips",
}


@dataclass(frozen=True)
class LoadedSource:
    """A source that reads loaded readings and trips from a folder when they are available.

    Only the day partitions that the schedule covers are listed and read. Tables that have not been
    loaded fall back to ``raw``.
    """

    raw: Source
    folder: str
    schedule: Schedule

    @property
    def spark(self) -> SparkSession:
        return self.raw.spark

    def table(self, name: str) -> DataFrame:
        saved_table = name in SAVED_TABLE_NAMES and Table(
            self.spark, f"{self.folder}/{SAVED_TABLE_NAMES[name]}"
        )
        if not (saved_table and saved_table.exists):
            return self.raw.table(name)
        select_exprs = (
            (
                f"cast({COMMON_COLUMN_NAMES[column]} AS {data_type}) AS {column}"
                if column in COMMON_COLUMN_NAMES
                else column
            )
            for column, data_type in SCHEMAS[name].items()
        )
        return saved_table.read(self.schedule.days).selectExpr(*select_exprs)
