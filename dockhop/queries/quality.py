"""Queries for raw data quality and station time series."""

from pyspark.sql import DataFrame, SparkSession

from dockhop.operators import readings
from dockhop.queries.loading import read_status, read_trips
from dockhop.settings import Area
from dockhop.sources.tables import ParquetFolder, read_stations
from dockhop.studies import quality


def trip_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per arrival day, the defective trips that would distort or be dropped from planning."""
    return quality.trip_quality(read_trips(spark, data_dir), Area())


def status_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality per station, including unlisted stations and those without readings."""
    stations = read_stations(ParquetFolder(spark, data_dir))
    return quality.status_quality(read_status(spark, data_dir), stations)


def repeated_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate trip records, which planning would treat as separate taxis."""
    return quality.group_duplicate_trips(read_trips(spark, data_dir))


def trip_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each duplicate trip to the first trip of its group, for groups of any size."""
    return quality.find_duplicate_trips(read_trips(spark, data_dir))


def dedupe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate readings, keeping the current one per station and timestamp."""
    return readings.dedupe_readings(read_status(spark, data_dir))


def status_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than an hour in each station's readings."""
    return readings.status_gaps(read_status(spark, data_dir))


def stockout_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intervals in which a station had no bikes or no free docks."""
    return readings.stockout_episodes(dedupe_readings(spark, data_dir))


def station_net_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily bike arrivals and departures per station from its readings."""
    return readings.station_net_flows(dedupe_readings(spark, data_dir))
