"""Queries that read, load and merge the input tables."""

from pyspark.sql import DataFrame, SparkSession

from dockhop.functions.geo import STATION, in_area
from dockhop.plans import areas, loading
from dockhop.runtime import new_scratch_path
from dockhop.settings import Area
from dockhop.sources import mapped, tables
from dockhop.sources.store import Table
from dockhop.sources.tables import TRIP_FIELDS, ParquetFolder


def read_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both station lists under a common schema and flag the stations in the study area."""
    archive, live = (
        tables.read_stations(ParquetFolder(spark, data_dir), layout).selectExpr(
            f"'{layout}' AS layout",
            "*",
            f"{in_area(STATION, Area())} IS TRUE AS in_area",
        )
        for layout in tables.LAYOUTS
    )
    return archive.union(live)


def read_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived status readings with standardised column names."""
    return tables.read_status(ParquetFolder(spark, data_dir))


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the taxi trips with standardised column names."""
    return tables.read_trips(ParquetFolder(spark, data_dir))


def merge_station_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the live station list into the archived one and report each station's changes."""
    source = ParquetFolder(spark, data_dir)
    output_dir = new_scratch_path(spark, "stations")
    loading.save_station_list(tables.read_stations(source), output_dir)
    return loading.merge_station_list(tables.read_stations(source, "live"), output_dir)


def load_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid readings, partitioned by day, and quarantine the rest with a reason."""
    source = ParquetFolder(spark, data_dir)
    output_dir = new_scratch_path(spark, "readings")
    result = loading.load_status(
        tables.read_status(source), tables.read_stations(source), output_dir
    )
    return result.accepted.drop("received_at")


def load_taxi_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid trips, partitioned by pickup day, and quarantine the rest with a reason."""
    result = loading.load_trips(
        read_trips(spark, data_dir), new_scratch_path(spark, "trips")
    )
    return result.accepted.drop("received_at")


def arrange_trips_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the trips, cluster them by area and return each requested area's daily taxi supply."""
    trips_dir = new_scratch_path(spark, "trips")
    output_dir = new_scratch_path(spark, "areas")
    loading.load_trips(read_trips(spark, data_dir), trips_dir)
    clustered = areas.cluster_trips_by_area(
        Table(spark, f"{trips_dir}/trips"), output_dir
    )
    requests = ParquetFolder(spark, data_dir).table("run_requests")
    return areas.publish_area_reports(clustered, requests, output_dir)[
        "area_supply"
    ].read()


def ingest_trip_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw CSV lines and return each with its verdict and, if valid, its parsed fields."""
    lines = ParquetFolder(spark, data_dir).table("trip_lines")
    result = loading.load_trip_lines(lines, new_scratch_path(spark, "lines"))
    valid_lines = result.accepted.selectExpr("line_id", "'ok' AS verdict", *TRIP_FIELDS)
    return valid_lines.unionByName(
        result.refused.select("line_id", "verdict"), allowMissingColumns=True
    )


def merge_status_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the live readings into the archive of current readings."""
    source = ParquetFolder(spark, data_dir)
    output_dir = new_scratch_path(spark, "archive")
    loading.save_status_archive(tables.read_status(source), output_dir)
    return loading.merge_status_archive(tables.read_status(source, "live"), output_dir)


def import_mapped_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the live tables through a column mapping and return counts for every saved column."""
    source_names = {
        "stations": "live_stations",
        "readings": "live_status",
        "trips": "taxi_trips",
    }
    sources = {
        table: mapped.MappedSource(
            f"{data_dir}/{name}.parquet", mapped.get_common_column_mapping(name)
        )
        for table, name in source_names.items()
    }
    return mapped.import_sources(spark, sources, new_scratch_path(spark, "imported"))
