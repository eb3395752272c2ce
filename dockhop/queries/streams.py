"""Queries that run the streaming jobs until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from dockhop.queries.inputs import hourly_planning
from dockhop.runtime import new_scratch_path
from dockhop.sources.tables import ParquetStream, read_status, read_trips
from dockhop.streaming import status, targets, tours


def ingest_status_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw JSON feed into typed readings, deduplicating messages."""
    source = ParquetStream(spark, data_dir)
    output_dir = new_scratch_path(spark, "stream")
    status.start_feed(source.table("status_feed"), output_dir).awaitTermination()
    return status.feed_readings(spark, output_dir).read().drop("received_at")


def stream_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest reading for each station, handling out-of-order readings."""
    source = ParquetStream(spark, data_dir)
    output_dir = new_scratch_path(spark, "stream")
    status.start_latest_status(read_status(source), output_dir).awaitTermination()
    return status.latest_status(spark, output_dir).read()


def stream_stockout_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert each time a station stays empty or full for 30 minutes."""
    source = ParquetStream(spark, data_dir)
    output_dir = new_scratch_path(spark, "stream")
    status.start_stockout_alerts(read_status(source), output_dir).awaitTermination()
    return status.stockout_alerts(spark, output_dir).read()


def stream_station_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update hourly station targets incrementally as readings arrive."""
    source = ParquetStream(spark, data_dir)
    output_dir = new_scratch_path(spark, "stream")
    targets.start_targets(
        hourly_planning(spark, data_dir), read_status(source), output_dir
    ).awaitTermination()
    return targets.saved_targets(spark, output_dir).read()


def stream_closed_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return targets for closed windows, which ended over 15 minutes before the latest reading."""
    readings_df = read_status(ParquetStream(spark, data_dir))
    output_dir = new_scratch_path(spark, "stream")
    planning = hourly_planning(spark, data_dir)
    targets.start_targets(
        planning, readings_df, output_dir, only_closed=True
    ).awaitTermination()
    return targets.saved_targets(spark, output_dir).read()


def plan_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run planning as readings arrive and return the hourly KPI history."""
    readings_df = read_status(ParquetStream(spark, data_dir))
    output_dir = new_scratch_path(spark, "stream")
    targets.start_planning(
        hourly_planning(spark, data_dir), readings_df, output_dir
    ).awaitTermination()
    return targets.saved_history(spark, output_dir).read()


def stream_supply_and_need(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly rebalancing demand with taxi supply, using the status and trip streams."""
    source = ParquetStream(spark, data_dir)
    output_dir = new_scratch_path(spark, "stream")
    input_streams = read_status(source), read_trips(source)
    targets.start_balance(
        hourly_planning(spark, data_dir), *input_streams, output_dir
    ).awaitTermination()
    return targets.saved_balance(spark, output_dir).read()


def stream_tour_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-gain bike move along the route of each incoming trip."""
    source = ParquetStream(spark, data_dir)
    output_dir = new_scratch_path(spark, "stream")
    tours.start_offers(
        hourly_planning(spark, data_dir), read_trips(source), output_dir
    ).awaitTermination()
    return tours.saved_offers(spark, output_dir).read()


def stream_tour_shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the hourly tour shortlist incrementally as trips arrive."""
    source = ParquetStream(spark, data_dir)
    output_dir = new_scratch_path(spark, "stream")
    tours.start_shortlist(
        hourly_planning(spark, data_dir), read_trips(source), output_dir
    ).awaitTermination()
    return tours.saved_shortlist(spark, output_dir).read()
