"""Queries for station readings, rebalancing targets, station pairs and network analysis."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from dockhop.functions.geo import STATION
from dockhop.functions.tours import WINDOW_KEY
from dockhop.operators import stations, windows
from dockhop.queries.inputs import hourly_planning
from dockhop.studies import network, sweeps

_TARGET_COLUMNS = (*WINDOW_KEY, "station_id", "surplus", "deficit")


def filter_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings between the start of the first window and the end of the last."""
    planning = hourly_planning(spark, data_dir)
    schedule = planning.settings.schedule
    time_range = schedule.first, schedule.last_instant
    return windows.filter_time(planning.status, "observed_at", *time_range)


def filter_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stations in the study area."""
    return hourly_planning(spark, data_dir).stations


def filter_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings whose state contains the word Active."""
    return stations.filter_active(hourly_planning(spark, data_dir).status)


def locate_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings of stations in the study area, joined with station coordinates."""
    planning = hourly_planning(spark, data_dir)
    return stations.locate_status(planning.status, planning.stations)


def assign_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign readings to planning windows, dropping those outside every window."""
    planning = hourly_planning(spark, data_dir)
    return windows.assign_windows(
        planning.status, "observed_at", planning.settings.schedule
    )


def hourly_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every window with its raw reading and trip counts."""
    planning = hourly_planning(spark, data_dir)
    return windows.window_volumes(
        planning.status, planning.all_rides, planning.settings.schedule
    )


def active_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings used for planning, with their window and station coordinates."""
    planning = hourly_planning(spark, data_dir)
    located_df = stations.locate_status(planning.readings, planning.stations)
    return located_df.select(
        *WINDOW_KEY, "station_id", "observed_at", "bikes", "docks", *STATION
    )


def station_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly bike and dock occupancy statistics for each station."""
    min_max_columns = ("min_bikes", "max_bikes", "min_docks", "max_docks")
    return hourly_planning(spark, data_dir).occupancy.select(
        *WINDOW_KEY,
        "station_id",
        "readings",
        *min_max_columns,
        "mean_size",
        "pct_bikes",
        "pct_docks"
    )


def imbalanced_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stations that were more than half full or more than half empty in each hour."""
    imbalanced_df = stations.imbalanced_stations(
        hourly_planning(spark, data_dir).occupancy
    )
    occupancy_columns = ("max_bikes", "max_docks", "pct_bikes", "pct_docks")
    return imbalanced_df.select(*WINDOW_KEY, "station_id", *occupancy_columns)


def station_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of bikes to remove from or add to each imbalanced station per hour."""
    return hourly_planning(spark, data_dir).targets.select(*_TARGET_COLUMNS)


def sliding_station_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return station targets for one-hour windows that slide every 15 minutes."""
    planning = hourly_planning(spark, data_dir)
    sliding_schedule = replace(planning.settings.schedule, step=timedelta(minutes=15))
    return planning.with_settings(schedule=sliding_schedule).targets.select(
        *_TARGET_COLUMNS
    )


def strict_station_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the default targets with those from gap-free windows and an exact Active match."""
    return sweeps.strict_target_comparison(hourly_planning(spark, data_dir))


def station_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each surplus station with every deficit station within one mile, per hour."""
    pairs_df = hourly_planning(spark, data_dir).find_pairs()
    return pairs_df.select(
        *WINDOW_KEY, "surplus_id", "deficit_id", "surplus", "deficit", "distance"
    )


def station_quotas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum number of bikes each paired station may supply or receive per hour."""
    return stations.station_quotas(hourly_planning(spark, data_dir).find_pairs())


def nearest_partner_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each imbalanced station's three nearest opposite-role stations, at any distance."""
    planning = hourly_planning(spark, data_dir)
    return network.nearest_partners(planning.targets, planning.settings.area)


def rebalancing_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each hour's imbalanced stations into connected components of nearby stations."""
    planning = hourly_planning(spark, data_dir)
    return network.rebalancing_zones(planning.targets, planning.settings.area)


def imbalance_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long stations remain in surplus or deficit."""
    planning = hourly_planning(spark, data_dir)
    return network.imbalance_spells(planning.targets, planning.settings.schedule)


def station_imbalance_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's typical surplus or deficit by hour of day and day type."""
    return network.imbalance_profile(hourly_planning(spark, data_dir).occupancy)
