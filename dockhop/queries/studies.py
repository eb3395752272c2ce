"""Queries for parameter sweeps, taxi supply analysis and ML models."""

from pyspark.sql import DataFrame, SparkSession

from dockhop.models import clusters, stations, trips
from dockhop.queries.inputs import hourly_planning
from dockhop.studies import supply, sweeps


def price_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute deliveries and earnings for each price, capacity and cost-per-mile scenario."""
    planning = hourly_planning(spark, data_dir)
    return sweeps.price_sweep(planning, planning.source.table("price_scenarios"))


def reach_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the pair radius and detour limit affect the usable tours, trips and stations."""
    return sweeps.reach_sweep(hourly_planning(spark, data_dir))


def shortlist_depth_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vary the shortlist depth to show where additional tours stop improving the plan."""
    return sweeps.depth_sweep(hourly_planning(spark, data_dir))


def participation_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bikes moved at different trip participation rates."""
    return sweeps.participation_sweep(hourly_planning(spark, data_dir))


def load_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fixed and variable load rules by day."""
    return sweeps.load_rule_comparison(hourly_planning(spark, data_dir))


def station_taxi_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the trips that start or end near each station, by hour of day."""
    planning = hourly_planning(spark, data_dir)
    return supply.station_taxi_supply(
        planning.stations, planning.trips, planning.settings.area
    )


def metered_distance_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of metered distance to the straight-line distance used for planning."""
    return supply.metered_distance_ratio(hourly_planning(spark, data_dir).trips)


def frequent_trip_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corridors that account for at least 1% of eligible trips."""
    return supply.frequent_corridors(hourly_planning(spark, data_dir).trips)


def detour_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute detour quantiles over all candidate tours, by hour of day."""
    return supply.detour_quantiles(hourly_planning(spark, data_dir).search.candidates())


def approx_station_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many distinct trips could have served each station, per month and overall."""
    return supply.station_reach(hourly_planning(spark, data_dir).search.candidates())


def estimate_candidate_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of candidate tours per day, to size a run in advance."""
    return supply.candidate_volume(hourly_planning(spark, data_dir).search)


def forecast_station_bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each station's bike count for the next hour."""
    return stations.forecast_bikes(hourly_planning(spark, data_dir))


def predict_station_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which stations will be in surplus or deficit in the next hour."""
    return stations.predict_roles(hourly_planning(spark, data_dir))


def forecast_taxi_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the number of eligible trips starting in each part of the area in the next hour."""
    return trips.forecast_supply(hourly_planning(spark, data_dir).trips)


def predict_trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the driving time between two points."""
    return trips.predict_durations(hourly_planning(spark, data_dir).trips)


def fit_fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the taxi fare per straight-line mile for each hour of the day."""
    return trips.fit_fares(hourly_planning(spark, data_dir).trips)


def cluster_station_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into four clusters by their daily occupancy profile."""
    return clusters.cluster_stations(hourly_planning(spark, data_dir).occupancy)


def pickup_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the pickup locations of eligible trips into 20 hotspots."""
    planning = hourly_planning(spark, data_dir)
    return clusters.find_pickup_hotspots(planning.trips, planning.settings.area)
