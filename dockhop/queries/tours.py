"""Queries for eligible trips, candidate tours and the tour shortlist."""

from pyspark.sql import DataFrame, SparkSession

from dockhop.functions.tours import TOUR_ID, TOUR_KEY, WINDOW_KEY
from dockhop.operators import assignment, reports, trips
from dockhop.operators.shortlist import rank_all_tours, ranked_shortlist
from dockhop.operators.skew import number_rows, rank_rows
from dockhop.queries.inputs import hourly_planning

_WINDOW_TOUR_KEY = (*WINDOW_KEY, *TOUR_KEY)
_LEG_COLUMNS = ("first_leg", "middle_leg", "last_leg")
_DISTANCE_COLUMNS = ("orig_distance", "new_distance", "detour")


def filter_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips that start and end in the study area."""
    planning = hourly_planning(spark, data_dir)
    return trips.filter_trips(planning.all_trips, planning.settings.area)


def trip_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's straight-line distance in miles, or null if a coordinate is missing."""
    distances_df = trips.trip_distances(hourly_planning(spark, data_dir).all_trips)
    return distances_df.select("trip_id", "orig_distance")


def eligible_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips eligible to carry bikes, numbered within each hour in arbitrary order."""
    eligible_df = hourly_planning(spark, data_dir).trips.select(
        "trip_id", *WINDOW_KEY, "fare", "orig_distance"
    )
    numbered_df = number_rows(eligible_df, WINDOW_KEY, "trip_id", "trip_no")
    return numbered_df.select(
        "trip_id", *WINDOW_KEY, "trip_no", "fare", "orig_distance"
    )


def surrogate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the eligible trips within each hour, ordered by pickup time."""
    eligible_df = hourly_planning(spark, data_dir).trips.select(
        *WINDOW_KEY, "trip_id", "pickup_at"
    )
    return rank_rows(eligible_df, WINDOW_KEY, ["pickup_at", "trip_id"], "trip_no")


def candidate_tours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every combination of trip and station pair with a detour of at most one mile."""
    return (
        hourly_planning(spark, data_dir)
        .search.candidates()
        .select(*_WINDOW_TOUR_KEY, *_LEG_COLUMNS, *_DISTANCE_COLUMNS)
    )


def rank_by_surplus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all candidate tours by detour within each surplus station."""
    return rank_all_tours(hourly_planning(spark, data_dir).search, "surplus")


def rank_by_deficit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all candidate tours by detour within each deficit station."""
    return rank_all_tours(hourly_planning(spark, data_dir).search, "deficit")


def shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortlisted tours with their ID, detour and the better of their two ranks."""
    shortlist_df = hourly_planning(spark, data_dir).shortlist
    return shortlist_df.selectExpr(
        *_WINDOW_TOUR_KEY, f"{TOUR_ID} AS tour_id", "detour", "best_rank"
    )


def tour_shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tours among the 50 shortest detours at either station, with both exact ranks."""
    planning = hourly_planning(spark, data_dir)
    return ranked_shortlist(planning.search, planning.settings.depth).select(
        *_WINDOW_TOUR_KEY,
        "fare",
        "surplus",
        "deficit",
        *_DISTANCE_COLUMNS,
        "surplus_rank",
        "deficit_rank",
    )


def candidate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips on each hour's shortlist."""
    return reports.candidate_trips(hourly_planning(spark, data_dir).shortlist)


def tour_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortlisted tours that compete for each trip and each station."""
    planning = hourly_planning(spark, data_dir)
    return reports.tour_incidence(planning.shortlist, planning.quotas)


def window_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips, stations and tours in each hour's assignment problem."""
    planning = hourly_planning(spark, data_dir)
    return reports.window_coverage(planning.shortlist, planning.quotas)


def score_tours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each shortlisted tour's gain at full load and at its maximum feasible load."""
    planning = hourly_planning(spark, data_dir)
    scored_df = assignment.score_tours(planning.shortlist, planning.settings.terms)
    return scored_df.select(
        *_WINDOW_TOUR_KEY, "full_load_gain", "max_load", "max_load_gain"
    )
