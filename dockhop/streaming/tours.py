"""Streaming jobs that match taxi trips to the station pairs of their pickup windows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dockhop.functions.tours import TOUR_KEY, WINDOW_KEY
from dockhop.operators.assignment import select_best_offers
from dockhop.operators.shortlist import filter_top_tours, shortlist
from dockhop.operators.tours import TourSearch
from dockhop.plans.planning import Planning
from dockhop.sources.store import Table
from dockhop.streaming.sink import write_micro_batches


def saved_offers(spark: SparkSession, folder: str) -> Table:
    """Return the table of the bike move offered to each trip."""
    schema = """trip_id bigint, window_start timestamp_ntz, surplus_id bigint, deficit_id bigint,
        bikes bigint, detour double, gain double"""
    return Table(spark, f"{folder}/offers", schema=schema, day_of="window_start")


def saved_shortlist(spark: SparkSession, folder: str) -> Table:
    """Return the table of shortlisted tours per window, based on all trips so far."""
    schema = """window_start timestamp_ntz, trip_id bigint, surplus_id bigint, deficit_id bigint,
        detour double"""
    return Table(spark, f"{folder}/shortlist", schema=schema, day_of="window_start")


def _build_tour_search(planning: Planning, batch_df: DataFrame) -> TourSearch:
    """Build the tour search for a micro-batch of trips.

    Station pairs are recomputed for the batch's windows, so newly loaded readings are included.
    """
    return planning.restricted_to(batch_df).search_for(batch_df)


def start_offers(
    planning: Planning, trips: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Append the highest-gain bike move for each incoming trip, if any move is profitable."""
    table = saved_offers(planning.spark, folder)
    table.require_settings(planning.settings)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        offers = select_best_offers(
            _build_tour_search(planning, batch_df).candidates(), planning.settings.terms
        )
        table.append_batch(offers, batch_id)

    return write_micro_batches(planning.eligible(trips), write_batch, table, every)


def start_shortlist(
    planning: Planning, trips: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Incrementally update each window's shortlist, however old the window is.

    A tour evicted from the shortlist can never re-enter it, so the stored shortlist is the only
    state needed: it is unioned with the shortlist of the new trips and re-ranked.
    """
    table = saved_shortlist(planning.spark, folder)
    table.require_settings(planning.settings)
    depth = planning.settings.depth

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        days = table.days_of(batch_df)
        tours = shortlist(_build_tour_search(planning, batch_df), depth).select(
            *WINDOW_KEY, *TOUR_KEY, "detour"
        )
        if table.folders():
            combined_df = table.read(days).unionByName(tours).repartition(*WINDOW_KEY)
            tours = filter_top_tours(
                combined_df.dropDuplicates([*WINDOW_KEY, *TOUR_KEY]), depth
            )
        table.replace(tours, days)

    return write_micro_batches(planning.eligible(trips), write_batch, table, every)
