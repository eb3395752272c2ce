"""The pipeline from stations, readings and trips to a plan, for all windows of a schedule at once."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from dockhop.functions.geo import STATION
from dockhop.functions.tours import WINDOW_KEY
from dockhop.network.search import assign_by_size
from dockhop.operators import assignment, stations, trips
from dockhop.operators.grid import Grid
from dockhop.operators.passes import assign_in_passes
from dockhop.operators.shortlist import shortlist
from dockhop.operators.skew import find_large_groups, lookup_join, estimate_size_bytes
from dockhop.operators.tours import TourSearch
from dockhop.operators.windows import assign_windows, filter_spans, get_covering_spans
from dockhop.runtime import ROWS_PER_TASK, get_tuning_value, materialize
from dockhop.settings import MICROSECOND, LoadRule, Settings
from dockhop.sources.tables import (
    Source,
    narrowed,
    read_stations,
    read_status,
    read_trips,
    read_trips_without_ids,
)


@dataclass(frozen=True, eq=False)
class Planning:
    """A planning run that exposes each pipeline stage as a lazily built DataFrame.

    ``only_windows`` and ``only_spans`` limit the run to a subset of windows; see ``restricted_to``.
    ``known_targets`` replaces the readings with precomputed targets, such as those from a streaming
    job, and ``known_trips`` replaces the eligible trips. If both are set, no ``source`` is needed.
    """

    source: Source | None
    settings: Settings = Settings()
    layout: str = "archive"
    only_windows: DataFrame | None = None
    known_targets: DataFrame | None = None
    only_spans: tuple[tuple[datetime, datetime], ...] = ()
    known_trips: DataFrame | None = None

    @property
    def spark(self) -> SparkSession:
        """The Spark session used to read the inputs."""
        return self.source.spark if self.source else self.known_trips.sparkSession

    @property
    def spans(self) -> tuple[tuple[datetime, datetime], ...]:
        """The time ranges of the readings and trips that the run needs."""
        return self.only_spans or (self.settings.schedule.span,)

    def with_settings(self, **overrides) -> "Planning":
        """Return a copy of this run with the given settings overridden."""
        return replace(self, settings=replace(self.settings, **overrides))

    def restricted_to(self, windows: DataFrame) -> "Planning":
        """Return a copy of this run limited to the windows in ``windows``.

        Scans are pruned to the relevant hours of the days they fall on, however far apart those are.
        """
        windows = materialize(windows.select(*WINDOW_KEY).distinct())
        schedule = self.settings.schedule
        if spans := get_covering_spans(windows, schedule):
            stop = spans[-1][1] - schedule.length + MICROSECOND
            schedule = replace(schedule, first=spans[0][0], stop=stop)
        else:
            schedule = replace(schedule, stop=schedule.first)
        restricted = self.with_settings(schedule=schedule)
        return replace(restricted, only_windows=windows, only_spans=spans)

    def _in_windows(self, df: DataFrame, time_col: str) -> DataFrame:
        if len(self.only_spans) > 1:
            df = filter_spans(df, time_col, self.only_spans)
        df = assign_windows(df, time_col, self.settings.schedule)
        if self.only_windows is None:
            return df
        size_bytes = estimate_size_bytes(
            self.only_windows, self.settings.schedule.count
        )
        return lookup_join(df, self.only_windows, WINDOW_KEY, size_bytes, [time_col])

    def usable_readings(self, status: DataFrame) -> DataFrame:
        """Filter ``status`` to active readings and assign them to windows. Supports streaming."""
        active_readings = stations.filter_active(status, self.settings.exact_status)
        return self._in_windows(active_readings, "observed_at")

    def eligible(self, all_trips: DataFrame) -> DataFrame:
        """Keep trips that could carry bikes and window them by pickup time. Supports streaming."""
        filtered_trips = trips.filter_trips(
            all_trips, self.settings.area, self.settings.passengers
        )
        return trips.trip_distances(self._in_windows(filtered_trips, "pickup_at"))

    def located(self, occupancy: DataFrame) -> DataFrame:
        """Keep rows for stations in the area and add their coordinates."""
        return occupancy.join(
            self.stations.select("station_id", *STATION), "station_id"
        )

    def search_for(
        self,
        eligible_trips: DataFrame,
        partner_lists: DataFrame | None = None,
        shares: Sequence[int] = (),
    ) -> TourSearch:
        """Build a tour search for the given trips over ``partner_lists``, by default this run's."""
        max_detour = self.settings.max_detour_miles
        grid = Grid(self.settings.area, max_detour)
        return TourSearch(
            eligible_trips,
            partner_lists or self.partner_lists,
            grid,
            max_detour,
            shares=shares,
        )

    @cached_property
    def stations(self) -> DataFrame:
        """The stations in the area."""
        return stations.filter_area(
            read_stations(self.source, self.layout), self.settings.area
        )

    @cached_property
    def status(self) -> DataFrame:
        """All readings, unfiltered."""
        return read_status(self.source, self.layout)

    @cached_property
    def all_trips(self) -> DataFrame:
        """All trips, unfiltered."""
        return read_trips(self.source)

    @cached_property
    def all_rides(self) -> DataFrame:
        """All trips, without ids."""
        return read_trips_without_ids(self.source)

    @cached_property
    def readings(self) -> DataFrame:
        """The active readings by window, not filtered by area."""
        source = narrowed(self.source, happened=self.spans)
        return self.usable_readings(read_status(source, self.layout))

    @cached_property
    def occupancy(self) -> DataFrame:
        """Occupancy in the area. Stations are joined to the aggregate, never to raw readings."""
        return self.located(stations.station_occupancy(self.readings))

    @cached_property
    def targets(self) -> DataFrame:
        """The imbalanced stations with their coordinates, ``surplus`` and ``deficit``."""
        if self.known_targets is not None:
            return self.known_targets
        return stations.station_targets(self.occupancy, self.settings.tiers)

    def find_pairs(self) -> DataFrame:
        """Find the surplus and deficit stations within the pair radius of each other."""
        radius = self.settings.max_pair_miles
        grid = Grid.for_radius(self.settings.area, radius)
        return stations.station_pairs(self.targets, grid, radius)

    @cached_property
    def partner_lists(self) -> DataFrame:
        """The pairs in compact form, materialized so that later stages do not rescan the readings."""
        return materialize(stations.partner_lists(self.find_pairs()))

    @cached_property
    def pairs(self) -> DataFrame:
        """The materialized pairs, one per row."""
        return stations.listed_pairs(self.partner_lists)

    @cached_property
    def quotas(self) -> DataFrame:
        """The paired stations with the maximum number of bikes each can supply or receive."""
        return stations.station_quotas(self.pairs)

    @cached_property
    def trips(self) -> DataFrame:
        """The eligible trips."""
        if self.known_trips is not None:
            return self.known_trips
        return self.eligible(read_trips(self.source, self.spans))

    @cached_property
    def search(self) -> TourSearch:
        """The tour search over all eligible trips."""
        return self.search_for(self.trips)

    @cached_property
    def shortlist(self) -> DataFrame:
        """The candidate tours passed to the assignment."""
        return shortlist(self.search, self.settings.depth)

    def tours(self, *extra_columns: str) -> DataFrame:
        """Project the shortlist to the assignment's input columns plus ``extra_columns``."""
        return self.shortlist.selectExpr(
            *WINDOW_KEY, *assignment.DECISION_INPUT_COLUMNS, *extra_columns
        )

    def quick_plan(
        self, *extra_columns: str, rule: LoadRule = LoadRule.VARIABLE
    ) -> DataFrame:
        """Return every shortlisted tour with its greedy assignment.

        Each window is solved in a single task, unless the network is so large or the shortlist so
        deep that some window would exceed the per-task row limit.
        """
        tours = self.tours(*extra_columns)
        max_rows = get_tuning_value(self.spark, ROWS_PER_TASK)
        if self.settings.depth * self.search.workload.most_pairs > max_rows:
            tours = materialize(tours)
            if find_large_groups(tours, WINDOW_KEY, max_rows) is not None:
                return assign_in_passes(tours, self.settings.terms, rule)
        return assignment.assign_greedy(tours, self.settings.terms, rule)

    def quick_moves(
        self, *extra_columns: str, rule: LoadRule = LoadRule.VARIABLE
    ) -> DataFrame:
        """Return the tours selected by greedy assignment, with their gain."""
        return assignment.selected_tours(
            self.quick_plan(*extra_columns, rule=rule), self.settings.terms
        )

    def best_plan(
        self, *extra_columns: str, rule: LoadRule = LoadRule.VARIABLE
    ) -> DataFrame:
        """Return every shortlisted tour with the optimiser's assignment."""
        return self.optimised(
            self.shortlist,
            rule,
            *WINDOW_KEY,
            *assignment.DECISION_INPUT_COLUMNS,
            *extra_columns,
        )

    def optimised(self, tours: DataFrame, rule: LoadRule, *columns: str) -> DataFrame:
        """Optimise a shortlist from this run, and return ``columns`` plus the assignment."""
        terms = self.settings.terms
        max_gap = self.settings.max_gap
        return assign_by_size(self.search, tours, columns, terms, rule, max_gap)

    def allowed_gap(self, rule: LoadRule) -> float:
        """Return the maximum optimality gap allowed between a plan and its upper bound."""
        return (
            rule.default_gap if self.settings.max_gap is None else self.settings.max_gap
        )

    def audited(self, plan: DataFrame, rule: LoadRule) -> DataFrame:
        """Materialize an optimised plan and validate its limits and optimality gap."""
        plan = materialize(plan)
        if self.settings.schedule.count == 1:
            # The plan already fit in one task, and aggregating a single partition avoids a shuffle.
            plan = plan.coalesce(1)
        return assignment.check_limits(
            plan, WINDOW_KEY, self.settings.terms, self.allowed_gap(rule)
        )
