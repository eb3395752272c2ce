"""Find tours: routes on which a trip can serve a station pair with a short detour.

A tour is driven from the pickup to the surplus station (``first_leg``), on to the deficit station
(``middle_leg``) and on to the drop-off (``last_leg``).
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from dockhop.functions.expressions import to_aliased_columns, double_literal
from dockhop.functions.geo import DEFICIT, DROPOFF, PICKUP, SURPLUS, miles_between
from dockhop.functions.tours import WINDOW_KEY
from dockhop.operators.grid import TOLERANCE_MILES, Grid, flat_miles
from dockhop.operators.skew import (
    choose_rows_per_task,
    find_large_groups_from_counts,
    lookup_join,
)
from dockhop.operators.stations import listed_pairs, partner_lists
from dockhop.runtime import ROWS_PER_TASK, TRIPS_PER_TASK, get_tuning_value, materialize

# Size of a partner list in Spark's row format: per row, per entry and per additional bound.
_BYTES_PER_LIST = 96
_BYTES_PER_PAIR = 64
_BYTES_PER_BOUND = 8


class Workload(NamedTuple):
    """Search size statistics. ``windows`` and ``trips`` cover only windows with trips and pairs."""

    list_bytes: int
    most_pairs: int
    most_trips: int
    windows: int
    trips: int

    @property
    def mean_trips(self) -> float:
        """Mean number of trips per window."""
        return self.trips / max(self.windows, 1)


def in_share(percent: int | str) -> str:
    """Return a SQL predicate selecting ``percent``% of trips. Each share contains smaller ones."""
    return f"pmod(trip_id, 100) < {percent}"


def per_share_columns(name: str, shares: Sequence[int]) -> list[str]:
    """Return one column name per share, or just ``name`` if there are no shares."""
    return [f"{name}_{index}" for index in range(len(shares))] or [name]


def _smallest_share_expr(name: str, shares: Sequence[int]) -> str:
    """Return SQL that selects the per-share column of the smallest share containing the trip."""
    cases = (
        f"WHEN {in_share(share)} THEN {column}"
        for share, column in zip(shares, per_share_columns(name, shares))
    )
    return f"CASE {' '.join(cases)} END" if shares else name


def window_workloads(
    trips: DataFrame,
    lists: DataFrame,
    keys: Sequence[str] = WINDOW_KEY,
    shares: Sequence[int] = (),
) -> DataFrame:
    """Count the ``trips``, partner ``lists`` and ``pairs`` in each non-empty window.

    With ``shares``, trips are also counted per share.
    """
    share_flags = {
        name: f"int({in_share(share)})"
        for share, name in zip(shares, per_share_columns("trips", shares))
    }
    return (
        trips.select(
            *keys, *to_aliased_columns(trips="1", lists="0", pairs="0", **share_flags)
        )
        .union(
            lists.selectExpr(
                *keys, "0", "1", "size(partners)", *["0"] * len(share_flags)
            )
        )
        .groupBy(*keys)
        .agg(
            *to_aliased_columns(
                **{
                    name: f"sum({name})"
                    for name in ("trips", "lists", "pairs", *share_flags)
                }
            )
        )
    )


def in_hash_sample(rate: float | str) -> str:
    """Return a SQL predicate that samples trips deterministically, regardless of partitioning."""
    return f"pmod(xxhash64(trip_id), {1 << 30}) < {double_literal(rate)} * {1 << 30}"


class TourSearch:
    """Generates tours by matching trips to the station pairs in their windows.

    ``trips`` must have ``trip_id``, pickup and drop-off coordinates and ``orig_distance``; other
    columns are passed through. ``lists`` is the output of ``partner_lists``; it is read more than
    once and should be materialized. ``max_detour`` is a number or the name of a trip column. The
    inputs are counted once, up front, to choose the partitioning and whether to broadcast the lists.

    ``shares`` are ascending percentages of the trips (see ``in_share``), each of which gets its own
    shortlist. A trip is searched only once, regardless of how many shares contain it.
    """

    def __init__(
        self,
        trips: DataFrame,
        lists: DataFrame,
        grid: Grid,
        max_detour: float | str,
        keys: Sequence[str] = WINDOW_KEY,
        shares: Sequence[int] = (),
    ):
        self.trips = trips
        self.lists = lists
        self.grid = grid
        self.max_detour = double_literal(max_detour)
        self.keys = tuple(keys)
        self.shares = tuple(shares)
        self.shares_per_trip = max(sum(shares) / max([*shares, 1]), 1)
        self.windows = materialize(window_workloads(trips, lists, keys, shares))
        totals = self.windows.coalesce(1).selectExpr(
            f"sum(lists * {_BYTES_PER_LIST} + pairs * {_BYTES_PER_PAIR})",
            "max(pairs)",
            "max(trips)",
            "count_if(pairs > 0 AND trips > 0)",
            "sum(trips) FILTER (WHERE pairs > 0)",
        )
        self.workload = Workload(*(total or 0 for total in totals.first()))
        spark = trips.sparkSession
        self._cores = spark.sparkContext.defaultParallelism
        self._trips_per_task = get_tuning_value(spark, TRIPS_PER_TASK)
        self._fair_share = choose_rows_per_task(
            spark, self.workload.trips, self._trips_per_task
        )

    @property
    def crowded(self) -> bool:
        """Whether any window is skewed, i.e. has more trips than one task should process."""
        return self.workload.most_trips > self._fair_share

    def by_window(self, df: DataFrame) -> DataFrame:
        """Repartition by window so ranking, assignment and aggregation can reuse the partitioning.

        Keeping each window's rows contiguous lets later sorts run within the CPU cache.
        """
        weighted_trip_count = self.workload.trips * self.shares_per_trip
        num_tasks = min(
            math.ceil(weighted_trip_count / self._trips_per_task), self.workload.windows
        )
        partitioned = df.repartition(max(num_tasks, self._cores), *self.keys)
        return partitioned.sortWithinPartitions(*self.keys)

    def _evenly(self, trips: DataFrame) -> DataFrame:
        """Repartition across all cores, unless the input is large enough to be split on read."""
        if self.workload.trips > self._cores * get_tuning_value(
            trips.sparkSession, ROWS_PER_TASK
        ):
            return trips
        return trips.repartition(self._cores, "trip_id")

    def spread(self, trips: DataFrame) -> DataFrame:
        """Partition a subset of the trips by window, or evenly if any window is skewed."""
        return self._evenly(trips) if self.crowded else self.by_window(trips)

    def split(self) -> tuple[DataFrame | None, DataFrame | None]:
        """Split trips into regular windows, one task each, and skewed windows, spanning many.

        If even the average window is skewed, the regular ones are not worth a separate scan.
        """
        if not self.crowded:
            return self.by_window(self.trips), None
        if self.workload.mean_trips > self._fair_share:
            return None, self._evenly(self.trips)
        counts = self.windows.selectExpr(*self.keys, "trips AS rows")
        join_keys = list(self.keys)
        skewed_windows = find_large_groups_from_counts(counts, self._fair_share)
        (trip_count,) = skewed_windows.selectExpr("sum(rows)").first()
        num_tasks = max(
            self._cores,
            math.ceil(
                trip_count / get_tuning_value(counts.sparkSession, ROWS_PER_TASK)
            ),
        )
        return (
            self.by_window(self.trips.join(skewed_windows, join_keys, "left_anti")),
            self.trips.join(skewed_windows, join_keys, "left_semi").repartition(
                num_tasks, "trip_id"
            ),
        )

    def candidates(
        self, trips: DataFrame | None = None, bounded_pairs: DataFrame | None = None
    ) -> DataFrame:
        """Return every tour whose ``detour`` is within the limit, with legs and ``new_distance``.

        A trip is joined only to surplus stations in the grid cells along its route, and only the
        reachable ones are exploded into their partners. ``trips`` restricts the search to output of
        ``spread`` or ``split``, and ``bounded_pairs`` to detours up to each pair's ``bound``. With
        shares there is one bound per share, and a trip uses that of the smallest share it is in.
        """
        trips = self.spread(self.trips) if trips is None else trips
        lists = self.lists
        station_limit = self.max_detour
        pair_limit = self.max_detour
        bound_cols = per_share_columns("bound", self.shares)
        max_bound_cols = per_share_columns("widest_bound", self.shares)
        list_bytes = self.workload.list_bytes
        if bounded_pairs is not None:
            max_bound_exprs = (
                f"array_max(partners.{bound}) AS {name}"
                for bound, name in zip(bound_cols, max_bound_cols)
            )
            lists = partner_lists(bounded_pairs, *bound_cols).selectExpr(
                "*", *max_bound_exprs
            )
            list_bytes += (
                list_bytes * (len(bound_cols) - 1) * _BYTES_PER_BOUND // _BYTES_PER_PAIR
            )
            station_limit, pair_limit = (
                f"least({self.max_detour}, {_smallest_share_expr(name, self.shares)})"
                for name in ("widest_bound", "bound")
            )

        trip_stations = lookup_join(
            self.grid.cover(
                trips, PICKUP, DROPOFF, f"orig_distance + {self.max_detour}"
            ),
            self.grid.place(lists, SURPLUS).drop(*self.grid.carried),
            on=[*self.keys, "cell"],
            lookup_bytes=list_bytes,
            salt_by=["trip_id"],
            rows_per_task=self._trips_per_task,
        )
        direct_miles = f"orig_distance + {double_literal(TOLERANCE_MILES)}"
        via_station_miles = (
            f"{flat_miles(PICKUP, SURPLUS)} + {flat_miles(SURPLUS, DROPOFF)}"
        )
        via_pair_miles = f"first_leg + distance + {flat_miles(DEFICIT, DROPOFF)}"
        last_leg = miles_between(DEFICIT, DROPOFF)
        total_miles = "first_leg + middle_leg + last_leg"
        return (
            trip_stations.filter(
                f"{via_station_miles} <= {direct_miles} + {station_limit}"
            )
            .selectExpr("*", f"{miles_between(PICKUP, SURPLUS)} AS first_leg")
            .transform(listed_pairs)
            .filter(f"{via_pair_miles} <= {direct_miles} + {pair_limit}")
            .selectExpr("*", "distance AS middle_leg", f"{last_leg} AS last_leg")
            .selectExpr(
                "*",
                f"{total_miles} AS new_distance",
                f"{total_miles} - orig_distance AS detour",
            )
            .filter(f"detour <= {pair_limit}")
            .drop("cell", "lon_scale", "distance", *bound_cols, *max_bound_cols)
        )
