"""Batches of independent problems, and spatial partitioning of the large ones into districts."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dockhop.functions.expressions import (
    columns,
    to_aliased_columns,
    over,
    extend_schema_ddl,
)
from dockhop.functions.geo import DEFICIT, STATION, SURPLUS
from dockhop.functions.tours import ROLES
from dockhop.operators.skew import lookup_join, estimate_size_bytes
from dockhop.operators.stations import explode_by_station
from dockhop.runtime import materialize

# A single-task search takes about a second for this many stations, and its runtime is cubic.
MAX_DISTRICT_STATIONS = 200
# The district size doubles for problems that are still unsolved after this many rounds.
ROUNDS_PER_SIZE = 12
_GOLDEN_ANGLE = math.pi * (3 - math.sqrt(5))


def _partition_spatially(stations: pa.Table, size: int, turn: int) -> pa.Table:
    """Recursively bisect along the longer axis until no district exceeds ``size`` stations.

    Each ``turn`` rotates the coordinates and shifts the split points, so that neighbouring stations
    are not repeatedly assigned to different districts.
    """
    stations, rng = stations.sort_by("station_id"), np.random.RandomState(turn)
    lat, lon = (stations[name].to_numpy() for name in STATION)
    points = (lon * np.cos(np.radians(lat.mean())) + 1j * lat) * np.exp(
        1j * _GOLDEN_ANGLE * turn
    )
    district_ids = np.zeros(len(stations), np.int64)
    stack = [np.arange(len(stations))]
    while stack:
        if len(members := stack.pop()) <= size:
            district_ids[members] = members.min()
            continue
        axis_coords = max(points[members].real, points[members].imag, key=np.ptp)
        split_idx = round(len(members) * rng.uniform(0.3, 0.7))
        stack += np.split(members[np.argsort(axis_coords, kind="stable")], [split_idx])
    return stations.append_column("district", pa.array(district_ids))


@dataclass(frozen=True)
class Network:
    """The profitable tours and stations of independent problems, each identified by ``keys``.

    ``problems`` holds each problem's station count in its ``stations`` column. ``stations`` holds
    each station's position and ``quota``, plus its problem's ``top_load`` and ``top_gain``.
    ``size`` is an upper bound on the total number of stations.
    """

    keys: tuple[str, ...]
    tours: DataFrame
    stations: DataFrame
    problems: DataFrame
    size: int

    @classmethod
    def of(cls, tours: DataFrame, keys: Sequence[str]) -> "Network":
        """Build a network from ``filter_profitable_tours`` output with both stations' positions."""
        tours = materialize(tours)
        position_exprs = (
            f"if(gives, surplus_{axis}, deficit_{axis}) AS {axis}" for axis in STATION
        )
        max_exprs = {
            f"top_{metric}": f"max(top_{metric}) {over(keys)}"
            for metric in ("load", "gain")
        }
        stations = materialize(
            explode_by_station(
                tours, *keys, *position_exprs, "max_load", "max_load_gain"
            )
            .groupBy(*keys, "station_id", "quota", *STATION)
            .agg(
                *to_aliased_columns(
                    top_load="max(max_load)", top_gain="max(max_load_gain)"
                )
            )
            .withColumns(columns(**max_exprs))
        )
        problems = materialize(
            stations.groupBy(*keys).agg(*to_aliased_columns(stations="count(*)"))
        )
        tours_without_coords = tours.drop(*SURPLUS, *DEFICIT)
        return cls(
            tuple(keys), tours_without_coords, stations, problems, stations.count()
        )

    def among(self, rows: DataFrame) -> DataFrame:
        """Filter ``rows`` to those that belong to one of this network's problems."""
        problem_keys_df = self.problems.select(*self.keys)
        size_bytes = estimate_size_bytes(problem_keys_df, self.size)
        return lookup_join(rows, problem_keys_df, self.keys, size_bytes, rows.columns)

    def only(self, problems: DataFrame) -> "Network":
        """Return the network restricted to the given subset of ``problems``."""
        subset = replace(self, problems=problems)
        return replace(
            subset, tours=subset.among(self.tours), stations=subset.among(self.stations)
        )

    def districts(self, size: int, turn: int) -> DataFrame:
        """Assign each station a ``district``. Tasks load a problem's positions, not its tours."""
        positions_df = self.stations.select(*self.keys, "station_id", *STATION)
        schema = extend_schema_ddl(positions_df, "district bigint")
        by_problem = positions_df.groupBy(*self.keys)
        districts_df = by_problem.applyInArrow(
            lambda stations: _partition_spatially(stations, size, turn), schema
        )
        return districts_df.drop(*STATION)

    def look_up(
        self,
        tours: DataFrame,
        lookup_df: DataFrame,
        roles: Sequence[str] = ROLES,
        how: str = "inner",
    ) -> DataFrame:
        """Join the station attributes in ``lookup_df`` to each tour, prefixing columns by role."""
        value_cols = [
            name for name in lookup_df.columns if name not in (*self.keys, "station_id")
        ]
        for role in roles:
            rename_map = {"station_id": f"{role}_id"} | {
                name: f"{role}_{name}" for name in value_cols
            }
            role_df = lookup_df.withColumnsRenamed(rename_map)
            size_bytes = estimate_size_bytes(lookup_df, self.size)
            tours = lookup_join(
                tours,
                role_df,
                [*self.keys, f"{role}_id"],
                size_bytes,
                ["trip_id"],
                how=how,
            )
        return tours

    def spread(self, rows: DataFrame, *extra_keys: str) -> DataFrame:
        """Repartition by problem and ``extra_keys``; the rows are small but costly to process."""
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(2 * parallelism, self.size // (20 * MAX_DISTRICT_STATIONS))
        return rows.repartition(num_partitions, *self.keys, *extra_keys)


# Takes the unsolved problems, a district size and the round number. Returns a solution for each
# problem, and the problems whose solutions are now proven to be within tolerance.
ImproveFn = Callable[[Network, int, int], tuple[DataFrame, DataFrame]]


def solve_until_proven(
    network: Network,
    size: int,
    solve_directly: Callable[[Network], DataFrame],
    improve: ImproveFn,
) -> DataFrame:
    """Solve problems that fit one district with ``solve_directly`` and the rest with ``improve``.

    Each problem iterates independently of the others until its solution is proven. Because the
    district size keeps growing, a problem that never converges is eventually solved directly.
    """
    solution_dfs, pending_df = [], network.problems
    for iteration in count():
        if iteration % ROUNDS_PER_SIZE == 0:
            size *= 2 if iteration else 1
            solution_dfs.append(
                solve_directly(network.only(pending_df.filter(f"stations <= {size}")))
            )
            pending_df = pending_df.filter(f"stations > {size}")
        if pending_df.isEmpty():
            return reduce(DataFrame.unionByName, solution_dfs)
        solution_df, proven_df = improve(network.only(pending_df), size, iteration)
        if not proven_df.isEmpty():
            solution_dfs.append(replace(network, problems=proven_df).among(solution_df))
            pending_df = materialize(
                pending_df.join(proven_df, list(network.keys), "left_anti")
            )
