"""Array representation of one window's tours, and the greedy assignment heuristic."""

from typing import NamedTuple

import numpy as np


class Tours(NamedTuple):
    """Columnar tour data, in tour order.

    ``giver`` (surplus station) and ``taker`` (deficit station) are indices into ``targets``.
    ``trip`` is a zero-based trip index.
    """

    trip: np.ndarray
    giver: np.ndarray
    taker: np.ndarray
    detour: np.ndarray
    targets: np.ndarray
    station_ids: np.ndarray

    @classmethod
    def from_arrow(cls, table):
        """Build the arrays from an Arrow table of shortlisted tours, preserving row order."""

        def concat_columns(surplus_column, deficit_column):
            return np.concatenate(
                [table[surplus_column].to_numpy(), table[deficit_column].to_numpy()]
            )

        station_ids, station_idx = np.unique(
            concat_columns("surplus_id", "deficit_id"), return_inverse=True
        )
        targets = np.zeros(len(station_ids), dtype=np.int64)
        targets[station_idx] = concat_columns("surplus", "deficit")
        _, trip_idx = np.unique(table["trip_id"].to_numpy(), return_inverse=True)
        return cls(
            trip_idx,
            *np.split(station_idx, 2),
            table["detour"].to_numpy(),
            targets,
            station_ids
        )

    def still_open(self, bikes):
        """Return the indices of tours still feasible after a partial plan, and their subproblem."""
        remaining = self.targets.copy()
        np.subtract.at(remaining, np.append(self.giver, self.taker), np.tile(bikes, 2))
        is_trip_free = ~np.isin(self.trip, self.trip[bikes > 0])
        indices = np.flatnonzero(
            is_trip_free & (remaining[self.giver] > 0) & (remaining[self.taker] > 0)
        )
        tour_columns = (self.trip, self.giver, self.taker, self.detour)
        return indices, Tours(
            *(column[indices] for column in tour_columns), remaining, self.station_ids
        )

    def only(self, indices):
        """Return the subproblem for the given tours, with their trips and stations reindexed."""
        endpoints = np.append(self.giver[indices], self.taker[indices])
        stations, endpoints = np.unique(endpoints, return_inverse=True)
        _, trip_idx = np.unique(self.trip[indices], return_inverse=True)
        station_columns = self.targets[stations], self.station_ids[stations]
        return Tours(
            trip_idx, *np.split(endpoints, 2), self.detour[indices], *station_columns
        )


def greedy_assign(tours, terms, least_load, order=None, max_loads=None):
    """Return bikes per tour, giving each tour in turn its largest feasible load if profitable.

    ``order`` lists the tour indices to process (all by default) and ``max_loads`` the load limit
    for each entry (taxi capacity by default). Repeating a selected tour tops up its load.
    """
    order = np.arange(len(tours.trip)) if order is None else order
    max_loads = np.full(len(order), terms.capacity) if max_loads is None else max_loads
    costs = terms.vot * tours.detour[order]
    columns = (
        order,
        tours.trip[order],
        tours.giver[order],
        tours.taker[order],
        costs,
        max_loads,
    )
    remaining = tours.targets.tolist()
    tour_by_trip = {}
    bikes = [0] * len(tours.trip)
    for tour, trip, surplus_idx, deficit_idx, cost, max_load in zip(
        *(column.tolist() for column in columns)
    ):
        if remaining[surplus_idx] < least_load or remaining[deficit_idx] < least_load:
            continue
        if tour_by_trip.get(trip, tour) != tour:
            continue
        load = min(
            max_load - bikes[tour], remaining[surplus_idx], remaining[deficit_idx]
        )
        if load >= least_load and terms.price * (bikes[tour] + load) > cost:
            tour_by_trip[trip] = tour
            bikes[tour] += load
            remaining[surplus_idx] -= load
            remaining[deficit_idx] -= load
    return np.array(bikes, dtype=np.int64)


def total_gain(tours, terms, bikes):
    """Return bike revenue minus detour cost, summed over the tours that carry bikes."""
    return float(terms.price * bikes.sum() - terms.vot * tours.detour[bikes > 0].sum())
