"""Brute-force reference implementations. A tour is (trip, surplus id, deficit id, detour)."""

from collections import Counter
from datetime import timedelta
from itertools import pairwise
from math import asin, cos, radians, sin, sqrt

from dockhop import Terms


def compute_optimal_gain(
    tours: list[tuple], targets: dict, terms: Terms, min_load: int
) -> float:
    """Return the optimal gain by enumerating every tour and load for each trip in turn."""
    stations = sorted(targets)
    best_gains = {tuple(targets[station] for station in stations): 0.0}
    for trip in {tour[0] for tour in tours}:
        previous_gains = dict(best_gains)
        for _, surplus_id, deficit_id, detour in (
            tour for tour in tours if tour[0] == trip
        ):
            for load in range(min_load, terms.capacity + 1):
                for state, gain in previous_gains.items():
                    next_state = tuple(
                        n - load * (s in (surplus_id, deficit_id))
                        for s, n in zip(stations, state)
                    )
                    total = gain + terms.price * load - terms.vot * detour
                    if min(next_state) >= 0 and total > best_gains.get(next_state, 0):
                        best_gains[next_state] = total
    return max(best_gains.values())


def validate_and_score_plan(
    tours: list[tuple], bikes: list[int], targets: dict, terms: Terms, min_load: int
) -> float:
    """Assert that a plan satisfies every constraint and return its gain."""
    selected = [(tour, load) for tour, load in zip(tours, bikes, strict=True) if load]
    assert all(min_load <= load <= terms.capacity for _, load in selected)
    assert len({tour[0] for tour, _ in selected}) == len(selected)
    bikes_by_station = Counter()
    for (_, surplus_id, deficit_id, _), load in selected:
        bikes_by_station.update({surplus_id: load, deficit_id: load})
    assert all(count <= targets[station] for station, count in bikes_by_station.items())
    return sum(terms.price * load - terms.vot * tour[3] for tour, load in selected)


def compute_greedy_loads(
    tours: list[tuple], targets: dict, terms: Terms, min_load: int
) -> list[int]:
    """Return the load assigned to each tour by a greedy pass in input order."""
    remaining = dict(targets)
    used_trips = set()
    bikes = []
    for trip, surplus_id, deficit_id, detour in tours:
        load = min(terms.capacity, remaining[surplus_id], remaining[deficit_id])
        if (
            trip in used_trips
            or load < min_load
            or terms.price * load - terms.vot * detour <= 0
        ):
            load = 0
        else:
            used_trips.add(trip)
        remaining[surplus_id] -= load
        remaining[deficit_id] -= load
        bikes.append(load)
    return bikes


def route_miles(*stops: tuple) -> float:
    """Return the haversine distance in miles along a sequence of (lat, lon) points."""
    legs = pairwise((radians(lat), radians(lon)) for lat, lon in stops)
    return (2 * 3958.747716) * sum(
        asin(
            sqrt(
                sin((lat2 - lat1) / 2) ** 2
                + cos(lat1) * cos(lat2) * sin((lon2 - lon1) / 2) ** 2
            )
        )
        for (lat1, lon1), (lat2, lon2) in legs
    )


def simulate_dispatch(trips: list, pairs: list) -> list[tuple]:
    """Assign each trip, in pickup order, its best move among the previous hour's station pairs."""
    remaining_by_window, moves = {}, []
    for trip in sorted(trips, key=lambda trip: (trip.pickup_at, trip.trip_id)):
        start = (trip.pickup_lat, trip.pickup_lon)
        end = (trip.dropoff_lat, trip.dropoff_lon)
        remaining, candidates = (
            remaining_by_window.setdefault(trip.window_start, {}),
            [],
        )
        for pair in (
            p for p in pairs if p.window_start == trip.window_start - timedelta(hours=1)
        ):
            station_targets = (pair.surplus_id, pair.surplus), (
                pair.deficit_id,
                pair.deficit,
            )
            bikes = min(
                4,
                *(
                    remaining.setdefault(station, target)
                    for station, target in station_targets
                ),
            )
            waypoints = (pair.surplus_lat, pair.surplus_lon), (
                pair.deficit_lat,
                pair.deficit_lon,
            )
            detour = route_miles(start, *waypoints, end) - route_miles(start, end)
            if detour <= 1 and bikes > 0 and (gain := 2 * bikes - 6 * detour) > 0:
                candidates.append(
                    (-round(gain, 9), pair.surplus_id, pair.deficit_id, bikes)
                )
        if candidates:
            _, surplus_id, deficit_id, bikes = min(candidates)
            remaining.update(
                {
                    surplus_id: remaining[surplus_id] - bikes,
                    deficit_id: remaining[deficit_id] - bikes,
                }
            )
            moves.append((trip.trip_id, surplus_id, deficit_id, bikes))
    return sorted(moves)
