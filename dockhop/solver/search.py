"""Branch-and-bound search for one window's maximum-gain plan, with a proven optimality gap.

Each tour uses one trip and two stations, which makes this a three-dimensional matching problem that
neither a greedy heuristic nor a network flow solves exactly. A window is split into independent
components, and each is solved by branch and bound on the LP relaxation. The search terminates only
once the gap is proven.
"""

import heapq
from typing import NamedTuple

import numpy as np

from dockhop.functions.graph import find_component_roots
from dockhop.solver.greedy import total_gain, greedy_assign
from dockhop.solver.relaxation import TOLERANCE, LPRelaxation

# Pairs of (node budget, target gap). Within the budget, the search aims for the target gap even if
# a wider one is allowed, because it nearly always reaches it. Variable loads have the looser bound.
FULL_LOAD_SEARCH_TARGET = (100, 0.0)
VARIABLE_LOAD_SEARCH_TARGET = (10, 0.03)
# Options with at least this value in the LP solution are kept when rounding it to an integer plan.
ROUNDING_THRESHOLD = 0.7
# After the first few nodes, the rounding heuristic runs only at this node interval.
NODES_PER_ROUNDING = 12
# A search that is unfinished after this many nodes restarts with cuts on its conflict clusters.
# The limit is in nodes, not seconds, so that a retried task returns the same plan.
NODES_BEFORE_CAPPING = 120
KNOT_TOURS = 12


class _LoadOptions(NamedTuple):
    """All profitable (tour, load) combinations, and the LP relaxation for choosing among them."""

    tour: np.ndarray
    load: np.ndarray
    gain: np.ndarray
    relaxation: LPRelaxation


def _build_load_options(tours, terms, least_load, cuts=()):
    """Build the load options for a window, or return ``None`` if no tour is profitable.

    Each station has two constraints. One is its target. The other cuts off fractional use of the
    last taxi: with a target of ``full_loads`` taxi loads plus ``remainder`` bikes, the loads can
    exceed ``remainder`` by at most ``full_loads * (capacity - remainder)`` in total (the residual
    capacity inequality of Magnanti, Mirchandani and Vachani, 1993). Without it the bound for
    variable loads is much looser.

    Each entry of ``cuts`` holds every tour's conflict cluster (-1 for none) and an upper bound on
    each cluster's gain.
    """
    targets = tours.targets - tours.targets % least_load
    max_loads = np.minimum(targets[tours.giver], targets[tours.taker])
    capacity = min(terms.capacity, max_loads.max(initial=0))
    loads = np.arange(least_load, capacity + 1)
    gains = terms.price * loads - terms.vot * tours.detour[:, None]
    tour_idx, load_idx = np.nonzero((loads <= max_loads[:, None]) & (gains > 0))
    if len(tour_idx) == 0:
        return None
    load = loads[load_idx]
    gain = gains[tour_idx, load_idx]

    endpoints = tours.giver[tour_idx], tours.taker[tour_idx]
    full_loads, remainder = np.divmod(targets, capacity)
    resource = [*endpoints, 2 * len(targets) + tours.trip[tour_idx]]
    usage = [load / capacity, load / capacity, np.ones(len(tour_idx))]
    if least_load < capacity:
        resource += [len(targets) + endpoint for endpoint in endpoints]
        usage += [
            np.maximum(load - remainder[endpoint], 0) / (capacity - remainder[endpoint])
            for endpoint in endpoints
        ]
    limits = np.concatenate(
        [targets / capacity, full_loads, np.ones(tours.trip.max() + 1)]
    )
    for cluster_ids, cluster_bounds in cuts:
        resource.append(len(limits) + np.maximum(cluster_ids[tour_idx], 0))
        usage.append(
            np.where(
                cluster_ids[tour_idx] >= 0,
                gain / cluster_bounds[cluster_ids[tour_idx]],
                0,
            )
        )
        limits = np.append(limits, np.ones(len(cluster_bounds)))
    tightest_row = np.argmin([limits[np.unique(row)].sum() for row in resource[:3]])
    relaxation = LPRelaxation(
        gain, np.array(resource), np.array(usage), limits, tightest_row
    )
    return _LoadOptions(tour_idx, load, gain, relaxation)


def _round_fractional_plan(tours, terms, least_load, options, shares):
    """Round an LP solution: fix the options nearest 1 and re-solve until no tour is profitable."""
    bikes = np.zeros(len(tours.trip), dtype=np.int64)
    indices = np.arange(len(tours.trip))
    remaining_tours = tours
    while options is not None:
        to_fix = np.flatnonzero(shares >= min(ROUNDING_THRESHOLD, shares.max()))
        to_fix = to_fix[np.lexsort((-options.gain[to_fix], -shares[to_fix]))]
        bikes[indices] = greedy_assign(
            remaining_tours,
            terms,
            least_load,
            options.tour[to_fix],
            options.load[to_fix],
        )
        indices, remaining_tours = tours.still_open(bikes)
        if (
            options := _build_load_options(remaining_tours, terms, least_load)
        ) is not None:
            options.relaxation.solve(floor=0)
            shares = options.relaxation.shares()
    selected = np.flatnonzero(bikes)
    max_loads = np.append(bikes[selected], np.full(len(selected), terms.capacity))
    return greedy_assign(tours, terms, least_load, np.tile(selected, 2), max_loads)


def _branch_and_bound(tours, terms, least_load, options, best, max_gap, node_limit):
    """Return the best plan found and an upper bound, once within the gap or at ``node_limit``."""
    best_gain, root = total_gain(tours, terms, best), options.relaxation
    closed_bound, node_count = 0.0, 0
    node_budget, target_gap = (
        FULL_LOAD_SEARCH_TARGET
        if least_load == terms.capacity
        else VARIABLE_LOAD_SEARCH_TARGET
    )

    def get_cutoff():
        return _max_bound_within_gap(
            best_gain, min(target_gap, max_gap) if node_count < node_budget else max_gap
        )

    root.solve(get_cutoff())
    queue = [(-root.bound, ())]
    while queue and -queue[0][0] > get_cutoff() and node_count < node_limit:
        _, decisions = heapq.heappop(queue)
        node = root.restricted(decisions)
        while node.solve(get_cutoff()) and node_count < node_limit:
            node_count += 1
            shares = node.shares()
            branch_scores = shares * (1 - shares) * options.gain
            if (
                node_count < NODES_PER_ROUNDING
                or node_count % NODES_PER_ROUNDING == 0
                or not branch_scores.any()
            ):
                bikes = _round_fractional_plan(
                    tours, terms, least_load, options, shares
                )
                if total_gain(tours, terms, bikes) > best_gain:
                    best, best_gain = bikes, total_gain(tours, terms, bikes)
            if branch_scores.max() <= 0 or node.bound <= get_cutoff():
                break
            option = int(branch_scores.argmax())
            heapq.heappush(queue, (-node.bound, (*decisions, (option, False))))
            decisions = (*decisions, (option, True))
            node.take(option)
        closed_bound = max(closed_bound, node.bound)
    return best, max(best_gain, closed_bound, -queue[0][0] if queue else 0.0)


def _max_bound_within_gap(gain, gap):
    return gain / (1 - max(gap, 2 * TOLERANCE))


def _find_conflict_clusters(tours, earned):
    """Yield small disjoint clusters of positive-gain tours, grown greedily by shared resources."""
    resources = np.array([tours.giver, tours.taker, len(tours.targets) + tours.trip])
    unclustered = np.flatnonzero(earned > 0)
    while len(unclustered):
        cluster = [unclustered[earned[unclustered].argmax()]]
        while (
            len(unclustered := unclustered[unclustered != cluster[-1]])
            and len(cluster) < KNOT_TOURS
        ):
            shared_counts = np.isin(
                resources[:, unclustered], resources[:, cluster]
            ).sum(axis=0)
            if shared_counts.max() < (1 if len(cluster) < KNOT_TOURS // 2 else 2):
                break
            cluster.append(
                unclustered[np.lexsort((earned[unclustered], shared_counts))[-1]]
            )
        yield np.sort(cluster)


def _find_cluster_cuts(tours, terms, least_load, options, max_gap):
    """Return cuts for the clusters whose LP gain far exceeds their bound when solved alone."""
    shares = options.relaxation.shares()
    fractional_gain = np.bincount(
        options.tour, shares * (shares < 1) * options.gain, len(tours.trip)
    )
    cluster_ids = np.full(len(tours.trip), -1)
    cluster_bounds = []
    for cluster in _find_conflict_clusters(tours, fractional_gain):
        _, bound = optimise(tours.only(cluster), terms, least_load, max_gap / 4)
        if fractional_gain[cluster].sum() > _max_bound_within_gap(
            bound, max(max_gap / 2, 0.01)
        ):
            cluster_ids[cluster] = len(cluster_bounds)
            cluster_bounds.append(bound)
    return cluster_ids, np.array(cluster_bounds)


def _optimise_component(tours, terms, least_load, max_gap):
    """Solve one component by branch and bound, restarting with cluster cuts if it stalls.

    Branching alone doubles the work with every conflict cluster; cuts handle all clusters at once.
    """
    best = greedy_assign(tours, terms, least_load)
    cuts = []
    can_add_cuts = len(tours.trip) > KNOT_TOURS
    while True:
        options = _build_load_options(tours, terms, least_load, cuts)
        node_limit = NODES_BEFORE_CAPPING if can_add_cuts else np.inf
        best, bound = _branch_and_bound(
            tours, terms, least_load, options, best, max_gap, node_limit
        )
        if not can_add_cuts or bound <= _max_bound_within_gap(
            total_gain(tours, terms, best), max_gap
        ):
            return best, bound
        cluster_ids, cluster_bounds = _find_cluster_cuts(
            tours, terms, least_load, options, max_gap
        )
        if can_add_cuts := len(cluster_bounds) > 0:
            cuts.append((cluster_ids, cluster_bounds))


def _split_into_components(tours, terms, least_load):
    """Split the profitable tours into components that share no trip or oversubscribed station."""
    load = np.minimum(tours.targets[tours.giver], tours.targets[tours.taker])
    load = np.minimum(load, terms.capacity)
    profitable = np.flatnonzero(
        (load >= least_load) & (terms.price * load > terms.vot * tours.detour)
    )
    num_stations = len(tours.targets)
    endpoints = np.append(tours.giver[profitable], tours.taker[profitable])
    trip_nodes = num_stations + tours.trip[profitable]
    oversubscribed = (
        np.bincount(endpoints, np.tile(load[profitable], 2), num_stations)
        > tours.targets
    )[endpoints]
    component_ids = find_component_roots(
        trip_nodes.max(initial=0) + 1,
        endpoints[oversubscribed],
        np.tile(trip_nodes, 2)[oversubscribed],
    )[trip_nodes]
    order = np.argsort(component_ids, kind="stable")
    return (
        np.split(profitable[order], np.flatnonzero(np.diff(component_ids[order])) + 1)
        if len(profitable)
        else []
    )


def optimise(tours, terms, least_load, max_gap):
    """Return the number of bikes per tour and an upper bound on the gain of any plan.

    The plan's gain is at least ``1 - max_gap`` times the bound, and never below the greedy plan's.
    """
    bikes = np.zeros(len(tours.trip), dtype=np.int64)
    bound = 0.0
    for indices in _split_into_components(tours, terms, least_load):
        bikes[indices], component_bound = _optimise_component(
            tours.only(indices), terms, least_load, max_gap
        )
        bound += component_bound
    return bikes, bound
