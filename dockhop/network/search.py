"""Distributed tour assignment for windows with thousands of stations.

Each connected component of a window that fits in one task is solved there. Larger components are
solved iteratively. Each round updates the station prices, repartitions the stations into districts,
and re-optimises every district with its cross-district moves held fixed. A district accepts a new
plan only if the gain increases, so the overall plan stays feasible and never gets worse. Iteration
stops once the gain is within the allowed gap of the upper bound derived from the prices.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr

from dockhop.functions.expressions import (
    columns,
    exact_sum,
    to_aliased_columns,
    double_literal,
    over,
    extend_schema_ddl,
)
from dockhop.functions.geo import DEFICIT, SURPLUS
from dockhop.functions.tours import ROLES, TOUR_KEY, WINDOW_KEY, gain
from dockhop.network.districts import MAX_DISTRICT_STATIONS, Network, solve_until_proven
from dockhop.network.parts import (
    filter_profitable_tours,
    drop_dominated_tours,
    with_component_ids,
)
from dockhop.network.prices import BIKES, BIKES_AND_EXCESS, StationPriceSolver
from dockhop.operators.assignment import (
    DECISION_INPUT_COLUMNS,
    assign_optimal,
    attach_decisions,
    sort_tours,
)
from dockhop.operators.skew import lookup_join, estimate_size_bytes
from dockhop.operators.tours import TourSearch
from dockhop.runtime import materialize
from dockhop.settings import LoadRule, Terms
from dockhop.solver.greedy import Tours, total_gain
from dockhop.solver.search import optimise

# Roughly the number of station pairs in one district of a dense city, at a one-mile radius.
PAIRS_PER_TASK = 1000

_MOVE_COLUMNS = (*TOUR_KEY, "detour", "bikes")
# A district considers tours that rank in the top N by regret at either station. The upper bound
# still covers all tours, so this pruning can slow convergence but cannot invalidate the bound.
_CANDIDATES_PER_STATION = 10
# District solves do not contribute to the bound, so their search may stop after the first nodes.
_DISTRICT_GAP = 0.5
# Price updates run in linear time, so they can use larger districts with fewer boundaries.
_PRICING_DISTRICT_FACTOR = 2.5


class _IterativeSolver:
    """Track prices, moves and upper bounds across rounds for problems too large for one task."""

    def __init__(self, network: Network, terms: Terms, least_load: int, max_gap: float):
        self.keys, self.terms = list(network.keys), terms
        self.least_load = least_load
        self.max_gap = max_gap
        self.market: StationPriceSolver | None = None
        self.moves = network.tours.limit(0).selectExpr(
            *self.keys, *_MOVE_COLUMNS[:-1], "0L AS bikes"
        )
        self.bounds = self.moves.selectExpr(*self.keys, "0D AS upper_bound")

    def improve(
        self, network: Network, size: int, turn: int
    ) -> tuple[DataFrame, DataFrame]:
        if self.market is None:
            limits = (
                BIKES_AND_EXCESS if self.least_load < self.terms.capacity else BIKES
            )
            pricing_district_size = int(_PRICING_DISTRICT_FACTOR * size)
            self.market = StationPriceSolver(
                network, self.terms, self.least_load, limits, pricing_district_size
            )
        prices = self.market.trade(network, turn)
        districts = network.districts(size, turn + 1)
        stations = materialize(prices.join(districts, [*self.keys, "station_id"]))
        self.moves = materialize(self._replanned(network, stations))

        bounds = self.market.upper_bounds(network, stations).union(self.bounds)
        gains = self.moves.selectExpr(*self.keys, f"{gain(self.terms)} AS gain")
        totals = materialize(
            bounds.unionByName(gains, allowMissingColumns=True)
            .groupBy(*self.keys)
            .agg(
                *to_aliased_columns(
                    upper_bound="min(upper_bound)", gain=exact_sum("gain")
                )
            )
        )
        self.bounds = totals.drop("gain")
        converged = totals.filter(
            f"gain >= {double_literal(1 - self.max_gap)} * upper_bound"
        )
        return self.moves.join(self.bounds, self.keys), converged

    def _replanned(self, network: Network, stations: DataFrame) -> DataFrame:
        """Return each district's re-optimised moves plus the unchanged cross-district moves."""
        keys = self.keys
        terms = self.terms
        least_load = self.least_load
        moves = network.among(self.moves)
        districts = stations.select(*keys, "station_id", "district")
        fixed_moves = network.look_up(moves, districts).filter(
            "surplus_district != deficit_district"
        )
        endpoints = fixed_moves.withColumn(
            "station_id", explode(array("surplus_id", "deficit_id"))
        )
        reserved_bikes = endpoints.groupBy(*keys, "station_id").agg(
            *to_aliased_columns(held="sum(bikes)")
        )
        stations = stations.join(reserved_bikes, [*keys, "station_id"], "left")

        def replan_district(table: pa.Table) -> pa.Table:
            table = sort_tours(table)
            tours = Tours.from_arrow(table)
            plans = (
                table["bikes"].to_numpy(),
                optimise(tours, terms, least_load, _DISTRICT_GAP)[0],
            )
            bikes = max(plans, key=lambda plan: total_gain(tours, terms, plan))
            best_plan = table.drop_columns("bikes").append_column(
                "bikes", pa.array(bikes)
            )
            return best_plan.filter(bikes > 0).select([*keys, *_MOVE_COLUMNS])

        tours = self._at_disposal(network, stations, moves).groupBy(*keys, "district")
        schema = extend_schema_ddl(moves)
        return tours.applyInArrow(replan_district, schema).unionByName(
            fixed_moves.select(*keys, *_MOVE_COLUMNS)
        )

    def _at_disposal(
        self, network: Network, stations: DataFrame, moves: DataFrame
    ) -> DataFrame:
        """Return each district's candidate tours with their current loads and remaining targets.

        An assigned trip belongs to the district that contains its move, or to none if the move
        crosses a boundary. An unassigned trip belongs to the district of its best intra-district
        tour.
        """
        keys = self.keys
        trip_window = over([*self.keys, "trip_id"])
        priced_tours = self.market.charged(
            network, stations, "district", "held"
        ).selectExpr(
            *(*keys, *TOUR_KEY, "detour", "net"),
            *(f"{role} - nvl({role}_held, 0) AS {role}" for role in ROLES),
            "if(surplus_district = deficit_district, surplus_district, NULL) AS district",
        )
        loads = moves.drop("detour")
        size = estimate_size_bytes(loads)
        tours = lookup_join(
            priced_tours, loads, [*keys, *TOUR_KEY], size, TOUR_KEY, how="left"
        )
        is_eligible = (
            f"district IS NOT NULL AND least(surplus, deficit) >= {self.least_load}"
        )
        trip_columns = columns(
            home=f"(max(struct(bikes, {is_eligible}, net, district)) {trip_window}).district",
            regret=f"greatest(max(net) {trip_window}, 0) - net",
        )
        candidates = (
            tours.fillna(0, ["bikes"])
            .withColumns(trip_columns)
            .filter(f"district = home AND {is_eligible}")
        )
        order_by_regret = f"ORDER BY regret, {', '.join(TOUR_KEY)}"
        ranks = (
            f"row_number() {over([*keys, 'district', f'{role}_id'], order_by_regret)}"
            for role in ROLES
        )
        return (
            network.spread(candidates, "district")
            .withColumn("rank", expr(f"least({', '.join(ranks)})"))
            .filter(f"rank <= {_CANDIDATES_PER_STATION} OR bikes > 0")
            .select(*keys, "district", *DECISION_INPUT_COLUMNS, "bikes")
        )


def assign_across_tasks(
    tours: DataFrame,
    terms: Terms,
    rule: LoadRule,
    keys: Sequence[str] = WINDOW_KEY,
    max_gap: float | None = None,
    district_stations: int = MAX_DISTRICT_STATIONS,
) -> DataFrame:
    """Add the same columns as ``assign_optimal``, for windows with any number of stations.

    ``tours`` must include the coordinates of both stations and should be materialized. Each task
    handles at most ``district_stations`` stations, unless the price bound fails to certify
    ``max_gap`` for twelve consecutive rounds, as happens with a gap of 0. A window's plan is
    independent of row order and of other windows.
    """
    max_gap, least_load = (
        rule.default_gap if max_gap is None else max_gap
    ), rule.least_load(terms)
    input_tours = tours.select(*keys, *DECISION_INPUT_COLUMNS, *SURPLUS, *DEFICIT)
    profitable = filter_profitable_tours(input_tours, terms, least_load)
    network = Network.of(
        with_component_ids(drop_dominated_tours(profitable, least_load, keys), keys),
        [*keys, "part"],
    )

    def solve_directly(subnetwork: Network) -> DataFrame:
        components = subnetwork.spread(
            subnetwork.tours.select(*subnetwork.keys, *DECISION_INPUT_COLUMNS)
        )
        plan = assign_optimal(components, terms, rule, subnetwork.keys, max_gap)
        return plan.filter("selected").select(
            *subnetwork.keys, *_MOVE_COLUMNS, "upper_bound"
        )

    solver = _IterativeSolver(network, terms, least_load, max_gap)
    moves = materialize(
        solve_until_proven(network, district_stations, solve_directly, solver.improve)
    )
    component_bounds = moves.select(*network.keys, "upper_bound").distinct()
    bounds = component_bounds.groupBy(*keys).agg(
        *to_aliased_columns(upper_bound=exact_sum("upper_bound"))
    )
    plan = attach_decisions(tours, moves, keys)
    size = estimate_size_bytes(bounds, network.size)
    return lookup_join(plan, bounds, keys, size, TOUR_KEY, how="left").fillna(
        0.0, ["upper_bound"]
    )


def assign_by_size(
    search: TourSearch,
    tours: DataFrame,
    keep: Sequence[str],
    terms: Terms | None,
    rule: LoadRule,
    max_gap: float | None = None,
) -> DataFrame:
    """Return the ``keep`` columns of a search's shortlist plus those added by ``assign_optimal``.

    Windows with more than ``PAIRS_PER_TASK`` station pairs are solved across tasks; the rest are
    each solved in a single task. With ``terms=None``, large windows are batched by their terms.
    """
    keys = search.keys
    position_columns = (*SURPLUS, *DEFICIT)
    if search.workload.most_pairs <= PAIRS_PER_TASK:
        return assign_optimal(tours.select(*keep), terms, rule, keys, max_gap)
    size_flags = search.windows.selectExpr(
        *keys, f"pairs > {PAIRS_PER_TASK} AS is_large"
    )
    located_tours = tours.select(*dict.fromkeys((*keep, *position_columns)))
    located_tours = materialize(
        lookup_join(
            located_tours,
            size_flags,
            keys,
            estimate_size_bytes(size_flags),
            ["trip_id"],
        )
    )
    small_windows = search.by_window(located_tours.filter("NOT is_large"))
    large_windows = located_tours.filter("is_large")
    plans = [assign_optimal(small_windows, terms, rule, keys, max_gap)]
    for batch_terms, batch_tours in (
        [(terms, large_windows)] if terms else _split_by_terms(large_windows)
    ):
        plans.append(assign_across_tasks(batch_tours, batch_terms, rule, keys, max_gap))
    return reduce(DataFrame.unionByName, plans).select(
        *keep, "bikes", "upper_bound", "selected"
    )


def _split_by_terms(tours: DataFrame) -> Iterator[tuple[Terms, DataFrame]]:
    for price, capacity, vot in (
        tours.select("price", "capacity", "vot").distinct().collect()
    ):
        matches_terms = f"price = {double_literal(price)} AND capacity = {capacity} AND vot = {double_literal(vot)}"
        yield Terms(price, capacity, vot), tours.filter(matches_terms)
